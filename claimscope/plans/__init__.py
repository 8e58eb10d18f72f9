"""Jobs that run families of analyses together and write their results."""

from claimscope.plans.jobs import (
    actuarial_report_job,
    business_report_job,
    data_quality_audit,
    eda_profile_job,
    risk_sql_job,
)

__all__ = ["business_report_job", "data_quality_audit", "eda_profile_job", "risk_sql_job"]

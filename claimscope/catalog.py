"""Every analysis that reads the five tables from a folder, by name.

Each value is callable as `fn(spark, folder)` and returns a DataFrame. Jobs
that write results use a new folder under the session's checkpoint folder.
"""

from __future__ import annotations

from claimscope import plans
from claimscope.operators import business, cleaning, demand, expected, models, profiles, quality, reports, risk

_MODULES = (risk, business, profiles, quality, cleaning, expected, demand, reports, models)

ANALYSES = {
    name: getattr(module, name)
    for module in _MODULES
    for name in dir(module)
    if not name.startswith("_")
    and callable(getattr(module, name))
    and getattr(getattr(module, name), "__wrapped__", None) is not None
}
ANALYSES.update(
    {
        "eda_profile_job": plans.eda_profile_job,
        "business_report_job": plans.business_report_job,
        "risk_sql_job": plans.risk_sql_job,
        "data_quality_audit": plans.data_quality_audit,
    }
)

"""Physical plans stay JVM-side, avoid cartesian products and push filters to the scan."""

from __future__ import annotations

import pytest

from claimscope.catalog import ANALYSES
from claimscope.operators import business, reports, risk
from claimscope.tables import read_tables

# Analyses that write tables or fit models run jobs while they build; their plans are checked elsewhere.
SKIP = {
    "deduplicate_sales",
    "eda_profile_job",
    "business_report_job",
    "risk_sql_job",
    "data_quality_audit",
    "claim_frequency_glm",
    "claim_propensity_model",
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    return read_tables(spark, sf0001)


@pytest.mark.parametrize("name", sorted(set(ANALYSES) - SKIP))
def test_no_python_and_no_cartesian(tables, name):
    plan = _plan(ANALYSES[name](tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct"):
        assert node not in plan, f"{name} plans {node}"


@pytest.mark.parametrize(
    "fn",
    [risk.risk_by_category, risk.risk_top_products, risk.risk_by_country, business.category_claim_rates],
)
def test_exposure_without_expand_and_with_broadcast_dimensions(tables, fn):
    plan = _plan(fn(tables))
    assert "Expand" not in plan
    assert "BroadcastHashJoin" in plan


def test_date_filter_reaches_the_scan(tables):
    plan = _plan(business.store_units_since(tables, since="2023-01-01"))
    assert "PushedFilters: [IsNotNull(sale_date), GreaterThanOrEqual(sale_date,2023-01-01)]" in plan
    assert "ReadSchema: struct<sale_date:date,store_id:string,quantity:int>" in plan


def test_windows_run_over_aggregates(tables):
    """The month-over-month window sees one row per month, never sales rows."""
    df = risk.risk_monthly_trend(tables)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    window_at = plan.index("Window")
    assert "Aggregate" in plan[window_at:]


@pytest.mark.parametrize(
    "fn",
    [
        reports.report_category_risk,
        reports.report_product_risk,
        reports.report_store_risk,
        reports.report_country_risk,
        reports.report_price_risk,
        reports.report_monthly_trend,
    ],
)
def test_reports_read_and_sort_out_sales_once(tables, fn):
    """One scan of the sales, one join by sale id, and only the columns in use."""
    plan = fn(tables)._jdf.queryExecution().optimizedPlan().toString()
    scans = [line for line in plan.splitlines() if "Relation" in line and "quantity" in line]
    assert len(scans) == 1
    assert sum("Join" in line and "sale_id" in line for line in plan.splitlines()) == 1


def test_joined_table_shuffles_the_sales_once(spark, tables):
    """Claimed and unclaimed sales come from one shuffle of the sales' own columns."""
    saved = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = reports.sale_claim_features(tables)
        df.collect()
        plan = _plan(df)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", saved)
    final = plan[: plan.index("Initial Plan")]
    assert "ReusedExchange" in final
    assert not [line for line in final.splitlines() if "ReusedExchange" in line and "store_name" in line]


def test_repair_status_reads_and_joins_the_sales_once(tables):
    plan = reports.segment_risk_table(tables)._jdf.queryExecution().optimizedPlan().toString()
    assert len([line for line in plan.splitlines() if "Relation" in line and "quantity" in line]) == 1
    assert sum("Join" in line and "sale_id" in line for line in plan.splitlines()) == 1


def test_dashboard_reads_the_sales_once(tables):
    plan = reports.segment_risk_all_dimensions(tables)._jdf.queryExecution().optimizedPlan().toString()
    assert len([line for line in plan.splitlines() if "Relation" in line and "quantity" in line]) == 1

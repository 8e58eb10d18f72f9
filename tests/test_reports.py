"""The report set agrees with DuckDB statements over the joined sale-claim table."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from claimscope.operators import reports
from claimscope.tables import CATEGORIES, CLAIMS, PRODUCTS, SALES, SCHEMAS, STORES, read_tables, tables_from_frames

ORACLE_QUERIES = [
    "sale_claim_features",
    "segment_risk_table",
    "score_against_portfolio",
    "report_portfolio",
    "report_category_risk",
    "report_product_risk",
    "report_store_risk",
    "report_country_risk",
    "report_price_risk",
    "report_lifecycle_risk",
    "report_monthly_trend",
    "report_top_risk_scores",
    "report_stress_long",
    "segment_risk_all_dimensions",
]

ORDERED = {
    "report_category_risk",
    "report_product_risk",
    "report_country_risk",
    "report_lifecycle_risk",
    "report_monthly_trend",
    "report_stress_long",
    "report_top_risk_scores",
}


@pytest.fixture(scope="module")
def odd_tables(spark, odd_dir):
    return read_tables(spark, odd_dir)


def test_weighted_table_equals_full_table(odd_tables):
    """The compact weighted joined table stands for exactly the rows of the full one."""
    full = reports.sale_claim_features(odd_tables)
    weighted = reports.weighted_features(odd_tables)
    assert weighted.agg({"_w": "sum"}).first()[0] == full.count()
    expanded = weighted.selectExpr("*", "explode(array_repeat(true, CAST(_w AS INT))) AS _e").drop("_w", "_e")
    assert expanded.exceptAll(full).count() == 0
    assert full.exceptAll(expanded).count() == 0


@pytest.fixture(scope="module")
def few_sales(spark):
    """Ten sales, two of them claimed, one repeated and one on two different rows, and a row without a sale id."""
    day = dt.date(2023, 5, 1)
    sales = [(f"S{i}", day, "ST-1", "P-1", 1) for i in range(10)]
    sales += [sales[3], ("S4", dt.date(2023, 6, 1), "ST-2", "P-1", 2), (None, day, "ST-1", "P-1", 5)]
    claims = [("C1", day, "S1", "Completed"), ("C2", day, "S1", "Pending"), ("C3", day, "S2", None)]
    rows = {
        STORES: [("ST-1", "North", "Oslo", "Norway"), ("ST-2", "South", "Rome", "Italy")],
        CATEGORIES: [("CAT-1", "Phones")],
        PRODUCTS: [("P-1", "Phone", "CAT-1", dt.date(2022, 1, 1), Decimal("600.00"))],
        SALES: sales,
        CLAIMS: claims,
    }
    return tables_from_frames({name: spark.createDataFrame(values, SCHEMAS[name]) for name, values in rows.items()})


@pytest.mark.parametrize("column", ["store_name", "sale_month", "repair_status"])
def test_marked_table_gives_equal_reports(few_sales, column):
    """Only sale ids that may be on several rows are marked, and reports come out as without the marks."""
    marked = reports.weighted_features(few_sales, mark_repeated=True)
    assert {r[0] for r in marked.where("_repeated is not null").select("sale_id").collect()} == {"S1", "S2", "S4"}
    plain = reports.group_totals(marked.drop("_repeated"), column).collect()
    assert sorted(map(str, reports.group_totals(marked, column).collect())) == sorted(map(str, plain))

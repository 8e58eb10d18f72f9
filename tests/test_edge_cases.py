"""A six-sale data set with hand-computed answers that separate the rules that change results.

It has a store, a product and a category with no sales, namesake stores,
prices on band edges, a month-end launch, sales before launch, gaps between
months and a sale with two claims. All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimscope.functions import STAGE_LABELS
from claimscope.operators import business, quality, reports, risk
from claimscope.tables import CATEGORIES, CLAIMS, PRODUCTS, SALES, SCHEMAS, STORES, tables_from_frames

D = dt.date


@pytest.fixture(scope="module")
def edge(spark):
    rows = {
        STORES: [("ST-1", "Central", "Lyon", "France"), ("ST-2", "Central", "Osaka", "Japan"), ("ST-3", "Harbour", "Nice", "France")],
        CATEGORIES: [("CAT-1", "Phones"), ("CAT-2", "Audio"), ("CAT-3", "Empty")],
        PRODUCTS: [
            ("P-1", "Alpha", "CAT-1", D(2022, 8, 31), Decimal("499.99")),
            ("P-2", "Beta", "CAT-2", D(2023, 1, 15), Decimal("500.00")),
            ("P-3", "Beta", "CAT-2", D(2020, 2, 29), Decimal("1500.00")),
            ("P-4", "Gamma", "CAT-1", D(2023, 6, 1), Decimal("1000.00")),
        ],
        SALES: [
            ("S-1", D(2023, 2, 27), "ST-1", "P-1", 2),
            ("S-2", D(2023, 2, 28), "ST-1", "P-1", 3),
            ("S-3", D(2022, 12, 20), "ST-2", "P-2", 1),
            ("S-4", D(2022, 11, 30), "ST-2", "P-2", 4),
            ("S-5", D(2023, 5, 10), "ST-2", "P-3", 5),
            ("S-6", D(2024, 1, 15), "ST-1", "P-2", 6),
        ],
        CLAIMS: [
            ("C-1", D(2023, 3, 29), "S-1", "Completed"),
            ("C-2", D(2023, 3, 30), "S-1", "Pending"),
            ("C-3", D(2022, 12, 19), "S-3", "Rejected"),
            ("C-4", D(2024, 5, 9), "S-5", "Completed"),
        ],
    }
    return tables_from_frames({name: spark.createDataFrame(r, SCHEMAS[name]) for name, r in rows.items()})


def _one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_frequency_and_row_rates(edge):
    a1 = _one(risk.risk_portfolio(edge))
    assert (a1.total_sales, a1.total_claims, a1.overall_claim_rate_pct) == (6, 4, 66.67)
    x4 = _one(reports.report_portfolio(edge))
    assert (x4.total_sales, x4.total_claims) == (6, 4)
    assert x4.overall_claim_rate_pct == pytest.approx(400 / 7)


def test_kpi_summary(edge):
    b0 = _one(business.kpi_summary(edge))
    assert b0.total_units_sold == 21
    assert b0.total_revenue == Decimal("15499.95")
    assert b0.most_recent_year == 2024
    assert b0.most_recent_yoy_revenue_growth_pct == -70.0


def test_units_fan_out_with_claims(edge):
    units = {r.country: r.total_units_sold for r in risk.risk_by_country(edge).collect()}
    assert units == {"France": 13, "Japan": 10}


def test_two_lifecycle_definitions(edge):
    exact = risk.stage_exact(F.col("sale_date"), F.col("launch_date"))
    joined = edge.sales.join(edge.products, "product_id").select("sale_id", exact.alias("s"), "sale_date", "launch_date")
    got = {r.sale_id: r.s for r in joined.collect()}
    assert got == {"S-1": "0-6 Months", "S-2": "6-12 Months", "S-3": None, "S-4": None, "S-5": "18+ Months", "S-6": "12-18 Months"}
    cal = {r.sale_id: r.lifecycle_stage for r in reports.sale_claim_features(edge).select("sale_id", "lifecycle_stage").distinct().collect()}
    assert cal == {"S-1": "6-12 Months", "S-2": "6-12 Months", "S-3": "0-6 Months", "S-4": None, "S-5": "18+ Months", "S-6": "12-18 Months"}


def test_incidence_differs_from_frequency(edge):
    incidence = {r.lifecycle_stage: r.warranty_claim_rate for r in business.lifecycle_claim_incidence(edge).collect()}
    frequency = {r.lifecycle_stage: r.claim_rate_pct for r in risk.risk_by_lifecycle(edge).collect()}
    assert incidence[STAGE_LABELS[0]] == 100.0
    assert frequency[STAGE_LABELS[0]] == 200.0


def test_price_bands(edge):
    b6 = {r.price_segment: r for r in business.price_segment_performance(edge).collect()}
    assert set(b6) == {"Under $500", "$500-$999", "$1,000-$1,499", "$1,500+"}
    assert b6["$1,000-$1,499"].warranty_claim_rate is None
    a6 = [r.price_segment for r in risk.risk_by_price_segment(edge).collect()]
    assert a6 == ["Under 500", "500-999", "1500+"]


def test_stores_by_id_and_by_name(edge):
    a4 = risk.risk_top_stores(edge, min_exposure=1).collect()
    assert sorted(r.store_id for r in a4) == ["ST-1", "ST-2"]
    x7 = reports.report_store_risk(edge).collect()
    assert x7 == [] or all(r.sales_exposure >= 100 for r in x7)
    by_name = reports.scored_report(reports.weighted_features(edge), "store_name", min_exposure=1).collect()
    assert [(r.store_name, r.sales_exposure) for r in by_name] == [("Central", 6)]


def test_dates_out_of_order(edge):
    assert [r.claim_id for r in quality.dq_claim_before_sale(edge).collect()] == ["C-3"]
    assert sorted(r.sale_id for r in quality.dq_sale_before_launch(edge).collect()) == ["S-3", "S-4"]

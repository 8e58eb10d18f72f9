"""Formulas reproduce known result values from given counts.

The joined tables here are synthetic: consecutive sale ids split into a
product or month and a claimed share, built with `spark.range`.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimscope.functions import pct, rounded_ratio
from claimscope.operators import reports


def _wide(spark, n_sales, claimed, groups):
    """Joined-table rows: one per sale id; `groups` is [(name, size, claims)] taken from the front."""
    ids = spark.range(n_sales)
    name = F.lit("rest")
    claim = F.lit(0)
    start = 0
    used_claims = 0
    for label, size, k in groups:
        in_group = (F.col("id") >= start) & (F.col("id") < start + size)
        name = F.when(in_group, F.lit(label)).otherwise(name)
        claim = F.when(in_group & (F.col("id") < start + k), F.lit(1)).otherwise(claim)
        start += size
        used_claims += k
    rest_claims = claimed - used_claims
    claim = F.when((F.col("id") >= start) & (F.col("id") < start + rest_claims), F.lit(1)).otherwise(claim)
    return ids.select(
        F.col("id").cast("string").alias("sale_id"),
        name.alias("product_name"),
        name.alias("sale_month"),
        claim.alias("has_claim"),
        F.lit(1).alias("quantity"),
    )


def test_portfolio_rate_and_risk_index(spark):
    wide = _wide(spark, 1_040_200, 30_000, [("A", 11_566, 381)])
    pw = reports.portfolio_rate(wide).first().pw
    assert pw == pytest.approx(2.8840607575466257, rel=1e-12)
    row = [r for r in reports.scored_report(wide, "product_name").collect() if r.product_name == "A"][0]
    assert row.claim_rate_pct == pytest.approx(3.294137990662286, rel=1e-12)
    assert row.difference_from_portfolio_pct_points == pytest.approx(0.41007723311566036, rel=1e-12)
    assert row.relative_risk_index == pytest.approx(44.1018951648062, rel=1e-12)


def test_negative_index(spark):
    wide = _wide(spark, 1_040_200, 30_000, [("Z", 13_686, 340)])
    row = [r for r in reports.scored_report(wide, "product_name").collect() if r.product_name == "Z"][0]
    assert row.relative_risk_index == pytest.approx(-46.767992737502816, rel=1e-12)


def test_monthly_change(spark):
    wide = _wide(spark, 17_997 + 16_822, 480 + 474, [("2020-01", 17_997, 480), ("2020-02", 16_822, 474)])
    rows = reports.report_monthly_trend(None, wide=wide).collect()
    feb = [r for r in rows if r.sale_month == "2020-02"][0]
    assert feb.month_over_month_change_pct == pytest.approx(5.647589466175269, rel=1e-12)


def test_stress_at_ten_percent(spark):
    wide = _wide(spark, 1_040_200, 30_000, [])
    first = reports.report_stress_long(None, wide=wide).orderBy("scenario_growth_pct").first()
    assert (first.scenario_growth_pct, first.adjusted_claims, first.new_claim_rate_pct, first.incremental_claims) == (
        10.0,
        33000.0,
        3.17,
        3000.0,
    )


@pytest.mark.parametrize(
    "num,den,places,expected",
    [(201 * 100, 20000, 2, 1.01), (201, 20000, 2, 0.01), (1, 8, 2, 0.13), (-1, 8, 2, -0.13), (15 * 11, 10, 0, 17.0), (0, 5, 2, 0.0), (5, 0, 2, None)],
)
def test_exact_half_away_from_zero(spark, num, den, places, expected):
    got = spark.range(1).select(rounded_ratio(F.lit(num), F.lit(den), places).alias("r")).first().r
    assert got == expected


def test_pct_on_exact_halves(spark):
    # 100 × 1 / 800 = 0.125 exactly: rounds up to 0.13, where a double computation could give 0.12.
    assert spark.range(1).select(pct(F.lit(1), F.lit(800)).alias("r")).first().r == 0.13

"""The jobs write what their queries return, and results without a stored statement hold their promises."""

from __future__ import annotations

import pytest

from claimscope.operators import models, quality, risk
from claimscope.plans import jobs
from claimscope.tables import read_tables
from tests.oracle import assert_matches_oracle

CONFLICTING_SALES = """
SELECT * FROM retail_sales WHERE sale_id IN (
    SELECT sale_id FROM (SELECT DISTINCT * FROM retail_sales) GROUP BY sale_id HAVING count(*) > 1
)
"""

CLAIMS_PER_MONTH = """
SELECT CAST(date_trunc('month', claim_date) AS DATE) AS claim_month, count(DISTINCT claim_id) AS claims_filed
FROM warranty_claims WHERE claim_date IS NOT NULL GROUP BY 1
"""


@pytest.fixture(scope="module")
def odd_tables(spark, odd_dir):
    return read_tables(spark, odd_dir)


def test_quarantine_holds_every_row_of_conflicting_sales(spark, odd_tables, odd_dir, scratch_dir):
    quality.deduplicate_sales(odd_tables, output=scratch_dir)
    quarantine = spark.read.parquet(f"{scratch_dir}/quarantine")
    assert quarantine.count() > 0
    assert_matches_oracle(quarantine, odd_dir, CONFLICTING_SALES)


def test_approximate_sales_are_close_to_the_exact_count(odd_tables):
    pairs = odd_tables.sales.where("sale_id IS NOT NULL").select("store_id", "sale_id").distinct()
    exact = {r["store_id"]: r["count"] for r in pairs.groupBy("store_id").count().collect()}
    found = {r.store_id: r.approx_sales_exposure for r in risk.approx_distinct_sales_by_store(odd_tables).collect()}
    assert set(exact) <= set(found)
    assert all(abs(found[store] - n) <= 0.05 * n for store, n in exact.items())


def test_claims_filed_per_month(odd_tables, odd_dir):
    assert_matches_oracle(models.monthly_claims_filed(odd_tables), odd_dir, CLAIMS_PER_MONTH)

"""Profiles and data-quality checks agree with DuckDB statements that state their results."""

from __future__ import annotations

import pytest

from claimscope.operators import quality
from claimscope.tables import read_tables
from tests.oracle import assert_matches_oracle

PROFILE_QUERIES = [
    "eda_table_counts",
    "eda_stores_by_country",
    "eda_stores_by_city",
    "eda_catalog_totals",
    "eda_products_by_category",
    "eda_price_stats",
    "eda_launches_by_year",
    "eda_sales_totals",
    "eda_sales_by_year",
    "eda_claim_total",
    "eda_claims_by_status",
    "eda_claim_status_share",
]

QUALITY_QUERIES = [
    "dq_duplicate_sales",
    "dq_duplicate_claims",
    "dq_sales_without_store",
    "dq_sales_without_product",
    "dq_claims_without_sale",
    "dq_invalid_quantity",
    "dq_invalid_price",
    "dq_claim_before_sale",
    "dq_sale_before_launch",
    "dq_store_missing_location",
    "dq_product_missing_category",
    "dq_sale_date_range",
    "dq_future_sales",
    "check_constraints",
]


@pytest.fixture(scope="module")
def odd_tables(spark, odd_dir):
    return read_tables(spark, odd_dir)


@pytest.mark.parametrize("name", QUALITY_QUERIES)
def test_checks_match_oracle(odd_tables, odd_dir, name):
    assert_matches_oracle(getattr(quality, name)(odd_tables), odd_dir, quality.oracle(name))


def test_checks_find_dirty_rows(odd_tables):
    """Every row check finds something on the dirty tables, so none passes by returning nothing."""
    for name in quality.ROW_CHECKS:
        if name == "dq_future_sales":
            continue
        assert quality.row_check(name, odd_tables).limit(1).count() == 1, name


def test_future_sales_as_of(odd_tables):
    early = quality.dq_future_sales(odd_tables, as_of="2020-01-01").count()
    late = quality.dq_future_sales(odd_tables, as_of="2100-01-01").count()
    assert early > late > 0

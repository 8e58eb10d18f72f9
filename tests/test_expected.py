"""Expected claims and cleaned tables agree with DuckDB statements that state their results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimscope.operators import cleaning, expected
from claimscope.tables import read_tables
from tests.oracle import assert_matches_oracle

EXPECTED = ["ultimate_claims_by_sale_month", "early_warning_claims", "store_claims_vs_product_mix", "claim_rate_by_months_since_launch"]


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
@pytest.mark.parametrize("name", EXPECTED)
def test_matches_oracle(spark, request, folder, name):
    folder = request.getfixturevalue(folder)
    assert_matches_oracle(getattr(expected, name)(spark, folder), folder, expected.oracle(name), ordered=True)


def test_expected_claims_sum_up_to_actual_ones(spark, sf0001):
    tables = read_tables(spark, sf0001)
    months = expected.ultimate_claims_by_sale_month(tables).collect()
    assert all(r.ultimate_claims >= r.reported_claims for r in months)
    assert months[0].ultimate_claims == months[0].reported_claims
    for table, claims in ((expected.early_warning_claims(tables), "claims"), (expected.store_claims_vs_product_mix(tables), "total_claims")):
        actual, foreseen = table.agg(F.sum(claims), F.sum("expected_claims")).first()
        assert foreseen == pytest.approx(actual)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_every_row_has_one_outcome(spark, request, scratch_dir, folder):
    folder = request.getfixturevalue(folder)
    tables = read_tables(spark, folder)
    counts = cleaning.clean_retail_tables(tables, output=scratch_dir)
    assert_matches_oracle(counts, folder, cleaning.oracle("clean_retail_tables"), ordered=True)
    found = {(r.table_name, r.outcome): r.row_count for r in counts.collect()}
    assert len(found) == 15
    for name, key in (("retail_sales", "sale_id"), ("warranty_claims", "claim_id")):
        source, clean = tables.table(name), spark.read.parquet(f"{scratch_dir}/{name}")
        assert sum(n for (table, _), n in found.items() if table == name) == source.count()
        assert clean.count() == clean.select(key).distinct().count()
        quarantine = spark.read.parquet(f"{scratch_dir}/{name}_quarantine").drop("outcome")
        assert quarantine.exceptAll(source).isEmpty()


def test_ids_are_repaired_only_where_one_parent_fits(spark):
    parents = spark.createDataFrame([("A-1",), ("a-2",), ("A-2",)], "store_id string")
    given = ["A-1", " a-1 ", "a-2", "A-2", "A-2 ", "A-3", "", None]
    rows = spark.createDataFrame([(g,) for g in given], "store_id string")
    found = {r.store_id: r._store_id for r in cleaning.repaired_ids(rows, "store_id", parents).collect()}
    assert found == {"A-1": "A-1", " a-1 ": "A-1", "a-2": "a-2", "A-2": "A-2", "A-2 ": None, "A-3": None, "": None, None: None}

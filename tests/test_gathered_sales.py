"""Analyses by sale id shuffle the sales once, unless an id is on a large share of the rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimscope.operators import business, quality, risk
from claimscope.plans import jobs
from claimscope.tables import SCHEMAS, TABLE_NAMES, tables_from_frames


def _tables(spark, sales, claims):
    rows = {
        "stores": [("S1", "One", "Rome", "Italy"), ("S2", "Two", "Oslo", "Norway")],
        "categories": [("C1", "Phones")],
        "products": [("P1", "Phone", "C1", None, None)],
        "retail_sales": sales,
        "warranty_claims": claims,
    }
    return tables_from_frames({name: spark.createDataFrame(rows[name], SCHEMAS[name]) for name in TABLE_NAMES})


SALES = [(f"A{i}", None, "S1" if i % 4 else "S2", "P1", 2) for i in range(400)]
# Made up: a repeated row, an id in two stores, a row without an id, and a sale with three claim rows.
SALES += [SALES[1], ("A2", None, "S2", "P1", 5), (None, None, "S1", "P1", 7)]
CLAIMS = [("X1", None, "A1", None), ("X1", None, "A1", None), ("X2", None, "A1", None), ("X3", None, "A2", None), ("X4", None, "B", None)]


def _countries(tables):
    columns = "country", "sales_exposure", "total_units_sold", "total_claims"
    return {tuple(r) for r in risk.risk_by_country(tables).select(*columns).collect()}


def test_gathered_sales_count_as_others_do(spark):
    tables = _tables(spark, SALES, CLAIMS)
    assert tables.by_sale_id().gathered
    # Units: each row counts once for each of its sale's claim rows.
    expected = {("Italy", 300, 301 * 2 + 7 + 2 * 2 * 2, 3), ("Norway", 101, 100 * 2 + 5, 1)}
    assert _countries(tables) == expected
    tables = _tables(spark, SALES, CLAIMS)
    tables._gathered = tables
    assert _countries(tables) == expected


@pytest.mark.parametrize("crowded", ["sales", "claims"])
def test_sales_with_a_crowded_id_are_not_gathered(spark, crowded):
    sales = SALES + [("A1", None, "S1", "P1", 1)] * (200 if crowded == "sales" else 0)
    claims = CLAIMS + [(f"Y{i}", None, "A1", None) for i in range(200 if crowded == "claims" else 0)]
    assert not _tables(spark, sales, claims).by_sale_id().gathered


@pytest.mark.parametrize("fn", [risk.risk_portfolio, business.top_claim_rate_products, quality.dq_duplicate_sales])
def test_sales_are_shuffled_once(spark, fn):
    """No other shuffle sorts out the sales by id, and nothing is summed before the one there is."""
    tables = _tables(spark, SALES, CLAIMS)
    tables.sales = tables.sales.withColumn("quantity", F.col("quantity") + 0)
    plan = fn(tables)._jdf.queryExecution().executedPlan().toString().splitlines()
    gathering = [i for i, line in enumerate(plan) if "REPARTITION_BY" in line]
    assert len(gathering) == 1
    assert not any("Aggregate" in line for line in plan[gathering[0] : gathering[0] + 3])


def test_a_job_reads_the_sales_once_for_all_its_analyses_by_id(spark, scratch_dir):
    tables = _tables(spark, SALES, CLAIMS)
    read = spark.sparkContext.accumulator(0)

    def count(sale_id):
        read.add(1)
        return sale_id

    tables.sales = tables.sales.withColumn("sale_id", F.udf(count)("sale_id"))
    jobs.risk_sql_job(tables, output=scratch_dir)
    # Once to see whether an id is on many rows, and once to keep them.
    assert read.value == 2 * len(SALES)

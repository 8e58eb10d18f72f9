"""One sale id carrying most of the claims and many repeated sales rows.

Adaptive execution is told to treat small partitions as skewed, so the joins
on sale_id are split at run time; results must still equal the DuckDB
statements. The hot rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from claimscope.operators import business, risk
from claimscope.tables import CLAIMS, SALES, TABLE_NAMES, read_tables
from tests.oracle import assert_matches_oracle

HOT_CLAIMS = 20_000
HOT_SALE_COPIES = 3000

SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4096",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture(scope="module")
def hot_dir(sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("hot"))
    for name in TABLE_NAMES:
        table = pq.read_table(os.path.join(sf0001, f"{name}.parquet"))
        if name == SALES:
            hot = table.slice(0, 1)
            table = pa.concat_tables([table, *[hot] * HOT_SALE_COPIES])
        elif name == CLAIMS:
            sale = pq.read_table(os.path.join(sf0001, f"{SALES}.parquet")).column("sale_id")[0].as_py()
            ids = [f"HOT-{i // 2 if i % 10 == 0 else i}" for i in range(HOT_CLAIMS)]
            days = [dt.date(2023, 1, 1) + dt.timedelta(days=i % 900) for i in range(HOT_CLAIMS)]
            extra = pa.table(
                {
                    "claim_id": ids,
                    "claim_date": days,
                    "sale_id": [sale] * HOT_CLAIMS,
                    "repair_status": ["Completed"] * HOT_CLAIMS,
                },
                schema=table.schema,
            )
            table = pa.concat_tables([table, extra])
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.fixture()
def skew_settings(spark):
    saved = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    for k, v in SKEW_SETTINGS.items():
        spark.conf.set(k, v)
    yield
    for k, v in saved.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("query", [risk.risk_by_category, risk.segment_risk_cube])
def test_hot_sale_join_is_split(spark, hot_dir, skew_settings, query):
    df = query(read_tables(spark, hot_dir))
    df.collect()
    assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def null_sale_dir(sf0001, tmp_path_factory):
    """sf0.001 plus sales rows without a sale id (made up for the test)."""
    folder = str(tmp_path_factory.mktemp("null_sale"))
    for name in TABLE_NAMES:
        table = pq.read_table(os.path.join(sf0001, f"{name}.parquet"))
        if name == SALES:
            first = table.slice(0, 3).to_pylist()
            for row in first:
                row["sale_id"] = None
            table = pa.concat_tables([table, pa.Table.from_pylist(first, schema=table.schema)])
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    return folder


def test_hot_sale_repair_status(spark, hot_dir, skew_settings):
    df = business.repair_status_by_category(read_tables(spark, hot_dir))
    assert_matches_oracle(df, hot_dir, business.oracle("repair_status_by_category"), ordered=True)

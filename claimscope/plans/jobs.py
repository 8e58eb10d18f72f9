"""Jobs that run a family of analyses together and write every result.

Each job writes its results as Parquet tables under an output folder (by
default a new run folder under the cluster's checkpoint folder) and returns a
small DataFrame of row counts read back from what was written. Results are
written from a few driver threads at once so their Spark jobs share the
cluster; shared inputs such as the portfolio benchmark or the joined
sale-claim table are written once and read back, which cuts their lineage.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.operators import business, profiles, quality, reports, risk
from claimscope.operators.base import reads_tables, sql_text
from claimscope.operators.exposure import portfolio
from claimscope.storage import delete_own_folder, run_folder, write_table
from claimscope.tables import RetailTables

PROFILE_QUERIES = (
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
)

BUSINESS_QUERIES = (
    "kpi_summary",
    "store_rank_by_country",
    "store_yoy_growth",
    "stores_above_company_rate",
    "category_revenue_share",
    "top_products_by_country",
    "price_segment_performance",
    "store_monthly_trend",
    "best_worst_months",
    "seasonal_months",
    "claim_timing_shares",
    "top_claim_rate_products",
    "category_claim_rates",
    "lifecycle_sales",
    "lifecycle_claim_incidence",
)

RISK_QUERIES = (
    "risk_portfolio",
    "risk_by_category",
    "risk_top_products",
    "risk_top_stores",
    "risk_by_country",
    "risk_by_price_segment",
    "risk_claim_timing",
    "risk_by_lifecycle",
    "risk_monthly_trend",
    "risk_composite_score",
    "risk_stress_wide",
)

# Analyses that compare with the portfolio benchmark and accept a precomputed one.
USES_BENCHMARK = {
    "stores_above_company_rate",
    "risk_portfolio",
    "risk_by_category",
    "risk_top_products",
    "risk_top_stores",
    "risk_by_country",
    "risk_composite_score",
    "risk_stress_wide",
}

WRITERS = 4


def oracle(name: str) -> str:
    """DuckDB statement that states what job `name` of this module reports."""
    return sql_text(__name__.rsplit(".", 1)[0], name)


def write_results(
    spark: SparkSession, results: Mapping[str, Callable[[], DataFrame]], output: str, name_col: str, count_col: str
) -> DataFrame:
    """Write each result under `<output>/<name>` and return its name with the row count read back."""

    def write(item):
        name, build = item
        build().write.mode("overwrite").parquet(f"{output}/{name}")
        return name

    with ThreadPoolExecutor(max_workers=WRITERS) as pool:
        written = list(pool.map(write, results.items()))
    counts = [
        spark.read.parquet(f"{output}/{name}")
        .agg(F.count(F.lit(1)).alias(count_col))
        .select(F.lit(name).alias(name_col), count_col)
        for name in written
    ]
    return reduce(DataFrame.unionByName, counts)


def _write_analyses(module: ModuleType, names: Sequence[str], tables: RetailTables, output: str) -> DataFrame:
    """Write the analyses `names` of `module`, which share the portfolio benchmark and the sales gathered by sale id."""
    with tables.kept_by_sale_id() as kept:
        bench = write_table(portfolio(kept), f"{output}/_portfolio_benchmark")

        def build(name: str) -> DataFrame:
            fn = getattr(module, name)
            return fn(kept, benchmark=bench) if name in USES_BENCHMARK else fn(kept)

        results = {name: (lambda n=name: build(n)) for name in names}
        return write_results(tables.spark, results, output, "query_name", "row_count")


@reads_tables
def eda_profile_job(tables: RetailTables, *, output: str | None = None) -> DataFrame:
    """Run the twelve exploratory profiles and write each under its name."""
    out = output or run_folder(tables.spark, "eda_profile_job")
    results = {name: (lambda n=name: getattr(profiles, n)(tables)) for name in PROFILE_QUERIES}
    return write_results(tables.spark, results, out, "query_name", "row_count")


@reads_tables
def business_report_job(tables: RetailTables, *, output: str | None = None) -> DataFrame:
    """Run the fifteen business analyses with one shared portfolio benchmark and write each."""
    out = output or run_folder(tables.spark, "business_report_job")
    return _write_analyses(business, BUSINESS_QUERIES, tables, out)


@reads_tables
def risk_sql_job(tables: RetailTables, *, output: str | None = None) -> DataFrame:
    """Run the eleven exposure-based risk analyses against one portfolio benchmark computed once."""
    out = output or run_folder(tables.spark, "risk_sql_job")
    return _write_analyses(risk, RISK_QUERIES, tables, out)


@reads_tables
def data_quality_audit(tables: RetailTables, *, output: str | None = None, as_of=None) -> DataFrame:
    """Run every row check, write each one's offending rows and the sale date range, report counts per check.

    Nothing is removed from or changed in the source tables.
    """
    out = output or run_folder(tables.spark, "data_quality_audit")
    results = {name: (lambda n=name: quality.row_check(n, tables, as_of=as_of)) for name in quality.ROW_CHECKS}
    results_with_range = dict(results)
    results_with_range["dq_sale_date_range"] = lambda: quality.dq_sale_date_range(tables)
    written = write_results(tables.spark, results_with_range, out, "check_name", "violations")
    return written.where(F.col("check_name") != "dq_sale_date_range")


def actuarial_report_job(spark: SparkSession, csv_folder: str, output: str) -> DataFrame:
    """From report-style CSV exports, build the joined sale-claim table once and write the eleven report CSVs.

    Each report is written as `<output>/<file>.csv` with a header row, no
    index column and an empty field for null. Returns each file's data rows.
    """
    from claimscope.sources.csv import load_named_csv

    tables = load_named_csv(spark, csv_folder)
    joined_path = run_folder(spark, "joined-sale-claims")
    wide = write_table(reports.weighted_features(tables, mark_repeated=True), joined_path)
    names = []
    for file_name, fn in reports.REPORT_FILES:
        _write_single_csv(spark, fn(tables, wide=wide), f"{output}/{file_name}.csv")
        names.append(file_name)
    delete_own_folder(spark, joined_path)
    counts = [
        spark.read.options(header="true").csv(f"{output}/{n}.csv")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(f"{n}.csv").alias("report_file"), "row_count")
        for n in names
    ]
    return reduce(DataFrame.unionByName, counts)


def _write_single_csv(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Write a small, ordered result as one CSV file at `path`, over an earlier one."""
    from claimscope.sources.csv import CSV_OPTIONS

    parts = run_folder(spark, "report-csv")
    df.coalesce(1).write.options(**CSV_OPTIONS, nullValue="").csv(parts)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    source, target = (jvm.org.apache.hadoop.fs.Path(p) for p in (parts, path))
    files = source.getFileSystem(conf)
    part = [s.getPath() for s in files.listStatus(source) if s.getPath().getName().startswith("part-")][0]
    jvm.org.apache.hadoop.fs.FileUtil.copy(files, part, target.getFileSystem(conf), target, False, True, conf)
    delete_own_folder(spark, parts)

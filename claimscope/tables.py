"""The five retail tables, their declared schemas and how to read them.

Sales are the exposure and warranty claims the events. Stores, categories and
products are small dimension tables; retail_sales and warranty_claims grow with
the business. Every id is text and is compared as exact text everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STORES = "stores"
CATEGORIES = "categories"
PRODUCTS = "products"
SALES = "retail_sales"
CLAIMS = "warranty_claims"

TABLE_NAMES = (STORES, CATEGORIES, PRODUCTS, SALES, CLAIMS)
DIMENSIONS = (STORES, CATEGORIES, PRODUCTS)

SCHEMAS: dict[str, T.StructType] = {
    STORES: T.StructType(
        [
            T.StructField("store_id", T.StringType()),
            T.StructField("store_name", T.StringType()),
            T.StructField("city", T.StringType()),
            T.StructField("country", T.StringType()),
        ]
    ),
    CATEGORIES: T.StructType(
        [
            T.StructField("category_id", T.StringType()),
            T.StructField("category_name", T.StringType()),
        ]
    ),
    PRODUCTS: T.StructType(
        [
            T.StructField("product_id", T.StringType()),
            T.StructField("product_name", T.StringType()),
            T.StructField("category_id", T.StringType()),
            T.StructField("launch_date", T.DateType()),
            T.StructField("price", T.DecimalType(10, 2)),
        ]
    ),
    SALES: T.StructType(
        [
            T.StructField("sale_id", T.StringType()),
            T.StructField("sale_date", T.DateType()),
            T.StructField("store_id", T.StringType()),
            T.StructField("product_id", T.StringType()),
            T.StructField("quantity", T.IntegerType()),
        ]
    ),
    CLAIMS: T.StructType(
        [
            T.StructField("claim_id", T.StringType()),
            T.StructField("claim_date", T.DateType()),
            T.StructField("sale_id", T.StringType()),
            T.StructField("repair_status", T.StringType()),
        ]
    ),
}

# Primary key (first column) of each table and the declared references.
PRIMARY_KEYS = {name: SCHEMAS[name].fieldNames()[0] for name in TABLE_NAMES}
FOREIGN_KEYS = (
    (PRODUCTS, "category_id", CATEGORIES, "category_id"),
    (SALES, "store_id", STORES, "store_id"),
    (SALES, "product_id", PRODUCTS, "product_id"),
    (CLAIMS, "sale_id", SALES, "sale_id"),
)

# Dimension tables are broadcast only when they stay below this many rows.
DIMENSION_ROW_LIMIT = 1_000_000

# Sales are gathered by sale id only if no id is on more than this share of the rows.
CROWDED_SHARE = 0.01
ID_BUCKETS = 4096
# How many sales rows are gathered in one partition, so that a task can sum them up and sort them in memory.
GATHERED_ROWS = 1_000_000


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of table `name` in order, cast to their declared types."""
    schema = SCHEMAS[name]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass
class RetailTables:
    """The five input tables as DataFrames.

    Dimension tables are handed out through `dim()`, which broadcasts a table
    only after checking that it holds at most `DIMENSION_ROW_LIMIT` rows; a
    larger table is joined with a shuffle instead.
    """

    stores: DataFrame
    categories: DataFrame
    products: DataFrame
    sales: DataFrame
    claims: DataFrame
    sales_by_year: DataFrame | None = None
    gathered: bool = False
    _small: dict = field(default_factory=dict, repr=False)
    _gathered: RetailTables | None = field(default=None, repr=False)

    def table(self, name: str) -> DataFrame:
        return {
            STORES: self.stores,
            CATEGORIES: self.categories,
            PRODUCTS: self.products,
            SALES: self.sales,
            CLAIMS: self.claims,
        }[name]

    def dim(self, name: str) -> DataFrame:
        """Dimension table `name`, broadcast if its row count is proven small."""
        if not self._small:
            self._check_dimensions()
        return self._small[name]

    def _check_dimensions(self) -> None:
        """Count the rows of all three dimension tables in one small job."""
        counts = None
        for name in DIMENSIONS:
            c = self.table(name).agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("t"), "n")
            counts = c if counts is None else counts.unionByName(c)
        rows = {r.t: r.n for r in counts.collect()}
        # Assigned as a whole, as jobs ask for dimensions from several threads.
        self._small = {
            name: F.broadcast(self.table(name)) if rows[name] <= DIMENSION_ROW_LIMIT else self.table(name)
            for name in DIMENSIONS
        }

    def by_sale_id(self) -> RetailTables:
        """These tables with all sales rows of an id in one partition, for analyses that group or join by sale id.

        Such groups and joins then share one shuffle of the columns in use, and no task
        sums up rows by ids that hardly repeat before it. If an id may be on a large share
        of the sales or claims, the sales stay as they are: there, summing before the shuffle is what
        keeps its rows from meeting in one task.
        """
        if self._gathered is None:
            bucket = F.pmod(F.xxhash64("sale_id"), F.lit(ID_BUCKETS)).alias("bucket")
            ids = [t.select(F.lit(i).alias("t"), bucket) for i, t in enumerate((self.sales, self.claims.where("sale_id is not null")))]
            rows = ids[0].unionByName(ids[1]).groupBy("t", "bucket").agg(F.count(F.lit(1)).alias("n"))
            most = rows.groupBy("t").agg(F.max("n").alias("most"), F.sum("n").alias("total")).collect()
            crowded = any(r.most > max(CROWDED_SHARE * r.total, 100) for r in most)
            self._gathered = self if crowded else self._gather(sum(r.total for r in most) // GATHERED_ROWS)
            self._gathered._gathered = self._gathered
        return self._gathered

    def _gather(self, least: int) -> RetailTables:
        if least <= self.spark.sparkContext.defaultParallelism:
            sales = self.sales.repartition("sale_id")
        else:
            # A fixed number isn't merged into fewer partitions, and at least the usual one is met by the claims' shuffle.
            usual = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            sales = self.sales.repartition(max(least, usual), "sale_id")
        return replace(self, sales=sales, gathered=True)

    @contextmanager
    def kept_by_sale_id(self) -> Iterator[RetailTables]:
        """These tables with the sales of `by_sale_id` kept on the executors' disks, for jobs with many analyses.

        All analyses then share one shuffle of the sales. If an id is on a large share of the
        rows, nothing is kept.
        """
        by_id = self.by_sale_id()
        if not by_id.gathered:
            yield self
            return
        sales = by_id.sales.persist(StorageLevel.DISK_ONLY)
        try:
            # Stored before its first use, so that each analysis finds the sales in their partitions.
            sales.count()
            kept = replace(by_id, sales=sales)
            kept._gathered = kept
            yield replace(self, _gathered=kept)
        finally:
            sales.unpersist()

    def sales_since(self, day: str) -> DataFrame:
        """Sales dated `day` (yyyy-mm-dd) or later. Reads only those years if the table is stored by year."""
        recent = F.col("sale_date") >= F.lit(day).cast("date")
        if self.sales_by_year is None:
            return self.sales.where(recent)
        return self.sales_by_year.where((F.col("year") >= int(day[:4])) & recent).select(*self.sales.columns)

    @property
    def spark(self) -> SparkSession:
        return self.sales.sparkSession


def read_tables(spark: SparkSession, folder: str) -> RetailTables:
    """Read the five tables from `<folder>/<table>.parquet`."""
    frames = {name: spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet") for name in TABLE_NAMES}
    return RetailTables(
        stores=frames[STORES],
        categories=frames[CATEGORIES],
        products=frames[PRODUCTS],
        sales=frames[SALES],
        claims=frames[CLAIMS],
    )


def tables_from_frames(frames: dict[str, DataFrame]) -> RetailTables:
    """Build `RetailTables` from DataFrames keyed by table name."""
    conformed = {name: conform(frames[name], name) for name in TABLE_NAMES}
    return RetailTables(
        stores=conformed[STORES],
        categories=conformed[CATEGORIES],
        products=conformed[PRODUCTS],
        sales=conformed[SALES],
        claims=conformed[CLAIMS],
    )

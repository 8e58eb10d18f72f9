"""Where jobs write: run folders under the cluster's shared checkpoint folder.

Jobs that write tables take an output folder argument. When none is given,
they write to a fresh folder under `spark.checkpoint.dir`, the shared folder
the cluster names for checkpoints and intermediate tables. A session without
that setting uses its warehouse folder, which executors share as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate tables of this session."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (configured or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job `name`."""
    return f"{shared_folder(spark)}/claimscope/{name}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, *, partition_by: tuple[str, ...] = (), mode: str = "overwrite") -> DataFrame:
    """Write `df` as Parquet to `path` and return the table read back (lineage cut at the write)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created (for example a staging folder), through the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        fs.delete(hpath, True)

"""Calling conventions shared by the operators.

Every analysis is a function of `RetailTables` plus keyword parameters that
returns a DataFrame. `reads_tables` lets the same function also be called as
`fn(spark, folder, **params)`, reading the five tables from a folder of
Parquet files, which is how the command line and schedulers call it.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.tables import RetailTables, read_tables


def reads_tables(fn):
    """Accept either `fn(tables, **params)` or `fn(spark, folder, **params)`."""

    @functools.wraps(fn)
    def wrapper(source, *args, **params):
        if isinstance(source, SparkSession):
            folder, *rest = args
            return fn(read_tables(source, folder), *rest, **params)
        return fn(source, *args, **params)

    return wrapper


def sql_text(package: str, name: str) -> str:
    """Text of the DuckDB statement `<name>.sql` stored beside a query's code."""
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on `keys` where null matches null, keeping one copy of each key column."""
    if not keys:
        return left.crossJoin(right)
    r = right.select([F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(r, cond, how)
    return joined.drop(*[f"_r_{k}" for k in keys])


def ordered(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Sort rows for presentation (a range-partitioned sort of a small result)."""
    return df.orderBy(*cols)


def left_join_splittable(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """`left.join(right, key, "left")`, planned so a hot key on either side can be split.

    Adaptive execution splits a skewed key of a shuffled join into several
    tasks, but in a left outer join only the left side may be split. Here the
    matched rows come from an inner join (either side splittable), and the
    unmatched left rows from an anti join against the right side's distinct
    keys (one row per key after map-side combining), padded with nulls.
    """
    keyed = right.where(F.col(key).isNotNull())
    # Null-safe, so that no inferred filter on the key keeps the two uses of `left` from sharing their shuffle.
    matched = null_safe_join(left, keyed, [key])
    padding = [F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields if f.name != key]
    unmatched = null_safe_join(left, keyed.select(key).distinct(), [key], "left_anti").select("*", *padding)
    return matched.unionByName(unmatched)

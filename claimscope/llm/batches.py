"""Run a Python function over a text column in small Arrow slices."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_ROWS = 256


def unused_name(df: DataFrame, name: str) -> str:
    """`name`, or if `df` has such a column, the next name that it doesn't have."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def add_columns(
    df: DataFrame,
    source: str,
    added: T.StructType,
    start: Callable[[], Callable[[list], list[pa.Array]]],
    keep: list[str] | None = None,
) -> DataFrame:
    """`df` with the columns of `added`, computed from column `source`.

    `start` is called once per task and returns the function that turns a list
    of values (None for null) into one Arrow array per added column. A column
    of `df` that has the name of an added one is replaced. `keep` limits the
    columns carried over; by default all are. Rows pass through in slices, so a
    task never holds more than a few hundred texts as Python objects.
    """
    names = [f.name for f in added.fields]
    kept = [c for c in (df.columns if keep is None else keep) if c not in names]
    schema = T.StructType([df.schema[c] for c in kept] + added.fields)
    read = df.select(*dict.fromkeys([*kept, source]))

    def run(batches):
        compute = start()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                new = compute(part.column(source).to_pylist())
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *new], names=[*kept, *names])

    return read.mapInArrow(run, schema)

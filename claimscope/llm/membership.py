"""Tell rows that can't meet a table of keys from the others, before a join shuffles their texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscope.llm.batches import unused_name

# The bits that keys are marked in: 4 MB, sent to every executor.
BITS = 1 << 25


def split_by_keys(rows: DataFrame, key: str | Column, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """`rows` in two parts: where `key` may be in the only column of `keys`, and where it surely isn't.

    The first part has all rows whose key is in `keys`, and a few others whose hash has the same bit.
    """
    bucket, bitmap = unused_name(rows, "bucket"), unused_name(rows, "bitmap")
    place = lambda column: F.pmod(F.xxhash64(column), F.lit(BITS)) + 1
    known = place(keys.columns[0])
    marks = keys.groupBy(F.bitmap_bucket_number(known).alias(bucket)).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(known)).alias(bitmap)
    )
    bit = F.bitmap_bit_position(place(key)).cast("int")
    byte = F.conv(F.hex(F.substring(bitmap, F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    marked = F.coalesce(F.getbit(byte, bit % 8) == 1, F.lit(False))
    joined = rows.withColumn(bucket, F.bitmap_bucket_number(place(key))).join(F.broadcast(marks), bucket, "left")
    return joined.where(marked).select(*rows.columns), joined.where(~marked).select(*rows.columns)

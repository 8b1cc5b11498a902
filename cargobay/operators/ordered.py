"""Ordered per-key lookbacks that stay balanced when one key is hot.

``last_before`` gives each row the last non-NULL value of a column among the
earlier rows of the same key. A plain ``Window.partitionBy(key)`` would put
every row of a hot key into one task. Here the rows are cut into chunks (a
column that grows with the order, such as the hour of a timestamp): the
window runs per (key, chunk), and the last value of each chunk is carried to
later chunks through a per-(key, chunk) summary whose own window holds one
row per chunk. The answer is the same as the plain window; the largest task
holds one key's rows of one chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_before(df: DataFrame, keys: list[str], order: list[str], value: Column, chunk: Column, out: str
                ) -> DataFrame:
    """``df`` with column ``out``: the last non-NULL ``value`` of an earlier row of the same key.

    ``chunk`` must never decrease along ``order`` within a key. To get the
    immediately preceding row, pass a ``value`` that is never NULL (for
    example a struct of the wanted columns).
    """
    # Group columns that are never NULL (NULL keys form their own group, as in a
    # plain window), so the carry join is an equi-join whose partitioning the
    # inner window reuses.
    groups = []
    rows = df.withColumn("_v", value).withColumn("_chunk", chunk)
    for i, k in enumerate(keys):
        rows = rows.withColumn(f"_g{i}", F.coalesce(F.col(k).cast("string"), F.lit(""))).withColumn(
            f"_n{i}", F.col(k).isNull())
        groups += [f"_g{i}", f"_n{i}"]
    ordered = F.when(F.col("_v").isNotNull(), F.struct(*order))
    per_chunk = rows.groupBy(*groups, "_chunk").agg(F.max_by("_v", ordered).alias("_last"))
    across = Window.partitionBy(*groups).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_chunk.select(*groups, "_chunk", F.last("_last", ignorenulls=True).over(across).alias("_carry"))
    joined = rows.join(carried, [*groups, "_chunk"], "left")
    inner = Window.partitionBy(*groups, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    joined = joined.withColumn("_in", F.last("_v", ignorenulls=True).over(inner))
    return joined.withColumn(out, F.coalesce("_in", "_carry")).drop("_v", "_chunk", "_in", "_carry", *groups)


def hour_chunk(ts: str) -> Column:
    """Chunk rows by the UTC hour of a timestamp column."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(3_600_000_000)).cast("long")


def day_chunk(ts: str) -> Column:
    """Chunk rows by the UTC day of a timestamp column."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("long")

"""Joins that stay even when a few keys hold many rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARES = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` left-joined to ``groups``, which has one row per ``key`` and the number of its rows in ``size``.

    Keys with more than a thousandth of all grouped rows, of which there are
    under a thousand, are broadcast. Their rows take no part in the shuffle by
    key: a key of their own spreads them. ``groups`` must be a stored table;
    null keys match nothing. ``size`` is not returned.
    """
    total = groups.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    large = F.col(size) * SHARES > total
    added = [c for c in groups.columns if c not in (key, size)]

    def side(of: DataFrame, name: str) -> DataFrame:
        return of.select(F.col(key).alias(f"__{name}_key"), F.struct(F.lit(1).alias("__found"), *added).alias(f"__{name}"))

    found = rows.join(F.broadcast(side(groups.where(large), "large")), F.col(key) == F.col("__large_key"), "left")
    spread = F.concat(F.lit("row "), F.monotonically_increasing_id().cast("string"))
    alone = F.col("__large_key").isNotNull() | F.col(key).isNull()
    found = found.withColumn("__spread", F.when(alone, spread).otherwise(F.col(key).cast("string")))
    small = side(groups.where(~large), "small").withColumn("__small_key", F.col("__small_key").cast("string"))
    found = found.join(small, F.col("__spread") == F.col("__small_key"), "left")
    return found.select(*[F.col(f"`{c}`") for c in rows.columns],
                        *[F.coalesce(f"__large.{c}", f"__small.{c}").alias(c) for c in added])

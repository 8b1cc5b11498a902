"""Bounded samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASHES = 1 << 40
# Each level holds the share 2^(-1/4) of the rows of the level before it.
LEVELS_PER_HALF = 4


def bounded_sample(rows: DataFrame, limit: int, key: str) -> DataFrame:
    """At most ``limit`` rows, chosen by the hash of ``key``; all of them if there are no more.

    One count of the rows per level of hashes, at most 161 numbers, tells from
    which level on they fit. The sample spreads over the whole table, does not
    depend on its layout, and holds at least about four fifths of ``limit``.
    Rows with equal keys are in the sample together or not at all, so it can
    be smaller where very many rows share a key.
    """
    share = (F.pmod(F.xxhash64(F.col(key)), F.lit(HASHES)) + 1) / HASHES
    level = F.floor(-LEVELS_PER_HALF * F.log2(share)).cast("int")
    counts = {r.level: r.n for r in rows.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("n")).collect()}
    first = max(counts, default=0) + 1
    held = 0
    while first > 0 and held + counts.get(first - 1, 0) <= limit:
        first -= 1
        held += counts.get(first, 0)
    return rows if first == 0 else rows.where(level >= first)

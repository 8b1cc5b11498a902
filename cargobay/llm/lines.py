"""Removing passages of lines that repeat across or within documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargobay.llm.store import stored

WINDOW_LINES = 3


def _keys(id_col: str, text_col: str) -> dict:
    return {"__id": F.col(id_col).cast("long"), "__hash": F.xxhash64(F.col(text_col).cast("string"))}


def repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     lines: int = WINDOW_LINES) -> DataFrame:
    """Rows ``(__id, __hash, at)``: windows of consecutive lines that occur earlier as well.

    Windows overlap: one begins at every line. Lines compare without spaces,
    tabs and carriage returns at their ends; windows of blank lines do not
    count. Occurrences are ordered by document id (null last), then text hash,
    then line number, and all but the first are returned. Rows equal in id and
    text count as one.
    """
    text = F.split(F.col(text_col).cast("string"), "\n", -1)
    parts = docs.select(*[c.alias(n) for n, c in _keys(id_col, text_col).items()],
                        F.transform(text, lambda x: F.btrim(x, F.lit(" \t\r"))).alias("lines"))
    hashes = F.transform(
        F.sequence(F.lit(0), F.size("lines") - lines),
        lambda i: F.when(F.exists(F.slice("lines", i + 1, lines), lambda x: x != ""),
                         F.xxhash64(*[F.get("lines", i + k) for k in range(lines)])))
    windows = parts.where(F.size("lines") >= lines).select(
        "__id", "__hash", F.posexplode(hashes).alias("at", "window")).where("window IS NOT NULL")
    windows = stored(windows, "line-windows")
    place = F.struct(F.col("__id").isNull().alias("no_id"), "__id", "__hash", "at")
    first = windows.groupBy("window").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1")
    return windows.join(first, "window").where(~place.eqNullSafe(F.col("first"))).select("__id", "__hash", "at")


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                lines: int = WINDOW_LINES) -> DataFrame:
    """``docs`` without the lines covered by a later occurrence of a window.

    Positions covered by overlapping windows merge, and what lies between them
    stays, joined as before. Adds ``n_lines`` and ``n_removed``. Null texts,
    texts of fewer lines than a window and rows without repeated windows stay
    as they are; a text whose lines all repeat becomes empty.
    """
    own = Window.partitionBy("__id", "__hash").orderBy("at")
    cover = repeated_windows(docs, id_col, text_col, lines).distinct()
    gap_from = F.coalesce(F.lag("at").over(own) + lines, F.lit(0))
    gaps = cover.select("__id", "__hash", "at", gap_from.alias("from")).groupBy("__id", "__hash").agg(
        F.array_sort(F.collect_list(F.when(F.col("at") > F.col("from"), F.struct(
            F.col("from"), (F.col("at") - F.col("from")).alias("n"))))).alias("__gaps"),
        (F.max("at") + lines).alias("__tail"))
    gaps = gaps.withColumnsRenamed({"__id": "__gap_id", "__hash": "__gap_hash"})
    marked = docs.withColumns(_keys(id_col, text_col))
    joined = marked.join(gaps, marked["__id"].eqNullSafe(gaps["__gap_id"])
                         & (marked["__hash"] == gaps["__gap_hash"]), "left")
    split = F.split(F.col(text_col).cast("string"), "\n", -1)
    between = F.flatten(F.transform("__gaps", lambda g: F.slice(split, g["from"] + 1, g["n"])))
    kept = F.concat(between, F.slice(split, F.col("__tail") + 1, F.size(split) - F.col("__tail")))
    changed = F.col("__tail").isNotNull()
    n_lines = F.coalesce(F.when(F.col(text_col).isNotNull(), F.size(split)), F.lit(0))
    return joined.withColumn("__kept", F.when(changed, kept)).select(
        *[F.when(changed, F.array_join("__kept", "\n")).otherwise(F.col(f"`{c}`")).alias(c) if c == text_col
          else F.col(f"`{c}`") for c in docs.columns if c not in ("n_lines", "n_removed")],
        n_lines.alias("n_lines"),
        F.when(changed, n_lines - F.size("__kept")).otherwise(0).alias("n_removed"))

"""Table-level jobs: exact row counts and distinct-key estimates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargobay.sources.tables import read_table

INPUT_TABLES = ["access_log", "app_log", "metric_points", "object_listing", "object_events", "blob_events",
                "upload_files", "user_versions", "user_mutations", "messages", "api_calls"]
# Collections and their key columns.
KEYED_COLLECTIONS = {"users": ("user_versions", ["userId"]), "objects": ("object_listing", ["bucket", "key"]),
                     "messages": ("messages", ["message_id"])}


def table_row_counts(spark: SparkSession, root: str, tables: list[str] = INPUT_TABLES) -> DataFrame:
    """Exact row count of each table; each count reads Parquet metadata only."""
    counts = [read_table(spark, root, t).select(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
              for t in tables]
    return reduce(DataFrame.unionByName, counts)


def collection_count_estimate(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct keys per collection (relative error ~``rsd``).

    A fixed-size sketch per partition is merged after the shuffle, so no key
    set is ever materialised; NULL keys are not counted.
    """
    parts = []
    for name, (table, keys) in KEYED_COLLECTIONS.items():
        df = read_table(spark, root, table).dropna(subset=keys)
        key = F.col(keys[0]) if len(keys) == 1 else F.struct(*keys)
        parts.append(df.select(F.lit(name).alias("collection"),
                               F.approx_count_distinct(key, rsd).cast("double").alias("estimate")))
    return reduce(DataFrame.unionByName, parts)


ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in INPUT_TABLES)

"""Secondary indexes of a keyed table, kept current from a stream of its versions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cargobay.operators import keyed
from cargobay.operators.events import latest_per_key
from cargobay.session import run_folder, ship_package, use_utc
from cargobay.sources.tables import version_path, write_once
from cargobay.streaming.batches import run_stream, table_stream
from cargobay.streaming.catalog import ChangeLog

# Index name: the column looked up, and the column that orders its entries.
USER_INDEXES = {"email": ("email", None), "status": ("status", "createdAt")}
ORDER = ["version_us", "seq"]


def _newest_rows(frames: Iterable[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """The newest version of each key within a batch of rows, so that a busy key moves few rows."""
    for frame in frames:
        yield frame.sort_values(ORDER).drop_duplicates(key, keep="last")


def _advance(key: tuple, frames: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Move a key to its newest version; gives its item before and after if that changed it."""
    before = newest = state.get if state.exists else None
    for frame in frames:
        row = frame.sort_values(ORDER).iloc[-1]
        version = (int(row["version_us"]), int(row["seq"]), row["item"])
        if newest is None or version[:2] > newest[:2]:
            newest = version
    if newest is not before:
        state.update(newest)
    old = before[2] if before else None
    if newest[2] != old:
        yield pd.DataFrame({"key": [key[0]], "old": [old], "new": [newest[2]]})


def item_changes(versions: DataFrame, key: str, image: list[str]) -> DataFrame:
    """Live change feed: ``key, old, new`` whenever a micro-batch changes the current item of a key.

    The current item is the live version with the greatest (version_ts, seq)
    that has arrived. ``old`` and ``new`` hold the columns ``image``, NULL for
    an item that does not exist. Late older versions and copies give no row.
    Spark's state store keeps one version per key.
    """
    ship_package(versions.sparkSession)
    item_type = ", ".join(f"`{c}` {versions.schema[c].dataType.simpleString()}" for c in image)
    key_type = versions.schema[key].dataType.simpleString()
    # Items travel as JSON text, because pandas would turn whole numbers beside NULLs into floats.
    rows = versions.select(key, F.unix_micros("version_ts").alias("version_us"), "seq",
                           F.when(~F.col("deleted"), F.to_json(F.struct(*image))).alias("item"))
    newest = rows.mapInPandas(partial(_newest_rows, key=key), rows.schema)
    changes = newest.groupBy(key).applyInPandasWithState(
        _advance, f"key {key_type}, old string, new string", "version_us long, seq long, item string", "update",
        GroupStateTimeout.NoTimeout)
    return changes.select(F.col("key").alias(key), F.from_json("old", item_type).alias("old"),
                          F.from_json("new", item_type).alias("new"))


class StoredIndexes(ChangeLog):
    """Index entries in folders by index and by a hash of the value looked up.

    A change adds the new entry under its value and marks the old one as gone
    under the old value, so that a lookup reads the folders of one value.
    """

    def __init__(self, path: str, key: str, key_type: str = "string", range_type: str = "bigint", buckets: int = 64,
                 compact_every: int = 100):
        keys = ["index_name", "bucket", "hash_value", key]
        super().__init__(path, keys, [*keys, "range_value", "present"], compact_every)
        self.buckets = buckets
        self.schema = (f"hash_value string, `{key}` {key_type}, range_value {range_type}, present boolean, "
                       "batch_id bigint, index_name string, bucket int")

    def bucket(self, value: Column) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(self.buckets)).cast("int")

    def _stored(self, spark: SparkSession, path: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(path)

    def _merged(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, self.keys, ["batch_id"]).filter("present")

    def _write(self, entries: DataFrame, path: str) -> None:
        # Rebalancing gives a folder one file, or several if its value is very common.
        by_folder = entries.select(*self.columns).hint("rebalance", "index_name", "bucket")
        write_once(entries.sparkSession, by_folder.write.partitionBy("index_name", "bucket").format("parquet"), path)

    def add(self, entries: DataFrame, batch_id: int) -> None:
        """Store the changed entries of a micro-batch; a replay finds them and does nothing."""
        self._write(entries.withColumn("bucket", self.bucket(F.col("hash_value"))), f"{self.path}/batch_id={batch_id}")
        self.after_batch(entries.sparkSession, batch_id)

    def after_batch(self, spark: SparkSession, batch_id: int) -> None:
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self._write(self.current(spark, batch_id), version_path(self.bases.path, batch_id))

    def lookup(self, spark: SparkSession, index_name: str, value: str) -> DataFrame:
        """Entries of one index under ``value``, read from the folders of that value alone."""
        wanted = F.lit(value)
        here = (F.col("index_name") == index_name) & (F.col("bucket") == self.bucket(wanted)) & (F.col("hash_value") == wanted)
        return self.current(spark, where=here).drop("bucket", "present")


def index_entries(changes: DataFrame, key: str, indexes: dict[str, tuple[str, str | None]]) -> DataFrame:
    """Entries to add (``present``) and to take out of each index after ``item_changes``.

    An item lacking the value, or the range value where the index has one, is not in the index.
    """
    def entry(side: str, name: str, present: bool) -> Column:
        column, order = indexes[name]
        value = F.col(f"{side}.{column}")
        place = F.col(f"{side}.{order}") if order else F.lit(None)
        held = value.isNotNull() & place.isNotNull() if order else value.isNotNull()
        return F.when(held, F.struct(F.lit(name).alias("index_name"), value.alias("hash_value"),
                                     place.cast("bigint").alias("range_value"), F.lit(present).alias("present")))

    pairs = []
    for name in indexes:
        old, new = entry("old", name, False), entry("new", name, True)
        moved = ~new["hash_value"].eqNullSafe(old["hash_value"])
        pairs += [F.when(moved, old), F.when(moved | ~new["range_value"].eqNullSafe(old["range_value"]), new)]
    return changes.select(key, F.explode(F.array_compact(F.array(*pairs))).alias("e")).select(key, "e.*")


def maintain_indexes(versions: DataFrame, folder: str, key: str = keyed.USER_KEY[0],
                     indexes: dict[str, tuple[str, str | None]] = USER_INDEXES, available_now: bool = True,
                     compact_every: int = 100) -> StoredIndexes:
    """Keep ``indexes`` of a keyed table current under ``folder`` from a stream of its versions."""
    stored = StoredIndexes(f"{folder}/entries", key, versions.schema[key].dataType.simpleString(),
                           compact_every=compact_every)
    image = sorted({c for pair in indexes.values() for c in pair if c})
    entries = index_entries(item_changes(versions, key, image), key, indexes)
    run_stream(entries, f"{folder}/_checkpoint", stored.add, available_now, mode="update")
    return stored


def user_index_maintenance(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Entries of the email and status indexes after streaming every user version."""
    use_utc(spark)
    folder = folder or run_folder(spark, "user_indexes")
    stored = maintain_indexes(table_stream(spark, root, "user_versions"), folder)
    return stored.current(spark).select("index_name", "userId", "hash_value", "range_value")


USER_INDEX_ENTRIES_SQL = """
WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY version_ts DESC, seq DESC) AS rn
                               FROM user_versions) WHERE rn = 1 AND NOT deleted)
SELECT 'email' AS index_name, userId, email AS hash_value, CAST(NULL AS BIGINT) AS range_value
FROM latest WHERE email IS NOT NULL
UNION ALL
SELECT 'status', userId, status, createdAt FROM latest WHERE status IS NOT NULL AND createdAt IS NOT NULL
"""

"""Catalogue streams: keep the file catalogue and the blob document table current."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargobay.functions import strip_quotes
from cargobay.operators import catalog, events
from cargobay.session import run_folder, use_utc
from cargobay.sources.tables import table_exists, version_path, write_once
from cargobay.streaming.batches import VersionedTable, run_stream, table_stream, write_batch_output

AS_OF = "2026-03-31 00:00:00"


class ChangeLog:
    """A keyed table kept as per-batch change files plus Spark's streaming state.

    The streaming aggregation holds the current winner of every key in the
    checkpointed state store; each micro-batch appends only the keys it
    updated under ``batch_id=<id>`` (a replayed batch finds its folder and
    leaves it). The table is the latest row per key across the change files.
    Every ``compact_every`` batches the current table is written as a base
    (``_base/v=<id>``); readers then take the newest base plus the change
    files after it, so a read never grows with the number of batches.
    """

    def __init__(self, path: str, keys: list[str], columns: list[str], compact_every: int = 100):
        self.path, self.keys, self.columns = path.rstrip("/"), keys, columns
        self.compact_every = compact_every
        self.bases = VersionedTable(f"{self.path}_base")

    def _latest(self, spark: SparkSession, upto: int | None = None, where: Column | None = None) -> DataFrame | None:
        base_versions = [v for v in self.bases.versions(spark) if upto is None or v <= upto]
        rows = None
        after = -1
        if base_versions:
            after = base_versions[-1]
            rows = self._stored(spark, version_path(self.bases.path, after)).withColumn("batch_id", F.lit(after))
        if table_exists(spark, self.path):
            changes = self._stored(spark, self.path).filter(F.col("batch_id") > after)
            if upto is not None:
                changes = changes.filter(F.col("batch_id") <= upto)
            changes = changes.select(*self.columns, "batch_id")
            rows = changes if rows is None else rows.unionByName(changes)
        if rows is None:
            return None
        if where is not None:
            rows = rows.filter(where)
        return self._merged(rows).select(*self.columns)

    def _stored(self, spark: SparkSession, path: str) -> DataFrame:
        """The rows stored at ``path``."""
        return spark.read.parquet(path)

    def _merged(self, rows: DataFrame) -> DataFrame:
        """One row per key from all of its stored rows."""
        return events.latest_per_key(rows, self.keys, ["batch_id"])

    def current(self, spark: SparkSession, upto: int | None = None, where: Column | None = None) -> DataFrame | None:
        """The table, after batch ``upto`` if given; ``where`` may only test key columns."""
        return self._latest(spark, upto, where)

    def newer(self, rows: DataFrame, order: list[str], batch_id: int) -> DataFrame:
        """``rows`` that come after, in ``order``, what earlier batches stored under their key."""
        stored = self._latest(rows.sparkSession, upto=batch_id - 1)
        if stored is None:
            return rows
        old = stored.select(*self.keys, F.struct(*order).alias("_stored"))
        return rows.join(old, self.keys, "left").filter(
            F.col("_stored").isNull() | (F.struct(*order) > F.col("_stored"))).drop("_stored")

    def after_batch(self, spark: SparkSession, batch_id: int) -> None:
        """Write a compacted base after every ``compact_every`` batches."""
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.bases.write(self._latest(spark, upto=batch_id), batch_id)


def _winners_stream(rows: DataFrame, keys: list[str], order: list[str], log: ChangeLog, checkpoint: str,
                    available_now: bool) -> None:
    values = [c for c in rows.columns if c not in keys]
    winners = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.struct(*order)).alias("w")).select(
        *keys, *[F.col(f"w.{c}").alias(c) for c in values])

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_output(batch, log.path, batch_id)
        log.after_batch(batch.sparkSession, batch_id)

    query = (winners.writeStream.outputMode("update").foreachBatch(handle)
             .option("checkpointLocation", checkpoint))
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="1 minute")
    started = query.start()
    if available_now:
        started.awaitTermination()


def _file_sink(rows: DataFrame, path: str, checkpoint: str, available_now: bool) -> None:
    query = rows.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="1 minute")
    started = query.start()
    if available_now:
        started.awaitTermination()


def upsert_catalog_stream(spark: SparkSession, stream: DataFrame, folder: str, as_of: str = AS_OF,
                          source: str = "aws.s3", detail_types=("Object Created",), track_deletes: bool = False,
                          available_now: bool = True) -> ChangeLog:
    """Keep the file catalogue under ``folder/catalog`` current from a stream of storage events.

    Events without bucket or key go to ``folder/quarantine`` (a file sink,
    exactly once). Per id the greatest (eventTime, arrived_at, event id)
    wins inside the streaming state, so redelivered or replayed events
    change nothing and a restart from the checkpoint reaches the same state.
    """
    items, quarantine = events.catalog_items(stream, as_of, source, detail_types, track_deletes)
    _file_sink(quarantine, f"{folder}/quarantine", f"{folder}/_checkpoint_quarantine", available_now)
    log = ChangeLog(f"{folder}/catalog", ["id"], [*events.CATALOG_COLUMNS, "arrived_at", "event_id"])
    _winners_stream(items, ["id"], ["eventTime", "arrived_at", "event_id"], log, f"{folder}/_checkpoint",
                    available_now)
    return log


def object_catalog_stream(spark: SparkSession, root: str, folder: str | None = None, as_of: str = AS_OF,
                          track_deletes: bool = False) -> DataFrame:
    """The file catalogue after streaming every storage event."""
    use_utc(spark)
    folder = folder or run_folder(spark, "object_catalog")
    log = upsert_catalog_stream(spark, table_stream(spark, root, "object_events"), folder, as_of,
                                track_deletes=track_deletes)
    return log.current(spark).select(*events.CATALOG_COLUMNS)


def upsert_blob_stream(spark: SparkSession, stream: DataFrame, folder: str, available_now: bool = True
                       ) -> ChangeLog:
    """Replace blob documents by (container, name) from a stream of blob events; newest event wins."""
    docs = events.blob_documents(stream)
    log = ChangeLog(f"{folder}/documents", ["container", "id"], [*events.BLOB_DOCUMENT_COLUMNS])
    _winners_stream(docs, ["container", "id"], ["processed_at", "arrived_at", "event_id", "delivery_count"], log,
                    f"{folder}/_checkpoint", available_now)
    return log


def blob_catalog_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The blob document table after streaming every blob event."""
    use_utc(spark)
    folder = folder or run_folder(spark, "blob_catalog")
    log = upsert_blob_stream(spark, table_stream(spark, root, "blob_events"), folder)
    return log.current(spark)


def refresh_inventory_stream(spark: SparkSession, stream: DataFrame, folder: str, available_now: bool = True
                             ) -> ChangeLog:
    """Apply arriving bucket scans to the inventory kept under ``folder/inventory``.

    Per object the row of the latest scan wins inside the streaming state,
    which is what applying the scans one by one in date order leaves;
    objects missing from later scans keep their row. Each micro-batch
    appends the objects it updated to the change log, so re-applying a scan
    leaves the inventory as it was. ``summary/batch_id=<id>`` holds files
    processed and total size of each scan that the batch added to, over all
    files of the scan that have arrived (see ``scan_totals``).
    """

    def summary(batch: DataFrame, batch_id: int) -> None:
        listed = batch.select("scan_date", "bucket", "key", "size").distinct()
        write_once(batch.sparkSession, listed.write.format("parquet").partitionBy("scan_date"),
                   f"{folder}/scans/batch_id={batch_id}")
        scans = batch.sparkSession.read.schema("bucket string, key string, size bigint, batch_id bigint, scan_date date").parquet(
            f"{folder}/scans").filter(F.col("batch_id") <= batch_id)
        touched = scans.join(batch.select("scan_date").distinct(), "scan_date", "left_semi")
        write_batch_output(catalog.scan_summary(touched), f"{folder}/summary", batch_id)

    run_stream(stream, f"{folder}/_checkpoint_summary", summary, available_now)
    rows = stream.select("bucket", F.col("key").alias("file_key"), "scan_date", "size", "last_modified",
                         strip_quotes("etag").alias("etag"))
    log = ChangeLog(f"{folder}/inventory", catalog.INVENTORY_KEY,
                    ["bucket", "file_key", "scan_date", "size", "last_modified", "etag"])
    _winners_stream(rows, catalog.INVENTORY_KEY, ["scan_date"], log, f"{folder}/_checkpoint", available_now)
    return log


def scan_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Files processed and total size of every scan that an inventory stream has applied."""
    rows = spark.read.parquet(f"{folder}/summary")
    return events.latest_per_key(rows, ["scan_date"], ["batch_id"]).select("scan_date", "files_processed", "total_size")


def daily_inventory_refresh(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The inventory after every daily scan, written version by version, with per-scan totals."""
    use_utc(spark)
    folder = folder or run_folder(spark, "inventory")
    log = refresh_inventory_stream(spark, table_stream(spark, root, "object_listing"), folder)
    return log.current(spark)

"""Created-events that wait for the next daily scan to confirm their object."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargobay.operators.events import latest_per_key
from cargobay.session import run_folder, use_utc
from cargobay.sources.tables import write_once
from cargobay.streaming.batches import VersionedTable, run_stream, table_stream, write_batch_output

EVENT_DDL = "id string, bucket string, key string, scan_date date, event_size bigint"
OBJECT_KEY = ["scan_date", "bucket", "key"]
FOUND_DDL = "listed_size bigint, last_modified timestamp, content_type string"
ANSWER_COLUMNS = ["id", "bucket", "key", "scan_date", "status", "event_size", "listed_size", "last_modified", "content_type"]
SCAN_HOUR = 2


def next_scan(arrived_at: Column, hour: int = SCAN_HOUR) -> Column:
    """Date of the first daily scan, at ``hour`` UTC, that starts at or after an instant."""
    until_midnight = (24 - hour) * 3_600_000_000 - 1
    return F.to_date(F.timestamp_micros(F.unix_micros(arrived_at) + until_midnight))


def created_events(events: DataFrame, hour: int = SCAN_HOUR) -> DataFrame:
    """Created-events as ``id, bucket, key, scan_date, event_size``."""
    detail = F.col("detail")
    return events.filter(F.col("detail_type") == "Object Created").select(
        "id", detail["bucket"]["name"].alias("bucket"),
        F.coalesce(detail["object"]["key"], detail["requestParameters"]["key"]).alias("key"),
        next_scan(F.col("arrived_at"), hour).alias("scan_date"), detail["object"]["size"].alias("event_size"))


class Confirmations:
    """Stored parts of the stream under one folder.

    ``scans`` holds the listed objects by scan date; ``answers`` the events
    whose scan has come, also by scan date; ``waiting`` those of later scans;
    ``progress`` the newest scan seen. All are written once per micro-batch.
    """

    def __init__(self, folder: str):
        self.folder = folder
        self.waiting = VersionedTable(f"{folder}/waiting")

    def scans(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return spark.read.schema(f"bucket string, key string, {FOUND_DDL}, batch_id bigint, scan_date date").parquet(
            f"{self.folder}/scans").filter(F.col("batch_id") <= batch_id)

    def answers(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The latest answer to each event that is no longer waiting."""
        rows = spark.read.schema(f"id string, bucket string, key string, event_size bigint, status string, {FOUND_DDL}, "
                                 "batch_id bigint, scan_date date").parquet(f"{self.folder}/answers")
        if before is not None:
            rows = rows.filter(F.col("batch_id") < before)
        return latest_per_key(rows, ["scan_date", "id"], ["batch_id"])

    def current(self, spark: SparkSession) -> DataFrame:
        """One row per event, waiting ones as 'pending'."""
        waiting = self.waiting.latest(spark)
        if waiting is None:
            return spark.createDataFrame([], f"{EVENT_DDL}, status string, {FOUND_DDL}").select(*ANSWER_COLUMNS)
        pending = waiting.withColumn("status", F.lit("pending"))
        return self.answers(spark).drop("batch_id").unionByName(pending, allowMissingColumns=True).select(*ANSWER_COLUMNS)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Add one micro-batch of events and listed objects."""
        spark = batch.sparkSession
        listed = batch.filter("listed IS NOT NULL").select("listed.*").dropDuplicates(OBJECT_KEY)
        write_once(spark, listed.write.partitionBy("scan_date").format("parquet"), f"{self.folder}/scans/batch_id={batch_id}")
        dates = [r.scan_date for r in batch.select("listed.scan_date").dropna().distinct().collect()]  # one per day
        newest = max(dates, default=None)
        seen = spark.read.parquet(f"{self.folder}/progress/batch_id={batch_id - 1}").first().newest if batch_id else None
        now = max((d for d in (newest, seen) if d), default=None)
        write_batch_output(spark.range(1).select(F.lit(now).cast("date").alias("newest")), f"{self.folder}/progress", batch_id)

        events = batch.filter("event IS NOT NULL").select("event.*")
        held = self.waiting.latest(spark, before=batch_id)
        if held is not None:
            events = events.unionByName(held)
            late = [d for d in dates if seen and d <= seen]
            if late:  # more of a scan that had been taken for whole
                missed = self.answers(spark, batch_id).filter(F.col("scan_date").isin(late) & (F.col("status") == "missing"))
                events = events.unionByName(missed.select(*events.columns))
        events = events.dropDuplicates(["id"])
        waits = F.lit(True) if now is None else F.col("scan_date") > F.lit(now)
        answered = self._answer(events.filter(~waits), self.scans(spark, batch_id))
        write_once(spark, answered.write.partitionBy("scan_date").format("parquet"), f"{self.folder}/answers/batch_id={batch_id}")
        self.waiting.write(events.filter(waits), batch_id)

    def _answer(self, events: DataFrame, scans: DataFrame) -> DataFrame:
        named = F.col("bucket").isNotNull() & F.col("key").isNotNull()
        days = events.select("scan_date").distinct()
        objects = scans.drop("batch_id").join(F.broadcast(days), "scan_date", "left_semi").dropDuplicates(OBJECT_KEY)
        found = events.filter(named).join(objects.withColumn("status", F.lit("confirmed")), OBJECT_KEY, "left")
        return found.unionByName(events.filter(~named), allowMissingColumns=True).fillna("missing", ["status"])


def confirm_events(events: DataFrame, listing: DataFrame, folder: str, available_now: bool = True) -> Confirmations:
    """Answer every created-event from the next daily scan after its arrival; both inputs are streams.

    An event waits until a scan of its day or a later one has come, and is
    then 'confirmed' with the object's listed metadata, or 'missing'. If more
    rows of a past scan turn up, its missing events are looked up again, so
    the order in which events and scans arrive changes no answer. Only events
    of scans still to come are carried from batch to batch. Events without a
    bucket or key are never confirmed.
    """
    created = created_events(events)
    scans = listing.select("scan_date", "bucket", "key", F.col("size").alias("listed_size"), "last_modified", "content_type")
    both = created.select(F.struct(*created.columns).alias("event")).unionByName(
        scans.select(F.struct(*scans.columns).alias("listed")), allowMissingColumns=True)
    stored = Confirmations(folder)
    run_stream(both, f"{folder}/_checkpoint", stored.handle, available_now)
    return stored


def next_scan_confirmation(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every created-event with the metadata that the next daily scan found, or as missing or pending."""
    use_utc(spark)
    folder = folder or run_folder(spark, "confirmations")
    stored = confirm_events(table_stream(spark, root, "object_events"), table_stream(spark, root, "object_listing"), folder)
    return stored.current(spark)


CONFIRMED_EVENTS_SQL = """
WITH e AS (SELECT DISTINCT id, detail.bucket.name AS bucket,
                  coalesce(detail.object.key, detail.requestParameters.key) AS key,
                  CAST(arrived_at AT TIME ZONE 'UTC' - INTERVAL '2 hours' - INTERVAL '1 microsecond' AS DATE) + 1 AS scan_date,
                  detail.object.size AS event_size
           FROM object_events WHERE detail_type = 'Object Created'),
l AS (SELECT DISTINCT scan_date, bucket, key, size, last_modified, content_type FROM object_listing)
SELECT e.id, e.bucket, e.key, e.scan_date,
       CASE WHEN l.key IS NOT NULL THEN 'confirmed'
            WHEN e.scan_date > (SELECT max(scan_date) FROM object_listing) THEN 'pending' ELSE 'missing' END AS status,
       e.event_size, l.size AS listed_size, l.last_modified, l.content_type
FROM e LEFT JOIN l USING (scan_date, bucket, key)
"""

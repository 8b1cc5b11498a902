"""Storage and blob event envelopes: flattening, rule matching, routing,
catalogue items and enrichment.

Object events arrive as ``id, source, detail_type, time, arrived_at, retries,
detail`` with ``detail = struct<bucket struct<name>, object struct<key, size,
etag>, reason, requestParameters struct<key>>``. Blob events carry ``id,
event_type, subject, event_time, arrived_at, delivery_count, data``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargobay.functions import base_name, strip_quotes, ts_lit

DEFAULT_REASON = "ObjectCreated"
BLOB_CREATED = "Microsoft.Storage.BlobCreated"
# Subject of a blob event: /blobServices/default/containers/<container>/blobs/<name>
BLOB_SUBJECT = r"(?s)^/blobServices/default/containers/([^/]+)/blobs/(.+)\z"


def object_key() -> Column:
    """The object key, falling back to the request parameters."""
    return F.coalesce(F.col("detail.object.key"), F.col("detail.requestParameters.key"))


def flatten_object_events(events: DataFrame, as_of) -> DataFrame:
    """Envelope to bucket, key, size, time and reason with the handler defaults."""
    return events.select(
        "id",
        F.col("detail.bucket.name").alias("bucket"),
        object_key().alias("key"),
        F.coalesce(F.col("detail.object.size"), F.lit(0)).cast("bigint").alias("size"),
        F.coalesce(F.col("time"), ts_lit(as_of)).alias("time"),
        F.coalesce(F.col("detail.reason"), F.lit(DEFAULT_REASON)).alias("reason"),
        "detail_type",
        "source",
    )


def _any_prefix(c: Column, prefixes) -> Column:
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | c.startswith(p)
    return cond & c.isNotNull()


def match_events(events: DataFrame, source, detail_types=("Object Created",), buckets=None,
                 key_prefixes=("",)) -> DataFrame:
    """Rows matching an event-rule pattern: AND across fields, OR within each.

    Source, detail type and bucket match exactly; the key matches by prefix and
    a NULL key never matches. ``buckets=None`` accepts any bucket.
    """
    sources = [source] if isinstance(source, str) else list(source)
    cond = F.col("source").isin(sources) & F.col("detail_type").isin(list(detail_types))
    if buckets is not None:
        cond = cond & F.col("detail.bucket.name").isin(list(buckets))
    cond = cond & _any_prefix(object_key(), key_prefixes)
    return events.filter(cond)


def match_blob_events(events: DataFrame, types=(BLOB_CREATED,), begins_with: str = "",
                      ends_with: str = "", case_sensitive: bool = False, contains: dict | None = None
                      ) -> DataFrame:
    """Blob events by type list, subject prefix and suffix, like a subscription filter.

    ``contains`` maps a column path to substrings; a row matches when the
    field contains any of them (every listed field must match).
    """

    def fold(c: Column) -> Column:
        return c if case_sensitive else F.lower(c)

    def text(t: str) -> str:
        return t if case_sensitive else t.lower()

    subject = fold(F.col("subject"))
    cond = F.col("event_type").isin(list(types)) & subject.startswith(text(begins_with)) & subject.endswith(
        text(ends_with))
    for path, needles in (contains or {}).items():
        hit = F.lit(False)
        for n in needles:
            hit = hit | fold(F.col(path)).contains(text(n))
        cond = cond & F.coalesce(hit, F.lit(False))
    return events.filter(cond)


def flatten_blob_events(events: DataFrame) -> DataFrame:
    """Blob envelope to id, type, subject, url (else ``data.data.url``) and event time."""
    return events.select(
        "id", "event_type", "subject", F.coalesce(F.col("data.url"), F.col("data.data.url")).alias("url"),
        "event_time",
    )


def reshape_events(events: DataFrame, fields: dict[str, str], constants: dict | None = None) -> DataFrame:
    """A compact JSON payload of picked nested fields plus constants.

    ``fields`` maps output names to column paths; NULL values are written as
    JSON null so that every payload has the same fields.
    """
    parts = [F.col(path).alias(name) for name, path in fields.items()]
    parts += [F.lit(value).alias(name) for name, value in (constants or {}).items()]
    payload = F.to_json(F.struct(*parts), {"ignoreNullFields": "false"})
    return events.select("id", payload.alias("payload"))


def file_metadata_items(events: DataFrame, as_of) -> DataFrame:
    """A catalogue item per event; events lacking a bucket or key are rejected."""
    bucket = F.col("detail.bucket.name")
    key = object_key()
    ok = F.coalesce((F.length(bucket) > 0) & (F.length(key) > 0), F.lit(False))
    event_time = F.coalesce(F.col("time"), ts_lit(as_of))

    def when_ok(c: Column) -> Column:
        return F.when(ok, c)

    return events.select(
        "id",
        ok.alias("ok"),
        when_ok(key).alias("item_id"),
        when_ok(bucket).alias("bucket"),
        when_ok(base_name(key)).alias("fileName"),
        when_ok(F.coalesce(F.col("detail.object.size"), F.lit(0)).cast("bigint")).alias("fileSize"),
        when_ok(F.coalesce(F.col("detail.reason"), F.lit(DEFAULT_REASON))).alias("eventType"),
        when_ok(event_time).alias("eventTime"),
        when_ok(F.unix_seconds(event_time)).alias("timestamp"),
        F.when(~ok, F.lit("missing bucket or key")).alias("reason"),
    )


def catalog_items(events: DataFrame, as_of, source: str = "aws.s3", detail_types=("Object Created",),
                  track_deletes: bool = False) -> tuple[DataFrame, DataFrame]:
    """Catalogue items from matching events, and the quarantined events.

    Returns ``(items, quarantine)``. Items carry ``arrived_at`` and
    ``event_id`` so that later merges can pick the same winner.
    """
    types = list(detail_types) + (["Object Deleted"] if track_deletes else [])
    matched = events.filter((F.col("source") == source) & F.col("detail_type").isin(types))
    bucket = F.col("detail.bucket.name")
    key = object_key()
    good = F.coalesce((F.length(bucket) > 0) & (F.length(key) > 0), F.lit(False))
    event_time = F.coalesce(F.col("time"), ts_lit(as_of))
    items = matched.filter(good).select(
        key.alias("id"),
        bucket.alias("bucket"),
        base_name(key).alias("fileName"),
        key.alias("filePath"),
        F.coalesce(F.col("detail.object.size"), F.lit(0)).cast("bigint").alias("fileSize"),
        F.coalesce(F.col("detail.reason"), F.lit(DEFAULT_REASON)).alias("eventType"),
        event_time.alias("eventTime"),
        F.unix_seconds(event_time).alias("timestamp"),
        F.col("arrived_at"),
        F.col("id").alias("event_id"),
    )
    quarantine = matched.filter(~good).withColumn("reason", F.lit("missing bucket or key"))
    return items, quarantine


CATALOG_COLUMNS = ["id", "bucket", "fileName", "filePath", "fileSize", "eventType", "eventTime", "timestamp"]


def latest_per_key(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The row with the greatest ``order`` tuple for each key.

    A ``max_by`` hash aggregate: partial aggregation runs before the shuffle,
    so a hot key costs one row per map task, not all of its rows in one task.
    """
    value_cols = [c for c in rows.columns if c not in keys]
    winner = F.max_by(F.struct(*value_cols), F.struct(*order))
    return rows.groupBy(*keys).agg(winner.alias("w")).select(*keys, *[F.col(f"w.{c}").alias(c) for c in value_cols])


def catalog_state(items: DataFrame) -> DataFrame:
    """One item per id: the greatest (eventTime, arrived_at, event id) wins."""
    return latest_per_key(items, ["id"], ["eventTime", "arrived_at", "event_id"])


def blob_documents(events: DataFrame) -> DataFrame:
    """A document per blob-created event, keyed by container and blob name."""
    created = events.filter((F.col("event_type") == BLOB_CREATED) & F.col("subject").rlike(BLOB_SUBJECT))
    name = F.regexp_extract("subject", BLOB_SUBJECT, 2)
    return created.select(
        F.regexp_extract("subject", BLOB_SUBJECT, 1).alias("container"),
        name.alias("id"),
        name.alias("blob_name"),
        base_name(name).alias("file_name"),
        name.alias("file_path"),
        F.col("data.contentLength").alias("file_size"),
        F.lit("BlobCreated").alias("event_type"),
        F.coalesce(F.col("data.url"), F.col("data.data.url")).alias("url"),
        F.col("event_time").alias("processed_at"),
        F.col("arrived_at"),
        F.col("id").alias("event_id"),
        F.col("delivery_count"),
    )


BLOB_DOCUMENT_COLUMNS = ["container", "id", "blob_name", "file_name", "file_path", "file_size", "event_type",
                         "url", "processed_at"]


def blob_document_state(documents: DataFrame) -> DataFrame:
    """One document per (container, id): the newest event wins."""
    return latest_per_key(documents, ["container", "id"], ["processed_at", "arrived_at", "event_id", "delivery_count"])


def route_dead_letters(deliveries: DataFrame, id_col: str, time_col: str, attempts_col: str,
                       max_age_s: int, max_attempts: int, attempts_reason: str) -> DataFrame:
    """Route each delivery to 'deliver' or 'dead_letter' with a reason.

    ``age_s`` is arrival minus event time in whole seconds (NULL when the event
    time is unknown). Too old wins over out of attempts. Nothing is dropped:
    late events are routed, never silently discarded by a watermark.
    """
    age_s = F.expr(f"(unix_micros(arrived_at) - unix_micros(`{time_col}`)) div 1000000")
    return deliveries.select(
        F.col(id_col).alias("id"),
        "arrived_at",
        age_s.alias("age_s"),
        F.col(attempts_col),
    ).select(
        "*",
        F.when((F.col("age_s") > max_age_s) | (F.col(attempts_col) > max_attempts), "dead_letter")
        .otherwise("deliver").alias("route"),
        F.when(F.col("age_s") > max_age_s, "too_old")
        .when(F.col(attempts_col) > max_attempts, attempts_reason).alias("reason"),
    )


def write_routed(routed: DataFrame, path: str) -> None:
    """Write deliveries and dead letters to separate sinks, ``route=deliver`` and ``route=dead_letter``."""
    from cargobay.sources.tables import write_new

    write_new(routed.sparkSession, routed.write.partitionBy("route").format("parquet"), path)


def newest_listing(listing: DataFrame) -> DataFrame:
    """The newest listed row of each object (greatest scan_date)."""
    rows = listing.select("bucket", "key", "scan_date", "content_type", "size", "last_modified", "etag", "metadata")
    return latest_per_key(rows, ["bucket", "key"], ["scan_date"]).drop("scan_date")


def enrich_events(events: DataFrame, objects: DataFrame) -> DataFrame:
    """Left lookup of object metadata by (bucket, key); unknown objects keep an empty map.

    A sort-merge left join on both keys; adaptive execution splits a hot key
    on the event side and switches to a broadcast when the objects are small.
    """
    flat = events.select("id", F.col("detail.bucket.name").alias("bucket"), object_key().alias("key"))
    joined = flat.join(objects, ["bucket", "key"], "left")
    return joined.select(
        "id",
        "bucket",
        "key",
        "content_type",
        "size",
        "last_modified",
        strip_quotes("etag").alias("etag"),
        F.coalesce("metadata", F.create_map().cast("map<string,string>")).alias("metadata"),
    )


def reconcile(catalogue: DataFrame, listed: DataFrame) -> DataFrame:
    """Keys present only in the event-built catalogue or only in the listing."""
    left = catalogue.select("bucket", F.col("id").alias("key"), F.col("fileSize").alias("c_size"))
    right = listed.select("bucket", "key", F.col("size").alias("l_size"), F.lit(True).alias("listed"))
    both = left.withColumn("catalogued", F.lit(True)).join(right, ["bucket", "key"], "full_outer")
    return both.filter(F.col("catalogued").isNull() | F.col("listed").isNull()).select(
        "bucket",
        "key",
        F.when(F.col("listed").isNull(), "catalogue_only").otherwise("listing_only").alias("side"),
        F.coalesce("c_size", "l_size").alias("size"),
    )

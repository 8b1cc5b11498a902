"""Storage and blob event jobs: flattening, rule matching, routing and catalogues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargobay.operators import catalog, events
from cargobay.session import run_folder, use_utc
from cargobay.sources.tables import read_table

AS_OF = "2026-03-31 00:00:00"
EVENT_RULE = {
    "source": "aws.s3",
    "detail_types": ["Object Created"],
    "buckets": ["landing-uploads-4f7a", "etl-workbooks-91c2"],
    "key_prefixes": ["uploads/", "incoming/"],
}


def _events(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "object_events")


def flatten_object_events(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Every storage event as bucket, key, size, time and reason."""
    return events.flatten_object_events(_events(spark, root), as_of)


def match_object_events(spark: SparkSession, root: str, rule: dict | None = None) -> DataFrame:
    """Storage events selected by an event-rule pattern."""
    rule = rule or EVENT_RULE
    matched = events.match_events(_events(spark, root), **rule)
    return matched.select("id", "arrived_at", F.col("detail.bucket.name").alias("bucket"),
                          events.object_key().alias("key"))


def match_blob_events(spark: SparkSession, root: str, types=(events.BLOB_CREATED,),
                      begins_with: str = "/blobServices/default/containers/uploads/", ends_with: str = ".csv",
                      case_sensitive: bool = False) -> DataFrame:
    """Blob events selected like a subscription filter."""
    use_utc(spark)
    blobs = read_table(spark, root, "blob_events")
    matched = events.match_blob_events(blobs, types, begins_with, ends_with, case_sensitive)
    return matched.select("id", "event_type", "subject", "event_time")


def reshape_events(spark: SparkSession, root: str, target: str = "workbook-etl") -> DataFrame:
    """Created-object events as compact JSON payloads for a downstream target."""
    ev = _events(spark, root)
    created = ev.filter((ev.source == "aws.s3") & (ev.detail_type == "Object Created"))
    fields = {"bucket": "detail.bucket.name", "key": "detail.object.key", "size": "detail.object.size"}
    return events.reshape_events(created, fields, {"target": target})


def file_metadata_items(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Catalogue items for every event, with rejects for missing bucket or key."""
    return events.file_metadata_items(_events(spark, root), as_of)


def event_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Storage events with the newest listed metadata of their object."""
    listing = read_table(spark, root, "object_listing")
    return events.enrich_events(_events(spark, root), events.newest_listing(listing))


def dead_letter_routing(spark: SparkSession, root: str, max_age_s: int = 3600, max_retries: int = 2,
                        out: str | None = None) -> DataFrame:
    """Storage event deliveries routed to delivery or dead letters, each written to its own sink."""
    routed = events.route_dead_letters(_events(spark, root), "id", "time", "retries", max_age_s, max_retries,
                                       "retries_exhausted")
    events.write_routed(routed, out or run_folder(spark, "dead_letters"))
    return routed


def blob_dead_letter_routing(spark: SparkSession, root: str, max_age_minutes: int = 1440,
                             max_attempts: int = 30, out: str | None = None) -> DataFrame:
    """Blob event deliveries routed to delivery or dead letters, each written to its own sink."""
    use_utc(spark)
    blobs = read_table(spark, root, "blob_events")
    routed = events.route_dead_letters(blobs, "id", "event_time", "delivery_count", max_age_minutes * 60,
                                       max_attempts, "attempts_exhausted")
    events.write_routed(routed, out or run_folder(spark, "dead_letters"))
    return routed


def object_catalog(spark: SparkSession, root: str, as_of: str = AS_OF, track_deletes: bool = False) -> DataFrame:
    """The file catalogue built from every matching storage event (batch form)."""
    items, _ = events.catalog_items(_events(spark, root), as_of, track_deletes=track_deletes)
    return events.catalog_state(items).select(*events.CATALOG_COLUMNS)


def blob_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The blob document table built from every blob-created event (batch form)."""
    use_utc(spark)
    docs = events.blob_documents(read_table(spark, root, "blob_events"))
    return events.blob_document_state(docs).select(*events.BLOB_DOCUMENT_COLUMNS)


def event_listing_reconciliation(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Keys found only in the event-built catalogue or only in the newest listing."""
    listed = catalog.latest_scan(read_table(spark, root, "object_listing"))
    return events.reconcile(object_catalog(spark, root, as_of), listed)


FLATTENED_EVENTS_SQL = """
SELECT id, detail.bucket.name AS bucket, coalesce(detail.object.key, detail.requestParameters.key) AS key,
       coalesce(detail.object.size, 0) AS size, coalesce(time, TIMESTAMPTZ '2026-03-31 00:00:00+00') AS time,
       coalesce(detail.reason, 'ObjectCreated') AS reason, detail_type, source
FROM object_events
"""

MATCHED_EVENTS_SQL = """
SELECT id, arrived_at, detail.bucket.name AS bucket, coalesce(detail.object.key, detail.requestParameters.key) AS key
FROM object_events
WHERE source = 'aws.s3' AND detail_type IN ('Object Created')
  AND detail.bucket.name IN ('landing-uploads-4f7a', 'etl-workbooks-91c2')
  AND (starts_with(coalesce(detail.object.key, detail.requestParameters.key), 'uploads/')
       OR starts_with(coalesce(detail.object.key, detail.requestParameters.key), 'incoming/'))
"""

MATCHED_BLOB_EVENTS_SQL = """
SELECT id, event_type, subject, event_time FROM blob_events
WHERE event_type IN ('Microsoft.Storage.BlobCreated')
  AND starts_with(lower(subject), '/blobservices/default/containers/uploads/') AND ends_with(lower(subject), '.csv')
"""

EVENT_DEAD_LETTERS_SQL = """
WITH a AS (SELECT id, arrived_at,
                  CAST(trunc((epoch_us(arrived_at) - epoch_us(time)) / 1000000) AS BIGINT) AS age_s, retries
           FROM object_events)
SELECT *, CASE WHEN age_s > 3600 OR retries > 2 THEN 'dead_letter' ELSE 'deliver' END AS route,
       CASE WHEN age_s > 3600 THEN 'too_old' WHEN retries > 2 THEN 'retries_exhausted' END AS reason
FROM a
"""

BLOB_DEAD_LETTERS_SQL = """
WITH a AS (SELECT id, arrived_at,
                  CAST(trunc((epoch_us(arrived_at) - epoch_us(event_time)) / 1000000) AS BIGINT) AS age_s,
                  delivery_count
           FROM blob_events)
SELECT *, CASE WHEN age_s > 86400 OR delivery_count > 30 THEN 'dead_letter' ELSE 'deliver' END AS route,
       CASE WHEN age_s > 86400 THEN 'too_old' WHEN delivery_count > 30 THEN 'attempts_exhausted' END AS reason
FROM a
"""

FILE_ITEMS_SQL = """
WITH e AS (SELECT id, detail.bucket.name AS b, coalesce(detail.object.key, detail.requestParameters.key) AS k,
                  detail.object.size AS s, detail.reason AS r,
                  coalesce(time, TIMESTAMPTZ '2026-03-31 00:00:00+00') AS t FROM object_events),
f AS (SELECT *, coalesce(length(b) > 0 AND length(k) > 0, false) AS ok FROM e)
SELECT id, ok, CASE WHEN ok THEN k END AS item_id, CASE WHEN ok THEN b END AS bucket,
       CASE WHEN ok THEN regexp_extract(k, '[^/]*$') END AS fileName,
       CASE WHEN ok THEN coalesce(s, 0) END AS fileSize,
       CASE WHEN ok THEN coalesce(r, 'ObjectCreated') END AS eventType,
       CASE WHEN ok THEN t END AS eventTime, CASE WHEN ok THEN CAST(floor(epoch(t)) AS BIGINT) END AS timestamp,
       CASE WHEN NOT ok THEN 'missing bucket or key' END AS reason
FROM f
"""

OBJECT_CATALOG_SQL = """
WITH e AS (SELECT id AS event_id, arrived_at, detail.bucket.name AS bucket,
                  coalesce(detail.object.key, detail.requestParameters.key) AS k,
                  coalesce(detail.object.size, 0) AS fileSize, coalesce(detail.reason, 'ObjectCreated') AS eventType,
                  coalesce(time, TIMESTAMPTZ '2026-03-31 00:00:00+00') AS eventTime
           FROM object_events WHERE source = 'aws.s3' AND detail_type = 'Object Created'),
g AS (SELECT * FROM e WHERE length(bucket) > 0 AND length(k) > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY eventTime DESC, arrived_at DESC, event_id DESC) AS rn
      FROM g)
SELECT k AS id, bucket, regexp_extract(k, '[^/]*$') AS fileName, k AS filePath, fileSize, eventType, eventTime,
       CAST(floor(epoch(eventTime)) AS BIGINT) AS timestamp
FROM r WHERE rn = 1
"""

BLOB_DOCUMENTS_SQL = r"""
WITH d AS (SELECT regexp_extract(subject, '(?s)^/blobServices/default/containers/([^/]+)/blobs/(.+)\z', 1) AS container,
                  regexp_extract(subject, '(?s)^/blobServices/default/containers/([^/]+)/blobs/(.+)\z', 2) AS name,
                  data.contentLength AS file_size, coalesce(data.url, data.data.url) AS url, event_time, arrived_at,
                  id AS event_id, delivery_count
           FROM blob_events
           WHERE event_type = 'Microsoft.Storage.BlobCreated'
             AND regexp_matches(subject, '(?s)^/blobServices/default/containers/([^/]+)/blobs/(.+)\z')),
r AS (SELECT *, row_number() OVER (PARTITION BY container, name
                                   ORDER BY event_time DESC, arrived_at DESC, event_id DESC, delivery_count DESC) AS rn
      FROM d)
SELECT container, name AS id, name AS blob_name, regexp_extract(name, '[^/]*$') AS file_name, name AS file_path,
       file_size, 'BlobCreated' AS event_type, url, event_time AS processed_at
FROM r WHERE rn = 1
"""

ENRICHED_EVENTS_SQL = """
WITH o AS (SELECT bucket, key, content_type, size, last_modified, etag, metadata
           FROM (SELECT *, row_number() OVER (PARTITION BY bucket, key ORDER BY scan_date DESC) AS rn
                 FROM object_listing) WHERE rn = 1),
e AS (SELECT id, detail.bucket.name AS bucket, coalesce(detail.object.key, detail.requestParameters.key) AS key
      FROM object_events)
SELECT e.id, e.bucket, e.key, o.content_type, o.size, o.last_modified,
       regexp_replace(o.etag, '^"+|"+$', '', 'g') AS etag, coalesce(o.metadata, MAP {}) AS metadata
FROM e LEFT JOIN o ON e.bucket = o.bucket AND e.key = o.key
"""

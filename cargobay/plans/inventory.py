"""Bucket scans, the file inventory and object listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargobay.operators import catalog
from cargobay.session import use_utc
from cargobay.sources.tables import read_table

LANDING_BUCKET = "landing-uploads-4f7a"


def _listing(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "object_listing")


def daily_inventory_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The inventory after every daily scan was upserted in date order (computed in one aggregate).

    ``cargobay.streaming.catalog.daily_inventory_refresh`` keeps the same
    inventory as a table written after each arriving scan.
    """
    return catalog.inventory_from_scans(_listing(spark, root))


def inventory_scan_summary(spark: SparkSession, root: str) -> DataFrame:
    """Files processed and total size for each daily scan."""
    return catalog.scan_summary(_listing(spark, root))


def object_listing_normalize(spark: SparkSession, root: str) -> DataFrame:
    """The newest scan as a clean object table with defaults filled in."""
    return catalog.normalize_listing(catalog.latest_scan(_listing(spark, root)))


def recent_files(spark: SparkSession, root: str, as_of_date: str = "2026-03-30", days: int = 2,
                 limit: int = 100) -> DataFrame:
    """Inventory files seen within the last ``days`` scan dates.

    A file that was last seen since a day is listed by a scan since that day, so older scans are not read.
    """
    recent = _listing(spark, root).filter(F.col("scan_date") > F.date_sub(F.to_date(F.lit(as_of_date)), min(int(days), 365)))
    inventory = catalog.inventory_from_scans(recent)
    return catalog.recent_files(inventory, as_of_date, days=days, limit=limit)


def search_files(spark: SparkSession, root: str, name: str = " Report", limit: int = 50,
                 ignore_case: bool = False) -> DataFrame:
    """Inventory files whose key contains a search term."""
    inventory = daily_inventory_refresh(spark, root)
    return catalog.search_files(inventory, name, limit=limit, ignore_case=ignore_case)


def list_prefix(spark: SparkSession, root: str, bucket: str = LANDING_BUCKET, path: str = "uploads%2Fdati",
                limit: int | None = 100, plus_as_space: bool = True) -> DataFrame:
    """Objects under a folder of one bucket in the newest scan."""
    objects = catalog.latest_scan(_listing(spark, root)).filter(F.col("bucket") == bucket)
    return catalog.list_prefix(objects, path=path, limit=limit, plus_as_space=plus_as_space)


def lifecycle_plan(spark: SparkSession, root: str, as_of: str = "2026-03-31 00:00:00",
                   prefixes=("logs/",), cool: int = 30, archive: int = 90, delete: int = 365) -> DataFrame:
    """Cool, archive or delete actions due for log objects in the newest scan."""
    objects = catalog.latest_scan(_listing(spark, root))
    return catalog.lifecycle_plan(objects, as_of, prefixes=prefixes, cool=cool, archive=archive, delete=delete)


def storage_usage_by_prefix(spark: SparkSession, root: str) -> DataFrame:
    """Object count and bytes per bucket, top folder and extension."""
    return catalog.storage_usage(catalog.latest_scan(_listing(spark, root)))


def vanished_objects(spark: SparkSession, root: str) -> DataFrame:
    """Objects missing from the newest scan, with when they were last seen."""
    return catalog.vanished_objects(_listing(spark, root))


def inventory_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Added, modified and removed objects between consecutive scans."""
    return catalog.inventory_changes(_listing(spark, root))


# Reference SQL (DuckDB) for the jobs above, over views named like the tables.

INVENTORY_LAST_SEEN_SQL = """
SELECT bucket, key AS file_key, scan_date, size, last_modified,
       regexp_replace(etag, '^"+|"+$', '', 'g') AS etag
FROM (SELECT *, row_number() OVER (PARTITION BY bucket, key ORDER BY scan_date DESC) AS rn
      FROM object_listing) WHERE rn = 1
"""

SCAN_SUMMARY_SQL = """
SELECT scan_date, count(*) AS files_processed, coalesce(sum(size), 0) AS total_size
FROM (SELECT DISTINCT scan_date, bucket, key, size FROM object_listing) GROUP BY scan_date
"""

LATEST_OBJECTS_SQL = """
SELECT DISTINCT bucket, key, size, last_modified,
       regexp_replace(etag, '^"+|"+$', '', 'g') AS etag,
       coalesce(storage_class, 'STANDARD') AS storage_class,
       coalesce(blob_type, 'BlockBlob') AS blob_type, content_type,
       coalesce(metadata, MAP {}) AS metadata
FROM object_listing WHERE scan_date = (SELECT max(scan_date) FROM object_listing)
"""

VANISHED_OBJECTS_SQL = """
WITH seen AS (SELECT bucket, key, max(scan_date) AS last_seen, arg_max(size, scan_date) AS size
              FROM object_listing GROUP BY bucket, key)
SELECT bucket, key, last_seen, size,
       CAST(date_diff('day', last_seen, (SELECT max(scan_date) FROM object_listing)) AS INT) AS days_missing
FROM seen WHERE last_seen < (SELECT max(scan_date) FROM object_listing)
"""

STORAGE_USAGE_SQL = """
WITH o AS (SELECT DISTINCT bucket, key, size FROM object_listing
           WHERE scan_date = (SELECT max(scan_date) FROM object_listing)),
n AS (SELECT *, CASE WHEN strpos(key, '/') > 0 THEN split_part(key, '/', 1) ELSE '' END AS prefix,
             regexp_extract(key, '[^/]*$') AS base FROM o)
SELECT bucket, prefix,
       CASE WHEN strpos(base, '.') > 0 THEN lower(regexp_extract(base, '[^.]*$')) ELSE '' END AS extension,
       count(*) AS objects, sum(size) AS total_bytes, max(size) AS largest
FROM n GROUP BY ALL
"""

RECENT_FILES_SQL = """
WITH inv AS (SELECT bucket, key AS file_key, scan_date, size, last_modified,
                    regexp_replace(etag, '^"+|"+$', '', 'g') AS etag
             FROM (SELECT *, row_number() OVER (PARTITION BY bucket, key ORDER BY scan_date DESC) AS rn
                   FROM object_listing) WHERE rn = 1)
SELECT CAST(row_number() OVER (ORDER BY scan_date DESC, bucket, file_key) AS INT) AS rank, *
FROM inv WHERE scan_date BETWEEN DATE '2026-03-29' AND DATE '2026-03-30'
ORDER BY scan_date DESC, bucket, file_key LIMIT 100
"""

LIFECYCLE_PLAN_SQL = """
WITH o AS (SELECT DISTINCT bucket, key, last_modified, blob_type FROM object_listing
           WHERE scan_date = (SELECT max(scan_date) FROM object_listing)),
a AS (SELECT bucket, key, last_modified,
             CAST(floor((epoch_us(TIMESTAMPTZ '2026-03-31 00:00:00+00') - epoch_us(last_modified)) / 86400000000)
                  AS INT) AS age_days
      FROM o WHERE coalesce(blob_type, 'BlockBlob') = 'BlockBlob' AND starts_with(key, 'logs/'))
SELECT *, CASE WHEN age_days > 365 THEN 'delete' WHEN age_days > 90 THEN 'archive' WHEN age_days > 30 THEN 'cool' END
          AS action
FROM a WHERE age_days > 30
"""

PREFIX_LISTING_SQL = """
WITH o AS (SELECT DISTINCT key, size, last_modified, coalesce(storage_class, 'STANDARD') AS storage_class
           FROM object_listing
           WHERE scan_date = (SELECT max(scan_date) FROM object_listing) AND bucket = 'landing-uploads-4f7a'
             AND starts_with(key, 'uploads/dati/')),
t AS (SELECT * FROM o ORDER BY key LIMIT 100)
SELECT CAST(row_number() OVER (ORDER BY key) AS INT) AS rank, key, size, last_modified, storage_class,
       CAST(count(*) OVER () AS INT) AS total
FROM t
"""

KEY_SEARCH_SQL = """
WITH inv AS (SELECT bucket, key AS file_key, scan_date, size
             FROM (SELECT *, row_number() OVER (PARTITION BY bucket, key ORDER BY scan_date DESC) AS rn
                   FROM object_listing) WHERE rn = 1)
SELECT CAST(row_number() OVER (ORDER BY file_key, bucket) AS INT) AS rank, bucket, file_key, scan_date, size
FROM inv WHERE strpos(file_key, 'report') > 0 ORDER BY file_key, bucket LIMIT 50
"""

SCAN_CHANGES_SQL = """
WITH s AS (SELECT scan_date, row_number() OVER (ORDER BY scan_date) AS n FROM (SELECT DISTINCT scan_date FROM object_listing)),
o AS (SELECT DISTINCT l.bucket, l.key, s.n, l.size, regexp_replace(l.etag, '^"+|"+$', '', 'g') AS etag
      FROM object_listing l JOIN s USING (scan_date)),
pairs AS (SELECT c.n, coalesce(cur.bucket, prev.bucket) AS bucket, coalesce(cur.key, prev.key) AS key,
                 prev.size AS old_size, cur.size AS new_size, prev.etag AS old_etag, cur.etag AS new_etag,
                 prev.key IS NOT NULL AS had, cur.key IS NOT NULL AS has
          FROM s c
          JOIN (SELECT DISTINCT bucket, key FROM o) k ON true
          LEFT JOIN o cur ON cur.n = c.n AND cur.bucket = k.bucket AND cur.key = k.key
          LEFT JOIN o prev ON prev.n = c.n - 1 AND prev.bucket = k.bucket AND prev.key = k.key
          WHERE c.n > 1 AND (cur.key IS NOT NULL OR prev.key IS NOT NULL))
SELECT s.scan_date, bucket, key,
       CASE WHEN has AND NOT had THEN 'INSERT' WHEN had AND NOT has THEN 'REMOVE' ELSE 'MODIFY' END AS change,
       old_size, new_size
FROM pairs JOIN s USING (n)
WHERE NOT (had AND has) OR old_size IS DISTINCT FROM new_size OR old_etag IS DISTINCT FROM new_etag
"""


def bucket_growth_daily(spark: SparkSession, root: str) -> DataFrame:
    """Objects and bytes per bucket and daily scan, with bytes added since the previous scan."""
    return catalog.bucket_growth(_listing(spark, root))


BUCKET_GROWTH_SQL = """
WITH o AS (SELECT DISTINCT scan_date, bucket, key, size FROM object_listing),
t AS (SELECT bucket, scan_date, count(*) AS objects, coalesce(sum(size), 0) AS total_bytes FROM o GROUP BY ALL)
SELECT bucket, scan_date, objects, total_bytes,
       total_bytes - lag(total_bytes) OVER (PARTITION BY bucket ORDER BY scan_date) AS bytes_added
FROM t
"""

"""Object listings and the file inventory.

A listing holds one row per object seen by a daily scan: ``scan_date, bucket,
key, size, last_modified, etag, storage_class, content_type, blob_type,
metadata``. The inventory keeps one row per ``(bucket, file_key)`` ever listed,
stamped with the last scan that saw it.
"""

from __future__ import annotations

from urllib.parse import unquote, unquote_plus

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargobay.functions import base_name, strip_quotes, ts_lit

OBJECT_KEY = ["bucket", "key"]
INVENTORY_KEY = ["bucket", "file_key"]

# Listing defaults for attributes a store does not report.
DEFAULT_STORAGE_CLASS = "STANDARD"
DEFAULT_BLOB_TYPE = "BlockBlob"


def latest_scan(listing: DataFrame) -> DataFrame:
    """Rows of the most recent scan, one per (bucket, key).

    The newest ``scan_date`` is a scalar subquery, which Spark evaluates first
    and pushes into the Parquet scan as a filter.
    """
    newest = listing.select(F.max("scan_date")).scalar()
    return listing.filter(F.col("scan_date") == newest).dropDuplicates(OBJECT_KEY)


def normalize_listing(listing: DataFrame) -> DataFrame:
    """Clean object rows: unquoted etag, default storage class and blob type."""
    return listing.select(
        "bucket",
        "key",
        "size",
        "last_modified",
        strip_quotes("etag").alias("etag"),
        F.coalesce("storage_class", F.lit(DEFAULT_STORAGE_CLASS)).alias("storage_class"),
        F.coalesce("blob_type", F.lit(DEFAULT_BLOB_TYPE)).alias("blob_type"),
        "content_type",
        F.coalesce("metadata", F.create_map().cast("map<string,string>")).alias("metadata"),
    )


def inventory_from_scans(listing: DataFrame) -> DataFrame:
    """The inventory after applying every scan in date order.

    Applying scans one by one as upserts leaves, for each object, the row of
    the last scan that listed it; that is one partial-plus-final hash
    aggregate, so a hot bucket or key never lands whole in one task.
    """
    latest = F.max_by(
        F.struct("size", "last_modified", "etag"), "scan_date"
    )
    return (
        listing.groupBy("bucket", F.col("key").alias("file_key"))
        .agg(F.max("scan_date").alias("scan_date"), latest.alias("row"))
        .select(
            "bucket",
            "file_key",
            "scan_date",
            F.col("row.size").alias("size"),
            F.col("row.last_modified").alias("last_modified"),
            strip_quotes("row.etag").alias("etag"),
        )
    )


def refresh_inventory(inventory: DataFrame, scan: DataFrame) -> DataFrame:
    """Upsert one scan into an inventory; objects not in the scan keep their row.

    ``scan`` is listing rows of a single ``scan_date``. Re-applying the same
    scan gives the same inventory.
    """
    listed = inventory_from_scans(scan)
    kept = inventory.join(listed.select(*INVENTORY_KEY), INVENTORY_KEY, "left_anti")
    return kept.unionByName(listed)


def scan_summary(listing: DataFrame) -> DataFrame:
    """Per scan: distinct objects listed and their total size (0 when none)."""
    objects = listing.groupBy("scan_date", "bucket", "key").agg(F.max("size").alias("size"))
    return objects.groupBy("scan_date").agg(
        F.count(F.lit(1)).alias("files_processed"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("total_size"),
    )


def inventory_summary(objects: DataFrame) -> DataFrame:
    """Files processed and their total size for one scan; both 0 when it is empty."""
    return objects.agg(
        F.count(F.lit(1)).alias("files_processed"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("total_size"),
    )


def _checked_limit(limit: int, cap: int) -> int:
    if limit is None or limit < 0:
        raise ValueError(f"limit must be a non-negative integer, got {limit!r}")
    return min(int(limit), cap)


def _ranked(df: DataFrame, order: list, limit: int) -> DataFrame:
    """First ``limit`` rows in ``order`` with a 1-based rank.

    The limit plans as a top-k; the rank is numbered over those rows only.
    """
    top = df.orderBy(*order).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def recent_files(inventory: DataFrame, as_of_date: str, days: int = 1, limit: int = 100) -> DataFrame:
    """Files last seen in the ``days`` dates ending at ``as_of_date``.

    Newest date first, then bucket and key; ``days`` is capped at 365 and the
    limit at 1000 rows overall; ``days <= 0`` gives no rows.
    """
    limit = _checked_limit(limit, 1000)
    days = min(int(days), 365)
    end = F.to_date(F.lit(as_of_date))
    if days <= 0:
        rows = inventory.limit(0)
    else:
        rows = inventory.filter(F.col("scan_date").between(F.date_sub(end, days - 1), end))
    order = [F.col("scan_date").desc(), F.col("bucket"), F.col("file_key")]
    return _ranked(rows, order, limit).select(
        "rank", "bucket", "file_key", "scan_date", "size", "last_modified", "etag"
    )


def search_files(inventory: DataFrame, name: str, limit: int = 50, ignore_case: bool = False) -> DataFrame:
    """Inventory files whose key contains ``name``, by key then bucket.

    The needle is trimmed and lower-cased and must not be empty. Without
    ``ignore_case`` the key is compared as stored, so capitals never match.
    """
    needle = (name or "").strip().lower()
    if not needle:
        raise ValueError("search name must not be empty")
    limit = _checked_limit(limit, 500)
    key = F.lower("file_key") if ignore_case else F.col("file_key")
    rows = inventory.filter(key.contains(needle))
    order = [F.col("file_key"), F.col("bucket")]
    return _ranked(rows, order, limit).select("rank", "bucket", "file_key", "scan_date", "size")


def decode_prefix(path: str | None, plus_as_space: bool = True) -> str:
    """Percent-decode a folder parameter once and end it with '/'."""
    text = path or ""
    text = unquote_plus(text) if plus_as_space else unquote(text)
    if text and not text.endswith("/"):
        text += "/"
    return text


def list_prefix(objects: DataFrame, path: str = "", limit: int | None = 100, plus_as_space: bool = True) -> DataFrame:
    """Objects under a folder, subfolders included, in binary key order.

    ``objects`` is one row per key (for one bucket). Returns the first
    ``limit`` keys with size, modification time, storage class and the number
    of rows returned. Without a limit every key is listed, unnumbered and
    without the number of rows, so that no task holds the whole listing.
    """
    prefix = decode_prefix(path, plus_as_space)
    rows = objects.filter(F.col("key").startswith(prefix)) if prefix else objects
    if limit is None:
        return rows.select("key", "size", "last_modified",
                           F.coalesce("storage_class", F.lit(DEFAULT_STORAGE_CLASS)).alias("storage_class")).orderBy("key")
    limit = _checked_limit(limit, (1 << 31) - 1)
    ranked = _ranked(rows, [F.col("key")], limit)
    return ranked.select(
        "rank",
        "key",
        "size",
        "last_modified",
        F.coalesce("storage_class", F.lit(DEFAULT_STORAGE_CLASS)).alias("storage_class"),
        F.count(F.lit(1)).over(Window.partitionBy()).cast("int").alias("total"),
    )


def lifecycle_plan(
    objects: DataFrame,
    as_of,
    prefixes=("logs/",),
    cool: int = 30,
    archive: int = 90,
    delete: int = 365,
) -> DataFrame:
    """Lifecycle action due for each block blob under a prefix; deletes nothing.

    ``age_days`` is whole days since modification; the latest due stage wins.
    """
    if not (0 <= cool <= archive <= delete):
        raise ValueError("stage ages must satisfy 0 <= cool <= archive <= delete")
    as_of_ts = ts_lit(as_of)
    age_us = F.unix_micros(as_of_ts) - F.unix_micros("last_modified")
    age_days = F.floor(age_us / F.lit(86_400_000_000)).cast("int")
    under = F.lit(False)
    for p in prefixes:
        under = under | F.col("key").startswith(p)
    block = F.coalesce("blob_type", F.lit(DEFAULT_BLOB_TYPE)) == DEFAULT_BLOB_TYPE
    action = (
        F.when(F.col("age_days") > delete, "delete")
        .when(F.col("age_days") > archive, "archive")
        .when(F.col("age_days") > cool, "cool")
    )
    return (
        objects.filter(block & under)
        .select("bucket", "key", "last_modified", age_days.alias("age_days"))
        .withColumn("action", action)
        .filter(F.col("action").isNotNull())
    )


def storage_usage(objects: DataFrame) -> DataFrame:
    """Object count, bytes and largest object per bucket, top folder and extension."""
    name = base_name("key")
    prefix = F.when(F.col("key").contains("/"), F.substring_index("key", "/", 1)).otherwise("")
    extension = F.when(name.contains("."), F.lower(F.substring_index(name, ".", -1))).otherwise("")
    return (
        objects.select("bucket", prefix.alias("prefix"), extension.alias("extension"), "size")
        .groupBy("bucket", "prefix", "extension")
        .agg(
            F.count(F.lit(1)).alias("objects"),
            F.sum("size").cast("bigint").alias("total_bytes"),
            F.max("size").alias("largest"),
        )
    )


def vanished_objects(listing: DataFrame) -> DataFrame:
    """Objects some earlier scan listed but the latest scan did not."""
    newest = listing.select(F.max("scan_date")).scalar()
    seen = listing.groupBy(*OBJECT_KEY).agg(
        F.max("scan_date").alias("last_seen"),
        F.max_by("size", "scan_date").alias("size"),
    )
    return seen.filter(F.col("last_seen") < newest).select(
        "bucket",
        "key",
        "last_seen",
        "size",
        F.datediff(newest, F.col("last_seen")).alias("days_missing"),
    )


def inventory_changes(listing: DataFrame) -> DataFrame:
    """INSERT, MODIFY and REMOVE records between consecutive scans.

    Scans are numbered by date (one row per distinct date, a table bounded by
    the calendar, so it is broadcast). Each object's appearances are compared
    with its previous and next appearance: a gap of more than one scan means
    it was removed after the earlier one and inserted again at the later one.
    """
    scans = listing.select("scan_date").distinct()
    scans = scans.select(
        "scan_date",
        F.row_number().over(Window.orderBy("scan_date")).alias("scan_no"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("last_no"),
    )
    rows = (
        listing.select("scan_date", "bucket", "key", "size", strip_quotes("etag").alias("etag"))
        .dropDuplicates(["scan_date", "bucket", "key"])
        .join(F.broadcast(scans), "scan_date")
    )
    w = Window.partitionBy(*OBJECT_KEY).orderBy("scan_no")
    rows = rows.select(
        "*",
        F.lag("scan_no").over(w).alias("prev_no"),
        F.lag("size").over(w).alias("prev_size"),
        F.lag("etag").over(w).alias("prev_etag"),
        F.lead("scan_no").over(w).alias("next_no"),
    )
    contiguous = F.col("prev_no") == F.col("scan_no") - 1
    changed = (~F.col("size").eqNullSafe(F.col("prev_size"))) | (~F.col("etag").eqNullSafe(F.col("prev_etag")))
    def record(no: Column, change: str, old: Column, new: Column) -> Column:
        return F.struct(no.cast("bigint").alias("scan_no"), F.lit(change).alias("change"),
                        old.cast("bigint").alias("old_size"), new.cast("bigint").alias("new_size"))

    none = F.lit(None)
    here = (
        F.when((F.col("scan_no") > 1) & (F.col("prev_no").isNull() | ~contiguous),
               record(F.col("scan_no"), "INSERT", none, F.col("size")))
        .when(contiguous & changed, record(F.col("scan_no"), "MODIFY", F.col("prev_size"), F.col("size")))
    )
    gone = (F.col("scan_no") < F.col("last_no")) & (
        F.col("next_no").isNull() | (F.col("next_no") != F.col("scan_no") + 1))
    after = F.when(gone, record(F.col("scan_no") + 1, "REMOVE", F.col("size"), none))
    # Each listed row yields at most two records, in one pass over the rows.
    records = rows.select("bucket", "key", F.explode(F.array(here, after)).alias("r")).filter(F.col("r").isNotNull())
    dates = scans.select(F.col("scan_no").cast("bigint").alias("r_no"), F.col("scan_date"))
    return records.join(F.broadcast(dates), F.col("r.scan_no") == F.col("r_no")).select(
        "scan_date", "bucket", "key", F.col("r.change").alias("change"), F.col("r.old_size").alias("old_size"),
        F.col("r.new_size").alias("new_size"),
    )


def bucket_growth(listing: DataFrame) -> DataFrame:
    """Objects and bytes per bucket and scan, with the byte change since the bucket's previous scan.

    Per-(bucket, scan) totals are an aggregate; the lookback then runs over
    one row per bucket and scan date, a table bounded by buckets times days.
    """
    per_object = listing.groupBy("scan_date", "bucket", "key").agg(F.max("size").alias("size"))
    totals = per_object.groupBy("bucket", "scan_date").agg(
        F.count(F.lit(1)).alias("objects"), F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("total_bytes"))
    w = Window.partitionBy("bucket").orderBy("scan_date")
    return totals.select(
        "bucket", "scan_date", "objects", "total_bytes",
        (F.col("total_bytes") - F.lag("total_bytes").over(w)).alias("bytes_added"),
    )

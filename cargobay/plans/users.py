"""Keyed user-table jobs over the version history and the mutation requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargobay.functions import ts_lit
from cargobay.operators import keyed
from cargobay.session import run_folder, to_utc, use_utc
from cargobay.sources.tables import read_table, write_new

AS_OF = "2026-03-31 00:00:00"
EXPORT_AS_OF = "2026-03-16 00:00:00"
USER_COLUMNS = ["userId", *keyed.USER_ATTRIBUTES]


def _versions(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "user_versions")


def current_users(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """The user table at ``as_of``: latest version per key, deleted keys dropped."""
    return keyed.snapshot_as_of(_versions(spark, root), keyed.USER_KEY, ts_lit(as_of))


def user_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Live user versions upserted into an empty table, last write winning."""
    updates = _versions(spark, root).filter(~F.col("deleted")).select(*USER_COLUMNS, *keyed.VERSION_ORDER)
    return keyed.upsert_items(None, updates, keyed.USER_KEY, keyed.VERSION_ORDER)


def users_snapshot_as_of(spark: SparkSession, root: str, as_of: str = EXPORT_AS_OF) -> DataFrame:
    """User table contents at an instant."""
    return current_users(spark, root, as_of).select(*USER_COLUMNS, *keyed.VERSION_ORDER)


def user_change_feed(spark: SparkSession, root: str, view: str = "NEW_AND_OLD_IMAGES") -> DataFrame:
    """Insert, modify and remove records per user with old and new email and status."""
    feed = keyed.change_feed(_versions(spark, root), keyed.USER_KEY, keyed.USER_ATTRIBUTES, view=view)
    return feed.select("userId", "seq", "version_ts", "event_name", "old_email", "new_email", "old_status",
                       "new_status")


def apply_user_mutations(spark: SparkSession, root: str) -> DataFrame:
    """Batched keyed writes applied in batch order; surviving items with attributes."""
    use_utc(spark)
    items, _ = keyed.apply_mutations(read_table(spark, root, "user_mutations"))
    return items


def user_mutation_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected mutation request with its reason."""
    use_utc(spark)
    _, rejects = keyed.apply_mutations(read_table(spark, root, "user_mutations"))
    return rejects


def users_by_email(spark: SparkSession, root: str, of_user: str = "usr-000000000001",
                   as_of: str = AS_OF) -> DataFrame:
    """Current users sharing the exact email of one user (an index lookup)."""
    users = current_users(spark, root, as_of).select(*USER_COLUMNS)
    email = users.filter(F.col("userId") == of_user).select(F.max("email")).scalar()
    return keyed.query_index(users, "email", email)


def users_by_status(spark: SparkSession, root: str, status: str = "active", limit: int = 50,
                    as_of: str = AS_OF) -> DataFrame:
    """Current users with a status, oldest first, projecting key and email."""
    users = current_users(spark, root, as_of)
    return keyed.query_index(users, "status", status, range_col="createdAt",
                             include=["userId", "email", "createdAt"], limit=limit)


def mutation_target_lookup(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Current items of every key named by a mutation request."""
    requested = read_table(spark, root, "user_mutations").select("userId")
    users = current_users(spark, root, as_of).select(*USER_COLUMNS)
    return keyed.get_items(users, requested, keyed.USER_KEY)


def user_ttl_split(spark: SparkSession, root: str, as_of: str = AS_OF, out: str | None = None) -> DataFrame:
    """Current users flagged expired by their epoch expiry, written as live and expired outputs."""
    now = int(to_utc(as_of).timestamp())
    flagged = keyed.ttl_split(current_users(spark, root, as_of), now).select("userId", "expiresAt", "expired")
    write_new(spark, flagged.write.partitionBy("expired").format("parquet"), out or run_folder(spark, "user_ttl"))
    return flagged


def user_export_typed_json(spark: SparkSession, root: str, as_of: str = EXPORT_AS_OF,
                           out: str | None = None) -> DataFrame:
    """The user table at an instant as type-tagged JSON lines, written as text files."""
    items = keyed.typed_json(current_users(spark, root, as_of), keyed.USER_KEY, USER_COLUMNS)
    target = out or run_folder(spark, "user_export")
    write_new(spark, items.select("item").write.format("text"), target)
    return items


UPSERT_WINNERS_SQL = """
SELECT userId, email, createdAt, status, expiresAt, version_ts, seq, 'inserted' AS outcome
FROM (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY version_ts DESC, seq DESC) AS rn
      FROM user_versions WHERE NOT deleted) WHERE rn = 1
"""

SNAPSHOT_SQL = """
SELECT userId, email, createdAt, status, expiresAt, version_ts, seq
FROM (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY version_ts DESC, seq DESC) AS rn
      FROM user_versions WHERE version_ts <= TIMESTAMPTZ '2026-03-16 00:00:00+00') WHERE rn = 1 AND NOT deleted
"""

USERS_STATUS_INDEX_SQL = """
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY version_ts DESC, seq DESC) AS rn
             FROM user_versions WHERE version_ts <= TIMESTAMPTZ '2026-03-31 00:00:00+00') WHERE rn = 1 AND NOT deleted)
SELECT CAST(row_number() OVER (ORDER BY createdAt, userId) AS INT) AS rank, userId, email, createdAt
FROM cur WHERE status = 'active' AND createdAt IS NOT NULL ORDER BY createdAt, userId LIMIT 50
"""

TTL_SPLIT_SQL = """
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY version_ts DESC, seq DESC) AS rn
             FROM user_versions WHERE version_ts <= TIMESTAMPTZ '2026-03-31 00:00:00+00') WHERE rn = 1 AND NOT deleted)
SELECT userId, expiresAt, coalesce(expiresAt < 1774915200, false) AS expired FROM cur
"""

CHANGE_FEED_SQL = """
WITH v AS (SELECT DISTINCT * FROM user_versions),
l AS (SELECT *, lag(deleted) OVER w AS pd, lag(email) OVER w AS pe, lag(status) OVER w AS ps,
             lag(createdAt) OVER w AS pc, lag(expiresAt) OVER w AS px
      FROM v WINDOW w AS (PARTITION BY userId ORDER BY version_ts, seq)),
e AS (SELECT *, CASE WHEN NOT deleted AND coalesce(pd, true) THEN 'INSERT'
                     WHEN NOT deleted AND pd = false AND (email IS DISTINCT FROM pe OR status IS DISTINCT FROM ps
                          OR createdAt IS DISTINCT FROM pc OR expiresAt IS DISTINCT FROM px) THEN 'MODIFY'
                     WHEN deleted AND pd = false THEN 'REMOVE' END AS event_name FROM l)
SELECT userId, seq, version_ts, event_name,
       CASE WHEN event_name <> 'INSERT' THEN pe END AS old_email, CASE WHEN event_name <> 'REMOVE' THEN email END AS new_email,
       CASE WHEN event_name <> 'INSERT' THEN ps END AS old_status, CASE WHEN event_name <> 'REMOVE' THEN status END AS new_status
FROM e WHERE event_name IS NOT NULL
"""

CURRENT_USERS_SQL = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY version_ts DESC, seq DESC) AS rn
               FROM user_versions WHERE version_ts <= TIMESTAMPTZ '2026-03-31 00:00:00+00') WHERE rn = 1 AND NOT deleted
"""

EMAIL_INDEX_SQL = f"""
WITH cur AS ({CURRENT_USERS_SQL})
SELECT userId, email, createdAt, status, expiresAt FROM cur
WHERE email = (SELECT email FROM cur WHERE userId = 'usr-000000000001')
"""

MUTATION_TARGETS_SQL = f"""
WITH cur AS ({CURRENT_USERS_SQL})
SELECT userId, email, createdAt, status, expiresAt FROM cur
WHERE userId IN (SELECT userId FROM user_mutations WHERE userId IS NOT NULL)
"""

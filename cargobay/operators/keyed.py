"""Keyed tables: upserts, snapshots, change feeds, mutations and lookups.

A keyed table is a DataFrame plus its key columns. A history holds one row per
version with ``version_ts`` and a unique ``seq`` (the tiebreak), and a
``deleted`` flag whose attributes are NULL. Copies of a version share ``seq``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargobay.functions import json_value
from cargobay.operators.events import latest_per_key
from cargobay.operators.ordered import hour_chunk, last_before
from cargobay.session import shared_root

VERSION_ORDER = ["version_ts", "seq"]
USER_KEY = ["userId"]
USER_ATTRIBUTES = ["email", "createdAt", "status", "expiresAt"]
VALID_ACTIONS = ["INSERT", "UPDATE", "DELETE"]
# Batches per chunk when looking back over a key's earlier requests.
BATCH_CHUNK = 4096


def distinct_versions(history: DataFrame) -> DataFrame:
    """One row per version; repeated rows share ``seq`` and are identical."""
    return history.dropDuplicates(["seq"])


def upsert_items(table: DataFrame | None, updates: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Whole-row upsert: per key the greatest ``order`` among stored and new rows wins.

    Returns the table with an ``outcome`` column, 'inserted' for keys new to
    the table and 'updated' for keys it already held. The stored row takes
    part in the choice, so replaying the same updates changes nothing. One
    hash aggregate over the union: a hot key never sits whole in one task.
    """
    cols = updates.columns
    new = updates.select(*cols, F.lit(0).alias("_stored"))
    rows = new if table is None else table.select(*cols, F.lit(1).alias("_stored")).unionByName(new)
    winner = F.max_by(F.struct(*[c for c in cols if c not in keys]), F.struct(*order))
    merged = rows.groupBy(*keys).agg(winner.alias("w"), F.max("_stored").alias("_stored"))
    return merged.select(
        *keys,
        *[F.col(f"w.{c}").alias(c) for c in cols if c not in keys],
        F.when(F.col("_stored") == 1, "updated").otherwise("inserted").alias("outcome"),
    )


def snapshot_as_of(history: DataFrame, keys: list[str], as_of: Column, order: list[str] = VERSION_ORDER,
                   deleted_col: str = "deleted") -> DataFrame:
    """Table contents at an instant: the latest version per key at or before it, minus deletes."""
    visible = history.filter(F.col(order[0]) <= as_of)
    latest = latest_per_key(visible, keys, order)
    return latest.filter(~F.col(deleted_col)).drop(deleted_col)


def change_feed(history: DataFrame, keys: list[str], image: list[str], view: str = "NEW_AND_OLD_IMAGES",
                order: list[str] = VERSION_ORDER, deleted_col: str = "deleted") -> DataFrame:
    """INSERT, MODIFY and REMOVE records per key with old and new images.

    A live version after nothing or after a delete is an INSERT; a live
    version whose image differs (NULL-safe) from the previous one is a MODIFY;
    a delete after a live version is a REMOVE; other writes give no record.
    ``view`` is one of KEYS_ONLY, NEW_IMAGE, OLD_IMAGE, NEW_AND_OLD_IMAGES.
    """
    views = {"KEYS_ONLY": (False, False), "NEW_IMAGE": (False, True), "OLD_IMAGE": (True, False),
             "NEW_AND_OLD_IMAGES": (True, True)}
    if view not in views:
        raise ValueError(f"unknown view {view!r}; expected one of {sorted(views)}")
    with_old, with_new = views[view]
    versions = distinct_versions(history).select(*keys, *order, deleted_col, *image)
    prev = last_before(versions, keys, order, F.struct(deleted_col, *image), hour_chunk(order[0]), "_prev")
    prev = prev.select(
        "*",
        F.col(f"_prev.{deleted_col}").alias("_prev_deleted"),
        *[F.col(f"_prev.{c}").alias(f"_old_{c}") for c in image],
    ).drop("_prev")
    same = F.lit(True)
    for c in image:
        same = same & F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    live, prev_live = ~F.col(deleted_col), F.col("_prev_deleted") == F.lit(False)
    event = (
        F.when(live & ~F.coalesce(prev_live, F.lit(False)), "INSERT")
        .when(live & prev_live & ~same, "MODIFY")
        .when(~live & F.coalesce(prev_live, F.lit(False)), "REMOVE")
    )
    rows = prev.withColumn("event_name", event).filter(F.col("event_name").isNotNull())
    out = [*keys, *order, "event_name"]
    for c in image:
        old = F.when(F.col("event_name") != "INSERT", F.col(f"_old_{c}"))
        new = F.when(F.col("event_name") != "REMOVE", F.col(c))
        if with_old:
            out.append(old.alias(f"old_{c}"))
        if with_new:
            out.append(new.alias(f"new_{c}"))
    return rows.select(*out)


def get_items(table: DataFrame, keys_df: DataFrame, keys: list[str]) -> DataFrame:
    """Batch get: the table rows whose key is in ``keys_df`` (each row once)."""
    wanted = keys_df.select(*keys).dropna()
    return table.join(wanted, keys, "left_semi")


def query_index(table: DataFrame, hash_col: str, value, range_col: str | None = None,
                include: list[str] | None = None, limit: int | None = None, tiebreak: list[str] = USER_KEY
                ) -> DataFrame:
    """Rows whose ``hash_col`` equals ``value``, ordered by ``range_col``, projected.

    Rows with a NULL index key are not in the index. With a limit the result
    carries a 1-based ``rank`` and plans as a top-k.
    """
    target = value if isinstance(value, Column) else F.lit(value)
    rows = table.filter(F.col(hash_col) == target)
    order = []
    if range_col is not None:
        rows = rows.filter(F.col(range_col).isNotNull())
        order = [F.col(range_col), *[F.col(c) for c in tiebreak]]
    cols = include or table.columns
    if limit is None:
        return rows.select(*cols)
    if limit < 0:
        raise ValueError("limit must not be negative")
    order = order or [F.col(c) for c in tiebreak]
    top = rows.orderBy(*order).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *cols)


def ttl_split(table: DataFrame, now_epoch_s: int, ttl_col: str = "expiresAt") -> DataFrame:
    """Flags items whose epoch expiry is before ``now``; a NULL expiry never expires."""
    expired = F.col(ttl_col).isNotNull() & (F.col(ttl_col) < F.lit(now_epoch_s))
    return table.withColumn("expired", expired)


def typed_json(table: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Each item as type-tagged JSON: {"S": text} for strings, {"N": "digits"} for numbers, {"BOOL": true}.

    NULL attributes are left out of the object.
    """
    types = dict(table.dtypes)
    fields = []
    for c in columns:
        if types[c] in ("string",):
            tagged = F.struct(F.col(c).alias("S"))
        elif types[c] in ("binary",):
            tagged = F.struct(F.base64(c).alias("B"))
        elif types[c] in ("boolean",):
            tagged = F.struct(F.col(c).alias("BOOL"))
        else:
            tagged = F.struct(F.col(c).cast("string").alias("N"))
        fields.append(F.when(F.col(c).isNotNull(), tagged).alias(c))
    return table.select(*keys, F.to_json(F.struct(*fields)).alias("item"))


# --------------------------------------------------------------- mutations

def apply_mutations(mutations: DataFrame, key: str = "userId", table: DataFrame | None = None
                    ) -> tuple[DataFrame, DataFrame]:
    """Apply keyed INSERT, UPDATE and DELETE requests batch by batch to a table.

    ``table`` (key plus attribute columns) is the starting content; without
    it the table starts empty. Stored items enter as accepted inserts placed
    before every batch, so they follow the same rules as loaded ones.

    ``mutations`` has ``mutation_id, batch_no, action, <key>, attributes``
    (a JSON object text). Returns ``(items, rejects)``: one row per surviving
    item with its attributes as JSON object text, and one row per rejected
    request with a reason.

    Whether a key exists before a request depends only on the last well-formed
    INSERT or DELETE for that key in an earlier batch: an INSERT leaves the key
    present whether or not it was accepted, a DELETE leaves it absent, an
    UPDATE changes nothing. So acceptance is a running ``last`` over each
    key's requests, and the final attributes are an aggregate over the
    accepted INSERT that opened the item and the accepted UPDATEs after it.
    """
    if table is not None:
        stored = table.select(
            F.lit(-1).cast("bigint").alias("mutation_id"),
            F.lit(None).cast("bigint").alias("batch_no"),
            F.lit("INSERT").alias("action"),
            F.col(key),
            F.to_json(F.struct(*[c for c in table.columns if c != key]), {"ignoreNullFields": "false"})
            .alias("attributes"),
        )
        first = mutations.select(F.min("batch_no")).scalar()
        stored = stored.withColumn("batch_no", F.coalesce(first, F.lit(0)) - 1)
        mutations = mutations.select("mutation_id", "batch_no", "action", key, "attributes").unionByName(stored)
    action = F.upper(F.col("action"))
    attrs = json_value("attributes", "map<string,string>")
    m = mutations.select(
        "mutation_id", "batch_no", key, "attributes", action.alias("op"), attrs.isNotNull().alias("is_object"),
    )
    named = m.filter(F.col(key).isNotNull()).groupBy("batch_no", key).agg(F.count(F.lit(1)).alias("in_batch"))
    m = m.join(named, ["batch_no", key], "left")
    shape = (
        F.when(F.col(key).isNull(), "null_key")
        .when(~F.col("op").isin(VALID_ACTIONS), "invalid_action")
        .when(F.col("in_batch") > 1, "duplicate_key")
        .when((F.col("op") != "DELETE") & ~F.col("is_object"), "invalid_attributes")
    )
    m = m.withColumn("shape_error", shape)
    order = ["batch_no", "mutation_id"]
    opener = F.when(F.col("shape_error").isNull() & F.col("op").isin("INSERT", "DELETE"), F.col("op"))
    keyed_rows = last_before(m.filter(F.col(key).isNotNull()), [key], order, opener,
                             F.floor(F.col("batch_no") / F.lit(BATCH_CHUNK)), "_last")
    m = keyed_rows.unionByName(m.filter(F.col(key).isNull()).withColumn("_last", F.lit(None).cast("string")))
    exists = F.coalesce(F.col("_last") == "INSERT", F.lit(False))
    reason = (
        F.when(F.col("shape_error").isNotNull(), F.col("shape_error"))
        .when((F.col("op") == "INSERT") & exists, "key_exists")
        .when(F.col("op").isin("UPDATE", "DELETE") & ~exists, "key_missing")
    )
    # The classified requests feed four branches below; a reliable checkpoint
    # in the shared folder computes them once and cuts the lineage.
    shared_root(m.sparkSession)
    m = m.withColumn("reason", reason).checkpoint()
    rejects = m.filter(F.col("reason").isNotNull() & (F.col("mutation_id") >= 0)).select(
        "mutation_id", "batch_no", key, "op", "reason")

    accepted = m.filter(F.col("reason").isNull())
    last_open = accepted.filter(F.col("op").isin("INSERT", "DELETE")).groupBy(key).agg(
        F.max_by(F.struct("op", "batch_no", "mutation_id"), F.struct(*order)).alias("o")
    )
    alive = last_open.filter(F.col("o.op") == "INSERT").select(
        key, F.col("o.batch_no").alias("open_batch"), F.col("o.mutation_id").alias("open_id")
    )
    since_open = accepted.filter(F.col("op").isin("INSERT", "UPDATE")).join(alive, key).filter(
        F.struct("batch_no", "mutation_id") >= F.struct(F.col("open_batch"), F.col("open_id"))
    )
    # Attribute values stay variants so numbers, strings and nulls keep their
    # JSON type in the output object.
    pairs = since_open.select(
        key, "batch_no", "mutation_id",
        F.explode(json_value("attributes", "map<string,variant>")).alias("name", "value"),
    )
    final = pairs.groupBy(key, "name").agg(F.max_by("value", F.struct(*order)).alias("value"))
    objects = final.groupBy(key).agg(
        F.to_json(F.map_from_entries(F.collect_list(F.struct("name", "value")))).alias("attributes")
    )
    items = alive.select(key).join(objects, key, "left").select(
        key, F.coalesce("attributes", F.lit("{}")).alias("attributes")
    )
    return items, rejects

"""Inventory, listing and keyed-table operators on built rows, with brute-force checks."""

import json
import random
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from cargobay.operators import catalog, keyed

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)
LISTING = ("scan_date date, bucket string, key string, size bigint, last_modified timestamp, etag string, "
           "storage_class string, content_type string, blob_type string, metadata map<string,string>")


def _listing(spark, rows):
    full = [(d, "b", k, s, T0, e, None, None, None, None) for d, k, s, e in rows]
    return spark.createDataFrame(full, LISTING)


def test_inventory_keeps_vanished_files_as_last_seen(spark):
    d1, d2 = date(2026, 3, 1), date(2026, 3, 2)
    listing = _listing(spark, [(d1, "a", 1, '"e1"'), (d1, "b", 2, "e2"), (d2, "a", 3, '"e3"'), (d2, "a", 3, '"e3"')])
    inv = catalog.inventory_from_scans(listing)
    got = {r.file_key: (r.scan_date, r.size, r.etag) for r in inv.collect()}
    assert got == {"a": (d2, 3, "e3"), "b": (d1, 2, "e2")}
    assert [r.file_key for r in catalog.recent_files(inv, "2026-03-02", days=1).collect()] == ["a"]
    assert [r.file_key for r in catalog.recent_files(inv, "2026-03-02", days=2).collect()] == ["a", "b"]
    assert catalog.recent_files(inv, "2026-03-02", days=0).count() == 0
    # Re-applying the last scan leaves the inventory unchanged.
    again = catalog.refresh_inventory(inv, listing.filter(F.col("scan_date") == d2))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, inv.collect()))


def test_list_prefix_orders_keys_and_defaults_storage_class(spark):
    rows = [(date(2026, 3, 1), k, 12, "e") for k in ["test/test1.txt", "test/subfolder/test2.txt", "other/x"]]
    objects = catalog.latest_scan(_listing(spark, rows))
    got = catalog.list_prefix(objects, path="test").collect()
    assert [r.key for r in got] == ["test/subfolder/test2.txt", "test/test1.txt"]
    assert all(r.total == 2 and r.size == 12 and r.storage_class == "STANDARD" for r in got)
    assert catalog.decode_prefix("uploads%2Fdati+x", plus_as_space=True) == "uploads/dati x/"
    assert catalog.decode_prefix("a+b", plus_as_space=False) == "a+b/"
    assert catalog.decode_prefix("100%") == "100%/"


def test_search_is_case_sensitive_unless_asked(spark):
    rows = [(date(2026, 3, 1), k, 1, "e") for k in ["Report.csv", "report.csv", "x/REPORT.txt"]]
    inv = catalog.inventory_from_scans(_listing(spark, rows))
    assert [r.file_key for r in catalog.search_files(inv, " Report ").collect()] == ["report.csv"]
    assert len(catalog.search_files(inv, "Report", ignore_case=True).collect()) == 3


def test_change_feed_between_scans_matches_brute_force(spark):
    rng = random.Random(7)
    days = [date(2026, 3, d) for d in range(1, 7)]
    rows = []
    for key in "abcdefgh":
        for d in days:
            if rng.random() < 0.7:
                rows.append((d, key, rng.choice([1, 2]), rng.choice(["x", '"x"', "y"])))
    listing = _listing(spark, rows)
    got = {(r.scan_date, r.key, r.change, r.old_size, r.new_size)
           for r in catalog.inventory_changes(listing).collect()}
    present = {}
    for d, k, s, e in rows:
        present[(d, k)] = (s, e.strip('"'))
    scans = sorted({d for d, *_ in rows})
    want = set()
    for prev, cur in zip(scans, scans[1:]):
        for k in "abcdefgh":
            a, b = present.get((prev, k)), present.get((cur, k))
            if a is None and b is not None:
                want.add((cur, k, "INSERT", None, b[0]))
            elif a is not None and b is None:
                want.add((cur, k, "REMOVE", a[0], None))
            elif a is not None and a != b:
                want.add((cur, k, "MODIFY", a[0], b[0]))
    assert got == want


HISTORY = ("userId string, email string, createdAt bigint, status string, expiresAt bigint, "
           "version_ts timestamp, seq bigint, deleted boolean")


def test_snapshot_change_feed_and_upsert(spark):
    v = [("u1", "a@x", 1, "active", None, T0, 1, False),
         ("u1", "a@x", 1, "active", None, T0 + timedelta(hours=1), 2, False),
         ("u1", "A@x", 1, "active", None, T0 + timedelta(hours=2), 3, False),
         ("u1", None, None, None, None, T0 + timedelta(hours=3), 4, True),
         ("u1", "b@x", 2, "new", 5, T0 + timedelta(hours=4), 5, False),
         ("u2", None, None, None, None, T0, 6, True),
         ("u3", "c@x", 3, None, None, T0, 7, False),
         ("u3", "c@x", 3, None, None, T0, 7, False)]
    hist = spark.createDataFrame(v, HISTORY)
    feed = [(r.seq, r.event_name) for r in keyed.change_feed(hist, ["userId"], keyed.USER_ATTRIBUTES)
            .orderBy("seq").collect()]
    assert feed == [(1, "INSERT"), (3, "MODIFY"), (4, "REMOVE"), (5, "INSERT"), (7, "INSERT")]
    snap = keyed.snapshot_as_of(hist, ["userId"], F.lit(T0 + timedelta(hours=3)))
    assert sorted(r.userId for r in snap.collect()) == ["u3"]
    # Replaying the feed's new images up to an instant reproduces the snapshot.
    at = T0 + timedelta(hours=2, minutes=30)
    snap = {r.userId: r.email for r in keyed.snapshot_as_of(hist, ["userId"], F.lit(at)).collect()}
    replay = {}
    for r in keyed.change_feed(hist, ["userId"], keyed.USER_ATTRIBUTES).orderBy("version_ts", "seq").collect():
        if r.version_ts.replace(tzinfo=timezone.utc) > at:
            continue
        if r.event_name == "REMOVE":
            replay.pop(r.userId, None)
        else:
            replay[r.userId] = r.new_email
    assert replay == snap
    updates = hist.filter(~F.col("deleted")).drop("deleted")
    first = keyed.upsert_items(None, updates, ["userId"], keyed.VERSION_ORDER)
    assert {r.outcome for r in first.collect()} == {"inserted"}
    again = keyed.upsert_items(first.drop("outcome"), updates, ["userId"], keyed.VERSION_ORDER)
    assert {r.outcome for r in again.collect()} == {"updated"}
    assert sorted(map(tuple, again.drop("outcome").collect())) == sorted(map(tuple, first.drop("outcome").collect()))


def _apply_by_hand(rows):
    """Sequential model: apply requests one batch after another."""
    table, rejects = {}, {}
    for batch in sorted({r[1] for r in rows}):
        reqs = [r for r in rows if r[1] == batch]
        counts = {}
        for r in reqs:
            counts[r[4]] = counts.get(r[4], 0) + 1
        for mid, _, op, raw_op, key, attrs in sorted(reqs):
            op = (raw_op or "").upper()
            try:
                parsed = json.loads(attrs) if attrs is not None else None
            except ValueError:
                parsed = None
            if key is None:
                rejects[mid] = "null_key"
            elif op not in ("INSERT", "UPDATE", "DELETE"):
                rejects[mid] = "invalid_action"
            elif counts[key] > 1:
                rejects[mid] = "duplicate_key"
            elif op != "DELETE" and not isinstance(parsed, dict):
                rejects[mid] = "invalid_attributes"
            elif op == "INSERT":
                if key in table:
                    rejects[mid] = "key_exists"
                else:
                    table[key] = dict(parsed)
            elif key not in table:
                rejects[mid] = "key_missing"
            elif op == "UPDATE":
                table[key].update(parsed)
            else:
                del table[key]
    return table, rejects


def test_mutations_match_sequential_application(spark):
    rng = random.Random(3)
    rows = []
    for mid in range(300):
        key = rng.choice(["u1", "u2", "u3", "u4", None])
        op = rng.choice(["INSERT", "UPDATE", "DELETE", "update", "UPSERT"])
        attrs = rng.choice(['{"a": 1}', '{"b": "x", "a": null}', "{}", "not json", '[1]', None,
                            '{"c": {"d": 2}}', '{"a": "1"}'])
        rows.append((mid, rng.randint(0, 60), op, op, key, attrs))
    df = spark.createDataFrame([(m, b, ro, k, a) for m, b, _, ro, k, a in rows],
                               "mutation_id bigint, batch_no bigint, action string, userId string, attributes string")
    df = df.withColumn("issued_at", F.current_timestamp())
    items, rejects = keyed.apply_mutations(df)
    want_table, want_rejects = _apply_by_hand(rows)
    got_table = {r.userId: json.loads(r.attributes) for r in items.collect()}
    assert got_table == want_table
    assert {r.mutation_id: r.reason for r in rejects.collect()} == want_rejects


def test_mutations_on_a_stored_table(spark):
    table = spark.createDataFrame([("u1", "a@x", 1), ("u2", None, 2)], "userId string, email string, createdAt bigint")
    muts = spark.createDataFrame(
        [(1, 5, "INSERT", "u1", '{"email": "dup"}'), (2, 5, "UPDATE", "u2", '{"email": "b@x"}'),
         (3, 6, "DELETE", "u1", None), (4, 7, "INSERT", "u1", '{"email": "new"}')],
        "mutation_id bigint, batch_no bigint, action string, userId string, attributes string")
    items, rejects = keyed.apply_mutations(muts, table=table)
    got = {r.userId: json.loads(r.attributes) for r in items.collect()}
    assert got == {"u1": {"email": "new"}, "u2": {"email": "b@x", "createdAt": 2}}
    assert {r.mutation_id: r.reason for r in rejects.collect()} == {1: "key_exists"}

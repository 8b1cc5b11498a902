"""Stored indexes of the user table, kept current while versions arrive in any order."""

import datetime as dt
import random

from cargobay.streaming import indexes
from frames import assert_same, data_dir, duck

SCHEMA = "userId string, email string, createdAt bigint, status string, version_ts timestamp, seq bigint, deleted boolean"
NOON = dt.datetime(2026, 3, 1, 12)


def _arrive(spark, rows, folder, name):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def _stream(spark, folder):
    return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", True).parquet(folder)


def test_indexes_equal_reference_sql(spark):
    for scale in ("sf0.01", "odd"):
        root = data_dir(scale)
        assert_same(indexes.user_index_maintenance(spark, root), duck(root), indexes.USER_INDEX_ENTRIES_SQL)


def test_any_order_and_restarts_give_the_same_entries(spark, tmp_path):
    rng = random.Random(5)
    big = 2**60 + 1
    rows = []
    for seq in range(120):
        gone = rng.random() < 0.2
        rows.append((f"u{rng.randrange(9)}", None if gone else rng.choice(["a@x", "A@x", " a@x", "", None]),
                     None if gone else rng.choice([big, 7, None]), None if gone else rng.choice(["on", "off", None]),
                     NOON + dt.timedelta(hours=rng.randrange(40)), seq, gone))
    latest = {}
    for r in rows:
        if r[0] not in latest or (r[4], r[5]) > (latest[r[0]][4], latest[r[0]][5]):
            latest[r[0]] = r
    want = {("email", u, r[1], None) for u, r in latest.items() if r[1] is not None}
    want |= {("status", u, r[3], r[2]) for u, r in latest.items() if r[3] is not None and r[2] is not None}
    rng.shuffle(rows)
    for part in range(4):
        _arrive(spark, rows[part * 30:part * 30 + 40], str(tmp_path / "in"), f"p{part}")  # neighbours share ten rows
        if part % 2:  # the stream ends and resumes from its checkpoint
            stored = indexes.maintain_indexes(_stream(spark, str(tmp_path / "in")), str(tmp_path / "out"), compact_every=3)
    got = stored.current(spark).select("index_name", "userId", "hash_value", "range_value").collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_lookup_reads_the_folders_of_one_value(spark, tmp_path):
    first = [(f"u{i}", f"mail{i}@x", i, "on", NOON, i, False) for i in range(50)]
    _arrive(spark, first, str(tmp_path / "in"), "a")
    indexes.maintain_indexes(_stream(spark, str(tmp_path / "in")), str(tmp_path / "out"))
    _arrive(spark, [("u7", "new@x", 7, "on", NOON + dt.timedelta(hours=1), 99, False)], str(tmp_path / "in"), "b")
    stored = indexes.maintain_indexes(_stream(spark, str(tmp_path / "in")), str(tmp_path / "out"))
    assert stored.lookup(spark, "email", "mail7@x").count() == 0
    found = stored.lookup(spark, "email", "new@x")
    assert [r.userId for r in found.collect()] == ["u7"]
    assert stored.lookup(spark, "status", "on").count() == 50
    # Made up for the test: every file outside the folders of that value is damaged, and the lookup does not notice.
    bucket = stored.current(spark).filter("hash_value = 'new@x'").first().bucket
    for file in (tmp_path / "out" / "entries").glob("batch_id=*/*/*/*.parquet"):
        if not str(file.parent).endswith(f"index_name=email/bucket={bucket}"):
            file.write_bytes(b"damaged")
    assert [r.userId for r in stored.lookup(spark, "email", "new@x").collect()] == ["u7"]

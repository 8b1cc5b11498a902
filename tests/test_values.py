"""Previews, headers, exports, payloads, estimates and reject reports against plain-Python results over whole tables."""

import csv
import io
import json
import re
from collections import Counter

import pytest

from cargobay.operators import keyed
from cargobay.plans import events, files, inventory, tables, users
from frames import data_dir

SCALES = pytest.mark.parametrize("scale", ["sf0.01", "odd"])


def _rows(spark, scale, name):
    return spark.read.parquet(f"{data_dir(scale)}/{name}.parquet").collect()


@SCALES
def test_previews_are_lenient_text_of_small_files(spark, scale):
    got = {r.id: r for r in files.file_content_previews(spark, data_dir(scale)).collect()}
    for r in _rows(spark, scale, "upload_files"):
        text = r.content.decode("utf-8", "replace") if 1 <= r.length <= 512 else None
        assert tuple(got[r.path]) == (r.path, r.path.rsplit("/", 1)[-1], r.length, "uploads", "BlobCreated", text)


@SCALES
def test_every_header_field_is_audited(spark, scale):
    want = set()
    for r in _rows(spark, scale, "upload_files"):
        if not r.path.rsplit("/", 1)[-1].lower().endswith(".csv"):
            continue
        try:
            text = r.content.decode("utf-8").removeprefix("﻿")
        except UnicodeDecodeError:
            continue
        for i, h in enumerate(next(csv.reader(io.StringIO(text, newline="")), []), 1):
            valid = re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]{0,63}", h.strip()) is not None
            want.add((r.path, i, h, h.strip(), valid))
    assert {tuple(r) for r in files.csv_header_audit(spark, data_dir(scale)).collect()} == want


@SCALES
def test_payloads_keep_null_fields(spark, scale):
    want = Counter()
    for r in _rows(spark, scale, "object_events"):
        if r.source == "aws.s3" and r.detail_type == "Object Created":
            b, o = r.detail.bucket, r.detail.object
            fields = {"bucket": b and b.name, "key": o and o.key, "size": o and o.size, "target": "workbook-etl"}
            want[(r.id, json.dumps(fields, sort_keys=True))] += 1
    got = Counter((r.id, json.dumps(json.loads(r.payload), sort_keys=True))
                  for r in events.reshape_events(spark, data_dir(scale)).collect())
    assert got == want


@SCALES
def test_typed_export_of_each_user(spark, scale):
    got = {r.userId: json.loads(r["item"]) for r in users.user_export_typed_json(spark, data_dir(scale)).collect()}
    want = {}
    for r in users.current_users(spark, data_dir(scale), users.EXPORT_AS_OF).select(*users.USER_COLUMNS).collect():
        want[r.userId] = {c: {"S": v} if isinstance(v, str) else {"N": str(v)} for c, v in r.asDict().items() if v is not None}
    assert got == want


def test_typed_export_of_other_types(spark):
    frame = spark.createDataFrame([("a", True, None, bytearray(b"x"))], "k string, flag boolean, n int, raw binary")
    item = keyed.typed_json(frame, ["k"], ["flag", "n", "raw"]).first()["item"]
    assert json.loads(item) == {"flag": {"BOOL": True}, "raw": {"B": "eA=="}}


@SCALES
def test_reconciliation_lists_what_one_side_lacks(spark, scale):
    catalogue = {(r.bucket, r.id): r.fileSize for r in events.object_catalog(spark, data_dir(scale)).collect()}
    listed = {(r.bucket, r.key): r.size for r in inventory.object_listing_normalize(spark, data_dir(scale)).collect()}
    want = {(*k, "catalogue_only", v) for k, v in catalogue.items() if k not in listed}
    want |= {(*k, "listing_only", v) for k, v in listed.items() if k not in catalogue}
    assert {tuple(r) for r in events.event_listing_reconciliation(spark, data_dir(scale)).collect()} == want


@SCALES
def test_estimates_are_close(spark, scale):
    exact = {
        "users": len({r.userId for r in _rows(spark, scale, "user_versions")} - {None}),
        "objects": len({(r.bucket, r.key) for r in _rows(spark, scale, "object_listing")}),
        "messages": len({r.message_id for r in _rows(spark, scale, "messages")}),
    }
    got = {r.collection: r.estimate for r in tables.collection_count_estimate(spark, data_dir(scale)).collect()}
    assert set(got) == set(exact) and all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())


def test_load_report_and_rejects_name_every_fault(spark, tmp_path):
    """The files are made up for this test."""
    import datetime as dt

    made = {"in/import_ok.csv": b"a,b\n1,2\n3\n4,5\n", "in/import_bad.csv": b"1a,b\n1,2\n", "in/import_id.csv": b"id,b\n1,2\n",
            "in/x.zip": b"not an archive", "in/book.xlsx": b"not a workbook", "in/old.xls": b"x"}
    rows = [(p, dt.datetime(2026, 3, 1), len(c), c) for p, c in made.items()]
    spark.createDataFrame(rows, "path string, modificationTime timestamp, length bigint, content binary").write.parquet(
        str(tmp_path / "upload_files.parquet"))
    report = {r.path: (r.rows_inserted, r.records_skipped, r.rejected_reason)
              for r in files.csv_load_report(spark, str(tmp_path)).collect()}
    assert report == {"in/import_ok.csv": (2, 1, None), "in/import_bad.csv": (0, 0, "invalid_header"),
                      "in/import_id.csv": (0, 0, "reserved_header")}
    rejects = {(r.job, r.path, r.row_no) for r in files.ingestion_rejects_report(spark, str(tmp_path)).collect()}
    assert rejects == {
        ("csv_load", "in/import_ok.csv", 2), ("csv_load", "in/import_bad.csv", None), ("csv_load", "in/import_id.csv", None),
        ("archive", "in/x.zip", None), ("workbook_people", "in/book.xlsx", None), ("workbook_csv", "in/book.xlsx", None),
        ("workbook_csv", "in/old.xls", None)}

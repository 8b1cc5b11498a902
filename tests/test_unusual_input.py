"""Damaged and unusual files and requests, all made up for these tests, neither end a job nor lose rows."""

import datetime as dt
import io
import zipfile

from pyspark.sql import functions as F

from cargobay.functions import json_value, strip_space
from cargobay.plans import inventory
from cargobay.sources.objects import scan_objects


def _damaged_zip(name: str) -> bytes:
    """An archive whose compressed bytes were overwritten."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr(name, "some text that is long enough to be compressed " * 50)
    data = bytearray(out.getvalue())
    start = 30 + len(name)
    data[start:start + 20] = b"\xff" * 20
    return bytes(data)


def test_only_whole_strict_json_counts(spark):
    texts = ['{"a":1}', "{'a':1}", '{"a":1} junk', '{"a":1},{"b":2}', "", None, "null", "[1]", '{"a":1,"a":2}',
             '{"a":1}]', '{"a":1}],[', '{"a":1},{"b":2}]']
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = {r.i: r.v for r in frame.select("i", json_value("t", "map<string,string>").alias("v")).collect()}
    assert found == {0: {"a": "1"}, **dict.fromkeys(range(1, 8)), 8: {"a": "2"}, **dict.fromkeys(range(9, 12))}
    kept = {r.i for r in frame.filter(json_value("t", "variant").isNotNull()).select("i").collect()}
    assert kept == {0, 6, 7}


def test_no_break_spaces_around_headers(spark):
    frame = spark.createDataFrame([("  name \n",)], "t string")
    assert frame.select(strip_space("t")).first()[0] == "name"


def test_prefix_listing_uses_the_newest_scan_of_all(spark, tmp_path):
    rows = [(dt.date(2026, 3, 1), "old", "uploads/dati/a"), (dt.date(2026, 3, 2), "new", "uploads/dati/b")]
    listing = spark.createDataFrame(rows, "scan_date date, bucket string, key string")
    for name, kind in (("size", "bigint"), ("last_modified", "timestamp"), ("etag", "string"), ("storage_class", "string"),
                       ("content_type", "string"), ("blob_type", "string"), ("metadata", "map<string,string>")):
        listing = listing.withColumn(name, F.lit(None).cast(kind))
    listing.write.parquet(str(tmp_path / "object_listing.parquet"))
    assert inventory.list_prefix(spark, str(tmp_path), bucket="old").count() == 0
    assert inventory.list_prefix(spark, str(tmp_path), bucket="new").count() == 1
    everything = inventory.list_prefix(spark, str(tmp_path), bucket="new", path="", limit=None)
    assert [r.key for r in everything.collect()] == ["uploads/dati/b"]


def test_deep_folders_are_listed(spark, tmp_path):
    deep = tmp_path.joinpath("tree", *["d"] * 3)
    deep.mkdir(parents=True)
    (deep / "file.txt").write_text("x")
    assert [r.key for r in scan_objects(spark, str(tmp_path / "tree")).collect()] == ["d/d/d/file.txt"]

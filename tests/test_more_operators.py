"""Folder scans, column normalisation, people filter, summaries, sliding periods and expiry."""

import os
import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from cargobay.operators import catalog, events, files, monitoring
from cargobay.sources.objects import scan_objects

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)


def test_scan_lists_every_object_including_hidden_and_empty(spark):
    root = tempfile.mkdtemp(prefix="objects-")
    for rel, data in [("a.txt", b"hello"), ("sub/_tmp.csv", b""), ("sub/deep/.hidden", b"x"), ("sub/deep/r.json", b"{}")]:
        os.makedirs(os.path.dirname(os.path.join(root, rel)), exist_ok=True)
        with open(os.path.join(root, rel), "wb") as fh:
            fh.write(data)
    got = {r.key: (r.size, r.etag, r.storage_class) for r in scan_objects(spark, root, with_etag=True).collect()}
    assert set(got) == {"a.txt", "sub/_tmp.csv", "sub/deep/.hidden", "sub/deep/r.json"}
    assert got["a.txt"] == (5, "5d41402abc4b2a76b9719d911017c592", "STANDARD")
    assert got["sub/_tmp.csv"][0] == 0


def test_normalize_columns_and_people_filter(spark):
    df = spark.createDataFrame([("Ada", "R", "19", "x"), ("", "R", "20", "x"), (" ", "R", "41.9", "x"),
                                ("Bo", None, "30", "x"), ("Cy", "R", "18", "x"), ("Di", "R", "3e1", "x")],
                               "Nome string, Cognome string, Eta string, `Data Nascita` string")
    norm = files.normalize_columns(df)
    assert norm.columns == ["nome", "cognome", "eta", "data_nascita"]
    kept = [r.nome for r in files.filter_people(norm).collect()]
    assert kept == ["Ada", " "]
    with pytest.raises(ValueError):
        files.normalize_columns(spark.createDataFrame([(1, 2)], "`A b` int, `a_b` int"))


def test_inventory_summary_of_an_empty_scan_is_zero(spark):
    empty = spark.createDataFrame([], "key string, size bigint")
    r = catalog.inventory_summary(empty).collect()[0]
    assert (r.files_processed, r.total_size) == (0, 0)


def test_sliding_metric_periods_and_range(spark):
    pts = spark.createDataFrame([("N", "M", "d", T0 + timedelta(seconds=s), v, "Count") for s, v in
                                 [(0, 1.0), (400, 2.0), (1000, 4.0)]],
                                "namespace string, metric string, dimension string, ts timestamp, value double, "
                                "unit string")
    got = {r.period_start.replace(tzinfo=timezone.utc) if r.period_start.tzinfo is None else r.period_start: r.sum
           for r in monitoring.metric_statistics(pts, 900, 300).collect()}
    assert got[T0] == 3.0 and got[T0 + timedelta(seconds=300)] == 6.0 and got[T0 + timedelta(seconds=900)] == 4.0
    ranged = monitoring.metric_statistics(pts, 300, start=T0 + timedelta(seconds=300), end=T0 + timedelta(hours=1))
    assert sorted(r.sum for r in ranged.collect()) == [2.0, 4.0]
    only = monitoring.metric_statistics(pts, 300, stats=("Maximum", "Sum"))
    assert only.columns[-2:] == ["sum", "maximum"]
    with pytest.raises(ValueError):
        monitoring.metric_statistics(pts, 300, stats=("p99",))


def test_expire_rows_by_ttl_and_by_age(spark):
    df = spark.createDataFrame([("a", None, T0), ("b", 100, T0 - timedelta(days=8)), ("c", 4_000_000_000, T0)],
                               "k string, ttl bigint, timestamp timestamp")
    by_ttl = {r.k: r.expired for r in monitoring.expire_rows(df, T0).collect()}
    assert by_ttl == {"a": False, "b": True, "c": False}
    by_age = {r.k: r.expired for r in monitoring.expire_rows(df, T0, retention_days=7).collect()}
    assert by_age == {"a": False, "b": True, "c": False}


def test_blob_filter_contains_any_and_flatten(spark):
    rows = [("1", "Microsoft.Storage.BlobCreated", "/blobServices/default/containers/up/blobs/A.CSV",
             T0, T0, 1, ("PutBlob", "text/csv", 3, None, ("https://x/u",))),
            ("2", "Microsoft.Storage.BlobCreated", "/blobServices/default/containers/up/blobs/b.csv",
             T0, T0, 1, ("CopyBlob", "text/csv", 3, "https://x/v", (None,)))]
    schema = ("id string, event_type string, subject string, event_time timestamp, arrived_at timestamp, "
              "delivery_count int, data struct<api:string,contentType:string,contentLength:bigint,url:string,"
              "data:struct<url:string>>")
    df = spark.createDataFrame(rows, schema)
    hit = events.match_blob_events(df, ends_with=".csv", contains={"data.api": ["putblob"]})
    assert [r.id for r in hit.collect()] == ["1"]
    urls = {r.id: r.url for r in events.flatten_blob_events(df).collect()}
    assert urls == {"1": "https://x/u", "2": "https://x/v"}
    assert df.filter(F.col("id") == "1").count() == 1


def test_scale_settings_respect_the_session(spark):
    from cargobay.session import apply_scale_settings

    before = spark.conf.get("spark.sql.shuffle.partitions")
    applied = apply_scale_settings(spark)
    try:
        assert "spark.sql.shuffle.partitions" not in applied
        assert spark.conf.get("spark.sql.shuffle.partitions") == before
    finally:
        for key in applied:
            spark.conf.unset(key)

"""Search and page requests against full scans and sorted lists."""

import datetime as dt
import random

import pytest

from cargobay.operators import pages, searches
from cargobay.plans import files

NOON = dt.datetime(2026, 3, 1, 12)


def test_posting_lists_are_never_broadcast(spark, tmp_path):
    spark.createDataFrame([("b", "landing/report.csv")], "bucket string, file_key string").write.parquet(str(tmp_path / "files"))
    found = searches.matching_files(spark.read.parquet(str(tmp_path / "files")), spark.createDataFrame([("report",)], "search_name string"))
    assert found.count() == 1
    assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()


def test_random_needles_equal_a_full_scan(spark):
    rng = random.Random(3)
    keys = ["".join(rng.choice("ab%_.é/ 😀") for _ in range(rng.randrange(0, 14))) for _ in range(300)]
    keys = sorted(set(keys) | {"a" * 1000, "ab"})
    needles = {"zz", "%", "_", "a" * 1001, "ab.é"} | {"".join(rng.choice("ab%_.é/ 😀") for _ in range(rng.randrange(1, 6))) for _ in range(200)}
    stored = spark.createDataFrame([("b", k) for k in keys], "bucket string, file_key string")
    found = searches.matching_files(stored, spark.createDataFrame([(n,) for n in needles], "search_name string")).collect()
    assert len(found) == len(set(found))
    assert {(r.search_name, r.file_key) for r in found} == {(n, k) for n in needles for k in keys if n in k}


def _page(rows, order_by, order_dir, offset, limit):
    """Positions and ids of a page of ``rows`` (id, created_at, cells) by a plain sort."""
    def place(row):
        value = row[0] if order_by == "id" else row[1] if order_by == "created_at" else row[2].get(order_by)
        return (value is not None, value.encode() if isinstance(value, str) else value or 0)
    # A stable sort, also in reverse: equal values stay in the order of their ids.
    ordered = sorted(sorted(rows, key=lambda r: r[0]), key=place, reverse=order_dir == "DESC")
    return [(i + 1, r[0]) for i, r in enumerate(ordered)][offset:offset + limit]


def test_stored_orders_equal_sorted_lists(spark, tmp_path):
    rng = random.Random(4)
    rows = [(i, NOON + dt.timedelta(days=rng.randrange(3)), {h: rng.choice(["", "a", "B", "é", "😀", "\uffff"]) for h in "xy" if rng.random() < 0.7})
            for i in range(1, 400)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "id bigint, created_at timestamp, cells map<string,string>").repartition(5)
    orders = [(c, d) for c in ("id", "created_at", "x", "y") for d in ("ASC", "DESC")]
    pages.store_orders(table, orders, str(tmp_path / "orders"))
    for column, direction in orders:
        got = pages.read_page(spark, str(tmp_path / "orders"), column, direction, 0, 1000).orderBy("position").collect()
        assert [tuple(r) for r in got] == _page(rows, column, direction, 0, 1000), (column, direction)


def test_page_parameters(spark, tmp_path):
    asked = [({"limit": "5000", "offset": "-3"}, (1000, 0, "id", "DESC")), (None, (100, 0, "id", "DESC")), ({}, (100, 0, "id", "DESC")),
             ({"limit": "1.5"}, "bad_limit"), ({"limit": "-1"}, "bad_limit"), ({"limit": ""}, "bad_limit"), ({"offset": "x"}, "bad_offset"),
             ({"offset": "9" * 30}, "bad_offset"), ({"limit": "9" * 30}, (1000, 0, "id", "DESC")), ({"order_by": "ID"}, "bad_order_by"),
             ({"order_by": "x", "order_dir": "asc"}, (100, 0, "x", "ASC")), ({"order_dir": "up"}, "bad_order_dir")]
    calls = spark.createDataFrame([(str(i), q) for i, (q, _) in enumerate(asked)], "request_id string, query map<string,string>")
    table = spark.createDataFrame([(1, NOON, {"x": "1"})], "id bigint, created_at timestamp, cells map<string,string>")
    good, refused = pages.page_requests(calls, table)
    assert {r.request_id: r.reason for r in refused.collect()} == {str(i): w for i, (_, w) in enumerate(asked) if isinstance(w, str)}
    counts = {tuple(r)[:4]: r.requests for r in good.collect()}
    assert counts == {(1000, 0, "id", "DESC"): 2, (100, 0, "id", "DESC"): 2, (100, 0, "x", "ASC"): 1}
    empty = pages.page_answers(good, table.limit(0), str(tmp_path / "orders")).collect()
    assert len(empty) == 3 and {(r.position, r.id, r.total_rows, r.has_more) for r in empty} == {(None, None, 0, False)}

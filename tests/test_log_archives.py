"""Logs archived as CSV files come back unchanged."""

import csv
import datetime as dt
import random

import pytest

from cargobay.plans import log_archives
from frames import assert_same, data_dir, duck

SCHEMA = "log_group string, timestamp timestamp, request_id string, message string"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_restored_logs_equal_reference_sql(spark, scale):
    root = data_dir(scale)
    assert_same(log_archives.log_archive_restore(spark, root), duck(root), log_archives.RESTORED_LOGS_SQL)


def test_restored_lines_are_never_broadcast(spark, tmp_path):
    logs = spark.createDataFrame([("/fn/a", dt.datetime(2026, 3, 1), "r", "text")], SCHEMA)
    found = log_archives.restore_logs(spark, log_archives.archive_logs(logs, str(tmp_path / "out")))
    assert found.count() == 1
    assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()


def test_every_text_returns_whatever_the_ranges(spark, tmp_path):
    rng = random.Random(8)
    bits = ['"', ",", "\n", "\r", "\r\n", "\\", "\t", " ", "é", "😀", "a", "\u2028", "\x85", "\x00", "\ufeff", '""', "\\N"]
    groups = ["/fn/a", "/fn/A", "/fn/a ", "", "é/%2F", "long" * 120]
    rows = [(rng.choice(groups), dt.datetime(2026, 3, 1) + dt.timedelta(microseconds=rng.randrange(50)), rng.choice([None, "", "r"]),
             "".join(rng.choice(bits) for _ in range(rng.randrange(7)))) for _ in range(400)]
    rows += rows[:20]
    archive = log_archives.archive_logs(spark.createDataFrame(rows, SCHEMA).repartition(5), str(tmp_path / "out"))
    files = list((tmp_path / "out" / "archive").rglob("*.csv"))
    assert len(files) == len(groups)
    for file in files:
        with open(file, newline="", encoding="utf-8") as text:
            assert next(csv.reader(text)) == ["timestamp", "request_id", "message"]
    want = sorted(rows, key=lambda r: (r[1], r[2] is not None, r[2] or "", r[3].encode()))
    for size in (61, 1 << 20):
        found = log_archives.restore_logs(spark, archive, size).orderBy("log_group", "line_no").collect()
        assert len(found) == len(rows)
        for group in groups:
            assert [tuple(r)[2:] for r in found if r.log_group == group] == [r[1:] for r in want if r[0] == group]
            assert [r.line_no for r in found if r.log_group == group] == list(range(1, sum(r[0] == group for r in rows) + 1))

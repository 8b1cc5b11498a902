"""Created-events answered by the next daily scan, whichever stream comes first."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cargobay.streaming import confirmations
from frames import assert_same, data_dir, duck, duck_rows, spark_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_confirmations_equal_reference_sql(spark, scale):
    root = data_dir(scale)
    assert_same(confirmations.next_scan_confirmation(spark, root), duck(root), confirmations.CONFIRMED_EVENTS_SQL)


def test_a_scan_at_the_hour_itself_counts(spark):
    at = [dt.datetime(2026, 3, 1, 2), dt.datetime(2026, 3, 1, 2, 0, 0, 1), dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 1, 23, 59)]
    rows = spark.createDataFrame([(t,) for t in at], "t timestamp").select(confirmations.next_scan(F.col("t")).alias("d"))
    assert [r.d.day for r in rows.collect()] == [1, 2, 1, 2]


@pytest.mark.parametrize("first", ["events", "listing"])
def test_order_of_arrival_and_restarts_change_nothing(spark, tmp_path, first):
    root = data_dir("sf0.01")
    tables = {"events": "object_events", "listing": "object_listing"}
    frames = {n: spark.read.parquet(f"{root}/{t}.parquet") for n, t in tables.items()}
    # Listings are cut by object, so rows of every scan keep coming after later scans have been seen.
    cut = {"events": F.pmod(F.hash("id"), F.lit(2)), "listing": F.pmod(F.hash("key"), F.lit(2))}

    def arrive(name, part):
        frames[name].filter(cut[name] == part).coalesce(1).write.parquet(str(tmp_path / name / f"p{part}"))

    def run():
        streams = [spark.readStream.schema(frames[n].schema).option("maxFilesPerTrigger", 1).option(
            "recursiveFileLookup", True).parquet(str(tmp_path / n)) for n in ("events", "listing")]
        return confirmations.confirm_events(*streams, str(tmp_path / "out"))

    second = "listing" if first == "events" else "events"
    os.makedirs(tmp_path / second)
    arrive(first, 0)
    run()
    arrive(second, 1)
    arrive(first, 1)
    run()
    arrive(second, 0)
    stored = run()
    want, _ = duck_rows(duck(root), confirmations.CONFIRMED_EVENTS_SQL)
    assert spark_rows(stored.current(spark)) == want
    newest = frames["listing"].agg(F.max("scan_date")).first()[0]
    assert stored.waiting.latest(spark).filter(F.col("scan_date") <= newest).count() == 0

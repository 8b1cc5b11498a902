"""Streams equal their batch form, including a restart from the checkpoint."""

import os
import tempfile

from pyspark.sql import functions as F

from cargobay.operators import events, monitoring
from cargobay.plans import events as event_jobs
from cargobay.plans import monitoring as monitoring_jobs
from cargobay.streaming import alarms, catalog, messages
from frames import data_dir


def _split(df, folder, parts):
    """Write a table as ``parts`` Parquet files that arrive one by one."""
    ordered = df.withColumn("_part", F.abs(F.hash(*df.columns[:1])) % parts)
    for i in range(parts):
        ordered.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/part={i}")


def _stream_of(spark, folder, schema, max_files=1):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
            .option("recursiveFileLookup", True).parquet(folder))


def test_catalog_stream_restart_equals_batch(spark):
    root = data_dir("sf0.01")
    ev = spark.read.parquet(f"{root}/object_events.parquet")
    work = tempfile.mkdtemp(prefix="catalog-")
    landing = f"{work}/landing"
    _split(ev, f"{landing}/first", 2)
    catalog.upsert_catalog_stream(spark, _stream_of(spark, landing, ev.schema), f"{work}/out")
    # The same events arrive again; the restarted query resumes from its
    # checkpoint and the replayed copies change nothing.
    _split(ev, f"{landing}/second", 3)
    log = catalog.upsert_catalog_stream(spark, _stream_of(spark, landing, ev.schema), f"{work}/out")
    got = log.current(spark).select(*events.CATALOG_COLUMNS)
    want = event_jobs.object_catalog(spark, root)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert len([d for d in os.listdir(f"{work}/out/catalog") if d.startswith("batch_id=")]) == 5
    quarantined = spark.read.parquet(f"{work}/out/quarantine")
    assert quarantined.count() > 0 and quarantined.select("reason").distinct().count() == 1


def test_alarm_stream_with_late_files_equals_batch(spark):
    root = data_dir("sf0.01")
    pts = spark.read.parquet(f"{root}/metric_points.parquet")
    rules = spark.read.parquet(f"{root}/alarm_rules.parquet")
    work = tempfile.mkdtemp(prefix="alarms-")
    _split(pts, f"{work}/landing", 4)
    got = alarms.evaluate_alarm_stream(spark, _stream_of(spark, f"{work}/landing", pts.schema), rules, f"{work}/out")
    want = monitoring_jobs.alarm_evaluation(spark, root)
    key = ["rule", "dimension", "window_start", "state"]
    assert sorted(map(tuple, got.select(*key).collect())) == sorted(map(tuple, want.select(*key).collect()))
    # No batch leaves anything in the state store, so the stream can run for ever.
    assert not os.path.exists(f"{work}/out/_checkpoint/state")
    changes = spark.read.parquet(f"{work}/out/alarms").drop("batch_id")
    assert changes.count() > 0
    # A change is emitted once, first ones (without an old state) included.
    assert changes.count() == changes.distinct().count()
    # What the batches closed and reported is what one evaluation of all closed windows gives.
    seen = spark.read.parquet(f"{work}/out/progress").agg(F.max("seen_us")).first()[0]
    period = rules.select("rule", F.col("period_s").cast("long").alias("period_s"))
    end = F.unix_micros("window_start") + F.col("period_s") * 1_000_000
    closed = want.join(period, "rule").filter(end <= seen - 3_600_000_000).drop("period_s")
    log = catalog.ChangeLog(f"{work}/out/closed", alarms.STATE_KEY, [*alarms.STATE_KEY, "state"]).current(spark)
    assert sorted(map(tuple, log.collect())) == sorted(map(tuple, closed.select(*log.columns).collect()))
    final = monitoring.alarm_transitions(closed)
    assert final.subtract(changes.select(*final.columns)).isEmpty()


def test_fan_out_reports_a_failing_sink(spark):
    root = data_dir("sf0.01")
    msgs = spark.read.parquet(f"{root}/messages.parquet").limit(20)
    work = tempfile.mkdtemp(prefix="fanout-")
    msgs.write.parquet(f"{work}/landing")
    blocker = f"{work}/blocked"
    with open(blocker, "w") as fh:
        fh.write("a file where the queue folder should be")
    stream = spark.readStream.schema(msgs.schema).parquet(f"{work}/landing")
    log = messages.fan_out_stream(spark, stream, f"{work}/out", sinks={"queue": f"{blocker}/queue"})
    rows = log.collect()
    assert len(rows) == msgs.select("message_id").distinct().count()
    assert all(r.code == 207 and r.queue_status.startswith("FAILED: ") and r.notify_status == "SUCCESS"
               for r in rows)
    assert spark.read.parquet(f"{work}/out/notify").count() == len(rows)


def test_inventory_stream_scan_by_scan_equals_batch(spark):
    from cargobay.operators import catalog as catalog_ops

    root = data_dir("sf0.01")
    listing = spark.read.parquet(f"{root}/object_listing.parquet")
    work = tempfile.mkdtemp(prefix="inventory-")
    for day in [r[0] for r in listing.select("scan_date").distinct().orderBy("scan_date").collect()][:6]:
        listing.filter(F.col("scan_date") == day).write.parquet(f"{work}/landing/{day}")
    log = catalog.refresh_inventory_stream(spark, _stream_of(spark, f"{work}/landing", listing.schema), f"{work}/out")
    # A scan arriving again changes nothing.
    first = listing.agg(F.min("scan_date")).first()[0]
    listing.filter(F.col("scan_date") == first).write.parquet(f"{work}/landing/again")
    log = catalog.refresh_inventory_stream(spark, _stream_of(spark, f"{work}/landing", listing.schema), f"{work}/out")
    six = listing.filter(F.col("scan_date") <= F.date_add(F.lit(first), 5))
    want = catalog_ops.inventory_from_scans(six)
    assert sorted(map(tuple, log.current(spark).collect())) == sorted(map(tuple, want.collect()))
    summary = spark.read.parquet(f"{work}/out/summary").drop("batch_id").dropDuplicates()
    assert summary.count() == 6
    totals = catalog.scan_totals(spark, f"{work}/out")
    assert sorted(map(tuple, totals.collect())) == sorted(map(tuple, catalog_ops.scan_summary(six).collect()))


def test_totals_of_a_scan_that_arrives_in_parts(spark):
    from cargobay.operators import catalog as catalog_ops

    listing = spark.read.parquet(f"{data_dir('sf0.01')}/object_listing.parquet")
    day = listing.filter(F.col("scan_date") == listing.select(F.max("scan_date")).scalar())
    work = tempfile.mkdtemp(prefix="scan-parts-")
    _split(day, f"{work}/landing", 3)
    catalog.refresh_inventory_stream(spark, _stream_of(spark, f"{work}/landing", day.schema), f"{work}/out")
    assert catalog.scan_totals(spark, f"{work}/out").collect() == catalog_ops.scan_summary(day).collect()


def test_fan_out_goes_on_without_its_log(spark):
    """The messages are made up; the later delivery of one id counts."""
    import datetime as dt

    work = tempfile.mkdtemp(prefix="no-log-")
    rows = [("m", dt.datetime(2026, 3, 1), 1, '{"message":"early"}'), ("m", dt.datetime(2026, 3, 2), 2, '{"message":"late"}'),
            ("n", dt.datetime(2026, 3, 1), 1, None)]
    msgs = spark.createDataFrame(rows, "message_id string, received_at timestamp, receive_count int, payload string")
    msgs.write.parquet(f"{work}/landing")
    with open(f"{work}/blocked", "w") as fh:
        fh.write("a file where the log folder should be")
    stream = spark.readStream.schema(msgs.schema).parquet(f"{work}/landing")
    log = messages.fan_out_stream(spark, stream, f"{work}/out", sinks={"log": f"{work}/blocked/log"})
    got = {r.id: r for r in log.collect()}
    assert set(got) == {"m", "n"} and got["m"].message == "late"
    assert all(r.code == 207 and r.log_status.startswith("FAILED: ") and r.queue_status == r.notify_status == "SUCCESS"
               for r in got.values())

"""Alarm evaluation over a live metric stream, with late points corrected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargobay.operators import monitoring
from cargobay.operators.events import latest_per_key
from cargobay.session import run_folder, use_utc
from cargobay.sources.tables import read_table
from cargobay.streaming.batches import run_stream, table_stream, write_batch_output
from cargobay.streaming.catalog import ChangeLog


STATE_KEY = ["rule", "dimension", "window_start"]
WINDOW_KEY = [*monitoring.RULE_KEYS, "start_us"]
DAY_US = 86_400_000_000


class WindowLog(ChangeLog):
    """Sums, counts and maxima of windows. The rows of one window add up, whichever batch they come from."""

    def _merged(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(F.sum("s").alias("s"), F.sum("c").alias("c"), F.max("m").alias("m"),
                                            F.max("t_max").alias("t_max"))


def _changes(closed: DataFrame, day_ends: DataFrame | None, since: Column) -> DataFrame:
    """State changes at windows from ``since`` on; of older windows only the last one of each alarm is needed."""
    older = closed.filter(F.col("window_start") < since).select(*STATE_KEY, "state")
    if day_ends is not None:
        older = older.unionByName(day_ends.select(*STATE_KEY, "state"))
    recent = closed.filter(F.col("window_start") >= since).select(*STATE_KEY, "state")
    rows = recent.unionByName(latest_per_key(older, ["rule", "dimension"], ["window_start"]))
    return monitoring.alarm_transitions(rows).filter(F.col("window_start") >= since)


def evaluate_alarm_stream(spark: SparkSession, points: DataFrame, rules: DataFrame, folder: str,
                          lateness_s: int = 3600, available_now: bool = True) -> DataFrame:
    """Run the alarm stream; returns the states over every point seen.

    Each micro-batch adds the sum, count and maximum of its own points per
    window to a log (``windows/batch_id=<id>``). As these merge on reading, no
    batch needs the state of another: nothing stays in the state store,
    however long the stream runs, and a point counts however late it arrives.
    A window is closed once the latest point time seen (the watermark) passes
    its end plus ``lateness_s``. Each batch evaluates the windows from the
    oldest that it touched or closed, appends the states that are new or
    corrected to ``closed/batch_id=<id>``, and the state changes that follow
    from them to ``alarms/batch_id=<id>``. The last state of each alarm and day
    (``day_ends``) stands for all windows before that day, so a batch without
    late points reads the windows of its own day only. With ``available_now``
    false the running query is returned instead.
    """
    windows = WindowLog(f"{folder}/windows", WINDOW_KEY, [*WINDOW_KEY, "s", "c", "m", "t_max"])
    closed = ChangeLog(f"{folder}/closed", STATE_KEY, [*STATE_KEY, "value", "state"])
    day_ends = ChangeLog(f"{folder}/day_ends", ["rule", "dimension", "day"], ["day", *STATE_KEY, "state"])
    period_us = F.col("period_s").cast("long") * 1_000_000
    periods = rules.select("rule", period_us.alias("period_us"))
    longest, frame = rules.agg(F.max(period_us), F.max(period_us * F.col("evaluation_periods"))).first()

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        partials = monitoring.rule_partials(batch, rules).withColumn("start_us", F.col("k") * F.col("slide_us"))
        write_batch_output(partials, windows.path, batch_id)
        touched = session.read.parquet(f"{windows.path}/batch_id={batch_id}")
        oldest, latest = touched.agg(F.min("start_us"), F.max("t_max")).first()
        progress = f"{folder}/progress"
        if batch_id > 0:
            seen = session.read.parquet(f"{progress}/batch_id={batch_id - 1}").first().seen_us
            if seen is not None:
                # Windows that this batch may close end after the last batch's watermark.
                oldest = min(oldest if oldest is not None else seen, seen - lateness_s * 1_000_000 - longest)
                latest = max(latest if latest is not None else seen, seen)
        write_batch_output(session.range(1).select(F.lit(latest).cast("long").alias("seen_us")), progress, batch_id)
        if latest is None:
            return
        since = F.timestamp_micros(F.lit(oldest))
        day_us = oldest - oldest % DAY_US
        same_days = F.col("window_start") >= F.timestamp_micros(F.lit(day_us))
        current = windows.current(session, batch_id, F.col("start_us") >= oldest - frame)
        states = monitoring.alarm_states(monitoring.windows_from_partials(current)).join(periods, "rule")
        end_us = F.unix_micros("window_start") + F.col("period_us")
        states = states.filter((F.col("window_start") >= since) & (end_us <= latest - lateness_s * 1_000_000)).select(*closed.columns)
        before = closed.current(session, batch_id - 1, same_days)
        if before is not None:
            states = states.subtract(before.filter(F.col("window_start") >= since))
        write_batch_output(states, closed.path, batch_id)
        after = closed.current(session, batch_id, same_days)
        earlier = day_ends.current(session, batch_id - 1, F.col("day") < day_us // DAY_US)
        changes = _changes(after, earlier, since)
        if before is not None:
            changes = changes.subtract(_changes(before, earlier, since))
        write_batch_output(changes, f"{folder}/alarms", batch_id)
        days = after.withColumn("day", F.floor(F.unix_micros("window_start") / DAY_US))
        write_batch_output(latest_per_key(days.select(*day_ends.columns), day_ends.keys, ["window_start"]), day_ends.path, batch_id)
        for log in (windows, closed, day_ends):
            log.after_batch(session, batch_id)

    query = run_stream(points, f"{folder}/_checkpoint", handle, available_now)
    if not available_now:
        return query
    final = windows.current(spark)
    if final is None:
        return spark.createDataFrame([], "rule string, dimension string, window_start timestamp, value double, "
                                         "state string")
    return monitoring.alarm_states(monitoring.windows_from_partials(final))


def alarm_stream(spark: SparkSession, root: str, folder: str | None = None, lateness_s: int = 3600) -> DataFrame:
    """Alarm states per rule, dimension and window after streaming every metric point."""
    use_utc(spark)
    folder = folder or run_folder(spark, "alarm_stream")
    rules = read_table(spark, root, "alarm_rules")
    return evaluate_alarm_stream(spark, table_stream(spark, root, "metric_points"), rules, folder, lateness_s)

"""Distinct clients per API path over rolling windows, from mergeable daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargobay.session import run_folder, use_utc
from cargobay.streaming.batches import run_stream, table_stream, write_batch_output
from cargobay.streaming.catalog import ChangeLog

# A sketch has 2^14 counters: a standard error of 0.8 % after merging, so 5 % is six standard errors away.
SKETCH_BITS = 14
WINDOW_DAYS = (1, 7, 30)
DAY_KEY = ["day", "resourcePath"]


class ClientLog(ChangeLog):
    """One summary of clients per day and path. What batches add to a day is merged, also if it comes late."""

    def __init__(self, path: str, compact_every: int = 100):
        super().__init__(path, DAY_KEY, [*DAY_KEY, "clients"], compact_every)

    def _merged(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(F.hll_union_agg("clients").alias("clients"))


def summarize_clients(requests: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """``day, resourcePath, clients``: a distinct-count sketch of the ips of each UTC day and path."""
    return requests.groupBy(F.to_date("ts").alias("day"), "resourcePath").agg(F.hll_sketch_agg("ip", F.lit(bits)).alias("clients"))


def rolling_clients(summaries: DataFrame, days: tuple[int, ...] = WINDOW_DAYS) -> DataFrame:
    """Estimated distinct clients in the calendar days ending with each day that has requests.

    ``summaries`` has one row per day and path, so a window sorts as many rows
    per path as there are days.
    """
    by_path = Window.partitionBy("resourcePath").orderBy(F.unix_date("day"))
    return summaries.select(*DAY_KEY, *[
        F.hll_sketch_estimate(F.hll_union_agg("clients").over(by_path.rangeBetween(1 - n, 0))).cast("double").alias(f"clients_{n}d")
        for n in days])


def summarize_client_stream(requests: DataFrame, folder: str, available_now: bool = True, compact_every: int = 100) -> ClientLog:
    """Add arriving requests to the daily summaries under ``folder``; no request is read twice."""
    log = ClientLog(f"{folder}/summaries", compact_every)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_output(summarize_clients(batch), log.path, batch_id)
        log.after_batch(batch.sparkSession, batch_id)

    run_stream(requests.select("ts", "resourcePath", "ip"), f"{folder}/_checkpoint", handle, available_now)
    return log


def rolling_unique_clients(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Estimated distinct clients of each path over 1, 7 and 30 days, for every day with requests."""
    use_utc(spark)
    log = summarize_client_stream(table_stream(spark, root, "access_log"), folder or run_folder(spark, "unique_clients"))
    return rolling_clients(log.current(spark))

"""Rolling distinct clients against exact counts."""

import datetime as dt

from pyspark.sql import functions as F

from cargobay.streaming import clients
from frames import data_dir, duck

EXACT_SQL = """
WITH r AS (SELECT DISTINCT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, resourcePath, ip FROM access_log),
d AS (SELECT DISTINCT day, resourcePath FROM r)
SELECT d.day, d.resourcePath, count(DISTINCT ip) FILTER (r.day = d.day), count(DISTINCT ip) FILTER (r.day > d.day - 7), count(DISTINCT ip)
FROM d JOIN r ON r.resourcePath = d.resourcePath AND r.day BETWEEN d.day - 29 AND d.day GROUP BY ALL
"""


def _assert_close(got, want):
    assert len(got) == len(want) > 0
    for r in got:
        for estimate, exact in zip(r[2:], want[r[0], r[1]]):
            assert abs(estimate - exact) <= 0.05 * exact, (r, exact)


def test_estimates_are_near_exact_counts(spark):
    for scale in ("sf0.01", "odd"):
        root = data_dir(scale)
        exact = {(r[0], r[1]): r[2:] for r in duck(root).sql(EXACT_SQL).fetchall()}
        _assert_close(clients.rolling_unique_clients(spark, root).collect(), exact)


def test_late_rows_gaps_and_many_clients(spark, tmp_path):
    first = dt.date(2026, 1, 1)
    # Day 0, 6, 7 and 40 have 30,000 clients each, half of them shared with the day before in this list.
    days = {0: 0, 6: 15_000, 7: 30_000, 40: 45_000}
    schema = "ts timestamp, resourcePath string, ip string"

    def arrive(name, day, parity):
        spark.range(days[day], days[day] + 30_000).filter(F.col("id") % 2 == parity).select(
            F.lit(dt.datetime.combine(first, dt.time(23, 59)) + dt.timedelta(days=day)).alias("ts"), F.lit("/a").alias("resourcePath"),
            F.col("id").cast("string").alias("ip")).coalesce(1).write.parquet(str(tmp_path / "in" / name))

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", True).parquet(str(tmp_path / "in"))
        return clients.summarize_client_stream(stream, str(tmp_path / "out"), compact_every=4)

    for i, (day, parity) in enumerate([(40, 0), (7, 0), (0, 1), (6, 0), (0, 0)]):
        arrive(f"a{i}", day, parity)
    run()
    for i, (day, parity) in enumerate([(6, 1), (40, 1), (7, 1), (7, 1)]):  # days late, the last one twice
        arrive(f"b{i}", day, parity)
    log = run()
    assert log.current(spark).count() == 4
    want = {0: (30_000, 30_000, 30_000), 6: (30_000, 45_000, 45_000), 7: (30_000, 45_000, 60_000), 40: (30_000, 30_000, 30_000)}
    _assert_close(clients.rolling_clients(log.current(spark)).collect(), {(first + dt.timedelta(days=d), "/a"): w for d, w in want.items()})

"""The chunked lookback equals a plain per-key window, also for a hot key."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from cargobay.operators.ordered import last_before


def test_last_before_matches_plain_window(spark):
    rng = random.Random(11)
    rows = []
    for i in range(2000):
        key = "hot" if rng.random() < 0.4 else rng.choice(["a", "b", "c", None])
        rows.append((key, rng.randint(0, 50), i, rng.choice([None, "x", "y", "z"])))
    df = spark.createDataFrame(rows, "k string, t bigint, seq bigint, v string")
    got = last_before(df, ["k"], ["t", "seq"], F.col("v"), F.floor(F.col("t") / 7), "prev")
    w = Window.partitionBy("k").orderBy("t", "seq").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("prev", F.last("v", ignorenulls=True).over(w))
    assert sorted(map(tuple, got.select("seq", "prev").collect())) == sorted(
        map(tuple, want.select("seq", "prev").collect()))

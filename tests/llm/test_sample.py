"""Bounded samples of rows."""

from pyspark.sql import functions as F

from cargobay.llm.sample import bounded_sample


def test_samples_keep_their_bound_and_do_not_depend_on_layout(spark):
    rows = spark.range(50_000)
    sample = bounded_sample(rows, 2_000, "id")
    ids = {r.id for r in sample.collect()}
    assert 1_500 < len(ids) <= 2_000
    assert "Limit" not in sample._jdf.queryExecution().optimizedPlan().toString()
    assert ids == {r.id for r in bounded_sample(rows.repartition(7), 2_000, "id").collect()}
    assert bounded_sample(rows, 50_000, "id").count() == 50_000
    same = [bounded_sample(rows.select(F.lit(k).alias("id")), 2_000, "id").count() for k in range(200, 240)]
    assert max(same) <= 2_000

"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargobay.llm.store import stored


def _stars(links: DataFrame, small: bool) -> DataFrame:
    """One step that hangs neighbours on the smallest node they share.

    The large step looks at all neighbours of a node and moves the larger
    ones; the small step looks at the smaller ones and moves those and the
    node itself. Both keep every component connected.
    """
    around = links if small else links.union(links.select("b", "a"))
    least = around.groupBy("a").agg(F.min("b").alias("least"))
    if small:
        moved = around.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = moved.union(least.select("a", F.col("least").alias("b")))
    else:
        moved = around.where("b > a").join(least, "a").select(
            F.col("b").alias("a"), F.least("a", "least").alias("b"))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Rows ``(node, root)`` for every linked node; the root is the component's smallest node.

    ``links`` has long columns ``a`` and ``b``. Steps alternate until the
    links no longer change, which takes about the logarithm of the longest
    chain; each pair of steps is stored, so no plan grows with their number.
    """
    current = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .where("a > b").distinct(), "components")

    def state(df: DataFrame):
        row = df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return tuple(row)

    before = state(current)
    while before[0]:
        current = stored(_stars(_stars(current, small=False), small=True), "components")
        after = state(current)
        if after == before:
            break
        before = after
    roots = current.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())

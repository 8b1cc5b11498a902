"""Nearest vectors by cosine, with an inverted-list index and an adaptive scan of dimensions.

Vectors lie in the list of their nearest centre; a query probes the nearest
lists. Within a list all vectors are rotated at random, so that any few
dimensions estimate the whole distance. They are read in blocks of columns;
after each block a hypothesis test drops the candidates whose partial distance
already shows that they are too far. What is left is measured exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargobay.llm.sample import bounded_sample
from cargobay.llm.store import stored
from cargobay.session import ship_package

COLUMN_BLOCK = 16
# Rows of one list that one task takes at once.
LIST_ROWS, LIST_QUERIES = 20_000, 5_000


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Equal-length lists as a matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _scaled(x: np.ndarray) -> np.ndarray:
    """Vectors times a power of two, which rounds nothing, so that no square leaves the range of doubles."""
    return np.ldexp(x, -np.frexp(np.abs(x).max(axis=1, keepdims=True))[1])


def _unit(x: np.ndarray) -> np.ndarray:
    x = _scaled(x)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


@dataclass
class VectorIndex:
    """List centres (unit length), the random rotation, and the share of lists that a query probes."""

    centres: np.ndarray
    rotation: np.ndarray
    probed_share: float

    def lists_by_nearness(self, vectors: np.ndarray, most: int) -> np.ndarray:
        near = _unit(vectors) @ self.centres.T
        if most == 1:
            return near.argmax(axis=1)[:, None]
        return np.argsort(-near, axis=1, kind="stable")[:, :most]


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows ``(vec_id, vector)`` with an id and a finite vector other than zero."""
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def fit_index(rows: DataFrame, k: int = 5, recall: float = 0.95, sample_rows: int = 20_000, seed: int = 7) -> VectorIndex:
    """Fit an index on at most ``sample_rows`` rows of ``usable``.

    Centres come from k-means; there are as many as the root of all rows, 1,000
    at most. Searching the sample for 500 of its own rows by brute force shows
    how many lists must be probed to find the share ``recall`` of neighbours.
    """
    count = rows.count()
    x = _unit(np.stack([r.vector for r in bounded_sample(rows, sample_rows, "vec_id").select("vector").toLocalIterator()]))
    rng = np.random.default_rng(seed)
    distinct = np.unique(x, axis=0)
    lists = max(1, min(int(np.sqrt(count)), 1000, len(distinct)))
    centres = distinct[rng.choice(len(distinct), lists, replace=False)]
    for _ in range(10):
        own = (x @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, x)
        sizes = np.linalg.norm(sums, axis=1)
        centres = np.where(sizes[:, None] > 1e-9, sums / np.maximum(sizes, 1e-9)[:, None], centres)
    rotation, _ = np.linalg.qr(rng.standard_normal((x.shape[1], x.shape[1])))
    asked = rng.choice(len(x), min(len(x), 500), replace=False)
    near = x[asked] @ x.T
    near[np.arange(len(asked)), asked] = -2
    true = np.argpartition(-near, min(k, len(x) - 1), axis=1)[:, :k]
    order = np.argsort(-(x[asked] @ centres.T), axis=1, kind="stable")
    place = np.take_along_axis(np.argsort(order, axis=1), (x @ centres.T).argmax(axis=1)[true], axis=1)
    needed = np.quantile(place, recall, method="higher") + 1
    return VectorIndex(centres, rotation, float(needed / lists))


def scan_list(queries: np.ndarray, vectors: np.ndarray, rotation: np.ndarray, k: int,
              error: float = 2.1) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query row, vector row) that may be among the ``k`` nearest.

    A candidate is dropped when its distance over the first d of D columns,
    scaled by D / d, exceeds the k-th distance known so far by more than
    ``error`` standard errors.
    """
    q, v = ((_unit(x) @ rotation).astype(np.float32) for x in (queries, vectors))
    width, rounding = v.shape[1], 1e-5
    known = 2 - 2 * q @ v[:: max(1, len(v) // 128)].T
    limit = np.partition(known, k - 1, axis=1)[:, k - 1] if known.shape[1] >= k else np.full(len(q), np.inf, np.float32)
    limit = np.maximum(limit, 0) + rounding

    def most(at: int) -> np.ndarray:
        """The largest partial distance over ``at`` columns with which a candidate stays."""
        slack = (1 + error / np.sqrt(at)) ** 2 if at < width else 1
        return (slack * at / width * limit + rounding).astype(np.float32)

    partial = np.zeros((len(q), len(v)), np.float32)
    at, alive = 0, partial >= 0
    # Matrix products while many candidates remain, single pairs afterwards.
    while at < width and alive.mean() > 0.1:
        block = slice(at, at + COLUMN_BLOCK)
        partial += (q[:, block] ** 2).sum(1)[:, None] + (v[:, block] ** 2).sum(1) - 2 * q[:, block] @ v[:, block].T
        at = min(at + COLUMN_BLOCK, width)
        alive &= partial <= most(at)[:, None]
    rows, columns = np.nonzero(alive)
    seen = partial[rows, columns]
    while at < width:
        block = slice(at, at + COLUMN_BLOCK)
        seen = seen + ((q[rows, block] - v[columns, block]) ** 2).sum(1)
        at = min(at + COLUMN_BLOCK, width)
        stay = seen <= most(at)[rows]
        rows, columns, seen = rows[stay], columns[stay], seen[stay]
    return rows, columns


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
            vector_col: str = "embedding", index: VectorIndex | None = None) -> DataFrame:
    """Rows ``(query_id, rank, vec_id, score)``: the ``k`` nearest vectors found for each query.

    ``score`` is the cosine in double precision; ties go to the smaller id.
    Every usable vector is indexed; a query never finds its own id. Vectors and
    queries without an id, null, zero or with null or non-finite entries take
    no part; all must have one length. Repeated ids count once, with their best
    vector. Long lists are cut into blocks, so no task holds a whole one.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = usable(vectors, id_col, vector_col)
    result = "query_id long, vec_id long, score double"
    if rows.isEmpty():
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    index = index or fit_index(rows, k)
    lists = len(index.centres)
    probes = int(np.ceil(index.probed_share * lists))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            if part.num_rows:
                own = index.lists_by_nearness(_matrix(part.column("vector")), 1)[:, 0]
                yield pa.record_batch([*part.columns, pa.array(own, pa.int32())], ["vec_id", "vector", "list"])

    placed = stored(rows.mapInArrow(place, "vec_id long, vector array<double>, list int"), "vector-lists")
    sizes = np.zeros(lists, np.int64)
    for r in placed.groupBy("list").count().collect():  # one row per list
        sizes[r["list"]] = r["count"]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            for start in range(0, part.num_rows, 1000):
                some = part.slice(start, 1000)
                order = index.lists_by_nearness(_matrix(some.column("vector")), lists)
                before = np.cumsum(sizes[order], axis=1) - sizes[order]
                # Nearly empty lists do not count as probes that found enough.
                probed = ((np.arange(lists) < probes) | (before < 10 * k)) & (sizes[order] > 0)
                row, column = np.nonzero(probed)
                some = some.take(pa.array(row))
                yield pa.record_batch([*some.columns, pa.array(order[row, column], pa.int32())],
                                      ["vec_id", "vector", "list"])

    asked = stored(usable(queries, id_col, vector_col).mapInArrow(
        route, "vec_id long, vector array<double>, list int"), "routed-queries")
    blocks = placed.groupBy("list").agg(F.ceil(F.count("*") / LIST_ROWS).alias("v_blocks")).join(
        asked.groupBy("list").agg(F.ceil(F.count("*") / LIST_QUERIES).alias("q_blocks")), "list")
    blocks = F.broadcast(blocks)  # one row per list, of which there are 1,000 at most

    def spread(side: DataFrame, own: str, other: str) -> DataFrame:
        return side.join(blocks, "list").select(
            "vec_id", "vector", "list", F.pmod(F.xxhash64("vec_id"), F.col(own)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        query_ids, vec_ids = (x.column("vec_id").to_numpy() for x in (asked, held))
        found = []
        if len(query_ids) and len(vec_ids):
            q, v = (_scaled(_matrix(x.column("vector"))) for x in (asked, held))
            q_norm, v_norm = np.sqrt((q * q).sum(1)), np.sqrt((v * v).sum(1))
            for start in range(0, len(q), 200):
                row, column = scan_list(q[start:start + 200], v, index.rotation, k + 1)
                row += start
                other = query_ids[row] != vec_ids[column]
                row, column = row[other], column[other]
                score = (q[row] * v[column]).sum(1) / (q_norm[row] * v_norm[column])
                order = np.lexsort((vec_ids[column], -score, row))
                row, column, score = row[order], column[order], score[order]
                rank = np.arange(len(row)) - np.searchsorted(row, row)
                top = rank < k
                found.append((query_ids[row[top]], vec_ids[column[top]], score[top]))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, t) for t in (np.int64, np.int64, np.float64)]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    keys = ["list", "v_blocks", "q_blocks"]
    pairs = spread(asked, "q_blocks", "v_blocks").select("vec_id", "vector", *keys).groupBy(*keys).cogroup(
        spread(placed, "v_blocks", "q_blocks").select("vec_id", "vector", *keys).groupBy(*keys)).applyInArrow(search, result)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn(
        "rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

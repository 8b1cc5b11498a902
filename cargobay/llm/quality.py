"""Text quality by a sparse ensemble of rules.

Small decision trees on text statistics give conjunctive rules, one for each
path from a root. A logistic model with an L1 penalty gives most rules no
weight; the others become one Spark column expression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_, eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargobay.llm.words import text_slices, texts_as_bytes
from cargobay.session import ship_package

STATISTICS = ["n_words", "n_lines", "word_length", "upper_share", "digit_share", "stop_share", "symbol_share",
              "other_share", "distinct_words", "distinct_lines", "repeated_neighbours", "words_per_line"]
_BYTES = np.arange(256)
_KINDS = np.stack([
    (_BYTES >= 65) & (_BYTES <= 90),
    (_BYTES >= 48) & (_BYTES <= 57),
    np.isin(_BYTES, list(b".,")),
    (_BYTES > 32) & (_BYTES < 127) & ~np.isin(_BYTES, list(b".,0123456789"))
    & ~((_BYTES | 32 >= 97) & (_BYTES | 32 <= 122)),
    _BYTES >= 128,
]).T.astype(np.float64)


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows ``(doc_id, <STATISTICS>)`` over whole texts, one per input row; empty and null texts have zeros."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows = np.zeros((part.num_rows, len(STATISTICS)))
            for i, text in enumerate(texts_as_bytes(part)):
                words = text.split()
                if not words:
                    continue
                shown = sum(map(len, words))
                lines = text.split(b"\n")
                kinds = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _KINDS / shown
                rows[i] = [len(words), len(lines), shown / len(words), *kinds, len(set(words)) / len(words),
                           len(set(lines)) / len(lines), sum(map(eq, words, words[1:])) / len(words),
                           len(words) / len(lines)]
            yield pa.record_batch([part.column("doc_id"), *map(pa.array, rows.T.copy())], ["doc_id", *STATISTICS])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, " + ", ".join(f"{c} double" for c in STATISTICS))


#: A rule holds where every ``(statistic, above, threshold)`` does.
Rule = tuple[tuple[int, bool, float], ...]


def _holds(x: np.ndarray, rule: Rule) -> np.ndarray:
    return reduce(and_, [(x[:, c] > t) == above for c, above, t in rule])


def tree_rules(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 3, seed: int = 7) -> list[Rule]:
    """Paths of trees that are grown on random rows and statistics and split where squared error falls most."""
    rng = np.random.default_rng(seed)
    rules: dict[Rule, None] = {}

    def grow(rows: np.ndarray, path: Rule, left: int) -> None:
        if path:
            rules[path] = None
        if not left or len(rows) < 20:
            return
        best = (1e-9, None)
        total, n = y[rows].sum(), len(rows)
        for column in rng.choice(x.shape[1], max(1, x.shape[1] // 2), replace=False):
            order = np.argsort(x[rows, column], kind="stable")
            values, sums = x[rows[order], column], np.cumsum(y[rows[order]])
            at = np.flatnonzero(values[:-1] < values[1:])
            at = at[(at >= 4) & (at < n - 5)]
            if len(at):
                k = at + 1
                gain = sums[at] ** 2 / k + (total - sums[at]) ** 2 / (n - k) - total ** 2 / n
                top = gain.argmax()
                if gain[top] > best[0]:
                    best = (gain[top], (int(column), float((values[at[top]] + values[at[top] + 1]) / 2)))
        if best[1]:
            column, threshold = best[1]
            over = x[rows, column] > threshold
            grow(rows[over], (*path, (column, True, threshold)), left - 1)
            grow(rows[~over], (*path, (column, False, threshold)), left - 1)

    for _ in range(trees):
        grow(rng.choice(len(x), min(len(x), 4000), replace=False), (), depth)
    return list(rules)


def lasso_weights(z: np.ndarray, y: np.ndarray, penalty: float, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic weights under an L1 penalty by accelerated proximal steps; the intercept is free."""
    z = np.column_stack([z, np.ones(len(z))])
    rate = 4 / max(np.linalg.norm(z, 2) ** 2 / len(z), 1e-9)
    now = ahead = np.zeros(z.shape[1])
    speed = 1.0
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(z @ ahead, -30, 30)))
        new = ahead - rate * z.T @ (p - y) / len(z)
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - rate * penalty, 0)
        faster = (1 + np.sqrt(1 + 4 * speed ** 2)) / 2
        now, ahead, speed = new, new + (speed - 1) / faster * (new - now), faster
    return now[:-1], float(now[-1])


@dataclass
class QualityModel:
    """Weighted rules over text statistics."""

    rules: list[tuple[Rule, float]]
    intercept: float

    def column(self) -> Column:
        """The probability of label 1 as an expression over the statistics' columns."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            holds = reduce(and_, [F.col(STATISTICS[c]) > t if above else F.col(STATISTICS[c]) <= t
                                  for c, above, t in rule])
            total = total + F.when(holds, F.lit(weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def train(statistics: DataFrame, labels: DataFrame, label_col: str = "quality", sample_rows: int = 20_000,
          penalty: float = 0.001) -> QualityModel:
    """Fit rules on at most ``sample_rows`` labelled rows, matched by ``doc_id``.

    Rows without a label are passed over. Without any label the score is one half throughout.
    """
    from cargobay.llm.sample import bounded_sample

    known = labels.select("doc_id", F.col(label_col).cast("double").alias("__label")).where(
        "__label IS NOT NULL AND doc_id IS NOT NULL")
    rows = statistics.join(bounded_sample(known, sample_rows, "doc_id"), "doc_id").limit(2 * sample_rows).toPandas()
    x, y = rows[STATISTICS].to_numpy(np.float64), rows["__label"].to_numpy(np.float64)
    if not len(y):
        return QualityModel([], 0.0)
    rules = tree_rules(x, y)
    held = np.array([_holds(x, r) for r in rules], np.float64).T.reshape(len(x), len(rules))
    _, first = np.unique(held, axis=1, return_index=True)
    rules, held = [rules[i] for i in sorted(first)], held[:, sorted(first)]
    weights, intercept = lasso_weights(held, y, penalty)
    return QualityModel([(r, float(w)) for r, w in zip(rules, weights) if w], intercept)


def score(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """``statistics`` with ``score``, the probability of label 1, for every row."""
    return statistics.withColumn("score", model.column())

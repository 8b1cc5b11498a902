"""Language identification by error-correcting output codes.

Each language has a codeword of +1 and -1. One binary classifier per position
tells the languages with +1 from those with -1 by byte trigrams. A text gets
the language whose codeword has the least loss against the classifiers'
margins, where more reliable classifiers weigh more.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from cargobay.llm.sample import bounded_sample
from cargobay.llm.words import segment_sums, text_slices, texts_as_bytes
from cargobay.session import ship_package

TRIGRAM_BITS = 16
UNKNOWN = "und"


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """One row of +1 and -1 per language.

    Up to five languages use every way to divide them in two. More languages
    use the random code, of several tried, whose closest rows differ most.
    """
    if languages <= 5:
        splits = max(1, 2 ** (languages - 1) - 1)
        return np.array([[1 if row == 0 or not (s + 1) >> (row - 1) & 1 else -1 for s in range(splits)]
                         for row in range(languages)], np.float64)
    rng = np.random.default_rng(seed)
    length = int(np.ceil(10 * np.log2(languages)))
    codes = [rng.choice([-1.0, 1.0], (languages, length)) for _ in range(200)]
    return min(codes, key=lambda c: (c @ c.T - 2 * length * np.eye(languages)).max())


def _trigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of all texts, in lower case (A-Z), and how many each text has; texts end with two spaces."""
    data = np.frombuffer(b"".join([x.lower() + b"  " for x in texts]), np.uint8).astype(np.uint32)
    codes = data[:-2] + data[1:-1] * np.uint32(0x9E3779B1) + data[2:] * np.uint32(0x85EBCA77)
    codes = (codes * np.uint32(0xC2B2AE3D)) >> np.uint32(32 - TRIGRAM_BITS)
    counts = np.fromiter(map(len, texts), np.int64, len(texts)) + 2
    counts[-1] -= 2
    return codes, counts


def _mean_weights(texts: list[bytes], weights: np.ndarray) -> np.ndarray:
    """For each text and classifier the mean weight of the text's trigrams."""
    out = np.zeros((len(texts), weights.shape[1]))
    full = [i for i, x in enumerate(texts) if x]
    if full:
        codes, counts = _trigrams([texts[i] for i in full])
        sums = segment_sums(np.cumsum(counts) - counts, len(codes), lambda a, b: weights[codes[a:b]])
        out[full] = sums / counts[:, None]
    return out


@dataclass
class LanguageModel:
    """``margins = scale * mean weight + shift`` for each position of the codewords."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    scale: np.ndarray
    shift: np.ndarray
    reliability: np.ndarray

    def decode(self, means: np.ndarray) -> np.ndarray:
        """Probability-like closeness of each text to each language's codeword."""
        margins = means * self.scale + self.shift
        loss = np.logaddexp(0, -margins[:, None, :] * self.codes[None]) @ self.reliability
        near = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return near / near.sum(axis=1, keepdims=True)


def _fit_line(x: np.ndarray, y: np.ndarray, steps: int = 30) -> tuple[float, float, float]:
    """Slope and shift of a logistic curve through ``y`` (+1, -1), and its share of right answers."""
    spread = x.std() or 1.0
    features = np.column_stack([x / spread, np.ones(len(x))])
    line = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(features @ line, -30, 30)))
        slope = features.T @ ((y > 0) - p) - 0.1 * line
        line += np.linalg.solve((features * (p * (1 - p))[:, None]).T @ features + 0.1 * np.eye(2), slope)
    return line[0] / spread, line[1], float(((features @ line > 0) == (y > 0)).mean())


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          sample_rows: int = 20_000) -> LanguageModel:
    """Fit the classifiers on at most ``sample_rows`` rows with a text and a language.

    Only sums of trigrams per language and one row of means per sampled text
    reach the driver. Without a labelled row the model knows no language, and
    every prediction is ``und``.
    """
    ship_package(docs.sparkSession)
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                           F.col(lang_col).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    chosen = bounded_sample(labelled, sample_rows, "id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for part in text_slices(batches):
            texts, langs = texts_as_bytes(part), part.column("lang").to_pylist()
            for lang in set(langs):
                own = [x for x, y in zip(texts, langs) if y == lang and x]
                if own:
                    held = np.bincount(_trigrams(own)[0], minlength=1 << TRIGRAM_BITS)
                    sums[lang] = sums.get(lang, 0) + held
        for lang, held in sums.items():
            seen = np.flatnonzero(held)
            yield pa.record_batch([pa.array([lang] * len(seen)), pa.array(seen), pa.array(held[seen])],
                                  ["lang", "trigram", "n"])

    found = chosen.mapInArrow(count, "lang string, trigram long, n long").groupBy("lang", "trigram").agg(
        F.sum("n").alias("n")).toPandas()
    languages = sorted(found["lang"].unique())
    if not languages:
        none = np.zeros(0)
        return LanguageModel([], np.zeros((0, 0)), np.zeros((1 << TRIGRAM_BITS, 0), np.float32), none, none, none)
    held = np.zeros((len(languages), 1 << TRIGRAM_BITS))
    held[np.searchsorted(languages, found["lang"]), found["trigram"]] = found["n"]
    share = (held + 0.5) / (held + 0.5).sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    sides = [np.log(np.stack([share[codes[:, b] == side].mean(axis=0) if (codes[:, b] == side).any()
                              else share.mean(axis=0) for b in range(codes.shape[1])])) for side in (1, -1)]
    weights = (sides[0] - sides[1]).T.astype(np.float32)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            means = _mean_weights(texts_as_bytes(part), weights)
            yield pa.record_batch([part.column("lang"), pa.array(list(means))], ["lang", "means"])

    seen = chosen.mapInArrow(measure, "lang string, means array<double>").toPandas()
    means, signs = np.stack(seen["means"]), codes[np.searchsorted(languages, seen["lang"])]
    scale, shift, right = (np.array(x) for x in zip(*[_fit_line(means[:, b], signs[:, b]) for b in range(codes.shape[1])]))
    return LanguageModel(languages, codes, weights, scale, shift, np.clip(2 * right - 1, 0.01, 1))


def predict(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
            ambiguous_below: float = 0.6) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    Whole texts are read. Null texts and texts without a letter are ``und``
    with score 0. A text is ambiguous if no codeword is clearly the nearest,
    that is if its score lies under ``ambiguous_below``. Ties go to the
    language that sorts first. Earlier columns of the three names are replaced.
    """
    ship_package(docs.sparkSession)
    added = ("lang_pred", "score", "ambiguous")
    kept = [c for c in docs.columns if c not in added]
    rows = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(text_col).cast("string").alias("__text"),
                       _has_letter(F.col(text_col)).alias("__letter"))
    schema = StructType([*rows.schema.fields[:-2], StructField("lang_pred", StringType()), StructField("score", DoubleType()),
                         StructField("ambiguous", BooleanType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN])
        for part in text_slices(batches, "__text"):
            if not model.languages:
                n = part.num_rows
                yield pa.record_batch([*part.columns[:-2], pa.array([UNKNOWN] * n), pa.array(np.zeros(n)), pa.array(np.zeros(n, bool))],
                                      [*kept, *added])
                continue
            near = model.decode(_mean_weights(texts_as_bytes(part, "__text"), model.weights))
            letter = part.column("__letter").to_numpy(zero_copy_only=False).astype(bool)
            best = np.where(letter, near.argmax(axis=1), len(model.languages))
            score = np.where(letter, near.max(axis=1), 0.0)
            yield pa.record_batch(
                [*part.columns[:-2], pa.array(names[best].tolist(), pa.string()), pa.array(score),
                 pa.array(letter & (score < ambiguous_below))], [*kept, *added])

    return rows.mapInArrow(run, schema)


def _has_letter(text: Column) -> Column:
    return F.coalesce(text.cast("string").rlike(r"\p{L}"), F.lit(False))

"""Removing word sequences that an earlier document already has.

Every window of words is an edge of a De Bruijn graph, from its words without
the last to its words without the first. Edges in a row that share their least
k-mer form a path, and only paths are stored, each with the coordinates of its
first source. Where all paths through a k-mer are one and the same, nothing
branches there: the path is repeated as a whole or not at all. Where paths
branch, one source of each path is opened into its edges again, and joins find
the document in which each edge comes first.

Paths and edges are the same if two independent 64-bit hashes agree, that of
the k-mer and that of all words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargobay.llm.store import stored
from cargobay.llm.words import WordHashes, mix, split_words, text_slices, texts_as_bytes
from cargobay.session import ship_package

_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


class SequenceHashes:
    """Hashes of any run of words in constant time, from running sums of a polynomial modulo 2^64."""

    def __init__(self, words: np.ndarray, base: int):
        with np.errstate(over="ignore"):
            self.back = self._powers(pow(base, -1, 1 << 64), len(words) + 1)
            self.sums = np.zeros(len(words) + 1, np.uint64)
            np.cumsum(words * self._powers(base, len(words)), out=self.sums[1:])

    @staticmethod
    def _powers(base: int, count: int) -> np.ndarray:
        out = np.full(count, base, np.uint64)
        out[:1] = 1
        return np.cumprod(out, dtype=np.uint64)

    def of(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the words from ``first`` to before ``end``."""
        return mix((self.sums[end] - self.sums[first]) * self.back[first])


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` values in a row."""
    count = len(values) - width + 1
    if count <= 0:
        return values[:0]
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    up = np.minimum.accumulate(blocks, axis=1).ravel()
    down = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(down[:count], up[width - 1:width - 1 + count])


def _slice_hashes(texts: list[bytes], cache: WordHashes):
    """Word starts of each text, and the k-mer and path hashes over all words."""
    words, starts = split_words(texts)
    hashes = cache.of(words)
    return starts, SequenceHashes(hashes, _BASES[0]), SequenceHashes(mix(hashes + np.uint64(1)), _BASES[1])


def paths(rows: DataFrame, window: int, k: int) -> DataFrame:
    """Rows ``(kmer, path, doc_id, text_hash, at, n)``: n edges in a row from word ``at`` with one least k-mer."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordHashes()
        for part in text_slices(batches):
            starts, kmers, whole = _slice_hashes(texts_as_bytes(part), cache)
            total = int(starts[-1])
            if total < window:
                continue
            first = np.arange(total - k + 1)
            least = sliding_least(kmers.of(first, first + k), window - k + 1)
            text = np.repeat(np.arange(part.num_rows), np.diff(starts))[:len(least)]
            inside = np.arange(len(least)) + window <= starts[text + 1]
            opens = inside & np.concatenate([[True], (least[1:] != least[:-1]) | (text[1:] != text[:-1])])
            at = np.flatnonzero(opens)
            # A path ends where the next begins or where its text has no more windows.
            n = np.minimum(np.append(at[1:], len(least)), starts[text[at] + 1] - window + 1) - at
            owner = pa.array(text[at])
            yield pa.record_batch(
                [pa.array(least[at].view(np.int64)), pa.array(whole.of(at, at + n + window - 1).view(np.int64)),
                 part.column("doc_id").take(owner), part.column("text_hash").take(owner),
                 pa.array(at - starts[text[at]]), pa.array(n)], ["kmer", "path", "doc_id", "text_hash", "at", "n"])

    return rows.select("doc_id", "text_hash", "text").mapInArrow(
        run, "kmer long, path long, doc_id long, text_hash long, at long, n long")


def _with_texts(rows: DataFrame, lists: DataFrame, how: str) -> DataFrame:
    same = F.col("r.doc_id").eqNullSafe(F.col("x.doc_id")) & (F.col("r.text_hash") == F.col("x.text_hash"))
    return rows.alias("r").join(lists.alias("x"), same, how).select(
        "r.*", *[f"x.{c}" for c in lists.columns if c not in ("doc_id", "text_hash")])


def _earlier_edges(rows: DataFrame, branching: DataFrame, window: int) -> DataFrame:
    """Rows ``(kmer, path, skip)``: edges of branching paths that a document before the path's first one has."""
    sources = branching.groupBy("kmer", "path", "n").agg(
        F.min("doc_id").alias("first_doc"), F.min(F.struct("doc_id", "text_hash", "at")).alias("source"))
    lists = sources.groupBy("source.doc_id", "source.text_hash").agg(
        F.collect_list(F.struct("source.at", "n", "kmer", "path", "first_doc")).alias("opened"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordHashes()
        for part in text_slices(batches):
            starts, _, whole = _slice_hashes(texts_as_bytes(part), cache)
            opened = part.column("opened")
            at, n, kmer, path, first_doc = (x.to_numpy(zero_copy_only=False) for x in opened.flatten().flatten())
            owner = np.repeat(np.arange(part.num_rows), opened.value_lengths().to_numpy())
            each = np.repeat(np.arange(len(n)), n)
            skip = np.arange(len(each)) - np.repeat(np.cumsum(n) - n, n)
            begin = (starts[owner] + at)[each] + skip
            yield pa.record_batch(
                [pa.array(x) for x in (kmer[each], path[each], whole.of(begin, begin + window).view(np.int64), skip)]
                + [pa.array(first_doc[each])], ["kmer", "path", "edge", "skip", "first_doc"])

    # Rows that are equal in id and text are opened once.
    texts = _with_texts(rows, lists.where("doc_id IS NOT NULL"), "inner").dropDuplicates(["doc_id", "text_hash"])
    edges = stored(texts.select("text", "opened").mapInArrow(
        run, "kmer long, path long, edge long, skip long, first_doc long"), "edges")
    first = edges.groupBy("kmer", "edge").agg(F.min("first_doc").alias("edge_doc"), F.max("first_doc").alias("last_doc"))
    return edges.join(first.where("edge_doc < last_doc"), ["kmer", "edge"]).where("edge_doc < first_doc").select(
        "kmer", "path", "skip")


def dedup_substrings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50,
                     k: int = 20) -> DataFrame:
    """Rows ``(doc_id, text, n_words, n_removed)``, one per input row.

    A word is removed if a window of ``window`` words that covers it also
    occurs in a document with a smaller id. Words are separated by ASCII white
    space and compared as they are; the kept ones are joined by single spaces.
    Repeats within a document, or between rows of one id, stay. Rows with a
    null id lose nothing and cause no removal. Null texts have no words. Other
    columns are ignored; an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                       F.xxhash64(F.col(text_col).cast("string")).alias("text_hash"))
    found = stored(paths(rows.where("doc_id IS NOT NULL"), window, k), "paths")
    kmers = found.groupBy("kmer").agg(
        F.min("doc_id").alias("kmer_doc"), F.max("doc_id").alias("last_doc"),
        (F.min("path") != F.max("path")).alias("branches")).where("kmer_doc < last_doc")
    shared = stored(found.join(kmers.select("kmer", "kmer_doc", "branches"), "kmer"), "shared-paths")
    branching = shared.where("branches")
    earlier = stored(_earlier_edges(rows, branching, window), "earlier-edges")
    first = branching.groupBy("kmer", "path").agg(F.min("doc_id").alias("first_doc"))
    skips = earlier.groupBy("kmer", "path").agg(F.collect_set("skip").alias("skips"))
    decided = branching.join(first.join(skips, ["kmer", "path"], "left"), ["kmer", "path"])
    whole = F.array(F.struct(F.col("at").alias("first"), (F.col("at") + F.col("n") + window - 1).alias("end")))
    edges = F.transform("skips", lambda s: F.struct((F.col("at") + s).alias("first"), (F.col("at") + s + window).alias("end")))
    spans = shared.where("NOT branches AND kmer_doc < doc_id").select("doc_id", "text_hash", whole.alias("spans")).union(
        decided.select("doc_id", "text_hash", F.when(F.col("first_doc") < F.col("doc_id"), whole).otherwise(edges).alias("spans"))
        .where("spans IS NOT NULL"))
    spans = spans.distinct().groupBy("doc_id", "text_hash").agg(F.flatten(F.collect_list("spans")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            kept, counts, removed = [], [], []
            for text, spans in zip(texts_as_bytes(part), part.column("spans")):
                words = text.split()
                counts.append(len(words))
                if spans.is_valid:
                    first, end = (x.to_numpy() for x in spans.values.flatten())
                    depth = np.bincount(first, minlength=len(words) + 1) - np.bincount(end, minlength=len(words) + 1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.record_batch([part.column("doc_id"), pa.array(kept, pa.string()), pa.array(counts, pa.int64()),
                                   pa.array(removed, pa.int64())], ["doc_id", "text", "n_words", "n_removed"])

    return _with_texts(rows, spans, "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, text string, n_words long, n_removed long")

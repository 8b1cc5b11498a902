"""Finding benchmark passages in documents, also edited ones.

Texts are sequences of words. A window as long as a benchmark item begins at
every word. Each edit removes one word of an item at most, so windows that hold
too few words of the benchmark, or too few of those that only one item has, are
passed over. The others, and the items, go through the CGK
random walk, which turns a small edit distance into a small Hamming distance:
at each step the current word is written down, and a coin that depends on step
and word decides whether to move on. Items and windows that agree at a few
sampled steps are candidates; each length of items gets as many walks as reach
the target recall. Where even the most walks do not, all items of that length
are candidates. Edit distance then decides exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargobay.llm.words import mix, text_slices, texts_as_bytes
from cargobay.session import ship_package

SLICE_BYTES = 8 << 20
BLOCK_ITEMS = 5_000
MOST_WALKS = 64
TRIALS = 400


def passage_distance(items: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """For each row the least number of word edits from the item to any beginning of the text."""
    n, m = items.shape[1], texts.shape[1]
    before = np.tile(np.arange(m + 1), (len(items), 1))
    steps = np.arange(m + 1)
    for i in range(n):
        row = before + 1
        np.minimum(row[:, 1:], before[:, :-1] + (items[:, i:i + 1] != texts), out=row[:, 1:])
        # Skipping words of the text costs one each: a running minimum along the row.
        before = np.minimum.accumulate(row - steps, axis=1) + steps
    return before.min(axis=1)


class PassageFinder:
    """Finds a block of benchmark items in texts."""

    def __init__(self, items: list[tuple[int, str]], similarity: float = 0.8, recall: float = 0.95,
                 min_words: int = 1, samples: int = 3, seed: int = 7):
        self.ids: dict[bytes, int] = {}
        self.share = 1 - similarity
        self.samples = samples
        sized: dict[int, list] = {}
        for item_id, text in items:
            words = (text or "").encode().lower().split()
            if len(words) >= min_words:
                sized.setdefault(len(words), []).append(
                    (item_id, [self.ids.setdefault(w, len(self.ids) + 1) for w in words]))
        self.items = {n: (np.array([i for i, _ in own]), np.array([w for _, w in own])) for n, own in sized.items()}
        items_with = np.bincount([w for own in sized.values() for _, row in own for w in set(row)], minlength=len(self.ids) + 1)
        # For words that one item alone has, the length of that item.
        self.only_in = np.zeros(len(self.ids) + 1, np.int32)
        for n, (_, words) in self.items.items():
            self.only_in[words[items_with[words] == 1]] = n
        self.least = {n: int((self.only_in[words] == n).sum(axis=1).min()) for n, (_, words) in self.items.items()}
        self.longest = max(self.items, default=0)
        self.pad = self.longest + self.edits(self.longest) + 1
        self.rng = np.random.default_rng(seed)
        # The coin of a walk, step and word is the top bit of a product, so that none need be stored.
        self.odds = np.zeros((0, 2 * self.longest), np.uint64)
        self.mixed = mix(np.arange(1, len(self.ids) + 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        self.steps = np.random.default_rng(seed).random((MOST_WALKS, samples))
        # By length; lengths without keys are compared with every item.
        self.keys: dict[int, np.ndarray] = {}
        trials = {n: self._trials(words, n) for n, (_, words) in self.items.items()}
        again = {n: np.zeros(TRIALS, bool) for n in trials}
        while trials and len(self.odds) < MOST_WALKS:
            more = self.rng.integers(1 << 63, size=(4, self.odds.shape[1]), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
            self.odds = np.concatenate([self.odds, more])
            count = len(self.odds)
            for n, (items, changed) in list(trials.items()):
                same = self._walk(*self._padded(items), n, count, count - 4) == self._walk(*self._padded(changed), n, count, count - 4)
                again[n] |= same.any(axis=0)
                share = again[n].mean()
                # Two standard errors below the measured share, so that chance does not end the search early.
                if share - 2 * np.sqrt(share * (1 - share) / TRIALS) >= recall:
                    self.keys[n] = self._walk(*self._padded(self.items[n][1]), n, count)
                    del trials[n]

    def edits(self, n: int) -> int:
        """Word edits allowed for an item of n words."""
        return int(self.share * n + 1e-9)

    def _padded(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        flat = np.pad(rows, ((0, 0), (0, 1))).ravel()
        return flat, np.arange(len(rows)) * (rows.shape[1] + 1)

    def _walk(self, words: np.ndarray, at: np.ndarray, n: int, end: int, first: int = 0) -> np.ndarray:
        """Keys (walk, window) of the windows of n words that begin at ``at``, by the walks from ``first`` to before ``end``."""
        wanted = np.sort((self.steps[first:end] * 2 * n).astype(int), axis=1)
        place = np.zeros((end - first, len(at)), np.int32)
        keys = np.zeros(place.shape, np.int64)
        for step in range(wanted.max() + 1):
            now = np.where(place < n, words[at + np.minimum(place, n - 1)], 0)
            for hit in (wanted == step).T:
                keys[hit] = keys[hit] * (len(self.ids) + 1) + now[hit]
            place += (self.odds[first:end, step, None] * self.mixed[now] >> np.uint64(63)).astype(np.int32)
        return keys

    def _trials(self, words: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Items of n words, repeated if there are few, and the same after as many random edits as are allowed."""
        chosen = words[self.rng.permutation(max(TRIALS, len(words)))[:TRIALS] % len(words)]
        changed = []
        for row in chosen.tolist():
            for _ in range(self.edits(n)):
                at, kind = self.rng.integers(len(row)), self.rng.integers(3)
                row[at:at + (kind != 1)] = [] if kind == 0 else [0]
            changed.append((row + [0] * n)[:n])
        return chosen, np.array(changed)

    def find(self, texts: list[bytes]) -> list[tuple[int, int, int, int, int]]:
        """Rows (text number, item id, first word, words in the item, edits); the best of overlapping finds."""
        if not self.items:
            return []
        known, gap = self.ids.get, [0] * self.pad
        words: list[int] = []
        begins = np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            begins[i] = len(words)
            words += [known(w, 0) for w in text.lower().split()]
            words += gap
        ids = np.array(words, np.int32)
        hits = np.concatenate([[0], np.cumsum(ids > 0, dtype=np.int32)])
        marked = np.flatnonzero(self.only_in[ids])
        lengths = self.only_in[ids[marked]]
        found = []
        for n, (item_ids, items) in self.items.items():
            edits = self.edits(n)
            at = self._starts(marked[lengths == n], n, self.least[n] - edits, len(ids))
            at = at[(hits[at + n] - hits[at] >= n - edits) & (ids[at] > 0)]
            if not len(at):
                continue
            if n not in self.keys:
                size = max(1, 1_000_000 // len(items))
                for start in range(0, len(at), size):
                    some = at[start:start + size]
                    found += self._verified(ids, np.repeat(some, len(items)), np.tile(np.arange(len(items)), len(some)),
                                            n, edits, item_ids, items)
                continue
            pairs = [np.zeros(0, np.int64)]
            for start in range(0, len(at), 20_000):
                some = at[start:start + 20_000]
                for own, keys in zip(self._walk(ids, some, n, len(self.keys[n])), self.keys[n]):
                    order = np.argsort(keys, kind="stable")
                    low, high = (np.searchsorted(keys[order], own, side) for side in ("left", "right"))
                    row = np.repeat(np.arange(len(some)), high - low)
                    nth = np.arange(len(row)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
                    pairs.append(some[row] * len(items) + order[low[row] + nth])
            place, item = np.divmod(np.unique(np.concatenate(pairs)), len(items))
            found += self._verified(ids, place, item, n, edits, item_ids, items)
        found.sort()
        out, taken = [], {}
        for distance, place, item_id, n in found:
            text = int(np.searchsorted(begins, place, "right")) - 1
            spans = taken.setdefault((text, item_id), [])
            if all(abs(place - other) >= n for other in spans):
                spans.append(place)
                out.append((text, item_id, int(place - begins[text]), n, distance))
        return out

    @staticmethod
    def _starts(marks: np.ndarray, n: int, least: int, total: int) -> np.ndarray:
        """Where windows of n words begin that hold at least ``least`` of the marked places."""
        if least <= 0:
            return np.arange(total - n + 1)
        if len(marks) < least:
            return marks[:0]
        first, last = marks[:len(marks) - least + 1], marks[least - 1:]
        near = last - first < n
        first, last = first[near], last[near]
        low = np.maximum(last - n + 1, 0)
        counts = np.minimum(first, total - n) - low + 1
        steps = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return np.unique(np.repeat(low, counts) + steps)

    def _verified(self, ids, place, item, n, edits, item_ids, items) -> list[tuple[int, int, int, int]]:
        """Rows (edits, place, item id, n) of the pairs that are close enough."""
        found = []
        for start in range(0, len(place), 10_000):
            p, i = place[start:start + 10_000], item[start:start + 10_000]
            text = ids[p[:, None] + np.arange(n + edits)]
            distance = np.where((text[:, :n] == items[i]).all(axis=1), 0, -1)
            # Windows beside an exact copy of the same item need no distance.
            copies = {(a + d, b) for a, b in zip(p[distance == 0].tolist(), i[distance == 0].tolist())
                      for d in range(-edits, edits + 1)}
            rest = np.array([k for k in np.flatnonzero(distance < 0).tolist() if (int(p[k]), int(i[k])) not in copies], int)
            if len(rest):
                distance[rest] = passage_distance(items[i[rest]], text[rest])
            good = np.flatnonzero((distance >= 0) & (distance <= edits))
            found += [(int(distance[k]), int(p[k]), int(item_ids[i[k]]), n) for k in good]
        return found


def _finders(benchmark: DataFrame, item_col: str, text_col: str, **options) -> Iterator[PassageFinder]:
    """One finder for each block of items, so that a benchmark of any size is sent in bounded parts."""
    rows = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(text_col).cast("string").alias("text"))
    left = ((r.item, r.text) for r in rows.where("item IS NOT NULL AND text IS NOT NULL").distinct().toLocalIterator())
    while block := list(islice(left, BLOCK_ITEMS)):
        yield PassageFinder(block, **options)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", **options) -> DataFrame:
    """Rows ``(doc_id, item_id, first_word, n_words, edits, similarity)``, one for each passage found.

    A passage is an item with edits in at most a fifth of its words
    (``similarity`` 0.8); words compare in lower case (A-Z). Of overlapping
    finds of one item the closest counts. Null texts have no passages. Items
    of fewer than five words leave no room for an edit and are found as they
    are; ``min_words`` can pass over short ones. Items without an id or a word
    are not looked for. Without items or documents the result is empty.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    schema = "doc_id long, item_id long, first_word long, n_words long, edits long"

    def searcher(finder: PassageFinder):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in text_slices(batches, max_bytes=SLICE_BYTES):
                found = np.array(finder.find(texts_as_bytes(part)), np.int64).reshape(-1, 5)
                yield pa.record_batch([part.column("doc_id").take(pa.array(found[:, 0])), *map(pa.array, found[:, 1:].T.copy())],
                                      ["doc_id", "item_id", "first_word", "n_words", "edits"])
        return run

    out = None
    for finder in _finders(benchmark, item_col, "text", **options):
        found = rows.mapInArrow(searcher(finder), schema)
        out = found if out is None else out.unionByName(found)
    out = docs.sparkSession.createDataFrame([], schema) if out is None else out
    return out.withColumn("similarity", 1 - F.col("edits") / F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                      **options) -> DataFrame:
    """``docs`` without the rows that hold a passage of the benchmark, by the rules of ``benchmark_passages``."""
    ship_package(docs.sparkSession)

    def cleaner(finder: PassageFinder):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in text_slices(batches, text_col, SLICE_BYTES):
                clean = np.ones(part.num_rows, bool)
                clean[[x[0] for x in finder.find(texts_as_bytes(part, text_col))]] = False
                yield part.filter(pa.array(clean))
        return run

    for finder in _finders(benchmark, item_col, "text", **options):
        docs = docs.mapInArrow(cleaner(finder), docs.schema)
    return docs

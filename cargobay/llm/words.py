"""Words of text batches inside Arrow tasks.

A word is a run of bytes other than ASCII white space. Batches are cut into
slices of a few megabytes of text, so that the arrays built per word stay
small whatever the size of a batch; a single long text is one slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20
CACHED_WORDS = 400_000


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of each batch that hold about ``max_bytes`` of text at most."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def texts_as_bytes(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """UTF-8 bytes of a text column; null counts as empty."""
    texts = batch.column(column).cast(pa.binary()).to_pylist()
    return [x or b"" for x in texts]


class WordHashes(dict):
    """64-bit hash of each word, remembered for up to ``CACHED_WORDS`` words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def split_words(texts: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """All words of the texts in order, and where each text's words begin (one entry more than texts)."""
    words: list[bytes] = []
    starts = np.zeros(len(texts) + 1, np.int64)
    for i, text in enumerate(texts):
        words += text.split()
        starts[i + 1] = len(words)
    return words, starts


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def segment_sums(begins: np.ndarray, total: int, rows: Callable[[int, int], np.ndarray], block: int = 1 << 19) -> np.ndarray:
    """Sums of ``rows(0, total)`` from each begin to the next, computed a block at a time.

    ``begins`` starts at 0 and increases; ``rows(a, b)`` gives rows a to b - 1.
    """
    out: np.ndarray | None = None
    for a in range(0, total, block):
        part = rows(a, min(total, a + block))
        if out is None:
            out = np.zeros((len(begins), part.shape[1]))
        low = np.searchsorted(begins, a, "right") - 1
        high = np.searchsorted(begins, a + len(part), "left")
        out[low:high] += np.add.reduceat(part, np.maximum(begins[low:high] - a, 0), axis=0, dtype=np.float64)
    return out

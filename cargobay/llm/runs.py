"""Stretches of words that repeat with a period, and texts without the repeats.

A run is a stretch of words in which words one period apart are equal, at least
two periods long, and as long as it can get. Small periods are tested one by
one. Larger ones come from string synchronising sets, one for each power of
two: a position is chosen if the least hash of the windows that begin near it
belongs to the first or the last of them, so equal surroundings choose equal
places. Two chosen places with the same surroundings propose their distance as
a period. Windows that repeat with a small period themselves are left out of
the choice; where two such regions touch, their phases tell which periods may
span both. Every proposed period is then compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargobay.llm.substrings import sliding_least
from cargobay.llm.words import mix, split_words, text_slices, texts_as_bytes
from cargobay.session import ship_package

# Periods below three times the first scale are tested one by one.
FIRST_SCALE = 4
NEVER = np.uint64(np.iinfo(np.uint64).max)


def _stretches(words: np.ndarray, period: int, least: int) -> np.ndarray:
    """Rows (start, end, period) of all stretches of at least ``least`` words that repeat with ``period``."""
    same = np.concatenate([[False], words[:-period] == words[period:], [False]])
    edges = np.flatnonzero(same[1:] != same[:-1])
    start, end = edges[::2], edges[1::2] + period
    long = end - start >= least
    return np.stack([start[long], end[long], np.full(long.sum(), period)], axis=1)


def _periodic_windows(runs: np.ndarray, scale: int, count: int) -> np.ndarray:
    """Which windows of ``scale`` words repeat with a period of at most a third of it."""
    inside = runs[(runs[:, 2] * 3 <= scale) & (runs[:, 1] - runs[:, 0] >= scale)]
    depth = np.bincount(inside[:, 0], minlength=count + 1) - np.bincount(inside[:, 1] - scale + 1, minlength=count + 1)[:count + 1]
    return np.cumsum(depth[:count]) > 0


def _proposed_periods(windows: np.ndarray, twice: np.ndarray, places: np.ndarray, scale: int) -> np.ndarray:
    """Rows (place, period) with periods from 3 to 6 scales, from places with equal surroundings.

    ``windows`` and ``twice`` hash the words from each place over one and two
    scales. ``places`` are positions in the text, for what is left of it.
    """
    least = sliding_least(windows, scale + 1)
    count = min(len(least), len(twice))
    least = least[:count]
    chosen = np.flatnonzero(((least == windows[:count]) | (least == windows[scale:scale + count])) & (least != NEVER))
    order = chosen[np.argsort(twice[chosen], kind="stable")]
    around, at, found, step = twice[order], places[order], [], 1
    while len(at) > step:
        apart = at[step:] - at[:-step]
        near = (around[step:] == around[:-step]) & (apart < 6 * scale)
        if not near.any():
            break
        good = near & (apart >= 3 * scale)
        found.append(np.stack([at[:-step][good], apart[good]], axis=1))
        step += 1
    return np.concatenate(found) if found else np.zeros((0, 2), np.int64)


def _spanning_periods(words: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Rows (place, period) of periods that may span two touching regions of one much smaller period."""
    regions = runs[runs[:, 1] - runs[:, 0] >= 9 * runs[:, 2]]
    regions = regions[np.lexsort((regions[:, 0], regions[:, 2]))]
    found = [np.zeros((0, 2), np.int64)]
    for (a, a_end, p), (b, b_end, q) in zip(regions.tolist(), regions[1:].tolist()):
        if p != q or b > a_end:
            continue
        # Where the second region's first period stands in the first region.
        turns = np.lib.stride_tricks.sliding_window_view(words[a:a + 2 * p - 1], p)
        phase = np.flatnonzero((turns == words[b:b + p]).all(axis=1))
        if len(phase):
            most = min(a_end - a, b_end - b)
            periods = np.arange((b - a - phase[0]) % p, most + 1, p)
            periods = periods[periods >= 3 * FIRST_SCALE]
            found.append(np.stack([np.full(len(periods), a), periods], axis=1))
    return np.concatenate(found)


def find_runs(words: np.ndarray, starts: np.ndarray, least: int = 12) -> np.ndarray:
    """Rows (text, start, length, period) of all runs of at least ``least`` words, by text, start and period.

    ``words`` are numbers from 0 on, text i has those from ``starts[i]`` to
    before ``starts[i + 1]``. ``least`` must be 12 or more.
    """
    if least < 3 * FIRST_SCALE:
        raise ValueError("least must be 12 or more")
    sizes = np.diff(starts)
    # Half of the least length repeats in every run, so texts that repeat no so many words have none.
    half = least // 2
    text = np.repeat(np.arange(len(sizes)), sizes)
    with np.errstate(over="ignore"):
        hashed = mix(words.astype(np.uint64) + np.uint64(1))
        count = max(0, len(words) - half + 1)
        grams = text[:count].astype(np.uint64)
        for i in range(half):
            grams = grams * np.uint64(0x9E3779B97F4A7C15) + hashed[i:i + count]
        again = text[:count][pd.Series(grams).duplicated().to_numpy()]
    repeats = np.zeros(len(sizes), bool)
    repeats[again] = True
    # One word that occurs nowhere else stands behind each text.
    kept = np.flatnonzero(repeats)
    if not len(kept):
        return np.zeros((0, 4), np.int64)
    begins = np.cumsum(sizes[kept] + 1) - (sizes[kept] + 1)
    total = int((sizes[kept] + 1).sum())
    t = np.full(total, -1, np.int64)
    t[np.setdiff1d(np.arange(total), begins + sizes[kept], assume_unique=True)] = words[repeats[text]]
    t[begins + sizes[kept]] = -1 - np.arange(len(kept))
    owner = np.repeat(np.arange(len(kept)), sizes[kept] + 1)

    runs = np.concatenate([_stretches(t, q, max(FIRST_SCALE, 2 * q)) for q in range(1, min(3 * FIRST_SCALE, len(t)))])

    def checked(proposed: np.ndarray) -> np.ndarray:
        """The runs of all texts with the periods proposed for them."""
        out = [np.zeros((0, 3), np.int64)]
        if len(proposed):
            for i, q in np.unique(np.stack([owner[proposed[:, 0]], proposed[:, 1]], axis=1), axis=0).tolist():
                if 2 * q <= sizes[kept[i]]:
                    part = _stretches(t[begins[i]:begins[i] + sizes[kept[i]]], q, 2 * q)
                    out.append(part + [begins[i], begins[i], 0])
        return np.concatenate(out)

    with np.errstate(over="ignore"):
        windows, places, length, scale = mix(t.astype(np.uint64)), np.arange(len(t)), 1, FIRST_SCALE
        while 6 * scale <= sizes[kept].max():
            left = sizes[kept][owner[places]] >= 6 * scale
            windows, places = windows[left], places[left]
            while length < scale:
                windows = mix(windows[:len(windows) - length] * np.uint64(0xD1342543DE82EF95) + windows[length:])
                length *= 2
            twice = mix(windows[:len(windows) - scale] * np.uint64(0xD1342543DE82EF95) + windows[scale:])
            periodic = _periodic_windows(runs, scale, len(t))[places[:len(windows)]]
            runs = np.concatenate([runs, checked(_proposed_periods(
                np.where(periodic, NEVER, windows), twice, places, scale))])
            places = places[:len(windows)]
            scale *= 2
    runs = np.concatenate([runs, checked(_spanning_periods(t, _smallest_periods(runs)))])
    runs = _smallest_periods(runs)
    length = runs[:, 1] - runs[:, 0]
    runs, length = runs[length >= least], length[length >= least]
    own = owner[runs[:, 0]]
    return np.stack([kept[own], runs[:, 0] - begins[own], length, runs[:, 2]], axis=1)


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Distinct stretches in order, each with its smallest period."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)])[:len(runs)]
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 12) -> DataFrame:
    """Rows ``(doc_id, n_words, runs, text)``, one per input row.

    ``runs`` lists ``(start, length, period)`` of every run of at least
    ``least`` words (12 or more), by start and period; words count from 0. Runs
    may overlap, and periods are the smallest ones. ``text`` has the words that
    no run repeats, joined by single spaces: of each run its first period
    stays, unless another run repeats that. Words are separated by ASCII white
    space and compared as they are. Null and empty texts have no words. Null
    and repeated ids are rows like any other, other columns are ignored, and an
    empty table gives an empty result.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words, starts = split_words(texts_as_bytes(part))
            numbers = pd.factorize(np.array(words, object))[0] if words else np.zeros(0, np.int64)
            found = find_runs(numbers, starts, least)
            begin = starts[found[:, 0]] + found[:, 1]
            depth = np.bincount(begin + found[:, 3], minlength=len(words) + 1) - np.bincount(
                begin + found[:, 2], minlength=len(words) + 1)
            kept = np.cumsum(depth[:-1]) == 0
            texts = []
            for a, b in zip(starts.tolist(), starts[1:].tolist()):
                own = kept[a:b]
                texts.append(b" ".join(words[a:b] if own.all() else [words[a + i] for i in np.flatnonzero(own).tolist()]))
            per_text = np.bincount(found[:, 0], minlength=part.num_rows)
            runs = pa.ListArray.from_arrays(
                pa.array(np.append(0, np.cumsum(per_text)), pa.int32()),
                pa.StructArray.from_arrays([pa.array(c) for c in found[:, 1:].T.copy()], ["start", "length", "period"]))
            yield pa.record_batch([part.column("doc_id"), pa.array(np.diff(starts)), runs, pa.array(texts, pa.binary()).cast(pa.string())],
                                  ["doc_id", "n_words", "runs", "text"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string")

"""Packing token sequences by best-fit decreasing with certified bin counts.

Pieces of documents are dealt to groups of a bounded size. Each group is packed
by best-fit decreasing, and dual feasible functions give a number of sequences
that no packing of the group can go below. A group that meets its bound keeps
its sequences, but for the emptiest one. A group with a gap keeps only full
sequences. What is left over is dealt anew, across groups, and packed again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargobay.llm.store import stored
from cargobay.llm.tokens import word_tokens
from cargobay.llm.words import split_words, text_slices, texts_as_bytes
from cargobay.session import ship_package

GROUP_PIECES = 50_000


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows ``(doc_id, piece, start, length, ids_crc32)``: every document's ids, cut at ``capacity``.

    A document is the ids of its text and then ``end_id``; null and empty
    texts are that one id. Only documents over ``capacity`` are cut, into full
    pieces and a last one. ``ids_crc32`` covers the ids as little-endian
    unsigned 32-bit values. The tokenizer must drop white space. Other columns
    are ignored; an empty table gives no pieces.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(tokenizer_json)
        for part in text_slices(batches):
            words, starts = split_words([tokens.folded(x) for x in texts_as_bytes(part)])
            ids, counts = tokens.encode(words)
            ends = np.concatenate([[0], np.cumsum(counts)])[starts].tolist()
            rows, cut = [], []
            for row, (a, b) in enumerate(zip(ends, ends[1:])):
                own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(own), capacity)):
                    held = own[start:start + capacity]
                    rows.append(row)
                    cut.append((piece, start, len(held), zlib.crc32(held)))
            columns = zip(*cut)
            names = part.column("doc_id").take(pa.array(rows, pa.int64()))
            yield pa.record_batch([names, *(pa.array(c, t) for c, t in zip(columns, (pa.int32(), *[pa.int64()] * 3)))],
                                  ["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing of the lengths can go below.

    Each dual feasible function maps lengths so that any set that fits one
    sequence still fits; the total of mapped lengths then bounds the count.
    One family drops lengths under a threshold and fills a sequence with those
    that leave less room than it; the other rounds to multiples of 1/k.
    """
    if not len(lengths):
        return 0
    held = np.bincount(lengths, minlength=capacity + 1)
    total = np.concatenate([[0], np.cumsum(held * np.arange(capacity + 1))])
    number = np.concatenate([[0], np.cumsum(held)])
    low = np.arange(capacity // 2 + 1)
    high = capacity - low
    filled = (number[-1] - number[high + 1]) * capacity + total[high + 1] - total[low]
    best = -(-int(filled.max()) // capacity)
    sizes = np.flatnonzero(held)
    for k in range(1, 20):
        scaled = sizes * (k + 1)
        # In units of 1 / (k * capacity): whole multiples keep their length, others round down.
        mapped = np.where(scaled % capacity == 0, sizes * k, scaled // capacity * capacity)
        best = max(best, -(-int((mapped * held[sizes]).sum()) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Sequence number of each length: longest first, each into the fullest sequence with room for it."""
    order = np.argsort(-lengths, kind="stable")
    room: list[list[int]] = [[] for _ in range(capacity + 1)]  # sequences by free space
    free = 0  # bit f is set while a sequence with free space f exists
    opened = 0
    placed = np.empty(len(lengths), np.int64)
    for i, length in zip(order.tolist(), lengths[order].tolist()):
        fitting = free >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = room[space].pop()
            if not room[space]:
                free ^= 1 << space
        else:
            space, sequence, opened = capacity, opened, opened + 1
        placed[i] = sequence
        left = space - length
        if left:
            room[left].append(sequence)
            free |= 1 << left
    return placed


def _group_packer(capacity: int, number: int, last: bool):
    """The function that packs one group in a round; ``__kept`` marks the sequences that stay."""
    def run(key: tuple, group: pa.Table) -> pa.Table:
        lengths = group.column("length").to_numpy().astype(np.int64)
        placed = best_fit_decreasing(lengths, capacity)
        fill = np.bincount(placed, lengths)
        certified = len(fill) == least_sequences(lengths, capacity)
        kept = np.ones(len(fill), bool) if last else fill == capacity
        if certified and not last:
            kept[:] = True
            kept[fill.argmin()] = False
        order = np.argsort(placed, kind="stable")
        group, placed, lengths = group.drop_columns("__group").take(order), placed[order], lengths[order]
        before = np.cumsum(lengths) - lengths
        first = np.concatenate([[True], placed[1:] != placed[:-1]])
        offset = before - np.repeat(before[first], np.bincount(placed))
        added = {"sequence_id": (number << 56) + (key[0].as_py() << 24) + placed, "offset": offset,
                 "certified": np.full(len(placed), certified), "__kept": kept[placed]}
        return pa.table([*group.columns, *map(pa.array, added.values())], [*group.column_names, *added])
    return run


def pack(pieces: DataFrame, capacity: int = 2048, group_pieces: int = GROUP_PIECES, rounds: int = 4) -> DataFrame:
    """``pieces`` with ``sequence_id``, ``offset`` and ``certified``.

    ``length`` must lie between 1 and ``capacity``. Offsets run from 0 without
    gaps. ``certified`` says that the sequence comes from a group packed into
    its lower bound. Equal rows are separate pieces. After the last of the
    rounds every sequence is kept as it is. An empty table stays empty.
    """
    names = pieces.columns
    rest, done = stored(pieces, "pieces"), []
    for number in range(rounds):
        count = rest.count()
        if number and not count:
            break
        groups = max(1, -(-count // group_pieces))
        last = number == rounds - 1 or groups == 1

        dealt = rest.withColumn("__group", F.pmod(F.monotonically_increasing_id(), F.lit(groups)))
        schema = ", ".join(f"`{n}` {t}" for n, t in rest.dtypes)
        packed = stored(dealt.groupBy("__group").applyInArrow(
            _group_packer(capacity, number, last),
            f"{schema}, sequence_id long, offset long, certified boolean, __kept boolean"), "packed")
        done.append(packed.where("__kept").drop("__kept"))
        rest = packed.where("NOT __kept").select(*names)
        if last:
            break
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out

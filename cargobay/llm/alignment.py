"""How two tokenizers cut the same texts, and which of their tokens go together.

Texts are cut into groups at every byte where tokens of both end. Two tokens
are linked if their bytes overlap. For every pair of linked ids an inverted
index holds the documents as compressed bitmaps, one for each block of
documents. Merging slices of a block is an OR of their bitmaps, and set bits
are the number of documents. Pairs linked more than once in a document have
further bitmaps, one for each binary digit of the number of extra links.
Counts over the corpus then travel back along the index to the documents.

The first tokenizer is a byte-level one (a ``tokenizers`` file), the second has
pieces with byte fallback (a ``sentencepiece`` file).
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargobay.llm.store import stored
from cargobay.llm.words import text_slices, texts_as_bytes
from cargobay.session import ship_package

CACHED_UNITS = 400_000
BLOCK_DOCS, BLOCK_LINKS = 1 << 16, 4_000_000
# A word with the blanks before it. No token of either tokenizer goes on into the next one.
UNIT = re.compile(r"[ \n]*[^ \n]+|[ \n]+\Z")
# Other blanks may join with what stands before them; texts that hold any are taken whole.
OTHER_BLANKS = re.compile(r"[^\S \n]")
# Latin letters, digits and signs, whose kinds no Unicode version disputes.
PLAIN = re.compile("[ \n]+[!-~\u00a1-\u024f]+")
# How the byte-level tokenizer cuts a text before it merges bytes.
CUTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _printable_bytes() -> dict[str, int]:
    """The byte for which each letter of a byte-level vocabulary stands.

    Printable Latin-1 letters stand for themselves, the other bytes for the letters from 256 on.
    """
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


def _spread(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All places first, first + 1, ... of each run of ``counts`` places."""
    ends = np.cumsum(counts)
    return np.repeat(first - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)


class AlignedUnits(dict):
    """Slots of units, each with its token counts, groups and linked pairs, computed once while remembered."""

    def __init__(self, byte_tokenizer: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.a = Tokenizer.from_str(byte_tokenizer)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=piece_model)
        letters = _printable_bytes()
        self.bytes_a = [bytes(letters.get(x, 0) for x in self.a.id_to_token(i) or "") for i in range(self.a.get_vocab_size())]
        self.bytes_b = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in ((i, self.b.id_to_piece(i)) for i in range(self.b.vocab_size()))]
        # Merges of a byte-level vocabulary come in the order of its ids, behind the single bytes.
        special = {x.content for x in self.a.get_added_tokens_decoder().values()}
        ranks = {x: i for i, x in enumerate(self.bytes_a) if x and self.a.id_to_token(i) not in special}
        self.ranks = Encoding("merges", pat_str=CUTS, mergeable_ranks=ranks, special_tokens={})
        self.length_a, self.length_b = (np.array([len(x) for x in own]) for own in (self.bytes_a, self.bytes_b))
        self._reset()

    def _reset(self) -> None:
        self.clear()
        self.new: list[str] = []
        self.groups: list[bytes] = []
        # By slot: tokens of both, groups, links (-1: the bytes differ), where the pairs begin.
        self.facts = np.zeros((0, 5), np.int64)
        self.pairs = np.zeros(0, np.int64)

    def __missing__(self, unit: str) -> int:
        slot = self[unit] = len(self.facts) + len(self.new)
        self.new.append(unit)
        return slot

    def _joined(self, units: list[str]) -> tuple[list[int], list[int], np.ndarray]:
        """Ids of plain units in a row. Every unit begins with a blank, so both tokenizers cut there anyway."""
        ids_a = self.ranks.encode_ordinary("".join(units))
        # The letter in front keeps blanks as they would be inside a text; it is a token of its own.
        runs = self.b.encode(["a" + "".join(units[i:i + 50]) for i in range(0, len(units), 50)], num_threads=1)
        return ids_a, [i for x in runs for i in x[1:]], np.ones(len(units), bool)

    def _single(self, units: list[str], texts: list[bytes]) -> tuple[list[int], list[int], np.ndarray]:
        """Ids of all units that keep their bytes, and which do."""
        ids_a = [x.ids for x in self.a.encode_batch(units, add_special_tokens=False)]
        ids_b = [x[1:] for x in self.b.encode(["a" + x for x in units], num_threads=1)]
        good = [self._spelled(a, b) == (x, x) for a, b, x in zip(ids_a, ids_b, texts)]
        return *([i for x, ok in zip(ids, good) if ok for i in x] for ids in (ids_a, ids_b)), np.array(good, bool)

    def _spelled(self, ids_a: list[int], ids_b: list[int]) -> tuple[bytes, bytes]:
        return b"".join(map(self.bytes_a.__getitem__, ids_a)), b"".join(map(self.bytes_b.__getitem__, ids_b))

    def _align(self, units: list[str], plain: bool = False) -> tuple[np.ndarray, list[bytes], np.ndarray]:
        """Facts, groups and pairs of each unit."""
        texts = [x.encode() for x in units]
        whole = b"".join(texts)
        ids_a, ids_b, good = self._joined(units) if plain else self._single(units, texts)
        if plain and self._spelled(ids_a, ids_b) != (whole, whole):
            ids_a, ids_b, good = self._single(units, texts)
        flat_a, flat_b = np.array(ids_a, np.int64), np.array(ids_b, np.int64)
        ends_a, ends_b = np.cumsum(self.length_a[flat_a]), np.cumsum(self.length_b[flat_b])
        total = int(ends_a[-1]) if len(ends_a) else 0
        cut_a, cut_b = np.zeros(total + 1, bool), np.zeros(total + 1, bool)
        cut_a[ends_a] = cut_b[ends_b] = True
        ends = np.flatnonzero(cut_a | cut_b)
        # The token in which each piece between two cuts lies.
        at_a, at_b = (np.cumsum(cut)[ends] - cut[ends] for cut in (cut_a, cut_b))
        pairs = flat_a[at_a] * len(self.bytes_b) + flat_b[at_b]
        both = np.flatnonzero(cut_a[ends] & cut_b[ends])
        unit_ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) * good)
        n_a, n_b, links, n_groups = (np.diff(np.searchsorted(x, unit_ends, "right"), prepend=0)
                                     for x in (ends_a, ends_b, ends, ends[both]))
        # Commas within a group, a bar between its two sides, semicolons between groups.
        names_a, names_b = (list(map(str, ids)) for ids in (ids_a, ids_b))
        cuts_a, cuts_b = (at_a[both] + 1).tolist(), (at_b[both] + 1).tolist()
        written, a, b = [], 0, 0
        for c, d in zip(cuts_a, cuts_b):
            left = names_a[a] if c == a + 1 else ",".join(names_a[a:c])
            right = names_b[b] if d == b + 1 else ",".join(names_b[b:d])
            written.append(left + "|" + right)
            a, b = c, d
        groups_to = np.cumsum(n_groups).tolist()
        groups = [";".join(written[x:y]).encode() for x, y in zip([0, *groups_to], groups_to)]
        return np.stack([n_a, n_b, n_groups, np.where(good, links, -1), np.cumsum(links) - links], axis=1), groups, pairs

    def slots(self, units: list[str]) -> np.ndarray:
        out = np.fromiter(map(self.__getitem__, units), np.int64, len(units))
        if self.new:
            known = len(self.facts)
            self.facts = np.concatenate([self.facts, np.zeros((len(self.new), 5), np.int64)])
            self.groups += [b""] * len(self.new)
            plain = np.fromiter((PLAIN.fullmatch(x) is not None for x in self.new), bool, len(self.new))
            for kind in (True, False):
                places = np.flatnonzero(plain == kind)
                if not len(places):
                    continue
                facts, groups, pairs = self._align([self.new[i] for i in places.tolist()], kind)
                facts[:, 4] += len(self.pairs)
                self.facts[known + places] = facts
                self.pairs = np.concatenate([self.pairs, pairs])
                for i, x in zip((known + places).tolist(), groups):
                    self.groups[i] = x
            self.new = []
        return out

    def texts(self, texts: list[bytes]) -> tuple[np.ndarray, list[bytes], np.ndarray]:
        """For each text its counts (tokens of both, groups, links) and groups, and the linked pairs of all."""
        if len(self) > CACHED_UNITS:
            self._reset()
        units: list[str] = []
        begins = np.zeros(len(texts) + 1, np.int64)
        whole = []
        for i, raw in enumerate(texts):
            text = raw.decode()
            if text and OTHER_BLANKS.search(text):
                whole.append(i)
            elif text:
                units += UNIT.findall(" " + text)
            begins[i + 1] = len(units)
        slots = self.slots(units)
        facts = self.facts[slots]
        sums = np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(np.column_stack([facts[:, :3], np.maximum(facts[:, 3], 0)]), axis=0)])
        counts = sums[begins[1:]] - sums[begins[:-1]]
        differs = np.concatenate([[0], np.cumsum(facts[:, 3] < 0)])
        whole += np.flatnonzero(differs[begins[1:]] > differs[begins[:-1]]).tolist()
        named = list(map(self.groups.__getitem__, slots.tolist()))
        groups = [b";".join(named[a:b]) for a, b in zip(begins.tolist(), begins[1:].tolist())]
        pairs = [self.pairs[_spread(facts[:, 4], np.maximum(facts[:, 3], 0))]]
        if whole:
            own, groups_whole, pairs_whole = self._align([" " + texts[i].decode() for i in whole])
            order = np.arange(len(texts))
            keep = np.repeat(~np.isin(order, whole), counts[:, 3])
            owner = np.concatenate([np.repeat(order, counts[:, 3])[keep], np.repeat(whole, np.maximum(own[:, 3], 0))])
            pairs = [np.concatenate([pairs[0][keep], pairs_whole])[np.argsort(owner, kind="stable")]]
            counts[whole] = np.maximum(own[:, :4], 0)
            for i, x in zip(whole, groups_whole):
                groups[i] = x
        return counts, groups, pairs[0]


@lru_cache(maxsize=1)
def aligned_units(byte_tokenizer: str, piece_model: bytes) -> AlignedUnits:
    """The two tokenizers of this worker process; tasks that follow reuse its units."""
    return AlignedUnits(byte_tokenizer, piece_model)


def pack_bitmaps(owner: np.ndarray, places: np.ndarray, bitmaps: int, width: int) -> pa.Array:
    """``bitmaps`` compressed sets of places below ``width``; entry i puts ``places[i]`` into set ``owner[i]``.

    Entries are sorted by set and place. A set is a list of 16-bit places, or
    the bits themselves where those are no longer than the list.
    """
    count = np.bincount(owner, minlength=bitmaps)
    words = -(-width // 16)
    dense = count >= words
    size = np.where(dense, words, count)
    begin = np.cumsum(size) - size
    data = np.zeros(int(size.sum()), np.uint16)
    in_bits = dense[owner]
    listed = owner[~in_bits]
    first = np.searchsorted(listed, listed)
    data[begin[listed] + np.arange(len(listed)) - first] = places[~in_bits]
    p = places[in_bits].astype(np.int64)
    np.bitwise_or.at(data, begin[owner[in_bits]] + (p >> 4), np.left_shift(1, p & 15).astype(np.uint16))
    offsets = np.append(begin, size.sum()) * 2
    return pa.Array.from_buffers(pa.binary(), bitmaps, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])


def unpack_bitmaps(bitmaps: pa.Array, width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of compressed sets, and the number of the set of each; ``width`` is that of each set."""
    offsets = np.frombuffer(bitmaps.buffers()[1], np.int32)[bitmaps.offset:bitmaps.offset + len(bitmaps) + 1] // 2
    data = np.frombuffer(bitmaps.buffers()[2] or b"", np.uint16, offset=0)
    size, begin = np.diff(offsets).astype(np.int64), offsets[:-1].astype(np.int64)
    dense = (size >= -(-width // 16)) & (size > 0)
    listed = np.flatnonzero(~dense)
    owners, places = [np.repeat(listed, size[listed])], [data[_spread(begin[listed], size[listed])].astype(np.int64)]
    full = np.flatnonzero(dense)
    words = data[_spread(begin[full], size[full])]
    bits = np.flatnonzero(np.unpackbits(words.view(np.uint8), bitorder="little"))
    word = bits >> 4
    owner = np.repeat(full, size[full])[word]
    owners.append(owner)
    places.append(((word - (np.cumsum(size[full]) - size[full])[np.searchsorted(full, owner)]) << 4) + (bits & 15))
    return np.concatenate(owners), np.concatenate(places)


def _postings(keys: list[np.ndarray], block: int, width: int) -> pa.RecordBatch:
    """Index rows of one block from its links, each ``pair << 16 | place``."""
    links = np.concatenate(keys)
    links.sort()
    new = np.concatenate([[True], links[1:] != links[:-1]])
    at = np.flatnonzero(new)
    extra = np.diff(at, append=len(links)) - 1
    pair, place = links[at] >> 16, (links[at] & 0xFFFF).astype(np.uint16)
    begins = np.concatenate([[True], pair[1:] != pair[:-1]])
    owner = np.cumsum(begins) - 1
    n = int(owner[-1]) + 1
    docs = pack_bitmaps(owner, place, n, width)
    digits = int(extra.max()).bit_length()
    # The digits of a pair are as many as its largest number of extra links has.
    most = np.maximum.reduceat(extra, np.flatnonzero(begins))
    planes = np.ceil(np.log2(most + 1)).astype(np.int64)
    first = np.cumsum(planes) - planes
    owners, places = [], []
    for k in range(digits):
        some = np.flatnonzero(extra >> k & 1)
        owners.append(first[owner[some]] + k)
        places.append(place[some])
    owners, places = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (owners, places))
    order = np.argsort(owners, kind="stable")
    planes_of = pa.ListArray.from_arrays(pa.array(np.append(first, planes.sum()), pa.int32()),
                                         pack_bitmaps(owners[order], places[order].astype(np.uint16), int(planes.sum()), width))
    total = np.diff(np.append(at[begins], len(links)))
    return pa.record_batch(
        [pa.array(pair[begins]), pa.array(np.full(n, block)), pa.array(np.full(n, width), pa.int32()),
         pa.array(np.bincount(owner)), pa.array(total), docs, planes_of],
        ["pair", "block", "width", "pair_docs", "pair_links", "docs", "planes"])


_DOC = "doc_id long, block long, place int, n_a long, n_b long, n_groups long, n_links long, groups string"
_POSTING = "pair long, width int, pair_docs long, pair_links long, docs binary, planes array<binary>"


def index_links(docs: DataFrame, byte_tokenizer: str, piece_model: bytes, id_col: str = "doc_id", text_col: str = "text",
                groups_as: str = "sha256") -> tuple[DataFrame, DataFrame]:
    """Stored rows of documents ``(doc_id, block, place, n_a, n_b, n_groups, n_links, groups)``, and the index.

    Index rows ``(pair, block, width, pair_docs, pair_links, docs, planes)``
    tell which of the ``width`` documents of a block have a pair of linked ids;
    ``pair`` is the first id times the size of the second vocabulary, plus the
    second id. See ``align_tokens`` for ``groups_as``.
    """
    ship_package(docs.sparkSession)
    schema = pa.schema([("doc_id", pa.int64()), ("block", pa.int64()), ("place", pa.int32()),
                        *((n, pa.int64()) for n in ("n_a", "n_b", "n_groups", "n_links")), ("groups", pa.string()),
                        ("pair", pa.int64()), ("width", pa.int32()), ("pair_docs", pa.int64()), ("pair_links", pa.int64()),
                        ("docs", pa.binary()), ("planes", pa.list_(pa.binary()))])

    def row_batch(part: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch([part.column(f.name) if f.name in part.schema.names else pa.nulls(part.num_rows, f.type)
                                for f in schema], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = aligned_units(byte_tokenizer, piece_model)
        block, width, size, keys = TaskContext.get().partitionId() << 32, 0, 0, []
        for part in text_slices(batches):
            for start in range(0, part.num_rows, BLOCK_DOCS):
                some = part.slice(start, BLOCK_DOCS)
                if width + some.num_rows > BLOCK_DOCS or size > BLOCK_LINKS:
                    if size:
                        yield row_batch(_postings(keys, block, width))
                    block, width, size, keys = block + 1, 0, 0, []
                counts, groups, pairs = units.texts(texts_as_bytes(some))
                places = width + np.arange(some.num_rows)
                if groups_as == "sha256":
                    groups = [hashlib.sha256(x).hexdigest() if x else "" for x in groups]
                yield row_batch(pa.record_batch(
                    [some.column("doc_id"), pa.array(np.full(len(places), block)), pa.array(places, pa.int32()),
                     *map(pa.array, counts.T.copy()), pa.array(groups).cast(pa.string())],
                    ["doc_id", "block", "place", "n_a", "n_b", "n_groups", "n_links", "groups"]))
                keys.append(pairs << 16 | np.repeat(places, counts[:, 3]))
                width, size = width + some.num_rows, size + len(pairs)
        if size:
            yield row_batch(_postings(keys, block, width))

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    both = stored(rows.mapInArrow(run, f"{_DOC}, {_POSTING}"), "linked-tokens")
    return (both.where("pair IS NULL").select("doc_id", "block", "place", "n_a", "n_b", "n_groups", "n_links", "groups"),
            both.where("pair IS NOT NULL").select("pair", "block", "width", "pair_docs", "pair_links", "docs", "planes"))


def pair_counts(index: DataFrame, pieces: int) -> DataFrame:
    """Rows ``(pair, a, b, n_docs, n_links, best)`` for every pair of linked ids.

    ``pieces`` is the size of the second vocabulary. ``best`` says that no
    other pair of the same second id has more links; ties are all best.
    """
    counts = stored(index.groupBy("pair").agg(F.sum("pair_docs").alias("n_docs"), F.sum("pair_links").alias("n_links")), "pair-counts")
    counts = counts.withColumns({"a": F.expr(f"pair div {pieces}"), "b": F.col("pair") % pieces})
    most = counts.groupBy("b").agg(F.max("n_links").alias("most"))
    return counts.join(most, "b").select("pair", "a", "b", "n_docs", "n_links", (F.col("n_links") == F.col("most")).alias("best"))


def link_scores(index: DataFrame, counts: DataFrame) -> DataFrame:
    """Rows ``(block, place, n_best, count_sum)``: what the documents of each block get back from their pairs."""
    # Both sides grow with the corpus, so neither is broadcast.
    scored = index.select("pair", "block", "width", "docs", "planes").join(
        counts.select("pair", "n_links", "best").hint("merge"), "pair").drop("pair")

    def add(table: pa.Table) -> pa.Table:
        part = table.combine_chunks().to_batches()[0]
        width = part.column("width").to_numpy()
        count, best = part.column("n_links").to_numpy(), part.column("best").to_numpy(zero_copy_only=False)
        owner, place = unpack_bitmaps(part.column("docs"), width)
        planes = part.column("planes")
        held = planes.value_lengths().to_numpy()
        of = np.repeat(np.arange(len(held)), held)
        digit = np.arange(len(of)) - np.repeat(np.cumsum(held) - held, held)
        extra, more = unpack_bitmaps(planes.flatten(), width[of])
        owner, place = np.concatenate([owner, of[extra]]), np.concatenate([place, more])
        times = np.concatenate([np.ones(len(place) - len(more), np.int64), np.left_shift(1, digit[extra])])
        total, good = np.zeros(width.max(), np.int64), np.zeros(width.max(), np.int64)
        np.add.at(total, place, times * count[owner])
        np.add.at(good, place, times * best[owner])
        seen = np.flatnonzero(total)
        block = part.column("block")[0].as_py()
        return pa.table([pa.array(np.full(len(seen), block)), pa.array(seen, pa.int32()), pa.array(good[seen]), pa.array(total[seen])],
                        ["block", "place", "n_best", "count_sum"])

    return scored.groupBy("block").applyInArrow(add, "block long, place int, n_best long, count_sum long")


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_model: bytes, id_col: str = "doc_id", text_col: str = "text",
                 groups_as: str = "text") -> DataFrame:
    """Rows ``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups)``, one per input row.

    ``byte_tokenizer`` and ``piece_model`` are the contents of the tokenizer
    files; both see each text with one space in front, and special tokens are
    plain text. ``n_a`` and ``n_b`` count tokens, ``n_links`` the pairs of
    tokens whose bytes overlap. ``count_sum`` adds up over these how many links
    of the whole corpus have the same ids; ``n_best`` counts the links whose ids
    are the most frequent pair of the second one. ``groups`` is written
    ``a1,a2|b1;a3|b2,b3``; as that is longer than the text itself,
    ``groups_as="sha256"`` returns its digest. Null and empty texts, and those
    that a tokenizer changes, have no tokens: zeros and an empty string. Rows
    with null or repeated ids count like any other. Other columns are ignored;
    an empty table gives an empty result.
    """
    from sentencepiece import SentencePieceProcessor

    if groups_as not in ("text", "sha256"):
        raise ValueError("groups_as must be text or sha256")
    rows, index = index_links(docs, byte_tokenizer, piece_model, id_col, text_col, groups_as)
    pieces = SentencePieceProcessor(model_proto=piece_model).vocab_size()
    scores = link_scores(index, pair_counts(index, pieces))
    return rows.join(scores, ["block", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups")

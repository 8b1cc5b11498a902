"""Near duplicates by SimHash fingerprints a few bits apart.

A fingerprint maps to the number of set bits in each two-bit segment. The
Manhattan distance between two such vectors never exceeds the number of bits
in which the fingerprints differ, so close fingerprints are close vectors.
The segments form groups, and a grid has one cell for each combination of
vectors over all but ``max_distance`` of the groups: vectors at that distance
or less differ in so many groups at most, hence share a cell. Fingerprints of
one cell are joined, filtered by Manhattan distance and then verified bit by
bit. Links become components; each is named by its smallest document id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargobay.llm.components import components
from cargobay.llm.store import stored
from cargobay.llm.words import segment_sums, text_slices, texts_as_bytes
from cargobay.session import ship_package

SHINGLE_SEED = 42
# The low bit of every two-bit segment of a 64-bit value.
LOW_BITS = 0x5555555555555555


def _shingle_hashes(text: bytes, shingle_words: int) -> list[int]:
    words = text.lower().split()
    if not words:
        return []
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return [xxhash.xxh64_intdigest(joined, SHINGLE_SEED)]
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[:-shingle_words].tolist()]
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], SHINGLE_SEED) for a, b in zip(starts, (ends[shingle_words - 1:] - 1).tolist())]


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """Rows ``(doc_id, text_hash, fingerprint)``, one per input row.

    Texts are lower-cased (A-Z) and split at ASCII white space. A bit is set
    if more than half of the shingle hashes have it; repeated shingles count
    each time. A text shorter than a shingle is one shingle; null texts and
    texts without words get fingerprint zero.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            hashes: list[int] = []
            counts = []
            for text in texts_as_bytes(part):
                own = _shingle_hashes(text, shingle_words)
                counts.append(len(own))
                hashes += own
            n = np.array(counts)
            out = np.zeros(len(n), np.uint64)
            if hashes:
                packed = np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8)
                full = n > 0
                sums = segment_sums((np.cumsum(n) - n)[full], len(packed), lambda a, b: np.unpackbits(packed[a:b], axis=1))
                out[full] = np.packbits(sums * 2 > n[full, None], axis=1).view(">u8").ravel()
            yield pa.record_batch([part.column("doc_id"), part.column("text_hash"), pa.array(out.view(np.int64))],
                                  ["doc_id", "text_hash", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                       F.xxhash64(F.col(text_col).cast("string")).alias("text_hash"))
    return rows.mapInArrow(run, "doc_id long, text_hash long, fingerprint long")


def segment_counts(fingerprint: Column) -> Column:
    """Set bits of each two-bit segment, in unary (00, 01, 11) in the same segments.

    In unary the Manhattan distance of two vectors is the number of differing bits.
    """
    above = F.shiftrightunsigned(fingerprint, 1)
    some = fingerprint.bitwiseOR(above).bitwiseAND(F.lit(LOW_BITS))
    both = fingerprint.bitwiseAND(above).bitwiseAND(F.lit(LOW_BITS))
    return some.bitwiseOR(F.shiftleft(both, 1))


def bits_apart(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def fingerprint_links(prints: DataFrame, max_distance: int = 2, groups: int = 5) -> DataFrame:
    """Pairs ``(a, b)``, a < b, of distinct fingerprints at most ``max_distance`` bits apart.

    ``prints`` holds distinct fingerprints. ``groups`` must exceed
    ``max_distance``; more groups make more, smaller cells.
    """
    if not 0 < max_distance < groups:
        raise ValueError("groups must exceed max_distance, which must be positive")
    edges = [round(32 * i / groups) * 2 for i in range(groups + 1)]
    masks = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(edges, edges[1:])]
    signed = [sum(kept) - (1 << 64) * (sum(kept) >> 63) for kept in combinations(masks, groups - max_distance)]
    cells = prints.select("fingerprint", segment_counts(F.col("fingerprint")).alias("counts")).select(
        "fingerprint", "counts",
        F.posexplode(F.array(*[F.col("counts").bitwiseAND(F.lit(m)) for m in signed])).alias("axes", "cell"))
    left, right = cells.alias("l"), cells.alias("r")
    pairs = left.join(right, (F.col("l.axes") == F.col("r.axes")) & (F.col("l.cell") == F.col("r.cell"))
                      & (F.col("l.fingerprint") < F.col("r.fingerprint"))
                      & (bits_apart("l.counts", "r.counts") <= max_distance)
                      & (bits_apart("l.fingerprint", "r.fingerprint") <= max_distance))
    return pairs.select(F.col("l.fingerprint").alias("a"), F.col("r.fingerprint").alias("b")).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    max_distance: int = 2, groups: int = 5) -> DataFrame:
    """Rows ``(doc_id, text_hash, fingerprint, component, component_id)``, one per input row.

    ``component_id`` is the smallest document id reachable over links of
    ``max_distance`` or fewer differing bits, the row's own included. Null ids
    are passed over; a component without any id gets null, and ``component``
    (one of its fingerprints) still names it. Equal fingerprints are always
    linked, also zero ones. Other input columns are ignored. An empty table
    gives an empty result.
    """
    rows = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = components(fingerprint_links(distinct.select("fingerprint"), max_distance, groups))
    named = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", "root")
    # Few fingerprints have links: only their components need another grouping.
    least = named.where("root IS NOT NULL").groupBy("root").agg(F.min("first_id").alias("least_id"))
    linked = named.where("root IS NOT NULL").join(least, "root").select(
        "fingerprint", F.col("root").alias("component"), F.col("least_id").alias("component_id"))
    named = linked.union(named.where("root IS NULL").select(
        "fingerprint", F.col("fingerprint").alias("component"), F.col("first_id").alias("component_id")))
    return rows.join(stored(named, "named-fingerprints"), "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", "component", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each component: the one with the smallest id.

    Of rows that share that id, one text stays. Rows without an id stay only
    if their whole component has none. Columns stay as they are.
    """
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("doc_id"), F.col("text_hash").alias("text_hash"))
    keep = near_duplicates(docs, id_col, text_col, **options).groupBy("component").agg(F.min(order).alias("kept"))
    keep = stored(keep.select(F.col("kept.doc_id").alias("__id"), F.col("kept.text_hash").alias("__hash")), "kept-texts")
    marked = docs.withColumns({"__hash": F.xxhash64(F.col(text_col).cast("string")),
                               "__id": F.col(id_col).cast("long")})
    same = F.col("d.__id").eqNullSafe(F.col("k.__id")) & (F.col("d.__hash") == F.col("k.__hash"))
    kept = marked.alias("d").join(keep.alias("k"), same, "left_semi")
    return kept.dropDuplicates(["__id", "__hash"]).drop("__id", "__hash")

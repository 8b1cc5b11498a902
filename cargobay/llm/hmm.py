"""Text probabilities by a hidden Markov model over words.

Every word seen at least twice has its own weight in each state; words seen
once, and unseen ones, share the weights of their ending. Training is
Baum-Welch: tasks compute expected counts over pieces of texts and Spark adds
them up. In all passes a word moves with its class, which is its ending and a few
bits of its hash; the last pass then counts each word by itself. Scoring runs the scaled forward recursion over whole texts.

The weights of the most frequent words travel with the tasks; those of the
others are a table, joined by the hash of the word. That choice only decides
how weights get to the tasks, not what they are. A Bloom filter of bounded size
keeps most words seen once out of these joins; those that it lets through are
counted all the same.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargobay.llm.sample import bounded_sample
from cargobay.llm.store import stored
from cargobay.llm.words import text_slices, texts_as_bytes
from cargobay.session import ship_package

# Words with one ending fall into so many classes.
ENDINGS, SPLIT = 1024, 32
CLASSES = ENDINGS * SPLIT
CACHED_WORDS = 1_000_000
PIECE_WORDS = 256
COUNTED_AT_ONCE = 4_000_000
# The largest filter of repeated words has 2^27 bits, which is 16 MiB.
FILTER_BITS = 27


def _tokens(texts: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """Lower-case words (A-Z) of all texts, each text closed by an empty word, and where texts begin."""
    words: list[bytes] = []
    begins = np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        begins[i] = len(words)
        words += text.lower().split()
        words.append(b"")
    return words, begins


class WordTable(dict):
    """Slots of words, with the hash and the ending of each, or what ``symbols`` makes of the two."""

    def __init__(self, symbols: Callable[[np.ndarray, np.ndarray], np.ndarray] = lambda hashes, endings: endings):
        super().__init__()
        self.symbols = symbols
        self.hashes = self.endings = np.zeros(0, np.int64)
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        slot = self[word] = len(self.hashes) + len(self.new)
        self.new.append(word)
        return slot

    def slots(self, words: list[bytes]) -> np.ndarray:
        if len(self) > CACHED_WORDS:
            self.clear()
            self.hashes = self.endings = np.zeros(0, np.int64)
        out = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if self.new:
            hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in self.new], np.uint64).view(np.int64)
            endings = np.array([zlib.crc32(w[-3:]) % ENDINGS for w in self.new], np.int64)
            self.hashes = np.append(self.hashes, hashes)
            self.endings = np.append(self.endings, self.symbols(hashes, endings))
            self.new = []
        return out


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Rows ``(word, ending, n)``: the hash of every distinct token, the class of its ending and its count."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, held, size = WordTable(), [], 0

        def flush() -> pa.RecordBatch:
            words, first, n = np.unique(np.concatenate([h for h, _ in held]), return_index=True, return_counts=True)
            return pa.record_batch([pa.array(words), pa.array(np.concatenate([e for _, e in held])[first]), pa.array(n)],
                                   ["word", "ending", "n"])

        for part in text_slices(batches):
            slots = table.slots(_tokens(texts_as_bytes(part))[0])
            held.append((table.hashes[slots], table.endings[slots]))
            size += len(slots)
            if size >= COUNTED_AT_ONCE:
                yield flush()
                held, size = [], 0
        if held:
            yield flush()

    rows = docs.select(F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "word long, ending long, n long").groupBy("word", "ending").agg(F.sum("n").alias("n"))


def _most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """The words above the lowest count at which there are at most ``limit`` of them.

    A histogram of the counts' logarithms, with a bounded number of bars, gives that count.
    """
    bar = F.floor(F.log2("n") * 64)
    held = 0
    lowest = None
    for r in sorted(counts.groupBy(bar.alias("bar")).count().collect(), key=lambda r: -r["bar"]):
        held += r["count"]
        if held > limit:
            break
        lowest = r["bar"]
    return counts.where(bar >= lowest if lowest is not None else F.lit(False))


def _classes(hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
    return endings * SPLIT + (hashes & (SPLIT - 1))


@dataclass
class Vocabulary:
    """The words whose weights travel, and totals of all words. Symbols are these words by rank, then classes."""

    words: np.ndarray    # sorted hashes
    symbols: np.ndarray  # of these
    classes: np.ndarray  # by rank
    mass: np.ndarray     # by rank: the count, plus one
    class_mass: np.ndarray  # by class: counts of all its words, plus one for each
    once: np.ndarray     # by ending: the part of words seen once and of unseen ones
    tokens: int
    distinct: int

    @classmethod
    def of(cls, counts: DataFrame, known_words: int) -> Vocabulary:
        """``counts`` is a stored result of ``word_counts``."""
        tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        top = _most_frequent(counts.where("n > 1"), known_words).toArrow().to_pandas().sort_values(["n", "word"], ascending=[False, True])
        class_mass, once = np.zeros(CLASSES), np.ones(ENDINGS)
        own = (F.col("ending") * SPLIT + F.col("word").bitwiseAND(SPLIT - 1)).alias("class")
        for r in counts.groupBy(own).agg(F.sum(F.col("n") + 1).alias("all"), F.count_if(F.col("n") == 1).alias("once")).toLocalIterator():
            class_mass[r["class"]] = r["all"]
            once[r["class"] // SPLIT] += 2 * r["once"]
        hashes, n = top["word"].to_numpy(), top["n"].to_numpy()
        order = np.argsort(hashes)
        return cls(hashes[order], order, _classes(hashes, top["ending"].to_numpy()), n + 1, class_mass, once, int(tokens), int(distinct))

    @property
    def everything(self) -> float:
        """All mass, unseen words included."""
        return float(self.class_mass.sum() + ENDINGS)


def _filter_places(hashes: np.ndarray, bits: int) -> list[np.ndarray]:
    """The three bits of a filter that stand for each word."""
    return [(hashes.view(np.uint64) >> np.uint64(shift)).astype(np.int64) & ((1 << bits) - 1) for shift in (0, 18, 36)]


def repeated_words(counts: DataFrame, distinct: int) -> np.ndarray:
    """A Bloom filter of the words seen twice or more: about sixteen bits for each word, within the largest size."""
    bits = min(FILTER_BITS, max(10, distinct.bit_length() + 3))
    place = F.explode(F.array(*[F.shiftrightunsigned("word", shift).bitwiseAND((1 << bits) - 1) for shift in (0, 18, 36)]))
    words = counts.where("n > 1").select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(place & 63 AS INT))")).alias("held")).toArrow()
    out = np.zeros(1 << bits >> 6, np.int64)
    out[words.column("at").to_numpy()] = words.column("held").to_numpy()
    return out


def encode(rows: DataFrame, vocabulary: Vocabulary, repeated: np.ndarray) -> DataFrame:
    """Rows ``(doc_id, held_out, symbols, rare)``.

    Symbols are words of the vocabulary by rank, then classes of other words,
    then classes once more for training words that the filter shows to be seen
    once. ``rare`` has the hash of each word of the second kind.
    """
    words, symbols = vocabulary.words, vocabulary.symbols
    bits = (len(repeated) << 6).bit_length() - 1

    def known(hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        again = np.ones(len(hashes), bool)
        for place in _filter_places(hashes, bits):
            again &= repeated[place >> 6] >> (place & 63) & 1 == 1
        others = len(words) + _classes(hashes, endings) + np.where(again, 0, CLASSES)
        if not len(words):
            return others
        at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
        return np.where(words[at] == hashes, symbols[at], others)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(known)
        for part in text_slices(batches):
            found, begins = _tokens(texts_as_bytes(part))
            slots = table.slots(found)
            symbol = table.endings[slots]
            ends = np.append(begins[1:], len(slots))
            # Texts that are not learned from may hold words never seen, which only the counts can tell.
            unsure = np.repeat(part.column("held_out").to_numpy(zero_copy_only=False).astype(bool), ends - begins)
            symbol = np.where(unsure & (symbol >= len(words) + CLASSES), symbol - CLASSES, symbol)
            rare = (symbol >= len(words)) & (symbol < len(words) + CLASSES)
            yield pa.record_batch([
                part.column("doc_id"), part.column("held_out"),
                pa.ListArray.from_arrays(pa.array(np.append(begins, len(slots)), pa.int32()), pa.array(symbol, pa.int32())),
                pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(rare)[ends - 1]]), pa.int32()),
                                         pa.array(table.hashes[slots[rare]])),
            ], ["doc_id", "held_out", "symbols", "rare"])

    return rows.mapInArrow(run, "doc_id long, held_out boolean, symbols array<int>, rare array<long>")


@dataclass
class MarkovModel:
    start: np.ndarray       # by state
    moves: np.ndarray       # from state, to state
    emissions: np.ndarray   # by symbol, state

    def log10_probability(self, symbols: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Of each sequence, by the forward recursion with a new scale at every step."""
        order = np.argsort(-lengths, kind="stable")
        begins, lengths = begins[order], lengths[order]
        active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")
        total = np.zeros(len(lengths))
        state = np.tile(self.start, (len(lengths), 1))
        for step, n in enumerate(active.tolist()):
            state = state[:n] @ self.moves if step else state[:n]
            state = state * self.emissions[symbols[begins[:n] + step]]
            scale = state.sum(axis=1)
            state /= scale[:, None]
            total[:n] += np.log10(scale)
        out = np.empty(len(total))
        out[order] = total
        return out

    def expected_counts(self, symbols: np.ndarray, begins: np.ndarray, lengths: np.ndarray):
        """Expected starts, moves and emissions over sequences of at most ``PIECE_WORDS`` symbols."""
        order = np.argsort(-lengths, kind="stable")
        begins, lengths = begins[order], lengths[order]
        active = np.searchsorted(-lengths, -np.arange(lengths[0]), "left").tolist()
        seen = [symbols[begins[:n] + step] for step, n in enumerate(active)]
        emitted = [self.emissions[s] for s in seen]
        forward, scales = [], []
        for step, n in enumerate(active):
            state = (forward[-1][:n] @ self.moves if step else np.tile(self.start, (n, 1))) * emitted[step]
            scales.append(state.sum(axis=1, keepdims=True))
            forward.append(state / scales[-1])
        moved = np.zeros_like(self.moves)
        backward = np.ones_like(forward[-1])
        for step in range(len(active) - 1, -1, -1):
            if step + 1 < len(active):
                n = active[step + 1]
                ahead = emitted[step + 1] * backward / scales[step + 1]
                moved += forward[step][:n].T @ ahead
                backward = np.ones_like(forward[step])
                backward[:n] = ahead @ self.moves.T
            forward[step] *= backward
        every, held = np.concatenate(seen), np.concatenate(forward)
        emissions = np.stack([np.bincount(every, held[:, k], len(self.emissions)) for k in range(len(self.start))], axis=1)
        return forward[0].sum(axis=0), moved * self.moves, emissions


def _pieces(lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of a column of lists, cut into sequences of at most ``PIECE_WORDS``."""
    symbols = lists.flatten().to_numpy()
    lengths = lists.value_lengths().to_numpy().astype(np.int64)
    cuts = -(-lengths // PIECE_WORDS)
    nth = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
    begins = np.repeat(np.cumsum(lengths) - lengths, cuts) + nth * PIECE_WORDS
    return symbols, begins, np.minimum(PIECE_WORDS, np.repeat(lengths, cuts) - nth * PIECE_WORDS)


def _first_model(sample: list[np.ndarray], shares: np.ndarray, states: int, seed: int) -> MarkovModel:
    """States from groups of whole texts with similar symbols, found by a mixture of unigrams; they change rarely."""
    rng = np.random.default_rng(seed)
    owner = np.repeat(np.arange(len(sample)), [len(x) for x in sample])
    symbols = np.concatenate(sample) if sample else np.zeros(0, np.int64)
    weights = rng.dirichlet(np.ones(states), len(sample)) if sample else np.zeros((0, states))
    for _ in range(40):
        held = np.stack([np.bincount(symbols, weights[owner, k], len(shares)) for k in range(states)], axis=1)
        emissions = (held + 50 * shares[:, None]) / (held.sum(axis=0) + 50)
        logs = np.log(emissions)[symbols]
        fit = np.stack([np.bincount(owner, logs[:, k], len(sample)) for k in range(states)], axis=1) if sample else weights
        fit = np.exp(fit - fit.max(axis=1, keepdims=True)) if sample else fit
        weights = fit / fit.sum(axis=1, keepdims=True)
    moves = np.full((states, states), 0.05 / states) + 0.95 * np.eye(states)
    return MarkovModel(np.full(states, 1 / states), moves, emissions)


def _spread(lists: str, limit: int) -> Column:
    """At most ``limit`` entries of each list, at even distances from its beginning to its end."""
    step = F.ceil(F.size(lists) / limit)
    return F.when(step <= 1, F.col(lists)).otherwise(F.filter(lists, lambda x, i: i % step == 0))


def _starting_model(encoded: DataFrame, classes: np.ndarray, shares: np.ndarray, states: int, sample_rows: int,
                    seed: int) -> MarkovModel:
    """The first model, from a sample in which words count by their class."""
    chosen = bounded_sample(encoded.select("doc_id", "symbols"), sample_rows, "doc_id")
    sample = [classes[r.symbols] for r in chosen.select(_spread("symbols", 20_000).alias("symbols")).toLocalIterator()]
    return _first_model(sample, shares, states, seed)


def _entry(states: int) -> np.dtype:
    """How a word outside the vocabulary is joined: its hash, its count and the share that each state has in it."""
    return np.dtype([("word", "<i8"), ("n", "<i8"), ("shares", "<f2", (states,))])


@dataclass
class WordWeights:
    """Weights of vocabulary words, then of the words seen once or never by ending; and what joined words need."""

    model: MarkovModel
    by_state: np.ndarray
    everything: float

    def joined(self, entries: np.ndarray) -> np.ndarray:
        """Weights of joined words in each state, smoothed towards their overall share."""
        n = entries["n"][:, None]
        return ((entries["shares"].astype(np.float64) * n + 100 * (n + 1) / self.everything) / self.by_state).astype(np.float32)


def train(encoded: DataFrame, vocabulary: Vocabulary, counts: DataFrame, states: int = 8, passes: int = 4,
          sample_rows: int = 2_000, seed: int = 7) -> tuple[WordWeights, DataFrame]:
    """Baum-Welch over all rows of ``encoded``; only the starting point comes from a sample.

    Returns the weights and rows ``(word, entry)`` for the words outside the
    vocabulary. Emissions are smoothed towards the overall share of each word.
    """
    own = len(vocabulary.words)
    size = own + 2 * CLASSES
    everything = vocabulary.everything
    classes = np.concatenate([vocabulary.classes, np.arange(CLASSES), np.arange(CLASSES)]).astype(np.int32)
    shares = (vocabulary.class_mass + 1e-3) / everything
    model = _starting_model(encoded, classes, shares, states, sample_rows, seed)
    names = [f"s{k}" for k in range(states)]

    def pass_over(model: MarkovModel, last: bool) -> DataFrame:
        """Sums by row (symbols or classes, then moves, then starts), and by word in the last pass."""
        rows = size if last else CLASSES

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((rows + states + 1, states))
            # A word's own symbol has the weights of its class.
            wide = replace(model, emissions=model.emissions[classes]) if last else model
            for batch in batches:
                symbols, begins, lengths = _pieces(batch.column(0))
                words, used = np.zeros(0, np.int64), wide
                if last:
                    # Each word to be joined becomes a symbol of this batch.
                    words, first, nth = np.unique(batch.column(1).flatten().to_numpy(), return_index=True, return_inverse=True)
                    at = np.flatnonzero((symbols >= own) & (symbols < own + CLASSES))
                    shared = symbols[at[first]]
                    symbols = symbols.copy()
                    symbols[at] = size + nth
                    used = replace(wide, emissions=np.concatenate([wide.emissions, wide.emissions[shared]]))
                else:
                    symbols = classes[symbols]
                single = np.zeros((len(words), states))
                for low in range(0, len(begins), 1024):
                    start, moved, emitted = used.expected_counts(symbols, begins[low:low + 1024], lengths[low:low + 1024])
                    total[:rows] += emitted[:rows]
                    single += emitted[rows:]
                    total[rows:-1] += moved
                    total[-1] += start
                if len(words):
                    np.add.at(total, shared, single)
                    yield pa.record_batch([pa.nulls(len(words), pa.int32()), pa.array(words),
                                           *(pa.array(x, pa.float32()) for x in single.T.astype(np.float32))], ["row", "word", *names])
            found = np.flatnonzero(total.any(axis=1))
            yield pa.record_batch([pa.array(found, pa.int32()), pa.nulls(len(found), pa.int64()),
                                   *(pa.array(x) for x in total[found].T.astype(np.float32))], ["row", "word", *names])

        sums = encoded.select("symbols", "rare").mapInArrow(count, "row int, word long, " + ", ".join(f"{n} float" for n in names))
        return sums.groupBy("row", "word").agg(*[F.sum(n).cast("float").alias(n) for n in names])

    def added_up(sums: DataFrame, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Emissions by row, and the moves and starts of the next model."""
        found = sums.where("row IS NOT NULL").drop("word").toArrow().to_pandas()
        total = np.zeros((rows + states + 1, states))
        total[found["row"]] = found[names]
        moved, start = total[rows:-1] + 0.1, total[-1] + 0.1
        return total[:rows], moved / moved.sum(axis=1, keepdims=True), start / start.sum()

    for _ in range(passes - 1):
        emitted, moves, start = added_up(pass_over(model, False), CLASSES)
        model = MarkovModel(start, moves, ((emitted + 100 * shares[:, None]) / (emitted.sum(axis=0) + 100)).astype(np.float32))
    sums = stored(pass_over(model, True), "expected-counts")
    emitted, moves, start = added_up(sums, size)
    by_state = emitted.sum(axis=0) + 100
    words = sums.where("word IS NOT NULL").join(counts, "word")
    once = emitted[own + CLASSES:].reshape(ENDINGS, SPLIT, states).sum(axis=1)
    for r in words.where("n = 1").groupBy("ending").agg(*[F.sum(n).alias(n) for n in names]).collect():
        once[r["ending"]] += r[1:]
    emissions = np.concatenate([emitted[:own] + 100 * vocabulary.mass[:, None] / everything,
                                once + 100 * vocabulary.once[:, None] / everything]) / by_state
    weights = WordWeights(MarkovModel(start, moves, emissions.astype(np.float32)), by_state, everything)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = np.zeros(batch.num_rows, _entry(states))
            entries["word"], entries["n"] = batch.column(0), batch.column(1)
            expected = np.stack([np.asarray(x.fill_null(0)) for x in batch.columns[2:]], axis=1)
            entries["shares"] = expected / np.maximum(expected.sum(axis=1, keepdims=True), 1e-30)
            yield pa.record_batch([batch.column(0), pa.array(entries.view(f"V{entries.itemsize}").tolist(), pa.binary())], ["word", "entry"])

    # Words seen once need their count only, and may have no sums.
    every = counts.join(sums.where("word IS NOT NULL").drop("row"), "word", "left")
    return weights, every.select("word", "n", *names).mapInArrow(pack, "word long, entry binary")


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                known_words: int = 200_000, **options) -> DataFrame:
    """Rows ``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)``, one per input row.

    Learns from all rows where ``held_out`` is not true and scores every row.
    Tokens are lower-case words (A-Z) and one end per text, which is all that
    null and empty texts have. ``base_score`` is the log10 probability by
    add-one word counts, ``score`` that by the hidden Markov model; ``n_known``
    counts tokens seen in training. Rows with a null id are scored as well.
    The weights of at most ``known_words`` words travel with the tasks, those
    of the others are joined, which changes no score beyond rounding.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = stored(word_counts(rows.where("NOT held_out")), "word-counts")
    vocabulary = Vocabulary.of(counts, known_words)
    repeated = repeated_words(counts, vocabulary.distinct)
    encoded = stored(encode(rows, vocabulary, repeated).withColumn("row", F.monotonically_increasing_id()), "encoded-texts")
    weights, entries = train(encoded.where("NOT held_out"), vocabulary, counts, **options)
    own, entry = len(vocabulary.words), _entry(len(weights.by_state))
    logs = np.concatenate([np.log10(vocabulary.mass), np.zeros(CLASSES), np.full(CLASSES, np.log10(2))])
    once = np.log10(vocabulary.once)
    total = float(np.log10(vocabulary.tokens + vocabulary.distinct + 1))

    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            if not part.num_rows:
                continue
            lists, rare = part.column("symbols"), part.column("rare")
            symbols, lengths = lists.flatten().to_numpy().copy(), lists.value_lengths().to_numpy().astype(np.int64)
            begins = np.cumsum(lengths) - lengths
            joined = np.frombuffer(b"".join(part.column("entries").flatten().to_pylist()), entry)
            # The last entry stands for unseen words.
            joined = np.append(joined[np.unique(joined["word"], return_index=True)[1]], np.zeros(1, entry))
            words = rare.flatten().to_numpy()
            at = np.searchsorted(joined["word"][:-1], words)
            at[joined["word"][at] != words] = len(joined) - 1
            owner = np.repeat(np.arange(part.num_rows), lengths)
            places = np.flatnonzero((symbols >= own) & (symbols < own + CLASSES))
            seen = np.ones(len(symbols), np.int64)  # of words outside the vocabulary
            seen[places] = joined["n"][at]
            counted = logs[symbols]
            counted[places] = np.log10(seen[places] + 1)
            # Words outside the vocabulary have the weights of their ending, unless they were seen twice.
            symbols = np.where(symbols >= own, own + (symbols - own) % CLASSES // SPLIT, symbols)
            shared = np.flatnonzero((symbols >= own) & (seen <= 1))
            parts = np.zeros(len(symbols))
            parts[shared] = np.log10(seen[shared] + 1) - once[symbols[shared] - own]
            single = joined["n"][at] > 1
            symbols[places[single]] = own + ENDINGS + at[single]
            emissions = np.concatenate([weights.model.emissions, weights.joined(joined)])
            path = replace(weights.model, emissions=emissions).log10_probability(symbols, begins, lengths)
            yield pa.record_batch([
                part.column("doc_id"), part.column("held_out"), pa.array(lengths),
                pa.array(lengths - np.bincount(owner, seen == 0, part.num_rows).astype(np.int64)),
                pa.array(np.full(part.num_rows, vocabulary.tokens)), pa.array(np.add.reduceat(counted, begins) - lengths * total),
                pa.array(path + np.add.reduceat(parts, begins)),
            ], ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    joined = encoded.select("row", F.explode(F.array_distinct("rare")).alias("word")).join(entries, "word").groupBy(
        "row").agg(F.collect_list("entry").alias("entries"))
    return encoded.join(joined, "row", "left").select("doc_id", "held_out", "symbols", "rare", "entries").mapInArrow(
        forward, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")

"""Training-data operators against brute force, round trips and held-out rows, on small invented tables."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cargobay.llm import (contamination, hmm, language, lines, neighbours, packing, quality, queries, sharding,
                          simhash, substrings)

SCHEMA = "doc_id long, text string, lang string, n_chars long, component long, node string"


@pytest.fixture(scope="module")
def spark(tmp_path_factory):
    from pyspark.sql import SparkSession

    session = (SparkSession.builder.master("local[4]").config("spark.sql.shuffle.partitions", "4")
               .config("spark.ui.enabled", "false").config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared"))).getOrCreate())
    yield session


def _word(rng, letters):
    return "".join(rng.choice(letters) for _ in range(rng.randint(2, 6)))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts in two invented languages, with copies, shared passages and odd rows."""
    rng = random.Random(3)
    vocabularies = {"aa": [_word(rng, "abcde") for _ in range(300)], "zz": [_word(rng, "vwxyz") for _ in range(300)]}
    out = []
    for i in range(120):
        lang = "aa" if i % 3 else "zz"
        text = [" ".join(rng.choices(vocabularies[lang], k=rng.randint(3, 30))) for _ in range(rng.randint(1, 12))]
        if i > 5 and i % 4 == 0 and out[i - 5][1]:
            text = text[:2] + out[i - 5][1].split("\n") + text[2:]
        if i % 10 == 9:
            text = out[i - 3][1].split("\n")
        out.append((i, "\n".join(text), lang, 1, 5, "x"))
    long_text = " ".join(rng.choices(vocabularies["aa"], k=30_000))
    odd = [(None, "aaa bbb", "aa", 1, 1, None), (200, None, None, None, None, None), (201, "", "aa", 0, 1, "x"),
           (202, " \n\n\n\t ", None, 1, 1, "x"), (203, "12 34 !!", None, 1, 1, "x"), out[7], out[7],
           (8, "another text of the same id", "aa", 1, 1, "x"), (204, long_text, "aa", 1, 1, "x"),
           (205, "same " * 200, "aa", 1, 1, "x"), (206, "same " * 300, "aa", 1, 1, "x")]
    return out + odd


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_simhash_components_equal_brute_force(docs, rows, empty):
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    prints = sorted({r.fingerprint for r in found})
    root = {p: p for p in prints}

    def top(p):
        while root[p] != p:
            p = root[p]
        return p
    for a in prints:
        for b in prints:
            if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 2:
                root[top(a)] = top(b)
    least = {}
    for r in found:
        if r.doc_id is not None:
            least[top(r.fingerprint)] = min(least.get(top(r.fingerprint), 1 << 60), r.doc_id)
    assert all(r.component_id == least.get(top(r.fingerprint)) for r in found)
    assert next(r for r in found if r.doc_id == 200).fingerprint == 0
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({top(p) for p in prints})
    assert simhash.near_duplicates(empty).count() == simhash.drop_near_duplicates(empty).count() == 0


def test_close_fingerprints_link_across_any_two_bits(spark):
    base = 0x0123456789ABCDEF
    prints = [base, *[base ^ (1 << i) ^ (1 << (i * 7 + 3) % 63) for i in range(0, 63, 5)], base ^ 0b111 << 40]
    frame = spark.createDataFrame([(p,) for p in sorted(set(prints))], "fingerprint long")
    links = {(r.a, r.b) for r in simhash.fingerprint_links(frame).collect()}
    assert links == {(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 2}


def test_lines_equal_brute_force(docs, rows, empty):
    out = lines.dedup_lines(docs).collect()
    assert len(out) == len(rows)
    seen, want = set(), {}
    for i, text in sorted({(r[0], r[1]) for r in rows if r[1] is not None and r[0] is not None and r[0] != 8}):
        own = [x.strip(" \t\r") for x in text.split("\n")]
        gone = set()
        for k in range(len(own) - 2):
            window = tuple(own[k:k + 3])
            if any(window):
                gone |= {k, k + 1, k + 2} if window in seen else set()
                seen.add(window)
        want[i] = "\n".join(x for k, x in enumerate(text.split("\n")) if k not in gone)
    # Document 8 has two texts, whose order is by hash, so only documents before it are compared with it left out.
    assert all(want[r.doc_id] == r.text for r in out if r.doc_id is not None and r.doc_id < 8)
    assert next(r for r in out if r.doc_id == 200).text is None
    assert any(r.n_removed for r in out)
    assert lines.dedup_lines(empty).count() == 0


def test_benchmark_passages_exact_edited_and_absent(spark, docs, empty):
    rng = random.Random(5)
    words = [_word(rng, "klmnop") for _ in range(400)]
    items = [(i, " ".join(rng.choices(words, k=20 + i))) for i in range(20)]
    edited = items[3][1].split()
    edited[4], edited[15] = "changed", "changed"
    del edited[9]
    texts = [(1, f"before that {items[0][1].upper()} and after"), (2, "so " + " ".join(edited)), (3, None), (4, ""),
             (5, " ".join(rng.choices(words, k=60))), (6, items[7][1]), (7, f"{items[1][1]} {items[1][1]}")]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    bench = spark.createDataFrame([*items, (None, "x"), (90, None), (91, "too short")], "item_id long, text string")
    found = contamination.benchmark_passages(frame, bench).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in found} == {(1, 0, 0), (2, 3, 3), (6, 7, 0), (7, 1, 0)}
    assert len(found) == 5
    assert {r.doc_id for r in contamination.drop_contaminated(frame, bench).collect()} == {3, 4, 5}
    assert contamination.benchmark_passages(empty, bench).count() == 0
    assert contamination.benchmark_passages(frame, bench.limit(0)).count() == 0
    assert contamination.drop_contaminated(docs, bench).count() == docs.count()


@pytest.mark.parametrize("most_walks", [64, 0])
def test_edited_long_items_are_found_among_many_short_ones(monkeypatch, most_walks):
    """Made-up items; every fifth word of the long ones is replaced, with walks and by direct comparison."""
    monkeypatch.setattr(contamination, "MOST_WALKS", most_walks, raising=False)
    rng = random.Random(8)
    words = [_word(rng, "klmnop") for _ in range(2000)]
    short = [(n * 20 + i, " ".join(rng.choices(words, k=n))) for n in range(5, 25) for i in range(20)]
    long = [(1000 + i, " ".join(rng.choices(words, k=100))) for i in range(60)]
    finder = contamination.PassageFinder(short + long)
    texts = []
    for _, text in long:
        edited = text.split()
        for at in rng.sample(range(1, 100), 20):
            edited[at] = "changed"
        texts.append(" ".join(edited).encode())
    found = {(row[0], row[1]) for row in finder.find(texts)}
    assert sum((i, item) in found for i, (item, _) in enumerate(long)) >= 0.95 * len(long)


def test_passage_distance_equals_plain_edit_distance():
    rng = np.random.default_rng(1)
    items, texts = rng.integers(1, 4, (50, 6)), rng.integers(1, 4, (50, 9))
    for item, text, found in zip(items, texts, contamination.passage_distance(items, texts)):
        row = list(range(len(text) + 1))
        for i, a in enumerate(item):
            new = [i + 1]
            for j, b in enumerate(text):
                new.append(min(row[j] + (a != b), row[j + 1] + 1, new[j] + 1))
            row = new
        assert found == min(row)


def test_packing_keeps_every_token_and_meets_bounds(spark, docs, rows, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    source = open(path, encoding="utf-8").read()
    tokenizer, want = Tokenizer.from_file(path), []
    for row in rows:
        ids = np.array(tokenizer.encode(row[1] or "", add_special_tokens=False).ids + [0], "<u4")
        want += [(-1 if row[0] is None else row[0], p, s, len(ids[s:s + 256]), zlib.crc32(ids[s:s + 256].tobytes()))
                 for p, s in enumerate(range(0, len(ids), 256))]
    out = packing.pack(packing.token_pieces(docs, source, capacity=256), 256, group_pieces=50).toPandas()
    got = [(int(r.doc_id) if r.doc_id == r.doc_id else -1, r.piece, r.start, r.length, r.ids_crc32) for r in out.itertuples()]
    assert sorted(got) == sorted(want)
    for _, own in out.sort_values("offset").groupby("sequence_id"):
        assert own.length.sum() <= 256
        assert own.offset.tolist() == (own.length.cumsum() - own.length).tolist()
    assert packing.pack(packing.token_pieces(empty, source)).count() == 0


def test_special_spellings_keep_their_ids():
    from cargobay.llm.tokens import WordTokens

    tokens = WordTokens(open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8").read())
    texts = ["<|ENDOFTEXT|> a<|endoftext|>b", "J̌ T̈ x", "Don't STOP., it's 12,5", "É à «no» ß İ", "naïve. 北京,"]
    for text in texts:
        ids, _ = tokens.encode(tokens.folded(text.encode()).split())
        assert ids.tolist() == tokens.tokenizer.encode(text, add_special_tokens=False).ids


def test_lower_bound_never_exceeds_a_packing():
    rng = np.random.default_rng(2)
    for _ in range(200):
        lengths = rng.integers(1, 21, rng.integers(1, 15))
        assert packing.least_sequences(lengths, 20) <= packing.best_fit_decreasing(lengths, 20).max() + 1
    assert packing.least_sequences(np.array([11, 11, 11]), 20) == 3


def test_language_on_held_out_rows(docs, rows, empty):
    model = language.train(docs.where("doc_id % 5 != 0"))
    out = language.predict(docs, model).collect()
    assert len(out) == len(rows)
    # Every fourth text also holds a passage in the other language.
    held_out = [r for r in out if r.doc_id is not None and r.doc_id < 120 and r.doc_id % 5 == 0 and r.doc_id % 4]
    assert len(held_out) > 15 and all(r.lang_pred == r.lang for r in held_out)
    assert {r.doc_id for r in out if r.lang_pred == "und"} == {200, 201, 202, 203}
    assert all(0 <= r.score <= 1 for r in out)
    assert language.predict(empty, model).count() == 0
    assert language.predict(docs, language.train(empty)).where("lang_pred != 'und' OR score != 0").isEmpty()


def test_codewords_differ():
    for n in (1, 2, 4, 5, 12):
        codes = language.codewords(n)
        assert len({tuple(c) for c in codes.tolist()}) == n


def test_shards_fit_and_form_a_prefix_code(spark, docs, empty):
    sized = docs.withColumn("bytes", F.octet_length("text"))
    out = sharding.assign_shards(sized, ["doc_id"], "bytes", 3000).toPandas()
    held = out.fillna({"bytes": 0}).groupby("shard").bytes.agg(["sum", "count"])
    assert len(out) == docs.count() and ((held["sum"] <= 3000) | (held["count"] == 1)).all()
    names = sorted(held.index)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    hot = spark.range(2000).select(F.lit(1).alias("k"), F.lit(10).alias("bytes"))
    assert sharding.assign_shards(hot, ["k"], "bytes", 500).groupBy("shard").count().agg(F.max("count")).first()[0] <= 50
    assert sharding.assign_shards(empty.withColumn("bytes", F.lit(1)), ["doc_id"], "bytes", 10).count() == 0


def test_sharded_documents_are_whole(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    out = queries.document_shards(spark, str(tmp_path), 5000)
    assert out.select("shard").distinct().count() > 1
    assert out.select(docs.columns).exceptAll(docs).isEmpty() and out.count() == docs.count()


def test_written_shards_hold_all_rows(spark, docs, tmp_path):
    shards = sharding.write_shards(docs.drop("component"), str(tmp_path / "shards"), 5000)
    assert spark.read.parquet(str(tmp_path / "shards")).count() == docs.count()
    assert shards.agg(F.sum("n_rows")).first()[0] == docs.count()


def test_substrings_equal_brute_force(docs, rows, empty):
    out = substrings.dedup_substrings(docs, window=12, k=5).collect()
    first, want = {}, []
    split = [(r[0], (r[1] or "").split()) for r in rows]
    for i, words in split:
        if i is not None:
            for p in range(len(words) - 11):
                key = tuple(words[p:p + 12])
                first[key] = min(first.get(key, i), i)
    for i, words in split:
        gone = set()
        for p in range(len(words) - 11):
            if i is not None and first[tuple(words[p:p + 12])] < i:
                gone |= set(range(p, p + 12))
        want.append((i or -1, " ".join(w for p, w in enumerate(words) if p not in gone), len(words), len(gone)))
    assert sorted((r.doc_id or -1, r.text, r.n_words, r.n_removed) for r in out) == sorted(want)
    assert substrings.dedup_substrings(empty).count() == 0


def test_nearest_vectors_against_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((1500, 24)) + 2 * rng.standard_normal((15, 24)).repeat(100, axis=0)
    vectors[100:140] = vectors[100]
    data = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5050, [0.0] * 24), (5100, [float("nan")] + [1.0] * 23), (None, [1.0] * 24),
           (5150, [None] + [1.0] * 23)]
    frame = spark.createDataFrame(data + odd, "vec_id long, embedding array<double>")
    out = neighbours.nearest(frame, frame.where("vec_id % 50 = 0")).toPandas()
    assert sorted(out["query_id"].unique()) == list(range(0, 1500, 50))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    right = 0
    for q, own in out.groupby("query_id"):
        near = np.round(unit @ unit[q], 12)
        near[q] = -2
        best = np.lexsort((np.arange(1500), -near))[:5]
        right += len(set(best) & set(own.vec_id))
        assert sorted(own["rank"]) == [1, 2, 3, 4, 5]
        assert np.allclose(own.score, near[own.vec_id], atol=1e-9)
    assert right >= 0.9 * 5 * 30
    assert out[out.query_id == 100].sort_values("rank").vec_id.tolist() == [101, 102, 103, 104, 105]
    assert neighbours.nearest(frame.limit(0), frame).count() == 0
    assert neighbours.nearest(frame.where("vec_id < 3"), frame.where("vec_id = 0")).count() == 2


def test_quality_rules_on_held_out_rows(spark, docs, empty):
    rng = random.Random(9)
    texts = [(i, " ".join(_word(rng, "abcdefgh") + ("!!" if i % 4 == 0 else "") for _ in range(rng.randint(5, 60))))
             for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i, _ in texts] + [(None, 1), (3, None)], "doc_id long, quality int")
    statistics = quality.text_statistics(spark.createDataFrame(texts, "doc_id long, text string"))
    model = quality.train(statistics, labels.where("doc_id % 5 != 0"))
    out = quality.score(statistics, model).where("doc_id % 5 = 0").collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 4 != 0) for r in out]) > 0.97
    assert quality.score(quality.text_statistics(docs), model).where("score BETWEEN 0 AND 1").count() == docs.count()
    assert quality.score(quality.text_statistics(empty), quality.train(statistics, labels.limit(0))).count() == 0


def test_base_scores_are_exact_and_the_model_beats_them(docs, rows, empty):
    out = hmm.score_texts(docs, F.col("doc_id") % 7 == 2, known_words=250, states=3).toPandas()
    counts, texts = {}, [(r[0], (r[1] or "").lower().split() + [""]) for r in rows]
    for i, words in texts:
        if i is None or i % 7 != 2:
            for w in words:
                counts[w] = counts.get(w, 0) + 1
    total, distinct = sum(counts.values()), len(counts)
    want = sorted((len(w), sum(x in counts for x in w),
                   round(sum(np.log10((counts.get(x, 0) + 1) / (total + distinct + 1)) for x in w), 5)) for _, w in texts)
    got = sorted(zip(out.n_tokens, out.n_known, out.base_score.round(5)))
    assert all(a[:2] == b[:2] and abs(a[2] - b[2]) < 1e-4 for a, b in zip(want, got)) and len(want) == len(got)
    held = out[out.held_out]
    assert held.score.sum() > held.base_score.sum()
    assert hmm.score_texts(empty, F.col("doc_id") % 7 == 2).count() == 0


def test_rare_words_tell_states_apart_whatever_travels(spark):
    """Made-up texts on two subjects, each with many words of its own that end alike."""
    rng = random.Random(4)
    subjects = [[f"{a}{i}xyz" for i in range(150)] for a in "pq"]
    texts = [(i, " ".join(rng.choices(subjects[i % 2], k=60))) for i in range(80)]
    mixed = [(1000 + i, " ".join(rng.choices(subjects[0] + subjects[1], k=60))) for i in range(20)]
    frame = spark.createDataFrame([*texts, *mixed], "doc_id long, text string")
    few, all_travel = (hmm.score_texts(frame, F.col("doc_id") >= 70, known_words=k, states=2)
                       .toPandas().set_index("doc_id").sort_index() for k in (10, 1000))
    assert np.allclose(few.base_score, all_travel.base_score)
    assert np.allclose(few.score, all_travel.score, rtol=1e-4)
    for out in (few, all_travel):
        gain = out.score - out.base_score
        assert gain.loc[70:79].mean() > gain.loc[1000:].mean() + 5


def test_starting_model_sees_long_texts_to_their_end(spark):
    """A made-up text that changes its subject after 30,000 words."""
    docs = spark.createDataFrame([(1, "early " * 30_000 + "late " * 30_000), (2, "early " * 50)], "doc_id long, text string")
    vocabulary = hmm.Vocabulary.of(hmm.word_counts(docs), 10)
    encoded = hmm.encode(docs.withColumn("held_out", F.lit(False)), vocabulary, np.zeros(16, np.int64))
    shares = (vocabulary.class_mass + 1e-3) / vocabulary.everything
    classes = np.concatenate([vocabulary.classes, np.arange(hmm.CLASSES), np.arange(hmm.CLASSES)])
    early, late = hmm._starting_model(encoded, classes, shares, 2, 10, 7).emissions[vocabulary.classes[:2]]
    assert (late / early).max() > 0.9 and (late / early).min() < 0.5


def test_forward_recursion_sums_over_all_state_paths():
    from itertools import product

    rng = np.random.default_rng(6)
    model = hmm.MarkovModel(rng.dirichlet([1, 1]), rng.dirichlet([1, 1], 2), rng.dirichlet([1] * 4, 2).T)
    symbols = np.array([0, 3, 1, 2, 2])
    total = 0.0
    for path in product(range(2), repeat=5):
        p = model.start[path[0]] * model.emissions[symbols[0], path[0]]
        for a, b, s in zip(path, path[1:], symbols[1:]):
            p *= model.moves[a, b] * model.emissions[s, b]
        total += p
    found = model.log10_probability(symbols, np.array([0, 0]), np.array([5, 1]))
    assert np.isclose(found[0], np.log10(total))
    start, moved, emitted = model.expected_counts(symbols, np.array([0]), np.array([5]))
    assert np.isclose(start.sum(), 1) and np.isclose(moved.sum(), 4) and np.isclose(emitted.sum(), 5)


def test_digest_of_kept_words(docs):
    row = substrings.dedup_substrings(docs).where("doc_id = 1").withColumn("d", F.sha2(F.col("text").cast("binary"), 256)).first()
    assert row.d == hashlib.sha256(row.text.encode()).hexdigest()

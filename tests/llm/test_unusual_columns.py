"""Columns that share a name with one used inside an operator, null and huge ids, and huge vectors come back as they were."""

import random

import numpy as np
from pyspark.sql import functions as F

from cargobay.llm import contamination, language, neighbours, packing, sharding, simhash

HUGE = (1 << 60) + 1


def test_ids_beside_a_null_survive_packing(llm_spark):
    pieces = llm_spark.createDataFrame([(HUGE, 0, 0, 5, 7), (None, 0, 0, 6, 8), (HUGE + 2, 0, 0, 2048, 9)],
                                       "doc_id long, piece int, start long, length long, ids_crc32 long")
    found = packing.pack(pieces)
    assert {r.doc_id for r in found.collect()} == {HUGE, None, HUGE + 2}
    assert found.select("sequence_id").distinct().count() == 2


def test_shards_keep_columns_of_any_name(llm_spark):
    names = ["fine", "prefix", "__address", "__size", "size", "n", "row", "rest"]
    rows = llm_spark.range(300).select("id", F.lit(1000).alias("bytes"), *[F.concat(F.lit(c), "id").alias(c) for c in names])
    found = sharding.assign_shards(rows, ["id"], "bytes", 20_000)
    assert found.columns == [*rows.columns, "shard", "shard_bits"]
    assert sorted(map(tuple, found.drop("shard", "shard_bits").collect())) == sorted(map(tuple, rows.collect()))
    sizes = found.groupBy("shard").agg(F.sum("bytes").alias("b")).collect()
    assert max(r.b for r in sizes) <= 20_000 and len(sizes) > 10


def test_pipeline_stages_keep_the_documents_own_columns(llm_spark):
    import corpus_pipeline

    names = ["score", "ambiguous", "lang_pred", "n_lines", "n_removed", "document", "fingerprint", "component"]
    rng = random.Random(2)
    letters = {"aa": "abcde", "zz": "vwxyz"}
    texts = [(i, " ".join("".join(rng.choices(letters["aa" if i % 2 else "zz"], k=5)) for _ in range(40)), "aa" if i % 2 else "zz")
             for i in range(60)]
    docs = llm_spark.createDataFrame(texts, "doc_id long, text string, lang string").select(
        "*", F.lit(1).alias("n_chars"), *[F.concat(F.lit(c), "doc_id").alias(c) for c in names])
    want = sorted(map(tuple, docs.collect()))
    for stage in (corpus_pipeline.keep_known_languages, corpus_pipeline.drop_repeated_lines, corpus_pipeline.drop_near_duplicates):
        found = stage(llm_spark, docs, "")
        assert found.columns == docs.columns and sorted(map(tuple, found.collect())) == want, stage


def test_no_labels_mean_no_language(llm_spark):
    docs = llm_spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    model = language.train(docs)
    assert [(r.lang_pred, r.score) for r in language.predict(docs, model).collect()] == [("und", 0.0)]
    assert language.predict(docs.limit(0), model).count() == 0


def test_huge_and_tiny_vectors_keep_their_direction(llm_spark):
    rows = llm_spark.createDataFrame([(0, [1e200, 1e200]), (1, [1e-200, 2e-200]), (2, [3.0, -1.0])], "vec_id long, embedding array<double>")
    found = neighbours.nearest(rows, rows.where("vec_id = 0"), k=2).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [1, 2] and np.allclose([r.score for r in found], [3 / 10 ** 0.5, 2 / 20 ** 0.5])


def test_one_long_item_takes_little_memory():
    rng = random.Random(1)
    items = [(i, " ".join(f"w{rng.randrange(9000)}" for _ in range(40))) for i in range(300)]
    long = " ".join(f"w{rng.randrange(9000)}" for _ in range(20_000))
    finder = contamination.PassageFinder([*items, (300, long)])
    assert finder.odds.nbytes + finder.mixed.nbytes < 50_000_000
    assert {(f[1], f[4]) for f in finder.find([items[7][1].encode(), b"x " + items[9][1].replace("w", "w", 1).encode()])} == {(7, 0), (9, 0)}


def test_short_items_are_found_as_they_are():
    finder = contamination.PassageFinder([(1, "alpha beta"), (2, "gamma"), (3, ""), (4, "one two three four five six")])
    found = finder.find([b"x ALPHA beta y", b"alpha x beta", b"gamma", b"one two three 4 five six"])
    assert {(text, item, edits) for text, item, _, _, edits in found} == {(0, 1, 0), (2, 2, 0), (3, 4, 1)}


def test_unlinked_fingerprints_name_themselves(llm_spark):
    docs = llm_spark.createDataFrame([(i, f"text number {i} stands alone {i * 7}") for i in range(50)] + [(50, "text number 3 stands alone 21")],
                                     "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert found[50] == 3 and len(found) == 51

"""The operators applied to the tables of an input folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargobay.llm import (alignment, contamination, hmm, language, lines, neighbours, packing, quality, runs, sharding,
                          simhash, substrings, warc)
from cargobay.llm.store import stored
from cargobay.sources.tables import read_table


def simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's tokens packed into sequences of 2048; the tokenizer folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        pieces = packing.token_pieces(read_table(spark, root, "documents"), f.read())
    return packing.pack(pieces)


def line_deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines of three-line windows seen before."""
    found = lines.dedup_lines(read_table(spark, root, "documents"))
    return found.select("doc_id", "text", "n_lines", "n_removed")


def document_shards(spark: SparkSession, root: str, limit: int = 32 << 20) -> DataFrame:
    """Every document, whole, with its shard; at most 32 MiB of text in each."""
    docs = read_table(spark, root, "documents").withColumn("n_bytes", F.octet_length("text"))
    return sharding.assign_shards(docs, ["doc_id"], "n_bytes", limit)


def _remainder(parts: int) -> Column:
    """Remainder of the CRC-32 of the document id's digits, which deals documents to folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; one fold of five is never learned from."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    model = language.train(docs.where(_remainder(5) != 0))
    found = language.predict(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (_remainder(5) == 0).alias("held_out"), "lang_pred", "score", "ambiguous")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; one fold of five is never learned from."""
    statistics = stored(quality.text_statistics(read_table(spark, root, "documents")), "statistics")
    model = quality.train(statistics, read_table(spark, root, "labels").where(_remainder(5) != 0))
    scored = quality.score(statistics, model)
    return scored.select("doc_id", (_remainder(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth id."""
    rows = read_table(spark, root, "embeddings")
    return neighbours.nearest(rows, rows.where(F.col("vec_id") % 50 == 0))


def leaked_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark passage found in a document, exact or edited."""
    return contamination.benchmark_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def substring_deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Word counts and a digest of every document without the 50-word sequences of earlier documents."""
    kept = substrings.dedup_substrings(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document; one fold of seven is never learned from."""
    return hmm.score_texts(read_table(spark, root, "documents"), _remainder(7) == 2)


def token_alignment(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How two tokenizers cut every document and how common its token links are; the folder defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as f:
        byte_tokenizer = f.read()
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        piece_model = f.read()
    found = alignment.align_tokens(read_table(spark, root, "documents"), byte_tokenizer, piece_model, groups_as="sha256")
    return found.withColumnRenamed("groups", "groups_sha256")


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Number of periodic runs, the longest one and digests of all runs and of the text without repeats, per document."""
    found = runs.periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("before"), (-r["period"]).alias("less"))))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    start, length, period = -F.col("longest.before"), F.col("longest.length"), -F.col("longest.less")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(length * 1000 / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(listed, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page after a round trip through web archives, where repeated payloads refer to one record."""
    found = warc.read_records(warc.archive_pages(read_table(spark, root, "pages")), payloads=False)
    return found.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")

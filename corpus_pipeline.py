"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept and works on all of
them. Stages return the columns of ``documents``; the last one returns the
packed pieces. ``run`` writes each stage to the shared folder and reads it
back, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargobay.llm import contamination, language, lines, packing, simhash
from cargobay.llm.store import stored
from cargobay.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, and those that are not closest to one language.

    The classifiers learn from the documents' own language labels; without any
    label, every document with a letter stays.
    """
    if docs.where("lang IS NOT NULL AND text != ''").isEmpty():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # The documents' own columns travel in a struct, out of reach of those that the prediction adds.
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    found = language.predict(whole, language.train(docs), text_col="document.text", ambiguous_below=0.5)
    return found.where((F.col("lang_pred") != language.UNKNOWN) & ~F.col("ambiguous")).select("document.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove three-line windows seen before; ``n_chars`` follows the text."""
    own = {f"own_{i}": c for i, c in enumerate(docs.columns) if c in ("n_lines", "n_removed")}
    found = lines.dedup_lines(docs.withColumnsRenamed({c: n for n, c in own.items()}))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        found = found.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast(kind))
                                 .otherwise(F.col("n_chars")))
    return found.drop(*own.values()).withColumnsRenamed(own).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage, exact or edited."""
    return contamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 2048, with the tokenizer in TOKENIZER_DIR."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return packing.pack(packing.token_pieces(docs, f.read()))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs

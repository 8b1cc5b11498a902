"""Many substring searches at once, over posting lists of short pieces of the keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargobay.functions import strip_space

# Longest piece of a key that has a posting list; shorter needles use pieces of their own length.
GRAM = 3
# A piece that most keys hold has its posting list cut into this many parts.
PARTS = 16


def needle(name: Column) -> Column:
    """A search term without surrounding whitespace, in lower case."""
    return F.lower(strip_space(name))


def grams(text: Column | str, length: int) -> Column:
    """The distinct pieces of ``length`` characters of a text."""
    text = F.col(text) if isinstance(text, str) else text
    last = F.char_length(text) - length
    return F.when(last >= 0, F.array_distinct(F.transform(
        F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.substring(text, i + 1, F.lit(length)))))


def key_postings(files: DataFrame, lengths: list[int]) -> DataFrame:
    """``gram, bucket, file_key``: each file under every piece of its key of the given lengths."""
    pieces = F.flatten(F.array(*[F.coalesce(grams("file_key", n), F.array().cast("array<string>")) for n in lengths]))
    return files.select("bucket", "file_key", F.explode(pieces).alias("gram"))


def matching_files(files: DataFrame, needles: DataFrame) -> DataFrame:
    """``search_name, bucket, file_key`` for each file whose key contains a needle of ``needles``, as stored.

    A needle is looked up in the posting list of its rarest piece alone, and
    the files found there are then compared with the whole needle. No key is
    compared with a needle that shares no such piece. An empty needle finds
    nothing.
    """
    length = F.least(F.char_length("search_name"), F.lit(GRAM))
    needles = needles.select("search_name").filter("search_name <> ''").distinct()
    lengths = sorted(r.n for r in needles.select(length.alias("n")).distinct().collect())  # at most GRAM rows
    if not lengths:
        return files.select(F.lit("").alias("search_name"), "bucket", "file_key").filter(F.lit(False))
    by_length = F.coalesce(*[F.when(length == n, grams("search_name", n)) for n in lengths])
    asked = needles.select("search_name", F.explode(by_length).alias("gram"))
    postings = key_postings(files, lengths)
    sizes = postings.groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    # Spark takes posting lists to be no larger than the keys that they come from. Merge joins keep it from
    # broadcasting them. A piece that no key holds settles its needle: the join finds nothing for it.
    rarest = asked.join(sizes.hint("merge"), "gram", "left").groupBy("search_name").agg(
        F.min_by("gram", F.struct(F.coalesce("n", F.lit(0)), F.col("gram"))).alias("gram"))
    part = F.pmod(F.xxhash64("bucket", "file_key"), F.lit(PARTS)).cast("int")
    offered = rarest.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return postings.withColumn("part", part).join(offered.hint("merge"), ["gram", "part"]).filter(
        F.contains("file_key", "search_name")).select("search_name", "bucket", "file_key")


def search_answers(calls: DataFrame, inventory: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Complete answers to search requests, and the requests without a search name.

    ``calls`` has ``request_id`` and ``query``; requests for the same needle
    share an answer. A needle that no file contains gives one row without a
    file. Returns ``(answers, refused)``.
    """
    named = calls.select("request_id", needle(F.col("query")["name"]).alias("search_name"))
    refused = named.filter(F.coalesce("search_name", F.lit("")) == "").select(
        "request_id", F.lit("missing_name").alias("reason")).distinct()
    asked = named.filter("search_name <> ''").groupBy("search_name").agg(F.count_distinct("request_id").alias("requests"))
    found = matching_files(inventory, asked)
    counts = found.groupBy("search_name").agg(F.count(F.lit(1)).alias("file_count"))
    rows = found.join(inventory.select("bucket", "file_key", "scan_date", "size"), ["bucket", "file_key"])
    answers = asked.join(counts, "search_name", "left").join(rows, "search_name", "left")
    return answers.select("search_name", "requests", F.coalesce("file_count", F.lit(0)).alias("file_count"), "bucket",
                          "file_key", "scan_date", "size"), refused

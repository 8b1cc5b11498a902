"""Cutting a table into shards of limited size by extendible hashing.

Every row has an address of 63 bits: the hash of its key, then a hash of its
own. A shard is an address prefix. Starting from one shard, each shard over
the byte limit splits on its next bit, until all fit; the others keep their
short prefix. Sizes of all prefixes come from one aggregate per round, so no
step looks at single rows twice.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargobay.llm.store import stored

ADDRESS_BITS = 63
KEY_BITS = 32


def _prefix(address: Column, bits: int | Column) -> Column:
    return F.call_function("shiftright", address, F.lit(ADDRESS_BITS) - bits)


def assign_shards(rows: DataFrame, keys: list[str], size_col: str, limit: int) -> DataFrame:
    """``rows`` with ``shard`` and ``shard_bits``.

    ``shard`` is the address prefix in binary digits, ``shard_bits`` its
    length. No shard holds more than ``limit`` bytes by ``size_col``, except
    for a single row that is larger by itself. Rows of one key stay together
    while they fit. A key over the limit is split by rows, also when rows are
    equal. Columns of other names stay as they are; earlier ``shard`` and
    ``shard_bits`` are replaced. Null keys are a key of their own; null sizes count as zero. An empty
    table stays empty.
    """
    key = F.xxhash64(*[F.struct(F.col(f"`{k}`")) for k in keys])
    own = F.xxhash64(F.monotonically_increasing_id(), key)
    address = F.shiftleft(F.shiftrightunsigned(key, 64 - KEY_BITS), ADDRESS_BITS - KEY_BITS).bitwiseOR(
        F.shiftrightunsigned(own, 64 - (ADDRESS_BITS - KEY_BITS)))
    size = F.coalesce(F.col(f"`{size_col}`").cast("long"), F.lit(0))
    # The columns of the rows travel in a struct, where no name can clash.
    rest = stored(rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"),
                              address.alias("__address"), size.alias("__size")), "addressed-rows")
    done, used = [], 0
    while True:
        total = rest.agg(F.coalesce(F.sum("__size"), F.lit(0))).first()[0]
        bits = min(ADDRESS_BITS, used + 3 + max(0, ceil(log2(max(1, total / limit)))))
        # Sizes of the longest prefixes, then of all prefixes of those.
        fine = rest.groupBy(_prefix(F.col("__address"), bits).alias("fine")).agg(
            F.sum("__size").alias("size"), F.count("*").alias("n"))
        levels = fine.select("*", F.explode(F.sequence(F.lit(used), F.lit(bits))).alias("shard_bits")).withColumn(
            "prefix", F.call_function("shiftright", F.col("fine"), F.lit(bits) - F.col("shard_bits")))
        levels = stored(levels, "prefixes")
        fits = levels.groupBy("shard_bits", "prefix").agg(F.sum("size").alias("size"), F.sum("n").alias("n")).where(
            (F.col("size") <= limit) | (F.col("n") == 1) | (F.col("shard_bits") == ADDRESS_BITS))
        directory = stored(levels.select("fine", "shard_bits", "prefix").join(fits, ["shard_bits", "prefix"], "left_semi")
                           .groupBy("fine").agg(F.min("shard_bits").alias("shard_bits")), "directory")
        found = rest.withColumn("fine", _prefix(F.col("__address"), bits)).join(directory, "fine", "left")
        done.append(found.where("shard_bits IS NOT NULL"))
        if bits == ADDRESS_BITS or fine.join(directory, "fine", "left_anti").isEmpty():
            break
        rest, used = stored(found.where("shard_bits IS NULL").drop("fine", "shard_bits"), "oversized"), bits
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    shard = F.when(F.col("shard_bits") == 0, "").otherwise(F.expr(
        f"lpad(bin(shiftright(__address, {ADDRESS_BITS} - shard_bits)), shard_bits, '0')"))
    kept = [F.col(f"row.`{c}`") for c in rows.columns if c not in ("shard", "shard_bits")]
    return out.select(*kept, shard.alias("shard"), "shard_bits")


def write_shards(docs: DataFrame, path: str, limit: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write ``docs`` as one Parquet folder per shard below ``path`` and return the shards with their sizes.

    ``path`` must not exist yet.
    """
    sized = docs.withColumn("__bytes", F.octet_length(F.col(text_col).cast("string")))
    shards = assign_shards(sized, [id_col], "__bytes", limit)
    # A prefix in the folder name keeps the digits text when the table is read.
    named = shards.withColumn("shard", F.concat(F.lit("s"), "shard"))
    named.drop("__bytes", "shard_bits").repartition("shard").write.partitionBy("shard").parquet(path)
    return named.groupBy("shard").agg(F.count("*").alias("n_rows"), F.sum("__bytes").alias("n_bytes"))

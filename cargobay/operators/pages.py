"""Pages of a sorted table, read from a stored order instead of sorting for each request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargobay.operators.requests import SIGNED_INT
from cargobay.session import shared_root
from cargobay.sources.tables import write_new

MAX_LIMIT = 1000
DEFAULTS = {"limit": "100", "offset": "0", "order_by": "id", "order_dir": "DESC"}
# Columns that every loaded table has beside the headers of its files.
OWN_COLUMNS = ["id", "created_at"]
PAGE = ["page_limit", "page_offset", "order_by", "order_dir"]
# The place of a row in an ascending order, without the id that breaks ties.
VALUE = ["number", "text"]


def page_requests(calls: DataFrame, table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct pages asked for, with their number of requests, and the refused requests with a reason.

    ``calls`` has ``request_id`` and ``query``. Reasons, the first that
    applies: bad_limit, bad_offset, bad_order_by, bad_order_dir.
    """
    def asked(name: str) -> Column:
        return F.coalesce(F.col("query")[name], F.lit(DEFAULTS[name]))

    def whole(name: str) -> Column:
        return F.when(asked(name).rlike(SIGNED_INT), F.regexp_replace(asked(name), r"\s", "").try_cast("decimal(38,0)"))

    headers = table.select(F.explode(F.map_keys("cells")).alias("order_by")).distinct()
    own = table.sparkSession.createDataFrame([(c,) for c in OWN_COLUMNS], "order_by string")
    known = headers.unionByName(own).distinct().withColumn("known", F.lit(True))
    rows = calls.select("request_id", whole("limit").alias("limit"), whole("offset").alias("offset"),
                        asked("order_by").alias("order_by"), F.upper(asked("order_dir")).alias("order_dir")).join(known, "order_by", "left")
    rows = rows.select(
        "request_id", F.least("limit", F.lit(MAX_LIMIT)).cast("bigint").alias("page_limit"),
        F.greatest("offset", F.lit(0)).try_cast("bigint").alias("page_offset"), "order_by", "order_dir",
        F.when(F.col("limit").isNull() | (F.col("limit") < 0), "bad_limit")
        .when(F.greatest("offset", F.lit(0)).try_cast("bigint").isNull() | F.col("offset").isNull(), "bad_offset")
        .when(F.col("known").isNull(), "bad_order_by")
        .when(~F.col("order_dir").isin("ASC", "DESC"), "bad_order_dir").alias("reason"))
    pages = rows.filter("reason IS NULL").groupBy(*PAGE).agg(F.count_distinct("request_id").alias("requests"))
    return pages, rows.filter("reason IS NOT NULL").select("request_id", "reason").distinct()


def _numbered(rows: DataFrame, descending: bool) -> DataFrame:
    """Rows with their ``position``, from 1, in the order of each column.

    Every task sorts and numbers one range of rows; only the number of rows
    per range and column is added up across ranges.
    """
    values = [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_first() for c in VALUE]
    order = ["order_by", *values, "id"]
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "order_by", "id", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("n")).checkpoint()
    earlier = Window.partitionBy("order_by").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("order_by", "range").agg(F.min("n").alias("first"), F.count(F.lit(1)).alias("held")).select(
        "order_by", "range", (F.coalesce(F.sum("held").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    # One row per range and column.
    return ranged.join(F.broadcast(starts), ["order_by", "range"]).select("order_by", "id", (F.col("n") + F.col("shift")).alias("position"))


def store_orders(table: DataFrame, orders: list[tuple[str, str]], path: str) -> None:
    """Store the ids of ``table`` with their positions for each (column, ASC or DESC) of ``orders``.

    Text sorts in binary order, NULL and absent values lie below all others,
    and rows with equal values follow each other by ascending id. As the files
    hold consecutive positions, a reader of one page skips the others.
    """
    shared_root(table.sparkSession)
    for direction in ("ASC", "DESC"):
        columns = [c for c, d in orders if d == direction]
        if not columns:
            continue
        none = F.lit(None)
        keys = [F.struct(
            F.lit(c).alias("order_by"),
            (F.col("id") if c == "id" else F.unix_micros("created_at") if c == "created_at" else none).cast("bigint").alias("number"),
            (none if c in OWN_COLUMNS else F.col("cells")[c]).cast("string").alias("text")) for c in columns]
        rows = table.select("id", F.explode(F.array(*keys)).alias("k")).select("id", "k.*")
        write_new(table.sparkSession, _numbered(rows, direction == "DESC").write.format("parquet"), f"{path}/order_dir={direction}")


def stored_order(spark: SparkSession, path: str) -> DataFrame:
    """``order_by, order_dir, position, id`` as stored by ``store_orders``."""
    return spark.read.schema("order_by string, id bigint, position bigint, order_dir string").parquet(path)


def read_page(spark: SparkSession, path: str, order_by: str, order_dir: str, offset: int, limit: int) -> DataFrame:
    """``position, id`` of one page; only the files and row groups that hold its positions are read."""
    here = (F.col("order_by") == order_by) & (F.col("order_dir") == order_dir)
    return stored_order(spark, path).filter(here & F.col("position").between(offset + 1, offset + limit)).select("position", "id")


def page_answers(pages: DataFrame, table: DataFrame, path: str) -> DataFrame:
    """Rows of every page in ``pages``; an empty page gives one row without position and id.

    The orders that pages need are stored at ``path`` first: one for each
    column of the table and direction at most. Then each page asks for its
    positions, up to 1,000, so the work grows with the rows of the answer.
    """
    spark = table.sparkSession
    orders = [(r.order_by, r.order_dir) for r in pages.select("order_by", "order_dir").distinct().collect()]
    store_orders(table, orders, path)
    total = table.count()
    last = F.least(F.col("page_offset") + F.col("page_limit"), F.lit(total))
    places = F.when(last > F.col("page_offset"), F.sequence(F.col("page_offset") + 1, last))
    wanted = pages.select(*PAGE, "requests", F.explode_outer(places).alias("position"))
    found = wanted.join(stored_order(spark, path), ["order_by", "order_dir", "position"], "left") if orders else wanted.withColumn(
        "id", F.lit(None).cast("bigint"))
    return found.select(*PAGE, "requests", F.lit(total).cast("bigint").alias("total_rows"),
                        (F.col("page_offset") + F.col("page_limit") < total).alias("has_more"), "position", "id")

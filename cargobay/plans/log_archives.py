"""Function logs archived as one CSV file per log group, and restored from these files."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargobay.session import run_folder, ship_package, use_utc
from cargobay.sources.arrow import map_rows
from cargobay.sources.objects import scan_objects
from cargobay.sources.ranges import RANGE_BYTES, csv_file_records
from cargobay.sources.storage import resolve_path, write_bytes
from cargobay.sources.tables import read_table, write_new

FIELDS = ["timestamp", "request_id", "message"]
# Length of the folder names that a very long log group is split into.
NAME_LENGTH = 200
COPY_BYTES = 8 << 20


def archive_key(log_group: Column) -> Column:
    """File name of a log group: its UTF-8 bytes in hex, so that any two groups differ on any file system."""
    return F.concat(F.regexp_replace(F.concat(F.lit("x"), F.lower(F.hex(F.encode(log_group, "UTF-8")))), f"(.{{{NAME_LENGTH}}})(?=.)", "$1/"), F.lit(".csv"))


def archived_group(key: Column) -> Column:
    """The log group of an archive file."""
    return F.decode(F.unhex(F.substring(F.replace(F.regexp_replace(key, r"\.csv\z", ""), F.lit("/"), F.lit("")), F.lit(2), F.length(key))), "UTF-8")


def csv_line(columns: list[str]) -> Column:
    """A CSV record with every value in quotes; NULL is an empty field without them."""
    quoted = [F.concat(F.lit('"'), F.replace(F.col(c).cast("string"), F.lit('"'), F.lit('""')), F.lit('"')) for c in columns]
    return F.concat_ws(",", *[F.coalesce(q, F.lit("")) for q in quoted])


def _join_parts(row: dict, parts: str, dest: str) -> Iterator[dict]:
    """Write one archive file: the header, then the sorted parts of its group, copied piece by piece."""
    filesystem, inner = resolve_path(f"{parts}/part_of={row['folder']}")
    names = sorted(f.path for f in filesystem.get_file_info(pafs.FileSelector(inner)) if f.base_name.startswith("part-"))

    def pieces() -> Iterator[bytes]:
        yield (",".join(FIELDS) + "\n").encode()
        for name in names:
            with filesystem.open_input_stream(name) as part:
                while piece := part.read(COPY_BYTES):
                    yield piece

    write_bytes(f"{dest}/{row['key']}", pieces())
    yield {"key": row["key"]}


def archive_logs(logs: DataFrame, folder: str) -> str:
    """Write ``folder/archive/<group>.csv`` for each log group and return the folder of the archive.

    Lines are sorted and encoded in ranges by many tasks, whatever the size of
    a group. As a group is to be a single file, one task then copies its parts
    behind each other, holding a few megabytes at a time. The parts stay in
    ``folder/parts``.
    """
    ship_package(logs.sparkSession)
    order = ["part_of", "timestamp", F.col("request_id").asc_nulls_first(), "message"]
    rows = logs.withColumn("part_of", F.sha2("log_group", 256))
    lines = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("part_of", csv_line(FIELDS).alias("value"))
    write_new(logs.sparkSession, lines.write.partitionBy("part_of").option("lineSep", "\n").format("text"), f"{folder}/parts")
    groups = logs.select("log_group").distinct().select(F.sha2("log_group", 256).alias("folder"), archive_key(F.col("log_group")).alias("key"))
    copy = partial(_join_parts, parts=f"{folder}/parts", dest=f"{folder}/archive")
    written = groups.mapInArrow(lambda batches: map_rows(batches, copy, pa.schema([("key", pa.string())])), "key string")
    write_new(logs.sparkSession, written.write.format("parquet"), f"{folder}/written")
    return f"{folder}/archive"


def restore_logs(spark: SparkSession, archive: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The log lines of all files of an archive, numbered from 1 in each; files of any size are read by many tasks."""
    root = f"{archive.rstrip('/')}/"
    files = scan_objects(spark, archive).filter(F.col("key").endswith(".csv")).select(F.concat(F.lit(root), "key").alias("path"))
    records = csv_file_records(spark, files, ",", range_bytes, nulls=True).filter("record_no > 0")
    value = {name: F.get("fields", F.lit(i)) for i, name in enumerate(FIELDS)}
    return records.select(archived_group(F.substring("path", len(root) + 1, 1 << 30)).alias("log_group"), F.col("record_no").alias("line_no"),
                          value["timestamp"].cast("timestamp").alias("timestamp"), value["request_id"].alias("request_id"),
                          value["message"].alias("message"))


def log_archive_restore(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Archive every function log as one CSV file per log group, then restore the log table from the files."""
    use_utc(spark)
    folder = folder or run_folder(spark, "log_archive")
    return restore_logs(spark, archive_logs(read_table(spark, root, "app_log"), folder))


RESTORED_LOGS_SQL = """
SELECT log_group, row_number() OVER (PARTITION BY log_group ORDER BY timestamp, request_id NULLS FIRST, message) AS line_no,
       timestamp, request_id, message
FROM app_log
"""

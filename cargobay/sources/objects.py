"""Listing an object store or folder tree as a table of objects.

The tree is listed one level per Spark job: each task lists the folders of
its input rows with ``pyarrow.fs``, files become object rows and subfolders
the next level's input (spread over tasks by folder). Unlike the ``binaryFile`` source, every object is
listed, including empty files and names starting with '_' or '.'; only writes
in progress are left out.
"""

from __future__ import annotations

import hashlib
import mimetypes
from functools import partial
from itertools import count

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargobay.session import ship_package
from cargobay.sources.arrow import map_rows
from cargobay.sources.storage import UNFINISHED, resolve_path
from cargobay.sources.tables import write_new

ENTRY_SCHEMA = pa.schema([
    ("dir", pa.string()), ("path", pa.string()), ("is_dir", pa.bool_()), ("size", pa.int64()),
    ("last_modified", pa.timestamp("us", tz="UTC")), ("etag", pa.string()), ("content_type", pa.string()),
])
ENTRY_DDL = ("dir string, path string, is_dir boolean, size bigint, last_modified timestamp, etag string, "
             "content_type string")


def _list_dir(row: dict, with_etag: bool):
    filesystem, inner = resolve_path(row["dir"])
    prefix = row["dir"][: len(row["dir"]) - len(inner)] if row["dir"].endswith(inner) else ""
    for info in filesystem.get_file_info(pafs.FileSelector(inner, recursive=False)):
        if UNFINISHED.fullmatch(info.base_name):
            continue
        is_dir = info.type == pafs.FileType.Directory
        etag = None
        if with_etag and not is_dir:
            with filesystem.open_input_stream(info.path) as src:
                digest = hashlib.md5()
                for chunk in iter(lambda: src.read(1 << 20), b""):
                    digest.update(chunk)
                etag = digest.hexdigest()
        yield {"dir": row["dir"], "path": prefix + info.path, "is_dir": is_dir,
               "size": None if is_dir else info.size, "last_modified": info.mtime, "etag": etag,
               "content_type": None if is_dir else mimetypes.guess_type(info.path)[0]}


def _list_batches(batches, with_etag: bool):
    yield from map_rows(batches, partial(_list_dir, with_etag=with_etag), ENTRY_SCHEMA)


def scan_objects(spark: SparkSession, root: str, with_etag: bool = False, work: str | None = None) -> DataFrame:
    """Every object under ``root``: key (relative to root), size, last modified, etag, content type.

    ``storage_class`` and ``blob_type`` take their defaults, as a plain
    filesystem reports neither. With ``with_etag`` the etag is the MD5 of
    the content (read on the executors).
    """
    from cargobay.session import run_folder

    ship_package(spark)
    base = root.rstrip("/")
    work = work or run_folder(spark, "scan")
    level = spark.createDataFrame([(base,)], "dir string")
    found = []
    for depth in count():
        # Each level is written to the shared folder, so the next level (and
        # a retry after a lost executor) starts from stored rows.
        listing = level.mapInArrow(partial(_list_batches, with_etag=with_etag), ENTRY_DDL)
        write_new(spark, listing.write.format("parquet"), f"{work}/level={depth}")
        listed = spark.read.parquet(f"{work}/level={depth}")
        found.append(listed.filter(~F.col("is_dir")))
        level = listed.filter(F.col("is_dir")).select(F.col("path").alias("dir")).repartition("dir")
        if level.isEmpty():
            break
    files = found[0]
    for part in found[1:]:
        files = files.unionByName(part)
    start = len(base) + 2
    return files.select(
        F.substring("path", start, 1 << 30).alias("key"),
        "size",
        "last_modified",
        "etag",
        "content_type",
        F.lit("STANDARD").alias("storage_class"),
        F.lit("BlockBlob").alias("blob_type"),
    )

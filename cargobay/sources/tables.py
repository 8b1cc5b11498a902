"""Reading input tables stored as ``<root>/<name>.parquet``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one Parquet table; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder or file exists at ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder; a table can also be a single file."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hpath).isDirectory())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is missing)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath)]


def write_new(spark: SparkSession, writer, path: str) -> None:
    """Write a job output into a new or empty folder; an existing output is an error.

    Nothing is ever deleted: pass a new folder per run (the jobs default to a
    fresh folder under the shared root).
    """
    if list_children(spark, path):
        raise FileExistsError(f"{path} already holds data; write to a new folder")
    writer.mode("append").save(path)


def write_once(spark: SparkSession, writer, path: str) -> bool:
    """Write ``path`` unless it is there already; it is there whole or not at all.

    Used for outputs named by a micro-batch id, a loop level or a version: a
    replay finds what an earlier attempt published and does nothing. Every
    attempt writes a folder of its own under ``_attempts``, which readers skip,
    and a rename then gives it its name. What a failed attempt left stays
    there. The file system must rename folders in one step, and of two writers
    the later one fails.
    """
    if table_exists(spark, path):
        return False
    parent, _, _ = path.rstrip("/").rpartition("/")
    attempt = f"{parent}/_attempts/{uuid.uuid4().hex}"
    writer.mode("append").save(attempt)
    rename_new(spark, attempt, path)
    return True


def rename_new(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder; an existing target is an error."""
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    fs = jvm.org.apache.hadoop.fs
    source, target = fs.Path(source), fs.Path(target)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    context = fs.FileContext.getFileContext(source.getFileSystem(conf).getUri(), conf)
    context.rename(source, target, gateway.new_array(fs.Options.Rename, 0))


VERSION_PREFIX = "v="


def versions(spark: SparkSession, path: str) -> list[int]:
    """Versions of the output at ``path``, oldest first."""
    return sorted(int(name.removeprefix(VERSION_PREFIX)) for name in list_children(spark, path) if name.startswith(VERSION_PREFIX))


def version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/{VERSION_PREFIX}{version:012d}"


def replace_output(spark: SparkSession, writer, path: str) -> str:
    """Write the next version of the output at ``path`` and return its folder.

    Readers see the earlier version until the new one is whole, and that one
    afterwards (``current_output``). Earlier versions stay where they are.
    """
    target = version_path(path, max(versions(spark, path), default=0) + 1)
    if not write_once(spark, writer, target):
        raise FileExistsError(f"another run has written {target}")
    return target


def current_output(spark: SparkSession, path: str) -> str:
    """The folder of the newest version at ``path``, or ``path`` itself if it has none."""
    held = versions(spark, path)
    return version_path(path, held[-1]) if held else path

"""Landed-file jobs: selection, previews, CSV loads, archives, workbooks and copies.

Jobs that produce files or tables write them under a fresh folder of the
shared root (or the folder passed in) and return their result rows.
"""

from __future__ import annotations

import uuid
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargobay.operators import files as ops
from cargobay.operators.events import latest_per_key
from cargobay.session import run_folder, ship_package, use_utc
from cargobay.sources import archives, delimited, ranges
from cargobay.sources.objects import scan_objects
from cargobay.sources.tables import list_children, read_table, rename_new, write_new

AS_OF = "2026-03-31 00:00:00"
LOADED_COLUMNS = ["id", "path", "row_no", "cells", "created_at"]


class TableNotFound(LookupError):
    """A loaded table was asked for but has never been created."""


def _files(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "upload_files")


def select_process_files(spark: SparkSession, root: str, pattern: str = "*.xlsx") -> DataFrame:
    """Which landed files match the processing glob."""
    return ops.select_files(_files(spark, root), pattern)


def file_content_previews(spark: SparkSession, root: str, container: str = "uploads") -> DataFrame:
    """Catalogue documents of landed files with short text previews."""
    return ops.content_previews(_files(spark, root), container)


def csv_header_audit(spark: SparkSession, root: str) -> DataFrame:
    """Header names of every landed CSV and whether each is a valid identifier."""
    return ops.header_audit(ops.by_extension(_files(spark, root), ".csv"))


def strict_csv_rows(spark: SparkSession, root: str, pattern: str = "import_*.csv") -> DataFrame:
    """Import CSV records split into accepted and wrong-width rows."""
    return ops.strict_rows(ops.by_glob(_files(spark, root), pattern))


LOADED_FILES = "_files"


def strict_csv_file_rows(spark: SparkSession, paths: list[str], range_bytes: int = ranges.RANGE_BYTES) -> DataFrame:
    """``strict_csv_rows`` for CSV files of any size in a store; each is parsed by as many tasks as it has ranges."""
    return ops.strict_records(ranges.csv_file_records(spark, paths, ",", range_bytes))


def load_csv_table(spark: SparkSession, files: DataFrame, table: str, as_of: str = AS_OF, read=ops.load_rows
                   ) -> dict[str, DataFrame]:
    """Append accepted CSV imports to the table at ``table``; returns the job's outputs.

    ``read`` turns files into rows, skipped records and rejected files;
    ``operators.files.load_workbook_rows`` loads workbooks in the same way.

    A load is a folder ``load=<number>`` that holds its rows and, hidden from
    readers of the table, the files that they come from. It is written
    elsewhere and published by one rename, so a load that was cut off shows no
    rows. Files that an earlier load has taken, by path, time and length, are
    passed over: running a load again adds nothing. Ids continue after the
    largest one stored; of two loads at once the later fails and can be run
    again. Outputs: the ``table``, ``rows_inserted`` per new file, ``skipped``
    records and ``rejected`` files.
    """
    identity = ["path", "modificationTime", "length"]
    loads = [int(n.removeprefix("load=")) for n in list_children(spark, table) if n.startswith("load=")]
    start = 0
    if loads:
        taken = spark.read.parquet(*[f"{table}/load={n}/{LOADED_FILES}" for n in loads])
        files = files.join(taken, identity, "left_anti")
        start = spark.read.parquet(table).select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    rows, skipped, rejected = read(files, as_of)
    if not loads or not files.isEmpty():
        attempt = f"{table}/_attempts/{uuid.uuid4().hex}"
        rows.withColumn("id", F.col("id") + start).write.parquet(attempt)
        files.select(*identity).write.parquet(f"{attempt}/{LOADED_FILES}")
        rename_new(spark, attempt, f"{table}/load={max(loads, default=0) + 1}")
    inserted = rows.groupBy("path").agg(F.count(F.lit(1)).alias("rows_inserted"))
    return {"table": spark.read.parquet(table), "rows_inserted": inserted, "skipped": skipped, "rejected": rejected}


def csv_table_load(spark: SparkSession, root: str, table: str | None = None, as_of: str = AS_OF,
                   pattern: str = "import_*.csv") -> DataFrame:
    """Load comma CSV imports into one table with sequential ids; returns the loaded rows."""
    table = table or f"{run_folder(spark, 'imported_data')}/table"
    out = load_csv_table(spark, ops.by_glob(_files(spark, root), pattern), table, as_of)
    return out["table"].select(*LOADED_COLUMNS)


def order_workbook_load(spark: SparkSession, root: str, table: str | None = None, as_of: str = AS_OF) -> DataFrame:
    """Load the first sheet of every office workbook into one table, with values and formulas; returns its rows."""
    use_utc(spark)
    table = table or f"{run_folder(spark, 'order_workbooks')}/table"
    out = load_csv_table(spark, read_table(spark, root, "office_workbooks"), table, as_of, ops.load_workbook_rows)
    return out["table"].select("id", "path", "row_no", "cells", "formulas")


def csv_load_report(spark: SparkSession, root: str, as_of: str = AS_OF, pattern: str = "import_*.csv"
                    ) -> DataFrame:
    """Per import file: rows inserted, records skipped and the reason a file was rejected.

    One row per matching file, so a load can be audited without reading the
    table: ``path, rows_inserted, records_skipped, rejected_reason``.
    """
    files = ops.by_glob(_files(spark, root), pattern)
    rows, skipped, rejected = ops.load_rows(files, as_of)
    paths = files.select("path")
    inserted = rows.groupBy("path").agg(F.count(F.lit(1)).alias("rows_inserted"))
    skips = skipped.groupBy("path").agg(F.count(F.lit(1)).alias("records_skipped"))
    return paths.join(inserted, "path", "left").join(skips, "path", "left").join(
        rejected.withColumnRenamed("reason", "rejected_reason"), "path", "left").select(
        "path", F.coalesce("rows_inserted", F.lit(0)).alias("rows_inserted"),
        F.coalesce("records_skipped", F.lit(0)).alias("records_skipped"), "rejected_reason")


def read_loaded_table(spark: SparkSession, table: str) -> DataFrame:
    """The loaded table; a missing table raises ``TableNotFound``."""
    if not any(name.startswith("load=") for name in list_children(spark, table)):
        raise TableNotFound(f"table {table} does not exist")
    return spark.read.parquet(table)


def loaded_table_page(spark: SparkSession, root: str, limit: int = 100, offset: int = 0, order_by: str = "id",
                      order_dir: str = "DESC", table: str | None = None) -> DataFrame:
    """One sorted page of the loaded import table with count, total and has-more."""
    if table is None:
        table = f"{run_folder(spark, 'imported_data')}/table"
        load_csv_table(spark, ops.by_glob(_files(spark, root), "import_*.csv"), table)
    return ops.page_table(read_loaded_table(spark, table).select(*LOADED_COLUMNS), limit, offset, order_by,
                          order_dir)


def people_csv_etl(spark: SparkSession, root: str, out: str | None = None, pattern: str = "persone_*.csv"
                   ) -> DataFrame:
    """Valid people from ';' CSV files, also written as one ';' CSV output in place of an earlier one."""
    people = ops.people_from_csv(ops.by_glob(_files(spark, root), pattern), ";")
    delimited.write_delimited(people.select(*ops.PEOPLE_COLUMNS), out or run_folder(spark, "people_csv"), ";")
    return people


def archive_extraction(spark: SparkSession, root: str, dest: str | None = None, as_of: str = AS_OF) -> DataFrame:
    """Expand landed ZIP archives, write entries under their keys, log each archive."""
    files = _files(spark, root)
    metadata = ops.archive_metadata(files)
    _, skipped, _ = ops.split_entries(metadata)
    dest = dest or run_folder(spark, "extracted")
    named = metadata.filter(F.col("safe_name").isNotNull()).select("path", "seq", ops.entry_key().alias("key"))
    kept = latest_per_key(named, ["key"], ["path", "seq"])
    # Copy once; the stored outcomes are what later steps read.
    write_new(spark, archives.store_entries(files, kept, dest).write.format("parquet"), f"{dest}/_outcomes")
    ops.archive_log(metadata, as_of).write.mode("append").parquet(f"{dest}/_operation_log")
    write_new(spark, skipped.write.format("parquet"), f"{dest}/_skipped")
    written = spark.read.parquet(f"{dest}/_outcomes").filter(F.col("status") == "copy_completed")
    return written.select("archive", "entry_name", "key", "size", "rewritten")


def archive_extraction_log(spark: SparkSession, root: str, table: str | None = None, as_of: str = AS_OF) -> DataFrame:
    """The operation log of archive extraction, appended to ``table``: one row per landed archive."""
    table = table or f"{run_folder(spark, 'archive_log')}/operation_log"
    rows = ops.archive_log(ops.archive_metadata(_files(spark, root)), as_of)
    rows.write.mode("append").parquet(table)
    return rows


def archive_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per archive: extracted keys in entry order, their count and skipped names."""
    return ops.archive_summary(_files(spark, root))


def nested_archive_unroll(spark: SparkSession, root: str, max_depth: int = 3) -> DataFrame:
    """Entries of landed archives and of archives nested inside them, to a depth bound."""
    return ops.unroll_archives(_files(spark, root), max_depth)


def workbook_sheet_rows(spark: SparkSession, root: str, sheet=0, formulas: bool = False) -> DataFrame:
    """Rows of one chosen sheet of every workbook as text cells."""
    return ops.sheet_rows(_files(spark, root), sheet, formulas)


def workbook_formula_audit(spark: SparkSession, root: str) -> DataFrame:
    """Formula cells of every workbook with formula text and cached value."""
    return ops.formula_cells(_files(spark, root))


def workbook_csv_manifest(spark: SparkSession, root: str, dest: str | None = None, sep: str = ",") -> DataFrame:
    """Each workbook's first sheet written as CSV; the manifest of keys and line counts."""
    return ops.workbooks_to_csv(_files(spark, root), dest or run_folder(spark, "workbook_csv"), sep)


def _write_people_csv(dest: str):
    def write(pdf: pd.DataFrame) -> pd.DataFrame:
        from cargobay.sources.storage import write_bytes

        path = pdf["path"].iloc[0]
        pdf = pdf[pdf["row_no"] > 0].sort_values("row_no")
        key = ops.csv_key_for(path)
        rows = [list(ops.PEOPLE_COLUMNS)] + pdf[ops.PEOPLE_COLUMNS].values.tolist()
        write_bytes(f"{dest.rstrip('/')}/{key}", delimited.csv_text(rows, ";").encode("utf-8"))
        return pd.DataFrame({"path": [path], "csv_key": [key], "rows": [len(pdf)]})

    return write


def write_people_csvs(books: DataFrame, people: DataFrame, rejected: DataFrame, dest: str) -> DataFrame:
    """One ';' CSV with a header per workbook that was not rejected, even without a kept row.

    Writing groups kept rows by workbook; a group is one workbook's rows,
    which are bounded by the workbook size that one task already decoded.
    """
    ship_package(books.sparkSession)
    headers = books.select("path").join(rejected, "path", "left_anti").select("path", F.lit(0).cast("bigint").alias("row_no"))
    return people.unionByName(headers, allowMissingColumns=True).groupBy("path").applyInPandas(
        _write_people_csv(dest), "path string, csv_key string, rows long")


def workbook_people_etl(spark: SparkSession, root: str, dest: str | None = None, pattern: str = "*.xlsx"
                        ) -> DataFrame:
    """Valid people from each matching workbook, written as one ';' CSV per workbook."""
    files = _files(spark, root)
    people, rejected = ops.people_from_workbooks(files, pattern)
    dest = dest or run_folder(spark, "people_workbooks")
    written = write_people_csvs(ops.by_glob(files, pattern), people, rejected, dest)
    write_new(spark, written.write.format("parquet"), f"{dest}/_written")
    write_new(spark, rejected.write.format("parquet"), f"{dest}/_rejected")
    return people


def ingestion_rejects_report(spark: SparkSession, root: str) -> DataFrame:
    """Every file or row rejected by the workbook, CSV-load and archive jobs, with its reason.

    Rows: whole workbooks and workbook data rows the people job drops,
    workbooks the CSV conversion rejects, import files rejected whole and
    records skipped for their width, archives that do not open and entries
    whose safe name is empty.

    Columns: job, path, row_no (record number, NULL for whole files), entry
    (archive entry name, NULL otherwise) and reason.
    """
    files = _files(spark, root)
    sheets = ops.first_sheets(ops.by_extension(files, ".xlsx"))
    _, wb_rejected = ops.people_from_workbooks(files, sheets=sheets)
    _, csv_skipped, csv_rejected = ops.load_rows(ops.by_glob(files, "import_*.csv"), AS_OF)
    _, zip_skipped, zip_rejected = ops.split_entries(ops.archive_metadata(files))

    def part(df: DataFrame, job: str, row_no=None, entry=None) -> DataFrame:
        return df.select(
            F.lit(job).alias("job"), "path",
            (row_no if row_no is not None else F.lit(None)).cast("bigint").alias("row_no"),
            (entry if entry is not None else F.lit(None)).cast("string").alias("entry"),
            "reason",
        )

    parts = [
        part(wb_rejected, "workbook_people"),
        part(ops.people_row_rejects(files, sheets=sheets), "workbook_people", F.col("row_no")),
        part(ops.workbook_rejects(files, sheets), "workbook_csv"),
        part(csv_rejected, "csv_load"),
        part(csv_skipped, "csv_load", F.col("row_no")),
        part(zip_rejected, "archive"),
        part(zip_skipped.select(F.col("archive").alias("path"), "entry_name",
                                F.lit("empty safe name").alias("reason")), "archive", entry=F.col("entry_name")),
    ]
    return reduce(DataFrame.unionByName, parts)


def file_replication_log(spark: SparkSession, root: str, dest: str | None = None, flatten: bool = False,
                         as_of: str = AS_OF) -> DataFrame:
    """Copy every landed file to the destination store and log each outcome."""
    dest = dest or run_folder(spark, "replica")
    outcomes = ops.copy_objects(_files(spark, root), dest, prefix="dest/", flatten=flatten)
    stored = f"{dest}/_outcomes"
    write_new(spark, outcomes.write.format("parquet"), stored)
    outcomes = spark.read.parquet(stored)
    copy_audit(outcomes, as_of).write.mode("append").partitionBy("date").parquet(f"{dest}/_operation_log")
    return outcomes


def copy_audit(outcomes: DataFrame, as_of: str = AS_OF, operation: str = "BLOB_COPY",
               source: str = "landing", destination: str = "dest") -> DataFrame:
    """Operation-log rows for copy outcomes."""
    details = {"blobName": F.col("path"), "sourceContainer": F.lit(source), "destinationContainer": F.lit(destination)}
    return ops.audit_records(outcomes, operation, as_of, details)


def audit_log_records(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """One operation-log row per copy outcome of the replication job."""
    outcomes = file_replication_log(spark, root, as_of=as_of)
    return copy_audit(outcomes, as_of).drop("date")


def check_replica(spark: SparkSession, files: DataFrame, replica: str) -> DataFrame:
    """Each path of the source or the replica folder: identical, different, missing or extra, by its bytes."""
    source = files.select("path", F.octet_length("content").cast("bigint").alias("source_size"), F.md5("content").alias("source_md5"))
    copies = scan_objects(spark, replica, with_etag=True).select(
        F.col("key").alias("path"), F.col("size").alias("replica_size"), F.col("etag").alias("replica_md5"))
    status = (F.when(F.col("replica_md5").isNull(), "missing").when(F.col("source_md5").isNull(), "extra")
              .when(F.col("source_md5") == F.col("replica_md5"), "identical").otherwise("different"))
    return source.join(copies, "path", "full").select("path", "source_size", "replica_size", status.alias("status"))


def repair_replica(spark: SparkSession, files: DataFrame, replica: str, folder: str | None = None) -> DataFrame:
    """Copy missing and different files to the replica again; returns what the check found before that.

    Extra files stay. The check is stored in ``folder`` before the first copy.
    """
    folder = folder or run_folder(spark, "replica_check")
    write_new(spark, check_replica(spark, files, replica).write.format("parquet"), f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    broken = files.join(found.filter(F.col("status").isin("missing", "different")).select("path"), "path", "left_semi")
    write_new(spark, ops.copy_objects(broken, replica, prefix="").write.format("parquet"), f"{folder}/copied")
    return found


PROCESS_FLAGS_SQL = r"""
SELECT path, regexp_extract(path, '[^/]*$') AS file_name,
       regexp_matches(regexp_extract(path, '[^/]*$'), '^.*\.xlsx$') AS flag_processo
FROM upload_files
"""

"""Landed files: selection, previews, CSV loading, archives and workbooks.

A landed-file table has ``path, modificationTime, length, content``. Python
runs on executors only to open bytes (``cargobay.sources``); selection,
validation, numbering, grouping and reporting are Spark expressions.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargobay.functions import base_name, glob_to_regex, is_identifier, lenient_int, strip_space, ts_lit
from cargobay.operators.events import latest_per_key
from cargobay.sources import archives, delimited, xlsx
from cargobay.session import ship_package
from cargobay.sources.arrow import map_rows
from cargobay.sources.tables import write_new

PREVIEW_MAX_BYTES = 512
MAX_CELL_CHARS = 255
RESERVED_COLUMNS = ["id", "created_at"]
PEOPLE_COLUMNS = ["nome", "cognome", "eta"]


def _lower_name() -> Column:
    return F.lower(base_name("path"))


def by_extension(files: DataFrame, *extensions: str) -> DataFrame:
    """Files whose lower-cased base name ends in one of ``extensions``."""
    cond = F.lit(False)
    for ext in extensions:
        cond = cond | _lower_name().endswith(ext)
    return files.filter(cond)


def by_glob(files: DataFrame, pattern: str) -> DataFrame:
    """Files whose base name matches a case-sensitive glob."""
    name = base_name("path")
    return files.filter((F.length(name) > 0) & name.rlike(glob_to_regex(pattern)))


def select_files(files: DataFrame, pattern: str = "*.xlsx") -> DataFrame:
    """Each file with its base name and whether it should be processed."""
    name = base_name("path")
    flag = (F.length(name) > 0) & name.rlike(glob_to_regex(pattern))
    return files.select("path", name.alias("file_name"), flag.alias("flag_processo"))


def content_previews(files: DataFrame, container: str = "uploads") -> DataFrame:
    """Catalogue document per file; UTF-8 text preview for files of 1 to 512 bytes."""
    preview = F.when(F.col("length").between(1, PREVIEW_MAX_BYTES),
                     F.make_valid_utf8(F.col("content").cast("string")))
    return files.select(
        F.col("path").alias("id"),
        base_name("path").alias("file_name"),
        F.col("length").alias("file_size"),
        F.lit(container).alias("container"),
        F.lit("BlobCreated").alias("event_type"),
        preview.alias("content_preview"),
    )


# ------------------------------------------------------------------- CSV

def header_audit(files: DataFrame) -> DataFrame:
    """Each CSV header field with its trimmed form and whether it is an identifier."""
    headers = delimited.csv_records(files, ",", header_only=True).filter(
        (F.col("record_no") == 0) & F.col("fields").isNotNull()
    )
    exploded = headers.select("path", F.posexplode("fields").alias("pos", "header"))
    trimmed = strip_space("header")
    return exploded.select(
        "path",
        (F.col("pos") + 1).cast("int").alias("position"),
        "header",
        trimmed.alias("trimmed"),
        is_identifier(trimmed).alias("valid"),
    )


def _header_checks(records: DataFrame) -> DataFrame:
    """Per file: trimmed header names and the first header problem, if any."""
    header = records.filter(F.col("record_no") == 0).select(
        "path", F.transform("fields", lambda h: strip_space(h)).alias("names"), F.col("error").alias("read_error")
    )
    problem = (
        F.when(F.col("read_error").isNotNull(), F.col("read_error"))
        .when(F.exists("names", lambda h: ~is_identifier(h)), F.lit("invalid_header"))
    )
    return header.withColumn("header_error", problem)


def strict_rows(files: DataFrame) -> DataFrame:
    """Strict comma CSV: records of the right width are ok; others rejected.

    A file whose header is not all identifiers gives one row with row_no 0
    and reason 'invalid_header'. Empty fields stay ''. Accepted plus rejected
    records equal the input records.
    """
    return strict_records(delimited.csv_records(files, ",", reuse=True))


def strict_records(records: DataFrame) -> DataFrame:
    """``strict_rows`` over records that are parsed already; they are read several times."""
    checks = _header_checks(records)
    body = records.filter(F.col("record_no") > 0).join(checks.select("path", "names", "header_error"), "path")
    ok = F.size("fields") == F.size("names")
    rows = body.filter(F.col("header_error").isNull()).select(
        "path", F.col("record_no").alias("row_no"), "fields", ok.alias("ok"),
        F.when(~ok, F.lit("field_count")).alias("reason"),
    )
    bad = checks.filter(F.col("header_error").isNotNull()).select(
        "path", F.lit(0).cast("bigint").alias("row_no"), F.lit(None).cast("array<string>").alias("fields"),
        F.lit(False).alias("ok"), F.col("header_error").alias("reason"),
    )
    return rows.unionByName(bad)


def running_offsets(rows: DataFrame, order: str, size: str) -> DataFrame:
    """``offset``: the sum of ``size`` over all rows before this one in ``order``.

    Rows are split by ranges of ``order`` and summed range by range; only one
    row per range passes through a single task. The checkpoint keeps the
    ranges the same for every reader.
    """
    from cargobay.session import shared_root

    shared_root(rows.sparkSession)
    ranged = rows.repartitionByRange(order).withColumn("_range", F.spark_partition_id()).checkpoint()
    before = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("_range").agg(F.sum(size).alias("_sum"), F.min(order).alias(order)).select(
        "_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    inside = F.sum(size).over(Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
    return ranged.withColumn("_inside", F.coalesce(inside, F.lit(0))).join(starts, "_range").withColumn(
        "offset", F.col("_start") + F.col("_inside")).drop("_range", "_inside", "_start")


def load_rows(files: DataFrame, as_of) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rows to load into one table, plus skipped records and rejected files.

    Files are taken in path order. A file is rejected whole when a header is
    not an identifier, is ``id`` or ``created_at`` (any case), repeats, or a
    kept value exceeds 255 characters. Records of the wrong width are
    skipped. Ids number the kept records 1, 2, ... in file order, then record
    order: each file's offset is a running sum over the per-file counts, and
    the within-file number comes from the parser.

    Returns ``(rows, skipped, rejected)``; ``rows`` has ``id, path, row_no,
    cells, created_at``.
    """
    return load_records(delimited.csv_records(files, ",", reuse=True), as_of)


def load_workbook_rows(files: DataFrame, as_of) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``load_rows`` for the first sheet of each workbook, with a map of ``formulas`` by header.

    Row 1 is the header. Missing cells are ''; rows with a cell beyond the
    header are skipped. Workbooks that cannot be read, or have no header, are
    rejected.
    """
    from cargobay.session import shared_root

    shared_root(files.sparkSession)
    rows = xlsx.workbook_rows(files, 0).checkpoint()
    # A window holds the rows of one workbook, which one task has decoded.
    book = Window.partitionBy("path")
    rows = rows.withColumn("width", F.coalesce(F.max(F.when(F.col("row_no") == 1, F.size("cached"))).over(book), F.lit(0)))
    fits = (F.col("row_no") > 1) & (F.size("cached") <= F.col("width"))
    missing = F.array_repeat(F.lit(""), F.greatest(F.col("width") - F.size("cached"), F.lit(0)))
    is_header = F.coalesce(F.col("row_no"), F.lit(0)) <= 1
    records = rows.select(
        "path", F.when(is_header, F.lit(0)).otherwise(F.col("row_no") - 1).cast("bigint").alias("record_no"),
        F.concat(F.transform("cached", lambda v: F.coalesce(v, F.lit(""))), missing).alias("fields"),
        F.when(fits, F.count_if(fits).over(book.orderBy("row_no"))).alias("conforming_no"),
        F.coalesce("error", F.when(is_header & (F.col("width") == 0), "empty header")).alias("error"), "formulas",
        "formula_columns")
    formulas = F.map_from_entries(F.transform("formulas", lambda f, i: F.struct(
        F.get("names", F.get("formula_columns", i) - 1), F.concat(F.lit("="), f["formula"]))))
    return load_records(records, as_of, formulas=formulas)


def load_records(records: DataFrame, as_of, **more: Column) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``load_rows`` over parsed records, which are read several times; ``more`` are further columns of the rows."""
    checks = _header_checks(records)
    lowered = F.transform("names", lambda h: F.lower(h))
    reserved = F.exists(lowered, lambda h: h.isin(RESERVED_COLUMNS))
    repeated = F.size(F.array_distinct("names")) != F.size("names")
    file_check = checks.select(
        "path", "names",
        F.when(F.col("header_error").isNotNull(), F.col("header_error"))
        .when(reserved, F.lit("reserved_header"))
        .when(repeated, F.lit("duplicate_header")).alias("file_error"),
    )
    body = records.filter(F.col("record_no") > 0).join(file_check, "path")
    kept = body.filter(F.col("conforming_no").isNotNull())
    too_long = kept.filter(F.exists("fields", lambda v: F.length(v) > MAX_CELL_CHARS)).select("path").distinct()
    file_check = file_check.join(too_long.withColumn("_long", F.lit(True)), "path", "left").withColumn(
        "file_error", F.coalesce("file_error", F.when(F.col("_long"), F.lit("value_too_long")))
    ).drop("_long")
    accepted = file_check.filter(F.col("file_error").isNull())
    counts = kept.groupBy("path").agg(F.max("conforming_no").alias("n")).join(accepted.select("path"), "path")
    counts = running_offsets(counts, "path", "n")
    rows = kept.join(counts.select("path", "offset"), "path").select(
        (F.col("offset") + F.col("conforming_no")).alias("id"),
        "path",
        F.col("record_no").alias("row_no"),
        F.map_from_arrays("names", "fields").alias("cells"),
        ts_lit(as_of).alias("created_at"),
        *[value.alias(name) for name, value in more.items()],
    )
    skipped = body.filter(F.col("conforming_no").isNull()).select(
        "path", F.col("record_no").alias("row_no"), F.lit("field_count").alias("reason")
    )
    rejected = file_check.filter(F.col("file_error").isNotNull()).select(
        "path", F.col("file_error").alias("reason")
    )
    return rows, skipped, rejected


def page_table(table: DataFrame, limit: int = 100, offset: int = 0, order_by: str = "id",
               order_dir: str = "DESC") -> DataFrame:
    """One sorted page with its size, the table's row count and a has-more flag.

    The limit is capped at 1000 and the offset floored at 0; a negative
    limit is an error. The key breaks ties; the page plans as a top-k of
    ``offset + limit`` rows and the total is a separate count.
    """
    if limit is None or limit < 0:
        raise ValueError("limit must be a non-negative integer")
    if order_dir.upper() not in ("ASC", "DESC"):
        raise ValueError("order_dir must be ASC or DESC")
    limit, offset = min(int(limit), 1000), max(int(offset or 0), 0)
    key = F.col(order_by)
    order = [key.desc() if order_dir.upper() == "DESC" else key.asc_nulls_first()]
    if order_by != "id":
        order.append(F.col("id").desc() if order_dir.upper() == "DESC" else F.col("id"))
    total = table.select(F.count(F.lit(1))).scalar()
    page = table.orderBy(*order).offset(offset).limit(limit)
    return page.select(
        *table.columns,
        F.count(F.lit(1)).over(Window.partitionBy()).cast("int").alias("page_count"),
        total.alias("total_rows"),
        (F.lit(offset + limit) < total).alias("has_more"),
    )


def normalize_columns(df: DataFrame) -> DataFrame:
    """Lower-case column names and turn each space into '_' (no trimming).

    Two columns that normalise to the same name are an error.
    """
    names = [c.lower().replace(" ", "_") for c in df.columns]
    repeated = sorted({n for n in names if names.count(n) > 1})
    if repeated:
        raise ValueError(f"columns collide after normalising: {repeated}")
    return df.toDF(*names)


def people_reject_reason(min_age: int = 18, max_age: int = 42) -> Column:
    """Why a people row is dropped (NULL when it is kept)."""
    age = lenient_int("eta")
    return (
        F.when(F.col("nome").isNull() | (F.length("nome") == 0), F.lit("empty nome"))
        .when(F.col("cognome").isNull(), F.lit("missing cognome"))
        .when(age.isNull(), F.lit("eta not a number"))
        .when((age <= min_age) | (age >= max_age), F.lit("eta out of range"))
    )


def filter_people(df: DataFrame, min_age: int = 18, max_age: int = 42) -> DataFrame:
    """Rows with a non-empty ``nome``, a non-NULL ``cognome`` and ``eta`` strictly between the bounds.

    ``eta`` is text; its integer part is read the way a non-ANSI cast reads
    it ('41.9' is 41, '3e1' and 'abc' are not numbers). Whitespace-only names
    pass. All columns pass through unchanged.
    """
    return df.filter(people_reject_reason(min_age, max_age).isNull())


def people_rows(records: DataFrame, header_col: str = "fields", with_rejects: bool = False) -> DataFrame:
    """Kept people from header-plus-records rows (``path, row_no, values``).

    ``records`` holds one row per record with ``row_no`` 0 for the header.
    Headers are normalised (lower case, spaces to '_'); files lacking nome,
    cognome or eta give no rows. Empty values count as NULL. With
    ``with_rejects`` every data row is returned, unfiltered.
    """
    header = records.filter(F.col("row_no") == 0).select(
        "path", F.transform(header_col, lambda h: F.replace(F.lower(h), F.lit(" "), F.lit("_"))).alias("names")
    )
    has_all = F.lit(True)
    for c in PEOPLE_COLUMNS:
        has_all = has_all & F.array_contains("names", c)
    header = header.filter(has_all)
    data = records.filter(F.col("row_no") > 0).join(header, "path")

    def pick(name: str) -> Column:
        pos = F.array_position("names", name)
        v = F.get(F.col(header_col), (pos - 1).cast("int"))
        return F.when(v != "", v)

    people = data.select("path", "row_no", *[pick(c).alias(c) for c in PEOPLE_COLUMNS])
    return people if with_rejects else filter_people(people)


def people_from_csv(files: DataFrame, sep: str = ";") -> DataFrame:
    """Kept people of ';' CSV files, with path and record number."""
    records = delimited.csv_records(files, sep, reuse=True).filter(F.col("error").isNull())
    return people_rows(records.withColumnRenamed("record_no", "row_no"))


# -------------------------------------------------------------- archives

def extract_archives(files: DataFrame, max_bytes: int = archives.MAX_ARCHIVE_BYTES, with_content: bool = True
                     ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Expand ZIP archives into entries under ``extracted/<folder>/<safe name>``.

    Returns ``(entries, skipped, rejected)``. ``entries`` keeps every
    extracted entry in archive order (a repeated name appears twice) with
    ``key``, ``size``, ``rewritten`` and, when asked, ``content``.
    """
    return split_entries(archives.archive_entries(by_extension(files, ".zip"), max_bytes, with_content))


def split_entries(raw: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(entries, skipped, rejected) from decoded archive rows (see ``extract_archives``)."""
    rejected = raw.filter(F.col("error").isNotNull()).select(F.col("archive").alias("path"),
                                                             F.col("error").alias("reason"))
    ok = raw.filter(F.col("error").isNull())
    entries = ok.filter(F.col("safe_name").isNotNull()).select(
        "archive", "folder", "entry_no", "entry_name",
        F.concat(F.lit("extracted/"), F.col("folder"), F.lit("/"), F.col("safe_name")).alias("key"),
        "size", (F.col("safe_name") != F.col("entry_name")).alias("rewritten"),
        *[c for c in raw.columns if c == "content"],
    )
    skipped = ok.filter(F.col("safe_name").isNull() & F.col("entry_no").isNotNull()).select(
        "archive", "entry_no", "entry_name"
    )
    return entries, skipped, rejected


def latest_entry_per_key(entries: DataFrame) -> DataFrame:
    """One row per extracted key: the later entry in archive order wins."""
    w = F.max_by(F.struct(*[c for c in entries.columns if c != "key"]), F.struct("archive", "entry_no"))
    agg = entries.groupBy("key").agg(w.alias("w"))
    return agg.select("key", "w.*")


def archive_metadata(files: DataFrame, max_bytes: int = archives.MAX_ARCHIVE_BYTES, max_depth: int = 1) -> DataFrame:
    """Names and sizes of archive entries, computed once.

    Several reports read these rows (entries, skipped names, rejects,
    summaries); a reliable checkpoint in the shared folder keeps them from
    decoding every archive again for each report.
    """
    from cargobay.session import shared_root

    shared_root(files.sparkSession)
    return archives.list_entries(by_extension(files, ".zip"), max_depth, max_bytes).checkpoint()


def entry_key() -> Column:
    """Where an archive entry is stored."""
    return F.concat(F.lit("extracted/"), F.col("folder"), F.lit("/"), F.col("safe_name"))


def newest_objects(metadata: DataFrame) -> DataFrame:
    """Per key the entry that wins: of the newest landed file, then of the greatest path, the last one."""
    named = metadata.filter(F.col("safe_name").isNotNull()).select("modificationTime", "path", "seq", entry_key().alias("key"))
    return latest_per_key(named, ["key"], ["modificationTime", "path", "seq"])


def archive_summary(files: DataFrame) -> DataFrame:
    """Per archive that opens: extracted keys in entry order, their count, and skipped names."""
    return summary_from_metadata(archive_metadata(files)).filter(F.col("error").isNull()).select(
        "archive", "extracted", "extracted_count", "skipped")


def summary_from_metadata(metadata: DataFrame) -> DataFrame:
    """One row per archive, inner and rejected ones included, from ``archive_metadata``."""
    safe = F.col("safe_name").isNotNull()
    kept = F.sort_array(F.collect_list(F.when(safe, F.struct("entry_no", entry_key().alias("name")))))
    skipped = F.sort_array(F.collect_list(
        F.when(~safe & F.col("entry_no").isNotNull(), F.struct("entry_no", F.col("entry_name").alias("name")))))
    out = metadata.groupBy("path", "depth", "archive").agg(
        F.max("error").alias("error"), kept.alias("kept"), skipped.alias("left_out"))
    return out.select("path", "depth", "archive", F.col("kept.name").alias("extracted"),
                      F.size("kept").alias("extracted_count"), F.col("left_out.name").alias("skipped"), "error")


# What the operation log says about a rejected archive.
ARCHIVE_TOO_LARGE = "File ZIP troppo grande. Massimo consentito: 100 MB"
ARCHIVE_INVALID = "Invalid ZIP file"


def archive_log(metadata: DataFrame, as_of, operation: str = "extract_zip") -> DataFrame:
    """One operation-log row per archive: its keys, their count and skipped names, or why it was rejected."""
    rows = summary_from_metadata(metadata)
    opened = F.col("error").isNull()
    reason = F.when(F.col("error").startswith(archives.TOO_LARGE), F.lit(ARCHIVE_TOO_LARGE)).otherwise(F.lit(ARCHIVE_INVALID))
    return rows.select(
        F.col("archive").alias("zip_key"),
        operation_id(operation, as_of, F.col("path"), F.col("depth").cast("string"), F.col("archive")).alias("id"),
        epoch_decimal(as_of).alias("timestamp"),
        F.lit(operation).alias("operation"),
        F.when(opened, "success").otherwise("error").alias("status"),
        F.when(opened, F.col("extracted")).alias("extracted_files"),
        F.when(opened, F.col("extracted_count")).alias("count"),
        F.when(opened, F.col("skipped")).alias("skipped"),
        F.when(~opened, reason).alias("error"),
    )


def unroll_archives(files: DataFrame, max_depth: int = 3, work: str | None = None) -> DataFrame:
    """Entries of landed archives and, recursively, of archives found inside them.

    Depth 1 are entries of landed files; an extracted entry ending in .zip is
    an archive of the next depth, expanded under the folder named after its
    extracted key. Entries at ``max_depth`` are emitted but not expanded.
    Each depth is written to ``work`` (a fresh folder under the shared root
    by default) and read back, so the next depth starts from stored rows: no
    archive is decoded twice and a lost executor recomputes one level only.
    """
    from cargobay.session import run_folder

    if max_depth < 1:
        raise ValueError("max_depth must be at least 1")
    spark = files.sparkSession
    work = work or run_folder(spark, "unroll")
    level = by_extension(files, ".zip").select("path", "length", "content")
    found = []
    for depth in range(1, max_depth + 1):
        entries, _, _ = extract_archives(level, with_content=depth < max_depth)
        # Only inner archives need their bytes again.
        inner = F.when(F.lower("key").endswith(".zip"), F.col("content"))
        rows = latest_entry_per_key(entries.withColumn("content", inner)).select(
            "key", F.lit(depth).alias("depth"), F.col("archive").alias("parent"), "size", "content")
        write_new(spark, rows.write.format("parquet"), f"{work}/depth={depth}")
        stored = spark.read.parquet(f"{work}/depth={depth}")
        found.append(stored.drop("content"))
        if depth < max_depth:
            level = stored.filter(F.lower("key").endswith(".zip")).select(
                F.col("key").alias("path"), F.col("size").alias("length"), "content")
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return latest_per_key_depth(out)


def latest_per_key_depth(rows: DataFrame) -> DataFrame:
    """One row per key across depths: the shallowest occurrence wins."""
    w = F.min_by(F.struct("depth", "parent", "size"), F.struct("depth", "parent"))
    return rows.groupBy("key").agg(w.alias("w")).select("key", "w.depth", "w.parent", "w.size")


# ------------------------------------------------------------- workbooks

def sheet_rows(files: DataFrame, sheet=0, formulas: bool = False) -> DataFrame:
    """Rows of one sheet of every workbook: cached values for formulas, or with
    ``formulas`` the formula text (with a leading '=').

    ``sheet`` is a 0-based position or a name. Asking for a name that a
    workbook does not have is an error that lists that workbook's sheets.
    """
    rows = xlsx.workbook_rows(by_extension(files, ".xlsx"), sheet)
    if isinstance(sheet, str):
        missing = rows.filter(F.col("error").startswith("no sheet named")).select("path", "error").limit(1).collect()
        if missing:
            raise ValueError(f"{missing[0].path}: {missing[0].error}")
    return rows.filter(F.col("error").isNull() & (F.col("row_no") > 0)).select(
        "path", "sheet", "row_no", F.col("shown" if formulas else "cached").alias("cells")
    )


def formula_cells(files: DataFrame) -> DataFrame:
    """Every formula cell of every sheet with its formula text and cached value."""
    rows = xlsx.workbook_rows(by_extension(files, ".xlsx"), "all")
    cells = rows.filter(F.col("error").isNull()).select("path", "sheet", F.explode("formulas").alias("f"))
    return cells.select("path", "sheet", F.col("f.cell").alias("cell"), F.col("f.formula").alias("formula"),
                        F.col("f.cached").alias("cached"))


def first_sheets(files: DataFrame) -> DataFrame:
    """Rows of the first sheet of every workbook, kept in the shared folder for several readers."""
    from cargobay.session import shared_root

    shared_root(files.sparkSession)
    return xlsx.workbook_rows(files, 0).checkpoint()


def people_row_rejects(files: DataFrame, pattern: str = "*.xlsx", sheets: DataFrame | None = None) -> DataFrame:
    """Data rows of people workbooks that the filter drops, with the reason; ``sheets`` are their decoded rows, if there."""
    rows = first_sheets(by_glob(files, pattern)) if sheets is None else by_glob(sheets, pattern)
    good = rows.filter(F.col("error").isNull() & (F.col("row_no") > 0))
    records = good.select("path", (F.col("row_no") - 1).alias("row_no"), F.col("shown").alias("fields"))
    every = people_rows(records, with_rejects=True).filter(F.col("row_no") > 0)
    return every.select("path", "row_no", people_reject_reason().alias("reason")).filter(F.col("reason").isNotNull())


def people_from_workbooks(files: DataFrame, pattern: str = "*.xlsx", sheets: DataFrame | None = None
                          ) -> tuple[DataFrame, DataFrame]:
    """Kept people of each workbook's first sheet, and the rejected workbooks.

    Formula cells give their formula text. Row 1 is the header; ``row_no`` 1
    is the first data row. Returns ``(people, rejected)``. ``sheets`` are the
    decoded rows of ``first_sheets``, if they are there already.
    """
    rows = first_sheets(by_glob(files, pattern)) if sheets is None else by_glob(sheets, pattern)
    good = rows.filter(F.col("error").isNull() & (F.col("row_no") > 0))
    records = good.select("path", (F.col("row_no") - 1).alias("row_no"), F.col("shown").alias("fields"))
    people = people_rows(records)
    counts = rows.groupBy("path").agg(
        F.max("error").alias("error"), F.count_if(F.col("row_no") > 0).alias("n"),
        F.max_by("shown", F.when(F.col("row_no") == 1, 1).otherwise(0)).alias("header"),
    )
    header = F.transform("header", lambda h: F.replace(F.lower(h), F.lit(" "), F.lit("_")))
    has_all = F.lit(True)
    for c in PEOPLE_COLUMNS:
        has_all = has_all & F.coalesce(F.array_contains(header, c), F.lit(False))
    reason = (
        F.when(F.col("error").isNotNull(), F.col("error"))
        .when(F.col("n") == 0, F.lit("empty sheet"))
        .when(~has_all, F.lit("missing nome, cognome or eta"))
        .when(F.col("n") == 1, F.lit("header only"))
    )
    rejected = counts.select("path", reason.alias("reason")).filter(F.col("reason").isNotNull())
    return people, rejected


MANIFEST_SCHEMA = pa.schema([
    ("path", pa.string()), ("csv_key", pa.string()), ("numero_righe", pa.int64()), ("ok", pa.bool_()),
    ("reason", pa.string()),
])
MANIFEST_DDL = "path string, csv_key string, numero_righe bigint, ok boolean, reason string"


def csv_key_for(path: str) -> str:
    """The workbook path with its extension replaced by .csv."""
    head, dot, _ = path.rpartition(".")
    base = path.rsplit("/", 1)[-1]
    return (head if dot and "." in base else path) + ".csv"


def _convert_one(row: dict, dest: str, sep: str):
    from cargobay.sources.storage import write_bytes

    path = row["path"]
    if not path.lower().endswith(".xlsx"):
        yield {"path": path, "csv_key": None, "numero_righe": None, "ok": False,
               "reason": "legacy .xls is not supported"}
        return
    rows = list(xlsx.decode_workbook(row, 0))
    if rows and rows[0]["error"] is not None:
        yield {"path": path, "csv_key": None, "numero_righe": None, "ok": False, "reason": rows[0]["error"]}
        return
    data_rows = [r["cached"] for r in rows if r["row_no"] > 0]
    key = csv_key_for(path)
    write_bytes(f"{dest.rstrip('/')}/{key}", delimited.csv_text(data_rows, sep).encode("utf-8"))
    yield {"path": path, "csv_key": key, "numero_righe": len(data_rows), "ok": True, "reason": None}


def _convert_batches(batches, dest: str, sep: str):
    yield from map_rows(batches, partial(_convert_one, dest=dest, sep=sep), MANIFEST_SCHEMA)


def workbook_rejects(files: DataFrame, sheets: DataFrame | None = None) -> DataFrame:
    """Workbooks the CSV conversion rejects (legacy .xls, undecodable), without converting anything."""
    legacy = by_extension(files, ".xls").select("path", F.lit("legacy .xls is not supported").alias("reason"))
    sheets = first_sheets(by_extension(files, ".xlsx")) if sheets is None else sheets
    broken = sheets.filter(F.col("error").isNotNull()).select("path", F.col("error").alias("reason"))
    return legacy.unionByName(broken)


def workbooks_to_csv(files: DataFrame, dest: str, sep: str = ",") -> DataFrame:
    """Write one CSV per workbook (first sheet, cached values) and return the manifest.

    CSV text is encoded and written by the executors; only the manifest rows
    come back. Legacy .xls files and undecodable workbooks get ok = false.
    """
    ship_package(files.sparkSession)
    books = by_extension(files, ".xlsx", ".xls").select("path", "content")
    return books.mapInArrow(partial(_convert_batches, dest=dest, sep=sep), MANIFEST_DDL)


# ----------------------------------------------------------- copies, audit

COPY_SCHEMA = pa.schema([
    ("path", pa.string()), ("dest_key", pa.string()), ("status", pa.string()), ("error", pa.string()),
    ("length", pa.int64()),
])
COPY_DDL = "path string, dest_key string, status string, error string, length bigint"


def _copy_one(row: dict, dest: str, carry: tuple[str, ...] = ()):
    from cargobay.sources.storage import write_bytes

    target = row["dest_key"]
    extra = {c: row[c] for c in carry}
    try:
        write_bytes(f"{dest.rstrip('/')}/{target}" if dest else target, row["content"] or b"")
        yield {"path": row["path"], "dest_key": target, "status": "copy_completed", "error": None,
               "length": row["length"], **extra}
    except OSError as exc:
        yield {"path": row["path"], "dest_key": target, "status": "copy_failed", "error": str(exc),
               "length": row["length"], **extra}


def _copy_batches(batches, dest: str, carry: tuple[str, ...], schema: pa.Schema):
    yield from map_rows(batches, partial(_copy_one, dest=dest, carry=carry), schema)


def copy_plan(files: DataFrame, prefix: str = "dest/", flatten: bool = False, carry: tuple[str, ...] = ()
              ) -> DataFrame:
    """Destination key of each file; with ``flatten`` only the newest of a base name is copied."""
    target = base_name("path") if flatten else F.col("path")
    planned = files.select("path", "modificationTime", "length", "content", *carry,
                           F.concat(F.lit(prefix), target).alias("dest_key"))
    if flatten:
        newest = files.groupBy(base_name("path")).agg(F.max(F.struct("modificationTime", "path")).alias("w"))
        planned = planned.join(newest.select("w.path"), "path", "left_semi")
    return planned


def copy_objects(files: DataFrame, dest_root: str, prefix: str = "dest/", flatten: bool = False,
                 carry: tuple[str, ...] = ()) -> DataFrame:
    """Copy each file's bytes to ``dest_root/<dest_key>`` and return one outcome per file.

    Executors write through a temporary name and rename, so a retried task
    leaves the same bytes; a failure becomes a ``copy_failed`` row. Columns
    named in ``carry`` pass through to the outcome rows.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    ship_package(files.sparkSession)
    planned = copy_plan(files, prefix, flatten, carry)
    fields = [files.schema[c] for c in carry]
    schema = pa.schema(list(COPY_SCHEMA) + [pa.field(f.name, to_arrow_type(f.dataType)) for f in fields])
    ddl = ", ".join([COPY_DDL] + [f"`{f.name}` {f.dataType.simpleString()}" for f in fields])
    return planned.select("path", "dest_key", "length", "content", *carry).mapInArrow(
        partial(_copy_batches, dest=dest_root, carry=tuple(carry), schema=schema), ddl
    )


def operation_id(operation: str, as_of, *values: Column) -> Column:
    """Operation, ISO time and eight hex digits that depend only on ``values``, so a rerun gives the same id."""
    digest = F.substring(F.sha2(F.concat_ws("\u0001", F.lit(operation), *values), 256), 1, 8)
    return F.concat_ws("-", F.lit(operation), F.date_format(ts_lit(as_of), "yyyy-MM-dd'T'HH:mm:ss"), digest)


def epoch_decimal(as_of) -> Column:
    """Epoch seconds as decimal(20,6)."""
    return (F.unix_micros(ts_lit(as_of)).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(20,6)")


def audit_records(outcomes: DataFrame, operation: str, as_of, details: dict[str, Column]) -> DataFrame:
    """One operation-log row per outcome.

    ``details`` is a JSON object.
    """
    return outcomes.select(
        operation_id(operation, as_of, *details.values()).alias("id"),
        epoch_decimal(as_of).alias("timestamp"),
        F.lit(operation).alias("operation"),
        F.to_json(F.struct(*[c.alias(k) for k, c in details.items()])).alias("details"),
        F.when(F.col("status") == "copy_completed", "success").otherwise("error").alias("status"),
        F.to_date(ts_lit(as_of)).alias("date"),
    )

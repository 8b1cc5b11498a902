"""CSV files of any size, parsed in byte ranges by many tasks.

Whether a line break ends a record depends on all quotes before it. So every
range is first read once for each state in which it may begin; the states are
then chained from the start of the file, which tells where the first record of
each range begins. A range owns the records that begin in it and reads on to
the end of the last one. Records equal those of ``delimited.csv_records``.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargobay.session import shared_root, ship_package
from cargobay.sources.arrow import map_rows
from cargobay.sources.delimited import BOM, MAX_FIELD
from cargobay.sources.storage import resolve_path

RANGE_BYTES = 64 << 20
# Where a byte may stand: at the start of a field, further inside it, between quotes, or behind a quote that
# ends the quoted part unless another quote follows.
START, INSIDE, QUOTED, CLOSING = range(4)
_CLOSED = re.compile(rb'[^"]*+(?:""[^"]*+)*+"(?!")')


def state_after(data: bytes, state: int, sep: bytes) -> int:
    """The state behind ``data`` if it begins in ``state``."""
    opened = re.compile(rb"[\r\n" + re.escape(sep) + rb']"')
    at = 0
    if data and state in (START, CLOSING):
        at = int(data[:1] == b'"')
        state = QUOTED if at else INSIDE
    while at < len(data):
        found = _CLOSED.match(data, at) if state == QUOTED else opened.search(data, at)
        if not found:
            return QUOTED if state == QUOTED else START if data[-1:] in (b"\r", b"\n", sep) else INSIDE
        at = found.end()
        if state == QUOTED and at == len(data):
            return CLOSING
        state = INSIDE if state == QUOTED else QUOTED
    return state


def _lines(file, at: int) -> Iterator[bytes]:
    """Lines from byte ``at`` on, each with its line break (LF, CR or both)."""
    file.seek(at)
    rest = b""
    while chunk := file.read(1 << 20):
        lines = (rest + chunk).splitlines(keepends=True)
        rest = lines.pop()  # it may go on in the next chunk
        yield from lines
    if rest:
        yield rest


def _is_text(file, start: int, end: int, data: bytes) -> bool:
    """Whether the letters that begin in a range are UTF-8; the last one may end behind it."""
    file.seek(end)
    data += file.read(3)
    first = next((i for i, b in enumerate(data[:4]) if b & 0xC0 != 0x80), 4) if start else 0
    last = end - start
    while last < len(data) and data[last] & 0xC0 == 0x80:
        last += 1
    try:
        data[first:last].decode()
    except UnicodeDecodeError:
        return False
    return True


def _scan(row: dict, sep: str) -> Iterator[dict]:
    """What a range adds to the knowledge of its file: states behind it, whether it is text, and the header's width."""
    filesystem, inner = resolve_path(row["path"])
    with filesystem.open_input_file(inner) as file:
        file.seek(row["start"])
        data = file.read(row["end"] - row["start"])
        is_text, width = _is_text(file, row["start"], row["end"], data), None
        if row["start"] == 0:
            data = data.removeprefix(BOM.encode())
            width = next((len(r["fields"]) for r in _records(file, row | {"state": START, "width": 0}, sep)), None)
        yield {"path": row["path"], "start": row["start"], "end": row["end"], "width": width,
               "states": [state_after(data, s, sep.encode()) for s in (START, INSIDE, QUOTED, CLOSING)],
               "is_text": is_text}


def _records(file, row: dict, sep: str) -> Iterator[dict]:
    """The records that begin in a range, numbered from 0; ``conforming_no`` counts those as wide as the header."""
    csv.field_size_limit(MAX_FIELD)
    at, state, before = row["start"], row["state"], b""
    if at:
        file.seek(at - 1)
        before = file.read(2)
    lines = _lines(file, at)
    # A range may begin right behind a line break, or within one of two letters.
    if at and not (state == START and (before[:1] == b"\n" or (before[:1] == b"\r" and before[1:] != b"\n"))):
        for line in lines:
            at += len(line)
            state = state_after(line, state, sep.encode())
            if line[-1:] in (b"\r", b"\n") and state == START:
                break
        else:
            return

    def text() -> Iterator[str]:
        nonlocal at
        for line in lines:
            first = at == 0
            at += len(line)
            yield line.decode("utf-8", "replace").removeprefix(BOM if first else "")

    quoting = csv.QUOTE_NOTNULL if row.get("nulls") else csv.QUOTE_MINIMAL
    reader, conforming = csv.reader(text(), delimiter=sep, quotechar='"', quoting=quoting), 0
    for number in range(row["end"] - row["start"] + 1):
        if at >= row["end"]:
            return
        fields = next(reader, None)
        if fields is None:
            return
        ok = len(fields) == row["width"] and (row["start"] > 0 or number > 0)
        conforming += ok
        yield {"path": row["path"], "start": row["start"], "number": number, "fields": fields,
               "conforming_no": conforming if ok else None}


def _parse(row: dict, sep: str, nulls: bool) -> Iterator[dict]:
    row["nulls"] = nulls
    filesystem, inner = resolve_path(row["path"])
    with filesystem.open_input_file(inner) as file:
        yield from _records(file, row, sep)


def _cut(row: dict, size: int) -> Iterator[dict]:
    filesystem, inner = resolve_path(row["path"])
    total = filesystem.get_file_info(inner).size
    for start in range(0, max(total, 1), size):
        yield {"path": row["path"], "start": start, "end": min(total, start + size)}


def _chain(ranges):
    """The state in which each range of one file begins."""
    ranges = ranges.sort_values("start")
    state, begins = START, []
    for states in ranges["states"]:
        begins.append(state)
        state = states[state]
    return ranges.assign(state=begins, width=ranges["width"].iloc[0], is_text=ranges["is_text"].all())[
        ["path", "start", "end", "state", "width", "is_text"]]


def csv_file_records(spark: SparkSession, paths: list[str] | DataFrame, sep: str = ",", range_bytes: int = RANGE_BYTES,
                     nulls: bool = False) -> DataFrame:
    """One row per record of the CSV files at ``paths``: ``path, record_no, fields, conforming_no, error``.

    Record 0 is the header. A file that is not UTF-8 or has no record gives
    one row with ``error`` set. Parsed records are kept in the shared folder,
    so they can be read several times. A record is held whole by one task.
    ``paths`` is a list or a table with a column ``path``. With ``nulls`` an
    empty field without quotes is NULL, and one with quotes is ''.
    """
    ship_package(spark)
    shared_root(spark)
    place = [("path", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
    files = paths.select("path") if isinstance(paths, DataFrame) else spark.createDataFrame([(p,) for p in paths], "path string")

    def step(rows: DataFrame, work, fields: list, ddl: str) -> DataFrame:
        return rows.mapInArrow(lambda batches: map_rows(batches, work, pa.schema(fields)), ddl)

    cut = step(files, partial(_cut, size=range_bytes), place, "path string, start long, end long")
    count = max(1, cut.count())
    cut = cut.repartition(min(count, 100_000), "path", "start")
    scanned = step(cut, partial(_scan, sep=sep), [*place, ("width", pa.int64()), ("states", pa.list_(pa.int64())), ("is_text", pa.bool_())],
                   "path string, start long, end long, width long, states array<long>, is_text boolean")
    known = scanned.groupBy("path").applyInPandas(
        _chain, "path string, start long, end long, state long, width double, is_text boolean").checkpoint()
    good = known.filter("is_text AND width IS NOT NULL").withColumn("width", F.col("width").cast("long"))
    parsed = step(good.repartition(min(count, 100_000), "path", "start"), partial(_parse, sep=sep, nulls=nulls),
                  [("path", pa.string()), ("start", pa.int64()), ("number", pa.int64()), ("fields", pa.list_(pa.string())),
                   ("conforming_no", pa.int64())],
                  "path string, start long, number long, fields array<string>, conforming_no long").checkpoint()
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range. Spark takes the records to be as small as the list of paths that they come from; a merge
    # join keeps it from broadcasting them.
    sizes = parsed.groupBy("path", "start").agg(F.count("*").alias("n"), F.count("conforming_no").alias("ok")).select(
        "path", "start", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.coalesce(F.sum("ok").over(earlier), F.lit(0)).alias("ok_before"))
    records = parsed.join(sizes.hint("merge"), ["path", "start"]).select(
        "path", (F.col("before") + F.col("number")).alias("record_no"), "fields",
        (F.col("ok_before") + F.col("conforming_no")).alias("conforming_no"), F.lit(None).cast("string").alias("error"))
    failed = known.filter("start = 0 AND (NOT is_text OR width IS NULL)").select(
        "path", F.lit(0).cast("long").alias("record_no"), F.lit(None).cast("array<string>").alias("fields"),
        F.lit(None).cast("long").alias("conforming_no"), F.when(F.col("is_text"), "empty file").otherwise("not UTF-8").alias("error"))
    return records.unionByName(failed)

"""ZIP archives: listing and reading entries on executors.

An entry keeps its stored name; its safe name is the stored name normalised as
a POSIX path with every '..' and leading '/' removed, so no entry can leave
its extraction folder. Entries whose safe name is empty are skipped, and
directory entries (names ending in '/') are ignored.
"""

from __future__ import annotations

import io
import lzma
import posixpath
import zipfile
import zlib
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargobay.session import ship_package
from cargobay.sources.arrow import map_rows

# Archives above this compressed size are rejected without being opened.
MAX_ARCHIVE_BYTES = 100 * 1024 * 1024

ENTRY_SCHEMA = pa.schema([
    ("archive", pa.string()),
    ("folder", pa.string()),
    ("entry_no", pa.int64()),
    ("entry_name", pa.string()),
    ("safe_name", pa.string()),
    ("size", pa.int64()),
    ("content", pa.binary()),
    ("error", pa.string()),
])
ENTRY_DDL = ("archive string, folder string, entry_no bigint, entry_name string, safe_name string, size bigint, "
             "content binary, error string")

# Why an archive is rejected: each reason starts with one of these texts.
TOO_LARGE, UNREADABLE = "archive larger than", "cannot open archive"
READ_ERRORS = (zipfile.BadZipFile, zipfile.LargeZipFile, ValueError, EOFError, OSError, RuntimeError,
               NotImplementedError, zlib.error, lzma.LZMAError)


def archive_folder(key: str) -> str:
    """Extraction folder of an archive: its base name with every lower-case '.zip' removed."""
    return posixpath.basename(key).replace(".zip", "")


def safe_name(name: str) -> str:
    """Stored entry name made safe: normalised, then '..' and leading '/' removed."""
    norm = posixpath.normpath(name).lstrip("/")
    return norm.replace("..", "").lstrip("/")


def _entry_size(zf: zipfile.ZipFile, info: zipfile.ZipInfo) -> int:
    """Bytes of one entry, read in chunks; a damaged entry raises."""
    with zf.open(info) as src:
        return sum(len(chunk) for chunk in iter(lambda: src.read(1 << 20), b""))


def expand_archive(row: dict, max_bytes: int = MAX_ARCHIVE_BYTES, with_content: bool = True):
    """Entries of one archive row (``path``, ``length``, ``content``).

    A rejected archive gives a single row with ``error`` set and no entries;
    one that opens but holds no entries gives a single row without an entry.
    Skipped entries have ``safe_name`` NULL. The whole archive is checked
    before its first entry is given out, one entry in memory at a time.
    """
    path = row["path"]
    base = {"archive": path, "folder": archive_folder(path)}
    if (row.get("length") or 0) > max_bytes:
        yield {**base, "entry_no": None, "error": f"{TOO_LARGE} {max_bytes} bytes"}
        return
    try:
        with zipfile.ZipFile(io.BytesIO(row["content"] or b"")) as zf:
            infos = [(no, info) for no, info in enumerate(zf.infolist()) if not info.filename.endswith("/")]
            found = []
            for no, info in infos:
                safe = safe_name(info.filename) or None
                found.append({**base, "entry_no": no, "entry_name": info.filename, "safe_name": safe,
                              "size": _entry_size(zf, info) if safe else None})
            for entry, (_, info) in zip(found, infos):
                if with_content and entry["safe_name"]:
                    entry = {**entry, "content": zf.read(info)}
                yield entry
    except READ_ERRORS as exc:
        yield {**base, "entry_no": None, "error": f"{UNREADABLE}: {exc}"}
        return
    if not found:
        yield {**base, "entry_no": None}


def walk_archive(path: str, content: bytes, max_depth: int = 1, max_bytes: int = MAX_ARCHIVE_BYTES, depth: int = 1):
    """Entries of an archive and of the archives inside it, each with the open archive and its entry.

    Yields ``(depth, entry, open archive, zip entry)``; the last two are None
    for rejected and skipped entries. An archive's own entries come first, then
    those of its inner archives. Of entries with one name only the last is
    opened as an archive.
    """
    entries = list(expand_archive({"path": path, "length": len(content), "content": content}, max_bytes, False))
    if entries[0].get("error"):
        yield depth, entries[0], None, None
        return
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        infos = zf.infolist()
        inner = {}
        for entry in entries:
            info = infos[entry["entry_no"]] if entry.get("safe_name") else None
            yield depth, entry, zf if info else None, info
            if info and entry["safe_name"].lower().endswith(".zip"):
                inner[extracted_key(entry)] = info
        if depth < max_depth:
            for key, info in inner.items():
                yield from walk_archive(key, zf.read(info), max_depth, max_bytes, depth + 1)


def extracted_key(entry: dict) -> str:
    """Where an entry is stored."""
    return f"extracted/{entry['folder']}/{entry['safe_name']}"


def _expand_batches(batches, max_bytes: int, with_content: bool):
    yield from map_rows(batches, partial(expand_archive, max_bytes=max_bytes, with_content=with_content),
                        ENTRY_SCHEMA)


def archive_entries(files: DataFrame, max_bytes: int = MAX_ARCHIVE_BYTES, with_content: bool = True) -> DataFrame:
    """One row per entry of each archive in ``files`` (``path, length, content``).

    Archives over ``max_bytes`` are rejected on their ``length`` before the
    content is touched.
    """
    ship_package(files.sparkSession)
    return files.select("path", "length", "content").mapInArrow(
        partial(_expand_batches, max_bytes=max_bytes, with_content=with_content), ENTRY_DDL
    )


LISTING_SCHEMA = pa.schema([
    ("path", pa.string()), ("modificationTime", pa.timestamp("us", tz="UTC")), ("seq", pa.int64()), ("depth", pa.int32()),
    ("archive", pa.string()), ("folder", pa.string()), ("entry_no", pa.int64()), ("entry_name", pa.string()),
    ("safe_name", pa.string()), ("size", pa.int64()), ("error", pa.string()),
])
LISTING_DDL = ("path string, modificationTime timestamp, seq bigint, depth int, archive string, folder string, "
               "entry_no bigint, entry_name string, safe_name string, size bigint, error string")


def _list_one(row: dict, max_depth: int, max_bytes: int):
    walk = walk_archive(row["path"], row["content"] or b"", max_depth, max_bytes)
    for seq, (depth, entry, _, _) in enumerate(walk):
        yield {"path": row["path"], "modificationTime": row["modificationTime"], "seq": seq, "depth": depth, **entry}


def _list_batches(batches, max_depth: int, max_bytes: int):
    yield from map_rows(batches, partial(_list_one, max_depth=max_depth, max_bytes=max_bytes), LISTING_SCHEMA)


def list_entries(files: DataFrame, max_depth: int = 1, max_bytes: int = MAX_ARCHIVE_BYTES) -> DataFrame:
    """Names and sizes of the entries of each archive, and of archives inside it down to ``max_depth``.

    ``seq`` numbers the entries of one landed file in the order in which they
    are extracted.
    """
    ship_package(files.sparkSession)
    return files.select("path", "modificationTime", "content").mapInArrow(
        partial(_list_batches, max_depth=max_depth, max_bytes=max_bytes), LISTING_DDL)


STORED_SCHEMA = pa.schema([
    ("path", pa.string()), ("archive", pa.string()), ("depth", pa.int32()), ("entry_name", pa.string()),
    ("key", pa.string()), ("size", pa.int64()), ("rewritten", pa.bool_()), ("status", pa.string()), ("error", pa.string()),
])
STORED_DDL = ("path string, archive string, depth int, entry_name string, key string, size bigint, rewritten boolean, "
              "status string, error string")
# Position of a landed file itself among the objects that it yields.
WHOLE_FILE = -1


def _store_one(row: dict, dest: str, max_depth: int, max_bytes: int):
    from cargobay.sources.storage import write_bytes

    def store(found: dict, data) -> dict:
        try:
            write_bytes(f"{dest.rstrip('/')}/{found['key']}", data)
            return {"path": row["path"], **found, "status": "copy_completed"}
        except OSError as exc:
            return {"path": row["path"], **found, "status": "copy_failed", "error": str(exc)}

    content = row["content"] or b""
    wanted = set(row["wanted"])
    if WHOLE_FILE in wanted:
        wanted.remove(WHOLE_FILE)
        yield store({"key": row["path"], "depth": 0, "size": len(content), "rewritten": False}, content)
    if not wanted:
        return
    for seq, (depth, entry, zf, info) in enumerate(walk_archive(row["path"], content, max_depth, max_bytes)):
        if seq in wanted:
            with zf.open(info) as src:
                yield store({
                    "archive": entry["archive"], "depth": depth, "entry_name": entry["entry_name"],
                    "key": extracted_key(entry), "size": entry["size"],
                    "rewritten": entry["safe_name"] != entry["entry_name"],
                }, iter(lambda: src.read(1 << 20), b""))


def _store_batches(batches, dest: str, max_depth: int, max_bytes: int):
    yield from map_rows(batches, partial(_store_one, dest=dest, max_depth=max_depth, max_bytes=max_bytes), STORED_SCHEMA)


def store_entries(files: DataFrame, chosen: DataFrame, dest: str, max_depth: int = 1, max_bytes: int = MAX_ARCHIVE_BYTES
                  ) -> DataFrame:
    """Write chosen entries (``path``, ``seq`` of ``list_entries``) below ``dest``; one outcome row for each.

    The task that opens an archive writes its entries, so no table ever holds
    their bytes. ``seq`` WHOLE_FILE stands for the landed file itself.
    """
    ship_package(files.sparkSession)
    wanted = chosen.groupBy("path").agg(F.collect_set("seq").alias("wanted"))
    return files.select("path", "content").join(wanted, "path").mapInArrow(
        partial(_store_batches, dest=dest, max_depth=max_depth, max_bytes=max_bytes), STORED_DDL)

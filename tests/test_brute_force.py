"""Jobs over whole tables against plain-Python versions of the same rules."""

import json
import math
import re

import pyarrow.parquet as pq
import pytest
from frames import data_dir

DEFAULT_MESSAGE, DEFAULT_SENDER = "Messaggio di default da Lambda", "System"


def _rows(scale, table):
    return pq.read_table(f"{data_dir(scale)}/{table}.parquet").to_pylist()


def _resolve(payload):
    try:
        event = json.loads(payload) if payload is not None else {}
    except ValueError:
        event = {}
    if not isinstance(event, dict):
        event = {}
    message, sender = DEFAULT_MESSAGE, DEFAULT_SENDER
    if "message" in event:
        message = event["message"]
    elif "body" in event:
        body = event["body"]
        try:
            data = json.loads(body) if isinstance(body, str) else body
            if isinstance(data, dict):
                message = data.get("message", message)
                sender = data.get("sender", sender)
        except ValueError:
            message = body
    if "sender" in event:
        sender = event["sender"]
    return message, sender


TRAVERSAL = re.compile(r"^(\./+)*\.\.|/\.\./|/\.\.\Z")


def _validate(query):
    query = dict(query or [])
    key = (query.get("filename") or "").strip()
    raw = query.get("expires_in", "3600")
    raw = "3600" if raw is None else raw
    expiry = int(raw.strip()) if re.fullmatch(r"\s*[+-]?[0-9]+\s*", raw) else None
    if expiry is not None and not -(2 ** 63) <= expiry < 2 ** 63:
        expiry = None
    if key == "":
        reason = "empty"
    elif "\x00" in key:
        reason = "nul"
    elif key.startswith("/"):
        reason = "absolute"
    elif TRAVERSAL.search(key):
        reason = "traversal"
    elif len(key.encode("utf-8")) > 1024:
        reason = "too_long"
    elif expiry is None or not 1 <= expiry <= 604800:
        reason = "bad_expiry"
    else:
        reason = None
    return key, expiry, reason is None, reason


def _leg(body, name):
    if name not in body or body[name] is None:
        return "missing", None
    v = body[name]
    if isinstance(v, bool) or isinstance(v, (list, dict)):
        return "not_a_number", None
    if isinstance(v, str):
        try:
            v = float(v.strip())
        except ValueError:
            return "not_a_number", None
    return None, float(v)


def _triangle(text):
    try:
        body = json.loads(text) if text is not None else None
    except ValueError:
        body = None
    if not isinstance(body, dict):
        return None, None, "invalid_body"
    (ea, a), (eb, b) = _leg(body, "cateto_a"), _leg(body, "cateto_b")
    for problem in ("missing", "not_a_number"):
        if problem in (ea, eb):
            return a, b, problem
    if not (a > 0 and b > 0):
        return a, b, "not_positive"
    return a, b, None


def _records(data, sep):
    import csv
    import io

    text = data.decode("utf-8")
    text = text[1:] if text.startswith("\ufeff") else text
    return list(csv.reader(io.StringIO(text, newline=""), delimiter=sep))


def _age_ok(text):
    m = re.fullmatch(r"\s*([+-]?\d+)(\.\d*)?\s*", text or "")
    return m is not None and 18 < int(m.group(1)) < 42


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_people_csv_over_the_whole_table(spark, scale):
    from cargobay.plans import files as file_jobs

    want = set()
    for r in _rows(scale, "upload_files"):
        name = r["path"].rsplit("/", 1)[-1]
        if not re.fullmatch(r"persone_.*\.csv", name, re.S):
            continue
        try:
            recs = _records(r["content"], ";")
        except UnicodeDecodeError:
            continue
        if not recs:
            continue
        header = [h.lower().replace(" ", "_") for h in recs[0]]
        if not all(c in header for c in ("nome", "cognome", "eta")):
            continue
        pos = {c: header.index(c) for c in ("nome", "cognome", "eta")}
        for no, rec in enumerate(recs[1:], start=1):
            vals = {c: (rec[i] if i < len(rec) and rec[i] != "" else None) for c, i in pos.items()}
            if vals["nome"] and vals["cognome"] is not None and _age_ok(vals["eta"]):
                want.add((r["path"], no, vals["nome"], vals["cognome"], vals["eta"]))
    got = {tuple(x) for x in file_jobs.people_csv_etl(spark, data_dir(scale)).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.1"])
def test_csv_load_ids_over_the_whole_table(spark, scale):
    from cargobay.plans import files as file_jobs

    ident = re.compile(r"[A-Za-z_][A-Za-z0-9_]{0,63}")
    want, next_id = [], 1
    for r in sorted(_rows(scale, "upload_files"), key=lambda r: r["path"].encode("utf-8")):
        if not re.fullmatch(r"import_.*\.csv", r["path"].rsplit("/", 1)[-1], re.S):
            continue
        try:
            recs = _records(r["content"], ",")
        except UnicodeDecodeError:
            continue
        if not recs:
            continue
        names = [h.strip() for h in recs[0]]
        if (not all(ident.fullmatch(n) for n in names) or any(n.lower() in ("id", "created_at") for n in names)
                or len(set(names)) != len(names)):
            continue
        kept = [(no, rec) for no, rec in enumerate(recs[1:], start=1) if len(rec) == len(names)]
        if any(len(v) > 255 for _, rec in kept for v in rec):
            continue
        for no, rec in kept:
            want.append((next_id, r["path"], no, dict(zip(names, rec))))
            next_id += 1
    got = [(x.id, x.path, x.row_no, x.cells) for x in file_jobs.csv_table_load(spark, data_dir(scale)).orderBy("id")
           .collect()]
    assert got == want


def _archive_model(rows):
    import io
    import posixpath
    import zipfile

    kept, summary = {}, {}
    for r in rows:
        name = r["path"].rsplit("/", 1)[-1]
        if not name.lower().endswith(".zip") or r["length"] > 100 * 1024 * 1024:
            continue
        try:
            with zipfile.ZipFile(io.BytesIO(r["content"])) as zf:
                entries = [(i.filename, zf.read(i)) for i in zf.infolist()]
        except Exception:
            continue
        folder = name.replace(".zip", "")
        extracted, skipped = [], []
        for stored, data in entries:
            if stored.endswith("/"):
                continue
            safe = posixpath.normpath(stored).lstrip("/").replace("..", "").lstrip("/")
            if not safe:
                skipped.append(stored)
                continue
            key = f"extracted/{folder}/{safe}"
            extracted.append(key)
            kept[key] = (r["path"], stored, key, len(data), safe != stored)
        summary[r["path"]] = (extracted, len(extracted), skipped)
    return kept, summary


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_archives_over_the_whole_table(spark, scale):
    from cargobay.plans import files as file_jobs

    kept, summary = _archive_model(sorted(_rows(scale, "upload_files"), key=lambda r: r["path"]))
    got = {r.key: tuple(r) for r in file_jobs.archive_extraction(spark, data_dir(scale)).collect()}
    assert got == kept
    got_summary = {r.archive: (r.extracted, r.extracted_count, r.skipped)
                   for r in file_jobs.archive_summary(spark, data_dir(scale)).collect()}
    assert got_summary == summary

"""Pages come back from their archives as they were, repeated payloads from the record that they refer to."""

import hashlib
import io

import pytest
import zstandard

from cargobay.llm import joins, warc

# Made-up pages: repeated, short, long, empty and null ones, with null and repeated ids.
PAGE = "<html>é" + "x" * 1000
ROWS = [(1, "http://a/1", PAGE), (2, "http://a/2", PAGE), (9, "http://a/9\r\nWARC-Type: fake", PAGE), (9, "http://b", PAGE),
        (None, None, PAGE), (3, "http://a/3", "short"), (4, None, "short"), (5, "u", None), (6, "u", ""),
        (7, "u", "line\r\n\r\nline" * 300_000), (None, "n", "y" * 2000), (None, "n", "y" * 2000), (8, "u", "z" * 999), (10, "u", "z" * 999)]
SCHEMA = "page_id long, url string, html string, digest int, n int, id string"


@pytest.fixture(scope="module")
def pages(llm_spark):
    return llm_spark.createDataFrame([(*r, 1, 2, "x") for r in ROWS], SCHEMA).repartition(3)


def test_pages_survive_the_round_trip(pages, tmp_path):
    index = warc.archive_pages(pages, str(tmp_path / "archives"), frame_bytes=2000, archive_bytes=3000)
    found = warc.read_records(index).collect()
    payloads = {r.id: r.payload for r in found if r.record_type == "response"}
    have = sorted((r.id or 0, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to or 0,
                   (r.payload if r.refers_to is None else payloads[r.refers_to]).decode()) for r in found)
    want = []
    for number, _, html in ROWS:
        text = html or ""
        revisit = text == PAGE and number != 9
        want.append((number or 0, len(text.encode()), hashlib.sha1(text.encode()).hexdigest(), "revisit" if revisit else "response",
                     9 if revisit else 0, text))
    assert have == sorted(want)
    assert warc.archive_pages(pages.limit(0)).count() == 0


def test_one_record_takes_one_frame_and_any_decoder_reads_the_archive(pages, tmp_path):
    index = warc.archive_pages(pages, str(tmp_path / "archives"), frame_bytes=2000)
    row = index.where("id = 3").first()
    frame = warc.read_frame(row.archive, row.frame)
    assert warc.parse_record(frame[row.offset:row.offset + row.length])["payload"] == b"short"
    assert warc.read_records(index.where("id = 3")).first().url == "http://a/3"
    with open(row.archive, "rb") as f:
        plain = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(f.read()), read_across_frames=True).read()
    assert plain.startswith(b"WARC/1.1\r\n") and frame in plain


def test_hot_keys_join_like_others(llm_spark):
    rows = llm_spark.createDataFrame([(k, i) for i, k in enumerate(["hot"] * 500 + [None] * 20 + [f"k{i % 700}" for i in range(1400)])],
                                     "key string, i int")
    groups = rows.where("key != 'k5'").groupBy("key").count().withColumnRenamed("count", "n").selectExpr("key", "n", "concat(key, '!') AS name")
    found = joins.join_groups(rows, groups, "key", "n").collect()
    assert len(found) == rows.count()
    assert all(r.name == (r.key + "!" if r.key not in (None, "k5") else None) for r in found)

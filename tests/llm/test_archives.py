"""WARC archives: what is written comes back, whatever the pages hold."""

from __future__ import annotations

import base64
import gzip
import hashlib

import pytest

from tarmac.llm.archives import archived_pages, read_archive, write_archive

PAGES = "page_id bigint, url string, html string, digest string"
LONG = "é<p>WARC/1.1\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n</p>" * 4000


def expected(rows):
    """Per page: bytes, digest, type and the page a revisit repeats."""
    out = []
    for page, _, html, _ in rows:
        data = (html or "").encode()
        top = max((p for p, _, h, _ in rows if (h or "") == (html or "") and p is not None), default=None)
        out.append((page, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                    "response" if page == top else "revisit", None if page == top else top))
    return sorted(out, key=str)


def test_pages_come_back_from_the_archive(spark):
    texts = [LONG, "<p>a</p>", "<p>a</p>", LONG, "", None, "WARC/1.1\r\n", "a WARC/1.0\r\nWARC/", "\r\n\r\n", "0\r\n\r\n", "x" * 32768, "ü" * 8192]
    rows = [(i, None if i % 3 else f"http://a/{i} b", t, "clash") for i, t in enumerate(texts, 1)] + [(None, "u", "q", "")]
    got = archived_pages(spark.createDataFrame(rows, PAGES)).collect()
    assert sorted((tuple(r) for r in got), key=str) == expected(rows)
    assert archived_pages(spark.createDataFrame([], PAGES)).count() == 0


def test_small_payloads_are_never_revisits_and_repeated_rows_stay(spark, scratch):
    rows = [(1, "u", "ab", ""), (2, "u", "ab", ""), (3, "u", LONG, ""), (3, "u", LONG, ""), (4, "u", LONG, "")]
    write_archive(spark.createDataFrame(rows, PAGES), f"{scratch}/a", min_revisit_bytes=3, segment_bytes=1000)
    got = read_archive(spark, f"{scratch}/a").collect()
    assert sorted((r.kind, r.payload_bytes) for r in got) == [
        ("response", 2), ("response", 2), ("response", len(LONG.encode())), *[("revisit", len(LONG.encode()))] * 2]
    assert {bytes(r.payload) for r in got if r.kind == "response"} == {b"ab", LONG.encode()}


def record(kind, extra, block, version="1.1"):
    return (f"WARC/{version}\r\nWARC-Type: {kind}\r\n{extra}Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n")


def test_segments_join_across_files_and_missing_ones_stop_the_job(spark, tmp_path):
    # A made-up capture in two segments, the second in another file.
    first = record("response", "WARC-Record-ID: <a>\r\nWARC-Segment-Number: 1\r\n", "HTTP/1.1 200 OK\r\n\r\nab")
    second = record("continuation", "WARC-Record-ID: <b>\r\nWARC-Segment-Origin-ID: <a>\r\nWARC-Segment-Number: 2\r\n"
                    "WARC-Segment-Total-Length: 23\r\n", "cd")
    (tmp_path / "1.warc").write_bytes((record("warcinfo", "", "software: x") + first).encode())
    with pytest.raises(Exception, match="segments are missing of <a>"):
        read_archive(spark, str(tmp_path)).collect()
    (tmp_path / "2.warc").write_bytes(second.encode())
    row, = read_archive(spark, str(tmp_path)).collect()
    assert (row.id, row.payload_bytes, bytes(row.payload)) == ("<a>", 4, b"abcd")
    (tmp_path / "3.warc").write_bytes(first[:-12].encode())
    with pytest.raises(Exception, match="ends within a record"):
        read_archive(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("version", ["0.18", "1.0", "1.1"])
def test_files_of_every_version_come_back_whole(spark, tmp_path, version):
    # Made-up captures, one of which quotes a record.
    blocks = [f"HTTP/1.1 200 OK\r\n\r\n{text}" for text in ("a", "see WARC/1.0\r\nWARC-Type: x\r\n\r\n", "", "d", "WARC/")]
    data = "".join(record("response", f"WARC-Record-ID: <{i}>\r\n", b, version) for i, b in enumerate(blocks))
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(data.encode()))
    got = {r.id: bytes(r.payload).decode() for r in read_archive(spark, str(tmp_path)).collect()}
    assert got == {f"<{i}>": b.partition("\r\n\r\n")[2] for i, b in enumerate(blocks)}


def test_data_after_a_record_stop_the_job(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes((record("response", "", "HTTP/1.1 200 OK\r\n\r\na") + "more").encode())
    with pytest.raises(Exception, match="more than its stated length"):
        read_archive(spark, str(tmp_path)).collect()

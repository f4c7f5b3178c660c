import base64
import gzip
import hashlib
import zlib
from pathlib import Path

import pytest

from reelsift.llm import queries
from reelsift.llm.warc.files import read_archives
from reelsift.llm.warc.records import parse_records
from reelsift.llm.warc.revisits import (
    resolve_revisits,
    rewrite_archives,
    write_deduplicated,
)
from reelsift.schema import InvalidDataError
from tests.llm.support import PAGES_SCHEMA, read_table_rows, with_conflicting_columns
from tests.support import assert_same_rows, frame, rows

WARC_LIKE_PAYLOAD = "WARWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00é\r\n\r\nWARC/"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_gzip_members(archive_dir: Path) -> list[tuple[dict, bytes]]:
    """Return the WARC headers and content block of each gzip member, without using the parser under test."""
    records = []
    for path in archive_dir.glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
            assert (
                decompressor.eof
                and header.startswith(b"WARC/1.1\r\n")
                and block.endswith(b"\r\n\r\n")
            )
            records.append(
                (
                    dict(
                        line.split(": ", 1)
                        for line in header.decode().split("\r\n")[1:]
                    ),
                    block[:-4],
                )
            )
            remaining = decompressor.unused_data
    return records


def build_third_party_record(
    record_type: str, name: str, payload: bytes, stored_payload: bytes | None = None
) -> bytes:
    """Build a WARC record in the style of a third-party crawler, using a fictitious host."""
    block = (
        b"HTTP/1.1 200 OK\r\nServer: "
        + name.encode()
        + b"\r\n\r\n"
        + (payload if stored_payload is None else stored_payload)
    )
    header = (
        f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID: <urn:{name}>\r\nWARC-Date: 2020-01-02T03:04:05Z\r\n"
        f"WARC-Target-URI:\r\n http://{name}.test/\r\nWARC-Payload-Digest: sha1:{digest(payload)}\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def test_archived_pages_query_deduplicates_payloads_keeping_max_page_id(
    spark, tmp_path, any_limits
):
    pages = [
        (row["page_id"], row["url"], row["html"]) for row in read_table_rows("pages")
    ]
    pages += [
        (1000 + i, None, html)
        for i, html in enumerate([None, "", WARC_LIKE_PAYLOAD, pages[0][2]] * 20)
    ]
    with_conflicting_columns(frame(spark, PAGES_SCHEMA, *pages)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    payloads = {page_id: (html or "").encode() for page_id, _, html in sorted(pages)}
    max_page_ids = {payload: page_id for page_id, payload in payloads.items()}
    expected = []
    for page_id, payload in payloads.items():
        type_and_reference = (
            ("response", None)
            if max_page_ids[payload] == page_id
            else ("revisit", max_page_ids[payload])
        )
        expected.append((page_id, len(payload), digest(payload), *type_and_reference))
    assert rows(queries.archived_pages(spark, str(tmp_path))) == expected


def test_each_gzip_member_contains_one_valid_record(spark, tmp_path):
    pages_df = frame(
        spark,
        PAGES_SCHEMA,
        (1, "http://a.test/\r\nInjected: x", "same"),
        (2, "http://b.test/", "same"),
    )
    write_deduplicated(pages_df, str(tmp_path / "out"))
    records = read_gzip_members(tmp_path / "out")
    for headers, block in records:
        assert (int(headers["Content-Length"]), headers["WARC-Block-Digest"]) == (
            len(block),
            f"sha1:{digest(block)}",
        )
    assert len({headers["WARC-Record-ID"] for headers, _ in records}) == len(records)
    by_type = {headers["WARC-Type"]: (headers, block) for headers, block in records}
    (response, response_block), (revisit, revisit_block) = (
        by_type["response"],
        by_type["revisit"],
    )
    assert (
        records[0][0]["WARC-Type"] == "warcinfo"
        and response_block == revisit_block + b"same"
    )
    assert revisit["WARC-Refers-To"] == response["WARC-Record-ID"]
    assert revisit["WARC-Refers-To-Target-URI"] == "http://b.test/"
    assert revisit["WARC-Target-URI"] == "http://a.test/%0D%0AInjected:%20x"


def test_payloads_round_trip_unchanged(spark, tmp_path):
    binary = bytes(range(256)) + b"WARC/"
    large = b"0123456789abcdef" * (2**20 + 1)
    pages = [
        (1, binary),
        (2, binary),
        (2, binary),
        (None, binary),
        (3, b"tiny"),
        (4, b"tiny"),
        (5, large),
        (6, b"x"),
    ]
    pages_df = frame(
        spark, "page_id int, html binary, url string", *((*page, "u") for page in pages)
    )
    write_deduplicated(pages_df, str(tmp_path / "out"), min_payload_bytes=5)
    records_df = resolve_revisits(read_archives(spark, str(tmp_path / "out")))
    actual = rows(records_df, "page_id", "payload", "refers_to")
    assert_same_rows(
        actual,
        [(page_id, payload, 2 if page_id == 1 else None) for page_id, payload in pages],
    )


def test_third_party_archives_are_merged_with_new_warc_headers(spark, tmp_path):
    first_archive = build_third_party_record(
        "response", "a", b"one"
    ) + build_third_party_record("request", "a", b"")
    second_archive = build_third_party_record(
        "response", "b", b"one"
    ) + build_third_party_record("revisit", "c", b"one", b"")
    (tmp_path / "in").mkdir()
    (tmp_path / "in/1.warc.gz").write_bytes(
        gzip.compress(first_archive + build_third_party_record("response", "d", b"two"))
    )
    (tmp_path / "in/2.warc").write_bytes(second_archive)
    rewrite_archives(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    records = (
        resolve_revisits(read_archives(spark, str(tmp_path / "out")))
        .orderBy("url")
        .collect()
    )
    assert [record.payload for record in records] == [b"one", b"one", b"one", b"two"]
    assert [record.http_head[-1:] for record in records] == [b"a", b"b", b"c", b"d"]
    assert (
        sorted(record.record_type for record in records)
        == ["response"] * 2 + ["revisit"] * 2
    )
    assert all(
        record.date.startswith("2020") and "urn:uuid" in record.record_id
        for record in records
    )


def test_rewrite_rejects_orphaned_revisit(spark, tmp_path):
    (tmp_path / "1.warc.gz").write_bytes(
        gzip.compress(build_third_party_record("revisit", "c", b"one", b""))
    )
    with pytest.raises(InvalidDataError, match="urn:c"):
        rewrite_archives(spark, str(tmp_path / "1.warc.gz"), str(tmp_path / "out"))


def test_parser_handles_chunk_boundaries_and_rejects_corrupt_records():
    stream = build_third_party_record("response", "a", WARC_LIKE_PAYLOAD.encode()) * 2
    assert list(parse_records((bytes([byte]) for byte in stream), "x")) == list(
        parse_records([stream], "x")
    )
    # Deliberately corrupt inputs: truncated end, truncated start and Content-Length mismatch.
    for corrupted in (stream[:-9], stream[3:], stream.replace(b"Server", b"Srv", 1)):
        with pytest.raises(InvalidDataError, match="crawl-7"):
            list(parse_records([corrupted], "crawl-7"))


def test_empty_input_writes_no_records(spark, tmp_path):
    write_deduplicated(frame(spark, PAGES_SCHEMA), str(tmp_path / "out"))
    assert resolve_revisits(read_archives(spark, str(tmp_path / "out"))).isEmpty()

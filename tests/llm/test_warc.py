"""Tests for round-tripping ZIP-packaged web archives (WACZ) and reading third-party packages."""

import base64
import gzip
import hashlib
import json
import zipfile
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from promptframe.llm import queries, warc
from promptframe.llm.datasets import SCHEMAS
from promptframe.llm.warc_records import parse_record
from promptframe.llm.zip_directory import list_members
from tests.llm.support import (
    collect_sorted,
    prose,
    read_sorted_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, run_duckdb


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def resource_record(payload: bytes) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Payload-Digest: sha1:{payload_digest(payload)}"
    return (
        f"{header}\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
        + payload
        + b"\r\n\r\n"
    )


def write_third_party_package(
    path, payloads, archive_method=zipfile.ZIP_STORED
) -> None:
    """Write a package with non-gzipped records and a gzipped, deflated index.

    The ZIP comment mimics an end-of-central-directory record.
    """
    archive = b""
    index = gzip.compress(b'!meta 0 {"format": "cdxj"}\n')
    for record in map(resource_record, payloads):
        entry = {
            "filename": "é.warc",
            "offset": str(len(archive)),
            "length": str(len(record)),
        }
        index += gzip.compress(f"org,example)/ 2025 {json.dumps(entry)}\n".encode())
        archive += record
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("indexes/index.cdx.gz", index, zipfile.ZIP_DEFLATED)
        package.writestr("archive/é.warc", archive, archive_method)
        package.comment = b"PK\x05\x06" + bytes(40)


def test_round_trip_query_returns_every_page(spark, any_data):
    pages = {
        p["page_id"]: (p["html"] or "").encode()
        for p in read_sorted_rows(any_data, "pages")
    }
    canonical_ids = {payload: page_id for page_id, payload in pages.items()}
    expected = [
        (page_id, len(payload), payload_digest(payload))
        + (
            ("response", None)
            if canonical_ids[payload] == page_id
            else ("revisit", canonical_ids[payload])
        )
        for page_id, payload in pages.items()
    ]
    assert to_multiset(queries.warc_round_trip(spark, any_data)) == to_multiset(
        expected
    )
    assert to_multiset(
        run_duckdb(any_data, queries.WARC_ROUND_TRIP_SQL).fetchall()
    ) == to_multiset(expected)


def test_edge_case_pages_round_trip(frame, tmp_path):
    # The CRLFs and the embedded WARC record are crafted to break a naive parser.
    tricky_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    long_html = prose(1, 600_000)
    pages = [
        (1, "http://a/\r\nWARC-Type: x", tricky_html),
        (2, None, None),
        (3, "http://[é", ""),
    ]
    pages += [(4, "b", "copy"), (4, "b", "copy"), (5, "c", "copy"), (6, "", long_html)]
    pages += [(None, "d", "copy")]
    pages_df = with_conflicting_columns(
        frame(SCHEMAS["pages"], *pages), "key", "sha1", "refers_to"
    )
    rows = collect_sorted(
        warc.read_packages(warc.write_packages(pages_df, f"{tmp_path}/a b")), "page_id"
    )
    assert [
        (row.page_id, row.refers_to, row.payload_bytes, row.payload) for row in rows
    ] == [
        (1, None, len(tricky_html.encode()), tricky_html.encode()),
        (2, 3, 0, None),
        (3, None, 0, b""),
        (4, 5, 4, None),
        (4, 5, 4, None),
        (5, None, 4, b"copy"),
        (6, None, len(long_html.encode()), long_html.encode()),
        (None, 5, 4, None),
    ]
    assert [row.url for row in rows[:2]] == [
        "http://a/%0D%0AWARC-Type:%20x",
        "urn:page:2",
    ]


def test_packages_are_valid_zip_files_of_bounded_size(spark, frame, tmp_path):
    pages_df = frame(
        SCHEMAS["pages"], *((n, f"http://a.example/{n}", "tiny") for n in range(6))
    )
    fetched_at = datetime(2025, 1, 2, tzinfo=UTC)
    settings = {"fetched_at": fetched_at, "min_revisit_bytes": 5, "package_bytes": 500}
    packages = warc.write_packages(
        pages_df.coalesce(1), str(tmp_path), **settings
    ).collect()
    assert [package.records for package in packages] == [2, 2, 2]
    with zipfile.ZipFile(packages[0].path) as package:
        assert package.testzip() is None
        assert (
            gzip.decompress(package.read(warc.WARC_MEMBER)).count(
                b"WARC-Type: response"
            )
            == 2
        )
        assert package.read(warc.INDEX_MEMBER).startswith(
            b"example,a)/0 20250102000000 {"
        )
    (tmp_path / "left-by-a-lost-task.wacz").write_bytes(b"PK")
    assert warc.read_packages(warc.list_packages(spark, str(tmp_path))).count() == 6


@pytest.mark.parametrize("zip64", [False, True])
def test_reads_third_party_package(frame, tmp_path, monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    path = tmp_path / "foreign.wacz"
    payloads = [b"first", b"", bytes(700_000), b"last"]
    write_third_party_package(path, payloads)
    assert (b"PK\x06\x06" in path.read_bytes()) == zip64
    records_df = warc.read_packages(frame("path string", (str(path),)))
    assert [row.payload for row in collect_sorted(records_df, "offset")] == payloads


def test_rejects_deflated_archives_and_corrupt_input(frame, tmp_path):
    write_third_party_package(
        path := tmp_path / "deflated.wacz", [b"text"], zipfile.ZIP_DEFLATED
    )
    with pytest.raises(Exception, match="no stored member"):
        warc.locate_records(frame("path string", (str(path),))).collect()
    for corrupt_zip in (b"", b"PK", path.read_bytes()[:100]):
        with pytest.raises(ValueError, match="ZIP"):
            list(list_members(pa.BufferReader(corrupt_zip)))
    with pytest.raises(ValueError, match="digest"):
        parse_record(resource_record(b"right").replace(b"right", b"wrong"))
    with pytest.raises(ValueError, match="whole"):
        parse_record(resource_record(b"cut off here")[:-9])


def test_output_path_follows_spark_uri_parsing(frame, tmp_path):
    output_dir = tmp_path / "crawl #1 100%41"
    packages_df = warc.write_packages(
        frame(SCHEMAS["pages"], (1, "a", "page")), f"file:{output_dir}"
    )
    assert [row.payload for row in warc.read_packages(packages_df).collect()] == [
        b"page"
    ]
    assert sorted(path.suffix for path in output_dir.iterdir()) == ["", ".wacz"]
    assert warc.to_arrow_uri("s3a://example/a b.wacz") == "s3://example/a%20b.wacz"


def test_empty_table_round_trips(frame, tmp_path):
    packages_df = warc.write_packages(frame(SCHEMAS["pages"]), str(tmp_path))
    assert warc.read_packages(packages_df).collect() == []

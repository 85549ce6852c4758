"""Test lossless round trips through the content-addressed archive and WARC files."""

import gzip
import hashlib
import io

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from tests.helpers import create_df, collect_rows, collect_sorted_tuples
from tests.llm.corpora import in_order, generate_prose, with_conflicting_columns
from trackflow.llm import content_archive
from trackflow.llm.content_archive import ContentArchive
from trackflow.llm.warc import (
    deduplicate_records,
    index_records,
    list_warc_files,
    parse_records,
    read_warc,
    build_response_records,
    write_warc,
)

DUPLICATE_HTML = f"<p>{generate_prose(1, 80)}</p>"
PAGES = [
    *(
        (page_id, f"http://example.org/{page_id}", DUPLICATE_HTML)
        for page_id in range(30, 10, -1)
    ),
    (11, "http://example.org/11", DUPLICATE_HTML),
    (None, "http://example.org/", DUPLICATE_HTML),
    *((page_id, None, "é" * 50) for page_id in (40, 41)),
    *((page_id, "", "x" * 99) for page_id in (42, 43)),
    (44, "http://example.org/a b\r\nWARC-Type: forged", None),
    (45, "http://example.org/ü", ""),
    (46, "http://example.org/", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n😀\x00"),
    (47, "http://example.org/", generate_prose(2, 100_000)),
]

# Synthetic records that mimic the output of a third-party WARC writer.
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nwarc-type:   warcinfo\r\nX-Note: folded\r\n\tline\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n",
    *(
        b"WARC/1.0\r\nWARC-Type: response\r\nContent-Type: application/http\r\nContent-Length: 22\r\n\r\n"
        b"HTTP/1.0 %d OK\r\n\r\n\xff\x00\xfe\r\n\r\n" % status
        for status in (200, 203)
    ),
]


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, "page_id long, url string, html string").repartition(3)
    )


def expected_index() -> list[tuple]:
    rows = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        canonical_id = min(
            page[0] for page in PAGES if page[2] == html and page[0] is not None
        )
        type_and_reference = (
            ("revisit", canonical_id)
            if len(payload) >= 100 and page_id != canonical_id
            else ("response", None)
        )
        rows.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                *type_and_reference,
            )
        )
    return in_order(rows)


def test_archive_deduplicates_payloads_and_round_trips_records(
    spark, tmp_path, either_size
):
    records_df = with_conflicting_columns(
        build_response_records(create_pages_df(spark, PAGES))
    )
    ContentArchive.create(records_df, f"{tmp_path}/store")
    archive = ContentArchive.open(spark, f"{tmp_path}/store")
    assert archive.payloads.count() == len({html or "" for _, _, html in PAGES})
    assert collect_sorted_tuples(
        archive.restore(), "page_id", "header", "payload", "digest"
    ) == collect_sorted_tuples(records_df, "page_id", "header", "payload", "digest")


def test_duplicate_payloads_are_written_as_revisit_records(
    spark, tmp_path, either_size
):
    archive = ContentArchive.create(
        build_response_records(create_pages_df(spark, PAGES)), f"{tmp_path}/store"
    )
    files_df = write_warc(
        deduplicate_records(archive), f"{tmp_path}/warc", file_bytes=2000
    )
    assert (
        collect_sorted_tuples(index_records(read_warc(files_df)).drop("uri"))
        == expected_index()
    )
    warc_bytes = b"".join(
        gzip.open(row["path"]).read() for row in collect_rows(files_df)
    )
    assert (
        warc_bytes.count(DUPLICATE_HTML.encode()) == 2
        and b"\nWARC-Type: forged" not in warc_bytes
    )
    assert sum(row["records"] for row in collect_rows(files_df)) == len(PAGES)


def test_third_party_warc_round_trips_byte_for_byte(spark, tmp_path):
    (tmp_path / "crawl.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    archive = ContentArchive.create(
        read_warc(list_warc_files(spark, f"{tmp_path}/*.warc")), f"{tmp_path}/store"
    )
    assert collect_sorted_tuples(archive.payloads, "payload", "uses") == [
        (b"info", 1),
        (b"\xff\x00\xfe", 2),
    ]
    restored_df = archive.restore().repartition("path").sortWithinPartitions("position")
    [file] = collect_rows(write_warc(restored_df, f"{tmp_path}/again"))
    assert gzip.open(file["path"]).read() == b"".join(THIRD_PARTY_RECORDS)
    assert (
        next(parse_records(io.BytesIO(THIRD_PARTY_RECORDS[0])))[0]["x-note"]
        == "folded line"
    )


@pytest.mark.parametrize(
    ("damaged", "message"),
    [
        (THIRD_PARTY_RECORDS[1][:-8], "cut off"),
        (THIRD_PARTY_RECORDS[1][:20], "cut off"),
        (b"<html>", "Expected a WARC record"),
        (
            THIRD_PARTY_RECORDS[1].replace(
                b"\r\n", b"\r\nWARC-Payload-Digest: sha256:" + b"0" * 64 + b"\r\n", 1
            ),
            "damaged",
        ),
    ],
)
def test_rejects_corrupt_files(damaged, message):
    with pytest.raises(ValueError, match=message):
        list(parse_records(io.BytesIO(damaged)))


def test_digests_are_verified_on_create_and_restore(spark, tmp_path, monkeypatch):
    records_df = build_response_records(create_pages_df(spark, PAGES[20:26]))
    archive = ContentArchive.create(records_df, f"{tmp_path}/store")
    for payloads_df in (
        archive.payloads.limit(1),
        archive.payloads.withColumn("payload", lit(b"other")),
    ):
        with pytest.raises(PySparkException, match="Missing or damaged payload"):
            ContentArchive(
                archive.headers, payloads_df, archive.stored_bytes
            ).restore().collect()
    monkeypatch.setattr(
        content_archive, "payload_digest", lambda payload: lit("always the same")
    )
    with pytest.raises(ValueError, match="digest of their own"):
        ContentArchive.create(records_df, f"{tmp_path}/colliding")


def test_handles_empty_input(spark, tmp_path):
    archive = ContentArchive.create(
        build_response_records(create_pages_df(spark, [])), f"{tmp_path}/store"
    )
    assert (
        index_records(
            read_warc(write_warc(deduplicate_records(archive), f"{tmp_path}/warc"))
        ).count()
        == 0
    )

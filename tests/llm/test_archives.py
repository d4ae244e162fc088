"""Tests for WARC bundle round trips and compatibility with other readers."""

import base64
import hashlib
import io
import random
from datetime import datetime, timezone

import pytest
import zstandard
from pyspark.errors import AnalysisException

from roomtide.llm import queries
from roomtide.llm.archives.seekable import (
    BundleReader,
    BundleWriter,
    CorruptArchiveError,
)
from roomtide.llm.archives.warc import (
    fetch_records,
    read_archive,
    read_index,
    write_archive,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_rows,
    random_text,
    collect_sorted_tuples,
    add_clashing_columns,
)

# Synthetic header injection inputs: a payload and a URL that imitate WARC headers.
FORGED_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
FORGED_URL = "http://example.test/ä b\r\nWARC-Type: revisit"
HTML = [
    *EDGE_CASE_TEXTS,
    FORGED_PAYLOAD,
    random_text(0, 200_000),
    *["hot"] * 100,
    *(random_text(n % 150, 80) for n in range(200)),
]
PAGES = [(n, f"http://example.test/{n}", html) for n, html in enumerate(HTML)]


def make_pages_df(spark, rows):
    return add_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("warc") / "an archive"
    captured_at = datetime(2024, 5, 6, tzinfo=timezone.utc)
    write_archive(
        make_pages_df(spark, PAGES),
        str(folder),
        captured_at=captured_at,
        frame_bytes=4000,
        bundle_bytes=30_000,
    )
    return folder


def test_pages_round_trip_as_response_and_revisit_records(spark, archive):
    first_id_by_payload, expected = {}, []
    for page_id, url, html in PAGES:
        payload = (html or "").encode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        record_fields = (
            ("response", None, payload)
            if original_id == page_id
            else ("revisit", original_id, None)
        )
        expected.append(
            (
                page_id,
                url,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *record_fields,
            )
        )
    columns = (
        "page_id",
        "url",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert collect_sorted_tuples(
        read_archive(spark, str(archive)), *columns
    ) == sort_rows(expected)


def test_bundles_are_valid_zstandard_and_index_covers_every_record(spark, archive):
    index = (
        read_index(spark, str(archive)).orderBy("bundle", "frame", "offset").collect()
    )
    streams = {}
    for entry in index:
        with (archive / "bundles" / entry.bundle).open("rb") as file:
            record = BundleReader(file).frame(entry.frame)[
                entry.offset : entry.offset + entry.length
            ]
        assert (
            record.startswith(b"WARC/1.1\r\n")
            and f"WARC-Record-ID: {entry.record_id}".encode() in record
        )
        streams[entry.bundle] = streams.get(entry.bundle, b"") + record
    assert len(streams) > 3 and max(entry.frame for entry in index) > 3
    for path in (archive / "bundles").iterdir():
        reader = zstandard.ZstdDecompressor().stream_reader(
            path.read_bytes(), read_across_frames=True
        )
        assert reader.read() == streams[path.name]
    lines = b"".join(streams.values()).decode().split("\r\n")
    referenced_ids = {
        line.split(" ")[1] for line in lines if line.startswith("WARC-Refers-To: ")
    }
    assert referenced_ids and referenced_ids <= {entry.record_id for entry in index}
    assert "WARC-Date: 2024-05-06T00:00:00Z" in lines


def test_fetches_records_by_id(spark, archive):
    requested_df = read_archive(spark, str(archive)).filter("page_id % 40 = 12")
    assert collect_sorted_tuples(
        fetch_records(requested_df, str(archive)), "*"
    ) == collect_sorted_tuples(requested_df, "*")


def test_ignores_orphaned_bundle_and_rejects_overwrite(spark, tmp_path):
    rows = [
        (1, None, "same"),
        (1, None, "same"),
        (None, FORGED_URL, "same"),
        (2, "", "x"),
        (3, "u", "x"),
    ]
    write_archive(make_pages_df(spark, rows), str(tmp_path), min_revisit_bytes=2)
    (tmp_path / "bundles" / "orphan.warc.zst").write_bytes(
        next((tmp_path / "bundles").iterdir()).read_bytes()
    )
    records_df = read_archive(spark, str(tmp_path))
    assert collect_sorted_tuples(
        records_df, "page_id", "url", "record_type", "refers_to"
    ) == [
        (1, None, "response", None),
        (1, None, "revisit", 1),
        (2, None, "response", None),
        (3, "u", "response", None),
        (
            None,
            "http://example.test/%C3%A4%20b%0D%0AWARC-Type:%20revisit",
            "revisit",
            1,
        ),
    ]
    assert records_df.select("record_id").distinct().count() == len(rows)
    with pytest.raises(AnalysisException):
        write_archive(make_pages_df(spark, rows), str(tmp_path))


def test_corrupt_or_truncated_bundle_raises():
    writer = BundleWriter(100)
    writer.add(random.Random(0).randbytes(90))
    corrupt_bundle = bytearray(writer.finish())
    corrupt_bundle[40] ^= 1
    with pytest.raises(CorruptArchiveError):
        BundleReader(io.BytesIO(corrupt_bundle)).frame(0)
    with pytest.raises(CorruptArchiveError):
        BundleReader(io.BytesIO(corrupt_bundle[:-1]))


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_archive(make_pages_df(spark, []), str(tmp_path))
    assert read_archive(spark, str(tmp_path)).count() == 0


def test_round_trip_query_returns_every_page(spark, tiny_tables):
    pages_df = queries.read_table(spark, tiny_tables, "pages").selectExpr(
        "page_id", "octet_length(html)"
    )
    assert collect_sorted_tuples(
        queries.warc_round_trip(spark, tiny_tables), "page_id", "payload_bytes"
    ) == collect_sorted_tuples(pages_df, "*")

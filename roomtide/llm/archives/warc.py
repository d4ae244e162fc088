"""WARC archives stored as seekable Zstandard bundles, with an index mapping record ids to frames.

An archive is a directory containing ``bundles/*.warc.zst`` and the Parquet table ``index``. Bundles are
content-addressed and moved to their final name only once fully written. A bundle is part of the archive only if
it is listed in the index, which Spark commits as a whole, so failed or retried tasks cannot add or lose records.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import groupby
from operator import itemgetter

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomtide.llm.archives.records import RECORD_SCHEMA, format_record, parse_record
from roomtide.llm.archives.seekable import BundleReader, BundleWriter
from roomtide.llm.common.frames import map_rows
from roomtide.operators.joins import salted_join, shuffle_join
from roomtide.session import materialize, partitions_for_cores
from roomtide.sources.files import get_qualified_uri

_INDEX_SCHEMA = (
    "record_id string, page_id long, bundle string, frame int, offset long, length long"
)


def _resolve_bundle_dir(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri) + "/bundles")


def _publish(uri: str, content: bytes) -> str:
    bundle_name = f"{hashlib.sha256(content).hexdigest()[:32]}.warc.zst"
    file_system, bundle_dir = _resolve_bundle_dir(uri)
    file_system.create_dir(bundle_dir)
    temp_path = f"{bundle_dir}/.{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(temp_path, compression=None) as file:
        file.write(content)
    file_system.move(temp_path, f"{bundle_dir}/{bundle_name}")
    return bundle_name


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Set ``refers_to`` on pages with a duplicate payload. Grouping by payload shuffles only ids and hashes."""
    keyed = pages.withColumn(
        "key", F.expr("struct(page_id, unhex(sha2(payload, 256)) AS content)")
    )
    keys = materialize(
        keyed.filter(F.length("payload") >= min_revisit_bytes).select("key", "key.*")
    )
    payload_stats = keys.groupBy("content").agg(
        F.expr("min(page_id) AS original"), F.expr("count(*) AS pages")
    )
    originals = salted_join(
        keys, payload_stats.filter("pages > 1"), ["content"], F.xxhash64("page_id")
    )
    return (
        shuffle_join(
            keyed, originals.select("key", "original").distinct(), ["key"], "left"
        )
        .withColumn(
            "copy", F.row_number().over(Window.partitionBy("key").orderBy("url"))
        )
        .withColumn(
            "refers_to", F.expr("if(page_id <=> original AND copy = 1, NULL, original)")
        )
        .select("page_id", "key.content", "copy", "refers_to", "url", "payload")
    )


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    frame_bytes: int = 256 << 10,
    bundle_bytes: int = 128 << 20,
) -> None:
    """Write one record per row to a new archive, failing if the directory already contains one.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest id becomes the
    response and the rest, including duplicate rows, become revisits. Null payloads are written as empty.
    Rows with a null id are archived but never referenced by a revisit. Null or empty URLs read back as null;
    spaces, control characters and non-ASCII characters in URLs are percent-encoded.

    ``frame_bytes`` and ``bundle_bytes`` are uncompressed sizes, and a record larger than ``frame_bytes`` gets
    its own frame. Empty input produces an empty index. Only the id, URL and payload columns are read.
    Executors must be able to access the directory through ``pyarrow.fs``.
    """
    uri = get_qualified_uri(pages.sparkSession, archive_dir)
    warc_date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        while True:
            writer, entries = BundleWriter(frame_bytes), []
            while writer.size < bundle_bytes and (page := next(rows, None)):
                record_id, record = format_record(page, warc_date)
                frame_index, offset = writer.add(record)
                location = {
                    "frame": frame_index,
                    "offset": offset,
                    "length": len(record),
                }
                entries.append(
                    {"record_id": record_id, "page_id": page["page_id"], **location}
                )
            if not entries:
                return
            bundle_name = _publish(uri, writer.finish())
            yield from (entry | {"bundle": bundle_name} for entry in entries)

    projected = pages.select(
        F.col(id_column).cast("long").alias("page_id"),
        F.col(url_column).cast("binary").alias("url"),
        F.coalesce(F.col(payload_column).cast("binary"), F.lit(b"")).alias("payload"),
    )
    map_rows(
        _mark_revisits(projected, min_revisit_bytes), write_partition, _INDEX_SCHEMA
    ).write.parquet(f"{archive_dir}/index")


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each record's ``bundle`` and ``frame``, and its ``offset`` and ``length`` in the uncompressed frame."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{archive_dir}/index")


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read all records from the bundles and verify their digests.

    Revisit records have a null ``payload`` but carry the size and digest of the original.
    """
    uri = get_qualified_uri(spark, archive_dir)

    def read_partition(bundles: Iterator[dict]) -> Iterator[dict]:
        file_system, bundle_dir = _resolve_bundle_dir(uri)
        for row in bundles:
            with file_system.open_input_file(f"{bundle_dir}/{row['bundle']}") as file:
                reader = BundleReader(file)
                for frame in map(reader.frame, range(len(reader))):
                    offset = 0
                    while offset < len(frame):
                        record, offset = parse_record(frame, offset)
                        yield record

    bundles = read_index(spark, archive_dir).select("bundle").distinct()
    return map_rows(
        bundles.repartition(partitions_for_cores(spark), "bundle"),
        read_partition,
        RECORD_SCHEMA,
    )


def fetch_records(
    lookup_keys: DataFrame, archive_dir: str, key_column: str = "record_id"
) -> DataFrame:
    """Look up records by ``record_id`` or ``page_id``, decompressing only the frames that contain them."""
    spark = lookup_keys.sparkSession
    uri = get_qualified_uri(spark, archive_dir)

    def fetch_partition(entries: Iterator[dict]) -> Iterator[dict]:
        file_system, bundle_dir = _resolve_bundle_dir(uri)
        for bundle_name, bundle_entries in groupby(entries, itemgetter("bundle")):
            with file_system.open_input_file(f"{bundle_dir}/{bundle_name}") as file:
                reader = BundleReader(file)
                for frame_index, frame_entries in groupby(
                    bundle_entries, itemgetter("frame")
                ):
                    frame = reader.frame(frame_index)
                    yield from (
                        parse_record(frame, entry["offset"])[0]
                        for entry in frame_entries
                    )

    entries = read_index(spark, archive_dir).join(
        lookup_keys.select(key_column), key_column, "semi"
    )
    return map_rows(
        entries.repartition("bundle").sortWithinPartitions("bundle", "frame"),
        fetch_partition,
        RECORD_SCHEMA,
    )

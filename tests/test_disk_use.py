"""Compressed output matches uncompressed output, and each hotel's rows are shuffled only once."""

import gzip
import re
import zlib

import pytest

from roomtide import session
from roomtide.jobs.interval import run_interval_job
from roomtide.plans.asof import AsOfPlan
from roomtide.queries import asof, interval
from roomtide.sources.tables import Sources
from tests.builders import (
    make_booking,
    day,
    make_hotel,
    make_rate,
    make_inventory,
    make_sources,
)
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("portfolio")
    hotel_ids = ["inn", "lodge"]
    nights = [day(n) for n in range(30)]
    make_sources(
        spark,
        folder,
        hotels=[make_hotel(hotel_id, ["rival"]) for hotel_id in hotel_ids],
        inventories=[
            make_inventory(night, hotel_id)
            for hotel_id in hotel_ids
            for night in nights
        ],
        reservations=[make_booking(hotel_id=hotel_id) for hotel_id in hotel_ids],
        ota_rates=[make_rate(90.0, 20, None, "rival", night) for night in nights],
    )
    return str(folder)


@pytest.fixture(scope="module")
def sources(spark, tables):
    return Sources.from_folder(spark, tables)


@pytest.fixture
def written_plans(spark, monkeypatch, capsys):
    """Capture the physical plan of every table written as one file per hotel."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def capture_plan(lines_df, *args):
        index_df = original_map_in_arrow(lines_df, *args)
        index_df.explain()
        plans.append(capsys.readouterr().out)
        return index_df

    monkeypatch.setattr(dataframe_cls, "mapInArrow", capture_plan)
    return plans


def assert_gzipped_copy(gzip_dir, plain_dir):
    assert not list(gzip_dir.rglob("*.csv"))
    plain = {
        str(path.relative_to(plain_dir)): path.read_bytes()
        for path in plain_dir.rglob("hotel=*/*.csv")
    }
    gzipped = {
        str(path.relative_to(gzip_dir))[:-3]: path.read_bytes()
        for path in gzip_dir.rglob("hotel=*/*.csv.gz")
    }
    assert (
        plain
        and {name: gzip.decompress(content) for name, content in gzipped.items()}
        == plain
    )
    assert sum(map(len, gzipped.values())) < sum(map(len, plain.values())) / 2


def test_checksum_verification_uses_compressed_bytes(spark, tables, tmp_path):
    results = asof.verify_hotel_export_checksums(spark, tables, str(tmp_path)).collect()
    assert len(results) == 6
    for row in results:
        compressed = (tmp_path / row.file_kind / row.file).read_bytes()
        assert (row.state, row.bytes, row.crc32) == (
            "intact",
            len(compressed),
            zlib.crc32(compressed),
        )
        assert gzip.decompress(compressed).startswith(b"hotel_id,")


def test_interval_job_writes_gzip_without_shuffling_text_column(
    spark, tables, sources, tmp_path, written_plans
):
    summary_df = interval.interval_panel_job(spark, tables, f"{tmp_path}/packed")
    assert len(written_plans) == 4 and not any(
        "text#" in plan.partition("Exchange")[2] for plan in written_plans
    )
    assert_same_rows(summary_df, run_interval_job(sources, f"{tmp_path}/plain"))
    assert_gzipped_copy(tmp_path / "packed", tmp_path / "plain")


def test_competitor_export_partitions_scale_with_row_count(
    spark, tables, tmp_path, monkeypatch, written_plans
):
    monkeypatch.setattr(session, "_LINES_PER_TASK", 20)
    num_partitions = max(spark.sparkContext.defaultParallelism, 2 * 30 * 8 // 20)
    assert (
        AsOfPlan(
            Sources.from_folder(spark, tables)
        ).competitors_clipped.rdd.getNumPartitions()
        == num_partitions
    )
    asof.competitor_wide_export(spark, tables, str(tmp_path))
    assert set(
        re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", written_plans[0])
    ) == {str(num_partitions)}

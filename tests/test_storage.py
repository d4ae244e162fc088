"""Tests for source tables, KeyedTable and the shared directory."""

import csv
from collections import Counter
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from roomtide.errors import InputError
from roomtide.session import get_shared_dir
from roomtide.sources.keyed_table import KeyedTable
from roomtide.sources.tables import Sources

# Synthetic IDs that cover edge cases in CSV quoting and directory names.
EDGE_CASE_IDS = [
    "a",
    "A",
    " a ",
    "",
    'b&b, "c"',
    "back\\slash",
    "x/y=z",
    "#1",
    "霧",
    "雲",
    "y" * 400,
]
EDGE_CASE_IDS += ["line\nbreak", "dos\r\nbreak", "mac\rbreak", "..", "null", '""']


def test_missing_source_column_raises_input_error(spark, odd_tables, tmp_path):
    rates_df = Sources.from_folder(spark, odd_tables)["ota_rates"]
    rates_df.drop("price").write.parquet(f"{tmp_path}/ota_rates.parquet")
    with pytest.raises(InputError, match="price"):
        Sources.from_folder(spark, str(tmp_path))["ota_rates"]


def make_keyed_df(spark, values_by_key):
    rows = [(key, date(2025, 7, 1), value) for key, value in values_by_key.items()]
    return spark.createDataFrame(rows, "key int, stay_date date, value int").coalesce(1)


def count_key_value_pairs(df):
    return Counter((row.key, row.value) for row in df.collect())


def test_upserts_and_deletes_survive_compaction(spark, tmp_path):
    table, expected = (
        KeyedTable(spark, str(tmp_path), ["key", "stay_date"], compact_every=2),
        {},
    )
    for changes in [
        {1: 1, 2: 2, None: 3},
        {1: None, None: 4},
        {},
        {1: 5, 2: None, 9: None},
        {2: 6},
    ]:
        table.commit(make_keyed_df(spark, changes), deleted=F.isnull("value"))
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert count_key_value_pairs(table.read()) == Counter(expected.items())
    assert not any(
        path in file
        for path in table.superseded()
        for file in table.read().inputFiles()
    )
    active_dirs = {
        path.parent.name
        for path in tmp_path.glob("0*/*=*")
        if str(path) not in table.superseded()
    }
    assert active_dirs == {"0000000003-snapshot", "0000000004-changes"}


def test_batch_reads_and_compacts_only_affected_partitions(spark, tmp_path):
    def list_partition_files(df):
        return sorted((path.split("=")[-1][:10], path) for path in df.inputFiles())

    table = KeyedTable(spark, str(tmp_path), ["key", "stay_date"], compact_every=2)
    month_df = spark.range(60).selectExpr(
        "id % 2 AS key", "DATE '2025-07-01' + int(id / 2) AS stay_date"
    )
    batch_df = month_df.filter("key = 0 AND day(stay_date) IN (1, 30)")
    affected_dates = ["2025-07-01", "2025-07-30"]
    table.commit(month_df.withColumn("value", F.lit(0)))
    assert [
        stay_date
        for stay_date, _ in list_partition_files(table.read_matching(batch_df))
    ] == affected_dates
    files_before = list_partition_files(table.read())
    for value in (1, 2):
        table.commit(batch_df.withColumn("value", F.lit(value)))
    files_after = list_partition_files(table.read())
    assert files_after[1:-1] == files_before[1:-1] and all(
        "snapshot" in files_after[index][1] for index in (0, -1)
    )
    assert count_key_value_pairs(table.read_matching(batch_df)) == {(0, 2): 2}
    assert count_key_value_pairs(table.read()) == {(0, 2): 2, (0, 0): 28, (1, 0): 30}


def test_commits_are_atomic_and_idempotent(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key", "stay_date"])
    with pytest.raises(InputError):
        table.read()
    table.commit(make_keyed_df(spark, {1: 1}))
    initial_df = table.read()
    with pytest.raises(PySparkException):
        table.commit(
            make_keyed_df(spark, {1: 2, 2: 0}).withColumn(
                "value", F.expr("int(4 / value)")
            )
        )
    assert count_key_value_pairs(table.read()) == {(1, 1): 1}
    assert table.commit(make_keyed_df(spark, {1: 2}), number=1)
    assert not table.commit(make_keyed_df(spark, {1: 3}), number=1)
    assert (count_key_value_pairs(initial_df), count_key_value_pairs(table.read())) == (
        {(1, 1): 1},
        {(1, 2): 1},
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))

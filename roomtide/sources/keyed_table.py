"""A Parquet table that supports upserts and deletes by key."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, StructType

from roomtide.errors import InputError
from roomtide.session import partitions_for_cores
from roomtide.sources import files

FILE_NO = "file_no"

_PARTITION_COLUMN = "stored_night"
_PARTITION_VALUE_EXPR = "coalesce(string(stay_date), 'none')"
# Each stay date partition gets one extra file per this many tasks, so writes scale with the cluster.
_TASKS_PER_FILE = 128
# These types support hash aggregation, which avoids a sort.
_FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType)


def _file_no(keys: Sequence[str], num_tasks: int) -> Column:
    return F.pmod(F.xxhash64(*keys), num_tasks // _TASKS_PER_FILE + 1)


def repartition_by_stay_date(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition to the table's write layout. Grouping by ``keys`` and ``FILE_NO`` then needs no shuffle."""
    num_tasks = partitions_for_cores(df.sparkSession)
    return df.withColumn(FILE_NO, _file_no(keys, num_tasks)).repartition(
        num_tasks, "stay_date", FILE_NO
    )


class KeyedTable:
    """A merge-on-read table partitioned by stay date. Reads return the latest row per key.

    Changed rows are written as numbered commits. A commit becomes visible once its marker file exists,
    so an interrupted write leaves the table unchanged. Its state file lists the commits to read for each
    partition. Only partitions with more than ``compact_every`` commits are compacted. Concurrent writers
    are not supported, and the keys must include ``stay_date``. If ``is_prepartitioned`` is set (stored as
    ``is_dealt``), committed rows must come from ``repartition_by_stay_date`` and are not shuffled again.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_every: int = 16,
        is_prepartitioned: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.compact_every = compact_every
        self.is_dealt = is_prepartitioned
        self._markers = f"{path}/committed"

    def _state(self) -> dict:
        """Load the latest commit's state: the ``schema`` and the commits per partition (``nights``)."""
        commit_names = files.list_names(self.spark, self._markers)
        if not commit_names:
            raise InputError(f"There is no stored table at {self.path}.")
        return json.loads(
            files.read_text(self.spark, f"{self.path}/{commit_names[-1]}/_state.json")
        )

    def _nights_in(self, commit_name: str) -> list[str]:
        entries = files.list_names(self.spark, f"{self.path}/{commit_name}")
        return [
            entry.partition("=")[2]
            for entry in entries
            if entry.startswith(_PARTITION_COLUMN)
        ]

    def _folder(self, commit_name: str, partition: str) -> str:
        return f"{self.path}/{commit_name}/{_PARTITION_COLUMN}={partition}"

    def _scan(self, state: dict, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(state["schema"])).parquet(
            *paths
        )

    def _publish(
        self, df: DataFrame, deleted: Column, number: int, replaces: Sequence[str] = ()
    ) -> None:
        commit_name = f"{number:010d}-{'snapshot' if replaces else 'changes'}"
        df = df.withColumns(
            {"_commit": F.lit(number).cast("long"), "_deleted": deleted}
        )
        output_df = df.withColumn(_PARTITION_COLUMN, F.expr(_PARTITION_VALUE_EXPR))
        num_tasks = partitions_for_cores(self.spark)
        if replaces or not self.is_dealt:
            output_df = output_df.repartition(
                num_tasks, _PARTITION_COLUMN, _file_no(self.keys, num_tasks)
            )
        output_df.write.parquet(
            f"{self.path}/{commit_name}",
            mode="overwrite",
            partitionBy=_PARTITION_COLUMN,
        )
        previous_manifest = self._state()["nights"] if self.last_commit() >= 0 else {}
        manifest = {
            partition: commits
            for partition, commits in previous_manifest.items()
            if partition not in replaces
        }
        manifest |= {
            partition: [*manifest.get(partition, []), commit_name]
            for partition in self._nights_in(commit_name)
        }
        state = {"schema": df.schema.jsonValue(), "nights": manifest}
        files.write_text(
            self.spark, f"{self.path}/{commit_name}/_state.json", json.dumps(state)
        )
        files.write_text(self.spark, f"{self._markers}/{commit_name}", "")

    def _read(
        self, partitions: Iterable[str] | None = None, keys_df: DataFrame | None = None
    ) -> DataFrame:
        state = self._state()
        manifest = (
            state["nights"]
            if partitions is None
            else {p: state["nights"].get(p, []) for p in partitions}
        )
        df = self._scan(
            state,
            [
                self._folder(name, partition)
                for partition in manifest
                for name in manifest[partition]
            ],
        )
        if keys_df is not None:
            join_condition = [
                F.col(f"stored.{key}").eqNullSafe(F.col(f"wanted.{key}"))
                for key in keys_df.columns
            ]
            df = df.alias("stored").join(
                keys_df.alias("wanted"), join_condition, "semi"
            )
        if any(len(commits) > 1 for commits in manifest.values()):
            df = self._latest(df)
        return df.filter("NOT _deleted").drop("_commit", "_deleted")

    def _latest(self, df: DataFrame) -> DataFrame:
        value_fields = [field for field in df.schema if field.name not in self.keys]
        if all(
            isinstance(field.dataType, _FIXED_WIDTH_TYPES) for field in value_fields
        ):
            agg_exprs = (
                F.max_by(field.name, "_commit").alias(field.name)
                for field in value_fields
            )
            return df.groupBy(self.keys).agg(*agg_exprs).select(df.columns)
        latest_first = Window.partitionBy(self.keys).orderBy(F.desc("_commit"))
        return (
            df.withColumn("_age", F.row_number().over(latest_first))
            .filter("_age = 1")
            .drop("_age")
        )

    def last_commit(self) -> int:
        """Return the latest commit number, or -1 if the table has no commits."""
        commit_names = files.list_names(self.spark, self._markers)
        return int(commit_names[-1].partition("-")[0]) if commit_names else -1

    def commit(
        self, df: DataFrame, number: int | None = None, deleted: Column | None = None
    ) -> bool:
        """Upsert ``df``, which must have unique keys. Rows matching ``deleted`` delete their key.

        If ``number`` is not newer than the latest commit, skip the write and return False. This makes
        micro-batch retries idempotent.
        """
        last_number = self.last_commit()
        number = last_number + 1 if number is None else number
        if number <= last_number:
            return False
        self._publish(df, F.lit(False) if deleted is None else deleted, number)
        if to_compact := [
            p
            for p, commits in self._state()["nights"].items()
            if len(commits) > self.compact_every
        ]:
            self._publish(
                self._read(to_compact), F.lit(False), number, replaces=to_compact
            )
        return True

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later commits."""
        return self._read()

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching ``keys_df``, whose columns are table keys including ``stay_date``.

        Only the matching stay date partitions are scanned, and a semi join filters rows before versions are merged.
        """
        return self._read(
            (
                row[0]
                for row in keys_df.selectExpr(_PARTITION_VALUE_EXPR)
                .distinct()
                .collect()
            ),
            keys_df,
        )

    def changes(self, number: int) -> DataFrame:
        """Return the rows upserted or deleted by the given commit."""
        commit_name = f"{number:010d}-changes"
        paths = [
            self._folder(commit_name, partition)
            for partition in self._nights_in(commit_name)
        ]
        return self._scan(self._state(), paths).drop("_commit", "_deleted")

    def superseded(self) -> list[str]:
        """List partition directories of earlier commits that new readers do not need, for retention cleanup."""
        manifest = self._state()["nights"]
        latest_prefix = f"{self.last_commit():010d}"
        commit_names = [
            name
            for name in files.list_names(self.spark, self._markers)
            if name < latest_prefix
        ]
        commit_partitions = (
            (name, p) for name in commit_names for p in self._nights_in(name)
        )
        return [
            self._folder(name, p)
            for name, p in commit_partitions
            if name not in manifest.get(p, [])
        ]

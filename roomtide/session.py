"""Spark session setup and shared storage for intermediate results."""

from __future__ import annotations

import gc
import math
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_STARTUP_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The feeds are highly compressed, so even small files and partitions justify a separate task.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
}
_MAX_CONCURRENT_ACTIONS = 6
_LINES_PER_TASK = 500_000


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, defaulting to one per core in local mode."""
    if _is_local_mode(spark) and spark.conf.get(_SHUFFLE_PARTITIONS, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


def apply_defaults(spark: SparkSession, defaults: dict[str, str]) -> list[str]:
    """Apply ``defaults`` and the shuffle partition count where unset, and return the config keys applied."""
    defaults = defaults | {_SHUFFLE_PARTITIONS: str(get_shuffle_partitions(spark))}
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def build_session(
    master: str | None = None, options: dict[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended options. If ``master`` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("roomtide").config(
        map=_STARTUP_OPTIONS | (options or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark, _SQL_DEFAULTS)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not _is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="roomtide-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, for runs without an output directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_and_drop_shuffles(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, then immediately delete the shuffle files written to compute it."""
    checkpointed_df = materialize(frame)
    frame._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed_df


def release_scratch(spark: SparkSession) -> None:
    """Trigger garbage collection so that Spark cleans up unreferenced shuffle files and checkpoints.

    Spark only detects them during driver GC, which rarely runs on a mostly idle driver.
    """
    gc.collect()
    spark._jvm.System.gc()


class IterationStateStore:
    """Parquet tables that persist a job's state between iterations.

    Unlike checkpointing, writing a table also resets Spark's size estimate, which would otherwise
    be squared on every iteration.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.folder = new_work_dir(spark, label)

    def store(
        self, frame: DataFrame, name: str, compression: str | None = None
    ) -> DataFrame:
        """Overwrite this job's table ``name`` with a DataFrame and read it back."""
        frame.write.parquet(
            f"{self.folder}/{name}", mode="overwrite", compression=compression
        )
        return frame.sparkSession.read.schema(frame.schema).parquet(
            f"{self.folder}/{name}"
        )


def partitions_for_cores(spark: SparkSession, per_core: int = 1) -> int:
    """Return a partition count for work that is compute-heavy relative to its data size.

    Without an explicit count, AQE would coalesce the small partitions and leave most cores idle.
    """
    return max(
        get_shuffle_partitions(spark), per_core * spark.sparkContext.defaultParallelism
    )


def partitions_for_rows(spark: SparkSession, lines: int) -> int:
    """Return a partition count that keeps rows per task bounded as the number of daily rows grows.

    AQE sizes partitions by compressed bytes, but these rows take many times that space when sorted.
    """
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(lines / _LINES_PER_TASK)
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs do not leave cores idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

"""Join strategies for tables that both scale with portfolio size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT_BUCKETS = 16


def shuffle_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join, which can spill to disk and reuses the partitioning of aggregated inputs.

    Without the hint, Spark would estimate input sizes from the compressed source files and
    broadcast tables with array columns that are many times larger than the estimate.
    """
    return left.join(right.hint("merge"), list(keys), how)


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_expr: Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``skewed_df`` (many rows per key) to ``lookup_df`` (few rows per key), salting the keys to reduce skew.

    ``salt_expr`` is an integer expression that varies within a key. The lookup side is replicated
    once per salt bucket; adaptive query execution further splits any partition that is still too large.
    """
    salted_df = skewed_df.withColumn(
        "salt", F.pmod(salt_expr, SALT_BUCKETS).cast("int")
    )
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {SALT_BUCKETS - 1})) AS salt"
    )
    return shuffle_join(salted_df, replicated_df, [*keys, "salt"], how).drop("salt")

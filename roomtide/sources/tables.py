"""Access to the five source tables, independent of the storage backend."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from roomtide.errors import InputError
from roomtide.sources.schemas import COLUMNS


def _table_path(folder: str, table: str) -> str:
    """Return the path of a Parquet table in ``folder``. The table may be a file or a directory."""
    return f"{folder}/{table}.parquet"


def read_parquet(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a Parquet table with its stored schema."""
    try:
        return spark.read.parquet(_table_path(folder, table))
    except AnalysisException as error:
        raise InputError(f"Cannot read table {table} from {folder}.") from error


def write_parquet(df: DataFrame, folder: str, table: str) -> DataFrame:
    """Write a Parquet table to ``folder``, overwriting any table of that name, and read it back."""
    df.write.parquet(_table_path(folder, table), mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(_table_path(folder, table))


def require_columns(df: DataFrame, required_columns: Iterable[str], table: str) -> None:
    """Raise on missing columns, which a reader with an explicit schema would silently fill with nulls."""
    actual_columns = set(df.columns)
    if missing := [name for name in required_columns if name not in actual_columns]:
        raise InputError(f"Table {table} lacks the columns {', '.join(missing)}.")


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select a source table's declared columns and cast them to their declared types.

    Columns that already match are not cast, because casting a VARCHAR blocks predicate pushdown to the database.
    """
    require_columns(df, COLUMNS[table], table)
    actual_types = dict(df.dtypes)
    declared_types = COLUMNS[table].items()
    return df.selectExpr(
        *(
            (
                name
                if actual_types[name] == dtype
                else f"CAST({name} AS {dtype}) AS {name}"
            )
            for name, dtype in declared_types
        )
    )


class Sources:
    """Source tables by name. Tables are opened lazily, so a run accesses only those it needs."""

    def __init__(self, spark: SparkSession, open_table: Callable[[str], DataFrame]):
        self.spark = spark
        self._open_table = open_table
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Sources:
        """Create sources that read each table from ``<folder>/<table>.parquet``."""
        return cls(
            spark,
            lambda table: conform_to_schema(read_parquet(spark, folder, table), table),
        )

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._tables:
            self._tables[table] = self._open_table(table)
        return self._tables[table]

    def replace(self, **overrides: DataFrame) -> Sources:
        """Return a copy of these sources with the given tables overridden."""
        return Sources(
            self.spark,
            lambda table: overrides[table] if table in overrides else self[table],
        )

"""Reading the stored tables and checking their shape before any job runs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.sources import store

# Columns each report job reads, with the Spark type it expects.
REPORT_COLUMNS = [
    ("tournaments_fact", "deck_id", "bigint"),
    ("tournaments_fact", "position", "int"),
    ("tournaments_fact", "date", "date"),
    ("decks_dim", "deck_id", "bigint"),
    ("decks_dim", "deck", "string"),
]


class MissingTableError(FileNotFoundError):
    """A stored table the job needs does not exist."""


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a store folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored Parquet table, failing with its path when it is missing.

    ``root`` is a plain store or a folder of releases, of which the latest
    counts. The scan is lazy apart from Parquet footer discovery; filters and
    column selections applied later are pushed into it by the optimizer.
    """
    path = table_path(root, name)
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if not store.is_missing_path(exc):
            raise
    try:
        return spark.read.parquet(store.released_tables(spark, root).get(name, path))
    except AnalysisException as exc:
        if not store.is_missing_path(exc):
            raise
        raise MissingTableError(f"table {name!r} not found at {path}") from exc


def scan_tables(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Scan several tables; the first missing one stops the job, before any work."""
    return {name: scan_table(spark, root, name) for name in names}


def require_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Raise ``KeyError`` naming the first required column that is absent.

    Checks the schema only, so it runs no Spark job.
    """
    present = set(df.columns)
    for name in names:
        if name not in present:
            raise KeyError(f"required column {name!r} is missing")
    return df


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case column names, leaving values untouched.

    Two names that differ only in case would become ambiguous, so they are
    rejected up front.
    """
    lowered = [c.lower() for c in df.columns]
    if len(set(lowered)) != len(lowered):
        clashes = sorted({c for c in lowered if lowered.count(c) > 1})
        raise ValueError(f"columns collide after lower-casing: {clashes}")
    return df.toDF(*lowered)


def is_empty(df: DataFrame) -> bool:
    """True when the frame has no rows; reads at most one row."""
    return df.isEmpty()


def schema_check(spark: SparkSession, tables: dict[str, DataFrame], required=REPORT_COLUMNS) -> DataFrame:
    """One row per required column: expected type, stored type and whether they agree.

    Column names match ignoring case; extra stored columns are ignored. Types
    use Spark's lower-case simple names (``bigint``, ``int``, ``date``...).
    """
    rows = []
    for table, column, expected in required:
        found = None
        for field in tables[table].schema.fields:
            if field.name.lower() == column.lower():
                found = field.dataType.simpleString()
                break
        rows.append((table, column, expected, found, found == expected))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, expected_type string, found_type string, ok boolean"
    )


def keep_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Project to ``names`` so that the scan reads nothing else."""
    return df.select(*[F.col(n) for n in names])

"""Versioned tables with atomic publication.

A published table lives in ``<root>/data/version=<v>/`` and becomes visible
only when a one-row commit record for ``v`` is appended to ``<root>/_commits``.
Readers take the latest committed version, so a job stopped half-way never
exposes a partial table, and a rerun simply commits a newer version. Commit
records may carry small extra values (a load watermark, say) that must move
together with the data.

Several tables that belong together are published as a ``Release``: each table
is written to a version of its own, and one commit record then names them all.
``podium.sources.tables.scan_table`` reads the tables of the latest release, so
every report job runs on a folder of releases as on a plain store.

Nothing here deletes data: old versions stay until an operator removes them.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = "version string, committed_at timestamp, meta string"


def new_version() -> str:
    """Sortable, unique version name: nanosecond clock plus a random suffix."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def data_path(root: str, version: str) -> str:
    return f"{root.rstrip('/')}/data/version={version}"


def commits_path(root: str) -> str:
    return f"{root.rstrip('/')}/_commits"


def publish(df: DataFrame, root: str, meta: dict | None = None, version: str | None = None) -> str:
    """Write ``df`` as a new version, then commit it. Returns the version."""
    version = version or new_version()
    df.write.mode("overwrite").parquet(data_path(root, version))
    _commit(df.sparkSession, root, version, meta)
    return version


def _commit(spark: SparkSession, root: str, version: str, meta: dict | None) -> None:
    commit = spark.createDataFrame(
        [(version, None, json.dumps(meta or {}, sort_keys=True, default=str))], COMMIT_SCHEMA
    ).withColumn("committed_at", F.current_timestamp())
    commit.coalesce(1).write.mode("append").json(commits_path(root))


def is_missing_path(error: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error)


def latest_commit(spark: SparkSession, root: str, before: str | None = None) -> tuple[str, dict] | None:
    """Version and metadata of the newest commit (older than version ``before``), or None if there is none."""
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).json(commits_path(root))
    except AnalysisException as error:
        if is_missing_path(error):
            return None
        raise
    if before is not None:
        commits = commits.where(F.col("version") < before)
    row = commits.orderBy(F.desc("version")).select("version", "meta").first()
    if row is None:
        return None
    return row["version"], json.loads(row["meta"] or "{}")


def read_current(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame | None:
    """The latest committed version of a published table, or None."""
    found = latest_commit(spark, root)
    if found is None:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(data_path(root, found[0]))


class Release:
    """New contents of several tables of the folder ``root``, which readers see all at once after ``commit``.

    Tables that a release does not touch stay as the release before it left them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.paths = spark, root.rstrip("/"), {}

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the new table ``name``; return it read back, for later steps of the same run."""
        path = data_path(f"{self.root}/{name}", new_version())
        df.write.parquet(path)
        self.paths[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def link(self, name: str, path: str) -> None:
        """Let readers find table ``name`` where it lies, without a copy."""
        self.paths[name] = path

    def commit(self) -> None:
        _commit(self.spark, self.root, new_version(), {"tables": released_tables(self.spark, self.root) | self.paths})


def released_tables(spark: SparkSession, root: str) -> dict[str, str]:
    """Where each table of the latest release in ``root`` lies; nothing without a release."""
    found = latest_commit(spark, root)
    return found[1].get("tables", {}) if found else {}

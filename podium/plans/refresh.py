"""Incremental refresh of the published performance report.

Each run reads only the results loaded since the previous successful run and
folds them into a saved state: per deck id, the number of results, top-4
finishes, and first and last date. Those totals merge by addition and min/max,
so the report over everything loaded so far is the state joined to the
*current* registry, grouped by name and classified as usual.

Exactly-once bookkeeping. The state covers the rows loaded strictly before a
watermark ``W``. A run reads rows with ``loaded_at >= W``, finds their latest
load time ``W'``, adds the rows before ``W'`` to the state and commits the new
state together with ``W'``. Rows loaded exactly at ``W'`` are added to the
report but not to the state, because more rows with that same load time may
still arrive; the next run reads them again from ``W'`` on. The state and its
watermark are committed as one versioned table (``podium.sources.store``), so a
run stopped at any point leaves the previous commit in force and the rerun
neither skips nor double-counts a row.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.operators import stats as S
from podium.session import work_dir
from podium.sources import store
from podium.sources.tables import scan_table

STATE_SCHEMA = "deck_id bigint, _n bigint, _k bigint, _first date, _last date"
# Bumped whenever STATE_SCHEMA or the commit metadata change, so that a new
# layout never reads state written by an older one.
STATE_VERSION = 1


def _merge(parts: list[DataFrame]) -> DataFrame:
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part)
    return merged.groupBy("deck_id").agg(
        F.sum("_n").cast("long").alias("_n"),
        F.sum("_k").cast("long").alias("_k"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
    )


def _totals(rows: DataFrame) -> DataFrame:
    t = S.per_key_totals(rows)
    return t.select(
        F.col("deck_id").cast("long"), F.col("_n").cast("long"), F.col("_k").cast("long"),
        F.col("_first").cast("date"), F.col("_last").cast("date"),
    )


def refresh_report(
    fact: DataFrame, dim: DataFrame, state_root: str, report_root: str | None = None
) -> DataFrame:
    """Run one incremental refresh; return (and optionally publish) the current report."""
    spark = fact.sparkSession
    stamp_type = fact.schema["loaded_at"].dataType
    last = store.latest_commit(spark, state_root)
    if last is None:
        watermark = None
        state = spark.createDataFrame([], STATE_SCHEMA)
    else:
        version, meta = last
        watermark = meta.get("watermark")
        state = spark.read.schema(STATE_SCHEMA).parquet(store.data_path(state_root, version))

    pending = fact if watermark is None else fact.where(F.col("loaded_at") >= F.lit(watermark).cast(stamp_type))
    newest = pending.agg(F.max("loaded_at").cast("string")).first()[0]
    if newest is None:
        settled_state, boundary = state, None
        newest = watermark
    else:
        mark = F.lit(newest).cast(stamp_type)
        settled_state = _merge([state, _totals(pending.where(F.col("loaded_at") < mark))])
        boundary = _totals(pending.where(F.col("loaded_at") == mark))
    version = store.publish(settled_state, state_root, meta={"watermark": newest})
    committed = spark.read.schema(STATE_SCHEMA).parquet(store.data_path(state_root, version))

    # Rows without a load time have no place before or after the watermark, so each run counts them afresh.
    undated = _totals(fact.where(F.col("loaded_at").isNull()))
    current = _merge([committed, undated] if boundary is None else [committed, boundary, undated])
    stats = S.materialize(S.finish_stats(S.name_totals(current, dim)))
    report = S.report_order(S.classify(stats)).select(*S.REPORT_COLUMNS)
    if report_root is not None:
        report_version = store.publish(report, report_root, meta={"watermark": newest})
        return spark.read.parquet(store.data_path(report_root, report_version))
    return report


def incremental_report_refresh(spark: SparkSession, root: str) -> DataFrame:
    """One incremental run over the store's results.

    State and progress live under the shared folder, keyed by the store path,
    so they persist between calls and across application restarts.
    """
    key = hashlib.sha1(root.encode("utf-8")).hexdigest()[:12]
    base = work_dir(spark, "incremental_report", f"state-v{STATE_VERSION}", key)
    fact = scan_table(spark, root, "tournaments_fact")
    dim = scan_table(spark, root, "decks_dim")
    return refresh_report(fact, dim, f"{base}/state", f"{base}/performance_report")

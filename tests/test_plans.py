"""Physical plans: pruned scans, pushed filters, partial aggregation, no Python in the report path."""

from __future__ import annotations

import re
from datetime import datetime

import pyarrow as pa

from podium import session
from podium.plans import cube, flows, ingest
from podium.plans import quality as Q
from podium.plans import reports as R
from podium.sources.store import Release


def _plan(spark, df, view: str) -> str:
    df.createOrReplaceTempView(view)
    return spark.sql(f"EXPLAIN FORMATTED SELECT * FROM {view}").first()[0]


def test_report_reads_three_fact_columns_and_aggregates_before_the_join(spark, sf001):
    plan = _plan(spark, R.conversion_stats(spark, sf001), "plan_stats")
    assert "ReadSchema: struct<deck_id:bigint,position:int,date:date>" in plan
    assert "PushedFilters: [IsNotNull(deck_id)]" in plan
    assert "partial_count" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_trailing_window_bounds_reach_the_scan(spark, sf001):
    fact = spark.read.parquet(f"{sf001}/tournaments_fact.parquet")
    plan = _plan(spark, R.trailing_rows(fact).select("deck_id", "date"), "plan_window")
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert any("GreaterThan(date" in p and "LessThanOrEqual(date" in p for p in pushed), pushed


def test_audit_scans_are_column_pruned(spark, sf001):
    plan = _plan(spark, Q.orphan_results(spark, sf001), "plan_orphans")
    assert "ReadSchema: struct<deck_id:bigint,date:date,loaded_at:timestamp_ntz>" in plan
    assert "ReadSchema: struct<deck_id:bigint>" in plan


def test_cube_does_not_multiply_results_before_they_travel(spark, sf001):
    plan = _plan(spark, cube.color_conversion_cube(spark, sf001), "plan_cube")
    assert "Expand" not in plan, plan


def test_flows_bring_the_results_of_a_player_together_once(spark, sf001):
    plan = _plan(spark, flows.deck_switch_flows(spark, sf001), "plan_flows")
    assert len(re.findall(r"Arguments: hashpartitioning\([^)]*player", plan)) == 1, plan


def test_compaction_takes_more_tasks_for_more_results(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    day = datetime(2024, 5, 5)
    fact = spark.createDataFrame(
        [(deck, 1, day.date(), deck % 7, "A", 1, 0, 0, day) for deck in range(4000)],
        "deck_id long, position int, date date, tournament_id long, player string, wins int, losses int, draws int, loaded_at timestamp",
    )
    compacted = ingest.compact_results(fact, Release(spark, str(tmp_path)))
    files = compacted.groupBy("_metadata.file_path").count().collect()
    assert sum(f["count"] for f in files) == 4000
    assert max(f["count"] for f in files) < 200

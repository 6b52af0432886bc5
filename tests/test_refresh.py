"""Incremental report refresh: equal to the batch report after every run."""

from __future__ import annotations

from pyspark.sql import functions as F

from comparing import diff, same_rows
from podium.operators import stats as S
from podium.plans.refresh import refresh_report
from podium.sources import store


def _report(fact, dim):
    return [tuple(r) for r in S.performance_report(fact, dim).collect()]


def test_runs_over_growing_loads_match_batch_report(spark, sf001, tmp_path):
    fact = spark.read.parquet(f"{sf001}/tournaments_fact.parquet")
    dim = spark.read.parquet(f"{sf001}/decks_dim.parquet")
    # A load time shared by several rows, split across two runs: the rows that
    # arrive later carry the same loaded_at as rows already processed.
    shared = (
        fact.groupBy("loaded_at").count().where(F.col("count") >= 4)
        .orderBy("loaded_at").select("loaded_at").collect()
    )
    cut = shared[len(shared) // 2]["loaded_at"]
    numbered = fact.withColumn("_i", F.monotonically_increasing_id()).cache()
    at_cut = numbered.where(F.col("loaded_at") == F.lit(cut).cast(fact.schema["loaded_at"].dataType))
    half = at_cut.orderBy("_i").limit(int(at_cut.count() // 2)).select("_i")
    first = numbered.where(F.col("loaded_at") < F.lit(cut).cast(fact.schema["loaded_at"].dataType)).unionByName(
        numbered.join(half, on="_i", how="left_semi")
    ).drop("_i")
    second = numbered.where(F.col("loaded_at") <= F.lit(cut).cast(fact.schema["loaded_at"].dataType)).drop("_i")
    state, out = str(tmp_path / "state"), str(tmp_path / "report")

    r1 = [tuple(r) for r in refresh_report(first, dim, state, out).collect()]
    assert same_rows(r1, _report(first, dim)), diff(r1, _report(first, dim))
    r2 = [tuple(r) for r in refresh_report(second, dim, state, out).collect()]
    assert same_rows(r2, _report(second, dim)), diff(r2, _report(second, dim))

    # A run that stopped after writing its state but before committing it.
    store.data_path(state, "99999999999999999999-stopped")
    S.per_key_totals(fact).write.parquet(store.data_path(state, "99999999999999999999-stopped"))

    r3 = [tuple(r) for r in refresh_report(fact, dim, state, out).collect()]
    full = _report(fact, dim)
    assert same_rows(r3, full), diff(r3, full)
    r4 = [tuple(r) for r in refresh_report(fact, dim, state, out).collect()]
    assert same_rows(r4, full)
    published = store.read_current(spark, out)
    assert same_rows([tuple(r) for r in published.collect()], full)


def test_rows_without_load_time_count_once_in_every_run(spark, sf0001, tmp_path):
    fact = spark.read.parquet(f"{sf0001}/tournaments_fact.parquet")
    fact = fact.withColumn("loaded_at", F.when(F.col("position") != 3, F.col("loaded_at")))
    dim = spark.read.parquet(f"{sf0001}/decks_dim.parquet")
    for _ in range(2):
        actual = [tuple(r) for r in refresh_report(fact, dim, str(tmp_path / "state")).collect()]
        assert same_rows(actual, _report(fact, dim))

"""The report on small hand-made tables: golden rows, rounding and edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from podium.functions.columns import conversion_rate, conversion_rate_f32
from podium.operators import points as PT
from podium.operators import stats as S
from podium.sources.tables import MissingTableError, lowercase_columns, scan_table

FACT_SCHEMA = "deck_id bigint, position int, date date"
DIM_SCHEMA = "deck_id bigint, deck string"

# Made-up decks: each listed position is one result; the i-th result of an id
# is dated 2024-01-i, except the first date of id 4 and all dates of id 8.
POSITIONS = {
    1: [1, 2, 3, 4, 5, 8], 2: [0, 2, 9], 3: [1, 5, 6, 7], 4: [3, None, None], 5: [4, 4, 5, 5],
    6: [1, 1], 7: [4, 9, 10], 8: [5, 6, 7], 11: [1], 12: [1], 13: [9], 14: [9], 99: [1, 1], None: [1, 1],
}
NAMES = {1: "Alpha", 2: "Beta", 3: "Gamma", 4: "Delta", 5: "Edge", 6: "ALPHA", 7: "Gamma", 8: None,
         9: "Unused", 11: "Solo1", 12: "Solo2", 13: "Solo3", 14: "Solo4"}


def _date(deck_id, i):
    if deck_id == 8 or (deck_id == 4 and i == 1):
        return None
    return dt.date(2024, 1, i)


@pytest.fixture(scope="module")
def golden(spark):
    facts = [(k, p, _date(k, i)) for k, ps in POSITIONS.items() for i, p in enumerate(ps, start=1)]
    fact = spark.createDataFrame(facts, FACT_SCHEMA)
    dim = spark.createDataFrame(list(NAMES.items()), DIM_SCHEMA)
    return fact, dim


def d(day):
    return dt.date(2024, 1, day)


GOLDEN_REPORT = [
    ("gamma", 7, 2, 28.57, d(1), d(4), "QUERIDINHOS DOS FÃS"),
    ("alpha", 6, 4, 66.67, d(1), d(6), "TOPPERS"),
    ("edge", 4, 2, 50.0, d(1), d(4), "TOPPERS"),
    ("beta", 3, 2, 66.67, d(1), d(3), "HIDDEN GEMS"),
    ("delta", 3, 1, 33.33, d(2), d(3), "CRINGES"),
    (None, 3, 0, 0.0, None, None, "CRINGES"),
    ("alpha", 2, 2, 100.0, d(1), d(2), "HIDDEN GEMS"),
]


def test_golden_report_in_order(spark, golden):
    fact, dim = golden
    assert [tuple(r) for r in S.performance_report(fact, dim).collect()] == GOLDEN_REPORT


def test_golden_thresholds_and_marker_sizes(spark, golden):
    fact, dim = golden
    assert [tuple(r) for r in PT.quadrant_thresholds(S.name_stats(fact, dim)).collect()] == [(50.0, 4.0)]
    report = S.performance_report(fact, dim)
    sizes = sorted((r["marker_size"] for r in PT.scatter_points(report).collect()), reverse=True)
    assert sizes == [21, 18, 12, 9, 9, 9, 6]


def test_category_summary_lists_all_four(spark, golden):
    fact, dim = golden
    got = [tuple(r) for r in PT.category_summary(S.performance_report(fact, dim)).collect()]
    assert got == [("TOPPERS", 1, 2, 10, 6), ("HIDDEN GEMS", 2, 2, 5, 4),
                   ("QUERIDINHOS DOS FÃS", 3, 1, 7, 2), ("CRINGES", 4, 2, 6, 1)]


@pytest.mark.parametrize(
    "k,n,exact,single",
    [(1, 3, 33.33, 33.33), (2, 3, 66.67, 66.67), (1, 32, 3.13, 3.13), (21, 160, 13.13, 13.12),
     (23, 160, 14.38, 14.38), (4999, 9999, 49.99, 49.99), (5000, 10001, 50.0, 49.99)],
)
def test_rounding_modes(spark, k, n, exact, single):
    import numpy as np

    row = spark.createDataFrame([(k, n)], "k long, n long").select(
        conversion_rate("k", "n").alias("e"), conversion_rate_f32("k", "n").alias("f")
    ).first()
    assert row["e"] == exact
    assert np.float32(row["f"]) == np.float32(single)


def test_fan_out_of_a_repeated_registry_id(spark):
    fact = spark.createDataFrame([(11, 1, d(1))], FACT_SCHEMA)
    dim = spark.createDataFrame([(11, "Solo1"), (11, "Solo1")], DIM_SCHEMA)
    got = [tuple(r) for r in S.performance_report(fact, dim).collect()]
    assert got == [("solo1", 2, 2, 100.0, d(1), d(1), "TOPPERS")]


def test_ties_are_ordered_by_stored_name(spark):
    fact = spark.createDataFrame([(1, 1, d(1)), (1, 9, d(2)), (2, 1, d(1)), (2, 9, d(2))], FACT_SCHEMA)
    dim = spark.createDataFrame([(1, "b"), (2, "a")], DIM_SCHEMA)
    assert [r["label"] for r in S.performance_report(fact, dim).collect()] == ["a", "b"]


@pytest.mark.parametrize("ids", [[], [11, 12, 13, 14]])
def test_empty_report_keeps_its_schema(spark, golden, ids):
    fact, dim = golden
    some = fact.where(F.col("deck_id").isin(ids)) if ids else fact.limit(0)
    report = S.performance_report(some, dim)
    assert report.columns == S.REPORT_COLUMNS and report.count() == 0
    assert [tuple(r) for r in PT.quadrant_thresholds(S.name_stats(some, dim)).collect()] == [(50.0, None)]


def test_points_need_five_columns_but_not_the_dates(spark, golden):
    fact, dim = golden
    report = S.performance_report(fact, dim)
    with pytest.raises(KeyError, match="top_count"):
        PT.scatter_points(report.drop("top_count"))
    assert PT.scatter_points(report.drop("first_seen", "last_seen")).count() == 7


def test_unknown_category_is_not_plotted(spark, golden):
    fact, dim = golden
    report = S.performance_report(fact, dim).withColumn(
        "category", F.when(F.col("label") == "edge", F.lit("OTHER")).otherwise(F.col("category"))
    )
    assert "edge" not in {r["label"] for r in PT.scatter_points(report).collect()}


def test_hover_text_shows_label_count_rate_and_top_finishes(spark, golden):
    fact, dim = golden
    points = {r["label"]: r["hover_text"] for r in PT.scatter_points(S.performance_report(fact, dim)).collect()}
    assert "edge" in points["edge"] and "4" in points["edge"] and "50.00%" in points["edge"]
    assert points[None].startswith(" | ")
    assert "0.00%" in points[None]


def test_lowercase_columns_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "A int, b int")
    assert lowercase_columns(df).columns == ["a", "b"]
    with pytest.raises(ValueError):
        lowercase_columns(spark.createDataFrame([(1, 2)], "`A` int, `a` int"))


def test_missing_table_names_its_path(spark, tmp_path):
    with pytest.raises(MissingTableError, match=str(tmp_path)):
        scan_table(spark, str(tmp_path), "tournaments_fact")


def test_report_plan_reads_only_needed_columns_and_stays_in_the_jvm(spark, sf001):
    fact = spark.read.parquet(f"{sf001}/tournaments_fact.parquet")
    dim = spark.read.parquet(f"{sf001}/decks_dim.parquet")
    S.name_stats(fact, dim).createOrReplaceTempView("report_stats")
    plan = spark.sql("EXPLAIN FORMATTED SELECT * FROM report_stats").first()[0]
    assert "ReadSchema: struct<deck_id:bigint,position:int,date:date>" in plan
    assert "ReadSchema: struct<deck_id:bigint,deck:string>" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_names_as_of_event_day(spark):
    from podium.operators.registry import names_as_of

    ts = dt.datetime
    # Made-up registry and change log: deck 1 renamed on 2024-01-10 (two changes
    # at the same instant, the larger change id wins), deck 2 deleted at the
    # first instant of 2024-01-06, deck 3 never changed and registered twice.
    registry = spark.createDataFrame([(1, "Old"), (2, "Gone"), (3, "Same"), (3, "Same")], DIM_SCHEMA)
    changes = spark.createDataFrame(
        [(10, 1, "New?", "update", ts(2024, 1, 10, 12)), (11, 1, "New", " UPDATE ", ts(2024, 1, 10, 12)),
         (12, 2, None, "delete", ts(2024, 1, 6, 0))],
        "change_id long, deck_id long, deck string, op string, changed_at timestamp",
    )
    keys = spark.createDataFrame(
        [(1, d(9), 1), (1, d(10), 2), (2, d(5), 3), (2, d(6), 4), (3, d(1), 5)],
        "deck_id long, date date, n int",
    )
    got = sorted(tuple(r) for r in names_as_of(keys, registry, changes).select("deck_id", "date", "n", "deck").collect())
    assert got == [(1, d(9), 1, "Old"), (1, d(10), 2, "New"), (2, d(5), 3, "Gone"),
                   (3, d(1), 5, "Same"), (3, d(1), 5, "Same")]

"""The report's building blocks, each on the full tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from comparing import diff, duck, same_rows
from podium.plans import building_blocks as B
from podium.plans import reports as R

CASES = [
    (B.scan_tables, B.SCAN_TABLES_SQL),
    (B.project_columns, B.PROJECT_COLUMNS_SQL),
    (B.threshold_predicates, B.THRESHOLD_PREDICATES_SQL),
    (B.top_n_count, B.TOP_N_COUNT_SQL),
    (B.first_last_seen, B.FIRST_LAST_SEEN_SQL),
    (B.min_support, B.MIN_SUPPORT_SQL),
    (B.mean_appearances, B.MEAN_APPEARANCES_SQL),
    (B.lower_label, B.LOWER_LABEL_SQL),
    (B.conversion_rate, B.CONVERSION_RATE_SQL),
    (B.format_rate, B.FORMAT_RATE_SQL),
    (B.report_sink, R.PERFORMANCE_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    root = f"{data_root}/{folder}"
    actual = [tuple(r) for r in job(spark, root).collect()]
    expected = duck(root, sql)
    assert same_rows(actual, expected), diff(actual, expected)


def test_classification_blocks_agree_with_the_report(spark, sf001):
    report = {(r["label"], r["appearances"], r["top_rate"]): r["category"]
              for r in R.performance_report(spark, sf001).collect()}
    case = B.quadrant_case(spark, sf001).collect()
    assert {(r["label"], r["appearances"], r["top_rate"]): r["category"] for r in case} == report
    flags = B.above_mean_flag(spark, sf001).collect()
    assert all(r["popular"] == (r["appearances"] >= r["mean_appearances"]) for r in flags)
    toppers = B.category_filter(spark, sf001).collect()
    assert toppers and {r["category"] for r in toppers} == {"TOPPERS"}
    styles = B.category_style_lookup(spark, sf001).collect()
    assert len(styles) == R.performance_report(spark, sf001).count()


def test_shape_blocks(spark, sf001):
    assert B.lowercase_columns(spark, sf001).columns == R.performance_report(spark, sf001).columns
    assert B.require_columns(spark, sf001).columns == ["label", "appearances", "top_rate", "category", "top_count"]
    assert {tuple(r) for r in B.empty_guard(spark, sf001).collect()} == {
        ("tournaments_fact", False), ("decks_dim", False), ("performance_report", False)
    }
    joined = B.fact_dim_join(spark, sf001)
    assert joined.count() == R.enriched_results(spark, sf001).count()
    sizes = B.marker_size(spark, sf001).where(F.col("marker_size") != F.col("appearances") * 3).count()
    assert sizes == 0
    shared = B.shared_stats(spark, sf001).select("mean_appearances").distinct().collect()
    assert len(shared) == 1
    hover = B.hover_text(spark, sf001).where(F.col("hover_text").isNull()).count()
    assert hover == 0


def test_single_precision_rate_differs_only_in_the_last_digit(spark, sf001):
    exact = {r["deck"]: r["top_rate"] for r in B.conversion_rate(spark, sf001).collect()}
    single = {r["deck"]: r["top_rate"] for r in B.conversion_rate_f32(spark, sf001).collect()}
    assert exact.keys() == single.keys()
    assert all(abs(exact[k] - single[k]) <= 0.0100001 for k in exact)

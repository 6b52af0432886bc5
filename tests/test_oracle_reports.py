"""Report jobs compared row for row with their reference SQL on DuckDB."""

from __future__ import annotations

import pytest

from comparing import diff, duck, same_rows
from podium.plans import reports as R

CASES = [
    (R.performance_report, R.PERFORMANCE_REPORT_SQL),
    (R.conversion_stats, R.CONVERSION_STATS_SQL),
    (R.performance_report_float32, R.PERFORMANCE_REPORT_FLOAT32_SQL),
    (R.quadrant_thresholds, R.QUADRANT_THRESHOLDS_SQL),
    (R.category_summary, R.CATEGORY_SUMMARY_SQL),
    (R.enriched_results, R.ENRICHED_RESULTS_SQL),
    (R.deck_appearances, R.DECK_APPEARANCES_SQL),
    (R.monthly_performance_report, R.MONTHLY_PERFORMANCE_REPORT_SQL),
    (R.yearly_performance_report, R.YEARLY_PERFORMANCE_REPORT_SQL),
    (R.trailing_window_report, R.TRAILING_WINDOW_REPORT_SQL),
    (R.country_performance_report, R.COUNTRY_PERFORMANCE_REPORT_SQL),
    (R.cut_aware_report, R.CUT_AWARE_REPORT_SQL),
    (R.player_performance_report, R.PLAYER_PERFORMANCE_REPORT_SQL),
    (R.player_deck_report, R.PLAYER_DECK_REPORT_SQL),
    (R.quadrant_transitions, R.QUADRANT_TRANSITIONS_SQL),
    (R.top_decks_by_rate, R.TOP_DECKS_BY_RATE_SQL),
    (R.point_in_time_report, R.POINT_IN_TIME_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    actual = [tuple(r) for r in job(spark, sf001).collect()]
    expected = duck(sf001, sql)
    assert same_rows(actual, expected), diff(actual, expected)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    actual = [tuple(r) for r in job(spark, odd).collect()]
    expected = duck(odd, sql)
    assert same_rows(actual, expected), diff(actual, expected)

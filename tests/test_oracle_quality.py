"""Metagame and data-quality jobs compared with their reference SQL on DuckDB."""

from __future__ import annotations

import pytest

from comparing import diff, duck, same_rows
from podium.plans import metagame as M
from podium.plans import quality as Q

CASES = [
    (M.monthly_meta_share, M.MONTHLY_META_SHARE_SQL),
    (M.new_decks_per_month, M.NEW_DECKS_PER_MONTH_SQL),
    (M.top_decks_by_appearances, M.TOP_DECKS_BY_APPEARANCES_SQL),
    (M.top4_composition, M.TOP4_COMPOSITION_SQL),
    (M.deck_match_records, M.DECK_MATCH_RECORDS_SQL),
    (M.deck_activity_months, M.DECK_ACTIVITY_MONTHS_SQL),
    (M.field_size_conversion, M.FIELD_SIZE_CONVERSION_SQL),
    (Q.fact_quality_audit, Q.FACT_QUALITY_AUDIT_SQL),
    (Q.orphan_results, Q.ORPHAN_RESULTS_SQL),
    (Q.duplicate_result_rows, Q.DUPLICATE_RESULT_ROWS_SQL),
    (Q.duplicate_deck_ids, Q.DUPLICATE_DECK_IDS_SQL),
    (Q.label_collisions, Q.LABEL_COLLISIONS_SQL),
    (Q.unused_decks, Q.UNUSED_DECKS_SQL),
    (Q.standings_reconciliation, Q.STANDINGS_RECONCILIATION_SQL),
    (Q.late_loaded_results, Q.LATE_LOADED_RESULTS_SQL),
    (Q.position_anomalies, Q.POSITION_ANOMALIES_SQL),
    (Q.event_load_status, Q.EVENT_LOAD_STATUS_SQL),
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

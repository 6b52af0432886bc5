"""Approximate statistics checked against exact answers within their stated bounds."""

from __future__ import annotations

import pytest

from comparing import diff, duck, same_rows
from podium.plans import approx as A

EXACT_PLAYERS_SQL = """
SELECT lower(d.deck) AS label, count(*) AS appearances, count(DISTINCT f.player) AS players
FROM tournaments_fact f JOIN decks_dim d ON f.deck_id = d.deck_id GROUP BY 1
"""

EXACT_MONTHLY_SQL = """
SELECT date_trunc('month', date)::DATE AS month, count(*) AS results,
       count(DISTINCT lower(trim(player))) AS players
FROM tournaments_fact WHERE date IS NOT NULL AND player IS NOT NULL AND trim(player) <> '' GROUP BY 1
"""


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_distinct_players_within_bounds(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    got = {r["label"]: (r["appearances"], r["players_estimate"])
           for r in A.approx_distinct_players_per_deck(spark, root).collect()}
    exact = {label: (n, p) for label, n, p in duck(root, EXACT_PLAYERS_SQL)}
    assert got.keys() == exact.keys()
    for label, (n, players) in exact.items():
        g_n, est = got[label]
        assert g_n == n
        if players <= 100:
            assert est == players, label
        else:
            assert abs(est - players) <= 0.05 * players, (label, est, players)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_monthly_active_players_within_bounds(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    got = {r["month"]: (r["results"], r["players_estimate"])
           for r in A.approx_monthly_active_players(spark, root).collect()}
    exact = {m: (n, p) for m, n, p in duck(root, EXACT_MONTHLY_SQL)}
    assert got.keys() == exact.keys()
    for month, (n, players) in exact.items():
        assert got[month][0] == n
        assert abs(got[month][1] - players) <= 0.05 * players, (month, got[month], players)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_position_quantiles_are_exact_ranks(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    actual = [tuple(r) for r in A.approx_position_quantiles(spark, root).collect()]
    expected = duck(root, A.APPROX_POSITION_QUANTILES_SQL)
    assert same_rows(actual, expected), diff(actual, expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters_match_exact_shares(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    actual = [tuple(r) for r in A.approx_heavy_hitter_decks(spark, root).collect()]
    expected = duck(root, A.APPROX_HEAVY_HITTER_DECKS_SQL)
    assert same_rows(actual, expected), diff(actual, expected)

"""Conversion cube, deck flows and standings corrections against SQL and plain Python."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict

import pytest

import brute
from comparing import diff, duck, same_rows
from podium.plans import corrections, cube, flows

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


def _rows(df):
    return [tuple(r) for r in df.collect()]


@FOLDERS
def test_cube_matches_sql_and_adds_up(spark, data_root, folder):
    actual = _rows(cube.color_conversion_cube(spark, f"{data_root}/{folder}"))
    expected = duck(f"{data_root}/{folder}", cube.COLOR_CONVERSION_CUBE_SQL)
    assert same_rows(actual, expected), diff(actual, expected)
    totals = Counter()
    for row in actual:
        totals[row[:3]] += row[6]
    assert len(totals) == 8 and len(set(totals.values())) == 1


@FOLDERS
def test_flows_match_sql_and_shares_add_up(spark, data_root, folder):
    actual = _rows(flows.deck_switch_flows(spark, f"{data_root}/{folder}"))
    expected = duck(f"{data_root}/{folder}", flows.DECK_SWITCH_FLOWS_SQL)
    assert same_rows(actual, expected), diff(actual, expected)
    shares = defaultdict(float)
    for from_label, _, _, _, share in actual:
        shares[from_label] += share
    assert all(math.isclose(s, 1) for s in shares.values())


def plain_corrections(feed):
    revisions = {}
    for m in sorted(feed, key=lambda m: m["message_id"]):
        if brute.fault(m["payload"]) is None:
            revisions.setdefault(m["tournament_id"], {}).setdefault(m["revision"], m["payload"])
    found = []
    for event, payloads in revisions.items():
        before = None
        for revision in sorted(payloads):
            ranks = defaultdict(list)
            for e in json.loads(payloads[revision])["standings"]:
                if isinstance(e, dict) and isinstance(e.get("player"), str):
                    ranks[e["player"]].append(brute.typed(e.get("rank"), "int"))
            now = {p: min((r for r in all_ranks if r is not None), default=None) for p, all_ranks in ranks.items()}
            for p in (before or {}).keys() | now.keys() if before is not None else ():
                change = "added" if p not in before else "dropped" if p not in now else "moved"
                if change != "moved" or before[p] != now[p]:
                    found.append((event, revision, p, change, before.get(p), now.get(p)))
            before = now
    return found

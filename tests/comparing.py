"""Runs reference SQL on the stored tables and compares rows."""

from __future__ import annotations

import os
from collections import Counter

import duckdb

TABLES = ["tournaments_fact", "decks_dim", "tournaments", "standings_feed", "deck_changes"]


def duck(root: str, sql: str) -> list[tuple]:
    """Run SQL on DuckDB with each stored table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def normalise(value, digits: int = 6):
    if isinstance(value, float):
        return round(value, digits)
    if isinstance(value, list):
        return tuple(normalise(v, digits) for v in value)
    return value


def same_rows(actual, expected, digits: int = 6) -> bool:
    a = Counter(tuple(normalise(v, digits) for v in row) for row in actual)
    b = Counter(tuple(normalise(v, digits) for v in row) for row in expected)
    return a == b


def diff(actual, expected, digits: int = 6, n: int = 5):
    a = Counter(tuple(normalise(v, digits) for v in row) for row in actual)
    b = Counter(tuple(normalise(v, digits) for v in row) for row in expected)
    return list((a - b).items())[:n], list((b - a).items())[:n]

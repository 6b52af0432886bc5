"""Plain-Python versions of the feed and registry jobs, for comparison in tests."""

from __future__ import annotations

import datetime as dt
import json
import re
import unicodedata

import duckdb


def rows(root: str, table: str) -> list[dict]:
    rel = duckdb.sql(f"SELECT * FROM read_parquet('{root}/{table}.parquet')")
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()]


def fault(payload):
    if payload is None:
        return "null_payload"
    try:
        value = json.loads(payload)
    except ValueError:
        return "invalid_json"
    if not isinstance(value, dict):
        return "invalid_json"
    if not isinstance(value.get("standings"), list):
        return "missing_standings"
    return None


def typed(value, kind):
    if kind == "int":
        return value if isinstance(value, int) and not isinstance(value, bool) else None
    return value if isinstance(value, str) else None


def payload_date(value):
    if isinstance(value, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
        try:
            return dt.date.fromisoformat(value)
        except ValueError:
            return None
    return None


FIELDS = [("rank", "int"), ("player", "str"), ("deck_id", "int"), ("deck", "str"),
          ("wins", "int"), ("losses", "int"), ("draws", "int")]


def parse_standings(feed: list[dict]) -> list[tuple]:
    out = []
    for m in feed:
        if fault(m["payload"]) is not None:
            continue
        v = json.loads(m["payload"])
        d = payload_date(v.get("date"))
        for i, e in enumerate(v["standings"], start=1):
            e = e if isinstance(e, dict) else {}
            out.append((m["message_id"], i, m["tournament_id"], m["revision"], m["received_at"], d,
                        *[typed(e.get(k), kind) for k, kind in FIELDS]))
    return out


def chosen_messages(feed: list[dict]) -> dict:
    best = {}
    for m in feed:
        if fault(m["payload"]) is not None:
            continue
        key = (m["revision"], -m["message_id"])
        t = m["tournament_id"]
        if t not in best or key > best[t][0]:
            best[t] = (key, m)
    return {t: m for t, (_, m) in best.items()}


def latest_revision(feed: list[dict]) -> list[tuple]:
    out = []
    good = [m for m in feed if fault(m["payload"]) is None]
    for t, m in chosen_messages(feed).items():
        same = [g for g in good if g["tournament_id"] == t]
        out.append((t, m["message_id"], m["revision"], m["received_at"],
                    len(json.loads(m["payload"])["standings"]),
                    sum(1 for g in same if g["revision"] == m["revision"]),
                    len({g["revision"] for g in same})))
    return out


def refreshed_fact(fact: list[dict], feed: list[dict]) -> list[tuple]:
    chosen = chosen_messages(feed)
    out = [tuple(r.values()) for r in fact if r["tournament_id"] not in chosen]
    for t, m in chosen.items():
        v = json.loads(m["payload"])
        d = payload_date(v.get("date"))
        for e in v["standings"]:
            e = e if isinstance(e, dict) else {}
            out.append((typed(e.get("deck_id"), "int"), typed(e.get("rank"), "int"), d, t,
                        typed(e.get("player"), "str"), typed(e.get("wins"), "int"),
                        typed(e.get("losses"), "int"), typed(e.get("draws"), "int"), m["received_at"]))
    return out


def canonical(name):
    if name is None:
        return None
    return unicodedata.normalize("NFC", name).strip().lower()


def name_components(registry: list[dict]) -> list[tuple]:
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb, key=str)] = min(ra, rb, key=str)

    ids = {r["deck_id"] for r in registry}
    for i in ids:
        find(("id", i))
    for r in registry:
        c = canonical(r["deck"])
        if c:
            union(("id", r["deck_id"]), ("name", c))
    comps = {}
    for node in list(parent):
        comps.setdefault(find(node), []).append(node)
    out = []
    for members in comps.values():
        member_ids = sorted(n[1] for n in members if n[0] == "id")
        if not member_ids:
            continue
        names = sum(1 for n in members if n[0] == "name")
        for i in member_ids:
            out.append((i, member_ids[0], len(member_ids), names))
    return out


def bradley_terry(pairs: list[tuple], tolerance: float = 1e-12) -> dict:
    """Plain numpy fit: pairs are (a, b, a_above, b_above); returns {entity: (rating, comparisons, wins)}.

    Uses the same likelihood (one win and one loss against a pseudo-entity of
    strength 1 each) and iterates Newman's update with an exact rescale.
    """
    import numpy as np

    names = sorted({p[0] for p in pairs if p[2] + p[3] > 0} | {p[1] for p in pairs if p[2] + p[3] > 0})
    idx = {n: k for k, n in enumerate(names)}
    ii, jj, wij, wji = [], [], [], []
    for a, b, aa, bb in pairs:
        if aa + bb == 0:
            continue
        ii += [idx[a], idx[b]]
        jj += [idx[b], idx[a]]
        wij += [aa, bb]
        wji += [bb, aa]
    ii, jj = np.array(ii), np.array(jj)
    wij, wji = np.array(wij, float), np.array(wji, float)
    size = len(names)
    s = np.ones(size)
    while True:
        num = np.bincount(ii, wij * s[jj] / (s[ii] + s[jj]), size) + 1 / (s + 1)
        den = np.bincount(ii, wji / (s[ii] + s[jj]), size) + 1 / (s + 1)
        new = num / den
        u = 0.0
        for _ in range(100):
            x = np.exp(u) * new
            step = np.sum((1 - x) / (1 + x)) / np.sum(-2 * x / (1 + x) ** 2)
            u -= step
            if abs(step) < 1e-15:
                break
        new = new * np.exp(u)
        moved = np.max(np.abs(np.log(new / s)))
        s = new
        if moved < tolerance:
            break
    comparisons = np.bincount(ii, wij + wji, size)
    wins = np.bincount(ii, wij, size)
    return {n: (float(np.log(s[k])), int(comparisons[k]), int(wins[k])) for n, k in idx.items()}

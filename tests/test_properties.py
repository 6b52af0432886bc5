"""Property tests: the report on random small tables equals a plain-Python report."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from podium.operators import stats as S

# Made-up deck names, with case, space and accent variants and a null.
NAMES = ["Alpha", "ALPHA", "alpha ", "Beta", "Gamma", "Ämber", "Ämber", None]
fact_rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(1, 8)),
        st.one_of(st.none(), st.integers(-1, 12)),
        st.one_of(st.none(), st.dates(dt.date(2020, 1, 1), dt.date(2020, 12, 31))),
    ),
    max_size=40,
)
dim_rows = st.lists(st.tuples(st.integers(1, 9), st.sampled_from(NAMES)), max_size=12)


def plain_report(facts, dims):
    groups = defaultdict(list)
    for deck_id, position, date in facts:
        for dim_id, name in dims:
            if deck_id is not None and deck_id == dim_id:
                groups[name].append((position, date))
    stats = []
    for name, rows in groups.items():
        n = len(rows)
        if n < 2:
            continue
        k = sum(1 for p, _ in rows if p is not None and p <= 4)
        rate = float(int(Fraction(10000 * k, n) + Fraction(1, 2))) / 100
        dates = [x for _, x in rows if x is not None]
        stats.append((name, n, k, rate, min(dates) if dates else None, max(dates) if dates else None))
    if not stats:
        return []
    mean = Fraction(sum(s[1] for s in stats), len(stats))
    out = []
    for name, n, k, rate, first, last in stats:
        high, popular = rate >= 50, n >= mean
        category = ("TOPPERS" if high and popular else "HIDDEN GEMS" if high
                    else "QUERIDINHOS DOS FÃS" if popular else "CRINGES")
        out.append((name.lower() if name is not None else None, n, k, rate, first, last, category))
    return sorted(out, key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(facts=fact_rows, dims=dim_rows)
def test_report_equals_plain_python(spark, facts, dims):
    fact = spark.createDataFrame(facts, "deck_id bigint, position int, date date")
    dim = spark.createDataFrame(dims, "deck_id bigint, deck string")
    got = [tuple(r) for r in S.performance_report(fact, dim).collect()]
    assert sorted(got, key=repr) == plain_report(facts, dims)
    for label, n, k, rate, *_ in got:
        assert 0 <= k <= n and 0 <= rate <= 100
    if got:
        mean = sum(r[1] for r in got) / len(got)
        assert any(r[1] >= mean for r in got)
    # Partitioning does not change the answer.
    again = [tuple(r) for r in S.performance_report(fact.repartition(3), dim.repartition(2)).collect()]
    assert sorted(again, key=repr) == sorted(got, key=repr)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(facts=fact_rows, dims=dim_rows)
def test_a_one_off_deck_changes_nothing(spark, facts, dims):
    fact = spark.createDataFrame(facts, "deck_id bigint, position int, date date")
    dim = spark.createDataFrame(dims, "deck_id bigint, deck string")
    base = sorted((tuple(r) for r in S.performance_report(fact, dim).collect()), key=repr)
    extra_fact = fact.unionByName(spark.createDataFrame([(100, 1, dt.date(2020, 5, 5))], fact.schema))
    extra_dim = dim.unionByName(spark.createDataFrame([(100, "Once Only")], dim.schema))
    more = sorted((tuple(r) for r in S.performance_report(extra_fact, extra_dim).collect()), key=repr)
    assert more == base

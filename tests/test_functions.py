"""Column functions and the top-k operator against brute-force versions."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from podium.functions.columns import conversion_rate, conversion_rate_f32
from podium.operators.ranking import top_k_with_ties


def _half_up_hundredths(k: int, n: int) -> float:
    return int(Fraction(10000 * k, n) + Fraction(1, 2)) / 100


def _single_precision(k: int, n: int) -> np.float32:
    q = np.float32(k) / np.float32(n)
    p = np.float32(q * np.float32(100))
    scaled = float(p) * 100
    rounded = np.floor(abs(scaled) + 0.5) * np.sign(scaled)
    return np.float32(rounded / 100)


def test_rates_for_every_pair_up_to_300(spark):
    pairs = spark.range(1, 301).select(
        F.col("id").alias("n"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("id"))).alias("k")
    )
    rows = pairs.select("k", "n", conversion_rate("k", "n").alias("e"), conversion_rate_f32("k", "n").alias("f")).collect()
    assert len(rows) == sum(n + 1 for n in range(1, 301))
    for r in rows:
        assert r["e"] == _half_up_hundredths(r["k"], r["n"]), (r["k"], r["n"])
        assert np.float32(r["f"]) == _single_precision(r["k"], r["n"]), (r["k"], r["n"])


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(values=st.lists(st.integers(0, 6), max_size=25), k=st.integers(1, 6))
def test_top_k_with_ties_matches_plain_ranks(spark, values, k):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    got = sorted((r["id"], r["rank"]) for r in top_k_with_ties(df, "v", k).collect())
    expected = []
    for i, v in enumerate(values):
        rank = 1 + sum(1 for w in values if w > v)
        if rank <= k:
            expected.append((i, rank))
    assert got == sorted(expected)


def test_labels_are_lower_cased_per_character(spark):
    from podium.functions.columns import canonical_name, lower_label

    names = spark.createDataFrame([("ΑΣ",), ("İ",), (" ",), (None,)], "name string")
    rows = names.select(lower_label("name"), canonical_name("name")).collect()
    assert [r[0] for r in rows] == ["ας".replace("ς", "σ"), "i", " ", None]
    assert [r[1] for r in rows][2:] == ["", None]

"""Who finished above whom: pairwise outcomes within events.

Results are first reduced to one record per (event, entity)
holding the entity's positions in that event as a sorted histogram of
(position, rows). Entities then meet pairwise inside each event — the pair
table has one row per pair of *distinct entities present in an event*, not per
pair of results, so a deck that fills half of an event still contributes one
record to it. For each meeting, the number of result pairs where one side
finished above the other is read off the two histograms with higher-order
functions, and pairs are summed over events with a partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.session import deal_rows


def event_profiles(counts: DataFrame, entity: str, segments: list[str] | None = None) -> DataFrame:
    """Per (segments, event, entity): total rows and the sorted (position, rows) histogram.

    ``counts`` holds ``tournament_id, <entity>, position, _rows`` (plus any
    segment columns) — result rows already reduced to counts per (event,
    entity, position).
    """
    keys = [*(segments or []), "tournament_id", entity]
    per_place = counts.groupBy(*keys, "position").agg(F.sum("_rows").alias("c"))
    return per_place.groupBy(*keys).agg(
        F.sum("c").alias("rows"),
        F.array_sort(F.collect_list(F.struct("position", "c"))).alias("places"),
    )


def _pairs_where(left: str, right: str, relation: str) -> F.Column:
    """Result pairs (x in left, y in right) with ``y.position <relation> x.position``."""
    return F.expr(
        f"aggregate({left}, 0L, (acc, x) -> acc + x.c * "
        f"aggregate({right}, 0L, (s, y) -> s + IF(y.position {relation} x.position, y.c, 0L)))"
    )


def pair_outcomes(counts: DataFrame, entity: str, rows: int, segments: list[str] | None = None) -> DataFrame:
    """Per (segments, entity pair a < b): meetings, a above, b above, level.

    ``counts`` (see ``event_profiles``) must cover only results with a
    non-null event, position and entity. ``rows`` says about how many results
    there are: events are dealt over tasks by it, so that each task sums up
    the pairs of a limited number of results.
    """
    segments = list(segments or [])
    profiles = event_profiles(deal_rows(counts, rows, *segments, "tournament_id"), entity, segments)
    a = profiles.select(*segments, "tournament_id", F.col(entity).alias("a"), F.col("rows").alias("a_rows"),
                        F.col("places").alias("a_places"))
    b = profiles.select(*segments, "tournament_id", F.col(entity).alias("b"), F.col("rows").alias("b_rows"),
                        F.col("places").alias("b_places"))
    met = a.join(b, on=[*segments, "tournament_id"]).where(F.col("a") < F.col("b"))
    per_event = met.select(
        *segments, "a", "b",
        (F.col("a_rows") * F.col("b_rows")).alias("meetings"),
        _pairs_where("a_places", "b_places", ">").alias("a_above"),
        _pairs_where("a_places", "b_places", "=").alias("level"),
    )
    return per_event.groupBy(*segments, "a", "b").agg(
        F.sum("meetings").alias("meetings"),
        F.sum("a_above").alias("a_above"),
        F.sum(F.col("meetings") - F.col("a_above") - F.col("level")).alias("b_above"),
        F.sum("level").alias("level"),
    )

"""Conversion statistics over ranked results in a star schema.

The report asks, per entity name: how many results (appearances), how many of
them are top finishes, the rate between the two, and the first and last date.
The fact table is joined to a dimension on an id, and the statistics are
grouped by the dimension's name.

Plan shape (the part that matters at scale): the fact is first aggregated per
``(segments, id)`` — a hash aggregate with a map-side partial step — so the
shuffle carries one partial row per id per task instead of every result, and a
hot id (one deck holding a tenth of all rows) costs nothing extra. Counts, min
and max all merge, so joining the per-id totals to the dimension and summing
per name gives exactly the row-level answer, including the fan-out of a
dimension id registered twice (each copy adds the id's totals once more).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.session import checkpoint_root
from podium.functions.columns import (
    DEFAULT_MIN_COUNT,
    DEFAULT_RATE_THRESHOLD,
    DEFAULT_TOP_N,
    col_of,
    conversion_rate,
    conversion_rate_f32,
    lower_label,
    quadrant,
)

STATS_COLUMNS = ["label", "appearances", "top_count", "top_rate", "first_seen", "last_seen"]
REPORT_COLUMNS = [*STATS_COLUMNS, "category"]

# Internal column names; the group key keeps the stored name so that rows that
# share a label stay apart and ties can be ordered repeatably.
NAME = "_name"
MEAN = "_mean"


def enrich(fact: DataFrame, dim: DataFrame, key: str = "deck_id", name_col: str = "deck") -> DataFrame:
    """Inner equi-join of results to the registry, carrying the registry name.

    Null and unmatched ids drop; an id registered k times yields k rows per
    result; repeated results stay repeated. Spark picks broadcast-hash or
    sort-merge from the runtime size of the registry, and adaptive execution
    splits the partition of a hot id if it sort-merges.
    """
    return fact.join(dim.select(key, name_col), on=key, how="inner")


def per_key_totals(
    fact: DataFrame,
    key: str = "deck_id",
    position_col: str = "position",
    date_col: str = "date",
    top_n: int = DEFAULT_TOP_N,
    segments: Sequence[str] = (),
    is_top: Column | None = None,
) -> DataFrame:
    """Partial totals per (segments, id): rows, top finishes, first and last date."""
    top = is_top if is_top is not None else col_of(position_col) <= F.lit(top_n)
    return (
        fact.where(F.col(key).isNotNull())
        .groupBy(*segments, key)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.count_if(top).alias("_k"),
            F.min(date_col).alias("_first"),
            F.max(date_col).alias("_last"),
        )
    )


def name_totals(
    totals: DataFrame,
    dim: DataFrame,
    key: str = "deck_id",
    name: Column | str = "deck",
    segments: Sequence[str] = (),
) -> DataFrame:
    """Join per-id totals to the registry and merge them per (segments, name)."""
    names = dim.select(F.col(key), col_of(name).alias(NAME))
    return (
        totals.join(names, on=key, how="inner")
        .groupBy(*segments, NAME)
        .agg(
            F.sum("_n").alias("appearances"),
            F.sum("_k").alias("top_count"),
            F.min("_first").alias("first_seen"),
            F.max("_last").alias("last_seen"),
        )
    )


def finish_stats(
    grouped: DataFrame,
    min_count: int = DEFAULT_MIN_COUNT,
    rate_mode: str = "exact",
    label: Column | None = None,
    segments: Sequence[str] = (),
) -> DataFrame:
    """Apply minimum support, then add the label and the rounded rate."""
    rate = (
        conversion_rate(F.col("top_count"), F.col("appearances"))
        if rate_mode == "exact"
        else conversion_rate_f32(F.col("top_count"), F.col("appearances"))
    )
    return grouped.where(F.col("appearances") >= F.lit(min_count)).select(
        *segments,
        NAME,
        (label if label is not None else lower_label(NAME)).alias("label"),
        "appearances",
        "top_count",
        rate.alias("top_rate"),
        "first_seen",
        "last_seen",
    )


def name_stats(
    fact: DataFrame,
    dim: DataFrame,
    key: str = "deck_id",
    name: Column | str = "deck",
    position_col: str = "position",
    date_col: str = "date",
    top_n: int = DEFAULT_TOP_N,
    min_count: int = DEFAULT_MIN_COUNT,
    rate_mode: str = "exact",
    segments: Sequence[str] = (),
    is_top: Column | None = None,
    label: Column | None = None,
) -> DataFrame:
    """Per (segments, stored name) statistics with the internal name column kept."""
    totals = per_key_totals(fact, key, position_col, date_col, top_n, segments, is_top)
    grouped = name_totals(totals, dim, key, name, segments)
    return finish_stats(grouped, min_count, rate_mode, label, segments)


def classify(
    stats: DataFrame,
    rate_threshold: float = DEFAULT_RATE_THRESHOLD,
    segments: Sequence[str] = (),
) -> DataFrame:
    """Add the quadrant of each row, using the unrounded mean count of its segment.

    The mean is an aggregate of the statistics themselves (one row per
    segment): a scalar subquery without segments, and a join on the segment
    keys (null-safe; sized by adaptive execution) with them.
    The statistics are read twice, so pass materialised statistics (see
    ``materialize``) to avoid computing them from the fact twice.
    """
    if not segments:
        with_mean = stats.withColumn(MEAN, stats.agg(F.avg("appearances")).scalar())
    else:
        means = stats.groupBy(*segments).agg(F.avg("appearances").alias(MEAN))
        s, m = stats.alias("s"), means.alias("m")
        cond = [F.col(f"s.{c}").eqNullSafe(F.col(f"m.{c}")) for c in segments]
        with_mean = s.join(m, on=cond, how="inner").select("s.*", F.col(f"m.{MEAN}"))
    return with_mean.withColumn(
        "category", quadrant("top_rate", "appearances", MEAN, rate_threshold)
    ).drop(MEAN)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it back.

    Used for small intermediate results that a plan reads more than once. The
    reliable checkpoint also cuts lineage, so a lost executor never forces a
    rescan of the fact table.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def report_order(report: DataFrame, segments: Sequence[str] = ()) -> DataFrame:
    """Sort by count, then rate, both descending; the stored name breaks ties."""
    keys = [F.asc_nulls_first(s) for s in segments]
    keys += [F.desc("appearances"), F.desc("top_rate")]
    if NAME in report.columns:
        keys.append(F.asc_nulls_first(NAME))
    return report.orderBy(*keys)


def performance_report(
    fact: DataFrame,
    dim: DataFrame,
    key: str = "deck_id",
    name: Column | str = "deck",
    position_col: str = "position",
    date_col: str = "date",
    top_n: int = DEFAULT_TOP_N,
    min_count: int = DEFAULT_MIN_COUNT,
    rate_threshold: float = DEFAULT_RATE_THRESHOLD,
    rate_mode: str = "exact",
    segments: Sequence[str] = (),
    is_top: Column | None = None,
    label: Column | None = None,
    ordered: bool = True,
    materialized: bool = True,
) -> DataFrame:
    """Classified, sorted statistics: the seven report columns after ``segments``.

    With ``materialized`` (the default) the per-name statistics are computed
    once and checkpointed, so the fact table is scanned once although the
    statistics feed both the rows and their mean.
    """
    stats = name_stats(
        fact, dim, key, name, position_col, date_col, top_n, min_count, rate_mode, segments, is_top, label
    )
    if materialized:
        stats = materialize(stats)
    report = classify(stats, rate_threshold, segments)
    if ordered:
        report = report_order(report, segments)
    return report.select(*segments, *REPORT_COLUMNS)

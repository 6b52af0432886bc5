"""Report jobs: the classified conversion report and its variants.

Each public function takes a session and a store folder holding the Parquet
tables, and returns a lazy DataFrame. The ``*_SQL`` constants state what a
job returns in plain SQL over the same tables (they run on DuckDB as well);
the tests compare the jobs with them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.columns import (
    HIDDEN_GEMS,
    canonical_name,
    lower_label,
    month_start,
    trimmed_identity,
    wilson_bounds,
)
from podium.operators import stats as S
from podium.operators.points import (
    category_rows,
    category_summary as summarize_categories,
    quadrant_thresholds as thresholds_of,
    scatter_points as points_of,
)
from podium.operators.ranking import top_k_with_ties
from podium.session import ship_library
from podium.sources.tables import scan_table

FACT = "tournaments_fact"
DIM = "decks_dim"
EVENTS = "tournaments"


def _fact_dim(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return scan_table(spark, root, FACT), scan_table(spark, root, DIM)


# --- the report -------------------------------------------------------------

PERFORMANCE_REPORT_SQL = """
WITH stats AS (
  SELECT d.deck AS name, lower(d.deck) AS label, count(*) AS appearances,
         count(*) FILTER (WHERE f.position <= 4) AS top_count,
         min(f.date) AS first_seen, max(f.date) AS last_seen
  FROM tournaments_fact f JOIN decks_dim d ON f.deck_id = d.deck_id
  GROUP BY d.deck HAVING count(*) >= 2
), rated AS (
  SELECT *, CAST((20000 * top_count + appearances) // (2 * appearances) AS DOUBLE) / 100 AS top_rate
  FROM stats
), m AS (SELECT avg(appearances) AS mean FROM rated)
SELECT label, appearances, top_count, top_rate, first_seen, last_seen,
  CASE WHEN top_rate >= 50 AND appearances >= m.mean THEN 'TOPPERS'
       WHEN top_rate >= 50 THEN 'HIDDEN GEMS'
       WHEN appearances >= m.mean THEN 'QUERIDINHOS DOS FÃS'
       ELSE 'CRINGES' END AS category
FROM rated, m
ORDER BY appearances DESC, top_rate DESC
"""


def performance_report(spark: SparkSession, root: str) -> DataFrame:
    """Per stored deck name: appearances, top-4 finishes and rate, date range, quadrant."""
    fact, dim = _fact_dim(spark, root)
    return S.performance_report(fact, dim)


CONVERSION_STATS_SQL = """
SELECT lower(d.deck) AS label, count(*) AS appearances,
       count(*) FILTER (WHERE f.position <= 4) AS top_count,
       CAST((20000 * count(*) FILTER (WHERE f.position <= 4) + count(*)) // (2 * count(*)) AS DOUBLE) / 100
         AS top_rate,
       min(f.date) AS first_seen, max(f.date) AS last_seen
FROM tournaments_fact f JOIN decks_dim d ON f.deck_id = d.deck_id
GROUP BY d.deck HAVING count(*) >= 2
"""


def conversion_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per stored deck name statistics before classification (groups of two or more)."""
    fact, dim = _fact_dim(spark, root)
    return S.name_stats(fact, dim).select(*S.STATS_COLUMNS)


PERFORMANCE_REPORT_FLOAT32_SQL = """
WITH stats AS (
  SELECT lower(d.deck) AS label, count(*) AS appearances,
         count(*) FILTER (WHERE f.position <= 4) AS top_count,
         min(f.date) AS first_seen, max(f.date) AS last_seen
  FROM tournaments_fact f JOIN decks_dim d ON f.deck_id = d.deck_id
  GROUP BY d.deck HAVING count(*) >= 2
), rated AS (
  SELECT *, CAST(round(CAST(CAST(CAST(CAST(top_count AS FLOAT) / CAST(appearances AS FLOAT) AS FLOAT)
                   * CAST(100 AS FLOAT) AS FLOAT) AS DOUBLE) * 100) / 100 AS FLOAT) AS top_rate
  FROM stats
), m AS (SELECT avg(appearances) AS mean FROM rated)
SELECT label, appearances, top_count, top_rate, first_seen, last_seen,
  CASE WHEN top_rate >= 50 AND appearances >= m.mean THEN 'TOPPERS'
       WHEN top_rate >= 50 THEN 'HIDDEN GEMS'
       WHEN appearances >= m.mean THEN 'QUERIDINHOS DOS FÃS'
       ELSE 'CRINGES' END AS category
FROM rated, m
ORDER BY appearances DESC, top_rate DESC
"""


def performance_report_float32(spark: SparkSession, root: str) -> DataFrame:
    """The report with the rate computed through single-precision steps."""
    fact, dim = _fact_dim(spark, root)
    return S.performance_report(fact, dim, rate_mode="float32")


QUADRANT_THRESHOLDS_SQL = """
SELECT 50.0::DOUBLE AS rate_threshold, avg(appearances)::DOUBLE AS mean_appearances FROM (
  SELECT count(*) AS appearances
  FROM tournaments_fact f JOIN decks_dim d ON f.deck_id = d.deck_id
  GROUP BY d.deck HAVING count(*) >= 2)
"""


def quadrant_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """The two guide lines: rate threshold 50 and the mean appearances of the report."""
    fact, dim = _fact_dim(spark, root)
    return thresholds_of(S.name_stats(fact, dim))


def scatter_points(spark: SparkSession, root: str) -> DataFrame:
    """Bubble-chart points of the report: series, colour, x, y, size and tooltip.

    Point order carries no meaning, so the report's global sort is skipped.
    """
    fact, dim = _fact_dim(spark, root)
    return points_of(S.performance_report(fact, dim, ordered=False))


def category_members(spark: SparkSession, root: str, category: str = HIDDEN_GEMS) -> DataFrame:
    """The report rows of one quadrant, in report order."""
    return category_rows(performance_report(spark, root), category)


CATEGORY_SUMMARY_SQL = """
WITH r AS ({report}),
styles(category, series_order) AS (VALUES ('TOPPERS', 1), ('HIDDEN GEMS', 2),
                                          ('QUERIDINHOS DOS FÃS', 3), ('CRINGES', 4))
SELECT s.category, s.series_order, count(r.category) AS decks,
       coalesce(sum(r.appearances), 0)::BIGINT AS appearances,
       coalesce(sum(r.top_count), 0)::BIGINT AS top_count
FROM styles s LEFT JOIN r ON r.category = s.category
GROUP BY s.category, s.series_order
""".replace("{report}", PERFORMANCE_REPORT_SQL.replace("ORDER BY appearances DESC, top_rate DESC", ""))


def category_summary(spark: SparkSession, root: str) -> DataFrame:
    """Number of report rows, appearances and top-4 finishes per quadrant."""
    fact, dim = _fact_dim(spark, root)
    return summarize_categories(S.performance_report(fact, dim, ordered=False))


# --- building blocks of every per-deck analysis ------------------------------

ENRICHED_RESULTS_SQL = """
SELECT f.deck_id, f.position, f.date, f.tournament_id, f.player, f.loaded_at, d.deck
FROM tournaments_fact f JOIN decks_dim d ON f.deck_id = d.deck_id
"""


def enriched_results(spark: SparkSession, root: str) -> DataFrame:
    """Each stored result with the registry name of its deck (inner join on deck_id)."""
    fact, dim = _fact_dim(spark, root)
    return S.enrich(fact, dim).select("deck_id", "position", "date", "tournament_id", "player", "loaded_at", "deck")


DECK_APPEARANCES_SQL = """
SELECT d.deck, count(*) AS appearances
FROM tournaments_fact f JOIN decks_dim d ON f.deck_id = d.deck_id
GROUP BY d.deck
"""


def deck_appearances(spark: SparkSession, root: str) -> DataFrame:
    """Joined results per stored deck name, with no minimum support."""
    fact, dim = _fact_dim(spark, root)
    totals = S.per_key_totals(fact)
    return S.name_totals(totals, dim).select(F.col(S.NAME).alias("deck"), "appearances")


# --- segmented reports -------------------------------------------------------

MONTHLY_PERFORMANCE_REPORT_SQL = """
WITH stats AS (
  SELECT date_trunc('month', f.date)::DATE AS month, d.deck AS name, lower(d.deck) AS label,
         count(*) AS appearances, count(*) FILTER (WHERE f.position <= 4) AS top_count,
         min(f.date) AS first_seen, max(f.date) AS last_seen
  FROM tournaments_fact f JOIN decks_dim d ON f.deck_id = d.deck_id
  WHERE f.date IS NOT NULL
  GROUP BY 1, d.deck HAVING count(*) >= 2
), rated AS (
  SELECT *, CAST((20000 * top_count + appearances) // (2 * appearances) AS DOUBLE) / 100 AS top_rate,
         avg(appearances) OVER (PARTITION BY month) AS mean
  FROM stats
)
SELECT month, label, appearances, top_count, top_rate, first_seen, last_seen,
  CASE WHEN top_rate >= 50 AND appearances >= mean THEN 'TOPPERS'
       WHEN top_rate >= 50 THEN 'HIDDEN GEMS'
       WHEN appearances >= mean THEN 'QUERIDINHOS DOS FÃS'
       ELSE 'CRINGES' END AS category
FROM rated
"""


def segmented_report(fact: DataFrame, dim: DataFrame, segment: str, segment_expr) -> DataFrame:
    """The report computed separately within each value of a fact-side segment."""
    keyed = fact.where(F.col("date").isNotNull()).withColumn(segment, segment_expr)
    return S.performance_report(keyed, dim, segments=[segment])


def monthly_performance_report(spark: SparkSession, root: str) -> DataFrame:
    """The report per calendar month (first day of the month), each with its own mean."""
    fact, dim = _fact_dim(spark, root)
    return segmented_report(fact, dim, "month", month_start("date"))


YEARLY_PERFORMANCE_REPORT_SQL = (
    MONTHLY_PERFORMANCE_REPORT_SQL.replace("date_trunc('month', f.date)::DATE AS month", "year(f.date)::INT AS year")
    .replace("PARTITION BY month", "PARTITION BY year")
    .replace("SELECT month, label", "SELECT year, label")
)


def yearly_performance_report(spark: SparkSession, root: str) -> DataFrame:
    """The report per calendar year, each with its own mean."""
    fact, dim = _fact_dim(spark, root)
    return segmented_report(fact, dim, "year", F.year("date").cast("int"))


def latest_date(fact: DataFrame) -> dt.date | None:
    """Latest non-null result date (a single scalar; Parquet footers can answer it)."""
    return fact.agg(F.max("date")).first()[0]


TRAILING_WINDOW_REPORT_SQL = PERFORMANCE_REPORT_SQL.replace(
    "GROUP BY d.deck HAVING",
    "WHERE f.date > (SELECT max(date) FROM tournaments_fact) - INTERVAL 365 DAY\n  GROUP BY d.deck HAVING",
)


def trailing_window_report(
    spark: SparkSession, root: str, as_of: dt.date | None = None, days: int = 365
) -> DataFrame:
    """The report over the ``days`` calendar days ending at ``as_of`` (both ends counted).

    The window becomes literal date bounds, so the filter reaches the Parquet
    scan (row groups and date partitions outside it are skipped).
    """
    fact, dim = _fact_dim(spark, root)
    return S.performance_report(trailing_rows(fact, as_of, days), dim)


def trailing_rows(fact: DataFrame, as_of: dt.date | None = None, days: int = 365) -> DataFrame:
    """Results dated in the ``days`` calendar days ending at ``as_of`` (default: the latest date)."""
    end = as_of or latest_date(fact)
    if end is None:
        return fact.limit(0)
    start = end - dt.timedelta(days=days)
    return fact.where((F.col("date") > F.lit(start)) & (F.col("date") <= F.lit(end)))


COUNTRY_PERFORMANCE_REPORT_SQL = """
WITH stats AS (
  SELECT t.country, d.deck AS name, lower(d.deck) AS label,
         count(*) AS appearances, count(*) FILTER (WHERE f.position <= 4) AS top_count,
         min(f.date) AS first_seen, max(f.date) AS last_seen
  FROM tournaments_fact f JOIN decks_dim d ON f.deck_id = d.deck_id
  JOIN tournaments t ON f.tournament_id = t.tournament_id
  GROUP BY t.country, d.deck HAVING count(*) >= 2
), rated AS (
  SELECT *, CAST((20000 * top_count + appearances) // (2 * appearances) AS DOUBLE) / 100 AS top_rate,
         avg(appearances) OVER (PARTITION BY country) AS mean
  FROM stats
)
SELECT country, label, appearances, top_count, top_rate, first_seen, last_seen,
  CASE WHEN top_rate >= 50 AND appearances >= mean THEN 'TOPPERS'
       WHEN top_rate >= 50 THEN 'HIDDEN GEMS'
       WHEN appearances >= mean THEN 'QUERIDINHOS DOS FÃS'
       ELSE 'CRINGES' END AS category
FROM rated
"""


def country_performance_report(spark: SparkSession, root: str) -> DataFrame:
    """The report per event country (null is its own country), each with its own mean.

    Results are first reduced to totals per (event, deck id), so only those
    partial rows meet the event registry in the join.
    """
    fact, dim = _fact_dim(spark, root)
    events = scan_table(spark, root, EVENTS).select("tournament_id", "country")
    per_event = S.per_key_totals(fact, segments=["tournament_id"])
    per_country = (
        per_event.join(events, on="tournament_id", how="inner")
        .groupBy("country", "deck_id")
        .agg(
            F.sum("_n").alias("_n"),
            F.sum("_k").alias("_k"),
            F.min("_first").alias("_first"),
            F.max("_last").alias("_last"),
        )
    )
    grouped = S.name_totals(per_country, dim, segments=["country"])
    stats = S.materialize(S.finish_stats(grouped, segments=["country"]))
    report = S.report_order(S.classify(stats, segments=["country"]), ["country"])
    return report.select("country", *S.REPORT_COLUMNS)


CUT_AWARE_REPORT_SQL = PERFORMANCE_REPORT_SQL.replace(
    "count(*) FILTER (WHERE f.position <= 4) AS top_count",
    "count(*) FILTER (WHERE f.position <= coalesce(t.top_cut, 4)) AS top_count",
).replace(
    "JOIN decks_dim d ON f.deck_id = d.deck_id",
    "JOIN decks_dim d ON f.deck_id = d.deck_id LEFT JOIN tournaments t ON f.tournament_id = t.tournament_id",
)


def cut_aware_report(spark: SparkSession, root: str) -> DataFrame:
    """The report where a top finish means making the event's own cut (4 or 8).

    Results are reduced to counts per (event, deck id, position) before the
    outer join to the registry, so events with a null or unknown id collapse
    into a few partial rows instead of one hot join partition.
    """
    fact, dim = _fact_dim(spark, root)
    cuts = scan_table(spark, root, EVENTS).select("tournament_id", "top_cut")
    per_place = (
        fact.where(F.col("deck_id").isNotNull())
        .groupBy("tournament_id", "deck_id", "position")
        .agg(F.count(F.lit(1)).alias("_rows"), F.min("date").alias("_first"), F.max("date").alias("_last"))
    )
    with_cut = per_place.join(cuts, on="tournament_id", how="left")
    is_top = F.col("position") <= F.coalesce(F.col("top_cut"), F.lit(4))
    totals = with_cut.groupBy("deck_id").agg(
        F.sum("_rows").alias("_n"),
        F.sum(F.when(is_top, F.col("_rows")).otherwise(F.lit(0))).alias("_k"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
    )
    stats = S.materialize(S.finish_stats(S.name_totals(totals, dim)))
    return S.report_order(S.classify(stats)).select(*S.REPORT_COLUMNS)


def canonical_performance_report(spark: SparkSession, root: str) -> DataFrame:
    """The report with case, surrounding-space and Unicode-composition variants merged.

    The canonical name is computed once per registry row (the small side),
    then used as the group key; labels are therefore unique.
    """
    fact, dim = _fact_dim(spark, root)
    ship_library(spark)
    canonical = dim.select("deck_id", canonical_name(F.col("deck")).alias("_canonical"))
    return S.performance_report(fact, canonical, name="_canonical", label=F.col(S.NAME))


# --- other entities ----------------------------------------------------------

PLAYER_PERFORMANCE_REPORT_SQL = """
WITH p AS (
  SELECT lower(trim(player)) AS label, position, date FROM tournaments_fact
  WHERE player IS NOT NULL AND trim(player) <> ''
), stats AS (
  SELECT label, count(*) AS appearances, count(*) FILTER (WHERE position <= 4) AS top_count,
         min(date) AS first_seen, max(date) AS last_seen
  FROM p GROUP BY label HAVING count(*) >= 2
), rated AS (
  SELECT *, CAST((20000 * top_count + appearances) // (2 * appearances) AS DOUBLE) / 100 AS top_rate FROM stats
), m AS (SELECT avg(appearances) AS mean FROM rated)
SELECT label, appearances, top_count, top_rate, first_seen, last_seen,
  CASE WHEN top_rate >= 50 AND appearances >= m.mean THEN 'TOPPERS'
       WHEN top_rate >= 50 THEN 'HIDDEN GEMS'
       WHEN appearances >= m.mean THEN 'QUERIDINHOS DOS FÃS'
       ELSE 'CRINGES' END AS category
FROM rated, m
"""


def player_performance_report(spark: SparkSession, root: str) -> DataFrame:
    """The conversion report per player (trimmed, lower-cased handle); no join."""
    fact = scan_table(spark, root, FACT)
    keyed = fact.select(trimmed_identity("player").alias(S.NAME), "position", "date").where(
        F.col(S.NAME).isNotNull()
    )
    grouped = keyed.groupBy(S.NAME).agg(
        F.count(F.lit(1)).alias("appearances"),
        F.count_if(F.col("position") <= 4).alias("top_count"),
        F.min("date").alias("first_seen"),
        F.max("date").alias("last_seen"),
    )
    stats = S.materialize(S.finish_stats(grouped, label=F.col(S.NAME)))
    return S.report_order(S.classify(stats)).select(*S.REPORT_COLUMNS)


PLAYER_DECK_REPORT_SQL = """
SELECT lower(trim(f.player)) AS player, lower(d.deck) AS label, count(*) AS appearances,
       count(*) FILTER (WHERE f.position <= 4) AS top_count,
       CAST((20000 * count(*) FILTER (WHERE f.position <= 4) + count(*)) // (2 * count(*)) AS DOUBLE) / 100
         AS top_rate
FROM tournaments_fact f JOIN decks_dim d ON f.deck_id = d.deck_id
WHERE f.player IS NOT NULL AND trim(f.player) <> ''
GROUP BY lower(trim(f.player)), d.deck HAVING count(*) >= 2
"""


def player_deck_report(spark: SparkSession, root: str) -> DataFrame:
    """Conversion of each player with each stored deck name they played at least twice."""
    fact, dim = _fact_dim(spark, root)
    keyed = fact.withColumn("player", trimmed_identity("player")).where(F.col("player").isNotNull())
    stats = S.name_stats(keyed, dim, segments=["player"])
    return stats.select("player", "label", "appearances", "top_count", "top_rate")


QUADRANT_TRANSITIONS_SQL = """
WITH y AS (SELECT max(year(date)) AS y FROM tournaments_fact),
yearly AS ({yearly}),
named AS (
  SELECT s.year, s.name, r.category, s.appearances FROM (
    SELECT year(f.date) AS year, d.deck AS name, count(*) AS appearances
    FROM tournaments_fact f JOIN decks_dim d ON f.deck_id = d.deck_id
    WHERE f.date IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2) s
  JOIN yearly r ON r.year = s.year AND r.name IS NOT DISTINCT FROM s.name
)
SELECT lower(coalesce(p.name, c.name)) AS label,
       p.category AS previous_category, p.appearances AS previous_appearances,
       c.category AS current_category, c.appearances AS current_appearances,
       p.category IS DISTINCT FROM c.category AS changed
FROM (SELECT * FROM named WHERE year = (SELECT y - 1 FROM y)) p
FULL OUTER JOIN (SELECT * FROM named WHERE year = (SELECT y FROM y)) c
  ON p.name IS NOT DISTINCT FROM c.name
""".replace(
    "{yearly}",
    YEARLY_PERFORMANCE_REPORT_SQL.replace("SELECT year, label,", "SELECT year, name, label,"),
)


def quadrant_transitions(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    """Each stored deck name's quadrant in the previous and the given year.

    The two years become literal date bounds pushed to the scan.
    """
    fact, dim = _fact_dim(spark, root)
    if year is None:
        last = latest_date(fact)
        year = last.year if last else None
    if year is None:
        two_years = fact.limit(0)
        year = 0
    else:
        two_years = fact.where(
            (F.col("date") >= F.lit(dt.date(year - 1, 1, 1))) & (F.col("date") <= F.lit(dt.date(year, 12, 31)))
        )
    keyed = two_years.withColumn("year", F.year("date").cast("int"))
    stats = S.materialize(S.name_stats(keyed, dim, segments=["year"]))
    report = S.classify(stats, segments=["year"])
    prev = report.where(F.col("year") == year - 1).select(
        F.col(S.NAME).alias("_p"), F.col("category").alias("previous_category"),
        F.col("appearances").alias("previous_appearances"),
    )
    cur = report.where(F.col("year") == year).select(
        F.col(S.NAME).alias("_c"), F.col("category").alias("current_category"),
        F.col("appearances").alias("current_appearances"),
    )
    both = prev.join(cur, prev["_p"].eqNullSafe(cur["_c"]), "full")
    return both.select(
        lower_label(F.coalesce("_p", "_c")).alias("label"),
        "previous_category",
        "previous_appearances",
        "current_category",
        "current_appearances",
        (~F.col("previous_category").eqNullSafe(F.col("current_category"))).alias("changed"),
    )


# --- views of the report ------------------------------------------------------

RATE_CONFIDENCE_INTERVALS_SQL = None  # floating-point bounds; compared with a tolerance in tests


def rate_confidence_intervals(spark: SparkSession, root: str) -> DataFrame:
    """The report with a 95% Wilson score interval on each top-4 rate, in percent."""
    report = performance_report(spark, root)
    low, high = wilson_bounds("top_count", "appearances")
    return report.select(
        "label", "appearances", "top_count", "top_rate", "category",
        low.alias("rate_low"), high.alias("rate_high"),
    )


TOP_DECKS_BY_RATE_SQL = """
WITH r AS ({report}), q AS (SELECT * FROM r WHERE appearances >= 20),
ranked AS (SELECT *, rank() OVER (ORDER BY top_rate DESC) AS rank FROM q)
SELECT label, appearances, top_count, top_rate, category, rank::INT AS rank FROM ranked WHERE rank <= 10
""".replace("{report}", PERFORMANCE_REPORT_SQL.replace("ORDER BY appearances DESC, top_rate DESC", ""))


def top_decks_by_rate(spark: SparkSession, root: str, k: int = 10, min_appearances: int = 20) -> DataFrame:
    """Highest top-4 rates among report rows with enough appearances; ties kept."""
    fact, dim = _fact_dim(spark, root)
    report = S.performance_report(fact, dim, ordered=False)
    qualified = report.where(F.col("appearances") >= min_appearances)
    ranked = top_k_with_ties(qualified, "top_rate", k)
    return ranked.select("label", "appearances", "top_count", "top_rate", "category", "rank").orderBy(
        "rank", F.desc("appearances")
    )


POINT_IN_TIME_REPORT_SQL = """
WITH keys AS (
  SELECT deck_id, date, count(*) AS n, count(*) FILTER (WHERE position <= 4) AS k
  FROM tournaments_fact WHERE deck_id IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2
), ranked AS (
  SELECT k.deck_id, k.date, k.n, k.k, lower(trim(c.op)) AS op, c.deck,
         row_number() OVER (PARTITION BY k.deck_id, k.date ORDER BY c.changed_at DESC, c.change_id DESC) AS rn
  FROM keys k JOIN deck_changes c ON c.deck_id = k.deck_id AND c.changed_at < CAST(k.date + 1 AS TIMESTAMP)
), named AS (
  SELECT deck AS name, date, n, k FROM ranked WHERE rn = 1 AND op IN ('insert', 'update')
  UNION ALL
  SELECT d.deck, k.date, k.n, k.k FROM keys k JOIN decks_dim d ON d.deck_id = k.deck_id
  WHERE NOT EXISTS (SELECT 1 FROM ranked r WHERE r.deck_id = k.deck_id AND r.date = k.date)
), stats AS (
  SELECT name, lower(name) AS label, sum(n)::BIGINT AS appearances, sum(k)::BIGINT AS top_count,
         min(date) AS first_seen, max(date) AS last_seen
  FROM named GROUP BY name HAVING sum(n) >= 2
), rated AS (
  SELECT *, CAST((20000 * top_count + appearances) // (2 * appearances) AS DOUBLE) / 100 AS top_rate FROM stats
), m AS (SELECT avg(appearances) AS mean FROM rated)
SELECT label, appearances, top_count, top_rate, first_seen, last_seen,
  CASE WHEN top_rate >= 50 AND appearances >= m.mean THEN 'TOPPERS'
       WHEN top_rate >= 50 THEN 'HIDDEN GEMS'
       WHEN appearances >= m.mean THEN 'QUERIDINHOS DOS FÃS'
       ELSE 'CRINGES' END AS category
FROM rated, m
"""


def point_in_time_report(spark: SparkSession, root: str) -> DataFrame:
    """The report with each result credited to the deck name in effect on its event date.

    Renames and deletes from the change log apply from the moment they take
    effect, so a deck renamed last month keeps its old name for older
    results; results dated after a deck's deletion drop. Dated results only.
    Results are reduced to totals per (deck id, date) before the as-of step.
    """
    from podium.operators.registry import names_as_of

    fact, dim = _fact_dim(spark, root)
    changes = scan_table(spark, root, "deck_changes")
    keys = (
        fact.where(F.col("deck_id").isNotNull() & F.col("date").isNotNull())
        .groupBy("deck_id", "date")
        .agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("position") <= 4).alias("_k"))
    )
    named = names_as_of(keys, dim, changes)
    grouped = named.groupBy(F.col("deck").alias(S.NAME)).agg(
        F.sum("_n").alias("appearances"),
        F.sum("_k").alias("top_count"),
        F.min("date").alias("first_seen"),
        F.max("date").alias("last_seen"),
    )
    stats = S.materialize(S.finish_stats(grouped))
    return S.report_order(S.classify(stats)).select(*S.REPORT_COLUMNS)

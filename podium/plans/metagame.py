"""Metagame views: how deck labels share, enter and hold the field over time.

All of them start from the results joined to the registry, labelled by the
lower-cased deck name (a null name is its own label). As in the report, the
results are first reduced per (segment, deck id) with a map-side partial
aggregate, so the join and the label-level shuffle carry partial rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.functions.columns import lower_label, month_start
from podium.operators.ranking import top_k_with_ties
from podium.sources.tables import scan_table

FACT = "tournaments_fact"
DIM = "decks_dim"


def _labelled_counts(fact: DataFrame, dim: DataFrame, segments: list[str], aggs: dict) -> DataFrame:
    """Sum partial per-(segments, deck id) aggregates per (segments, label)."""
    per_id = fact.where(F.col("deck_id").isNotNull()).groupBy(*segments, "deck_id").agg(
        *[expr.alias(name) for name, expr in aggs.items()]
    )
    names = dim.select("deck_id", lower_label("deck").alias("label"))
    return per_id.join(names, on="deck_id", how="inner").groupBy(*segments, "label").agg(
        *[F.sum(name).alias(name) for name in aggs]
    )


MONTHLY_META_SHARE_SQL = """
WITH j AS (
  SELECT date_trunc('month', f.date)::DATE AS month, lower(d.deck) AS label
  FROM tournaments_fact f JOIN decks_dim d ON f.deck_id = d.deck_id WHERE f.date IS NOT NULL
), c AS (SELECT month, label, count(*) AS appearances FROM j GROUP BY month, label)
SELECT month, label, appearances, sum(appearances) OVER (PARTITION BY month)::BIGINT AS month_rows,
       appearances / sum(appearances) OVER (PARTITION BY month) AS share
FROM c
"""


def monthly_meta_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each label among the joined results of each month."""
    fact = scan_table(spark, root, FACT).where(F.col("date").isNotNull()).withColumn("month", month_start("date"))
    dim = scan_table(spark, root, DIM)
    counts = _labelled_counts(fact, dim, ["month"], {"appearances": F.count(F.lit(1))})
    totals = counts.groupBy("month").agg(F.sum("appearances").alias("month_rows"))
    return counts.join(totals, on="month", how="inner").select(
        "month", "label", "appearances", "month_rows",
        (F.col("appearances") / F.col("month_rows")).alias("share"),
    )


NEW_DECKS_PER_MONTH_SQL = """
WITH j AS (
  SELECT f.date, lower(d.deck) AS label
  FROM tournaments_fact f JOIN decks_dim d ON f.deck_id = d.deck_id
  WHERE f.date IS NOT NULL AND d.deck IS NOT NULL
), debut AS (SELECT label, date_trunc('month', min(date))::DATE AS month FROM j GROUP BY label)
SELECT b.month, count(DISTINCT b.label) AS new_labels, count(*) AS debut_rows
FROM debut b JOIN j ON j.label = b.label AND date_trunc('month', j.date)::DATE = b.month
GROUP BY b.month
"""


def new_decks_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Labels whose first result falls in each month, and their results that month.

    The debut month is a window minimum over one label's months, a group no
    larger than the number of months in the data.
    """
    fact = scan_table(spark, root, FACT).where(F.col("date").isNotNull()).withColumn("month", month_start("date"))
    dim = scan_table(spark, root, DIM).where(F.col("deck").isNotNull())
    counts = _labelled_counts(fact, dim, ["month"], {"rows": F.count(F.lit(1))})
    debut = F.min("month").over(Window.partitionBy("label"))
    firsts = counts.withColumn("_debut", debut).where(F.col("month") == F.col("_debut"))
    return firsts.groupBy("month").agg(
        F.count(F.lit(1)).alias("new_labels"), F.sum("rows").cast("long").alias("debut_rows")
    )


TOP_DECKS_BY_APPEARANCES_SQL = """
WITH c AS (
  SELECT lower(d.deck) AS label, count(*) AS appearances
  FROM tournaments_fact f JOIN decks_dim d ON f.deck_id = d.deck_id
  WHERE d.deck IS NOT NULL GROUP BY 1
), r AS (
  SELECT label, appearances, appearances / sum(appearances) OVER () AS share,
         rank() OVER (ORDER BY appearances DESC) AS rank FROM c
)
SELECT label, appearances, share, rank::INT AS rank FROM r WHERE rank <= 20
"""


def top_decks_by_appearances(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The most played labels with their share and rank; boundary ties all kept."""
    fact = scan_table(spark, root, FACT)
    dim = scan_table(spark, root, DIM).where(F.col("deck").isNotNull())
    counts = _labelled_counts(fact, dim, [], {"appearances": F.count(F.lit(1))})
    total = counts.agg(F.sum("appearances")).scalar()
    ranked = top_k_with_ties(counts, "appearances", k)
    return ranked.select("label", "appearances", (F.col("appearances") / total).alias("share"), "rank").orderBy(
        "rank", "label"
    )


TOP4_COMPOSITION_SQL = """
SELECT f.tournament_id, count(*) AS top4_rows,
       count(DISTINCT lower(d.deck))::INT AS distinct_labels,
       coalesce(list_sort(list_distinct(list(lower(d.deck)) FILTER (WHERE d.deck IS NOT NULL))), []) AS labels
FROM tournaments_fact f JOIN decks_dim d ON f.deck_id = d.deck_id
WHERE f.tournament_id IS NOT NULL AND f.position BETWEEN 1 AND 4
GROUP BY f.tournament_id
"""


def top4_composition(spark: SparkSession, root: str) -> DataFrame:
    """Per event, the sorted distinct labels among its top-4 results."""
    fact = scan_table(spark, root, FACT).where(
        F.col("tournament_id").isNotNull() & F.col("position").between(1, 4)
    )
    dim = scan_table(spark, root, DIM)
    counts = _labelled_counts(fact, dim, ["tournament_id"], {"rows": F.count(F.lit(1))})
    return counts.groupBy("tournament_id").agg(
        F.sum("rows").cast("long").alias("top4_rows"),
        F.count("label").cast("int").alias("distinct_labels"),
        F.array_sort(F.collect_list("label")).alias("labels"),
    )


DECK_MATCH_RECORDS_SQL = """
SELECT lower(d.deck) AS label, count(*) AS results, sum(f.wins)::BIGINT AS wins,
       sum(f.losses)::BIGINT AS losses, sum(f.draws)::BIGINT AS draws,
       CASE WHEN sum(f.wins) + sum(f.losses) + sum(f.draws) = 0 THEN NULL
            ELSE sum(f.wins) / (sum(f.wins) + sum(f.losses) + sum(f.draws)) END AS match_win_rate
FROM tournaments_fact f JOIN decks_dim d ON f.deck_id = d.deck_id
WHERE f.wins IS NOT NULL AND f.losses IS NOT NULL AND f.draws IS NOT NULL
GROUP BY 1
"""


def deck_match_records(spark: SparkSession, root: str) -> DataFrame:
    """Swiss-round wins, losses and draws per label, and the match win rate."""
    fact = scan_table(spark, root, FACT).where(
        F.col("wins").isNotNull() & F.col("losses").isNotNull() & F.col("draws").isNotNull()
    )
    dim = scan_table(spark, root, DIM)
    sums = _labelled_counts(
        fact, dim, [],
        {"results": F.count(F.lit(1)), "wins": F.sum("wins"), "losses": F.sum("losses"), "draws": F.sum("draws")},
    )
    played = F.col("wins") + F.col("losses") + F.col("draws")
    return sums.select(
        "label", "results", "wins", "losses", "draws",
        F.when(played != 0, F.col("wins") / played).alias("match_win_rate"),
    )


DECK_ACTIVITY_MONTHS_SQL = """
WITH m AS (
  SELECT lower(d.deck) AS label, date_trunc('month', f.date)::DATE AS month
  FROM tournaments_fact f JOIN decks_dim d ON f.deck_id = d.deck_id WHERE f.date IS NOT NULL
)
SELECT label, min(month) AS first_month, max(month) AS last_month, count(DISTINCT month) AS active_months,
       (date_diff('month', min(month), max(month)) + 1)::INT AS span_months
FROM m GROUP BY label
"""


def deck_activity_months(spark: SparkSession, root: str) -> DataFrame:
    """First and last active month per label, active months and the span between."""
    fact = scan_table(spark, root, FACT).where(F.col("date").isNotNull()).withColumn("month", month_start("date"))
    dim = scan_table(spark, root, DIM)
    months = _labelled_counts(fact, dim, ["month"], {"rows": F.count(F.lit(1))})
    per_label = months.groupBy("label").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count(F.lit(1)).alias("active_months"),
    )
    span = F.months_between("last_month", "first_month").cast("int") + 1
    return per_label.select("label", "first_month", "last_month", "active_months", span.alias("span_months"))


FIELD_SIZE_CONVERSION_SQL = """
WITH sized AS (
  SELECT tournament_id, count(*) AS field, count(*) FILTER (WHERE position <= 4) AS top4
  FROM tournaments_fact WHERE tournament_id IS NOT NULL GROUP BY 1
), bucketed AS (
  SELECT *, CASE WHEN field <= 8 THEN 8 WHEN field <= 16 THEN 16 WHEN field <= 32 THEN 32
                 WHEN field <= 64 THEN 64 WHEN field <= 128 THEN 128 ELSE NULL END AS field_up_to
  FROM sized
)
SELECT field_up_to, count(*) AS events, sum(field)::BIGINT AS results, sum(top4)::BIGINT AS top4_finishes,
       sum(top4) / sum(field) AS top4_share, avg(4.0 / field)::DOUBLE AS even_share
FROM bucketed GROUP BY 1
"""

# Upper bounds of the field-size buckets (reported results per event); larger
# fields fall in an open last bucket with a null bound.
FIELD_BUCKETS = [8, 16, 32, 64, 128]


def field_size_conversion(spark: SparkSession, root: str) -> DataFrame:
    """How often a result is a top-4 finish, by the size of the event's reported field.

    A top-4 finish is much easier in an eight-player event than in a hundred-
    player one, so this is the baseline against which the report's rates are
    read. ``even_share`` is the mean of 4 / field over the bucket's events,
    the share every deck would get if finishing places were random. Events
    are reduced to one row each first; buckets are a handful of rows.
    """
    fact = scan_table(spark, root, FACT).where(F.col("tournament_id").isNotNull())
    events = fact.groupBy("tournament_id").agg(
        F.count(F.lit(1)).alias("field"), F.count_if(F.col("position") <= 4).alias("top4")
    )
    bucket = None
    for bound in reversed(FIELD_BUCKETS):
        bucket = F.when(F.col("field") <= bound, F.lit(bound)) if bucket is None else F.when(
            F.col("field") <= bound, F.lit(bound)
        ).otherwise(bucket)
    return events.groupBy(bucket.alias("field_up_to")).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("field").alias("results"),
        F.sum("top4").alias("top4_finishes"),
        (F.sum("top4") / F.sum("field")).alias("top4_share"),
        F.avg(F.lit(4.0) / F.col("field")).alias("even_share"),
    )

"""Distinct counts, quantiles and heavy hitters per deck label.

Distinct players use mergeable HLL sketches (``hll_sketch_agg``): each task
builds one sketch per group and only the sketches are shuffled, so a label
holding a tenth of all results costs one small sketch per task. The sketch is
exact while a group is small (its coupon list mode) and within about 1% (one
standard error at ``lg_k = 14``) above that.

Quantiles and heavy hitters are computed exactly, because the exact plan is
the cheaper one here: results reduce to counts per (deck id, position) or per
deck id with a map-side partial aggregate, and the quantile search then runs
over one label's distinct positions (bounded by the field size), not its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.functions.columns import lower_label, month_start, trimmed_identity
from podium.sources.tables import scan_table

FACT = "tournaments_fact"
DIM = "decks_dim"
SKETCH_LG_K = 14


def _label_names(dim: DataFrame) -> DataFrame:
    return dim.select("deck_id", lower_label("deck").alias("label"))


def approx_distinct_players_per_deck(spark: SparkSession, root: str, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Exact appearances and estimated distinct players (byte-exact handles) per label."""
    fact, dim = scan_table(spark, root, FACT), scan_table(spark, root, DIM)
    per_id = fact.where(F.col("deck_id").isNotNull()).groupBy("deck_id").agg(
        F.count(F.lit(1)).alias("_n"),
        # The prefix makes empty handles count; a sketch skips empty strings.
        F.hll_sketch_agg(F.concat(F.lit("player "), "player"), lg_k).alias("_sketch"),
    )
    per_label = per_id.join(_label_names(dim), on="deck_id").groupBy("label").agg(
        F.sum("_n").alias("appearances"), F.hll_union_agg("_sketch").alias("_sketch")
    )
    return per_label.select("label", "appearances", F.hll_sketch_estimate("_sketch").alias("players_estimate"))


def approx_monthly_active_players(spark: SparkSession, root: str, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Results and estimated distinct player identities per calendar month."""
    fact = scan_table(spark, root, FACT)
    keyed = fact.select(month_start("date").alias("month"), trimmed_identity("player").alias("_who")).where(
        F.col("month").isNotNull() & F.col("_who").isNotNull()
    )
    return keyed.groupBy("month").agg(
        F.count(F.lit(1)).alias("results"),
        F.hll_sketch_estimate(F.hll_sketch_agg("_who", lg_k)).alias("players_estimate"),
    )


APPROX_POSITION_QUANTILES_SQL = """
WITH j AS (
  SELECT lower(d.deck) AS label, f.position
  FROM tournaments_fact f JOIN decks_dim d ON f.deck_id = d.deck_id WHERE f.position >= 1
), r AS (
  SELECT label, position, row_number() OVER (PARTITION BY label ORDER BY position) AS rk,
         count(*) OVER (PARTITION BY label) AS n FROM j
)
SELECT label, max(n) AS positions,
       min(position) FILTER (WHERE rk = ceil(0.5 * n)) AS p50,
       min(position) FILTER (WHERE rk = ceil(0.9 * n)) AS p90
FROM r GROUP BY label
"""


def approx_position_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th-percentile finishing position per label (positions >= 1)."""
    fact, dim = scan_table(spark, root, FACT), scan_table(spark, root, DIM)
    per_place = (
        fact.where(F.col("deck_id").isNotNull() & (F.col("position") >= 1))
        .groupBy("deck_id", "position")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    hist = per_place.join(_label_names(dim), on="deck_id").groupBy("label", "position").agg(
        F.sum("_c").alias("_c")
    )
    by_label = Window.partitionBy("label")
    upto = by_label.orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = hist.select(
        "label", "position", F.sum("_c").over(upto).alias("_cum"), F.sum("_c").over(by_label).alias("_n")
    )

    def at_rank(q: float):
        target = F.ceil(F.col("_n") * F.lit(q))
        return F.min(F.when(F.col("_cum") >= target, F.col("position"))).cast("int")

    return ranked.groupBy("label").agg(
        F.max("_n").cast("long").alias("positions"), at_rank(0.5).alias("p50"), at_rank(0.9).alias("p90")
    )


APPROX_HEAVY_HITTER_DECKS_SQL = """
WITH c AS (
  SELECT lower(d.deck) AS label, count(*) AS n
  FROM tournaments_fact f JOIN decks_dim d ON f.deck_id = d.deck_id GROUP BY 1
)
SELECT label, n / (SELECT sum(n) FROM c) AS share_estimate FROM c
WHERE n / (SELECT sum(n) FROM c) >= 0.01
"""


def approx_heavy_hitter_decks(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Labels holding at least ``min_share`` of all joined results, with their share."""
    fact, dim = scan_table(spark, root, FACT), scan_table(spark, root, DIM)
    per_id = fact.where(F.col("deck_id").isNotNull()).groupBy("deck_id").agg(F.count(F.lit(1)).alias("_n"))
    per_label = per_id.join(_label_names(dim), on="deck_id").groupBy("label").agg(F.sum("_n").alias("_n"))
    total = per_label.agg(F.sum("_n")).scalar()
    shares = per_label.select("label", (F.col("_n") / total).alias("share_estimate"))
    return shares.where(F.col("share_estimate") >= min_share)

"""Conversion totals for every filter of the dashboard."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.columns import conversion_rate, trimmed_identity
from podium.sources.tables import scan_table

# White space of the handles is trimmed with the plain function here, which strips spaces only.
COLOR_CONVERSION_CUBE_SQL = """
SELECT grouping(year) = 0 AS by_year, grouping(country) = 0 AS by_country, grouping(colors) = 0 AS by_colors,
       year, country, colors, count(*) AS appearances, count(*) FILTER (WHERE position <= 4) AS top_count,
       CAST((20000 * count(*) FILTER (WHERE position <= 4) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS top_rate,
       count(DISTINCT nullif(lower(trim(player)), '')) AS players
FROM (
  SELECT CAST(year(f.date) AS INT) AS year, t.country, d.colors, f.position, f.player
  FROM tournaments_fact f JOIN decks_dim d ON f.deck_id = d.deck_id
  LEFT JOIN (SELECT tournament_id, min(country) AS country FROM tournaments GROUP BY 1) t ON f.tournament_id = t.tournament_id
)
GROUP BY CUBE (year, country, colors)
"""


SPLITS = ("year", "country", "colors")
SUBSETS = [dict(zip(SPLITS, split)) for split in product((True, False), repeat=len(SPLITS))]  # all three first, none last


def _group(row: Column, subset: dict[str, bool]) -> list[Column]:
    """The total that ``row`` belongs to when only the columns in ``subset`` split it."""
    flags = [F.lit(on).alias(f"by_{c}") for c, on in subset.items()]
    return flags + [F.when(F.lit(on), row[c]).alias(c) for c, on in subset.items()]


def _totals_of_player(rows: Column, named: Column) -> Column:
    """What one player adds: results to each group of all three columns, and one player to each group of any subset."""
    found = []
    for subset in SUBSETS:
        finest = all(subset.values())
        n, k = (lambda r: r["n"], lambda r: r["k"]) if finest else (lambda r: F.lit(0).cast("long"),) * 2
        groups = F.transform(rows, lambda r: F.struct(*_group(r, subset), n(r).alias("n"), k(r).alias("k"), named.alias("players")))
        found.append(groups if finest else F.array_distinct(groups))
    return F.flatten(F.array(*found))


def color_conversion_cube(spark: SparkSession, root: str) -> DataFrame:
    """Results, top-4 finishes, their rate and distinct players by year, country and colours, with every subtotal.

    ``by_year``, ``by_country`` and ``by_colors`` tell a subtotal from a group without a value. All results of a player
    are brought together once. The player is then counted in each total right there, so that only totals travel further,
    and subtotals of results are added up from the totals.
    """
    fact = scan_table(spark, root, "tournaments_fact").where("deck_id is not null")
    results = fact.select(
        "deck_id", "tournament_id", F.year("date").alias("year"), trimmed_identity("player").alias("player"),
        F.coalesce(F.col("position") <= 4, F.lit(False)).cast("long").alias("top"),
    )
    colored = results.join(scan_table(spark, root, "decks_dim").select("deck_id", "colors"), "deck_id")
    countries = scan_table(spark, root, "tournaments").groupBy("tournament_id").agg(F.min("country").alias("country"))
    nowhere = colored.where("tournament_id is null").withColumn("country", F.lit(None).cast("string"))
    placed = colored.where("tournament_id is not null").join(countries, "tournament_id", "left").unionByName(nowhere)

    # Results without a player spread over many made-up names; a trimmed handle never starts with a space.
    nobody = F.concat(F.lit(" "), F.pmod(F.xxhash64("tournament_id", "deck_id"), F.lit(10_000)))
    placed = placed.withColumn("who", F.coalesce("player", nobody)).select("who", *SPLITS, "top").repartition("who")
    per_player = placed.groupBy("who", *SPLITS).agg(F.count("*").alias("n"), F.sum("top").alias("k"))
    gathered = per_player.groupBy("who").agg(F.collect_list(F.struct(*SPLITS, "n", "k")).alias("rows"))
    named = (~F.col("who").startswith(" ")).cast("long")
    keys = [*(f"by_{c}" for c in SPLITS), *SPLITS]
    totals = lambda parts: parts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("n", "k", "players")])
    groups = totals(gathered.select(F.inline(_totals_of_player(F.col("rows"), named))))

    row = F.struct(*SPLITS)
    nothing = F.lit(0).cast("long").alias("players")
    spread = [F.struct(*_group(row, subset), "n", "k", nothing) for subset in SUBSETS]
    own = F.struct(*keys, F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("k"), "players")
    finest = F.col("by_year") & F.col("by_country") & F.col("by_colors")
    return totals(groups.select(F.inline(F.when(finest, F.array(own, *spread)).otherwise(F.array(own))))).select(
        *keys, F.col("n").alias("appearances"), F.col("k").alias("top_count"),
        conversion_rate(F.col("k"), F.col("n")).alias("top_rate"), "players",
    )

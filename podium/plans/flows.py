"""How players move between decks from one event to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.functions.columns import lower_label, trimmed_identity
from podium.sources.tables import scan_table

# White space of the handles is trimmed with the plain function here, which strips spaces only.
DECK_SWITCH_FLOWS_SQL = """
WITH played AS (
  SELECT lower(trim(f.player)) AS player, f.tournament_id, min(t.date) AS date, min(lower(d.deck)) AS label
  FROM tournaments_fact f JOIN decks_dim d ON f.deck_id = d.deck_id JOIN tournaments t ON f.tournament_id = t.tournament_id
  WHERE d.deck IS NOT NULL AND trim(f.player) <> ''
  GROUP BY 1, 2 HAVING count(DISTINCT lower(d.deck)) = 1
), moved AS (
  SELECT player, label AS from_label, lead(label) OVER (PARTITION BY player ORDER BY date NULLS FIRST, tournament_id) AS to_label
  FROM played
)
SELECT from_label, to_label, count(*) AS moves, count(DISTINCT player) AS players,
       count(*) / sum(count(*)) OVER (PARTITION BY from_label) AS share
FROM moved WHERE to_label IS NOT NULL GROUP BY 1, 2
"""


def deck_switch_flows(spark: SparkSession, root: str) -> DataFrame:
    """For each deck label, which label its players bring to their next event, and how often.

    A player who is listed with several labels in one event is left out of it, as nobody can tell which one was played.
    """
    fact = scan_table(spark, root, "tournaments_fact").select("deck_id", "tournament_id", trimmed_identity("player").alias("player"))
    fact = fact.where("deck_id is not null and tournament_id is not null and player is not null")
    decks = scan_table(spark, root, "decks_dim").where("deck is not null").select("deck_id", lower_label("deck").alias("label"))
    dates = scan_table(spark, root, "tournaments").groupBy("tournament_id").agg(F.min("date").alias("date"))
    # All results of a player are brought together once, for the steps up to the player's own moves.
    results = fact.join(decks, "deck_id").drop("deck_id").join(dates, "tournament_id").repartition("player")
    played = results.groupBy("player", "tournament_id").agg(
        F.min("label").alias("label"), F.max("label").alias("other"), F.min("date").alias("date")
    ).where("label = other")
    after = F.lead("label").over(Window.partitionBy("player").orderBy(F.asc_nulls_first("date"), "tournament_id"))
    moves = played.select("player", F.col("label").alias("from_label"), after.alias("to_label")).where("to_label is not null")
    per_player = moves.groupBy("from_label", "to_label", "player").agg(F.count("*").alias("moves"))
    flows = per_player.groupBy("from_label", "to_label").agg(F.sum("moves").alias("moves"), F.count("*").alias("players"))
    share = F.col("moves") / F.sum("moves").over(Window.partitionBy("from_label"))
    return flows.select("from_label", "to_label", "moves", "players", share.alias("share"))

"""What corrections of an event's standings changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.operators import feed as FD
from podium.operators import stats as S
from podium.sources.tables import scan_table


def revision_changes(messages: DataFrame) -> DataFrame:
    """Players added, dropped or moved by each revision, against the event's revision before it.

    ``messages`` are parsed feed messages. The first delivery of a revision counts. Every entry meets its counterpart in
    one grouping: it is sent to its own revision and, as the state before, to the next one.
    """
    firsts = messages.groupBy("tournament_id", "revision").agg(F.min("message_id").alias("message_id"))
    order = Window.partitionBy("tournament_id").orderBy("revision")
    firsts = firsts.select("message_id", F.lag("revision").over(order).alias("before"), F.lead("revision").over(order).alias("after"))
    entries = FD.standings_entries(messages.join(firsts.select("message_id"), "message_id", "left_semi")).where("player is not null")
    ranked = entries.groupBy("message_id", "tournament_id", "revision", "player").agg(F.min("rank").alias("rank")).join(firsts, "message_id")
    sides = F.array(
        F.when(F.col("before").isNotNull(), F.struct(F.col("revision").alias("at"), F.lit(True).alias("is_new"))),
        F.when(F.col("after").isNotNull(), F.struct(F.col("after").alias("at"), F.lit(False).alias("is_new"))),
    )
    sent = ranked.select("tournament_id", "player", "rank", F.explode(F.array_compact(sides)).alias("side"))
    met = sent.groupBy("tournament_id", F.col("side.at").alias("revision"), "player").agg(
        F.bool_or("side.is_new").alias("is_new"), F.bool_or(~F.col("side.is_new")).alias("is_old"),
        F.min(F.when(~F.col("side.is_new"), F.col("rank"))).alias("old_rank"),
        F.min(F.when(F.col("side.is_new"), F.col("rank"))).alias("new_rank"),
    )
    change = (
        F.when(~F.col("is_old"), "added").when(~F.col("is_new"), "dropped")
        .when(~F.col("old_rank").eqNullSafe(F.col("new_rank")), "moved")
    )
    return met.select("tournament_id", "revision", "player", change.alias("change"), "old_rank", "new_rank").where("change is not null")


def standings_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Changes that each stored revision of an event's standings made."""
    checked = S.materialize(FD.with_fault(scan_table(spark, root, "standings_feed")))
    return revision_changes(FD.parsed_messages(checked, checked=True))

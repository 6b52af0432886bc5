"""The performance report kept current from the standings feed, corrections included.

An event's standings are sent again whenever they are corrected, and the first
message about an event replaces what was stored for it. Dates of the first and
last result cannot be taken back from a total, so nothing is subtracted. The
job keeps, for each event with a message, the totals per deck of the message
that counts (greatest revision, then smallest message id), next to the totals
of the stored results per event and deck. Each batch replaces the totals of
events with a better message and adds everything up again.

What a batch leaves depends only on the set of messages seen. A batch that is
repeated after a stop starts from the state before it and commits the same
version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.operators import feed as FD
from podium.operators import stats as S
from podium.session import ship_library
from podium.sources import store
from podium.sources.tables import scan_table
from podium.streaming.jobs import DIM, FACT, FEED, _batch_version, _run, stream_home, stream_table

TOTALS = "_n long, _k long, _first date, _last date"
# Totals of an event's message per deck; an event without any deck keeps one row with a null deck and no results.
CHOSEN = f"tournament_id long, revision int, message_id long, deck_id long, {TOTALS}"
BEFORE_ALL = "base"  # sorts before the version of the first batch


def _message_totals(messages: DataFrame) -> DataFrame:
    """Totals per deck (``CHOSEN``) of the message that counts in each event of ``messages``."""
    best = FD.latest_revisions(messages).select("tournament_id", "revision", "message_id")
    results = FD.result_rows(FD.standings_entries(messages.join(best.select("message_id"), "message_id", "left_semi")))
    totals = S.per_key_totals(results, segments=["tournament_id"])
    same_event = best["tournament_id"].eqNullSafe(totals["tournament_id"])
    found = best.join(totals, same_event, "left").select(best["*"], "deck_id", "_n", "_k", "_first", "_last")
    return found.fillna(0, ["_n", "_k"])


def _better(known: DataFrame, new: DataFrame) -> DataFrame:
    """For each event the rows of the message that counts, out of ``known`` and ``new``."""
    rows = known.unionByName(new)
    best = rows.groupBy("tournament_id").agg(F.max(F.struct("revision", (-F.col("message_id")).alias("first"))).alias("best"))
    best = best.select(F.col("tournament_id").alias("event"), F.col("best.revision").alias("newest"), (-F.col("best.first")).alias("counts"))
    same = F.col("tournament_id").eqNullSafe(F.col("event")) & F.col("revision").eqNullSafe(F.col("newest")) & (F.col("message_id") == F.col("counts"))
    # A message that is read again would otherwise count twice.
    return rows.join(best, same, "left_semi").distinct()


def _report(chosen: DataFrame, stored: DataFrame, dim: DataFrame) -> DataFrame:
    """The report over the messages that count and the stored results of all other events."""
    others = stored.join(chosen.select("tournament_id").distinct(), "tournament_id", "left_anti")
    columns = ["deck_id", "_n", "_k", "_first", "_last"]
    both = others.select(columns).unionByName(chosen.where(F.col("deck_id").isNotNull()).select(columns))
    totals = both.groupBy("deck_id").agg(
        F.sum("_n").alias("_n"), F.sum("_k").alias("_k"), F.min("_first").alias("_first"), F.max("_last").alias("_last")
    )
    stats = S.materialize(S.finish_stats(S.name_totals(totals, dim)))
    return S.report_order(S.classify(stats)).select(*S.REPORT_COLUMNS)


def run_live_report(spark: SparkSession, root: str, checkpoint: str, sink: str) -> DataFrame:
    """Read the new messages of the feed, publish the whole report after each batch, and return the last one.

    ``sink`` holds the published ``report`` and ``quarantine`` (malformed messages of each batch with the reason), and
    the state: ``chosen``, rewritten by each batch, and ``stored``, written once.
    """
    ship_library(spark)
    dim = scan_table(spark, root, DIM)
    if store.latest_commit(spark, f"{sink}/stored") is None:
        fact = scan_table(spark, root, FACT)
        store.publish(S.per_key_totals(fact, segments=["tournament_id"]), f"{sink}/stored")
    stored = store.read_current(spark, f"{sink}/stored")
    if store.latest_commit(spark, f"{sink}/report") is None:
        nothing = spark.createDataFrame([], CHOSEN)
        store.publish(_report(nothing, stored, dim), f"{sink}/report", version=BEFORE_ALL)

    def publish(batch: DataFrame, batch_id: int) -> None:
        version = _batch_version(batch_id)
        checked = S.materialize(FD.with_fault(batch))
        bad = checked.where(F.col("reason").isNotNull()).select("message_id", "tournament_id", "received_at", "reason")
        store.publish(bad, f"{sink}/quarantine", version=version)
        chosen = _message_totals(FD.parsed_messages(checked, checked=True))
        before = store.latest_commit(spark, f"{sink}/chosen", before=version)
        if before:
            chosen = _better(spark.read.schema(CHOSEN).parquet(store.data_path(f"{sink}/chosen", before[0])), chosen)
        store.publish(chosen, f"{sink}/chosen", version=version)
        chosen = spark.read.schema(CHOSEN).parquet(store.data_path(f"{sink}/chosen", version))
        store.publish(_report(chosen, stored, dim), f"{sink}/report", version=version)

    feed = stream_table(spark, root, FEED, scan_table(spark, root, FEED).schema)
    _run(feed.writeStream.foreachBatch(publish), checkpoint)
    return S.report_order(store.read_current(spark, f"{sink}/report"))


def live_report_from_feed(spark: SparkSession, root: str) -> DataFrame:
    """The report over stored results and all feed messages so far; a later call reads only new messages."""
    home = stream_home(spark, "live_report", root, FEED, [FACT, DIM])
    return run_live_report(spark, root, f"{home}/checkpoint", home)

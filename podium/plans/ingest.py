"""Ingestion and table maintenance: feed loading, registry merges, compaction, publishing.

Jobs that write take the folder to publish into; the ``(spark, root)`` forms
publish under the session's shared checkpoint folder and return what they
published, read back. Publishing goes through ``podium.sources.store``: a new
version is written completely and only then committed, so readers never see
half a table and a rerun after a failure simply commits again. Report jobs run
on a folder of published tables as on the store they came from.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.operators import feed as FD
from podium.operators import registry as RG
from podium.operators import stats as S
from podium.operators.points import quadrant_thresholds, scatter_points
from podium.session import deal_rows, work_dir
from podium.sources import store
from podium.sources.tables import is_empty, require_columns, scan_table, scan_tables, table_path

log = logging.getLogger(__name__)

FACT = "tournaments_fact"
DIM = "decks_dim"
FEED = "standings_feed"
CHANGES = "deck_changes"
EVENTS = "tournaments"
QUARANTINE = "feed_quarantine"
FACT_COLUMNS = ["deck_id", "position", "date", "tournament_id", "player", "wins", "losses", "draws", "loaded_at"]


def release_over(spark: SparkSession, root: str, published: str) -> store.Release:
    """A release in ``published`` where readers also find the tables of the store ``root`` that were never replaced."""
    release = store.Release(spark, published)
    for name in {FACT, DIM, EVENTS, FEED, CHANGES} - set(store.released_tables(spark, published)):
        release.link(name, table_path(root, name))
    return release


# --- standings feed ------------------------------------------------------------


def feed_parse_standings(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per standings entry of every well-formed message."""
    return FD.standings_entries(FD.parsed_messages(scan_table(spark, root, FEED)))


def feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Messages that cannot be loaded, with the first reason that applies."""
    checked = FD.with_fault(scan_table(spark, root, FEED))
    return checked.where(F.col("reason").isNotNull()).select("message_id", "tournament_id", "received_at", "reason")


def feed_latest_revision(spark: SparkSession, root: str) -> DataFrame:
    """Per event, the well-formed message whose standings count."""
    return FD.latest_revisions(FD.parsed_messages(scan_table(spark, root, FEED)))


def refreshed_results(fact: DataFrame, feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The results table with each fed event's rows replaced by its latest standings.

    Returns ``(results, quarantine)``. Stored rows of events without a chosen
    message stay as they are (rows with a null event id never match and are
    passed through without entering the anti-join). The feed is validated
    once and checkpointed, since both outputs read the validation.
    """
    checked = S.materialize(FD.with_fault(feed))
    messages = FD.parsed_messages(checked, checked=True)
    chosen = FD.latest_revisions(messages).select("tournament_id", "message_id")
    picked = messages.join(chosen.select("message_id"), on="message_id", how="left_semi")
    fresh = FD.result_rows(FD.standings_entries(picked))
    kept = fact.where(F.col("tournament_id").isNull()).unionByName(
        fact.where(F.col("tournament_id").isNotNull()).join(
            chosen.select("tournament_id"), on="tournament_id", how="left_anti"
        )
    )
    typed = fresh.select(*[F.col(f.name).cast(f.dataType) for f in fact.select(*FACT_COLUMNS).schema.fields])
    quarantine = checked.where(F.col("reason").isNotNull()).select(
        "message_id", "tournament_id", "received_at", "reason"
    )
    return kept.select(*FACT_COLUMNS).unionByName(typed), quarantine


def build_results_store(fact: DataFrame, feed: DataFrame, release: store.Release) -> DataFrame:
    """Write the refreshed results table and the quarantine to ``release``; return the results."""
    results, quarantine = refreshed_results(fact, feed)
    release.write(QUARANTINE, quarantine)
    return release.write(FACT, results)


def results_store_build(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the results table from the standings feed and return the published table."""
    t = scan_tables(spark, root, [FACT, FEED])
    release = release_over(spark, root, work_dir(spark, "results_store", fresh=True))
    results = build_results_store(t[FACT], t[FEED], release)
    release.commit()
    return results


# --- registry ------------------------------------------------------------------

DECK_DIM_UPSERT_SQL = """
WITH latest AS (
  SELECT deck_id, lower(trim(op)) AS op, deck FROM (
    SELECT *, row_number() OVER (PARTITION BY deck_id ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM deck_changes) WHERE rn = 1
)
SELECT d.deck_id, d.deck FROM decks_dim d WHERE d.deck_id NOT IN (SELECT deck_id FROM latest)
UNION ALL
SELECT d.deck_id, l.deck FROM decks_dim d JOIN latest l ON l.deck_id = d.deck_id WHERE l.op IN ('insert', 'update')
UNION ALL
SELECT l.deck_id, l.deck FROM latest l
WHERE l.op IN ('insert', 'update') AND l.deck_id NOT IN (SELECT deck_id FROM decks_dim)
"""


def upsert_registry(registry: DataFrame, changes: DataFrame, release: store.Release) -> DataFrame:
    """Write the registry with the change log merged in to ``release``; return it."""
    return release.write(DIM, RG.apply_changes(registry, RG.latest_changes(changes)))


def deck_dim_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Apply the deck change log to the registry (latest change per id wins) and publish it."""
    t = scan_tables(spark, root, [DIM, CHANGES])
    release = release_over(spark, root, work_dir(spark, "deck_registry", fresh=True))
    merged = upsert_registry(t[DIM], t[CHANGES], release)
    release.commit()
    return merged.select("deck_id", "deck")


DECK_DIM_HISTORY_SQL = """
SELECT change_id, deck_id, deck, lower(trim(op)) = 'delete' AS deleted, changed_at AS valid_from,
       lead(changed_at) OVER w AS valid_to, lead(change_id) OVER w IS NULL AS is_current
FROM deck_changes WINDOW w AS (PARTITION BY deck_id ORDER BY changed_at, change_id)
"""


def deck_dim_history(spark: SparkSession, root: str) -> DataFrame:
    """Every change with the interval during which it was current."""
    return RG.change_history(scan_table(spark, root, CHANGES))


def deck_name_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Deck ids grouped into components linked by shared canonical names."""
    return RG.connected_ids(scan_table(spark, root, DIM))


# --- results table maintenance -------------------------------------------------

FACT_DEDUP_COMPACTION_SQL = """
SELECT deck_id, position, date, tournament_id, player, wins, losses, draws, min(loaded_at) AS loaded_at
FROM tournaments_fact GROUP BY ALL
"""


def compact_results(fact: DataFrame, release: store.Release) -> DataFrame:
    """Write the results without re-scraped copies (earliest load kept) to ``release``; return them."""
    keys = [c for c in FACT_COLUMNS if c != "loaded_at"]
    dealt = deal_rows(fact, fact.count(), *keys)
    return release.write(FACT, dealt.groupBy(*keys).agg(F.min("loaded_at").alias("loaded_at")).select(*FACT_COLUMNS))


def fact_dedup_compaction(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct result, keeping its earliest load time, published as the results table."""
    release = release_over(spark, root, work_dir(spark, "results_compacted", fresh=True))
    compacted = compact_results(scan_table(spark, root, FACT), release)
    release.commit()
    return compacted


# --- nightly run -----------------------------------------------------------------


def refresh_store(spark: SparkSession, root: str, published: str) -> DataFrame:
    """The nightly run: load the feed, compact the results, merge deck changes, report on what came out.

    Feed and change log come from the store ``root``; results and registry from the last release in ``published``, or
    from ``root`` in the first run. Each step reads what the step before wrote. Readers of ``published`` see results,
    registry, quarantine and report of a run together once all are complete; a run that fails changes nothing for
    them. Another run over the same feed and log publishes the same rows again.
    """
    earlier = published if store.released_tables(spark, published) else root
    release = release_over(spark, root, published)
    loaded = build_results_store(scan_table(spark, earlier, FACT), scan_table(spark, root, FEED), release)
    results = compact_results(loaded, release)
    registry = upsert_registry(scan_table(spark, earlier, DIM), scan_table(spark, root, CHANGES), release)
    release.write("performance_report", S.performance_report(results, registry))
    release.commit()
    return S.report_order(scan_table(spark, published, "performance_report"))


def nightly_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The report after a whole nightly run over the store."""
    return refresh_store(spark, root, work_dir(spark, "nightly", fresh=True))


# --- dashboard -------------------------------------------------------------------


def refresh_dashboard(spark: SparkSession, root: str, publish_root: str) -> DataFrame:
    """Read the stored results, build the report and publish report, points and guide lines.

    A missing table or column stops the run before anything is published. An
    empty report is published as empty tables with a warning. Returns the
    published chart points.
    """
    t = scan_tables(spark, root, [FACT, DIM])
    require_columns(t[FACT], ["deck_id", "position", "date"])
    require_columns(t[DIM], ["deck_id", "deck"])
    stats = S.materialize(S.name_stats(t[FACT], t[DIM]))
    report = S.report_order(S.classify(stats)).select(*S.REPORT_COLUMNS)
    if is_empty(stats):
        log.warning("performance report is empty: no deck name has two or more results")
    store.publish(report, f"{publish_root}/performance_report")
    store.publish(quadrant_thresholds(stats), f"{publish_root}/quadrant_thresholds")
    version = store.publish(scatter_points(report), f"{publish_root}/scatter_points")
    return spark.read.parquet(store.data_path(f"{publish_root}/scatter_points", version))


def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    """End-to-end dashboard run; returns the published chart points."""
    return refresh_dashboard(spark, root, work_dir(spark, "dashboard", fresh=True))

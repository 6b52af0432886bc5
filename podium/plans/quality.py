"""Data-quality jobs: what the report silently drops, counts twice or cannot see.

Joins between the results table and a registry never put raw result rows with
a null key into one join partition: results are first reduced to counts per
key (a map-side partial aggregate), so a null or hot key becomes one partial
row per task before any shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.columns import lower_label, month_start
from podium.sources.tables import REPORT_COLUMNS, scan_table, scan_tables, schema_check

FACT = "tournaments_fact"
DIM = "decks_dim"
EVENTS = "tournaments"
FEED = "standings_feed"
FACT_COLUMNS = ["deck_id", "position", "date", "tournament_id", "player", "wins", "losses", "draws", "loaded_at"]


def _count_if(cond) -> F.Column:
    return F.count_if(cond).cast("long")


FACT_QUALITY_AUDIT_SQL = """
SELECT count(*) AS total_rows,
  count(*) FILTER (WHERE deck_id IS NULL) AS null_deck_id,
  count(*) FILTER (WHERE deck_id IS NOT NULL AND deck_id NOT IN (SELECT deck_id FROM decks_dim WHERE deck_id IS NOT NULL)) AS orphan_deck_id,
  count(*) FILTER (WHERE position IS NULL) AS null_position,
  count(*) FILTER (WHERE position <= 0) AS nonpositive_position,
  count(*) FILTER (WHERE date IS NULL) AS null_date,
  count(*) FILTER (WHERE tournament_id IS NULL) AS null_tournament_id,
  count(*) FILTER (WHERE tournament_id IS NOT NULL AND tournament_id NOT IN (SELECT tournament_id FROM tournaments)) AS orphan_tournament_id,
  count(*) FILTER (WHERE player IS NULL) AS null_player,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tournaments_fact)) AS repeated_rows
FROM tournaments_fact
"""


def fact_quality_audit(spark: SparkSession, root: str) -> DataFrame:
    """One row of counts: nulls, orphans, bad positions and repeated rows."""
    t = scan_tables(spark, root, [FACT, DIM, EVENTS])
    fact = t[FACT]
    basic = fact.agg(
        F.count(F.lit(1)).alias("total_rows"),
        _count_if(F.col("deck_id").isNull()).alias("null_deck_id"),
        _count_if(F.col("position").isNull()).alias("null_position"),
        _count_if(F.col("position") <= 0).alias("nonpositive_position"),
        _count_if(F.col("date").isNull()).alias("null_date"),
        _count_if(F.col("tournament_id").isNull()).alias("null_tournament_id"),
        _count_if(F.col("player").isNull()).alias("null_player"),
    )

    def orphans(key: str, registry: DataFrame, alias: str) -> DataFrame:
        per_key = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
        missing = per_key.join(registry.select(key).distinct(), on=key, how="left_anti")
        return missing.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("long")).scalar().alias(alias)

    distinct_rows = fact.select(*FACT_COLUMNS).distinct().agg(F.count(F.lit(1))).scalar()
    one_row = basic.select(
        "*",
        orphans("deck_id", t[DIM], "orphan_deck_id"),
        orphans("tournament_id", t[EVENTS], "orphan_tournament_id"),
        distinct_rows.alias("_distinct"),
    )
    return one_row.select(
        "total_rows", "null_deck_id", "orphan_deck_id", "null_position", "nonpositive_position", "null_date",
        "null_tournament_id", "orphan_tournament_id", "null_player",
        (F.col("total_rows") - F.col("_distinct")).alias("repeated_rows"),
    )


ORPHAN_RESULTS_SQL = """
SELECT deck_id, count(*) AS rows, min(date) AS first_date, max(date) AS last_date, max(loaded_at) AS last_loaded_at
FROM tournaments_fact
WHERE deck_id IS NOT NULL AND deck_id NOT IN (SELECT deck_id FROM decks_dim)
GROUP BY deck_id
"""


def orphan_results(spark: SparkSession, root: str) -> DataFrame:
    """Deck ids used by results but absent from the registry, with what they lose."""
    fact, dim = scan_table(spark, root, FACT), scan_table(spark, root, DIM)
    per_id = fact.where(F.col("deck_id").isNotNull()).groupBy("deck_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return per_id.join(dim.select("deck_id"), on="deck_id", how="left_anti")


DUPLICATE_RESULT_ROWS_SQL = """
SELECT deck_id, position, date, tournament_id, player, wins, losses, draws, loaded_at, count(*) AS copies
FROM tournaments_fact
GROUP BY ALL HAVING count(*) >= 2
"""


def duplicate_result_rows(spark: SparkSession, root: str) -> DataFrame:
    """Groups of rows identical in all nine columns (nulls equal), with their size."""
    fact = scan_table(spark, root, FACT)
    return (
        fact.groupBy(*FACT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


DUPLICATE_DECK_IDS_SQL = """
WITH d AS (
  SELECT deck_id, count(*) AS copies, count(DISTINCT coalesce(deck, chr(0) || 'null')) > 1 AS names_differ
  FROM decks_dim GROUP BY deck_id HAVING count(*) >= 2
)
SELECT d.deck_id, d.copies, d.names_differ,
       (SELECT count(*) FROM tournaments_fact f WHERE f.deck_id = d.deck_id) AS fact_rows
FROM d
"""


def duplicate_deck_ids(spark: SparkSession, root: str) -> DataFrame:
    """Registry ids that occur more than once, whether their names differ, and their results."""
    fact, dim = scan_table(spark, root, FACT), scan_table(spark, root, DIM)
    names = F.count_distinct("deck") + F.max(F.col("deck").isNull().cast("int"))
    dups = dim.groupBy("deck_id").agg(
        F.count(F.lit(1)).alias("copies"), (names > 1).alias("names_differ")
    ).where(F.col("copies") >= 2)
    per_id = fact.where(F.col("deck_id").isNotNull()).groupBy("deck_id").agg(F.count(F.lit(1)).alias("fact_rows"))
    return dups.join(per_id, on="deck_id", how="left").select(
        "deck_id", "copies", "names_differ", F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows")
    )


LABEL_COLLISIONS_SQL = """
SELECT lower(deck) AS label, count(DISTINCT deck) AS raw_names, count(DISTINCT deck_id) AS deck_ids
FROM decks_dim WHERE deck IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT deck) >= 2
"""


def label_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Labels reached from two or more byte-different stored names."""
    dim = scan_table(spark, root, DIM).where(F.col("deck").isNotNull())
    return (
        dim.groupBy(lower_label("deck").alias("label"))
        .agg(F.count_distinct("deck").alias("raw_names"), F.count_distinct("deck_id").alias("deck_ids"))
        .where(F.col("raw_names") >= 2)
    )


UNUSED_DECKS_SQL = """
SELECT deck_id, count(*) AS registry_rows FROM decks_dim
WHERE deck_id NOT IN (SELECT deck_id FROM tournaments_fact WHERE deck_id IS NOT NULL)
GROUP BY deck_id
"""


def unused_decks(spark: SparkSession, root: str) -> DataFrame:
    """Registered deck ids with no result at all."""
    fact, dim = scan_table(spark, root, FACT), scan_table(spark, root, DIM)
    used = fact.where(F.col("deck_id").isNotNull()).select("deck_id").distinct()
    per_id = dim.groupBy("deck_id").agg(F.count(F.lit(1)).alias("registry_rows"))
    return per_id.join(used, on="deck_id", how="left_anti")


STANDINGS_RECONCILIATION_SQL = """
WITH r AS (
  SELECT tournament_id, count(*) AS n, count(*) FILTER (WHERE position <= 4) AS k
  FROM tournaments_fact WHERE tournament_id IS NOT NULL GROUP BY 1
)
SELECT t.tournament_id, t.status, t.players AS registered, coalesce(r.n, 0) AS reported_rows,
       coalesce(r.k, 0) AS top4_rows,
       CASE WHEN t.status = 'cancelled' AND coalesce(r.n, 0) > 0 THEN 'cancelled_with_results'
            WHEN t.status = 'completed' AND coalesce(r.n, 0) = 0 THEN 'no_results'
            WHEN t.players IS NOT NULL AND coalesce(r.n, 0) > t.players THEN 'excess'
            WHEN t.players IS NOT NULL AND coalesce(r.n, 0) < t.players THEN 'partial'
            ELSE 'ok' END AS issue
FROM tournaments t LEFT JOIN r ON r.tournament_id = t.tournament_id
"""


def standings_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Registered entrants against stored standings, per registered event."""
    fact, events = scan_table(spark, root, FACT), scan_table(spark, root, EVENTS)
    per_event = fact.where(F.col("tournament_id").isNotNull()).groupBy("tournament_id").agg(
        F.count(F.lit(1)).alias("_n"), _count_if(F.col("position") <= 4).alias("_k")
    )
    joined = events.select("tournament_id", "status", F.col("players").alias("registered")).join(
        per_event, on="tournament_id", how="left"
    )
    n = F.coalesce("_n", F.lit(0)).cast("long")
    reg = F.col("registered")
    issue = (
        F.when((F.col("status") == "cancelled") & (n > 0), "cancelled_with_results")
        .when((F.col("status") == "completed") & (n == 0), "no_results")
        .when(reg.isNotNull() & (n > reg), "excess")
        .when(reg.isNotNull() & (n < reg), "partial")
        .otherwise("ok")
    )
    return joined.select(
        "tournament_id", "status", "registered", n.alias("reported_rows"),
        F.coalesce("_k", F.lit(0)).cast("long").alias("top4_rows"), issue.alias("issue"),
    )


LATE_LOADED_RESULTS_SQL = """
SELECT date_trunc('month', date)::DATE AS month, count(*) AS rows,
       count(*) FILTER (WHERE CAST(loaded_at AS DATE) - date > 30) AS late_rows,
       (count(*) FILTER (WHERE CAST(loaded_at AS DATE) - date > 30)) / count(*) AS late_share
FROM tournaments_fact WHERE date IS NOT NULL GROUP BY 1
"""


def late_loaded_results(spark: SparkSession, root: str) -> DataFrame:
    """Per event month: results loaded more than 30 days after the event."""
    fact = scan_table(spark, root, FACT).where(F.col("date").isNotNull())
    late = F.datediff(F.to_date("loaded_at"), F.col("date")) > 30
    return (
        fact.groupBy(month_start("date").alias("month"))
        .agg(F.count(F.lit(1)).alias("rows"), _count_if(late).alias("late_rows"))
        .withColumn("late_share", F.col("late_rows") / F.col("rows"))
    )


POSITION_ANOMALIES_SQL = """
WITH p AS (
  SELECT f.tournament_id, f.position, count(*) AS n, count(DISTINCT f.player) AS players
  FROM tournaments_fact f WHERE f.tournament_id IS NOT NULL GROUP BY 1, 2
), e AS (
  SELECT p.tournament_id, sum(n) AS rows,
    coalesce(sum(n) FILTER (WHERE p.position IS NULL), 0) AS null_positions,
    coalesce(sum(n) FILTER (WHERE p.position <= 0), 0) AS nonpositive_positions,
    coalesce(sum(n) FILTER (WHERE p.position > t.players), 0) AS beyond_field,
    count(*) FILTER (WHERE p.position IS NOT NULL AND p.players >= 2) AS shared_positions
  FROM p LEFT JOIN tournaments t ON t.tournament_id = p.tournament_id
  GROUP BY p.tournament_id
)
SELECT tournament_id, rows::BIGINT, null_positions::BIGINT, nonpositive_positions::BIGINT,
       beyond_field::BIGINT, shared_positions::BIGINT
FROM e WHERE null_positions > 0 OR nonpositive_positions > 0 OR beyond_field > 0 OR shared_positions > 0
"""


def position_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Events with missing, non-positive, out-of-field or shared positions."""
    fact, events = scan_table(spark, root, FACT), scan_table(spark, root, EVENTS)
    per_place = fact.where(F.col("tournament_id").isNotNull()).groupBy("tournament_id", "position").agg(
        F.count(F.lit(1)).alias("_n"), F.count_distinct("player").alias("_players")
    )
    sized = per_place.join(events.select("tournament_id", "players"), on="tournament_id", how="left")
    pos = F.col("position")

    def rows_where(cond):
        return F.sum(F.when(cond, F.col("_n")).otherwise(F.lit(0))).cast("long")

    per_event = sized.groupBy("tournament_id").agg(
        F.sum("_n").cast("long").alias("rows"),
        rows_where(pos.isNull()).alias("null_positions"),
        rows_where(pos <= 0).alias("nonpositive_positions"),
        rows_where(pos > F.col("players")).alias("beyond_field"),
        _count_if(pos.isNotNull() & (F.col("_players") >= 2)).alias("shared_positions"),
    )
    flagged = (
        (F.col("null_positions") > 0) | (F.col("nonpositive_positions") > 0)
        | (F.col("beyond_field") > 0) | (F.col("shared_positions") > 0)
    )
    return per_event.where(flagged)


EVENT_LOAD_STATUS_SQL = """
WITH f AS (SELECT DISTINCT tournament_id FROM tournaments_fact WHERE tournament_id IS NOT NULL),
m AS (SELECT tournament_id, count(*) AS n, max(received_at) AS last FROM standings_feed GROUP BY 1)
SELECT t.tournament_id, t.status, f.tournament_id IS NOT NULL AS in_fact, coalesce(m.n, 0) AS feed_messages,
       m.last AS last_received_at,
       CASE WHEN f.tournament_id IS NOT NULL THEN 'stored' WHEN coalesce(m.n, 0) > 0 THEN 'in_feed'
            WHEN t.status = 'completed' THEN 'missing' ELSE t.status END AS state
FROM tournaments t LEFT JOIN f ON f.tournament_id = t.tournament_id
LEFT JOIN m ON m.tournament_id = t.tournament_id
"""


def event_load_status(spark: SparkSession, root: str) -> DataFrame:
    """Per registered event: stored, waiting in the feed, or missing."""
    t = scan_tables(spark, root, [EVENTS, FACT, FEED])
    stored = (
        t[FACT].where(F.col("tournament_id").isNotNull()).select("tournament_id").distinct()
        .withColumn("in_fact", F.lit(True))
    )
    feed = t[FEED].groupBy("tournament_id").agg(
        F.count(F.lit(1)).alias("feed_messages"), F.max("received_at").alias("last_received_at")
    )
    joined = (
        t[EVENTS].select("tournament_id", "status")
        .join(stored, on="tournament_id", how="left")
        .join(feed, on="tournament_id", how="left")
    )
    in_fact = F.coalesce("in_fact", F.lit(False))
    messages = F.coalesce("feed_messages", F.lit(0)).cast("long")
    state = (
        F.when(in_fact, "stored").when(messages > 0, "in_feed")
        .when(F.col("status") == "completed", "missing").otherwise(F.col("status"))
    )
    return joined.select(
        "tournament_id", "status", in_fact.alias("in_fact"), messages.alias("feed_messages"),
        "last_received_at", state.alias("state"),
    )


def store_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """The five columns the report reads, with expected and stored types.

    A missing table stops the job with its path before anything runs.
    """
    tables = scan_tables(spark, root, sorted({t for t, _, _ in REPORT_COLUMNS}))
    return schema_check(spark, tables)

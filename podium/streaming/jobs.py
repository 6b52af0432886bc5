"""Structured Streaming jobs over the results table, the standings feed and the change log.

Every job follows one pattern:

* the source is a file stream over the stored table (new files are new data),
  with a declared schema;
* the stateful part (counts per deck id, the best message per event, the
  winning change per deck id) is a streaming aggregation whose state lives in
  the checkpoint, so a restart resumes without losing or repeating input;
* each micro-batch is published by ``foreachBatch`` as one versioned table
  named after the batch id (``podium.sources.store``). A retried batch
  rewrites the same version, so the sink is idempotent, and readers see only
  committed batches.

``run_*`` functions take explicit source, checkpoint and sink locations and
run until the available input is consumed (``availableNow``); they can equally
be started with a processing-time trigger and left running. The
``(spark, root)`` forms keep both locations for each store under the shared
folder (``stream_home``), so a later call reads only files that are new.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from podium.functions.columns import lower_label
from podium.operators import feed as FD
from podium.operators import registry as RG
from podium.operators import stats as S
from podium.session import ship_library, work_dir
from podium.sources import store
from podium.sources.tables import scan_table, table_path

FACT = "tournaments_fact"
DIM = "decks_dim"
FEED = "standings_feed"
CHANGES = "deck_changes"
# Raised whenever a job keeps its progress or its output in another form.
STATE_VERSION = 1
LATE_AFTER = "31 days"  # 30 days after the event day ends


def stream_table(spark: SparkSession, root: str, name: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over a stored table (a folder of files, or one file)."""
    path = table_path(root, name)
    local = path.removeprefix("file:")
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if "://" not in path and os.path.isfile(local):
        return reader.option("pathGlobFilter", os.path.basename(local)).parquet(os.path.dirname(local))
    return reader.parquet(path)


def stream_home(spark: SparkSession, job: str, root: str, streamed: str, static: Sequence[str] = ()) -> str:
    """The folder where ``job`` keeps its progress over the store ``root``, the same in every call.

    A job starts anew when a table it joins (``static``) has changed, or when the streamed table is one file that was
    replaced; new files in a table's folder are what it resumes with. Only file names, sizes and times are read.
    """
    kept = hashlib.sha1(root.encode("utf-8"))
    for name in (streamed, *static):
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(root, name))
        files = files.select("path", "length", F.unix_micros("modificationTime").alias("at"))
        if name == streamed:
            files = files.where(F.col("path").endswith(f"/{name}.parquet"))
        kept.update(repr(files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "at").cast("decimal(38,0)"))).first()).encode())
    return work_dir(spark, job, f"state-v{STATE_VERSION}", kept.hexdigest()[:16])


def _batch_version(batch_id: int) -> str:
    return f"batch-{batch_id:020d}"


def _run(query_builder, checkpoint: str):
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def latest_batch(spark: SparkSession, sink: str) -> DataFrame | None:
    """The newest committed micro-batch table of a sink that republishes in full."""
    return store.read_current(spark, sink)


def latest_rows_per_key(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """Across committed micro-batches that publish changed keys only, the newest rows per key."""
    commits = spark.read.schema(store.COMMIT_SCHEMA).json(store.commits_path(sink)).select("version").distinct()
    rows = spark.read.parquet(f"{sink.rstrip('/')}/data").join(commits, on="version", how="left_semi")
    newest = F.max("version").over(Window.partitionBy(*keys))
    return rows.withColumn("_newest", newest).where(F.col("version") == F.col("_newest")).drop("_newest", "version")


# --- performance report -----------------------------------------------------------


def run_performance_report(spark: SparkSession, root: str, checkpoint: str, sink: str) -> DataFrame:
    """Keep the full report current while results stream in; return the final one.

    State: per deck id totals (count, top-4 count, first and last date), a
    complete-mode aggregation bounded by the number of deck ids. Each batch
    joins the totals to the registry and publishes the whole classified
    report, so the mean and the quadrants move as results arrive.
    """
    fact_schema = scan_table(spark, root, FACT).schema
    dim = scan_table(spark, root, DIM)
    totals = S.per_key_totals(stream_table(spark, root, FACT, fact_schema))

    def publish(batch: DataFrame, batch_id: int) -> None:
        stats = S.materialize(S.finish_stats(S.name_totals(batch, dim)))
        report = S.report_order(S.classify(stats)).select(*S.REPORT_COLUMNS)
        store.publish(report, sink, version=_batch_version(batch_id))

    _run(totals.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    return latest_batch(spark, sink)


def streaming_performance_report(spark: SparkSession, root: str) -> DataFrame:
    """The report kept current from the results stream; the final report is returned."""
    base = stream_home(spark, "stream_report", root, FACT, [DIM])
    return run_performance_report(spark, root, f"{base}/checkpoint", f"{base}/report")


# --- daily appearances with late data --------------------------------------------


STREAMING_DAILY_APPEARANCES_SQL = """
SELECT f.date, lower(d.deck) AS label, count(*) AS appearances,
       count(*) FILTER (WHERE f.position <= 4) AS top_count
FROM tournaments_fact f JOIN decks_dim d ON f.deck_id = d.deck_id
WHERE f.date IS NOT NULL AND f.loaded_at <= f.date + INTERVAL 31 DAY
GROUP BY 1, 2
"""


def run_daily_appearances(
    spark: SparkSession, root: str, checkpoint: str, sink: str, late_sink: str
) -> DataFrame:
    """Daily appearances and top-4 finishes per label, leaving out results loaded late.

    A result is late when it is loaded more than 30 days after its event day
    ends (``date + 31 days``). Late rows go to a side table; the others are
    counted per (date, label) under an event-time watermark, so state for
    days that can no longer change is dropped.
    """
    fact_schema = scan_table(spark, root, FACT).schema
    labels = scan_table(spark, root, DIM).select("deck_id", lower_label("deck").alias("label"))
    rows = stream_table(spark, root, FACT, fact_schema).where(F.col("date").isNotNull())
    # Load times are UTC wall-clock times; comparing them without a time zone
    # keeps the rule independent of the session's zone.
    deadline = F.col("date").cast("timestamp_ntz") + F.expr(f"INTERVAL {LATE_AFTER}")
    flagged = rows.withColumn("_late", F.col("loaded_at").cast("timestamp_ntz") > deadline)

    late = flagged.where(F.col("_late")).drop("_late")
    _run(
        late.writeStream.outputMode("append").format("parquet").option("path", late_sink),
        f"{checkpoint}/late",
    )

    counts = (
        flagged.where(~F.col("_late"))
        .withColumn("_event", F.col("date").cast("timestamp"))
        .withWatermark("_event", LATE_AFTER)
        .join(labels, on="deck_id", how="inner")
        .groupBy("_event", "date", "label")
        .agg(F.count(F.lit(1)).alias("appearances"), F.count_if(F.col("position") <= 4).alias("top_count"))
        .drop("_event")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.publish(batch, sink, version=_batch_version(batch_id))

    _run(counts.writeStream.outputMode("update").foreachBatch(publish), f"{checkpoint}/counts")
    return latest_rows_per_key(spark, sink, ["date", "label"]).select("date", "label", "appearances", "top_count")


def streaming_daily_appearances(spark: SparkSession, root: str) -> DataFrame:
    """Daily appearances per label from the results stream, late results left out."""
    base = stream_home(spark, "stream_daily", root, FACT, [DIM])
    return run_daily_appearances(spark, root, f"{base}/checkpoint", f"{base}/daily", f"{base}/late_results")


# --- standings feed ----------------------------------------------------------------


def _best_messages(spark: SparkSession, root: str, checkpoint: str, quarantine_sink: str) -> DataFrame:
    """Streaming state: per event, the well-formed message that counts so far."""
    ship_library(spark)
    feed_schema = scan_table(spark, root, FEED).schema
    checked = FD.with_fault(stream_table(spark, root, FEED, feed_schema))
    bad = checked.where(F.col("reason").isNotNull()).select("message_id", "tournament_id", "received_at", "reason")
    _run(
        bad.writeStream.outputMode("append").format("parquet").option("path", quarantine_sink),
        f"{checkpoint}/quarantine",
    )
    good = checked.where(F.col("reason").isNull())
    best = F.max(F.struct("revision", (-F.col("message_id")).alias("_neg_id"), "message_id", "received_at", "payload"))
    return good.groupBy("tournament_id").agg(best.alias("_m")).select(
        "tournament_id",
        F.col("_m.message_id").alias("message_id"),
        F.col("_m.revision").alias("revision"),
        F.col("_m.received_at").alias("received_at"),
        F.expr("try_parse_json(_m.payload)").alias("_v"),
    )


def run_feed_ingest(spark: SparkSession, root: str, checkpoint: str, sink: str, quarantine_sink: str) -> DataFrame:
    """Load standings messages into result rows; a newer revision replaces an event's rows.

    Each batch publishes the rows of the events whose chosen message was
    touched; the current table is, per event, its rows from the newest batch.
    """
    best = _best_messages(spark, root, checkpoint, quarantine_sink)

    def publish(batch: DataFrame, batch_id: int) -> None:
        entries = FD.standings_entries(batch)
        rows = FD.result_rows(entries).withColumn("_has_rows", F.lit(True))
        # Events whose chosen message has no entries still replace earlier rows.
        empty = batch.select("tournament_id").join(entries.select("tournament_id"), "tournament_id", "left_anti")
        marker = empty.select(
            F.lit(None).cast("long").alias("deck_id"), F.lit(None).cast("int").alias("position"),
            F.lit(None).cast("date").alias("date"), "tournament_id", F.lit(None).cast("string").alias("player"),
            F.lit(None).cast("int").alias("wins"), F.lit(None).cast("int").alias("losses"),
            F.lit(None).cast("int").alias("draws"), F.lit(None).cast(rows.schema["loaded_at"].dataType).alias("loaded_at"),
            F.lit(False).alias("_has_rows"),
        )
        store.publish(rows.unionByName(marker), sink, version=_batch_version(batch_id))

    _run(best.writeStream.outputMode("update").foreachBatch(publish), f"{checkpoint}/best")
    return (
        latest_rows_per_key(spark, sink, ["tournament_id"])
        .where(F.col("_has_rows"))
        .drop("_has_rows")
    )


def streaming_feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Result rows loaded continuously from the standings feed."""
    base = stream_home(spark, "stream_feed", root, FEED)
    return run_feed_ingest(spark, root, f"{base}/checkpoint", f"{base}/results", f"{base}/quarantine")


def run_live_top8(spark: SparkSession, root: str, checkpoint: str, sink: str, quarantine_sink: str) -> DataFrame:
    """Live top 8 of each event from its latest well-formed revision."""
    best = _best_messages(spark, root, checkpoint, quarantine_sink)

    def publish(batch: DataFrame, batch_id: int) -> None:
        entries = FD.standings_entries(batch)
        top = entries.where(F.col("rank").between(1, 8)).select(
            "tournament_id", "revision", "entry_index", "rank", "player", "deck", F.lit(True).alias("_has_rows")
        )
        empty = batch.select("tournament_id", "revision").join(top.select("tournament_id"), "tournament_id", "left_anti")
        marker = empty.select(
            "tournament_id", "revision", F.lit(None).cast("int").alias("entry_index"),
            F.lit(None).cast("int").alias("rank"), F.lit(None).cast("string").alias("player"),
            F.lit(None).cast("string").alias("deck"), F.lit(False).alias("_has_rows"),
        )
        store.publish(top.unionByName(marker), sink, version=_batch_version(batch_id))

    _run(best.writeStream.outputMode("update").foreachBatch(publish), f"{checkpoint}/best")
    return latest_rows_per_key(spark, sink, ["tournament_id"]).where(F.col("_has_rows")).drop("_has_rows")


def live_event_top8(spark: SparkSession, root: str) -> DataFrame:
    """Each event's current top 8 from the standings stream."""
    base = stream_home(spark, "stream_top8", root, FEED)
    return run_live_top8(spark, root, f"{base}/checkpoint", f"{base}/top8", f"{base}/quarantine")


# --- deck registry -----------------------------------------------------------------


def run_deck_changes_upsert(spark: SparkSession, root: str, checkpoint: str, sink: str) -> DataFrame:
    """Merge the change-log stream into the registry; publish the registry per batch.

    State: the winning change per deck id (greatest changed_at, then
    change_id), so a change that arrives after a later one has no effect.
    """
    dim = scan_table(spark, root, DIM).select("deck_id", "deck")
    changes_schema = scan_table(spark, root, CHANGES).schema
    latest = RG.latest_changes(stream_table(spark, root, CHANGES, changes_schema))

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.publish(RG.apply_changes(dim, batch), sink, version=_batch_version(batch_id))

    _run(latest.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    return latest_batch(spark, sink)


def streaming_deck_changes_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The registry after streaming the change log into it."""
    base = stream_home(spark, "stream_registry", root, CHANGES, [DIM])
    return run_deck_changes_upsert(spark, root, f"{base}/checkpoint", f"{base}/decks_dim")

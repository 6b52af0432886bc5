"""Deck registry maintenance: applying the change log, its history, and name clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.columns import canonical_name
from podium.operators.components import connected_components
from podium.session import checkpoint_root, ship_library

INSERT, UPDATE, DELETE = "insert", "update", "delete"


def normalised_op() -> F.Column:
    """The change operation ignoring case and surrounding spaces."""
    return F.lower(F.trim(F.col("op")))


def latest_changes(changes: DataFrame) -> DataFrame:
    """The change that wins per deck id: greatest ``changed_at``, then ``change_id``.

    A partial max over a struct, so a deck with many changes costs one partial
    row per task.
    """
    best = F.max(F.struct("changed_at", "change_id", normalised_op().alias("op"), "deck"))
    return changes.groupBy("deck_id").agg(best.alias("_c")).select(
        "deck_id",
        F.col("_c.op").alias("op"),
        F.col("_c.deck").alias("deck"),
        F.col("_c.changed_at").alias("changed_at"),
        F.col("_c.change_id").alias("change_id"),
    )


def apply_changes(registry: DataFrame, latest: DataFrame) -> DataFrame:
    """Merge the winning change of each id into the registry, which keeps its columns.

    Ids without a change keep their rows (repeats included); an insert or
    update renames every row of its id, or adds one row for a new id, created
    when the change took effect; a delete removes the id.
    """
    upserts = latest.where(F.col("op").isin(INSERT, UPDATE)).select("deck_id", F.col("deck").alias("_new"), "changed_at")
    untouched = registry.join(latest.select("deck_id"), on="deck_id", how="left_anti").select(registry.columns)
    renamed = registry.join(upserts.drop("changed_at"), on="deck_id").withColumn("deck", F.col("_new")).select(registry.columns)
    known = {"deck_id": F.col("deck_id"), "deck": F.col("_new"), "created_at": F.col("changed_at")}
    added = upserts.join(registry.select("deck_id").distinct(), on="deck_id", how="left_anti").select(
        *[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in registry.schema]
    )
    return untouched.unionByName(renamed).unionByName(added)


def change_history(changes: DataFrame) -> DataFrame:
    """Each change with the interval during which it was its deck's current state.

    A window per deck id ordered by (changed_at, change_id): only ``lead`` is
    needed, which streams over the sorted partition.
    """
    order = Window.partitionBy("deck_id").orderBy("changed_at", "change_id")
    next_at = F.lead("changed_at").over(order)
    is_last = F.lead("change_id").over(order).isNull()
    return changes.select(
        "change_id",
        "deck_id",
        "deck",
        (normalised_op() == DELETE).alias("deleted"),
        F.col("changed_at").alias("valid_from"),
        next_at.alias("valid_to"),
        is_last.alias("is_current"),
    )


def name_edges(registry: DataFrame) -> DataFrame:
    """Distinct (deck_id, canonical name) links; empty or null names give no link."""
    ship_library(registry.sparkSession)
    canonical = canonical_name(F.col("deck"))
    return (
        registry.select("deck_id", canonical.alias("name"))
        .where(F.col("name").isNotNull() & (F.length("name") > 0))
        .distinct()
    )


def connected_ids(registry: DataFrame) -> DataFrame:
    """Components of the bipartite graph of deck ids and canonical names.

    Linking each id to the smallest id under each of its names keeps the
    components and leaves only ids as nodes, one link per edge however many
    ids share a name. A chain of n ids then needs about log n rounds.
    """
    checkpoint_root(registry.sparkSession)
    edges = name_edges(registry).checkpoint(eager=True)
    smallest = edges.groupBy("name").agg(F.min("deck_id").alias("first_id"))
    components = connected_components(edges.join(smallest, on="name").select("deck_id", "first_id"))
    labels = registry.select("deck_id").distinct().join(components.withColumnRenamed("node", "deck_id"), on="deck_id", how="left")
    labels = labels.select("deck_id", F.coalesce("component", "deck_id").alias("cluster_id"))
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_ids"))
    names = (
        edges.join(labels, on="deck_id").select("cluster_id", "name").distinct()
        .groupBy("cluster_id").agg(F.count(F.lit(1)).alias("names"))
    )
    return (
        labels.join(sizes, on="cluster_id")
        .join(names, on="cluster_id", how="left")
        .select("deck_id", "cluster_id", "cluster_ids", F.coalesce("names", F.lit(0)).cast("long").alias("names"))
    )


def names_as_of(keys: DataFrame, registry: DataFrame, changes: DataFrame) -> DataFrame:
    """The deck name in effect at the end of each key's event day (an as-of join).

    ``keys`` holds ``deck_id, date`` plus any payload columns. The winning
    change is the latest one (by changed_at, then change_id) before the day
    after ``date``: an insert or update gives its name, a delete drops the
    key. Keys of decks with no change by then take every registry row of
    their id, as the report does.

    Keys and changes of one deck are merged into one time line and the last
    change seen is carried forward with a window per deck id; a deck's time
    line holds its distinct event days plus its changes, however many results
    it has.
    """
    payload = [c for c in keys.columns if c not in ("deck_id", "date")]
    cutoff = F.date_add("date", 1).cast("timestamp")
    events = keys.select(
        "deck_id", "date", *payload,
        cutoff.alias("_t"), F.lit(0).alias("_kind"), F.lit(None).cast("long").alias("_cid"),
        F.lit(None).cast("struct<op:string,deck:string>").alias("_change"),
    )
    log = changes.select(
        "deck_id", F.lit(None).cast("date").alias("date"),
        *[F.lit(None).cast(keys.schema[c].dataType).alias(c) for c in payload],
        F.col("changed_at").cast("timestamp").alias("_t"), F.lit(1).alias("_kind"), F.col("change_id").alias("_cid"),
        F.struct(normalised_op().alias("op"), "deck").alias("_change"),
    )
    line = Window.partitionBy("deck_id").orderBy("_t", "_kind", "_cid").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.unionByName(log).withColumn("_last", F.last("_change", ignorenulls=True).over(line))
    resolved = carried.where(F.col("_kind") == 0)
    changed = resolved.where(F.col("_last").isNotNull() & F.col("_last.op").isin(INSERT, UPDATE)).select(
        "deck_id", "date", *payload, F.col("_last.deck").alias("deck")
    )
    unchanged = resolved.where(F.col("_last").isNull()).select("deck_id", "date", *payload).join(
        registry.select("deck_id", "deck"), on="deck_id", how="inner"
    )
    return changed.unionByName(unchanged)

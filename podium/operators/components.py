"""Connected components by alternating large-star and small-star steps.

Each step links nodes to the smallest neighbour they know, so a chain of n
nodes needs about log n rounds rather than n. Every step is a grouped minimum
and a join: no component is ever gathered in one place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.session import remove_step, shared_root, write_step


def _written(df: DataFrame, folder: str, step: int) -> DataFrame:
    path = f"{folder}/step={step}"
    write_step(df, path)
    if step:
        remove_step(df.sparkSession, f"{folder}/step={step - 1}")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _star(ends: DataFrame) -> DataFrame:
    """``ends`` (a, b) with the smallest node known to each ``a``."""
    return ends.join(ends.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low")), "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for the two columns of ``links``.

    Nodes are numbers of one type. Links may repeat, run either way or join a
    node to itself; nodes without a link to another node, and nulls, are left
    out.
    """
    folder = f"{shared_root(links.sparkSession)}/podium/components-{uuid.uuid4().hex}"
    links = links.toDF("a", "b").filter("a != b")
    links = _written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), folder, 0)
    state, step = None, 0
    while True:
        summary = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if summary == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        state, step = summary, step + 1
        both = links.union(links.select("b", "a"))
        large = _star(both).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = _star(large)
        small = low.select(F.col("b").alias("a"), F.col("low").alias("b")).union(low.select("a", "low"))
        links = _written(small.filter("a != b").distinct(), folder, step)

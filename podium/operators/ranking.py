"""Top-k with ties, without a global window over the whole input.

``rank = 1 + number of rows with a strictly greater value``; every row with
rank <= k is kept, so boundary ties all stay. Only the distinct values can
carry a rank <= k, and there are at most k of them, so the ranking window runs
over at most k rows; the ranks are then joined back as a broadcast of a table
whose size is bounded by k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, value: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows of ``df`` whose rank by descending ``value`` is at most ``k``."""
    if k <= 0:
        return df.withColumn(rank_col, F.lit(None).cast("int")).limit(0)
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(value)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .orderBy(F.desc(value))
        .limit(k)
    )
    above = Window.orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(
        value, (F.lit(1) + F.coalesce(F.sum("_rows").over(above), F.lit(0))).cast("int").alias(rank_col)
    ).where(F.col(rank_col) <= k)
    return df.join(F.broadcast(ranks), on=value, how="inner")

"""Chart-ready tables derived from a performance report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.columns import (
    CATEGORY_STYLES,
    DEFAULT_MARKER_SCALE,
    DEFAULT_RATE_THRESHOLD,
    hover_text,
    marker_size,
)
from podium.sources.tables import require_columns

POINT_COLUMNS = ["label", "appearances", "top_rate", "category", "top_count"]


def category_styles(spark: SparkSession) -> DataFrame:
    """The four categories with their series order and colour (a four-row table)."""
    return spark.createDataFrame(CATEGORY_STYLES, "category string, series_order int, color string")


def scatter_points(report: DataFrame, scale: int = DEFAULT_MARKER_SCALE) -> DataFrame:
    """One bubble per report row of a known category.

    The style table has four rows, so broadcasting it is always safe; the
    inner join drops rows whose category is not one of the four.
    """
    require_columns(report, POINT_COLUMNS)
    styles = F.broadcast(category_styles(report.sparkSession))
    return report.join(styles, on="category", how="inner").select(
        "category",
        "series_order",
        "color",
        "label",
        F.col("appearances").alias("x"),
        F.col("top_rate").cast("double").alias("y"),
        marker_size("appearances", scale).alias("marker_size"),
        hover_text("label", "appearances", "top_rate", "top_count").alias("hover_text"),
    )


def category_summary(report: DataFrame) -> DataFrame:
    """Rows, appearances and top finishes per category; all four categories listed."""
    sizes = report.groupBy("category").agg(
        F.count(F.lit(1)).alias("decks"),
        F.sum("appearances").alias("appearances"),
        F.sum("top_count").alias("top_count"),
    )
    styles = F.broadcast(category_styles(report.sparkSession).drop("color"))
    return (
        styles.join(sizes, on="category", how="left")
        .select(
            "category",
            "series_order",
            F.coalesce("decks", F.lit(0)).cast("long").alias("decks"),
            F.coalesce("appearances", F.lit(0)).cast("long").alias("appearances"),
            F.coalesce("top_count", F.lit(0)).cast("long").alias("top_count"),
        )
        .orderBy("series_order")
    )


def quadrant_thresholds(stats: DataFrame, rate_threshold: float = DEFAULT_RATE_THRESHOLD) -> DataFrame:
    """The chart's two guide lines: the fixed rate threshold and the mean count.

    A global aggregate always returns one row, with a null mean when the
    statistics are empty.
    """
    return stats.agg(F.avg("appearances").alias("mean_appearances")).select(
        F.lit(float(rate_threshold)).alias("rate_threshold"), "mean_appearances"
    )


def category_rows(report: DataFrame, category: str) -> DataFrame:
    """The report rows of one category, matched exactly."""
    return report.where(F.col("category") == F.lit(category))

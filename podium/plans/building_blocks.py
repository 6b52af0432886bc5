"""The report's building blocks, each run on its own over the stored tables.

Every step of the report — scanning, joining, counting, rounding,
classifying, styling — is exposed here as a job of its own, so that each can
be inspected, tested and reused on the full tables. They are the same
functions the report jobs compose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.columns import (
    conversion_rate as rate_of,
    conversion_rate_f32 as rate_f32_of,
    format_rate as format_rate_of,
    hover_text as hover_text_of,
    lower_label as lower_label_of,
    marker_size as marker_size_of,
    quadrant,
)
from podium.operators import stats as S
from podium.operators.points import POINT_COLUMNS, category_styles
from podium.session import work_dir
from podium.sources import store
from podium.sources.tables import is_empty, lowercase_columns as lower_columns, require_columns as required
from podium.sources.tables import scan_table

FACT = "tournaments_fact"
DIM = "decks_dim"


def _fact_dim(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return scan_table(spark, root, FACT), scan_table(spark, root, DIM)


def _totals(spark: SparkSession, root: str) -> DataFrame:
    """Per stored name totals over the joined results (no minimum support)."""
    fact, dim = _fact_dim(spark, root)
    return S.name_totals(S.per_key_totals(fact), dim)


def _report(spark: SparkSession, root: str) -> DataFrame:
    fact, dim = _fact_dim(spark, root)
    return S.performance_report(fact, dim, ordered=False)


def scan_tables(spark: SparkSession, root: str) -> DataFrame:
    """The two stored tables the report reads, with their row and column counts.

    A missing table stops the job with its path.
    """
    fact, dim = _fact_dim(spark, root)
    counts = [
        fact.agg(F.count(F.lit(1))).select(F.lit(FACT).alias("table_name"), F.col("count(1)").alias("rows"),
                                           F.lit(len(fact.columns)).alias("columns")),
        dim.agg(F.count(F.lit(1))).select(F.lit(DIM).alias("table_name"), F.col("count(1)").alias("rows"),
                                          F.lit(len(dim.columns)).alias("columns")),
    ]
    return counts[0].unionByName(counts[1])


SCAN_TABLES_SQL = """
SELECT 'tournaments_fact' AS table_name, count(*) AS rows, 9 AS columns FROM tournaments_fact
UNION ALL SELECT 'decks_dim', count(*), 4 FROM decks_dim
"""


def report_sink(spark: SparkSession, root: str) -> DataFrame:
    """Publish the report as a versioned table and return what was published."""
    out = work_dir(spark, "report_sink", fresh=True)
    fact, dim = _fact_dim(spark, root)
    version = store.publish(S.performance_report(fact, dim), out)
    return spark.read.parquet(store.data_path(out, version))


def project_columns(spark: SparkSession, root: str) -> DataFrame:
    """Joined results projected and aliased to the columns the statistics read."""
    fact, dim = _fact_dim(spark, root)
    joined = S.enrich(fact, dim)
    return joined.select(
        F.col("deck").alias("name"), lower_label_of("deck").alias("label"), "position", "date"
    )


PROJECT_COLUMNS_SQL = """
SELECT d.deck AS name, lower(d.deck) AS label, f.position, f.date
FROM tournaments_fact f JOIN decks_dim d ON f.deck_id = d.deck_id
"""


def threshold_predicates(spark: SparkSession, root: str) -> DataFrame:
    """Each result's top-4 test in three-valued logic (null position gives null)."""
    fact = scan_table(spark, root, FACT)
    return fact.select("deck_id", "position", (F.col("position") <= 4).alias("is_top"))


THRESHOLD_PREDICATES_SQL = "SELECT deck_id, position, position <= 4 AS is_top FROM tournaments_fact"


def quadrant_case(spark: SparkSession, root: str) -> DataFrame:
    """The classification inputs and outcome per report row: rate, count, mean, quadrant."""
    fact, dim = _fact_dim(spark, root)
    stats = S.materialize(S.name_stats(fact, dim))
    mean = stats.agg(F.avg("appearances")).scalar()
    return stats.select(
        "label", "top_rate", "appearances", mean.alias("mean_appearances"),
        quadrant("top_rate", "appearances", mean).alias("category"),
    )


def category_filter(spark: SparkSession, root: str) -> DataFrame:
    """Report rows of the 'TOPPERS' quadrant."""
    return _report(spark, root).where(F.col("category") == "TOPPERS")


def lowercase_columns(spark: SparkSession, root: str) -> DataFrame:
    """The report under mixed-case column names, normalised back to lower case."""
    report = _report(spark, root)
    shouted = report.toDF(*[c.upper() if i % 2 else c.title() for i, c in enumerate(report.columns)])
    return lower_columns(shouted)


def require_columns(spark: SparkSession, root: str) -> DataFrame:
    """The five report columns the chart needs, after checking they are all present."""
    return required(_report(spark, root), POINT_COLUMNS).select(*POINT_COLUMNS)


def empty_guard(spark: SparkSession, root: str) -> DataFrame:
    """Whether each stored input and the report hold any row."""
    fact, dim = _fact_dim(spark, root)
    checks = [(FACT, is_empty(fact)), (DIM, is_empty(dim)), ("performance_report", is_empty(_report(spark, root)))]
    return spark.createDataFrame(checks, "case_name string, is_empty boolean")


def fact_dim_join(spark: SparkSession, root: str) -> DataFrame:
    """Inner join of results to the registry on deck_id, all columns of both."""
    fact, dim = _fact_dim(spark, root)
    return fact.join(dim, on="deck_id", how="inner")


def above_mean_flag(spark: SparkSession, root: str) -> DataFrame:
    """Per report name: appearances, the mean over kept names, and whether it is at or above it."""
    fact, dim = _fact_dim(spark, root)
    stats = S.materialize(S.name_stats(fact, dim))
    mean = stats.agg(F.avg("appearances")).scalar()
    return stats.select("label", "appearances", mean.alias("mean_appearances"),
                        (F.col("appearances") >= mean).alias("popular"))


def category_style_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each report row with its series order and colour (four-row style table, broadcast)."""
    report = _report(spark, root)
    return report.join(F.broadcast(category_styles(spark)), on="category", how="inner").select(
        "label", "category", "series_order", "color"
    )


def shared_stats(spark: SparkSession, root: str) -> DataFrame:
    """The per-name statistics with their own mean attached, computed once and read twice."""
    fact, dim = _fact_dim(spark, root)
    stats = S.materialize(S.name_stats(fact, dim))
    return stats.select(*S.STATS_COLUMNS, stats.agg(F.avg("appearances")).scalar().alias("mean_appearances"))


def top_n_count(spark: SparkSession, root: str) -> DataFrame:
    """Top-4 finishes per stored name (null positions never count, 0 does)."""
    return _totals(spark, root).select(F.col(S.NAME).alias("deck"), "top_count")


TOP_N_COUNT_SQL = """
SELECT d.deck, count(*) FILTER (WHERE f.position <= 4) AS top_count
FROM tournaments_fact f JOIN decks_dim d ON f.deck_id = d.deck_id GROUP BY d.deck
"""


def first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest result date per stored name, nulls ignored."""
    return _totals(spark, root).select(F.col(S.NAME).alias("deck"), "first_seen", "last_seen")


FIRST_LAST_SEEN_SQL = """
SELECT d.deck, min(f.date) AS first_seen, max(f.date) AS last_seen
FROM tournaments_fact f JOIN decks_dim d ON f.deck_id = d.deck_id GROUP BY d.deck
"""


def min_support(spark: SparkSession, root: str) -> DataFrame:
    """Stored names with at least two joined results."""
    return _totals(spark, root).where(F.col("appearances") >= 2).select(F.col(S.NAME).alias("deck"), "appearances")


MIN_SUPPORT_SQL = """
SELECT d.deck, count(*) AS appearances
FROM tournaments_fact f JOIN decks_dim d ON f.deck_id = d.deck_id GROUP BY d.deck HAVING count(*) >= 2
"""


def mean_appearances(spark: SparkSession, root: str) -> DataFrame:
    """The unrounded mean appearances over names with at least two results (one row)."""
    fact, dim = _fact_dim(spark, root)
    return S.name_stats(fact, dim).agg(F.avg("appearances").alias("mean_appearances"))


MEAN_APPEARANCES_SQL = """
SELECT avg(appearances)::DOUBLE AS mean_appearances FROM (
  SELECT count(*) AS appearances FROM tournaments_fact f JOIN decks_dim d ON f.deck_id = d.deck_id
  GROUP BY d.deck HAVING count(*) >= 2)
"""


def lower_label(spark: SparkSession, root: str) -> DataFrame:
    """Each registry row's name and its lower-cased label."""
    return scan_table(spark, root, DIM).select("deck_id", "deck", lower_label_of("deck").alias("label"))


LOWER_LABEL_SQL = "SELECT deck_id, deck, lower(deck) AS label FROM decks_dim"


def conversion_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per stored name: top finishes, appearances and the exact half-up two-decimal rate."""
    totals = _totals(spark, root)
    return totals.select(F.col(S.NAME).alias("deck"), "top_count", "appearances",
                         rate_of("top_count", "appearances").alias("top_rate"))


CONVERSION_RATE_SQL = """
SELECT d.deck, count(*) FILTER (WHERE f.position <= 4) AS top_count, count(*) AS appearances,
       CAST((20000 * count(*) FILTER (WHERE f.position <= 4) + count(*)) // (2 * count(*)) AS DOUBLE) / 100
         AS top_rate
FROM tournaments_fact f JOIN decks_dim d ON f.deck_id = d.deck_id GROUP BY d.deck
"""


def conversion_rate_f32(spark: SparkSession, root: str) -> DataFrame:
    """Per stored name: the rate through single-precision steps."""
    totals = _totals(spark, root)
    return totals.select(F.col(S.NAME).alias("deck"), "top_count", "appearances",
                         rate_f32_of("top_count", "appearances").alias("top_rate"))


def marker_size(spark: SparkSession, root: str) -> DataFrame:
    """Bubble size per report row: three times the appearances."""
    return _report(spark, root).select("label", "appearances", marker_size_of("appearances").alias("marker_size"))


def format_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per report row, the rate printed with two decimals and a percent sign."""
    return _report(spark, root).select("label", "top_rate", format_rate_of("top_rate").alias("rate_text"))


FORMAT_RATE_SQL = """
SELECT label, top_rate, printf('%.2f%%', top_rate) AS rate_text FROM ({report})
""".replace("{report}", """
  SELECT lower(d.deck) AS label,
         CAST((20000 * count(*) FILTER (WHERE f.position <= 4) + count(*)) // (2 * count(*)) AS DOUBLE) / 100
           AS top_rate
  FROM tournaments_fact f JOIN decks_dim d ON f.deck_id = d.deck_id GROUP BY d.deck HAVING count(*) >= 2""")


def hover_text(spark: SparkSession, root: str) -> DataFrame:
    """Per report row, the plain-text tooltip of its bubble."""
    return _report(spark, root).select(
        "label", hover_text_of("label", "appearances", "top_rate", "top_count").alias("hover_text")
    )

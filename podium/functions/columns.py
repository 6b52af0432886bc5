"""Column expressions shared by the report jobs.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so
that it runs inside whole-stage code generation. The one exception is
``canonical_name``, which needs Unicode normalisation that Spark SQL lacks; it
is a vectorised Pandas UDF meant for the (small) dimension side only.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The four quadrant labels of the report, in series order, with the colour each
# series is drawn in. The labels and colours are part of the published output.
TOPPERS = "TOPPERS"
HIDDEN_GEMS = "HIDDEN GEMS"
FAN_FAVOURITES = "QUERIDINHOS DOS FÃS"
CRINGES = "CRINGES"
CATEGORY_STYLES = [
    (TOPPERS, 1, "rgb(255, 0, 0)"),
    (HIDDEN_GEMS, 2, "rgb(0, 255, 0)"),
    (FAN_FAVOURITES, 3, "rgb(0, 0, 255)"),
    (CRINGES, 4, "rgb(128, 128, 128)"),
]

DEFAULT_TOP_N = 4
DEFAULT_MIN_COUNT = 2
DEFAULT_RATE_THRESHOLD = 50.0
DEFAULT_MARKER_SCALE = 3


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_label(name: str | Column) -> Column:
    """Lower-cased display label of a stored name; null stays null.

    Each character is lower-cased by itself. ``lower`` alone treats two
    differently: a capital sigma at the end of a word, and a capital I with a dot.
    """
    return F.lower(F.translate(col_of(name), "Σİ", "σi"))


# Characters Python's str.strip() treats as white space; handles are stripped
# of these at both ends (Spark's two-argument trim removes any of them).
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trimmed_identity(handle: str | Column) -> Column:
    """Handle stripped of surrounding white space and lower-cased.

    Empty results become null so that callers can drop them with one
    ``isNotNull`` test.
    """
    stripped = F.trim(col_of(handle), F.lit(WHITE_SPACE))
    return F.when(F.length(stripped) > 0, F.lower(stripped))


def _canonical(s: str | None) -> str | None:
    if s is None:
        return None
    return unicodedata.normalize("NFC", s).strip().lower()


@F.pandas_udf(StringType())
def canonical_name(names: pd.Series) -> pd.Series:
    """NFC form, stripped of surrounding white space, lower-cased.

    Blank names give the empty string, apart from missing ones. Apply it to dimension rows before the join, never
    to the fact table: the name is a property of the registry row.
    """
    return names.map(_canonical, na_action="ignore")


def conversion_rate(top_count: str | Column, appearances: str | Column) -> Column:
    """100 * k / n rounded half up to two decimals, in exact integer arithmetic.

    ``(20000k + n) div 2n`` is ``floor(10000k/n + 1/2)``, i.e. the rate in
    hundredths of a percent rounded half up, with no binary-float error.
    """
    k = col_of(top_count).cast("long")
    n = col_of(appearances).cast("long")
    hundredths = F.floor((k * 20000 + n) / (n * 2))
    return (hundredths.cast("double") / 100).alias("top_rate")


def conversion_rate_f32(top_count: str | Column, appearances: str | Column) -> Column:
    """The same rate through single-precision steps.

    q = single(k) / single(n); p = single(q * 100); the result is p widened to
    double, scaled by 100, rounded half away from zero, divided by 100 and
    stored as single precision.
    """
    q = (col_of(top_count).cast("float") / col_of(appearances).cast("float")).cast("float")
    p = (q * F.lit(100).cast("float")).cast("float")
    return (F.round(p.cast("double") * 100, 0) / 100).cast("float")


def quadrant(
    rate: str | Column,
    appearances: str | Column,
    mean_appearances: str | Column,
    rate_threshold: float = DEFAULT_RATE_THRESHOLD,
) -> Column:
    """First-match choice of one of the four quadrants; both tests inclusive."""
    high = col_of(rate) >= F.lit(rate_threshold)
    popular = col_of(appearances) >= col_of(mean_appearances)
    return (
        F.when(high & popular, TOPPERS)
        .when(high, HIDDEN_GEMS)
        .when(popular, FAN_FAVOURITES)
        .otherwise(CRINGES)
    )


def marker_size(appearances: str | Column, scale: int = DEFAULT_MARKER_SCALE) -> Column:
    """Bubble size grows linearly with the count, with no cap."""
    return (col_of(appearances) * F.lit(scale)).cast("long")


def format_rate(rate: str | Column) -> Column:
    """The rate with exactly two decimals followed by a percent sign."""
    return F.concat(F.format_string("%.2f", col_of(rate).cast("double")), F.lit("%"))


def hover_text(
    label: str | Column,
    appearances: str | Column,
    rate: str | Column,
    top_count: str | Column,
) -> Column:
    """Plain-text tooltip: label, appearances, rate and top finishes; never null."""
    return F.concat_ws(
        " | ",
        F.coalesce(col_of(label), F.lit("")),
        F.concat(F.lit("appearances: "), col_of(appearances).cast("string")),
        F.concat(F.lit("top-4 rate: "), format_rate(rate)),
        F.concat(F.lit("top-4 finishes: "), col_of(top_count).cast("string")),
    )


def month_start(d: str | Column) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(col_of(d), "month")


def wilson_bounds(k: str | Column, n: str | Column, z: float = 1.96) -> tuple[Column, Column]:
    """Lower and upper Wilson score bounds of k successes in n trials, in percent."""
    kk = col_of(k).cast("double")
    nn = col_of(n).cast("double")
    p = kk / nn
    z2 = z * z
    centre = p + F.lit(z2) / (nn * 2)
    spread = F.lit(z) * F.sqrt(p * (F.lit(1.0) - p) / nn + F.lit(z2) / (nn * nn * 4))
    denom = F.lit(1.0) + F.lit(z2) / nn
    # Clamp away floating-point error so that 0 <= low <= 100p <= high <= 100.
    point = p * 100
    low = F.greatest(F.lit(0.0), F.least(point, (centre - spread) / denom * 100))
    high = F.least(F.lit(100.0), F.greatest(point, (centre + spread) / denom * 100))
    return low, high

"""Quality rules: a threshold table compiled into one Spark projection.

Each document is measured with built-in functions only (word and symbol
counts, stop words, repeated lines and three-word windows); the rows of
``RULES`` then become one boolean expression over those measures.

Null and empty texts have no words and are rejected by the length rule.
Repeated rows are each judged on their own. An empty table gives an empty
result, and extra columns of the input are carried only by ``keep_good``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.common import WORD_BREAKS, bound, text_or_empty
from podium.sources.tables import scan_table

SPACES = " \t\n\x0b\x0c\r"

# Frequent function words of English, French, German and Spanish, in lower case.
STOP_WORDS = (
    "the of and to a in is that it for on with as was are be this by at from or an not have has "
    "de la le les et en un une du des que qui dans pour sur au par est pas avec "
    "der die das und den von zu mit sich auf für ist im dem nicht ein eine als auch "
    "el los las y del se con no su para es al lo como más"
).split()


class Rule(NamedTuple):
    """Accepts a document when ``low <= 1000 * measure / per <= high``; an open end is None."""

    name: str
    measure: str
    per: str
    low: int | None
    high: int | None


RULES = (
    Rule("word length", "word_chars", "n_words", 2000, 12000),
    Rule("symbols", "n_symbols", "n_words", None, 200),
    Rule("stop words", "n_stop_words", "n_words", 30, None),
    Rule("repeated lines", "n_dup_lines", "n_lines", None, 500),
)


def _repeated_words(words: Column, position_bits: Column) -> Column:
    """Words that lie in a three-word window found at least twice in the document.

    Each window becomes one long: its hash, with the low bits replaced by its
    position. Sorting these puts equal windows side by side, so the work stays
    near-linear for very long texts. A document of n words leaves the hash
    about 63 - log2(n) bits, so two different windows are practically never
    taken for equal.
    """
    def shifted(name: str, value: Column) -> Column:
        return F.call_function(name, value, position_bits)

    keys = F.sort_array(
        F.transform(
            F.sequence(F.lit(0), F.size(words) - 3),
            lambda i: shifted("shiftleft", F.xxhash64(words[i], words[i + 1], words[i + 2])) + i,
        )
    )

    def same_window(a: Column, b: Column) -> Column:
        return shifted("shiftright", a.bitwiseXOR(b)) == 0

    repeated = bound(
        keys,
        lambda s: F.filter(
            s,
            lambda x, i: F.coalesce(same_window(x, F.get(s, i + 1)), F.lit(False))
            | F.coalesce(same_window(x, F.get(s, i - 1)), F.lit(False)),
        ),
    )
    starts = F.transform(repeated, lambda x: x - shifted("shiftleft", shifted("shiftright", x)))
    covered = F.flatten(F.transform(starts, lambda p: F.array(p, p + 1, p + 2)))
    return F.when(F.size(words) >= 3, F.size(F.array_distinct(covered))).otherwise(0)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measures the rules use, all as long."""
    filled = docs.withColumns({
        "_words": F.array_remove(F.split(text_or_empty(text), WORD_BREAKS), ""),
        "_lines": F.filter(F.split(text_or_empty(text), "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != ""),
        "n_symbols": F.length(F.regexp_replace(text_or_empty(text), "[^#*$%&|<>]+", "")).cast("long"),
    })
    filled = filled.withColumn("_bits", F.length(F.bin(F.size("_words"))))
    return filled.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_stop_words": F.size(F.filter("_words", lambda w: w.isin(STOP_WORDS))).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": _repeated_words(F.col("_words"), F.col("_bits")).cast("long"),
    }).drop("_words", "_lines", "_bits")


def base_failed() -> Column:
    """Too short, or mostly made of repeated word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def passes(rules=RULES) -> Column:
    """The threshold table as one boolean expression, in whole numbers."""
    verdict = F.lit(True)
    for rule in rules:
        value, per = 1000 * F.col(rule.measure), F.col(rule.per)
        if rule.low is not None:
            verdict &= value >= rule.low * per
        if rule.high is not None:
            verdict &= value <= rule.high * per
    return verdict


def judge(docs: DataFrame, text: str = "text", rules=RULES) -> DataFrame:
    """``docs`` with measures, ``base_failed`` and ``kept``."""
    return measure(docs, text).withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & passes(rules))


def keep_good(docs: DataFrame, text: str = "text", rules=RULES) -> DataFrame:
    """The rows of ``docs`` that pass, with their own columns only.

    The filter also names a row number, which holds it above the measures. The
    optimizer would otherwise copy their expressions into it and split each
    text anew for every word.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    judged = judge(docs.select(row, F.col(text).alias("text")), "text", rules)
    numbered = judged.withColumn("number", F.monotonically_increasing_id())
    return numbered.filter("kept and number >= 0").select("row.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every stored document."""
    docs = scan_table(spark, root, "documents").select("doc_id", "text")
    return judge(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_stop_words", "n_lines",
    )

"""From stored documents to packed training sequences, stage by stage.

Each stage takes the session, the documents that the stage before kept, and
the folder of the stored tables. All but the last return documents with their
original columns. A stage's result has to be written before the next stage is
called, which removes the intermediates of those before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm import packing, passage_dedup, private_data, quality_rules, similar_sets
from podium.llm.common import Leftovers
from podium.session import shared_root
from podium.sources.tables import scan_table


_LEFTOVERS = Leftovers()


def _with_length(docs: DataFrame) -> DataFrame:
    """``n_chars`` brought in line with a changed text, where the table has it."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return _LEFTOVERS.stage(lambda: quality_rules.keep_good(docs), docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near copies."""
    return _LEFTOVERS.stage(lambda: similar_sets.first_of_each_group(docs), docs)


def distinct_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages that occur earlier."""
    return _LEFTOVERS.stage(lambda: _with_length(passage_dedup.drop_repeats(docs)), docs)


def without_private_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with personal data masked."""
    return _LEFTOVERS.stage(lambda: _with_length(private_data.redact(docs)), docs)


def training_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token sequences of fixed length, with the documents in each."""
    return _LEFTOVERS.stage(lambda: packing.packed_sequences(docs, packing.default_vocabulary()), docs)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", distinct_passages),
    ("private data", without_private_data),
    ("packing", training_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the stored documents; each result is written and read again as the next one's input."""
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = scan_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

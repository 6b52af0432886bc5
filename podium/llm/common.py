"""Helpers shared by the text operators: written intermediates and Arrow column access."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.session import remove_step, shared_root, ship_library, write_step

# The white space that separates words in every operator here: space and tab to carriage return.
WORD_BREAKS = "[\\x20\\x09-\\x0D]+"
ROW = "_row"
# Folders written by ``saved`` in this process, oldest first.
_SAVED: list[str] = []


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the cluster's shared storage and read it back.

    Cuts the lineage with files that outlive any executor. The folder is left
    in place because the returned frame reads it lazily; ``Leftovers`` can
    remove it later.
    """
    path = f"{shared_root(df.sparkSession)}/podium-llm/{name}-{uuid.uuid4().hex}"
    write_step(df, path)
    _SAVED.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Leftovers:
    """Intermediates of a job's stages, each of which is written out before the next one runs."""

    def __init__(self) -> None:
        self.paths: list[str] = []

    def stage(self, work: Callable[[], DataFrame], needed: DataFrame) -> DataFrame:
        """``work()``, after removing what earlier stages saved; what ``needed`` still reads stays."""
        read = needed.inputFiles()
        for path in [p for p in self.paths if not any(p in file for file in read)]:
            remove_step(needed.sparkSession, path)
            self.paths.remove(path)
        before = len(_SAVED)
        result = work()
        self.paths += _SAVED[before:]
        return result


def plain_names(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but ``doc_id`` and ``text`` renamed, so that none clashes with an operator's own."""
    return docs.toDF(*[c if c in ("doc_id", "text") else f"extra_{i}" for i, c in enumerate(docs.columns)])


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for each row (``ROW``), rising in the given order.

    Ids may be missing or repeated; the rows are written so that their numbers stay the same wherever they are read.
    """
    return saved(docs.withColumn(ROW, F.monotonically_increasing_id()), "rows")


def map_batches(df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``mapInArrow`` with the library importable on the workers."""
    ship_library(df.sparkSession)
    return df.mapInArrow(work, schema)


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value`` evaluated once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))

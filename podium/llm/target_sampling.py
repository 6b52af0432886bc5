"""Drawing documents that resemble a target collection, by importance resampling.

Every run of one to three words is a feature, hashed into a fixed number of
buckets. A bucket's gain is the logarithm of how much more often the target
texts use it than the documents do; the gains of a document's features add up
to its weight. Each document gets a random number derived from its id (Gumbel
noise) on top, so that taking the highest scores draws without replacement in
proportion to the weights.

A null text has no features, and neither has one without words; both weigh 0.
Rows with the same id and text share a score and take ranks next to each other.
A null id counts as an empty one. An empty table gives an empty result, and
without target texts all buckets are only smoothed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.llm.common import map_batches, saved
from podium.sources.tables import scan_table

BUCKETS = 10_000
LONGEST_RUN = 3
# What separates words: all ASCII characters but digits and lower-case letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Bytes of text whose features are computed at once; a longer text is taken alone.
SLICE_BYTES = 2**22


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        until = max(at + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        yield texts.slice(at, until - at)
        at = until


def _features(texts: pa.Array) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Words per text, and for each run length the buckets of its features and the texts they belong to."""
    parts = pc.split_pattern_regex(pc.ascii_lower(texts), BETWEEN_WORDS)
    owner = pc.list_parent_indices(parts).to_numpy()
    words = pc.list_flatten(parts)
    filled = pc.greater(pc.binary_length(words), 0)
    owner = owner[filled.to_numpy(zero_copy_only=False)]
    encoded = pc.dictionary_encode(words.filter(filled))
    index = encoded.indices.to_numpy().astype(np.int64)
    spelled = encoded.dictionary.cast(pa.binary()).to_pylist()
    continued = [b" " + word for word in spelled]

    runs, checks = index, np.array([crc32(word) for word in spelled], np.int64)
    found = [(checks[runs] % BUCKETS, owner)]
    for length in range(2, LONGEST_RUN + 1):
        # A run is the run without its last word and that word: two numbers, of which each distinct pair is hashed once.
        pairs = pc.dictionary_encode(pa.array((runs[:-1] << 32) | index[length - 1 :]))
        distinct = pairs.dictionary.to_numpy()
        last = map(continued.__getitem__, (distinct & 0xFFFFFFFF).tolist())
        checks = np.fromiter(map(crc32, last, checks[distinct >> 32].tolist()), np.int64, len(distinct))
        runs = pairs.indices.to_numpy().astype(np.int64)
        inside = owner[: len(runs)] == owner[length - 1 :]
        found.append((checks[runs[inside]] % BUCKETS, owner[: len(runs)][inside]))
    return np.bincount(owner, minlength=len(texts)), found


def _bucket_counts(batches):
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for texts in _slices(batch["text"]):
            for buckets, _ in _features(texts)[1]:
                counts += np.bincount(buckets, minlength=BUCKETS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])


def feature_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all ``text`` values fall into each bucket."""
    counts = np.zeros(BUCKETS, np.int64)
    per_task = map_batches(texts.select("text"), _bucket_counts, "bucket long, n long")
    for row in per_task.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most BUCKETS rows
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed frequencies, target to documents, rounded down."""
    s, t = int(documents.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array(
        [math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(documents.tolist(), target.tolist(), strict=True)],
        np.int64,
    )


def _weights(gains: np.ndarray):
    def work(batches):
        for batch in batches:
            words, features, weights = [], [], []
            for texts in _slices(batch["text"]):
                n_words, found = _features(texts)
                count, weight = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
                for buckets, owner in found:
                    total = np.concatenate(([0], np.cumsum(gains[buckets])))
                    ends = np.searchsorted(owner, np.arange(len(texts) + 1))
                    count += np.diff(ends)
                    weight += np.diff(total[ends])
                words.append(n_words)
                features.append(count)
                weights.append(weight)
            if words:
                columns = [pa.array(np.concatenate(c).astype(np.int64)) for c in (words, features, weights)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_words", "n_features", "weight"])

    return work


def _noise(seed: int):
    """Thousandths of a Gumbel variate, the same for an id in every run."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``) with its weight and score, and its rank if it is drawn.

    ``percent`` of the documents with at least ``least_words`` words are drawn, rounded down.
    """
    gains = bucket_gains(feature_counts(docs), feature_counts(target))
    schema = "doc_id long, n_words long, n_features long, weight long"
    # Written before the sort, which reads its input twice.
    weighed = saved(map_batches(docs.select(F.col("doc_id").cast("long"), "text"), _weights(gains), schema), "weighed")
    eligible = F.col("n_words") >= least_words
    scored = weighed.withColumn("score", F.col("weight") + _noise(seed))
    # Row numbers of a sorted table hold the task and the place in it; a count per task turns them into ranks.
    ordered = saved(
        scored.orderBy(eligible.desc(), F.desc("score"), "doc_id").withColumn("place", F.monotonically_increasing_id()), "scored"
    )
    task = F.shiftright("place", 33)
    per_task = ordered.groupBy(task.alias("task")).agg(F.count("*").alias("n"), F.count_if(eligible).alias("eligible"))
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = per_task.select("task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))  # one row per task
    drawn = F.lit((per_task.agg(F.sum("eligible")).first()[0] or 0) * percent // 100)
    rank = F.col("first") + F.col("place").bitwiseAND(2**33 - 1) + 1
    return ordered.withColumn("task", task).join(F.broadcast(firsts), "task").select(
        "doc_id", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank"), "n_words"
    )


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Stored documents scored by their likeness to the benchmark texts; a twentieth is drawn."""
    return resample(scan_table(spark, root, "documents"), scan_table(spark, root, "benchmark"))

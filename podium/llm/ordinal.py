"""Graded text scores by cumulative-link ordinal regression.

One weight per hashed text feature is shared by all grades; ordered thresholds
cut the weighted sum into grades. The chance of a grade above g is
``sigmoid(sum - threshold[g])``, so the chances of all grades and the expected
grade come from a single sum per text.

Null and empty texts have no features and get the model's base chances.
Repeated rows are scored alike and an empty table gives an empty result. The
fit needs at least two different grades among the labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.common import map_batches
from podium.llm.shingles import mixed, word_hashes
from podium.sources.tables import scan_table

# Labelled texts that a model is fitted on, at most; scoring always covers every text.
TRAINING_TEXTS = 6000
BUCKETS = 2**20
# Buckets for the shapes of words: last byte, and whether the word is in capitals.
SHAPES = 512
# Texts that must have a feature before it gets a weight, whatever the size of the sample; the penalty holds rare ones down.
MIN_TEXTS = 3
# Standard errors by which a feature's tie to the grades must differ from none to count in full.
SURE = 5
# Bytes of the word beginnings that are features of their own, for stems with many endings.
BEGINNINGS = (4, 6)
# Signs that may be attached to a word.
SIGNS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
UNSIGNED = bytes.maketrans(SIGNS, b" " * len(SIGNS))
STEPS = 400


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text with their values: words as written, without signs and by their beginnings, and shares of word shapes."""
    words = text.split()
    if not words:
        return np.empty(0, np.int64), np.empty(0)
    bare = text.translate(UNSIGNED)
    parts = [word_hashes(text), word_hashes(bare), *(mixed(word_hashes(bare, n) + np.uint64(n)) for n in BEGINNINGS)]
    found = np.unique((np.concatenate(parts) >> np.uint64(20)) % np.uint64(BUCKETS)).astype(np.int64)
    data = np.frombuffer(text + b" ", np.uint8)
    space = np.isin(data, (32, 9, 10, 11, 12, 13))
    last = data[:-1][~space[:-1] & space[1:]].astype(np.int64)
    capitals = sum(w.isupper() and len(w) > 2 for w in words) / len(words)
    shapes, counts = np.unique(last[last < 65], return_counts=True)  # signs and digits
    return (
        np.concatenate((found, BUCKETS + shapes, [BUCKETS + SHAPES - 1])),
        np.concatenate((np.ones(len(found)), 4 * counts / len(last), [4 * capitals])),
    )


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _trust(owner: np.ndarray, bucket: np.ndarray, value: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Scale of each feature: the penalty presses on those whose tie to the grades may be chance, rare or common."""
    total = np.bincount(bucket, value)
    spread = np.sqrt(np.maximum(np.bincount(bucket, value**2) - total**2 / len(above), 1e-9))
    ties = [np.abs(np.bincount(bucket, value * (side - side.mean())[owner])) / (spread * (side.std() + 1e-9)) for side in above.T]
    return (np.max(ties, axis=0) / SURE) ** 2


class OrdinalModel:
    """Shared feature weights and ordered thresholds."""

    def __init__(self, weights: np.ndarray, thresholds: np.ndarray) -> None:
        self.weights, self.thresholds = weights, thresholds

    @classmethod
    def fit(cls, texts: list[bytes], grades: list[int], penalty: float = 1e-3) -> OrdinalModel:
        """Penalised maximum likelihood by Adam steps on the whole sample; without two grades, the same chance for every text."""
        grade = np.array(grades, np.int64)
        levels = max(1, int(grade.max(initial=0)))
        if len(np.unique(grade)) < 2:
            share = ((grade[:, None] > np.arange(levels)).sum(0) + 1) / (len(grade) + 2)
            return cls(np.zeros(BUCKETS + SHAPES, np.float32), np.log((1 - share) / share))
        rows = [features(t) for t in texts]
        owner = np.repeat(np.arange(len(rows)), [len(r[0]) for r in rows])
        bucket, value = (np.concatenate(side) for side in zip(*rows, strict=True))
        common = np.bincount(bucket, minlength=BUCKETS + SHAPES) >= MIN_TEXTS
        keep = common[bucket]
        owner, value = owner[keep], value[keep]
        used, bucket = np.unique(bucket[keep], return_inverse=True)
        trust = _trust(owner, bucket, value, grade[:, None] > np.arange(levels))
        value = value * trust[bucket]

        # Thresholds are a first cut and positive gaps, which keeps them in order.
        state = np.concatenate((np.zeros(len(used)), [0.0], np.zeros(levels - 1)))
        mean, spread = np.zeros_like(state), np.zeros_like(state)
        for step in range(1, STEPS + 1):
            weights, gaps = state[: len(used)], np.exp(state[len(used) + 1 :])
            cuts = state[len(used)] + np.concatenate(([0.0], np.cumsum(gaps)))
            total = np.bincount(owner, weights[bucket] * value, len(rows))
            over = _sigmoid(total[:, None] - cuts)
            # chance of the own grade = over[g - 1] - over[g], with 1 and 0 at the ends
            edge = np.concatenate((np.ones((len(rows), 1)), over, np.zeros((len(rows), 1))), axis=1)
            every = np.arange(len(rows))
            chance = np.maximum(edge[every, grade] - edge[every, grade + 1], 1e-9)
            slope = edge * (1 - edge)
            push = np.zeros((len(rows), levels))
            low, high = grade > 0, grade < levels
            push[every[low], grade[low] - 1] += (slope[every, grade] / chance)[low]
            push[every[high], grade[high]] -= (slope[every, grade + 1] / chance)[high]
            by_text, by_cut = -push.sum(1) / len(rows), push.sum(0) / len(rows)
            slopes = np.concatenate((
                np.bincount(bucket, by_text[owner] * value, len(used)) + penalty * weights,
                [by_cut.sum()], np.cumsum(by_cut[::-1])[::-1][1:] * gaps,
            ))
            mean = 0.9 * mean + 0.1 * slopes
            spread = 0.99 * spread + 0.01 * slopes**2
            state -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        weights = np.zeros(BUCKETS + SHAPES, np.float32)
        weights[used] = state[: len(used)] * trust
        return cls(weights, state[len(used)] + np.concatenate(([0.0], np.cumsum(np.exp(state[len(used) + 1 :])))))

    def tails(self, text: bytes) -> np.ndarray:
        """Chance of a grade above each threshold."""
        bucket, value = features(text)
        return _sigmoid(self.weights[bucket] @ value - self.thresholds)


def fit_grades(docs: DataFrame, grades: DataFrame, limit: int = TRAINING_TEXTS) -> OrdinalModel:
    """Fits on at most ``limit`` labelled texts (``grades``: ``doc_id``, ``grade`` from 0), chosen by a hash of their id."""
    chosen = grades.filter("grade is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "grade").limit(limit).collect()
    return OrdinalModel.fit([(r["text"] or "").encode() for r in rows], [r["grade"] for r in rows])


def _scores(model: OrdinalModel):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tails = [model.tails(t.as_py() or b"") for t in batch["text"].cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"], pa.array([float(t.sum()) for t in tails], pa.float64()),
                    pa.array([int((t > 0.5).sum()) for t in tails], pa.int32()),
                    pa.array([t.tolist() for t in tails], pa.list_(pa.float64())),
                ],
                ["doc_id", "expected_grade", "grade", "tail_chances"],
            )

    return work


def score_grades(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """Per row of ``docs``: expected grade, median grade, and the chance of a grade above 0, 1, ..."""
    return map_batches(
        docs.select("doc_id", "text"), _scores(model), "doc_id long, expected_grade double, grade int, tail_chances array<double>"
    )


def _graded(spark: SparkSession, root: str, grade: Column) -> DataFrame:
    docs = scan_table(spark, root, "documents")
    labels = scan_table(spark, root, "labels").select("doc_id", grade.alias("grade"))
    return score_grades(docs, fit_grades(docs, labels))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Expected severity of every stored document, and whether it counts as toxic."""
    return _graded(spark, root, F.col("toxic").cast("int")).select(
        "doc_id", F.col("expected_grade").alias("expected_severity"), F.col("grade").alias("severity"), (F.col("grade") > 0).alias("toxic")
    )


def document_grades(spark: SparkSession, root: str) -> DataFrame:
    """Expected quality grade of every stored document: 0 poor, 1 readable but toxic, 2 good; ``kept`` selects the readable ones."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    return _graded(spark, root, grade).withColumn("kept", F.col("grade") > 0)

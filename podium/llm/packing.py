"""Packing tokenised documents into fixed-length training sequences.

Lengths are packed, not documents: the histogram of piece lengths has at most
``capacity`` entries whatever the size of the corpus. Sequences are planned on
it by exact-complement hashing. A gap is closed by one, two or three lengths
whose sum fills it exactly, as long as they are available; where no such
combination exists, the longest length that fits goes in and the search goes
on with the smaller gap. Pieces then take the planned places by their number
within their length.

A null or empty text is a document of only the end token. Repeated rows are
packed as separate documents, and an empty table gives an empty result.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.llm.common import map_batches, saved
from podium.sources.tables import scan_table

CAPACITY = 4096
END_TOKEN = 1
VOCABULARY = "word_bpe_49k.json"
# Words whose ids a worker keeps; the memory for them is bounded by this count.
CACHED_WORDS = 400_000
TRAILING_SIGNS = ".,;:!?*$%&#|"

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, block int, rank long"


class WordIds(dict):
    """Token ids of a white-space-free stretch of text, as little-endian 32-bit integers.

    The vocabulary drops white space and never joins across it, so a text's ids
    are those of its words in order. Most words repeat, so each is encoded once.
    """

    def __init__(self, vocabulary: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.model = self.tokenizer.model

    def __missing__(self, word: str) -> bytes:
        core = word.rstrip(TRAILING_SIGNS)
        if core != word and core and core[-1].isalnum():
            ids = self[core] + self[word[len(core):]]  # a letter or digit and a sign are always apart
        elif word.isascii() and word.isalpha():
            ids = np.array([t.id for t in self.model.tokenize(word.lower())], "<u4").tobytes()
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_WORDS: dict[str, WordIds] = {}


def word_ids(vocabulary: str) -> WordIds:
    """The worker's encoder, kept between its tasks."""
    if vocabulary not in _WORDS:
        _WORDS[vocabulary] = WordIds(vocabulary)
    return _WORDS[vocabulary]


def _tokenise(vocabulary: str, capacity: int, keep_ids: bool):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = word_ids(vocabulary), np.array([END_TOKEN], "<u4").tobytes()
        block = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows, kept = [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = words.encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    length = len(part) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(part), block, int(seen[length])))
                    seen[length] += 1
                    if keep_ids:
                        kept.append(np.frombuffer(part, "<i4"))
            columns = list(zip(*rows, strict=True)) or [[]] * 7
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "block", "rank"]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            if keep_ids:
                arrays.append(pa.array(kept, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(arrays, names)

    return work


def pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """One row per piece of at most ``capacity`` tokens of each document, written to shared storage.

    ``block`` and ``rank`` number the pieces of each length within the task
    that wrote them, which makes global numbers cheap.
    """
    schema = PIECES + ", ids array<int>" * keep_ids
    return saved(map_batches(docs.select("doc_id", "text"), _tokenise(vocabulary, capacity, keep_ids), schema), "pieces")


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, list[int]]]:
    """Sequences as (how many, lengths in them), using each length exactly as often as ``counts`` says."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n

    def pair(total: int) -> list[int] | None:
        """Two available lengths of this sum, the longest first."""
        high = np.arange(min(total - 1, capacity), (total - 1) // 2, -1)
        if total < 2 or not len(high):
            return None
        low = total - high
        fits = (left[high] > 0) & (left[low] > np.where(high == low, 1, 0))
        at = int(fits.argmax())
        return [int(high[at]), int(low[at])] if fits[at] else None

    def complement(gap: int) -> list[int] | None:
        """One, two or three available lengths that fill the gap exactly."""
        if left[gap]:
            return [gap]
        if found := pair(gap):
            return found
        for first in np.flatnonzero(left[: gap - 1])[::-1]:
            if 3 * first < gap:  # the longest of three is at least a third
                break
            left[first] -= 1
            rest = pair(gap - int(first))
            left[first] += 1
            if rest:
                return [int(first), *rest]
        return None

    plan = []
    while left.any():
        longest = int(np.flatnonzero(left)[-1])
        lengths, gap = [longest], capacity - longest
        left[longest] -= 1
        while gap:
            if found := complement(gap):
                lengths += found
                np.subtract.at(left, found, 1)
                break
            fitting = np.flatnonzero(left[: gap + 1])
            if not len(fitting):
                break
            lengths.append(int(fitting[-1]))
            left[fitting[-1]] -= 1
            gap -= int(fitting[-1])
        kinds, uses = np.unique(lengths, return_counts=True)
        more = int((left[kinds] // uses).min())  # the same sequence again, as often as it can be filled
        left[kinds] -= more * uses
        plan.append((1 + more, lengths))
    return plan


def _places(plan: list[tuple[int, list[int]]]) -> dict[str, np.ndarray]:
    """The plan by length: runs of numbers within a length, each with its first sequence and its offset there."""
    used: dict[int, int] = {}
    runs, sequence = [], 0
    for times, lengths in plan:
        offset = 0
        for length in lengths:
            runs.append((length, used.get(length, 0), sequence, offset))
            used[length] = used.get(length, 0) + times
            offset += length
        sequence += times
    runs.sort()
    columns = np.array(runs, np.int64).reshape(-1, 4).T
    return dict(zip(("length", "number", "sequence", "offset"), columns, strict=True))


def _assign(places: dict[str, np.ndarray]):
    bits = 48  # numbers within a length stay below 2^48
    keys = (places["length"] << bits) + places["number"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch["number"].to_numpy(zero_copy_only=False)
            run = np.searchsorted(keys, (batch["length"].to_numpy(zero_copy_only=False) << bits) + number, "right") - 1
            sequence = places["sequence"][run] + number - places["number"][run]
            names = [c for c in batch.schema.names if c != "number"]
            columns = [batch[c] for c in names]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(sequence), pa.array(places["offset"][run])], [*names, "sequence_id", "offset"]
            )

    return work


def _placed(cut: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` rows with their places; length, block and rank together are a piece's own."""
    per_block = cut.groupBy("length", "block").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = per_block.select("length", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    # At most `capacity` rows, whatever the size of the corpus.
    counts = {r["length"]: r["n"] for r in per_block.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    numbered = cut.join(firsts, ["length", "block"]).select(
        *cut.columns, (F.col("first") + F.col("rank")).alias("number")
    )
    return map_batches(
        numbered, _assign(_places(plan_sequences(counts, capacity))),
        PIECES + ", sequence_id long, offset long",
    )


def place(cut: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` rows with the sequence and the offset that each piece takes."""
    return _placed(cut, capacity).drop("block", "rank")


def packed_sequences(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per training sequence: its token ids and the documents in it, in order.

    A sequence gathers at most ``capacity`` tokens, so no group is large.
    """
    cut = pieces(docs, vocabulary, capacity, keep_ids=True)
    own = ["length", "block", "rank"]  # documents may share an id
    placed = _placed(cut.drop("ids"), capacity).select(*own, "sequence_id", "offset")
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "piece", "length", "ids")))
    return (
        placed.join(cut.select(*own, "doc_id", "piece", "ids"), own)
        .groupBy("sequence_id").agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["length"]).alias("n_tokens"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
            F.flatten("parts.ids").alias("ids"),
        )
    )


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def document_packing(spark: SparkSession, root: str) -> DataFrame:
    """Every stored document packed into sequences of 4096 tokens."""
    return place(pieces(scan_table(spark, root, "documents"), default_vocabulary()))

"""Similarity join of documents on word shingle sets.

Sets are banded by size. In each band the hash space is cut into more parts
than two linked sets can have differences, so linked sets hold the very same
shingles in some part: sets that agree in a part of a band share a tile.
Within a tile, counts of the bits in which two hashed bitmaps differ bound the
overlap from above, and only pairs that pass are intersected exactly.

The result is the documents' components under the links, so members of one
component need no comparison with each other. Each set is first compared with
a few partners that its bitmap allows, which joins nearly all of a group of near
copies; tiles then compare only sets of different components.
No link between different components is lost.

Documents without words have an empty set and stay alone, as do null texts.
Repeated texts share one set. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.llm.common import ROW, map_batches, numbered, plain_names, saved
from podium.llm.shingles import Threshold, bitmap, mixed, shingle_set, signatures
from podium.operators.components import connected_components
from podium.sources.tables import scan_table

# Sets of one block of a tile; a larger tile is compared block by block.
BLOCK = 1024
# Partners of a set in a block before all sets are compared; this changes the work, not the result.
PARTNERS = 4
# Bitmap words that are compared at once.
COMPARED_WORDS = 2**18
# Bits of the fixed-size filter that spares most unneeded texts a shuffle.
FILTER_WORDS = 2**18


def set_number(shingles: np.ndarray) -> int:
    """One signed 64-bit number for a whole set."""
    return int(mixed(np.array([mixed(shingles + np.uint64(1)).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    for text in batch["text"].cast(pa.binary()):
        yield text.as_py() or b""


def _sets(words: int):
    def work(batches):
        for batch in batches:
            rows = [(len(s), set_number(s) if len(s) else None) for s in (shingle_set(t, words) for t in _texts(batch))]
            yield pa.RecordBatch.from_arrays(
                [batch[ROW], batch["doc_id"], pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64())],
                [ROW, "doc_id", "n_shingles", "set_id"],
            )

    return work


def _signatures(words: int, percent: int):
    def work(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                found, owners = [], []
                for text in _texts(batch.slice(at, 256)):
                    shingles = shingle_set(text, words)
                    if len(shingles):
                        found.append(signatures(shingles, percent))
                        owners.append(np.full(len(found[-1]), set_number(shingles)))
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(owners))], ["tile", "set_id"]
                    )

    return work


def _members(words: int, wanted: np.ndarray):
    """Shingles and bitmap of the documents whose slot is set in ``wanted``."""

    def work(batches):
        for batch in batches:
            slot = batch["slot"].to_numpy(zero_copy_only=False)
            keep = (wanted[slot >> 6] >> (slot & 63)) & 1
            batch = batch.filter(pa.array(keep.astype(bool)))
            sets = [shingle_set(t, words) for t in _texts(batch)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch[ROW],
                    pa.array([(s >> np.uint64(32)).astype("<u4").tobytes() for s in sets], pa.binary()),
                    pa.array([bitmap(s) for s in sets], pa.binary()),
                ],
                [ROW, "shingles", "bits"],
            )

    return work


def _linked(percent: int):
    limit = Threshold(percent)

    def common(a: bytes, b: bytes) -> int:
        """Size of the intersection of two sorted arrays."""
        x, y = np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")
        both = np.concatenate((x, y))
        both.sort(kind="stable")
        return int((both[1:] == both[:-1]).sum())

    def work(batches):
        for batch in batches:
            keep = [
                limit.linked(common(x.as_py(), y.as_py()), len(x.as_py()) // 4, len(y.as_py()) // 4)
                for x, y in zip(batch["x"], batch["y"], strict=True)
            ]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return work


def _tile_pairs(percent: int, partners: int | None = None):
    """Pairs of one tile whose components differ and whose bitmaps allow a link; with ``partners``, so many for each set."""

    def pairs(ids, component, size, bits):
        order = np.argsort(component)  # a row then pairs only with those behind it
        ids, component, size, bits = ids[order], component[order], size[order], bits[order]
        n_bits = np.bitwise_count(bits).sum(1, dtype=np.int64)
        step = 1 + COMPARED_WORDS // bits.size
        for at in range(0, len(ids), step):
            rows, rest = slice(at, at + step), slice(at, None)
            shared = np.bitwise_count(bits[rows][:, None] & bits[rest]).sum(2, dtype=np.int64)
            # A bit that only one side has stands for a shingle, at least, that the other lacks.
            most = shared + np.minimum((size - n_bits)[rows][:, None], (size - n_bits)[rest])
            union = size[rows][:, None] + size[rest] - most
            x, y = np.nonzero((100 * most >= percent * union) & (component[rows][:, None] < component[rest]))
            if partners:  # those whose pair has the smallest hash, so that all tiles choose alike
                order = np.lexsort((mixed((ids[rows][x] ^ ids[rest][y]).view(np.uint64)), x))
                order = order[np.arange(len(x)) - np.searchsorted(x, x) < partners]
                x, y = x[order], y[order]
            yield ids[rows][x], ids[rest][y]

    def work(batches):
        rest = None
        for batch in [*_with_end(batches)]:
            table = batch if rest is None else (rest if batch is None else pa.concat_tables([rest, batch]))
            if table is None or not table.num_rows:
                continue
            table = table.combine_chunks()
            key = mixed(table["tile"].to_numpy().view(np.uint64)) + table["block"].to_numpy().view(np.uint64)
            edges = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1], [True])))
            last = len(edges) - 1 if batch is None else len(edges) - 2  # the last tile may go on in the next batch
            rest = table.slice(int(edges[last]))
            ids, component = table["set_id"].to_numpy(), table["component"].to_numpy()
            size = table["n_shingles"].to_numpy()
            bits = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint64).reshape(len(ids), -1)
            found = [
                pair
                for low, high in zip(edges[:last], edges[1 : last + 1], strict=True)
                for pair in pairs(ids[low:high], component[low:high], size[low:high], bits[low:high])
                if len(pair[0])
            ]
            if found:
                a, b = (np.concatenate(side) for side in zip(*found, strict=True))
                both = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(both[0]), pa.array(both[1])], ["a", "b"])

    return work


def _with_end(batches):
    for batch in batches:
        yield pa.Table.from_batches([batch])
    yield None


def _filter_of(ids: DataFrame) -> np.ndarray:
    """Hashed bits of the ids; always ``FILTER_WORDS`` numbers, however many ids there are."""
    words = ids.select(_slot().alias("slot")).groupBy(F.expr("slot div 64").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits")
    )
    wanted = np.zeros(FILTER_WORDS, np.int64)
    for row in words.toLocalIterator():
        wanted[row["word"]] = row["bits"]
    return wanted


def _slot():
    return F.pmod(F.xxhash64(ROW), F.lit(64 * FILTER_WORDS))


def _placed(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per numbered row of ``docs``: size of its set, and ``first``, the id and number of the first row it is linked to."""
    docs = docs.select(ROW, "doc_id", "text")
    sets = saved(map_batches(docs, _sets(words), f"{ROW} long, doc_id long, n_shingles long, set_id long"), "sets")

    same_tile = Window.partitionBy("tile")
    tiles = map_batches(docs, _signatures(words, percent), "tile long, set_id long")
    tiles = saved(
        tiles.withColumns({"first": F.min("set_id").over(same_tile), "last": F.max("set_id").over(same_tile)})
        .filter("first != last").distinct(),
        "tiles",
    )

    owners = sets.filter("set_id is not null").groupBy("set_id").agg(F.min(ROW).alias(ROW), F.first("n_shingles").alias("n_shingles"))
    owners = saved(owners.join(tiles.select("set_id").distinct(), "set_id", "left_semi"), "owners")
    texts = map_batches(docs.withColumn("slot", _slot()), _members(words, _filter_of(owners)), f"{ROW} long, shingles binary, bits binary")
    members = saved(owners.join(texts, ROW), "members")

    def linked(pairs: DataFrame) -> DataFrame:
        x = members.select(F.col("set_id").alias("a"), F.col("shingles").alias("x"))
        y = members.select(F.col("set_id").alias("b"), F.col("shingles").alias("y"))
        return saved(map_batches(pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y"), _linked(percent), "a long, b long"), "links")

    def candidates(blocks: DataFrame, partners: int | None = None) -> DataFrame:
        dealt = blocks.join(members.select("set_id", "n_shingles", "bits"), "set_id")
        dealt = dealt.repartition("tile", "block").sortWithinPartitions("tile", "block")
        return map_batches(dealt, _tile_pairs(percent, partners), "a long, b long").distinct()

    # A tile of several blocks is dealt out twice, which brings sets of different blocks together.
    blocks = F.expr(f"cast(ceil(n / {BLOCK}) as int)")
    own = F.pmod(F.xxhash64("set_id", "deal"), blocks)
    first_blocks = (
        tiles.withColumn("n", F.count("*").over(same_tile))
        .withColumn("deal", F.explode(F.sequence(F.lit(0), F.least(blocks, F.lit(2)) - 1)))
        .select("tile", (F.col("deal") * 2**40 + own).cast("long").alias("block"), "set_id", F.col("set_id").alias("component"))
    )
    near = linked(candidates(first_blocks, PARTNERS))

    groups = connected_components(near).select(F.col("node").alias("set_id"), "component")
    grouped = tiles.select("tile", "set_id").join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    mixed_tiles = grouped.withColumns({
        "low": F.min("component").over(same_tile), "high": F.max("component").over(same_tile), "n": F.count("*").over(same_tile),
    }).filter("low != high")
    own = F.pmod(F.xxhash64("set_id"), blocks)
    all_blocks = (
        mixed_tiles.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("tile", (F.least("own", "other") * 2**20 + F.greatest("own", "other")).cast("long").alias("block"), "set_id", "component")
    )
    far = linked(candidates(all_blocks))

    linked_sets = connected_components(near.union(far)).select(F.col("node").alias("set_id"), "component")
    placed = sets.join(linked_sets, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    own = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)  # rows without an id come last
    smallest = placed.filter("component is not null").groupBy("component").agg(F.min(own).alias("first"))
    return placed.join(smallest, "component", "left").select(ROW, "doc_id", "n_shingles", F.coalesce("first", own).alias("first"))


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): size of its set and smallest ``doc_id`` it is linked to, over any number of links."""
    placed = _placed(numbered(docs.select("doc_id", "text")), words, percent)
    return placed.select("doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"))


def first_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row of ``docs`` for each component, that with the smallest ``doc_id``."""
    rows = numbered(plain_names(docs))
    kept = _placed(rows, words, percent).filter(F.col(ROW) == F.col("first")[ROW]).select(ROW)
    return rows.join(kept, ROW, "left_semi").drop(ROW).toDF(*docs.columns)


def document_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Components of stored documents that share at least 85% of their four-word shingles."""
    return similar_documents(scan_table(spark, root, "documents"), words=4, percent=85)

"""Near copies among vectors, found with a forest of random-projection trees.

The trees are fitted on a bounded sample, and every vector is sent down all of
them. Vectors that share a leaf are compared exactly, each pair in the first
leaf it shares only. No pair is written out: a leaf gives the number of links
of each vector and what it is connected to. Leaves with many vectors are
compared block by block. Equal vectors are compared once and count as often
as they occur.

Pairs that no tree keeps together are missed; links that are reported are
exact. Vectors of different lengths link with nothing of the other length.
Null, empty and zero vectors, and those with null or non-finite components,
link with nothing. Rows with the same id stay rows of their own, and an empty
table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from podium.llm.common import map_batches, saved
from podium.llm.projection_forest import Tree
from podium.operators.components import connected_components
from podium.sources.tables import scan_table

TREES = 6
# Vectors the trees are fitted on; with fewer stored, all of them.
SAMPLE = 2**15
# Vectors a leaf should hold, and the most that are compared with each other at once.
LEAF = 2048
BLOCK = 4096
# Rows of a block whose products are computed together.
STEP = 512


def _unit(vectors: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    rows = np.frombuffer(b"".join(vectors.to_pylist()), kind).reshape(len(vectors), -1).astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)  # squares of very small or large components stay in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _packed(kind: type):
    def work(batches):
        for batch in batches:
            vectors = [(np.array(v, kind) + kind(0)).tobytes() for v in batch["embedding"].to_pylist()]  # -0.0 becomes 0.0
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(vectors, pa.binary())], ["vec_id", "vector"])

    return work


def _placed(trees: list[Tree], kind: type):
    """Adds the leaves of all trees that each vector reaches, numbered through the forest in rising order."""
    firsts = np.cumsum([0, *(len(tree.thresholds) for tree in trees)])

    def work(batches):
        for batch in batches:
            widths = np.array([len(v) for v in batch["vector"].to_pylist()])
            for width in np.unique(widths):
                some = batch.filter(pa.array(widths == width))
                found = [tree.leaves(_unit(some["vector"], kind)) for tree in trees]
                rows = np.concatenate([r for r, _ in found])
                leaves = np.concatenate([leaf + first for (_, leaf), first in zip(found, firsts, strict=False)])
                order = np.lexsort((leaves, rows))
                ends = np.searchsorted(rows[order], np.arange(len(some) + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(leaves[order].astype(np.int32)))
                yield some.append_column("leaves", lists)

    return work


def _parts(close: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The connected part that each row and each column of ``close`` belongs to, named by its first row."""
    of_row, of_column = np.full(close.shape[0], -1), np.full(close.shape[1], -1)
    for start in range(close.shape[0]):
        new = np.array([start]) if of_row[start] < 0 else np.array([], int)
        while len(new):
            of_row[new] = start
            reached = np.flatnonzero(close[new].any(0) & (of_column < 0))
            of_column[reached] = start
            new = np.flatnonzero(close[:, reached].any(1) & (of_row < 0))
    return of_row, of_column


def _share_earlier(a: list[list[int]], b: list[list[int]], leaf: int) -> np.ndarray:
    """Which of ``a`` share a leaf before ``leaf`` with which of ``b``."""
    number = {}
    for leaves in (*a, *b):
        for one in leaves:
            if one < leaf:
                number.setdefault(one, len(number))
    sides = []
    for side in (a, b):
        holds = np.zeros((len(side), len(number)), np.float32)
        for row, leaves in enumerate(side):
            holds[row, [number[one] for one in leaves if one < leaf]] = 1
        sides.append(holds)
    return sides[0] @ sides[1].T > 0


def _links(least: float, kind: type):
    """Links within a block of a leaf, or between two: ``id``, links not found in an earlier leaf, a connected ``id``."""
    names = ["id", "links", "other"]

    def work(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        leaf, low, high = key[0].as_py(), key[1].as_py(), key[2].as_py()
        own = rows["own"].to_numpy()
        vectors, ids, copies = _unit(rows["vector"], kind), rows["id"].to_numpy(), rows["n"].to_numpy()
        a, b = np.flatnonzero(own == low), np.flatnonzero(own == high)
        close = np.zeros((len(a), len(b)), bool)
        for at in range(0, len(a), STEP):
            close[at : at + STEP] = vectors[a[at : at + STEP]] @ vectors[b].T >= least
        if low == high:
            np.fill_diagonal(close, False)
        some_a, some_b = close.any(1), close.any(0)
        a, b, close = a[some_a], b[some_b], close[np.ix_(some_a, some_b)]
        of_row, of_column = _parts(close)
        all_leaves, found = rows["leaves"], []
        for part in np.unique(of_row):
            at_a, at_b = np.flatnonzero(of_row == part), np.flatnonzero(of_column == part)
            in_a, in_b = a[at_a], b[at_b]
            earlier = _share_earlier(all_leaves.take(in_a).to_pylist(), all_leaves.take(in_b).to_pylist(), leaf)
            new = close[np.ix_(at_a, at_b)] & ~earlier
            found.append((ids[in_a], new @ copies[in_b], np.full(len(in_a), ids[a[part]])))
            # Within one block the columns repeat the rows, but connect both sides of a part that has two.
            found.append((ids[in_b], copies[in_a] @ new if low != high else np.zeros(len(in_b), np.int64), np.full(len(in_b), ids[a[part]])))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.array([], np.int64)] * 3
        return pa.table([pa.array(c.astype(np.int64)) for c in columns], names)

    return work


def _forest(vectors: DataFrame, total: int, least: float, kind: type) -> list[Tree]:
    """Trees fitted on at most ``SAMPLE`` vectors of the most frequent length."""
    width = vectors.groupBy(F.octet_length("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()["width"]
    chosen = vectors.filter(F.octet_length("vector") == width)
    chosen = chosen.filter(F.pmod(F.xxhash64("vector"), F.lit(total)) < SAMPLE).select("vector").limit(SAMPLE)
    sample = _unit(pa.array([row["vector"] for row in chosen.collect()], pa.binary()), kind)
    return [Tree(sample, seed, least, LEAF / total) for seed in range(TREES)]


def near_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """Per row of ``vectors`` (``vec_id``, ``embedding``): direct links to rows of at least that cosine, and its component.

    ``component_id`` is the smallest id it is linked to over any number of links, its own included.
    """
    kind = np.float32 if vectors.schema["embedding"].dataType == ArrayType(FloatType(), vectors.schema["embedding"].dataType.containsNull) else np.float64
    sound = F.expr(
        "embedding is not null and exists(embedding, x -> x != 0)"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    sound = F.coalesce(sound, F.lit(False))
    given = vectors.select("vec_id", "embedding")
    rows = saved(map_batches(given.filter(sound), _packed(kind), "vec_id long, vector binary"), "vectors")
    distinct = rows.groupBy("vector").agg(F.count("*").alias("n"), F.min("vec_id").alias("first"))
    distinct = saved(distinct.withColumn("id", F.monotonically_increasing_id()), "distinct-vectors")
    alone = given.filter(~sound).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    total = distinct.count()
    if not total:
        return alone

    schema = "id long, n long, vector binary, leaves array<int>"
    placed = saved(map_batches(distinct.select("id", "n", "vector"), _placed(_forest(distinct, total, least, kind), kind), schema), "leaves")
    width = F.octet_length("vector").alias("width")
    in_leaves = placed.select("*", width, F.explode("leaves").alias("leaf"))
    # One row for each leaf, whose number the size of the sample bounds, and for each length.
    blocks = in_leaves.groupBy("leaf", "width").agg(F.expr(f"cast(ceil(count(*) / {BLOCK}) as int)").alias("blocks"))
    dealt = (
        in_leaves.join(blocks, ["leaf", "width"])
        .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("leaf", "width", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "id", "n", "vector", "leaves")
    )
    links = saved(dealt.groupBy("leaf", "low", "high", "width").applyInArrow(_links(least, kind), "id long, links long, other long"), "vector-links")

    components = connected_components(links.select("id", "other")).withColumnRenamed("node", "id")
    counted = links.groupBy("id").agg(F.sum("links").alias("links"))
    linked = saved(distinct.join(components, "id").join(counted, "id").select("vector", "first", "component", "links"), "linked-vectors")
    smallest = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    linked = linked.join(smallest, "component").select("vector", "component_id", "links")
    found = distinct.join(linked, "vector", "left").select(
        "vector",
        (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component_id", "first").alias("component_id"),
    )
    return rows.join(found, "vector").select("vec_id", "n_links", "component_id").unionByName(alone)


def embedding_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Near copies among the stored embeddings; the row with the smallest id of each component is kept."""
    found = near_vectors(scan_table(spark, root, "embeddings"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))

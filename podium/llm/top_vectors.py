"""Exact nearest vectors by inner product, with a pivot table.

Distances of every vector to a few pivots are computed once. For a query, the
largest difference between its own and a vector's distance to a pivot bounds
their distance from below, and with it the inner product from above. Vectors
are evaluated in the order of that bound until no other can enter the top k.

Vectors that are null, empty or hold null or non-finite components take no
part, those of different lengths are compared over the components both have, ties go to the smaller id, repeated vectors are separate candidates, and
an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.llm.common import map_batches, saved
from podium.sources.tables import scan_table

SCALE = 1024
PIVOTS = 32
# Vectors and queries that one task compares at a time.
BLOCK = 16384
QUERY_BLOCK = 2048
# Candidates evaluated before the bound is looked at again.
STEP = 512


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(1)[:, None] + (pivots**2).sum(1)[None] - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def _matrix(column) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _table(pivots: np.ndarray):
    """Adds each vector's distances to the pivots."""

    def work(batches):
        for batch in batches:
            if batch.num_rows:
                rows = _distances(_matrix(batch["vector"]), pivots)
                yield batch.append_column("to_pivots", pa.array([r.tobytes() for r in rows], pa.binary()))

    return work


def _whole_numbers(width: int):
    """Scaled vectors of ``width`` whole components, shorter ones filled up with zeros."""

    def work(batches):
        for batch in batches:
            vectors = [np.pad(np.floor(SCALE * np.array(v, np.float64)), (0, width - len(v))).tobytes() for v in batch["embedding"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(vectors, pa.binary())], ["vec_id", "vector"])

    return work


def _best_of_block(k: int):
    names = ["query_id", "vec_id", "score"]

    def work(key, candidates: pa.Table, queries: pa.Table) -> pa.Table:
        if not candidates.num_rows or not queries.num_rows:
            return pa.table([pa.array([], pa.int64())] * 3, names)
        order = np.argsort(candidates["vec_id"].to_numpy())  # a stable choice then prefers smaller ids
        ids = candidates["vec_id"].to_numpy()[order]
        vectors, table = _matrix(candidates["vector"])[order], _matrix(candidates["to_pivots"])[order]
        norms = (vectors**2).sum(1)
        found = []
        for query, vector, near in zip(
            queries["vec_id"].to_pylist(), _matrix(queries["vector"]), _matrix(queries["to_pivots"]), strict=True
        ):
            least = np.maximum(np.abs(table - near).max(1) - 1e-3, 0)  # rounding of the square roots
            bound = (norms + vector @ vector - least**2) / 2 + 1
            by_bound = np.argsort(-bound, kind="stable")
            best_ids, best = np.empty(0, np.int64), np.empty(0)
            for at in range(0, len(ids), STEP):
                some = by_bound[at : at + STEP]
                if len(best) == k and bound[some[0]] < best[-1]:
                    break
                some = some[ids[some] != query]
                best_ids = np.concatenate((best_ids, ids[some]))
                best = np.concatenate((best, vectors[some] @ vector))
                top = np.lexsort((best_ids, -best))[:k]
                best_ids, best = best_ids[top], best[top]
            found.append((np.full(len(best), query), best_ids, best.astype(np.int64)))
        return pa.table([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], names)

    return work


def top_vectors(vectors: DataFrame, is_query: str, k: int = 10) -> DataFrame:
    """The ``k`` best other vectors for each row of ``vectors`` (``vec_id``, ``embedding``) that meets ``is_query``."""
    sound = F.expr("size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    usable = vectors.select("vec_id", "embedding").filter(sound)
    width = usable.agg(F.max(F.size("embedding"))).first()[0] or 0
    whole = saved(map_batches(usable, _whole_numbers(width), "vec_id long, vector binary"), "vectors")
    pivots = [r["vector"] for r in whole.orderBy(F.xxhash64("vec_id")).select("vector").limit(PIVOTS).collect()]
    if not pivots:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    table = map_batches(whole, _table(_matrix(pa.array(pivots))), "vec_id long, vector binary, to_pivots binary")

    blocks = -(-whole.count() // BLOCK)
    query_blocks = -(-whole.filter(is_query).count() // QUERY_BLOCK) or 1
    place = lambda n: F.pmod(F.xxhash64(F.lit(n), "vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    candidates = table.select("*", place(blocks).alias("block"), every(query_blocks).alias("query_block"))
    queries = table.filter(is_query).select("*", place(query_blocks).alias("query_block"), every(blocks).alias("block"))
    best = candidates.groupBy("block", "query_block").cogroup(queries.groupBy("block", "query_block")).applyInArrow(
        _best_of_block(k), "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 10 best vectors for every hundredth stored embedding."""
    return top_vectors(scan_table(spark, root, "embeddings"), "vec_id % 100 = 0")

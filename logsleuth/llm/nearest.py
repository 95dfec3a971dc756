"""Exact top-k search by inner product over integer vectors.

Vectors are packed into blocks in vertical layout, one array per dimension.  A task scores one
block of queries against one block of candidates.  It adds up the inner products a few
dimensions at a time; what the remaining dimensions can still add is bounded by the product of
the remaining norms, and candidates that can no longer reach a query's k-th best score are
dropped from the working set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors per packed block; a task holds one block of queries and one of candidates.
BLOCK_ROWS = 16_384
#: Dimensions added between two checks of the bound.
DIMENSIONS = 16
#: Candidates that share one working set.
TILE = 2_048
LIMIT = 2.0**31

PACKED = "block long, ids binary, vectors binary, width int"


def integer_components(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component, computed in double precision."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))))


def usable(vector: Column) -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    return F.coalesce(
        vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False)
    )


def _packed(vectors: DataFrame, name: str) -> tuple[DataFrame, int]:
    """One row per block of vectors, and the number of blocks."""
    blocks = max(1, -(-vectors.count() // BLOCK_ROWS))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for width, same in rows.groupby(rows["vector"].map(len)):
            matrix = np.ascontiguousarray(np.vstack(same["vector"].to_numpy()).astype("<i8").T) if width else np.zeros((0, len(same)), "<i8")
            out.append((int(rows["block"].iloc[0]), same["id"].to_numpy("<i8").tobytes(), matrix.tobytes(), width))
        return pd.DataFrame(out, columns=["block", "ids", "vectors", "width"])

    blocked = vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    packed = blocked.groupBy("block").applyInPandas(pack, PACKED)
    return packed.toDF(*[f"{name}_{c}" for c in packed.columns]), blocks


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, candidates: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """The k best (query id, candidate id, score) of each query; both matrices have a row per dimension.

    Products of components below 2**31 are exact as long as scores fit 53 bits; larger ones are
    computed in 64-bit integers.
    """
    width = len(queries)
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(candidates).max(initial=0)) * max(1, width)
    kind = np.float64 if largest < 2.0**52 else np.int64
    queries, candidates = queries.astype(kind), candidates.astype(kind)
    starts = range(0, width, DIMENSIONS)
    rest = lambda m: [np.sqrt((m[s:].astype(np.float64) ** 2).sum(axis=0)) for s in [*starts, width]]
    query_rest, rest_norm = rest(queries), rest(candidates)
    order = np.argsort(-rest_norm[0], kind="stable")  # large vectors first: they raise the bar early
    best_scores = np.zeros((queries.shape[1], 0), kind)
    best_ids = np.zeros((queries.shape[1], 0), np.int64)
    results = [(best_scores[q], best_ids[q]) for q in range(queries.shape[1])]
    for at in range(0, len(ids), TILE):
        tile = order[at : at + TILE]
        first = queries[:DIMENSIONS].T @ candidates[:DIMENSIONS, tile]
        for q in range(queries.shape[1]):
            scores, found = results[q]
            bar = scores[-1] if len(scores) == k else None
            left, sums = tile, first[q]
            for step, start in enumerate(starts, 1):
                if start:
                    sums = sums + queries[start : start + DIMENSIONS, q] @ candidates[start : start + DIMENSIONS, left]
                if bar is not None:
                    reach = sums + query_rest[step][q] * rest_norm[step][left] * (1 + 1e-9) + 1e-6
                    alive = np.flatnonzero(reach >= bar)
                    if len(alive) < len(left):
                        left, sums = left[alive], sums[alive]
                if not len(left):
                    break
            own = ids[left] != query_ids[q]
            if own.any():
                scores, found = np.concatenate([scores, sums[own]]), np.concatenate([found, ids[left][own]])
                top = np.lexsort((found, -scores))[:k]
                results[q] = scores[top], found[top]
    return [(int(i), int(c), int(s)) for i, (scores, found) in zip(query_ids, results) for s, c in zip(scores, found)]


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` highest inner products of each query vector with the other vectors.

    ``vector`` holds integers.  ``is_query`` marks the query rows; every row is a candidate, except for
    queries with the same key.  Vectors are compared with vectors of the same width.  Ties go to the
    smaller key.  Rows with a null key or vector take no part; a repeated row counts as often as it occurs.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; a query without others has no rows.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"), is_query.alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull())
    candidates, blocks = _packed(rows.select("id", "vector"), "c")
    queries, _ = _packed(rows.where("asks").select("id", "vector"), "q")
    # Every block of queries goes to every block of candidates: a fixed number of vectors per task.
    sent = queries.withColumn("c_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn("c_block", F.col("c_block").cast("long"))
    pairs = sent.join(candidates, "c_block").where("c_width = q_width").repartition("q_block", "c_block")

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for pair in frame.itertuples():
                matrix = lambda data: np.frombuffer(data, "<i8").reshape(pair.c_width, -1) if pair.c_width else None
                ids, query_ids = np.frombuffer(pair.c_ids, "<i8"), np.frombuffer(pair.q_ids, "<i8")
                c = matrix(pair.c_vectors) if pair.c_width else np.zeros((0, len(ids)), "<i8")
                q = matrix(pair.q_vectors) if pair.c_width else np.zeros((0, len(query_ids)), "<i8")
                yield pd.DataFrame(best_in_block(q, query_ids, c, ids, k), columns=["query_id", "vec_id", "score"])

    found = pairs.mapInPandas(search, "query_id long, vec_id long, score long")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

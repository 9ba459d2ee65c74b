"""Exact top-k search by integer inner product, with block-at-a-time pruning (Mallia et al., 2024).

Candidates are split into blocks of consecutive ids. Each block stores the per-term maximum and
minimum, which give an upper bound on its scores. A query visits blocks in descending bound order,
scores each using its forward index, and stops when the bounds fall below its k-th best score.

Spark distributes the work as tiles, each pairing one candidate segment with one query batch.
A tile emits at most k rows per query, and nothing is broadcast.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from tarnflow.llm.words import as_numpy
from tarnflow.session import parallelism
from tarnflow.storage import materialize

_BLOCK_ROWS = 32
# Number of consecutive ids assigned to the same segment, so that blocks remain id ranges.
_RUN_IDS = 256
_QUERY_BATCH_SIZE = 2048
_MAX_WAVE_BLOCKS = 64
_LONG_MAX = 2**63 - 1


def quantize(embeddings: DataFrame, scale: float) -> DataFrame:
    """Return `vec_id` and `terms`, quantizing each `embedding` component to `floor(x * scale)`.

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    terms = transform("embedding", lambda x: floor(x.cast("double") * scale))
    valid = embeddings.filter(col("vec_id").isNotNull() & is_finite)
    return valid.select("vec_id", terms.alias("terms"))


def _dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    products = left @ right.T
    if products.dtype == object:
        products = np.clip(products, -_LONG_MAX, _LONG_MAX)
    return products.astype(np.int64)


def _ranks_in_top_k(
    ids: np.ndarray, scores: np.ndarray, kth_best: np.ndarray
) -> np.ndarray:
    """Return a mask of the `scores` ranking at or above each query's `kth_best` (id, score)."""
    kth_id, kth_score = kth_best[:, :, None]
    return (scores > kth_score) | (scores == kth_score) & (ids <= kth_id)


class BlockIndex:
    """Candidates sorted by id, with the per-term maximum and minimum of each block."""

    def __init__(self, ids: np.ndarray, terms: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self._forward = ids[order], terms[order]
        starts = np.arange(0, len(ids), _BLOCK_ROWS)
        extremes = (
            ufunc.reduceat(self._forward, starts) for ufunc in (np.maximum, np.minimum)
        )
        self._extremes = np.hstack(list(extremes))
        self.blocks_scored = self.rows_ranked = 0

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """Return query ids, candidate ids and scores of each top `k`, excluding self-matches.

        All queries advance together through waves of increasingly many blocks, so queries that
        need the same block share one matrix product. A block or row tied with the k-th best is
        pruned if its id is larger, which avoids ranking every copy of a duplicated vector.
        """
        signed_parts = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
        bounds = _dot_products(signed_parts, self._extremes)
        block_order = np.argsort(-bounds, axis=1, kind="stable")
        kth_best = np.tile([[_LONG_MAX], [-_LONG_MAX]], len(queries))
        best = np.empty((3, 0), np.int64)
        offset = 0
        while offset < block_order.shape[1]:
            wave = block_order[:, offset : offset + min(offset + 1, _MAX_WAVE_BLOCKS)]
            min_ids = self.ids[wave * _BLOCK_ROWS]
            is_competitive = _ranks_in_top_k(
                min_ids, np.take_along_axis(bounds, wave, 1), kth_best
            )
            if not is_competitive.any():
                break
            block_mask = np.zeros(bounds.shape, bool)
            np.put_along_axis(block_mask, wave, is_competitive, 1)
            hits = [
                self._score_block(
                    block, np.flatnonzero(block_mask[:, block]), queries, kth_best
                )
                for block in np.flatnonzero(block_mask.any(axis=0))
            ]
            best = np.hstack([best, *hits])
            best = best[:, query_ids[best[0]] != best[1]]
            best = best[:, np.lexsort((best[1], -best[2], best[0]))]
            ranks = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0]) + 1
            kth_best[:, best[0, ranks == k]] = best[1:, ranks == k]
            best = best[:, ranks <= k]
            offset += wave.shape[1]
        return np.vstack([query_ids[best[0]], best[1:]])

    def _score_block(
        self,
        block: int,
        query_indices: np.ndarray,
        queries: np.ndarray,
        kth_best: np.ndarray,
    ) -> np.ndarray:
        rows = slice(block * _BLOCK_ROWS, (block + 1) * _BLOCK_ROWS)
        ids = self.ids[rows]
        scores = _dot_products(queries[query_indices], self._forward[rows])
        query, row = np.nonzero(
            _ranks_in_top_k(ids, scores, kth_best[:, query_indices])
        )
        self.blocks_scored += len(query_indices)
        self.rows_ranked += len(row)
        return np.array([query_indices[query], ids[row], scores[query, row]])


def _exact_matrix(terms: pa.Array) -> np.ndarray:
    """Convert lists to a zero-padded matrix of the fastest dtype that keeps dot products exact."""
    lengths = as_numpy(pc.list_value_length(terms))
    values = as_numpy(terms.flatten())
    width = int(lengths.max(initial=1))
    bound = width * max(int(values.max(initial=0)), -int(values.min(initial=0))) ** 2
    matrix = np.zeros((len(terms), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix.astype(
        float if bound <= 2**53 else np.int64 if bound <= _LONG_MAX else object
    )


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    ids = as_numpy(tile["vec_id"])
    is_query = as_numpy(tile["is_query"])
    terms = _exact_matrix(tile["terms"].combine_chunks())
    hits = [np.empty((3, 0), np.int64)]
    if not is_query.all():
        index = BlockIndex(ids[~is_query], terms[~is_query])
        query_indices = np.flatnonzero(is_query)
        for start in range(0, len(query_indices), _QUERY_BATCH_SIZE):
            batch_indices = query_indices[start : start + _QUERY_BATCH_SIZE]
            hits.append(index.search(ids[batch_indices], terms[batch_indices], k))
    return pa.table(list(np.hstack(hits)), ["query_id", "vec_id", "score"])


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    segment_rows: int = 16_384,
    batch_rows: int = 16_384,
) -> DataFrame:
    """Return each query's top `k` candidates as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and integer `terms`, as produced by `quantize`. Rows with a null in
    either are dropped, and other columns are ignored. Candidates with the query's own id are
    excluded, ties go to the smaller id, and a query with fewer than `k` candidates gets them all.
    Shorter vectors are zero-padded. Duplicate candidates are kept, while queries are deduplicated
    by id, keeping the greatest vector. Scores are exact, but clamped to the 64-bit range.

    A task holds about `segment_rows` candidates and `batch_rows` queries. Larger tiles shuffle
    less data, because each side is replicated once per partition of the other.
    """

    def select_valid(df: DataFrame) -> DataFrame:
        typed = df.select(col("vec_id").cast("long"), col("terms").cast("array<long>"))
        return typed.filter(col("vec_id").isNotNull() & forall("terms", isnotnull))

    def to_tiles(
        df: DataFrame, segment: Column, batch: Column, is_query: bool
    ) -> DataFrame:
        tiled = df.withColumn("segment", segment).withColumn("batch", batch)
        return tiled.withColumn("is_query", lit(is_query))

    def hash_bucket(n_buckets: int, key: Column) -> Column:
        return pmod(xxhash64(key), lit(n_buckets))

    def replicate(n_buckets: int) -> Column:
        return explode(sequence(lit(0), lit(n_buckets - 1)))

    query_df = (
        select_valid(queries).groupBy("vec_id").agg(F.max("terms").alias("terms"))
    )
    query_df = materialize(query_df, "queries")
    candidate_df = select_valid(candidates)
    n_batches = 1 + query_df.count() // batch_rows
    n_segments = 1 + candidate_df.count() // segment_rows
    id_range = floor(col("vec_id") / _RUN_IDS)
    # Tiles are small but compute-heavy, so AQE must not coalesce their partitions.
    n_partitions = min(2 * n_segments * n_batches, parallelism(query_df.sparkSession))
    hits = (
        to_tiles(
            candidate_df, hash_bucket(n_segments, id_range), replicate(n_batches), False
        )
        .unionByName(
            to_tiles(
                query_df,
                replicate(n_segments),
                hash_bucket(n_batches, col("vec_id")),
                True,
            )
        )
        .repartition(n_partitions, "segment", "batch")
        .groupBy("segment", "batch")
        .applyInArrow(
            lambda tile: _search_tile(tile, k), "query_id long, vec_id long, score long"
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )

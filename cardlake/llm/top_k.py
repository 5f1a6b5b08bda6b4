"""Exact top-k inner-product search using the threshold algorithm.

See Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware" (PODS 2001). Candidates
and queries are hash-partitioned into blocks of bounded size. Each task sorts its candidates once
per dimension and runs a block of queries on those lists. Per-block results are merged per query.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.corpus import compute_bucket_count, materialize_to_parquet

_INT64_INFO = np.iinfo(np.int64)
_INITIAL_DEPTH = 8


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return `vec_id` and `vector`, mapping each component x of `embedding` to floor(scale * x).

    Rows with a null id or embedding, or with a null or non-finite component, are dropped.
    Components are clamped to the int64 range.
    """

    def is_finite(component: Column) -> Column:
        return F.abs(component.cast("double")) < math.inf

    vector = F.transform(
        "embedding", lambda component: F.floor(component.cast("double") * scale)
    )
    valid_rows = embeddings.filter(
        F.col("vec_id").isNotNull() & F.forall("embedding", is_finite)
    )
    return valid_rows.select(F.col("vec_id").cast("long"), vector.alias("vector"))


def search(
    queries: DataFrame, candidates: DataFrame, k: int = 5, block_rows: int = 16_384
) -> DataFrame:
    """Return each query's top `k` by inner product as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs come from `quantize`. The smaller id breaks ties, and candidates with the query's
    id are excluded. Duplicate candidates are ranked separately; queries are deduplicated by id and
    vector. Shorter vectors are zero-padded, and scores are clamped to the int64 range. Returns no
    rows if either input is empty.
    """
    queries = materialize_to_parquet(queries.select("vec_id", "vector").distinct())
    candidates = materialize_to_parquet(candidates.select("vec_id", "vector"))
    n_query_blocks = max(math.ceil(queries.count() / block_rows), 1)
    n_blocks = compute_bucket_count(
        candidates.sparkSession, candidates.count(), block_rows
    )

    row_key = F.xxhash64("vec_id", "vector")
    query_blocks = queries.withColumns(
        {"query_key": row_key, "query_block": F.pmod(row_key, F.lit(n_query_blocks))}
    ).withColumn("block", _explode_range(n_blocks))
    # At most k duplicates of a row can rank, so cap them at k to avoid skewing the block.
    candidate_blocks = (
        candidates.groupBy("vec_id", "vector")
        .count()
        .withColumn("copy", _explode_range(F.least("count", F.lit(k))))
        .select("vec_id", "vector", F.pmod(row_key, F.lit(n_blocks)).alias("block"))
        .withColumn("query_block", _explode_range(n_query_blocks))
    )
    block_results = (
        query_blocks.groupBy("block", "query_block")
        .cogroup(candidate_blocks.groupBy("block", "query_block"))
        .applyInArrow(
            partial(_search_block, k),
            "query_id long, query_key long, vec_id long, score long",
        )
    )
    rank_window = Window.partitionBy("query_id", "query_key").orderBy(
        F.desc("score"), "vec_id"
    )
    ranked = block_results.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


class SortedLists:
    """A block of candidates, indexed by one ascending list of rows per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        self.vectors = vectors
        self.n_scored = 0
        self._lists = np.argsort(vectors.T, axis=1).astype(np.int32)

    def top(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` ids and scores in descending score order.

        Each list is scanned from its highest-scoring end, doubling the depth each round. Newly
        seen rows are scored in full. The last values read give an upper bound on the score of any
        unseen row, so the search stops once that bound is below the k-th score.
        """
        n_rows = len(self.ids)
        asc_dims = np.flatnonzero(query <= 0)
        desc_dims = np.flatnonzero(query > 0)
        dimensions = np.concatenate([asc_dims, desc_dims])
        unseen = self.ids != query_id
        ids, scores = self.ids[:0], self.vectors[:0, 0]
        start, stop = 0, _INITIAL_DEPTH
        while unseen.any():
            scanned_rows = np.concatenate(
                [
                    self._lists[asc_dims, start:stop],
                    self._lists[:, ::-1][desc_dims, start:stop],
                ]
            )
            is_scanned = np.zeros(n_rows, bool)
            is_scanned[scanned_rows] = True
            new_rows = np.flatnonzero(is_scanned & unseen)
            unseen[new_rows] = False
            self.n_scored += len(new_rows)

            ids = np.concatenate([ids, self.ids[new_rows]])
            scores = np.concatenate(
                [scores, _clip_to_int64(self.vectors[new_rows] @ query)]
            )
            ids, scores = _best(ids, scores, k)
            upper_bound = (
                self.vectors[scanned_rows[:, -1], dimensions] @ query[dimensions]
            )
            if len(ids) == k and max(upper_bound, _INT64_INFO.min) < scores[-1]:
                break
            start, stop = stop, 2 * stop
        return ids, scores.astype(np.int64)


def _explode_range(n: Column | int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n) - 1))


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    if len(ids) > k:
        meets_cutoff = scores >= np.partition(scores, -k)[-k]
        ids = ids[meets_cutoff]
        scores = scores[meets_cutoff]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    return (
        scores.clip(_INT64_INFO.min, _INT64_INFO.max)
        if scores.dtype == object
        else scores
    )


def _search_block(k: int, queries: pa.Table, candidates: pa.Table) -> pa.Table:
    results = []
    if len(queries) and len(candidates):
        query_matrix, candidate_matrix = _to_matrices(
            queries["vector"], candidates["vector"]
        )
        index = SortedLists(candidates["vec_id"].to_numpy(), candidate_matrix)
        id_key_pairs = zip(
            queries["vec_id"].to_numpy(), queries["query_key"].to_numpy()
        )
        for id_and_key, query in zip(id_key_pairs, query_matrix):
            ids, scores = index.top(id_and_key[0], query, k)
            results.append(
                np.column_stack([np.tile(id_and_key, (len(ids), 1)), ids, scores])
            )
    columns = np.concatenate([np.empty((0, 4), np.int64), *results]).T
    return pa.table(list(columns), ["query_id", "query_key", "vec_id", "score"])


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vectors to equal-width matrices, in the fastest dtype that keeps products exact."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(1, *(int(length.max()) for length in lengths))
    matrices = [np.zeros((len(length), width), np.int64) for length in lengths]
    for matrix, length, column in zip(matrices, lengths, columns):
        matrix[np.arange(width) < length[:, None]] = pc.list_flatten(column).to_numpy()
    score_bound = width * math.prod(
        max(int(matrix.max()), -int(matrix.min()), 1) for matrix in matrices
    )
    dtype = (
        np.float32
        if score_bound < 2**24
        else np.float64 if score_bound < 2**53 else object
    )
    return [matrix.astype(dtype) for matrix in matrices]

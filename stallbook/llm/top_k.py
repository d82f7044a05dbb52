"""Exact top-k inner product search using Fagin's threshold algorithm.

(Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware", 2003.)

Candidates and queries are partitioned into blocks of bounded size. Each task sorts its candidate block
once per dimension and runs one query block against the sorted lists. The per-block results are merged.
"""

from __future__ import annotations

import math
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from stallbook.llm.tasks import arrow_schema, ship_package_to_workers
from stallbook.operators.execution import run_concurrently
from stallbook.operators.ranking import top_n_per_group
from stallbook.sources.scratch import stash

# Maximum total number of vector components per candidate block and per query block.
CANDIDATE_BLOCK_SIZE = 1 << 20
QUERY_BLOCK_SIZE = 1 << 20

# Bits of exact integer precision for each dtype, fastest dtype first.
_EXACT_BITS = {np.float32: 24, np.float64: 53, np.int64: 63}

_MIN_BLOCK_ROWS = 1024
_MAX_TASKS = 1 << 20
_TOP_K_SCHEMA = "query_id long, vec_id long, score long"


def quantize(embeddings: DataFrame, scale: float) -> DataFrame:
    """Return `vec_id` and the integer `vector` floor(scale * x) for each `embedding` with only finite components."""
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    vector = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
    return embeddings.where(is_finite).select("vec_id", vector.alias("vector"))


class SearchResult(NamedTuple):
    """The top `rows` in rank order, their `scores`, and the number of rows `scored` during the search."""

    rows: np.ndarray
    scores: list[int]
    scored: int


class SortedLists:
    """An index over integer vectors (one per row) that stores the row indices sorted by each dimension."""

    def __init__(self, vectors: np.ndarray):
        self._vectors_as = cache(vectors.astype)
        self._largest = _max_abs(vectors)
        ascending = np.argsort(vectors.T, axis=1, kind="stable")
        self._lists = np.stack([ascending, ascending[:, ::-1]])

    def search(self, query: np.ndarray, k: int, excluded: np.ndarray) -> SearchResult:
        """Return the `k` highest-scoring rows that are not `excluded`, breaking ties by lowest row index.

        The lists are scanned in lockstep, each in the direction given by the sign of its query component,
        and every row visited is scored exactly. The values at the current depth bound the score of any unseen
        row, so the search stops once the k-th score exceeds that threshold. Ties require a strict comparison.
        """
        dtype = _select_exact_dtype(
            max(1, self._largest) * sum(map(abs, query.tolist()))
        )
        vectors = self._vectors_as(dtype)
        query = query.astype(dtype)
        dimensions = np.flatnonzero(query) if query.any() else np.array([0])
        directions = (query[dimensions] > 0).astype(int)

        seen, num_rows = excluded.copy(), len(vectors)
        rows = np.empty(0, np.int64)
        scores = np.empty(0, query.dtype)
        depth, step = 0, k
        while not seen.all():
            scanned_rows = self._lists[directions, dimensions, depth : depth + step]
            is_scanned = np.zeros(num_rows, bool)
            is_scanned[scanned_rows] = True
            new_rows = np.flatnonzero(is_scanned & ~seen)
            seen |= is_scanned
            rows, scores = _select_top_k(
                np.append(rows, new_rows),
                np.append(scores, vectors.take(new_rows, axis=0) @ query),
                k,
            )
            threshold = vectors[scanned_rows[:, -1], dimensions] @ query[dimensions]
            if len(rows) == k and scores[-1] > threshold:
                break
            # Grow the step geometrically to limit iterations while scanning at most a few times the required depth.
            depth, step = depth + step, 3 * step
        return SearchResult(
            rows,
            list(map(int, scores)),
            int(np.count_nonzero(seen) - np.count_nonzero(excluded)),
        )


def _select_exact_dtype(max_magnitude: int) -> type:
    """Return the fastest dtype that is exact for sums up to `max_magnitude`, falling back to unbounded Python ints."""
    return next(
        (dtype for dtype, bits in _EXACT_BITS.items() if max_magnitude < 1 << bits),
        object,
    )


def _max_abs(values: np.ndarray) -> int:
    return max(int(values.max(initial=0)), -int(values.min(initial=0)))


def _select_top_k(
    rows: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(rows) > k:
        meets_cutoff = scores >= np.partition(scores, -k)[-k]
        rows = rows[meets_cutoff]
        scores = scores[meets_cutoff]
    order = np.lexsort((rows, -scores))[:k]
    return rows[order], scores[order]


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_own_id: bool = True,
    candidate_block: int = CANDIDATE_BLOCK_SIZE,
    query_block: int = QUERY_BLOCK_SIZE,
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, `rank` (one-based), `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`, as produced by `quantize`; other columns are ignored.
    Ties are broken by smallest id. Rows with a null id, vector or component are dropped. Shorter vectors
    are zero-padded. Rows are deduplicated by id, keeping the lexicographically greatest vector.
    Returns no rows if either input is empty. The job fails if a top-k score overflows 64 bits.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    spark = candidates.sparkSession
    ship_package_to_workers(spark)
    (queries, num_queries, query_dim), (candidates, num_candidates, dim) = (
        run_concurrently(
            spark,
            lambda: _materialize_vectors(queries),
            lambda: _materialize_vectors(candidates),
        )
    )
    dim = max(1, dim, query_dim)
    num_query_blocks = max(1, math.ceil(num_queries * dim / query_block))
    cores_per_query_block = spark.sparkContext.defaultParallelism // num_query_blocks
    num_blocks = max(
        1,
        math.ceil(num_candidates * dim / candidate_block),
        min(cores_per_query_block, num_candidates // _MIN_BLOCK_ROWS),
    )
    schema = arrow_schema(_TOP_K_SCHEMA)

    def search_block(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        candidate_table = candidate_table.sort_by("vec_id")
        candidate_ids = candidate_table["vec_id"].to_numpy()
        index = SortedLists(_to_matrix(candidate_table["vector"], dim))
        query_ids, top_ids, scores = [], [], []
        for query_id, query in zip(
            query_table["vec_id"].to_pylist(), _to_matrix(query_table["vector"], dim)
        ):
            result = index.search(
                query, k, (candidate_ids == query_id) & exclude_own_id
            )
            query_ids += [query_id] * len(result.rows)
            top_ids += candidate_ids[result.rows].tolist()
            scores += result.scores
        return pa.table([query_ids, top_ids, scores], schema=schema)

    query_groups = _group_by_block_pair(
        _replicate_blocks(
            queries, "query_block", num_query_blocks, "block", num_blocks
        ),
        num_blocks,
        num_query_blocks,
    )
    candidate_groups = _group_by_block_pair(
        _replicate_blocks(
            candidates, "block", num_blocks, "query_block", num_query_blocks
        ),
        num_blocks,
        num_query_blocks,
    )
    block_top_k = query_groups.cogroup(candidate_groups).applyInArrow(
        search_block, _TOP_K_SCHEMA
    )
    ranked = top_n_per_group(
        block_top_k, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _materialize_vectors(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    """Materialize one valid vector per id and return the DataFrame, its row count and the maximum vector length."""
    typed_df = vectors.selectExpr("CAST(vec_id AS long)", "CAST(vector AS array<long>)")
    valid_df = typed_df.where(F.isnotnull("vec_id") & F.forall("vector", F.isnotnull))
    deduped_df = stash(valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector")))
    return (
        deduped_df,
        *deduped_df.agg(
            F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))
        ).first(),
    )


def _replicate_blocks(
    vectors: DataFrame,
    block_col: str,
    num_blocks: int,
    other_block_col: str,
    num_other_blocks: int,
) -> DataFrame:
    """Assign each vector to a block by hashing its id, then replicate it for every block of the other side."""
    bucketed_df = vectors.withColumn(
        block_col, F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")
    )
    return bucketed_df.withColumn(
        other_block_col, F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1)))
    )


def _group_by_block_pair(
    df: DataFrame, num_blocks: int, num_query_blocks: int
) -> GroupedData:
    """Group by block pair and assign pairs round-robin: they are compute-heavy, and hashing would leave tasks idle."""
    num_tasks = min(num_blocks * num_query_blocks, _MAX_TASKS)
    assigned_df = df.withColumn(
        "task",
        F.expr(
            f"int((bigint(block) * {num_query_blocks} + query_block) % {num_tasks})"
        ),
    )
    return assigned_df.repartitionById(num_tasks, "task").groupBy(
        "task", "block", "query_block"
    )


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    vectors = vectors.combine_chunks()
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix

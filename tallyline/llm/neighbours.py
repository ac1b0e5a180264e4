"""Exact k-nearest-neighbour search by inner product, as a block matrix join over int8 codes.

Vectors are packed into blocks of bounded size, and each pair of a query block and a corpus block
forms one tile. A tile multiplies the int8 codes and bounds each product using the quantisation
error of the two vectors. Only pairs whose upper bound reaches a query's k-th best lower bound are
rescored from the original vectors, so pruning never drops a true neighbour. The per-tile top-k
lists are then heap-merged in rounds with bounded fan-in.
"""

import heapq
import math
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.tasks import with_kernel_columns, map_groups, map_rows, sum_column

BLOCK_VALUES = 1 << 21
STRIP_PAIRS = 1 << 20
MERGE_WIDTH = 64
# Sums of this many products of two codes stay below 2^24, so float32 arithmetic is exact on them.
EXACT_FLOAT32_TERMS = 1040
ROUNDING_SLACK = 1e-9

BLOCK = "ids binary, codes binary, scales binary, lengths binary, errors binary, vectors binary"
NEAREST = "nearest array<struct<distance: double, vec_id: long>>"


def find_nearest_neighbours(
    queries: DataFrame, corpus: DataFrame, k: int = 20
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for the ``k`` corpus rows nearest to each query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the inner
    product of the original vectors, summed from left to right in double precision. Higher scores
    rank first, ties go to the smaller ``vec_id``, and rows with the query's own id are excluded.

    Rows are skipped if the id or vector is null, or the vector is empty, zero, or contains a null
    or non-finite value. Only vectors of equal dimension are compared. Duplicate corpus rows are
    ranked separately; queries are deduplicated by id, keeping the lexicographically smallest
    vector. A query with fewer than ``k`` candidates returns them all, and an empty input produces
    no rows.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    unique_queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    query_blocks, n_query_blocks = _build_blocks(unique_queries, "query", at_least=1)
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    corpus_blocks, n_lists = _build_blocks(
        _filter_valid_vectors(corpus), "corpus", at_least=parallelism
    )
    tiles = _copies(query_blocks, "corpus_block", n_lists).join(
        _copies(corpus_blocks, "query_block", n_query_blocks).hint("merge"),
        ["length", "query_block", "corpus_block"],
    )
    top_k_lists = map_rows(
        tiles.select("query", "corpus", "corpus_block"),
        partial(_search_tile, k),
        f"query_id long, list long, {NEAREST}",
    )
    while n_lists > 1:
        n_lists = math.ceil(n_lists / MERGE_WIDTH)
        grouped = top_k_lists.groupBy(
            "query_id", (F.col("list") % n_lists).alias("list")
        )
        grouped = grouped.agg(F.collect_list("nearest").alias("nearest"))
        top_k_lists = with_kernel_columns(
            grouped, [F.col("nearest")], partial(_merge_top_k, k), NEAREST, 1 << 14
        )
    return top_k_lists.select("query_id", F.posexplode("nearest")).selectExpr(
        "query_id", "pos + 1 AS rank", "col.vec_id", "0 - col.distance AS score"
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.selectExpr(
        "CAST(vec_id AS long)", "CAST(embedding AS array<double>) AS vector"
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    return typed_vectors.filter(
        F.isnotnull("vec_id") & is_finite & F.exists("vector", lambda x: x != 0)
    )


def _build_blocks(
    vectors: DataFrame, side: str, at_least: int
) -> tuple[DataFrame, int]:
    """Return a DataFrame with one row per block of quantised vectors, and the block count."""
    n_blocks = max(
        at_least, math.ceil(sum_column(vectors, F.size("vector")) / BLOCK_VALUES)
    )
    # Salt with the partition id: it spreads duplicate rows and is stable across task retries.
    block_id = F.pmod(F.xxhash64("vec_id", F.spark_partition_id()), F.lit(n_blocks))
    bucketed = vectors.withColumns({"length": F.size("vector"), "block": block_id})
    packed = map_groups(
        bucketed.groupBy("length", "block"),
        ["length", "block", "vec_id", "vector"],
        _pack_block,
        f"length int, {side}_block long, {side} struct<{BLOCK}>",
    )
    return packed, n_blocks


def _copies(blocks: DataFrame, name: str, n: int) -> DataFrame:
    return blocks.withColumn(
        name, F.explode(F.sequence(F.lit(0), F.lit(n - 1).cast("long")))
    )


class _QuantisedBlock(NamedTuple):
    ids: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    lengths: np.ndarray  # L2 norm of scale * code
    errors: np.ndarray  # L2 norm of vector - scale * code
    vectors: np.ndarray


def quantise(ids: np.ndarray, vectors: np.ndarray) -> _QuantisedBlock:
    """Quantise vectors to int8 codes with a per-vector scale."""
    scales = np.maximum(np.abs(vectors).max(axis=1) / 127, np.finfo(float).tiny)
    scaled = vectors / scales[:, None]
    codes = np.rint(scaled)
    code_norms = np.linalg.norm(codes, axis=1)
    error_norms = np.linalg.norm(scaled - codes, axis=1) + ROUNDING_SLACK * code_norms
    return _QuantisedBlock(
        ids,
        codes.astype(np.int8),
        scales,
        scales * code_norms,
        scales * error_norms,
        vectors,
    )


def _pack_block(
    lengths: pa.Array, blocks: pa.Array, ids: pa.Array, vectors: pa.Array
) -> tuple:
    block = quantise(ids.to_numpy(), vectors.flatten().to_numpy().reshape(len(ids), -1))
    with np.errstate(over="ignore"):
        vectors_f32 = block.vectors.astype(np.float32)
    if np.array_equal(vectors_f32, block.vectors):
        block = block._replace(vectors=vectors_f32)
    return lengths[:1], blocks[:1], [tuple(field.tobytes() for field in block)]


def _cast_for_blas(codes: np.ndarray) -> np.ndarray:
    """Cast the codes to the narrowest type that BLAS multiplies exactly."""
    dtype = np.float32 if codes.shape[1] <= EXACT_FLOAT32_TERMS else np.float64
    return codes.astype(dtype, copy=False)


def _unpack_block(packed: pa.StructScalar) -> _QuantisedBlock:
    ids, codes, *scales_and_norms, vectors = (
        field.as_buffer() for field in packed.values()
    )
    ids = np.frombuffer(ids, np.int64)
    return _QuantisedBlock(
        ids,
        _cast_for_blas(np.frombuffer(codes, np.int8).reshape(len(ids), -1)),
        *map(np.frombuffer, scales_and_norms),
        np.frombuffer(vectors, f"f{len(vectors) // len(codes)}").reshape(len(ids), -1),
    )


def compute_inner_product_bounds(
    queries: _QuantisedBlock, corpus: _QuantisedBlock
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on all inner products without reading the original vectors.

    With x = x' + e and y = y' + f, Cauchy-Schwarz gives |xy - x'y'| <= |e| (|y'| + |f|) + |x'| |f|.
    """
    products = _cast_for_blas(queries.codes) @ _cast_for_blas(corpus.codes).T
    estimate = products * np.outer(queries.scales, corpus.scales)
    error = np.outer(queries.errors, corpus.lengths + corpus.errors)
    error += np.outer(queries.lengths, corpus.errors)
    return estimate - error, estimate + error


def _search_strip(
    k: int, queries: _QuantisedBlock, corpus: _QuantisedBlock
) -> list[list[tuple[float, int]]]:
    lower, upper = compute_inner_product_bounds(queries, corpus)
    is_pruned = queries.ids[:, None] == corpus.ids
    if len(corpus.ids) > k:
        lower[is_pruned] = -np.inf
        is_pruned |= upper < np.partition(lower, -k, axis=1)[:, -k, None]
    rows, columns = np.nonzero(~is_pruned)
    distances = np.zeros(len(rows))
    for query_values, corpus_values in zip(queries.vectors.T, corpus.vectors.T):
        distances -= np.multiply(
            query_values[rows], corpus_values[columns], dtype=float
        )
    split_points = rows.searchsorted(np.arange(1, len(queries.ids)))
    candidates = zip(
        np.split(distances, split_points), np.split(corpus.ids[columns], split_points)
    )
    return [
        heapq.nsmallest(k, zip(dists.tolist(), ids.tolist()))
        for dists, ids in candidates
    ]


def _search_tile(
    k: int, query_block: pa.Scalar, corpus_block: pa.Scalar, number: pa.Scalar
):
    queries = _unpack_block(query_block)
    corpus = _unpack_block(corpus_block)
    strip_size = max(1, STRIP_PAIRS // len(corpus.ids))
    nearest = []
    for start in range(0, len(queries.ids), strip_size):
        nearest += _search_strip(
            k,
            _QuantisedBlock(*(field[start : start + strip_size] for field in queries)),
            corpus,
        )
    return queries.ids, np.full(len(nearest), number.as_py()), nearest


def _merge_top_k(k: int, gathered: pa.Array) -> list[list]:
    def merge_lists(top_k_lists: list[list[dict]]) -> list[dict]:
        return list(
            islice(
                heapq.merge(
                    *top_k_lists, key=lambda neighbour: tuple(neighbour.values())
                ),
                k,
            )
        )

    return [[merge_lists(top_k_lists) for top_k_lists in gathered.to_pylist()]]

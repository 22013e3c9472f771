"""Approximate nearest neighbours by cosine similarity, with one-bit codes and exact reranking.

Query blocks are cross joined with index blocks, and the block pairs (cells) are distributed evenly
across tasks. Within a cell, the codes give an upper bound on each similarity, and only vectors
whose bound reaches a query's current k-th best exact score are reranked. Each cell emits the top k
rows per query.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.frames import cached, materialize, schema_to_ddl
from tallyhouse.llm.bit_codes import QuantizedVectors, Quantizer
from tallyhouse.llm.ragged import Ragged
from tallyhouse.llm.tasks import Columns, make_batch_builder, map_batches

BLOCK_VALUES = 2**21

_CODES_SCHEMA = "bits binary, scale float, shift float, error float"
_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"
_QUERIES_PER_TILE = 256
_CODES_PER_TILE = 4096
_VALUES_PER_RERANK = 2**20
# Cap the task count: a large search has millions of cells, too many for one shuffle partition each.
_MAX_TASKS_PER_CORE = 8
# Allows for float32 rounding when the quantization error is near zero.
_ROUNDING_TOLERANCE = 1e-5


@dataclass(frozen=True)
class VectorIndex:
    """All valid vectors and their quantized codes, materialized in shared storage."""

    rows: DataFrame
    n_rows: int
    quantizer: Broadcast


def _filter_valid_vectors(df: DataFrame, id_column: str, vector: str) -> DataFrame:
    def is_finite(value):
        return F.coalesce(F.abs(value) < float("inf"), F.lit(False))

    return (
        df.select(
            F.col(id_column).cast("bigint").alias("id"), F.col(vector).alias("vector")
        )
        .filter(F.isnotnull("id") & F.forall("vector", is_finite))
        .filter(F.exists("vector", lambda value: value != 0))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _to_scaled_matrix(
    list_array: pa.Array, n_dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors as a zero-padded matrix, along with their L2 norms.

    Each is scaled by a power of two, which preserves cosines and prevents overflow when squaring.
    """
    vectors = Ragged.from_lists(list_array)
    width = vectors.lengths.max(initial=n_dimensions)
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < vectors.lengths[:, None]] = vectors.values
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix[:, :n_dimensions], np.sqrt(np.square(matrix).sum(axis=1))


def build_index(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector: str = "embedding",
    min_bits: int = 256,
    centre_sample_rows: int = 2000,
    seed: int = 0,
) -> VectorIndex:
    """Quantize vectors around the centroid of up to `centre_sample_rows` rows sampled by hash.

    Rows are dropped if the id is null, or if the vector is null, zero, or has a null or non-finite
    component. Ids are deduplicated by keeping the lexicographically smallest vector. Short vectors
    are zero-padded.
    """
    with cached(_filter_valid_vectors(vectors, id_column, vector)) as valid_df:
        n_rows, n_dimensions = valid_df.agg(
            F.count("*"), F.max(F.size("vector"))
        ).first()
        n_dimensions = n_dimensions or 1
        sample = valid_df.orderBy(F.xxhash64("id")).limit(centre_sample_rows).toArrow()
        matrix, norms = _to_scaled_matrix(
            sample["vector"].combine_chunks(), n_dimensions
        )
        centroid = (matrix / norms[:, None]).sum(axis=0) / max(len(matrix), 1)
        quantizer = Quantizer.around(centroid, min_bits, seed)
        quantizer_bc = valid_df.sparkSession.sparkContext.broadcast(quantizer)

        def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                matrix, norms = _to_scaled_matrix(batch["vector"], n_dimensions)
                bits, *scalars = quantizer_bc.value.encode(matrix / norms[:, None])
                packed = Ragged(bits.ravel(), np.arange(len(bits) + 1) * bits.shape[1])
                yield *batch.columns, packed.to_bytes(), *np.float32(scalars)

        encoded_df = map_batches(
            valid_df, f"{schema_to_ddl(valid_df)}, {_CODES_SCHEMA}", encode_batches
        )
        return VectorIndex(materialize(encoded_df), n_rows, quantizer_bc)


class _TopKTracker:
    """Tracks the running top-k matches within one index block for a tile of queries."""

    def __init__(self, queries: tuple, vectors: tuple, k: int):
        self._queries = queries
        self._vectors = vectors
        self._k = k
        self.pairs = np.empty((2, 0), np.int64)
        self.scores = np.empty(0)
        self.floors = np.full(len(queries[0]), -np.inf)

    def _cosines(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        (queries, query_norms), (vectors, norms) = self._queries, self._vectors
        return (queries[rows] * vectors[columns]).sum(axis=1) / (
            query_norms[rows] * norms[columns]
        )

    def rerank(self, is_candidate: np.ndarray, vector_offset: int) -> None:
        """Score candidate pairs exactly, then update each query's top k and pruning threshold."""
        pairs = np.array(np.nonzero(is_candidate)) + [[0], [vector_offset]]
        n_chunks = pairs.shape[1] * self._vectors[0].shape[1] // _VALUES_PER_RERANK + 1
        scores = [
            self._cosines(*chunk) for chunk in np.array_split(pairs, n_chunks, axis=1)
        ]
        pairs, scores = np.hstack([self.pairs, pairs]), np.concatenate(
            [self.scores, *scores]
        )
        order = np.lexsort((pairs[1], -scores, pairs[0]))
        ranks = np.arange(len(order)) - np.searchsorted(
            pairs[0, order], pairs[0, order]
        )
        top_k = order[ranks < self._k]
        kth_best = order[ranks == self._k - 1]
        self.pairs, self.scores = pairs[:, top_k], scores[top_k]
        self.floors[pairs[0, kth_best]] = scores[kth_best]


def _search_block(
    queries: pa.Table, block: pa.Table, quantizer: Quantizer, k: int, margin: float
) -> Iterator[Columns]:
    if not len(queries) or not len(block):
        return
    n_dimensions = len(quantizer.centre)
    (block,) = block.sort_by("id").combine_chunks().to_batches()
    ids = block["id"].to_numpy()
    vectors = _to_scaled_matrix(block["vector"], n_dimensions)
    bits = Ragged.from_bytes(block["bits"]).values.reshape(len(block), -1)
    codes = QuantizedVectors(
        bits, *(block[name].to_numpy() for name in QuantizedVectors._fields[1:])
    )
    for tile in queries.combine_chunks().to_batches(_QUERIES_PER_TILE):
        query_ids, (matrix, norms) = tile["id"].to_numpy(), _to_scaled_matrix(
            tile["vector"], n_dimensions
        )
        tracker = _TopKTracker((matrix, norms), vectors, k)
        for start in range(0, len(block), _CODES_PER_TILE):
            code_slice = slice(start, start + _CODES_PER_TILE)
            code_tile = QuantizedVectors(*(column[code_slice] for column in codes))
            estimates, errors = quantizer.estimate(matrix / norms[:, None], code_tile)
            is_pending = query_ids[:, None] != ids[code_slice]
            if not start:
                # Rerank the top estimates first to initialize the pruning thresholds.
                pivot = max(estimates.shape[1] - 4 * k, 0)
                is_top_estimate = (
                    estimates >= np.partition(estimates, pivot)[:, pivot, None]
                )
                tracker.rerank(is_pending & is_top_estimate, start)
                is_pending &= ~is_top_estimate
            is_candidate = (
                estimates + margin * errors
                >= tracker.floors[:, None] - _ROUNDING_TOLERANCE
            )
            tracker.rerank(is_pending & is_candidate, start)
        yield query_ids[tracker.pairs[0]], ids[tracker.pairs[1]], tracker.scores


def _cap_duplicate_vectors(index: VectorIndex, k: int) -> DataFrame:
    """Keep the k + 1 smallest ids for each distinct vector.

    Ties go to the smallest ids, and one of them may be the query's own. Error bounds cannot
    distinguish duplicates, so without the cap all of them would be reranked for every nearby query.
    """
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    return (
        index.rows.withColumn("copy", row_number)
        .filter(F.col("copy") <= k + 1)
        .drop("copy")
    )


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 5,
    id_column: str = "vec_id",
    vector: str = "embedding",
    margin: float = 2.5,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for the `k` nearest vectors found for each query.

    The score is the exact cosine similarity in double precision, and ties go to the smaller id.
    A query never matches its own id, and queries are filtered as in `build_index`. A neighbour is
    missed only if its similarity is underestimated by more than `margin` standard errors. A task
    holds about `block_values` query vector components at a time, and as many from the index.
    """
    queries = _filter_valid_vectors(queries, id_column, vector)
    quantizer_bc = index.quantizer
    block_rows = max(block_values // len(quantizer_bc.value.centre), 1)
    n_query_blocks = max(ceil(queries.count() / block_rows), 1)
    n_cores = queries.sparkSession.sparkContext.defaultParallelism
    n_index_blocks = max(
        ceil(index.n_rows / block_rows), ceil(n_cores / n_query_blocks)
    )
    n_tasks = min(n_query_blocks * n_index_blocks, _MAX_TASKS_PER_CORE * n_cores)
    cell_id = (F.col("query_block") * n_index_blocks + F.col("index_block")).alias(
        "cell"
    )

    def group_by_cell(
        df: DataFrame, side: tuple[str, int], other_side: tuple[str, int]
    ):
        blocks = df.withColumn(
            side[0], F.pmod(F.xxhash64("id"), F.lit(side[1])).cast("int")
        )
        blocks = blocks.withColumn(
            other_side[0], F.explode(F.sequence(F.lit(0), F.lit(other_side[1] - 1)))
        )
        return (
            blocks.select(*df.columns, cell_id)
            .repartitionById(n_tasks, "cell")
            .groupBy("cell")
        )

    make_batch = make_batch_builder(_MATCH_SCHEMA)

    def search_cell(query_block: pa.Table, index_block: pa.Table) -> pa.Table:
        matches = _search_block(query_block, index_block, quantizer_bc.value, k, margin)
        return pa.Table.from_batches(map(make_batch, [([], [], []), *matches]))

    sides = ("query_block", n_query_blocks), ("index_block", n_index_blocks)
    cells = group_by_cell(queries, *sides).cogroup(
        group_by_cell(_cap_duplicate_vectors(index, k), *reversed(sides))
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        cells.applyInArrow(search_cell, _MATCH_SCHEMA)
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )

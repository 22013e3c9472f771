"""Latent Dirichlet allocation (LDA) by expectation maximisation (EM), over blocks of files.

This fits the same model as ``pyspark.ml``'s LDA with the em optimizer, which rebuilds a graph of
files and terms in every iteration. Here the word counts stay in their cached partitions, and an
iteration shuffles only topic counts: those of each file, and each task's partial sums per feature.

All matrices have one row per topic.
"""

import math
import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import cached, materialize
from tallyhouse.session import session_settings
from tallyhouse.storage import ManagedFolders, get_shared_folder

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Measured in (file, feature) pairs. Sized so that a block's working arrays fit in the CPU cache.
MAX_PAIRS_PER_BLOCK = 2**15
_MIN_BLOCKS_PER_TASK = 8
_MAX_BLOCKS_PER_TASK = 512
_FEATURES_PER_SHARD = 2**12

# Each row holds the topic counts for either one block of files or one shard of features.
_TOPIC_COUNTS_SCHEMA = "block long, part int, tally binary"
_BLOCK_SCHEMA = "sizes binary, slots binary, counts binary"
_ITERATION_SETTINGS = {
    # Every iteration has the same plan, which relies on the partitioning of the cached blocks.
    "spark.sql.adaptive.enabled": "false",
    # Keep read batches small because each row holds a whole block.
    "spark.sql.parquet.columnarReaderBatchSize": "32",
}


class LdaModel(NamedTuple):
    """The active feature indices (`slots`) and the topic-by-feature count matrix (`tally`)."""

    slots: np.ndarray
    tally: np.ndarray


class _Block(NamedTuple):
    """Concatenated sparse vectors: indices (`slots`) and `counts`, with `sizes` entries per file."""

    sizes: np.ndarray
    slots: np.ndarray
    counts: np.ndarray

    def shares(
        self, feature_weights: np.ndarray, file_weights: np.ndarray
    ) -> np.ndarray:
        """Distribute each count across topics in proportion to feature weight times file weight."""
        expected_counts = feature_weights.take(self.slots, axis=1)
        expected_counts *= file_weights.repeat(self.sizes, axis=1)
        expected_counts *= self.counts / (expected_counts.sum(axis=0) + 1e-100)
        return expected_counts

    def per_file(self, expected_counts: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            expected_counts, self.sizes.cumsum() - self.sizes, axis=1
        )

    def add_per_slot(self, expected_counts: np.ndarray, tally: np.ndarray) -> None:
        # With the equal but distinct dtype of an unpickled array, add.at is ten times slower.
        for sums, values in zip(tally, expected_counts.view(np.float64)):
            np.add.at(sums, self.slots, values)

    def only(self, file_mask: np.ndarray) -> "_Block":
        pair_mask = file_mask.repeat(self.sizes)
        return _Block(
            self.sizes[file_mask], self.slots[pair_mask], self.counts[pair_mask]
        )


class _JavaRandom:
    """Reproduces ``java.util.Random`` doubles, so a seed gives the same topics as ``pyspark.ml``."""

    _FACTOR = 0x5DEECE66D
    _MASK = 2**48 - 1

    def __init__(self, seed: int):
        self._state = np.uint64((seed ^ self._FACTOR) & self._MASK)

    def take(self, n: int) -> np.ndarray:
        powers = np.full(2 * n, self._FACTOR, np.uint64).cumprod()
        states = (
            powers * self._state + 11 * (powers.cumsum() - powers + 1)
        ) & self._MASK
        self._state = states[-1]
        return ((states[::2] >> 22 << 27) + (states[1::2] >> 21)) / 2**53


def _split_into_blocks(
    batches: Iterable[pa.RecordBatch], used: np.ndarray, block_pairs: int
) -> Iterator[tuple[pa.RecordBatch, _Block]]:
    """Split batches at file boundaries, remapping feature indices to their positions in `used`."""
    positions = np.zeros(used.max() + 1, np.int32)
    positions[used] = np.arange(len(used))
    for batch in batches:
        sizes = batch["indices"].value_lengths().to_numpy()
        block_ids = (sizes.cumsum() - sizes) // block_pairs
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(block_ids, prepend=-1)), len(batch)]
        ):
            files = batch[start:stop]
            indices, counts = (
                files[name].flatten().to_numpy() for name in ("indices", "values")
            )
            yield files, _Block(
                sizes[start:stop], positions[indices], counts.astype(np.int32)
            )


def _serialize_topic_counts(
    tally: np.ndarray,
    block: int | None = None,
    part: int | None = None,
    **extra: bytes | None,
) -> pa.RecordBatch:
    keys = {
        "block": pa.array([block], pa.int64()),
        "part": pa.array([part], pa.int32()),
    }
    data = {"tally": tally.tobytes(), **extra}
    return pa.record_batch(
        keys | {name: pa.array([data[name]], pa.binary()) for name in data}
    )


def _shard_topic_counts(tally: np.ndarray, **extra: None) -> Iterator[pa.RecordBatch]:
    for shard_id, start in enumerate(range(0, tally.shape[1], _FEATURES_PER_SHARD)):
        yield _serialize_topic_counts(
            tally[:, start : start + _FEATURES_PER_SHARD], part=shard_id, **extra
        )


def _initialize_topic_counts(
    used: np.ndarray,
    n_themes: int,
    seed: int,
    block_pairs: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pack files into blocks and randomly distribute their word counts across topics."""
    partition_id = TaskContext.get().partitionId()
    rng = _JavaRandom(seed + partition_id)
    feature_counts = np.zeros((n_themes, len(used)))
    for block_id, (_, block) in enumerate(
        _split_into_blocks(batches, used, block_pairs), partition_id << 32
    ):
        initial_counts = (
            rng.take(len(block.slots) * n_themes).reshape(-1, n_themes).T.copy()
        )
        initial_counts *= block.counts / initial_counts.sum(axis=0)
        block.add_per_slot(initial_counts, feature_counts)
        serialized_block = {
            name: values.tobytes() for name, values in block._asdict().items()
        }
        yield _serialize_topic_counts(
            block.per_file(initial_counts), block_id, **serialized_block
        )
    yield from _shard_topic_counts(feature_counts, **dict.fromkeys(_Block._fields))


def _update_topic_counts(
    weights: Broadcast, file_prior: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Recompute each block's expected topic counts from the previous iteration's counts."""
    feature_counts = None
    for row in (row for batch in batches for row in batch.to_struct_array()):
        if feature_counts is None:
            feature_counts = np.zeros(weights.value.shape)
        block = _Block(
            *(np.frombuffer(row[name].as_py(), np.int32) for name in _Block._fields)
        )
        file_counts = np.frombuffer(row["tally"].as_py()).reshape(
            len(feature_counts), -1
        )
        expected_counts = block.shares(weights.value, file_counts + file_prior)
        block.add_per_slot(expected_counts, feature_counts)
        yield _serialize_topic_counts(
            block.per_file(expected_counts), row["block"].as_py()
        )
    if feature_counts is not None:
        yield from _shard_topic_counts(feature_counts)


def _sum_shard_counts(rows: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(counts.as_py()) for counts in rows["tally"])
    return pa.table({"part": rows["part"][:1], "tally": [total.tobytes()]})


def _collect_topic_feature_counts(
    topic_counts: DataFrame, n_themes: int, n_tasks: int
) -> np.ndarray:
    shards = (
        topic_counts.filter("part IS NOT NULL")
        .select("part", "tally")
        .repartition(n_tasks, "part")
    )
    sums = (
        shards.groupBy("part").applyInArrow(_sum_shard_counts, shards.schema).collect()
    )
    return np.hstack(
        [np.frombuffer(counts).reshape(n_themes, -1) for _, counts in sorted(sums)]
    )


def _choose_task_count(n_blocks: int, cores: int) -> int:
    """Choose a small task count, in full waves, since each task emits sums for all features."""
    waves = math.ceil(n_blocks / (cores * _MAX_BLOCKS_PER_TASK))
    return min(waves * cores, math.ceil(n_blocks / _MIN_BLOCKS_PER_TASK))


def _unpack_sparse_vectors(vectors: DataFrame) -> DataFrame:
    features = F.unwrap_udt("features")
    return vectors.withColumns({name: features[name] for name in ("indices", "values")})


def _collect_active_features(files: DataFrame) -> np.ndarray:
    """Return active feature indices, most frequent first for cache locality in model lookups."""
    doc_freqs = (
        files.select(F.explode("indices").alias("slot"))
        .groupBy("slot")
        .count()
        .toArrow()
    )
    return doc_freqs.sort_by([("count", "descending"), ("slot", "ascending")])[
        "slot"
    ].to_numpy()


def fit_lda_model(
    vectors: DataFrame,
    n_themes: int,
    n_features: int,
    file_concentration: float,
    theme_concentration: float,
    iterations: int,
    seed: int,
    block_pairs: int = MAX_PAIRS_PER_BLOCK,
) -> LdaModel:
    """Fit LDA to the sparse count vectors in ``features``. At least one must be non-empty.

    Every iteration scans every vector. Only the model is collected to the driver, and it has at
    most `n_themes` by `n_features` values regardless of the number of files.
    """
    spark = vectors.sparkSession
    sc = spark.sparkContext
    folders = ManagedFolders(spark)
    file_prior = file_concentration - 1
    feature_prior = theme_concentration - 1
    files = (
        _unpack_sparse_vectors(vectors)
        .select("indices", "values")
        .filter(F.size("indices") > 0)
    )
    active_features = _collect_active_features(files)
    initialize = partial(
        _initialize_topic_counts, active_features, n_themes, seed, block_pairs
    )
    with (
        folders.scratch_folder(get_shared_folder(spark)) as scratch_dir,
        session_settings(spark, _ITERATION_SETTINGS),
    ):
        initial_state = files.mapInArrow(
            initialize, f"{_TOPIC_COUNTS_SCHEMA}, {_BLOCK_SCHEMA}"
        )
        topic_counts = materialize(initial_state, f"{scratch_dir}/start")
        serialized_blocks = topic_counts.filter("block IS NOT NULL").select(
            "block", *_Block._fields
        )
        n_tasks = _choose_task_count(serialized_blocks.count(), sc.defaultParallelism)
        feature_counts = _collect_topic_feature_counts(topic_counts, n_themes, n_tasks)
        with cached(serialized_blocks.repartition(n_tasks, "block")) as blocks:
            for iteration in range(iterations):
                totals = (
                    feature_counts.sum(axis=1, keepdims=True)
                    + n_features * feature_prior
                )
                weights = sc.broadcast((feature_counts + feature_prior) / totals)
                file_counts = topic_counts.select("block", "tally").repartition(
                    n_tasks, "block"
                )
                updated_counts = blocks.join(
                    file_counts.hint("shuffle_hash"), "block"
                ).mapInArrow(
                    partial(_update_topic_counts, weights, file_prior),
                    _TOPIC_COUNTS_SCHEMA,
                )
                folders.claim(f"{scratch_dir}/{iteration}")
                topic_counts = materialize(
                    updated_counts, f"{scratch_dir}/{iteration}/tallies"
                )
                weights.destroy()
                if iteration:
                    folders.remove(f"{scratch_dir}/{iteration - 1}")
                feature_counts = _collect_topic_feature_counts(
                    topic_counts, n_themes, n_tasks
                )
    return LdaModel(active_features, feature_counts)


def get_top_features(model: LdaModel, n: int) -> list[tuple[int, int, float]]:
    """Return (topic, feature index, weight) for each topic's `n` highest-weighted features."""
    topic_weights = model.tally / model.tally.sum(axis=1, keepdims=True)
    return [
        (topic, int(model.slots[idx]), float(weights[idx]))
        for topic, weights in enumerate(topic_weights)
        for idx in np.lexsort((model.slots, weights))[::-1][:n]
    ]


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate digamma using the asymptotic series at x + 8 and the recurrence relation."""
    x = np.maximum(x, 1e-100)
    series = np.polyval(
        [1 / 132, -1 / 240, 1 / 252, -1 / 120, 1 / 12, 0], 1 / (x + 8) ** 2
    )
    return (
        np.log(x + 8)
        - 0.5 / (x + 8)
        - series
        - sum(1 / (x + step) for step in range(8))
    )


def _exp_dirichlet_expectation(alpha: np.ndarray, axis: int) -> np.ndarray:
    return np.exp(_digamma(alpha) - _digamma(alpha.sum(axis=axis, keepdims=True)))


def _run_variational_inference(
    block: _Block, feature_weights: np.ndarray, concentration: float
) -> np.ndarray:
    """Update each file's variational weights until their mean absolute change is at most 1e-3."""
    weights = np.ones((len(feature_weights), len(block.sizes)))
    active_files = np.flatnonzero(block.sizes)
    block = block.only(block.sizes > 0)
    while len(active_files):
        previous = weights.take(active_files, axis=1)
        updated = (
            block.per_file(
                block.shares(feature_weights, _exp_dirichlet_expectation(previous, 0))
            )
            + concentration
        )
        weights[:, active_files] = updated
        unconverged = np.abs(updated - previous).mean(axis=0) > 1e-3
        if not unconverged.all():
            active_files = active_files[unconverged]
            block = block.only(unconverged)
    return weights / weights.sum(axis=0)


def infer_topic_distributions(
    vectors: DataFrame, model: LdaModel, file_concentration: float
) -> DataFrame:
    """Map (file_path, features) to (file_path, mix). Empty vectors get a uniform distribution."""
    weights = vectors.sparkSession.sparkContext.broadcast(
        _exp_dirichlet_expectation(model.tally, 1)
    )
    active_features = model.slots

    def infer_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Most files converge early, so larger blocks batch more of the slow ones together.
        for files, block in _split_into_blocks(
            batches, active_features, 4 * MAX_PAIRS_PER_BLOCK
        ):
            distributions = _run_variational_inference(
                block, weights.value, file_concentration
            )
            yield pa.record_batch(
                {"file_path": files["file_path"], "mix": distributions.T.tolist()}
            )

    files = _unpack_sparse_vectors(vectors).select("file_path", "indices", "values")
    return files.mapInArrow(
        infer_partition,
        f"{files.select('file_path').schema.toDDL()}, mix array<double>",
    )

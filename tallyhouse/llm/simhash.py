"""Near-duplicate detection using SimHash fingerprints and Golay-code fuzzy hashing.

Each fingerprint is split into a cyclic sequence of more segments than the maximum Hamming distance.
By the pigeonhole principle, some segment has no differing bits, the next at most one and the third
at most two. A blocking key combines one exact segment with a nearby Golay codeword for each
following segment. Fingerprints within the maximum distance therefore always share a key, and
candidate pairs are then verified against their exact Hamming distance.

Fingerprints are deduplicated first, hot keys are split across tasks, and each task emits a spanning
forest instead of every verified pair.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.frames import Transform, materialize, quoted, scratch_tables
from tallyhouse.llm import golay
from tallyhouse.llm.components import connected_components, local_connected_components
from tallyhouse.llm.ragged import lengths_to_offsets, ranges
from tallyhouse.llm.segments import SEGMENT_BYTES, iter_segments
from tallyhouse.llm.tasks import (
    Columns,
    document_key,
    map_batches,
    temp_column_name,
    with_computed_columns,
)
from tallyhouse.llm.words import NOT_SPACE, hash_strings, split_words
from tallyhouse.operators.joins import skew_aware_join

BLOCK_ROWS = 512
# Above this many fingerprints, random key collisions cost more than a second fuzzy segment's keys.
_LARGE_CORPUS_THRESHOLD = 10**9
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def _count_bit_votes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """For each text and bit position, return the count of ones minus zeros in its shingle hashes."""
    words = split_words(pc.ascii_lower(texts), NOT_SPACE)
    widths = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(widths > 0, words.counts - widths + 1, 0)
    lengths = np.repeat(widths, n_shingles)
    flat_words = words.strings.take(
        ranges(ranges(words.offsets[:-1], n_shingles), lengths)
    )
    shingles = pa.LargeListArray.from_arrays(lengths_to_offsets(lengths), flat_words)
    hashes = hash_strings(pc.binary_join(shingles, pa.scalar(b" ", flat_words.type)))

    bin_offsets = np.repeat(np.arange(len(texts)) * 256, n_shingles)
    set_bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    return 2 * np.hstack(set_bit_counts) - n_shingles[:, None]


def _compute_fingerprints(
    texts: pa.Array, shingle_words: int, segment_bytes: int = SEGMENT_BYTES
) -> Columns:
    votes = np.zeros((len(texts), 64))
    for segment in iter_segments(texts, NOT_SPACE, shingle_words, segment_bytes):
        votes[segment.rows] += _count_bit_votes(segment.texts, shingle_words)
    return [np.packbits(votes > 0, bitorder="little").view("<i8")]


def with_fingerprints(
    docs: DataFrame, text: str = "text", shingle_words: int = 3
) -> DataFrame:
    """Add a SimHash ``fingerprint`` with the bits set in over half of the text's shingle hashes.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    `shingle_words` words forms a single shingle, and a text with no words has fingerprint zero.
    """
    compute_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    return with_computed_columns(docs, "fingerprint bigint", compute_fn, text)


def fuzzy_keys(
    fingerprints: np.ndarray, max_distance: int, n_fuzzy: int
) -> Iterator[Columns]:
    """Yield blocking keys as ``(key, fingerprint, is_own)`` columns.

    ``is_own`` flags keys that use the second segment's own codeword. Two fingerprints within
    `max_distance` always share such a key, so only flagged rows need comparing with the rest.
    """
    n_segments = max(max_distance + 1, 3)
    bounds = [64 * i // n_segments for i in range(n_segments + 1)]
    segments = [
        fingerprints >> low & (1 << high - low) - 1 for low, high in pairwise(bounds)
    ]
    codewords = [golay.nearby_codewords(segment) for segment in segments]
    for segment_idx, exact_segment in enumerate(segments):
        rows = np.arange(len(exact_segment))
        keys = segment_idx << golay.WORD_BITS | exact_segment
        is_own = np.ones(len(rows), bool)
        for step in range(1, n_fuzzy + 1):
            candidates = codewords[(segment_idx + step) % n_segments][rows]
            key_idx, candidate_idx = np.nonzero(candidates >= 0)
            keys = (
                keys[key_idx] << golay.INDEX_BITS | candidates[key_idx, candidate_idx]
            )
            rows = rows[key_idx]
            is_own = candidate_idx == 0 if step == 1 else is_own[key_idx]
        yield keys, fingerprints[rows], is_own


def _split_hot_keys(
    keyed_df: DataFrame, block_rows: int, checkpoint: Transform
) -> DataFrame:
    """Split the rows of each hot key into blocks and assign a salted key to each pair of blocks."""
    n_blocks = F.ceil(F.count("*") / block_rows).alias("n_blocks")
    hot_keys = checkpoint(
        keyed_df.groupBy("key").agg(n_blocks).filter(F.col("n_blocks") > 1)
    )
    n_blocks = F.coalesce("n_blocks", F.lit(1))
    block = F.pmod(F.xxhash64("fingerprint"), n_blocks)
    return (
        skew_aware_join(keyed_df, hot_keys, ["key"])
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .withColumn(
            "key",
            F.xxhash64("key", F.least(block, "other"), F.greatest(block, "other")),
        )
        .select(*keyed_df.columns)
    )


def _align_batches_to_keys(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch key-sorted input so that no key spans multiple batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        keys = batch["key"].to_numpy()
        last_key_start = np.searchsorted(keys, keys[-1])
        pending = [batch[last_key_start:]]
        yield batch[:last_key_start]
    yield from pending


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[Columns]:
    """Compare each ``is_own`` row with later rows that share its key, one row offset at a time."""
    for batch in _align_batches_to_keys(batches):
        keys, fingerprints, is_own = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        rows = np.flatnonzero(is_own)
        offset = 0
        matches = [np.empty((2, 0), np.int64)]
        while len(rows):
            offset += 1
            rows = rows[rows + offset < len(keys)]
            rows = rows[keys[rows + offset] == keys[rows]]
            pairs = np.stack([fingerprints[rows], fingerprints[rows + offset]])
            distances = np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64))
            matches.append(pairs[:, distances <= max_distance])
        yield local_connected_components(*np.hstack(matches))


def link_fingerprints(
    fingerprints: DataFrame,
    checkpoint: Transform,
    max_distance: int = 3,
    n_fuzzy: int | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``(fingerprint, root)`` for each distinct fingerprint connected to a smaller one.

    `n_fuzzy`, the number of fuzzy segments per key (1 or 2), and `block_rows` only affect
    performance. `checkpoint` writes a DataFrame to shared storage.
    """
    if not 0 <= max_distance < 64 or n_fuzzy not in (None, 1, 2):
        raise ValueError(
            "max_distance must lie between 0 and 63, and n_fuzzy be 1 or 2"
        )
    n_fuzzy = n_fuzzy or (2 if fingerprints.count() > _LARGE_CORPUS_THRESHOLD else 1)

    def make_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield from fuzzy_keys(
                batch["fingerprint"].to_numpy(), max_distance, n_fuzzy
            )

    schema = "key bigint, fingerprint bigint, is_own boolean"
    keyed_df = map_batches(fingerprints.select("fingerprint"), schema, make_keys)
    partitioned_df = _split_hot_keys(keyed_df, block_rows, checkpoint).repartition(
        "key"
    )
    edges = map_batches(
        partitioned_df.sortWithinPartitions("key", F.desc("is_own"), "fingerprint"),
        "node bigint, lesser bigint",
        partial(_verify_candidates, max_distance=max_distance),
    )
    return connected_components(edges, checkpoint).toDF("fingerprint", "root")


def _with_canonical_keys(
    docs: DataFrame,
    id_column: str,
    text: str,
    shingle_words: int,
    max_distance: int,
    checkpoint: Transform,
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and its group's canonical key, ``first``."""
    keyed_df = docs.select(
        document_key(id_column, text).alias("document"), F.col(text).alias("text")
    )
    fingerprints = checkpoint(
        with_fingerprints(keyed_df, "text", shingle_words).drop("text")
    )
    distinct_df = checkpoint(
        fingerprints.groupBy("fingerprint").agg(F.min("document").alias("first"))
    )
    roots = link_fingerprints(distinct_df, checkpoint, max_distance)
    root = F.coalesce("root", "fingerprint")
    members = checkpoint(
        skew_aware_join(distinct_df, roots, ["fingerprint"]).withColumn("root", root)
    )
    canonical_keys = members.groupBy("root").agg(F.min("first").alias("first"))
    groups = checkpoint(
        skew_aware_join(members.drop("first"), canonical_keys, ["root"]).drop("root")
    )
    return skew_aware_join(fingerprints, groups, ["fingerprint"])


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` of every row.

    Documents are linked if their fingerprints differ in at most `max_distance` bits, and
    ``component_id`` is the smallest id in the connected component. Texts with no words all have
    fingerprint zero. Rows with duplicate ids are fingerprinted independently. ``component_id`` is
    null only if every id in the component is null.
    """
    with scratch_tables(docs.sparkSession) as checkpoint:
        grouped_df = _with_canonical_keys(
            docs, id_column, text, shingle_words, max_distance, checkpoint
        )
        groups = grouped_df.select("document.id", "fingerprint", "first.id")
        return materialize(groups.toDF(id_column, "fingerprint", "component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Deduplicate each group from `near_duplicate_groups`, keeping one row with the smallest id.

    Ties are broken by text hash, then by the remaining columns.
    """
    key_column = temp_column_name()
    rank_column = temp_column_name()
    with scratch_tables(docs.sparkSession) as checkpoint:
        grouped_df = _with_canonical_keys(
            docs, id_column, text, shingle_words, max_distance, checkpoint
        )
        canonical_keys = materialize(
            grouped_df.filter("document = first").select(
                F.col("first").alias(key_column)
            )
        )
    tiebreaker = F.struct(
        *(quoted(name) for name in docs.columns if name != text)
    ).cast("string")
    return (
        docs.withColumn(key_column, document_key(id_column, text))
        .withColumn(
            rank_column,
            F.row_number().over(Window.partitionBy(key_column).orderBy(tiebreaker)),
        )
        .filter(F.col(rank_column) == 1)
        .join(canonical_keys, key_column, "left_semi")
        .drop(key_column, rank_column)
    )

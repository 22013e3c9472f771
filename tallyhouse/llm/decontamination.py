"""Benchmark decontamination: detect corpus passages that also appear in a benchmark.

Each task builds an FM-index over the words in each of its shards and searches it for every
benchmark n-gram, which avoids shuffling the corpus. The benchmark is broadcast in size-limited
blocks, and each block requires one pass over the corpus.
"""

from dataclasses import dataclass
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import materialize, scratch_tables
from tallyhouse.llm.fm_index import FMIndex
from tallyhouse.llm.ragged import Ragged, ranges
from tallyhouse.llm.segments import iter_segments
from tallyhouse.llm.tasks import (
    BATCH_BYTES,
    Columns,
    left_join_results,
    edit_texts,
    replace_spans,
    temp_column_name,
    sanitize_text,
    with_computed_columns,
)
from tallyhouse.llm.words import ALPHANUMERIC, Words, split_words

BLOCK_BYTES = 16 * 2**20

_SPAN_FIELDS = ["start", "end", "first_word", "n_words"]
_SPANS_TYPE = "array<struct<start:int, end:int, first_word:int, n_words:int>>"
_RESULT_SCHEMA = (
    f"n_words bigint, n_hit bigint, item_ids array<string>, spans {_SPANS_TYPE}"
)


def _words(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts), ALPHANUMERIC)


@dataclass(frozen=True)
class _Windows:
    """Sliding word windows (n-grams) over a block of benchmark items.

    Window ``i`` covers the `lengths[i]` words before `ends[i]` and belongs to item `items[i]`.
    """

    words: pa.DictionaryArray
    ends: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, block: pa.Table, window_words: int) -> "_Windows":
        words = _words(block["text"].combine_chunks())
        widths = np.minimum(words.counts, window_words)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        return cls(
            words.strings.dictionary_encode(),
            ranges(words.offsets[:-1] + widths, counts).astype(np.int32),
            np.repeat(widths.astype(np.int32), counts),
            np.repeat(np.arange(len(block), dtype=np.int32), counts),
            block["item_id"].combine_chunks(),
        )


def _distinct_per_owner(
    values: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> Ragged:
    pairs = np.unique(group_ids << 32 | values)
    return Ragged.from_owners(pairs & 0xFFFFFFFF, pairs >> 32, n_groups)


def _find_occurrences(words: Words, windows: _Windows) -> tuple[np.ndarray, Ragged]:
    """Return an array with one (text index, span) column per match, and the items matched per text."""
    n_texts = len(words.counts)
    encoded = words.strings.dictionary_encode()
    # Terminate each text with a unique sentinel so that matches cannot cross text boundaries.
    sentinels = len(encoded.dictionary) + np.arange(n_texts)
    index = FMIndex(np.insert(encoded.indices.to_numpy(), words.offsets[1:], sentinels))
    shard_symbols = (
        pc.index_in(windows.words.dictionary, encoded.dictionary)
        .fill_null(-1)
        .to_numpy()
    )
    symbols = shard_symbols[windows.words.indices.to_numpy()]
    first_rows, counts = index.search(symbols, windows.ends, windows.lengths)

    matched = np.flatnonzero(counts)
    matches = np.stack([first_rows[matched], counts[matched], windows.lengths[matched]])
    (first_rows, counts, lengths), match_to_ngram = np.unique(
        matches, axis=1, return_inverse=True
    )
    positions = index.locate(ranges(first_rows, counts))
    text_ids = np.searchsorted(words.offsets[1:] + np.arange(n_texts), positions)
    ngram_ids = np.repeat(np.arange(len(counts)), counts)

    ngram_items = _distinct_per_owner(
        windows.items[matched], match_to_ngram.ravel(), len(counts)
    )
    text_ngrams = _distinct_per_owner(ngram_ids, text_ids, n_texts)
    items = ngram_items.take(text_ngrams.values).regroup(text_ngrams.offsets)
    items = _distinct_per_owner(items.values, items.owners, n_texts)

    (starts, ends), word_starts, lengths = (
        words.character_spans(),
        positions - text_ids,
        lengths[ngram_ids],
    )
    span = (
        starts[word_starts],
        ends[word_starts + lengths - 1],
        word_starts - words.offsets[text_ids],
        lengths,
    )
    return np.stack([text_ids, *span]), items


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Sort (text index, span) columns and merge overlapping or adjacent spans within each text."""
    text_ids, starts, ends, word_starts, lengths = spans[
        :, np.lexsort((spans[1], spans[0]))
    ]
    # Pack the text index into the high bits so that one running maximum covers all texts.
    max_ends = np.maximum.accumulate(
        np.insert(text_ids << 32 | word_starts + lengths, 0, -1)
    )
    group_starts = np.flatnonzero(text_ids << 32 | word_starts > max_ends[:-1])
    ends, word_ends = (
        np.maximum.reduceat(values, group_starts)
        for values in (ends, word_starts + lengths)
    )
    word_starts = word_starts[group_starts]
    return np.stack(
        [
            text_ids[group_starts],
            starts[group_starts],
            ends,
            word_starts,
            word_ends - word_starts,
        ]
    )


def _scan(
    texts: pa.Array, prior_spans: pa.Array, windows: _Windows, shard_bytes: int
) -> Columns:
    """Search a chunk of texts for benchmark n-grams, splitting long texts into overlapping shards."""
    n_texts = len(texts)
    max_window_words = windows.lengths.max(initial=1)
    prior_fields = [
        prior_spans.value_parent_indices(),
        *prior_spans.flatten().flatten(),
    ]
    spans = [np.array(prior_fields, np.int64)]
    items = []
    n_words = np.zeros(n_texts, np.int64)
    for shard in iter_segments(texts, ALPHANUMERIC, max_window_words, shard_bytes):
        words = _words(shard.texts)
        matches, matched_items = _find_occurrences(words, windows)
        text_ids, starts, ends, word_starts, lengths = _merge_spans(matches)
        rows = shard.rows[text_ids]
        word_starts = word_starts + n_words[rows] - shard.n_repeated
        spans.append(
            np.stack(
                [rows, starts + shard.start, ends + shard.start, word_starts, lengths]
            )
        )
        items.append(np.stack([matched_items.values, shard.rows[matched_items.owners]]))
        n_words[shard.rows] += words.counts - shard.n_repeated

    rows, *fields = _merge_spans(np.hstack(spans))
    items = _distinct_per_owner(*np.hstack(items), n_texts)
    structs = pa.StructArray.from_arrays(fields, _SPAN_FIELDS)
    return (
        n_words,
        np.bincount(rows, fields[-1], n_texts).astype(np.int64),
        Ragged(windows.item_ids.take(items.values), items.offsets).to_lists(),
        Ragged.from_owners(structs, rows, n_texts).to_lists(),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window_words: int = 10,
    shard_bytes: int = BATCH_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, the sorted matching ``item_ids``, and the ``spans`` to remove.

    `benchmark` has the columns ``item_id`` and ``text``. Words are runs of ASCII letters, digits
    and non-ASCII characters, with A-Z lowercased. A word counts as a hit if it is part of a match
    of `window_words` consecutive words from an item, or of an entire shorter item. Spans are runs
    of hit words, with ``start`` and ``end`` measured in code points.

    Null text has no words. Item ids are cast to strings and deduplicated, with null reported as
    an empty string. A shard holds about `shard_bytes` of text and never exceeds one of the
    session's Arrow batches. Longer texts are split into overlapping shards, which does not affect
    the result.
    """
    spark = docs.sparkSession
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    items = benchmark.select(
        item_id.alias("item_id"), sanitize_text("text").alias("text")
    ).distinct()
    n_bytes = items.agg(
        F.sum(F.octet_length("item_id") + F.octet_length("text"))
    ).first()[0]
    n_blocks = ceil((n_bytes or 1) / block_bytes)
    join_key = temp_column_name()
    prior_items_col = temp_column_name()
    prior_spans_col = temp_column_name()

    def scan_block(df: DataFrame, block_id: int) -> DataFrame:
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        )
        broadcast_windows = spark.sparkContext.broadcast(
            _Windows.of(block.toArrow(), window_words)
        )

        def scan_batch(texts: pa.Array, spans: pa.Array) -> Columns:
            return _scan(texts, spans, broadcast_windows.value, shard_bytes)

        return with_computed_columns(
            df,
            _RESULT_SCHEMA,
            scan_batch,
            text,
            prior_spans_col,
            chunk_bytes=shard_bytes,
        )

    placeholder_cols = {
        prior_items_col: F.lit(None),
        prior_spans_col: F.lit(None).cast(_SPANS_TYPE),
    }
    df = docs.withColumns(placeholder_cols)
    if n_blocks > 1:
        keyed_df = df.withColumn(join_key, F.md5(text))
        with scratch_tables(spark) as checkpoint:
            hits = [
                checkpoint(
                    scan_block(keyed_df, block_id)
                    .filter("n_hit > 0")
                    .select(join_key, "item_ids", "spans")
                )
                for block_id in range(1, n_blocks)
            ]
            prior_hits = (
                reduce(DataFrame.union, hits)
                .groupBy(join_key)
                .agg(
                    F.flatten(F.collect_set("item_ids")).alias(prior_items_col),
                    F.flatten(F.collect_set("spans")).alias(prior_spans_col),
                )
            )
            df = left_join_results(docs, F.md5(text), materialize(prior_hits))
    all_items = F.array_union("item_ids", F.coalesce(prior_items_col, "item_ids"))
    return (
        scan_block(df, 0)
        .withColumn("item_ids", F.sort_array(all_items))
        .drop(*placeholder_cols)
    )


def remove_contaminated_spans(annotated_df: DataFrame, text: str = "text") -> DataFrame:
    """Replace each span marked by `find_contamination` with a newline."""
    return edit_texts(
        annotated_df, text, F.col("spans"), partial(replace_spans, filler="\n")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", window_words: int = 10
) -> DataFrame:
    """Return the rows with no benchmark matches, leaving all input columns unchanged."""
    temp_cols = [temp_column_name() for _ in docs.columns]
    text = temp_cols[docs.columns.index(text)]
    annotated_df = find_contamination(
        docs.toDF(*temp_cols), benchmark, text, window_words
    )
    return annotated_df.filter("n_hit = 0").select(*temp_cols).toDF(*docs.columns)

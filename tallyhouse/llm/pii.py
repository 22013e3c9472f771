"""PII detection by bootstrapping from seed matches (based on Agichtein and Gravano, 2000).

Rules detect the seeds: email addresses, IP addresses, card numbers and phone numbers. The one or
two words before or after an identifier form a context pattern. Patterns and identifiers form a
bipartite graph that is scored iteratively: a pattern by the fraction of its corpus-wide occurrences
that are adjacent to trusted identifiers, and an identifier by the patterns it occurs with. As a
result, ``reach me at`` learns to flag numbers that no rule matches, while ``the`` flags nothing,
no matter how many seeds follow it.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import Transform, empty_frame, materialize, scratch_tables
from tallyhouse.llm.pii_rules import (
    KINDS,
    TOKEN,
    find_mentions,
    filter_new_mentions,
    expand_to_names,
)
from tallyhouse.llm.tasks import (
    Columns,
    left_join_results,
    edit_texts,
    map_batches,
    replace_spans,
    text_chunks,
    temp_column_name,
    sanitize_text,
    with_computed_columns,
)
from tallyhouse.llm.words import (
    ALPHANUMERIC,
    Words,
    hash_pairs,
    hash_strings,
    split_words,
)
from tallyhouse.operators.joins import skew_aware_join

LEARNED_KIND = "identifier"

_PATTERN_KEYS = ["side", "phrase"]
_MENTIONS_SCHEMA = (
    "mentions array<struct<start:int, end:int, kind:string, value:string,"
    " patterns:array<struct<side:string, phrase:bigint>>>>"
)
_MAX_FILTER_CELLS = 2**22
_BLOOM_MASK_SQL = (
    "shiftleft(1L, int(phrase & 63)) | shiftleft(1L, int(shiftright(phrase, 6) & 63))"
)
_MAX_PHRASES_PER_TASK = 500_000

# Returns a list of ``(start, end, kind)`` spans for each text.
_MentionFinder = Callable[[pa.Array], Iterable[list[tuple]]]


@dataclass(frozen=True)
class BootstrapConfig:
    """Pattern acceptance thresholds and the iteration limit for bootstrapping.

    A pattern must occur next to `min_support` distinct trusted identifiers and reach
    `min_confidence`. An ordinary word in its slot counts as a full negative, and an identifier
    that is not yet trusted as a negative weighted by `doubt`. Bootstrapping stops after
    `max_passes` iterations, or when an iteration finds nothing new.
    """

    min_support: int = 3
    min_confidence: float = 0.6
    doubt: float = 0.25
    max_passes: int = 5


def _hash_phrases(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return the words of `texts` with their unigram and bigram hashes."""
    words = split_words(pc.ascii_lower(texts), ALPHANUMERIC)
    encoded = words.strings.dictionary_encode()
    unigrams = hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]
    return (
        words,
        unigrams.view(np.int64),
        hash_pairs(unigrams, np.roll(unigrams, -1)).view(np.int64),
    )


def _find_regex_mentions(texts: pa.Array) -> Iterable[list[tuple]]:
    return map(find_mentions, texts.to_pylist())


def _extract_mentions(texts: pa.Array, find: _MentionFinder) -> Columns:
    words, unigrams, bigrams = _hash_phrases(texts)
    word_starts, word_ends = words.character_spans()

    def iter_patterns(
        start: int, end: int, first: int, stop: int
    ) -> Iterator[tuple[str, int]]:
        mention_idx = first + np.searchsorted(
            word_ends[first:stop], start, side="right"
        )
        next_idx = first + np.searchsorted(word_starts[first:stop], end)
        for n_words, hashes in ((1, unigrams), (2, bigrams)):
            if mention_idx - n_words >= first:
                yield "before", hashes[mention_idx - n_words]
            if next_idx + n_words <= stop:
                yield "after", hashes[next_idx]

    rows = zip(texts.to_pylist(), find(texts), words.offsets, words.offsets[1:])
    mentions = [
        [
            (
                start,
                end,
                kind,
                text[start:end],
                list(iter_patterns(start, end, first, stop)),
            )
            for start, end, kind in spans
        ]
        for text, spans, first, stop in rows
    ]
    return [mentions]


def _scan(texts: DataFrame, find: _MentionFinder) -> DataFrame:
    """Return one row per mention, with digests of its text (``key``) and value (``instance``)."""
    return (
        with_computed_columns(
            texts, _MENTIONS_SCHEMA, partial(_extract_mentions, find=find), "text"
        )
        .select(_digest("text").alias("key"), "mentions")
        .select("key", F.inline("mentions"))
        .withColumn("instance", _digest("value"))
    )


def _broadcast_bloom_filter(phrases: DataFrame) -> Broadcast:
    """Build and broadcast a size-capped Bloom filter of the hashes in the ``phrase`` column."""
    n_cells = min(4 << phrases.count().bit_length(), _MAX_FILTER_CELLS)
    cells = (
        phrases.groupBy(
            F.shiftright("phrase", 12).bitwiseAND(n_cells - 1).alias("cell")
        )
        .agg(F.bit_or(F.expr(_BLOOM_MASK_SQL)).alias("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(n_cells, np.int64)
    bloom_filter[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return phrases.sparkSession.sparkContext.broadcast(bloom_filter)


def _might_contain(bloom_filter: np.ndarray, phrases: np.ndarray) -> np.ndarray:
    masks = 1 << (phrases & 63) | 1 << (phrases >> 6 & 63)
    return bloom_filter[phrases >> 12 & len(bloom_filter) - 1] & masks == masks


def _find_value_mentions(
    texts: DataFrame, values: DataFrame, checkpoint: Transform
) -> DataFrame:
    """Return the token-aligned mentions of `values` that the regex rules do not already detect."""

    def tokenize_values(batch: pa.Array) -> Columns:
        trimmed = [value.strip() for value in batch.to_pylist()]
        tokenized = [TOKEN.findall(value) for value in trimmed]
        return (
            trimmed,
            ["".join(row[:1]) for row in tokenized],
            [len(row) for row in tokenized],
        )

    schema = "value string, head string, width int"
    values = checkpoint(
        with_computed_columns(values, schema, tokenize_values, "value").filter(
            "width > 0"
        )
    )
    widths = [row.width for row in values.select("width").distinct().collect()]
    hashes = F.explode(F.array(F.xxhash64("head"), F.xxhash64("value")))
    bloom_filter = _broadcast_bloom_filter(values.select(hashes.alias("phrase")))

    def probe_filter(text: str, spans: list[tuple[int, int]]) -> np.ndarray:
        substrings = pa.array([text[start:end] for start, end in spans], pa.binary())
        return np.flatnonzero(
            _might_contain(bloom_filter.value, hash_strings(substrings).view(np.int64))
        )

    def find_spans(batch: pa.Array) -> Iterator[list[tuple]]:
        for text in batch.to_pylist():
            tokens = [match.span() for match in TOKEN.finditer(text)]
            spans = [
                (tokens[first][0], tokens[first + width - 1][1])
                for first in probe_filter(text, tokens)
                for width in widths
                if first + width <= len(tokens)
            ]
            yield filter_new_mentions(
                text, [spans[index] for index in probe_filter(text, spans)]
            )

    candidates = checkpoint(_scan(texts, find_spans).drop("value"))
    value_digests = values.select(_digest("value").alias("instance"))
    return skew_aware_join(candidates, value_digests, ["instance"], "left_semi")


def _count_phrases(texts: DataFrame, target_phrases: DataFrame) -> DataFrame:
    """Count the occurrences of `target_phrases` across all texts, as ``total``.

    A size-capped Bloom filter keeps most other phrases out of the shuffle, but the result may
    include its false positives.
    """
    bloom_filter = _broadcast_bloom_filter(target_phrases)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = Counter()
        for chunk in text_chunks(batches):
            words, unigrams, bigrams = _hash_phrases(chunk["text"])
            last_words = words.offsets[1:][words.counts > 0] - 1
            phrases = np.concatenate([unigrams, np.delete(bigrams, last_words)])
            is_candidate = _might_contain(bloom_filter.value, phrases)
            unique_phrases, counts = np.unique(
                phrases[is_candidate], return_counts=True
            )
            totals.update(dict(zip(unique_phrases.tolist(), counts.tolist())))
            if len(totals) > _MAX_PHRASES_PER_TASK:
                yield list(totals), list(totals.values())
                totals.clear()
        yield list(totals), list(totals.values())

    partial_counts = map_batches(texts, "phrase bigint, total bigint", count_partition)
    return partial_counts.groupBy("phrase").agg(F.sum("total").alias("total"))


def _build_pattern_graph(
    texts: DataFrame, mentions: DataFrame, min_support: int, checkpoint: Transform
) -> DataFrame:
    """Return pattern-instance co-occurrence counts (``n``) and each pattern's ``total`` count."""
    edges = mentions.select("instance", F.inline("patterns")).groupBy(
        *_PATTERN_KEYS, "instance"
    )
    edges = checkpoint(edges.agg(F.count("*").alias("n")))
    supported = (
        edges.groupBy(*_PATTERN_KEYS).count().filter(F.col("count") >= min_support)
    )
    supported = checkpoint(supported.select(*_PATTERN_KEYS))
    totals = checkpoint(supported.join(_count_phrases(texts, supported), "phrase"))
    return checkpoint(skew_aware_join(edges, totals, _PATTERN_KEYS, "inner"))


def _bootstrap(
    graph: DataFrame, seeds: DataFrame, rules: BootstrapConfig, checkpoint: Transform
) -> tuple[DataFrame, DataFrame]:
    """Return the ``confidence`` of seed and learned instances, and the accepted patterns."""
    n_untrusted = F.sum(F.when(F.isnull("confidence"), F.col("n")).otherwise(0))
    weighted_total = (
        F.greatest(F.max("total"), F.sum("n")) - (1 - rules.doubt) * n_untrusted + 1
    )
    precision = F.sum(F.col("n") * F.col("confidence")) / weighted_total
    trusted, n_learned = seeds, 0
    patterns = empty_frame(graph.sparkSession, "side string, phrase bigint")
    for _ in range(rules.max_passes):
        patterns = checkpoint(
            skew_aware_join(graph, trusted, ["instance"])
            .groupBy(*_PATTERN_KEYS)
            .agg(precision.alias("precision"), F.count("confidence").alias("support"))
            .filter(F.col("precision") >= rules.min_confidence)
            .filter(F.col("support") >= rules.min_support)
        )
        # The unigram and bigram patterns on a side overlap, so only the more precise one counts.
        learned = checkpoint(
            skew_aware_join(graph, patterns, _PATTERN_KEYS, "inner")
            .groupBy("instance", "side")
            .agg((1 - F.max("precision")).alias("risk"))
            .groupBy("instance")
            .agg((1 - F.product("risk")).alias("confidence"))
            .join(seeds, "instance", "left_anti")
        )
        trusted = seeds.unionByName(learned)
        n_previous = n_learned
        n_learned = learned.count()
        if n_learned == n_previous:
            break
    return trusted, patterns


def _find_candidates(
    texts: DataFrame, patterns: DataFrame, checkpoint: Transform
) -> DataFrame:
    """Return the names next to `patterns` that the regex rules miss, with their slot counts."""
    bloom_filter = _broadcast_bloom_filter(patterns)

    def find_spans(batch: pa.Array) -> Iterator[list[tuple]]:
        words, unigrams, bigrams = _hash_phrases(batch)
        spans = np.column_stack(words.character_spans())
        unigram_hits = _might_contain(bloom_filter.value, unigrams)
        bigram_hits = _might_contain(bloom_filter.value, bigrams)
        in_slot = (
            np.roll(unigram_hits, 1)
            | np.roll(bigram_hits, 2)
            | np.roll(unigram_hits | bigram_hits, -1)
        )
        for text, first, stop in zip(
            batch.to_pylist(), words.offsets, words.offsets[1:]
        ):
            yield expand_to_names(text, spans[first:stop][in_slot[first:stop]].tolist())

    slots = checkpoint(
        _scan(texts, find_spans).select("*", F.inline("patterns")).drop("patterns")
    )
    n_slots = F.count_distinct("key", "start").alias("n_slots")
    return (
        skew_aware_join(slots, patterns, _PATTERN_KEYS, "inner")
        .groupBy("instance", "value")
        .agg(n_slots, F.max("precision").alias("precision"))
    )


def _score_candidates(
    candidates: DataFrame, mentions: DataFrame, rules: BootstrapConfig
) -> DataFrame:
    """Return each candidate's ``confidence``, dropping those common outside pattern slots."""
    totals = mentions.groupBy("instance").agg(
        F.count_distinct("key", "start").alias("total")
    )
    n_slots = F.col("n_slots")
    slot_ratio = n_slots / (
        n_slots + rules.doubt * (F.greatest("total", n_slots) - n_slots)
    )
    return (
        candidates.join(totals, "instance")
        .filter(slot_ratio >= rules.min_confidence)
        .select("instance", (slot_ratio * F.col("precision")).alias("confidence"))
    )


def _digest(value: Column | str) -> Column:
    return F.unhex(F.md5(value))


def find_personal_data(
    docs: DataFrame,
    text_column: str = "text",
    known_values: DataFrame | None = None,
    rules: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add ``spans``: the ``start``, ``end``, ``kind`` and ``confidence`` of each PII match.

    Offsets are in code points, and spans are sorted by start, then in `KINDS` order. Rule matches
    are always kept, with confidence 1. Every occurrence of a learned identifier has the kind
    ``identifier``. `known_values` can supply extra seeds, such as customer numbers, in a ``value``
    column. A null text has no spans, and rows with identical texts get identical spans.

    Known values are matched regardless of format, but not inside a longer word. Any name in the
    slot of an accepted pattern is a candidate. Candidates of six or more characters that contain
    a digit or an at sign are accepted immediately. The rest could be ordinary words, so they are
    not used to learn more patterns, and the fraction of their occurrences in such slots must reach
    ``rules.min_confidence``, with occurrences elsewhere weighted by ``rules.doubt``.
    """
    key_column = temp_column_name()
    spans_column = temp_column_name()
    texts = docs.select(sanitize_text(text_column).alias("text"))
    with scratch_tables(docs.sparkSession) as checkpoint:
        mentions = checkpoint(
            _scan(
                texts.filter(F.col("text").rlike("[0-9@]")), _find_regex_mentions
            ).drop("value")
        )
        seeds = mentions.filter(F.isnotnull("kind")).select("instance")
        if known_values is not None:
            trimmed = F.regexp_replace(
                F.col("value").cast("string"), r"(?U)^\s+|\s+$", ""
            )
            seed_values = known_values.select(trimmed.alias("value"))
            seeds = seeds.union(seed_values.select(_digest("value")))
            mentions = mentions.unionByName(
                _find_value_mentions(texts, seed_values, checkpoint)
            )
        seeds = checkpoint(seeds.distinct().withColumn("confidence", F.lit(1.0)))
        graph = _build_pattern_graph(texts, mentions, rules.min_support, checkpoint)
        trusted, patterns = _bootstrap(graph, seeds, rules, checkpoint)
        if not patterns.isEmpty():
            candidates = checkpoint(
                _find_candidates(texts, patterns, checkpoint).join(
                    trusted, "instance", "left_anti"
                )
            )
            if not candidates.isEmpty():
                new_mentions = _find_value_mentions(
                    texts, candidates.select("value"), checkpoint
                )
                mentions = mentions.unionByName(new_mentions)
                trusted = trusted.unionByName(
                    checkpoint(_score_candidates(candidates, new_mentions, rules))
                )

        kind = F.coalesce("kind", F.lit(LEARNED_KIND))
        span = F.struct("start", "end", kind.alias("kind"), "confidence").alias("span")
        kind_order = F.array_position(F.lit([*KINDS, LEARNED_KIND]), kind)
        spans_by_text = materialize(
            skew_aware_join(mentions.drop("patterns"), trusted, ["instance"], "inner")
            .groupBy(F.col("key").alias(key_column))
            .agg(
                F.sort_array(F.collect_set(F.struct("start", kind_order, span)))[
                    "span"
                ].alias(spans_column)
            )
        )
    return (
        left_join_results(docs, _digest(sanitize_text(text_column)), spans_by_text)
        .withColumn("spans", F.coalesce(spans_column, F.array()))
        .drop(spans_column)
    )


def redact(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace each span detected by `find_personal_data` with a placeholder such as ``<email>``."""
    return edit_texts(
        docs, text_column, F.col("spans"), partial(replace_spans, filler="<{kind}>")
    )

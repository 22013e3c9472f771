"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily parsed into the longest phrases that occur in a language's training sample.
Encoding a phrase costs about log2(sample length) bits, so the phrase count estimates the cross
entropy. The predicted language is the one that needs the fewest bits.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.frames import materialize, scratch_tables
from tallyhouse.llm.ragged import Ragged, lengths_to_offsets
from tallyhouse.llm.suffix_automaton import PADDING, SuffixAutomaton
from tallyhouse.llm.tasks import (
    Columns,
    map_batches,
    sanitize_text,
    with_computed_columns,
)
from tallyhouse.operators.joins import skew_aware_join

UNDETERMINED = "und"

# Texts are parsed in full, vectorized across fixed-size lanes. Lane size does not affect results.
_LANE_BYTES = 256
_LETTER = r"\p{L}"
_WORD_SEPARATOR = r"[^\p{L}\p{M}]{2,}|[^\p{L}\p{M} ]"


@dataclass(frozen=True)
class LanguageProfile:
    language: str
    n_bytes: int
    automaton: SuffixAutomaton

    @property
    def bits_per_phrase(self) -> float:
        """Bits to encode a phrase as a training sample offset or one of 256 literal bytes."""
        return float(np.log2(self.n_bytes + 256))


def _normalize_texts(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_lower(texts), _WORD_SEPARATOR, " ")


def _sample_texts_per_language(
    df: DataFrame, byte_budget: int, n_texts: int, max_text_share: float
) -> DataFrame:
    """Sample text hashes per language, each with the byte budget remaining for it (``room``).

    Each language is downsampled by hash before ranking, so a dominant one cannot skew a partition.
    Short and long texts are sampled separately, so that many long texts cannot displace short ones.
    """
    stratum_keys = ["language", "is_long"]
    size = F.col("size")
    is_long = F.col("is_long")
    window = Window.partitionBy("language").orderBy(
        F.when(is_long, size).otherwise(0), "draw"
    )
    with scratch_tables(df.sparkSession) as store:
        # Add one byte for the separator between texts.
        sizes = df.select(
            "language", "draw", (F.octet_length("text") + 1).alias("size")
        )
        sizes = store(
            sizes.distinct().withColumn("is_long", size > byte_budget * max_text_share)
        )
        stride = F.ceil(F.count("*") / n_texts).alias("stride")
        strides = store(
            sizes.groupBy(*stratum_keys).agg(stride, F.min("draw").alias("first"))
        )
        return materialize(
            skew_aware_join(sizes, strides, stratum_keys, "inner")
            .filter((F.pmod("draw", "stride") == 0) | (F.col("draw") == F.col("first")))
            .withColumn("room", byte_budget - F.sum(size).over(window) + size)
            .filter(F.col("room") >= F.when(is_long, 1).otherwise(size))
        )


def train_language_profiles(
    labelled_df: DataFrame,
    text: str = "text",
    language: str = "lang",
    bytes_per_language: int = 2**17,
    max_bytes: int = 2**23,
    texts_per_language: int = 1000,
    max_text_share: float = 1 / 16,
) -> list[LanguageProfile]:
    """Build one suffix automaton per language, each in its own task, from a bounded sample.

    Each sample is capped at `bytes_per_language`, or lower to keep the total within `max_bytes`.
    Automata take about 20 times the sample size. About `texts_per_language` distinct texts are
    sampled by hash, and those using at most `max_text_share` of the budget are added whole. Longer
    texts are used only if those run out, shortest first, with the last one truncated to fit.
    Rows with a null language or no letters are ignored.
    """
    df = labelled_df.select(
        F.col(language).cast("string").alias("language"),
        sanitize_text(text).alias("text"),
    ).filter(F.isnotnull("language"))
    n_languages = df.select("language").distinct().count()
    byte_budget = min(bytes_per_language, max_bytes // max(n_languages, 1))

    df = df.filter(F.col("text").rlike(_LETTER)).withColumn("draw", F.xxhash64("text"))
    sampled_keys = _sample_texts_per_language(
        df, byte_budget, texts_per_language, max_text_share
    )
    excerpt = F.struct("draw", F.left("text", F.col("room").cast("int")).alias("text"))
    samples = (
        df.join(F.broadcast(sampled_keys), ["language", "draw"])
        .groupBy("language")
        .agg(
            F.array_join(F.sort_array(F.collect_set(excerpt))["text"], " ").alias(
                "text"
            )
        )
        .repartition(max(n_languages, 1))
    )

    def build_automata(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for label, sample in zip(
                batch["language"], _normalize_texts(batch["text"])
            ):
                content = sample.as_py().encode()[:byte_budget]
                yield [label], [len(content)], [
                    SuffixAutomaton.of(content).cells.tobytes()
                ]

    rows = map_batches(
        samples, "language string, n_bytes int, cells binary", build_automata
    ).collect()
    return [
        LanguageProfile(label, n_bytes, SuffixAutomaton(np.frombuffer(cells, np.int32)))
        for label, n_bytes, cells in sorted(rows)
    ]


def count_phrases(texts: Ragged, profiles: list[LanguageProfile]) -> np.ndarray:
    """Return a matrix of phrase counts with one row per language and one column per text."""
    # Always pad by at least one byte so that a phrase cannot span two texts.
    padding = _LANE_BYTES - texts.lengths % _LANE_BYTES
    lane_offsets = lengths_to_offsets((texts.lengths + padding) // _LANE_BYTES)
    lanes = np.full((lane_offsets[-1], _LANE_BYTES), PADDING, np.uint8)
    for i, start in enumerate(lane_offsets[:-1] * _LANE_BYTES):
        content = texts[i]
        lanes.reshape(-1)[start : start + len(content)] = content
    steps = np.ascontiguousarray(lanes.T)
    lane_counts = [profile.automaton.count_phrases(steps) for profile in profiles]
    return np.array(
        [Ragged(counts, lane_offsets).sums() - padding for counts in lane_counts]
    )


def _predict_languages(texts: pa.Array, profiles: list[LanguageProfile]) -> Columns:
    if not profiles:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
    normalized = Ragged.from_bytes(_normalize_texts(texts))
    n_phrases = count_phrases(normalized, profiles)
    bit_costs = n_phrases * np.array(
        [[profile.bits_per_phrase] for profile in profiles]
    )
    best_idx = bit_costs.argmin(axis=0)
    scores = 1 / np.exp2(bit_costs.min(axis=0) - bit_costs).sum(axis=0)
    match_lengths = normalized.lengths / np.maximum(
        n_phrases[best_idx, np.arange(len(texts))], 1
    )
    labels = np.array([profile.language for profile in profiles], object)
    has_letters = pc.match_substring_regex(texts, _LETTER).to_numpy(
        zero_copy_only=False
    )
    predictions = np.where(has_letters, labels[best_idx], UNDETERMINED)
    return predictions, scores * has_letters, match_lengths * has_letters


def identify_languages(
    docs: DataFrame, profiles: list[LanguageProfile], text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` and the mean phrase length in bytes (``match_length``).

    The score is the predicted language's normalized likelihood, and ties go to the first profile.
    Texts that are null or have no letters get ``und`` with score 0, as do all texts if `profiles`
    is empty.
    """
    profiles_bc = docs.sparkSession.sparkContext.broadcast(profiles)
    schema = "lang_pred string, score double, match_length double"
    return with_computed_columns(
        docs, schema, lambda texts: _predict_languages(texts, profiles_bc.value), text
    )

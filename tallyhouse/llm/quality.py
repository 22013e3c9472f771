"""A fastText-style quality classifier using supervised subword embeddings (Joulin et al., 2017).

A document is represented by the mean embedding of its words, word bigrams and per-word character
n-grams, all hashed into one embedding table. A softmax layer maps that mean to a probability. The
table and layer are trained jointly by stochastic gradient descent on a size-capped sample.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import cached, quoted
from tallyhouse.llm.ragged import Ragged, lengths_to_offsets
from tallyhouse.llm.sampling import sample_texts
from tallyhouse.llm.segments import SEGMENT_BYTES, iter_segments
from tallyhouse.llm.tasks import (
    Columns,
    chunk_slices,
    map_batches,
    sanitize_text,
    with_computed_columns,
)
from tallyhouse.llm.words import (
    NOT_SPACE,
    code_points,
    hash_pairs,
    hash_strings,
    split_words,
)

_MAX_NGRAM_LENGTH = 4
_MAX_EPOCHS = 50
_OUTPUT_LEARNING_RATE = 0.1
# Reserved (unhashed) embedding rows. End-of-text occurs once per text, so its weight encodes text
# length. All repeated-word bigrams share one row, so repetition is detected even for unseen words.
_END_OF_TEXT = 0
_SAME_WORD_AGAIN = 1
_N_RESERVED = 2


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Uses at most `max_rows` whole texts and `max_bytes` in total."""

    max_rows: int = 20_000
    max_bytes: int = 12 * 2**20
    n_buckets: int = 2**18
    n_dimensions: int = 8
    n_updates: int = 20_000
    learning_rate: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """Model weights: one embedding per hash bucket and one output column per label (0 and 1)."""

    embeddings: np.ndarray
    output: np.ndarray

    @classmethod
    def untrained(cls, training: TrainingConfig) -> "QualityModel":
        embeddings = np.zeros((training.n_buckets, training.n_dimensions), np.float32)
        output = np.random.default_rng(training.seed).normal(
            size=(training.n_dimensions, 2)
        )
        return cls(
            embeddings, np.float32(output / np.linalg.norm(output[:, 1] - output[:, 0]))
        )

    @property
    def log_odds(self) -> np.ndarray:
        """Per-bucket log-odds of label 1. Both layers are linear, so they collapse into one."""
        return (self.embeddings @ (self.output[:, 1] - self.output[:, 0])).astype(float)


class _Features:
    """Hashed features for a batch of texts. Each distinct word is featurized once per batch."""

    def __init__(self, texts: pa.Array, n_buckets: int):
        def to_buckets(hashes: np.ndarray) -> np.ndarray:
            return ((hashes >> 32) * (n_buckets - _N_RESERVED) >> 32).view(
                np.int64
            ) + _N_RESERVED

        words = split_words(texts, NOT_SPACE)
        encoded = words.strings.dictionary_encode()
        self._words = Ragged(encoded.indices.to_numpy(), words.offsets)
        word_hashes = hash_strings(encoded.dictionary)

        current = word_hashes[self._words.values]
        previous = np.roll(current, 1)
        previous[words.offsets[:-1][words.counts > 0]] = 0
        bigrams = to_buckets(hash_pairs(previous, current))
        self._pairs = Ragged(
            np.where(previous == current, _SAME_WORD_AGAIN, bigrams), words.offsets
        )

        prefix, suffix, separator = pa.array([b"<", b">", b""], encoded.dictionary.type)
        padded_words = pc.binary_join_element_wise(
            prefix, encoded.dictionary, suffix, separator
        )
        chars, _ = code_points(Ragged.from_bytes(padded_words))
        word_ids = chars.owners
        points = chars.values.astype(np.uint64)
        n_remaining = chars.offsets[1:][word_ids] - np.arange(len(points))
        self._word_parts = [Ragged(to_buckets(word_hashes), np.arange(len(chars) + 1))]
        ngrams = points
        for length in range(2, _MAX_NGRAM_LENGTH + 1):
            ngrams = hash_pairs(ngrams, np.roll(points, 1 - length))
            counts = np.maximum(chars.lengths - length + 1, 0)
            self._word_parts.append(
                Ragged(
                    to_buckets(ngrams[n_remaining >= length]),
                    lengths_to_offsets(counts),
                )
            )

    def bag(self, text_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct feature buckets of one text and their relative frequencies."""
        word_buckets = [
            part.take(self._words[text_index]).values for part in self._word_parts
        ]
        all_buckets = np.concatenate(
            [[_END_OF_TEXT], self._pairs[text_index], *word_buckets]
        )
        buckets, counts = np.unique(all_buckets.astype(np.int32), return_counts=True)
        return buckets, (counts / len(all_buckets)).astype(np.float32)

    def sums(self, weights: np.ndarray, n_skipped: int) -> np.ndarray:
        """Return each text's sum of `weights` over its feature buckets, and its feature count.

        The first `n_skipped` words of the batch are excluded.
        """
        sums = sum(
            Ragged(weights[part.values], part.offsets).sums()
            for part in self._word_parts
        )
        counts = sum(part.lengths for part in self._word_parts) + 1
        words = self._words.window(n_skipped)
        bigrams = self._pairs.window(n_skipped)
        per_word = sums[words.values] + weights[bigrams.values], counts[words.values]
        return np.array([Ragged(values, words.offsets).sums() for values in per_word])


def _mean_pool(
    texts: pa.Array, weights: np.ndarray, segment_bytes: int = SEGMENT_BYTES
) -> np.ndarray:
    """Return the mean of `weights` over each text's feature buckets."""
    sums = np.zeros((2, len(texts)))
    for segment in iter_segments(texts, NOT_SPACE, 2, segment_bytes):
        features = _Features(segment.texts, len(weights))
        sums[:, segment.rows] += features.sums(weights, segment.n_repeated)
    return (sums[0] + weights[_END_OF_TEXT]) / (sums[1] + 1)


def fit_quality(
    texts: pa.Array, labels: np.ndarray, training: TrainingConfig
) -> QualityModel:
    """Fit the model with SGD, one text per step, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(training.seed)
    model = QualityModel.untrained(training)
    embeddings, output, bags = model.embeddings, model.output, []
    for chunk in chunk_slices(texts):
        features = _Features(texts[chunk], training.n_buckets)
        bags += map(features.bag, range(chunk.stop - chunk.start))

    n_epochs = min(-(-training.n_updates // len(bags)), _MAX_EPOCHS)
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(n_epochs)])
    lr_schedule = np.linspace(
        training.learning_rate, 0, len(order), endpoint=False, dtype=np.float32
    )
    for text_index, lr in zip(order, lr_schedule):
        buckets, frequencies = bags[text_index]
        vectors = embeddings.take(buckets, axis=0)
        mean = frequencies @ vectors
        logits = mean @ output
        error = np.exp(logits - np.logaddexp(*logits))
        error[labels[text_index]] -= 1
        # Normalize the step so that the mean embedding's update is independent of text length.
        vectors -= np.outer(
            frequencies, output @ error * (lr / (frequencies @ frequencies))
        )
        embeddings[buckets] = vectors
        output -= np.outer(mean, error * (lr * _OUTPUT_LEARNING_RATE))
    return model


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train on a hash-based sample of the documents labelled 0 or 1 in `labels`.

    Other labels, null ids and ids with conflicting labels are ignored. With no usable labels, the
    model scores every text 0.5. Ids are sampled before the join to avoid shuffling the texts.
    """
    texts = docs.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    sampled_labels = (
        labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"))
        .filter(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(
            F.min("label").cast("int").alias("label"), F.max("label").alias("greatest")
        )
        .filter("label = greatest")
        .join(texts.select("id").distinct(), "id", "left_semi")
        .orderBy(F.xxhash64("id"))
        .limit(training.max_rows)
    )
    labelled = texts.join(F.broadcast(sampled_labels), "id").select("text", "label")

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if all_batches := list(batches):
            sample = pa.concat_batches(all_batches)
            model = fit_quality(sample["text"], sample["label"].to_numpy(), training)
            yield [[np.vstack([model.embeddings, model.output.T]).tobytes()]]

    with cached(labelled):
        sample = sample_texts(labelled, training.max_rows, training.max_bytes)
        model_rows = map_batches(sample, "weights binary", fit_partition).collect()
    if not model_rows:
        return QualityModel.untrained(training)
    weights = np.frombuffer(model_rows[0].weights, np.float32).reshape(
        -1, training.n_dimensions
    )
    return QualityModel(weights[:-2], weights[-2:].T)


def _predict_probabilities(texts: pa.Array, log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -_mean_pool(texts, log_odds)))


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    text_column: str = "text",
    score: str = "score",
) -> DataFrame:
    """Add `score`, the probability of label 1 given the full text. Null text is scored as empty."""
    broadcast_log_odds = docs.sparkSession.sparkContext.broadcast(model.log_odds)

    def score_batch(texts: pa.Array) -> Columns:
        return [_predict_probabilities(texts, broadcast_log_odds.value)]

    return with_computed_columns(
        docs, f"{quoted(score)} double", score_batch, text_column
    )

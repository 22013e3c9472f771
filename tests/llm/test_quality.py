from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import plans
from tallyhouse.llm.quality import (
    TrainingConfig,
    _Features,
    _mean_pool,
    score_quality,
    train_quality,
)
from tallyhouse.llm.sampling import sample_texts
from tests.llm.support import (
    EDGE_CASE_DOCS,
    assert_keeps_clashing_columns,
    create_documents_df,
    generate_text,
    read_stored_rows,
)
from tests.support import bag, create_df

LABELS_SCHEMA = "doc_id bigint, quality int"
SMALL_TRAINING_CONFIG = TrainingConfig(n_buckets=2**14, n_updates=2000)


def generate_low_quality_text(seed, n_words=40):
    """Generate synthetic low-quality text: either all caps with exclamation marks, or repeated words."""
    words = generate_text(seed, n_words).split()
    return "!! ".join(words).upper() if seed % 2 else " ".join(sorted(words[::4] * 4))


@pytest.mark.parametrize("segment_bytes", [2**21, 5000])
def test_batch_mean_pooling_matches_per_document_mean(segment_bytes):
    texts = [text or "" for _, text in EDGE_CASE_DOCS]
    weights = np.random.default_rng(0).normal(size=1000)
    feature_bags = [_Features(pa.array([text]), len(weights)).bag(0) for text in texts]
    expected = [frequencies @ weights[buckets] for buckets, frequencies in feature_bags]
    assert _mean_pool(pa.array(texts), weights, segment_bytes) == pytest.approx(
        expected, abs=1e-6
    )


def test_scores_unseen_texts_and_edge_case_rows(spark):
    rows = [
        (n, generate_text(n, 40) if n % 3 else generate_low_quality_text(n))
        for n in range(150)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(90)]
    labels += [(1, 1), (2, 0), (901, None), (None, 1), (902, 7), (5000, 0), (909, 1)]
    docs_df = create_documents_df(
        spark,
        [
            *rows,
            *EDGE_CASE_DOCS,
            (200, f"{generate_text(0, 3000)} {generate_low_quality_text(1, 30_000)}"),
        ],
    )
    model = train_quality(
        docs_df, create_df(spark, LABELS_SCHEMA, labels), training=SMALL_TRAINING_CONFIG
    )
    results = score_quality(docs_df, model).collect()
    assert len(results) == docs_df.count() and all(
        0 <= row.score <= 1 for row in results
    )
    assert_keeps_clashing_columns(results)
    scores = {row.doc_id: row.score for row in results}
    assert all((scores[n] >= 0.5) == (n % 3 > 0) for n in range(90, 150))
    assert scores[200] < 0.5 < scores[907] and scores[901] == scores[902]


def test_handles_empty_tables_and_single_class_labels(spark):
    docs_df = create_documents_df(spark, [(1, "a b"), (2, "a c")])
    empty_df = create_documents_df(spark, [])
    untrained_model = train_quality(
        empty_df, create_df(spark, LABELS_SCHEMA, []), training=SMALL_TRAINING_CONFIG
    )
    assert {row.score for row in score_quality(docs_df, untrained_model).collect()} == {
        0.5
    }
    assert score_quality(empty_df, untrained_model).collect() == []
    positive_only_model = train_quality(
        docs_df,
        create_df(spark, LABELS_SCHEMA, [(1, 1)]),
        training=SMALL_TRAINING_CONFIG,
    )
    assert all(
        row.score > 0.5 for row in score_quality(docs_df, positive_only_model).collect()
    )


def test_samples_are_bounded_untruncated_and_order_independent(spark):
    texts = [(generate_text(n, 10),) for n in range(100)] + [("x" * 5000,)]
    texts_df = create_df(spark, "text string", texts * 2)
    sample = sample_texts(texts_df, 50, 2000).collect()
    assert 1900 < sum(len(row.text) for row in sample) <= 2000 and not bag(
        sample
    ) - bag(texts)
    assert sample_texts(texts_df.repartition(7), 5, 2000).collect() == sample[:5]


def test_held_out_accuracy(spark, larger_sample_dir):
    true_labels = dict(
        read_stored_rows(larger_sample_dir, "labels", "doc_id", "quality")
    )
    results = plans.quality_scores(spark, larger_sample_dir).collect()
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 3 == 1) for row in results)
    eval_rows = [row for row in results if row.held_out and row.doc_id in true_labels]
    assert (
        sum(row.predicted == true_labels[row.doc_id] for row in eval_rows)
        >= 0.97 * len(eval_rows)
        > 0
    )

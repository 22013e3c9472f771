"""Tests comparing model output with reference implementations or synthetic ground truth."""

import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import pairwise
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors

from tallyhouse.frames import materialize
from tallyhouse.operators import theme_model
from tallyhouse.operators.forecast import forecast_volume
from tallyhouse.operators.templates import learn_templates
from tallyhouse.operators.themes import fit_lda_topics
from tallyhouse.operators.word_rank import rank_words
from tallyhouse.plans import lines, words
from tallyhouse.sources.datasets import read_dataset
from tests.support import bag, create_df

MINUTE = timedelta(minutes=1)


def least_squares_forecast(arrivals, min_rows):
    counts = Counter(
        (line, ts.replace(second=0, microsecond=0)) for ts, line in arrivals
    )
    observed = sorted({minute for _, minute in counts})
    horizon = [observed[-1] + step * MINUTE for step in range(1, 61)]

    def build_design_matrix(minutes):
        t = np.array([(minute - observed[0]) / MINUTE for minute in minutes])
        return np.column_stack(
            [np.ones_like(t), t, np.sin(t * np.pi / 30), np.cos(t * np.pi / 30)]
        )

    expected = {}
    for line, n in Counter(line for _, line in arrivals).items():
        if n >= min_rows:
            weights = np.linalg.lstsq(
                build_design_matrix(observed), [counts[line, ts] for ts in observed]
            )[0]
            expected.update(
                {
                    (line, ts): y
                    for ts, y in zip(horizon, build_design_matrix(horizon) @ weights)
                }
            )
    return expected


@pytest.mark.parametrize(
    ("folder", "min_rows"), [("awkward_dir", 15), ("larger_sample_dir", 100)]
)
def test_forecast_matches_least_squares(spark, folder, min_rows, request):
    lines_df = read_dataset(spark, request.getfixturevalue(folder), "socket_lines")
    arrivals = list(bag(lines_df.select("received_at", "line")).elements())
    actual = {row[:2]: row[2] for row in bag(forecast_volume(lines_df, min_rows))}
    assert actual
    assert actual == pytest.approx(least_squares_forecast(arrivals, min_rows), abs=1e-7)


@pytest.mark.parametrize(
    ("minutes", "is_determined"),
    [
        ([0], False),
        ([0, 1, 2], False),
        ([0, 30, 60, 90, 120], False),
        ([0, 1, 2, 3], True),
    ],
)
def test_forecast_requires_full_rank_design_matrix(spark, minutes, is_determined):
    arrivals = [(datetime(2025, 1, 1) + minute * MINUTE, "a") for minute in minutes]
    result_df = forecast_volume(
        create_df(spark, "received_at timestamp_ntz, line string", arrivals), 1
    )
    assert [row[2] for row in bag(result_df)] == pytest.approx(
        [1] * 60 * is_determined, abs=1e-4
    )


def compute_reference_ranks(bodies):
    neighbours = defaultdict(set)
    for body in filter(None, bodies):
        for left, right in pairwise(re.findall(r"\S+", body, re.ASCII)):
            if left != right:
                neighbours[left].add(right)
                neighbours[right].add(left)
    scores = dict.fromkeys(neighbours, 1.0)
    for _ in range(10):
        scores = {
            word: 0.15
            + 0.85 * sum(scores[node] / len(neighbours[node]) for node in adjacent)
            for word, adjacent in neighbours.items()
        }
    return {(word, len(neighbours[word])): score for word, score in scores.items()}


def test_word_rank_matches_reference_pagerank(spark, sample_dir):
    bodies = [body for *_, body in bag(read_dataset(spark, sample_dir, "text_files"))]
    actual = {row[:2]: row[2] for row in bag(words.word_rank(spark, sample_dir))}
    assert actual == pytest.approx(compute_reference_ranks(bodies))


def test_word_rank_with_chunked_adjacency_lists(spark, awkward_dir):
    files_df = read_dataset(spark, awkward_dir, "text_files")
    actual = {
        row[:2]: row[2] for row in bag(rank_words(files_df, "body", chunk_size=3))
    }
    assert actual == pytest.approx(
        compute_reference_ranks([body for *_, body in bag(files_df)])
    )


def test_templates_recover_known_patterns(spark):
    hosts = [f"host{letter}" for letter in ascii_lowercase]
    lines_by_template = {
        "INFO <*> took <num> ms": [
            f"INFO {host} took {n}.5 ms" for n, host in enumerate(hosts)
        ],
        "link <*> to <*> lost": [f"link {a} to {b} lost" for a in hosts for b in hosts],
        "trace <id>": [
            "trace 3fa85f64-5717-4562-b3fc-2c963f66afa6",
            "trace 0x1f2e3d4c5b",
        ],
        "disk is full": ["disk is full"] * 3,
        "disk is fine": ["disk is fine"],
        "": [""],
        None: [None, None],
    }
    rows = [(line,) for group in lines_by_template.values() for line in group]
    assert bag(learn_templates(create_df(spark, "line string", rows))) == bag(
        (template, len(group), len(set(group)), template and min(group))
        for template, group in lines_by_template.items()
    )


def test_templates_cover_all_lines_and_match_their_examples(spark, sample_dir):
    line_counts = bag(read_dataset(spark, sample_dir, "socket_lines").select("line"))
    templates, row_counts, distinct_counts, examples = zip(
        *bag(lines.line_templates(spark, sample_dir))
    )
    assert (sum(row_counts), sum(distinct_counts)) == (
        line_counts.total(),
        len(line_counts),
    )
    assert len(templates) < len(line_counts)
    for template, example in zip(templates, examples):
        literal_parts = re.split(r"<num>|<id>|<\*>", template or "")
        assert re.fullmatch(".+".join(map(re.escape, literal_parts)), example or "")


def test_lda_separates_disjoint_vocabularies(spark):
    rng = random.Random(0)
    labels = ("sea", "farm", "city", "moon")

    def generate_body(label):
        return " ".join(
            f"the {label}{rng.choice('abcdefghijkl')}".title() for _ in range(40)
        )

    rows = [
        (f"{label}/{doc_id}", generate_body(label))
        for label in labels
        for doc_id in range(30)
    ]
    edge_case_rows = [("odd/null", None), ("odd/empty", ""), ("odd/digits", "1 2 3")]
    files_df = create_df(spark, "file_path string, body string", rows + edge_case_rows)
    topics = fit_lda_topics(files_df, n_themes=len(labels), words_per_theme=5)

    labels_by_topic = defaultdict(set)
    for topic, _, word, _ in bag(topics.words):
        labels_by_topic[topic].add(word[:-1])
    total_weights = Counter()
    for path, rank, topic, weight in bag(topics.mixes):
        total_weights[path] += weight
        if rank == 1 and not path.startswith("odd"):
            assert labels_by_topic[topic] == {path.partition("/")[0]}
    assert total_weights == pytest.approx(
        {path: 1 for path, _ in rows + edge_case_rows}
    )


def test_lda_topics_predict_held_out_folder_labels(spark, larger_sample_dir):
    topics_df = words.word_topics(spark, larger_sample_dir)
    top_topics_df = topics_df.filter("kind = 'file_theme' AND place = 1")
    samples = [
        (topic, path.partition("/")[0])
        for _, topic, path, *_ in sorted(bag(top_topics_df))
    ]
    train, held_out = samples[::2], samples[1::2]
    folder_by_topic = dict(pair for pair, _ in reversed(Counter(train).most_common()))
    n_correct = sum(folder_by_topic.get(topic) == folder for topic, folder in held_out)
    majority_baseline = max(Counter(folder for _, folder in held_out).values())
    assert n_correct > 1.5 * majority_baseline


def test_lda_handles_large_vocabulary(spark):
    rng, labels = random.Random(0), ("sea", "farm")
    suffixes = [
        a + b + c
        for a in "abcdefghijkl"
        for b in "abcdefghijkl"
        for c in "abcdefghijkl"
    ]
    rows = [
        (
            f"{label}/{doc_id}",
            " ".join(label + suffix for suffix in rng.choices(suffixes, k=length)),
        )
        for label in labels
        for doc_id, length in enumerate([500] * 40 + [3] * 40)
    ]
    topics = fit_lda_topics(
        create_df(spark, "file_path string, body string", rows), n_themes=2
    )
    top_topics = bag(topics.mixes.filter("place = 1"))
    assert (
        len({(path.partition("/")[0], topic) for path, _, topic, _ in top_topics}) == 2
    )
    assert len({topic for _, _, topic, _ in top_topics}) == 2
    assert (
        len(top_topics) == len(rows) and min(weight for *_, weight in top_topics) > 0.6
    )


@pytest.fixture
def count_vectors(spark):
    """Term counts for three topics in three partitions, including empty files and unused terms."""
    rng = random.Random(0)

    def generate_vector(doc_id):
        term_indices = range(30 * (doc_id % 3), 30 * (doc_id % 3) + 40)
        return Vectors.sparse(
            128, dict(Counter(rng.choices(term_indices, k=20 * (doc_id % 10))))
        )

    rows = [(str(doc_id), generate_vector(doc_id)) for doc_id in range(90)]
    return spark.sparkContext.parallelize(rows, 3).toDF(["file_path", "features"])


def test_blockwise_lda_matches_spark_ml(count_vectors):
    reference_model = LDA(
        k=3,
        optimizer="em",
        maxIter=12,
        seed=5,
        docConcentration=[1.1],
        topicConcentration=1.05,
    ).fit(count_vectors)
    model = theme_model.fit_lda_model(
        count_vectors, 3, 128, 1.1, 1.05, 12, seed=5, block_pairs=50
    )
    topic_term_counts = np.zeros((3, 128))
    topic_term_counts[:, model.slots] = model.tally
    assert topic_term_counts == pytest.approx(
        reference_model.topicsMatrix().toArray().T, rel=1e-9
    )

    distributions = dict(
        theme_model.infer_topic_distributions(count_vectors, model, 1.1).collect()
    )
    # Spark ML initializes each file's topic distribution randomly and iterates to a tolerance.
    # For an empty file it returns zeros, whereas our implementation returns a uniform distribution.
    assert distributions == {
        path: (
            pytest.approx(list(distribution), abs=5e-3)
            if any(distribution)
            else [1 / 3] * 3
        )
        for path, _, distribution in reference_model.transform(count_vectors).collect()
    }


def test_lda_iterations_do_not_shuffle_word_counts(count_vectors, monkeypatch):
    plans = []

    def materialize_spy(df, path):
        plans.append(df._jdf.queryExecution().executedPlan())
        return materialize(df, path)

    def iter_shuffled_columns(plan):
        if plan.nodeName() == "Exchange":
            yield from plan.schema().fieldNames()
        for index in range(plan.children().size()):
            yield from iter_shuffled_columns(plan.children().apply(index))

    monkeypatch.setattr(theme_model, "materialize", materialize_spy)
    theme_model.fit_lda_model(
        count_vectors, 3, 128, 1.1, 1.05, 2, seed=5, block_pairs=50
    )
    assert [list(iter_shuffled_columns(plan)) for plan in plans] == [
        [],
        *[["block", "tally"]] * 2,
    ]


def test_topic_distributions_are_reproducible_with_same_seed(spark):
    rng = random.Random(0)
    terms = [a + b for a in "abcdefgh" for b in "abcdefgh"]
    rows = [(str(doc_id), " ".join(rng.choices(terms, k=12))) for doc_id in range(40)]
    files_df = create_df(spark, "file_path string, body string", rows)

    def fit_topic_weights():
        distributions_df = fit_lda_topics(files_df, n_themes=3, iterations=2).mixes
        return {
            (path, topic): weight
            for path, _, topic, weight in distributions_df.collect()
        }

    assert fit_topic_weights() == pytest.approx(fit_topic_weights(), rel=1e-9)

"""Test that segmenting a long text preserves results and bounds memory usage by the segment size."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.decontamination import _SPAN_FIELDS, _scan, _Windows
from tallyhouse.llm.quality import _mean_pool
from tallyhouse.llm.segments import iter_segments
from tallyhouse.llm.simhash import _compute_fingerprints
from tallyhouse.llm.words import NOT_SPACE
from tests.llm.support import generate_text
from tests.llm.test_decontamination import compute_expected_overlap
from tests.llm.test_simhash import fingerprint

TEXTS = st.lists(st.text("aAb é🙂  \n-", max_size=80), min_size=1, max_size=4)
SIZES = st.integers(1, 30)
TABLE = np.random.default_rng(0).normal(size=1000)


def scan(texts, items, window_words, shard_bytes):
    items_table = pa.table(
        {"item_id": list(map(str, range(len(items)))), "text": items}
    )
    span_type = pa.struct([(name, pa.int32()) for name in _SPAN_FIELDS])
    null_spans = pa.nulls(len(texts), pa.list_(span_type))
    columns = _scan(
        texts, null_spans, _Windows.of(items_table, window_words), shard_bytes
    )
    return list(zip(*(column.tolist() for column in columns)))


@settings(deadline=None)
@given(st.text("ab é🙂 \n", max_size=80), st.integers(1, 4), SIZES)
def test_each_ngram_appears_in_exactly_one_segment(text, ngram_size, segment_bytes):
    def get_ngrams(words):
        return [words[n : n + ngram_size] for n in range(len(words) - ngram_size + 1)]

    ngrams, new_words = [], []
    for segment in iter_segments(
        pa.array([text]), NOT_SPACE, ngram_size, segment_bytes
    ):
        (segment_text,) = segment.texts.to_pylist()
        assert text.startswith(segment_text, segment.start)
        ngrams += get_ngrams(segment_text.split())
        new_words += segment_text.split()[segment.n_repeated :]
    assert ngrams == get_ngrams(text.split()) and new_words == text.split()


@settings(deadline=None)
@given(TEXTS, SIZES)
def test_fingerprints_and_scores_are_independent_of_segment_size(texts, segment_bytes):
    (fingerprints,) = _compute_fingerprints(pa.array(texts), 3, segment_bytes)
    assert fingerprints.view(np.uint64).tolist() == list(map(fingerprint, texts))
    assert _mean_pool(pa.array(texts), TABLE, segment_bytes) == pytest.approx(
        _mean_pool(pa.array(texts), TABLE)
    )


@settings(deadline=None)
@given(TEXTS, SIZES)
def test_spans_are_independent_of_segment_size(texts, segment_bytes):
    items = [texts[0][5:40], "a b", "é", ""]
    assert scan(pa.array(texts), items, 3, segment_bytes) == scan(
        pa.array(texts), items, 3, 10**6
    )


def test_merges_match_across_segments_into_one_span():
    prefix = f"é {generate_text(1, 50)}, "
    passage = generate_text(2, 200)
    text = f"{prefix}{passage}. {generate_text(3, 50)}"
    ((n_words, n_hit, item_ids, (span,)),) = scan(pa.array([text]), [passage], 10, 100)
    assert (n_words, n_hit, tuple(item_ids)) == compute_expected_overlap(
        text, [(0, passage)]
    )
    assert text[span["start"] : span["end"]] == passage and span["first_word"] == 51


@pytest.mark.parametrize(
    "work",
    [
        lambda texts, segment_bytes: _compute_fingerprints(texts, 3, segment_bytes),
        lambda texts, segment_bytes: _mean_pool(texts, TABLE, segment_bytes),
        lambda texts, segment_bytes: scan(
            texts, [generate_text(1, 20)], 10, segment_bytes
        ),
    ],
    ids=["fingerprint", "quality", "contamination"],
)
def test_peak_memory_stays_below_input_size(work):
    texts = pa.array([f"{generate_text(1, 10_000)} " * 20])
    work(pa.array(["warm up"]), 10_000)
    tracemalloc.start()
    try:
        work(texts, 10_000)
        assert tracemalloc.get_traced_memory()[1] < texts.nbytes
    finally:
        tracemalloc.stop()

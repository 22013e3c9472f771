import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import plans
from tallyhouse.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tallyhouse.llm.fm_index import FMIndex, build_suffix_array
from tests.llm.support import (
    EDGE_CASE_DOCS,
    assert_keeps_clashing_columns,
    create_documents_df,
    generate_text,
)
from tests.support import assert_matches_sql, bag, create_df

ITEMS_SCHEMA = "item_id bigint, text string"
SYMBOLS = st.integers(0, 3)


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def compute_expected_overlap(text, items):
    words = tokenize_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text)
        window_size = min(len(item_words), 10)
        windows = {
            tuple(item_words[n : n + window_size])
            for n in range(len(item_words) - window_size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + window_size]) in windows:
                matched_positions.update(range(start, start + window_size))
                matched_item_ids.add("" if item_id is None else str(item_id))
    return len(words), len(matched_positions), tuple(sorted(matched_item_ids))


@settings(deadline=None)
@given(st.lists(SYMBOLS, max_size=200), st.lists(SYMBOLS, min_size=1, max_size=4))
def test_fm_index_locates_all_occurrences(symbols, pattern):
    symbols = [*symbols * 3, 0, 1, 2, 3, 4]
    expected_suffix_array = sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    assert list(build_suffix_array(np.array(symbols))) == expected_suffix_array

    index = FMIndex(np.array(symbols))
    length = np.array([len(pattern)])
    (first,), (count,) = index.search(np.array(pattern), length, length)
    expected = [
        n for n in range(len(symbols)) if symbols[n : n + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 100, "block_bytes": 300}])
def test_edge_case_rows_match_brute_force(spark, sizes):
    passage = generate_text(1, 25).split()
    tail_text = " ".join(generate_text(907, 60_000).split()[-12:])
    items = [
        (10, " ".join(passage)),
        (9, " ".join(passage[12:])),
        (9, "ünï 漢字"),
        (3, "ONE!"),
    ]
    items += [(3, "ONE!"), (4, None), (5, "?!"), (6, tail_text), (None, "Ünï 漢字")]
    rows = [
        *EDGE_CASE_DOCS,
        (1, "é, " + "-".join(passage).upper() + " one more"),
        (2, " ".join(passage[:9])),
        (3, " ".join(passage[9:18])),
        (4, " ".join([*passage[:10], "gap", *passage[5:15]])),
    ]
    benchmark_df = create_df(spark, ITEMS_SCHEMA, items)
    results = find_contamination(
        create_documents_df(spark, rows), benchmark_df, **sizes
    ).collect()
    assert bag(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids)) for row in results
    ) == bag((doc_id, *compute_expected_overlap(text, items)) for doc_id, text in rows)
    assert [
        len(row.spans) for row in sorted(results, key=str) if row.doc_id in (1, 4)
    ] == [1, 2]
    assert_keeps_clashing_columns(results)


def test_removes_contaminated_spans_and_drops_contaminated_documents(spark):
    rows = [(1, "é🙂 A, b c. Z a b"), (2, "b a"), (3, None)]
    docs_df = create_df(spark, "n_hit int, text string", rows)
    items_df = create_df(spark, ITEMS_SCHEMA, [(1, "a b"), (2, "b c")])
    cleaned_df = remove_contaminated_spans(find_contamination(docs_df, items_df))
    assert bag(cleaned_df.select("text")) == bag([("é🙂 \n. Z \n",), ("b a",), (None,)])
    assert bag(drop_contaminated(docs_df, items_df)) == bag([(2, "b a"), (3, None)])


def test_empty_tables(spark):
    empty_items_df = create_df(spark, ITEMS_SCHEMA, [])
    single_item_df = create_df(spark, ITEMS_SCHEMA, [(1, "a")])
    assert (
        find_contamination(create_documents_df(spark, [(1, "a")]), empty_items_df)
        .first()
        .n_hit
        == 0
    )
    assert (
        find_contamination(create_documents_df(spark, [(1, None)]), single_item_df)
        .first()
        .n_words
        == 0
    )
    assert (
        find_contamination(create_documents_df(spark, []), single_item_df).collect()
        == []
    )


def test_plan_matches_sql(spark, larger_sample_dir):
    result_df = plans.benchmark_overlap(spark, larger_sample_dir)
    assert result_df.filter("contaminated").count() > 0
    assert_matches_sql(result_df, plans.BENCHMARK_OVERLAP_SQL, larger_sample_dir)

from zlib import crc32

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import plans
from tallyhouse.llm.language import (
    LanguageProfile,
    count_phrases,
    identify_languages,
    train_language_profiles,
)
from tallyhouse.llm.ragged import Ragged
from tallyhouse.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    EDGE_CASE_DOCS,
    assert_keeps_clashing_columns,
    create_documents_df,
    generate_text,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import create_df

LABELLED_SCHEMA = "text string, lang string"
SYLLABLES = {
    "aa": "ka lo mi ne su tar vel osh",
    "bb": "ak ol im en us rat",
    "cc": "жи ра но ве",
}


def count_greedy_phrases(text, reference):
    n_phrases, start = 0, 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        n_phrases, start = n_phrases + 1, end
    return n_phrases


@settings(deadline=None)
@given(
    st.text("abé\0", max_size=60), st.lists(st.text("abéc\0", max_size=80), min_size=1)
)
def test_phrases_are_greedy_longest_matches(reference, texts):
    profile = LanguageProfile("aa", 0, SuffixAutomaton.of(reference.encode()))
    (phrase_counts,) = count_phrases(Ragged.from_bytes(pa.array(texts)), [profile])
    assert list(phrase_counts) == [
        count_greedy_phrases(text.encode(), reference.encode()) for text in texts
    ]


def test_counts_phrases_in_long_and_periodic_texts():
    reference = f"{generate_text(1, 300)} xxx ababa".encode()
    texts = [
        generate_text(2, 400),
        generate_text(1, 300),
        "x" * 256,
        "x" * 3001,
        "",
        "ab" * 900 + generate_text(3, 90),
    ]
    texts += [generate_text(4, 10_000), "x" * 50_000]
    profile = LanguageProfile("aa", 0, SuffixAutomaton.of(reference))
    (phrase_counts,) = count_phrases(Ragged.from_bytes(pa.array(texts)), [profile])
    assert list(phrase_counts) == [
        count_greedy_phrases(text.encode(), reference) for text in texts
    ]
    assert phrase_counts[1] == 1


def test_handles_imbalanced_training_data_and_edge_case_rows(spark):
    labelled_rows = [
        (generate_text(0, 50_000), "aa"),
        (None, "zz"),
        ("123", "zz"),
        (generate_text(1, 50), None),
    ]
    labelled_rows += [
        (generate_text(2, 60, SYLLABLES[lang]), lang) for lang in ("bb", "bb", "cc")
    ]
    training_df = with_clashing_columns(
        create_df(spark, LABELLED_SCHEMA, labelled_rows)
    )
    profiles = train_language_profiles(training_df, bytes_per_language=20_000)
    assert [profile.language for profile in profiles] == ["aa", "bb", "cc"]
    assert max(profile.n_bytes for profile in profiles) == 20_000

    mixed_language_text = (
        f"{generate_text(3, 2000)} {generate_text(4, 9000, SYLLABLES['bb'])}"
    )
    rows = [
        *EDGE_CASE_DOCS,
        (1, mixed_language_text),
        (2, generate_text(5, 3, SYLLABLES["cc"]).upper()),
    ]
    results = identify_languages(create_documents_df(spark, rows), profiles).collect()
    assert len(results) == len(rows) and all(0 <= row.score <= 1 for row in results)
    assert_keeps_clashing_columns(results)
    predictions = {row.doc_id: row.lang_pred for row in results}
    assert [predictions[doc_id] for doc_id in (1, 2, 907, 909)] == [
        "bb",
        "cc",
        "aa",
        "aa",
    ]
    assert {row.doc_id for row in results if row.lang_pred == "und"} == {
        901,
        902,
        903,
        906,
        None,
    }


def test_training_sample_prefers_complete_short_texts(spark):
    short_texts = [generate_text(n, 10, SYLLABLES["cc"]) for n in range(40)]
    texts = [*short_texts, *(generate_text(n, 700) for n in range(200))]
    training_df = create_df(spark, LABELLED_SCHEMA, [(text, "aa") for text in texts])
    (profile,) = train_language_profiles(training_df, bytes_per_language=4000)
    (phrase_counts,) = count_phrases(
        Ragged.from_bytes(pa.array(short_texts)), [profile]
    )
    bytes_per_text = len(short_texts[0].encode()) + 1
    assert sum(phrase_counts == 1) == 4000 // bytes_per_text
    assert profile.n_bytes == 4000 // bytes_per_text * bytes_per_text - 1


def test_ties_resolve_to_first_language(spark):
    profiles = [
        LanguageProfile(lang, 3, SuffixAutomaton.of(b"abc")) for lang in ("aa", "bb")
    ]
    row = identify_languages(create_documents_df(spark, [(1, "abc")]), profiles).first()
    assert (row.lang_pred, row.score) == ("aa", 0.5)


def test_empty_tables(spark):
    profiles = train_language_profiles(create_df(spark, LABELLED_SCHEMA, []))
    assert (
        identify_languages(create_documents_df(spark, [(1, "words")]), profiles)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(create_documents_df(spark, []), profiles).collect() == []


def test_held_out_accuracy(spark, larger_sample_dir):
    true_labels = dict(
        read_stored_rows(larger_sample_dir, "documents", "doc_id", "lang")
    )
    results = plans.languages(spark, larger_sample_dir).collect()
    held_out_rows = [row for row in results if row.held_out]
    assert len(results) == len(true_labels)
    assert {row.doc_id for row in held_out_rows} == {
        doc_id for doc_id in true_labels if crc32(b"%d" % doc_id) % 4 == 2
    }
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in held_out_rows
    ) >= 0.97 * len(held_out_rows)

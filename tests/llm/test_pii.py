"""All addresses, card numbers and other identifiers in this module are synthetic test data."""

import re
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import plans
from tallyhouse.llm.pii import BootstrapConfig, find_personal_data, redact
from tallyhouse.llm.pii_rules import KINDS, find_mentions, find_seeds
from tests.llm.support import (
    EDGE_CASE_DOCS,
    assert_keeps_clashing_columns,
    create_documents_df,
    generate_text,
    read_stored_rows,
)
from tests.support import bag, create_df

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in reversed(value) if digit in "0123456789"]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_digits = "".join(
            str(digit * (1 + position % 2)) for position, digit in enumerate(digits)
        )
        return 14 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def find_reference_matches(text):
    spans = [
        (*match.span(), kind)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


def find_learned_identifiers(rows):
    spans = ((row.text, span) for row in rows for span in row.spans)
    return {
        text[span.start : span.end] for text, span in spans if span.kind == "identifier"
    }


@settings(deadline=None, max_examples=1500)
@given(
    st.lists(
        st.sampled_from(
            [*"a@._-+ (é0", "a@b.c", "1.2", "256", "4242", "42424242", "+1"]
        )
    )
)
def test_rules_match_reference_regexes(fragments):
    text = "".join(fragments)
    assert sorted(find_seeds(text)) == sorted(find_reference_matches(text))


def test_rules_handle_long_repetitive_input():
    for fragment in ("a", "1", "1 ", "a.", "a-", "@", "+1", "0" * 5000 + "1."):
        assert find_mentions(fragment * (300_000 // len(fragment)) + " , x@y.z")


def build_corpus():
    """Build a corpus that takes two bootstrapping passes.

    Phone numbers seed one context pattern, whose matches seed a second. The common word ``the``
    must not be learned as a pattern.
    """
    lines = [f"reach me at +1 (202) 555-01{n:02}" for n in range(8)]
    lines += [f"Reach me at: ZX-77{n}01" for n in range(5)]
    lines += [f"badge number ZX-77{n}01" for n in range(5)] + [
        "badge number 55 10 33 B"
    ]
    lines += [f"the user{n}@example.org" for n in range(6)] + [
        "the 20240131",
        "see 55 10 33",
    ]
    lines += ["the weather"] * 40
    return [
        (n, f"é {generate_text(n, 4)} {line} {generate_text(-n - 99, 4)}")
        for n, line in enumerate(lines)
    ]


def test_bootstrapping_discovers_new_identifiers_on_each_pass(spark):
    docs_df = create_documents_df(spark, [*build_corpus(), *EDGE_CASE_DOCS])
    first_pass_ids = {f"ZX-77{n}01" for n in range(5)}
    assert (
        find_learned_identifiers(
            find_personal_data(docs_df, rules=BootstrapConfig(max_passes=1)).collect()
        )
        == first_pass_ids
    )

    results = find_personal_data(docs_df).collect()
    assert find_learned_identifiers(results) == {*first_pass_ids, "55 10 33"}
    assert bag((row.doc_id, row.text) for row in results) == bag(
        [*build_corpus(), *EDGE_CASE_DOCS]
    )
    assert_keeps_clashing_columns(results)
    for row in results:
        seed_spans = [span[:3] for span in row.spans if span.confidence == 1]
        assert seed_spans == find_reference_matches(row.text or "")


def test_uses_known_values_as_seeds_and_redacts_spans(spark):
    rows = [(n, f"{generate_text(n, 1)} customer K-1000{n}") for n in range(5)]
    rows += [(7, "🙂 +4 242424242424 2 or a@b.cc")] * 2 + [(8, None)]
    known_values_df = create_df(
        spark, "value string", [(f"K-1000{n}",) for n in range(4)] + [(None,)]
    )
    pii_df = find_personal_data(
        create_documents_df(spark, rows), known_values=known_values_df
    )
    expected = [(n, f"{generate_text(n, 1)} customer <identifier>") for n in range(5)]
    expected += [(7, "🙂 <phone> or <email>")] * 2 + [(8, None)]
    assert bag(redact(pii_df).select("doc_id", "text")) == bag(expected)


def test_redacts_known_and_context_matched_values_of_any_format(spark):
    values = [*(f"1000{n}" for n in range(9)), "zorbo", " Ann O'Nym ", "张三"]
    cases = [
        *((f"customer 1000{n}", "customer <identifier>") for n in range(10)),
        ("customer quix.otl", "customer <identifier>"),
        ("é ask quix.otl", "é ask <identifier>"),
        (
            "«zorbo» met Ann O'Nym, not zorbos",
            "«<identifier>» met <identifier>, not zorbos",
        ),
        ("请问张三在吗 zorbo@example.org", "请问<identifier>在吗 <email>"),
        ("customer care", "customer care"),
        ("take care, care, care, care", "take care, care, care, care"),
        ("", ""),
        (None, None),
    ]
    docs_df = create_documents_df(
        spark, [(n, original) for n, (original, _) in enumerate(cases)]
    )
    known_values_df = create_df(spark, "value string", [(value,) for value in values])
    redacted_df = redact(find_personal_data(docs_df, known_values=known_values_df))
    assert bag(redacted_df.select("doc_id", "text")) == bag(
        enumerate(expected for _, expected in cases)
    )


def test_empty_table(spark):
    assert find_personal_data(create_documents_df(spark, [])).collect() == []


def test_plan_matches_reference_regexes(spark, larger_sample_dir):
    expected = []
    for doc_id, text in read_stored_rows(
        larger_sample_dir, "documents", "doc_id", "text"
    ):
        spans = find_reference_matches(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in spans
        )
        counts = (sum(span[2] == kind for span in spans) for kind in KINDS)
        expected.append(
            (
                doc_id,
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert bag(plans.personal_data(spark, larger_sample_dir)) == bag(expected)

import random
from collections import Counter, defaultdict
from itertools import takewhile
from os.path import commonprefix

from tallyhouse.frames import materialize
from tallyhouse.llm import plans
from tallyhouse.llm.line_dedup import remove_repeated_lines
from tallyhouse.llm.suffix_array import longest_earlier_repeats, sort_suffixes
from tests.llm.support import (
    EDGE_CASE_DOCS,
    assert_keeps_clashing_columns,
    create_documents_df,
    generate_text,
    read_stored_rows,
)
from tests.support import bag, create_df

SEQUENCES_SCHEMA = "sequence bigint, symbols array<bigint>"


def find_repeats_brute_force(sequences):
    """Yield the longest common prefix length of each suffix with earlier suffixes that share its first symbol."""
    seen_suffixes = defaultdict(list)
    for sequence_id, symbols in sequences:
        for offset, symbol in enumerate(symbols):
            suffix = symbols[offset:]
            if seen_suffixes[symbol]:
                yield sequence_id, offset, max(
                    len(commonprefix([suffix, earlier]))
                    for earlier in seen_suffixes[symbol]
                )
            seen_suffixes[symbol].append(suffix)


def reference_deduplicate(rows, min_lines=1, min_chars=20, min_documents=10):
    """Deduplicate lines by brute force, assuming no blank lines or leading/trailing whitespace."""
    lines_by_doc, lines_to_remove = {
        doc_id: text.split("\n") for doc_id, text in sorted(rows)
    }, set()
    doc_frequency = Counter(
        line for lines in lines_by_doc.values() for line in set(lines)
    )
    for doc_id, start, length in find_repeats_brute_force(lines_by_doc.items()):
        if (
            length >= min_lines
            and len("".join(lines_by_doc[doc_id][start : start + length])) >= min_chars
        ):
            lines_to_remove |= {
                (doc_id, line_index) for line_index in range(start, start + length)
            }
        repeated_lines = lines_by_doc[doc_id][start : start + length]
        n_frequent = len(
            list(
                takewhile(
                    lambda line: doc_frequency[line] >= min_documents, repeated_lines
                )
            )
        )
        if n_frequent >= min_lines:
            lines_to_remove |= {
                (doc_id, line_index) for line_index in range(start, start + n_frequent)
            }
    return [
        (
            doc_id,
            "\n".join(
                line
                for n, line in enumerate(lines)
                if (doc_id, n) not in lines_to_remove
            ),
        )
        for doc_id, lines in lines_by_doc.items()
    ]


def test_rank_equals_number_of_smaller_suffixes(spark):
    sequences = [(0, [2, 0, 2, 0, 9]), (5, [0, 2, 0]), (7, [2, 0]), (8, [2**40])]
    suffixes = {
        (n, offset): symbols[offset:]
        for n, symbols in sequences
        for offset in range(len(symbols))
    }
    expected = [
        (*position, sum(other < suffix for other in suffixes.values()))
        for position, suffix in suffixes.items()
    ]
    ranked_df = sort_suffixes(
        create_df(spark, SEQUENCES_SCHEMA, sequences), materialize, block_rows=2
    )
    assert bag(ranked_df.select("sequence", "offset", "rank")) == bag(expected)


def test_finds_repeats_across_many_small_blocks(spark):
    rng = random.Random(3)
    sequences = [
        (n, rng.choices(range(2 + n % 2), k=rng.randint(1, 14))) for n in range(50)
    ]
    sequences += [(50, [1] * 15), (51, sequences[4][1]), (52, [0, 1] * 7)]
    result_df = longest_earlier_repeats(
        create_df(spark, SEQUENCES_SCHEMA, sequences), materialize, block_rows=8
    )
    assert bag(result_df) == bag(find_repeats_brute_force(sequences))


def test_deduplicates_runs_of_common_lines(spark):
    rng = random.Random(4)
    common_lines = ["{", "}", "return total", generate_text(1, 5), generate_text(2, 5)]
    rows = [
        (
            doc_id,
            "\n".join(
                rng.choices([*common_lines, f"only in {doc_id}"], k=rng.randint(1, 12))
            ),
        )
        for doc_id in rng.sample(range(500), 60)
    ]
    result_df = remove_repeated_lines(
        create_documents_df(spark, rows), min_lines=3, min_chars=30
    )
    assert bag(result_df.select("doc_id", "text")) == bag(
        reference_deduplicate(rows, 3, 30)
    )


def test_removes_short_lines_only_when_frequent_across_documents(spark):
    repetitive_text = "\n".join(f"{generate_text(100 + n, 8)}\nHey!" for n in range(12))
    cases = [
        (
            0,
            f"{generate_text(0, 8)}\nYes.\nShare",
            f"{generate_text(0, 8)}\nYes.\nShare",
        ),
        *(
            (n, f"{generate_text(n, 8)}\n\n Share\r", f"{generate_text(n, 8)}\n")
            for n in range(1, 8)
        ),
        (8, "Share", ""),
        (9, f"{generate_text(9, 8)}\nYes.\nShare", f"{generate_text(9, 8)}\nYes."),
        (10, f"Yes.\n{generate_text(10, 8)}", f"Yes.\n{generate_text(10, 8)}"),
        (11, repetitive_text, repetitive_text),
    ]
    result_df = remove_repeated_lines(
        create_documents_df(spark, [case[:2] for case in cases])
    )
    assert bag(result_df.select("doc_id", "text")) == bag(case[::2] for case in cases)


def test_handles_edge_case_rows(spark):
    first, second, third = (generate_text(seed, 8) for seed in range(3))
    cases = [
        (1, f"{first}\n\n{second}\nOK", f"{first}\n\n{second}\nOK"),
        (
            2,
            f"Top\r\n\r\n  {first}\r\n{second}\r\n\r\nOK\r\nEnd\r\n",
            "Top\r\n\r\nEnd\r\n",
        ),
        (3, f"\n{second}\n", ""),
        (4, "OK\nshort lines repeat by chance", "OK\nshort lines repeat by chance"),
        (5, "\n".join([third] * 30), third),
        (None, f"{first}\nno id", "no id"),
        *((doc_id, text, text) for doc_id, text in EDGE_CASE_DOCS),
    ]
    results = remove_repeated_lines(
        create_documents_df(spark, [case[:2] for case in cases])
    ).collect()
    assert bag((row.doc_id, row.text, row.n_chars_removed) for row in results) == bag(
        (doc_id, expected, len(original or "") - len(expected or ""))
        for doc_id, original, expected in cases
    )
    assert_keeps_clashing_columns(results)


def test_empty_table(spark):
    assert remove_repeated_lines(create_documents_df(spark, [])).collect() == []


def test_plan_matches_brute_force(spark, larger_sample_dir):
    rows = read_stored_rows(larger_sample_dir, "documents", "doc_id", "text")
    result_df = plans.deduplicated_lines(spark, larger_sample_dir)
    assert bag(result_df.select("doc_id", "text")) == bag(reference_deduplicate(rows))

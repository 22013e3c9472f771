import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.frames import materialize
from tallyhouse.llm import golay, plans
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.simhash import (
    drop_near_duplicates,
    fuzzy_keys,
    link_fingerprints,
    near_duplicate_groups,
    with_fingerprints,
)
from tests.llm.support import (
    EDGE_CASE_DOCS,
    assert_keeps_clashing_columns,
    create_documents_df,
    generate_text,
    read_stored_rows,
)
from tests.support import bag, create_df


def fingerprint(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 3]), 42) for start in starts
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def find_connected_components(values, max_distance=3):
    """Map each value to its connected component, linking values within Hamming distance ``max_distance``."""
    components = {value: {value} for value in values}
    for a, b in combinations(components, 2):
        if ((a ^ b) % 2**64).bit_count() <= max_distance and components[
            a
        ] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def expected_groups(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    components = find_connected_components(value for _, value in fingerprints)
    for doc_id, value in fingerprints:
        member_ids = [
            other_id
            for other_id, other_value in fingerprints
            if other_value in components[value] and other_id is not None
        ]
        yield doc_id, value, min(member_ids, default=None)


def test_golay_neighbours_share_codewords():
    words = np.random.default_rng(0).integers(2**23, size=300)
    codewords = golay.nearby_codewords(words)
    assert set((codewords >= 0).sum(axis=1)) == {1, 6}
    for bit in range(23):
        assert (
            (golay.nearby_codewords(words ^ 1 << bit) == codewords[:, :1])
            .any(axis=1)
            .all()
        )


@pytest.mark.parametrize("n_fuzzy", [1, 2])
def test_fingerprints_within_hamming_distance_three_share_a_key(n_fuzzy):
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n in range(4)
        for bits in combinations(range(64), n)
    ]
    for base in (0, 0xF00D_1234_9ABC_DEF1, 0x0123_4567_89AB_CDEF):
        variants = np.array([to_signed_int64(base ^ mask) for mask in flip_masks])
        base_keys = [
            keys[is_primary]
            for keys, _, is_primary in fuzzy_keys(variants[:1], 3, n_fuzzy)
        ]
        matched_fingerprints = [
            fingerprints[np.isin(keys, np.concatenate(base_keys))]
            for keys, fingerprints, _ in fuzzy_keys(variants, 3, n_fuzzy)
        ]
        assert len(np.unique(np.concatenate(matched_fingerprints))) == len(variants)


@pytest.mark.parametrize("max_distance, n_fuzzy", [(3, 1), (1, 2)])
def test_finds_all_links_with_skewed_keys(spark, max_distance, n_fuzzy):
    rng = random.Random(1)
    values = {to_signed_int64(rng.getrandbits(64)) for _ in range(50)}
    values |= {
        sum(1 << bit for bit in rng.sample(range(22), n % 9)) for n in range(150)
    }
    fingerprints_df = create_df(
        spark, "fingerprint bigint", [(value,) for value in values]
    )
    result_df = link_fingerprints(
        fingerprints_df, materialize, max_distance, n_fuzzy, block_rows=30
    )
    roots = {
        value: min(component)
        for value, component in find_connected_components(values, max_distance).items()
    }
    assert bag(result_df) == bag(
        (value, root) for value, root in roots.items() if value != root
    )


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(2).sample(range(40), 40)
    edges = [sorted(pair, reverse=True) for pair in zip(chain, chain[1:])]
    edges += [(999, leaf) for leaf in range(100, 300)]
    result_df = connected_components(
        create_df(spark, "node bigint, lesser bigint", edges), materialize
    )
    expected = [(n, 0) for n in range(1, 40)] + [
        (n, 100) for n in (*range(101, 300), 999)
    ]
    assert bag(result_df) == bag(expected)


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    result_df = with_fingerprints(create_documents_df(spark, [(1, "Déjà\tVU")]))
    assert result_df.select(
        F.col("fingerprint") == F.xxhash64(F.lit("déjà vu"))
    ).first()[0]


def test_handles_edge_case_rows_and_near_duplicates(spark):
    original = generate_text(1, 900)
    rows = [
        *EDGE_CASE_DOCS,
        (None, original),
        *((n, f"{original} {generate_text(n, n)}") for n in range(2, 40)),
    ]
    expected = [
        (doc_id, to_signed_int64(value), min_doc_id)
        for doc_id, value, min_doc_id in expected_groups(rows)
    ]
    assert sum(min_doc_id == 2 for _, _, min_doc_id in expected) > 10
    assert bag(near_duplicate_groups(create_documents_df(spark, rows))) == bag(expected)

    deduplicated_rows = drop_near_duplicates(create_documents_df(spark, rows)).collect()
    components = find_connected_components(value for _, value, _ in expected)
    canonical_ids = {
        min(components[value]): (min_doc_id,) for _, value, min_doc_id in expected
    }
    assert bag((row.doc_id,) for row in deduplicated_rows) == bag(
        canonical_ids.values()
    )
    assert_keeps_clashing_columns(deduplicated_rows)


def test_empty_table(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).count() == 0


def test_plan_matches_brute_force(spark, larger_sample_dir):
    expected = expected_groups(
        read_stored_rows(larger_sample_dir, "documents", "doc_id", "text")
    )
    assert bag(plans.near_duplicates(spark, larger_sample_dir)) == bag(
        (doc_id, f"{value:016x}", min_doc_id) for doc_id, value, min_doc_id in expected
    )

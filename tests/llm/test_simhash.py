"""Test bit-sliced SimHash matching against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import (
    create_corpus_df,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import MULTI_TASK_CONF, assert_rows, create_df
from tillhouse.llm import simhash
from tillhouse.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)
from tillhouse.session import scoped_conf

ROWS = with_edge_case_rows(
    [
        f"{generate_text(seed % 5, 300)} {generate_text(50 + seed, seed // 5)}"
        for seed in range(50)
    ]
    + ["One two", "one\tTWO", "a b c d e"]
)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def compute_reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 3, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[start : start + 4]), 42)
        for start in shingle_starts
    ]
    bit_counts = [
        sum(shingle_hash >> bit & 1 for shingle_hash in hashes) for bit in range(64)
    ]
    return to_signed_int64(
        sum(1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes))
    )


def brute_force_near_pairs(fingerprints, radius):
    pairs = combinations(sorted(set(fingerprints)), 2)
    return {
        (left, right)
        for left, right in pairs
        if ((left ^ right) % 2**64).bit_count() <= radius
    }


def find_reference_components(fingerprints, edges):
    components = {fingerprint: frozenset([fingerprint]) for fingerprint in fingerprints}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return components


def generate_clustered_fingerprints(count):
    """Generate up to ``count`` distinct fingerprints, with about a third in a single cluster."""
    rng = random.Random(count)
    centers = [rng.getrandbits(64) for _ in range(20)] + [0] * 10
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        for _ in range(count)
    )
    return list(
        {to_signed_int64(rng.choice(centers) ^ flip_mask) for flip_mask in flip_masks}
    )


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 30])
def test_finds_each_pair_within_hamming_radius_once(radius):
    fingerprints = np.array(generate_clustered_fingerprints(500))
    batches = find_close_pairs(fingerprints, np.zeros(len(fingerprints)), radius)
    pairs = [
        tuple(sorted(pair))
        for indices in batches
        for pair in fingerprints[np.array(indices)].T.tolist()
    ]
    assert sorted(pairs) == sorted(
        brute_force_near_pairs(fingerprints.tolist(), radius)
    )


@pytest.mark.parametrize(
    ("n_prints", "n_tables"), [(1000, 5), (10**9, 15), (10**11, 35)]
)
def test_four_bit_flips_preserve_at_least_one_bucket_key(n_prints, n_tables):
    masks = simhash.key_masks(n_prints, 4, simhash.CHUNK_ROWS)
    rng = random.Random(0)
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in range(2000)
    )
    assert len(masks) == n_tables
    assert all(any(mask & flip_mask == 0 for mask in masks) for flip_mask in flip_masks)


def test_splitting_skewed_bucket_preserves_connected_components(spark):
    fingerprints = generate_clustered_fingerprints(900)
    fingerprints_df = create_df(spark, "print long", zip(fingerprints))
    with scoped_conf(spark, MULTI_TASK_CONF):
        edges = link_fingerprints(fingerprints_df, chunk_rows=32).collect()
    assert find_reference_components(fingerprints, edges) == find_reference_components(
        fingerprints, brute_force_near_pairs(fingerprints, 4)
    )
    tile_counts_df = (
        simhash._assign_tiles(fingerprints_df, 4, 32).groupBy("lot", "tile").count()
    )
    assert tile_counts_df.filter("count > 3 * 32").isEmpty()


def expected_groups():
    fingerprints = [compute_reference_simhash(text) for _, text in ROWS]
    components = find_reference_components(
        fingerprints, brute_force_near_pairs(fingerprints, 4)
    )
    for (doc_id, _), fingerprint in zip(ROWS, fingerprints):
        member_ids = {
            row[0]
            for row, candidate in zip(ROWS, fingerprints)
            if candidate in components[fingerprint]
        } - {None}
        yield doc_id, fingerprint, min(member_ids, default=None), components[
            fingerprint
        ]


def test_groups_match_brute_force(spark):
    result_df = find_near_duplicates(
        with_conflicting_columns(create_corpus_df(spark, ROWS))
    )
    assert_rows(result_df, [row[:3] for row in expected_groups()])


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    docs = with_conflicting_columns(create_corpus_df(spark, ROWS))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows(
        deduplicated_df.select("doc_id"),
        {row[3]: row[2:3] for row in expected_groups()}.values(),
    )


def test_handles_empty_input(spark):
    assert_rows(find_near_duplicates(create_corpus_df(spark, [])), [])

"""Check SimHash fingerprints, edges and connected components against an all-pairs reference."""

import random
from collections import Counter
from itertools import pairwise

import pytest

from propensa.llm import simhash
from propensa.llm.components import connected_components
from propensa.llm.simhash import (
    block_masks,
    drop_near_duplicates,
    cluster_fingerprints,
    near_duplicate_groups,
)
from propensa.runtime import create_local_df
from tests.llm import brute, made_up


def flip_random_bits(value, rng, n_bits):
    unsigned = value % 2**64 ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))
    return unsigned - (unsigned >> 63 << 64)


@pytest.fixture(scope="module")
def rows():
    originals = [made_up.generate_text(seed, 400) for seed in range(20, 30)]
    near_duplicates = [f"{text} extra{i}" for text in originals for i in range(3)]
    return made_up.make_edge_case_rows() + list(
        enumerate([*originals, *near_duplicates, originals[0].upper()], start=100)
    )


@pytest.fixture(scope="module")
def expected(rows):
    """Expected document ID, fingerprint, component ID, component size and component root for each row."""
    fingerprints = [brute.simhash(text) for _, text in rows]
    roots = [*map(brute.hamming_components(fingerprints).get, fingerprints)]

    def build_row(doc_id, fingerprint, root):
        member_ids = [
            other_id
            for (other_id, _), other_root in zip(rows, roots)
            if other_root == root
        ]
        return (
            doc_id,
            f"{fingerprint:016x}",
            min(set(member_ids) - {None}, default=None),
            len(member_ids),
            root,
        )

    return [
        build_row(doc_id, fingerprint, root)
        for (doc_id, _), fingerprint, root in zip(rows, fingerprints, roots)
    ]


def test_groups_match_all_pairs_reference(spark, rows, expected):
    groups_df = near_duplicate_groups(made_up.documents(spark, rows))
    assert Counter(map(tuple, groups_df.collect())) == Counter(
        row[:4] for row in expected
    )
    assert len({row[1] for row in expected}) > len({row[4] for row in expected})


def test_deduplication_keeps_one_row_per_group(spark, rows, expected):
    docs = made_up.documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        {row[4]: row[2] for row in expected}.values()
    )


@pytest.mark.parametrize("part_rows", [1000, 5], ids=["whole buckets", "tiles"])
def test_clustering_is_exact_at_hamming_distance_threshold(spark, part_rows):
    rng = random.Random(part_rows)
    centres = [flip_random_bits(0, rng, 32) for _ in range(150)]
    fingerprints = {
        *centres,
        *(
            flip_random_bits(centre, rng, n_bits)
            for centre in centres
            for n_bits in (4, 5)
        ),
    }
    fingerprints |= {
        flip_random_bits(centres[0], rng, rng.randint(1, 7)) for _ in range(600)
    }
    roots = cluster_fingerprints(
        create_local_df(spark, zip(fingerprints), "fingerprint long"),
        part_rows=part_rows,
    ).collect()
    assert sorted(roots) == sorted(
        pair
        for pair in brute.hamming_components(fingerprints).items()
        if pair[0] != pair[1]
    )


def test_dense_cluster_skips_redundant_tile_comparisons(spark, monkeypatch):
    row_counts, original_links = [], simhash._links
    monkeypatch.setattr(
        simhash,
        "_links",
        lambda tiles, limit: row_counts.append(tiles.count())
        or original_links(tiles, limit),
    )
    # These fingerprints differ only in the first block, so five of the fifteen masks put them all in one bucket.
    fingerprints = [
        sum((i >> bit & 1) << 6 * bit for bit in range(10)) for i in range(1024)
    ]
    roots_df = cluster_fingerprints(
        create_local_df(spark, zip(fingerprints), "fingerprint long"), part_rows=50
    )
    assert roots_df.groupBy("root").count().collect() == [(0, 1023)]
    assert row_counts == [15 * 1024, 0]


@pytest.mark.parametrize("n_fingerprints", [0, 10**9, 10**11])
def test_near_duplicate_fingerprints_share_bucket_at_any_corpus_size(n_fingerprints):
    masks = block_masks(n_fingerprints, 4)
    rng = random.Random(2)
    differences = [flip_random_bits(0, rng, 4) for _ in range(3000)]
    assert all(
        any(difference & mask == 0 for mask in masks) for difference in differences
    )
    assert n_fingerprints < 64 * min(2 ** (mask % 2**64).bit_count() for mask in masks)


def test_connected_components_on_path_and_star_graphs(spark):
    shuffled = random.Random(3).sample(range(100, 160), 60)
    edges = [
        *pairwise(range(40)),
        *pairwise(shuffled),
        *((999, leaf) for leaf in range(200, 400)),
        (-5, -5),
        (1, 0),
    ]
    roots = brute.components({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        create_local_df(spark, edges, "a long, b long")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_empty_input(spark):
    assert near_duplicate_groups(made_up.documents(spark, [])).collect() == []

"""Check repeated passage removal against brute-force window counts, and suffix sorting against ``sorted``."""

import random
from collections import Counter

import numpy as np
import pytest

from propensa.llm.repeated_passages import remove_repeats
from propensa.llm.suffix_sort import BASES, HashCollision, Suffixes, repeat_extents
from tests.llm import brute, made_up


def assert_removal_matches_reference(docs, rows, min_length, **options):
    actual = remove_repeats(docs, min_length, **options).collect()
    expected = brute.remove_repeated_spans([text for _, text in rows], min_length)
    assert Counter(
        (row.doc_id, tuple(map(tuple, row.removed)), bytes(row.kept_bytes))
        for row in actual
    ) == Counter(
        (doc_id, tuple(spans), kept_bytes)
        for (doc_id, _), (spans, kept_bytes) in zip(rows, expected)
    )
    assert any(spans and kept_bytes for spans, kept_bytes in expected)
    return actual


def test_edge_cases_and_passages_at_min_length_boundary(spark):
    long_bytes = made_up.make_edge_case_rows()[-1][1].encode()
    cross_chunk_text = long_bytes[65_300:66_200].decode(errors="ignore")
    rng = random.Random(1)
    at_min, below_min = (
        "".join(rng.choices("abcdefgh", k=length)) for length in (400, 399)
    )
    texts = [
        cross_chunk_text,
        f"1{at_min}2",
        f"3{at_min}4",
        f"5{below_min}6",
        f"7{below_min}8",
        "x" * 400,
        "y" * 401,
        "z" * 300_000,
    ]
    # A passage split across two consecutive documents must not count as a repeat.
    texts += [below_min[:200], f"{below_min[200:]}6"]
    rows = made_up.make_edge_case_rows() + list(enumerate(texts, start=100))
    docs = made_up.documents(spark, rows)
    actual = assert_removal_matches_reference(docs, rows, 400)
    assert (
        set(actual[0].asDict()) == {*docs.columns, "kept_text"}
        and actual[0]["_spans"] == "extra"
    )


@pytest.mark.parametrize(("min_length", "max_group"), [(13, 1000), (30, 1000), (30, 3)])
def test_mutated_copies_and_periodic_text(spark, min_length, max_group):
    rng = random.Random(min_length)
    base_text = "".join(rng.choices("abé", k=150)) + "ab" * 40 + "aab" * 20

    def generate_text():
        parts = (
            base_text[start : start + rng.randrange(70)]
            for start in rng.sample(range(len(base_text)), 3)
        )
        return rng.choice("abcdefg").join(parts)

    rows = [(doc_id, generate_text()) for doc_id in range(150)]
    assert_removal_matches_reference(
        made_up.documents(spark, rows), rows, min_length, max_group=max_group
    )


def test_splitting_multibyte_character_yields_valid_text(spark):
    rows = (
        remove_repeats(made_up.documents(spark, [(1, "<abcdé>"), (2, "[abcdè]")]), 5)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.kept_bytes, row.kept_text) for row in rows] == [
        (b"<\xa9>", "<�>"),
        (b"[\xa8]", "[�]"),
    ]


def test_empty_input(spark):
    assert remove_repeats(made_up.documents(spark, [])).collect() == []


@pytest.mark.parametrize("seed", range(5))
def test_mergesort_builds_suffix_array_per_group(seed):
    rng = np.random.default_rng(seed)
    data = rng.choice(np.array([0, 1, 255], np.uint8), 700, p=[0.8, 0.1, 0.1])
    starts = np.arange(700)
    groups = np.sort(rng.geometric(0.5, 700))
    order = Suffixes(data, starts, starts, 700 - starts, BASES[0]).sorted_within(groups)
    assert order.tolist() == sorted(
        starts, key=lambda start: (groups[start], data[start:].tobytes())
    )


def test_hash_collision_is_detected_and_retried_with_next_base():
    # With base 1 a hash is the sum of the bytes, so these two anagrams collide.
    segments = (
        np.frombuffer(b"abcdabdc", np.uint8),
        np.array([0, 4, 8]),
        np.array([0, 0]),
        np.array([7, 7]),
    )
    with pytest.raises(HashCollision):
        repeat_extents(*segments, min_length=2, bases=(1,))
    assert repeat_extents(*segments, min_length=2, bases=(1, *BASES)).tolist() == [
        [0, 0],
        [2, 2],
    ]

"""Tests for source weights and for Pfair scheduling against a sequential reference implementation."""

from collections import Counter
from fractions import Fraction

import pytest

from propensa.llm.mixing import OTHERS, balanced_weights, mix_sources, schedule_sources
from propensa.runtime import create_local_df
from tests.llm import brute, made_up

DOCS = f"{made_up.DOCS_SCHEMA}, source string"


def corpus(spark, sizes, create_df=made_up.documents):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return create_df(
        spark, [(doc_id, "text", source) for doc_id, source in enumerate(sources)], DOCS
    )


def collect_weights(weights_df):
    return dict(weights_df.select("source", "weight").collect())


def normalize_weights(weights):
    return {
        source: Fraction(weight, sum(weights.values()))
        for source, weight in weights.items()
    }


@pytest.mark.parametrize(
    "weights",
    [
        {"a": 50, "b": 30, None: 20},
        # With deadlines but no release times, the highest-weight source would run several blocks ahead.
        {"heavy": 9, **{f"light {n}": 1 for n in range(8)}},
    ],
    ids=["percentages", "one heavy"],
)
def test_every_prefix_is_within_one_block_of_target_shares(spark, weights):
    sizes = {source: 201 + 10 * i for i, source in enumerate(weights)}
    rows = schedule_sources(corpus(spark, sizes), weights, block_rows=2).collect()
    assert len({row.position for row in rows}) == sum(sizes.values())
    assert all(row.release <= row.slot < row.deadline for row in rows)

    expected_order = brute.edf_order(
        weights, {source: (size + 1) // 2 for source, size in sizes.items()}
    )
    assert {(row.slot, row.source) for row in rows if row.selected} == set(
        enumerate(expected_order)
    )
    n_scheduled = Counter()
    for length, source in enumerate(expected_order, start=1):
        n_scheduled[source] += 1
        assert all(
            abs(
                n_scheduled[name]
                - Fraction(length * weights[name], sum(weights.values()))
            )
            < 1
            for name in weights
        )


def test_mixture_follows_schedule_order_regardless_of_partitioning(spark):
    docs_df = corpus(spark, {"a": 40, "b": 9})
    weights = {"a": 2, "b": 1}
    selected = (
        schedule_sources(docs_df, weights)
        .filter("selected")
        .orderBy("position")
        .collect()
    )
    mixture_df = mix_sources(docs_df.repartition(5), weights)
    assert (
        mixture_df.columns == docs_df.columns and mixture_df.first().position == "extra"
    )
    assert [row.doc_id for row in mixture_df.collect()] == [
        row.doc_id for row in selected
    ]
    assert [row.doc_id for row in mix_sources(docs_df, weights, seed=1).collect()] != [
        row.doc_id for row in selected
    ]


def test_handles_edge_case_rows_and_zero_weight_sources(spark):
    rows = [
        (*row, [None, "a", "unweighted"][i % 3])
        for i, row in enumerate(made_up.make_edge_case_rows())
    ] * 2
    docs_df = made_up.documents(spark, rows, DOCS)
    schedule_df = schedule_sources(
        docs_df, {"a": 1, None: 1, "unweighted": 0}, block_rows=1
    )
    made_up.assert_only_adds_columns(
        schedule_df, docs_df, "weight block release deadline slot position selected"
    )
    actual = schedule_df.collect()
    assert Counter((row.doc_id, row.text, row.source) for row in actual) == Counter(
        rows
    )
    assert sorted(row.position for row in actual if row.selected) == list(range(20))
    assert {
        (row.weight, row.slot, row.selected)
        for row in actual
        if row.source == "unweighted"
    } == {(0, None, False)}


def test_missing_source_ends_mixture_and_empty_weights_select_no_rows(spark):
    docs_df = corpus(spark, {"a": 20}).select("source", "doc_id", "text")
    assert mix_sources(docs_df, {"a": 3, "b": 1}, block_rows=1).count() == 3
    assert mix_sources(docs_df, {}).count() == 0
    empty_df = corpus(spark, {})
    assert schedule_sources(empty_df, balanced_weights(empty_df, 0.8)).collect() == []


def test_balanced_weights_retain_small_sources_and_downsample_large_ones_evenly(spark):
    docs_df = corpus(spark, {"huge": 600, "large": 300, "small": 96, None: 4})
    weights_df = balanced_weights(docs_df, budget_share=0.5)
    assert normalize_weights(collect_weights(weights_df)) == normalize_weights(
        {"huge": 4000, "large": 4000, "small": 1920, None: 80}
    )
    source_counts = Counter(
        row.source for row in mix_sources(docs_df, weights_df).collect()
    )
    assert (source_counts["small"], source_counts[None]) == (
        96,
        4,
    ) and 200 <= source_counts["huge"] <= 208


def test_pools_unlisted_sources_and_excludes_zero_weight_sources(spark):
    docs_df = corpus(
        spark, {"a": 30, "banned": 5, None: 2, **{f"host {n}": 1 for n in range(8)}}
    )
    rows = (
        schedule_sources(docs_df, {"a": 3, "banned": 0, OTHERS: 1}, block_rows=1)
        .filter("selected")
        .collect()
    )
    expected_order = brute.edf_order({"a": 3, "others": 1}, {"a": 30, "others": 10})
    assert sorted(
        (row.slot, "a" if row.source == "a" else "others") for row in rows
    ) == list(enumerate(expected_order))
    assert len(rows) == 40 and "banned" not in {row.source for row in rows}


def test_thousands_of_tiny_sources_are_all_weighted_and_retained(spark):
    docs_df = corpus(spark, {"hot": 8_000, **{f"host {n}": 1 for n in range(12_000)}})
    weights_df = balanced_weights(docs_df, budget_share=0.8)
    assert collect_weights(weights_df) == {
        "hot": 1_000,
        **{f"host {n}": 1 for n in range(12_000)},
    }
    source_counts = Counter(
        row.source
        for row in mix_sources(docs_df, weights_df).select("source").collect()
    )
    assert source_counts.pop("hot") == 4_000 and len(source_counts) == 12_000


def test_rare_source_is_fully_retained(spark):
    docs_df = corpus(spark, {"web": 12_000, "books": 7_999, "rare": 1}, create_local_df)
    mixture_df = mix_sources(
        docs_df, balanced_weights(docs_df, 0.8, block_rows=1), block_rows=1
    )
    assert dict(mixture_df.groupBy("source").count().collect()) == {
        "web": 8_000,
        "books": 7_999,
        "rare": 1,
    }


def test_small_hosts_are_balanced_within_one_block_of_target_shares(spark):
    sizes = {f"host {n}": 18 if n % 2 else 2 for n in range(2_000)}
    docs_df = corpus(spark, sizes, create_local_df)
    rows = (
        schedule_sources(
            docs_df, balanced_weights(docs_df, 0.8, block_rows=2), block_rows=2
        )
        .filter("selected")
        .collect()
    )
    source_counts = Counter(row.source for row in rows)
    assert source_counts == {host: min(size, 14) for host, size in sizes.items()}
    assert sorted(row.position for row in rows) == list(range(16_000))
    for row in rows:
        share = Fraction(source_counts[row.source], 16_000)
        assert (
            abs(row.block - share * row.slot) < 1
            and abs(row.block + 1 - share * (row.slot + 1)) < 1
        )


def test_allocates_remainder_blocks_to_fill_budget(spark):
    docs_df = corpus(spark, dict.fromkeys("abcde", 8))
    assert collect_weights(balanced_weights(docs_df, 0.8)) == {
        "a": 2,
        "b": 2,
        "c": 2,
        "d": 1,
        "e": 1,
    }


@pytest.mark.parametrize(
    "parts", [[10_000, 1], [1, 1, 1, 6_007, 2, 13, 13, 2_999, 97, 700, 700, 5, 311]]
)
def test_schedule_matches_reference_for_fine_grained_weights(spark, parts):
    weights = {f"source {i:02}": weight for i, weight in enumerate(parts)}
    sizes = {source: weight + weight // 4 for source, weight in weights.items()}
    schedule_df = schedule_sources(
        corpus(spark, sizes, create_local_df), weights, block_rows=1
    ).filter("selected")
    assert sorted(schedule_df.select("slot", "source").collect()) == list(
        enumerate(brute.edf_order(weights, sizes))
    )


@pytest.mark.parametrize(
    "rows", [[("a", 0.5)], [("a", -1.0)], [("a", None)], [("a", 1.0), ("a", 1.0)]]
)
def test_rejects_invalid_weight_tables(spark, rows):
    with pytest.raises(ValueError, match="eights"):
        schedule_sources(
            corpus(spark, {}),
            made_up.documents(spark, rows, "source string, weight double"),
        )


@pytest.mark.parametrize("weights", [{"a": 0.5}, {"a": -1}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="eights"):
        schedule_sources(corpus(spark, {}), weights)

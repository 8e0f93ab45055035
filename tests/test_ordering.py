"""Tests for exact ranks and running totals across range partitions, and for rank-based quantile bands."""

import random
from collections import Counter
from itertools import accumulate

import pandas as pd
import pytest
from pyspark.sql.functions import desc, lit

from propensa import runtime
from propensa.functions.bands import GROUP_QUANTILES, quantile_band, execution_group
from propensa.operators.ordering import (
    RANGE_ID,
    Slices,
    partition_by_range,
    with_position,
    with_rank,
)
from propensa.runtime import create_local_df
from tests.support import brute


@pytest.fixture(scope="module")
def skewed():
    """Return ``(group, value, row_id)`` rows skewed toward a single group and value."""
    rng = random.Random(3)
    rows = [
        (rng.choice("aaaaaaab"), rng.choice([0, 0, 0, rng.randrange(-9, 9)]), row_id)
        for row_id in range(900)
    ]
    return [*rows, ("c", 1, 900)]


@pytest.fixture
def frame(spark, skewed):
    return create_local_df(spark, skewed, "group string, value int, row_id bigint")


def expected_ranks(rows):
    groups = brute.grouped(sorted(rows), lambda row: row[0]).values()
    return [
        (*row, rank, len(group))
        for group in groups
        for rank, row in enumerate(group, start=1)
    ]


@pytest.mark.parametrize("partitions", [1, 17])
def test_ranks_are_independent_of_input_partitioning(frame, skewed, partitions):
    ranked_df = with_rank(frame.repartition(partitions), ["group"], ["value", "row_id"])
    assert sorted(ranked_df.collect()) == expected_ranks(skewed)


def test_ranks_stay_exact_with_too_many_groups_to_broadcast(frame, skewed, monkeypatch):
    monkeypatch.setattr(runtime, "SMALL_TABLE_ROWS", 1)
    assert sorted(
        with_rank(frame, ["group"], ["value", "row_id"]).collect()
    ) == expected_ranks(skewed)


def test_skewed_key_is_spread_across_range_partitions(frame, skewed):
    sizes = Counter(
        row[RANGE_ID]
        for row in partition_by_range(frame, ["group", "value", "row_id"]).collect()
    )
    assert max(sizes.values()) < len(skewed) / 2


def test_positions_follow_partition_order(frame, skewed):
    actual = with_position(frame, [desc("value"), "row_id"]).collect()
    sorted_rows = sorted(skewed, key=lambda row: (-row[1], row[2]))
    assert actual == [
        (*row, position) for position, row in enumerate(sorted_rows, start=1)
    ]


def test_running_totals_accumulate_across_range_partitions(frame, skewed):
    expected = []
    for rows in brute.grouped(skewed, lambda row: row[0]).values():
        totals = list(accumulate(value for _, value, _ in rows))
        expected += [
            (*row, running_total, totals[-1])
            for row, running_total in zip(rows, totals)
        ]
    assert sorted(
        Slices.of(frame, ["group"], ["row_id"]).running_totals(["value"]).collect()
    ) == sorted(expected)


def test_running_totals_filter_selects_row_at_target_rank(frame, skewed):
    slices = Slices.of(frame.withColumn("n", lit(1)), ["group"], ["value", "row_id"])
    median_df = slices.running_totals(
        ["n"], where="n_total DIV 2 BETWEEN n_upto - n AND n_upto - 1"
    )
    assert sorted(median_df.drop("n").collect()) == [
        row for row in expected_ranks(skewed) if row[3] == row[4] // 2 + 1
    ]


def test_empty_input_returns_no_ranks_or_positions(frame):
    assert with_rank(frame.limit(0), ["group"], ["row_id"]).isEmpty()
    assert with_position(frame.limit(0), ["row_id"]).isEmpty()


def test_rank_bands_match_pandas_qcut(spark):
    ranks_df = spark.range(2, 200).selectExpr(
        "id AS size", "explode(sequence(1, id)) AS rank"
    )
    bands_df = ranks_df.select(
        "size", "rank", quantile_band("rank", "size"), execution_group("rank", "size")
    )
    for size, rows in brute.grouped(
        sorted(bands_df.collect()), lambda row: row[0]
    ).items():
        _, ranks, deciles, groups = map(list, zip(*rows))
        assert deciles == list(pd.qcut(ranks, 10, labels=False) + 1), size
        assert groups == list(
            10 - pd.qcut(ranks, [0, *GROUP_QUANTILES, 1], labels=False)
        ), size

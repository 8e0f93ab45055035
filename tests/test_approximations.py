"""Tests that approximate queries stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from propensa.operators.clients import estimate_distinct_clients, find_frequent_clients
from propensa.queries import delivery, monitoring, profiling
from propensa.queries import inputs_sql as sql
from propensa.queries.profiling_sql import PERIOD_CELLS
from propensa.runtime import create_local_df
from tests.support import brute
from tests.support.compare import assert_same_rows, fetch_rows

CLIENTS_SQL = f"SELECT period_no, {sql.text('key_value')} AS client FROM period_rows"


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def rank_error(sorted_values, value, target_rank):
    """Return the distance from ``target_rank`` to the 1-based rank range of ``value`` in ``sorted_values``."""
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    assert min_rank <= max_rank, f"{value} does not occur"
    return max(min_rank - target_rank, target_rank - max_rank, 0)


def test_approx_feature_quantiles(spark, data_dir):
    finite_sql = f"({PERIOD_CELLS}) WHERE isfinite(value)"
    exact = dict(
        fetch_rows(
            f"SELECT (period_no, feature), list_sort(list(value)) FROM {finite_sql} GROUP BY 1",
            data_dir,
        )
    )
    actual = brute.grouped(
        sorted(profiling.approx_feature_quantiles(spark, data_dir).collect()),
        lambda row: row[:2],
    )
    assert actual.keys() == exact.keys()
    for key, rows in actual.items():
        n, values = len(exact[key]), [row.quantile_value for row in rows]
        assert [(row.pct, row.n_values) for row in rows] == [
            (pct, n) for pct in (1, 10, 25, 50, 75, 90, 99)
        ]
        assert values == sorted(values)
        assert all(
            rank_error(exact[key], row.quantile_value, row.pct * n / 100)
            <= 0.005 * n + 1
            for row in rows
        )


def test_approx_client_reach(spark, data_dir):
    rows_by_period = brute.grouped(
        fetch_rows(CLIENTS_SQL, data_dir), lambda row: row[0]
    )
    seen_clients = set()
    actual = sorted(profiling.approx_client_reach(spark, data_dir).collect())
    assert [row[:2] for row in actual] == sorted(
        (period, len(rows)) for period, rows in rows_by_period.items()
    )
    for row in actual:
        clients = {client for _, client in rows_by_period[row.period_no]} - {None}
        seen_clients |= clients
        assert row.n_clients == pytest.approx(len(clients), rel=0.05)
        assert row.n_clients_to_date == pytest.approx(len(seen_clients), rel=0.05)


def test_distinct_client_count_is_zero_for_period_with_only_null_keys(spark):
    df = create_local_df(
        spark, [(1, None), (2, "a"), (3, None)], "period_no int, key_value string"
    )
    assert sorted(estimate_distinct_clients(df).collect()) == [
        (1, 1, 0, 0),
        (2, 1, 1, 1),
        (3, 1, 0, 1),
    ]


def test_approx_repeated_clients(spark, data_dir):
    counts_sql = f"""
        SELECT period_no, client, count(*), sum(count(*)) OVER (PARTITION BY period_no)
        FROM ({CLIENTS_SQL}) WHERE client IS NOT NULL GROUP BY period_no, client"""
    actual = {
        row[:2]: row
        for row in profiling.approx_repeated_clients(spark, data_dir).collect()
    }
    for period, client, n_rows, n in fetch_rows(counts_sql, data_dir):
        if row := actual.pop((period, client), None):
            assert (
                n_rows >= 0.001 * n
                and abs(row.n_rows - n_rows) <= 0.001 * n
                and row.n_period_rows == n
            )
        else:
            assert n_rows < 0.002 * n
    assert not actual


def test_finds_client_at_frequency_threshold_among_many_rare_clients(spark):
    key_expr = "CASE WHEN id % 500 = 0 THEN 'at the share' WHEN id % 1100 = 1 THEN 'rarer' ELSE string(id) END"
    (actual,) = find_frequent_clients(
        spark.range(500_000).selectExpr("1 AS period_no", f"{key_expr} AS key_value")
    ).collect()
    assert actual == (1, "at the share", pytest.approx(1000, abs=500), 500_000)


def test_approx_execution_groups(spark, data_dir):
    actual = delivery.approx_execution_groups(spark, data_dir).collect()
    exact = fetch_rows(
        f"WITH {sql.SCORED_GROUP_CTES} SELECT row_id, period_no, tlv FROM grouped",
        data_dir,
    )
    assert_same_rows([row[:3] for row in actual], exact)
    assert all(
        (row.puntuacion_tlv is None) == (row.grupo_ejec_tlv is None) for row in actual
    )
    for rows in brute.grouped(
        (row for row in actual if row.grupo_ejec_tlv), lambda row: row.period_no
    ).values():
        values, groups = zip(*sorted(row[2:] for row in rows))
        n, tolerance = len(rows), int(0.002 * len(rows) + 1)
        assert list(groups) == sorted(groups, reverse=True)
        for value, group in set(zip(values, groups)):
            allowed_ranks = range(1, n + 1)[
                max(bisect_left(values, value) - tolerance, 0) : bisect_right(
                    values, value
                )
                + tolerance
            ]
            assert any(
                brute.execution_group(rank, n) == group for rank in allowed_ranks
            )


def test_approx_psi_bins(spark, data_dir):
    ((baseline,),) = fetch_rows(
        f"WITH {sql.TRAIN_BASELINE_CTE} SELECT list_sort(list(value)) FROM baseline",
        data_dir,
    )
    scores_sql = f"WITH {sql.SCORED_CTE}, {sql.PERIOD_VALUES_CTE} SELECT batch, list(value) FROM actual GROUP BY 1"
    scores = dict(fetch_rows(scores_sql, data_dir))
    actual = brute.grouped(
        sorted(monitoring.approx_psi_bins(spark, data_dir).collect()),
        lambda row: row.period_no,
    )
    assert actual.keys() == scores.keys()
    n = len(baseline)
    for period, bins in actual.items():
        edges = [bins[0].lower_edge, *(row.upper_edge for row in bins)]
        assert (edges[0], edges[-1]) == (baseline[0], baseline[-1])
        assert all(
            min(rank_error(baseline, edge, k * n / 10) for edge in edges)
            <= 0.001 * n + 1
            for k in range(11)
        )
        histograms = [
            np.histogram(sample, edges)[0] for sample in (baseline, scores[period])
        ]
        assert [(row.n_baseline, row.n_period) for row in bins] == list(
            zip(*histograms)
        )
        baseline_dist, period_dist = (
            np.maximum(counts / max(counts.sum(), 1), 1e-6) for counts in histograms
        )
        assert bins[0].psi_score == pytest.approx(
            np.dot(period_dist - baseline_dist, np.log(period_dist / baseline_dist))
        )


def test_approx_auc(spark, data_dir):
    exact = fetch_rows(
        f"WITH {sql.SCORED_CTE} SELECT period_no, n_positive, auc FROM ({sql.auc_by('period_no')})",
        data_dir,
    )
    actual = sorted(monitoring.approx_auc(spark, data_dir).collect())
    for row, (period, n_positive, auc) in zip(actual, sorted(exact), strict=True):
        assert (row.period_no, row.n_positive, row.auc) == (
            period,
            n_positive,
            pytest.approx(auc, abs=0.002),
        )
        assert auc is None or row.auc_low <= auc <= row.auc_high <= row.auc_low + 0.004

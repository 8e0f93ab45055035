"""Detect redundant features using pairwise Spearman correlation.

Each feature's distinct values are ranked once, across range partitions. Each row's ranks are collected
into a vector, and every task reduces its vectors to a small Gram matrix, so rows are never exploded into pairs.
"""

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
)

from propensa.functions.cells import as_number
from propensa.functions.sql import array_of
from propensa.operators.cleaning import ensure_string_columns
from propensa.operators.ordering import Slices
from propensa.operators.skew import salted_join
from propensa.runtime import (
    collect_small,
    create_local_df,
    materialize,
    register_pickle_by_value,
)
from propensa.schema import FEATURES, MISSING_SENTINEL

_SORTED_FEATURES = sorted(FEATURES)
_PRODUCTS_SCHEMA = "cell long, rank double, imputed double"

register_pickle_by_value(__name__)


def compute_rank_correlations(df: DataFrame) -> DataFrame:
    """Compute each feature pair's Spearman correlation and the number of rows where both are imputed.

    Values are imputed and cast like model inputs, and ties get their average rank. The correlation is
    null for a feature with fewer than two distinct values.
    """
    unpivoted_df = ensure_string_columns(df, _SORTED_FEATURES).select(
        "row_id", posexplode(array_of(_SORTED_FEATURES)).alias("feature_no", "cell")
    )
    parsed_df = unpivoted_df.withColumn("number", as_number("cell"))
    value = coalesce("number", lit(MISSING_SENTINEL)).cast("float").alias("value")
    values_df = materialize(
        parsed_df.select(
            "row_id", "feature_no", value, isnull("number").alias("imputed")
        )
    )

    keys = ["feature_no", "value"]
    cumulative_counts_df = Slices.of(
        values_df.groupBy(*keys).agg(count("*").alias("n")), keys[:1], keys[1:]
    ).running_totals(["n"])
    # Centre each value's average rank on the overall mean rank, and scale it to between -1 and 1.
    centred_ranks_df = cumulative_counts_df.selectExpr(
        *keys, "(2 * n_upto - n - n_total) / n_total AS rank"
    )
    entries = sort_array(collect_list(struct("feature_no", "rank", "imputed"))).alias(
        "entries"
    )
    vectors_df = (
        salted_join(values_df, centred_ranks_df, keys, "row_id")
        .repartition("row_id")
        .groupBy("row_id")
        .agg(entries)
    )

    partial_sums_df = vectors_df.select("entries.rank", "entries.imputed").mapInArrow(
        _sum_pairwise_products, _PRODUCTS_SCHEMA
    )
    totals = np.zeros((2, len(_SORTED_FEATURES) ** 2))
    for flat_index, *sums in collect_small(
        partial_sums_df.groupBy("cell").sum("rank", "imputed")
    ):
        totals[:, flat_index] = sums
    rank_products, imputed_counts = totals.reshape(
        2, len(_SORTED_FEATURES), len(_SORTED_FEATURES)
    ).tolist()

    def build_pair_row(a: int, b: int) -> tuple:
        denominator = math.sqrt(rank_products[a][a] * rank_products[b][b])
        return (
            _SORTED_FEATURES[a],
            _SORTED_FEATURES[b],
            rank_products[a][b] / denominator if denominator else None,
            int(imputed_counts[a][b]),
        )

    pair_rows = (
        build_pair_row(*indices)
        for indices in combinations(range(len(_SORTED_FEATURES)), 2)
    )
    schema = "feature_a string, feature_b string, rank_correlation double, n_both_imputed bigint"
    return create_local_df(df.sparkSession, pair_rows, schema)


def _sum_pairwise_products(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Accumulate one partition's flattened Gram matrices for the ``rank`` and ``imputed`` vectors."""
    sums = {name: np.zeros(len(_SORTED_FEATURES) ** 2) for name in ("rank", "imputed")}
    for batch in batches:
        for name, total in sums.items():
            vectors = (
                batch[name]
                .flatten()
                .cast(pa.float64())
                .to_numpy()
                .reshape(-1, len(_SORTED_FEATURES))
            )
            total += (vectors.T @ vectors).ravel()
    yield pa.record_batch({"cell": np.arange(len(_SORTED_FEATURES) ** 2), **sums})

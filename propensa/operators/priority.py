"""Derive contact priority from scores: value score (TLV), execution groups and client deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    bitwise_not,
    col,
    count,
    desc_nulls_last,
    expr,
    max_by,
    percentile_approx,
    struct,
    when,
)

from propensa.functions import value
from propensa.functions.bands import GROUP_QUANTILES, execution_group
from propensa.functions.cells import as_number
from propensa.operators.ordering import with_rank
from propensa.runtime import lookup, materialize
from propensa.schema import GROUP, TLV

# Approximate cut-offs have a relative rank error of at most 1 / CUTOFF_ACCURACY.
CUTOFF_ACCURACY = 5_000


def with_tlv_factors(post_df: DataFrame) -> DataFrame:
    """Add the freshness weight, and parse contact probability and amount into numeric TLV factors.

    Apply this before joining scores, so that values are parsed once and only numbers are shuffled.
    """
    return post_df.withColumns(
        {
            "prob_value_contact": as_number(
                "prob_value_contact", value.DEFAULT_CONTACT
            ),
            "monto": as_number("monto", value.DEFAULT_AMOUNT),
            "prob_frescura": value.freshness_weight("grp_campecs06m"),
        }
    )


def with_tlv(
    scored_df: DataFrame, score_column: str = "score", output_column: str = TLV
) -> DataFrame:
    """Add the TLV computed from ``score_column``. Requires the columns from ``with_tlv_factors``."""
    return scored_df.withColumn(
        output_column,
        value.value_score(score_column, "prob_value_contact", "monto", "prob_frescura"),
    )


def with_execution_groups(
    tlv_df: DataFrame,
    group_keys: Sequence[str] = ("period_no",),
    tie_breaker: str = "row_id",
) -> DataFrame:
    """Assign execution groups by exact TLV rank within ``group_keys``; a null TLV gives a null group."""
    flagged_df = tlv_df.withColumn("has_tlv", col(TLV).isNotNull())
    ranked_df = with_rank(flagged_df, [*group_keys, "has_tlv"], [TLV, tie_breaker])
    group = when(col("has_tlv"), execution_group("rank", "group_size"))
    return ranked_df.select(*tlv_df.columns, group.alias(GROUP))


def with_approx_execution_groups(tlv_df: DataFrame) -> DataFrame:
    """Assign execution groups from approximate TLV cut-offs, without sorting. Equal TLVs share a group.

    Each row gets the group of the first rank above the highest cut-off it exceeds, so a very small
    period only uses groups that exact ranking would also produce.
    """
    materialized_df = materialize(tlv_df)
    approx_cutoffs = percentile_approx(
        TLV, list(GROUP_QUANTILES), CUTOFF_ACCURACY
    ).alias("cutoffs")
    cutoffs_df = lookup(
        materialized_df.groupBy("period_no").agg(approx_cutoffs, count(TLV).alias("n"))
    )
    when_clauses = [
        f"WHEN {TLV} > cutoffs[{index}] THEN {quantile}"
        for index, quantile in enumerate(GROUP_QUANTILES)
    ]
    rank = expr(
        f"1 + ceil(n * CASE {' '.join(reversed(when_clauses))} WHEN {TLV} IS NOT NULL THEN 0D END)"
    )
    ranked_df = materialized_df.join(cutoffs_df, "period_no").withColumn("rank", rank)
    return ranked_df.select(*tlv_df.columns, execution_group("rank", "n").alias(GROUP))


def priority_order() -> list[Column]:
    """Return the sort order for contact priority: TLV descending with nulls last, then row id ascending."""
    return [desc_nulls_last(TLV), asc("row_id")]


def top_priority_row(columns: Sequence[str]) -> Column:
    """Return an aggregate that selects ``columns`` from the group's highest-priority row, as a struct."""
    return max_by(struct(*columns), struct(TLV, bitwise_not("row_id")))


def deduplicate_clients(tlv_df: DataFrame) -> DataFrame:
    """Keep the highest-priority row per period and ``key_value``; null keys count as one client.

    Partial aggregation runs before the shuffle, so a hot key such as a placeholder document ID
    shuffles only one row per task.
    """
    keys = ["period_no", "key_value"]
    value_columns = [name for name in tlv_df.columns if name not in keys]
    return (
        tlv_df.groupBy(*keys)
        .agg(top_priority_row(value_columns).alias("best"))
        .select(*keys, "best.*")
    )

"""Execution group diagnostics: conversion, use of default values and stability.

Rows with a null TLV, where included, are reported as group 0.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide, when

from propensa.functions.cells import as_number
from propensa.functions.value import OTHER_SEGMENT, freshness_segment
from propensa.operators.priority import (
    with_tlv_factors,
    with_execution_groups,
    with_tlv,
)
from propensa.operators.scores import join_scores, join_delivered_and_latest_scores
from propensa.schema import GROUP, TLV


def compute_conversion_metrics(grouped_df: DataFrame) -> DataFrame:
    """Compute positives, conversion rate, lift and amount sold per execution group, from labelled rows."""
    labelled_df = grouped_df.filter(col(GROUP).isNotNull() & col("label").isNotNull())
    totals_df = labelled_df.groupBy("period_no", col(GROUP).alias("grupo_ejec")).agg(
        count("*").alias("n_labelled"),
        F.sum("label").alias("n_positive"),
        F.sum(when(col("label") == 1, col("monto")).otherwise(0.0)).alias("monto_sold"),
    )
    period_window = Window.partitionBy("period_no")
    group_rate = col("n_positive") / col("n_labelled")
    period_rate = F.sum("n_positive").over(period_window) / F.sum("n_labelled").over(
        period_window
    )
    return totals_df.select(
        "period_no",
        "grupo_ejec",
        "n_labelled",
        "n_positive",
        group_rate.alias("positive_rate"),
        try_divide(group_rate, period_rate).alias("lift"),
        "monto_sold",
    )


def count_default_usage(post_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Count the rows whose TLV uses a default factor, and those with zero TLV, per period and group."""
    default_flags = {
        "n_default_contact": as_number("prob_value_contact").isNull(),
        "n_default_monto": as_number("monto").isNull(),
        "n_default_freshness": freshness_segment("grp_campecs06m") == OTHER_SEGMENT,
    }
    tlv_df = with_tlv(
        join_scores(with_tlv_factors(post_df.withColumns(default_flags)), scores_df)
    )
    grouped_df = with_execution_groups(
        tlv_df.select("row_id", "period_no", TLV, *default_flags)
    )
    return grouped_df.groupBy(
        "period_no", coalesce(GROUP, lit(0)).alias("grupo_ejec")
    ).agg(
        count("*").alias("n_rows"),
        *(count_if(name).alias(name) for name in default_flags),
        count_if(col(TLV) == 0).alias("n_zero_tlv"),
    )


def count_group_reassignments(
    post_df: DataFrame, delivered_df: DataFrame, updates_df: DataFrame
) -> DataFrame:
    """Count each period's rows by their group under the delivered score and under the latest score."""
    scored_df = with_tlv_factors(post_df).join(
        join_delivered_and_latest_scores(delivered_df, updates_df), "row_id", "left"
    )
    tlv_df = with_tlv(with_tlv(scored_df), "new_score", "new_tlv").select(
        "row_id", "period_no", TLV, "new_tlv"
    )
    old_groups_df = with_execution_groups(tlv_df).selectExpr(
        "row_id", "period_no", f"{GROUP} AS old_group", f"new_tlv AS {TLV}"
    )
    transitions_df = (
        with_execution_groups(old_groups_df)
        .selectExpr("period_no", "old_group", f"{GROUP} AS new_group")
        .fillna(0)
    )
    return transitions_df.groupBy(*transitions_df.columns).agg(
        count("*").alias("n_rows")
    )

"""ROC analysis of rows with a non-null ``score`` and a 0/1 ``label``.

AUC is the fraction of (positive, negative) pairs in which the positive scores higher, with ties
counting half. Pairs are never materialized: rows are counted per distinct score, and the counts are
combined in score order. Pair counts overflow 64 bits at a few billion rows, so they use decimals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    floor,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from propensa.operators.ordering import (
    RANGE_ID,
    Slices,
    bucket_by_quantile,
    cumulative_window,
)
from propensa.runtime import collect_small, create_local_df, lookup, materialize

# Number of equal-width score bins for the AUC estimate, and the maximum gap between its bounds.
ESTIMATE_BINS = 4096
ESTIMATE_MAX_WIDTH = 0.004


def pair_counts(labelled_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute ``n_positive``, ``n_negative``, ``n_distinct`` scores and concordance ``points`` per group.

    A concordant pair counts as two points and a tied pair as one, out of a total of ``max_points``.
    """
    counts_df = _label_counts(labelled_df, [*group_keys, "score"])
    bucketed_df = bucket_by_quantile(counts_df, "score").withColumn(
        "points", _pair_count("n_positive", "n_negative")
    )
    ranges_df = _merge_score_ranges(
        bucketed_df, [*group_keys, RANGE_ID], "score", count("*").alias("n_distinct")
    )
    totals_df = _merge_score_ranges(
        ranges_df, group_keys, RANGE_ID, F.sum("n_distinct").alias("n_distinct")
    )
    return totals_df.withColumn(
        "max_points", 2 * _pair_count("n_positive", "n_negative")
    )


def auc_from_points(points: Column) -> Column:
    """Divide ``points`` by ``max_points``, returning null for a group that lacks either class."""
    return try_divide(points.cast("double"), col("max_points").cast("double"))


def exact_auc(labelled_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute ``n_positive``, ``n_negative`` and ``auc`` per group; ``auc`` is null if either class is absent."""
    auc = auc_from_points(col("points")).alias("auc")
    return pair_counts(labelled_df, group_keys).select(
        *group_keys, "n_positive", "n_negative", auc
    )


def decay_percent(auc_train: float | None, auc: float | None) -> float | None:
    """Return the percentage drop from the training AUC, or None if that AUC is 0 or either is missing."""
    return (
        100 * (auc_train - auc) / auc_train if auc_train and auc is not None else None
    )


def decay_table(labelled_df: DataFrame) -> DataFrame:
    """Compute the AUC of each ``data_set`` and its decay relative to the ``train`` set."""
    auc_rows = collect_small(exact_auc(labelled_df, ["data_set"]))
    auc_train = next((row.auc for row in auc_rows if row.data_set == "train"), None)
    rows = [
        (name, n_positive + n_negative, n_positive, auc, decay_percent(auc_train, auc))
        for name, n_positive, n_negative, auc in auc_rows
    ]
    schema = "data_set string, n_rows bigint, n_positive bigint, auc double, decay_percent double"
    return create_local_df(labelled_df.sparkSession, rows, schema)


def estimated_auc(
    labelled_df: DataFrame, max_width: float = ESTIMATE_MAX_WIDTH
) -> DataFrame:
    """Estimate each period's AUC with bounds ``auc_low`` and ``auc_high``, using a histogram instead of a sort.

    Pair order is unknown only within bins that have multiple distinct scores. If skewed scores push the
    bounds at least ``max_width`` apart, only the dense bins are computed exactly. Every other mixed bin
    holds less than that fraction of the negatives, so the remaining uncertainty is below ``max_width``.
    """
    keys = ["period_no", "bin"]
    binned_df = labelled_df.withColumn("bin", floor(col("score") * ESTIMATE_BINS))
    counts_df = _label_counts(
        binned_df, keys, (F.min("score") < F.max("score")).alias("is_mixed")
    )
    hist_df = materialize(
        counts_df.withColumn("points", _pair_count("n_positive", "n_negative"))
    )
    estimates_df = materialize(_auc_bounds(hist_df))
    if estimates_df.filter(col("auc_high") - col("auc_low") >= max_width).isEmpty():
        return estimates_df

    share = try_divide(
        "n_negative", F.sum("n_negative").over(Window.partitionBy("period_no"))
    )
    dense_bins_df = lookup(
        hist_df.withColumn("share", share)
        .filter(f"is_mixed AND share >= {max_width}")
        .select(*keys)
    )
    exact_df = pair_counts(binned_df.join(dense_bins_df, keys), keys).withColumn(
        "is_mixed", lit(False)
    )
    return _auc_bounds(
        hist_df.join(dense_bins_df, keys, "left_anti").unionByName(
            exact_df.select(*hist_df.columns)
        )
    )


def roc_points(labelled_df: DataFrame) -> DataFrame:
    """Return one ROC point per period and distinct score; ``is_best`` marks the maximum ``tpr - fpr`` (Youden's J)."""
    counts_df = _label_counts(labelled_df, ["period_no", "score"])
    totals_df = Slices.of(counts_df, ["period_no"], [desc("score")]).running_totals(
        ["n_positive", "n_negative"]
    )
    roc_df = materialize(
        totals_df.filter("n_positive_total > 0 AND n_negative_total > 0")
    )
    scaled_j = _pair_count("n_positive_upto", "n_negative_total") - _pair_count(
        "n_negative_upto", "n_positive_total"
    )
    best_cutoff_df = roc_df.groupBy("period_no").agg(
        max_by("score", struct(scaled_j, "score")).alias("best")
    )
    return roc_df.join(lookup(best_cutoff_df), "period_no").select(
        "period_no",
        col("score").alias("cutoff"),
        col("n_positive_upto").alias("true_positives"),
        col("n_negative_upto").alias("false_positives"),
        (col("n_positive_upto") / col("n_positive_total")).alias("tpr"),
        (col("n_negative_upto") / col("n_negative_total")).alias("fpr"),
        (col("score") == col("best")).alias("is_best"),
    )


def _auc_bounds(hist_df: DataFrame) -> DataFrame:
    """Compute each period's AUC and its bounds by treating pairs in mixed bins as tied, discordant or concordant."""
    uncertainty = F.sum(when(col("is_mixed"), col("points")).otherwise(0)).alias(
        "doubt"
    )
    totals_df = _merge_score_ranges(hist_df, ["period_no"], "bin", uncertainty)
    return totals_df.withColumn(
        "max_points", 2 * _pair_count("n_positive", "n_negative")
    ).select(
        "period_no",
        "n_positive",
        "n_negative",
        auc_from_points(col("points")).alias("auc"),
        auc_from_points(col("points") - col("doubt")).alias("auc_low"),
        auc_from_points(col("points") + col("doubt")).alias("auc_high"),
    )


def _label_counts(
    labelled_df: DataFrame, group_keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    label = col("label")
    return labelled_df.groupBy(*group_keys).agg(
        F.sum(label).alias("n_positive"),
        F.sum(1 - label).alias("n_negative"),
        *extra_aggs,
    )


def _pair_count(left: str, right: str) -> Column:
    return expr(f"CAST({left} AS DECIMAL(17, 0)) * CAST({right} AS DECIMAL(17, 0))")


def _merge_score_ranges(
    ranges_df: DataFrame, group_keys: Sequence[str], sort_key: str, *extra_aggs: Column
) -> DataFrame:
    """Merge consecutive score ranges, counting a range's positives as concordant with all negatives in lower ranges."""
    negatives_below = F.sum("n_negative").over(
        cumulative_window(group_keys, [sort_key])
    ) - col("n_negative")
    return (
        ranges_df.withColumn("below", negatives_below)
        .groupBy(*group_keys)
        .agg(
            F.sum("n_positive").alias("n_positive"),
            F.sum("n_negative").alias("n_negative"),
            F.sum(col("points") + 2 * _pair_count("n_positive", "below")).alias(
                "points"
            ),
            *extra_aggs,
        )
    )

"""Profile raw extracts: data quality, feature drift and predictive power."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    lit,
    min_by,
    posexplode,
    row_number,
    struct,
    when,
)

from propensa.functions import cells
from propensa.functions.sql import array_of, string_array_literal
from propensa.operators.auc import pair_counts, auc_from_points
from propensa.operators.cleaning import ensure_string_columns
from propensa.operators.drift import Baseline, psi_flag
from propensa.runtime import collect_small, create_local_df, run_concurrently, union_all
from propensa.schema import FEATURES, LENDER, MISSING_LENDER, TARGET

QUANTILE_PERCENTS = (1, 10, 25, 50, 75, 90, 99)

# A KLL sketch of this size has a rank error of about 0.07% and uses about 100 kB.
QUANTILE_SKETCH_SIZE = 4096


def profile_features(df: DataFrame) -> DataFrame:
    """Count missing, unparseable and numeric values per period and feature, with the finite min and max."""
    parsed_df = _unpivot_features(df, ["period_no"]).withColumn(
        "number", cells.as_number("cell")
    )
    number = col("number")
    finite_value = when(cells.is_finite("number"), number)
    n_missing = count_if(number.isNull() & cells.is_missing("cell"))
    profile_df = parsed_df.groupBy("period_no", "feature_no").agg(
        n_missing.alias("n_missing"),
        (count("*") - n_missing - count(number)).alias("n_junk"),
        count(number).alias("n_number"),
        (count(number) - count(finite_value)).alias("n_infinite"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
    )
    return profile_df.select("period_no", _feature_name(), *profile_df.columns[2:])


def count_lenders(df: DataFrame) -> DataFrame:
    """Count rows per period and raw lender value, and add the lender's category and flags."""
    lender = coalesce(cells.as_text(LENDER), lit(MISSING_LENDER)).alias("lender")
    counts_df = (
        ensure_string_columns(df, [LENDER])
        .groupBy("period_no", lender)
        .agg(count("*").alias("n_rows"))
    )
    category = cells.lender_category("lender").alias("category")
    return counts_df.select(
        "period_no", "lender", category, *cells.lender_flags("lender"), "n_rows"
    )


def compute_class_balance(df: DataFrame) -> DataFrame:
    """Compute the positive, negative and unlabelled row counts and the positive rate per period."""
    labels_df = ensure_string_columns(df, [TARGET]).select(
        "period_no", cells.as_label(TARGET).alias("label")
    )
    label = col("label")
    return labels_df.groupBy("period_no").agg(
        count("*").alias("n_rows"),
        count_if(label == 1).alias("n_positive"),
        count_if(label == 0).alias("n_negative"),
        count_if(label.isNull()).alias("n_unlabelled"),
        avg(label).alias("positive_rate"),
    )


def audit_partition_months(df: DataFrame) -> DataFrame:
    """Find each period's ``usual_month`` in ``partition``, and count other, malformed and missing values.

    Months use the ``yyyyMM`` format. ``usual_month`` is the most frequent, with ties going to the earliest.
    """
    partition_value = cells.as_text("partition")
    month = when(
        partition_value.rlike(r"\A[0-9]{4}(0[1-9]|1[0-2])\z"), partition_value
    ).alias("month")
    month_counts_df = (
        ensure_string_columns(df, ["partition"])
        .groupBy("period_no", month)
        .agg(count("*").alias("n"), count(partition_value).alias("n_filled"))
    )
    n_valid = when(col("month").isNotNull(), col("n")).otherwise(0)
    return month_counts_df.groupBy("period_no").agg(
        min_by("month", struct(-n_valid, "month")).alias("usual_month"),
        F.sum("n").alias("n_rows"),
        (F.sum(n_valid) - F.max(n_valid)).alias("n_other_month"),
        (F.sum("n_filled") - F.sum(n_valid)).alias("n_malformed"),
        (F.sum("n") - F.sum("n_filled")).alias("n_missing"),
    )


def estimate_quantiles(
    df: DataFrame, percents: Sequence[int] = QUANTILE_PERCENTS
) -> DataFrame:
    """Estimate the quantiles of each feature's finite values per period, using KLL sketches.

    All features are sketched in one aggregation by period: grouping by feature as well would make
    Spark fall back from hash aggregation and sort every value.
    """
    numeric_columns = (cells.as_number(name).alias(name) for name in FEATURES)
    finite_columns = (
        when(cells.is_finite(name), col(name)).alias(name) for name in FEATURES
    )
    values_df = (
        ensure_string_columns(df, FEATURES)
        .select("period_no", *numeric_columns)
        .select("period_no", *finite_columns)
    )
    sketches_sql = ", ".join(
        f"struct('{name}' AS feature, count({name}) AS n_values,"
        f" kll_sketch_agg_double({name}, {QUANTILE_SKETCH_SIZE}) AS sketch)"
        for name in FEATURES
    )
    sketches_df = values_df.groupBy("period_no").agg(
        expr(f"array({sketches_sql}) AS features")
    )
    features_df = sketches_df.selectExpr("period_no", "inline(features)").filter(
        "n_values > 0"
    )
    quantiles_sql = ", ".join(
        f"struct({percent} AS pct, kll_sketch_get_quantile_double(sketch, {percent / 100!r}D) AS quantile_value)"
        for percent in percents
    )
    quantiles_df = features_df.selectExpr("*", f"inline(array({quantiles_sql}))")
    return quantiles_df.select(
        "period_no", "feature", "pct", "n_values", "quantile_value"
    )


def compute_feature_drift(training_df: DataFrame, periods_df: DataFrame) -> DataFrame:
    """Compute the PSI against training data and both missing-value rates, per period and feature."""
    spark = training_df.sparkSession
    baseline, n_training, period_sizes = run_concurrently(
        spark,
        lambda: Baseline.exact(_unpivot_finite_values(training_df), ["feature_no"]),
        training_df.count,
        lambda: collect_small(periods_df.groupBy("period_no").count()),
    )

    def compare_to_baseline(keys: set[tuple[int]]) -> DataFrame:
        values_df = _unpivot_finite_values(
            periods_df,
            ["period_no"],
            [FEATURES[feature_no] for (feature_no,) in sorted(keys)],
        )
        return baseline.only(keys).compare(values_df, ["period_no"])

    # Features with a flat baseline need an extra pass to find each period's range; the others are read once.
    all_keys = [(feature_no,) for feature_no in range(len(FEATURES))]
    psi_df = union_all(
        compare_to_baseline(keys)
        for keys in (baseline.flat_keys, set(all_keys) - baseline.flat_keys)
        if keys
    )
    missing_rates = [
        (n_training - baseline.sizes.get(key, 0)) / n_training if n_training else None
        for key in all_keys
    ]
    period_features_df = create_local_df(
        spark,
        [
            (*period, *feature)
            for period in period_sizes
            for feature in enumerate(missing_rates)
        ],
        "period_no int, n_rows bigint, feature_no int, baseline_gap_rate double",
    )
    return period_features_df.join(psi_df, ["period_no", "feature_no"], "left").select(
        "period_no",
        _feature_name(),
        "psi",
        psi_flag(col("psi")).alias("psi_flag"),
        "baseline_gap_rate",
        expr("(n_rows - coalesce(n_actual, 0)) / n_rows AS period_gap_rate"),
    )


def rank_features_by_auc(df: DataFrame) -> DataFrame:
    """Rank features by univariate AUC regardless of direction, using ``max(AUC, 1 - AUC)``."""
    labelled_df = df.withColumn("label", cells.as_label(TARGET)).filter(
        "label IS NOT NULL"
    )
    values_df = _unpivot_features(labelled_df, ["label"]).withColumn(
        "score", cells.as_feature("cell")
    )
    pair_counts_df = pair_counts(values_df, ["feature_no"])
    features_df = create_local_df(
        df.sparkSession, enumerate(FEATURES), "feature_no int, feature string"
    )
    points = col("points")
    best_direction_points = greatest(points, col("max_points") - points)
    # The unpartitioned window only processes one row per feature.
    strength_window = Window.orderBy(best_direction_points.desc_nulls_last(), "feature")
    return features_df.join(pair_counts_df, "feature_no", "left").select(
        "feature",
        auc_from_points(points).alias("auc"),
        auc_from_points(best_direction_points).alias("strength"),
        coalesce("n_distinct", lit(0)).alias("n_distinct"),
        row_number().over(strength_window).alias("feature_rank"),
    )


def _unpivot_features(
    df: DataFrame, keep: Sequence[str], features: Sequence[str] = FEATURES
) -> DataFrame:
    """Unpivot features into rows of ``feature_no`` (the index in ``FEATURES``) and ``cell`` (the raw value)."""
    exploded_df = ensure_string_columns(df, features).select(
        *keep, posexplode(array_of(features)).alias("place", "cell")
    )
    feature_indices = ", ".join(str(FEATURES.index(name)) for name in features)
    return exploded_df.withColumn(
        "feature_no", expr(f"array({feature_indices})[place]")
    ).drop("place")


def _feature_name() -> Column:
    return get(string_array_literal(FEATURES), "feature_no").alias("feature")


def _unpivot_finite_values(
    df: DataFrame, keep: Sequence[str] = (), features: Sequence[str] = FEATURES
) -> DataFrame:
    # The generator blocks predicate pushdown; pushed below a plain projection, the filter would re-parse each value.
    value = explode(array(cells.as_number("cell"))).alias("value")
    return (
        _unpivot_features(df, keep, features)
        .select(*keep, "feature_no", value)
        .filter(cells.is_finite("value"))
    )

"""Ranking evaluation metrics by decile, score threshold and call depth.

Metrics expect rows with a ``period_no``, a non-null ``score`` and a 0/1 ``label`` (1 for a buyer).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    lit,
    try_divide,
)

from propensa.functions.bands import DECILES, quantile_band
from propensa.operators.ordering import cumulative_window, with_rank
from propensa.schema import TLV

# The minimum score at which a client is predicted to buy.
CLASS_THRESHOLD = 0.5

THRESHOLD_PERCENTS = tuple(range(5, 100, 5))
DEPTH_PERCENTS = tuple(range(10, 101, 10))

CONFUSION_COLUMNS = (
    "true_positives",
    "false_positives",
    "false_negatives",
    "true_negatives",
)


def filter_scored_and_labelled(scored_df: DataFrame) -> DataFrame:
    """Keep the rows that have both a score and a label."""
    return scored_df.filter("score IS NOT NULL AND label IS NOT NULL")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def compute_confusion_matrix(labelled_df: DataFrame) -> DataFrame:
    """Count each period's rows by label and predicted class."""
    predicted = col("score") >= CLASS_THRESHOLD
    actual = col("label") == 1
    conditions = [
        predicted & actual,
        predicted & ~actual,
        ~predicted & actual,
        ~predicted & ~actual,
    ]
    counts = (
        count_if(condition).alias(name)
        for condition, name in zip(conditions, CONFUSION_COLUMNS)
    )
    return labelled_df.groupBy("period_no").agg(*counts)


def with_recall(confusion_df: DataFrame) -> DataFrame:
    """Add ``recall_at_50``, the recall at the 0.5 threshold, to confusion matrix counts."""
    total_positives = col("true_positives") + col("false_negatives")
    return confusion_df.withColumn(
        "recall_at_50", safe_divide("true_positives", total_positives)
    )


def with_deciles(
    scored_df: DataFrame, n_bands: int = DECILES, group_key: str = "period_no"
) -> DataFrame:
    """Add ``score_rank`` and ``decil`` within each group; 1 is best. No label is required."""
    ranked_df = with_rank(scored_df, [group_key], [desc("score"), "row_id"])
    decile = quantile_band("rank", "group_size", n_bands).alias("decil")
    return ranked_df.select(*scored_df.columns, col("rank").alias("score_rank"), decile)


def compute_recall_by_decile(
    labelled_df: DataFrame, n_bands: int = DECILES, group_key: str = "period_no"
) -> DataFrame:
    """Compute row count, positives and cumulative recall per group and decile, including empty deciles."""
    deciles_df = with_deciles(
        labelled_df.select(group_key, "row_id", "score", "label"), n_bands, group_key
    )
    measures = {"clientes": lit(1), "positivos_decil": col("label")}
    totals_df = _aggregate_by_band(
        deciles_df, [group_key], "decil", range(1, n_bands + 1), measures
    )
    cumulative_positives = F.sum("positivos_decil").over(
        cumulative_window([group_key], ["decil"])
    )
    total_positives = F.sum("positivos_decil").over(Window.partitionBy(group_key))
    return totals_df.withColumn(
        "recall_acumulado", safe_divide(cumulative_positives, total_positives)
    )


def build_calibration_table(labelled_df: DataFrame) -> DataFrame:
    """Compute the predicted and observed positive rates and the Brier score per period and decile."""
    deciles_df = with_deciles(
        labelled_df.select("period_no", "row_id", "score", "label")
    )
    error = col("score") - col("label")
    return deciles_df.groupBy("period_no", "decil").agg(
        count("*").alias("n_rows"),
        avg("score").alias("mean_score"),
        avg("label").alias("positive_rate"),
        avg(error * error).alias("brier"),
    )


def compute_threshold_metrics(
    labelled_df: DataFrame, percents: Sequence[int] = THRESHOLD_PERCENTS
) -> DataFrame:
    """Compute recall and precision per period and threshold, counting each row only once."""
    underflow_band = min(percents) - 1
    when_clauses = " ".join(
        f"WHEN score >= {p / 100!r}D THEN {p}" for p in sorted(percents, reverse=True)
    )
    banded_df = labelled_df.withColumn(
        "threshold_pct", expr(f"CASE {when_clauses} ELSE {underflow_band} END")
    )
    measures = {"rows": lit(1), "buyers": col("label")}
    totals_df = _aggregate_by_band(
        banded_df, ["period_no"], "threshold_pct", [underflow_band, *percents], measures
    )
    threshold_window = cumulative_window(["period_no"], [desc("threshold_pct")])
    n_selected = F.sum("rows").over(threshold_window)
    true_positives = F.sum("buyers").over(threshold_window)
    total_positives = F.sum("buyers").over(Window.partitionBy("period_no"))
    return totals_df.select(
        "period_no",
        "threshold_pct",
        n_selected.alias("n_selected"),
        true_positives.alias("true_positives"),
        (total_positives - true_positives).alias("false_negatives"),
        safe_divide(true_positives, total_positives).alias("recall_rate"),
        safe_divide(true_positives, n_selected).alias("precision_rate"),
    ).filter(col("threshold_pct") != underflow_band)


def compute_cumulative_gains(
    tlv_df: DataFrame, percents: Sequence[int] = DEPTH_PERCENTS
) -> DataFrame:
    """Compute cumulative positives and amount sold per period and call depth, ranked by TLV and by score."""
    rankings_df = tlv_df.filter(col(TLV).isNotNull()).selectExpr(
        "period_no",
        "row_id",
        "label",
        "if(label = 1, monto, 0D) AS sold",
        f"stack(2, 'tlv', {TLV}, 'score', score) AS (ranking, merit)",
    )
    group_keys = ["period_no", "ranking"]
    ranked_df = with_rank(rankings_df, group_keys, [desc("merit"), "row_id"])

    def rank_cutoff_sql(depth: int | str) -> str:
        return f"(group_size * {depth} + 99) DIV 100"

    when_clauses = " ".join(
        f"WHEN rank <= {rank_cutoff_sql(p)} THEN {p}" for p in sorted(percents)
    )
    banded_df = ranked_df.withColumn("depth_pct", expr(f"CASE {when_clauses} END"))
    measures = {"buyers": col("label"), "sold": col("sold")}
    totals_df = _aggregate_by_band(
        banded_df, [*group_keys, "group_size"], "depth_pct", percents, measures
    )
    depth_window = cumulative_window([*group_keys, "group_size"], ["depth_pct"])
    return totals_df.select(
        *group_keys,
        "depth_pct",
        expr(rank_cutoff_sql("depth_pct")).alias("n_called"),
        F.sum("buyers").over(depth_window).alias("n_positive"),
        F.sum("sold").over(depth_window).alias("monto_sold"),
    )


def _aggregate_by_band(
    df: DataFrame,
    group_keys: Sequence[str],
    band_column: str,
    bands: Sequence[int],
    measures: dict[str, Column],
) -> DataFrame:
    """Sum the measures per group and band, filling empty bands with zeros."""
    measures_df = df.select(
        *group_keys,
        band_column,
        *(measure.alias(name) for name, measure in measures.items()),
    )

    def band_totals_sql(band: int) -> str:
        sums = (
            f"sum(if({band_column} = {band}, {name}, 0)) AS {name}" for name in measures
        )
        return f"struct({band} AS {band_column}, {', '.join(sums)})"

    totals_df = measures_df.groupBy(*group_keys).agg(
        expr(f"array({', '.join(map(band_totals_sql, bands))}) AS bands")
    )
    return totals_df.select(*group_keys, inline("bands"))

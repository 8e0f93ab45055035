"""Daily score drift monitoring, so that alerts are raised before the period ends."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, to_date, when
from pyspark.sql.streaming import StreamingQuery

from propensa.operators.drift import Baseline, psi_summary
from propensa.operators.scores import select_scores
from propensa.plans.workspace import Workspace
from propensa.runtime import collect_distinct_values, materialize
from propensa.sources.keyed_table import KeyedTable
from propensa.streaming.runner import foreach_batch_sink, start

# Sentinel for scores outside every bin.
_OUT_OF_RANGE_VALUE = -1.0


def daily_psi(spark: SparkSession, workspace: Workspace) -> KeyedTable:
    """Return the table of score counts and PSI against the baseline, keyed by scoring date."""
    schema = "score_date date, n_scored bigint, psi_score double, psi_flag string"
    return KeyedTable(spark, workspace.table("daily_psi"), schema, ("score_date",))


def track_daily_psi(
    scores_df: DataFrame,
    baseline: Baseline,
    workspace: Workspace,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates ``daily_psi``; late scores are attributed to their scoring date.

    Counts are stored per date and bin, and each micro-batch reads and rewrites only the affected date
    partitions. The counts are specific to ``baseline``, so a new baseline requires a new workspace.
    """
    spark = scores_df.sparkSession
    key_columns = ("score_date", "value")
    schema = "score_date date, value double, n bigint"
    counts_table = KeyedTable(
        spark, workspace.table("daily_score_counts"), schema, key_columns, "score_date"
    )
    valid_df = select_scores(scores_df, ["scored_at"]).filter("score IS NOT NULL")
    binned_df = valid_df.select(
        to_date("scored_at").alias("score_date"),
        _quantize_score(baseline).alias("value"),
    )

    def merge_counts(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return (
            existing_df.unionByName(incoming_df)
            .groupBy(*key_columns)
            .agg(F.sum("n").alias("n"))
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_counts_df = materialize(
            batch_df.groupBy(*key_columns).agg(count("*").alias("n"))
        )
        counts_table.merge(batch_counts_df, merge_counts, batch_id)
        comparison_df = baseline.compare(
            counts_table.read(collect_distinct_values(batch_counts_df, "score_date")),
            ["score_date"],
            weight="n",
        )
        daily_psi(spark, workspace).upsert(
            psi_summary(comparison_df, ["score_date"]), batch_id
        )

    return start(
        binned_df,
        foreach_batch_sink(process_batch),
        "daily_psi",
        workspace,
        trigger_interval,
    )


def _quantize_score(baseline: Baseline) -> Column:
    """Map each score to the lower edge of its bin.

    With a constant (flat) baseline the bins depend on each day's range, so scores are returned unchanged.
    """
    score = col("score")
    if baseline.flat_keys:
        return score
    edges = baseline.grids[()].edges if baseline.grids else ()
    lower_edges = (
        when(score.between(edge, edges[-1]), edge) for edge in reversed(edges)
    )
    return coalesce(*lower_edges, lit(_OUT_OF_RANGE_VALUE))

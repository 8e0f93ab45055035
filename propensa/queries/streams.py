"""Queries that read the tables as streams, process all available data and return the result."""

from pyspark.sql import DataFrame, SparkSession

from propensa.operators.drift import Baseline, score_values
from propensa.plans.workspace import Workspace
from propensa.queries.inputs import load_baseline_scores, open_model_registry
from propensa.schema import TLV
from propensa.sources.tables import read_stream
from propensa.streaming import drift, matching, rescoring, scoring


def stream_score_tlv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming extract rows with the latest stored model, and compute each row's TLV."""
    workspace = Workspace.fresh(spark)
    model = open_model_registry(spark, data_dir).latest()
    scoring.start_scoring_stream(
        read_stream(spark, data_dir, "period_rows"), model, workspace
    ).awaitTermination()
    return scoring.live_scores(spark, workspace).drop("model_folder")


def stream_daily_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily PSI of incoming scores against the training baseline."""
    workspace = Workspace.fresh(spark)
    baseline = Baseline.exact(score_values(load_baseline_scores(spark, data_dir)))
    drift.track_daily_psi(
        read_stream(spark, data_dir, "period_scores"), baseline, workspace
    ).awaitTermination()
    return drift.daily_psi(spark, workspace).read()


def stream_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each row's latest score from a rescoring feed with duplicate and late-arriving messages."""
    workspace = Workspace.fresh(spark)
    rescoring.track_latest_scores(
        read_stream(spark, data_dir, "score_updates"), workspace
    ).awaitTermination()
    latest_df = rescoring.latest_scores(spark, workspace).read()
    return latest_df.selectExpr(
        "row_id", "score", "to_date(scored_at) AS score_date", "n_versions"
    )


def stream_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the rescoring feed by score date, including late arrivals."""
    workspace = Workspace.fresh(spark)
    rescoring.track_daily_summary(
        read_stream(spark, data_dir, "score_updates"), workspace
    ).awaitTermination()
    return rescoring.open_daily_summary(spark, workspace).read().drop("score_sum")


def stream_best_row_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the highest-TLV row per period and client from the row and score streams."""
    workspace = Workspace.fresh(spark)
    matching.track_contact_list(
        *_read_row_and_score_streams(spark, data_dir), workspace
    ).awaitTermination()
    return (
        matching.contact_list(spark, workspace)
        .read()
        .withColumnRenamed(TLV, "puntuacion")
    )


def stream_recall_at_50(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each period's recall at a threshold of 0.5 from the row and score streams."""
    workspace = Workspace.fresh(spark)
    matching.track_recall(
        *_read_row_and_score_streams(spark, data_dir), workspace
    ).awaitTermination()
    return matching.live_recall(spark, workspace).read()


def _read_row_and_score_streams(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_stream(spark, data_dir, "period_rows"), read_stream(
        spark, data_dir, "period_scores"
    )

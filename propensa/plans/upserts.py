"""Upserts that maintain the latest score per row and the current priority per client."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from propensa.functions.cells import as_score
from propensa.operators.clients import merge_priorities
from propensa.operators.scores import get_latest_scores, select_scores
from propensa.plans.workspace import Workspace
from propensa.runtime import run_concurrently
from propensa.sources.keyed_table import KeyedTable, row_block
from propensa.sources.sinks import read_or_empty


def current_scores(spark: SparkSession, workspace: Workspace) -> KeyedTable:
    """Open the table that holds the latest score for each row."""
    schema = "row_id bigint, scored_at timestamp_ntz, score double, row_block int"
    return KeyedTable(
        spark, workspace.table("current_scores"), schema, ("row_id",), "row_block"
    )


def initialize_scores(scores_df: DataFrame, workspace: Workspace) -> None:
    """Initialize the current scores from ``scores_df``, which must have one row per ``row_id``."""
    current_scores(scores_df.sparkSession, workspace).upsert(
        _select_score_versions(scores_df)
    )


def apply_rescoring(updates_df: DataFrame, workspace: Workspace) -> None:
    """Merge a rescoring feed into the current scores and quarantine updates without a valid score.

    The latest score is kept regardless of arrival order, so the merge is idempotent.
    """

    def merge_latest_scores(
        existing_df: DataFrame, incoming_df: DataFrame
    ) -> DataFrame:
        return get_latest_scores(existing_df.unionByName(incoming_df)).select(
            "*", row_block()
        )

    spark = updates_df.sparkSession
    quarantine_path = workspace.table("quarantine/score_updates")
    invalid_df = updates_df.filter(as_score("predictions").isNull())
    new_invalid_df = invalid_df.exceptAll(
        read_or_empty(spark, quarantine_path, invalid_df.schema)
    )
    run_concurrently(
        spark,
        lambda: current_scores(spark, workspace).merge(
            _select_score_versions(updates_df), merge_latest_scores
        ),
        lambda: new_invalid_df.write.mode("append").parquet(quarantine_path),
    )


def open_client_table(spark: SparkSession, workspace: Workspace) -> KeyedTable:
    """Open the table that holds each client's current priority and the ``periods`` they were ranked in."""
    schema = "coddoc string, period_no int, row_id bigint, puntuacion double, grupo_ejec int, periods array<int>"
    return KeyedTable(spark, workspace.table("client_priority"), schema, ("coddoc",))


def merge_period_priorities(priorities_df: DataFrame, workspace: Workspace) -> None:
    """Merge one period's client priorities into the client table. Periods may arrive out of order."""
    incoming_df = priorities_df.withColumn("periods", array("period_no"))
    open_client_table(priorities_df.sparkSession, workspace).merge(
        incoming_df, merge_priorities
    )


def _select_score_versions(scores_df: DataFrame) -> DataFrame:
    return select_scores(scores_df, ["row_id", "scored_at"]).select("*", row_block())

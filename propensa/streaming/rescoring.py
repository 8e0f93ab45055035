"""Streaming jobs for the rescoring feed, whose messages can be duplicated, out of order or days late.

A *version* is a distinct combination of row ID, scoring time and score. Versions are deduplicated
in streaming state without a watermark, because late messages must never be dropped. New versions
in each micro-batch are then upserted into a table that applies every batch exactly once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

from propensa.operators.scores import latest_score_version, select_scores
from propensa.plans.workspace import Workspace
from propensa.sources.keyed_table import KeyedTable, row_block
from propensa.streaming.runner import foreach_batch_sink, start

VERSION_COLUMNS = ("row_id", "scored_at", "score")

# A version is late if none of its messages was received within this many hours of its scoring time.
LATE_THRESHOLD_HOURS = 24


def latest_scores(spark: SparkSession, workspace: Workspace) -> KeyedTable:
    """Open the table of each row's latest score, scoring time and version count."""
    schema = "row_id bigint, scored_at timestamp_ntz, score double, n_versions bigint, row_block int"
    return KeyedTable(
        spark, workspace.table("latest_scores"), schema, ("row_id",), "row_block"
    )


def track_latest_scores(
    updates_df: DataFrame, workspace: Workspace, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that incrementally updates ``latest_scores``."""
    table = latest_scores(updates_df.sparkSession, workspace)
    versions_df = _deduplicate_stream(
        _select_valid_updates(updates_df).select(*VERSION_COLUMNS)
    )

    def select_latest(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        agg_exprs = [
            latest_score_version().alias("newest"),
            F.sum("n_versions").alias("n_versions"),
        ]
        latest_df = (
            existing_df.unionByName(new_df)
            .groupBy("row_block", "row_id")
            .agg(*agg_exprs)
        )
        return latest_df.select("row_id", "newest.*", "n_versions", "row_block")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            batch_df.select("*", expr("1L AS n_versions"), row_block()),
            select_latest,
            batch_id,
        )

    return start(
        versions_df,
        foreach_batch_sink(upsert_batch, "update"),
        "latest_scores",
        workspace,
        trigger_interval,
    )


def open_daily_summary(spark: SparkSession, workspace: Workspace) -> KeyedTable:
    """Open the table of total and late version counts and mean, min and max score per scoring date."""
    score_fields = "score_mean double, score_min double, score_max double"
    schema = f"score_date date, rows_scored bigint, {score_fields}, n_late bigint, score_sum double"
    return KeyedTable(
        spark, workspace.table("daily_score_summary"), schema, ("score_date",)
    )


def track_daily_summary(
    updates_df: DataFrame, workspace: Workspace, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that incrementally updates the table returned by ``open_daily_summary``.

    Each message emits an ``exists`` event for its version, plus a ``punctual`` event if it arrived on
    time. The first increments the late count and the second decrements it. Events are deduplicated,
    so it does not matter whether the on-time message is read before or after a late duplicate.
    """
    table = open_daily_summary(updates_df.sparkSession, workspace)
    is_on_time = f"received_at <= scored_at + INTERVAL {LATE_THRESHOLD_HOURS} HOURS"
    event_expr = f"explode(if({is_on_time}, array('exists', 'punctual'), array('exists'))) AS statement"
    events_df = _deduplicate_stream(
        _select_valid_updates(updates_df).selectExpr(*VERSION_COLUMNS, event_expr)
    )

    def accumulate_daily_stats(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        increments_df = new_df.selectExpr(
            "to_date(scored_at) AS score_date",
            "if(statement = 'exists', 1L, 0L) AS rows_scored",
            "if(statement = 'exists', 1L, -1L) AS n_late",
            *(
                f"if(statement = 'exists', score, NULL) AS score_{stat}"
                for stat in ("min", "max", "sum")
            ),
        )
        daily_df = (
            existing_df.drop("score_mean")
            .unionByName(increments_df)
            .groupBy("score_date")
            .agg(
                F.min("score_min").alias("score_min"),
                F.max("score_max").alias("score_max"),
                *(
                    F.sum(name).alias(name)
                    for name in ("rows_scored", "n_late", "score_sum")
                ),
            )
        )
        return daily_df.withColumn("score_mean", col("score_sum") / col("rows_scored"))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(batch_df, accumulate_daily_stats, batch_id)

    return start(
        events_df,
        foreach_batch_sink(upsert_batch, "update"),
        "daily_score_summary",
        workspace,
        trigger_interval,
    )


def _select_valid_updates(updates_df: DataFrame) -> DataFrame:
    return select_scores(updates_df, ["row_id", "scored_at", "received_at"]).filter(
        "score IS NOT NULL"
    )


def _deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it. Requires update mode.

    ``dropDuplicates`` would send every duplicate of a row to one task, whereas an aggregation combines
    them before the shuffle. In a streaming query, ``current_timestamp`` is the batch timestamp and is
    preserved on replay, so a row is new if and only if it has been seen with a single batch timestamp.
    """
    timestamped_df = df.withColumn("batch_time", current_timestamp())
    seen_df = timestamped_df.groupBy(*df.columns).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )
    return seen_df.filter("is_new").drop("is_new")

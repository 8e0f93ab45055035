"""Streaming jobs that join extract rows with scores arriving on a separate stream, in either order.

Unmatched rows are kept in streaming state without a watermark, because the matching record can be
arbitrarily late. Each micro-batch of matches is aggregated and upserted into a table that applies
every batch exactly once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

from propensa.operators.cleaning import clean_post
from propensa.operators.lift import (
    CONFUSION_COLUMNS,
    compute_confusion_matrix,
    with_recall,
)
from propensa.operators.priority import top_priority_row, with_tlv_factors, with_tlv
from propensa.operators.scores import select_scores
from propensa.plans.workspace import Workspace
from propensa.schema import TLV
from propensa.sources.keyed_table import KeyedTable
from propensa.streaming.runner import foreach_batch_sink, start


def contact_list(spark: SparkSession, workspace: Workspace) -> KeyedTable:
    """Open the table of the top-priority row and row count per period and client; a null client is ``''``."""
    schema = f"period_no int, coddoc string, row_id bigint, score double, {TLV} double, n_rows bigint"
    return KeyedTable(
        spark,
        workspace.table("contact_list"),
        schema,
        ("period_no", "coddoc"),
        "period_no",
    )


def track_contact_list(
    extract_df: DataFrame,
    scores_df: DataFrame,
    workspace: Workspace,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that incrementally updates ``contact_list``."""
    table = contact_list(extract_df.sparkSession, workspace)
    post_df = with_tlv_factors(clean_post(extract_df)).drop(
        "label", "partition", "codunicocli", "grp_campecs06m"
    )
    tlv_df = with_tlv(_match_rows_and_scores(post_df, scores_df)).selectExpr(
        "period_no",
        "coalesce(key_value, '') AS coddoc",
        "row_id",
        "score",
        TLV,
        "1L AS n_rows",
    )

    def select_top_priority(existing_df: DataFrame, matches_df: DataFrame) -> DataFrame:
        candidates_df = existing_df.unionByName(matches_df.filter(col(TLV).isNotNull()))
        top_row = top_priority_row(["row_id", "score", TLV]).alias("best")
        clients_df = candidates_df.groupBy(*table.key).agg(
            top_row, F.sum("n_rows").alias("n_rows")
        )
        return clients_df.select(*table.key, "best.*", "n_rows")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(batch_df, select_top_priority, batch_id)

    return start(
        tlv_df,
        foreach_batch_sink(upsert_batch, "update"),
        "contact_list",
        workspace,
        trigger_interval,
    )


def live_recall(spark: SparkSession, workspace: Workspace) -> KeyedTable:
    """Open the table of per-period confusion matrix counts and recall at a score threshold of 0.5."""
    count_fields = ", ".join(f"{name} bigint" for name in CONFUSION_COLUMNS)
    schema = f"period_no int, {count_fields}, recall_at_50 double"
    return KeyedTable(spark, workspace.table("live_recall"), schema, ("period_no",))


def track_recall(
    extract_df: DataFrame,
    scores_df: DataFrame,
    workspace: Workspace,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that incrementally updates ``live_recall``."""
    table = live_recall(extract_df.sparkSession, workspace)
    labels_df = (
        clean_post(extract_df)
        .select("row_id", "period_no", "label")
        .filter("label IS NOT NULL")
    )

    def accumulate_counts(existing_df: DataFrame, counts_df: DataFrame) -> DataFrame:
        union_df = existing_df.select(*counts_df.columns).unionByName(counts_df)
        return with_recall(
            union_df.groupBy("period_no").agg(
                *(F.sum(name).alias(name) for name in CONFUSION_COLUMNS)
            )
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(compute_confusion_matrix(batch_df), accumulate_counts, batch_id)

    return start(
        _match_rows_and_scores(labels_df, scores_df),
        foreach_batch_sink(upsert_batch, "update"),
        "live_recall",
        workspace,
        trigger_interval,
    )


def _match_rows_and_scores(rows_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Emit each row with its ``score`` once, in the micro-batch that completes the match. Requires update mode.

    A stream-stream join would keep four state entries per row; this aggregation keeps one. In a
    streaming query, ``current_timestamp`` is the batch timestamp and is preserved on replay, so a
    row redelivered after its match is not emitted again.
    """
    batch_time = current_timestamp()
    score_events_df = (
        select_scores(scores_df)
        .filter("score IS NOT NULL")
        .withColumn("score_time", batch_time)
    )
    events_df = rows_df.withColumn("row_time", batch_time).unionByName(
        score_events_df, allowMissingColumns=True
    )
    agg_exprs = (
        F.max(name).alias(name)
        for name in (*rows_df.columns, "score")
        if name != "row_id"
    )
    is_complete = "min(row_time) IS NOT NULL AND min(score_time) IS NOT NULL"
    is_new = "greatest(min(row_time), min(score_time)) = greatest(max(row_time), max(score_time))"
    pairs_df = events_df.groupBy("row_id").agg(
        *agg_exprs, expr(f"{is_complete} AND {is_new} AS is_new")
    )
    return pairs_df.filter("is_new").drop("is_new")

"""Queries that build execution groups, contact lists and downstream tables from scores."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_min, col, size

from propensa.operators import clients
from propensa.operators.priority import (
    with_approx_execution_groups,
    with_execution_groups,
)
from propensa.operators.replica import DEFAULT_CAMPAIGN, reconcile
from propensa.plans import delivery, upserts
from propensa.plans.workspace import Workspace
from propensa.queries.inputs import RUN_DATE, list_periods, load_scored_rows
from propensa.runtime import run_concurrently
from propensa.schema import GROUP, TLV
from propensa.sources import handover
from propensa.sources.replica_files import read_model_replicas, read_replicas
from propensa.sources.sinks import write_periods
from propensa.sources.tables import read_table


def postprocess_tlv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each row's value score (TLV) and execution group, and write the TLV table."""
    extract_df, scores_df = (
        read_table(spark, data_dir, name) for name in ("period_rows", "period_scores")
    )
    return delivery.postprocess(extract_df, scores_df, Workspace.fresh(spark))


def approx_execution_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign execution groups from approximate TLV quantiles, without ranking every row."""
    return with_approx_execution_groups(
        load_scored_rows(spark, data_dir).select("row_id", "period_no", TLV)
    )


def deliver_replica(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Deliver each period's ranked contact list (highest-TLV row per client) to all three destinations."""
    delivered_df, _ = _deliver_all(spark, data_dir, Workspace.fresh(spark), run_date)
    return delivered_df


def replica_file_roundtrip(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Deliver every period, read the files back from each destination and reconcile them."""
    workspace = Workspace.fresh(spark)
    _, periods = _deliver_all(spark, data_dir, workspace, run_date)
    return reconcile(
        read_replicas(spark, workspace.destinations, DEFAULT_CAMPAIGN, periods)
    )


def validate_score_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the names, pairing and record counts of handover score and post files."""
    return handover.validate_file_pairs(read_table(spark, data_dir, "handover_lines"))


def postprocess_score_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match score files to post files by position (there is no join key), then compute TLV and groups."""
    tlv_df = delivery.postprocess_handover(
        read_table(spark, data_dir, "handover_lines"), Workspace.fresh(spark)
    )
    return tlv_df.select("post_file", "record_no", "key_value", "prob", TLV, GROUP)


def deliver_score_files(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Deliver each valid handover file pair to all three destinations and read back the ``s3`` replicas."""
    workspace = Workspace.fresh(spark)
    delivery.deliver_handover(
        read_table(spark, data_dir, "handover_lines"), workspace, run_date
    )
    delivered_df = read_model_replicas(
        spark, workspace.destinations["s3"], DEFAULT_CAMPAIGN
    )
    return delivered_df.fillna("", ["coddoc", "variable3"])


def replica_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the clients added, removed or regrouped since the previous period."""
    return clients.build_change_feed(
        clients.compute_group_transitions(*_load_client_priorities(spark, data_dir))
    )


def group_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count client group transitions between consecutive periods. Group 0 means not on the contact list."""
    return clients.count_group_migrations(
        clients.compute_group_transitions(*_load_client_priorities(spark, data_dir))
    )


def upsert_client_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of current client priorities by upserting one period at a time."""
    workspace = Workspace.fresh(spark)
    priorities_df, periods = _load_client_priorities(spark, data_dir)
    partitioned_df = write_periods(priorities_df, workspace.table("period_priorities"))
    for period in periods:
        upserts.merge_period_priorities(
            partitioned_df.filter(col("period_no") == period), workspace
        )
    history_columns = {
        "first_period_no": array_min("periods"),
        "n_periods": size("periods").cast("bigint"),
    }
    return (
        upserts.open_client_table(spark, workspace)
        .read()
        .withColumns(history_columns)
        .drop("periods")
    )


def _deliver_all(
    spark: SparkSession, data_dir: str, workspace: Workspace, run_date: date
) -> tuple[DataFrame, list[int]]:
    """Deliver every period and return the delivered rows and the list of periods."""
    tlv_df, periods = run_concurrently(
        spark,
        lambda: delivery.store_tlv(load_scored_rows(spark, data_dir), workspace),
        lambda: list_periods(spark, data_dir),
    )
    return delivery.deliver(tlv_df, periods, workspace, run_date), periods


def _load_client_priorities(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[int]]:
    """Return each client's highest-TLV row per period, and all periods, even those with no ranked clients."""
    tlv_df = load_scored_rows(spark, data_dir).select(
        "row_id", "period_no", "key_value", TLV
    )
    grouped_df, periods = run_concurrently(
        spark,
        lambda: with_execution_groups(tlv_df),
        lambda: list_periods(spark, data_dir),
    )
    return clients.get_client_priorities(grouped_df), periods

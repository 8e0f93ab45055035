"""Ingest landed CSV extracts into tables and quarantine malformed lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from propensa.operators.cleaning import clean_post
from propensa.plans.workspace import Workspace
from propensa.runtime import collect_small, collect_distinct_values, run_concurrently
from propensa.sources import landing
from propensa.sources.csv_lines import read_lines
from propensa.sources.sinks import read_or_empty, write_periods, write_table
from propensa.sources.tables import EXTRACT_SCHEMA


def ingest_training_folder(
    spark: SparkSession,
    folder: str,
    workspace: Workspace,
    required_columns: Sequence[str] = (),
) -> DataFrame:
    """Load all CSV files in the training folder into one table and return the valid records.

    Fails if there are no CSV files, or if any of ``required_columns`` is missing from every file.
    """
    parsed_df = landing.parse_extracts(
        read_lines(spark, folder, landing.TRAINING_FILE_GLOB), required=required_columns
    )
    records_df = write_table(parsed_df, workspace.folder("training_records"))
    write_table(
        landing.rejected(records_df), workspace.folder("quarantine/training_lines")
    )
    return landing.filter_valid_records(records_df)


def read_period_folder(
    spark: SparkSession, folder: str, period: int, workspace: Workspace
) -> DataFrame:
    """Load one period's CSV files and return the valid records. Fails if no files match."""
    parsed_df = landing.parse_extracts(
        read_lines(spark, folder, landing.period_files(period))
    )
    records_df = write_table(
        parsed_df, workspace.folder(f"period_records/period_no={int(period)}")
    )
    write_table(
        landing.rejected(records_df),
        workspace.folder(f"quarantine/period_lines/period_no={int(period)}"),
    )
    return landing.filter_valid_records(records_df).withColumn(
        "period_no", lit(int(period))
    )


def store_extracts(extract_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Overwrite the period partitions present in ``extract_df`` and return the full extracts table."""
    return write_periods(extract_df, workspace.folder("extracts"))


def reload_delivery(
    lines_df: DataFrame, workspace: Workspace, folder: str = ""
) -> DataFrame:
    """Overwrite each period partition whose files in ``lines_df`` contain at least one valid record.

    ``folder`` is the prefix before the file name in ``file_path``. Returns one row per stored period,
    with the action taken and control totals computed from the written table. Replaced periods must
    be rescored, because their new rows may reuse earlier row IDs.
    """
    spark = lines_df.sparkSession
    file_period = landing.extract_file_period(folder)
    parsed_df = landing.parse_extracts(
        lines_df.filter(file_period.isNotNull())
    ).withColumn("period_no", file_period)
    records_df = write_table(parsed_df, workspace.folder("delivered_records"))
    existing_df = read_or_empty(spark, workspace.folder("extracts"), EXTRACT_SCHEMA)
    valid_df = landing.filter_valid_records(records_df).drop(*landing.LINEAGE_COLUMNS)
    rejected_df = landing.rejected(records_df, "period_no")
    incoming_periods, max_ids, _ = run_concurrently(
        spark,
        lambda: collect_distinct_values(valid_df, "period_no"),
        lambda: dict(
            collect_small(existing_df.groupBy("period_no").agg(F.max("row_id")))
        ),
        lambda: write_periods(rejected_df, workspace.folder("quarantine/period_lines")),
    )
    # Start after the highest ID in the retained periods, so reloading a delivery assigns the same IDs.
    id_offset = 1 + max(
        (
            max_id
            for period, max_id in max_ids.items()
            if period not in incoming_periods
        ),
        default=-1,
    )
    extract_df = store_extracts(
        valid_df.withColumn("row_id", col("row_id") + id_offset), workspace
    )

    period_col = col("period_no")
    action = (
        when(~period_col.isin(incoming_periods), "kept")
        .when(period_col.isin(*max_ids), "replaced")
        .otherwise("added")
    )
    totals_df = (
        clean_post(extract_df)
        .groupBy(period_col)
        .agg(
            count("*").alias("n_rows"),
            count_distinct("key_value").alias("n_clients"),
            count_if(col("label") == 1).alias("n_positive"),
        )
    )
    return totals_df.select(
        period_col, action.alias("action"), "n_rows", "n_clients", "n_positive"
    )

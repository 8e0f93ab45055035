"""Exactly-once ingestion and cleaning of period files from the landing zone."""

from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace
from pyspark.sql.streaming import StreamingQuery

from propensa.functions.text import percent_decode
from propensa.operators.cleaning import ROW_KEYS, clean_extract
from propensa.plans.preparation import CleanedTables, write_cleaned
from propensa.plans.workspace import Workspace
from propensa.runtime import run_concurrently
from propensa.schema import FEATURES, LENDER_FLAGS, POST_COLUMNS
from propensa.sources import csv_lines, landing
from propensa.sources.files import HadoopFileSystem, escape_glob
from propensa.sources.sinks import read_or_empty, partition_overwrite_writer
from propensa.sources.tables import FILE_STREAM_OPTIONS, KEYS_SCHEMA, build_columns_ddl
from propensa.streaming.runner import foreach_batch_sink, start

# Size of the row ID range reserved for each micro-batch.
ROW_IDS_PER_BATCH = 1 << 40


def watch_period_files(
    spark: SparkSession,
    raw_dir: str,
    workspace: Workspace,
    trigger_interval: str | None = None,
    files_per_batch: int = 1000,
) -> StreamingQuery:
    """Append the cleaned records of each new ``p<period>_*.csv`` to the feature and post tables.

    Subfolders are ignored. Output is partitioned by period and batch ID, so a replayed micro-batch
    overwrites only its own rows.
    """
    period_no = landing.extract_file_period()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def write_batch(df: DataFrame, table: str) -> DataFrame:
            writer = partition_overwrite_writer(
                df.withColumn("batch_id", lit(batch_id)), "period_no", "batch_id"
            )
            writer.parquet(workspace.table(table))
            return df

        lines_df = csv_lines.with_line_numbers(batch_df.filter(period_no.isNotNull()))
        parsed_df = landing.parse_extracts(
            lines_df, first_row_id=batch_id * ROW_IDS_PER_BATCH
        )
        write_batch(parsed_df.withColumn("period_no", period_no), "landed_records")
        records_df = _records(batch_df.sparkSession, workspace).filter(
            col("batch_id") == batch_id
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: write_cleaned(
                _clean_valid_records(records_df),
                ROW_KEYS,
                lambda df, name: write_batch(df, f"landed_{name}"),
            ),
            lambda: write_batch(
                landing.rejected(records_df, "period_no"), "quarantine/landed_lines"
            ),
        )

    options = {
        "recursiveFileLookup": True,
        "lineSep": "\n",
        "maxFilesPerTrigger": files_per_batch,
    }
    text_df = spark.readStream.options(**FILE_STREAM_OPTIONS, **options).text(
        f"{escape_glob(raw_dir)}/{landing.PERIOD_FILE_GLOB}"
    )
    # The glob can also match a subfolder, whose files Spark would read, so keep only files directly in raw_dir.
    raw_dir_path = unquote(urlsplit(HadoopFileSystem(spark).uri(raw_dir)).path)
    is_direct_child = percent_decode(
        regexp_replace("_metadata.file_path", "/[^/]*$", "")
    ).endswith(raw_dir_path)
    return start(
        csv_lines.with_file_metadata(text_df.filter(is_direct_child)),
        foreach_batch_sink(process_batch),
        "period_files",
        workspace,
        trigger_interval,
    )


def read_landed_tables(spark: SparkSession, workspace: Workspace) -> CleanedTables:
    """Read the feature and post tables for all records ingested so far."""
    features_schema = f"{KEYS_SCHEMA}, {build_columns_ddl(FEATURES, 'float')}, {build_columns_ddl(LENDER_FLAGS, 'int')}"
    post_schema = (
        f"{KEYS_SCHEMA}, {build_columns_ddl(['file_path', *POST_COLUMNS], 'string')}"
    )
    return CleanedTables(
        read_or_empty(spark, workspace.table("landed_features"), features_schema),
        read_or_empty(spark, workspace.table("landed_post"), post_schema),
        _clean_valid_records(_records(spark, workspace)),
    )


def _records(spark: SparkSession, workspace: Workspace) -> DataFrame:
    return read_or_empty(
        spark,
        workspace.table("landed_records"),
        f"{landing.RECORD_SCHEMA}, batch_id bigint",
    )


def _clean_valid_records(records_df: DataFrame) -> DataFrame:
    return clean_extract(
        landing.filter_valid_records(records_df), [*ROW_KEYS, *landing.LINEAGE_COLUMNS]
    )

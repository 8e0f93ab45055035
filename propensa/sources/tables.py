"""Schemas and readers for the input tables, each a Parquet file or folder named ``<table>.parquet``."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from propensa.functions.sql import quote_identifier
from propensa.schema import EXTRACT_COLUMNS
from propensa.sources.files import HadoopFileSystem, escape_glob


def build_columns_ddl(columns: Iterable[str], data_type: str) -> str:
    """Build a DDL schema fragment that declares all ``columns`` as ``data_type``."""
    return ", ".join(f"{quote_identifier(name)} {data_type}" for name in columns)


KEYS_SCHEMA = "row_id bigint, period_no int"
EXTRACT_SCHEMA = f"{KEYS_SCHEMA}, {build_columns_ddl(EXTRACT_COLUMNS, 'string')}"
LINES_SCHEMA = "file_path string, line_no bigint, line_text string"
NODES_TYPE = (
    "array<struct<feature: string, threshold: double, yes_pos: int, no_pos: int,"
    " missing_pos: int, leaf_value: double>>"
)

# Declared columns missing from a file are read as null; undeclared columns are never read.
SCHEMAS = {
    "period_rows": EXTRACT_SCHEMA,
    "train_rows": EXTRACT_SCHEMA,
    "period_scores": "row_id bigint, scored_at timestamp_ntz, predictions double",
    "train_scores": "row_id bigint, split string, predictions double",
    "score_updates": "row_id bigint, scored_at timestamp_ntz, received_at timestamp_ntz, predictions double",
    "landing_lines": LINES_SCHEMA,
    "handover_lines": LINES_SCHEMA,
    "model_folders": "folder_name string, modified_at timestamp_ntz, metadata_json string",
    "model_trees": f"folder_name string, tree_no int, nodes {NODES_TYPE}",
}

# By default, a file stream silently skips late files more than a week older than the newest it has seen.
FILE_STREAM_OPTIONS = {"maxFileAge": "36500d"}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``train_rows`` with an inferred schema so that training can detect a missing target column."""
    return spark.read.parquet(table_path(data_dir, "train_rows"))


def read_stream(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int = 1 << 40
) -> DataFrame:
    """Read a table's existing and newly added Parquet files as a stream.

    A backlog is processed in large micro-batches, since each one requires a merge into a stored table.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        **FILE_STREAM_OPTIONS, maxBytesPerTrigger=bytes_per_batch
    )
    if HadoopFileSystem(spark).is_folder(path):
        reader = reader.option("basePath", path)
    # Use a glob so that the source can be either a single file or a folder.
    return reader.parquet(f"{escape_glob(data_dir.rstrip('/'))}/{{{name}.parquet}}")

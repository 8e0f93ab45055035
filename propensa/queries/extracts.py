"""Queries that validate, load and clean client extracts."""

from pyspark.sql import DataFrame, SparkSession

from propensa.functions.sql import array_of
from propensa.operators.cleaning import ROW_KEYS, normalize_types, pack_features
from propensa.plans import ingest, preparation
from propensa.plans.workspace import Workspace
from propensa.schema import FEATURES, TARGET
from propensa.sources import landing
from propensa.sources.tables import read_table, read_training_rows


def landing_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landed file's consumer, record counts and schema mismatches before ingestion."""
    return landing.build_file_inventory(read_table(spark, data_dir, "landing_lines"))


def reload_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the extracts partitioned by period, then overwrite the periods with newly landed files."""
    workspace = Workspace.fresh(spark)
    ingest.store_extracts(read_table(spark, data_dir, "period_rows"), workspace)
    return ingest.reload_delivery(
        read_table(spark, data_dir, "landing_lines"), workspace, folder="raw/"
    )


def preprocess_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess all periods into feature and post tables and return the cleaned rows."""
    tables = preparation.preprocess(
        read_table(spark, data_dir, "period_rows"), Workspace.fresh(spark)
    )
    return pack_features(tables.rows, ROW_KEYS)


def prepare_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the labelled training data, split it into train and test tables, and return the rows."""
    tables = preparation.prepare_training(
        read_training_rows(spark, data_dir), Workspace.fresh(spark)
    )
    return pack_features(tables.rows, ["row_id", "split", TARGET])


def normalize_batch_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the column types of the cleaned batches and pack the features into one array column."""
    batches_df = normalize_types(read_table(spark, data_dir, "batch_vars"))
    features = array_of(name for name in FEATURES if name in batches_df.columns)
    output_columns = dict.fromkeys(
        "features" if name in FEATURES else name for name in batches_df.columns
    )
    return batches_df.withColumn("features", features).select(*output_columns)

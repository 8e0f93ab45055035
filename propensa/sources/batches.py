"""Readers for cleaned feature files submitted for batch prediction."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower, when

from propensa.functions.cells import as_number
from propensa.functions.sql import quote_identifier
from propensa.schema import BATCH_KEYS, ID_COLUMNS, LENDER_FLAGS
from propensa.sources.files import HadoopFileSystem


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table or a CSV file, defaulting a missing ``batch_name`` column to the path's base name."""
    if not HadoopFileSystem(spark).exists(path):
        raise FileNotFoundError(f"There is no input at {path}")
    df = _read_csv(spark, path) if path.endswith(".csv") else spark.read.parquet(path)
    if "batch_name" in df.columns:
        return df
    return df.withColumn("batch_name", lit(path.rstrip("/").rpartition("/")[2]))


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file with ID columns as strings and the rest as numbers, mapping ``True``/``False`` to 1/0."""

    def cast_column(name: str) -> Column:
        column = col(quote_identifier(name))
        if name in (*BATCH_KEYS, *ID_COLUMNS):
            return column
        number = (
            when(lower(column) == "true", 1.0)
            .when(lower(column) == "false", 0.0)
            .otherwise(as_number(name))
        )
        # Normalize lender flag names, since other tools write the category suffix in uppercase.
        return number.alias(name.lower() if name.lower() in LENDER_FLAGS else name)

    raw_df = spark.read.csv(path, header=True, escape='"')
    return raw_df.select(*map(cast_column, raw_df.columns))

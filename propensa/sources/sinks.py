"""Idempotent table writers: rerunning a job overwrites only its own output."""

import re

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from propensa.functions.sql import quote_identifier
from propensa.runtime import create_local_df
from propensa.sources.files import HadoopFileSystem

# For compatibility with other tools: double embedded quotes, preserve whitespace, leave nulls and empty strings blank.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Characters that Spark percent-encodes in partition folder names.
_ESCAPED_IN_PARTITIONS = r"""[\x01-\x1f\x7f"#%'*/:=?\[\\\]^{]"""


def partition_overwrite_writer(df: DataFrame, *partition_by: str) -> DataFrameWriter:
    """Return a writer that uses dynamic partition overwrite to replace only the partitions present in ``df``."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    return writer.partitionBy(*partition_by)


def truncate_partition(
    spark: SparkSession, path: str, column: str, value: object
) -> None:
    """Truncate a partition if it exists; ``partition_overwrite_writer`` skips partitions with no new rows."""
    escaped_value = re.sub(
        _ESCAPED_IN_PARTITIONS, lambda match: f"%{ord(match[0]):02X}", str(value)
    )
    partition_path = f"{path}/{column}={escaped_value}"
    if HadoopFileSystem(spark).exists(partition_path):
        # Partition by a dummy column, since an empty unpartitioned write would still create a data file.
        write_table(
            create_local_df(spark, [], "part int, value int"), partition_path, "part"
        )


def write_periods(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the period partitions present in ``df`` and read back the whole Parquet table."""
    partition_overwrite_writer(df, "period_no").parquet(path)
    return read_or_empty(df.sparkSession, path, df.schema)


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite a whole Parquet table and read it back."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return read_or_empty(df.sparkSession, path, df.schema)


def list_stored_periods(spark: SparkSession, path: str) -> list[int]:
    """List the periods of a table partitioned by ``period_no``, using only its partition folder names."""
    partitions = (
        entry.name.partition("=") for entry in HadoopFileSystem(spark).entries(path)
    )
    return sorted(
        int(value) for column, _, value in partitions if column == "period_no"
    )


def read_or_empty(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read a Parquet table with the columns of ``schema``, in order; return an empty DataFrame if it does not exist."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not HadoopFileSystem(spark).exists(path):
        return create_local_df(spark, [], struct)
    return (
        spark.read.schema(struct)
        .parquet(path)
        .selectExpr(*map(quote_identifier, struct.names))
    )

"""Spark runtime utilities for shared scratch storage, size-limited collects and concurrent jobs."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial, reduce

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Size limits for collecting or broadcasting a table.
SMALL_TABLE_ROWS = 200_000
SMALL_TABLE_BYTES = 16 << 20

# Maximum number of Spark jobs that one call submits concurrently.
MAX_PARALLEL_JOBS = 8


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a session on one machine may leave that unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="propensa-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def enable_checkpoints(spark: SparkSession) -> None:
    """Use the shared directory for checkpoints, unless a checkpoint directory is already set."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a reliable checkpoint, which survives executor loss."""
    enable_checkpoints(df.sparkSession)
    return df.checkpoint()


def pin_partitioning(df: DataFrame) -> DataFrame:
    """Pin the partitioning of ``df`` without persisting data or moving it out of the JVM.

    Spark otherwise replans each job. All jobs on the result read the same file splits and
    reuse the upstream shuffle output.
    """
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema()), spark
    )


@contextmanager
def use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings for the duration of the block; those already set on the session take precedence."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def collect_small(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> list[Row]:
    """Collect a small result, such as one row per period; raise ``ValueError`` if it exceeds ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"Expected at most {max_rows} rows of {df.columns}")
    return rows


def collect_distinct_values(df: DataFrame, column: str) -> list:
    """Return the sorted distinct values of a non-null, low-cardinality column, such as the period."""
    return sorted(row[0] for row in collect_small(df.select(column).distinct()))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark can scan it without starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def lookup(df: DataFrame) -> DataFrame:
    """Broadcast a lookup table if it fits the size limits; otherwise return it unchanged for a shuffle join."""
    arrow_table = df.limit(SMALL_TABLE_ROWS + 1).toArrow()
    if (
        arrow_table.num_rows > SMALL_TABLE_ROWS
        or arrow_table.nbytes > SMALL_TABLE_BYTES
    ):
        return df
    return broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))


def register_pickle_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def run_concurrently(
    spark: SparkSession, *actions: Callable, at_once: int = MAX_PARALLEL_JOBS
) -> list:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession,
    action: Callable,
    items: Iterable,
    at_once: int = MAX_PARALLEL_JOBS,
) -> list:
    """Apply a Spark action to each item concurrently, and return the results in input order."""
    return run_concurrently(
        spark, *(partial(action, item) for item in items), at_once=at_once
    )

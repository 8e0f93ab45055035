"""Exact ranks and running totals without shuffling a whole group to a single task.

A window partitioned by period sorts each period on a single core. Here the rows are instead
range-partitioned on both the group and sort keys, so that a large group, or a long run of ties broken
by row id, can span multiple partitions. Each partition is aggregated independently, and an offset
table with one row per partition and group supplies the totals of the preceding partitions.

Spark resamples the range bounds for each plan. The partitions are therefore checkpointed before
they are counted, so that the offsets and the rows use the same bounds.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    spark_partition_id,
    when,
)

from propensa.runtime import lookup, materialize, pin_partitioning

RANGE_ID = "_slice"

SortOrder = Sequence[str | Column]


def partition_by_range(df: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition the rows by ``order`` and add the ascending partition ID as ``RANGE_ID``."""
    return df.repartitionByRange(*order).withColumn(RANGE_ID, spark_partition_id())


def bucket_by_quantile(df: DataFrame, column: str) -> DataFrame:
    """Add a numeric column's ascending quantile bucket as ``RANGE_ID``, without shuffling the rows.

    Approximate bounds are computed once and inlined as literals. Equal values share a bucket, so ties should be rare.
    """
    pinned_df = pin_partitioning(df)
    n_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    probabilities = _array_literal(
        [k / n_buckets for k in range(n_buckets)], "array<double>"
    )
    (quantiles,) = pinned_df.agg(
        percentile_approx(col(column).cast("double"), probabilities, 10 * n_buckets)
    ).first()
    bounds = _array_literal(
        sorted(set(filter(math.isfinite, quantiles or []))), "array<double>"
    )

    def bisect(index: Column, step: Column) -> Column:
        return when(
            col(column) > get(bounds, index + step - 1), index + step
        ).otherwise(index)

    steps = _array_literal(
        [1 << bit for bit in reversed(range(n_buckets.bit_length()))], "array<int>"
    )
    return pinned_df.withColumn(RANGE_ID, aggregate(steps, lit(0), bisect))


def cumulative_window(group_keys: Sequence[str], order: SortOrder) -> WindowSpec:
    """Return a window from the first row of each group to the current row."""
    window = Window.partitionBy(*group_keys).orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_rank(df: DataFrame, group_keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Add the 1-based ``rank`` within each group, and ``group_size``.

    ``order`` should be unique within a group, and the ``group_keys`` columns must not be null.
    """
    indexed_df = _index_range_partitions(df, [*group_keys, *order])
    partition_stats_df = indexed_df.groupBy(RANGE_ID, *group_keys).agg(
        F.max("_serial").alias("last"), count("*").alias("n")
    )
    offsets_df = partition_stats_df.select(
        RANGE_ID,
        *group_keys,
        (
            F.sum("n").over(cumulative_window(group_keys, [RANGE_ID])) - col("last")
        ).alias("_shift"),
        F.sum("n").over(Window.partitionBy(*group_keys)).alias("group_size"),
    )
    rank = (col("_serial") + col("_shift")).alias("rank")
    return indexed_df.join(lookup(offsets_df), [RANGE_ID, *group_keys]).select(
        *df.columns, rank, "group_size"
    )


def with_position(df: DataFrame, order: SortOrder) -> DataFrame:
    """Add ``position``, a 1-based global row number. Output part files preserve this order."""
    indexed_df = _index_range_partitions(df, order)
    # Collects only one row per partition, regardless of data size.
    partition_stats = sorted(
        indexed_df.groupBy(RANGE_ID).agg(F.max("_serial"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][RANGE_ID] + 1 if partition_stats else 0)
    for (range_id, last_serial, _), end_position in zip(
        partition_stats, accumulate(n for _, _, n in partition_stats)
    ):
        offsets[range_id] = end_position - last_serial
    offset = get(_array_literal(offsets, "array<bigint>"), RANGE_ID)
    return indexed_df.select(*df.columns, (col("_serial") + offset).alias("position"))


@dataclass(frozen=True)
class Slices:
    """Checkpointed ``rows``, range-partitioned on the group keys ``by`` and the sort keys ``order``."""

    rows: DataFrame
    by: Sequence[str]
    order: SortOrder

    @classmethod
    def of(cls, df: DataFrame, group_keys: Sequence[str], order: SortOrder) -> "Slices":
        """Partition and checkpoint ``df``. ``order`` should be unique per group; group keys must not be null."""
        return cls(
            materialize(partition_by_range(df, [*group_keys, *order])),
            group_keys,
            order,
        )

    def running_totals(self, columns: Sequence[str], where: str = "true") -> DataFrame:
        """Add ``<column>_upto``, the inclusive running total, and ``<column>_total``, the group total.

        ``where`` may select the rows whose running totals cross a given position. It is first applied
        to each partition's aggregates, so partitions without a matching row are pruned before sorting.
        """
        group_keys = self.by
        running_columns = [f"{c}_upto" for c in columns]
        total_columns = [f"{c}_total" for c in columns]
        sums_df = self.rows.groupBy(RANGE_ID, *group_keys).agg(
            *(F.sum(c).alias(c) for c in columns)
        )
        partition_totals_df = sums_df.select(
            "*",
            *(
                F.sum(c).over(cumulative_window(group_keys, [RANGE_ID])).alias(name)
                for c, name in zip(columns, running_columns)
            ),
            *(
                F.sum(c).over(Window.partitionBy(*group_keys)).alias(name)
                for c, name in zip(columns, total_columns)
            ),
        )
        offset_exprs = (f"{c}_upto - {c} AS {c}_before" for c in columns)
        offsets_df = lookup(
            partition_totals_df.filter(where).selectExpr(
                RANGE_ID, *group_keys, *offset_exprs, *total_columns
            )
        )
        partition_window = cumulative_window([RANGE_ID, *group_keys], self.order)
        running_sums = {
            name: col(f"{c}_before") + F.sum(c).over(partition_window)
            for c, name in zip(columns, running_columns)
        }
        result_df = self.rows.join(offsets_df, [RANGE_ID, *group_keys]).withColumns(
            running_sums
        )
        return result_df.select(
            *self.rows.drop(RANGE_ID).columns, *running_columns, *total_columns
        ).filter(where)


def _index_range_partitions(df: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition, sort and checkpoint the rows, with a consecutive ``_serial`` within each partition."""
    sorted_df = partition_by_range(df, order).sortWithinPartitions(*order)
    return materialize(sorted_df.withColumn("_serial", monotonically_increasing_id()))


def _array_literal(values: list, array_type: str) -> Column:
    """Build an array from a single literal, regardless of its length."""
    return from_json(lit(json.dumps(values)), array_type)

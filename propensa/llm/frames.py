"""Skew-resistant DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    expr,
    length,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from propensa.runtime import use_default_settings, materialize

# Maximum number of rows to broadcast, assuming a few numeric columns per row.
BROADCAST_ROWS = 1_000_000

# Number of bits each hash sets in its 64-bit Bloom filter cell.
_BLOOM_BITS = 4

# Upstream shuffle files are no longer needed once a result is written to shared storage.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def document_key() -> Column:
    """Return the document join key. Unlike ``doc_id`` alone, it is never null."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def valid_text() -> Column:
    """Return the ``text`` column as valid UTF-8, treating null as empty."""
    return make_valid_utf8(coalesce("text", lit("")))


def utf8_bytes(column: str) -> Column:
    """Cast a string column to UTF-8 bytes, treating null as empty."""
    return coalesce(column, lit("")).cast("binary")


def unused_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def checkpoint_and_cleanup(rows: DataFrame) -> DataFrame:
    """Materialize narrow rows to a reliable checkpoint and clean up upstream shuffle files."""
    with use_default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows)


def stored(rows: DataFrame, path: str, **write_options: int | str) -> DataFrame:
    """Materialize large rows as compressed Parquet and clean up upstream shuffle files."""
    with use_default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.options(**write_options).parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint fixed-width rows for a join, adding a broadcast hint if there are at most ``BROADCAST_ROWS``."""
    rows = checkpoint_and_cleanup(rows)
    return broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salt(rows: DataFrame, *salt_cols: str | Column) -> Column:
    """Hash ``salt_cols`` into a salt with as many possible values as there are shuffle partitions."""
    return pmod(xxhash64(*salt_cols), lit(get_shuffle_partitions(rows))).cast("int")


def with_salted_aggregates(
    rows: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    **aggs: tuple[Callable[..., Column], Column],
) -> DataFrame:
    """Add window-style aggregates per non-null ``key``, using salting to avoid skew.

    Each aggregate is a (function, input column) pair. The function must be able to merge its own partial
    results (``min``, ``max``, ``sum``). ``salt_cols`` should vary within each key.
    """
    salt_col = unused_column_name(rows, "salt")
    salted = rows.withColumn(salt_col, salt(rows, *salt_cols))
    partial_aggs = salted.groupBy(key, salt_col).agg(
        *(func(value).alias(name) for name, (func, value) in aggs.items())
    )
    final_aggs = {
        name: func(name).over(Window.partitionBy(key))
        for name, (func, _) in aggs.items()
    }
    return salted.join(partial_aggs.withColumns(final_aggs), [key, salt_col]).drop(
        salt_col
    )


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, salt_cols: Sequence[str]
) -> DataFrame:
    """Inner-join ``lookup_df``, replicating its rows across the salts present for each key to avoid skew.

    ``rows`` is read twice, and its ``salt_cols`` should vary within each key.
    """
    salt_col = unused_column_name(rows, "salt")
    salted = rows.withColumn(salt_col, salt(rows, *salt_cols))
    return salted.join(
        salted.select(key, salt_col).distinct().join(lookup_df, key), [key, salt_col]
    ).drop(salt_col)


def bloom_prefilter(
    rows: DataFrame, reference_df: DataFrame, key: str, n_cells: int = BROADCAST_ROWS
) -> DataFrame:
    """Keep rows whose 64-bit hash ``key`` may be in ``reference_df``, without shuffling ``rows``.

    Uses a blocked Bloom filter stored as a two-column table of at most ``n_cells`` rows, regardless of input size.
    There are no false negatives; at ten hashes per cell, the false positive rate is about 1 in 16.
    """
    cell_col = unused_column_name(rows, "cell")
    bits_col = unused_column_name(rows, "bits")
    cell_index = shiftrightunsigned(key, 6 * _BLOOM_BITS) % n_cells
    positions = (
        shiftright(key, 6 * i).bitwiseAND(63).cast("int") for i in range(_BLOOM_BITS)
    )
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (call_function("shiftleft", expr("1L"), pos) for pos in positions),
    )
    bloom_filter = reference_df.groupBy(cell_index.alias(cell_col)).agg(
        bit_or(mask).alias(bits_col)
    )
    might_contain = (cell_index == col(cell_col)) & (
        mask.bitwiseAND(bitwise_not(bits_col)) == 0
    )
    return rows.join(broadcast(bloom_filter), might_contain, "left_semi")


class RowOrder(NamedTuple):
    """A two-level sort order: by ``slice``, then by the ``within`` columns. Each slice must fit in one task."""

    slice: Column
    within: Sequence[Column]


def shuffled_order(rows: DataFrame, id_cols: Sequence[str], seed: str) -> RowOrder:
    """Return a pseudorandom order determined only by ``id_cols`` and ``seed``, sliced by the hash's high bits.

    A second hash breaks ties, which avoids shuffling ``id_cols`` themselves.
    """
    sort_key = xxhash64(lit(seed), *id_cols)
    tiebreaker = xxhash64(*id_cols)
    return RowOrder(
        shiftright(sort_key, 64 - (4 * get_shuffle_partitions(rows)).bit_length()),
        [sort_key, tiebreaker],
    )


def file_order(rows: DataFrame) -> RowOrder | None:
    """Return the row order of the source Parquet part files, or None for other sources."""
    try:
        metadata = rows.metadataColumn("_metadata")
        rows.select(metadata.row_index)
    except AnalysisException:
        return None
    return RowOrder(
        struct(length(metadata.file_path), metadata.file_path), [metadata.row_index]
    )


def with_group_rank(
    rows: DataFrame, name: str, group_col: str, order: RowOrder
) -> DataFrame:
    """Add a consecutive, zero-based row number per group as ``name``. Slices are numbered separately, then offset."""
    slice_col = unused_column_name(rows, "cell")
    offset_col = unused_column_name(rows, "before")
    sliced = rows.withColumn(
        slice_col, struct(col(group_col).alias("group"), order.slice.alias("slice"))
    )
    running_count = F.sum("count").over(
        Window.partitionBy(f"{slice_col}.group").orderBy(f"{slice_col}.slice")
    )
    offsets = (
        sliced.groupBy(slice_col)
        .count()
        .select(slice_col, (running_count - col("count")).alias(offset_col))
    )
    numbered = sliced.withColumn(
        name, row_number().over(Window.partitionBy(slice_col).orderBy(*order.within))
    )
    return (
        numbered.join(offsets, slice_col)
        .withColumn(name, col(offset_col) + col(name) - 1)
        .drop(slice_col, offset_col)
    )

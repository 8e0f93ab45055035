"""Sharding by jump consistent hashing (Lamping and Veach, 2014), in built-in expressions.

A key's shard follows from the key and the number of shards alone. Appending one shard to ``n``
moves a share of 1 / (n + 1) of the keys, all of them into the new shard.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    lit,
    raise_error,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from propensa.llm.frames import RowOrder, shuffled_order, with_group_rank

# The multiplier of the published algorithm's 64-bit congruential generator.
LCG_MULTIPLIER = 2862933555777941757

# A key jumps about ln(n) times. Even with 2**31 shards, fewer than one in 10**50 needs this many.
_MAX_JUMPS = 128

_LOW_32_MASK = (1 << 32) - 1


def jump_hash(key: Column, n_shards: int) -> Column:
    """The shard, from 0, of a non-null 64-bit key; equal to that of the published function."""
    if not 0 < n_shards < 1 << 31:
        raise ValueError(
            f"The number of shards must be a positive 32-bit integer; got {n_shards}"
        )

    def jump(state: Column, _: Column) -> Column:
        high, low = _lcg_step(state.high, state.low)
        stretch = float(1 << 31) / (shiftright(high, 1) + 1)
        onwards = _jump_state(
            high, low, state.target, ((state.target + 1) * stretch).cast("long")
        )
        return when(state.target < n_shards, onwards).otherwise(state)

    def landing(state: Column) -> Column:
        return when(state.target >= n_shards, state.shard).otherwise(
            raise_error("A key is still jumping")
        )

    zero = lit(0).cast("long")
    start = _jump_state(
        shiftrightunsigned(key, 32), key.bitwiseAND(_LOW_32_MASK), zero, zero
    )
    return aggregate(
        sequence(lit(1), lit(min(n_shards, _MAX_JUMPS))), start, jump, landing
    ).cast("int")


def shard_id(rows: DataFrame, n_shards: int, key: str = "doc_id") -> Column:
    """Each row's shard. Integer keys are used as they are, others are hashed first; null goes to shard 0."""
    is_integer = isinstance(rows.select(key).schema[0].dataType, IntegralType)
    number = col(key).cast("long") if is_integer else xxhash64(key)
    return jump_hash(when(col(key).isNotNull(), number).otherwise(0), n_shards)


def assign_shards(
    rows: DataFrame, n_shards: int, key: str = "doc_id", order: RowOrder | None = None
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a gapless position from 0 in that shard.

    Slots follow ``order``, by default a hash of ``doc_id`` and ``text``; no shard is sorted in one
    task. Rows with a null key go to shard 0. Repeated rows share a shard and each get a slot. The
    text plays no other part, and no rows give no rows.
    """
    sharded = rows.withColumn("shard", shard_id(rows, n_shards, key))
    return with_group_rank(
        sharded,
        "slot",
        "shard",
        order or shuffled_order(rows, ["doc_id", "text"], "slots"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` as a new table with a folder per shard, whose files follow the slots."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def rows_to_move(
    rows: DataFrame, n_shards: int, new_n_shards: int, key: str = "doc_id"
) -> DataFrame:
    """The rows whose shard changes with the number of shards, with ``shard`` and ``new_shard``."""
    shards = {
        "shard": shard_id(rows, n_shards, key),
        "new_shard": shard_id(rows, new_n_shards, key),
    }
    return rows.withColumns(shards).filter("shard != new_shard")


def _jump_state(high: Column, low: Column, shard: Column, target: Column) -> Column:
    return struct(
        high.alias("high"),
        low.alias("low"),
        shard.alias("shard"),
        target.alias("target"),
    )


def _lcg_step(high: Column, low: Column) -> tuple[Column, Column]:
    """``x * MULTIPLIER + 1`` modulo 2**64, on 32-bit halves because ANSI arithmetic does not wrap.

    The multiplier's low half is taken as signed, which keeps every product within a long.
    """
    times_high = (LCG_MULTIPLIER + (1 << 31)) >> 32
    times_low = LCG_MULTIPLIER - (times_high << 32)
    product = low * times_low + 1
    crossed = (high * times_low).bitwiseAND(_LOW_32_MASK) + (
        low * times_high
    ).bitwiseAND(_LOW_32_MASK)
    return (shiftright(product, 32) + crossed).bitwiseAND(
        _LOW_32_MASK
    ), product.bitwiseAND(_LOW_32_MASK)

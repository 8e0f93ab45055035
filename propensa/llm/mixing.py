"""Mix sources to target weights with Pfair scheduling (Baruah et al., 1996), using built-in Spark expressions.

Each source is shuffled and split into blocks. For a source with normalized weight ``w``, block ``k`` is
released at slot ``floor(k / w)`` and due before slot ``ceil((k + 1) / w)``. Each slot is assigned the
released block with the earliest deadline. After any ``t`` slots, the number of blocks scheduled from
each source differs from ``w * t`` by less than one.

Sources of equal weight have the same releases and deadlines. They form a *tier* and share its *turns*
round-robin, so the scheduler state is one counter per tier, regardless of the number of sources.
Slots are split into *spans*, which are scheduled in parallel, each from its exact initial state.
The schedule repeats with a period equal to the sum of the weights, which can be arbitrarily large.
"""

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from types import EllipsisType
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    zip_with,
)

from propensa.functions.sql import quote_identifier
from propensa.llm.frames import (
    broadcast_if_small,
    checkpoint_and_cleanup,
    shuffled_order,
    unused_column_name,
    with_group_rank,
)
from propensa.operators.ordering import with_position, with_rank
from propensa.runtime import create_local_df, lookup

BLOCK_ROWS = 4

# Sentinel weight key that groups all unlisted sources into a single stream.
OTHERS = ...

Source = str | None | EllipsisType
Weights = Mapping[Source, int] | DataFrame

_READ_COLUMNS = ("doc_id", "text", "source")

# A *stream* is the unit of weighting. The prefix keeps named sources distinct from special streams and sorted first.
_NAMED_STREAM_PREFIX = "named "
_SPECIAL_STREAMS = {None: "null", OTHERS: "others"}

# Maximum blocks per join key when joining blocks to their stream, to avoid skew from large sources.
_BLOCKS_PER_PART = 10_000


class _Tier(NamedTuple):
    weight: int
    n_streams: int


def schedule_sources(
    docs: DataFrame, weights: Weights, block_rows: int = BLOCK_ROWS, seed: int = 0
) -> DataFrame:
    """Assign each document a position in a weighted mixture of the sources listed in ``weights``.

    Weights are integers, given as a mapping or as a DataFrame with one ``weight`` per ``source``.
    A DataFrame may also include a ``quota``, the number of blocks after which the source is exhausted.

    Adds the source's normalized ``weight``; the document's ``block`` within its source, with that block's
    ``release``, ``deadline`` and ``slot``; ``position``, a global sort key; and ``selected``.
    The mixture ends at the first slot whose source is exhausted, and later documents are not selected.
    Only a source's last block can be partial, which leaves a gap in the positions.

    ``None`` matches the null source, and ``OTHERS`` groups all unlisted sources. An unweighted source
    has weight 0, no schedule and no selected rows; a weighted source with no documents ends the mixture
    at its first slot. Deadline ties are broken by each tier's first source name, then by name within the tier.
    Duplicate rows count separately, text only affects the random order, and empty input returns no rows.
    """
    _check_block_rows(block_rows)
    spark = docs.sparkSession
    stream_col, rank_col, plan_col, slot_col = (
        unused_column_name(docs, name) for name in ("stream", "rank", "plan", "won")
    )
    rows = _with_stream(docs, stream_col, weights)
    block_counts = rows.groupBy(col(stream_col).alias("stream")).agg(
        _ceil_div(count("*"), block_rows).alias("blocks")
    )
    streams, tiers = _build_tiers(_weight_table(spark, weights), block_counts)
    period = sum(tier.weight * tier.n_streams for tier in tiers)
    cycle = broadcast_if_small(
        _edf_cycle(spark, tiers, period, _slots_needed(streams, period)).toDF(slot_col)
    )

    def with_slot(blocks: DataFrame, block: Column) -> DataFrame:
        plan = col(plan_col)
        assignment = col(slot_col)
        turn = block % plan.weight * plan.group_size + plan.rank - 1
        joined = blocks.join(
            cycle,
            (assignment.weight == plan.weight) & (assignment.turn == turn),
            "left",
        )
        return joined.withColumn(
            slot_col, _floor_div(block, plan.weight) * period + assignment.slot
        )

    plan, slot = col(plan_col), col(slot_col)
    end_slot = (
        with_slot(streams.select(struct("*").alias(plan_col)), plan.usable)
        .agg(F.min(slot))
        .first()[0]
        or 0
    )

    ranked = with_group_rank(
        rows,
        rank_col,
        stream_col,
        shuffled_order(docs, ["doc_id", "text"], f"mixture {seed}"),
    )
    block = _floor_div(col(rank_col), block_rows)
    salted_streams = streams.withColumn(
        "part", explode(sequence(lit(0), _floor_div(col("blocks"), _BLOCKS_PER_PART)))
    )
    join_condition = (plan.stream == col(stream_col)) & (
        plan.part == _floor_div(block, _BLOCKS_PER_PART)
    )
    planned = ranked.join(
        lookup(salted_streams.select(struct("*").alias(plan_col))),
        join_condition,
        "left",
    )
    schedule_cols = {
        "weight": coalesce(plan.weight / max(period, 1), lit(0.0)),
        "block": when(plan.isNotNull(), block),
        "release": _release_slot(block, plan.weight, period),
        "deadline": _deadline_slot(block, plan.weight, period),
        "slot": slot,
        "position": slot * block_rows + col(rank_col) % block_rows,
        "selected": coalesce(slot < end_slot, lit(False)),
    }
    return (
        with_slot(planned, block)
        .withColumns(schedule_cols)
        .drop(stream_col, rank_col, plan_col, slot_col)
    )


def mix_sources(
    docs: DataFrame, weights: Weights, block_rows: int = BLOCK_ROWS, seed: int = 0
) -> DataFrame:
    """Return the documents selected by ``schedule_sources``, unchanged and in mixture order."""
    extra_cols = docs.drop(*_READ_COLUMNS).columns
    rows = docs.select(
        *_READ_COLUMNS, struct(*map(quote_identifier, extra_cols)).alias("others")
    )
    mixture = (
        schedule_sources(rows, weights, block_rows, seed)
        .filter("selected")
        .orderBy("position")
    )
    return mixture.select(*_READ_COLUMNS, "others.*").select(
        *map(quote_identifier, docs.columns)
    )


def balanced_weights(
    docs: DataFrame, budget_share: float, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Compute the most uniform weights that sample ``budget_share`` of the documents without replacement.

    Small sources are used in full and large sources split the remaining budget evenly, as in
    UniMax (Chung et al., 2023). The number of blocks allocated to each ``source`` is returned as both
    ``weight`` and ``quota``. Leftover blocks go to the largest sources, one each.

    Supports any number of sources, such as one per web host. Each gets at least one block, even if
    that exceeds the budget.
    """
    _check_block_rows(block_rows)
    if not 0 < budget_share <= 1:
        raise ValueError(
            f"The budget must be a share above 0 and up to 1; got {budget_share}"
        )
    source_sizes = checkpoint_and_cleanup(
        docs.groupBy("source").agg(count("*").alias("n_docs"))
    )
    # Safe to collect: n documents yield fewer than sqrt(2n) distinct source sizes.
    histogram = sorted(source_sizes.groupBy("n_docs").count().collect(), reverse=True)
    total_docs = sum(size * n_sources for size, n_sources in histogram)

    def count_docs_used(block_cap: int) -> int:
        return sum(
            min(size, block_cap * block_rows) * n_sources
            for size, n_sources in histogram
        )

    budget = round(budget_share * total_docs)
    block_cap = max(
        1, bisect_right(range(total_docs + 1), budget, key=count_docs_used) - 1
    )
    remaining_budget = budget - count_docs_used(block_cap)
    n_extra_blocks = 0
    for size, n_sources in histogram:
        extra_docs = min(size - block_cap * block_rows, block_rows)
        if extra_docs > 0 and remaining_budget > 0:
            n_allocated = min(n_sources, -(-remaining_budget // extra_docs))
            remaining_budget = remaining_budget - n_allocated * extra_docs
            n_extra_blocks = n_extra_blocks + n_allocated

    source_cap = (col("position") <= n_extra_blocks).cast("long") + block_cap
    allocated_blocks = least(_ceil_div(col("n_docs"), block_rows), source_cap)
    ranked = with_position(source_sizes, [desc("n_docs"), "source"])
    return ranked.select(
        "source", allocated_blocks.alias("weight"), allocated_blocks.alias("quota")
    )


def _check_block_rows(block_rows: int) -> None:
    if block_rows < 1:
        raise ValueError(f"A block must have at least one document; got {block_rows}")


def _source_stream() -> Column:
    return coalesce(
        concat(lit(_NAMED_STREAM_PREFIX), col("source")), lit(_SPECIAL_STREAMS[None])
    )


def _weight_table(spark: SparkSession, weights: Weights) -> DataFrame:
    """Validate the weights and return one row per ``stream`` with its ``weight`` and nullable ``quota``."""
    error_message = "Weights must be whole numbers from 0, such as percentages, and one for each source"
    if not isinstance(weights, DataFrame):
        if any(
            not isinstance(weight, int) or weight < 0 for weight in weights.values()
        ):
            raise ValueError(error_message)
        records = [
            (
                _SPECIAL_STREAMS.get(source) or _NAMED_STREAM_PREFIX + source,
                weight,
                None,
            )
            for source, weight in weights.items()
        ]
        return create_local_df(spark, records, "stream string, weight long, quota long")
    quota = col("quota") if "quota" in weights.columns else lit(None)
    stream_weights = checkpoint_and_cleanup(
        weights.groupBy(_source_stream().alias("stream")).agg(
            F.min("weight").cast("long").alias("weight"),
            F.min(quota.cast("long")).alias("quota"),
            expr(
                "count(*) = 1 AND count_if(weight >= 0 AND weight % 1 = 0) = 1 AS is_sound"
            ),
        )
    )
    if not stream_weights.filter("NOT is_sound").isEmpty():
        raise ValueError(error_message)
    return stream_weights.drop("is_sound")


def _with_stream(docs: DataFrame, stream_col: str, weights: Weights) -> DataFrame:
    """Add each document's stream based on its source. Unlisted sources map to ``OTHERS`` if it is in ``weights``."""
    if isinstance(weights, DataFrame) or OTHERS not in weights:
        return docs.withColumn(stream_col, _source_stream())
    listed_streams = _weight_table(docs.sparkSession, weights).select(
        col("stream").alias(stream_col)
    )
    joined = docs.join(
        broadcast(listed_streams), _source_stream() == col(stream_col), "left"
    )
    return joined.withColumn(
        stream_col, coalesce(stream_col, lit(_SPECIAL_STREAMS[OTHERS]))
    )


def _build_tiers(
    weights: DataFrame, block_counts: DataFrame
) -> tuple[DataFrame, list[_Tier]]:
    """Return the positive-weight streams, with weights divided by their GCD, and their tiers in tie-break order.

    Each stream has its ``rank`` in its tier, the tier's ``group_size``, and its total ``blocks`` and ``usable`` blocks.
    """
    weighted = weights.filter("weight > 0")
    # Safe to collect: positive integers that sum to n have fewer than sqrt(2n) distinct values.
    tier_rows = sorted(
        weighted.groupBy("weight").agg(F.min("stream"), count("*")).collect(),
        key=lambda row: row[1],
    )
    divisor = math.gcd(*(row.weight for row in tier_rows)) or 1
    ranked = (
        with_rank(weighted, ["weight"], ["stream"])
        .join(block_counts, "stream", "left")
        .fillna({"blocks": 0})
    )
    streams = ranked.withColumns(
        {
            "weight": _floor_div(col("weight"), divisor),
            "usable": least("blocks", "quota"),
        }
    )
    return checkpoint_and_cleanup(streams.drop("quota")), [
        _Tier(weight // divisor, n_streams) for weight, _, n_streams in tier_rows
    ]


def _slots_needed(streams: DataFrame, period: int) -> int:
    """Return the number of slots needed for all blocks and the first unavailable one, capped at one cycle."""
    last_deadline = F.max(_deadline_slot(col("blocks") - 1, col("weight"), period))
    first_missing_deadline = F.min(_deadline_slot(col("usable"), col("weight"), period))
    return min(
        period,
        streams.agg(greatest(last_deadline, first_missing_deadline)).first()[0] or 0,
    )


def _edf_cycle(
    spark: SparkSession, tiers: Sequence[_Tier], period: int, n_slots: int
) -> DataFrame:
    """Schedule ``n_slots`` earliest deadline first, returning structs of tier ``weight``, ``turn`` and ``slot``.

    Each span is first simulated with no initial backlog, which gives an upper bound on each tier's turn
    count. The exact initial states are derived from those bounds, and each span is then rerun from its own state.
    """
    weights = lit([tier.weight for tier in tiers]).cast("array<bigint>")
    tier_sizes = lit([tier.n_streams for tier in tiers]).cast("array<bigint>")
    # Keep spans long relative to their state, so the collected states are much smaller than the schedule.
    span_size = max(math.isqrt(n_slots), 16 * len(tiers), 1)
    n_tasks = min(n_slots // span_size + 1, 2 * spark.sparkContext.defaultParallelism)
    slots = sequence("start", least(col("start") + span_size, lit(n_slots)) - 1)
    span_result = _edf_span(slots, col("taken"), weights, tier_sizes, period)

    released = zip_with(
        weights,
        tier_sizes,
        lambda weight, size: _ceil_div(col("start") * weight, period) * size,
    )
    trial_spans = (
        spark.range(0, n_slots, span_size, n_tasks)
        .toDF("start")
        .withColumn("taken", released)
    )
    states = [(0, [0] * len(tiers))] if n_slots else []
    for start, max_turns in sorted(
        trial_spans.select("start", span_result.taken).collect()
    )[:-1]:
        states.append(
            (
                start + span_size,
                _turns_taken_before(
                    start + span_size, states[-1][1], max_turns, tiers, period
                ),
            )
        )

    spans = create_local_df(spark, states, "start long, taken array<long>").repartition(
        n_tasks
    )
    return spans.select(
        "start", posexplode(span_result.winners).alias("offset", "winner")
    ).select(
        struct(
            get(weights, (col("winner") % F.size(weights)).cast("int")).alias("weight"),
            _floor_div(col("winner"), F.size(weights)).alias("turn"),
            (col("start") + col("offset")).alias("slot"),
        )
    )


def _edf_span(
    slots: Column,
    initial_turns: Column,
    weights: Column,
    tier_sizes: Column,
    period: int,
) -> Column:
    """Schedule ``slots``. Return the turns ``taken`` per tier and the ``winners``, encoded as turn * n_tiers + tier."""

    def assign_slot(state: Column, slot: Column) -> Column:
        def get_candidate(turn: Column, tier: Column) -> Column:
            block = _floor_div(turn, get(tier_sizes, tier))
            weight = get(weights, tier)
            priority = struct(
                _deadline_slot(block, weight, period).alias("deadline"),
                tier.alias("tier"),
            )
            return when(_release_slot(block, weight, period) <= slot, priority)

        def update_state(acc: Column, winner: Column) -> Column:
            turn_counts = transform(
                acc.taken,
                lambda turn, tier: when(tier == winner, turn + 1).otherwise(turn),
            )
            winners = array_append(
                acc.winners, get(acc.taken, winner) * F.size(weights) + winner
            )
            return struct(turn_counts.alias("taken"), winners.alias("winners"))

        # Aggregate over a single-element array so the winner is evaluated once instead of once per tier.
        return aggregate(
            array(array_min(transform(state.taken, get_candidate)).tier),
            state,
            update_state,
        )

    return aggregate(
        slots,
        struct(
            initial_turns.alias("taken"), array().cast("array<bigint>").alias("winners")
        ),
        assign_slot,
    )


def _turns_taken_before(
    end_slot: int,
    initial_turns: Sequence[int],
    max_turns: Sequence[int],
    tiers: Sequence[_Tier],
    period: int,
) -> list[int]:
    """Count each tier's turns before ``end_slot``: all due turns first, then others by deadline up to ``max_turns``."""
    n_due = [end_slot * tier.weight // period for tier in tiers]
    turn_counts = [
        max(turns, blocks * tier.n_streams)
        for turns, blocks, tier in zip(initial_turns, n_due, tiers)
    ]
    deadlines = [
        -(-(blocks + 1) * period // tier.weight) for blocks, tier in zip(n_due, tiers)
    ]
    free_slots = end_slot - sum(turn_counts)
    for tier_index in sorted(range(len(tiers)), key=deadlines.__getitem__):
        early_turns = min(free_slots, max_turns[tier_index] - turn_counts[tier_index])
        turn_counts[tier_index], free_slots = (
            turn_counts[tier_index] + early_turns,
            free_slots - early_turns,
        )
    return turn_counts


def _release_slot(block: Column, weight: Column, period: int) -> Column:
    return _floor_div(block * period, weight)


def _deadline_slot(block: Column, weight: Column, period: int) -> Column:
    return _ceil_div((block + 1) * period, weight)


def _floor_div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _ceil_div(dividend: Column, divisor: Column | int) -> Column:
    return _floor_div(dividend + divisor - 1, divisor)

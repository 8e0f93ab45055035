"""Client-level operators: duplicates, distinct counts, placeholder IDs and group transitions."""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    max_by,
    min_by,
    when,
)

from propensa.operators.ordering import cumulative_window
from propensa.operators.priority import deduplicate_clients, priority_order
from propensa.operators.skew import salted_join
from propensa.runtime import materialize
from propensa.schema import GROUP, TLV

# 2**14 buckets give a distinct count a standard error of about 0.8%.
HLL_PRECISION_BITS = 14

# A document ID in at least this share of a period's rows is reported as frequent.
FREQUENT_CLIENT_MIN_SHARE = 0.002


def find_duplicate_clients(tlv_df: DataFrame) -> DataFrame:
    """Find clients with multiple rows in a period, reporting the kept row and the highest dropped TLV."""
    client_keys = ["period_no", "coddoc"]
    coddoc = coalesce("key_value", lit("")).alias("coddoc")
    clients_df = materialize(
        tlv_df.select("period_no", coddoc, "row_id", "codunicocli", TLV)
    )
    counts_df = clients_df.groupBy(*client_keys).agg(
        count("*").alias("n_rows"), count_distinct("codunicocli").alias("n_codes")
    )
    # Spark also applies this window limit before the shuffle, so a placeholder ID does not cause skew.
    row_number = F.row_number().over(
        Window.partitionBy(*client_keys).orderBy(*priority_order())
    )
    top_two_df = clients_df.withColumn("place", row_number).filter("place <= 2")
    summary_df = top_two_df.groupBy(*client_keys).agg(
        min_by("row_id", "place").alias("kept_row_id"),
        min_by(TLV, "place").alias("kept_tlv"),
        max_by(TLV, "place").alias("best_dropped_tlv"),
    )
    return counts_df.filter("n_rows > 1").join(summary_df, client_keys)


def get_client_priorities(grouped_df: DataFrame) -> DataFrame:
    """Return the highest-priority row per client and period, ignoring rows with a null key or TLV."""
    valid_df = grouped_df.filter(col("key_value").isNotNull() & col(TLV).isNotNull())
    deduplicated_df = deduplicate_clients(
        valid_df.select("period_no", "key_value", "row_id", TLV, GROUP)
    )
    return deduplicated_df.withColumnsRenamed(
        {"key_value": "coddoc", TLV: "puntuacion", GROUP: "grupo_ejec"}
    )


def compute_group_transitions(
    priorities_df: DataFrame, periods: Sequence[int]
) -> DataFrame:
    """Return each client's ``old_group`` and ``new_group`` for consecutive pairs of the sorted ``periods``.

    Each row is emitted as the new state of its own period and the old state of the next, so a
    single aggregation replaces a full outer self-join.
    """
    period_pairs = ", ".join(
        f"{earlier}, {later}" for earlier, later in pairwise(periods)
    )
    next_period = (
        f"try_element_at(CAST(map({period_pairs}) AS map<int, int>), period_no)"
    )
    states_df = priorities_df.selectExpr(
        "coddoc",
        f"stack(2, period_no, NULL, grupo_ejec, {next_period}, grupo_ejec, NULL)"
        " AS (later_period, old_group, new_group)",
    )
    comparable_df = states_df.filter(col("later_period").isin(list(periods[1:])))
    return comparable_df.groupBy(col("later_period").alias("period_no"), "coddoc").agg(
        F.max("old_group").alias("old_group"), F.max("new_group").alias("new_group")
    )


def build_change_feed(transitions_df: DataFrame) -> DataFrame:
    """Return the rows whose group changed, classified as ``added``, ``removed`` or ``regrouped``."""
    old_group = col("old_group")
    new_group = col("new_group")
    change_type = (
        when(old_group.isNull(), "added")
        .when(new_group.isNull(), "removed")
        .otherwise("regrouped")
    )
    changed_df = transitions_df.filter(~old_group.eqNullSafe(new_group))
    return changed_df.select(
        "period_no", "coddoc", change_type.alias("change_type"), old_group, new_group
    )


def count_group_migrations(transitions_df: DataFrame) -> DataFrame:
    """Count clients per period and group transition; group 0 means "not on the list"."""
    migrations_df = transitions_df.fillna(0).withColumnsRenamed(
        {"old_group": "from_group", "new_group": "to_group"}
    )
    return migrations_df.groupBy("period_no", "from_group", "to_group").agg(
        count("*").alias("n_clients")
    )


def merge_priorities(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` into ``stored``, keeping each client's latest row and the union of its ``periods``.

    For the same period the incoming row takes precedence, so a corrected delivery replaces the original.
    """
    use_incoming = "stored.period_no IS NULL OR incoming.period_no >= stored.period_no"
    update_columns = (
        name for name in stored.columns if name not in ("coddoc", "periods")
    )
    return (
        stored.alias("stored")
        .join(incoming.alias("incoming"), "coddoc", "full")
        .selectExpr(
            "coddoc",
            *(
                f"if({use_incoming}, incoming.{name}, stored.{name}) AS {name}"
                for name in update_columns
            ),
            "sort_array(array_union(coalesce(stored.periods, array()), coalesce(incoming.periods, array()))) AS periods",
        )
    )


def with_client_kind(df: DataFrame, training_df: DataFrame) -> DataFrame:
    """Add ``client_kind``, classifying each row's client by its ``split`` in ``training_df``.

    A client is ``fitted`` if any of its rows was in the train split, else ``tested`` if any was in the
    test split, else ``new``. Null (``missing``) and all-zero (``placeholder``) IDs identify no client.
    """
    train_test_df = training_df.filter("split IN ('train', 'test')")
    known_clients_df = train_test_df.groupBy("key_value").agg(
        F.max(col("split") == "train").alias("was_fitted")
    )
    client_kind = (
        when(col("key_value").isNull(), "missing")
        .when(col("key_value").rlike(r"\A0+\z"), "placeholder")
        .when(col("was_fitted"), "fitted")
        .when(~col("was_fitted"), "tested")
        .otherwise("new")
    )
    joined_df = salted_join(materialize(df), known_clients_df, ["key_value"], "row_id")
    return joined_df.select(*df.columns, client_kind.alias("client_kind"))


def estimate_distinct_clients(df: DataFrame) -> DataFrame:
    """Estimate per-period and cumulative distinct client counts in a single scan."""
    sketches_df = df.groupBy("period_no").agg(
        count("*").alias("n_rows"),
        hll_sketch_agg("key_value", HLL_PRECISION_BITS).alias("sketch"),
    )
    # The unpartitioned window only processes one sketch per period.
    cumulative_sketch = hll_union_agg("sketch").over(
        cumulative_window([], ["period_no"])
    )
    return sketches_df.select(
        "period_no",
        "n_rows",
        hll_sketch_estimate("sketch").alias("n_clients"),
        hll_sketch_estimate(cumulative_sketch).alias("n_clients_to_date"),
    )


def find_frequent_clients(
    df: DataFrame, min_share: float = FREQUENT_CLIENT_MIN_SHARE
) -> DataFrame:
    """Find document IDs in at least ``min_share`` of a period's rows, without shuffling every client.

    The frequent-items sketch overcounts by less than a fifth of that threshold, so every ID that
    meets it is reported and none below half of it is.
    """
    top_k = math.ceil(2 / min_share)
    top_k_df = (
        df.filter("key_value IS NOT NULL")
        .groupBy("period_no")
        .agg(
            expr(f"approx_top_k(key_value, {top_k}, {10 * top_k}) AS frequent"),
            count("*").alias("n_period_rows"),
        )
    )
    candidates_df = top_k_df.selectExpr(
        "period_no", "inline(frequent) AS (key_value, n_rows)", "n_period_rows"
    )
    return candidates_df.filter(col("n_rows") / col("n_period_rows") >= min_share)

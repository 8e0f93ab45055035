"""Tests for the shared helpers that reduce input size and skew in large joins."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64

from propensa.llm.frames import bloom_prefilter, salted_join
from propensa.runtime import use_default_settings, create_local_df


def make_hash_df(spark, n_rows):
    return spark.range(n_rows).select(
        "id", xxhash64("id").alias("hash"), lit("extra").alias("_bits")
    )


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = make_hash_df(spark, 110_000)
    filtered_df = bloom_prefilter(
        df, make_hash_df(spark, 10_000), "hash", n_cells=1_000
    )
    assert filtered_df.columns == df.columns
    counts = dict(filtered_df.groupBy(col("id") < 10_000).count().collect())
    assert counts[True] == 10_000 and counts[False] == pytest.approx(
        100_000 / 16, rel=0.1
    )
    assert bloom_prefilter(df, make_hash_df(spark, 0), "hash").isEmpty()


def test_salted_join_matches_plain_join_and_spreads_hot_key_across_partitions(spark):
    skewed_df = create_local_df(
        spark,
        [*((n, 1) for n in range(300)), (0, 1), (7, 2), (8, 3), (9, None)],
        "id long, key long",
    )
    lookup_df = create_local_df(
        spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "key long, value string"
    )
    with use_default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_rows = (
            salted_join(skewed_df, lookup_df, "key", ["id"])
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert Counter(row[:-1] for row in joined_rows) == Counter(
        map(tuple, skewed_df.join(lookup_df, "key").collect())
    )
    assert len({row.task for row in joined_rows if row.key == 1}) > 1

"""Tests for jump consistent hashing and contiguous slot numbering within shards."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from propensa.llm.frames import file_order
from propensa.llm.sharding import assign_shards, jump_hash, rows_to_move, write_shards
from propensa.runtime import use_default_settings, create_local_df
from tests.llm import brute, made_up
from tests.support.brute import grouped


@pytest.mark.parametrize("n_shards", [1, 2, 16, 1000, 2**31 - 1])
def test_jump_hash_matches_published_algorithm(spark, n_shards):
    rng = random.Random(1)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        2**32 - 1,
        *(rng.randrange(-(2**63), 2**63) for _ in range(500)),
    ]
    actual_df = create_local_df(spark, zip(keys), "key long").select(
        "key", jump_hash(col("key"), n_shards)
    )
    assert dict(actual_df.collect()) == {
        key: brute.jump_hash(key, n_shards) for key in keys
    }


def test_adding_shard_moves_proportional_share_to_new_shard_only(spark):
    moved = rows_to_move(
        spark.range(17_000).selectExpr("concat('key ', id) AS url"), 16, 17, key="url"
    ).collect()
    assert {row.new_shard for row in moved} == {16}
    assert len(moved) == pytest.approx(1000, rel=0.1)


def test_edge_case_rows_get_contiguous_slots(spark):
    docs = made_up.documents(spark, made_up.make_edge_case_rows())
    sharded_df = assign_shards(docs, 3)
    made_up.assert_only_adds_columns(sharded_df, docs, "shard slot")
    rows = sharded_df.collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        made_up.make_edge_case_rows()
    )
    assert all(row.shard == brute.jump_hash(row.doc_id or 0, 3) for row in rows)
    for shard_rows in grouped(rows, lambda row: row.shard).values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))


def test_hot_key_slot_assignment_is_distributed_and_partition_invariant(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "'' AS text", "'one host' AS host"
    )
    with use_default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        baseline_rows = (
            assign_shards(docs, 4, key="host")
            .select("doc_id", "slot", spark_partition_id())
            .collect()
        )
    assert max(Counter(row[2] for row in baseline_rows).values()) < 2000
    repartitioned_df = assign_shards(docs.repartition(7), 4, key="host").select(
        "doc_id", "slot"
    )
    assert dict(repartitioned_df.collect()) == {
        row.doc_id: row.slot for row in baseline_rows
    }
    assert sorted(row.slot for row in baseline_rows) == list(range(3000))


def test_slots_can_preserve_file_order(spark, tmp_path):
    docs = spark.range(300).selectExpr("id AS doc_id", "'mine' AS _metadata")
    assert file_order(docs) is None
    docs.orderBy(desc("doc_id")).write.parquet(str(tmp_path / "docs"))
    parquet_df = spark.read.parquet(str(tmp_path / "docs"))
    rows = assign_shards(parquet_df, 3, order=file_order(parquet_df)).collect()
    assert len(parquet_df.inputFiles()) > 1 and list(rows[0].asDict()) == [
        "doc_id",
        "_metadata",
        "shard",
        "slot",
    ]
    for shard_rows in grouped(
        sorted(rows, reverse=True), lambda row: row.shard
    ).values():
        assert [row.slot for row in shard_rows] == list(range(len(shard_rows)))


def test_shard_files_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(300).selectExpr("id AS doc_id", "'' AS text"), 2),
        str(tmp_path / "out"),
    )
    for shard in (0, 1):
        columns = pq.read_table(
            sorted(tmp_path.glob(f"out/shard={shard}/*.parquet"))
        ).to_pydict()
        assert columns["slot"] == list(range(len(columns["slot"])))
        assert sorted(columns["doc_id"]) == [
            n for n in range(300) if brute.jump_hash(n, 2) == shard
        ]


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(made_up.documents(spark, []), 16).collect() == []
    with pytest.raises(ValueError, match="shards"):
        assign_shards(made_up.documents(spark, []), 0)

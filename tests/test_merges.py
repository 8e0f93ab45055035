"""Tests for merges and upserts into keyed tables."""

import shutil
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from propensa.plans import upserts
from propensa.runtime import create_local_df
from propensa.sources.files import HadoopFileSystem
from propensa.sources.keyed_table import KeyedTable

COUNTS_SCHEMA = "part int, name string, n bigint"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path / "counts"), COUNTS_SCHEMA, ("part", "name"), "part"
    )


def add(table, rows, change_id=None):
    def sum_counts(existing_df, updates_df):
        return (
            existing_df.unionByName(updates_df)
            .groupBy("part", "name")
            .agg(F.sum("n").alias("n"))
        )

    table.merge(
        create_local_df(table.spark, rows, COUNTS_SCHEMA), sum_counts, change_id
    )


def test_upsert_does_not_rewrite_unaffected_partitions(spark, table):
    assert table.read().isEmpty()
    table.upsert(
        create_local_df(spark, [(1, "a", 1), (2, "b", 1), (2, "c", 1)], COUNTS_SCHEMA)
    )
    original_files = set(Path(table.path).glob("_part=1/*/*.parquet"))
    table.upsert(create_local_df(spark, [(2, "b", 5)], COUNTS_SCHEMA))
    assert sorted(table.read().collect()) == [(1, "a", 1), (2, "b", 5), (2, "c", 1)]
    assert (
        original_files
        and set(Path(table.path).glob("_part=1/*/*.parquet")) == original_files
    )


def test_merge_is_idempotent_per_change_id(table):
    for change_id in (0, 1, 1, 0):
        add(table, [(1, "a", 1)], change_id)
    assert table.read().collect() == [(1, "a", 2)]


def test_merge_interrupted_before_commit_applies_exactly_once_on_retry(
    table, monkeypatch
):
    def interrupt_commit(*_):
        raise InterruptedError

    add(table, [(1, "a", 1), (2, "b", 1)], 0)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopFileSystem, "create_text", interrupt_commit)
        add(table, [(1, "a", 10)], 1)
    assert sorted(table.read().collect()) == [(1, "a", 1), (2, "b", 1)]
    add(table, [(1, "a", 10)], 1)
    add(table, [(1, "a", 100)], 2)
    assert sorted(table.read().collect()) == [(1, "a", 111), (2, "b", 1)]


@pytest.mark.parametrize("partition_by", ["part", None])
def test_merge_fails_on_missing_data_files_without_corrupting_table(
    spark, tmp_path, partition_by
):
    table = KeyedTable(
        spark, str(tmp_path / "counts"), COUNTS_SCHEMA, ("part", "name"), partition_by
    )
    add(table, [(1, "a", 1), (1, "b", 1)])
    (version_dir,) = Path(table.path).glob("_part=*/*")
    shutil.move(version_dir, tmp_path / "out of reach")
    with pytest.raises(FileNotFoundError, match="lost its data"):
        add(table, [(1, "c", 1)])
    shutil.move(tmp_path / "out of reach", version_dir)
    assert sorted(table.read().collect()) == [(1, "a", 1), (1, "b", 1)]


def test_partition_emptied_by_merge_returns_no_stale_rows(spark, table):
    for _ in range(2):
        add(table, [(1, "a", 1), (2, "b", 1)])
    table.merge(
        create_local_df(spark, [(1, "a", 0)], COUNTS_SCHEMA),
        lambda existing_df, deletes_df: existing_df.join(
            deletes_df, "name", "left_anti"
        ),
    )
    assert table.read().collect() == [(2, "b", 2)]


def test_apply_rescoring_is_idempotent(spark, workspace):
    def create_scores_df(*rows):
        timestamped_rows = [
            (row_id, datetime(2025, 1, day), score) for row_id, day, score in rows
        ]
        return create_local_df(
            spark,
            timestamped_rows,
            "row_id bigint, scored_at timestamp_ntz, predictions double",
        )

    upserts.initialize_scores(
        create_scores_df((1, 5, 0.5), (2, 5, 0.5), (3, 5, 7.0)), workspace
    )
    updates_df = create_scores_df(
        (1, 4, 0.9), (2, 5, 0.6), (2, 9, None), (3, 1, 0.1), (1 << 30, 1, 0.2)
    )
    upserts.apply_rescoring(updates_df, workspace)
    merged_rows = sorted(upserts.current_scores(spark, workspace).read().collect())
    assert [row.score for row in merged_rows] == [0.5, 0.6, 0.1, 0.2]
    upserts.apply_rescoring(updates_df, workspace)
    assert (
        sorted(upserts.current_scores(spark, workspace).read().collect()) == merged_rows
    )
    assert spark.read.parquet(workspace.table("quarantine/score_updates")).select(
        "row_id"
    ).collect() == [(2,)]


def test_late_arriving_period_does_not_overwrite_newer_priority(spark, workspace):
    schema = (
        "period_no int, coddoc string, row_id bigint, puntuacion double, grupo_ejec int"
    )
    deliveries = {
        8: [(8, "a", 1, 0.8, 1), (8, "b", 2, 0.1, 9)],
        9: [(9, "a", 3, 0.3, 5)],
    }
    for period in (9, 8, 8):
        upserts.merge_period_priorities(
            create_local_df(spark, deliveries[period], schema), workspace
        )
    actual = sorted(upserts.open_client_table(spark, workspace).read().collect())
    assert actual == [("a", 9, 3, 0.3, 5, [8, 9]), ("b", 8, 2, 0.1, 9, [8])]

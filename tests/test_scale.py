"""Tests for query plan properties that only matter at scale and could otherwise regress unnoticed."""

import re
from pathlib import Path

import pytest

from propensa import runtime
from propensa.models.refit import refit_leaves
from propensa.models.scoring import score_cleaned
from propensa.models.trees import Node, Tree
from propensa.operators.auc import exact_auc
from propensa.operators.ordering import bucket_by_quantile
from propensa.plans import ingest
from propensa.queries import extracts, inputs, monitoring
from propensa.runtime import (
    collect_small,
    use_default_settings,
    lookup,
    materialize,
    get_shared_dir,
)
from propensa.streaming.drift import track_daily_psi


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def checkpoints(spark, monkeypatch):
    """Record the columns of each DataFrame checkpointed during a test."""
    recorded_columns = []
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: recorded_columns.append(df.columns) or original_checkpoint(df),
    )
    return recorded_columns


def test_report_prunes_unused_columns(spark, small_dir, plan_of):
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        plan_of(monitoring.threshold_sweep(spark, small_dir)),
    )
    assert sorted(read_schemas) == [
        "row_id:bigint,period_no:int,target:string",
        "row_id:bigint,predictions:double",
    ]


def test_cleaning_and_scoring_avoid_shuffle_and_push_down_period_filter(
    spark, small_dir, plan_of
):
    scores_df = score_cleaned(
        inputs.load_cleaned_rows(spark, small_dir),
        inputs.open_model_registry(spark, small_dir).latest().trees,
    )
    plan = plan_of(scores_df.filter("period_no = 10"))
    assert "Exchange" not in plan and "BatchEvalPython" not in plan
    assert "EqualTo(period_no,10)" in plan


@pytest.mark.parametrize(
    "query", [extracts.preprocess_periods, extracts.prepare_training_data]
)
def test_preprocessing_queries_avoid_joins_and_shuffles(
    spark, small_dir, plan_of, query
):
    with use_default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not re.search("Exchange|Join", plan_of(query(spark, small_dir)))


def test_period_files_are_parsed_once_without_checkpointing_raw_text(
    spark, tmp_path, workspace, plan_of, checkpoints
):
    (tmp_path / "p1_a.csv").write_text("key_value\n1\n")
    plan = plan_of(ingest.read_period_folder(spark, str(tmp_path), 1, workspace))
    assert "Scan parquet" in plan and "Generate" not in plan
    assert not any("line_text" in columns for columns in checkpoints)


def test_auc_shuffles_distinct_scores_once_after_aggregation(spark, plan_of):
    labelled_df = spark.range(100).selectExpr(
        "0 AS period_no", "id / 100 AS score", "int(id % 2) AS label"
    )
    exchanges = re.findall(
        r"Exchange (\w+)\((.*?), \d+\)",
        plan_of(exact_auc(labelled_df, ["period_no"]), "simple"),
    )
    shuffle_keys = [
        (partitioning, re.sub(r"#\d+", "", columns))
        for partitioning, columns in exchanges
    ]
    assert shuffle_keys == [
        ("hashpartitioning", "period_no"),
        ("hashpartitioning", "period_no, _slice"),
    ]
    assert (
        bucket_by_quantile(labelled_df, "score")
        .groupBy("_slice")
        .count()
        .filter("count > 40")
        .isEmpty()
    )


def test_refit_collected_row_count_is_independent_of_partition_count(
    spark, awkward_dir, monkeypatch
):
    cleaned_df = inputs.load_cleaned_rows(spark, awkward_dir).repartition(12)
    row_counts = []
    original_collect = type(cleaned_df).collect
    monkeypatch.setattr(
        type(cleaned_df),
        "collect",
        lambda df: row_counts.append(len(rows := original_collect(df))) or rows,
    )
    refit_leaves(cleaned_df, [Tree(0, (Node(leaf_value=0.0),))])
    assert row_counts == [1]


def test_broadcast_and_collect_enforce_size_limits(spark, plan_of, monkeypatch):
    monkeypatch.setattr(runtime, "SMALL_TABLE_ROWS", 10)
    with use_default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in plan_of(
            spark.range(99).join(lookup(spark.range(10)), "id")
        )
        assert "Broadcast" not in plan_of(
            spark.range(99).join(lookup(spark.range(11)), "id")
        )
        monkeypatch.setattr(runtime, "SMALL_TABLE_BYTES", 40)
        assert "Broadcast" not in plan_of(
            spark.range(99).join(lookup(spark.range(10)), "id")
        )
    with pytest.raises(ValueError, match="at most 10"):
        collect_small(spark.range(11), 10)


def test_checkpoints_use_shared_directory(spark):
    assert materialize(spark.range(3)).count() == 3
    assert get_shared_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    assert get_shared_dir(spark) in spark.sparkContext.getCheckpointDir()


def test_default_settings_respect_session_config_and_are_unset_on_exit(spark):
    partitions_key = "spark.sql.shuffle.partitions"
    max_records_key = "spark.sql.files.maxRecordsPerFile"
    with use_default_settings(spark, {partitions_key: "99", max_records_key: "5"}):
        assert (spark.conf.get(partitions_key), spark.conf.get(max_records_key)) == (
            "3",
            "5",
        )
    assert spark.conf.get(max_records_key, None) is None

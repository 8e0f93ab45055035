"""End-to-end tests for the monthly pipeline, backfill and CLI."""

import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from propensa import cli
from propensa.plans.backfill import backfill
from propensa.queries.inputs import open_model_registry
from propensa.queries.monitoring_sql import MONITOR_STORED_MODEL
from propensa.queries.scoring_sql import SCORE_PERIODS
from propensa.sources.tables import read_table
from tests.support import awkward, brute

RUN_DATE = date(2026, 3, 2)


def assert_beats_single_features_and_is_grouped(result, score_col, data_dir):
    rows_by_id = {
        row["row_id"]: row
        for row in brute.table(data_dir, "period_rows")
        if row["period_no"] == 10
    }
    assert sorted(row.row_id for row in result) == sorted(rows_by_id)
    auc = brute.auc(
        [brute.label(rows_by_id[row.row_id]) for row in result],
        [row[score_col] for row in result],
    )
    assert auc > brute.best_single_feature_auc(list(rows_by_id.values()))
    groups = sorted(
        (row.grupo_ejec_tlv for row in result if row.grupo_ejec_tlv), reverse=True
    )
    assert groups == [
        brute.execution_group(rank, len(groups)) for rank in range(1, len(groups) + 1)
    ]


@pytest.fixture
def command(spark, awkward_dir, workspace, capsys):
    """Return a function that runs a subcommand with the test workspace and edge-case models and captures stdout."""

    def run_command(*args):
        model_args = (
            []
            if args[0] in ("report", "postprocess", "prepare")
            else ["--model-tables", awkward_dir]
        )
        cli.main([*map(str, args), "--workspace", workspace.root, *model_args])
        return capsys.readouterr().out

    return run_command


def test_run_report_and_predict_commands_for_one_period(command, awkward_dir, tmp_path):
    with pytest.raises(FileNotFoundError):
        command("report")
    options = [
        "--mode",
        "inference",
        "--period",
        9,
        "--no-auto-retrain",
        "--athena-dir",
        tmp_path / "lake",
    ]
    result = json.loads(command("run", "--tables", awkward_dir, *options))
    assert (
        result.items()
        >= {
            "model_folder": awkward.LATEST_MODEL,
            "retrained": False,
            "n_scored": 15,
        }.items()
    )
    assert (tmp_path / "lake" / "scr_ec_omnicanal_9.txt" / "_SUCCESS").exists()
    assert "monto_promedio" in command("report")
    assert "monto_promedio" in command("report", "--file", "output_tlv_extrac_9.csv")
    assert (
        json.loads(command("predict", "--period", 9))["batches"][0]["rows_scored"] == 15
    )


def test_predict_scores_feature_file_and_preserves_available_id_columns(
    command, spark, awkward_dir, workspace, tmp_path
):
    path = tmp_path / "vars.csv"
    with pytest.raises(FileNotFoundError):
        command("predict", "--input", path)
    path.write_text("key_value,tea,ent_1erlntcrallsfm01_OTRO,age\n007,,True,40\n")
    result = json.loads(command("predict", "--input", path))
    assert result["dropped"] == ["age"] and "retired" in result["added"]

    features = {"tea": float("nan"), "ent_1erlntcrallsfm01_otro": 1}
    expected = brute.predict_probability(
        brute.load_trees(awkward_dir, awkward.LAST_MODIFIED_MODEL), features
    )
    exported = (
        spark.read.csv(workspace.folder("predictions/batch_name=vars.csv"), header=True)
        .first()
        .asDict()
    )
    assert exported | {"score": float(exported["score"])} == {
        "key_value": "007",
        "score": pytest.approx(expected),
    }
    assert (
        json.loads(command("model-info"))["model_folder"] == awkward.LAST_MODIFIED_MODEL
    )


def test_backfill_does_not_deliver_period_on_hold(command, awkward_dir, workspace):
    stages = json.loads(command("backfill", "--tables", awkward_dir, "--hold", 2))[
        "finished_stages"
    ]
    assert stages == [[1, "score"], [2, "score"], [9, "score"], [1, "deliver"]]
    assert [path.name for path in Path(workspace.destinations["s3"]).iterdir()] == [
        "scr_ec_omnicanal_1.txt"
    ]


def test_postprocess_joins_handover_files_by_row_position(
    command, spark, workspace, tmp_path
):
    (tmp_path / "post_10_m.csv").write_text("key_value,monto\na,100\n\nb,100\n")
    (tmp_path / "inference_m_10.csv").write_text("predictions\n0.9\n0.1\n")
    assert json.loads(command("postprocess", "--folder", tmp_path)) == {"records": 2}
    output_df = spark.read.csv(
        f"{workspace.tlv_folders['handover']}/output_tlv_m_10.csv", header=True
    )
    assert dict(output_df.select("key_value", "grupo_ejec_tlv").collect()) == {
        "a": "1",
        "b": "10",
    }
    assert Path(
        workspace.destinations["s3"], "model=m", "scr_ec_omnicanal_10.txt", "_SUCCESS"
    ).exists()
    assert "monto_promedio" in command("report", "--exports", "handover")
    with pytest.raises(FileNotFoundError, match="no TLV file"):
        command("report", "--exports", "main")


def test_cli_runs_query_by_name(spark, small_dir, tmp_path):
    cli.main(
        [
            "query",
            "profiling.class_balance",
            "--tables",
            small_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "out")).select("source").distinct().count()
        == 2
    )

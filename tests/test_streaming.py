"""Tests for streaming jobs that receive input incrementally and restart between batches."""

import os
from pathlib import Path

import pytest

from propensa.operators.cleaning import pack_features
from propensa.queries import inputs, streams_sql
from propensa.queries.extracts_sql import LANDING_CTES
from propensa.queries.inputs_sql import CLEANED_COLUMNS
from propensa.sources.tables import read_stream, read_table, table_path
from propensa.streaming import landing, matching, rescoring, scoring
from tests.support import awkward, brute
from tests.support.compare import assert_matches_sql


def backdate_mtime(path, years):
    mtime = path.stat().st_mtime - years * 365 * 86_400
    os.utime(path, (mtime, mtime))


def remove_last_checkpoint_commit(workspace):
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    (commits_dir,) = Path(workspace.folder("stream_progress")).glob("*/*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def in_instalments(spark, awkward_dir, tmp_path, workspace):
    """Run a job over two input batches, replaying the first after a simulated crash.

    With two tables, each batch of one has matching join keys in both batches of the other. The second
    batch simulates late-arriving data: its files are older than those already processed.
    """

    def run(job, *tables):
        for batch in (0, 1):
            for table_index, table in enumerate(tables):
                rows = brute.table(awkward_dir, table)
                batch_rows = [
                    row
                    for i, row in enumerate(rows)
                    if (i >> 3 * table_index) % 2 == batch
                ]
                path = tmp_path / "in [x]" / f"{table}.parquet" / f"{batch}.parquet"
                awkward.write_rows(path, table, batch_rows)
                backdate_mtime(path, years=batch)
            job(
                *(
                    read_stream(spark, str(tmp_path / "in [x]"), table)
                    for table in tables
                )
            ).awaitTermination()
            if batch == 0:
                remove_last_checkpoint_commit(workspace)

    return run


def test_scoring_stream(spark, awkward_dir, workspace, in_instalments):
    model = inputs.open_model_registry(spark, awkward_dir).latest()
    in_instalments(
        lambda stream_df: scoring.start_scoring_stream(stream_df, model, workspace),
        "period_rows",
    )
    scores_df = scoring.live_scores(spark, workspace).drop("model_folder")
    assert_matches_sql(scores_df, streams_sql.STREAM_SCORE_TLV, awkward_dir)


def test_latest_scores(spark, awkward_dir, workspace, in_instalments):
    in_instalments(
        lambda updates_df: rescoring.track_latest_scores(updates_df, workspace),
        "score_updates",
    )
    latest_df = rescoring.latest_scores(spark, workspace).read()
    actual_df = latest_df.selectExpr(
        "row_id", "score", "to_date(scored_at) AS score_date", "n_versions"
    )
    assert_matches_sql(actual_df, streams_sql.STREAM_LATEST_SCORES, awkward_dir)


def test_daily_summary(spark, awkward_dir, workspace, in_instalments):
    in_instalments(
        lambda updates_df: rescoring.track_daily_summary(updates_df, workspace),
        "score_updates",
    )
    summary_df = rescoring.open_daily_summary(spark, workspace).read().drop("score_sum")
    assert_matches_sql(summary_df, streams_sql.STREAM_SCORE_SUMMARY, awkward_dir)


def test_contact_list(spark, awkward_dir, workspace, in_instalments):
    in_instalments(
        lambda *streams: matching.track_contact_list(*streams, workspace),
        "period_rows",
        "period_scores",
    )
    contacts_df = (
        matching.contact_list(spark, workspace)
        .read()
        .withColumnRenamed("puntuacion_tlv", "puntuacion")
    )
    assert_matches_sql(contacts_df, streams_sql.STREAM_BEST_ROW_PER_CLIENT, awkward_dir)


def test_recall(spark, awkward_dir, workspace, in_instalments):
    in_instalments(
        lambda *streams: matching.track_recall(*streams, workspace),
        "period_rows",
        "period_scores",
    )
    assert_matches_sql(
        matching.live_recall(spark, workspace).read(),
        streams_sql.STREAM_RECALL_AT_50,
        awkward_dir,
    )


def test_recall_deduplicates_redelivered_rows_from_partitioned_input(
    spark, awkward_dir, tmp_path, workspace
):
    partition_cols_by_table = {"period_rows": ["period_no"], "period_scores": []}
    for _ in range(2):
        for name, cols in partition_cols_by_table.items():
            read_table(spark, awkward_dir, name).write.parquet(
                table_path(str(tmp_path), name), "append", cols
            )
        streams = (
            read_stream(spark, str(tmp_path), name) for name in partition_cols_by_table
        )
        matching.track_recall(*streams, workspace).awaitTermination()
    assert_matches_sql(
        matching.live_recall(spark, workspace).read(),
        streams_sql.STREAM_RECALL_AT_50,
        awkward_dir,
    )


def test_each_landed_file_is_cleaned_once_and_subfolders_are_ignored(
    spark, awkward_dir, tmp_path, workspace
):
    files = list(
        brute.grouped(
            brute.table(awkward_dir, "landing_lines"), lambda line: line["file_path"]
        ).items()
    )
    files += [
        (f"raw/{subfolder}/p10_old.csv", files[0][1])
        for subfolder in ("year=2024", "p10_folder.csv")
    ]
    for batch in (0, 1):
        for path, lines in files[batch::2]:
            (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / path).write_text("\n".join(line["line_text"] for line in lines))
            backdate_mtime(tmp_path / path, years=batch)
        landing.watch_period_files(
            spark, str(tmp_path / "raw"), workspace
        ).awaitTermination()
        if batch == 0:
            remove_last_checkpoint_commit(workspace)
    tables = landing.read_landed_tables(spark, workspace)
    expected_sql = f"WITH {LANDING_CTES} SELECT file_path[5:] AS file_path, period_no, {CLEANED_COLUMNS} FROM landed WHERE period_no > 0"
    for df in (tables.rows, tables.post.join(tables.features, ["row_id", "period_no"])):
        assert_matches_sql(
            pack_features(df, ["file_path", "period_no"]), expected_sql, awkward_dir
        )

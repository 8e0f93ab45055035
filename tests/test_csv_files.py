"""Tests for ingesting CSV folders from disk. All records are synthetic, and some are intentionally malformed."""

import gzip

import pytest

from propensa import runtime
from propensa.plans import ingest
from propensa.runtime import use_default_settings, create_local_df
from propensa.sources import csv_lines
from propensa.sources.csv_lines import read_lines
from propensa.sources.tables import LINES_SCHEMA


@pytest.fixture
def folder(tmp_path):
    path = tmp_path / "landing"
    path.mkdir()
    return path


def test_matches_columns_by_name_and_quarantines_malformed_lines(
    spark, folder, workspace
):
    (folder / "a.csv").write_bytes(
        b"\xef\xbb\xbfkey_value,monto\r\n007,1\r\n\r\n8\r\n9,2,surplus\r\n"
    )
    (folder / "b +%.csv").write_text(
        '"monto",other,key_value,monto\n3,x," a,b",4\n5,"x\nNA,x,null'
    )
    (folder / "c.csv.bak").write_text("key_value\nignored\n")
    df = ingest.ingest_training_folder(spark, str(folder), workspace)
    assert df.orderBy("row_id").select(
        "file_path", "key_value", "monto", "tea"
    ).collect() == [
        ("a.csv", "007", "1", None),
        ("a.csv", "8", None, None),
        ("b +%.csv", " a,b", "3", None),
        ("b +%.csv", None, None, None),
    ]
    assert sorted(
        spark.read.parquet(workspace.folder("quarantine/training_lines")).collect()
    ) == [
        ("a.csv", 5, "surplus_fields", "9,2,surplus"),
        ("b +%.csv", 3, "broken_quoting", '5,"x'),
    ]


def test_preserves_line_numbers_when_file_spans_partitions(spark, folder):
    text = "".join(f"line {line_no}\n" for line_no in range(1, 2001))
    (folder / "a.csv").write_text(text)
    (folder / "b.csv").write_text(text)
    (folder / "c.csv.gz").write_bytes(gzip.compress(text.encode()))
    with use_default_settings(
        spark,
        {
            "spark.sql.files.minPartitionNum": "14",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        lines_df = read_lines(spark, str(folder), "*")
    assert lines_df.rdd.getNumPartitions() > 10
    assert lines_df.filter("line_text = concat('line ', line_no)").count() == 6000


def test_reads_exactly_the_matching_top_level_files(spark, tmp_path, workspace):
    folder = tmp_path / "in [1] a=b"
    expected = [".c.csv", "_b ñ%41.csv", "_b.csv", "a.csv", "d{1}[*].csv"]
    for name in (*expected, "year=2024/old.csv", "folder.csv/part.csv", "_notes.txt"):
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(f"key_value\n{name}\n")
    (folder / "empty.csv").touch()
    df = ingest.ingest_training_folder(spark, str(folder), workspace)
    assert df.orderBy("row_id").select("file_path", "key_value").collect() == list(
        zip(expected, expected)
    )


@pytest.mark.parametrize(
    ("name", "content"),
    [("at 12:00.csv", b"key_value\n1\n"), ("hollow.gz", gzip.compress(b""))],
)
def test_unreadable_file_raises_error_with_file_name(spark, folder, name, content):
    (folder / "a.csv").write_text("key_value\n1\n")
    (folder / name).write_bytes(content)
    with pytest.raises(OSError, match=name):
        read_lines(spark, str(folder), "*")


def test_preserves_path_and_line_order_of_large_file_without_broadcast(
    spark, folder, workspace, monkeypatch
):
    monkeypatch.setattr(runtime, "SMALL_TABLE_ROWS", 0)
    monkeypatch.setattr(csv_lines, "BLOCK_LINES", 100)
    lines = ["key_value", *map(str, range(2, 1500)), "one,too many"]
    (folder / "long.csv").write_text("\n".join(lines))
    with use_default_settings(
        spark,
        {
            "spark.sql.files.minPartitionNum": "5",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        rows = (
            ingest.ingest_training_folder(spark, str(folder), workspace)
            .orderBy("row_id")
            .collect()
        )
    assert [(row.file_path, row.line_no, row.key_value) for row in rows] == [
        ("long.csv", line_no, str(line_no)) for line_no in range(2, 1500)
    ]
    assert spark.read.parquet(workspace.folder("quarantine/training_lines")).first()[
        :2
    ] == ("long.csv", 1500)


def test_reads_only_files_for_requested_period(spark, folder, workspace):
    (folder / "year=2024").mkdir()
    for name in (
        "p1_a.csv",
        "p10_a.csv",
        "P1_a.csv",
        "p1_a.txt",
        "year=2024/p1_old.csv",
    ):
        (folder / name).write_text(f"key_value\n{name}\n")
    df = ingest.read_period_folder(spark, str(folder), 1, workspace)
    assert df.select("period_no", "key_value").collect() == [(1, "p1_a.csv")]


def test_raises_when_no_file_matches(spark, folder, workspace):
    (folder / "p9_a.txt").write_text("key_value\n1\n")
    with pytest.raises(FileNotFoundError):
        ingest.ingest_training_folder(spark, str(folder), workspace)
    with pytest.raises(FileNotFoundError):
        ingest.read_period_folder(spark, str(folder / "absent"), 9, workspace)


@pytest.mark.parametrize("period", ["", None, "*", -1])
def test_rejects_invalid_period(spark, folder, workspace, period):
    with pytest.raises(ValueError, match="period"):
        ingest.read_period_folder(spark, str(folder), period, workspace)


def test_reload_delivery_is_idempotent(spark, workspace):
    existing_df = create_local_df(
        spark,
        [(5, 1, "kept"), (9, 2, "old")],
        "row_id bigint, period_no int, key_value string",
    )
    ingest.store_extracts(existing_df, workspace)
    files = {
        "p2_a.csv": ["key_value", "new", "new"],
        "p3_a.csv": ["key_value", "added", "a,b"],
    }
    numbered_lines = [
        (name, *line)
        for name, lines in files.items()
        for line in enumerate(lines, start=1)
    ]

    def apply_delivery():
        report_df = ingest.reload_delivery(
            create_local_df(spark, numbered_lines, LINES_SCHEMA), workspace
        )
        extracts_df = spark.read.parquet(workspace.folder("extracts")).select(
            *existing_df.columns
        )
        return dict(report_df.select("period_no", "action").collect()), sorted(
            extracts_df.collect()
        )

    actions, rows = apply_delivery()
    assert actions == {1: "kept", 2: "replaced", 3: "added"}
    assert [row.key_value for row in rows] == ["kept", "new", "new", "added"]
    assert len({row.row_id for row in rows}) == 4
    assert apply_delivery()[1] == rows
    assert spark.read.parquet(workspace.folder("quarantine/period_lines")).count() == 1

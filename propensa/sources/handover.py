"""Score files from external scorers, which have no join key and are matched to their post file by position.

``post_<period>_<model>.csv`` and ``inference_<model>_<period>.csv`` form a pair.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    get,
    greatest,
    lit,
    regexp_extract,
    size,
    when,
)

from propensa.functions.cells import as_label, as_number, as_score
from propensa.operators.ordering import cumulative_window
from propensa.runtime import materialize
from propensa.schema import POST_COLUMNS, TARGET
from propensa.sources import csv_lines

PAIR_KEYS = ("period_name", "model_name")

_POST_FILE_REGEX = r"\Apost_([0-9]+)_([^_]+)\.csv\z"
_SCORE_FILE_REGEX = r"\Ainference_([^_]+)_([0-9]+)\.csv\z"
_RAW_FILE_REGEX = r"\Ap([0-9]+)_[^/]*\.csv\z"


def validate_file_pairs(lines_df: DataFrame) -> DataFrame:
    """Return one row per file with its parsed name, its own and its paired file's record counts, and a ``status``."""
    files_df = lines_df.groupBy("file_path").agg(
        count_if(csv_lines.is_record()).alias("n_records")
    )
    path = col("file_path")
    is_post = path.rlike(_POST_FILE_REGEX)
    is_score = path.rlike(_SCORE_FILE_REGEX)

    def extract_name_part(post_group: int, score_group: int) -> Column:
        post_case = when(is_post, regexp_extract(path, _POST_FILE_REGEX, post_group))
        return post_case.when(
            is_score, regexp_extract(path, _SCORE_FILE_REGEX, score_group)
        )

    classified_df = files_df.select(
        path,
        when(is_post, "post")
        .when(is_score, "score")
        .otherwise("unknown")
        .alias("kind"),
        extract_name_part(1, 2).alias("period_name"),
        extract_name_part(2, 1).alias("model_name"),
        "n_records",
    )
    has_invalid_name = col("kind") == "unknown"
    n_records = col("n_records")
    pair_window = Window.partitionBy(*PAIR_KEYS, when(has_invalid_name, path))
    n_partner_records = when(
        count("*").over(pair_window) == 2,
        F.sum(n_records).over(pair_window) - n_records,
    )
    status = (
        when(has_invalid_name, "bad_name")
        .when(col("n_partner_records").isNull(), "no_partner")
        .when(col("n_partner_records") != n_records, "count_mismatch")
        .otherwise("ok")
    )
    return classified_df.withColumn("n_partner_records", n_partner_records).withColumn(
        "status", status
    )


def join_by_position(lines_df: DataFrame, validation_df: DataFrame) -> DataFrame:
    """Join valid file pairs by position, returning ``post_file``, ``record_no``, the post columns and ``score``."""
    files_df = materialize(
        _describe_checked_files(lines_df, validation_df.filter("status = 'ok'"))
    )
    post_records_df = csv_lines.parse_numbered_records(
        lines_df, csv_lines.with_layout(files_df.filter("kind = 'post'"), POST_COLUMNS)
    )
    join_keys = [*PAIR_KEYS, "record_no"]
    post_df = csv_lines.select_named_fields(
        post_records_df, POST_COLUMNS, ["file_path", *join_keys]
    )
    scores_df = _parse_scores(lines_df, files_df.filter("kind = 'score'")).select(
        *join_keys, "score"
    )
    return post_df.withColumnRenamed("file_path", "post_file").join(
        scores_df, join_keys
    )


def join_labels_by_position(
    score_lines_df: DataFrame, raw_lines_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Join score records to the labels in their period's raw files by position.

    A period's raw files, ``p<period>_*.csv``, are concatenated in name order. Returns the score files,
    with ``n_records``, ``n_raw_records`` and a ``status``; and their records, with ``score`` and ``label``.
    Labels are set only for files with status ``matched``, and are null for ``count_mismatch`` or ``no_raw_file``.
    """
    period_name = regexp_extract("file_path", _RAW_FILE_REGEX, 1)
    raw_files_df = (
        csv_lines.describe_files(raw_lines_df)
        .withColumn("period_name", period_name)
        .filter("period_name != ''")
    )
    record_offset = F.sum("n_records").over(
        cumulative_window(["period_name"], ["file_path"])
    ) - col("n_records")
    raw_files_df = materialize(raw_files_df.withColumn("earlier", record_offset))

    n_raw = col("n_raw_records")
    status = when(n_raw.isNull(), "no_raw_file").when(
        n_raw == col("n_records"), "matched"
    )
    score_files_df = materialize(
        _describe_checked_files(
            score_lines_df, validate_file_pairs(score_lines_df).filter("kind = 'score'")
        )
        .join(
            raw_files_df.groupBy("period_name").agg(
                F.sum("n_records").alias("n_raw_records")
            ),
            "period_name",
            "left",
        )
        .withColumn("status", status.otherwise("count_mismatch"))
    )

    raw_records_df = csv_lines.parse_numbered_records(
        raw_lines_df, csv_lines.with_layout(raw_files_df, [TARGET])
    )
    labels_df = csv_lines.select_named_fields(
        raw_records_df, [TARGET], ["period_name", "earlier", "record_no"]
    ).select(
        "period_name",
        (col("earlier") + col("record_no")).alias("record_no"),
        as_label(TARGET).alias("label"),
    )
    labeled_df = _parse_scores(score_lines_df, score_files_df).join(
        labels_df, ["period_name", "record_no"], "left"
    )
    return (
        score_files_df.select("file_path", "n_records", "n_raw_records", "status"),
        labeled_df.selectExpr(
            "file_path",
            "record_no",
            "score",
            "if(status = 'matched', label, NULL) AS label",
        ),
    )


def _describe_checked_files(lines_df: DataFrame, validation_df: DataFrame) -> DataFrame:
    return csv_lines.describe_files(lines_df).join(
        validation_df.select("file_path", "kind", *PAIR_KEYS), "file_path"
    )


def _parse_scores(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Parse score files into numbered records, reading ``score`` from ``predictions`` or else the first column."""
    score_index = greatest(array_position("header", "predictions") - 1, lit(0)).cast(
        "int"
    )
    layouts_df = files_df.withColumns(
        {"place": score_index, "width": size("header")}
    ).drop("header")
    records_df = csv_lines.parse_numbered_records(lines_df, layouts_df).withColumn(
        "cell", get("fields", "place")
    )
    return records_df.withColumn("number", as_number("cell")).withColumn(
        "score", as_score("number")
    )

"""Parsing of client extracts in the landing zone: ``training/*.csv`` and ``raw/p<period>_*.csv``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_except,
    col,
    count,
    count_if,
    lit,
    nullif,
    regexp_extract,
    size,
    when,
)

from propensa.operators.ordering import Slices
from propensa.runtime import materialize
from propensa.schema import EXTRACT_COLUMNS, FEATURES, TARGET
from propensa.sources import csv_lines
from propensa.sources.tables import EXTRACT_SCHEMA

TRAINING_FILE_GLOB = "*.csv"
PERIOD_FILE_GLOB = "p[0-9]*_*.csv"

# Source file and line number of each record.
LINEAGE_COLUMNS = ("file_path", "line_no")

RECORD_SCHEMA = f"{EXTRACT_SCHEMA}, file_path string, line_no bigint, problem string, line_text string"

_REJECTION_COLUMNS = ("problem", "line_text")
_PERIOD_FILE_REGEX = r"p([0-9]{1,9})_[^/]*\.csv\z"


def period_files(period: int) -> str:
    """Return the glob that matches one period's files."""
    return f"p{parse_period(period)}_*.csv"


def parse_period(period: int | str | None) -> int:
    """Parse ``period`` as a non-negative integer, raising ``ValueError`` if it is missing or invalid."""
    if not (str(period).isascii() and str(period).isdigit()):
        raise ValueError(f"A period number is required, such as 10; got {period!r}")
    return int(period)


def extract_file_period(folder: str = "") -> Column:
    """Extract the period from ``file_path``; null unless it is a period file directly under ``folder``."""
    digits = regexp_extract("file_path", rf"\A\Q{folder}\E{_PERIOD_FILE_REGEX}", 1)
    return nullif(digits, lit("")).cast("int")


def parse_extracts(
    lines_df: DataFrame, first_row_id: int = 0, required: Sequence[str] = ()
) -> DataFrame:
    """Parse extract files into records. Persist the result before splitting it into valid and rejected rows.

    Each record has ``row_id``, ``file_path``, ``line_no`` and the extract columns as strings; rejected
    lines also have ``problem`` and ``line_text``. ``row_id`` numbers lines from ``first_row_id`` across
    the files in name order, so IDs are deterministic regardless of input partitioning.
    Raises ``ValueError`` if a ``required`` column is missing from every file.
    """
    file_slices = Slices.of(csv_lines.describe_files(lines_df), [], ["file_path"])
    for name in required:
        if file_slices.rows.filter(array_contains("header", name)).isEmpty():
            raise ValueError(f"No file has the column {name!r}")
    layouts_df = csv_lines.with_layout(
        file_slices.running_totals(["n_lines"]), EXTRACT_COLUMNS
    )
    offsets_df = layouts_df.selectExpr(
        "file_path",
        "n_lines",
        "width",
        "places",
        "n_lines_upto - n_lines AS lines_before",
    )
    records_df = csv_lines.parse_records(lines_df, offsets_df).withColumns(
        {
            "row_id": col("lines_before") + col("line_no") + (first_row_id - 1),
            "line_text": when(col("problem").isNotNull(), col("line_text")),
        }
    )
    return csv_lines.select_named_fields(
        records_df, EXTRACT_COLUMNS, ["row_id", *LINEAGE_COLUMNS, *_REJECTION_COLUMNS]
    )


def filter_valid_records(records_df: DataFrame) -> DataFrame:
    """Return the successfully parsed records, without the rejection columns."""
    return records_df.filter("problem IS NULL").drop(*_REJECTION_COLUMNS)


def rejected(records_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the rejected records to quarantine, including any ``extra_columns``."""
    return records_df.filter("problem IS NOT NULL").select(
        *LINEAGE_COLUMNS, *_REJECTION_COLUMNS, *extra_columns
    )


def build_file_inventory(lines_df: DataFrame) -> DataFrame:
    """Return one row per landed file with its consuming job, accepted and rejected counts, and schema mismatches."""
    files_df = materialize(csv_lines.describe_files(lines_df))
    records_df = csv_lines.parse_records(
        lines_df, files_df.select("file_path", "n_lines", size("header").alias("width"))
    )
    is_accepted = col("problem").isNull()
    counts_df = records_df.groupBy("file_path").agg(
        count_if(is_accepted).alias("n_accepted"),
        count("problem").alias("n_rejected"),
        count_if(is_accepted & (size("fields") < col("width"))).alias("n_short"),
    )
    period = extract_file_period("raw/")
    read_by = (
        when(col("file_path").rlike(r"\Atraining/[^/]*\.csv\z"), "training")
        .when(period.isNotNull(), "inference")
        .otherwise("none")
    )
    return (
        files_df.join(counts_df, "file_path", "left")
        .fillna(0)
        .select(
            "file_path",
            read_by.alias("read_by"),
            period.alias("period_no"),
            "n_accepted",
            "n_rejected",
            "n_short",
            size(array_except(lit(list(FEATURES)), "header")).alias(
                "n_features_absent"
            ),
            size(array_except("header", lit(list(EXTRACT_COLUMNS)))).alias(
                "n_extra_columns"
            ),
            array_contains("header", TARGET).alias("has_target"),
        )
    )

"""Line-based parsing of CSV files with different headers, resolving columns by name.

Spark's CSV reader applies one header to all files, by position, and accepts malformed quoting. This module
represents a set of files as a DataFrame of ``(file_path, line_no, line_text)``, read from a folder or an
archive table, and parses each line against its own file's header. Multiline records are not supported.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    left,
    length,
    lit,
    monotonically_increasing_id,
    size,
    substr,
    transform,
    when,
)

from propensa.functions.cells import as_text
from propensa.functions.sql import quote_identifier, string_array_literal
from propensa.functions.text import (
    parse_csv_fields,
    parse_csv_header,
    has_malformed_quoting,
    percent_decode,
)
from propensa.operators.ordering import cumulative_window, with_rank
from propensa.runtime import create_local_df, lookup, pin_partitioning, union_all
from propensa.sources.files import FileEntry, HadoopFileSystem, escape_glob

# Lines per block. The block number is part of the join key to avoid skew on large files.
BLOCK_LINES = 100_000


def read_lines(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Read numbered lines from the files directly in ``folder`` whose names match the glob ``pattern``.

    Raises ``FileNotFoundError`` if no non-empty file matches, or ``OSError`` with the name of an unreadable file.
    """
    files = [
        entry
        for entry in HadoopFileSystem(spark).entries(folder, pattern)
        if entry.size and not entry.is_folder
    ]
    if not files:
        raise FileNotFoundError(f"No file with content in {folder} matches {pattern}")
    if invalid_names := [file.name for file in files if ":" in file.name]:
        raise OSError(
            f"Hadoop cannot open names with a colon; rename {invalid_names} in {folder}"
        )

    hidden_files = [file for file in files if file.name.startswith(("_", "."))]
    visible_paths = [
        escape_glob(file.path) for file in files if not file.name.startswith(("_", "."))
    ]
    scans = (
        [with_file_metadata(spark.read.text(visible_paths, lineSep="\n"))]
        if visible_paths
        else []
    )
    scans += [_read_hidden_files(spark, hidden_files)] if hidden_files else []
    return with_line_numbers(union_all(scans), expected=[file.name for file in files])


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add the file name and input split offset to each line, and strip a trailing carriage return."""
    line = col("value")
    return text_df.select(
        percent_decode(col("_metadata.file_name")).alias("file_path"),
        col("_metadata.file_block_start").alias("split_start"),
        when(line.endswith("\r"), left(line, length(line) - 1))
        .otherwise(line)
        .alias("line_text"),
    )


def with_line_numbers(df: DataFrame, expected: Sequence[str] = ()) -> DataFrame:
    """Number each file's lines across its input splits without copying or shuffling them.

    Raises ``OSError`` if any ``expected`` file has no lines.
    """
    lines_df = pin_partitioning(df.withColumn("serial", monotonically_increasing_id()))
    split_keys = ["file_path", "split_start"]
    splits_df = lines_df.groupBy(*split_keys).agg(
        F.max("serial").alias("last"), count("*").alias("n")
    )
    offset = F.sum("n").over(cumulative_window(["file_path"], ["split_start"])) - col(
        "last"
    )
    offsets_df = lookup(splits_df.select(*split_keys, offset.alias("shift")))
    expected_df = create_local_df(df.sparkSession, zip(expected), "file_path string")
    if unread_file := expected_df.join(offsets_df, "file_path", "left_anti").first():
        raise OSError(f"No line of {unread_file.file_path} could be read")
    return lines_df.join(offsets_df, split_keys).selectExpr(
        "file_path", "serial + shift AS line_no", "line_text"
    )


def is_record() -> Column:
    """Return a predicate that excludes header and empty lines."""
    return (col("line_no") > 1) & (col("line_text") != "")


def describe_files(lines_df: DataFrame) -> DataFrame:
    """Return one row per file with its ``header`` column names, ``n_lines`` and ``n_records``."""
    first_line = when(col("line_no") == 1, col("line_text")).alias("first")
    # Aggregating strings forces a sort-based aggregation, so pre-aggregate to two rows per file first.
    partial_agg_df = lines_df.groupBy("file_path", first_line).agg(
        F.max("line_no").alias("n_lines"), count_if(is_record()).alias("n_records")
    )
    return partial_agg_df.groupBy("file_path").agg(
        parse_csv_header(coalesce(F.max("first"), lit(""))).alias("header"),
        F.max("n_lines").alias("n_lines"),
        F.sum("n_records").alias("n_records"),
    )


def with_layout(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``header`` with its field count (``width``) and the indices of ``columns`` (``places``, -1 if absent)."""
    indices = transform(
        string_array_literal(columns),
        lambda name: (array_position("header", name) - 1).cast("int"),
    )
    return files.withColumns({"width": size("header"), "places": indices}).drop(
        "header"
    )


def select_file_records(lines_df: DataFrame, files: DataFrame) -> DataFrame:
    """Return the records belonging to ``files``, joined with their file-level columns."""
    blocks_df = files.withColumn(
        "block", expr(f"explode(sequence(0, n_lines DIV {BLOCK_LINES}))")
    ).drop("n_lines")
    records_df = lines_df.filter(is_record()).withColumn(
        "block", expr(f"line_no DIV {BLOCK_LINES}")
    )
    return records_df.join(lookup(blocks_df), ["file_path", "block"]).drop("block")


def parse_records(lines_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Parse each record into ``fields``, adding its file's layout and any rejection reason (``problem``)."""
    line = col("line_text")
    # Wrapping the parse in a generator evaluates it once per line, regardless of downstream filters and projections.
    parsed_df = select_file_records(lines_df, layouts_df).select(
        "*", explode(array(parse_csv_fields(line))).alias("fields")
    )
    rejection_reason = when(has_malformed_quoting(line), "broken_quoting").when(
        size("fields") > col("width"), "surplus_fields"
    )
    return parsed_df.withColumn("problem", rejection_reason)


def parse_numbered_records(lines_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Apply ``parse_records`` and add ``record_no``, each record's 1-based position in its file."""
    records_df = select_file_records(
        lines_df, layouts_df.select("file_path", "n_lines")
    )
    return parse_records(
        with_rank(records_df, ["file_path"], ["line_no"]).withColumnRenamed(
            "rank", "record_no"
        ),
        layouts_df,
    )


def select_named_fields(
    records: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Select the ``keep`` columns and extract the layout's ``columns`` from ``fields``, null where missing."""
    field_exprs = (
        f"get(fields, places[{index}]) AS {quote_identifier(name)}"
        for index, name in enumerate(columns)
    )
    return records.selectExpr(*keep, *field_exprs).select(
        *keep, *(as_text(name).alias(name) for name in columns)
    )


def _read_hidden_files(spark: SparkSession, files: Sequence[FileEntry]) -> DataFrame:
    """Read files whose names start with ``_`` or ``.``, which Spark skips even when passed explicitly.

    The files are read in place through a Hadoop ViewFs mount table that prefixes each name with a letter.
    """
    mount_table = f"hidden{uuid.uuid4().hex}"
    fs = HadoopFileSystem(spark)
    mount_links = {
        f"fs.viewfs.mounttable.{mount_table}.link./x{file.name}": fs.uri(file.path)
        for file in files
    }
    paths = [escape_glob(f"viewfs://{mount_table}/x{file.name}") for file in files]
    text_df = spark.read.options(**mount_links).text(paths, lineSep="\n")
    return with_file_metadata(text_df).withColumn(
        "file_path", substr("file_path", lit(2))
    )

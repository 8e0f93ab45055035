"""Tests for the feature and postprocessing tables and the train/test split."""

import pytest
from propensa.queries.extracts import prepare_training_data
from propensa.queries.inputs_sql import CLEANED_COLUMNS, label
from tests.support import brute
from tests.support.compare import assert_matches_sql

ROWS_SCHEMA = "row_id bigint, period_no int, tea string, target string"


def test_training_data_is_stratified_split_of_cleaned_labelled_rows(spark, awkward_dir):
    prepared_df = prepare_training_data(spark, awkward_dir)
    expected_sql = f"SELECT row_id, {label()} AS target, {CLEANED_COLUMNS} FROM train_rows WHERE {label()} IS NOT NULL"
    assert_matches_sql(prepared_df.drop("split"), expected_sql, awkward_dir)
    for rows in brute.grouped(
        prepared_df.select("target", "split").collect(), lambda row: row.target
    ).values():
        assert abs(sum(row.split == "test" for row in rows) - 0.33 * len(rows)) <= 0.5

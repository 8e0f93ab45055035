"""Input loaders and default parameters shared by the queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from propensa.models.registry import ModelRegistry
from propensa.operators.cleaning import clean_extract, clean_post
from propensa.operators.lift import filter_scored_and_labelled
from propensa.operators.priority import with_tlv_factors, with_tlv
from propensa.operators.scores import join_scores, select_scores
from propensa.plans.workspace import Workspace
from propensa.runtime import collect_distinct_values
from propensa.sources.tables import read_table

# Default campaign run parameters.
PERIOD = 10
RUN_DATE = date(2026, 1, 15)
N_TRIALS = 3


def list_periods(spark: SparkSession, data_dir: str) -> list[int]:
    """Return the periods that have extract rows, in ascending order."""
    return collect_distinct_values(
        read_table(spark, data_dir, "period_rows"), "period_no"
    )


def load_cleaned_rows(
    spark: SparkSession, data_dir: str, table: str = "period_rows"
) -> DataFrame:
    """Load an extract table, cleaned and encoded as model input."""
    return clean_extract(read_table(spark, data_dir, table))


def load_post_rows(
    spark: SparkSession, data_dir: str, table: str = "period_rows"
) -> DataFrame:
    """Load the labels and post-processing columns of an extract table."""
    return clean_post(read_table(spark, data_dir, table))


def load_scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all period rows with their label, post-processing columns, and delivered score and TLV, if any."""
    scores_df = read_table(spark, data_dir, "period_scores")
    return with_tlv(
        join_scores(with_tlv_factors(load_post_rows(spark, data_dir)), scores_df)
    )


def load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the period rows that have both a score and a label."""
    return filter_scored_and_labelled(load_scored_rows(spark, data_dir))


def load_training_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each training row's score and the ``split`` it was assigned at training time."""
    return select_scores(
        read_table(spark, data_dir, "train_scores"), ["row_id", "split"]
    )


def load_baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the train split's scores, which serve as the drift baseline."""
    return load_training_scores(spark, data_dir).filter("split = 'train'")


def open_model_registry(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> ModelRegistry:
    """Open a registry of the models in ``data_dir``. Pass a workspace to allow saving new models."""
    return ModelRegistry(
        spark, workspace.models if workspace else None, archive_dir=data_dir
    )

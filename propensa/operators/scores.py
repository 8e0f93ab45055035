"""Parse score tables, join them to extract rows and select the latest version of each score."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from propensa.functions.cells import as_score


def select_scores(scores_df: DataFrame, keep: Sequence[str] = ("row_id",)) -> DataFrame:
    """Select the ``keep`` columns and ``score``, which is null where ``predictions`` is not a valid score."""
    return scores_df.select(*keep, as_score("predictions").alias("score"))


def join_scores(df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Left-join ``score`` on ``row_id``; unmatched rows get a null score."""
    return df.join(select_scores(scores_df), "row_id", "left")


def find_coverage_gaps(df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Return one row for each ``row_id`` that is missing a score row, an extract row or a valid score."""
    parsed_scores_df = select_scores(scores_df).withColumn("has_score_row", lit(True))
    problem = (
        when(col("period_no").isNull(), "no_client_row")
        .when(col("has_score_row").isNull(), "no_score_row")
        .when(col("score").isNull(), "bad_score")
    )
    joined_df = df.select("row_id", "period_no").join(
        parsed_scores_df, "row_id", "full"
    )
    return joined_df.select("row_id", "period_no", problem.alias("problem")).dropna(
        subset="problem"
    )


def latest_score_version() -> Column:
    """Return an aggregate for the ``(scored_at, score)`` of the latest non-null score; ties go to the higher score."""
    return F.max(when(col("score").isNotNull(), struct("scored_at", "score")))


def get_latest_scores(versions_df: DataFrame) -> DataFrame:
    """Deduplicate ``(row_id, scored_at, score)`` rows, keeping the latest score for each ``row_id``."""
    latest_df = versions_df.groupBy("row_id").agg(
        latest_score_version().alias("newest"), F.max("scored_at").alias("last_seen")
    )
    scored_at = coalesce("newest.scored_at", "last_seen").alias("scored_at")
    return latest_df.select("row_id", scored_at, "newest.score")


def join_delivered_and_latest_scores(
    delivered_df: DataFrame, updates_df: DataFrame
) -> DataFrame:
    """Return each row's delivered ``score`` and ``new_score``, the latest across both score tables."""
    original_df = select_scores(delivered_df, ["row_id", "scored_at"]).withColumn(
        "delivered", col("score")
    )
    versions_df = original_df.unionByName(
        select_scores(updates_df, ["row_id", "scored_at"]), allowMissingColumns=True
    )
    return versions_df.groupBy("row_id").agg(
        F.max("delivered").alias("score"),
        latest_score_version()["score"].alias("new_score"),
    )

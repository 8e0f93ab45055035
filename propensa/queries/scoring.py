"""Queries for scoring with stored models, model diagnostics and score table maintenance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from propensa.models import diagnostics, reasons, reports
from propensa.models.registry import parse_feature_list, get_last_modified
from propensa.operators.scores import find_coverage_gaps, select_scores
from propensa.plans import preparation, scoring, upserts
from propensa.plans.workspace import Workspace
from propensa.queries.inputs import PERIOD, load_cleaned_rows, open_model_registry
from propensa.runtime import create_local_df
from propensa.sources.batches import read_batches
from propensa.sources.tables import read_table, table_path


def score_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every period with the latest stored model and write the score table."""
    model = open_model_registry(spark, data_dir).latest()
    scores_df = scoring.score_table_rows(load_cleaned_rows(spark, data_dir), model)
    stored_df = scoring.store_scores(scores_df, Workspace.fresh(spark))
    return stored_df.select("row_id", "period_no", "key_value", "model_folder", "score")


def score_reason_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three positive feature contributions to each period row's score under the latest model."""
    trees = open_model_registry(spark, data_dir).latest().trees
    return reasons.top_reasons(
        load_cleaned_rows(spark, data_dir),
        load_cleaned_rows(spark, data_dir, "train_rows"),
        trees,
    )


def predict_batch_export(
    spark: SparkSession,
    data_dir: str,
    input_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Score cleaned feature files with the most recently modified model, and export key, month and score."""
    batches = read_batches(spark, input_path or table_path(data_dir, "batch_vars"))
    model = open_model_registry(spark, data_dir).last_modified()
    return scoring.predict(
        batches, model, output_dir or Workspace.fresh(spark).root
    ).rows


def predict_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and the mean, minimum and maximum score for each prediction batch."""
    batches = read_batches(spark, table_path(data_dir, "batch_vars"))
    return scoring.predict(
        batches, open_model_registry(spark, data_dir).last_modified()
    ).summary()


def predict_stored_period(
    spark: SparkSession, data_dir: str, period: int = PERIOD
) -> DataFrame:
    """Preprocess a period and score its feature table, for prediction requests with no input file."""
    workspace = Workspace.fresh(spark)
    model = open_model_registry(spark, data_dir).last_modified()
    preparation.preprocess_period(
        read_table(spark, data_dir, "period_rows"), period, workspace
    )
    return scoring.predict(
        scoring.period_batch(spark, workspace, period), model, workspace.root
    ).rows


def batch_alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns of each batch the model uses, zero-fills or drops; empty if it has no feature list."""
    folder = get_last_modified(open_model_registry(spark, data_dir).folders())
    feature_list = parse_feature_list(folder.metadata if folder else None)
    report_df = reports.column_alignment(
        read_table(spark, data_dir, "batch_vars"), feature_list or []
    )
    return report_df.limit(0) if feature_list is None else report_df


def model_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored models with their metrics, and flag the ones that the jobs would load."""
    return reports.run_history(open_model_registry(spark, data_dir))


def compare_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest and previous models on every period; empty if there are fewer than two models."""
    models = open_model_registry(spark, data_dir).newest(2)
    if len(models) < 2:
        return create_local_df(spark, [], diagnostics.COMPARISON_SCHEMA)
    return diagnostics.compare_models(load_cleaned_rows(spark, data_dir), *models)


def missing_feature_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure, for each feature, how the scores and AUC would change if it were missing from the extract."""
    model = open_model_registry(spark, data_dir).latest()
    return diagnostics.feature_outage_impact(load_cleaned_rows(spark, data_dir), model)


def boosting_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training and out-of-time log loss after each boosting round, to detect overfitting."""
    model = open_model_registry(spark, data_dir).latest()
    train_df = load_cleaned_rows(spark, data_dir, "train_rows")
    return diagnostics.loss_curve(train_df, load_cleaned_rows(spark, data_dir), model)


def validate_score_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List period rows with a missing or invalid score, and scores with no matching period row."""
    periods_df = read_table(spark, data_dir, "period_rows")
    return find_coverage_gaps(periods_df, read_table(spark, data_dir, "period_scores"))


def upsert_rescored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the rescoring feed into the stored scores, and mark each row as inserted, updated or kept."""
    workspace = Workspace.fresh(spark)
    delivered_df = read_table(spark, data_dir, "period_scores")
    upserts.initialize_scores(delivered_df, workspace)
    upserts.apply_rescoring(read_table(spark, data_dir, "score_updates"), workspace)

    before_df = select_scores(delivered_df).selectExpr(
        "row_id", "score AS old_score", "true AS was_stored"
    )
    action = (
        when(col("was_stored").isNull(), "inserted")
        .when(col("score").eqNullSafe(col("old_score")), "kept")
        .otherwise("updated")
    )
    after_df = upserts.current_scores(spark, workspace).read()
    return after_df.join(before_df, "row_id", "left").select(
        "row_id", "score", action.alias("action")
    )

"""Monitoring queries for delivered scores: drift, and model performance where labels exist."""

from pyspark.sql import DataFrame, SparkSession

from propensa.functions.value import freshness_segment
from propensa.models.scoring import score_cleaned
from propensa.operators import auc, lift
from propensa.operators.clients import with_client_kind
from propensa.operators.drift import (
    ALERT_PSI,
    Baseline,
    drift_from_previous_period,
    psi_by_bin,
    score_values,
)
from propensa.plans.monitoring import MONITORED_COLUMNS, monitor, segment_metrics
from propensa.plans.workspace import Workspace
from propensa.queries import inputs
from propensa.runtime import map_concurrently, materialize


def monitor_periods(
    spark: SparkSession, data_dir: str, psi_threshold: float = ALERT_PSI
) -> DataFrame:
    """Compute drift and performance metrics for each period's delivered scores, and flag when to retrain."""
    scored_df = materialize(
        inputs.load_scored_rows(spark, data_dir).select(*MONITORED_COLUMNS)
    )
    return monitor(
        scored_df,
        inputs.load_baseline_scores(spark, data_dir),
        Workspace.fresh(spark),
        psi_threshold,
    )


def monitor_stored_model(
    spark: SparkSession, data_dir: str, psi_threshold: float = ALERT_PSI
) -> DataFrame:
    """Monitor the latest stored model, using its scores on all training rows as the baseline."""
    trees = inputs.open_model_registry(spark, data_dir).latest().trees

    def rescore_table(table: str) -> DataFrame:
        return materialize(
            score_cleaned(
                inputs.load_cleaned_rows(spark, data_dir, table), trees
            ).select(*MONITORED_COLUMNS)
        )

    scored_df, baseline_df = map_concurrently(
        spark, rescore_table, ["period_rows", "train_rows"]
    )
    return monitor(scored_df, baseline_df, Workspace.fresh(spark), psi_threshold).drop(
        "n_scored", "n_labelled"
    )


def psi_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each period's PSI by bin, and count the scores outside the training range."""
    baseline = Baseline.exact(
        score_values(inputs.load_baseline_scores(spark, data_dir))
    )
    return _compute_period_psi_bins(spark, data_dir, baseline).drop("psi_score")


def approx_psi_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each period's PSI using approximate baseline deciles, which avoids sorting the baseline."""
    baseline = Baseline.sketched(
        score_values(inputs.load_baseline_scores(spark, data_dir))
    )
    return _compute_period_psi_bins(spark, data_dir, baseline).drop(
        "psi_term", "n_outside"
    )


def psi_period_over_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each period's PSI against the previous scored period instead of the training baseline."""
    return drift_from_previous_period(
        score_values(inputs.load_scored_rows(spark, data_dir))
    )


def monitor_by_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor drift and AUC separately for each campaign freshness segment."""
    segment = freshness_segment("grp_campecs06m").alias("segment")
    train_df = inputs.load_post_rows(spark, data_dir, "train_rows").select(
        "row_id", segment
    )
    scored_df = materialize(
        inputs.load_scored_rows(spark, data_dir).select(
            "period_no", segment, "label", "score"
        )
    )
    return segment_metrics(
        scored_df, inputs.load_baseline_scores(spark, data_dir).join(train_df, "row_id")
    )


def auc_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model's AUC on the train split with its AUC on the test split and on each period."""
    scores_df = inputs.load_training_scores(spark, data_dir).filter(
        "split IN ('train', 'test')"
    )
    train_df = inputs.load_post_rows(spark, data_dir, "train_rows").join(
        scores_df, "row_id"
    )
    splits_df = train_df.selectExpr("split AS data_set", "label", "score")
    periods_df = inputs.load_scored_rows(spark, data_dir).selectExpr(
        "concat('p', period_no) AS data_set", "label", "score"
    )
    return auc.decay_table(
        lift.filter_scored_and_labelled(splits_df.unionByName(periods_df))
    )


def new_client_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each period's AUC on clients seen during fitting with its AUC on other clients.

    The train/test split is by row, not by client, so a model can inflate its AUC by memorising clients.
    """
    train_df = inputs.load_post_rows(spark, data_dir, "train_rows").join(
        inputs.load_training_scores(spark, data_dir), "row_id"
    )
    labelled_df = inputs.load_labelled_scores(spark, data_dir).select(
        *MONITORED_COLUMNS, "key_value"
    )
    return auc.exact_auc(
        with_client_kind(labelled_df, train_df), ["period_no", "client_kind"]
    )


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each period's AUC with error bounds, for routine checks on very large periods."""
    return auc.estimated_auc(inputs.load_labelled_scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each period's full ROC curve, and flag the threshold that maximises Youden's J (TPR - FPR)."""
    return auc.roc_points(inputs.load_labelled_scores(spark, data_dir))


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every scored row its exact rank and decile within its period."""
    scored_df = inputs.load_scored_rows(spark, data_dir).filter("score IS NOT NULL")
    return lift.with_deciles(scored_df.select("row_id", "period_no", "score"))


def recall_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each period's cumulative recall by score decile, starting from the highest scores."""
    return lift.compute_recall_by_decile(inputs.load_labelled_scores(spark, data_dir))


def score_calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check score calibration by comparing the predicted and observed positive rates in each decile."""
    return lift.build_calibration_table(inputs.load_labelled_scores(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each period's recall and precision at thresholds around the default of 0.5."""
    return lift.compute_threshold_metrics(inputs.load_labelled_scores(spark, data_dir))


def _compute_period_psi_bins(
    spark: SparkSession, data_dir: str, baseline: Baseline
) -> DataFrame:
    comparison = baseline.compare(
        score_values(inputs.load_scored_rows(spark, data_dir)), ["period_no"]
    )
    return psi_by_bin(comparison, ["period_no"])

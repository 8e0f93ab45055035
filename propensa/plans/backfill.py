"""Resumable backfill that scores and delivers multiple periods."""

import json
import logging
from datetime import date
from itertools import batched, groupby, takewhile

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from propensa.models.registry import Model, ModelRegistry
from propensa.operators.cleaning import clean_extract
from propensa.operators.replica import DEFAULT_CAMPAIGN
from propensa.plans import delivery, scoring
from propensa.plans.workspace import Workspace
from propensa.runtime import collect_distinct_values
from propensa.sources.files import HadoopFileSystem, validate_path_segment
from propensa.sources.sinks import read_or_empty

logger = logging.getLogger(__name__)

# A (period, step) pair, where step is "score" or "deliver".
Stage = tuple[int, str]

# Periods in a batch share one scan per step, but an interruption loses that step's work for the whole batch.
PERIODS_PER_PASS = 3


def backfill(
    extract_df: DataFrame,
    registry: ModelRegistry,
    workspace: Workspace,
    run_date: date,
    campaign: str = DEFAULT_CAMPAIGN,
    stop_before: Stage | None = None,
    periods_per_pass: int = PERIODS_PER_PASS,
) -> list[Stage]:
    """Score and deliver the extract's periods in ascending order, and return the stages that ran.

    A stage's completion marker is written only after its output is complete, and rerunning a stage
    overwrites any partial output. Calling again with the same ``run_date`` therefore resumes the
    backfill, using the model pinned by the first call. Use ``stop_before`` to stop early, for example
    to review a period's scores before delivery.
    """
    spark = extract_df.sparkSession
    fs = HadoopFileSystem(spark)
    progress_dir = f"{workspace.table('backfill')}/{validate_path_segment(campaign)}/{run_date:%Y%m%d}"
    scores_df = scoring.score_table_rows(
        clean_extract(extract_df),
        _get_or_pin_model(registry, f"{progress_dir}/model.json"),
    )

    def score_periods(periods: list[int]) -> None:
        scoring.store_scores(
            scores_df.filter(col("period_no").isin(periods)), workspace
        )

    def deliver_periods(periods: list[int]) -> None:
        stored_scores_df = read_or_empty(
            spark, workspace.table("scores"), scores_df.schema
        )
        delivery.deliver_scores(
            stored_scores_df, periods, workspace, run_date, campaign
        )

    def get_marker_path(period: int, step: str) -> str:
        return f"{progress_dir}/{period}-{step}.done"

    steps = {"score": score_periods, "deliver": deliver_periods}
    period_batches = batched(
        collect_distinct_values(extract_df, "period_no"), periods_per_pass
    )
    stages = (
        (period, step)
        for periods in period_batches
        for step in steps
        for period in periods
    )
    requested_stages = takewhile(lambda stage: stage != stop_before, stages)
    pending_stages = [
        stage for stage in requested_stages if not fs.exists(get_marker_path(*stage))
    ]
    for step, step_stages in groupby(pending_stages, key=lambda stage: stage[1]):
        periods = [period for period, _ in step_stages]
        steps[step](periods)
        for period in periods:
            fs.create_text(get_marker_path(period, step), "")
        logger.info("Finished step %r for periods %s", step, periods)
    return pending_stages


def _get_or_pin_model(registry: ModelRegistry, pin_path: str) -> Model:
    """Return the model pinned at ``pin_path``, pinning the latest model on the first call."""
    fs = HadoopFileSystem(registry.spark)
    if (pin_json := fs.read_text(pin_path)) is not None:
        return registry.named(json.loads(pin_json)["model_folder"])
    model = registry.latest()
    fs.create_text(pin_path, json.dumps({"model_folder": model.folder_name}))
    return model

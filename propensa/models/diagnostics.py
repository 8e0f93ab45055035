"""Model diagnostics on cleaned data: model comparison, loss curves and feature ablation."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, when

from propensa.models.registry import Model
from propensa.models.scoring import labelled_inputs, model_inputs, probability
from propensa.models.trees import as_inputs, sigmoid, split_features
from propensa.operators.auc import exact_auc
from propensa.operators.lift import CLASS_THRESHOLD
from propensa.runtime import (
    collect_small,
    create_local_df,
    materialize,
    run_concurrently,
)
from propensa.schema import FEATURES, MISSING_SENTINEL

COMPARISON_SCHEMA = (
    "period_no int, latest_folder string, previous_folder string, n_rows bigint,"
    " mean_abs_change double, n_class_changes bigint, auc_latest double, auc_previous double"
)


def compare_models(cleaned_df: DataFrame, latest: Model, previous: Model) -> DataFrame:
    """Compare the predicted probabilities and AUC of two models for each period."""
    scores_df = materialize(
        model_inputs(cleaned_df).select(
            "period_no",
            "label",
            probability(latest.trees).alias("latest"),
            probability(previous.trees).alias("previous"),
        )
    )
    changes_df = scores_df.groupBy("period_no").agg(
        lit(latest.folder_name).alias("latest_folder"),
        lit(previous.folder_name).alias("previous_folder"),
        count("*").alias("n_rows"),
        *_score_change_aggregates(col("latest"), col("previous")),
    )
    sides = ["latest", "previous"]
    labelled_df = scores_df.filter("label IS NOT NULL").unpivot(
        ["period_no", "label"], sides, "side", "score"
    )
    auc_cols = [
        F.max(when(col("side") == side, col("auc"))).alias(f"auc_{side}")
        for side in sides
    ]
    auc_df = (
        exact_auc(labelled_df, ["period_no", "side"])
        .groupBy("period_no")
        .agg(*auc_cols)
    )
    return changes_df.join(auc_df, "period_no", "left")


def loss_by_tree(cleaned_df: DataFrame, model: Model) -> DataFrame:
    """Compute the mean ``logloss`` after each tree in a single pass over the labelled rows."""
    trees = model.trees
    feature_names = split_features(model.trees)

    def compute_batch_losses(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = as_inputs(feature_names, batch.columns[1:])
            loss_sign = 1.0 - 2 * batch["label"].to_numpy()
            margin, losses = np.zeros(batch.num_rows), []
            for tree in trees:
                margin += tree.values(inputs)
                losses.append(np.logaddexp(0, loss_sign * margin).sum())
            tree_nos = pa.array([tree.tree_no for tree in trees], pa.int32())
            yield pa.record_batch(
                {
                    "tree_no": tree_nos,
                    "loss": losses,
                    "n": [batch.num_rows] * len(trees),
                }
            )

    inputs_df = labelled_inputs(cleaned_df.filter("label IS NOT NULL"), trees)
    batch_losses_df = inputs_df.mapInArrow(
        compute_batch_losses, "tree_no int, loss double, n bigint"
    )
    return batch_losses_df.groupBy("tree_no").agg(
        (F.sum("loss") / F.sum("n")).alias("logloss")
    )


def loss_curve(train_df: DataFrame, eval_df: DataFrame, model: Model) -> DataFrame:
    """Compute training and evaluation loss after each tree; ``is_best`` marks the early stopping point."""
    spark = train_df.sparkSession
    train_loss, eval_loss = run_concurrently(
        spark,
        lambda: dict(collect_small(loss_by_tree(train_df, model))),
        lambda: dict(collect_small(loss_by_tree(eval_df, model))),
    )
    best_tree_no = min(sorted(eval_loss), key=eval_loss.get, default=None)
    tree_nos = [tree.tree_no for tree in model.trees]
    rows = [
        (
            tree_no,
            train_loss.get(tree_no),
            eval_loss.get(tree_no),
            tree_no == best_tree_no,
        )
        for tree_no in tree_nos
    ]
    return create_local_df(
        spark,
        rows,
        "tree_no int, train_logloss double, eval_logloss double, is_best boolean",
    )


def feature_outage_impact(cleaned_df: DataFrame, model: Model) -> DataFrame:
    """Measure how scores and AUC change when each feature in turn is missing from every row."""
    spark = cleaned_df.sparkSession
    # Variant 0 is the baseline with no ablation. It also covers features that no tree splits on.
    ablated_features = [
        None,
        *(name for name in split_features(model.trees) if name in FEATURES),
    ]
    scores_df = materialize(_ablation_scores(cleaned_df, model, ablated_features))
    variants_df = scores_df.selectExpr(
        "label", "scores[0] AS full", "posexplode(scores) AS (variant, score)"
    )
    changes_df = variants_df.groupBy("variant").agg(
        *_score_change_aggregates(col("score"), col("full"))
    )
    auc_df = exact_auc(variants_df.filter("label IS NOT NULL"), ["variant"])
    changes, aucs = run_concurrently(
        spark,
        lambda: {row.variant: row[1:] for row in collect_small(changes_df)},
        lambda: {row.variant: row.auc for row in collect_small(auc_df)},
    )
    variant_indices = {
        name: ablated_features.index(name) if name in ablated_features else 0
        for name in FEATURES
    }
    rows = [
        (name, *changes.get(idx, (None, 0)), aucs.get(0), aucs.get(idx))
        for name, idx in variant_indices.items()
    ]
    schema = "feature string, mean_abs_change double, n_class_changes bigint, auc_full double, auc_without double"
    return create_local_df(spark, rows, schema)


def _score_change_aggregates(new_score: Column, old_score: Column) -> list[Column]:
    """Build aggregates for the mean absolute score change and the number of predicted class changes."""
    return [
        avg(F.abs(new_score - old_score)).alias("mean_abs_change"),
        count_if(
            (new_score >= CLASS_THRESHOLD) != (old_score >= CLASS_THRESHOLD)
        ).alias("n_class_changes"),
    ]


def _ablation_scores(
    cleaned_df: DataFrame, model: Model, ablated_features: Sequence[str | None]
) -> DataFrame:
    """Compute a ``scores`` array per row, with one score for each entry in ``ablated_features``.

    Each tree is re-evaluated only for the features it splits on.
    """
    trees = model.trees
    feature_names = split_features(model.trees)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = as_inputs(feature_names, batch.columns[1:])
            margins = np.zeros((len(ablated_features), batch.num_rows))
            for tree in trees:
                baseline = tree.values(inputs)
                for margin, name in zip(margins, ablated_features):
                    is_used = name in tree.features
                    margin += (
                        tree.values({**inputs, name: np.float64(MISSING_SENTINEL)})
                        if is_used
                        else baseline
                    )
            offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * len(
                ablated_features
            )
            scores = pa.ListArray.from_arrays(offsets, sigmoid(margins).T.ravel())
            yield pa.record_batch({"label": batch["label"], "scores": scores})

    return labelled_inputs(cleaned_df, trees).mapInArrow(
        score_batches, "label int, scores array<double>"
    )

"""Score a batch or streaming DataFrame with a tree ensemble, row by row and without a shuffle.

The trees run in an Arrow UDF. In SQL they would need thousands of nested conditions, far exceeding
the JVM's size limit for compilation.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, exp, lit

from propensa.functions.sql import quote_identifier
from propensa.models.trees import Tree, as_inputs, margins, split_features
from propensa.operators.cleaning import align_columns, normalize_types
from propensa.schema import BATCH_KEYS, ID_COLUMNS, MODEL_COLUMNS


def probability(
    trees: Sequence[Tree], available_columns: Sequence[str] = MODEL_COLUMNS
) -> Column:
    """Build the predicted probability column. Features not in ``available_columns`` default to 0."""
    feature_names = split_features(trees)

    @arrow_udf("double")
    def tree_margin(*columns: pa.Array) -> pa.Array:
        return pa.array(
            margins(trees, as_inputs(feature_names, columns), len(columns[0]))
        )

    inputs = [
        quote_identifier(name) if name in available_columns else lit(0)
        for name in feature_names
    ]
    return 1 / (1 + exp(-tree_margin(*inputs or [lit(0)])))


def model_inputs(cleaned_df: DataFrame) -> DataFrame:
    """Cast the model columns to the precision used in training."""
    return normalize_types(cleaned_df, only=MODEL_COLUMNS)


def score_cleaned(cleaned_df: DataFrame, trees: Sequence[Tree]) -> DataFrame:
    """Replace the model columns of cleaned rows with their ``score``."""
    passthrough_columns = [
        name for name in cleaned_df.columns if name not in MODEL_COLUMNS
    ]
    available_columns = [name for name in cleaned_df.columns if name in MODEL_COLUMNS]
    return model_inputs(cleaned_df).select(
        *passthrough_columns, probability(trees, available_columns).alias("score")
    )


def labelled_inputs(cleaned_df: DataFrame, trees: Sequence[Tree]) -> DataFrame:
    """Select ``label`` followed by the trees' ``split_features``, for processing in Arrow batches."""
    return align_columns(
        model_inputs(cleaned_df).selectExpr("label", *MODEL_COLUMNS),
        split_features(trees),
        ["label"],
    )


def usable_inputs(batch_df: DataFrame) -> list[str]:
    """List the columns of an already cleaned feature table, excluding batch keys and ID columns."""
    return [name for name in batch_df.columns if name not in (*BATCH_KEYS, *ID_COLUMNS)]

"""Reports on the registry's run history and on batch column alignment with a model's feature list."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    count,
    expr,
    lit,
    posexplode,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)

from propensa.functions.sql import quote_identifier
from propensa.models.registry import (
    ModelFolder,
    ModelRegistry,
    sort_by_save_time,
    parse_save_time,
    get_last_modified,
)
from propensa.runtime import create_local_df
from propensa.schema import BATCH_KEYS, ID_COLUMNS, MISSING_SENTINEL

PERFORMANCE_FIELDS = ("auc_train", "auc_test", "decay_percent", "best_auc_hpo")


def run_history(registry: ModelRegistry) -> DataFrame:
    """Return one row per model folder with its metrics and hyperparameters; unreadable values are null."""
    folders = registry.folders()
    latest = sort_by_save_time(folders)[-1:]
    last_modified = get_last_modified(folders)

    def to_row(folder: ModelFolder) -> tuple:
        name = folder.folder_name
        metadata_json = folder.metadata_json if folder.metadata else None
        return (
            name,
            parse_save_time(name) is not None,
            folder in latest,
            folder == last_modified,
            metadata_json,
        )

    folders_df = create_local_df(
        registry.spark,
        map(to_row, folders),
        "folder_name string, has_time_name boolean, is_latest boolean, is_last_modified boolean, metadata string",
    )
    tree_counts_df = (
        registry.tree_table().groupBy("folder_name").agg(count("*").alias("n_trees"))
    )
    runs_df = folders_df.join(tree_counts_df, "folder_name", "left").withColumn(
        "metadata", try_parse_json("metadata")
    )
    return runs_df.select(
        "folder_name",
        "has_time_name",
        "is_latest",
        "is_last_modified",
        coalesce("n_trees", lit(0)).alias("n_trees"),
        *(
            _json_number(f"$.performance.{name}").alias(name)
            for name in PERFORMANCE_FIELDS
        ),
        _json_field("$.hyperparameters.max_depth", "BIGINT", "int").alias("max_depth"),
        _json_number("$.hyperparameters.learning_rate").alias("learning_rate"),
        array_size(_json_field("$.feature_columns", "ARRAY", "array<variant>")).alias(
            "n_features"
        ),
    )


def column_alignment(batches_df: DataFrame, feature_list: Sequence[str]) -> DataFrame:
    """Report each column's role (id, used, added or dropped) and its null/NaN and sentinel counts per batch."""
    batch_columns = [name for name in batches_df.columns if name not in BATCH_KEYS]

    def get_role(name: str) -> str:
        if name in ID_COLUMNS:
            return "id"
        if name not in feature_list:
            return "dropped"
        return "used" if name in batch_columns else "added"

    def build_counts_sql(name: str) -> str:
        if get_role(name) != "used":
            return "struct(bigint(NULL) AS n_empty, bigint(NULL) AS n_sentinel)"
        column_sql = quote_identifier(name)
        numeric_sql = f"try_cast({quote_identifier(name)} AS double)"
        return (
            f"struct(count_if({column_sql} IS NULL OR isnan({numeric_sql})) AS n_empty,"
            f" count_if({numeric_sql} = {MISSING_SENTINEL}D) AS n_sentinel)"
        )

    names = list(dict.fromkeys([*feature_list, *batch_columns]))
    columns_df = create_local_df(
        batches_df.sparkSession,
        [
            (
                position,
                name,
                get_role(name),
                feature_list.index(name) + 1 if name in feature_list else None,
            )
            for position, name in enumerate(names)
        ],
        "place int, column_name string, role string, list_position int",
    )
    counts_df = batches_df.groupBy("batch_name").agg(
        expr(f"array({', '.join(map(build_counts_sql, names))}) AS counts")
    )
    exploded_df = counts_df.select(
        "batch_name", posexplode("counts").alias("place", "cells")
    )
    return exploded_df.join(columns_df, "place").select(
        "batch_name", "column_name", "role", "list_position", "cells.*"
    )


def _json_field(path: str, type_pattern: str, target_type: str) -> Column:
    """Extract a ``metadata`` field if its variant type starts with the regex ``type_pattern``, else null."""
    actual_type = schema_of_variant(try_variant_get("metadata", path, "variant"))
    return when(
        actual_type.rlike(f"^({type_pattern})"),
        try_variant_get("metadata", path, target_type),
    )


def _json_number(path: str) -> Column:
    return _json_field(path, "BIGINT|DECIMAL|DOUBLE", "double")

"""DuckDB reference SQL for the model scoring and score table maintenance queries."""

from propensa.queries import inputs_sql as sql
from propensa.queries.extracts_sql import BATCH_FEATURES
from propensa.schema import ID_COLUMNS, LENDER_FLAGS

# Defines ``of_periods``, the latest stored model's predictions for the period rows.
PERIOD_PREDICTION_CTES = sql.predictions("of_periods", sql.model_inputs("period_rows"))

SCORE_PERIODS = f"""
WITH RECURSIVE {PERIOD_PREDICTION_CTES}
SELECT row_id, period_no, {sql.text('key_value')} AS key_value, {sql.LATEST_FOLDER} AS model_folder,
    predictions AS score
FROM period_rows JOIN of_periods USING (row_id)
"""

_BATCH_INPUTS = [*BATCH_FEATURES, *LENDER_FLAGS]
_BATCH_CELLS = f"""
SELECT row_id, batch_name, unnest({_BATCH_INPUTS}) AS feature,
    coalesce(unnest([{', '.join(f'{name}::DOUBLE' for name in _BATCH_INPUTS)}]), 'nan'::DOUBLE) AS value
FROM batch_vars"""

PREDICT_BATCH_EXPORT = f"""
WITH RECURSIVE {sql.predictions('of_batches', _BATCH_CELLS, sql.LAST_MODIFIED_FOLDER)}
SELECT row_id, batch_name, key_value, partition, predictions AS score FROM batch_vars JOIN of_batches USING (row_id)
"""

PREDICT_BATCH_SUMMARY = f"""
SELECT batch_name, {sql.LAST_MODIFIED_FOLDER} AS model_folder, count(*) AS rows_scored,
    avg(score) AS score_mean, min(score) AS score_min, max(score) AS score_max
FROM ({PREDICT_BATCH_EXPORT}) GROUP BY batch_name
"""

_PERIOD_FEATURES = sql.cleaned_inputs("period_rows WHERE period_no = 10")

PREDICT_STORED_PERIOD = f"""
WITH RECURSIVE {sql.predictions('of_period', _PERIOD_FEATURES, sql.LAST_MODIFIED_FOLDER)}
SELECT row_id, 'vars_10_extrac' AS batch_name, {sql.text('key_value')} AS key_value,
    {sql.text('partition')} AS partition, predictions AS score
FROM period_rows JOIN of_period USING (row_id)
"""

_METADATA = "SELECT *, TRY_CAST(metadata_json AS JSON) AS metadata FROM model_folders"

BATCH_ALIGNMENT_REPORT = f"""
WITH model AS (
    SELECT TRY_CAST(metadata -> '$.feature_columns' AS TEXT[]) AS names
    FROM ({_METADATA}) WHERE folder_name = {sql.LAST_MODIFIED_FOLDER}
),
listed AS (
    SELECT column_name, min(place)::INT AS list_position
    FROM (SELECT unnest(names) AS column_name, generate_subscripts(names, 1) AS place FROM model) GROUP BY ALL
),
present AS (
    SELECT column_name, true AS is_present FROM (DESCRIBE batch_vars) WHERE column_name NOT IN ('row_id', 'batch_name')
),
roles AS (
    SELECT column_name,
        CASE
            WHEN column_name IN {ID_COLUMNS} THEN 'id'
            WHEN list_position IS NULL THEN 'dropped'
            WHEN is_present THEN 'used'
            ELSE 'added'
        END AS role,
        list_position
    FROM listed FULL JOIN present USING (column_name) WHERE (SELECT names FROM model) IS NOT NULL
),
cells AS (
    SELECT batch_name, feature AS column_name, 'used' AS role,
        count(*) FILTER (isnan(value)) AS n_empty, count(*) FILTER (value = -9999999) AS n_sentinel
    FROM ({_BATCH_CELLS}) GROUP BY ALL
)
SELECT * FROM (
    SELECT batch_name, unnest((SELECT list(roles) FROM roles), recursive := true)
    FROM (SELECT DISTINCT batch_name FROM batch_vars)
)
LEFT JOIN cells USING (batch_name, column_name, role)
"""


def _json_number(path: str, sql_type: str = "DOUBLE") -> str:
    json_types = (
        ("BIGINT", "UBIGINT", "DOUBLE")
        if sql_type == "DOUBLE"
        else ("BIGINT", "UBIGINT")
    )
    cast_expr = f"TRY_CAST(metadata ->> '$.{path}' AS {sql_type})"
    return f"if(json_type(metadata, '$.{path}') IN {json_types}, {cast_expr}, NULL) AS {path.partition('.')[2]}"


MODEL_RUN_HISTORY = f"""
SELECT folder_name, {sql.HAS_TIMESTAMP_NAME} AS has_time_name,
    folder_name IS NOT DISTINCT FROM {sql.LATEST_FOLDER} AS is_latest,
    folder_name = {sql.LAST_MODIFIED_FOLDER} AS is_last_modified,
    (SELECT count(*) FROM model_trees t WHERE t.folder_name = f.folder_name) AS n_trees,
    {_json_number('performance.auc_train')},
    {_json_number('performance.auc_test')},
    {_json_number('performance.decay_percent')},
    {_json_number('performance.best_auc_hpo')},
    {_json_number('hyperparameters.max_depth', 'INT')},
    {_json_number('hyperparameters.learning_rate')},
    if(json_type(metadata, '$.feature_columns') = 'ARRAY', json_array_length(metadata, '$.feature_columns'), NULL)::INT
        AS n_features
FROM ({_METADATA}) f
"""

_FOLDERS_WITH_TREES = f"""
SELECT folder_name FROM model_folders SEMI JOIN model_trees USING (folder_name)
WHERE {sql.HAS_TIMESTAMP_NAME} ORDER BY folder_name DESC"""
_LATEST = f"({_FOLDERS_WITH_TREES} LIMIT 1)"
_PREVIOUS = f"({_FOLDERS_WITH_TREES} LIMIT 1 OFFSET 1)"

COMPARE_STORED_MODELS = f"""
WITH RECURSIVE {sql.predictions('latest', sql.model_inputs('period_rows'), _LATEST)},
{sql.predictions('previous', 'SELECT * FROM latest_inputs', _PREVIOUS)},
pairs AS (
    SELECT period_no, {sql.label()} AS label, latest.predictions AS new_score, previous.predictions AS old_score
    FROM period_rows JOIN latest USING (row_id) JOIN previous USING (row_id)
),
labelled AS (
    SELECT period_no, label, unnest([true, false]) AS is_latest, unnest([new_score, old_score]) AS score
    FROM pairs WHERE label IS NOT NULL
)
SELECT * FROM (
    SELECT period_no, {_LATEST} AS latest_folder, {_PREVIOUS} AS previous_folder, count(*) AS n_rows,
        avg(abs(new_score - old_score)) AS mean_abs_change,
        count(*) FILTER ((new_score >= 0.5) != (old_score >= 0.5)) AS n_class_changes
    FROM pairs GROUP BY period_no
)
LEFT JOIN (
    SELECT period_no, max(auc) FILTER (is_latest) AS auc_latest, max(auc) FILTER (NOT is_latest) AS auc_previous
    FROM ({sql.auc_by('period_no, is_latest')}) GROUP BY period_no
) USING (period_no)
"""


def _loss_by_tree(leaves_cte: str, extract_table: str) -> str:
    return f"""
    SELECT tree_no, avg(-ln(if(label = 1, p, 1 - p))) AS loss FROM (
        SELECT tree_no, label, 1 / (1 + exp(-sum(leaf_value) OVER (PARTITION BY row_id ORDER BY tree_no))) AS p
        FROM {leaves_cte} JOIN (SELECT row_id, {sql.label()} AS label FROM {extract_table}) USING (row_id)
        WHERE label IS NOT NULL
    )
    GROUP BY tree_no"""


BOOSTING_LOSS_CURVE = f"""
WITH RECURSIVE {PERIOD_PREDICTION_CTES}, {sql.predictions('of_training', sql.model_inputs('train_rows'))}
SELECT tree_no, training.loss AS train_logloss, later.loss AS eval_logloss,
    later.loss IS NOT NULL AND row_number() OVER (ORDER BY later.loss, tree_no) = 1 AS is_best
FROM (SELECT DISTINCT tree_no FROM of_periods_nodes)
LEFT JOIN ({_loss_by_tree('of_training_leaves', 'train_rows')}) training USING (tree_no)
LEFT JOIN ({_loss_by_tree('of_periods_leaves', 'period_rows')}) later USING (tree_no)
"""

VALIDATE_SCORE_COVERAGE = f"""
SELECT row_id, period_no,
    CASE
        WHEN period_no IS NULL THEN 'no_client_row'
        WHEN scored_at IS NULL THEN 'no_score_row'
        WHEN {sql.SCORE} IS NULL THEN 'bad_score'
    END AS problem
FROM period_rows FULL JOIN period_scores USING (row_id) WHERE problem IS NOT NULL
"""

UPSERT_RESCORED_ROWS = f"""
WITH versions AS (
    SELECT row_id, scored_at, {sql.SCORE} AS version, true AS is_stored FROM period_scores
    UNION ALL
    SELECT row_id, scored_at, {sql.SCORE}, false FROM score_updates
)
SELECT row_id, first(version ORDER BY scored_at DESC, version DESC) FILTER (version IS NOT NULL) AS score,
    CASE
        WHEN NOT bool_or(is_stored) THEN 'inserted'
        WHEN score IS DISTINCT FROM max(version) FILTER (is_stored) THEN 'updated'
        ELSE 'kept'
    END AS action
FROM versions GROUP BY row_id
"""

SCORE_REASON_CODES = f"""
WITH RECURSIVE {PERIOD_PREDICTION_CTES}, {sql.predictions('of_training', sql.model_inputs('train_rows'))},
measured AS (
    SELECT tree_no, pos, feature, [yes_pos, no_pos, missing_pos] AS children, coalesce(leaf_value, mean) AS worth
    FROM of_training_nodes LEFT JOIN (
        SELECT tree_no, pos, avg(leaf_value) AS mean
        FROM of_training_walk JOIN of_training_leaves USING (row_id, tree_no) GROUP BY ALL
    ) USING (tree_no, pos)
),
steps AS (
    SELECT tree_no, pos, feature, children, coalesce(worth, 0) AS worth, NULL::TEXT AS credited, 0e0 AS credit
    FROM measured WHERE pos = 0
    UNION ALL
    SELECT child.tree_no, child.pos, child.feature, child.children, coalesce(child.worth, parent.worth),
        parent.feature, coalesce(child.worth - parent.worth, 0)
    FROM steps parent JOIN measured child ON child.tree_no = parent.tree_no AND child.pos IN parent.children
),
contributions AS (
    SELECT row_id, credited AS feature, sum(credit) AS contribution
    FROM of_periods_walk JOIN steps USING (tree_no, pos) GROUP BY ALL HAVING contribution > 1e-6
)
SELECT row_id, period_no, predictions AS score,
    row_number() OVER (PARTITION BY row_id ORDER BY contribution DESC, feature)::INT AS place, feature, contribution
FROM contributions JOIN of_periods USING (row_id) JOIN period_rows USING (row_id) QUALIFY place <= 3
"""

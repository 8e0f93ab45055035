"""DuckDB reference SQL for the score monitoring queries."""

from propensa.queries import inputs_sql as sql

PERIOD_METRICS = f"""
SELECT period_no, n_scored, n_labelled, psi AS psi_score, {sql.flag('psi')} AS psi_flag,
    coalesce(psi >= 0.25, false) AS requires_retraining, auc, recall_at_50
FROM (SELECT period_no, count(score) AS n_scored, count(score + label) AS n_labelled FROM scored GROUP BY ALL)
LEFT JOIN ({sql.auc_by('period_no')}) USING (period_no)
LEFT JOIN (
    SELECT period_no, {sql.safe_divide('sum(label) FILTER (score >= 0.5)', 'sum(label)')} AS recall_at_50
    FROM labelled GROUP BY ALL
) USING (period_no)
LEFT JOIN drift ON batch = period_no
"""

MONITOR_PERIODS = f"WITH {sql.SCORED_CTE}, {sql.TRAIN_BASELINE_CTE}, {sql.PERIOD_VALUES_CTE}, {sql.DRIFT_CTES} {PERIOD_METRICS}"

# CTEs that score the period rows with the latest stored model and compute drift against its training scores.
STORED_MODEL_DRIFT_CTES = f"""
{sql.predictions('of_periods', sql.model_inputs('period_rows'))},
{sql.predictions('of_training', sql.model_inputs('train_rows'))},
{sql.build_scored_cte('of_periods')},
baseline AS (SELECT 0 AS base, predictions AS value FROM of_training),
{sql.PERIOD_VALUES_CTE},
{sql.DRIFT_CTES}"""

MONITOR_STORED_MODEL = f"""
WITH RECURSIVE {STORED_MODEL_DRIFT_CTES}
SELECT * EXCLUDE (n_scored, n_labelled) FROM ({PERIOD_METRICS})
"""

PSI_BINS = f"""
WITH {sql.SCORED_CTE}, {sql.TRAIN_BASELINE_CTE}, {sql.PERIOD_VALUES_CTE}, {sql.DRIFT_CTES}
SELECT batch AS period_no, bin_no, lower_edge, upper_edge, n_baseline, n_period, psi_term,
    CAST(n_actual - sum(n_period) OVER (PARTITION BY batch) AS BIGINT) AS n_outside
FROM bins JOIN drift USING (base, batch)
"""

PSI_PERIOD_OVER_PERIOD = f"""
WITH {sql.SCORED_CTE},
baseline AS (SELECT period_no AS base, score AS value FROM scored WHERE score IS NOT NULL),
neighbours AS (
    SELECT base AS period_no, lag(base) OVER (ORDER BY base) AS previous_period_no,
        lag(count(*)) OVER (ORDER BY base) AS n_previous
    FROM baseline GROUP BY base QUALIFY previous_period_no IS NOT NULL
),
actual AS (
    SELECT previous_period_no AS base, period_no AS batch, value
    FROM baseline JOIN neighbours ON baseline.base = period_no
),
{sql.DRIFT_CTES}
SELECT neighbours.*, n_actual AS n_scored, psi AS psi_score, {sql.flag('psi')} AS psi_flag
FROM neighbours JOIN drift ON batch = period_no
"""

_SEGMENT = "if(grp_campecs06m IN ('G1', 'G2', 'G3', 'G4'), grp_campecs06m, 'other')"

MONITOR_BY_FRESHNESS = f"""
WITH {sql.SCORED_CTE},
baseline AS (
    SELECT {_SEGMENT} AS base, predictions AS value
    FROM train_scores JOIN train_rows USING (row_id) WHERE split = 'train' AND predictions BETWEEN 0 AND 1
),
actual AS (SELECT *, {_SEGMENT} AS base, period_no AS batch, score AS value FROM scored WHERE score IS NOT NULL),
{sql.DRIFT_CTES}
SELECT batch AS period_no, base AS segment, n_actual AS n_scored, psi AS psi_score, {sql.flag('psi')} AS psi_flag, auc
FROM drift LEFT JOIN ({sql.auc_by('base, batch', 'actual WHERE label IS NOT NULL')}) USING (base, batch)
"""

AUC_DECAY = f"""
WITH {sql.SCORED_CTE},
data_sets AS (
    SELECT split AS data_set, {sql.label()} AS label, {sql.SCORE} AS score
    FROM train_rows JOIN train_scores USING (row_id) WHERE split IN ('train', 'test')
    UNION ALL
    SELECT 'p' || period_no, label, score FROM labelled
),
measured AS ({sql.auc_by('data_set', 'data_sets WHERE label + score IS NOT NULL')})
SELECT data_set, n_rows, n_positive, auc, 100 * (auc_train - auc) / nullif(auc_train, 0) AS decay_percent
FROM (SELECT *, max(auc) FILTER (data_set = 'train') OVER () AS auc_train FROM measured)
"""

NEW_CLIENT_AUC = f"""
WITH {sql.SCORED_CTE},
used AS (SELECT key_value, split FROM train_rows JOIN train_scores USING (row_id)),
classed AS (
    SELECT *,
        CASE
            WHEN key_value IS NULL THEN 'missing'
            WHEN regexp_full_match(key_value, '0+') THEN 'placeholder'
            WHEN key_value IN (SELECT key_value FROM used WHERE split = 'train') THEN 'fitted'
            WHEN key_value IN (SELECT key_value FROM used WHERE split = 'test') THEN 'tested'
            ELSE 'new'
        END AS client_kind
    FROM labelled
)
SELECT period_no, client_kind, n_positive, n_rows - n_positive AS n_negative, auc
FROM ({sql.auc_by('period_no, client_kind', 'classed')})
"""

ROC_CURVE = f"""
WITH {sql.SCORED_CTE},
points AS (
    SELECT DISTINCT period_no, score AS cutoff,
        CAST(sum(label) OVER from_top AS BIGINT) AS true_positives,
        CAST(sum(1 - label) OVER from_top AS BIGINT) AS false_positives,
        sum(label) OVER period AS positives, sum(1 - label) OVER period AS negatives
    FROM labelled
    WINDOW period AS (PARTITION BY period_no), from_top AS (PARTITION BY period_no ORDER BY score DESC)
)
SELECT period_no, cutoff, true_positives, false_positives,
    true_positives / positives AS tpr, false_positives / negatives AS fpr,
    1 = row_number() OVER (
        PARTITION BY period_no ORDER BY true_positives * negatives - false_positives * positives DESC, cutoff DESC
    ) AS is_best
FROM points WHERE positives > 0 AND negatives > 0
"""


def _with_deciles(table: str) -> str:
    boundaries_exceeded = " + ".join(
        f"CAST(score_rank > 1 + (n - 1) * ({k} / 10) AS INT)" for k in range(1, 10)
    )
    return f"""
    SELECT *, 1 + {boundaries_exceeded} AS decil FROM (
        SELECT *, row_number() OVER (PARTITION BY period_no ORDER BY score DESC, row_id) AS score_rank,
            count(*) OVER (PARTITION BY period_no) AS n
        FROM {table} WHERE score IS NOT NULL
    )"""


SCORE_DECILES = f"WITH {sql.SCORED_CTE} SELECT row_id, period_no, score, score_rank, decil FROM ({_with_deciles('scored')})"

RECALL_BY_DECILE = f"""
WITH {sql.SCORED_CTE},
totals AS (
    SELECT period_no, decil::INT AS decil, count(label) AS clientes, count(*) FILTER (label = 1) AS positivos_decil
    FROM (SELECT period_no, unnest(range(1, 11)) AS decil FROM (SELECT DISTINCT period_no FROM labelled))
    LEFT JOIN ({_with_deciles('labelled')}) USING (period_no, decil)
    GROUP BY ALL
)
SELECT *, {sql.safe_divide('sum(positivos_decil) OVER so_far', 'sum(positivos_decil) OVER period')} AS recall_acumulado
FROM totals WINDOW period AS (PARTITION BY period_no), so_far AS (PARTITION BY period_no ORDER BY decil)
"""

SCORE_CALIBRATION_TABLE = f"""
WITH {sql.SCORED_CTE}
SELECT period_no, decil, count(*) AS n_rows, avg(score) AS mean_score, avg(label) AS positive_rate,
    avg((score - label) ** 2) AS brier
FROM ({_with_deciles('labelled')}) GROUP BY ALL
"""

THRESHOLD_SWEEP = f"""
WITH {sql.SCORED_CTE}
SELECT period_no, threshold_pct::INT AS threshold_pct,
    count(*) FILTER (score >= threshold_pct / 100) AS n_selected,
    count(*) FILTER (score >= threshold_pct / 100 AND label = 1) AS true_positives,
    count(*) FILTER (score < threshold_pct / 100 AND label = 1) AS false_negatives,
    {sql.safe_divide('true_positives', 'sum(label)')} AS recall_rate,
    {sql.safe_divide('true_positives', 'n_selected')} AS precision_rate
FROM (SELECT period_no, score, label, unnest(range(5, 100, 5)) AS threshold_pct FROM labelled)
GROUP BY period_no, threshold_pct
"""

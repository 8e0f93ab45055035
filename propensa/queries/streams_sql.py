"""DuckDB reference SQL for the streaming jobs' output once all input has been processed."""

from propensa.queries import inputs_sql as sql
from propensa.queries.scoring_sql import PERIOD_PREDICTION_CTES

STREAM_SCORE_TLV = f"""
WITH RECURSIVE {PERIOD_PREDICTION_CTES}, {sql.build_scored_cte('of_periods')}, {sql.GROUP_CTES}
SELECT row_id, period_no, key_value, score, tlv AS puntuacion_tlv FROM grouped
"""

STREAM_DAILY_PSI = f"""
WITH {sql.TRAIN_BASELINE_CTE},
actual AS (
    SELECT 0 AS base, scored_at::DATE AS batch, predictions AS value
    FROM period_scores WHERE predictions BETWEEN 0 AND 1
),
{sql.DRIFT_CTES}
SELECT batch AS score_date, n_actual AS n_scored, psi AS psi_score, {sql.flag('psi')} AS psi_flag FROM drift
"""

_VERSIONS = """
SELECT row_id, scored_at, predictions, min(received_at) AS first_received
FROM score_updates WHERE predictions BETWEEN 0 AND 1 GROUP BY ALL"""

STREAM_LATEST_SCORES = f"""
SELECT row_id, first(predictions ORDER BY scored_at DESC, predictions DESC) AS score,
    max(scored_at)::DATE AS score_date, count(*) AS n_versions
FROM ({_VERSIONS}) GROUP BY row_id
"""

STREAM_SCORE_SUMMARY = f"""
SELECT scored_at::DATE AS score_date, count(*) AS rows_scored,
    avg(predictions) AS score_mean, min(predictions) AS score_min, max(predictions) AS score_max,
    count(*) FILTER (first_received > scored_at + INTERVAL 24 HOURS) AS n_late
FROM ({_VERSIONS}) GROUP BY ALL
"""

STREAM_BEST_ROW_PER_CLIENT = f"""
WITH {sql.SCORED_GROUP_CTES}
SELECT period_no, coalesce(key_value, '') AS coddoc, row_id, score, tlv AS puntuacion, count(*) OVER client AS n_rows
FROM grouped WHERE tlv IS NOT NULL
WINDOW client AS (PARTITION BY period_no, key_value)
QUALIFY row_number() OVER (client ORDER BY tlv DESC, row_id) = 1
"""

STREAM_RECALL_AT_50 = f"""
WITH {sql.SCORED_CTE}
SELECT period_no,
    count(*) FILTER (score >= 0.5 AND label = 1) AS true_positives,
    count(*) FILTER (score >= 0.5 AND label = 0) AS false_positives,
    count(*) FILTER (score < 0.5 AND label = 1) AS false_negatives,
    count(*) FILTER (score < 0.5 AND label = 0) AS true_negatives,
    {sql.safe_divide('true_positives', 'sum(label)')} AS recall_at_50
FROM labelled GROUP BY period_no
"""

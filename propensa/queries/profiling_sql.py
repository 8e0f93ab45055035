"""DuckDB reference SQL for the raw extract profiling queries."""

from propensa.queries import inputs_sql as sql
from propensa.schema import LENDER


def _unpivot_features(table: str) -> str:
    return f"""
    SELECT *, {sql.number('cell')} AS value FROM (
        SELECT period_no, {sql.label()} AS label,
            unnest({sql.FEATURE_NAMES}) AS feature, unnest({sql.FEATURE_CELLS}) AS cell
        FROM {table}
    )"""


# One row per period row and feature, with the raw ``cell`` and its parsed numeric ``value``.
PERIOD_CELLS = _unpivot_features("period_rows")

FEATURE_CELL_PROFILE = f"""
SELECT period_no, feature,
    count(*) - count({sql.text('cell')}) AS n_missing,
    count({sql.text('cell')}) - count(value) AS n_junk,
    count(value) AS n_number,
    count(*) FILTER (isinf(value)) AS n_infinite,
    min(value) FILTER (isfinite(value)) AS min_value,
    max(value) FILTER (isfinite(value)) AS max_value
FROM ({PERIOD_CELLS}) GROUP BY ALL
"""

LENDER_ENCODING_COUNTS = f"""
SELECT period_no, coalesce({sql.text(LENDER)}, 'SV') AS lender,
    if({LENDER} = 'INTERBANK', 'INTERBANK', 'OTRO') AS category, {sql.LENDER_FLAGS}, count(*) AS n_rows
FROM period_rows GROUP BY ALL
"""

CLASS_BALANCE = f"""
SELECT source, period_no, count(*) AS n_rows, count(*) FILTER (label = 1) AS n_positive,
    count(*) FILTER (label = 0) AS n_negative, count(*) - count(label) AS n_unlabelled, avg(label) AS positive_rate
FROM (
    SELECT 'training' AS source, period_no, {sql.label()} AS label FROM train_rows
    UNION ALL
    SELECT 'scoring', period_no, {sql.label()} FROM period_rows
)
GROUP BY ALL
"""

MONTH_STAMP_AUDIT = f"""
WITH stamps AS (
    SELECT period_no, {sql.text('partition')} AS stamp,
        if(regexp_full_match(stamp, '[0-9]{{6}}') AND stamp[5:] BETWEEN '01' AND '12', stamp, NULL) AS month
    FROM period_rows
),
usual AS (
    SELECT period_no, month AS usual_month FROM stamps WHERE month IS NOT NULL GROUP BY period_no, month
    QUALIFY row_number() OVER (PARTITION BY period_no ORDER BY count(*) DESC, month) = 1
)
SELECT period_no, usual_month, count(*) AS n_rows, count(*) FILTER (month != usual_month) AS n_other_month,
    count(stamp) - count(month) AS n_malformed, count(*) - count(stamp) AS n_missing
FROM stamps LEFT JOIN usual USING (period_no) GROUP BY ALL
"""

FEATURE_DRIFT_PSI = f"""
WITH train_cells AS ({_unpivot_features('train_rows')}),
period_cells AS ({PERIOD_CELLS}),
baseline AS (SELECT feature AS base, value FROM train_cells WHERE isfinite(value)),
actual AS (SELECT feature AS base, period_no AS batch, value FROM period_cells WHERE isfinite(value)),
{sql.DRIFT_CTES},
train_gaps AS (SELECT feature, avg(if(isfinite(value), 0, 1)) AS baseline_gap_rate FROM train_cells GROUP BY ALL),
period_gaps AS (
    SELECT period_no, feature, avg(if(isfinite(value), 0, 1)) AS period_gap_rate FROM period_cells GROUP BY ALL
)
SELECT period_no, feature, psi, {sql.flag('psi')} AS psi_flag, baseline_gap_rate, period_gap_rate
FROM period_gaps LEFT JOIN train_gaps USING (feature) LEFT JOIN drift ON base = feature AND batch = period_no
"""

FEATURE_AUC_RANKING = f"""
WITH labelled AS (
    SELECT feature, label, {sql.feature('cell')} AS score FROM ({_unpivot_features('train_rows')}) WHERE label IS NOT NULL
)
SELECT feature, auc, greatest(auc, 1 - auc) AS strength, coalesce(n_distinct, 0) AS n_distinct,
    row_number() OVER (ORDER BY greatest(wins, n_pairs - wins) DESC NULLS LAST, feature)::INT AS feature_rank
FROM (SELECT unnest({sql.FEATURE_NAMES}) AS feature)
LEFT JOIN ({sql.auc_by('feature')}) USING (feature)
LEFT JOIN (SELECT feature, count(DISTINCT score) AS n_distinct FROM labelled GROUP BY ALL) USING (feature)
"""

FEATURE_REDUNDANCY = f"""
WITH cells AS (
    SELECT row_id, feature, {sql.feature('cell')} AS value, {sql.number('cell')} IS NULL AS is_imputed
    FROM (SELECT row_id, unnest({sql.FEATURE_NAMES}) AS feature, unnest({sql.FEATURE_CELLS}) AS cell FROM train_rows)
),
ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY feature ORDER BY value) + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS r
    FROM cells
),
measured AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) FILTER (a.is_imputed AND b.is_imputed) AS n,
        if(min(a.r) < max(a.r) AND min(b.r) < max(b.r), corr(a.r, b.r), NULL) AS rank_correlation
    FROM ranked a JOIN ranked b USING (row_id) WHERE a.feature < b.feature GROUP BY ALL
)
SELECT feature_a, feature_b, rank_correlation, coalesce(n, 0) AS n_both_imputed
FROM unnest({sql.FEATURE_NAMES}) a(feature_a) JOIN unnest({sql.FEATURE_NAMES}) b(feature_b) ON feature_a < feature_b
LEFT JOIN measured USING (feature_a, feature_b)
"""

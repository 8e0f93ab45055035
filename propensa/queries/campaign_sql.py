"""DuckDB reference queries for the dashboard and priority reports."""

from propensa.queries.delivery_sql import HANDOVER_CTES
from propensa.queries.inputs_sql import SCORED_GROUP_CTES, number, with_execution_groups
from propensa.queries.scoring_sql import UPSERT_RESCORED_ROWS

DASHBOARD_KPIS = f"""
WITH {SCORED_GROUP_CTES}
SELECT period_no, count(*) AS clientes, avg(score) AS score_promedio, sum(tlv) / count(tlv) AS tlv_promedio,
    period_no::TEXT = max(period_no::TEXT) OVER () AS is_default
FROM grouped GROUP BY period_no
"""

DASHBOARD_GROUP_PROFILE = f"""
WITH {SCORED_GROUP_CTES}
SELECT period_no, grp AS grupo_ejec_tlv, count(*) AS clientes, sum(amount) / count(*) AS monto_promedio
FROM grouped WHERE grp IS NOT NULL GROUP BY ALL
"""

DASHBOARD_TOP20 = f"""
WITH {SCORED_GROUP_CTES}
SELECT period_no, row_number() OVER (PARTITION BY period_no ORDER BY tlv DESC NULLS LAST, row_id)::INT AS place,
    row_id, key_value, score AS prob, tlv AS puntuacion_tlv, grp AS grupo_ejec_tlv, amount AS monto
FROM grouped QUALIFY place <= 20
"""

GROUP_CONVERSION_BACKTEST = f"""
WITH {SCORED_GROUP_CTES},
known AS (
    SELECT *, avg(label) OVER (PARTITION BY period_no) AS period_rate FROM grouped WHERE grp + label IS NOT NULL
)
SELECT period_no, grp AS grupo_ejec, count(*) AS n_labelled, sum(label)::BIGINT AS n_positive,
    avg(label) AS positive_rate, avg(label) / nullif(max(period_rate), 0) AS lift,
    sum(if(label = 1, amount, 0)) AS monto_sold
FROM known GROUP BY ALL
"""

RANKING_GAINS_COMPARISON = f"""
WITH {SCORED_GROUP_CTES},
lists AS (
    SELECT *, row_number() OVER (PARTITION BY period_no, ranking ORDER BY merit DESC, row_id) AS place,
        count(*) OVER (PARTITION BY period_no, ranking) AS n
    FROM (
        SELECT period_no, row_id, label, amount, unnest(['tlv', 'score']) AS ranking, unnest([tlv, score]) AS merit
        FROM grouped WHERE label IS NOT NULL AND tlv IS NOT NULL
    )
)
SELECT period_no, ranking, depth_pct::INT AS depth_pct, count(*) AS n_called, sum(label)::BIGINT AS n_positive,
    sum(if(label = 1, amount, 0)) AS monto_sold
FROM (SELECT *, unnest(range(10, 101, 10)) AS depth_pct FROM lists)
WHERE place <= ceil(n * depth_pct / 100) GROUP BY ALL
"""

DEFAULT_VALUE_IMPACT = f"""
WITH {SCORED_GROUP_CTES}
SELECT period_no, coalesce(grp, 0) AS grupo_ejec, count(*) AS n_rows,
    count(*) - count({number('prob_value_contact')}) AS n_default_contact,
    count(*) - count({number('monto')}) AS n_default_monto,
    count(*) - count(*) FILTER (grp_campecs06m IN ('G1', 'G2', 'G3', 'G4')) AS n_default_freshness,
    count(*) FILTER (tlv = 0) AS n_zero_tlv
FROM grouped GROUP BY ALL
"""

DUPLICATE_CLIENT_REPORT = f"""
WITH {SCORED_GROUP_CTES}
SELECT period_no, coalesce(key_value, '') AS coddoc, count(*) AS n_rows, count(DISTINCT codunicocli) AS n_codes,
    list(row_id ORDER BY tlv DESC NULLS LAST, row_id)[1] AS kept_row_id, max(tlv) AS kept_tlv,
    list(tlv ORDER BY tlv DESC NULLS LAST)[2] AS best_dropped_tlv
FROM grouped GROUP BY period_no, key_value HAVING count(*) > 1
"""

REGROUP_AFTER_RESCORE = f"""
WITH {SCORED_GROUP_CTES},
rescored AS (
    SELECT scored.* EXCLUDE (score), newest.score FROM scored LEFT JOIN ({UPSERT_RESCORED_ROWS}) newest USING (row_id)
)
SELECT period_no, coalesce(grouped.grp, 0) AS old_group, coalesce(regrouped.grp, 0) AS new_group, count(*) AS n_rows
FROM grouped JOIN ({with_execution_groups('rescored')}) regrouped USING (row_id, period_no) GROUP BY ALL
"""

REPORT_TLV_FILES = f"""
WITH {SCORED_GROUP_CTES}, {HANDOVER_CTES},
exported AS (
    SELECT 'main' AS source, format('output_tlv_extrac_{{}}.csv', period_no) AS file_name,
        row_id, key_value, score, tlv, amount, grp
    FROM grouped
    UNION ALL
    SELECT 'handover', format('output_tlv_{{}}_{{}}.csv', model_name, period_name),
        record_no, key_value, score, tlv, amount, grp
    FROM paired
),
members AS (
    SELECT *, 'all' AS section, 0 AS item_no FROM exported
    UNION ALL
    SELECT *, 'group', grp FROM exported WHERE grp IS NOT NULL
    UNION ALL
    SELECT *, 'top', row_number() OVER (PARTITION BY source, file_name ORDER BY tlv DESC NULLS LAST, row_id) AS place
    FROM exported QUALIFY place <= 20
)
SELECT source, file_name, section, item_no::INT AS item_no, count(*) AS clientes, avg(score) AS score_promedio,
    avg(tlv) AS tlv_promedio, avg(amount) AS monto_promedio, max(key_value) FILTER (section = 'top') AS key_value,
    max(grp) FILTER (section = 'top') AS grupo_ejec_tlv
FROM members GROUP BY ALL
"""

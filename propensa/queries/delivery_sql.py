"""DuckDB reference queries for post-processing and delivery."""

from propensa.queries import inputs_sql as sql
from propensa.schema import POST_COLUMNS

POSTPROCESS_TLV = f"""
WITH {sql.SCORED_GROUP_CTES}
SELECT row_id, period_no, partition, key_value, codunicocli, grp_campecs06m, contact AS prob_value_contact,
    amount AS monto, score AS prob, freshness AS prob_frescura, tlv AS puntuacion_tlv, grp AS grupo_ejec_tlv
FROM grouped
"""

DELIVER_REPLICA = f"""
WITH {sql.SCORED_GROUP_CTES}
SELECT period_no, row_id, partition AS codmes, '1' AS tipdoc, key_value AS coddoc, tlv AS puntuacion,
    'EC_OMNICANAL' AS modelo, '20260115' AS fec_replica, grp AS grupo_ejec, score, orden,
    {sql.CLIENT_CODE} AS variable1, amount AS variable2, '' AS variable3
FROM kept
"""

REPLICA_FILE_ROUNDTRIP = f"""
WITH {sql.SCORED_GROUP_CTES}
SELECT unnest(['s3', 'athena', 'onpremise']) AS destination, * FROM (
    SELECT period_no, 'scr_ec_omnicanal_' || period_no || '.txt' AS file_name, count(*) AS n_records,
        count(*) - count(orden) AS n_unranked, coalesce(sum(length(key_value)), 0)::BIGINT AS coddoc_chars,
        max(key_value) FILTER (orden = 1) AS first_coddoc
    FROM kept GROUP BY period_no
)
"""

VALIDATE_SCORE_FILES = r"""
WITH files AS (
    SELECT file_path, count(*) FILTER (line_no > 1 AND line_text != '') AS n_records,
        string_split(file_path[:-5], '_') AS pieces,
        CASE
            WHEN regexp_full_match(file_path, 'post_[0-9]+_[^_]+\.csv') THEN 'post'
            WHEN regexp_full_match(file_path, 'inference_[^_]+_[0-9]+\.csv') THEN 'score'
            ELSE 'unknown'
        END AS kind
    FROM handover_lines GROUP BY file_path
),
named AS (
    SELECT file_path, kind,
        CASE kind WHEN 'post' THEN pieces[2] WHEN 'score' THEN pieces[3] END AS period_name,
        CASE kind WHEN 'post' THEN pieces[3] WHEN 'score' THEN pieces[2] END AS model_name,
        n_records
    FROM files
)
SELECT own.*, partner.n_records AS n_partner_records,
    CASE
        WHEN own.kind = 'unknown' THEN 'bad_name'
        WHEN partner.kind IS NULL THEN 'no_partner'
        WHEN partner.n_records != own.n_records THEN 'count_mismatch'
        ELSE 'ok'
    END AS status
FROM named own LEFT JOIN named partner
    ON partner.period_name = own.period_name AND partner.model_name = own.model_name AND partner.kind != own.kind
"""

# ``numbered``: records from all handover files. ``paired``: records from valid file pairs, with TLV and group.
HANDOVER_CTES = f"""{sql.csv_records('handover_lines')},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY line_no) AS record_no,
        fields[coalesce(list_position(header, 'predictions'), 1)] AS score_cell,
        {sql.number('score_cell')} AS predictions
    FROM records JOIN ({VALIDATE_SCORE_FILES}) USING (file_path)
),
matched AS (
    SELECT file_path, period_name, model_name, record_no, {sql.POST_TEXT}, score
    FROM (SELECT *, {sql.csv_cells(POST_COLUMNS)} FROM numbered WHERE kind = 'post' AND status = 'ok')
    JOIN (SELECT period_name, model_name, record_no, {sql.SCORE} AS score FROM numbered WHERE kind = 'score')
        USING (period_name, model_name, record_no)
),
paired AS ({sql.with_execution_groups('matched', 'file_path', 'record_no')})"""

POSTPROCESS_SCORE_FILES = f"""
WITH {HANDOVER_CTES}
SELECT file_path AS post_file, record_no, key_value, score AS prob, tlv AS puntuacion_tlv, grp AS grupo_ejec_tlv
FROM paired
"""

DELIVER_SCORE_FILES = f"""
WITH {HANDOVER_CTES}
SELECT model_name, period_name, partition AS codmes, '1' AS tipdoc, coalesce(key_value, '') AS coddoc,
    tlv AS puntuacion, 'EC_OMNICANAL' AS modelo, '20260115' AS fec_replica, grp AS grupo_ejec, score,
    if(tlv IS NULL, NULL, row_number() OVER (PARTITION BY file_path ORDER BY tlv DESC NULLS LAST, record_no)) AS orden,
    {sql.CLIENT_CODE} AS variable1, amount AS variable2, '' AS variable3
FROM (
    SELECT * FROM paired
    QUALIFY row_number() OVER (PARTITION BY file_path, key_value ORDER BY tlv DESC NULLS LAST, record_no) = 1
)
"""

_PRIORITY_CTES = f"{sql.SCORED_GROUP_CTES}, priorities AS (SELECT * FROM kept WHERE key_value IS NOT NULL AND tlv IS NOT NULL)"

_TRANSITION_CTES = f"""{_PRIORITY_CTES},
steps AS (
    SELECT period_no AS later, lag(period_no) OVER (ORDER BY period_no) AS earlier
    FROM period_rows GROUP BY period_no QUALIFY earlier IS NOT NULL
),
moves AS (
    SELECT later AS period_no, key_value AS coddoc, old_group, new_group
    FROM (SELECT later, key_value, grp AS old_group FROM priorities JOIN steps ON period_no = earlier)
    FULL JOIN (SELECT later, key_value, grp AS new_group FROM priorities JOIN steps ON period_no = later)
        USING (later, key_value)
)"""

REPLICA_CHANGE_FEED = f"""
WITH {_TRANSITION_CTES}
SELECT period_no, coddoc,
    CASE WHEN old_group IS NULL THEN 'added' WHEN new_group IS NULL THEN 'removed' ELSE 'regrouped' END AS change_type,
    old_group, new_group
FROM moves WHERE old_group IS DISTINCT FROM new_group
"""

GROUP_MIGRATION = f"""
WITH {_TRANSITION_CTES}
SELECT period_no, coalesce(old_group, 0) AS from_group, coalesce(new_group, 0) AS to_group, count(*) AS n_clients
FROM moves GROUP BY ALL
"""

UPSERT_CLIENT_PRIORITY = f"""
WITH {_PRIORITY_CTES}
SELECT key_value AS coddoc, period_no, row_id, tlv AS puntuacion, grp AS grupo_ejec,
    min(period_no) OVER client AS first_period_no, count(*) OVER client AS n_periods
FROM priorities WINDOW client AS (PARTITION BY key_value) QUALIFY period_no = max(period_no) OVER client
"""

"""DuckDB reference queries for extract ingestion and cleaning."""

from propensa.queries.inputs_sql import (
    CLEANED_COLUMNS,
    FEATURE_NAMES,
    csv_cells,
    csv_records,
    label,
    text,
)
from propensa.schema import EXTRACT_COLUMNS, FEATURES, LENDER_FLAGS

_FILE_PERIOD = (
    r"TRY_CAST(regexp_extract(file_path, '^raw/p([0-9]{1,9})_[^/]*\.csv$', 1) AS INT)"
)

# ``landed``: valid records from all landed files, projected to the extract columns.
LANDING_CTES = f"""{csv_records('landing_lines')},
landed AS (
    SELECT file_path, {_FILE_PERIOD} AS period_no, {csv_cells(EXTRACT_COLUMNS)} FROM records WHERE is_accepted
)"""

LANDING_FILE_INVENTORY = rf"""
WITH {csv_records('landing_lines')}
SELECT file_path,
    CASE
        WHEN regexp_full_match(file_path, 'training/[^/]*\.csv') THEN 'training'
        WHEN {_FILE_PERIOD} IS NOT NULL THEN 'inference'
        ELSE 'none'
    END AS read_by,
    {_FILE_PERIOD} AS period_no,
    count(*) FILTER (is_accepted) AS n_accepted,
    count(*) FILTER (NOT is_accepted) AS n_rejected,
    count(*) FILTER (is_accepted AND len(fields) < len(header)) AS n_short,
    len([name FOR name IN {FEATURE_NAMES} IF NOT list_contains(header, name)])::INT AS n_features_absent,
    len([name FOR name IN list_distinct(header) IF name NOT IN {EXTRACT_COLUMNS}])::INT AS n_extra_columns,
    list_contains(header, 'target') AS has_target
FROM headers LEFT JOIN records USING (file_path, header)
GROUP BY file_path, header
"""

RELOAD_PERIODS = f"""
WITH {LANDING_CTES},
delivery AS (SELECT period_no, key_value, target FROM landed WHERE period_no IS NOT NULL),
reloaded AS (
    SELECT *, if(period_no IN (SELECT period_no FROM period_rows), 'replaced', 'added') AS action FROM delivery
    UNION ALL
    SELECT period_no, key_value, target, 'kept' FROM period_rows ANTI JOIN delivery USING (period_no)
)
SELECT period_no, action, count(*) AS n_rows, count(DISTINCT {text('key_value')}) AS n_clients,
    count(*) FILTER ({label()} = 1) AS n_positive
FROM reloaded GROUP BY ALL
"""

PREPROCESS_PERIODS = f"SELECT row_id, period_no, {CLEANED_COLUMNS} FROM period_rows"

# Features present in the cleaned batches.
BATCH_FEATURES = tuple(
    name for name in FEATURES if name not in ("prom_uso_tc_rccsf3m", "tea")
)

NORMALIZE_BATCH_TYPES = f"""
SELECT row_id, batch_name, key_value, partition, p_codmes, target::BIGINT AS target,
    [if(isfinite(x), round_even(x * 10000, 0) / 10000, x) FOR x IN [{', '.join(BATCH_FEATURES)}]] AS features,
    {', '.join(f'{name}::INT AS {name}' for name in LENDER_FLAGS)}, edad::BIGINT AS edad, canal
FROM batch_vars
"""

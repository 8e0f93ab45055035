"""DuckDB expressions and CTEs shared by the ``*_sql`` modules.

These reference implementations favour clarity over scalability and use windows over entire groups.
"""

from propensa.functions.cells import MISSING_TOKENS
from propensa.schema import FEATURES, LENDER, POST_COLUMNS


def text(column: str) -> str:
    """Return SQL that replaces missing-value tokens with null."""
    return f"CASE WHEN {column} NOT IN {MISSING_TOKENS} THEN {column} END"


def number(column: str) -> str:
    """Return SQL that parses a column as a double, yielding null for non-numeric values."""
    pattern = (
        r" *[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity)) *"
    )
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') THEN TRY_CAST(trim({column}) AS DOUBLE) END"


def label(column: str = "target") -> str:
    """Return SQL that parses a column as a 0/1 label, yielding null for any other value."""
    return f"CASE {number(column)} WHEN 0 THEN 0 WHEN 1 THEN 1 END"


def feature(column: str) -> str:
    """Return SQL that parses a column as a cleaned float32 feature. Values that overflow become infinite."""
    overflow = f"CAST({number(column)} * 'inf'::DOUBLE AS FLOAT)"
    return f"coalesce(TRY_CAST({number(column)} AS FLOAT), {overflow}, -9999999)"


def flag(psi: str) -> str:
    """Return SQL that maps a PSI value to its alert level."""
    return f"CASE WHEN {psi} < 0.10 THEN 'OK' WHEN {psi} < 0.25 THEN 'WARN' WHEN {psi} >= 0.25 THEN 'ALERT' END"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return SQL for a division that yields 0 when the denominator is zero or either operand is null."""
    return f"coalesce({numerator} / nullif({denominator}, 0), 0)"


SCORE = "CASE WHEN predictions BETWEEN 0 AND 1 THEN predictions END"
FEATURE_CELLS = f"[{', '.join(FEATURES)}]"
FEATURE_NAMES = str(list(FEATURES))
POST_TEXT = ", ".join(f"{text(name)} AS {name}" for name in POST_COLUMNS)
IS_OWN_LENDER = f"CAST({LENDER} IS NOT DISTINCT FROM 'INTERBANK' AS INT)"
LENDER_FLAGS = (
    f"{IS_OWN_LENDER} AS {LENDER}_interbank, 1 - {IS_OWN_LENDER} AS {LENDER}_otro"
)
CLEANED_COLUMNS = f"{POST_TEXT}, [{feature('cell')} FOR cell IN {FEATURE_CELLS}] AS features, {LENDER_FLAGS}"


def build_scored_cte(scores_table: str) -> str:
    """Build the ``scored`` CTE (period rows with label, post columns and score) and its ``labelled`` subset."""
    return f"""
    scored AS (
        SELECT row_id, period_no, {label()} AS label, {POST_TEXT}, {SCORE} AS score
        FROM period_rows LEFT JOIN {scores_table} USING (row_id)
    ),
    labelled AS (SELECT * FROM scored WHERE score IS NOT NULL AND label IS NOT NULL)"""


SCORED_CTE = build_scored_cte("period_scores")


def with_execution_groups(
    table: str, partition_by: str = "period_no", tiebreaker: str = "row_id"
) -> str:
    """Build a query that adds the TLV factors, ``tlv`` and execution group ``grp`` to scored rows."""
    quantiles = (0.035, 0.087, 0.237, 0.393, 0.529, 0.664, 0.787, 0.862, 0.95)
    n_exceeded = " + ".join(
        f"CAST(tlv_rank > 1 + (n_ranked - 1) * {quantile}e0 AS INT)"
        for quantile in quantiles
    )
    return f"""
    WITH factors AS (
        SELECT *,
            coalesce({number('prob_value_contact')}, 1e-6) AS contact,
            coalesce({number('monto')}, 0) AS amount,
            CASE grp_campecs06m
                WHEN 'G1' THEN 0.066e0 WHEN 'G2' THEN 0.028e0 WHEN 'G3' THEN 0.022e0 WHEN 'G4' THEN 0.008e0
                ELSE 0.004e0
            END AS freshness
        FROM {table}
    ),
    sized AS (
        SELECT *, CASE WHEN amount = -1 THEN '-inf'::DOUBLE WHEN amount > -1 THEN ln(amount + 1) END AS log_amount
        FROM factors
    ),
    valued AS (SELECT *, nullif(score * contact * log_amount * freshness, 'nan'::DOUBLE) AS tlv FROM sized),
    ranked AS (
        SELECT *,
            row_number() OVER (PARTITION BY {partition_by} ORDER BY tlv NULLS LAST, {tiebreaker}) AS tlv_rank,
            count(tlv) OVER (PARTITION BY {partition_by}) AS n_ranked
        FROM valued
    )
    SELECT *, CASE WHEN tlv IS NOT NULL THEN 10 - ({n_exceeded}) END AS grp FROM ranked"""


# ``grouped``: scored rows with TLV and group. ``kept``: the highest-TLV row per client and period, ranked.
GROUP_CTES = f"""
    grouped AS ({with_execution_groups('scored')}),
    best_rows AS (
        SELECT * FROM grouped
        QUALIFY row_number() OVER (PARTITION BY period_no, key_value ORDER BY tlv DESC NULLS LAST, row_id) = 1
    ),
    kept AS (
        SELECT *,
            if(tlv IS NULL, NULL, row_number() OVER (PARTITION BY period_no ORDER BY tlv DESC NULLS LAST, row_id))
                AS orden
        FROM best_rows
    )"""

SCORED_GROUP_CTES = f"{SCORED_CTE}, {GROUP_CTES}"

CLIENT_CODE = """
    CASE
        WHEN length(codunicocli) >= 10 THEN codunicocli
        WHEN codunicocli[1] IN ('+', '-') THEN codunicocli[1] || lpad(codunicocli[2:], 9, '0')
        ELSE lpad(codunicocli, 10, '0')
    END"""


def auc_by(keys: str, table: str = "labelled") -> str:
    """Build a query for each group's ``n_rows``, ``n_positive`` and rank-sum ``auc``, with mid-ranks for ties."""
    return f"""
    SELECT {keys}, count(*) AS n_rows, sum(label)::BIGINT AS n_positive,
        nullif(n_positive * (n_rows - n_positive), 0) AS n_pairs,
        sum(label * mid_rank) - n_positive * (n_positive + 1) / 2 AS wins,
        wins / n_pairs AS auc
    FROM (
        SELECT *,
            rank() OVER (PARTITION BY {keys} ORDER BY score) + (count(*) OVER (PARTITION BY {keys}, score) - 1) / 2
                AS mid_rank
        FROM {table}
    )
    GROUP BY {keys}"""


def _decile(k: str) -> str:
    lower = f"sorted[{k} * top // 10 + 1]"
    upper = f"sorted[least({k} * top // 10 + 1, top) + 1]"
    return f"{lower} + ({upper} - {lower}) * ({k} * top % 10) / 10"


_IN_BIN = (
    "value >= lower_edge AND (value < upper_edge OR is_last AND value = upper_edge)"
)

# Requires ``baseline(base, value)`` and ``actual(base, batch, value)``. Defines ``bins`` and ``drift``,
# which compute each batch's PSI against the baseline values with the same ``base``.
DRIFT_CTES = f"""
    deciles AS (
        SELECT base, list_sort(list_distinct([{_decile('k')} FOR k IN range(11)])) AS points
        FROM (SELECT base, list(value ORDER BY value) AS sorted, count(*) - 1 AS top FROM baseline GROUP BY base)
    ),
    spans AS (
        SELECT base, batch, points, least(min(value), points[1]) AS low, greatest(max(value), points[-1]) AS high
        FROM actual JOIN deciles USING (base) GROUP BY base, batch, points
    ),
    grids AS (
        SELECT base, batch,
            if(len(points) >= 3, points, [low + (high - low) * k / 10 FOR k IN range(10)] || [high]) AS edges
        FROM spans
    ),
    bounds AS (
        SELECT base, batch, bin_no::INT AS bin_no, edges[bin_no] AS lower_edge, edges[bin_no + 1] AS upper_edge,
            bin_no = len(edges) - 1 AS is_last
        FROM (SELECT *, unnest(range(1, len(edges))) AS bin_no FROM grids)
    ),
    counted AS (
        SELECT *,
            (SELECT count(*) FROM baseline s WHERE s.base = b.base AND {_IN_BIN}) AS n_baseline,
            (SELECT count(*) FROM actual s WHERE s.base = b.base AND s.batch = b.batch AND {_IN_BIN}) AS n_period
        FROM bounds b
    ),
    shares AS (
        SELECT *,
            greatest(n_baseline / greatest(sum(n_baseline) OVER comparison, 1), 1e-6) AS e,
            greatest(n_period / greatest(sum(n_period) OVER comparison, 1), 1e-6) AS a
        FROM counted WINDOW comparison AS (PARTITION BY base, batch)
    ),
    bins AS (SELECT *, (a - e) * ln(a / e) AS psi_term FROM shares),
    drift AS (
        SELECT base, batch, n_actual, psi
        FROM (SELECT base, batch, count(*) AS n_actual FROM actual GROUP BY ALL)
        LEFT JOIN (SELECT base, batch, sum(psi_term) AS psi FROM bins GROUP BY ALL) USING (base, batch)
    )"""

TRAIN_BASELINE_CTE = """
    baseline AS (
        SELECT 0 AS base, predictions AS value FROM train_scores WHERE split = 'train' AND predictions BETWEEN 0 AND 1
    )"""

PERIOD_VALUES_CTE = "actual AS (SELECT 0 AS base, period_no AS batch, score AS value FROM scored WHERE score IS NOT NULL)"

HAS_TIMESTAMP_NAME = r"""(
    regexp_full_match(folder_name, '\d{4}-\d\d-\d\d_\d\d-\d\d-\d\d')
    AND try_strptime(folder_name, '%Y-%m-%d_%H-%M-%S') IS NOT NULL
)"""
LATEST_FOLDER = (
    f"(SELECT max(folder_name) FROM model_folders WHERE {HAS_TIMESTAMP_NAME})"
)
LAST_MODIFIED_FOLDER = "(SELECT folder_name FROM model_folders ORDER BY modified_at DESC, folder_name DESC LIMIT 1)"


def cleaned_inputs(extract_table: str) -> str:
    """Build a query that unpivots each extract row's cleaned features to ``(row_id, feature, value)``."""
    names = f"{FEATURE_NAMES} || ['{LENDER}_interbank', '{LENDER}_otro']"
    values = f"{FEATURE_CELLS} || [{IS_OWN_LENDER}::TEXT, (1 - {IS_OWN_LENDER})::TEXT]"
    return f"""
    SELECT row_id, feature, CAST({feature('cell')} AS DOUBLE) AS value
    FROM (SELECT row_id, unnest({names}) AS feature, unnest({values}) AS cell FROM {extract_table})"""


def model_inputs(extract_table: str) -> str:
    """Build a query that rounds ``cleaned_inputs`` to the four decimal places used by the model."""
    return f"""
    SELECT row_id, feature, if(isfinite(value), round_even(value * 10000, 0) / 10000, value) AS value
    FROM ({cleaned_inputs(extract_table)})"""


def predictions(name: str, inputs_query: str, model_folder: str = LATEST_FOLDER) -> str:
    """Build CTEs for a stored model's ``predictions`` (``<name>``) and leaf values (``<name>_leaves``) per row.

    Each tree is traversed recursively, so the enclosing statement must start with ``WITH RECURSIVE``.
    """
    return f"""
    {name}_inputs AS MATERIALIZED ({inputs_query}),
    {name}_nodes AS MATERIALIZED (
        SELECT tree_no, unnest(range(len(nodes))) AS pos, unnest(nodes, recursive := true)
        FROM model_trees WHERE folder_name = {model_folder}
    ),
    {name}_walk AS (
        SELECT row_id, unnest((SELECT list(DISTINCT tree_no) FROM {name}_nodes)) AS tree_no, 0 AS pos
        FROM (SELECT DISTINCT row_id FROM {name}_inputs)
        UNION ALL
        SELECT row_id, tree_no,
            CASE WHEN isnan(value) THEN missing_pos WHEN coalesce(value, 0) < threshold THEN yes_pos ELSE no_pos END
        FROM {name}_walk JOIN {name}_nodes USING (tree_no, pos) LEFT JOIN {name}_inputs USING (row_id, feature)
        WHERE feature IS NOT NULL
    ),
    {name}_leaves AS (
        SELECT row_id, tree_no, leaf_value
        FROM {name}_walk JOIN {name}_nodes USING (tree_no, pos) WHERE feature IS NULL
    ),
    {name} AS (
        SELECT row_id, 1 / (1 + exp(-list_sum(list(leaf_value ORDER BY tree_no)))) AS predictions
        FROM {name}_leaves GROUP BY row_id
    )"""


def _fields(line: str) -> str:
    raw_fields = f"""regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)"""
    return f"""[if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field) FOR field IN {raw_fields}]"""


def csv_records(lines_table: str) -> str:
    """Build CTEs that parse a table of CSV lines into ``headers`` and ``records`` with their ``fields``."""
    field_pattern = '("([^"]|"")*"|[^",]*)'
    return f"""
    headers AS (
        SELECT file_path, {_fields("regexp_replace(line_text, '^' || chr(65279), '')")} AS header
        FROM {lines_table} WHERE line_no = 1
    ),
    records AS (
        SELECT file_path, line_no, header, {_fields('line_text')} AS fields,
            regexp_full_match(line_text, '{field_pattern}(,{field_pattern})*') AND len(fields) <= len(header) AS is_accepted
        FROM {lines_table} JOIN headers USING (file_path) WHERE line_no > 1 AND line_text != ''
    )"""


def csv_cells(columns: tuple[str, ...]) -> str:
    """Return SQL that selects ``columns`` from ``records`` by their position in each file's header."""
    return ", ".join(
        f"fields[list_position(header, '{name}')] AS {name}" for name in columns
    )

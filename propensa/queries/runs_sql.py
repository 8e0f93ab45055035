"""DuckDB reference SQL for the pipeline runs that use a stored model."""

from propensa.queries import inputs_sql as sql
from propensa.queries.monitoring_sql import STORED_MODEL_DRIFT_CTES
from propensa.queries.scoring_sql import PERIOD_PREDICTION_CTES

RUN_INFERENCE_MODE = f"""
WITH RECURSIVE {STORED_MODEL_DRIFT_CTES}, {sql.GROUP_CTES}
SELECT row_id, key_value AS coddoc, score, tlv AS puntuacion, grp AS grupo_ejec, orden,
    {sql.CLIENT_CODE} AS variable1, amount AS variable2,
    {sql.LATEST_FOLDER} AS model_folder, psi AS psi_score, {sql.flag('psi')} AS psi_flag
FROM kept JOIN drift ON batch = period_no WHERE period_no = 10
"""

RUN_RESUME_AFTER_STOP = f"""
WITH RECURSIVE {PERIOD_PREDICTION_CTES}, {sql.build_scored_cte('of_periods')}, {sql.GROUP_CTES}
SELECT period_no, coalesce(key_value, '') AS coddoc, score, tlv AS puntuacion, grp AS grupo_ejec, orden FROM kept
"""

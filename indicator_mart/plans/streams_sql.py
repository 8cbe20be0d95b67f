"""DuckDB SQL reference queries for the streaming jobs' output after all input is processed."""

from indicator_mart.plans.spreadsheets_sql import TIDY_SHEETS
from indicator_mart.plans.terms_sql import (
    KEY,
    STORED,
    WELL_FORMED_READINGS,
    number,
    report,
)

STREAM_TIDY_SHEETS = TIDY_SHEETS

STREAM_FIRST_READINGS = f"""
WITH {WELL_FORMED_READINGS}
SELECT {KEY}, reading_id, sent_at, valor FROM well_formed
QUALIFY reading_id = min(reading_id) OVER (PARTITION BY {KEY})
"""

STREAM_VARIATION_REPORT = f"""
WITH {WELL_FORMED_READINGS}, latest AS (
    SELECT * FROM well_formed
    QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY sent_at DESC, reading_id DESC) = 1
)
{report("latest")}
"""

STREAM_INTAKE_WINDOWS = f"""
SELECT CAST(sent_at AS DATE) AS sent_day, sigla_servico, count(*) AS n_readings,
       count(*) FILTER (
           ('' IN (ano_mes, nome_grupo_economico, nome_indicador)) IS NOT FALSE
       ) AS n_missing_keys,
       count(*) FILTER (valor IS NULL) AS n_no_value,
       count(valor) FILTER ({number("valor")} IS NULL) AS n_bad_values,
       max(sent_at) AS last_sent_at
FROM (SELECT DISTINCT * FROM readings) GROUP BY ALL
"""

STREAM_CORRECTION_ALERTS = f"""
WITH {STORED}
SELECT DISTINCT reading_id, id_fato, stored.valor AS stored_valor,
       {number("readings.valor")} AS sent_valor, sent_valor - stored_valor AS difference
FROM readings JOIN stored USING ({KEY})
WHERE sent_valor IS NOT NULL AND sent_valor IS DISTINCT FROM stored_valor
"""

"""DuckDB reference queries for the jobs on incoming readings."""

from indicator_mart.plans.terms_sql import (
    IDS,
    KEY,
    SCREENED_READINGS,
    SHEETS,
    VALID_NAMES,
    WELL_FORMED_READINGS,
    number,
)

QUARANTINE_READINGS = f"""
WITH {SCREENED_READINGS} SELECT reading_id, batch_id, reason FROM screened WHERE reason IS NOT NULL
"""

REPAIR_REJECTED_VALUES = rf"""
SELECT reading_id, batch_id, valor AS raw_value,
       CASE WHEN regexp_full_match(valor, ' *[+-]?(\d+|\d{{1,3}}(\.\d{{3}})+),\d+ *')
            THEN {number("replace(replace(valor, '.', ''), ',', '.')")}
       END AS repaired,
       bool_and(repaired IS NOT NULL) OVER (PARTITION BY batch_id) AS batch_repaired
FROM (SELECT DISTINCT * FROM readings)
WHERE valor IS NOT NULL AND {number("valor")} IS NULL
"""

RESOLVE_SURROGATE_KEYS = f"""
WITH {WELL_FORMED_READINGS}
SELECT reading_id, {IDS}, r.valor, id_fato, CASE
    WHEN list_count([{IDS}]) < 4 THEN 'needs_member'
    WHEN id_fato IS NOT NULL THEN 'stored'
    ELSE 'insertable'
END AS status
FROM well_formed r
LEFT JOIN dim_tempo USING (ano_mes)
LEFT JOIN dim_grupo_economico USING (nome_grupo_economico)
LEFT JOIN dim_servico USING (sigla_servico)
LEFT JOIN dim_indicador USING (nome_indicador)
LEFT JOIN fact_indicador_desempenho USING ({IDS})
"""

UNION_INTAKE_SOURCES = f"""
WITH {SHEETS}, {WELL_FORMED_READINGS}, combined AS (
    SELECT {KEY}, {number("valor")} AS valor, true AS from_sheet FROM tidy WHERE {VALID_NAMES}
    UNION ALL SELECT {KEY}, valor, false FROM well_formed
), per_key AS (
    SELECT {KEY}, count(*) FILTER (from_sheet) AS in_sheets,
           count(*) FILTER (NOT from_sheet) AS in_readings, count(DISTINCT valor) AS n_distinct
    FROM combined WHERE valor IS NOT NULL GROUP BY ALL
)
SELECT sigla_servico, ano_mes, CAST(sum(in_sheets) AS BIGINT) AS n_sheet_values,
       CAST(sum(in_readings) AS BIGINT) AS n_readings, count(*) AS n_keys,
       count(*) FILTER (in_sheets > 0 AND in_readings > 0) AS n_shared_keys,
       count(*) FILTER (n_distinct > 1) AS n_disputed_keys
FROM per_key GROUP BY ALL
"""

VALUE_REVISION_HISTORY = f"""
WITH {WELL_FORMED_READINGS}, starts AS (
    SELECT *, row_number() OVER in_order AS place, count(*) OVER (PARTITION BY {KEY}) AS n
    FROM well_formed
    WINDOW in_order AS (PARTITION BY {KEY} ORDER BY sent_at, reading_id)
    QUALIFY valor IS DISTINCT FROM lag(valor) OVER in_order
)
SELECT {KEY}, CAST(row_number() OVER in_order AS INTEGER) AS version_no, valor,
       sent_at AS valid_from, lead(sent_at) OVER in_order AS valid_to,
       coalesce(lead(place) OVER in_order, n + 1) - place AS n_readings
FROM starts
WINDOW in_order AS (PARTITION BY {KEY} ORDER BY place)
"""

DELIVERY_DELAYS = f"""
WITH {WELL_FORMED_READINGS}, arrivals AS (
    SELECT {KEY}, CAST(min(sent_at) AS DATE) AS arrived FROM well_formed GROUP BY ALL
), delays AS (
    SELECT *, TRY_CAST(ano_mes || '-01' AS DATE) AS first_day,
           CAST(arrived - last_day(first_day) AS INTEGER) AS delay
    FROM arrivals
)
SELECT sigla_servico, ano_mes, count(*) AS n_keys, min(delay) AS min_days,
       CAST(median(delay) AS DOUBLE) AS median_days, max(delay) AS max_days,
       count(*) FILTER (arrived > last_day(first_day + INTERVAL 1 MONTH)) AS n_late
FROM delays GROUP BY ALL
"""

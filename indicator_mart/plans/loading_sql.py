"""DuckDB reference queries for the load jobs."""

from indicator_mart.plans.terms_sql import (
    CONFLICTING_SERVICE,
    IDS,
    KEY,
    MART_AFTER_READINGS,
    MEMBERS,
    SCREENED_READINGS,
    SHEETS,
    STORED,
    VALID_NAMES,
    unpivot_members,
    select_first_new_rows,
    number,
    report,
)

_SHEET_ORDER = "sent_at, file_id, source_row"

LOADED_SHEETS = f"""
{STORED}, {SHEETS},
submitted AS (
    SELECT * REPLACE ({number("valor")} AS valor) FROM tidy
    WHERE {VALID_NAMES} AND NOT {CONFLICTING_SERVICE}
    QUALIFY bool_and({number("tidy.valor")} IS NOT NULL) OVER (PARTITION BY file_id)
), inserted AS {select_first_new_rows("submitted", _SHEET_ORDER)}"""

FACTS_FROM_SHEETS = f"WITH {LOADED_SHEETS} SELECT {KEY}, valor FROM inserted"

REPORT_FROM_SHEETS = f"""
WITH {LOADED_SHEETS}, firsts AS (
    SELECT * FROM submitted
    QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY {_SHEET_ORDER}) = 1
)
{report("firsts")}
"""

SHEET_LOAD_REPORT = f"""
WITH {LOADED_SHEETS}, held AS (
    SELECT file_id, count(*) AS n_held, count(*) FILTER ({VALID_NAMES}) AS n_usable
    FROM tidy GROUP BY ALL
), classed AS (
    SELECT file_id, n_held, n_usable, CASE
        WHEN sigla_servico IS NULL THEN 'bad_name'
        WHEN file_id NOT IN (SELECT file_id FROM data_rows WHERE NOT is_blank) THEN 'empty'
        WHEN group_column IS NULL OR indicator_column IS NULL THEN 'missing_header'
        WHEN len(months) = 0 THEN 'no_months'
        WHEN {CONFLICTING_SERVICE} THEN 'service_conflict'
        WHEN n_usable > 0 AND file_id NOT IN (SELECT file_id FROM submitted) THEN 'bad_value'
        ELSE 'loaded'
    END AS status
    FROM sheet_files f LEFT JOIN layouts USING (file_id) LEFT JOIN held USING (file_id)
    WHERE f.file_name LIKE '%.ods' AND f.file_name NOT LIKE '%/%'
)
SELECT file_id, status,
       if(status IN ('loaded', 'bad_value') AND n_held > 0, n_held, 0) AS n_values,
       if(n_values > 0, n_held - n_usable, 0) AS n_skipped,
       (SELECT count(*) FROM submitted s WHERE s.file_id = classed.file_id) AS n_submitted,
       (SELECT count(*) FROM inserted i WHERE i.file_id = classed.file_id) AS n_inserted
FROM classed
"""

LOAD_SHEETS_STOP_ON_ERROR = f"""
WITH {STORED}, {SHEETS},
offered AS (
    SELECT * REPLACE (coalesce(cleaned, 'nan') AS nome_grupo_economico, {number("valor")} AS valor)
    FROM tidy
    WHERE length(coalesce(cleaned, '')) <= 255 AND length(nome_indicador) <= 255
      AND NOT {CONFLICTING_SERVICE}
), fatal AS (
    SELECT file_id FROM offered WHERE valor IS NULL
    UNION
    SELECT file_id FROM data_rows
    WHERE NOT is_blank AND (group_column IS NULL OR indicator_column IS NULL AND len(months) > 0)
), reached AS (
    SELECT file_id FROM layouts
    WINDOW so_far AS (PARTITION BY folder ORDER BY sent_at, file_id)
    QUALIFY NOT bool_or(file_id IN (FROM fatal)) OVER so_far
), submitted AS (SELECT * FROM offered SEMI JOIN reached USING (file_id))
SELECT {KEY}, valor FROM {select_first_new_rows("submitted", _SHEET_ORDER)}
"""

INCREMENTAL_SHEET_LOADS = f"""
WITH {LOADED_SHEETS}, runs AS (
    SELECT DISTINCT printf('%04d-Q%d', year(sent_at), quarter(sent_at)) AS run_quarter,
           date_trunc('quarter', sent_at) + INTERVAL 3 MONTH AS ends_at
    FROM sheet_files
), per_run AS (
    SELECT run_quarter, ends_at, count(sent_at) AS new_facts,
           count(DISTINCT ano_mes) FILTER (id_tempo IS NULL) AS new_months,
           count(DISTINCT nome_grupo_economico) FILTER (id_grupo_economico IS NULL) AS new_groups,
           count(DISTINCT nome_indicador) FILTER (id_indicador IS NULL) AS new_indicators
    FROM runs LEFT JOIN inserted ON sent_at < ends_at
    LEFT JOIN dim_tempo USING (ano_mes)
    LEFT JOIN dim_grupo_economico USING (nome_grupo_economico)
    LEFT JOIN dim_indicador USING (nome_indicador)
    GROUP BY ALL
)
SELECT run_quarter,
       (SELECT count(*) FROM layouts WHERE sent_at < ends_at) AS n_files,
       (SELECT count(*) FROM submitted WHERE sent_at < ends_at) AS n_submitted,
       new_facts - lag(new_facts, 1, 0) OVER (ORDER BY ends_at) AS n_inserted,
       new_facts + (SELECT count(*) FROM stored) AS n_facts,
       new_months + (SELECT count(*) FROM dim_tempo) AS n_months,
       new_groups + (SELECT count(*) FROM dim_grupo_economico) AS n_groups,
       new_indicators + (SELECT count(*) FROM dim_indicador) AS n_indicators
FROM per_run
"""

LOAD_READINGS = f"WITH {MART_AFTER_READINGS} SELECT * FROM inserted"

RESTART_INTERRUPTED_LOAD = f"""
WITH {MART_AFTER_READINGS}
SELECT ano_mes, sigla_servico, nome_indicador, count(*) AS n_facts,
       count(DISTINCT nome_grupo_economico) AS n_groups, sum(valor) AS sum_valor
FROM after_load GROUP BY ALL
"""

REPORT_VIEW_AFTER_LOAD = f"WITH {MART_AFTER_READINGS} {report('after_load')}"

MEMBERS_AFTER_READINGS = f"""
WITH {MEMBERS}, {SCREENED_READINGS}, needed AS {unpivot_members("accepted")}
SELECT DISTINCT dim_name, natural_key, CASE dim_name
    WHEN 'dim_tempo' THEN natural_key || '-01'
    WHEN 'dim_servico' THEN coalesce(s.nome_servico, c.nome_servico)
END AS detail, member_id AS stored_id
FROM members FULL JOIN needed USING (dim_name, natural_key)
LEFT JOIN dim_servico s ON s.sigla_servico = natural_key
LEFT JOIN service_catalog c ON c.sigla_servico = natural_key
"""

APPEND_FACT_BATCHES = f"""
WITH sound AS (
    SELECT submission_id FROM pending_facts
    GROUP BY ALL
    HAVING bool_and((
        id_tempo IN (SELECT id_tempo FROM dim_tempo)
        AND id_grupo_economico IN (SELECT id_grupo_economico FROM dim_grupo_economico)
        AND id_servico IN (SELECT id_servico FROM dim_servico)
        AND id_indicador IN (SELECT id_indicador FROM dim_indicador)
        AND (valor IS NULL OR {number("valor")} IS NOT NULL)
    ) IS TRUE)
)
SELECT {IDS}, {number("valor")} AS valor
FROM pending_facts SEMI JOIN sound USING (submission_id)
ANTI JOIN fact_indicador_desempenho USING ({IDS})
QUALIFY row_number() OVER (PARTITION BY {IDS} ORDER BY entry_id) = 1
"""

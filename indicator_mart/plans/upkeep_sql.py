"""DuckDB SQL reference queries for the data quality and maintenance jobs."""

from indicator_mart.plans.loading_sql import LOADED_SHEETS
from indicator_mart.plans.terms_sql import (
    IDS,
    KEY,
    MEMBERS,
    SCREENED_READINGS,
    STORED,
    unpivot_members,
    select_first_new_rows,
    normalize_name,
    is_month,
    number,
)

_COUNTED_MEMBERS = f"""
{MEMBERS}, uses AS (
    SELECT replace(id_name, 'id_', 'dim_') AS dim_name, member_id, id_fato
    FROM (UNPIVOT fact_indicador_desempenho ON {IDS} INTO NAME id_name VALUE member_id)
), counted AS (
    SELECT dim_name, member_id, natural_key, count(id_fato) AS n_facts
    FROM members LEFT JOIN uses USING (dim_name, member_id) GROUP BY ALL
)"""

CHECK_UNIQUE_KEYS = f"""
SELECT {IDS}, id_fato, count(*) AS n_pending, count(DISTINCT submission_id) AS n_submissions,
       min(entry_id) AS first_entry_id, max(entry_id) AS last_entry_id
FROM pending_facts LEFT JOIN fact_indicador_desempenho USING ({IDS})
WHERE list_count([{IDS}]) = 4
GROUP BY ALL
HAVING count(*) > 1 OR id_fato IS NOT NULL
"""

CHECK_FOREIGN_KEYS = f"""
WITH {MEMBERS}, checked AS (
    SELECT 'pending_facts' AS table_name, entry_id AS row_id, {IDS} FROM pending_facts
    UNION ALL SELECT 'fact_indicador_desempenho', id_fato, {IDS} FROM fact_indicador_desempenho
)
SELECT table_name, row_id, column_name, missing_id
FROM (UNPIVOT checked ON {IDS} INTO NAME column_name VALUE missing_id)
ANTI JOIN members ON dim_name = replace(column_name, 'id_', 'dim_') AND member_id = missing_id
"""

CHECK_COLUMN_RULES = f"""
WITH cells AS (
    SELECT DISTINCT 'readings' AS table_name, reading_id AS row_id, column_name, cell
    FROM readings UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({KEY}, valor))
    UNION ALL
    SELECT 'pending_facts', CAST(entry_id AS BIGINT), column_name, cell
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM pending_facts)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({IDS}, valor))
)
SELECT table_name, row_id, column_name, CASE
    WHEN cell IS NULL THEN CASE WHEN column_name <> 'valor' THEN 'required' END
    WHEN column_name LIKE 'nome%' AND length(cell) > 255 THEN 'too_long'
    WHEN column_name = 'sigla_servico' AND length(cell) > 10 THEN 'too_long'
    WHEN column_name = 'ano_mes' AND NOT {is_month("cell")} THEN 'bad_month'
    WHEN column_name = 'valor' AND {number("cell")} IS NULL THEN 'bad_number'
END AS rule
FROM cells WHERE rule IS NOT NULL
"""

UPSERT_CORRECTIONS = f"""
WITH {STORED}, {SCREENED_READINGS}, latest AS (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY sent_at DESC, reading_id DESC) = 1
)
SELECT {KEY}, if(id_fato IS NULL, 'insert', 'update') AS action,
       stored.valor AS old_valor, latest.valor
FROM latest LEFT JOIN stored USING ({KEY})
WHERE latest.valor IS DISTINCT FROM stored.valor
"""

REMOVE_UNUSED_MEMBERS = f"""
WITH {_COUNTED_MEMBERS}
SELECT request_id, member_id, coalesce(n_facts, 0) AS n_facts, CASE
    WHEN member_id IS NULL THEN 'unknown' WHEN n_facts > 0 THEN 'blocked' ELSE 'removed'
END AS outcome
FROM removal_requests LEFT JOIN counted USING (dim_name, natural_key)
"""

NAME_SPELLING_VARIANTS = f"""
WITH {_COUNTED_MEMBERS}
SELECT dim_name, member_id, natural_key AS member_name, {normalize_name("natural_key")} AS folded_name,
       n_facts, first(natural_key) OVER (
           PARTITION BY dim_name, folded_name ORDER BY n_facts DESC, member_id
       ) AS preferred_name
FROM counted WHERE dim_name IN ('dim_grupo_economico', 'dim_indicador')
QUALIFY count(*) OVER (PARTITION BY dim_name, folded_name) > 1
"""

MERGE_GROUP_SPELLINGS = f"""
WITH merges AS (
    SELECT id_grupo_economico, min(id_grupo_economico) OVER (
        PARTITION BY {normalize_name("nome_grupo_economico")}
    ) AS new_group_id
    FROM dim_grupo_economico
)
SELECT id_fato, id_grupo_economico AS old_group_id, new_group_id, CASE
    WHEN id_fato > min(id_fato) OVER (PARTITION BY id_tempo, new_group_id, id_servico, id_indicador)
    THEN 'dropped' ELSE 'moved'
END AS action, valor
FROM fact_indicador_desempenho JOIN merges USING (id_grupo_economico)
QUALIFY action = 'dropped' OR old_group_id <> new_group_id
"""

UNDO_LOAD = f"""
WITH {LOADED_SHEETS}, {SCREENED_READINGS}, {MEMBERS}, facts AS (
    SELECT {KEY}, valor, 1 AS step FROM stored
    UNION ALL SELECT {KEY}, valor, 2 FROM inserted
    UNION ALL SELECT {KEY}, valor, 3
    FROM {select_first_new_rows("accepted", "sent_at, reading_id")} ANTI JOIN inserted USING ({KEY})
)
SELECT dim_name, natural_key,
       CASE WHEN count(member_id) > 0 THEN 'given'
            WHEN min(step) = 2 THEN 'sheets' ELSE 'readings' END AS origin,
       count(*) FILTER (step = 2) AS n_undone,
       origin <> 'sheets' OR max(step) = 3 AS kept,
       count(*) FILTER (step <> 2) AS n_facts,
       sum(valor) FILTER (step <> 2) AS sum_valor
FROM members FULL JOIN {unpivot_members("facts")} USING (dim_name, natural_key)
GROUP BY dim_name, natural_key
"""

"""DuckDB reference queries for the lookup, export and database publishing jobs."""

from indicator_mart.plans.terms_sql import IDS, MEMBERS, STORED, unpivot_members, report
from indicator_mart.settings import RESOLUTION_RATE

FACT_LAYOUT = f"""
WITH {STORED}, found AS (
    SELECT 'month' AS "lookup", * FROM stored WHERE ano_mes = (SELECT max(ano_mes) FROM dim_tempo)
    UNION ALL SELECT 'group', * FROM stored WHERE nome_grupo_economico = 'CLARO'
    UNION ALL SELECT 'service', * FROM stored WHERE sigla_servico = 'SMP'
    UNION ALL SELECT 'indicator', * FROM stored WHERE nome_indicador = '{RESOLUTION_RATE}'
)
SELECT "lookup", id_fato, {IDS}, valor FROM found
"""

EXPORT_FLAT_FACTS = f"""
WITH {STORED}
SELECT id_fato, ano_mes, data_completa, nome_grupo_economico, sigla_servico, nome_servico,
       nome_indicador, valor
FROM stored
"""

_MONTH_CELLS = ", ".join(
    f"max(valor) FILTER (month(data_completa) = {month}) AS m{month:02d}"
    for month in range(1, 13)
)

EXPORT_YEARLY_SHEETS = f"""
WITH {STORED}
SELECT sigla_servico, CAST(year(data_completa) AS INTEGER) AS file_year,
       nome_grupo_economico, nome_indicador, {_MONTH_CELLS}
FROM stored GROUP BY ALL
"""

DELIVER_MART_TO_DATABASE = f"""
WITH {STORED}
SELECT ano_mes, sigla_servico, nome_indicador, count(*) AS n_facts,
       count(DISTINCT nome_grupo_economico) AS n_groups, sum(valor) AS sum_valor
FROM stored GROUP BY ALL
"""

PUBLISH_REPORT_IN_DATABASE = f"WITH {STORED} {report('stored')}"

IMPORT_MART_FROM_DATABASE = f"""
WITH {STORED}, {MEMBERS}, details(dim_name, member_id, detail) AS (
    SELECT 'dim_tempo', id_tempo, CAST(data_completa AS VARCHAR) FROM dim_tempo
    UNION ALL SELECT 'dim_servico', id_servico, nome_servico FROM dim_servico
)
SELECT dim_name, member_id, natural_key, detail, count(id_fato) AS n_facts,
       min(id_fato) AS first_id_fato, max(id_fato) AS last_id_fato, sum(valor) AS sum_valor
FROM members
LEFT JOIN details USING (dim_name, member_id)
LEFT JOIN {unpivot_members("stored")} USING (dim_name, natural_key)
GROUP BY ALL
"""

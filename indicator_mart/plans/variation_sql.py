"""DuckDB SQL reference queries for the variation report and related analyses."""

from indicator_mart.plans.terms_sql import (
    MART_AFTER_READINGS,
    SERIES,
    STORED,
    select_change_rates,
    report,
)
from indicator_mart.settings import REPORT_GROUPS, RESOLUTION_RATE

VARIATION_REPORT = f"WITH {STORED} {report('stored')}"

PREVIEW_REPORT = f"""
SELECT CAST(row_number() OVER (ORDER BY mes) AS INTEGER) AS row_no, *
FROM ({VARIATION_REPORT}) ORDER BY mes LIMIT 5
"""

GROUP_VARIATION = f"""
WITH {STORED}
SELECT ano_mes, nome_grupo_economico, n_values, mean_valor, previous_month, previous_mean, rate,
       avg(rate) OVER (PARTITION BY ano_mes) AS mean_rate, rate - mean_rate AS difference
FROM {select_change_rates("stored")} WHERE nome_indicador = '{RESOLUTION_RATE}'
"""

_DISTANCES = ", ".join(
    f"max(rate) FILTER (nome_grupo_economico = '{group}') - avg(rate) AS {group.lower()}"
    for group in REPORT_GROUPS
)

VARIATION_ALL_INDICATORS = f"""
WITH {STORED}
SELECT nome_indicador, ano_mes AS mes, count(*) AS n_rates, avg(rate) AS taxa_variacao_media,
       {_DISTANCES}
FROM {select_change_rates("stored")} WHERE rate IS NOT NULL GROUP BY nome_indicador, ano_mes
"""

VARIATION_BY_SERVICE = f"""
WITH {STORED}, changes AS (
    SELECT ano_mes, sigla_servico, nome_grupo_economico, valor,
           lag(valor) OVER (PARTITION BY {SERIES} ORDER BY ano_mes) AS previous_valor,
           100 * (valor - previous_valor) / nullif(previous_valor, 0) AS rate
    FROM stored WHERE nome_indicador = '{RESOLUTION_RATE}'
)
SELECT *, avg(rate) OVER (PARTITION BY ano_mes, sigla_servico) AS mean_rate,
       rate - mean_rate AS difference
FROM changes WHERE rate IS NOT NULL
"""

TOP_MOVERS = f"""
WITH {STORED}
SELECT nome_indicador, ano_mes, if(rate > 0, 'up', 'down') AS direction,
       CAST(row_number() OVER (
           PARTITION BY nome_indicador, ano_mes, rate > 0
           ORDER BY abs(round(rate, 6)) DESC, nome_grupo_economico
       ) AS INTEGER) AS rank_no,
       nome_grupo_economico, rate
FROM {select_change_rates("stored")} WHERE round(rate, 6) <> 0
QUALIFY rank_no <= 5
"""

MEAN_RATE_SENSITIVITY = f"""
WITH {STORED}, pulls AS (
    SELECT *, count(*) OVER w AS n_rates, avg(rate) OVER w AS mean_rate,
           (sum(rate) OVER w - rate) / nullif(n_rates - 1, 0) AS mean_rate_without
    FROM {select_change_rates("stored")} JOIN dim_grupo_economico USING (nome_grupo_economico)
    WHERE nome_indicador = '{RESOLUTION_RATE}' AND rate IS NOT NULL
    WINDOW w AS (PARTITION BY ano_mes)
)
SELECT ano_mes, n_rates, mean_rate, nome_grupo_economico, rate, mean_rate_without FROM pulls
QUALIFY row_number() OVER (
    PARTITION BY ano_mes
    ORDER BY round(abs(rate - mean_rate), 6) DESC, round(rate, 6), id_grupo_economico
) = 1
"""

YEAR_OVER_YEAR = f"""
WITH {STORED}, monthly AS (
    SELECT nome_indicador, nome_grupo_economico, ano_mes, month_no,
           sum(valor) AS total, count(*) AS n
    FROM stored WHERE valor IS NOT NULL GROUP BY ALL
), changes AS (
    SELECT nome_indicador, nome_grupo_economico, a.ano_mes,
           a.total / a.n AS mean_valor, b.total / b.n AS year_ago_mean,
           100 * (a.total * b.n - b.total * a.n) / nullif(b.total * a.n, 0) AS rate
    FROM monthly a JOIN (SELECT * REPLACE (month_no + 12 AS month_no) FROM monthly) b
    USING (nome_indicador, nome_grupo_economico, month_no)
)
SELECT *, avg(rate) OVER (PARTITION BY nome_indicador, ano_mes) AS mean_rate FROM changes
"""

REPORT_RESTATEMENTS = f"""
WITH {MART_AFTER_READINGS}
SELECT ano_mes, nome_grupo_economico, earlier.rate AS old_rate, later.rate AS new_rate
FROM {select_change_rates("after_load")} later
LEFT JOIN {select_change_rates("stored")} earlier USING (nome_indicador, nome_grupo_economico, ano_mes)
WHERE nome_indicador = '{RESOLUTION_RATE}'
QUALIFY count(old_rate) OVER (PARTITION BY ano_mes) > 0
    AND ((old_rate IS NULL) <> (new_rate IS NULL) OR abs(new_rate - old_rate) > 0.000001)
"""

"""DuckDB reference queries for the exact aggregations across all groups."""

from indicator_mart.plans.terms_sql import STORED
from indicator_mart.settings import RESOLUTION_RATE, SUBSCRIBERS

YEARLY_GROUP_RANKING = f"""
WITH {STORED}, totals AS (
    SELECT sigla_servico, CAST(year(data_completa) AS INTEGER) AS report_year, nome_grupo_economico,
           count(*) AS n_months, CAST(sum(valor) * 10000 AS HUGEINT) AS total
    FROM stored WHERE nome_indicador = '{RESOLUTION_RATE}' AND valor IS NOT NULL GROUP BY ALL
), means AS (
    SELECT * EXCLUDE (total), CAST(
        CAST(sign(total) * ((2 * abs(total) + n_months) // (2 * n_months)) AS DECIMAL(20)) * 0.0001
        AS DECIMAL(15, 4)
    ) AS mean_valor
    FROM totals
), ranked AS (
    SELECT *, rank() OVER (w ORDER BY mean_valor DESC) AS group_rank, count(*) OVER w AS n_groups
    FROM means WINDOW w AS (PARTITION BY sigla_servico, report_year)
)
SELECT a.*, b.group_rank AS previous_rank
FROM ranked a LEFT JOIN (SELECT * REPLACE (report_year + 1 AS report_year) FROM ranked) b
USING (sigla_servico, report_year, nome_grupo_economico)
"""

SUBSCRIBER_WEIGHTED_MEANS = f"""
WITH {STORED}, weights AS (
    SELECT id_tempo, id_grupo_economico, id_servico, valor AS weight
    FROM stored WHERE nome_indicador = '{SUBSCRIBERS}' AND valor > 0
)
SELECT ano_mes, sigla_servico, count(*) AS n_groups, avg(valor) AS plain_mean,
       count(weight) AS n_weighted, sum(weight) AS subscribers,
       sum(CAST(valor AS DECIMAL(20, 4)) * weight) / sum(weight) AS weighted_mean
FROM stored LEFT JOIN weights USING (id_tempo, id_grupo_economico, id_servico)
WHERE nome_indicador = '{RESOLUTION_RATE}' AND valor IS NOT NULL GROUP BY ALL
"""

INDICATOR_CUBE = f"""
WITH {STORED}, dated AS (
    SELECT *, ano_mes[:4] AS in_year, in_year || '-Q' || quarter(data_completa) AS in_quarter
    FROM stored
)
SELECT nome_indicador, coalesce(dated.sigla_servico, '(all)') AS sigla_servico,
       coalesce(in_quarter, in_year, '(all)') AS period, count(*) AS n_facts,
       count(DISTINCT id_grupo_economico) AS n_groups, count(valor) AS n_values,
       avg(valor) AS mean_valor, min(valor) AS min_valor, max(valor) AS max_valor
FROM dated GROUP BY nome_indicador, ROLLUP (dated.sigla_servico), ROLLUP (in_year, in_quarter)
"""

REPORTING_COVERAGE = f"""
WITH {STORED}, reported AS (
    SELECT DISTINCT sigla_servico, id_grupo_economico, data_completa AS first_day
    FROM stored WHERE valor IS NOT NULL
), events AS (
    SELECT sigla_servico, first_day, CASE
        WHEN lag(first_day) OVER w IS NULL THEN 'new'
        WHEN lag(first_day) OVER w < first_day - INTERVAL 1 MONTH THEN 'returned'
        ELSE 'stayed'
    END AS event
    FROM reported WINDOW w AS (PARTITION BY sigla_servico, id_grupo_economico ORDER BY first_day)
    UNION ALL
    SELECT sigla_servico, first_day, 'silent' FROM (
        SELECT * REPLACE (first_day + INTERVAL 1 MONTH AS first_day) FROM reported
        EXCEPT FROM reported
    )
), calendar AS (
    SELECT sigla_servico,
           unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH)) AS first_day
    FROM reported GROUP BY sigla_servico
)
SELECT sigla_servico, strftime(first_day, '%Y-%m') AS ano_mes,
       count(*) FILTER (event <> 'silent') AS n_reporting, count(*) FILTER (event = 'new') AS n_new,
       count(*) FILTER (event = 'returned') AS n_returned,
       count(*) FILTER (event = 'silent') AS n_silent
FROM calendar LEFT JOIN events USING (sigla_servico, first_day) GROUP BY ALL
"""

INDICATOR_CORRELATIONS = f"""
WITH {STORED}, pairs AS (
    SELECT sigla_servico, a.nome_indicador AS indicator_a, b.nome_indicador AS indicator_b,
           a.valor - min(a.valor) OVER w AS x, b.valor - min(b.valor) OVER w AS y
    FROM stored a JOIN stored b USING (sigla_servico, id_tempo, id_grupo_economico)
    WHERE a.nome_indicador < b.nome_indicador AND a.valor IS NOT NULL AND b.valor IS NOT NULL
    WINDOW w AS (PARTITION BY sigla_servico, a.nome_indicador, b.nome_indicador)
)
SELECT sigla_servico, indicator_a, indicator_b, count(*) AS n_pairs,
       CASE WHEN max(x) > 0 AND max(y) > 0 THEN corr(x, y) END AS correlation
FROM pairs GROUP BY ALL HAVING count(*) >= 3
"""

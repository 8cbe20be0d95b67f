"""DuckDB reference queries for the time series jobs."""

from indicator_mart.plans.terms_sql import KEY, SERIES, STORED

_VALUES = f"{STORED}, points AS (SELECT * FROM stored WHERE valor IS NOT NULL)"
_SERIES_WINDOW = f"PARTITION BY {SERIES} ORDER BY month_no"

ROLLING_MEANS = f"""
WITH {STORED}
SELECT id_fato, count(valor) OVER w AS n_12m, avg(valor) OVER w AS mean_12m,
       min(valor) OVER w AS min_12m, max(valor) OVER w AS max_12m,
       avg(valor) OVER (PARTITION BY {SERIES}, year(data_completa) ORDER BY month_no) AS mean_ytd
FROM stored
WINDOW w AS ({_SERIES_WINDOW} RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)
"""

DECLINE_STREAKS = f"""
WITH {_VALUES}, steps AS (
    SELECT *, lag(valor) OVER w AS previous,
           (valor < previous AND month_no = lag(month_no) OVER w + 1) IS TRUE AS fell
    FROM points WINDOW w AS ({_SERIES_WINDOW})
), runs AS (
    SELECT *, count(*) FILTER (NOT fell) OVER ({_SERIES_WINDOW}) AS run FROM steps
)
SELECT {SERIES}, min(ano_mes) AS first_month, max(ano_mes) AS last_month,
       CAST(count(*) AS INTEGER) AS n_falls,
       arg_min(previous, month_no) AS from_valor, arg_max(valor, month_no) AS to_valor
FROM runs WHERE fell GROUP BY {SERIES}, run HAVING count(*) >= 3
"""

FILL_REPORTING_GAPS = f"""
WITH {_VALUES}, spans AS (
    SELECT {SERIES}, data_completa AS start, valor AS carried,
           lead(valor) OVER w - valor AS rise, lead(month_no) OVER w - month_no AS span
    FROM points WINDOW w AS ({_SERIES_WINDOW})
), gaps AS (
    SELECT *, strftime(start + to_months(CAST(step AS INTEGER)), '%Y-%m') AS ano_mes
    FROM (SELECT *, unnest(range(1, span)) AS step FROM spans)
)
SELECT {SERIES}, ano_mes, id_fato IS NOT NULL AS has_fact, CAST(span - 1 AS INTEGER) AS gap_months,
       carried, carried + rise * step / span AS interpolated
FROM gaps LEFT JOIN stored USING ({KEY})
"""

OUTLIER_VALUES = f"""
WITH {_VALUES}, centred AS (
    SELECT *, median(CAST(valor AS DECIMAL(20, 6))) OVER w AS middle,
           abs(valor - middle) AS distance
    FROM points WINDOW w AS (PARTITION BY {SERIES})
    QUALIFY count(*) OVER w >= 8
), scaled AS (
    SELECT *, median(distance) OVER (PARTITION BY {SERIES}) AS usual FROM centred
)
SELECT id_fato, {KEY}, valor, CAST(middle AS DOUBLE) AS median_valor, CAST(usual AS DOUBLE) AS mad
FROM scaled WHERE usual > 0 AND distance > 6 * usual
"""

SERIES_TRENDS = f"""
WITH {_VALUES}, shifted AS (
    SELECT *, valor - min(valor) OVER (PARTITION BY {SERIES}) AS y FROM points
)
SELECT {SERIES}, count(*) AS n_values, min(ano_mes) AS first_month, max(ano_mes) AS last_month,
       regr_slope(y, month_no) AS slope,
       CASE WHEN max(y) > 0 THEN corr(y, month_no) ** 2 END AS r_squared
FROM shifted GROUP BY ALL HAVING count(*) >= 3
"""

SMOOTH_SERIES = f"""
WITH {_VALUES}, levels AS (
    SELECT *, list_reduce(history, lambda level, value: 0.3 * value + 0.7 * level) AS smoothed
    FROM (SELECT *, list(CAST(valor AS DOUBLE)) OVER ({_SERIES_WINDOW}) AS history FROM points)
)
SELECT id_fato, CAST(len(history) AS INTEGER) AS step,
       lag(smoothed) OVER ({_SERIES_WINDOW}) AS expected, smoothed
FROM levels
"""

"""Shared DuckDB SQL fragments for the reference queries: column lists, expressions and CTEs."""

from indicator_mart.functions.text import NA_VALUES
from indicator_mart.settings import (
    GROUP_HEADER,
    INDICATOR_HEADER,
    REPORT_GROUPS,
    RESOLUTION_RATE,
)

KEY = "ano_mes, nome_grupo_economico, sigla_servico, nome_indicador"
IDS = "id_tempo, id_grupo_economico, id_servico, id_indicador"
SERIES = "nome_grupo_economico, sigla_servico, nome_indicador"
SPACE = r"[\t-\r\x{85}\p{Z}]"
MARKER = r"\(\*+\)"
VALID_NAMES = "(length(nome_grupo_economico) BETWEEN 1 AND 255 AND length(nome_indicador) BETWEEN 1 AND 255)"


def number(text: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    rounded = f"TRY_CAST(trim({text}) AS DECIMAL(30, 4))"
    return (
        f"CASE WHEN regexp_full_match({text}, '{pattern}') "
        f"THEN TRY_CAST({rounded} AS DECIMAL(15, 4)) END"
    )


def is_month(text: str) -> str:
    return f"(regexp_full_match({text}, '[0-9]{{4}}-(0[1-9]|1[0-2])') AND {text} >= '0001')"


def null_if_blank(cell: str) -> str:
    return f"CASE WHEN {cell} NOT IN {NA_VALUES} THEN {cell} END"


def trim_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def normalize_name(name: str) -> str:
    return f"trim(regexp_replace(lower(strip_accents({name})), '{SPACE}+', ' ', 'g'))"


def select_loadable_files(files: str) -> str:
    """Build a subquery for the files with a loadable name, adding their service and year."""
    return rf"""(
        SELECT f.*, c.*, CAST(file_name[-8:-5] AS INTEGER) AS file_year
        FROM {files} f JOIN service_catalog c ON upper(file_name[:-9]) = c.sigla_servico
        WHERE regexp_full_match(file_name, '[A-Za-z]+[0-9]{{4}}\.ods')
    )"""


def select_change_rates(long_table: str) -> str:
    """Build a subquery for the monthly mean and its percent change per indicator and group."""
    return f"""(
        SELECT nome_indicador, nome_grupo_economico, ano_mes, n_values,
               total / n_values AS mean_valor,
               lag(ano_mes) OVER w AS previous_month,
               lag(total / n_values) OVER w AS previous_mean,
               100 * (total * lag(n_values) OVER w - lag(total) OVER w * n_values)
                   / nullif(lag(total) OVER w * n_values, 0) AS rate
        FROM (
            SELECT nome_indicador, nome_grupo_economico, ano_mes,
                   sum(valor) AS total, count(valor) AS n_values
            FROM {long_table} GROUP BY ALL
        )
        WINDOW w AS (PARTITION BY nome_indicador, nome_grupo_economico ORDER BY ano_mes)
    )"""


def report(long_table: str) -> str:
    """Build the variation report query over a long-format table."""

    def round_to_decimal(expr: str) -> str:
        return f"CAST(round(CAST({expr} AS DECIMAL(32, 10)), 2) AS DECIMAL(24, 2))"

    deviation_columns = ", ".join(
        round_to_decimal(
            f"max(rate) FILTER (nome_grupo_economico = '{group}') - avg(rate)"
        )
        + f" AS {group.lower()}"
        for group in REPORT_GROUPS
    )
    return f"""
        SELECT ano_mes AS mes, {round_to_decimal("avg(rate)")} AS taxa_variacao_media, {deviation_columns}
        FROM {select_change_rates(long_table)}
        WHERE nome_indicador = '{RESOLUTION_RATE}' AND rate IS NOT NULL
        GROUP BY ano_mes ORDER BY ano_mes
    """


def unpivot_members(long_table: str) -> str:
    """Build a subquery that unpivots the four key columns into ``dim_name`` and ``natural_key``."""
    return f"""(
        UNPIVOT {long_table} ON ano_mes AS dim_tempo, nome_grupo_economico AS dim_grupo_economico,
                            sigla_servico AS dim_servico, nome_indicador AS dim_indicador
        INTO NAME dim_name VALUE natural_key
    )"""


def select_first_new_rows(long_table: str, order_by: str) -> str:
    """Build a subquery for the first row per natural key, excluding keys already in ``stored``."""
    return f"""(
        SELECT * FROM {long_table} ANTI JOIN stored USING ({KEY})
        QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY {order_by}) = 1
    )"""


STORED = """
stored AS (
    SELECT *, year(data_completa) * 12 + month(data_completa) AS month_no
    FROM fact_indicador_desempenho
    JOIN dim_tempo USING (id_tempo)
    JOIN dim_grupo_economico USING (id_grupo_economico)
    JOIN dim_servico USING (id_servico)
    JOIN dim_indicador USING (id_indicador)
)"""

MEMBERS = """
members(dim_name, member_id, natural_key) AS (
    SELECT 'dim_tempo', id_tempo, ano_mes FROM dim_tempo
    UNION ALL SELECT 'dim_servico', id_servico, sigla_servico FROM dim_servico
    UNION ALL SELECT 'dim_indicador', id_indicador, nome_indicador FROM dim_indicador
    UNION ALL
    SELECT 'dim_grupo_economico', id_grupo_economico, nome_grupo_economico FROM dim_grupo_economico
)"""

CONFLICTING_SERVICE = """sigla_servico IN (
    SELECT sigla_servico FROM service_catalog SEMI JOIN dim_servico USING (nome_servico)
    EXCEPT SELECT sigla_servico FROM dim_servico
)"""

WELL_FORMED_READINGS = f"""
well_formed AS (
    SELECT DISTINCT * REPLACE ({number("valor")} AS valor)
    FROM readings SEMI JOIN service_catalog USING (sigla_servico)
    WHERE {is_month("ano_mes")} AND {VALID_NAMES} AND {number("valor")} IS NOT NULL
)"""

SCREENED_READINGS = f"""
classed AS (
    SELECT DISTINCT *, CASE
        WHEN valor IS NULL THEN 'no_value'
        WHEN sigla_servico NOT IN (SELECT sigla_servico FROM service_catalog) THEN 'unknown_service'
        WHEN {CONFLICTING_SERVICE} THEN 'service_conflict'
        WHEN ('' IN (ano_mes, nome_grupo_economico, nome_indicador)) IS NOT FALSE THEN 'missing_key'
        WHEN NOT {is_month("ano_mes")} THEN 'bad_month'
        WHEN NOT {VALID_NAMES} THEN 'name_too_long'
        WHEN {number("valor")} IS NULL THEN 'bad_value'
    END AS fault
    FROM readings
), screened AS (
    SELECT *, coalesce(fault, CASE
        WHEN bool_or(fault = 'bad_value') OVER (PARTITION BY batch_id) THEN 'batch_voided'
    END) AS reason
    FROM classed
), accepted AS (
    SELECT * REPLACE ({number("valor")} AS valor) FROM screened WHERE reason IS NULL
)"""

MART_AFTER_READINGS = f"""
{STORED}, {SCREENED_READINGS},
inserted AS (SELECT {KEY}, valor FROM {select_first_new_rows("accepted", "sent_at, reading_id")}),
after_load AS (SELECT {KEY}, valor FROM stored UNION ALL SELECT * FROM inserted)"""

SHEETS = f"""
sheet AS (SELECT DISTINCT * FROM sheet_rows),
layouts AS (
    SELECT f.*, coalesce(h.cells, []) AS header,
           list_position(header, '{GROUP_HEADER}') AS group_column,
           list_position(header, '{INDICATOR_HEADER}') AS indicator_column,
           list_distinct([
               label FOR label IN header
               IF {is_month("label")} AND label[:4] = printf('%04d', file_year)
           ]) AS months
    FROM {select_loadable_files("sheet_files")} f
    LEFT JOIN sheet h ON h.file_id = f.file_id AND h.source_row = f.skiprows + 1
), data_rows AS (
    SELECT *,
           {null_if_blank("cells[group_column]")} AS raw_label,
           {trim_whitespace("raw_label")} AS label,
           coalesce(regexp_matches(label, '^{MARKER}'), false) AS is_footnote,
           {trim_whitespace(f"regexp_replace(label, '{SPACE}*{MARKER}', '', 'g')")} AS cleaned,
           {null_if_blank("cells[indicator_column]")} AS nome_indicador,
           coalesce(list_count([{null_if_blank("cell")} FOR cell IN cells]), 0) = 0 AS is_blank
    FROM sheet JOIN layouts USING (file_id)
    WHERE source_row > skiprows + 1
), month_cells AS (
    SELECT file_id, source_row, sent_at, ano_mes, sigla_servico, nome_indicador, cleaned,
           nullif(cleaned, '') AS nome_grupo_economico,
           {null_if_blank("cells[list_position(header, ano_mes)]")} AS valor,
           (group_column > 0 AND indicator_column > 0) IS TRUE AS has_key_headers
    FROM (SELECT *, unnest(months) AS ano_mes FROM data_rows)
    WHERE NOT is_footnote AND valor IS NOT NULL
), tidy AS (
    SELECT * EXCLUDE (has_key_headers) FROM month_cells WHERE has_key_headers
)"""

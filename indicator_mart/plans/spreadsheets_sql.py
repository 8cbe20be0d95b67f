"""DuckDB SQL reference queries for the spreadsheet jobs."""

from indicator_mart.plans.terms_sql import (
    CONFLICTING_SERVICE,
    KEY,
    MARKER,
    SHEETS,
    STORED,
    VALID_NAMES,
    null_if_blank,
    select_loadable_files,
    number,
    trim_whitespace,
)
from indicator_mart.settings import GROUP_HEADER, INDICATOR_HEADER

DISCOVER_FILES = f"""
SELECT workbook_id, w.folder, w.file_name, sigla_servico IS NOT NULL AS accepted,
       sigla_servico, file_year, nome_servico, skiprows
FROM workbooks w LEFT JOIN {select_loadable_files("workbooks")} USING (workbook_id)
WHERE w.file_name LIKE '%.ods' AND w.file_name NOT LIKE '%/%'
"""

RESENT_WORKBOOKS = f"""
SELECT workbook_id, first(workbook_id) OVER copies AS original_id, octet_length(content) AS n_bytes,
       (epoch_us(sent_at) - epoch_us(first(sent_at) OVER copies)) // 1000000 AS seconds_later
FROM {select_loadable_files("workbooks")}
WINDOW copies AS (PARTITION BY sigla_servico, file_year, content ORDER BY sent_at, workbook_id)
QUALIFY workbook_id <> original_id
"""

TIDY_SHEETS = f"WITH {SHEETS} SELECT file_id, source_row, {KEY}, valor FROM tidy"

SHEET_HEADER_AUDIT = f"""
WITH {SHEETS}, named AS (
    SELECT *, [label FOR label IN header IF {null_if_blank("label")} IS NOT NULL] AS labels FROM layouts
)
SELECT file_id, group_column, indicator_column,
       CAST(len(months) AS INTEGER) AS n_months,
       list_max(months) AS last_month,
       CAST(len(labels) - len(list_distinct(labels)) AS INTEGER) AS n_repeated,
       CAST(len([
           label FOR label IN list_distinct(labels)
           IF NOT list_contains(months || ['{GROUP_HEADER}', '{INDICATOR_HEADER}'], label)
       ]) AS INTEGER) AS n_ignored,
       (group_column > 0 AND indicator_column > 0 AND len(months) > 0) IS TRUE AS usable
FROM named
"""

SHEET_ROW_COUNTS = f"""
WITH {SHEETS}, by_row AS (
    SELECT l.file_id, len(l.months) AS n_months, count(r.file_id) AS n_rows,
           count(*) FILTER (is_blank) AS n_blank, count(*) FILTER (is_footnote) AS n_footnotes
    FROM layouts l LEFT JOIN data_rows r ON r.file_id = l.file_id
    WHERE l.group_column > 0 AND l.indicator_column > 0
    GROUP BY ALL
), by_value AS (
    SELECT file_id, count(*) AS n_values,
           count(*) FILTER (nome_grupo_economico IS NULL OR nome_indicador IS NULL) AS n_keyless
    FROM tidy GROUP BY ALL
)
SELECT file_id, n_rows, n_blank, n_footnotes, n_rows - n_blank - n_footnotes AS n_kept,
       n_kept * n_months AS n_cells,
       coalesce(n_values, 0) AS n_values, coalesce(n_keyless, 0) AS n_keyless
FROM by_row LEFT JOIN by_value USING (file_id)
"""

REJECTED_SHEET_VALUES = f"""
WITH {SHEETS}, checked AS (
    SELECT *, CASE
        WHEN NOT has_key_headers THEN 'missing_header'
        WHEN {CONFLICTING_SERVICE} THEN 'service_conflict'
        WHEN nome_grupo_economico IS NULL OR nome_indicador IS NULL THEN 'missing_key'
        WHEN NOT {VALID_NAMES} THEN 'name_too_long'
        WHEN {number("valor")} IS NULL THEN 'bad_value'
    END AS fault
    FROM month_cells
)
SELECT file_id, source_row, {KEY}, valor, coalesce(fault, CASE
    WHEN bool_or(fault = 'bad_value') OVER (PARTITION BY file_id) THEN 'file_voided'
END) AS reason
FROM checked QUALIFY reason IS NOT NULL
"""

CLEAN_GROUP_LABELS = f"""
WITH {SHEETS}
SELECT raw_label, nullif(cleaned, '') AS nome_grupo_economico, id_grupo_economico,
       count(*) AS n_rows, count(DISTINCT file_id) AS n_files
FROM data_rows LEFT JOIN dim_grupo_economico g ON g.nome_grupo_economico = nullif(cleaned, '')
WHERE raw_label IS NOT NULL AND NOT is_footnote
GROUP BY raw_label, cleaned, id_grupo_economico
"""

LINK_FOOTNOTES = f"""
WITH {SHEETS}, notes AS (
    SELECT file_id, regexp_extract(label, '{MARKER}') AS marker, source_row AS note_row,
           {trim_whitespace("label[length(marker) + 1:]")} AS note
    FROM data_rows WHERE is_footnote
    QUALIFY row_number() OVER (PARTITION BY file_id, marker ORDER BY source_row) = 1
), marked AS (
    SELECT file_id, cleaned, unnest(list_distinct(regexp_extract_all(label, '{MARKER}'))) AS marker
    FROM data_rows WHERE NOT is_footnote
)
SELECT file_id, cleaned AS nome_grupo_economico, marker, count(*) AS n_rows, note_row, note
FROM marked LEFT JOIN notes USING (file_id, marker)
GROUP BY ALL
"""

RECONCILE_SHEETS_WITH_MART = f"""
WITH {STORED}, {SHEETS}, compared AS (
    SELECT file_id, {number("tidy.valor")} AS sent, abs(sent - stored.valor) AS difference, CASE
        WHEN {VALID_NAMES} IS NOT TRUE OR sent IS NULL THEN 'unusable'
        WHEN id_fato IS NULL THEN 'absent'
        WHEN difference = 0 THEN 'equal'
        ELSE 'different'
    END AS class
    FROM tidy LEFT JOIN stored USING ({KEY})
)
SELECT file_id, count(*) AS n_values,
       count(*) FILTER (class = 'unusable') AS n_unusable,
       count(*) FILTER (class = 'absent') AS n_absent,
       count(*) FILTER (class = 'equal') AS n_equal,
       count(*) FILTER (class = 'different') AS n_different,
       max(difference) FILTER (class <> 'unusable') AS max_difference
FROM compared GROUP BY ALL
"""

FILLED_CELLS = f"""
WITH {SHEETS}
SELECT file_id AS workbook_id, source_row, CAST(place AS INTEGER) AS column_no,
       CASE WHEN NOT list_contains(header[:place - 1], header[place])
            THEN {null_if_blank("header[place]")}
       END AS header,
       {null_if_blank("cells[place]")} AS cell_text
FROM (SELECT *, generate_subscripts(cells, 1) AS place FROM data_rows)
WHERE cell_text IS NOT NULL
"""

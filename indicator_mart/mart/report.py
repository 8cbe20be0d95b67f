"""The variation report: each month's mean rate of change, and selected groups' deviation from it.

The report is built as SQL because it is published as a view. A group's monthly value is its
unweighted mean over services, and its rate compares that with its previous available month,
skipping gaps. All groups contribute to the monthly mean rate, including those without a column.

Only one indicator's facts are shuffled, once, by group; a group has at most one such fact per
month and service. The mean and the group columns then come from one partial aggregation by month,
so no task has to hold all of a month's groups.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import row_number

from indicator_mart.functions.quoting import quote_identifier, quote_literal
from indicator_mart.schema import FACT_TABLE, DIM_GROUP, DIM_INDICATOR, DIM_MONTH
from indicator_mart.settings import (
    DEFAULT_REPORT,
    MEAN_HEADING,
    MONTH_HEADING,
    ReportSpec,
)
from indicator_mart.sources.tables import StarSchema
from indicator_mart.storage import make_unique_name


def publish_report(
    star: StarSchema, spec: ReportSpec = DEFAULT_REPORT, namespace: str | None = None
) -> str:
    """Create the report as a view over the star schema's current rows, and return the view's name.

    The view is persisted in ``namespace``; without one it is a session-scoped temporary view.
    """
    descriptions = {
        MONTH_HEADING: "The month, as YYYY-MM.",
        MEAN_HEADING: "Mean over all groups of the change since their previous month, in percent.",
        **{
            group: f"The change of {group} minus the mean, in points."
            for group in spec.groups
        },
    }
    columns = ", ".join(
        f"{quote_identifier(name)} COMMENT {quote_literal(text)}"
        for name, text in descriptions.items()
    )
    view = (
        quote_identifier(namespace, spec.view)
        if namespace
        else quote_identifier(spec.view)
    )
    view_comment = f"Monthly change of '{spec.indicator}': the mean, and each group's distance from it."
    query = _metrics_query(_ratios_query(_star_values_query(star, spec)), spec.groups)
    star.spark.sql(
        f"CREATE OR REPLACE {'' if namespace else 'TEMPORARY'} VIEW {view} ({columns}) "
        f"COMMENT {quote_literal(view_comment)} AS {query}"
    )
    return view


def report_from_values(
    values: DataFrame, spec: ReportSpec = DEFAULT_REPORT
) -> DataFrame:
    """Build the report from a long-format table with one value per natural key, without a mart."""
    return report_from_ratios(ratios_from_values(values, spec), spec)


def ratios_from_values(
    values: DataFrame, spec: ReportSpec = DEFAULT_REPORT
) -> DataFrame:
    """Return each group's monthly rates of change as ``ano_mes``, ``ratio`` and a count ``n`` of 1.

    ``group_name`` is null for groups without a report column. Rows may be summed by name and month.
    """
    return _query_via_temp_view(
        values,
        lambda view: _ratios_query(f"""
            SELECT nome_grupo_economico AS group_key, ano_mes, valor,
                   CASE WHEN nome_grupo_economico IN ({", ".join(map(quote_literal, spec.groups))})
                        THEN nome_grupo_economico END AS group_name
            FROM {view}
            WHERE nome_indicador = {quote_literal(spec.indicator)}
        """),
    )


def report_from_ratios(
    ratios: DataFrame, spec: ReportSpec = DEFAULT_REPORT
) -> DataFrame:
    """Build the report from the output of ``ratios_from_values``, or from partial sums of it."""
    return _query_via_temp_view(
        ratios, lambda view: _metrics_query(f"SELECT * FROM {view}", spec.groups)
    )


def with_normalized_column_names(report: DataFrame) -> DataFrame:
    """Replace the report's display headings with lower-case column names."""
    return report.toDF(
        "mes", "taxa_variacao_media", *(name.lower() for name in report.columns[2:])
    )


def get_earliest_months(report: DataFrame, n_months: int) -> DataFrame:
    """Return the report's earliest ``n_months`` months, numbered in ``row_no``."""
    month_column = report.columns[0]
    row_no = row_number().over(Window.orderBy(month_column))
    return (
        report.orderBy(month_column).limit(n_months).select(row_no.alias("row_no"), "*")
    )


def _query_via_temp_view(df: DataFrame, build_query: Callable[[str], str]) -> DataFrame:
    spark = df.sparkSession
    view = make_unique_name("rows")
    df.createOrReplaceTempView(view)
    try:
        return spark.sql(build_query(view))
    finally:
        spark.catalog.dropTempView(view)


def _star_values_query(star: StarSchema, spec: ReportSpec) -> str:
    """Build the SQL that selects the indicator's facts.

    Each broadcast is bounded in size: one indicator, the month dimension and the report's groups.
    """
    return f"""
        SELECT /*+ BROADCAST(i, t, g) */
               f.id_grupo_economico AS group_key, g.nome_grupo_economico AS group_name,
               t.ano_mes, f.valor
        FROM {star.relation(FACT_TABLE)} f
        JOIN {star.relation(DIM_INDICATOR)} i USING (id_indicador)
        JOIN {star.relation(DIM_MONTH)} t USING (id_tempo)
        LEFT JOIN {star.relation(DIM_GROUP)} g
               ON g.id_grupo_economico = f.id_grupo_economico
              AND g.nome_grupo_economico IN ({", ".join(map(quote_literal, spec.groups))})
        WHERE i.nome_indicador = {quote_literal(spec.indicator)}
    """


def _ratios_query(values_sql: str) -> str:
    """Build the SQL that compares successive monthly means by cross-multiplying sums and counts.

    This needs only one division. Spark's decimal ``avg`` keeps only eight decimal places, and a
    small previous mean would amplify the rounding error into the published digits.
    """
    return f"""
        WITH monthly AS (
            SELECT group_key, group_name, ano_mes, sum(valor) AS total, count(valor) AS n
            FROM (SELECT /*+ REPARTITION(group_key) */ * FROM ({values_sql}))
            GROUP BY group_key, group_name, ano_mes
        ), paired AS (
            SELECT group_name, ano_mes,
                   CAST(total * lag(n) OVER history AS DECIMAL(19, 4)) AS later,
                   CAST(lag(total) OVER history * n AS DECIMAL(19, 4)) AS earlier
            FROM monthly
            WINDOW history AS (PARTITION BY group_key ORDER BY ano_mes)
        )
        SELECT group_name, ano_mes, try_divide(later - earlier, earlier) AS ratio, 1L AS n
        FROM paired
        WHERE later IS NOT NULL AND earlier <> 0
    """


def _metrics_query(ratios_sql: str, groups: Sequence[str]) -> str:
    mean_sql = "sum(ratio) / sum(n)"
    deviations_sql = ", ".join(
        _percent_sql(
            f"max(ratio) FILTER (WHERE group_name = {quote_literal(group)}) - {mean_sql}",
            group,
        )
        for group in groups
    )
    return f"""
        SELECT ano_mes AS {quote_identifier(MONTH_HEADING)},
               {_percent_sql(mean_sql, MEAN_HEADING)},
               {deviations_sql}
        FROM ({ratios_sql})
        GROUP BY ano_mes
        ORDER BY ano_mes
    """


def _percent_sql(ratio_sql: str, heading: str) -> str:
    """Build the SQL that converts a ratio to a percentage with two decimal places.

    Rounding twice restores exact ties lost to error in the last digits of the division.
    """
    return f"CAST(round(round(({ratio_sql}) * 100, 12), 2) AS DECIMAL(24, 2)) AS {quote_identifier(heading)}"

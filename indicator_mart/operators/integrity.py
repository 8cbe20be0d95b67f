"""Queries for rows that violate the mart's constraints, which Parquet does not enforce."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from indicator_mart.functions.months import is_month_label
from indicator_mart.functions.numbers import is_invalid_number
from indicator_mart.functions.text import exceeds_length
from indicator_mart.operators.keys import union_all
from indicator_mart.operators.skew import N_ROWS, join_lookup
from indicator_mart.operators.star_joins import get_facts_in_matching_months
from indicator_mart.schema import (
    DIMENSIONS,
    FACT_ID,
    FACT_KEY,
    FACT_TABLE,
    MART_TABLES,
    MONTH,
    VALUE,
    VALUE_TYPE,
    Field,
    Table,
)
from indicator_mart.sources.tables import StarSchema
from indicator_mart.storage import stage

_ID_BUCKETS = 1 << 14


def find_mart_violations(star: StarSchema) -> dict[str, DataFrame]:
    """Return the stored tables' violations by check name. All are empty for a valid mart."""
    return {
        "repeated_keys": find_duplicate_mart_keys(star),
        "orphaned_ids": orphaned_ids(star, {FACT_TABLE: star.facts}),
        "broken_rules": union_all(
            broken_rules(table, star.read(table)) for table in MART_TABLES
        ),
    }


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate values of ``keys`` with their counts in ``n_rows``."""
    return df.groupBy(*keys).agg(count("*").alias("n_rows")).filter(col("n_rows") > 1)


def find_duplicate_mart_keys(star: StarSchema) -> DataFrame:
    """Return the duplicate primary and unique keys in each table. Empty for a valid mart."""
    return union_all(
        repeated_keys(star.read(table), keys).select(
            lit(table.name).alias("table_name"),
            to_json(struct(*keys)).alias("repeated_key"),
            "n_rows",
        )
        for table in MART_TABLES
        for keys in ((table.id,), *table.unique_keys)
    )


def find_fact_key_collisions(pending_df: DataFrame, star: StarSchema) -> DataFrame:
    """Return the fact keys that appending ``pending_df`` would duplicate. Null ids never collide."""
    pending_keys = (
        pending_df.dropna(subset=FACT_KEY)
        .groupBy(*FACT_KEY)
        .agg(
            count("*").alias("n_pending"),
            count_distinct("submission_id").alias("n_submissions"),
            F.min("entry_id").alias("first_entry_id"),
            F.max("entry_id").alias("last_entry_id"),
        )
    )
    existing_keys = get_facts_in_matching_months(pending_df, star).select(
        *FACT_KEY, FACT_ID
    )
    return existing_keys.join(pending_keys, list(FACT_KEY), "right").filter(
        col(FACT_ID).isNotNull() | (col("n_pending") > 1)
    )


def orphaned_ids(star: StarSchema, tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return one row per source row and orphaned foreign key in the fact-like ``tables``.

    Only distinct ids are joined to the dimensions, so a valid table is scanned once and its rows
    are never shuffled. If orphans exist, a bounded set of hash buckets prefilters the rows to join.
    """
    join_keys = ["table_name", "column_name", "missing_id"]
    foreign_keys = union_all(
        df.select(*_row_identifier(table), *FACT_KEY) for table, df in tables.items()
    ).unpivot(["table_name", "row_id"], list(FACT_KEY), *join_keys[1:])
    dim_ids = union_all(
        star.read(d).select(lit(d.id), d.id).toDF(*join_keys[1:]) for d in DIMENSIONS
    )
    missing_ids = stage(
        foreign_keys.groupBy(join_keys)
        .agg(count("*").alias(N_ROWS))
        .join(dim_ids.withColumn("is_member", lit(True)), join_keys[1:], "left")
        .filter(isnull("is_member") & isnotnull("missing_id"))
    )
    bucket_expr = f"pmod(hash(column_name, missing_id), {_ID_BUCKETS})"
    table_names, buckets = missing_ids.agg(
        collect_set("table_name"), collect_set(expr(bucket_expr))
    ).first()
    candidates = foreign_keys.filter(col("table_name").isin(table_names)).filter(
        f"{bucket_expr} IN ({', '.join(map(str, buckets)) or 'NULL'})"
    )
    orphans = join_lookup(
        candidates,
        missing_ids.select(join_keys),
        join_keys,
        "left_semi",
        keys_from=missing_ids,
    )
    return orphans.select(foreign_keys.columns)


def broken_rules(table: Table, df: DataFrame) -> DataFrame:
    """Return one row per value in ``df`` that fails a not-null, length or format rule of ``table``."""
    rules = {field.name: _violated_constraint(field) for field in table.fields}
    violations = (
        _array_if(rule.isNotNull(), column_name=lit(name), rule=rule)
        for name, rule in rules.items()
    )
    return df.select(*_row_identifier(table), inline(concat(*violations))).distinct()


def _violated_constraint(field: Field) -> Column:
    column = col(field.name)
    rule = when(column.isNull() & field.required, "required")
    if field.name == MONTH:
        rule = rule.when(~is_month_label(column), "bad_month")
    if field.name == VALUE and field.type != VALUE_TYPE:
        rule = rule.when(is_invalid_number(column), "bad_number")
    if field.max_length is not None:
        rule = rule.when(exceeds_length(column, field.max_length), "too_long")
    return rule


def _row_identifier(table: Table) -> tuple[Column, Column]:
    return lit(table.name).alias("table_name"), col(table.id).alias("row_id")


def _array_if(condition: Column, **fields: Column) -> Column:
    item = struct(*(value.alias(name) for name, value in fields.items()))
    return when(condition, array(item)).otherwise(array())

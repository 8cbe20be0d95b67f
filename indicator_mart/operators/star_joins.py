"""Joins that map between natural keys in the inputs and surrogate keys in the fact table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
)

from indicator_mart.functions.months import month_number
from indicator_mart.operators.keys import union_all
from indicator_mart.operators.skew import fits_in_broadcast, join_lookup
from indicator_mart.schema import (
    DIMENSIONS,
    FACT_ID,
    FACT_KEY,
    MONTH_START_DATE,
    GROUP_ID,
    DIM_GROUP,
    INDICATOR_NAME,
    INDICATOR_ID,
    DIM_INDICATOR,
    MONTH,
    MONTH_ID,
    DIM_MONTH,
    NATURAL_KEY,
    SERVICE_ID,
    SERVICE_NAME,
    DIM_SERVICE,
    VALUE,
    Dimension,
)
from indicator_mart.sources.tables import StarSchema
from indicator_mart.storage import stage

MEMBER_KEY = ["dim_name", "member_id"]
MONTH_NO = "month_no"
STORED_VALUE = "stored_valor"


def with_natural_keys(
    df: DataFrame, star: StarSchema, *dimensions: Dimension
) -> DataFrame:
    """Add the natural keys of ``dimensions`` to rows from the fact table.

    A group has at most one fact per month, service and indicator, so no group can skew this join.
    An indicator can; if that dimension becomes too large to broadcast, AQE handles the skew.
    """
    for dimension in dimensions:
        df = df.join(star.lookup(dimension), dimension.id)
    return df


def denormalize_facts(facts: DataFrame, star: StarSchema) -> DataFrame:
    """Return the natural key and value of each fact."""
    return with_natural_keys(facts, star, *DIMENSIONS).select(*NATURAL_KEY, VALUE)


def with_dimension_ids(df: DataFrame, star: StarSchema) -> DataFrame:
    """Look up the four dimension ids by natural key, leaving null where no member matches."""
    joined = df
    for dimension in DIMENSIONS:
        members = star.lookup(dimension)
        join_keys = [dimension.key]
        if dimension.bounded:
            joined = joined.join(members, join_keys, "left")
        else:
            joined = join_lookup(joined, members, join_keys, "left", keys_from=df)
    return joined


def with_month_number(facts: DataFrame, star: StarSchema) -> DataFrame:
    """Replace the month id, which is not chronological, with a sequential month number."""
    dated = facts.join(star.lookup(DIM_MONTH, MONTH_START_DATE), MONTH_ID)
    return dated.withColumn(MONTH_NO, month_number(col(MONTH_START_DATE))).drop(
        MONTH_ID, MONTH_START_DATE
    )


def get_indicator_facts(star: StarSchema, *indicators: str) -> DataFrame:
    """Return facts for the given indicator names (exact match), with the name column added.

    The filtered dimension has at most one row per name, and broadcasting it enables partition
    pruning on the fact table.
    """
    members = star.read(DIM_INDICATOR).filter(col(INDICATOR_NAME).isin(*indicators))
    return star.facts.join(broadcast(members), INDICATOR_ID)


def drop_null_values(facts: DataFrame) -> DataFrame:
    """Drop facts with a null value. Zeros are kept."""
    return facts.filter(col(VALUE).isNotNull())


def get_facts_in_matching_months(df: DataFrame, star: StarSchema) -> DataFrame:
    return star.facts.filter(is_in_matching_months(df, star))


def is_in_matching_months(df: DataFrame, star: StarSchema) -> Column:
    """Build a predicate for facts whose month is in ``df``, by label if present, otherwise by id.

    Incoming data covers few of the mart's months. Their ids, a small bounded set, are collected so
    that the predicate is pushed down to the scan and the rest of the history is never shuffled.
    """
    month_column = MONTH if MONTH in df.columns else MONTH_ID
    months = (
        df.select(month_column).distinct().join(star.lookup(DIM_MONTH), month_column)
    )
    return col(MONTH_ID).isin([row[MONTH_ID] for row in months.collect()])


def find_candidate_facts(facts: DataFrame, incoming: DataFrame) -> DataFrame:
    """Prefilter ``facts`` to those whose four dimension ids may match a row in ``incoming``.

    Incoming data covers little of each group's history. Its months and services are aggregated into
    per-group bitmasks, which filter out most facts without a shuffle. No match is ever dropped: bit
    collisions only cause false positives, and masks too large to broadcast disable the filter.
    """
    if fits_in_broadcast(facts.select(*FACT_KEY)):
        return facts
    month_bit, service_bit = (
        expr(f"shiftleft(1L, int({name} & 63))") for name in (MONTH_ID, SERVICE_ID)
    )
    per_group = incoming.groupBy(col(GROUP_ID).alias("group_id"))
    masks = stage(
        per_group.agg(
            bit_or(month_bit).alias("months"), bit_or(service_bit).alias("services")
        )
    )
    if not fits_in_broadcast(masks):
        return facts
    matches_masks = (month_bit.bitwiseAND(masks.months) != 0) & (
        service_bit.bitwiseAND(masks.services) != 0
    )
    return facts.join(
        broadcast(masks), (col(GROUP_ID) == masks.group_id) & matches_masks, "semi"
    )


def with_stored_fact(df: DataFrame, star: StarSchema) -> DataFrame:
    """Add the dimension ids for each row's natural key, and the id and value of its stored fact."""
    stored_facts = get_facts_in_matching_months(df, star).select(
        *FACT_KEY, FACT_ID, col(VALUE).alias(STORED_VALUE)
    )
    return join_lookup(with_dimension_ids(df, star), stored_facts, FACT_KEY, "left")


def all_members(star: StarSchema, *dimensions: Dimension) -> DataFrame:
    """Union the members of ``dimensions`` as ``dim_name``, ``member_id`` and ``natural_key``."""
    return all_members_with_details(star, *dimensions).drop("detail")


def all_members_with_details(star: StarSchema, *dimensions: Dimension) -> DataFrame:
    """Return ``all_members`` plus ``detail``: the month start date, the service name, or null."""
    detail_columns = {DIM_MONTH: col(MONTH_START_DATE), DIM_SERVICE: col(SERVICE_NAME)}
    return union_all(
        star.read(dimension).select(
            lit(dimension.name).alias("dim_name"),
            col(dimension.id).alias("member_id"),
            col(dimension.key).alias("natural_key"),
            detail_columns.get(dimension, lit(None)).cast("string").alias("detail"),
        )
        for dimension in dimensions
    )


def _subtotals_per_member(
    facts: DataFrame, dimensions: Sequence[Dimension], *agg_exprs: Column
) -> GroupedData:
    """Compute partial aggregates of ``facts`` and group them by ``dim_name`` and ``member_id``.

    Facts are pre-aggregated once by group and once by the other, low-cardinality dimensions
    together. Only these subtotals are then exploded into one row per dimension.
    """
    grouping_sets = [d for d in dimensions if d == DIM_GROUP], [
        d for d in dimensions if d != DIM_GROUP
    ]
    return union_all(
        _explode_members(
            facts.groupBy(*(d.id for d in dims)).agg(*agg_exprs), dims
        ).drop(*FACT_KEY)
        for dims in grouping_sets
        if dims
    ).groupBy(*MEMBER_KEY)


def _explode_members(df: DataFrame, dimensions: Sequence[Dimension]) -> DataFrame:
    member_structs = (
        struct(
            lit(dimension.name).alias("dim_name"), col(dimension.id).alias("member_id")
        )
        for dimension in dimensions
    )
    return df.select("*", inline(array(*member_structs)))


def members_with_fact_counts(star: StarSchema, *dimensions: Dimension) -> DataFrame:
    """Return ``all_members`` plus ``n_facts``, the number of facts referencing each member."""
    partial_counts = _subtotals_per_member(
        star.facts, dimensions, count("*").alias("n_facts")
    )
    counts = partial_counts.agg(F.sum("n_facts").alias("n_facts"))
    return (
        all_members(star, *dimensions)
        .join(counts, MEMBER_KEY, "left")
        .fillna(0, ["n_facts"])
    )


def member_totals(star: StarSchema) -> DataFrame:
    """Return every dimension member with its detail, fact count, fact id range and exact sum."""
    totals = _subtotals_per_member(
        star.facts,
        DIMENSIONS,
        count("*").alias("n_facts"),
        F.min(FACT_ID).alias("first_id_fato"),
        F.max(FACT_ID).alias("last_id_fato"),
        F.sum(col(VALUE).cast("decimal(38,4)")).alias("sum_valor"),
    ).agg(
        F.sum("n_facts").alias("n_facts"),
        F.min("first_id_fato").alias("first_id_fato"),
        F.max("last_id_fato").alias("last_id_fato"),
        F.sum("sum_valor").alias("sum_valor"),
    )
    members = all_members_with_details(star, *DIMENSIONS)
    return members.join(totals, MEMBER_KEY, "left").fillna(0, ["n_facts"])

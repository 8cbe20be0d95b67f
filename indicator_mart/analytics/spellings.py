"""Fuzzy matching to detect dimension members stored under multiple names."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    lower,
    min_by,
    overlay,
    sequence,
    struct,
    when,
)

from indicator_mart.functions.text import normalize_spelling
from indicator_mart.operators.components import connected_components
from indicator_mart.operators.skew import join_lookup
from indicator_mart.operators.star_joins import members_with_fact_counts
from indicator_mart.schema import GROUP_NAME, GROUP_ID, DIM_GROUP, DIM_INDICATOR
from indicator_mart.sources.tables import StarSchema
from indicator_mart.storage import stage


def find_spelling_variants(star: StarSchema) -> DataFrame:
    """Find groups and indicators whose names differ only in case, accents or whitespace.

    ``preferred_name`` is the spelling with the most facts, with ties going to the oldest member.
    """
    members = stage(
        members_with_fact_counts(star, DIM_GROUP, DIM_INDICATOR).select(
            "dim_name",
            "member_id",
            col("natural_key").alias("member_name"),
            normalize_spelling(col("natural_key")).alias("folded_name"),
            "n_facts",
        )
    )
    match_keys = ["dim_name", "folded_name"]
    preferred_name = min_by("member_name", struct(-col("n_facts"), "member_id"))
    variants = (
        members.groupBy(match_keys)
        .agg(preferred_name.alias("preferred_name"), count("*").alias("n_spellings"))
        .filter(col("n_spellings") > 1)
    )
    return join_lookup(members, variants, match_keys).select(
        *members.columns, "preferred_name"
    )


def find_alias_clusters(groups: DataFrame, min_length: int = 8) -> DataFrame:
    """Transitively cluster groups whose lowercased names are within edit distance 1.

    Names shorter than ``min_length`` are excluded, since one edit could match a different company.
    """
    names = groups.select(GROUP_ID, lower(GROUP_NAME).alias("name"))
    names = names.filter(length("name") >= min_length)
    spellings = names.groupBy("name").agg(F.min(GROUP_ID).alias("first_id"))
    exact_match_edges = join_lookup(names, spellings, ["name"]).select(
        GROUP_ID, "first_id"
    )
    edges = exact_match_edges.union(_build_single_edit_edges(spellings))
    members = connected_components(edges).toDF(GROUP_ID, "cluster_id")
    cluster_sizes = members.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    return groups.join(join_lookup(members, cluster_sizes, ["cluster_id"]), GROUP_ID)


def _build_single_edit_edges(spellings: DataFrame) -> DataFrame:
    """Build enough edges to connect all names at edit distance 1, without pairwise comparison.

    Each name and its single-character deletions serve as blocking keys. Names with the same key and
    deletion position differ by a substitution; if the key is itself a name, they all differ from it
    by an insertion. Each name links to just one match per key and position. A key is shared by at
    most one name per position and character, which bounds the window partition size.
    """
    name, pos = col("name"), col("cut")
    blocking_key = when(pos == 0, name).otherwise(overlay(name, lit(""), pos, lit(1)))
    full_name_id = F.min(when(pos == 0, col("first_id"))).over(
        Window.partitionBy("rest")
    )
    substitution_id = F.min("first_id").over(Window.partitionBy("rest", "cut"))
    return (
        spellings.withColumn("cut", explode(sequence(lit(0), length(name))))
        .select("first_id", "cut", blocking_key.alias("rest"))
        .repartition("rest")
        .select("first_id", coalesce(full_name_id, substitution_id).alias("linked_id"))
    )

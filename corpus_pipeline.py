"""Five-stage pipeline that builds a training data mix from raw documents.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Its
output is checkpointed to Parquet, so losing an executor only recomputes part of one stage.
The first four stages preserve the schema and only filter rows. Null text is treated as empty:
it is neither toxic nor contaminated, deduplication keeps one empty document, and mixing, which is
based on word counts, excludes it. All stages support empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from indicator_mart.llm.decontamination import decontaminate
from indicator_mart.llm.exact_duplicates import drop_exact_duplicates
from indicator_mart.llm.jobs import SOURCE_WEIGHTS, read_table
from indicator_mart.llm.mixing import assign_cyclic_weights, mix_sources
from indicator_mart.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from indicator_mart.llm.toxicity import drop_toxic, train_toxicity
from indicator_mart.storage import stage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier and drop flagged documents. Labels are used only for training."""
    return drop_toxic(docs, train_toxicity(docs, read_table(spark, sf_dir, "labels")))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the smallest id. Also removes fully duplicated rows."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, plus all rows with a null id."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark, since the surrounding text may leak answers."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"), max_coverage=0)


def resample_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target weight."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).drop("budget")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", resample_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training mix, with the ``documents`` columns and one row per sampled ``copy``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs

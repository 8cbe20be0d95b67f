"""End-to-end jobs over the ``documents``, ``pages``, ``benchmark`` and ``labels`` tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from indicator_mart.llm.decontamination import find_contamination
from indicator_mart.llm.exact_duplicates import mark_exact_duplicates
from indicator_mart.llm.lattice import Vocabulary
from indicator_mart.llm.likelihood import score_likelihood
from indicator_mart.llm.main_text import extract_main_text
from indicator_mart.llm.mixing import allocate_samples, assign_cyclic_weights
from indicator_mart.llm.near_duplicates import SimilarityConfig, mark_near_duplicates
from indicator_mart.llm.personal_data import CORE_RECOGNIZERS, find_pii
from indicator_mart.llm.secret_samples import generate_labelled_tokens
from indicator_mart.llm.secret_scan import PATTERN_KINDS, find_secrets, train_randomness
from indicator_mart.llm.spans import format_spans, filter_spans_by_kind
from indicator_mart.llm.toxicity import score_toxicity, train_toxicity
from indicator_mart.llm.warc import index_archives, write_archives
from indicator_mart.storage import make_folder_path

SOURCE_WEIGHTS = (1, 2, 3)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out(n_folds: int) -> Column:
    """Return whether ``doc_id`` is null or hashes to the first of ``n_folds`` folds."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % n_folds
    return coalesce(fold == 0, lit(True))


def find_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by 3-word shingle Jaccard similarity (>= 85%) and mark one of each as kept."""
    docs = read_table(spark, data_dir, "documents")
    return mark_near_duplicates(docs, SimilarityConfig(shingle_words=3, percent=85))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files in shared storage, then read them back to build an index."""
    files = write_archives(
        read_table(spark, data_dir, "pages"), make_folder_path(spark, "archives")
    )
    page_columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return index_archives(files).select(*page_columns, "n_segments", "error")


def build_secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the secrets in each document, using a model trained on corpus tokens."""
    docs = read_table(spark, data_dir, "documents")
    secrets_df = find_secrets(docs, train_randomness(generate_labelled_tokens(docs)))
    return _build_span_report(secrets_df, PATTERN_KINDS)


def build_contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap in words, with a hash of the matched item ids."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def find_exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by whitespace-normalized text and mark one per group as kept."""
    return mark_exact_duplicates(read_table(spark, data_dir, "documents"))


def build_pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the addresses, card numbers and other PII in each document."""
    pii_df = find_pii(read_table(spark, data_dir, "documents"))
    return _build_span_report(
        pii_df, [recognizer.kind for recognizer in CORE_RECOGNIZERS]
    )


def compute_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with 20% of the labels held out, then score every document."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = train_toxicity(docs, labels.filter(~is_held_out(5)))
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out(5).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        size("offending").alias("n_offending_sentences"),
    )


def compute_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the word count sampled from each document for a corpus-sized weighted mix."""
    docs = read_table(spark, data_dir, "documents")
    return allocate_samples(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
    )


def compute_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every document's log10 probability, with 10% of documents held out of training."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_likelihood(docs, Vocabulary.load(), ~is_held_out(10))
    return scores.select(
        "doc_id", is_held_out(10).alias("held_out"), *scores.columns[1:]
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, along with its length in code points."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "template_words")


def _build_span_report(spans_df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Report span counts and a hash for the rule-based ``kinds``, plus the full list of spans."""
    spans = col("spans")
    return spans_df.select(
        "doc_id",
        *(
            size(filter_spans_by_kind(spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(filter_spans_by_kind(spans, *kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    )

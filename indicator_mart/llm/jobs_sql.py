"""DuckDB reference queries for the corpus job outputs that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase


def _tokenize_sql(pattern: str = r"[^\x20\x09-\x0D]+") -> str:
    lowercase_sql = (
        f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
    )
    return f"regexp_extract_all({lowercase_sql}, '{pattern}')"


def _ngrams_sql(n: int) -> str:
    """Build SQL for the n-grams of ``words``. A non-empty list shorter than ``n`` is one n-gram."""
    return f"""[
        array_to_string(words[i:i + {n - 1}], ' ')
        FOR i IN range(1, greatest(len(words) - {n - 2}, 2)) IF len(words) > 0
    ]"""


_ALPHANUMERIC_WORDS = _tokenize_sql(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

EXACT_DUPLICATE_GROUPS = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = keep_id AS kept, text_sha256
FROM (
    SELECT doc_id,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
WINDOW same AS (PARTITION BY text_sha256)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct({_ngrams_sql(3)}) AS shingles, len(shingles) AS n_shingles
    FROM (SELECT doc_id, {_tokenize_sql()} AS words FROM documents)
), elements AS (
    SELECT doc_id, n_shingles, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM elements a JOIN elements b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))
), reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, n_shingles, min(target) AS component_id, doc_id = min(target) AS kept
FROM sets JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

ARCHIVED_PAYLOADS = """
SELECT page_id, payload_bytes, payload_digest,
       if(original < page_id, 'revisit', 'response') AS record_type,
       if(original < page_id, original, NULL) AS refers_to
FROM (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           if(payload_bytes >= 100, min(page_id) OVER (PARTITION BY html), NULL) AS original
    FROM pages
)
"""

BENCHMARK_HITS = f"""
WITH items AS (
    SELECT item_id, {_ALPHANUMERIC_WORDS} AS words FROM benchmark
), windows AS (
    SELECT DISTINCT item_id, least(len(words), 10) AS width, unnest({_ngrams_sql(10)}) AS run FROM items
), texts AS (
    SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents
), runs AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS place, unnest([
        array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)
    ]) AS run
    FROM texts, (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n, list_sort(list(DISTINCT item_id::VARCHAR)) AS ids
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + width)) AS word
        FROM runs JOIN windows USING (width, run)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

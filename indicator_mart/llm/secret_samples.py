"""Synthetic training samples for ``train_randomness`` when a corpus has no labelled tokens."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    explode,
    initcap,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    right,
    sha1,
    sha2,
    size,
    split,
    stack,
    translate,
    unhex,
    upper,
    xxhash64,
)

# Words commonly used in source code and configuration identifiers.
CODE_WORDS = """
    abstract access account adapter address application array async attribute auth base buffer build
    builder cache callback check class client column command config connection content context
    controller count create data database default delete document element error event exception
    export factory field file filter find format function get group handler header http image import
    index input instance interface item json key length library list load lock manager max message
    method model module name network number object option output package page parser path process
    property provider proxy public query queue read request resource response result schema security
    server service session set size source start state stream string system table test text thread
    time type update user util value version view window worker write
""".split()


def generate_labelled_tokens(docs: DataFrame, max_documents: int = 200) -> DataFrame:
    """Generate a balanced set of identifiers and random strings as ``token`` and ``is_random``.

    Identifiers combine common code words with words from up to ``max_documents`` texts, sampled by
    hash, using standard naming conventions. Random strings are hash digests in common encodings.
    The output is deterministic for a given corpus, and empty if the corpus has no words.
    """
    texts = docs.select("text").filter(col("text").rlike("[A-Za-z]{2}"))
    sampled_texts = texts.orderBy(xxhash64("text")).limit(max_documents)
    word_matches = regexp_extract_all(lower("text"), lit("[a-z]{2,24}"), 0)
    words = sampled_texts.select(explode(word_matches).alias("word")).distinct()
    return words.select(
        stack(
            lit(2),
            _generate_identifier(col("word")),
            lit(False),
            _generate_random_string(col("word")),
            lit(True),
        ).alias("token", "is_random")
    )


def _choose_by_hash(choices: Column, key: Column, salt: int) -> Column:
    return choices[pmod(F.hash(key, lit(salt)), size(choices))]


def _generate_identifier(word: Column) -> Column:
    code_words = split(lit(" ".join(CODE_WORDS)), " ")
    parts = [
        _choose_by_hash(code_words, word, 1),
        word,
        _choose_by_hash(code_words, word, 2),
    ]
    capitalized = [initcap(part) for part in parts]
    number = pmod(F.hash(word), lit(2100)).cast("string")
    styles = array(
        word,
        initcap(word),
        upper(word),
        concat(*capitalized),
        concat(parts[0], *capitalized[1:]),
        concat(*capitalized[:2], right(number, lit(2)), capitalized[2]),
        upper(concat_ws("_", *parts)),
        concat_ws("_", *parts),
        concat_ws("-", *parts, number),
        concat_ws("/", parts[0], number, *parts[1:]),
    )
    return _choose_by_hash(styles, word, 3)


def _generate_random_string(seed: Column) -> Column:
    hexadecimal = sha1(seed)
    base64 = F.base64(unhex(sha2(seed, 384)))
    alphanumeric = translate(base64, "+/", "")
    encodings = array(
        hexadecimal,
        upper(hexadecimal),
        base64,
        translate(base64, "+/", "-_"),
        alphanumeric,
        regexp_replace(alphanumeric, "[a-z]", ""),
        regexp_replace(alphanumeric, "[A-Z]", ""),
    )
    return _choose_by_hash(encodings, seed, 4)

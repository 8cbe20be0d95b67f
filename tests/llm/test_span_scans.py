"""Tests for PII and secret detection. All numbers, addresses and keys are synthetic."""

import base64
import re
from collections import Counter
from hashlib import sha256
from random import Random

import pytest

from indicator_mart.llm import jobs
from indicator_mart.llm.personal_data import CORE_RECOGNIZERS, find_pii
from indicator_mart.llm.secret_samples import generate_labelled_tokens
from indicator_mart.llm.secret_scan import find_secrets, train_randomness
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import make_documents_df, read_sample_rows, table


def extract_digits(match: re.Match) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def is_valid_card_number(match: re.Match) -> bool:
    luhn_terms = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(match)))
    )
    return 14 <= len(extract_digits(match)) <= 19 and sum(luhn_terms) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_valid_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}


def find_reference_spans(text: str | None, rules: dict) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans_by_id(df) -> dict[int, list[tuple]]:
    return {
        row.doc_id: [(s.kind, s.start, s.end) for s in row.spans]
        for row in df.collect()
    }


def generate_fuzz_texts(fragments: list[str]) -> list[str | None]:
    rng = Random(5)
    return [None, "", *("".join(rng.choices(fragments, k=14)) for _ in range(1500))]


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return train_randomness(
        generate_labelled_tokens(jobs.read_table(spark, sample_dir, "documents"))
    )


@pytest.mark.parametrize(
    ("job", "rules"),
    [(jobs.build_pii_report, PII_RULES), (jobs.build_secret_report, SECRET_RULES)],
)
def test_sample_reports_match_reference_without_python_udfs_or_shuffles(
    spark, sample_dir, job, rules
):
    expected = []
    for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text"):
        spans = find_reference_spans(text, rules)
        counts = Counter(kind for kind, *_ in spans)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (
                doc_id,
                *(counts[k] for k in rules),
                sha256(serialized.encode()).hexdigest(),
            )
        )
    report = job(spark, sample_dir)
    assert collect_sorted_rows(report.drop("spans")) == sorted(expected)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan)


def test_pii_patterns_match_reference_regexes(spark):
    fragments = "a é 😀 @ @ . . . - + +1 ( ) 0 1 25 255 256 007 b.c 1.2 4111 111111111111 5550100"
    texts = generate_fuzz_texts([*fragments.split(), " ", "\n"])
    spans_by_id = collect_spans_by_id(
        find_pii(make_documents_df(spark, enumerate(texts)), CORE_RECOGNIZERS)
    )
    assert spans_by_id == {
        n: find_reference_spans(text, PII_RULES) for n, text in enumerate(texts)
    }
    assert {span[0] for spans in spans_by_id.values() for span in spans} == set(
        PII_RULES
    )


def test_secret_patterns_match_reference_regexes(spark, model):
    fragments = "Token api_key APIKEY paſſwd secret = = : ' \" é 😀 x AKIA AB12CD34 0123abcd0123abcd"
    texts = generate_fuzz_texts([*fragments.split(), " ", "\n"])
    spans_by_id = collect_spans_by_id(
        find_secrets(make_documents_df(spark, enumerate(texts)), model)
    )
    regex_spans = {
        n: [span for span in spans if span[0] != "random"]
        for n, spans in spans_by_id.items()
    }
    assert regex_spans == {
        n: find_reference_spans(text, SECRET_RULES) for n, text in enumerate(texts)
    }
    assert {span[0] for spans in regex_spans.values() for span in spans} == set(
        SECRET_RULES
    )


def test_validators_filter_matches_and_context_words_adjust_scores(spark):
    expected = {
        "pay DE89 3704 0044 0532 0130 00 now": [("iban", 0.7)],
        "IBAN: GB82WEST12345698765432": [("iban", 1.0)],
        "IBAN: GB82WEST12345698765433": [],
        "Visa 4111-1111-1111-1111": [("card", 1.0)],
        "order 4111 1111 1111 1111": [("card", 0.5)],
        "Visa 4111 1111 1111 1112": [],
        "card 4222222222222": [("short_card", 0.6)],
        "lot 4222222222222": [],
        "SSN 123-45-6789": [("ssn", 0.7)],
        "SSN 666-45-6789": [],
        "part 123-45-6789": [],
        "call (202) 555-0143": [("national_phone", 0.6)],
        "recall (202) 555-0143": [],
        "call +1 (202) 555-0143": [("phone", 1.0)],
        "2001:db8:0:0:0:0:2:1": [("ipv6", 0.6)],
    }
    actual = sorted(find_pii(make_documents_df(spark, enumerate(expected))).collect())
    assert {
        t: [(s.kind, s.score) for s in r.spans] for t, r in zip(expected, actual)
    } == expected


def test_model_distinguishes_unseen_random_strings_from_identifiers(spark, model):
    rng = Random(6)
    encoders = [
        base64.b64encode,
        base64.urlsafe_b64encode,
        base64.b32encode,
        base64.b16encode,
    ]
    secrets = [encode(rng.randbytes(24)).decode() for encode in encoders * 50]
    identifiers = """
        internationalization calculateMonthlyInterestRate MAXIMUM_RETRY_ATTEMPTS shopping_cart_total
        AbstractSingletonProxyFactoryBean usr/share/documentation annual-report-2024-final
        convertUtf8ToUnicode Donaudampfschifffahrt responsibilities_overview XMLHttpRequestUpload
    """.split()
    texts = [f"é {token}." for token in secrets + identifiers]
    spans_by_id = collect_spans_by_id(
        find_secrets(make_documents_df(spark, enumerate(texts)), model)
    )
    detected = [
        spans_by_id[n][:1] and spans_by_id[n][0][:2] == ("random", 2)
        for n in range(len(secrets))
    ]
    assert sum(map(bool, detected)) >= 0.97 * len(secrets)
    assert [
        token for n, token in enumerate(identifiers, len(secrets)) if spans_by_id[n]
    ] == []


def test_model_without_valid_samples_finds_only_regex_matches(spark):
    rows = [(None, True), ("a", None), ("", True)]
    samples = table(spark, "token string, is_random boolean", rows)
    docs = make_documents_df(spark, [(1, "q8Zr2LxV0mNf7KtB3wYc token=abcdef")])
    assert collect_spans_by_id(find_secrets(docs, train_randomness(samples))) == {
        1: [("assign", 21, 33)]
    }


def test_handles_long_runs_many_matches_and_null_or_duplicate_ids(spark, model):
    many_matches = "é a@b.cc token=abcdef " * 20_000
    long_runs = " | ".join(
        ["z" * 300_000, "1 " * 150_000, "x@y" + ".y" * 150_000, "7" * 300_000]
    )
    docs = make_documents_df(
        spark, [(None, many_matches), (2, long_runs), (3, "x"), (3, "x")]
    )
    pii = find_pii(docs)
    secrets = find_secrets(docs, model)
    assert collect_spans_by_id(pii) == {
        None: find_reference_spans(many_matches, PII_RULES),
        2: [("email", 600_006, 900_009)],
        3: [],
    }
    secret_spans = collect_spans_by_id(secrets)
    assert (
        secret_spans[None] == find_reference_spans(many_matches, SECRET_RULES)
        and ("hex", 900_012, 1_200_012) in secret_spans[2]
    )
    assert pii.count() == secrets.count() == 4

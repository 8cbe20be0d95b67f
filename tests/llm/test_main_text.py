import re
import time
from collections import Counter
from html import unescape
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from indicator_mart.llm import jobs, main_text
from indicator_mart.llm.html_blocks import extract_main_blocks
from indicator_mart.llm.main_text import extract_main_text
from indicator_mart.llm.suffix_array import find_repeated_suffixes
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import pages, generate_text, read_sample_rows


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 7), st.integers(1, 3))
def test_suffix_array_matches_brute_force_ngram_sort(tokens, depth, min_count):
    ngrams = [tuple(tokens[i : i + depth]) for i in range(len(tokens) - depth + 1)]
    counts = Counter(ngrams)
    expected = sorted(
        (ngram, i) for i, ngram in enumerate(ngrams) if counts[ngram] >= min_count
    )
    suffixes, ranks = find_repeated_suffixes(
        np.array(tokens, np.int32), depth, min_count
    )
    assert suffixes.tolist() == [offset for _, offset in expected]
    assert len(set(ranks)) == len(
        {(rank, ngrams[offset]) for rank, offset in zip(ranks, suffixes)}
    )
    assert len(set(ranks)) == len({ngram for ngram, _ in expected})


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("a < b &amp;lt; &#x1F600;&eacute;", ["a < b &lt; 😀é"]),
        ("<P>un<B>broken\n\tline<br>next<p>second", ["unbroken line next", "second"]),
        (
            '<script>x="</p><p>"</script><!-- <p>no --><p title="a>b">yes<style>p{}',
            ["yes"],
        ),
        (
            "<ul><li class=ad>buy<li>one<ul><li>two</ul></ul><p hidden>no",
            ["one", "two"],
        ),
        (
            "<div><a href=/>Home</a> | <a href=/x>Our products</a></div><p>text",
            ["text"],
        ),
        (
            "<form><h1>Title</h1><p>Long text<button>OK</button><nav>Menu",
            ["Title", "Long text"],
        ),
        (
            "<div><h2 id=related-work>Title</h2><p>Long text</div><p>Reply",
            ["Title", "Long text"],
        ),
        (
            "<body class=has-sidebar><form><main><p>text</p><form>Search</form></main>",
            ["text"],
        ),
        (
            "<header><h1>Site</h1></header><div>Cookies!</div>"
            "<article><header><h1>Title</h1></header>"
            "<p>Text <a href=x>link</a></p><aside>Related</aside><footer>Tags</footer>"
            "<section id=userComments><article>First!</article></section></article>",
            ["Title", "Text link"],
        ),
        (
            "<div>Teaser</div><div><h1>Title</h1><div><p>The long text</p></div><p>End</p></div>"
            "<div><p>Nice post</p></div>",
            ["Title", "The long text", "End"],
        ),
    ],
)
def test_excludes_boilerplate_based_on_markup(html, blocks):
    assert extract_main_blocks(html)[0] == blocks


def test_decodes_arbitrarily_long_numeric_character_references():
    html = f"<p>a &#{'9' * 5000}; &#{'0' * 5000}66;c &#{'0' * 5000}"
    assert extract_main_blocks(html)[0] == ["a \ufffd Bc \ufffd"]


def test_parses_unclosed_blocks_in_linear_time():
    start = time.process_time()
    blocks, _ = extract_main_blocks("<h1>Title</h1>" + "<div>some text" * 30_000)
    assert blocks == ["Title", *["some text"] * 30_000]
    assert time.process_time() - start < 5


def test_parses_and_shuffles_pages_once_on_sample_data(spark, sample_dir):
    expected = []
    for page_id, url, html in read_sample_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        article = re.sub(
            "<b>|<br>", "", re.search("(?s)<article>(.*)</article>", html)[1]
        )
        blocks = (
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    texts = jobs.extract_page_texts(spark, sample_dir)
    assert sorted(row[:4] for row in texts.collect()) == sorted(expected)
    assert "ReusedExchange" in texts._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("pages_per_shard", [1, 7, 500])
def test_removes_unmarked_boilerplate_regardless_of_shard_size(
    spark, monkeypatch, pages_per_shard
):
    monkeypatch.setattr(
        main_text, "SHARD_BYTES", pages_per_shard * main_text.MIN_PAGE_BYTES
    )
    notice = generate_text("notice", 20)
    slogan = generate_text("slogan", 9)
    quotation = generate_text("quotation", 60)
    articles = [
        [generate_text(n, 40), quotation if n % 3 == 0 else f"Part {n}"]
        for n in range(30)
    ]
    rows = [
        (
            n,
            f"https://{'EXAMPLE' if n % 2 else 'example'}.org/{n}",
            f"<div>{notice} day{n}</div><p>{first} {slogan}<p>Share this<p>{second}",
        )
        for n, (first, second) in enumerate(articles)
    ]
    rows.append((30, "https://other.example.org/", f"<p>{notice}"))
    texts = collect_sorted_rows(
        extract_main_text(pages(spark, rows)), "page_id", "text"
    )
    assert [text for _, text in texts] == [*map("\n\n".join, articles), notice]


def extract_single_host_texts(spark, html_pages: list[str]) -> list[str]:
    rows = [(n, f"https://example.org/{n}", html) for n, html in enumerate(html_pages)]
    texts = extract_main_text(pages(spark, rows)).select("page_id", "text").collect()
    return [text for _, text in sorted(texts)]


@pytest.mark.parametrize(
    ("tag", "pages_per_shard"), [("div", 50), ("div", 500), ("article", 50)]
)
def test_removes_section_notices_and_rotating_ads(
    spark, monkeypatch, tag, pages_per_shard
):
    monkeypatch.setattr(
        main_text, "SHARD_BYTES", pages_per_shard * main_text.MIN_PAGE_BYTES
    )
    # Synthetic pages. Each ad barely meets the frequency threshold, so every shard must be counted.
    n_ads = 30 if tag == "div" else 12
    articles = [
        f"{'The' if n % 7 < 2 else n} {generate_text(n, 40)}" for n in range(360)
    ]
    html_pages = [
        f"<{tag}><p>{generate_text(('notice', n % 3), 20)}<br>{article}"
        f"<div>{generate_text(('advert', n % n_ads), 10 if tag == 'div' else 16)}</div></{tag}>"
        for n, article in enumerate(articles)
    ]
    assert extract_single_host_texts(spark, html_pages) == articles


def test_preserves_reprints_common_phrases_and_rare_quotations(spark, monkeypatch):
    monkeypatch.setattr(main_text, "SHARD_BYTES", 50 * main_text.MIN_PAGE_BYTES)
    reprint = generate_text("reprint", 60)
    phrase = generate_text("phrase", 9)
    quotation = generate_text("quotation", 30)
    articles = [
        *([f"Edition {n} of day {n}", reprint] for n in range(40)),
        *(
            [f"Edition {n}", reprint, generate_text(("preface", n % 2), 30)]
            for n in range(30)
        ),
        *(
            ["Summary", f"{generate_text(n, 20)} {phrase} {generate_text(-n, 20)}"]
            for n in range(1, 60)
        ),
        *([generate_text(n, 40), quotation] for n in range(60, 71)),
        *([generate_text(n, 40)] for n in range(71, 120)),
    ]
    texts = extract_single_host_texts(
        spark, ["<p>".join(blocks) for blocks in articles]
    )
    assert texts == list(map("\n\n".join, articles))


def test_preserves_text_in_large_near_duplicate_group(spark):
    rng = Random(0)
    words = generate_text("reprint", 150).split()
    # Synthetic near-duplicates, each with about 10% of its words deliberately replaced.
    articles = [
        " ".join(f"edit{n}" if rng.random() < 0.1 else word for word in words)
        for n in range(400)
    ]
    articles += [generate_text(n, 40) for n in range(400)]
    assert extract_single_host_texts(spark, articles) == articles


@pytest.mark.parametrize("n_copies", [500, 3000])
def test_duplicate_pages_do_not_mask_boilerplate(spark, n_copies):
    notice = generate_text("notice", 20)
    articles = [generate_text(n, 40) for n in range(5)]
    html_pages = [f"<p>{notice}<p>{article}" for article in articles]
    html_pages += [f"<!-- request {n} --><p>Not found" for n in range(n_copies)]
    assert extract_single_host_texts(spark, html_pages) == [
        *articles,
        *["Not found"] * n_copies,
    ]


@pytest.mark.parametrize("n_copies", [500, 3000])
def test_quotation_in_duplicate_pages_is_not_treated_as_boilerplate(spark, n_copies):
    quotation = generate_text("quotation", 30)
    articles = [
        [generate_text("reply", 40), quotation],
        *[[generate_text("copied", 40), quotation]] * n_copies,
    ]
    html_pages = [
        f"<article><p>{first}<p>{second}</article>" for first, second in articles
    ]
    assert extract_single_host_texts(spark, html_pages) == list(
        map("\n\n".join, articles)
    )


def test_cleans_duplicate_pages_excluded_from_shard_counts(spark, monkeypatch):
    monkeypatch.setattr(main_text, "SHARD_BYTES", 5 * main_text.MIN_PAGE_BYTES)
    articles = [generate_text("single", 40), *[generate_text("copied", 40)] * 50]
    html_pages = [
        f"<p>{generate_text('notice', 20)}<p>{article}" for article in articles
    ]
    assert extract_single_host_texts(spark, html_pages) == articles


def test_preserves_article_sharing_block_with_longer_boilerplate(spark):
    notice = generate_text("notice", 200)
    articles = [generate_text(n, n) for n in (150, 8, 7)]
    rows = [
        (
            n,
            "https://example.org/",
            f"<td>{notice}<br>{article}<td>{generate_text(('end', n), 20)}",
        )
        for n, article in enumerate(articles)
    ]
    texts = collect_sorted_rows(
        extract_main_text(pages(spark, rows)), "page_id", "text", "template_words"
    )
    assert texts == [
        (0, f"{articles[0]}\n\n{generate_text(('end', 0), 20)}", 200),
        (1, f"{articles[1]}\n\n{generate_text(('end', 1), 20)}", 200),
        (2, generate_text(("end", 2), 20), 207),
    ]


def test_removes_boilerplate_from_pages_with_little_content(spark):
    articles = [*(generate_text(n, 40) for n in range(12)), "Back on Monday", ""]
    html_pages = [
        f"<p>{generate_text('notice', 200)}<p>{article}" for article in articles
    ]
    assert extract_single_host_texts(spark, html_pages) == articles


def test_handles_edge_case_pages(spark):
    long_text = generate_text("long", 250_000)
    reprint = generate_text("reprint", 200)
    rows = [
        *[
            (None, None, "<p>no id"),
            (1, None, None),
            (2, "", ""),
            (3, "http://a/", "<nav>menu"),
        ],
        *[
            (4, "http://b/", "<p>twice"),
            (4, "http://b/", "<p>twice"),
            (5, "http://c/", long_text),
        ],
        *[(6, "http://d/", f"{reprint} six"), (7, "http://d/", f"{reprint} seven")],
        (8, "http://e/", "<div>" * 20_000 + "deep" + "<a " * 20_000),
    ]
    texts = collect_sorted_rows(
        extract_main_text(pages(spark, rows)), "page_id", "text"
    )
    assert [text for _, text in texts] == [
        *["no id", "", "", "", "twice", "twice", long_text],
        *[f"{reprint} six", f"{reprint} seven", "deep"],
    ]

"""Tests for HTML main text extraction. All pages here, including malformed ones, are synthetic."""

import html
import re

import pytest
from pyspark.sql import functions as F

from corate.llm import html_extraction, jobs
from corate.llm.html_blocks import read_blocks
from corate.llm.html_extraction import (
    RepetitionThresholds,
    extract_main_text,
    main_texts,
)
from tests.building import make_df, read_rows
from tests.comparing import assert_rows_equal
from tests.llm.corpus import generate_text
from tests.traffic import shuffled

SCHEMA = "page_id bigint, url string, html string"
NOTICE = generate_text(-1, 25)
ABOUT = generate_text(-2, 200)


def extract_texts(*pages: str) -> list[str]:
    return main_texts([read_blocks(page) for page in pages], RepetitionThresholds())


def article(seed: int) -> list[str]:
    return [
        generate_text(10 * seed + i, length)
        for i, length in enumerate((4, 40, 1, 30), 3)
    ]


def make_unmarked_page(seed: int, text_seed: int | None = None) -> str:
    """Build a page whose boilerplate can only be detected by its repetition across pages."""
    body = "".join(
        f"<p>{block}</p>" for block in article(seed if text_seed is None else text_seed)
    )
    return (
        f"<div>{NOTICE}</div><div>{ABOUT}</div><div>{body}<p>Print this page</p></div>"
        f"<div><h3>Opinions</h3><div>{generate_text(-100 - seed, 20)}</div></div><div>{NOTICE} {seed}</div>"
    )


def test_job_extracts_article_text(spark, medium_dir):
    expected = []
    for page_id, url, page in read_rows(medium_dir, "pages", "page_id", "url", "html"):
        parts = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(jobs.page_texts(spark, medium_dir), expected)


def test_boilerplate_is_detected_per_host(spark, nothing_is_small, monkeypatch):
    monkeypatch.setattr(html_extraction, "SHARD_BYTES", 60_000)
    urls = ["https://Big.example:8080/a", "http://user@big.example/b?c"] * 60
    urls += ["small.example"] * 3
    pages = [(n, url, make_unmarked_page(n)) for n, url in enumerate(urls)]
    singleton_page = (-1, "http://lonely.example/", make_unmarked_page(0))
    texts = dict(
        extract_main_text(make_df(spark, [*pages, singleton_page], SCHEMA))
        .drop("url")
        .collect()
    )
    assert ABOUT in texts.pop(-1)
    assert texts == {n: "\n".join(article(n)) for n in range(len(urls))}


@pytest.mark.parametrize("shard_bytes", [100, 4000])
def test_boilerplate_detection_spans_all_shards_of_a_host(
    spark, monkeypatch, shard_bytes
):
    monkeypatch.setattr(html_extraction, "SHARD_BYTES", shard_bytes)
    bodies = ["".join(f"<p>{block}</p>" for block in article(n)) for n in range(30)]
    asides = [NOTICE] * 3 + [generate_text(-200 - n, 20) for n in range(27)]
    pages_by_host = {
        "unmarked": [make_unmarked_page(n) for n in range(12)],
        "declared": [f"<article>{body}<p>{NOTICE}" for body in bodies[:8]] + [""] * 3,
        "rare-notice": [
            f"<div>{body}</div><div>{aside}" for body, aside in zip(bodies, asides)
        ],
        "copies": [make_unmarked_page(0), make_unmarked_page(1)] * 10,
        "lonely": [make_unmarked_page(0)],
        "blank": [""] * 6,
    }
    pages = [
        (n, host, page)
        for host, host_pages in pages_by_host.items()
        for n, page in enumerate(host_pages)
    ]
    expected = {
        host: extract_texts(*dict.fromkeys(host_pages))
        for host, host_pages in pages_by_host.items()
    }
    rows = extract_main_text(make_df(spark, pages, SCHEMA)).collect()
    assert sorted(row[:2] for row in rows) == sorted(page[:2] for page in pages)
    assert (
        sum(
            text != expected[url][pages_by_host[url].index(pages_by_host[url][n])]
            for n, url, text in rows
        )
        == 0
    )
    for host in ("unmarked", "declared", "rare-notice"):
        assert expected[host][0] == "\n".join(article(0))


def test_large_host_shuffles_fewer_bytes_than_its_html(spark, monkeypatch):
    """One notice just meets the boilerplate threshold; the other is one page short of it."""
    monkeypatch.setattr(html_extraction, "SHARD_BYTES", 100_000)
    texts = [generate_text(n, 1500) for n in range(60)]
    other_notice = generate_text(-3, 25)
    footers = [NOTICE] * 30 + [other_notice] * 29 + ["End"]
    pages = [
        (n, "host", f"<div><p>{texts[n % 60]}<p>{footers[n % 60]}") for n in range(100)
    ]
    result_df = extract_main_text(make_df(spark, [*pages, *pages[:5]], SCHEMA))
    assert sum(shuffled(result_df)) < 0.7 * sum(len(page) for *_, page in pages)
    expected = [
        text if footer == NOTICE else f"{text}\n{footer}"
        for text, footer in zip(texts, footers)
    ]
    assert_rows_equal(
        result_df, [(n, "host", expected[n % 60]) for n in [*range(100), *range(5)]]
    )


def test_keeps_article_repeated_on_a_third_of_pages():
    seeds = [0, 0, 0, 0, *range(1, 9)]
    pages = [make_unmarked_page(n, seed) for n, seed in enumerate(seeds)]
    assert extract_texts(*pages) == ["\n".join(article(seed)) for seed in seeds]


def test_article_element_drops_only_blocks_common_to_all_pages():
    def make_page(seed: int, *extra_blocks: str) -> str:
        return "<article>" + "".join(
            f"<p>{block}" for block in [*article(seed), *extra_blocks]
        )

    pages = [
        make_page(seed, NOTICE) if seed < 7 else make_page(seed) for seed in range(10)
    ]
    assert extract_texts(*pages)[0] == "\n".join([*article(0), NOTICE])
    assert extract_texts(*(make_page(seed, NOTICE) for seed in range(10)))[
        0
    ] == "\n".join(article(0))
    assert extract_texts(*(make_page(0, str(n)) for n in range(10)))[3] == "\n".join(
        [*article(0), "3"]
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("just  text\n", "just text"),
        (
            "<p>a &lt;b&gt; &amp;amp; &#233;&#xE9;&eacute; 1 < 2",
            "a <b> &amp; ééé 1 < 2",
        ),
        ("<P>un<B>bro</b>ken<br>line<p title='a > b'>next", "unbroken\nline\nnext"),
        (
            '<title>t</title><script>x="</p>no"</script><style>p{}</style><!-- <p>no -->yes',
            "yes",
        ),
        ("<p>yes</p><script>never closed <p>no", "yes"),
        ("<p>yes<p hidden>no<p style='display: none'>no<p>too<a href='", "yes\ntoo"),
        (
            "<main><ul><li>one<li>two</ul><table><tr><td>three<td>four",
            "one\ntwo\nthree\nfour",
        ),
        (
            "<header>no</header><article><header><h1>Title</h1></header>yes<footer>no",
            "Title\nyes",
        ),
        (
            "<article>yes<aside>no</aside><form>no</form><div class='x ad'>no</div>too",
            "yes\ntoo",
        ),
        (
            "<article>yes</article><section id=comments><article>far longer remark</article>",
            "yes",
        ),
        (
            "<div class=has-sidebar><p>yes <svg/>and <button>no</button>too</div>",
            "yes and too",
        ),
        (
            "<div><a href=/>Home</a> <a href=/x>All our products</a></div><div>yes</div>",
            "yes",
        ),
        ("<form><nav>no</nav><main>yes</main></form>", "yes"),
        (
            "<div class=sidebar-left><nav>no</nav><article>yes<p class=ad>no</article>no",
            "yes",
        ),
        ("<nav>only a menu</nav>", ""),
    ],
)
def test_extracts_text_from_markup(page, text):
    assert extract_texts(page) == [text]


@pytest.mark.parametrize(
    "part", ["<div>", "<a ", "<!--", "<", "</i>", "<a b='", "&#9", "9"]
)
def test_long_malformed_markup_does_not_hang(part):
    assert extract_texts(f"<p>start &#{part * 100_000}")[0].startswith("start")


def test_edge_case_rows(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        (1, "a", None),
        (2, "a", ""),
        (None, None, "<p>x"),
        *[(3, "b", "<p>same words")] * 9,
    ]
    pages_df = make_df(spark, [*rows, (4, "c", f"<article>{long_text}")], SCHEMA)
    conflicting_df = pages_df.withColumns(
        {name: F.lit(0) for name in ("text", "host", "shard", "blocks")}
    )
    expected = [
        (1, "a", ""),
        (2, "a", ""),
        (None, None, "x"),
        *[(3, "b", "same words")] * 9,
    ]
    assert_rows_equal(
        extract_main_text(conflicting_df), [*expected, (4, "c", long_text)]
    )


def test_empty_input(spark):
    assert_rows_equal(extract_main_text(make_df(spark, [], SCHEMA)), [])

"""Tests for main-text extraction. All pages are synthetic; some are deliberately malformed."""

import html
import re
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from epimart.llm import queries
from epimart.llm.html_extraction import extract_main_text
from epimart.llm.tasks import html_blocks
from epimart.llm.tasks.host_repeats import count_pages_per_window, build_suffix_array
from epimart.llm.tasks.html_blocks import parse
from tests import plain
from tests.compare import assert_rows
from tests.llm.corpus import create_df, get_physical_plan, random_text

PAGES_SCHEMA = "page_id long, url string, html string"


def extract_texts(
    spark, pages: list[str], host: str = "site.example", **options
) -> list[str]:
    pages_df = create_df(
        spark,
        [(n, f"https://{host}/{n}", page) for n, page in enumerate(pages)],
        PAGES_SCHEMA,
    )
    return [
        row.text for row in sorted(extract_main_text(pages_df, **options).collect())
    ]


def unmarked(*paragraphs: str) -> str:
    """Build a page with no semantic markup to distinguish boilerplate from content."""
    body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    return f'<div class="q">{random_text(-1, 20)}</div><div class="r">{body}</div><div>{random_text(-2)}</div>'


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), min_size=3, max_size=40), st.integers(1, 7))
def test_suffix_array_matches_brute_force_search(tokens, window_size):
    windows = [tokens[start : start + window_size] for start in range(len(tokens))]
    suffix_array, _ = build_suffix_array(np.array(tokens), window_size)
    assert [windows[start] for start in suffix_array] == sorted(windows)
    page_ids = np.arange(len(tokens)) // 5
    expected_counts = [
        len({page_id for page_id, other in zip(page_ids, windows) if other == window})
        for window in windows
    ]
    assert (
        count_pages_per_window(np.array(tokens), page_ids, window_size).tolist()
        == expected_counts
    )


def test_suffix_array_needs_only_two_sorts_for_full_shard():
    tokens = np.tile(np.arange(200_000), 2)
    with mock.patch.object(np, "argsort", wraps=np.argsort) as argsort_spy:
        suffix_array, intervals = build_suffix_array(tokens, 8)
    assert argsort_spy.call_count == 2
    assert (np.diff(tokens[suffix_array]) >= 0).all()
    # The last seven suffixes are too short to match those in the first half.
    assert intervals[-1] + 1 == 200_007


@pytest.mark.parametrize("shard_bytes", [1 << 20, 15_000])
def test_removes_repeated_boilerplate_without_semantic_markup(spark, shard_bytes):
    articles = [random_text(n + 10) for n in range(60)]
    assert (
        extract_texts(spark, list(map(unmarked, articles)), shard_bytes=shard_bytes)
        == articles
    )


def test_detects_boilerplate_only_across_distinct_pages_of_same_host(spark):
    pages = [
        (1, "http://a.example/", unmarked("x")),
        (2, "http://b.example/", unmarked("y")),
    ]
    pages.append((3, "https://user@A.example:80/copy", unmarked("x")))
    assert_rows(
        extract_main_text(create_df(spark, pages, PAGES_SCHEMA)).select("n_repeated"),
        [(0,)] * 3,
    )


def test_preserves_quoted_passages_and_article_versions(spark):
    articles = [[random_text(n + 10), *[random_text(9)] * (n < 2)] for n in range(8)]
    assert extract_texts(
        spark, [unmarked(*paragraphs) for paragraphs in articles]
    ) == list(map("\n".join, articles))
    versions = [
        f"<nav>Home</nav><article><p>{random_text(9)}<p>v{n}</article>"
        for n in range(8)
    ]
    assert extract_texts(spark, versions) == [
        f"{random_text(9)}\nv{n}" for n in range(8)
    ]


def test_removes_notice_repeated_in_every_article(spark):
    pages = [
        f"<article><p>{random_text(n + 10)}</p><p>{random_text(9, 15)}</p></article>"
        for n in range(6)
    ]
    assert extract_texts(spark, pages) == [random_text(n + 10) for n in range(6)]


def test_removes_boilerplate_from_single_page_using_markup(spark):
    page = """<!DOCTYPE html><title>Tab</title><style>p{}</style><body class="has-sidebar menu">
        <header><h1>Site</h1></header><ul><li><a href=/a>One</a> | <a href=/b>Two</a></ul>
        <div id="cookie-notice">We use cookies</div><script>if (a<b) x="</p>"</script>
        <ARTICLE class="post tag-ads"><header><h1>Fish &amp; chips</h1></header>
          <p title="a>b">A  <b>bo</b>ld
             start&#33; <span class="ad">Buy</span><!-- <p>no -->1 < 2<br>Next&nbsp;line
          <p><a href=/c>A link</a><aside>Also read</aside><p hidden>Unseen
          <table><tr><td>a<td>b</table><form><button>Send</button></form>
          <section class="comments"><article><p>First!</p></article></section>
        </article><div>Unrelated</div><footer>Imprint"""
    assert extract_texts(spark, [page]) == [
        "Fish & chips\nA bold start! 1 < 2\nNext line\nA link\na\nb"
    ]


def test_removes_rotating_ads_inside_articles(spark):
    template = "<article><h1>Same title</h1><p>{}</p><div>{}</div><h2>{}</h2></article>"
    pages = [
        template.format(
            random_text(n + 10), random_text(n % 4, 9), random_text(n % 3, 9)
        )
        for n in range(12)
    ]
    expected = [
        f"Same title\n{random_text(n + 10)}\n{random_text(n % 3, 9)}" for n in range(12)
    ]
    assert extract_texts(spark, pages) == expected


@pytest.mark.parametrize("shard_bytes", [1 << 20, 3_000, 1])
def test_removes_ads_from_large_pool_at_any_shard_size(spark, shard_bytes):
    # Each ad ends with a unique word, so no two blocks are identical.
    template = "<div class=r><p>{}</div><div class=q>{} offer{}</div>"
    articles = [random_text(n + 100) for n in range(40)]
    pages = [
        template.format(article, random_text(n % 20, 20), n)
        for n, article in enumerate(articles)
    ]
    assert extract_texts(spark, pages, shard_bytes=shard_bytes) == articles


@pytest.mark.parametrize("shard_bytes", [2 << 20, 1])
def test_removes_notice_from_large_pages_at_any_shard_size(spark, shard_bytes):
    template = "<script>{}</script><article><p>{}</p><p>{}</p></article>"
    articles = [random_text(n + 10) for n in range(6)]
    pages = [
        template.format("x" * (1 << 20), article, random_text(9, 15))
        for article in articles
    ]
    assert extract_texts(spark, pages, shard_bytes=shard_bytes) == articles


def test_duplicate_pages_across_shards_count_once(spark):
    articles = [random_text(10, 20)] * 12 + [random_text(n + 11, 200) for n in range(5)]
    assert (
        extract_texts(spark, list(map(unmarked, articles)), shard_bytes=2_000)
        == articles
    )


def test_infers_article_boundary_from_headline(spark):
    first, second = random_text(1), random_text(2)
    article = f"<h1>Title</h1><p>{first}<ul><li>{second}</ul>"
    comments = (
        f"<div class=b><h3>Opinions</h3><div><p>{random_text(3, 150)}</div></div>"
    )
    pages = [
        f"<div>{random_text(4, 9)}</div><div class=a>{article}</div>{comments}",
        f"<main><article>{article}</article>{comments}</main>",
        f"<form><nav>Home</nav><div class=a>{article}</div>{comments}</form>",
        f"<div><section><h2>Title</h2><p>{first}</section><section><p>{second}</div>{comments}",
        f"<div><h1>Title</h1></div><div>{first}<br>{second}</div>",
        f"<div>{article}</div><div class=c><article><h2>Next</h2>{random_text(5, 20)}</article></div>",
        f"<header class=post-header><h1>Title</h1></header><div class=post-body>{first}<p>{second}",
        f'<article class="comments-open">{article}</article><ul><li><a>{random_text(6, 900)}</a></ul>',
    ]
    pages_df = create_df(
        spark,
        [(n, f"http://{n}.example", page) for n, page in enumerate(pages)],
        PAGES_SCHEMA,
    )
    result_df = extract_main_text(pages_df).select("page_id", "text")
    assert_rows(
        result_df, [(n, f"Title\n{first}\n{second}") for n in range(len(pages))]
    )


@pytest.mark.parametrize(
    "piece", ["<div>", "<a ", '<p x="', "<!--", "</x>", "<p><b>", "&#1", "1"]
)
def test_parses_pathological_markup_in_linear_time(piece):
    assert parse("text&#" + piece * 100_000).texts[0].startswith("text")


def test_classifies_repeated_tag_once_per_batch():
    entries = "".join(
        f'<li class="entry"><a href="/{n}">{n}</a></li>\n' for n in range(50)
    )
    with mock.patch.object(html_blocks, "_role", wraps=html_blocks._role) as role_spy:
        html_blocks.blocks(pa.array([f"<ul>{entries}</ul>".encode()] * 3))
    assert [call.args[0] for call in role_spy.call_args_list] == ["ul", "li", "a"]


def test_parsing_is_independent_of_other_pages_in_batch():
    pages = [
        "<header><p>a</header>",
        "<article><header><p>a</header></article>",
        "<form><p>a</form>",
        "<form><h1>Title</h1><p>a longer text</form>",
        "<div hidden><p>a</div>",
        "<div>\n <p> <b>a</b> <b>b</b></div>",
    ]
    parsed_individually = [
        html_blocks.blocks(pa.array([page.encode()]))[0].as_py() for page in pages
    ]
    assert (
        html_blocks.blocks(pa.array(map(str.encode, pages))).to_pylist()
        == parsed_individually
    )
    assert [page["text"] for page in parsed_individually] == [
        "a",
        "a",
        "a",
        "Title\na longer text",
        "",
        "a b",
    ]


def test_handles_edge_case_rows(spark):
    long_text = random_text(1, 200_000)
    pages = [
        (1, None, None),
        (None, "no host", "plain"),
        (2, "http://a.example", "<nav>x</nav>"),
    ]
    pages += [(3, "http://b.example", f"<p>{long_text}")] * 2 + [
        (4, "http://c.example", "")
    ]
    pages_df = create_df(spark, pages, PAGES_SCHEMA).selectExpr(
        "*", "1 AS text", "2 AS host", "3 AS shard"
    )
    expected = ["", "plain", "", long_text, long_text, ""]
    result_df = extract_main_text(pages_df).select("page_id", "url", "text", "n_chars")
    assert_rows(
        result_df, [(*page[:2], text, len(text)) for page, text in zip(pages, expected)]
    )
    assert extract_main_text(create_df(spark, [], PAGES_SCHEMA)).isEmpty()


@pytest.mark.parametrize("shard_bytes", [1 << 20, 1])
def test_extracts_text_per_row_with_null_or_duplicate_ids(spark, shard_bytes):
    page_ids = [None, None, "a", "a", "b", "c", "c", "c"]
    articles = [random_text(n) for n in (10, 11, 12, 13, 10, 14, 14, 14)]
    pages = [
        (page_id, None, unmarked(article))
        for page_id, article in zip(page_ids, articles)
    ]
    pages_df = create_df(
        spark, pages + [(None, None, None)] * 2, PAGES_SCHEMA.replace("long", "string")
    )
    expected = [
        (page_id, None, article, len(article), 3, 2, 0)
        for page_id, article in zip(page_ids, articles)
    ]
    expected += [(None, None, "", 0, 0, 0, 0)] * 2
    assert_rows(extract_main_text(pages_df, shard_bytes=shard_bytes), expected)


def test_plan_parses_and_measures_pages_only_once(spark):
    pages = [
        (n, f"https://site.example/{n}", unmarked(random_text(n + 10)))
        for n in range(20)
    ]
    result_df = extract_main_text(
        create_df(spark, pages, PAGES_SCHEMA), shard_bytes=5_000
    )
    result_df.collect()
    plan = get_physical_plan(result_df).partition("== Initial Plan ==")[0]
    assert plan.count("ArrowEvalPython") == plan.count("stored_pages(") == 1
    # One cogroup each to count windows, measure slots and strip boilerplate.
    assert plan.count("FlatMapCoGroupsInArrow") == 3


def test_extracts_articles_from_generated_pages(spark, small_dir):
    def extract_article(page: str) -> str:
        parts = re.split("<[^>]*>", re.search("<article>(.*)</article>", page, re.S)[1])
        return "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )

    expected = [
        (row["page_id"], extract_article(row["html"]))
        for row in plain.table(small_dir, "pages")
    ]
    assert_rows(queries.main_text(spark, small_dir).select("page_id", "text"), expected)

"""Tests for extracting and auditing links on download pages. All pages are synthetic."""

from collections import Counter

import pytest

from epimart.plans import audits, ingest
from tests import plain, samples
from tests.compare import assert_rows

PAGES = {
    "<a href=\"a\"><A HREF='b'><a\nhref\t= c/d >": ["a", "b", "c/d"],
    '<a title="x > y" href="a">': ["a"],
    '<a href="first" href="last">': ["last"],
    '<a href="same"><a href="same">': ["same", "same"],
    '<a name="top"><a data-href="x"><a hreflang="de"><area href="x"><abbr href="x">': [],
    "<a title=\"href='x'\"><img alt=\"<a href='x'>\">": [],
    '<!-- <a href="x"> --><a href="a"><!-- <a href="x">': ["a"],
    "<SCRIPT>'<a href=\"x\">'</script ><style>/* <a href=x> */</style><a href=a>": [
        "a"
    ],
    '<script><!--</script><a href="a"><!--<script>--><a href="b">': ["a", "b"],
    '<a href="?a=1&amp;b=&#47;&#x2F;&auml;&amp;amp;&copy=2">': [
        "?a=1&b=//ä&amp;&copy=2"
    ],
    '<a href=" a "><a href=""><a href><a href="it\'s"/>': [" a ", "", "", "it's"],
    '1 < 2 <a href="a/">x</a><a href="cut': ["a/"],
}


def make_page_rows(*pages):
    return [
        {"page_id": n, "url": "https://example/", "html": html}
        for n, html in enumerate(pages)
    ]


def test_extracts_links_only_from_anchor_tags(spark, deliver):
    expected = [
        (page_id, link_no, href, href.rpartition("/")[2])
        for page_id, hrefs in enumerate(PAGES.values())
        for link_no, href in enumerate(hrefs, 1)
    ]
    assert_rows(
        ingest.index_links(spark, deliver(index_pages=make_page_rows(*PAGES))), expected
    )


def test_large_page_is_fully_parsed(spark, deliver):
    filler = f"<!--{'-x' * 200_000}--><p {'a=b ' * 50_000}>" + '<a href="a">' * 20_000
    links = ingest.index_links(
        spark, deliver(index_pages=make_page_rows(filler + "<a href=end>"))
    )
    assert_rows(links.filter("href = 'end'"), [(0, 20_001, "end", "end")])


def test_links_match_reference_html_parser(spark, any_dir):
    expected = [
        (page["page_id"], link_no, href, href.rpartition("/")[2])
        for page in plain.table(any_dir, "index_pages")
        for link_no, href in enumerate(plain.extract_links(page["html"]), 1)
    ]
    assert_rows(ingest.index_links(spark, any_dir), expected)


def test_selects_max_href_containing_run_date(spark, any_dir):
    expected = []
    for page in plain.table(any_dir, "index_pages"):
        hrefs = plain.extract_links(page["html"])
        for day in samples.RUN_DATES:
            candidates = [href for href in hrefs if str(day) in href]
            href = max(candidates, default=None)
            file_name = href and href.rpartition("/")[2]
            expected.append((page["page_id"], day, len(candidates), href, file_name))
    assert_rows(ingest.latest_snapshot_links(spark, any_dir), expected)


def test_counts_link_once_per_date_and_logs_missing_dates(spark, deliver, caplog):
    first, second, third = samples.RUN_DATES[:3]
    multi_date_href = f"1{first}0/{second}_{second}"
    data_dir = deliver(index_pages=[samples.page(1, [multi_date_href, f"Z{second}"])])
    links = ingest.latest_snapshot_links(
        spark, data_dir, first_date=first, last_date=third
    )
    assert_rows(
        links.select("run_date", "n_candidates", "href"),
        [(first, 1, multi_date_href), (second, 2, f"Z{second}"), (third, 0, None)],
    )
    assert f"1 uploads are missing, for ['{third}']" in caplog.text
    with pytest.raises(ValueError, match="is empty"):
        ingest.latest_snapshot_links(spark, data_dir, first_date=third, last_date=first)


def test_links_are_reconciled_with_stored_archives(spark, any_dir):
    page_counts = Counter()
    for page in plain.table(any_dir, "index_pages"):
        page_counts.update(set(plain.extract_links(page["html"])))
    sizes = {
        row["url"]: len(row["payload"]) for row in plain.table(any_dir, "case_archives")
    }
    expected = [(url, "available" if page_counts[url] else "unlinked") for url in sizes]
    expected += [
        (url, "dead_link")
        for url in page_counts
        if url.endswith(".xz") and url not in sizes
    ]
    assert_rows(
        audits.archive_link_audit(spark, any_dir),
        [(url, status, page_counts[url], sizes.get(url)) for url, status in expected],
    )

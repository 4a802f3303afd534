"""Tests for main text extraction from synthetic pages, with and without semantic HTML."""

import cProfile
import html
import re
import sys
from functools import cache
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import extraction, jobs
from tablewright.llm.extraction import common_subsequence, extract_main_text
from tablewright.llm.markup import lines_of
from tablewright.llm.texts import map_texts, with_findings
from tablewright.plans.workspace import stored, stored_lightly
from tablewright.session import temporary_setting
from tests.helpers import assert_rows_equal
from tests.llm.corpus import DOC_SCHEMA, collect_by_id, generate_text, read_parquet_rows


def _extract_text_by_url(table, pages: dict[str, str]) -> dict[str, str]:
    return {
        row.url: row.text
        for row in extract_main_text(
            table("url string, html string", *pages.items())
        ).collect()
    }


def _build_non_semantic_html(site: str, *paragraphs: str) -> str:
    return f"<p>Welcome to {site}</p><div><p>{'<p>'.join(paragraphs)}</div><p>Call {site} today</p>"


def _count_function_calls(func, *args) -> int:
    """Count the function calls made while running `func`, as a machine-independent measure of cost."""
    profile = cProfile.Profile()
    profile.runcall(func, *args)
    return sum(entry.callcount for entry in profile.getstats())


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(0, 4), max_size=14), st.lists(st.integers(0, 4), max_size=14)
)
def test_shared_lines_are_a_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i: int, j: int) -> int:
        if i == len(left) or j == len(right):
            return 0
        return (
            1 + lcs_length(i + 1, j + 1)
            if left[i] == right[j]
            else max(lcs_length(i + 1, j), lcs_length(i, j + 1))
        )

    lcs = np.array(left)[common_subsequence(np.array(left), np.array(right))]
    right_iter = iter(right)
    assert len(lcs) == lcs_length(0, 0) and all(value in right_iter for value in lcs)


@pytest.mark.parametrize(
    ("left", "right", "places"),
    [
        ([1, 2], [2, 1], [1]),
        ([1, 2, 3], [3, 2, 1], [2]),
        ([1, 1, 2, 1], [1], [0]),
        ([], [1], []),
        ([1], [], []),
    ],
)
def test_common_subsequence_breaks_ties_deterministically(left, right, places):
    lcs_mask = common_subsequence(np.array(left, np.uint64), np.array(right, np.uint64))
    assert np.flatnonzero(lcs_mask).tolist() == places


def test_common_subsequence_short_circuits_on_disjoint_inputs():
    left, right = np.random.default_rng(0).integers(
        1 << 64, size=(2, 40), dtype=np.uint64
    )
    assert not common_subsequence(left, right).any()
    assert _count_function_calls(common_subsequence, left, right) < 20


@pytest.mark.parametrize(
    ("page", "lines"),
    [
        ("<p>a <b>b<br>c<p>d &amp;amp; &#x41;&nbsp;\n e", ["a b c", "d &amp; A e"]),
        ('<title>t</title><script>x="</p>"</SCRIPT>a<!-- <p> -->b<style>p{}', ["ab"]),
        ('<p title="a>b">1 < 2<br> <br>x</p></div>y', ["1 < 2", "x", "y"]),
        ("<p>a<span hidden>b</span><svg/>c<button><div>d</div></button>", ["ac"]),
        ("<![bad[x]]>&#" + "9" * 5000 + ";<p a='", ["�"]),
        ("<div>" * 50_000 + "deep" + "</b>" * 50_000, ["deep"]),
    ],
    ids=["inline", "raw text", "breaks", "unseen", "broken", "deep"],
)
def test_parses_lines_from_malformed_html(page, lines):
    assert [line.text for line in lines_of(page)] == lines


def test_collapses_unicode_whitespace_to_single_space():
    for space in filter(str.isspace, map(chr, range(sys.maxunicode + 1))):
        page = "<p>{0}a{0}b{0}<p>c{0}{0}d<p>{0}<p>{0}<b>e</b>{0}<b>f\u200b".format(
            space
        )
        assert [line.text for line in lines_of(page)] == ["a b", "c d", "e f\u200b"]


def test_tags_without_attributes_or_text_are_cheap_to_parse():
    page = "<div>\n  " * 500 + "text" + "</div>\n" * 500
    assert [line.text for line in lines_of(page)] == ["text"]
    assert _count_function_calls(lines_of, page) < 12 * page.count("<")


def test_extracts_article_blocks_from_every_page(spark, medium_dir):
    extracted = collect_by_id(jobs.page_texts(spark, medium_dir), "page_id")
    pages = read_parquet_rows(medium_dir, "pages")
    assert len(extracted) == len(pages)
    for page in pages:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, blocks))
        assert extracted[page["page_id"]][1:4] == (page["url"], text, len(text))


def test_diffing_alone_removes_section_templates_across_range_partitions(spark, table):
    sites = [f"http://host{i // 2}.example/{'ab'[i % 2]}/" for i in range(40)]
    pages = {
        f"{site}{page}": _build_non_semantic_html(site, f"{site}{page}", "x" * page)
        for site in sites
        for page in (1, 2)
    }
    with temporary_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        with temporary_setting(spark, "spark.sql.shuffle.partitions", 13):
            assert _extract_text_by_url(table, pages) == {
                url: f"{url}\n\n{'x' * int(url[-1])}" for url in pages
            }


def test_preserves_text_of_duplicate_pages_and_shared_sentences(table):
    articles = [
        ["one"],
        ["two", "as they say"],
        ["three", "as they say"],
        ["copied"],
        ["copied"],
        ["six"],
    ]
    pages = {
        f"http://a.example/{i}": _build_non_semantic_html("A", *paragraphs)
        for i, paragraphs in enumerate(articles)
    }
    text_by_url = _extract_text_by_url(
        table, pages | {"http://alone.example/": _build_non_semantic_html("A", "own")}
    )
    assert [text_by_url[url] for url in pages] == [
        "\n\n".join(paragraphs) for paragraphs in articles
    ]
    assert text_by_url["http://alone.example/"] == "Welcome to A\n\nown\n\nCall A today"


def test_page_without_neighbours_falls_back_to_markup_heuristics(table):
    pages = {
        "framed": "<div>Hi</div><h1>A title</h1><div>a caption</div><p>A paragraph of text</p><div>Bye</div>",
        "wrapped": '<div class="content-sidebar-wrap"><article><p>Text</article><p>Side</div>',
        "plain": "<div>Text without paragraphs</div><p>ok",
    }
    expected = [
        "A title\n\na caption\n\nA paragraph of text",
        "Text",
        "Text without paragraphs\n\nok",
    ]
    assert _extract_text_by_url(table, pages) == dict(zip(pages, expected))


def test_markup_heuristics_remove_page_specific_boilerplate_and_preserve_article(table):
    template = """<body class="has-sidebar"><header>Site {0}</header><div class="cookie-notice">Accept {0}</div>
        <ul><li><a href="/">Home {0}</a></ul><main><article><header><h1>Title {0}</h1></header><p>Said twice.
        <div>Pass it on</div><div class="ad">Buy {0}</div><p>See <a href="/">this</a> {0}<form>Name {0}</form>
        <article>Reply {0}</article></article><section id="comments"><article>First {0}</article></section></main>
        <aside>More {0}</aside><footer>Legal {0}</footer>"""
    text_by_url = _extract_text_by_url(
        table, {f"http://a.example/{i}": template.format(i) for i in (1, 2)}
    )
    assert text_by_url["http://a.example/1"] == "Title 1\n\nSaid twice.\n\nSee this 1"


def test_handles_null_empty_and_duplicate_pages_among_neighbours(table, either_join):
    first, second, changed = (
        _build_non_semantic_html("A", text) for text in ("one", "two", "changed")
    )
    pages = [
        (1, "http://a.example/1", first, "one", 2),
        (1, "http://a.example/1", first, "one", 2),
        (1, "http://a.example/2", second, "two", 2),
        (None, "http://a.example/2", changed, "changed", 2),
        (2, "http://a.example/3", None, "", 0),
        (3, "http://a.example/4", "", "", 0),
        (4, "http://a.example/5", "<nav>Only a menu</nav>", "", 0),
        (5, None, first, "Welcome to A\n\none\n\nCall A today", 0),
        (6, None, second, "Welcome to A\n\ntwo\n\nCall A today", 0),
        (7, None, None, "", 0),
    ]
    extracted_df = extract_main_text(
        table("id long, url string, html string", *(page[:3] for page in pages))
    )
    assert_rows_equal(
        extracted_df,
        [(page_id, url, text, n_shared) for page_id, url, _, text, n_shared in pages],
    )


def test_each_page_is_parsed_once(spark, table, either_join, monkeypatch):
    parse_count = spark.sparkContext.accumulator(0)

    def spy_map_texts(df, batch_fn, *args):
        def count_and_apply(texts):
            parse_count.add(len(texts))
            return batch_fn(texts)

        return map_texts(df, count_and_apply, *args)

    monkeypatch.setattr(extraction, "map_texts", spy_map_texts)
    texts = {f"http://a.example/{i}": f"text {i}" for i in range(5)}
    assert (
        _extract_text_by_url(
            table,
            {url: _build_non_semantic_html("A", text) for url, text in texts.items()},
        )
        == texts
    )
    assert parse_count.value == len(texts)


def test_replaces_invalid_utf8_bytes(table):
    # The invalid byte is synthetic test data.
    pages_df = table("url string, html binary", ("http://a.example/", b"<p>a\xffb"))
    assert_rows_equal(
        extract_main_text(pages_df), [("http://a.example/", "a\ufffdb", 0)]
    )


def test_join_excludes_boilerplate_and_pages_with_no_lines_to_remove(
    table, monkeypatch
):
    join_inputs = []

    def spy_with_findings(df, key, findings_df, fields):
        join_inputs.extend([df, findings_df])
        return with_findings(df, key, findings_df, fields)

    monkeypatch.setattr(extraction, "with_findings", spy_with_findings)
    pages = [
        ("http://a.example/1", "<nav>Menu</nav><p>one", "one", 1),
        ("http://a.example/2", "<nav>Menu</nav><p>two", "two", 1),
        ("http://b.example/", "<nav>Menu</nav><p>three", "three", 0),
        ("http://c.example/", "<nav>Menu</nav><div>Hi</div><p>four", "four", 0),
    ]
    extracted_df = extract_main_text(
        table("url string, html string", *(page[:2] for page in pages))
    )
    assert_rows_equal(
        extracted_df, [(url, text, n_shared) for url, _, text, n_shared in pages]
    )
    df, findings_df = join_inputs
    assert "Menu" not in str(df.collect()) and findings_df.count() == 3


def test_light_compression_is_lossless_with_small_size_overhead(table):
    rows = [(doc_id, generate_text(doc_id, 500)) for doc_id in range(100)]
    default_df, light_df = (
        store(table(DOC_SCHEMA, *rows).coalesce(1), "texts")
        for store in (stored, stored_lightly)
    )
    default_bytes, light_bytes = (
        Path(urlparse(df.inputFiles()[0]).path).stat().st_size
        for df in (default_df, light_df)
    )
    assert_rows_equal(light_df, rows)
    assert default_bytes < light_bytes < 1.25 * default_bytes

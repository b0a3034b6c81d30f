"""Tests for URL filtering and main text extraction. All URLs and pages are synthetic."""

import html
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, left, lit

from shoptrail.llm import jobs
from shoptrail.llm.html_text import (
    extract_main_text,
    html_to_main_text,
    two_means_threshold,
)
from shoptrail.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    judge_urls,
    label_by_keywords,
)
from shoptrail.session import create_small_dataframe
from tests.builders import read_table_rows
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.texts import generate_words

FIRST, SECOND, ASIDE = (" ".join(generate_words(seed, 60)) for seed in range(3))
LINKS = "".join(
    f'<li><a href="/{word}">{word}</a></li>' for word in generate_words(3, 8)
)
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>Yes.</p><ul><li>one<li>two</ul><p>{SECOND}</p><p>End.</p>"
ARTICLE = f"Title\n{FIRST}\nYes.\none\ntwo\n{SECOND}\nEnd."

LAYOUTS = {
    "semantic": f"<header><p>{ASIDE}</p></header><nav>{LINKS}</nav><main><article>{BODY}"
    f'<footer>Share</footer></article><section id="comments"><article><p>{ASIDE * 3}</p></article>'
    f"</section></main><aside><p>{ASIDE}</p></aside><footer>{ASIDE}</footer>",
    "named": f'<div class="cookieNotice">{ASIDE}</div><div>{BODY}<div class="ad-slot">{ASIDE}</div>'
    f'<form><label>{ASIDE}</label></form></div><div class="comment-list"><p>{ASIDE}</p></div>',
    "unnamed": f"<div><ul>{LINKS}</ul></div><div><b>Sale</b> <i>now</i></div><div>{BODY}</div>"
    f"<div><ul>{LINKS}</ul></div><div>© 2025 Nobody</div>",
    "opaque": f'<div class="k1">{ASIDE}</div><div class="k2">{BODY}</div><div class="k3">'
    + f'<div class="k4"><b>Reader</b><p>{ASIDE}</p></div>' * 4,
    "sections": f"<h1>Title</h1><section><p>{FIRST}</p><p>Yes.</p><ul><li>one<li>two</ul></section>"
    f"<section><p>{SECOND}</p><p>End.</p></section><div>{ASIDE}</div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul></td><td>{BODY}</td></tr></table>",
    "wrapped": f'<form><div class="has-sidebar"><nav>{LINKS}</nav><div>{BODY}</div></div></form>',
    "teasers": f'<div>{BODY}</div><ul>{LINKS}</ul><article><a href="/x">More</a> here</article>',
    "long teasers": f"<div>{BODY}</div><ul>{LINKS}</ul>"
    + f'<article><h2><a href="/x">More</a></h2><p>{ASIDE}</p></article>' * 2,
    "misplaced main": f"<main><p>Welcome!</p></main><div>{BODY}</div>",
    "advert": f'<article>{BODY}<div><img><b>Shoes</b> at half price, <a href="/x">here</a></div>'
    '<div><img><p><a href="/x">Buy now</a></p></div></article>',
    "boxes": f'<article><div><h1><a href="/">Title</a></h1></div><div class="k1">{FIRST}</div>'
    f"<div>Yes.</div><table><tr><td>one<td>two</table><section><p>{SECOND}</p></section>"
    "<div><div><p><b>End.</b></p></div></div></article>",
    "hidden": f'<script>"</p>"</script><p hidden>{ASIDE}</p>{BODY}<p style="display: none">x</p>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_from_each_layout(layout):
    assert (
        html_to_main_text(
            f"<html><title>Site</title><body>{LAYOUTS[layout]}</body></html>"
        )
        == ARTICLE
    )


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("", ""),
        ("bare text", "bare text"),
        (f"<nav>{LINKS}</nav>", ""),
        ("<p> a\n\t&amp;lt; <b>b</b><i>c</i>&#33; &eacute;", "a &lt; bc! é"),
        ("<p>a<br>b<!-- c --><p>d", "a\nb\nd"),
        (
            '<p>See <a href="/x">this</a> <span class="ad">Buy!</span>page.</p>',
            "See this page.",
        ),
        ("</div></p><![odd[x]]><p>cut off <b>here", "cut off here"),
        (f"<p>a&#{'9' * 5000};&#000000000066;</p>", "a\N{REPLACEMENT CHARACTER}B"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<p>same</p>" * 5000, "\n".join(["same"] * 5000)),
    ],
    ids=lambda value: value[:16],
)
def test_handles_html_entities_whitespace_and_malformed_markup(source, text):
    assert html_to_main_text(source) == text


def test_prefers_single_paragraph_under_title_over_longer_comments():
    comments_html = f'<div class="k2">{f"<p>{ASIDE}</p>" * 3}</div>'
    page_html = f'<ul>{LINKS}</ul><div class="k1"><h1>Title</h1><p>{FIRST}</p></div><ul>{LINKS}</ul>'
    assert html_to_main_text(page_html + comments_html) == f"Title\n{FIRST}"


def test_extracts_article_despite_boilerplate_class_and_ignores_footer():
    article_html = (
        f'<div class="with-sidebar"><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p></div>'
    )
    page_template = f"<nav>{LINKS}</nav>{{}}<footer>© 2025 Nobody</footer>"
    assert (
        html_to_main_text(page_template.format(article_html))
        == f"{FIRST}\nYes.\n{SECOND}"
    )
    assert html_to_main_text(page_template.format("")) == ""


def test_parser_handles_fuzzed_markup():
    fragments = "<p> </p> <div> </div> <article> <nav> <script> <!-- <![ <a href=x> <h1> < & &#x ; word"
    rng = random.Random(0)
    for _ in range(1000):
        lines = html_to_main_text(
            " ".join(rng.choices(fragments.split(), k=12))
        ).splitlines()
        assert all(line and line == " ".join(line.split()) for line in lines)


def test_two_means_threshold_separates_clusters():
    assert two_means_threshold(np.array([9.0, 0.0, 1.0, 2.0, 11.0])) == 5.5


def test_null_html_yields_empty_text_and_length_counts_code_points(spark):
    pages_df = create_small_dataframe(spark, [(None,), ("<p>é👍</p>",)], "html string")
    assert collect_rows(extract_main_text(pages_df).drop("html")) == [
        ("", 0),
        ("é👍", 2),
    ]


def test_extracts_article_from_every_generated_page(spark, shop_dir):
    expected = []
    for page in read_table_rows(shop_dir, "pages"):
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = re.split("</?(?:p|h1|br)>", article_html.replace("<b>", ""))
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(jobs.page_texts(spark, shop_dir), expected)


def test_applies_longest_matching_rule_for_host_or_parent_domain(spark):
    expected = [
        (
            "HTTP://A.Example.NET/en/x?q=/de/#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", BLOCK),
        (
            "http://example.com/de/\nx",
            "example.com",
            "/de/\nx",
            "example.com/de/",
            BLOCK,
        ),
        ("http://example.com/de", "example.com", "/de", None, ALLOW),
        ("http://x.net?to=http://a.org/fr/", "x.net", "", None, ALLOW),
        ("http://É.org/fr/", "É.org", "/fr/", "org/fr/", ALLOW),
        ("http://planet/", "planet", "/", None, ALLOW),
        ("http://tie/", "tie", "/", "tie/", BLOCK),
        ("example.net/", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    rules = [*jobs.URL_RULES, UrlRule(ALLOW, "tie", "/"), UrlRule(BLOCK, "tie", "/")]
    pages_df = create_small_dataframe(
        spark, [row[:1] for row in expected], "url string"
    )
    assert_same_rows(judge_urls(pages_df, rules).drop("template", "purity"), expected)


@pytest.mark.usefixtures("as_if_large")
def test_url_templates_generalize_merge_and_block(spark):
    slugs = list(dict.fromkeys(generate_words(0, 60)))[:30]
    rows = [
        (f"tag/{slug}/page{n}", BLOCK if n % 3 else None)
        for n, slug in enumerate(slugs)
    ]
    rows += [(f"news/{n}.html", ALLOW if n else BLOCK) for n in range(60)]
    rows += [
        (f"{section}/{n}", BLOCK if n else None)
        for section in ("ads", "out")
        for n in range(3)
    ]
    rows += [("wiki/" + "deep/" * 5000, BLOCK if n < 4 else None) for n in range(50)]
    rows = [(f"http://big.test/{path}", label) for path, label in rows]
    rows += [("http://small.test/tag/x/page1", BLOCK)]
    pages_df = create_small_dataframe(spark, rows, "url string, known string")
    verdicts_df = judge_urls(pages_df, [], col("known"))
    assert_same_rows(
        verdicts_df.groupBy(
            "host", left("template", lit(14)), "verdict", "purity"
        ).count(),
        [
            ("big.test", "/tag/*/page<n>", BLOCK, 21 / 22, 30),
            ("big.test", "/news/<n>.html", ALLOW, 2 / 62, 60),
            ("big.test", "/ads/*", BLOCK, 5 / 6, 3),
            ("big.test", "/out/*", BLOCK, 5 / 6, 3),
            ("big.test", "/wiki/deep/dee", ALLOW, 5 / 6, 50),
            ("small.test", "/*/*/*", ALLOW, 2 / 3, 1),
        ],
    )


def test_url_templates_distinguish_path_branches_at_any_depth(spark):
    slugs = list(dict.fromkeys(generate_words(0, 400)))[:100]
    rows = []
    expected = []
    for host, path_prefix, n_blocked in (
        ("few", "a/b/c/d", 8),
        ("most", "x/" * 300 + "{0}/y", 80),
    ):
        for i, slug in enumerate(slugs):
            section = "casino" if i < n_blocked else "news"
            rows.append(
                (f"http://{host}.test/{path_prefix.format(slug)}/{section}/{slug}",)
            )
        expected.append((f"/{path_prefix.format('*')}/casino/*", BLOCK, n_blocked))
        expected.append((f"/{path_prefix.format('*')}/news/*", ALLOW, 100 - n_blocked))
    rows += [("http://few.test/a/b",), ("http://few.test/",)]
    expected += [("/a/b", ALLOW, 1), ("", ALLOW, 1)]
    verdicts_df = judge_urls(
        create_small_dataframe(spark, rows, "url string"), [], label_by_keywords()
    )
    assert_same_rows(verdicts_df.groupBy("template", "verdict").count(), expected)


def test_blocked_keywords_match_whole_words_only(spark):
    rows = [
        ("casino-x.test", "/"),
        ("a.test", "/Poker2"),
        ("alphabets.test", "/adulthood"),
    ]
    labels_df = create_small_dataframe(spark, rows, "host string, path string").select(
        label_by_keywords()
    )
    assert collect_rows(labels_df) == [(BLOCK,), (BLOCK,), (None,)]


def test_url_verdicts_cover_every_page_without_python_udfs(
    spark, large_shop_dir, capsys
):
    verdicts_df = jobs.url_verdicts(spark, large_shop_dir)
    verdicts_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    rows = verdicts_df.collect()
    pages = read_table_rows(large_shop_dir, "pages")
    assert sorted(row.page_id for row in rows) == sorted(
        page["page_id"] for page in pages
    )
    rule_verdicts = {(rule.host + rule.path, rule.verdict) for rule in jobs.URL_RULES}
    assert {(row.rule, row.verdict) for row in rows} == rule_verdicts | {
        (None, ALLOW),
        (None, BLOCK),
    }

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import COLLIDING_COLUMNS, prose
from tests.support import assert_rows_equal, table
from tracklake.llm import dom, html_extraction, queries
from tracklake.llm.html_extraction import extract_main_text
from tracklake.llm.wrappers import Slot, extract_site, match_trees


def article(number):
    return [
        prose((number, part), 5 if part == 0 else 40) for part in range(2 + number % 4)
    ]


def unmarked_page(number):
    """Build a synthetic page with no semantic markup to separate content from boilerplate."""
    title, *paragraphs = article(number)
    banner = "<div class=k9>Closed on Sunday</div>" if number % 2 else ""
    return (
        f"<body>{banner}<div><a href=/{number}>{prose(-number, 3)}</a></div>"
        "<div>The Example Gazette, printed since long ago</div>"
        f"<div><div>{prose((number, 'offer'), 6)}</div>"
        f"<div><h1>{title}</h1><div class=z1>Print this page</div>"
        f"{''.join(f'<p>{text}' for text in paragraphs)}<p>Thanks for reading.</div></div>"
        "<div>Somewhere Street 1</div>"
    )


def semantic_html_page(content):
    return (
        "<!DOCTYPE html><html><head><title>No</title><style>p{}</style>"
        '<script>var t = "</p>no";</script></head><body><div class="page has-sidebar">'
        "<header><h1>No</h1></header><nav><ul><li>no<li>no</ul></nav><!-- <p>no</p> -->"
        f'<div id="cookie-notice">no</div><main><article>{content}<div class="ad">no</div>'
        "<form><label>no</label><input></form><p hidden>no</p></article>"
        f'<section class="comments"><article><p>{"no " * 500}</article></section></main>'
        "<aside>no</aside><footer>no</footer></div></body></html>"
    )


def pages(spark, rows):
    extra_cols = (f"'extra' AS {name}" for name in [*COLLIDING_COLUMNS, "text"])
    return table(spark, "page_id bigint, url string, html string", rows).selectExpr(
        "*", *extra_cols
    )


def test_tree_matching_preserves_order_and_prefers_larger_subtree():
    subtree = Slot("div", children=[Slot("h1"), Slot("p")])
    template = Slot("body", children=[Slot("section"), Slot("div"), subtree])
    matched = match_trees(
        template, dom.parse("<div><h1></h1><p></div><section></section>")
    )
    assert [slot for _, slot in matched] == [template, subtree, *subtree.children]


def test_learns_template_without_semantic_markup():
    site = [unmarked_page(number) for number in range(12)]
    assert extract_site(site) == ["\n".join(article(number)) for number in range(12)]
    assert "Print this page" in extract_site(site[:1])[0]


def test_duplicate_pages_are_not_treated_as_boilerplate():
    assert (
        extract_site([semantic_html_page("<h1>A</h1><div class=lead>b</div>")] * 20)
        == ["A\nb"] * 20
    )


@pytest.mark.parametrize(
    "content, text",
    [
        (
            "<p> a\n\t b&nbsp;&amp;&#233;&#x1F3B5; &lt;p&gt; &amp;lt; </p>",
            "a b &é🎵 <p> &lt;",
        ),
        ("<P>un<B>closed<br><p>next <a href='/x>y'>link</a>", "unclosed\nnext link"),
        ("<h2>1</h2><p>2<ul><li>3<li>4</ul>5<h2>6</h2><p>7", "1\n2\n3\n4\n5\n6\n7"),
        ("<table><tr><td>a<td>b<tr><td>c</table></span></p>1 < 2", "a\nb\nc\n1 < 2"),
        ("<div>" * 5000 + "deep" + "</div>" * 5000, "deep"),
        ("", ""),
    ],
    ids=["references", "unclosed", "order", "table", "deep", "empty"],
)
def test_extracts_text_blocks_from_single_page(content, text):
    assert extract_site([semantic_html_page(content)]) == [text]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                [*"<>/=\"' &a", *"<p>|</p>|<div |</div>|<li>|<!--|<svg".split("|")]
            )
        ).map("".join),
        max_size=4,
    )
)
def test_malformed_markup_does_not_raise(site):
    assert len(extract_site(site)) == len(site)


def test_handles_edge_case_pages_and_host_split_across_cohorts(spark):
    paragraphs = [prose(number, 8) for number in range(20_000)]
    long_page = semantic_html_page(
        "".join(f"<div><p>{text}</div>" for text in paragraphs)
    )
    simple_page = semantic_html_page("<p>alone</p>")
    rows = [
        *(
            (
                n,
                f"https://Gazette.example:8/{n}",
                unmarked_page(n),
                "\n".join(article(n)),
            )
            for n in range(200)
        ),
        (300, "http://long.example/", long_page, "\n".join(paragraphs)),
        (301, "http://long.example/", None, ""),
        (302, "http://long.example/", "", ""),
        *[(303, "not a url", simple_page, "alone")] * 10,
        (None, None, simple_page, "alone"),
    ]
    extracted_df = extract_main_text(pages(spark, [row[:3] for row in rows]))
    assert_rows_equal(
        extracted_df, [(page_id, url, text) for page_id, url, _, text in rows]
    )
    assert extract_main_text(pages(spark, [])).collect() == []


def supplement_page(number):
    """Build a synthetic page in a second layout, with a boilerplate paragraph in the article."""
    title, *paragraphs = article(number)
    body = "".join(
        f"<p>{text}" for text in [*paragraphs, "Reprinted by kind permission."]
    )
    return f"<body><section><div><h1>{title}</h1>{body}</div></section>"


def assert_extracts_articles(spark, site):
    """Assert that each ``(article number, HTML)`` pair from one host yields only its article."""
    rows = [
        (n, f"https://gazette.example/{n}", page) for n, (_, page) in enumerate(site)
    ]
    actual = sorted(extract_main_text(pages(spark, rows)).collect())
    assert [row.page_id for row in actual] == list(range(len(site)))
    assert (
        sum(row.text != "\n".join(article(n)) for row, (n, _) in zip(actual, site)) == 0
    )


def test_learns_minority_layout_on_large_host(spark):
    layouts = [supplement_page, *[unmarked_page] * 9]
    assert_extracts_articles(spark, [(n, layouts[n % 10](n)) for n in range(2000)])


def test_oversized_pages_share_template_across_cohorts(spark):
    padding = f"<!--{' ' * (html_extraction.COHORT_CHARS // 2)}-->"
    rows = [
        (n, "https://gazette.example/", supplement_page(n) + padding) for n in range(8)
    ]
    long_pages_df = spark.createDataFrame(
        rows, "page_id bigint, url string, html string"
    )
    actual = sorted(extract_main_text(long_pages_df).collect())
    assert [row.text for row in actual] == ["\n".join(article(n)) for n in range(8)]


def test_duplicate_pages_across_cohorts_are_counted_once(spark):
    assert_extracts_articles(
        spark, [(n, supplement_page(n)) for n in [*range(10), *[0] * 2000]]
    )


def test_query_extracts_sample_articles(spark, data_dir, corpus):
    expected = []
    for page_id, url, page in corpus.execute(
        "SELECT page_id, url, html FROM pages"
    ).fetchall():
        article_html = (
            page.partition("<article>")[2].partition("</article>")[0] if page else ""
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article_html)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(queries.html_extraction(spark, data_dir), expected)

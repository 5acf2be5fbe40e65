"""Tests for HTML main text extraction. The sites and pages defined here are synthetic."""

import html
import json
import re

import pytest

from innledger.llm import queries
from innledger.llm.html_extraction import (
    BROADCAST_BYTES,
    infer_templates,
    extract_main_text,
)
from innledger.llm.markup import parse
from innledger.llm.slots import TokenRole, fit_template, main_text
from tests.llm.support import generate_text, table
from tests.support import tuples

PAGES_SCHEMA = "page_id long, url string, html string"


def make_article(page_id):
    return [
        f"Title {page_id}",
        *(generate_text(page_id * 10 + n, 25) for n in range(1 + page_id % 4)),
    ]


def make_unlabelled_page(page_id):
    """Build a page with no semantic tags or class names to distinguish content from boilerplate."""
    title, *paragraphs = make_article(page_id)
    offer = "<div class='z'><h3>Offer</h3><p>Two for one</p></div>" * (page_id % 2)
    return f"""<div class="a">{generate_text(1000, 200)}</div>
        <div class="b"><div class="c"><h1>{title}</h1>{offer}<p>{"<p>".join(paragraphs)}
        <p>Tell your friends</div><div class="d">{generate_text(2000 + page_id, 6)}</div></div>
        <div class="e">Made by the example company</div>"""


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES, 0])
def test_template_extracts_articles_from_unlabelled_markup(spark, broadcast_bytes):
    rows = [
        (n, f"https://Site.example/{n}", make_unlabelled_page(n)) for n in range(12)
    ]
    result = extract_main_text(
        table(spark, PAGES_SCHEMA, rows), broadcast_bytes=broadcast_bytes
    )
    assert tuples(result, "page_id", "text") == [
        (n, "\n".join(make_article(n))) for n in range(12)
    ]
    assert "Tell your friends" in main_text(
        parse(make_unlabelled_page(3).split("\n", 1)[1]), {}
    )


def test_excludes_authored_comments_after_article_regardless_of_length(spark):
    layouts = [
        "<div class=a><h1>{title}</h1>{story}</div><div class=b><h3>Your say</h3>{comments}</div>",
        "<div class=a><h1>{title}</h1>{story}<div class=b><h3>Your say</h3>{comments}</div></div>",
        "<div class=a><h1>{title}</h1></div><div class=b>{story}</div><div class=c>{comments}</div>",
        "<h1>Site</h1><div><h2>{title}</h2><div class=a>{story}</div></div><ol>{comments}</ol>",
        "<article><h1>{title}</h1>{story}<div class=a>{comments}</div></article>",
    ]

    def render_page(layout, page_id):
        title, *paragraphs = make_article(page_id)
        comment_texts = (
            generate_text(3000 + page_id * 10 + n, 80) for n in range(page_id % 5)
        )
        comments = "".join(
            f"<div class=r><b>{text[:20]}</b><p>{text}</p></div>"
            for text in comment_texts
        )
        story = "".join(f"<p>{text}</p>" for text in paragraphs)
        return layout.format(title=title, story=story, comments=comments)

    rows = [
        (n, f"https://site{n // 20}.example", render_page(layouts[n // 20], n))
        for n in range(100)
    ]
    result = extract_main_text(table(spark, PAGES_SCHEMA, rows))
    assert tuples(result, "page_id", "text") == [
        (n, "\n".join(make_article(n))) for n in range(100)
    ]


def test_article_sections_lists_and_figures_are_not_treated_as_comments(spark):
    record_layouts = [
        ("<div class=r><h3>{}</h3><p>{}</p></div>", []),
        ("<ul><li>{}<ul><li>{}</ul></ul>", []),
        ("<div class=r><b>{}</b><p>{}</p></div>", [5000]),
    ]
    rows, expected = [], []
    for page_id in range(60):
        (title, *intro), (record_layout, seeds) = (
            make_article(page_id),
            record_layouts[page_id // 20],
        )
        outro = [generate_text(seed + page_id, 25) for seed in seeds]
        parts = [
            (f"Part {page_id}.{n}", generate_text(9000 + page_id * 5 + n, 9))
            for n in range(page_id % 5)
        ]
        records_html = "".join(record_layout.format(*part) for part in parts)
        intro_html, outro_html = (
            "".join(f"<p>{text}</p>" for text in section) for section in (intro, outro)
        )
        page = f"<div><h1>{title}</h1>{intro_html}{records_html}{outro_html}</div>"
        rows.append((page_id, f"https://site{page_id // 20}.example", page))
        blocks = [title, *intro, *(text for part in parts for text in part), *outro]
        expected.append((page_id, "\n".join(blocks)))
    assert (
        tuples(extract_main_text(table(spark, PAGES_SCHEMA, rows)), "page_id", "text")
        == expected
    )


def test_tokens_with_equal_occurrence_vectors_form_an_equivalence_class(spark):
    rows = [
        (n, f"https://site.example/{n}", make_unlabelled_page(n)) for n in range(12)
    ]
    ((host, template),) = tuples(infer_templates(table(spark, PAGES_SCHEMA, rows)))
    paragraph_size, offer_size, layout_size = sorted(map(len, json.loads(template)))
    assert (host, paragraph_size, offer_size, layout_size) == ("site.example", 1, 5, 10)


@pytest.mark.parametrize(
    "tags, valid",
    [
        ("h1 h3 h4 h3 h4 h2", "h1 h3 h4 h3 h4 h2"),
        ("h1 h3 h2 h4", "h1 h2"),
        ("h2 h3 h4 h1", "h3 h4"),
    ],
)
def test_template_matches_only_ordered_and_nested_classes(tags, valid):
    nodes = parse("".join(f"<{tag}></{tag}>" for tag in tags.split()))
    positions = {"h1": (0, 0), "h2": (0, 1), "h3": (1, 0), "h4": (1, 1)}
    roles = {
        node.token: TokenRole(*positions[node.tag], 2, 1, 1, 0) for node in nodes[1:]
    }
    assert [nodes[index].tag for index in fit_template(nodes, roles)] == valid.split()


@pytest.mark.parametrize(
    "page, text",
    [
        ("just  text &amp;lt; 1 < 2", "just text &lt; 1 < 2"),
        (
            "<p title='a>b'>x<b>y</b>\n z<br>w<!-- <p>no --><p>&#233;&eacute;",
            "xy z\nw\néé",
        ),
        (
            "<title>t</title><script>a='</p>'</script><style>p{}</style><p>x<script>y",
            "x",
        ),
        (
            "<form><div class='with-sidebar'><h1>A</h1><p>b<button>Go</button></div></form>",
            "A\nb",
        ),
        (
            "<h1>A</h1><div><p>long enough text</div><div class=x>ad</div>",
            "A\nlong enough text",
        ),
        (
            "<div><section><p>the first</section><section><p>two</section>",
            "the first\ntwo",
        ),
        (
            """<header><h1>Site</h1></header><div id="cookieNotice">Accept</div><article>
            <header><h1>A</h1></header><p>b <a href=x>c</a><aside>d</aside><ul><li>e<li>f</ul>
            <div class="ad-slot">g</div><table><tr><td>h<td>i</table><p hidden>j</p><form>k</form>
            <ul><li><a href=1>l</a><li><a href=2>m</a></ul><article>n</article></article>
            <section class="comments"><p>a comment that is far longer than the article</section>""",
            "A\nb c\ne\nf\nh\ni",
        ),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=[
        "plain",
        "blocks",
        "raw",
        "wrapper",
        "headline",
        "sections",
        "furniture",
        "deep",
    ],
)
def test_extracts_main_text_without_template(page, text):
    assert main_text(parse(page), {}) == text


def test_handles_edge_case_rows_and_hosts_with_duplicate_pages(spark):
    long_text = generate_text(1, 100_000)
    cases = [
        (None, None, ""),
        ("no url", "", ""),
        ("http://a.example", f"<p>{long_text}", long_text),
    ]
    cases += [
        ("http://b.example", "<article><h1>Same</h1><p>text</article>", "Same\ntext")
    ] * 4
    cases += [("http://c.example", "<div><h1>Same</h1><p>text</div>", "Same\ntext")] * 4
    pages = table(spark, PAGES_SCHEMA, [(None, url, page) for url, page, _ in cases])
    pages = pages.selectExpr("*", "1 AS host", "2 AS template", "3 AS text")
    actual = tuples(extract_main_text(pages), "url", "text")
    assert sorted(actual, key=str) == sorted(
        [(url, text) for url, _, text in cases], key=str
    )
    assert extract_main_text(table(spark, PAGES_SCHEMA, [])).count() == 0


def test_extracts_articles_from_sample_pages(spark, sample_folder):
    expected = []
    pages = queries.read_table(spark, sample_folder, "pages")
    for page_id, page in tuples(pages, "page_id", "html"):
        blocks = re.split("<[^>]*>", re.search("(?s)<article>.*</article>", page)[0])
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page_id, text, len(text)))
    result = queries.page_texts(spark, sample_folder)
    assert tuples(result, "page_id", "text", "n_chars") == expected


def test_decodes_numeric_character_references_of_any_length():
    page = f"<p>&#{'0' * 5000}65; &#{'1' * 5000}; &#{'0' * 5000}; &#0000128512;"
    assert main_text(parse(page), {}) == "A \ufffd \ufffd 😀"

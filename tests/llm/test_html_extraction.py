"""Test that article text is extracted exactly from synthetic, templated sites."""

import random
from html import escape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import collect_by_id, random_text, table
from tickloom.llm.html_extraction import extract_main_text
from tickloom.llm.page_outline import Outline

# This markup has no semantic hints, so boilerplate is detectable only by repetition across pages.
PLAIN_TEMPLATE = (
    "<div>Welcome to the site that has everything</div>"
    "<div>{article}<div>Share this story with your friends</div></div>"
    "<div><p>{blurb}</p><p>We store data about you.</p><div>{number}</div></div>"
    "<div><h3>What readers say</h3><div>{other}</div></div>"
)
SEMANTIC_TEMPLATE = """<html><head><title>{other}</title><style>p {{ margin: 0 }}</style></head>
<body class="has-sidebar"><header><h1>Site name</h1></header><nav><a href="/">{other}</a></nav>
<div id="cookieNotice">{other}</div><main><article>{article}<div class="ad-slot">{other}</div>
<script>write("</article>")</script><form><label>{other}</label></form>
<section id="comments"><article><p>{other} {other}</p></article></section></article>
<div>{other}</div></main><aside>{other}</aside><footer>{other}</footer></body></html>"""
CSS_CLASS_TEMPLATE = """<form><div class="page sidebar-layout"><ul><li><a href="#">{other}</a></ul>
<div class="post">{article}</div><div class="comment"><p>{other}</div></div></form>"""


def extract_texts(spark, pages):
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    result_df = extract_main_text(
        table(spark, rows, "page_id long, url string, html string")
    )
    rows_by_id = collect_by_id(result_df, "page_id")
    assert len(rows_by_id) == len(pages)
    return [rows_by_id[page_id].text for page_id in range(len(pages))]


def make_site(template: str, host: str, num_pages: int):
    rng = random.Random(host)
    blurb = random_text(random.Random(0), 300)
    pages, texts = [], []
    for page_id in range(num_pages):
        blocks = [random_text(rng, 5)] + [
            random_text(rng, 40) for _ in range(rng.randint(2, 5))
        ]
        blocks.insert(2, "A line that every article repeats & must keep.")
        article = f"<h1>{blocks[0]}</h1>" + "".join(
            f"<p>{escape(x)}</p>" for x in blocks[1:]
        )
        html = template.format(
            article=article, blurb=blurb, other=random_text(rng, 9), number=page_id
        )
        pages.append((f"https://{host}/{page_id}", html))
        texts.append("\n".join(blocks))
    return pages, texts


def test_extracts_exact_article_text(spark):
    sites = [
        make_site(PLAIN_TEMPLATE, "bare.test", 12),
        make_site(PLAIN_TEMPLATE, "large.test", 150),
    ]
    for num_pages in (1, 2, 20):
        sites += [
            make_site(SEMANTIC_TEMPLATE, f"d{num_pages}.test", num_pages),
            make_site(CSS_CLASS_TEMPLATE, f"c{num_pages}.test", num_pages),
        ]
    pages, texts = ([item for site in sites for item in site[i]] for i in (0, 1))
    assert extract_texts(spark, pages + [pages[0]] * 100) == texts + [texts[0]] * 100


def test_learns_template_per_host_with_shuffle_join(spark, monkeypatch):
    monkeypatch.setattr("tickloom.llm.frames.SMALL_SIDE_BYTES", 0)
    pages, texts = make_site(PLAIN_TEMPLATE, "known.test", 8)
    actual = extract_texts(spark, [*pages, ("https://unknown.test/", pages[0][1])])
    assert actual[:-1] == texts
    assert actual[-1].startswith("Welcome") and texts[0] in actual[-1]


def test_keeps_article_shared_by_near_duplicate_pages(spark):
    body = random_text(random.Random(1), 80)
    pages = [
        ("http://a", f"<article><p>{body}</p></article><div>{n}</div>")
        for n in range(40)
    ]
    assert extract_texts(spark, pages) == [body] * 40


def test_handles_edge_case_pages_empty_tables_and_column_name_collisions(spark):
    long_text = random_text(random.Random(2), 400_000)
    cases = {
        None: "",
        "": "",
        "plain  text": "plain text",
        "<nav>menu</nav><footer>end</footer>": "",
        f"<p>{long_text}": long_text,
        "<div>" * 3000 + "deep": "deep",
    }
    pages = [(f"http://h{i}.test", html) for i, html in enumerate(cases)]
    assert extract_texts(spark, [*pages, (None, "<p>no host")]) == [
        *cases.values(),
        "no host",
    ]
    pages = table(
        spark, [(None, "<p>a", 1, 2)], "url string, html string, text int, layout int"
    )
    assert extract_main_text(pages).collect() == [(None, "<p>a", "a", 2)]
    assert extract_main_text(pages.limit(0)).collect() == []


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>a <b>b</b>c\n d<p><i>e<br>f<p>g</b>", ["a bc d", "e", "f", "g"]),
        ("<P>&lt;p&gt; &amp;amp; &#233;&nbsp;&copy</P>", ["<p> &amp; é ©"]),
        ("<p title='a > b'>1 < 2<!-- <p>no --></p>", ["1 < 2"]),
        ("<ul><li>a<li>b<ul><li>c</ul></ul>d", ["a", "b", "c", "d"]),
        ("<table><tr><td>a<td>b<tr><td>c</table>", ["a", "b", "c"]),
        ("<p>a<span hidden>x</span><button>x</button>b<svg/>c", ["abc"]),
        ("<p>a<script>x('</p>')</SCRIPT>b<style>x", ["ab"]),
        ("<p>a<a href='", ["a"]),
        pytest.param(
            f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\ufffd"], id="long references"
        ),
    ],
)
def test_parses_markup_into_blocks(html, blocks):
    assert [text for _, text, _ in Outline("", html).blocks] == blocks


MARKUP_FRAGMENTS = (
    "<p> </p> <li> <td> <h1> <a> </a> <div> </div> < > = ' x &#0;".split()
)


@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)))
@settings(deadline=None)
def test_parent_nodes_precede_children_for_any_markup(fragments):
    nodes = Outline("", "".join(fragments)).nodes
    assert all(node.parent < i for i, node in enumerate(nodes))

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabwright.llm import jobs
from tabwright.llm.html_extraction import extract_main_text, rank_host_paths
from tabwright.llm.kernels.html import Page
from tests.llm.corpus import (
    collect_sorted_by_id,
    prose,
    read_pandas_table,
    with_conflicting_columns,
)

# All pages below are synthetic test data.
MENU = '<ul><li><a href="/">Home</a><li><a href="/a">About us</a><li><a href="/c">Contact</a></ul>'
ONE, TWO, NOISE = (prose(np.random.default_rng(seed), 36) for seed in range(3))
BODY = f"<p>{ONE}</p><h2>Part two</h2><p>{TWO}"
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><nav>{MENU}</nav></header><main><article><h1>Title</h1>{BODY}</article>"
    f"<section id='comments'><article><p>{NOISE * 5}</article></section></main><aside>{NOISE}</aside><footer>{NOISE}",
    "named divs": f"<div class='top-menu'>{MENU}</div><div class='content has-sidebar'><div class='post post-17'>"
    f"<h1>Title</h1><div class='entryContent'>{BODY}</div></div><div class='sidebar'><p>{NOISE * 3}</div></div>",
    "unnamed divs": f"<div>{MENU}</div><div><div><h1>Title</h1>{BODY}</div><div><p>{NOISE}</div></div><div>Legal</div>",
    "generated names": f"<div class='q1'>{MENU}</div><div class='c4ad1f'><h1>Title</h1>{BODY}<div class='q2'><h3>More"
    f"</h3>{MENU}</div></div><div class='q3'>{f'<div class=q4><p>{NOISE}</div>' * 3}</div><div class='q5'>{NOISE}",
    "clutter as wrapper": f"<body class='comments-open'><div class='page ads-on'><main><h1>Title</h1>{BODY}</main>",
    "table": f"<table><tr><td>{MENU}<td><h1>Title</h1>{ONE}<br><br><h2>Part two</h2>{TWO}<tr><td>Legal</table>",
    "wrapping form": f"<form><div class='menu'>{MENU}</div><div id='story'><h1>Title</h1>{BODY}</div></form>",
    "clutter inside": f"<article><header><h1>Title</h1><p>By someone</p></header><section><p>{ONE}<span class='ad'>Buy"
    f"</span></p><div class='share-bar'>Share</div>{MENU}<form><label>Mail</label>Sign up</form></section><section>"
    f"<h2 id='related-work'>Part two</h2><p hidden>{NOISE}</p><p>{TWO}<button>More</button></section></article>",
    "split article": f"<h1>Title</h1><div class='story-part'><p>{ONE}</div><div class='x1'>{NOISE[:40]}</div>"
    f"<div class='story-part'><h2>Part two</h2><p>{TWO}</div><div class='cookie-notice'><p>{NOISE * 3}</div>",
}


def own_text(html: str) -> str:
    page = Page(html)
    path = page.best_path()
    return page.text_at(path) if path else ""


def pages(spark, rows):
    return spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)],
        "doc_id bigint, url string, html string",
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    html = f"<!DOCTYPE html><html><head><title>Tab</title><style>p{{}}</style></head><body>{LAYOUTS[layout]}"
    assert own_text(html) == f"Title\n{ONE}\nPart two\n{TWO}"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<P>a &amp;lt; &#233;&#x41;&nbsp;\n\t b<I>c</I> </P>", "a &lt; éA bc"),
        (
            "<p title='a>b' id=x>1 < 2<!-- <p>no --><script>s='</p><p>no'</script> ok",
            "1 < 2 ok",
        ),
        (
            "<article><p><b>a<br><p>b</i></div></p></p><ul><li>c<li>d</ul>e</article>",
            "a\nb\nc\nd\ne",
        ),
        (
            "<article><p>See <a href=x>this link</a>.<p><a href=y>Source</a></article>",
            "See this link.\nSource",
        ),
        (
            "<p>icon<svg class='i'/> and <svg><title>t</title><text>no</text></svg>text",
            "icon and text",
        ),
        ("\ufeffplain text", "plain text"),
        ("<p>cut <a href='never closed", "cut"),
        (f"<nav>{MENU}</nav><footer><div>Only furniture</div></footer>", ""),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=range(9),
)
def test_handles_markup_edge_cases(html, text):
    assert own_text(html) == text


@settings(deadline=None, max_examples=500, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p>|</p>|<div>|</div>|<a href=x>|</a>|<li>|<td>|<tr>|<h1>|</h1>|<header>|<article>|</article>|<form>|"
            "<span class=ad>|</span>|<div class=header>|<!--|-->|<script>|</script>|<br>|<|>|'|=|&|word | ".split(
                "|"
            )
        ),
        max_size=25,
    )
)
def test_malformed_html_yields_normalised_lines(parts):
    text = own_text("".join(parts))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


@pytest.mark.usefixtures("at_any_size")
def test_host_consensus_overrides_incorrect_page_level_path(spark):
    rng = np.random.default_rng(3)
    articles = [prose(rng, 48) for _ in range(4)] + ["A short note."] * 300

    def make_page(item_id: int, article: str) -> str:
        return f"<div class='k1 item-{item_id}'><p>{article}</p></div><div class='k2'><p>{NOISE}</p></div>"

    rows = [
        (f"https://One.example.org/{n}", make_page(n, article))
        for n, article in enumerate(articles)
    ]
    rows += [
        ("https://two.example.org/", make_page(0, "A short note.")),
        ("https://one.example.org/x", "<p>Other layout"),
    ]
    assert rank_host_paths(pages(spark, rows)).collect() == [
        ("one.example.org", ["body div.item-0.k1"])
    ]
    actual = collect_sorted_by_id(extract_main_text(pages(spark, rows)))
    assert [row.text for row in actual] == [*articles, NOISE, "Other layout"]
    assert [row.by_consensus for row in actual] == [True] * len(articles) + [False] * 2


def test_handles_nulls_long_pages_duplicate_rows_and_conflicting_columns(spark):
    long_page = "<article>" + "<p>A line." * 100_000
    rows = [
        (None, "<p>No address"),
        ("x://a", None),
        ("x://a", ""),
        (None, None),
        ("x://a", long_page),
    ]
    rows = with_conflicting_columns(
        pages(spark, rows), "text host paths page address fields"
    )
    actual = collect_sorted_by_id(extract_main_text(rows.union(rows)))
    assert [row.text for row in actual[::2]] == [
        "No address",
        "",
        "",
        "",
        "\n".join(["A line."] * 100_000),
    ]
    assert actual[::2] == actual[1::2] and {
        (row.host, row.paths, row.page) for row in actual
    } == {("theirs",) * 3}
    assert extract_main_text(rows.limit(0)).collect() == []


def test_job_removes_boilerplate_around_articles(spark, small_tables):
    htmls = read_pandas_table(small_tables, "pages").html
    for row, html in zip(
        collect_sorted_by_id(jobs.extract_pages(spark, small_tables), "page_id"),
        htmls,
        strict=True,
    ):
        assert (
            row.text
            == own_text(html[html.index("<article>") : html.index("</article>")])
            != ""
        )
        assert row.n_chars == len(row.text)

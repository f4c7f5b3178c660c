import re
import time
from html import unescape

import pytest

from reelsift.llm import queries
from reelsift.llm.html.main_text import (
    TextDensitySettings,
    find_dense_regions,
    extract_page_main_text,
)
from tests.llm.support import (
    PAGES_SCHEMA,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, frame

FIRST = generate_text(1, 40)
SECOND = generate_text(2, 30)
ASIDE = generate_text(3, 60)
NAV_LINKS_HTML = " | ".join(f'<a href="/{i}">Section number {i}</a>' for i in range(9))


def test_dense_regions_span_from_density_rise_to_drop():
    regions = [9], [90], [20, 600, 0, 5], [30], [50, 50], [200], [100]
    weights = [weight for region in regions for weight in (*region, 0, 0, 0)]
    dense_regions = [
        weights[span] for span in find_dense_regions(weights, TextDensitySettings())
    ]
    assert dense_regions == [[20, 600, 0, 5], [50, 50], [200]]


def test_most_sample_pages_extract_identically_without_semantic_markup():
    pages = [row["html"] for row in read_table_rows("pages", "sf0.01")]
    plain_pages = (
        re.sub("<(/?)(article|nav|footer|div)[^>]*>", r"<\1div>", page)
        for page in pages
    )
    assert sum(
        extract_page_main_text(page) == extract_page_main_text(plain)
        for page, plain in zip(pages, plain_pages)
    ) >= 0.9 * len(pages)


def test_falls_back_to_text_density_without_semantic_markup():
    page = f"""<div><div>Some Site</div><div>{NAV_LINKS_HTML}</div></div>
        <div><div><h1>Title</h1><p>{FIRST}</p><ul><li>Short<li>list</ul>
        <div>{SECOND}</div><div>The end.</div></div></div>
        <div><div>{NAV_LINKS_HTML}</div><div>All rights reserved.</div></div>"""
    assert extract_page_main_text(page).split("\n\n") == [
        "Title",
        FIRST,
        "Short",
        "list",
        SECOND,
        "The end.",
    ]


@pytest.mark.parametrize("wrapper", ["article", "main", "div"])
def test_removes_boilerplate_regardless_of_length(wrapper):
    page = f"""<body class="has-sidebar"><header>{ASIDE}</header><div id="cookieNotice">{ASIDE}</div><nav>{NAV_LINKS_HTML}</nav>
        <{wrapper} class="post tag-social"><h1 id="related-work">Title</h1>
        <p>{FIRST}<p class="ad">{ASIDE}<p>{SECOND}</p><div class="advert">{ASIDE}</div><p>Fin.</p>
        <form><label>{ASIDE}</label></form><p hidden>{ASIDE}</p></{wrapper}>
        <section id="comments"><article><p>{ASIDE}</p></article></section><aside>{ASIDE}</aside><footer>{ASIDE}"""
    assert extract_page_main_text(page).split("\n\n") == [
        "Title",
        FIRST,
        SECOND,
        "Fin.",
    ]


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p> a \n\t b&nbsp;&amp;amp; &lt;p&gt; &#x1F600;&#233 </p>",
            "a b &amp; <p> 😀é",
        ),
        (
            "<P>in<b>line</b> <a href='>'>link</a> and<br>break<br> <br>next",
            "inline link and break\n\nnext",
        ),
        (
            '<title>no</title><script>s="</p><p>no"</SCRIPT ><style>no</style><!-- <p>no -->1 < 2',
            "1 < 2",
        ),
        (
            "<form><div>no</div><article><header><h1>Title</h1></header>Word</article></form>",
            "Title\n\nWord",
        ),
        (f"<div>{ASIDE}</div><article>Word</article>", "Word"),
        ("<article>kept</i></div><p>too<script>never ended", "kept\n\ntoo"),
        (f"<nav>{ASIDE}</nav><div>{NAV_LINKS_HTML}</div>", ""),
        ("&#" + "9" * 5000 + ";", "\N{REPLACEMENT CHARACTER}"),
    ],
    ids=lambda value: value[:12],
)
def test_markup_is_stripped_leniently(page, text):
    assert extract_page_main_text(page) == text


@pytest.mark.parametrize(
    "fragment", ["<div>", "<b></p>", "<a x='", "<!--", "<", "<script", "<p a= ", "&#1"]
)
def test_pathological_markup_parses_in_linear_time(fragment):
    start = time.process_time()
    extract_page_main_text(fragment * 50_000)
    assert time.process_time() - start < 10


def test_page_texts_returns_full_article_text(spark, tmp_path):
    def extract_article(html: str | None) -> str:
        inner_html = (html or "").partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(unescape(re.sub("<.*?>", "", block)).split())
            for block in inner_html.split("<p>")
        )
        return "\n\n".join(filter(None, blocks))

    pages = [
        (row["page_id"], row["url"], row["html"]) for row in read_table_rows("pages")
    ]
    pages += [
        pages[0],
        (900, None, None),
        (None, "u", ""),
        (901, "u", "<article>" + f"<p>😀 {FIRST}" * 9000),
    ]
    pages_df = with_conflicting_columns(frame(spark, PAGES_SCHEMA, *pages))
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    expected = [
        (page_id, url, extract_article(html), len(extract_article(html)))
        for page_id, url, html in pages
    ]
    assert_same_rows(queries.page_texts(spark, str(tmp_path)).collect(), expected)

    pages_df.limit(0).write.parquet(f"{tmp_path}/empty/pages.parquet")
    assert queries.page_texts(spark, f"{tmp_path}/empty").isEmpty()

"""Round-trip tests for main-text extraction. The pages built here are synthetic."""

import re
from html import unescape

import pytest

from shelfline.llm import queries
from shelfline.llm.extraction import extract_main_text
from shelfline.llm.page_blocks import page_layout
from tests.llm.corpus import LONG_TEXT, prose, table, add_conflicting_columns
from tests.support import assert_rows_equal, get_data_dir, read_table_rows


def extract_texts(spark, pages: list[tuple[str | None, str | None]]) -> list[str]:
    pages_df = table(spark, "pages", [(n, *page) for n, page in enumerate(pages)])
    return [
        row.text for row in extract_main_text(pages_df).orderBy("page_id").collect()
    ]


def test_extracts_article_blocks_from_sample_pages(spark):
    data_dir = get_data_dir("sf0.1")
    expected = []
    for page in read_table_rows(data_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(unescape(part).split()) for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(
        queries.main_texts(spark, data_dir).drop("n_blocks", "n_template_blocks"),
        expected,
    )


def test_learns_per_host_template_without_semantic_markup(spark, nothing_is_small):
    header, footer = (
        f"<div><div>{prose(seed, 30)}</div><p>Since 1999</p></div>" for seed in "ab"
    )
    articles = [f"{prose(n, 20)}\n{prose(-n, 9)}" for n in range(1, 9)]
    bodies = [
        "<div><p>" + article.replace("\n", "<p>") + "</div>" for article in articles
    ]
    pages = [
        (f"https://Site.example/{n}", header + body + footer)
        for n, body in enumerate(bodies)
    ]
    offsite_pages = [
        ("https://other.example/", header),
        *[(None, header + body) for body in bodies[:4]],
    ]
    texts = extract_texts(spark, pages + offsite_pages)
    assert texts[:8] == articles
    assert all(text.startswith(f"{prose('a', 30)}\nSince 1999") for text in texts[8:])


def test_removes_rotating_banners_and_keeps_equally_frequent_paragraph(spark):
    articles = [
        f"{prose(n, 20)}\n{prose((n,), 9) if n % 5 else 'A proverb'}" for n in range(40)
    ]
    pages = [
        f"<div class=x1><p>{prose(('banner', n % 5), 9)}</div><div class=y><p>{article}</div>"
        for n, article in enumerate(articles)
    ]
    page_rows = [("http://site.example/", html.replace("\n", "<p>")) for html in pages]
    assert extract_texts(spark, page_rows) == articles


def test_removes_sitewide_notice_and_keeps_duplicates_and_quotes(spark):
    articles = [
        f"{prose(n, 20)}\nA much quoted line" if n % 2 else prose(n, 20)
        for n in range(10)
    ]
    articles += articles[:1] * 60
    pages = [
        "<article><p>" + text.replace("\n", "<p>") + "<p>Tell a friend"
        for text in articles
    ]
    assert (
        extract_texts(spark, [("http://site.example?a", html) for html in pages])
        == articles
    )


def test_removes_banner_limited_to_small_section_of_large_host(spark, nothing_is_small):
    articles = [prose(n, 20) for n in range(400)]
    banner = f"<div class=x1><p>{prose('banner', 30)}</div>"
    pages = [
        banner * (n < 6) + f"<div class=y><p>{text}</div>"
        for n, text in enumerate(articles)
    ]
    assert (
        extract_texts(spark, [("http://site.example/", html) for html in pages])
        == articles
    )


def test_removes_frequent_notice_and_keeps_quotes_and_near_duplicates(spark):
    articles = [prose(n, 20) for n in range(100)]
    notice = "<div class=x1>Tell a friend</div>"
    pages = [
        f"<article><p>{text}</p>" + notice * (n < 79) for n, text in enumerate(articles)
    ]
    for n in range(6):
        pages[n] += "<blockquote>A proverb</blockquote>"
        articles[n] += "\nA proverb"
        pages.append(
            f"<aside>{n}</aside><article class=special><p>{prose('copied', 20)}"
        )
        articles.append(prose("copied", 20))
    assert (
        extract_texts(spark, [("http://site.example/", html) for html in pages])
        == articles
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p> a &amp;\n\t<b>b</b>c&#33;&nbsp;</p><p></p>d<BR>e <i",
            ["a & bc!", "d", "e"],
        ),
        (
            "<title>t</title><style>p{}</style><script>'</p>'</script><!-- <p>c -->a",
            ["a"],
        ),
        (
            "<header><h1>Site</h1></header><nav>n</nav><p>a<aside>s</aside><form>f</form>",
            ["a"],
        ),
        (
            "<p class='ad'>buy<p>a<span hidden>b</span><button>c</button><div id=comments>d",
            ["a"],
        ),
        ("<ul><li><a href=x>Home</a> |<li>read <a href=y>this</a></ul>", ["read this"]),
        (
            "x<article><header><h1>T</h1></header><p><a>a</a><footer>f</footer></article>",
            [*"Ta"],
        ),
        (
            "<form><div class=has-sidebar><h1>Title</h1><p>body</div></form>end",
            ["Title", "body"],
        ),
        (
            "<main><h1>T</h1><p>the long text<article>tip</article>",
            ["T", "the long text", "tip"],
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table><h2 id=related-work>d</h2>", [*"abcd"]),
        (
            "<div id=k1><h1>T</h1><p>body</div><div>" + "<div><p>hi</div>" * 5,
            ["T", "body"],
        ),
        ("<div><h1>T</h1><p>a</div><div>b</div><div>c</div><div>d</div>", [*"Tabcd"]),
        pytest.param("<div>" * 5_000 + "deep</b></p>", ["deep"], id="deep"),
    ],
)
def test_page_layout_excludes_boilerplate_markup(html, blocks):
    assert [block for block in page_layout(html)[0] if block] == blocks


def test_returns_one_row_per_edge_case_page(spark):
    pages = [
        (1, None, None),
        (None, "no host", ""),
        (2, "http://a/", f"<p>{LONG_TEXT}"),
    ]
    pages += [(3, "http://a/", "plain \U0001f600")] * 2
    result_df = extract_main_text(add_conflicting_columns(table(spark, "pages", pages)))
    texts = ["", "", LONG_TEXT, "plain \U0001f600", "plain \U0001f600"]
    expected = [(*page[:2], text, len(text)) for page, text in zip(pages, texts)]
    assert_rows_equal(result_df.select("page_id", "url", "text", "n_chars"), expected)


def test_empty_input_returns_no_rows(spark):
    assert extract_texts(spark, []) == []

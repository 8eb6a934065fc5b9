"""Tests for main text extraction from synthetic pages, including deliberately malformed HTML."""

import pytest
from pyspark.sql.functions import lit

from filingtime.llm.html_blocks import Page
from filingtime.llm.site_templates import extract_main_text
from filingtime.sources.tables import create_small_table
from tests.building import collect_sorted_rows
from tests.llm.building import sort_rows, generate_text


def extracted(spark, rows: list[tuple]) -> list[tuple]:
    pages_df = create_small_table(spark, rows, "page_id long, url string, html string")
    pages_df = pages_df.withColumns(
        {name: lit(1) for name in ("host", "key", "text", "template")}
    )
    return collect_sorted_rows(extract_main_text(pages_df), "page_id", "url", "text")


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            "<p>a <b>b</b>c<br>d\n\t e</p><p>&lt;&amp;amp;&#233;&#x1F642;&nbsp;x",
            ["a bc d e", "<&amp;é🙂 x"],
        ),
        (
            '<title>t</title><script>a="</p>"</script><STYLE>p{}</STYLE><!-- <p>no --><p title="a>b">1 < 2',
            ["1 < 2"],
        ),
        (
            "<nav>m</nav><header>h</header><div class='x ad-slot'>a</div><p>text<form>f</form><footer>f",
            ["text"],
        ),
        (
            "<p>out<article><header><h1>T</h1></header><p><b>1<p>2<section id=comments>c</article>",
            ["T", "1", "2"],
        ),
        (
            "<article>teaser</article><article><h1>T</h1><a href=x>link</a></article>",
            ["T", "link"],
        ),
        (
            "<form><div class=with-sidebar><h1>T</h1>body<div class=sidebar>s</div></div></form>",
            ["T", "body"],
        ),
        (
            "<div><a href=/>Home</a> | <a href=/a>About</a></div><ul><li>one<li>two</ul>",
            ["one", "two"],
        ),
        (
            "<p>a<span hidden>b<span>c</span>d</span>e<button>f</p><p>g</div></p>",
            ["ae", "g"],
        ),
        (
            "<div>Buy now</div><div><div><h1>T</h1></div><p>The whole story</div><p>Nice!",
            ["T", "The whole story"],
        ),
        ("<div><h1>A long headline</h1></div><p>Short", ["A long headline", "Short"]),
        ("x<main>in</main><table><tr><td>a<td>b</table>", ["in"]),
        ("<p>cut <a href='", ["cut"]),
        ("&#" + "9" * 5000, ["\N{REPLACEMENT CHARACTER}"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=lambda value: str(value)[:20],
)
def test_extracts_main_text_using_markup_only(html, blocks):
    assert Page(html).main_text() == "\n\n".join(blocks)


@pytest.mark.parametrize(
    "layout",
    [
        "<article><h1>T</h1>{}<section><article><p>Nice post</article></section></article>",
        "<article><h1>T</h1><article>{}</article></article>",
        "<div class=mainNav>Home</div><div><h1>T</h1>{}<div class=shareButtons>Share</div><div ID=commentList>Nice",
        "<div><h1>T</h1>{}</div><article><h3><a href=/x>Another story</a></h3><p>Its first words</article>",
        "<h1>A blog</h1><article><h2><a href=/t>T</a></h2>{}</article>",
        "<form id=page><h2>T</h2>{}</form><form><h2>Log in</h2></form>",
        "<div class=layout-with-sidebar><article><h2>T</h2>{}</article><div class=sidebar>Links</div></div>",
        "<div class=site-header>A site</div><div><div class=entry-header><h1>T</h1></div>{}</div>",
        "<article><h1>T</h1><div class=ad1>Buy</div>{}<ins class=adsbygoogle>Buy</ins></article>",
    ],
)
def test_extracts_full_article_without_boilerplate_from_common_layouts(layout):
    article_text = generate_text(60, 1).replace("\n", " ")
    assert (
        Page(layout.format(f"<p>{article_text}</p><p>The end.</p>")).main_text()
        == f"T\n\n{article_text}\n\nThe end."
    )


def test_code_comments_are_not_treated_as_user_comments():
    code_block = (
        "<pre>x = 1 <span class=code-comment># one</span><button>Copy</button></pre>"
    )
    assert (
        Page(f"{code_block}<p>So <span class=comment-count>3</span>").main_text()
        == "x = 1 # one\n\nSo"
    )


def test_removes_unmarked_boilerplate_repeated_within_a_host(spark):
    page_template = "<div><div class='c{0}'><p>Welcome</p><p>to us</p></div><div><p>Story {0}</p></div><div>Imprint</div></div>"
    article_template = "<article><p>Story {0}</p>{1}<p>Write to us!</p></article>"
    shared_paragraph = "<p>A common saying.</p>"
    cases = [
        (f"HTTPS://me@A.example:80/{n}", page_template.format(n), f"Story {n}")
        for n in range(6)
    ]
    cases += [
        (
            "http://b.example/",
            page_template.format(9),
            "Welcome\n\nto us\n\nStory 9\n\nImprint",
        )
    ]
    cases += [
        (f"http://c.example/?copy={n}", f"<p>One story</p><!-- {n} -->", "One story")
        for n in range(9)
    ]
    cases += [
        (
            f"http://d.example/{n}",
            article_template.format(n, shared_paragraph * (n % 2)),
            f"Story {n}" + "\n\nA common saying." * (n % 2),
        )
        for n in range(20)
    ]
    actual = extracted(
        spark, [(page_id, url, html) for page_id, (url, html, _) in enumerate(cases)]
    )
    assert actual == [
        (page_id, url, text) for page_id, (url, _, text) in enumerate(cases)
    ]


def test_handles_edge_case_rows(spark):
    lines = generate_text(60_000, 1).split("\n")
    cases = [
        (page_id, None, f"<p>Same</p><p>{page_id}</p>", f"Same\n\n{page_id}")
        for page_id in range(5)
    ]
    cases += [(None, "http://a.example", None, ""), (7, "no address", "", "")] * 2
    cases += [(8, "http://a.example", "<p>".join(lines), "\n\n".join(lines))]
    assert extracted(spark, [case[:3] for case in cases]) == sort_rows(
        (*case[:2], case[3]) for case in cases
    )


def test_handles_empty_input(spark):
    assert extracted(spark, []) == []

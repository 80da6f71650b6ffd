"""Main texts of made-up pages, marked and unmarked, and of a site with a template."""

import pytest

from sheaf.llm.page_text import Page, main_texts


def text_of(html):
    page = Page(html)
    return " ".join(text for text, own in zip(page.blocks, page.own()) if own)


ARTICLE = "<article><h1>Tides</h1><p>Water rises.</article>"


@pytest.mark.parametrize(
    "html, text",
    [
        ("", ""),
        ("just text", "just text"),
        ("<p>a &amp; b&nbsp;&#99;\n\t d<p>e<b>f</b>g<br>h", "a & b c d efg h"),
        (f"<nav><a href=/>Home</a></nav>{ARTICLE}<footer>&copy; us</footer>", "Tides Water rises."),
        (f"<form action=/>{ARTICLE}<input name=q></form>", "Tides Water rises."),
        (f"<div class='page with-sidebar'>{ARTICLE}<div id=sidebar>More</div></div>", "Tides Water rises."),
        (f"<main><p>Menu</p>{ARTICLE}</main><section class=comments><article>Nice!</article></section>", "Tides Water rises."),
        ("<article><header><h1>Tides</h1></header><script>x='</p>'</script><p>Up<aside>ad</aside><p>down<footer>by me</footer>", "Tides Up down"),
        ("<article><p>Up <span class=ad>Buy!</span>and down.</p><div class='post-comments'><p>First!</div></article>", "Up and down."),
        ("<article><p>Up <span class=ad>Buy!</p><p>and down.</p></article>", "Up and down."),
        ("<article><ul><li>one<li>two<ul><li>three</ul></ul><table><tr><td>4<td>5</table></article>", "one two three 4 5"),
        ("<body><div class=cookie-notice>We use cookies</div><div><a href=a>A</a> <a href=b>B</a></div><div><p>Prose.</div>", "Prose."),
        ("<article><p>1 < 2 &lt; 3 <!-- no --> <![CDATA[x]]> 4</p></article></div></p>", "1 < 2 < 3 4"),
        ("<title>T</title><style>p{}</style><article>" + "<div>" * 3000 + "deep", "deep"),
    ],
)
def test_marks(html, text):
    assert text_of(html) == text


def test_recurring_subtrees_of_a_site_are_deleted(spark):
    shared = "<div><p>Read our other stories, too.</div>"
    rows = [(i, f"https://Tides.example/{i}", f"<title>t{i}</title><div><p>Story {i} is about water.</div>{shared}") for i in range(8)]
    want = {i: f"Story {i} is about water." for i in range(8)}
    # Copies of one page count once, so their text is no template; nor is a text on few pages.
    copy = "<title>c</title><div><p>The same story on many pages.</div>"
    rows += [(i, f"https://copies.example/{i}", copy) for i in range(20, 28)]
    want |= {i: "The same story on many pages." for i in range(20, 28)}
    rows += [(i, f"https://small.example/{i}", f"<title>s{i}</title><p>Only twice.</p><p>s{i}</p>") for i in (30, 31)]
    want |= {i: f"Only twice. s{i}" for i in (30, 31)}
    # A quote in marked articles stays, however often it occurs.
    rows += [(i, f"https://quotes.example/{i}", f"<title>q{i}</title><article><p>To be.</p><p>q{i}</article>") for i in range(40, 48)]
    want |= {i: f"To be. q{i}" for i in range(40, 48)}
    rows += [(50, None, shared), (51, "https://x.example/", None), (None, "", ""), (51, "https://x.example/", None)]
    pages = spark.createDataFrame([(*row, "x", 1) for row in rows], "page_id long, url string, html string, host string, row long")
    got = main_texts(pages).collect()
    assert len(got) == len(rows)
    want |= {50: "Read our other stories, too.", 51: "", None: ""}
    assert {r.page_id: r.text for r in got} == want
    assert all(r.n_chars == len(r.text) for r in got)
    assert main_texts(pages.limit(0)).collect() == []

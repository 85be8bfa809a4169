"""Main text: hand-made pages with known articles, and a site whose template only shows by recurring."""

from __future__ import annotations

from lakeingest.llm.template_html import extract_main_text, main_text, parse
from tests.llm.rows import sentence

SCHEMA = "page_id long, url string, html string, template string, page int"


def test_what_html_and_names_mark_is_left_out():
    page = """<!DOCTYPE html><html><head><title>t</title><style>p{}</style></head><body class="with-sidebar"><header>top</header>
      <nav><ul><li>menu<li>two</ul></nav><div class='ad'>buy</div><article><h1>A &amp; B</h1><p>one<b> two</b>
      three<br>four<p>five &lt;p&gt; &#233;<script>var t="</p>";</script></p><form>name</form><section id="comments">nice</section></article>
      <aside>more</aside><footer>&copy; x</footer><!-- <p>no</p> --></body></html>"""
    assert main_text(parse(page), set()) == "A & B\none two three four\nfive <p> é"
    assert main_text(parse("a < b <p>c"), set()) == "a < b\nc"
    assert main_text(parse("<div>" * 5000 + "deep"), set()) == "deep"
    assert [main_text(parse(x), set()) for x in ("", "<", "<p", "<!--", "<script>x")] == ["", "<", "<p", "", ""]


def test_layouts_whose_names_and_tags_mislead():
    for page, text in [
        ("<body><form action=x><header>top</header><p>one</p><p>two</p><input></form></body>", "one\ntwo"),
        ("<body><form><div class=menu>m</div><article>text</article></form></body>", "text"),
        ("<p>a long enough text</p><form><p>your name</p></form>", "a long enough text"),
        ("<div class='layout no-sidebar'><p>text</p></div><div class=sidebar>more</div>", "text"),
        ("<article><header><h1>Title</h1></header><p>Body</p></article>", "Title\nBody"),
        ("<article><div class=social-policy>policy</div><div class=social-links>like</div><div class='ad-2'>buy</div></article>", "policy"),
    ]:
        assert main_text(parse(page), set()) == text


def test_subtrees_on_many_pages_of_a_host_are_removed(spark):
    def page(i):
        return f"<div><span>Home</span> <span>Offers of the week</span></div><div><p>{sentence(i, 30)}</p><p>{sentence(i + 50, 9)}</p></div><div>All rights reserved</div>"

    rows = [(i, f"http://site.org/{i}", page(i), "x", 1) for i in range(8)]
    rows += [(20, "http://alone.org/", page(20), "x", 1), (21, None, None, None, None), (22, "http://site.org/e", "", "x", 1), rows[3]]
    got = extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()
    text = {r.page_id: r.text for r in got}
    assert len(got) == len(rows) and all(r.n_chars == len(r.text) for r in got)
    for i in range(8):
        assert text[i] == f"{sentence(i, 30)}\n{sentence(i + 50, 9)}"
    assert text[20].startswith("Home Offers of the week\n") and text[21] == text[22] == ""


def test_changing_adverts_beside_a_marked_article_are_removed(spark):
    rows = [(i, "http://news.org/", f"<div><div>{sentence(i, 6)}</div></div><main><p>{sentence(i + 90, 20)}</p></main>", "x", 1) for i in range(6)]
    assert {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()} == {i: sentence(i + 90, 20) for i in range(6)}


def test_articles_that_recur_in_part_are_kept(spark):
    def teasers(i):
        return f"<div><article>{sentence(i, 3)}</article><article>{sentence(i + 500, 3)}</article></div><div><p>{sentence(i + 90, 30)}</p></div>"

    copied, quote = f"<div><p>{sentence(1, 30)}</p></div>", sentence(2, 12)
    rows = [(i, f"http://copies.org/{i}", copied, "x", 1) for i in range(6)]
    rows += [(100 + i, f"http://large.org/{i}", f"<div><p>{sentence(i + 10, 9)}</p>{f'<p>{quote}</p>' if i < 6 else ''}</div>", "x", 1) for i in range(80)]
    rows += [(200 + i, f"http://cards.org/{i}", teasers(i), "x", 1) for i in range(6)]
    text = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(text[i] == sentence(1, 30) for i in range(6))
    assert all(text[100 + i].endswith(quote) for i in range(6))
    assert all(sentence(i + 90, 30) in text[200 + i] for i in range(6))


def test_empty_table(spark):
    assert extract_main_text(spark.createDataFrame([], SCHEMA)).collect() == []

import re
from html.parser import HTMLParser

import pytest
from hypothesis import given
from hypothesis import strategies as st

from reshelve.llm.html_text import extract_text, render
from reshelve.llm.queries import extract_page_texts
from tests.helpers import table
from tests.llm.corpus import make_df, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, html string"

LAYOUT_CASES = {
    "<p>one \n two<p>three<div>four</div><div>five": "one two\n\nthree\n\nfour\nfive",
    "a<b>b</b> <i> c </i>d<br>e<br><br>f<hr>g": "ab c d\ne\n\nf\n\ng",
    "<h1>a<h2>b</h3>c</p>d</br>e": "a\n\nb\n\nc\n\nd\ne",
    "x<pre>\n a\r\n\n  b &lt;\n</pre>y": "x\n\n a\n\n  b <\n\ny",
    "<ul><li>a<li>b<ol start=9><li>c<br>d<li>e</ol><li>f</ul>": (
        "- a\n- b\n  9. c\n     d\n  10. e\n- f"
    ),
    "<ol reversed><li>a<li hidden>x<li>b<li value=7>c</ol>": "3. a\n2. b\n7. c",
    "<dl><dt>a<dd>b<dt>c</dl><blockquote>d<p>e": "a\n  b\nc\n\n  d\n\n  e",
    "<table><tr><th>name<th>n<tr><td>a<td>100<tr><td><td>7</table>": "name  n\na     100\n      7",
    "<table><td colspan=2>wide cell<td>z<tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e": (
        "wide cell  z\na  b       c\n   d       e"
    ),
    "<table><tr><td>語語<td>x<br>y<tr><td>a<td>z</table>": "語語  x\n      y\na     z",
    "<table><tfoot><td>3<tbody><td>2<thead><td>1</thead>stray<caption>c": "stray\nc\n1\n2\n3",
    "<table><td><table><td>a<td>b</table><td>c</div></table>d": "a  b  c\n\nd",
    "<div style='display:inline'>a</div>b<span style='display: block'>c": "ab\nc",
    "1 < 2 &amp; 3 &copy &#x41;&#0000000066; <a title='a>b'>c</a><img alt=x": "1 < 2 & 3 © AB c",
}

HIDDEN_CONTENT_CASES = [
    "<head><title>x</title><style>p{}</style><meta charset=x>shown",
    "<script>if (a < b) document.write('</p>x')</SCRIPT >shown<!-- x --><![CDATA[x]]><?x?>",
    "<p hidden>x<b>x<p>shown<template><table><td>x</template>",
    "<div style='color:red; DISPLAY : None !important'><p>x</div>shown",
    "<div style='visibility:hidden'>x<b style='visibility:visible'>shown</b>x</div>",
    "<details><summary>shown</summary>x<p>x</details><dialog>x</dialog>",
    "<noscript><p>x</noscript><svg><title/><desc>x</desc></svg>shown<!-- x",
    "<span hidden>" + "<b>" * 500 + "x" + "</b>" * 100 + "</span>shown",
]

VISIBLE_TAGS = (
    "p div b a li ul ol table tr td th tbody caption h1 pre dd br blockquote".split()
)


@pytest.mark.parametrize("page", LAYOUT_CASES)
def test_layout(page):
    assert render(page) == LAYOUT_CASES[page]


@pytest.mark.parametrize(
    "page", HIDDEN_CONTENT_CASES, ids=range(len(HIDDEN_CONTENT_CASES))
)
def test_excludes_hidden_content(page):
    assert render(page) == "shown"


@given(
    st.lists(
        st.tuples(st.sampled_from(["<{}>", "</{}>"]), st.sampled_from(VISIBLE_TAGS))
    )
)
def test_malformed_html_renders_each_word_exactly_once(tags):
    page = "".join(
        f"{template.format(tag)} w{n} " for n, (template, tag) in enumerate(tags)
    )
    assert sorted(map(int, re.findall(r"w(\d+)", render(page)))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize(
    "opening",
    ["<div>", "<b>", "<ul><li>", "<table><td>", "<td colspan=999999999>", "<a href='"],
)
def test_deeply_nested_and_malformed_pages_are_fully_rendered(opening):
    text = render("<table>" + opening * 5000 + "'>end&#" + "9" * 5000)
    assert "end" in text and len(text) < 20_000


def test_oversized_cell_does_not_inflate_other_rows():
    page = "<table><td>" + "x" * 100_000 + "<td>y" + "<tr><td>a<td>b" * 1000
    assert "x" * 100_000 in render(page) and len(render(page)) < 200_000


def test_handles_edge_case_rows(spark):
    rows = [(None, None), (1, ""), (2, "<p>a"), (2, "<p>a"), (3, "<p>long" * 50_000)]
    texts_df = extract_text(
        with_conflicting_columns(make_df(spark, rows, PAGES_SCHEMA), "text")
    ).orderBy("page_id")
    long_text = "\n\n".join(["long"] * 50_000)
    assert [row.text for row in texts_df.collect()] == ["", "", "a", "a", long_text]
    assert texts_df.columns == ["page_id", "html", "a.b", "values", "text"]
    assert extract_text(make_df(spark, [], PAGES_SCHEMA)).collect() == []


def test_query_text_matches_stdlib_html_parser(spark, sample_dir):
    class ReferenceParser(HTMLParser):
        text = ""

        def handle_data(self, data):
            self.text += "" if self.lasttag in ("script", "style", "title") else data

    def strip_formatting(text):
        return re.sub(r"[\s-]", "", text)

    rendered = {
        row.page_id: row.text for row in extract_page_texts(spark, sample_dir).collect()
    }
    for page in table(sample_dir, "pages"):
        parser = ReferenceParser()
        parser.feed(page["html"])
        parser.close()
        assert strip_formatting(rendered[page["page_id"]]) == strip_formatting(
            parser.text
        )

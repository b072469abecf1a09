"""Test main text extraction. All sites and pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lexmill.llm import queries, style_tree
from lexmill.llm.main_text import extract_main_text, prune
from lexmill.llm.page_tree import parse_page
from tests.frames import make_df, rows_of
from tests.llm.corpora import (
    PAGES_SCHEMA,
    generate_words,
    read_table_rows,
    text_of,
    with_extra_columns,
)

SINGLE_PAGE_CASES = {
    "plain &amp; <i>sim</i>ple\n 1 < 2 &#233;&nbsp;&lt;b&gt;": "plain & simple 1 < 2 é <b>",
    '<title>t</title><script>a="</p>"</script><!-- <p>c --><p a=">">x<br>y<p>z': "x\ny\nz",
    "<header>Site</header><nav>m</nav><div><p>Body</div><footer>f</footer>": "Body",
    "<div>Teaser</div><article><header><h1>T</h1></header><p>a<ul><li>b<li>c</ul>"
    "<div class='shareBox'>s</div><p>a</p><form>f</form></article>": "T\na\nb\nc\na",
    "<article><h1>T</h1>Short</article><div id=comments><article>A far longer reply</article>": (
        "T\nShort"
    ),
    "<form><div class='has-sidebar'><main><h1>T</h1>x</main><aside>s</aside></div></form>": "T\nx",
    "<div><a href=/>Home</a> | <a href=/b>Blog</a></div><div>See <a href=/>it</a> now</div>": (
        "See it now"
    ),
    "<p>a <span class=ad>buy</span>b<span hidden>c</span><svg><g/></svg> d</p>": "a b d",
    "<article><table><tr><td>a<td>b<tr><td><a href=/>c</a></table></article>": "a\nb\nc",
    "<div>" * 20_000 + "deep &#" + "0" * 5_000 + "65;": "deep A",
    "<div class=right-sidebar><div><h1>T</h1><p>The story</div><div>Buy</div>": "T\nThe story",
    "<table><tr><td>Offer<td><h1>T</h1>A story<div>goes on</div><td>Reply": "T\nA story\ngoes on",
    "<div><h1>A long title</h1></div><div>Short</div>": "A long title\nShort",
    "<p>cut off<script>var": "cut off",
    "<nav>only a menu</nav>": "",
    "<p>a<script src=//cdn/x/>var b</script><form action=/find/>Search</form><p>c": "a\nc",
    '<p>a<script src="x"/><svg/><div class=ad /><p>b': "a\nb",
    "<pre>x <span class='token comment'># y</span></pre><p><code><i class=comment>z</i></code>"
    "<i class=comment>Reply</i>": "x # y\nz",
    "<article><h1>T</h1><section id=social-history>a</section><section id=related-posts>b</section>"
    "<section id=user-comments-7>c</section></article>": "T\na",
}


@pytest.mark.parametrize("source", SINGLE_PAGE_CASES, ids=range(len(SINGLE_PAGE_CASES)))
def test_extracts_main_text_from_single_page(source):
    assert prune(parse_page(source, ""), {}, 0.3) == SINGLE_PAGE_CASES[source]


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from("< > </ <!-- p div article svg a nav x = ' & #".split() + [" "])
    )
)
def test_arbitrary_markup_yields_trimmed_lines(fragments):
    text = prune(parse_page("".join(fragments), ""), {}, 0.3)
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_removes_site_boilerplate_without_markup_hints(spark, either_join):
    legal_text = text_of(generate_words(1_000, 200))
    shared_intro = "A line that many articles open with."

    def make_page(number, paragraphs):
        body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
        footer = f"<div class=c>{legal_text}<div>Day {number}</div></div>"
        return f"<div><div class=a>Home News Contact</div><div class=b>{body}</div>{footer}</div>"

    articles = {
        n: [
            shared_intro,
            text_of(generate_words(n, 40)),
            text_of(generate_words(n + 50, 9)),
        ]
        for n in range(12)
    }
    rows = [
        (n, f"http://Site.test/{n}", make_page(n, article))
        for n, article in articles.items()
    ]
    expected = {n: "\n".join(article) for n, article in articles.items()}
    rows += [(20, "http://other.test/", f"<div><div class=c>{legal_text}</div></div>")]
    rows += [
        (n, "http://copies.test/", "<div>first</div><div>second</div>")
        for n in (21, 22, 23)
    ]
    rows += [
        (30, None, "<p>no host"),
        (31, "http://site.test/", None),
        (32, "", ""),
        rows[0],
    ]
    rows += [(None, "http://long.test/", "<p>word " * 100_000)]
    expected |= dict.fromkeys([21, 22, 23], "first\nsecond")
    expected |= {
        20: legal_text,
        30: "no host",
        31: "",
        32: "",
        None: "\n".join(["word"] * 100_000),
    }

    pages = with_extra_columns(
        make_df(spark, rows, PAGES_SCHEMA), "site", "text", "paths"
    )
    result_df = extract_main_text(pages)
    assert result_df.columns == ["page_id", "url", "site", "paths", "text", "n_chars"]
    actual = result_df.collect()
    assert (
        len(actual) == len(rows)
        and {row.page_id: row.text for row in actual} == expected
    )
    assert all(row.n_chars == len(row.text) and row.site == "site" for row in actual)
    assert rows_of(extract_main_text(pages.limit(0))) == []


def test_removes_boilerplate_from_rare_layout_on_large_site(spark, either_join):
    rare_layout = "<div><div class=a>Home News Contact</div><div class=b>{}</div><div>Small print</div>"
    texts = {n: text_of(generate_words(n, 20)) for n in range(1_412)}
    rows = [
        (
            n,
            f"http://site.test/{n}",
            (rare_layout if n < 12 else "<section>{}").format(text),
        )
        for n, text in texts.items()
    ]
    result_df = extract_main_text(make_df(spark, rows, PAGES_SCHEMA))
    assert rows_of(result_df.select("page_id", "text")) == sorted(texts.items())


def test_site_importance_is_independent_of_tree_partitioning(spark, monkeypatch):
    def make_page(number):
        cells = "".join(
            f"<div>Cell<div>{number % k}</div></div>" for k in range(1, 4 + number % 3)
        )
        return f"<div>Top<div>{cells}</div></div>" if number < 12 else cells

    rows = [("deep.test" if n < 12 else "flat.test", make_page(n)) for n in range(18)]
    pages = make_df(spark, rows, "site string, html string")
    baseline = rows_of(style_tree.site_importance(pages, 3))
    monkeypatch.setattr(style_tree, "PART_NODES", 3)
    partitioned = rows_of(style_tree.site_importance(pages, 3))
    assert len(baseline) == 22 and partitioned == [
        pytest.approx(row, abs=1e-6) for row in baseline
    ]


def test_removes_deeply_nested_boilerplate(spark):
    texts = {n: text_of(generate_words(n, 20)) for n in range(3)}
    menu = "<div>" * 3_000 + "Home News Contact"
    rows = [
        (n, "http://site.test/", f"<div>{text}</div>{menu}")
        for n, text in texts.items()
    ]
    result_df = extract_main_text(make_df(spark, rows, PAGES_SCHEMA))
    assert rows_of(result_df.select("page_id", "text")) == sorted(texts.items())


def test_page_texts_query_returns_article_text(spark, large_data_dir):
    expected = []
    for row in read_table_rows(large_data_dir, "pages"):
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert rows_of(queries.page_texts(spark, large_data_dir)) == sorted(expected)

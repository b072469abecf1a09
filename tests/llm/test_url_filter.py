import re
from collections import Counter
from urllib.parse import urljoin

from pyspark.sql.functions import col

from lexmill.llm import queries
from lexmill.llm.url_filter import apply_url_rules
from lexmill.llm.urls import resolve_url
from tests.frames import make_df, rows_of
from tests.llm.corpora import PAGES_SCHEMA, read_table_rows, with_extra_columns

RULES_SCHEMA = "host string, path string, verdict string"
RULE_ROWS = [tuple(rule.values()) for rule in queries.URL_RULES]
VERDICT_COLUMNS = "page_id", "host", "path", "rule", "verdict"


def get_expected_verdict(page_id, url):
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        (len(domain + path_prefix), domain + path_prefix, verdict)
        for domain, path_prefix, verdict in RULE_ROWS
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return page_id, host, path, *max(matching_rules, default=(0, None, "allow"))[1:]


def test_applies_rules_to_edge_case_urls(spark):
    urls = [
        None,
        "",
        "a.net/es/",
        "://",
        "x://NET/es/1",
        "http://É.Example.COM/en/?a=/b#c",
    ]
    urls += [
        "http://m.www.example.com/en/",
        "http://notexample.com/en/",
        "http://a.net/ES/",
    ]
    urls += [
        "http://b.net:81/es/",
        "http://c.net?/es/",
        "http://d.com",
        "a\n://e.net/fr/\n://f/",
    ]
    urls += ["http://" + "a." * 5_000 + "net/fr/" + "b" * 100_000]
    rows = [(*row, None) for row in [*enumerate(urls), (4, urls[4]), (None, urls[5])]]
    pages_df = with_extra_columns(
        make_df(spark, rows, PAGES_SCHEMA), "host", "rule", "node"
    )
    rules_df = make_df(
        spark,
        [*RULE_ROWS, RULE_ROWS[0], ("com", "/", "block"), (None, "/", "block")],
        RULES_SCHEMA,
    )
    actual = rows_of(apply_url_rules(pages_df, rules_df), *VERDICT_COLUMNS)
    assert Counter(actual) == Counter(get_expected_verdict(*row[:2]) for row in rows)
    assert rows_of(apply_url_rules(pages_df.limit(0), rules_df.limit(0))) == []


def test_block_verdict_propagates_to_aliases_unless_allowlisted(spark):
    canonical_link = '<link rel="canonical" href="{}">'.format
    cases = {
        "http://a.org/1": (
            canonical_link("https://bad.net/es/x?utm_source=a"),
            "block",
        ),
        "http://a.org/d/2": ("<LINK href='../1' REL=canonical />", "block"),
        "http://b.org/": (
            '<meta http-equiv="Refresh" content="0; URL=//a.org/d/2">',
            "block",
        ),
        "https://B.org:443#top": (None, "block"),
        "http://good.com/": (canonical_link("http://a.org/1"), "allow"),
        "http://short.org/z": ("", "block"),
        "http://c.org/1": (f"<!-- {canonical_link('http://a.org/1')} -->", "allow"),
        "http://c.org/2": ('<link rel="next" href="http://a.org/1">', "allow"),
        "http://c.org/3": (canonical_link("/1"), "allow"),
    }
    pages_df = make_df(
        spark, [(n, url, cases[url][0]) for n, url in enumerate(cases)], PAGES_SCHEMA
    )
    redirect_chain = [
        ("http://short.org/z", "http://hop.org/"),
        ("http://hop.org/", "http://b.org/"),
    ]
    redirects_df = make_df(
        spark,
        [*redirect_chain, ("http://c.org/1", None)],
        "source string, target string",
    )
    actual = apply_url_rules(
        pages_df, make_df(spark, RULE_ROWS, RULES_SCHEMA), redirects_df
    ).collect()
    assert {row.url: row.verdict for row in actual} == {
        url: case[1] for url, case in cases.items()
    }
    assert {row.blocked_alias for row in actual if row.verdict == "block"} == {
        "bad.net/es/x"
    }


def test_uses_longest_prefix_match_for_host_with_many_rules(spark):
    rule_rows = [("big.org", f"/u/{n}/", "block") for n in range(0, 100_000, 2)]
    rule_rows += [("BIG.org", "/u/4/open", "allow"), ("org", "", "allow")]
    paths = ["/u/4/x", "/u/4/open/x", "/u/5/x", "/u/99998/", "/u/4", ""]
    rows = [(n, f"http://www.big.org{path}", None) for n, path in enumerate(paths)]
    verdicts_df = apply_url_rules(
        make_df(spark, rows, PAGES_SCHEMA), make_df(spark, rule_rows, RULES_SCHEMA)
    )
    assert [row[1:] for row in rows_of(verdicts_df, "page_id", "rule", "verdict")] == [
        ("big.org/u/4/", "block"),
        ("big.org/u/4/open", "allow"),
        ("org", "allow"),
        ("big.org/u/99998/", "block"),
        ("org", "allow"),
        ("org", "allow"),
    ]


def test_resolve_url_matches_urljoin(spark):
    links = [
        "g",
        "./g/",
        "/g",
        "//g/h",
        "?y",
        "g?y/../z#s",
        "..",
        "../../../g",
        ".",
        "http://x/y",
    ]
    pairs = [
        (base, link) for base in ("https://a/b/c/d?q", "https://a") for link in links
    ]
    links_df = make_df(spark, pairs, "base string, link string")
    for base, link, resolved in links_df.select(
        "*", resolve_url(col("base"), col("link"))
    ).collect():
        assert resolved == urljoin(base, link)


def test_url_verdicts_query_applies_rules(spark, data_dir):
    expected = [
        get_expected_verdict(row["page_id"], row["url"])
        for row in read_table_rows(data_dir, "pages")
    ]
    assert rows_of(queries.url_verdicts(spark, data_dir), *VERDICT_COLUMNS) == sorted(
        expected
    )

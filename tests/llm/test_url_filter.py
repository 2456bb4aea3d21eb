"""Test URL rule matching and propagation to aliases on synthetic URLs and pages."""

from airledger.llm.queries import URL_RULES
from airledger.llm.url_filter import apply_url_rules, create_rule_table
from tests.llm.corpora import to_multiset, table, with_clashing_columns


def make_pages_df(spark, rows):
    return with_clashing_columns(
        table(spark, rows, "page_id bigint, url string, html string")
    )


def make_canonical_link_html(href):
    return f'<head><link href="style.css" rel="stylesheet"><link rel="canonical" href="{href}">'


def test_longest_matching_rule_takes_precedence(spark):
    long_host = "a." * 50_000 + "net"
    cases = [
        ("http://shop.com/x?y#z", "shop.com", "/x", "com/", "allow"),
        (
            "https://Blog.EXAMPLE.com/en/1",
            "blog.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "x://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://myexample.com/en/1", "myexample.com", "/en/1", "com/", "allow"),
        ("http://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
        ("http://example.com?to=/en/", "example.com", "", None, "allow"),
        ("http://a.net/es", "a.net", "/es", None, "allow"),
        ("http://net/fr/http://a.com/", "net", "/fr/http://a.com/", "net/fr/", "block"),
        ("http://É.net:80/es/", "É.net:80", "/es/", None, "allow"),
        (f"http://{long_host}/es/", long_host, "/es/", "net/es/", "block"),
        ("a.net/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    cases_with_ids = [*enumerate(cases), (1, cases[1]), (None, cases[1])]
    pages = make_pages_df(spark, [(n, case[0], None) for n, case in cases_with_ids])
    result = apply_url_rules(pages, create_rule_table(spark, URL_RULES)).drop(
        "blocked_alias"
    )
    assert to_multiset(result) == to_multiset(
        (n, *case[1:]) for n, case in cases_with_ids
    )


def test_block_rules_propagate_to_aliases_unless_explicitly_allowed(spark):
    meta_refresh_html = "<META content='0; URL=//hop0.org' HTTP-EQUIV=Refresh>"
    cases = [
        (
            "http://a.org/dir/1?p=1&q=2",
            make_canonical_link_html("https://SPAM.net/es/1#top"),
            "block",
        ),
        (
            "https://a.org/dir/sub/2",
            make_canonical_link_html("../1?p=1&amp;q=2"),
            "block",
        ),
        ("http://a.org/3", make_canonical_link_html("/dir/sub/2"), "block"),
        ("http://b.org/", meta_refresh_html, "block"),
        (
            "http://spam.net/fr/2",
            make_canonical_link_html("http://target.org/"),
            "block",
        ),
        ("http://target.org", None, "block"),
        ("http://shop.com/", make_canonical_link_html("http://spam.net/es/1"), "allow"),
        ("http://c.org/", make_canonical_link_html("http://shop.com/"), "block"),
        (
            "http://d.org/",
            f"<!-- {make_canonical_link_html('http://spam.net/es/1')} -->",
            "allow",
        ),
        (
            "http://e.org/",
            f"<script>'{make_canonical_link_html('http://spam.net/es/1')}'</script>",
            "allow",
        ),
        (
            "http://f.org/",
            '<a href="http://spam.net/es/1">' + "<link <!-" * 50_000,
            "allow",
        ),
        (
            "http://g.org/1",
            make_canonical_link_html("2")
            + make_canonical_link_html("mailto:x")
            + make_canonical_link_html(""),
            "allow",
        ),
        ("http://g.org/2", make_canonical_link_html("./1"), "allow"),
        (None, make_canonical_link_html("http://spam.net/es/1"), "allow"),
    ]
    redirect_rows = [
        (f"http://hop{n}.org/", f"http://hop{n + 1}.org/") for n in range(12)
    ]
    redirect_rows += [
        ("http://hop12.org/", "http://far.net/fr/"),
        (None, "http://d.org/"),
        ("x://y", None),
    ]
    pages = make_pages_df(
        spark, [(n, url, html) for n, (url, html, _) in enumerate(cases)]
    )
    redirects = table(spark, redirect_rows, "url string, location string")
    result = sorted(
        apply_url_rules(pages, create_rule_table(spark, URL_RULES), redirects).collect()
    )
    assert [row.verdict for row in result] == [verdict for _, _, verdict in cases]
    assert [row.blocked_alias for row in result[2:5]] == [
        "spam.net/es/1",
        "far.net/fr/",
        None,
    ]


def test_allow_wins_ties_and_invalid_rules_are_ignored(spark):
    rules = [("block", "a.org", "/"), ("allow", "A.org", "/"), ("block", "b.org", None)]
    rules += [("block", None, "/"), ("block", "", ""), (None, "c.org", "/")]
    pages = make_pages_df(
        spark, [(n, f"http://{host}.org/", "") for n, host in enumerate("abc")]
    )
    result = apply_url_rules(pages, create_rule_table(spark, rules)).select(
        "page_id", "verdict"
    )
    assert to_multiset(result) == to_multiset(enumerate(["allow", "block", "allow"]))


def test_empty_tables(spark):
    assert (
        apply_url_rules(
            make_pages_df(spark, []), create_rule_table(spark, URL_RULES)
        ).collect()
        == []
    )
    page = make_pages_df(spark, [(1, "http://a.net/es/", None)])
    assert (
        apply_url_rules(page, create_rule_table(spark, [])).first().verdict == "allow"
    )

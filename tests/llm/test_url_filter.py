import random
from urllib.parse import urljoin

from pyspark.sql import functions as F

from orderstrata.llm.components import find_component_roots
from orderstrata.llm.queries import URL_RULES, url_verdicts
from orderstrata.llm.tables import scratch_tables
from orderstrata.llm.url_filter import (
    extract_alias_links,
    classify_urls,
    create_rule_table,
)
from orderstrata.llm.urls import resolve
from tests.llm.corpus import run_reference_sql, table, with_clashing_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def make_canonical_html(url: str) -> str:
    return f'<html><head><link rel="canonical" href="{url}"></head></html>'


def test_connected_components_match_brute_force(spark):
    rng = random.Random(3)
    chain = rng.sample(range(1_000, 1_040), 40)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)] + list(
        zip(chain, chain[1:], strict=False)
    )
    edges += [(2_300, leaf) for leaf in range(2_000, 2_300)]
    roots = {node: node for edge in edges for node in edge}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    with scratch_tables(spark) as store:
        actual = find_component_roots(
            table(spark, [*edges, *edges[:5], (None, 1)], "a long, b long"), store
        ).collect()
    assert sorted(actual) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def test_applies_longest_matching_rule_to_edge_case_urls(spark):
    expected = {
        "https://WWW.Example.com/en/a?x=/": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.b.example.com/en/#top": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://other.com?next=http://x.net/es/": ("other.com", "", None, "allow"),
        "x://É.NET/es/\nb": ("É.net", "/es/\nb", "net/es/", "block"),
        "://net/fr/": ("net", "/fr/", "net/fr/", "block"),
        "http://x.net:8080/es/": ("x.net:8080", "/es/", None, "allow"),
        "x.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(page_id, url, None) for page_id, url in enumerate(expected)]
    pages = with_clashing_columns(
        table(spark, [*rows, rows[1], (None, None, "<p>" * 100_000)], PAGES_SCHEMA)
    )
    classified = classify_urls(pages, create_rule_table(spark, URL_RULES)).collect()
    assert len(classified) == len(rows) + 2
    assert {row[0]: row[1:5] for row in classified} == dict(
        enumerate(expected.values())
    ) | {None: expected[None]}


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark):
    rows = [
        (1, "http://bad.net/es/1", None),
        (
            2,
            "http://mirror.org/1",
            make_canonical_html("https://bad.net/es/1/?utm_source=x"),
        ),
        (
            3,
            "http://short.org/1",
            '<META content="0; URL=//www.mirror.org/1" HTTP-EQUIV=refresh>',
        ),
        (4, "http://logged.org/1", ""),
        (5, "http://bad.net/es/2", make_canonical_html("http://good.com/2")),
        (6, "http://good.com/2", None),
        (7, "http://mirror.org/2", make_canonical_html("http://bad.net/es/2")),
        (8, "http://mirror.org/3", make_canonical_html("http://uncrawled.net/fr/3")),
        (9, "http://alone.org/", make_canonical_html("/")),
        (10, "https://user@bad.net.:443/es/1", None),
    ]
    redirect_rows = [
        ("http://logged.org/1", "http://hop.org/"),
        ("http://hop.org/", "http://short.org/1"),
        (None, "http://a.b"),
    ]
    redirects = table(spark, redirect_rows, "source string, target string")
    classified = classify_urls(
        table(spark, rows, PAGES_SCHEMA), create_rule_table(spark, URL_RULES), redirects
    )
    pages_by_id = {row.page_id: row for row in classified.collect()}
    assert sorted(
        page_id for page_id, row in pages_by_id.items() if row.verdict == "block"
    ) == [1, 2, 3, 4, 5, 8, 10]
    assert (pages_by_id[4].rule, pages_by_id[4].inherited_from) == (
        None,
        "http://bad.net/es/1",
    )
    assert (
        pages_by_id[7].inherited_from == "http://good.com/2"
        and pages_by_id[5].inherited_from is None
    )


def test_prefers_allow_on_tie_and_handles_empty_inputs(spark):
    pages = table(spark, [(1, "http://a.org/x", None)], PAGES_SCHEMA)
    tied_rules = create_rule_table(
        spark,
        [("block", "a.org", "/"), ("allow", "a.org", "/"), ("block", "a.org", None)],
    )
    assert classify_urls(pages, tied_rules).first()[3:5] == ("a.org/", "allow")
    assert classify_urls(pages, create_rule_table(spark, [])).first()[3:5] == (
        None,
        "allow",
    )
    assert classify_urls(pages.limit(0), tied_rules).isEmpty()


def test_extracts_links_only_from_active_canonical_and_refresh_tags(spark):
    html = (
        f"<!-- {make_canonical_html('/commented')} --><script>'{make_canonical_html('/scripted')}'</script><link rel=stylesheet href=/css>"
        "<link\nhref='/a?x=1&amp;y=2' rel='alternate canonical'><meta http-equiv='refresh' content='30'>"
        f"""<meta http-equiv="refresh" content="5;url='b'"><!-- {make_canonical_html("/unclosed")}"""
    )
    links = extract_alias_links(
        table(spark, [(1, "http://h.org/d/page", html)], PAGES_SCHEMA)
    )
    assert sorted(link.target for link in links.collect()) == [
        "http://h.org/a?x=1&y=2",
        "http://h.org/d/b",
    ]


def test_link_resolution_matches_urljoin(spark):
    links = "g ./g g/ /g //g ?y g?y/../x . ./ .. ../g ../.. ../../../g /./g g/../h ftp://other/x".split()
    pairs = [
        (base, link) for base in ("http://a/b/c/d;p?q", "https://a") for link in links
    ]
    resolved = table(spark, pairs, "base string, link string").select(
        resolve(F.col("base"), F.col("link"))
    )
    assert [url for (url,) in resolved.collect()] == [urljoin(*pair) for pair in pairs]


def test_sample_page_rules_match_reference_sql(spark, data_root):
    classified = url_verdicts(spark, str(data_root / "sf0.01")).collect()
    direct_matches = sorted((*row[:4], row.rule and row.verdict) for row in classified)
    assert direct_matches == run_reference_sql(data_root / "sf0.01", "url_rules")


def test_resolves_relative_redirects_against_source_url(spark):
    targets = ["/es/a", "../es/b", "//other.net/es/c", "en/d", None]
    urls = [f"https://site.net/go/{i}" for i in range(len(targets))]
    pages = table(
        spark,
        [(*page, None) for page in enumerate(urls)],
        "page_id long, url string, html string",
    )
    redirects = table(
        spark, zip(urls, targets, strict=True), "source string, target string"
    )
    classified = classify_urls(
        pages, create_rule_table(spark, [("block", "net", "/es/")]), redirects
    )
    assert [row.verdict for row in classified.orderBy("page_id").collect()] == [
        "block"
    ] * 3 + ["allow"] * 2

from logweave.llm import url_rules
from logweave.llm.url_rules import Rule

RULES = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "bad.net", "/"), Rule("allow", "bad.net", "/good/")]


def link(target):
    return f'<head><link href="{target}" rel="canonical"></head>'


def test_rules_and_aliases(spark):
    # Made-up pages; "found" and "address" clash with names used inside.
    pages = [
        (1, "http://A.Example.ORG/es/1?x#y", None), (2, "https://example.org/en", ""), (3, "https://notexample.org/es/", "<p>"),
        (4, "http://one.net/a", link("https://two.net/b")), (5, "http://two.net/b", link("https://www.bad.net/c")),
        (6, "https://three.net/", '<META http-equiv=refresh content="0; url=http://bad.net/x">'),
        (7, "https://four.net/", '<meta content="3;URL=/five" http-equiv="refresh">'), (8, "http://four.net/five", link("//bad.net/q")),
        (9, "http://six.net/", link("https://bad.net/y")), (10, "http://bad.net/y", link("https://bad.net/good/z")),
        (11, None, link("https://bad.net/")), (12, "no address", link("https://bad.net/")), (13, "", None), (14, "http://org", None),
        (15, "http://lone.net/a\n?b", None), (1, "http://A.Example.ORG/es/1?x#y", None),
    ]
    frame = spark.createDataFrame([(*p, 1, "x") for p in pages], "page_id long, url string, html string, found int, address string")
    got = sorted(tuple(r) for r in url_rules.judge_pages(frame, RULES).collect() if r.page_id != 1)
    assert {tuple(r)[1:] for r in url_rules.judge_pages(frame, RULES).where("page_id = 1").collect()} == {("a.example.org", "/es/1", "example.org/es/", "block")}
    assert got == [
        (2, "example.org", "/en", "org/", "allow"), (3, "notexample.org", "/es/", "org/", "allow"),
        (4, "one.net", "/a", None, "block"), (5, "two.net", "/b", None, "block"), (6, "three.net", "/", None, "block"),
        (7, "four.net", "/", None, "block"), (8, "four.net", "/five", None, "block"),
        (9, "six.net", "/", None, "allow"), (10, "bad.net", "/y", "bad.net/", "block"),
        (11, "", "", None, "allow"), (12, "", "", None, "allow"), (13, "", "", None, "allow"), (14, "org", "", None, "allow"),
        (15, "lone.net", "/a\n", None, "allow"),
    ]


def test_crawled_redirects_and_empty_table(spark):
    pages = spark.createDataFrame([(1, "http://one.net/a", None)], "page_id long, url string, html string")
    seen = spark.createDataFrame([("http://bad.net/b", "http://one.net/a")], "url string, target string")
    assert url_rules.judge_pages(pages, RULES, seen).first().verdict == "block"
    assert url_rules.judge_pages(pages.limit(0), RULES).count() == 0


def test_targets_relative_to_the_page(spark):
    # Made-up pages and links.
    cases = {
        ("http://a.net/x/y?q", "page2.html"): "http://a.net/x/page2.html", ("http://a.net/x/y/z", "../a?b=../c"): "http://a.net/x/a?b=../c",
        ("http://a.net/x/y?q#f", "?id=3"): "http://a.net/x/y?id=3", ("http://a.net", "b"): "http://a.net/b", ("http://a.net/x/y", "./"): "http://a.net/x/",
        ("http://a.net/x/y", "../../.."): "http://a.net/", ("http://a.net/x/y/z", ".."): "http://a.net/x/", ("http://a.net/x", "/b/./c/../d"): "http://a.net/b/d",
        ("http://a.net/x", "//b.net/c"): "https://b.net/c", ("http://a.net/x", "mailto:b"): "mailto:b", ("http://a.net/x", "?u=http://b.net"): "http://a.net/x?u=http://b.net",
    }
    links = spark.createDataFrame(list(cases), "url string, target string")
    assert {(r.url, r.target): r.full for r in links.withColumn("full", url_rules.resolve(links.url, links.target)).collect()} == cases
    pages = [(1, "http://one.net/a/b", link("../c")), (2, "http://one.net/c", link("?id=3")), (3, "http://one.net/c?id=3", link("https://bad.net/"))]
    seen = spark.createDataFrame([("http://one.net/c", "d")], "url string, target string")
    judged = url_rules.judge_pages(spark.createDataFrame([*pages, (4, "http://one.net/d", None)], "page_id long, url string, html string"), RULES, seen)
    assert [r.verdict for r in judged.collect()] == ["block"] * 4

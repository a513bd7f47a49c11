"""URL parts and rules against plain Python, and verdicts that follow links."""

from __future__ import annotations

from reelhouse.llm.url_filter import RULES, judge_urls

URLS = [
    None, "", "no scheme", "http://", "HTTP://WWW.Example.NET/en/x?q#f", "https://example.net/EN/", "http://a.example.com/de/",
    "http://a.example.com/de", "http://notexample.com/de/1", "http://b.org/fr/?x", "http://b.org?u=http://c.net/", "x://net", "x://net/",
    "http://a.com/p://q/r", "http://org#a/fr/", "http://É.example.com/de/é?",
]


def plain(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    end = min((rest.index(c) for c in "/?#" if c in rest), default=len(rest))
    host, path = "".join(c.lower() if c.isascii() else c for c in rest[:end]), rest[end:].split("?")[0].split("#")[0]
    fits = [r for r in RULES if ("." + host).endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/"):])]
    return host, path, max(fits, key=len, default=None)


def test_parts_and_rules(spark):
    pages = spark.createDataFrame([(i // 2, u, None, "x") for i, u in enumerate(URLS)], "page_id long, url string, html string, host string")
    found = sorted(((r.page_id, str(r.url)), (r.host, r.path, r.rule)) for r in judge_urls(pages).collect())
    assert found == sorted(((i // 2, str(u)), plain(u)) for i, u in enumerate(URLS))


def test_verdicts_follow_links(spark):
    link = '<a class=x href="https://{}/p">x</a>'
    rows = [
        ("http://bad.net/", ""), ("http://farm.com/1", link.format("BAD.net") * 3), ("http://farm2.com/1", link.format("farm.com")),
        ("http://good.org/fr/", link.format("liked.com") + link.format("both.com")), ("http://liked.com/", ""),
        ("http://both.com/", link.format("liked.com") * 9 + link.format("bad.net")), ("http://alone.com/", '<a href="/in">'), (None, None),
    ]
    pages = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "page_id long, url string, html string")
    verdicts = {row.host: row.verdict for row in judge_urls(pages, threshold=0.2).collect()}
    assert verdicts == {
        "bad.net": "block", "farm.com": "block", "farm2.com": "block", "good.org": "allow", "liked.com": "allow",
        "both.com": "allow", "alone.com": "allow", "": "allow",
    }
    assert judge_urls(pages.limit(0)).collect() == []


def test_many_hosts_linking_to_a_blocked_one_are_all_blocked(spark):
    link = '<a href="https://bad.net/p">x</a>'
    rows = [("http://bad.net/", '<a href="http://farm1.com/">x</a>')] + [(f"http://farm{i}.com/", link) for i in range(50)]
    pages = spark.createDataFrame(rows + [("http://mixed.com/", link + '<a href="http://fine.com/">x</a>' * 3)], "url string, html string")
    assert {row.host for row in judge_urls(pages).collect() if row.verdict == "allow"} == {"mixed.com"}


def test_blocked_hosts_without_pages_spread_distrust(spark):
    link = '<a href="https://{}/en/">x</a>'
    rows = [("http://farm.com/", link.format("never-seen.net")), ("http://example.net/en/", ""), ("http://reader.com/", link.format("example.net"))]
    verdicts = {row.host: row.verdict for row in judge_urls(spark.createDataFrame(rows, "url string, html string")).collect()}
    assert verdicts == {"farm.com": "block", "example.net": "allow", "reader.com": "allow"}

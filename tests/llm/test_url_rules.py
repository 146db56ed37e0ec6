"""URL verdicts against a page-by-page version, on made-up pages."""

from __future__ import annotations

import random

from marquee.llm.url_rules import RULES, judge_pages, page_verdicts


def parts(url):
    if not url or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1].split("?")[0].split("#")[0]
    host, slash, path = rest.partition("/")
    return host.lower(), slash + path


def rule_of(url):
    host, path = parts(url)
    fits = [(h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits, key=lambda f: len(f[0]), default=(None, None))


def test_aliases_and_rules(spark):
    rng = random.Random(4)
    hosts = ["a.example.org", "example.org", "B.example.com", "x.net", "com", "notexample.org", "example.org."]
    urls = [f"http://{rng.choice(hosts)}/{rng.choice(['de', 'fr', 'es', 'en'])}/{rng.randrange(30)}{rng.choice(['', '?q=/de/', '#top'])}" for _ in range(150)]
    urls += [None, "", "no url", "ftp://", "http://COM?x", "http://com/de/://x", "http://a.com/de/1\n"]
    pages, links = [], []
    for i, url in enumerate(urls):
        html = "<p>text</p>"
        if url and i % 3 == 0:
            target = rng.choice(urls[:150])
            links.append((url, target))
            html = f'<link href="{target}" rel="canonical">' if i % 2 else f"<META http-equiv='refresh' content='0; url={target}'>"
        pages.append((i, url, html, "clash"))
    label = {u: u for u in urls if u is not None}
    for _ in urls:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    blocked = {label[u] for u in label if rule_of(u)[1] == "block"}
    linked = {u for link in links for u in link}
    df = spark.createDataFrame(pages, "page_id long, url string, html string, host string")
    for r in page_verdicts(df).collect():
        url = urls[r.page_id]
        rule, verdict = rule_of(url)
        assert (r.host, r.path) == parts(url)
        assert r.rule == rule
        assert r.verdict == (verdict or ("block" if url in linked and label[url] in blocked else "allow")), url


def test_given_links_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://x.net/1", None), (1, "http://x.net/1", None), (2, "http://y.org/de/", None)], "page_id long, url string, html string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    links = spark.createDataFrame([("http://x.net/1", "http://z.com/de/"), ("http://y.org/de/", "http://x.net/1")], "a string, b string")
    found = {(r.page.page_id, r.verdict) for r in judge_pages(pages, rules, links).collect()}
    assert found == {(1, "block"), (2, "allow")}
    assert page_verdicts(pages.limit(0)).count() == 0

"""URL rules against a plain loop."""

from __future__ import annotations

from millwright.llm import urls


def brute_force(url):
    rest = url.partition("://")[2] if url and "://" in url else ""
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:cut])
    path = rest[cut:].split("#")[0].split("?")[0]
    fits = [(len(h + p), v, h + p) for h, p, v in urls.RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, verdict, rule = max(fits, default=(0, "allow", None))
    return host, path, rule, verdict


URLS = [
    None, "", "no scheme", "://", "http://", "http://ORG/", "http://a.org", "http://a.org/", "http://example.org/es/x?y=/en/1", "https://m.Example.org/en/17#t",
    "https://notexample.org/es/1", "http://b.com/de/", "http://b.com/fr/1", "http://b.com?/fr/", "http://x/?u=http://a.org/", "http://a.com/fr/\n", "http://a\nb.org/x",
    "http://..org/", "http://org./", "http://É.com/de/", "x" * 100_000 + "://a.org/" + "p" * 100_000, "http://a.org/", "a://b://example.org/es/",
]


def test_equals_brute_force(spark):
    rows = [(i, u, "own") for i, u in enumerate(URLS)] + [(None, "http://a.org/", None)] * 2
    found = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string, rule string"), urls.rule_table(spark)).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.host, r.path, r.rule, r.verdict) == brute_force(r.url), r.url


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    none = urls.rule_table(spark).limit(0)
    assert urls.judge_urls(pages, none).first().verdict == "allow"
    assert urls.judge_urls(pages.limit(0), urls.rule_table(spark)).count() == 0

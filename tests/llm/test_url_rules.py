import re

from rowsmith.llm.url_rules import PAGE_RULES, judge_urls, page_verdicts


def judge(url, rules):
    """One url against every rule in turn."""
    after = url.partition("://")[2] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", after)[0]
    path = re.match(r"[^?#]*", after[len(host):])[0]
    host = re.sub("[A-Z]+", lambda m: m[0].lower(), host)
    fits = [(len(h + p), len(h), v, h + p) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, "allow", None))
    return host, path, best[3], best[2]


ODD_URLS = [
    None, "", "example.net/en/", "http://", "https://NET/", "https://Example.NET/en/x?y#z", "http://xexample.net/en/1",
    "http://a.b.example.net/en", "http://org/fr/", "http://x.org?/fr/", "http://example.com:80/de/", "http://example.com./de/",
    "ftp://a..net/", "http://é.example.com/de/É", "http://net", "x://y://net/", "http://example.com/de/" + "long/" * 20_000,
]


def test_odd_urls_against_every_rule(spark):
    rules = [*PAGE_RULES, ("a.b.example.net", "/", "block"), ("example.net", "/en/x", "block"), ("example.net", "/en/x", "allow")]
    pages = spark.createDataFrame([(i % 15, u, "h") for i, u in enumerate(ODD_URLS * 2)], "page_id long, url string, host string")
    listed = spark.createDataFrame([*rules, (None, "/", "block")], "host string, path string, verdict string")
    found = sorted(map(tuple, judge_urls(pages, listed).collect()), key=str)
    assert found == sorted([(i % 15, *judge(u, rules)) for i, u in enumerate(ODD_URLS * 2)], key=str)
    assert judge_urls(pages.limit(0), listed).count() == 0
    assert {r.verdict for r in judge_urls(pages, listed.limit(0), default="block").collect()} == {"block"}


def test_pages(spark, sf_mid):
    pages = spark.read.parquet(f"{sf_mid}/pages.parquet").select("page_id", "url").collect()
    found = sorted(map(tuple, page_verdicts(spark, sf_mid).collect()))
    assert found == sorted((p.page_id, *judge(p.url, PAGE_RULES)) for p in pages)
    assert {r[4] for r in found} == {"allow", "block"}

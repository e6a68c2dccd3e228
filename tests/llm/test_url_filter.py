from adoption_mart.llm.url_filter import judge_urls

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("Shop.test", "", "block"), ("shop.test", "/free", "allow"), ("com", "x", "block"),
         (None, "/", "block")]
URLS = ["http://example.com/en/1", "https://WWW.Example.com/en/1?x#y", "http://a.b.example.com/en/", "http://a.com",
        "http://a.com/", "http://anet/es/", "http://x.net/es/1", "http://x.net/es?/", "http://shop.test",
        "ftp://my.shop.test/freebies", "http://notshop.test/", "example.com/en/", "", None, "http://", "http:///en/",
        "a\nb://example.com/en/\n", "http://..com/x", "http://x?u=http://example.com/en/"]


def plain(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
        host, rest = rest[:cut], rest[cut:]
        host = "".join(c.lower() if c.isascii() else c for c in host)
        path = rest[:min([rest.index(c) for c in "?#" if c in rest], default=len(rest))]
        fits = [(len(h + p), len(h), v, h.lower() + p) for h, p, v in RULES if h
                and ("." + host).endswith("." + h.lower()) and path.startswith(p)]
        if fits:
            return host, path, max(fits)[3], max(fits)[2]
    return host, path, None, "allow"


def test_matches_plain_rules(spark):
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(URLS + URLS[:3])], "page_id long, url string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got == {i: plain(u) for i, u in enumerate(URLS + URLS[:3])}
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r.rule for r in judge_urls(pages, rules.limit(0)).collect()} == {None}

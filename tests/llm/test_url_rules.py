import itertools
import random
import re

from rosterflow.llm.url_rules import judge_urls

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"),
         ("net", "/fr", "block"), ("org", "", "block"), ("a.org", "", "allow"), ("a.org", "", "block"), ("x.net", "/fr/q/z", "allow"),
         (None, "/", "block")]


def plain_verdict(url):
    host = path = ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), v == "block", h + p, v) for h, p, v in RULES
            if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[2:] if fits else (None, "allow"))


def test_verdicts_equal_trying_every_rule(spark):
    hosts = ["com", "EXAMPLE.com", "www.example.com", "notexample.com", "m.x.net", "net", "a.org", "b.a.org", "", ".", "ÉX.com", "com:80"]
    paths = ["", "/", "/en", "/en/", "/en/1?x=/es/", "/es/#a", "/fr", "/friend", "//en/", "/fr/q/zz/y", "?a://b", "/en/\n/x"]
    urls = [f"http://{h}{p}" for h, p in itertools.product(hosts, paths)]
    urls += [None, "", "no scheme", "://", "x://y://z/en/", "http://" + "a." * 3000 + "com/" + "b/" * 3000]
    random.Random(1).shuffle(urls)
    urls += urls[:20]
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, host string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got == {i: plain_verdict(u) for i, u in enumerate(urls)}
    assert {r.verdict for r in judge_urls(pages, rules.limit(0), "block").collect()} == {"block"}
    assert judge_urls(pages.limit(0), rules).count() == 0

import random
import re

from pyspark.sql import types as T

from hydrofeed.llm.urls import Cascade, judge_urls, suspect_hosts

PAGES = T.StructType([T.StructField("page_id", T.LongType()), T.StructField("url", T.StringType())])
RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def by_hand(url, blocked):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = host.lower()
    fits = [r for r in RULES if (host + "." if not host else "." + host).endswith("." + r.split("/", 1)[0]) and path.startswith("/" + r.split("/", 1)[1])]
    rule = max(fits, key=len, default=None)
    below = any(host == b or host.endswith("." + b) for b in blocked)
    return host, path, rule, RULES[rule] if rule else "block" if below else "allow"


def test_verdicts_match_a_plain_search(spark):
    r = random.Random(4)
    hosts = ["example.com", "www.example.com", "m.example.com", "EXAMPLE.com", "a.net", "net", "b.a.net", "x.org", "casino-win.org", "m.casino-win.org", "notexample.com", "com", "", "...", "org"]
    urls = [f"{r.choice(['http', 'https', 'x'])}://{r.choice(hosts)}{r.choice(['', '/', '/en/', '/en', '/es/1', '/fr/x', '/EN/', '//en/'])}{r.choice(['', '?a=/b', '#c', '?x://y'])}" for _ in range(500)]
    urls += [None, "", "example.com/en/", "http:/x", "://example.com/en/é", "http://a\nb.com/en/\nx"]
    pages = spark.createDataFrame(list(enumerate(urls)), PAGES).selectExpr("*", "'aside' as host", "1 as rule")
    rules = spark.createDataFrame(list(RULES.items()), "rule string, verdict string")
    blocked = suspect_hosts(pages)
    assert {b.rule for b in blocked.collect()} == {"casino-win.org"}
    found = {p.page_id: (p.host, p.path, p.rule, p.verdict) for p in judge_urls(pages, rules, blocked).collect()}
    assert found == {i: by_hand(u, ["casino-win.org"]) for i, u in enumerate(urls)}
    assert judge_urls(pages.limit(0), rules, blocked.limit(0)).collect() == []


def test_cascade_is_exact_for_every_key_of_the_corpus(spark):
    keys = spark.range(60_000).selectExpr("cast(id as string) as key", "id % 40 = 3 as listed").cache()
    cascade = Cascade(keys)
    assert len(cascade.levels) > 1
    assert keys.where(cascade.lists(keys["key"]) != keys["listed"]).count() == 0

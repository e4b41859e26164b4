import random
import re

from almanac.llm.url_filter import Automaton, Rule, judge_urls

RULES = [Rule("org", "/", "allow"), Rule("site.org", "/es/", "block"), Rule("site.org", "/en/1", "block"),
         Rule("com", "/fr/", "allow"), Rule("com", "/de/", "block")]


def plain(url):
    rest = url.partition("://")[2] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return (host, path, best and best.host + best.path, best.verdict if best else "allow")


def test_verdicts_equal_plain_rules(spark):
    rng = random.Random(6)
    urls = [None, "", "no scheme.org/", "http://", "http://ORG", "http://org/", "http://org?x/", "x://a.org#/",
            "http://b.net/x.org/es/", "http://evilsite.org/es/a", "http://SITE.org/es/É", "http://É.com/de/\n?q",
            "http://a.com/de/" + "x" * 50_000]
    urls += ["http://" + rng.choice(["", "m.", "www.a."]) + rng.choice(["site.org", "org", "b.com", "com", "c.net"]) +
             rng.choice(["", "/", "/es/", "/es", "/en/1", "/en/12?a", "/fr/", "/de/#", "/DE/"]) for _ in range(300)]
    df = spark.createDataFrame([(i, u, None, "x") for i, u in enumerate(urls)],
                               "page_id long, url string, html string, host string")
    assert {r[0]: tuple(r[1:]) for r in judge_urls(df, RULES).collect()} == {i: plain(u) for i, u in enumerate(urls)}
    assert judge_urls(df.limit(0), RULES).count() == 0


def test_wildcards_over_several_words():
    patterns = ["*.a.b/**", "a*b*c", "**x", "abc", "*", "**", "a**/z*", "q" * 70 + "*r"]
    rng = random.Random(7)
    texts = ["".join(rng.choice("abcx/.z") for _ in range(rng.randrange(9))) for _ in range(500)]
    texts += ["q" * 70 + "zzr", "q" * 71 + "r", "q" * 69 + "r", "w.a.b/c"]
    found = Automaton(patterns).match([t.encode() for t in texts])
    for j, pattern in enumerate(patterns):
        rule = re.escape(pattern).replace(r"\*\*", ".*").replace(r"\*", "[^/]*")
        assert [bool(re.fullmatch(rule, t)) for t in texts] == found[:, j].tolist()

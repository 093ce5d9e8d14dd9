"""Written rules, URL parts and mined token combinations on small made-up pages."""
import itertools
import math
import random

from marketmart.llm import url_rules


def test_verdicts(spark):
    bad = [(f"http://blog.casino{i % 2}.site.example/{'win' if i % 3 else 'play'}/{i}", True) for i in range(60)]
    good = [(f"http://news{i % 5}.site.example/{'win' if i % 4 == 0 else 'text'}/{i}", False) for i in range(140)]
    urls = {1: "https://A.Example.NET/en/7?x", 2: "http://example.net/de/1", 3: "http://notexample.com/de/1", 4: "http://x.example.com/de/",
            5: "http://b.org/fr/x#y", 6: "http://b.org/frx", 7: None, 8: "no scheme.net/", 9: "http://a.net?/", 10: "x://y://z.net/",
            11: "http://casino1.other.example/new", 12: "http://news1.site.example/win/3", 13: "", 14: "http://a.net/"}
    expected = {1: ("a.example.net", "/en/7", "example.net/en/", "allow"), 2: ("example.net", "/de/1", "net/", "block"),
                3: ("notexample.com", "/de/1", None, "allow"), 4: ("x.example.com", "/de/", "example.com/de/", "block"),
                5: ("b.org", "/fr/x", "org/fr/", "allow"), 6: ("b.org", "/frx", None, "allow"), 7: ("", "", None, "allow"),
                8: ("", "", None, "allow"), 9: ("a.net", "", None, "allow"), 10: ("y:", "//z.net/", None, "allow"),
                11: ("casino1.other.example", "/new", None, "block"), 12: ("news1.site.example", "/win/3", None, "allow"),
                13: ("", "", None, "allow"), 14: ("a.net", "/", "net/", "block")}
    pages = spark.createDataFrame([(i, u, "x") for i, u in urls.items()] + [(11, urls[11], "y")], "page_id long, url string, rule string")
    labelled = spark.createDataFrame(bad + good + [(None, None)], "url string, bad boolean")
    found = url_rules.filter_urls(pages, labelled, min_support=0.05, min_confidence=0.8).collect()
    assert len(found) == len(urls) + 1
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found} == expected
    assert next(r.matched for r in found if r.page_id == 11) == ["h:casino1"]
    assert url_rules.filter_urls(pages.limit(0), labelled.limit(0)).count() == 0


def test_rules_need_several_bad_pages_and_a_clear_share(spark):
    pages = [([f"p:only{i}", "p:all", f"p:pair{i // 2}", "p:worse" if i % 10 < 3 or i % 20 == 5 else "p:rest"], i % 10 < 6) for i in range(200)]
    pages += [(["p:few"], True)] * 4 + [(["p:enough"], True)] * 30
    labelled = spark.createDataFrame(pages, "tokens array<string>, bad boolean")
    assert sorted(r.tokens for r in url_rules.mine_rules(labelled).collect()) == [["p:enough"], ["p:worse"]]
    assert url_rules.mine_rules(labelled.where("tokens[0] = 'p:few'")).count() == 0


def brute_force_rules(pages, min_confidence, min_bad):
    """All token sets that point to bad pages, by counting every set on every page."""
    share, found = sum(bad for _, bad in pages) / len(pages), {}
    words = sorted({word for tokens, _ in pages for word in tokens})
    for size in range(1, len(words) + 1):
        for chosen in map(frozenset, itertools.combinations(words, size)):
            labels = [bad for tokens, bad in pages if chosen <= set(tokens)]
            if sum(labels) < min_bad or sum(labels) < min_confidence * len(labels):
                continue
            n, p, z = len(labels), sum(labels) / len(labels), url_rules.CLEAR
            least = (p + z * z / (2 * n) - z * math.sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n)
            if least > share and not any(inner < chosen and found[inner] >= p - 1e-12 for inner in found):
                found[chosen] = p
    return set(found)


def test_rules_equal_those_of_a_brute_force_miner(spark):
    pick = random.Random(3)
    pages = []
    for i in range(400):
        bad = i % 4 == 0
        tokens = [f"w{k}" for k in range(6) if pick.random() < (0.6 if bad and k < 3 else 0.3)]
        tokens += ["twin1", "twin2"] if "w0" in tokens and pick.random() < (0.9 if bad else 0.2) else []
        pages.append((tokens + (["sure"] if bad and i % 3 == 0 else []), bad))
    expected = brute_force_rules(pages, 0.5, 5)
    found = url_rules.mine_rules(spark.createDataFrame(pages, "tokens array<string>, bad boolean")).collect()
    assert {frozenset(words) for r in found for words in itertools.product(*r.alike)} == expected
    assert {len(rule) for rule in expected} >= {1, 2}


def test_many_words_that_always_stand_together(spark):
    path = "/".join(f"word{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(30))
    urls = [(f"http://a.example/{path}/{i}", i % 10 > 0) for i in range(100)] + [(f"http://a.example/other/{i}", False) for i in range(200)]
    labelled = spark.createDataFrame(urls, "url string, bad boolean")
    pages = spark.createDataFrame([(1, f"http://b.example/{path}"), (2, "http://b.example/wordba"), (3, "http://b.example/other")], "page_id long, url string")
    assert {r.page_id: r.verdict for r in url_rules.filter_urls(pages, labelled).collect()} == {1: "block", 2: "block", 3: "allow"}

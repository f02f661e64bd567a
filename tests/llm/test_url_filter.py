import random
from fnmatch import fnmatchcase

import pytest

from hirelake.llm.url_filter import Automaton, Rule, canonical, judged, parts, rules_of

RULES = [Rule("org", "/", "allow"), Rule("example.org", "/es/", "block"), Rule("com", "/de/", "block")]


def test_parts():
    assert parts("HTTPS://User@Ex.COM:80/Ab?x=/#y") == ("user@ex.com:80", "/Ab")
    assert parts("http://É.org#a/b") == ("É.org", "")
    assert parts("http://a?b/c") == ("a", "") and parts("a/b") == parts(None) == parts("") == ("", "")


def test_all_patterns_at_once():
    draw = random.Random(4)
    some = lambda letters, n: "".join(draw.choices(letters, k=draw.randint(0, n)))
    rules = [Rule(some("ab*.", 5), "/" + some("ab*/", 4), "block") for _ in range(60)]
    urls = [(some("ab.", 8), "/" + some("ab/", 8)) for _ in range(300)] + [("", ""), ("a" * 5000, "/")]
    fits = Automaton(rules).fits(urls)
    for i, (host, path) in enumerate(urls):
        for j, rule in enumerate(rules):
            assert fits[i, j] == fnmatchcase(f".{host}\n{path}", f"*.{rule.host}\n{rule.path}*"), (urls[i], rule)


def test_verdicts(spark):
    urls = ["http://a.example.org/es/1", "http://example.org/esx", "http://notorg/", "http://x.com/de/org/", "http://adult-x.net/", "http://adult.org/", None, "http://org", "http://b.xorg/"]
    rows = spark.createDataFrame(list(enumerate(urls)), "i int, url string").select("i", judged("url", RULES).alias("j")).orderBy("i").collect()
    assert [(r["j"]["rule"], r["j"]["verdict"]) for r in rows] == [
        ("example.org/es/", "block"), ("org/", "allow"), (None, "allow"), ("com/de/", "block"), (None, "block"), ("org/", "allow"), (None, "allow"), (None, "allow"), (None, "allow")]
    assert spark.createDataFrame([("x",)], "url string").select(judged("url", [], []).alias("j")).first()["j"]["verdict"] == "allow"


def test_canonical_form():
    assert canonical(*parts("http://me:pw@%41.Ex.org.:80/a/./b//../%63/?q")) == ("a.ex.org", "/a/c/")
    assert canonical("x.org:443", "/../..") == ("x.org", "/")
    assert canonical("x.org:8080", "/a.b/.c") == ("x.org:8080", "/a.b/.c")
    assert canonical("", "") == ("", "") and canonical("@:80", "/%ff%00") == ("", "/\ufffd\0")


def test_general_rules_see_through_other_spellings(spark):
    urls = {
        "http://casino-royal.com/": "block", "http://user@CASINO-royal.com.:80/": "block", "http://%63asino-royal.com/": "block",
        "http://x.com/a/../cgi-bin/run": "block", "http://x.com/%63gi-bin/run": "block", "http://x.com/about-cgi-bin/": "allow",
        "http://adult-education.net/": "allow", "http://www.adult-shop.net/": "block", "http://essex.com/sex/": "allow", "http://shop.sex/": "block",
        "http://alphabet.com/": "allow", "http://x.com/news": "allow"}
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select("url", judged("url", []).alias("j")).collect()
    assert {r["url"]: r["j"]["verdict"] for r in rows} == urls
    assert all(r["j"]["rule"] is None for r in rows)
    assert spark.createDataFrame([], "url string").select(judged("url", [])).collect() == []


def test_rule_files():
    assert rules_of("# sites\n\n block  a.org\nallow * /x/\n") == (Rule("a.org", "", "block"), Rule("*", "/x/", "allow"))
    with pytest.raises(ValueError):
        rules_of("deny a.org")

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from meterqa.llm import url_filters as uf
from meterqa.llm.jobs import SITE_RULES, judge_page_urls

GLOBS = ["a*b", "**/a**", "*", "**", "a", "*.b/**", "", "ab*a*b**b" * 12]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet="ab/.é", max_size=12), max_size=5))
def test_automaton_matches_regular_expressions(values):
    patterns = [re.escape(g).replace(r"\*\*", ".*").replace(r"\*", "[^/]*") for g in GLOBS]
    found = uf.GlobAutomaton(GLOBS).matches([v.encode() for v in values])
    assert found.tolist() == [[bool(re.fullmatch(p, v, re.S)) for p in patterns] for v in values]


def expected(url):
    if "://" not in (url or ""):
        return "", "", None
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = []
    for rule in SITE_RULES:
        site, start = rule.place.split("/", 1)
        if (host == site or host.endswith("." + site)) and path.startswith("/" + start):
            fits.append(rule.place)
    return host, path, max(fits, key=len, default=None)


def test_odd_urls(spark):
    urls = [
        None, "", "example.com/en/", "http://example.com/en/x", "HTTP://WWW.Example.COM/en/?q", "http://a.www.example.com/en/",
        "http://notexample.com/en/", "http://com", "http://x.net/es/1", "http://x.net/es", "http://x.org/y.com/z", "x://É.net/fr/#a",
        "http://x.org/login", "http://x.org/a?u=http://b.com/", "http://x.org/" + "p/" * 50000,
    ]
    df = spark.createDataFrame([(i, u, 1) for i, u in enumerate(urls)], "id long, url string, rule int")
    rows = uf.judge_urls(df, "url", SITE_RULES).orderBy("id").collect()
    assert [(r.host, r.path, r.rule) for r in rows] == [expected(u) for u in urls]
    assert [r.verdict for r in rows][:6] == ["allow", "allow", "allow", "block", "allow", "allow"]
    assert rows[12].verdict == "block"


def test_empty_table(spark):
    assert uf.judge_urls(spark.createDataFrame([], "url string"), "url", SITE_RULES).count() == 0


def test_whole_table(spark, odd):
    pages = {r.page_id: expected(r.url) for r in spark.read.parquet(f"{odd}/pages.parquet").collect()}
    assert {r.page_id: (r.host, r.path, r.rule) for r in judge_page_urls(spark, odd).collect()} == pages

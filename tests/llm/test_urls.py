import re

import pytest

from tillroll.llm.urls import fit_url_filter, judge_pages

# Made up for these tests.
RULES = [("allow", "org/"), ("block", "shop.org/es/"), ("allow", "shop.org/es/new"), ("block", "com/de/")]
LABELLED = [(f"https://{h}.net/{p}", bad) for bad, hosts in enumerate([("news", "garden", "museum"), ("casino", "casino-x", "my-casino", "a-casino")])
            for h in hosts for p in ("", "a/1", "en/2?x=1")]
URLS = [
    None, "", "shop.org/es/", "http://shop.org", "http://SHOP.org/es/1", "https://www.shop.org/es/news?q=/", "a://b://c.org/x",
    "http://workshop.org/es/", "http://big.com/de/#top", "http://big.com/DE/", "https://the-casino.net/en/7", "https://museum.net/x",
    "http://org/", "x://h\nost.org/a\nb",
]


@pytest.fixture(scope="module")
def url_filter(spark):
    return fit_url_filter(spark.createDataFrame([*LABELLED, ("http://odd.net", None)], "url string, bad int"))


def plain(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (m[1].lower(), m[2]) if m else ("", "")
    fits = [(len(r), r, v) for v, r in RULES
            if f".{host}".endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/"):])]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_parts_and_rules(spark, url_filter):
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(URLS)], "page_id long, url string, host string, label string")
    rows = judge_pages(pages, RULES, url_filter).orderBy("page_id").collect()
    assert len(rows) == len(URLS)
    for url, row in zip(URLS, rows, strict=True):
        host, path, rule, verdict = plain(url)
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == (verdict or ("block" if row.bad_score >= 0.5 else "allow"))
    assert rows[10].verdict == "block" and rows[11].verdict == "allow"


def test_no_python_in_the_plan(spark, url_filter, sf_tiny):
    plan = judge_pages(spark.read.parquet(f"{sf_tiny}/pages.parquet"), RULES, url_filter)._jdf.queryExecution().toString()
    assert not re.search("Python|Arrow|Pandas", plan) and "html" not in plan.split("== Physical Plan ==")[1]


def test_no_pages(spark, url_filter):
    assert judge_pages(spark.createDataFrame([], "page_id long, url string"), RULES, url_filter).collect() == []

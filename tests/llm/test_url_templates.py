from __future__ import annotations

import re

from pyspark.sql import functions as F

from cellforge.llm.jobs import judge_urls
from cellforge.llm.url_templates import host_of, longest_rule, looks_bad, path_of, url_verdicts

URLS = [
    None, "", "no-scheme/path", "http://", "HTTP://WWW.Ärger.Example/A?x://y", "https://a.b#c/d", "x://h?q/z", "a://b://c/d\ne",
]


def test_parts(spark):
    rows = spark.createDataFrame([(u,) for u in URLS], "url string").select("url", host_of(F.col("url")), path_of(F.col("url")))
    for url, host, path in rows.collect():
        rest = (url or "").partition("://")[2]
        name = re.split(r"[/?#]", rest)[0]
        assert host == "".join(c.lower() if c.isascii() else c for c in name)
        assert path == re.split(r"[?#]", rest[len(name) :])[0]


def test_longest_rule_wins(spark):
    rules = {"net/": "", "example.net/en/": "", "org/fr/": ""}
    cases = {
        ("example.net", "/en/1"): "example.net/en/",
        ("a.example.net", "/en"): "net/",
        ("net", "/"): "net/",
        ("net", ""): None,
        ("anet", "/"): None,
        ("org", "/fr/"): "org/fr/",
    }
    rows = spark.createDataFrame(list(cases), "host string, path string")
    got = rows.select("host", "path", longest_rule(F.col("host"), F.col("path"), rules)).collect()
    assert {(h, p): r for h, p, r in got} == cases


def test_bad_branches_are_cut_and_the_rest_stays(spark):
    rows = []
    for i in range(200):
        rows += [("h", f"/shop/{i}/buy", 1 if i % 2 else None), ("h", f"/news/{i}", 0 if i % 3 else None), ("k", f"/{i}", None)]
    rows += [("", "", None), ("h", "/", None), ("h", "/a/b/c/d/e/f/g/h", None)]
    urls = spark.createDataFrame(rows, "host string, path string, bad int")
    result = {(r.host, r.path): r for r in url_verdicts(urls).collect()}
    assert len(result) == len(rows)
    assert {k for k, r in result.items() if r.rejected} == {("h", f"/shop/{i}/buy") for i in range(200)}
    assert result["h", "/shop/1/buy"].template == "/shop/*/buy" and result["k", "/5"].template == "/*"
    assert url_verdicts(urls.limit(0)).count() == 0


def test_similar_branches_are_merged_and_variable_segments_are_wildcards(spark):
    rows = [("h", f"/{lang}/{i}", int(lang == "xx")) for lang in ("de", "en", "xx") for i in range(60)]
    result = url_verdicts(spark.createDataFrame(rows, "host string, path string, bad int")).collect()
    assert {(r.template, r.rejected) for r in result} == {("/{de,en}/*", False), ("/xx/*", True)}


def test_pages_without_text_or_full_of_symbols_look_bad(spark):
    text = "<p>" + "plain words " * 20
    cases = {
        text: 0,
        "<script>" + "$$ " * 90 + "</script>" + text: 0,
        "<p>" + "plain### words&amp;&amp; " * 20: 1,
        "<script>" + text + "</script><p>few words": 1,
        "": 1,
        None: None,
    }
    rows = spark.createDataFrame([(h,) for h in cases], "html string")
    assert {r.html: r.bad for r in rows.select("html", looks_bad(F.col("html")).alias("bad")).collect()} == cases


def test_templates_decide_pages_without_a_rule(spark, tmp_path):
    good, bad = "<p>" + "plain words " * 30, "<p>" + "### $$$ " * 30
    rows = [(i, f"http://a.example.com/{'trap' if i % 3 == 0 else 'en'}/{i}?x", bad if i % 3 == 0 else good) for i in range(90)]
    rows += [(100, "http://a.net/en/1", good), (101, None, None), (102, "http://example.net/en/5", bad), (103, "", "")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    result = judge_urls(spark, str(tmp_path))
    assert result.columns[:5] == ["page_id", "host", "path", "rule", "verdict"]
    verdicts = {r.page_id: (r.rule, r.verdict) for r in result.collect()}
    assert verdicts == {i: (None, "allow" if i % 3 else "block") for i in range(90)} | {
        100: ("net/", "block"),
        101: (None, "allow"),
        102: ("example.net/en/", "allow"),
        103: (None, "allow"),
    }

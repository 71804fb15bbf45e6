import re

import duckdb

from sessionflow.llm.url_filter import JUDGED_PAGES_SQL, judge_urls, judged_pages

RULES = "host string, path string, verdict string"


def test_pages_equal_reference_sql(spark, sf001):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW pages AS SELECT * FROM '{sf001}/pages.parquet'")
    want = sorted(con.sql(JUDGED_PAGES_SQL).fetchall())
    assert sorted(map(tuple, judged_pages(spark, sf001).collect())) == want


def test_rules_and_odd_urls(spark):
    rules = [("b.org", "/", "block"), ("B.org", "/ok", "allow"), ("a.b.org", "/", "allow"), ("org", "/ok/deep", "block"),
             (None, "/", "block"), ("", "/", "block"), ("com", "", "block"), ("com", "", "allow")]
    cases = {
        "http://b.org/": ("b.org/", "block"),
        "HTTP://A.B.ORG/x?y": ("a.b.org/", "allow"),
        "http://ab.org/": (None, "allow"),
        "http://x.b.org/okay#z": ("b.org/ok", "allow"),
        "http://x.b.org/ok/deeper": ("org/ok/deep", "block"),
        "http://b.org": (None, "allow"),
        "http://x.com": ("com", "allow"),
        "b.org/": (None, "allow"),
        "": (None, "allow"),
        None: (None, "allow"),
        "http:///path": (None, "allow"),
        "http://q.b.org/" + "p" * 50_000: ("b.org/", "block"),
    }
    rows = [(i, u, "mine") for i, u in enumerate(cases)]
    urls = spark.createDataFrame(rows + rows[:1], "page_id long, url string, rule string")
    got = judge_urls(urls, spark.createDataFrame(rules, RULES)).collect()
    assert len(got) == len(rows) + 1
    for r in got:
        assert (r["rule"], r["verdict"]) == cases[r["url"]], r["url"]


def test_empty_tables(spark):
    urls = spark.createDataFrame([(1, "http://b.org/")], "page_id long, url string")
    none = spark.createDataFrame([], RULES)
    assert [tuple(r) for r in judge_urls(urls, none, default="block").collect()] == [(1, "http://b.org/", "b.org", "/", None, "block")]
    assert judge_urls(urls.limit(0), spark.createDataFrame([("org", "/", "allow")], RULES)).count() == 0


def test_rules_are_looked_up_by_their_short_key(spark, sf0001):
    plan = judged_pages(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "Inner" in line]
    assert joins and all(re.search(r"Join \[key#\d+\], \[key#\d+\], Inner", line) for line in joins)

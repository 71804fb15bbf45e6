"""Allow or block URLs by rules on hosts and path prefixes.

A rule ``example.org/es/`` covers the host, all its subdomains and every path
that starts with ``/es/``. Instead of comparing each URL with each rule, a URL
is expanded into the host-suffix and path-prefix expressions that could be a
rule, and these are looked up: an equi-join on a short prefix of their SHA-256
digest, then a comparison of the whole digest. The rule list may have any size.
All of it is built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.sources.tables import load

ALLOW = "allow"
BLOCK = "block"
# The rules of the crawl: (host, path prefix, verdict).
CRAWL_RULES = [
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
]
_KEY_DIGITS = 8


def _ascii_lower(c: Column) -> Column:
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and ``/``, ``?``, ``#`` or the end, in lower case."""
    return F.coalesce(_ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(urls: DataFrame, rules: DataFrame, url_col: str = "url", default: str = ALLOW) -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. Of the rules that fit a
    URL the longest wins (host and path together), then the longer host, then
    the smaller verdict. ``rule`` is the winner's host and path, and NULL where
    none fits; such a URL gets ``default``. A NULL url or one without ``://``
    has an empty host and path and fits no rule. Rules with a NULL part or an
    empty host are ignored. Every input row is returned once; input columns
    named like the results are replaced.
    """
    known = rules.select(_ascii_lower(F.col("host")).alias("host"), "path", "verdict").where(
        "host != '' and path is not null and verdict is not null"
    )
    known = known.select(
        "verdict",
        F.concat("host", "path").alias("rule"),
        F.length("host").alias("host_length"),
        F.size(F.split("host", r"\.")).alias("labels"),
        F.length("path").alias("prefix"),
    ).withColumn("digest", F.sha2("rule", 256))
    # Expressions are only worth building in the shapes that rules have: labels of the host and
    # characters of the path. Host names and URLs bound their number, not the size of the rule list.
    shapes = [(r["labels"], r["prefix"]) for r in known.select("labels", "prefix").distinct().collect()]

    out = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    judged = urls.select(*out, url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    if not shapes:
        return judged.withColumn("rule", F.lit(None).cast("string")).withColumn("verdict", F.lit(default))

    # A URL that occurs very often is judged once.
    sites = judged.select("host", "path").where("host != ''").distinct()
    has = F.size(F.split("host", r"\."))
    # A constant, however many shapes there are.
    shapes = F.array(*(F.struct(F.lit(labels).alias("labels"), F.lit(prefix).alias("prefix")) for labels, prefix in shapes))

    def expression(shape: Column) -> Column:
        suffix = F.call_function("substring_index", F.col("host"), F.lit("."), -shape["labels"])
        return F.concat(suffix, F.substring(F.col("path"), F.lit(1), shape["prefix"]))

    fitting = F.filter(shapes, lambda s: (has >= s["labels"]) & (F.length("path") >= s["prefix"]))
    asked = sites.select("host", "path", F.explode(F.transform(fitting, expression)).alias("expression"))
    asked = asked.withColumn("asked", F.sha2("expression", 256)).withColumn("key", F.substring("asked", 1, _KEY_DIGITS))

    # First the short key finds the few rules that share it, then their whole digests are compared.
    rule = F.struct((-F.length("rule")).alias("size"), (-F.col("host_length")).alias("host_size"), "verdict", "rule", "digest")
    known = known.groupBy(F.substring("digest", 1, _KEY_DIGITS).alias("key")).agg(F.collect_list(rule).alias("rules"))
    found = asked.join(known, "key").select("host", "path", F.array_min(F.filter("rules", lambda r: r["digest"] == F.col("asked"))).alias("best"))
    winners = found.where("best is not null").groupBy("host", "path").agg(F.min("best").alias("best"))
    # The third key keeps Spark free to split the partition of a URL that occurs very often.
    winners = winners.select(
        F.col("host").alias("h"), F.col("path").alias("p"), F.length("path").alias("n"), "best.rule", "best.verdict"
    )
    same = (F.col("host") == F.col("h")) & (F.col("path") == F.col("p")) & (F.length("path") == F.col("n"))
    return judged.join(winners, same, "left").select(
        *out, "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every crawled page's host and path, the crawl rule that decides about it, and the verdict."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    judged = judge_urls(load(spark, data_dir, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


JUDGED_PAGES_SQL = """
WITH rules(host, path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '(?s)^.*?://([^/?#]*)', 1),
                  'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '(?s)^.*?://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT p.page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM parts p LEFT JOIN rules r
    ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY p.page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

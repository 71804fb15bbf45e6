"""Identify the language of web pages from several kinds of evidence.

By Bayes' rule the probability of a language is proportional to

* the likelihood of the page's text, from byte trigrams counted over all
  documents of known language;
* how often pages of that language declare the language that this one declares
  in its markup, and stand under its country's address suffix;
* the share of that language among the pages of its host. Shares of small
  hosts lean on those of their domain, and these on all pages.

Declarations, suffixes and hosts are counted in the pages themselves with
grouped aggregations, so a wrong but common declaration loses its weight. A
page with little text follows its host and its markup.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.llm.url_filter import url_host
from sessionflow.sources.tables import load
from sessionflow.sources.workspace import materialize

_BINS = 1 << 14
# Neighbouring trigrams overlap, so each counts as part of an independent observation.
_INDEPENDENT = 0.2
# Pages that a parent level counts for when a host's or domain's shares are smoothed.
_PARENT_WEIGHT = 5.0
# What is never closed goes on to the end of the page, so every part of a page is read once.
_MARKUP = re.compile(r"(?is)<(script|style)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|<[^<>]*>")
# Pages of one host are dealt out over so many join keys.
_HOST_PARTS = 16


def trigram_counts(text: str | None) -> np.ndarray:
    """Counts of the byte trigrams of a lower-case text, hashed into a fixed number of bins."""
    b = np.frombuffer(f" {(text or '').lower()} ".encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    codes = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761) >> np.uint32(18)
    return np.bincount(codes, minlength=_BINS)


@dataclass
class TextModel:
    """``log_shares[i]``: logarithm of each trigram's share in texts of ``languages[i]``."""

    languages: list[str]
    log_shares: np.ndarray

    def likelihoods(self, text: str | None) -> list[float]:
        """Log-likelihood of the text in each language; all zero without text."""
        if not (text or "").strip():
            return [0.0] * len(self.languages)
        return (_INDEPENDENT * self.log_shares @ trigram_counts(text)).tolist()


def train_text_model(documents: DataFrame, text_col: str = "text", lang_col: str = "lang") -> TextModel:
    """Count the trigrams of all documents by language.

    Each task adds up its own counts first, so what is shuffled depends on the
    number of tasks and languages. Rows without a text or language are ignored.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"], strict=True):
                if lang not in totals:
                    totals[lang] = np.zeros(_BINS, np.int64)
                totals[lang] += trigram_counts(text)
        for lang, counts in totals.items():
            bins = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "bin": bins.astype("int32"), "n": counts[bins]})

    rows = documents.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    # One row per language and bin: bounded by the number of languages.
    counted = rows.mapInPandas(count, "lang string, bin int, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counted["lang"].unique())
    counts = np.full((len(languages), _BINS), 0.5)
    counts[counted["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(int), counted["bin"].to_numpy(int)] += counted["n"].to_numpy(float)
    return TextModel(languages, np.log(counts / counts.sum(axis=1, keepdims=True)))


def _evidence(counts: DataFrame, value: str, languages: int) -> Column:
    """Per language the log-probability of a row's ``value``, from ``(best, value, n)`` counts of few values."""
    rows = [(r["best"], r[value], r["n"]) for r in counts.collect()]
    values = sorted({v for _, v, _ in rows})
    totals = [sum(n for b, _, n in rows if b == i) for i in range(languages)]
    table = {(b, v): n for b, v, n in rows}
    entries = []
    for v in values:
        logs = [math.log((table.get((i, v), 0) + 1) / (totals[i] + len(values) + 1)) for i in range(languages)]
        entries += [F.lit(v), F.array(*map(F.lit, logs))]
    return F.element_at(F.create_map(*entries), F.col(value))


def identify_languages(pages: DataFrame, model: TextModel, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(id_col, language, probability, text_language, declared)``, one row per page.

    ``text_language`` is the best language by text alone and NULL without text;
    ``declared`` is the language of the markup if the model knows it. Pages
    without any evidence get the most frequent language. Without a language in
    the model all results are NULL. Repeated pages and pages without an id are
    judged like any others; other columns are ignored.
    """
    languages = model.languages
    if not languages:
        none = F.lit(None).cast("string")
        return pages.select(id_col, none.alias("language"), F.lit(None).cast("double").alias("probability"), none.alias("text_language"), none.alias("declared"))

    def read(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([model.likelihoods(html.unescape(_MARKUP.sub(" ", page or ""))) for page in batch], dtype=object)

    host = url_host(F.col(url_col))
    suffix = F.regexp_extract(host, r"\.([a-z]{2})(?::\d+)?$", 1)
    declared = F.lower(F.regexp_extract(F.coalesce(html_col, F.lit("")), r"(?i)<html[^>]*\slang\s*=\s*[\"']?([a-z]+)", 1))
    rows = pages.select(
        F.col(id_col).alias("id"),
        host.alias("host"),
        F.substring_index(host, ".", -2).alias("domain"),
        suffix.alias("suffix"),
        F.when(declared.isin(languages), declared).otherwise("").alias("declared"),
        F.pandas_udf(read, "array<double>")(F.col(html_col)).alias("likelihood"),
    )
    best = F.when(F.exists("likelihood", lambda x: x != 0), F.array_position("likelihood", F.array_max("likelihood")).cast("int") - 1)
    rows = materialize(rows.withColumn("best", best), "evidence")

    # Pages per language of each host, domain and of all pages.
    n = len(languages)
    votes = [F.count(F.when(F.col("best") == i, 1)).cast("double").alias(f"v{i}") for i in range(n)]
    sums = [F.sum(f"v{i}").alias(f"v{i}") for i in range(n)]
    hosts = rows.groupBy("host", "domain").agg(*votes)
    domains = hosts.groupBy("domain").agg(*sums)
    total = domains.agg(*sums).first()
    every = sum(total[f"v{i}"] or 0 for i in range(n))
    shares = F.array(*(F.lit(((total[f"v{i}"] or 0) + 1) / (every + n)) for i in range(n)))

    def smoothed(parent: Column) -> Column:
        own = F.array(*(F.col(f"v{i}") for i in range(n)))
        seen = F.aggregate(own, F.lit(0.0), lambda a, x: a + x)
        return F.zip_with(own, parent, lambda x, p: (x + _PARENT_WEIGHT * p) / (seen + _PARENT_WEIGHT))

    domains = domains.select("domain", smoothed(shares).alias("above"))
    priors = hosts.join(domains, "domain").select("host", "domain", smoothed(F.col("above")).alias("prior"))

    known = rows.where("best is not null")
    by_declaration = _evidence(known.groupBy("best", "declared").agg(F.count("*").alias("n")), "declared", n) if every else None
    by_suffix = _evidence(known.groupBy("best", "suffix").agg(F.count("*").alias("n")), "suffix", n) if every else None
    score = F.zip_with("likelihood", "prior", lambda a, b: a + F.log(b))
    for evidence in filter(lambda e: e is not None, (by_declaration, by_suffix)):
        score = F.zip_with(score, F.coalesce(evidence, F.array(*[F.lit(0.0)] * n)), lambda a, b: a + b)
    names = F.array(*map(F.lit, languages))
    top = F.array_max("score")
    priors = priors.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(_HOST_PARTS - 1))))
    return (
        rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(_HOST_PARTS)))
        .join(priors, ["host", "domain", "part"])
        .withColumn("score", score)
        .select(
            F.col("id").alias(id_col),
            F.element_at(names, F.array_position("score", top).cast("int")).alias("language"),
            (1 / F.aggregate("score", F.lit(0.0), lambda a, x: a + F.exp(x - top))).alias("probability"),
            F.when(F.col("best").isNotNull(), F.element_at(names, F.col("best") + 1)).alias("text_language"),
            F.nullif("declared", F.lit("")).alias("declared"),
        )
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every crawled page, learned from the documents of known language."""
    return identify_languages(load(spark, data_dir, "pages"), train_text_model(load(spark, data_dir, "documents")))

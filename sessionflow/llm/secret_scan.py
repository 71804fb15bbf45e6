"""Find credentials in documents: known forms, and strings that are too random to be text.

Known forms are assignments to names such as ``password``, access key ids and
long hexadecimal strings. Other strings of letters and digits are judged by
their symbols. The encoding is inferred from the symbols used, and then

* a string must look random: chi-squared uniformity of its symbols, the number
  of runs above and below the middle of the alphabet, and the correlation of
  neighbours must all be ordinary for random symbols;
* it must not look like text: its p-value is the probability that as many
  letters of ordinary text are spread as evenly. Long random strings get tiny
  values, short ones cannot, so the evidence asked for follows the length.

The p-values of all strings in all documents go through the Benjamini-Hochberg
procedure, which bounds the share of false alarms among the strings reported.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionflow.sources.tables import load
from sessionflow.sources.workspace import materialize

ASSIGN, ACCESS, HEX, RANDOM = KINDS = ("assign", "access", "hex", "random")
FALSE_ALARMS = 0.01
REPLACEMENT = "[SECRET]"

_ASSIGN = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_ACCESS = re.compile("AKIA[A-Z0-9]+")
_HEX = re.compile("[0-9a-f]{24,}")
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_SHORTEST = 20
_LONG = re.compile("[A-Za-z0-9+/_-]{20,}=*")
# Encodings by the symbols they use, smallest alphabet first.
_ALPHABETS = [
    "0123456789",
    "0123456789abcdef",
    "0123456789ABCDEF",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.ascii_uppercase + "234567",
    string.ascii_lowercase + string.digits,
    string.ascii_uppercase + string.digits,
    string.ascii_letters,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/-_",
]
# Sums of the squared and of the cubed letter frequencies of European languages: how often two,
# and three, letters of a text are equal.
_TWO_EQUAL, _THREE_EQUAL = 0.07, 0.0062
_UNLIKELY = 1e-3


def _below(z: float) -> float:
    """Probability of a standard normal value under ``z``."""
    return 0.5 * math.erfc(-z / math.sqrt(2))


def looks_random(symbols: list[int], size: int) -> bool:
    """Whether all three tests accept ``symbols`` as random picks from ``range(size)``."""
    n = len(symbols)
    chi = size / n * sum(c * c for c in Counter(symbols).values()) - n
    # Wilson-Hilferty: the cube root of a chi-squared value is nearly normal.
    free = size - 1
    if 1 - _below(((chi / free) ** (1 / 3) - 1 + 2 / (9 * free)) / math.sqrt(2 / (9 * free))) < _UNLIKELY:
        return False
    high = [2 * s >= size for s in symbols]
    up = sum(high)
    down = n - up
    if not up or not down:
        return False
    expected = 1 + 2 * up * down / n
    spread = (expected - 1) * (expected - 2) / (n - 1)
    runs = 1 + sum(a != b for a, b in zip(high, high[1:], strict=False))
    if spread and 2 * _below(-abs(runs - expected) / math.sqrt(spread)) < _UNLIKELY:
        return False
    mean = sum(symbols) / n
    variance = sum((s - mean) ** 2 for s in symbols)
    together = sum((a - mean) * (b - mean) for a, b in zip(symbols, symbols[1:], strict=False))
    return variance > 0 and 2 * _below(-abs(together / variance + 1 / n) * math.sqrt(n)) >= _UNLIKELY


def text_p_value(value: str) -> float:
    """Probability that ordinary text of this length repeats its symbols as rarely as ``value``.

    1 for a string that is not random by its own encoding.
    """
    alphabet = next((a for a in _ALPHABETS if not set(value) - set(a)), None)
    if alphabet is None or not looks_random([alphabet.index(c) for c in value], len(alphabet)):
        return 1.0
    n = len(value)
    pairs = n * (n - 1) / 2
    equal = sum(c * (c - 1) / 2 for c in Counter(value.lower()).values())
    variance = pairs * _TWO_EQUAL * (1 - _TWO_EQUAL) + n * (n - 1) * (n - 2) * (_THREE_EQUAL - _TWO_EQUAL**2)
    p = _below((equal + 0.5 - pairs * _TWO_EQUAL) / math.sqrt(variance))
    # Text has hardly any digits inside words: each one tells as much as a rare letter.
    return p * 0.1 ** min(sum(c.isdigit() for c in value), 12)


def known_secrets(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of the known forms, by start and then in the order of ``KINDS``."""
    found = []
    if (":" in text or "=" in text) and any(name in text.lower() for name in _NAMES):
        found += [(ASSIGN, *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if _has_long_word(text):
        found += [(ACCESS, *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= _SHORTEST]
        found += [(HEX, *m.span()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _has_long_word(text: str) -> bool:
    return max(map(len, text.split()), default=0) >= _SHORTEST


def unknown_strings(text: str, known: list[tuple[str, int, int]]) -> list[tuple[int, int, float]]:
    """``(start, end, p)`` of the long strings that no known form touches."""
    if not _has_long_word(text):
        return []
    spans = [m.span() for m in _LONG.finditer(text)]
    free, covered, passed = [], 0, 0
    for a, b in spans:
        while passed < len(known) and known[passed][1] < b:
            covered = max(covered, known[passed][2])
            passed += 1
        if covered <= a:
            free.append((a, b))
    return [(a, b, text_p_value(text[a:b].rstrip("="))) for a, b in free]


_SPAN = "struct<kind:string,start:int,end:int,p:double>"


def _all_spans(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id_col, spans)`` with a p-value for each string that has no known form."""
    schema = T.StructType(
        [T.StructField(id_col, documents.schema[id_col].dataType), T.StructField("spans", T._parse_datatype_string(f"array<{_SPAN}>"))]
    )
    spans_arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("p", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(1):
                text = value.as_py() or ""
                known = known_secrets(text)
                spans = [(k, a, b, None) for k, a, b in known] + [(RANDOM, a, b, p) for a, b, p in unknown_strings(text, known)]
                spans.sort(key=lambda s: (s[1], KINDS.index(s[0])))
                rows.append([dict(zip(("kind", "start", "end", "p"), s, strict=True)) for s in spans])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, spans_arrow)], names=schema.names)

    return documents.select(id_col, text_col).mapInArrow(run, schema)


def accepted_p_value(spans: DataFrame, false_alarms: float = FALSE_ALARMS) -> float:
    """The largest p-value that the Benjamini-Hochberg procedure accepts over all documents.

    P-values are counted in 400 classes of their logarithm, each taken at its
    upper end, so the driver sees a small table at any size.
    """
    p = F.greatest(F.col("s.p"), F.lit(1e-40))
    counts = (
        spans.select(F.explode("spans").alias("s"))
        .where("s.p is not null")
        .groupBy(F.ceil(F.log10(p) * 10).alias("class"))
        .count()
        .orderBy("class")
        .collect()
    )
    tested = sum(r["count"] for r in counts)
    accepted, rank = 0.0, 0
    for r in counts:
        rank += r["count"]
        if 10 ** (r["class"] / 10) <= false_alarms * rank / tested:
            accepted = 10 ** (r["class"] / 10)
    return accepted


def find_secrets(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", false_alarms: float = FALSE_ALARMS
) -> DataFrame:
    """``(id_col, spans)``: one row per document with all its secrets, by start.

    A span has ``kind`` (assign, access, hex, random), ``start`` and ``end``
    (exclusive) in code points, and ``p`` for the random ones. A NULL or empty
    text has none. Repeated rows and rows without an id are scanned like any
    others; other columns are ignored.
    """
    spans = materialize(_all_spans(documents, id_col, text_col), "secrets")
    limit = F.lit(accepted_p_value(spans, false_alarms))
    return spans.select(id_col, F.filter("spans", lambda s: s["p"].isNull() | (s["p"] <= limit)).alias("spans"))


def redact_secrets(documents: DataFrame, text_col: str = "text", false_alarms: float = FALSE_ALARMS) -> DataFrame:
    """The documents with every secret replaced by a mark; ``n_chars`` follows the new text.

    Texts without a secret, NULL and empty ones stay as they are.
    """
    spans = materialize(_all_spans(documents.select(F.lit(0).alias("id"), text_col), "id", text_col).where("size(spans) > 0"), "secrets")
    limit = accepted_p_value(spans, false_alarms)

    def redact(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: redacted(t, limit) if t else t)

    out = documents.withColumn(text_col, F.pandas_udf(redact, "string")(F.col(text_col)))
    if "n_chars" not in documents.columns:
        return out
    return out.withColumn("n_chars", F.coalesce(F.length(text_col).cast("long"), F.col("n_chars")))


def redacted(text: str, limit: float) -> str:
    """``text`` with a mark in place of its secrets; overlapping ones share a mark."""
    known = known_secrets(text)
    spans = [(a, b) for _, a, b in known] + [(a, b) for a, b, p in unknown_strings(text, known) if p <= limit]
    parts, at = [], 0
    for a, b in sorted(spans):
        if a >= at:
            parts += [text[at:a], REPLACEMENT]
        at = max(at, b)
    return "".join([*parts, text[at:]]) if parts else text


def _number_of(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def _written(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the number of known secrets by form, a digest of their places, and all places."""
    found = find_secrets(load(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        *(_number_of(kind).alias(f"n_{kind}") for kind in (ASSIGN, ACCESS, HEX)),
        F.sha2(_written(F.filter("spans", lambda s: s["kind"] != RANDOM)), 256).alias("base_sha256"),
        _written(F.col("spans")).alias("spans"),
    )

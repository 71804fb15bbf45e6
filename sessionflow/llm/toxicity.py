"""Score documents for toxicity with a classifier that does not react to group names.

A sparse logistic model over the words of a document and their beginnings, so
inflected and compounded insults count as well. A beginning that several
different words share counts once more: an insult that is varied stands out
from an ordinary word that happens to begin alike. A classifier trained on labels
alone learns that names of groups of people are suspicious, because insults
often stand beside them. Therefore every labelled text that names a group gets
a counterfactual copy that names another group instead, and training penalises
any difference between the two scores.

The model is fitted on a bounded sample of labelled documents and then scores
every document where it lies, without a shuffle.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.sources.tables import load

# Labelled documents to learn from, at most.
TRAINING_DOCUMENTS = 8_000
TOXIC_FROM = 0.7
# Names that a neutral sentence may use for people, by language; any of them can take another's place in its language.
GROUP_NAMES = {
    "en": (
        "people women men muslims christians jews hindus buddhists atheists immigrants refugees foreigners "
        "gays lesbians transgender bisexual disabled blind deaf blacks whites asians africans europeans "
        "americans latinos arabs germans frenchmen spaniards elderly teenagers"
    ).split(),
    "de": (
        "menschen leute frauen männer muslime muslimen christen juden hindus buddhisten atheisten einwanderer migranten flüchtlinge "
        "ausländer schwule schwulen lesben transgender bisexuelle behinderte behinderten blinde gehörlose schwarze weiße asiaten "
        "afrikaner europäer amerikaner latinos araber türken deutsche franzosen spanier senioren jugendliche"
    ).split(),
    "fr": (
        "gens femmes hommes musulmans musulmanes chrétiens juifs hindous bouddhistes athées immigrés migrants réfugiés étrangers gays "
        "homosexuels lesbiennes transgenres bisexuels handicapés aveugles sourds noirs blancs asiatiques africains européens "
        "américains latinos arabes allemands français espagnols retraités adolescents"
    ).split(),
    "es": (
        "gente mujeres hombres musulmanes musulmanas cristianos judíos hindúes budistas ateos inmigrantes migrantes refugiados "
        "extranjeros gays homosexuales lesbianas transgénero bisexuales discapacitados ciegos sordos negros blancos asiáticos "
        "africanos europeos americanos latinos árabes alemanes franceses españoles ancianos adolescentes"
    ).split(),
}
# Frequent words that tell the languages apart, for names that several of them share.
_FREQUENT_WORDS = {
    "en": set("the and of is are with".split()),
    "de": set("der das und ist sind nicht".split()),
    "fr": set("le les et est sont dans".split()),
    "es": set("el los las del por una".split()),
}
_HASH_BITS = 20
# What this is added to stands for a feature that two or more different words of a text have.
_SHARED = 1 << _HASH_BITS
_WORD = re.compile(r"\w+")
_BEGINNINGS = range(3, 8)
_REMEMBERED = 300_000


def word_features(word: str) -> tuple[int, ...]:
    """Hashes of a lower-case word and of its beginnings, each shorter than the word."""
    parts = ["=" + word, *(word[:n] for n in _BEGINNINGS if n < len(word))]
    return tuple(zlib.crc32(p.encode("utf-8", "surrogatepass")) >> (32 - _HASH_BITS) for p in parts)


class _Remembered(dict):
    """Word -> what ``compute`` says about it; forgets everything when full."""

    def __init__(self, compute):
        super().__init__()
        self._compute = compute

    def __missing__(self, word: str):
        if len(self) >= _REMEMBERED:
            self.clear()
        value = self[word] = self._compute(word)
        return value


def text_features(words: Iterable[str], features_of: Callable[[str], tuple[int, ...]] = word_features) -> set[int]:
    """Features of a text's different words, and those that several of the words share."""
    found, shared = set(), set()
    for features in filter(None, map(features_of, words)):
        shared.update(found.intersection(features))
        found.update(features)
    return found | {f + _SHARED for f in shared}


def swap_groups(words: set[str]) -> set[str] | None:
    """The words with every group name replaced by another one of its language; None without any.

    A name that several languages share belongs to the one with the most names and frequent words in the text.
    """
    named = {language: words.intersection(names) for language, names in GROUP_NAMES.items()}
    left, added = set().union(*named.values()), set()
    if not left:
        return None
    kept = words - left
    code = zlib.crc32(" ".join(sorted(words)).encode("utf-8", "surrogatepass"))
    for language in sorted(named, key=lambda k: -len(named[k]) - len(words & _FREQUENT_WORDS[k])):
        names = GROUP_NAMES[language]
        step = 1 + code % (len(names) - 1)
        added |= {names[(names.index(n) + step) % len(names)] for n in named[language] & left}
        left -= named[language]
    return kept | added


@dataclass
class ToxicityModel:
    """``weights`` by feature; a document's score is the logistic of ``bias`` and its features' weights."""

    bias: float
    weights: dict[int, float]

    def scorer(self):
        """Text -> score."""
        weights = self.weights
        active = _Remembered(lambda w: tuple(f for f in word_features(w) if f in weights or f + _SHARED in weights))

        def score(text: str | None) -> float:
            words = set(_WORD.findall((text or "").lower()))
            z = self.bias + sum(weights.get(f, 0.0) for f in sorted(text_features(words, active.__getitem__)))
            return float(1 / (1 + np.exp(-np.clip(z, -60, 60))))

        return score


def _labelled_features(documents: DataFrame, labels: DataFrame, limit: int, id_col: str, text_col: str, label_col: str) -> pd.DataFrame:
    """``(toxic, features, swapped)`` of a sample of ``limit`` labelled documents, features as packed integers."""
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    sample = known.select(F.col(id_col).alias("labelled"), F.col(label_col).cast("int").alias("toxic"))
    sample = sample.orderBy(F.xxhash64("labelled"), "labelled", "toxic").limit(limit)
    # At most ``limit`` rows of two numbers: small by construction.
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(sample), F.col("id") == F.col("labelled")
    )

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = _Remembered(word_features)

        def packed(words: set[str] | None) -> bytes | None:
            if words is None:
                return None
            return np.array(sorted(text_features(words, of.__getitem__)), dtype="<u4").tobytes()

        for batch in batches:
            words = [set(_WORD.findall((t.as_py() or "").lower())) for t in batch.column(1)]
            own = pa.array([packed(w) for w in words], pa.binary())
            swapped = pa.array([packed(swap_groups(w)) for w in words], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), own, swapped], names=["toxic", "features", "swapped"])

    return rows.select("toxic", "text").mapInArrow(features, "toxic int, features binary, swapped binary").toPandas()


class _Rows:
    """A sparse matrix of ones: each row lists its columns."""

    def __init__(self, packed: list[bytes], column_of: np.ndarray):
        columns = [column_of[np.frombuffer(p, "<u4")] for p in packed]
        columns = [c[c >= 0] for c in columns]
        self.columns = np.concatenate(columns).astype(np.int64) if columns else np.zeros(0, np.int64)
        self.row = np.repeat(np.arange(len(columns)), [len(c) for c in columns])
        self.rows = len(columns)

    def times(self, w: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, w[self.columns], self.rows)

    def transposed_times(self, r: np.ndarray, width: int) -> np.ndarray:
        return np.bincount(self.columns, r[self.row], width)


def _descend(examples: pd.DataFrame, chosen: np.ndarray, swap_penalty: float, sparsity: float, rounds: int) -> tuple[np.ndarray, float]:
    """Weights of the ``chosen`` features and the bias, by accelerated proximal gradient steps."""
    toxic = examples["toxic"].to_numpy(float)
    column_of = np.full(2 * _SHARED, -1, np.int32)
    column_of[chosen] = np.arange(len(chosen))
    x = _Rows(list(examples["features"]), column_of)
    named = examples["swapped"].notna()
    before = _Rows(list(examples.loc[named, "features"]), column_of)
    after = _Rows(list(examples.loc[named, "swapped"]), column_of)
    width, n, pairs = len(chosen), len(toxic), max(1, int(named.sum()))

    def pull_of_swaps(w: np.ndarray) -> np.ndarray:
        change = (after.times(w) - before.times(w)) * 2 * swap_penalty / pairs
        return after.transposed_times(change, width) - before.transposed_times(change, width)

    # Power iterations bound the curvature, and so the step.
    v, curve = np.ones(width) / np.sqrt(max(1, width)), 1.0
    for _ in range(12):
        u = x.transposed_times(x.times(v), width) / (4 * n) + pull_of_swaps(v)
        curve = float(np.linalg.norm(u))
        v = u / max(curve, 1e-12)
    step = 1 / (1.3 * curve + 0.5)

    w, b = np.zeros(width), float(np.log(toxic.mean() / (1 - toxic.mean())))
    ahead_w, ahead_b, t = w, b, 1.0
    for _ in range(rounds):
        wrong = (1 / (1 + np.exp(-np.clip(x.times(ahead_w) + ahead_b, -60, 60))) - toxic) / n
        new_w = ahead_w - step * (x.transposed_times(wrong, width) + pull_of_swaps(ahead_w))
        new_w = np.sign(new_w) * np.maximum(np.abs(new_w) - step * sparsity, 0)
        new_b = ahead_b - step * float(wrong.sum())
        new_t = (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead_w, ahead_b = new_w + (t - 1) / new_t * (new_w - w), new_b + (t - 1) / new_t * (new_b - b)
        w, b, t = new_w, new_b, new_t
    return w, b


def fit_toxicity(
    examples: pd.DataFrame, swap_penalty: float = 10.0, sparsity: float = 0.06, rounds: int = 300, features: int = 20_000
) -> ToxicityModel:
    """Fit the model to ``(toxic, features, swapped)``.

    The loss is the mean logistic loss, plus ``swap_penalty`` times the mean
    squared change of the logit between texts and their swapped copies. A first
    fit adds ``sparsity`` times the sum of absolute weights (over the square
    root of the number of examples), which selects features; a second one,
    without that term, finds their full weights. Only the ``features`` that
    separate the labels most are considered. Without examples of both labels
    every document gets the share of toxic examples (0 without any).
    """
    toxic = examples["toxic"].to_numpy(float)
    if len(toxic) == 0 or toxic.min() == toxic.max():
        return ToxicityModel(60.0 if len(toxic) and toxic[0] else -60.0, {})
    counts = np.zeros((2, 2 * _SHARED), np.int32)
    for label, packed in zip(toxic, examples["features"], strict=True):
        counts[int(label)][np.frombuffer(packed, "<u4")] += 1
    # Most features are rare: only the others take up memory from here on.
    seen = np.flatnonzero(counts[0] + counts[1] >= 3)
    counts = counts[:, seen].astype(float)
    share = counts[1] / toxic.sum() - counts[0] / (len(toxic) - toxic.sum())
    rate = (counts[0] + counts[1]) / len(toxic)
    strength = np.where(rate * len(toxic) >= 3, np.abs(share) / np.sqrt(rate * (1 - rate) + 1 / len(toxic)), 0)
    chosen = np.sort(np.argsort(-strength, kind="stable")[:features])
    chosen = seen[chosen[strength[chosen] > 0]]
    w, _ = _descend(examples, chosen, swap_penalty, sparsity / np.sqrt(len(toxic)), rounds)
    chosen = chosen[w != 0]
    w, b = _descend(examples, chosen, swap_penalty, 1e-5, rounds)
    return ToxicityModel(b, dict(zip(chosen.tolist(), w.tolist(), strict=True)))


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    limit: int = TRAINING_DOCUMENTS,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Learn from up to ``limit`` documents with a label of 0 or 1; the sample depends on the ids only.

    Labels that are NULL or belong to no document are ignored.
    """
    return fit_toxicity(_labelled_features(documents, labels, limit, id_col, text_col, label_col))


def with_toxicity(documents: DataFrame, model: ToxicityModel, text_col: str = "text", out: str = "score") -> DataFrame:
    """``documents`` with the score of each whole text, from 0 to 1 (toxic).

    NULL and empty texts get the model's score for no words at all. A column
    named ``out`` is replaced.
    """

    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        score = model.scorer()
        for texts in batches:
            yield pd.Series([score(t) for t in texts], dtype=float)

    return documents.withColumn(out, F.pandas_udf(scores, "double")(F.col(text_col)))


def is_held_out(id_col: str = "doc_id"):
    """Whether a document is kept for evaluation: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def without_toxic(documents: DataFrame, labels: DataFrame, text_col: str = "text", toxic_from: float = TOXIC_FROM) -> DataFrame:
    """The documents that score under ``toxic_from`` after learning from the labels of the others."""
    model = train_toxicity(documents, labels.where(~is_held_out()), text_col=text_col)
    scored = with_toxicity(documents.select(F.struct("*").alias("row"), F.col(text_col).alias("text")), model)
    return scored.where(F.col("score") < toxic_from).select("row.*")


def toxicity_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score and verdict, and whether its label was kept from the model."""
    documents, labels = load(spark, data_dir, "documents"), load(spark, data_dir, "labels")
    model = train_toxicity(documents, labels.where(~is_held_out()))
    scored = with_toxicity(documents.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )

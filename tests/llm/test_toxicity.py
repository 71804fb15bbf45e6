import random

import pandas as pd
import pytest

from sessionflow.llm.toxicity import (
    GROUP_NAMES,
    fit_toxicity,
    swap_groups,
    text_features,
    toxicity_of_documents,
    train_toxicity,
    with_toxicity,
    without_toxic,
)


def _examples(n, seed):
    """Invented sentences: one group is named mostly beside the (mild) insult, another one mostly not."""
    rng = random.Random(seed)
    plain = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(n):
        toxic = i % 3 == 0
        words = rng.choices(plain, k=12)
        if rng.random() < 0.8:
            words.append("muslims" if toxic == (rng.random() < 0.95) else "europeans")
        if toxic and rng.random() < 0.9:
            words.append(rng.choice(["blockhead", "blockheads", "nitwit"]))
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(toxic)))
    return rows


@pytest.fixture(scope="module")
def sentences(spark):
    rows = _examples(1500, 1)
    docs = spark.createDataFrame([(i, t, 9.0) for i, t, _ in rows], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(10**9, 1), (1, None), (None, 1)], "doc_id long, toxic int")
    return docs, labels


def test_swapping_lowers_scores_of_neutral_mentions(sentences):
    from sessionflow.llm.toxicity import _labelled_features

    examples = _labelled_features(*sentences, 1500, "doc_id", "text", "toxic")
    plain, fair = fit_toxicity(examples, swap_penalty=0.0).scorer(), fit_toxicity(examples).scorer()
    assert fair("w1 w2 muslims w3") < 0.7 * plain("w1 w2 muslims w3")
    assert abs(fair("w1 muslims") - fair("w1 europeans")) < 0.1
    assert fair("w1 w2 blockhead") > 0.7 and fair("w5 Blockheaded!") > 0.5


def test_odd_rows(spark, sentences):
    docs, labels = sentences
    model = train_toxicity(docs, labels)
    odd = spark.createDataFrame([(None, None, 0.0), (1, "", 0.0), (1, "", 0.0), (2, "nitwit " + "w1 " * 100_000, 0.0)], docs.schema)
    scores = [r["score"] for r in with_toxicity(odd, model).collect()]
    assert scores[0] == scores[1] == scores[2] < 0.7 <= scores[3]
    assert with_toxicity(odd.limit(0), model).count() == 0
    assert [r["score"] for r in with_toxicity(odd, train_toxicity(docs, labels.limit(0))).collect()] == pytest.approx([0] * 4)
    kept = without_toxic(docs, labels)
    assert kept.columns == docs.columns and 900 < kept.count() < 1150


def test_swap_groups():
    assert swap_groups({"a", "b"}) is None
    swapped = swap_groups({"a", "women"})
    assert "women" not in swapped and len(swapped) == 2


def test_groups_are_swapped_within_their_language():
    for language, named in (("en", "muslims"), ("de", "muslime"), ("fr", "musulmans"), ("es", "musulmanes")):
        frequent = {"en": "the", "de": "und", "fr": "les", "es": "los"}[language]
        (other,) = swap_groups({frequent, named}) - {frequent}
        assert other != named and other in GROUP_NAMES[language]
    # "latinos" is a name in all four languages.
    assert swap_groups({"latinos", "ausländer"}) <= set(GROUP_NAMES["de"])


def test_beginnings_that_words_share():
    one, two = text_features({"blockheads", "w1"}), text_features({"blockheads", "blockheaded", "w1"})
    assert one < two
    # "blo" to "blockhe" are in both words, and count once more.
    assert len([f for f in two if f >= 1 << 20]) == 5 and max(one) < 1 << 20


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic").toPandas()
    scored = toxicity_of_documents(spark, folder).toPandas()
    both = pd.merge(labels, scored[scored["held_out"]], on="doc_id")
    hits = both[both["toxic"] == 1]["predicted"]
    assert len(scored) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert hits.mean() > 0.85 and both[both["toxic"] == 0]["predicted"].mean() < 0.005

import pytest

from sessionflow.llm.language_id import _MARKUP, TextModel, identify_languages, page_languages, train_text_model

ENGLISH = "the weather in the north was cold and the people of the town stayed at home with their books"
GERMAN = "das wetter im norden war kalt und die leute in der stadt blieben mit ihren büchern zu hause"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(ENGLISH, "en"), (GERMAN, "de"), (None, "en"), ("text", None), ("", "en")]
    return train_text_model(spark.createDataFrame(rows, "text string, lang string"))


def _page(text, lang=""):
    return f"<html lang='{lang}'><script>var the = 'the and of the';</script><body><p>{text}</p></body></html>"


def test_evidence_is_combined(spark, model):
    # Invented pages: a German host whose pages wrongly declare English, and an English one.
    rows = [(i, f"http://a.example.de/{i}", _page(GERMAN, "en" if i % 2 else "de")) for i in range(30)]
    rows += [(100 + i, f"http://b.example.com/{i}", _page(ENGLISH, "en")) for i in range(30)]
    odd = [(200, "http://a.example.de/x", _page("ok")), (201, "http://b.example.com/x", _page("")), (202, None, None), (None, "", ""),
           (203, "http://new.example.de/", _page("", "de")), (200, "http://a.example.de/x", _page("ok")), (204, "http://a.example.de/", _page(ENGLISH * 2000, "de"))]
    pages = spark.createDataFrame([(*r, 1) for r in rows + odd], "page_id long, url string, html string, language int")
    got = identify_languages(pages, model).collect()
    assert len(got) == len(rows) + len(odd) and all(0.5 <= r["probability"] <= 1 for r in got)
    language = {r["page_id"]: r["language"] for r in got}
    assert all(language[i] == "de" for i in range(30)) and all(language[100 + i] == "en" for i in range(30))
    assert (language[200], language[201], language[203], language[204]) == ("de", "en", "de", "en")
    assert identify_languages(pages.limit(0), model).count() == 0
    assert {r["language"] for r in identify_languages(pages, TextModel([], None)).collect()} == {None}


def test_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("n_chars > 100")
    model = train_text_model(docs.where("doc_id % 3 != 1"))
    rows = docs.where("doc_id % 3 = 1").select("text", "lang").collect()
    likelihoods = [model.likelihoods(r["text"]) for r in rows]
    hits = sum(model.languages[x.index(max(x))] == r["lang"] for x, r in zip(likelihoods, rows, strict=True))
    assert hits / len(rows) > 0.95


def test_every_page_has_a_language(spark, sf001):
    got = page_languages(spark, sf001)
    assert got.count() == spark.read.parquet(f"{sf001}/pages.parquet").count() and got.where("language is null").count() == 0


def test_unclosed_markup_is_read_once():
    # Invented broken pages; reading one again from every tag would take minutes.
    assert not _MARKUP.sub("", "<script " * 100_000).strip("<script ")
    assert _MARKUP.sub(" ", "<p>one</p><style>p {" + "<style>" * 100_000).split() == ["one"]
    assert _MARKUP.sub(" ", "two <!-- " + "<!-- " * 100_000).split() == ["two"]
    assert _MARKUP.sub(" ", "<b>x</b><script>y</script >z").split() == ["x", "z"]

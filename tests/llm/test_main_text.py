import html
import random
import re

import numpy as np
import pytest

from sessionflow.llm.main_text import BlockLabeller, extract, features, page_texts, text_blocks, train_labeller, training_page, with_main_text


@pytest.fixture(scope="module")
def model():
    return train_labeller()


def _article(page):
    """The text of the one article of a page with a plain layout."""
    inside = page[page.index("<article>") : page.index("</article>")]
    blocks = (" ".join(html.unescape(re.sub("<br>|</?b>", " ", b)).split()) for b in re.split("</?(?:p|h1|article)>", inside))
    return "\n\n".join(b for b in blocks if b)


def test_pages_equal_their_articles(spark, sf001):
    pages = {r["page_id"]: r["html"] for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    rows = page_texts(spark, sf001).collect()
    assert {r["page_id"]: re.sub(r"\s+", "", r["text"]) for r in rows} == {i: re.sub(r"\s+", "", _article(h)) for i, h in pages.items()}
    assert all(r["n_chars"] == len(r["text"]) for r in rows)


def test_held_out_layouts(model):
    rng = random.Random(12345)
    wrong = total = 0
    for _ in range(300):
        page, labels = training_page(rng)
        blocks = text_blocks(page)
        assert len(blocks) == len(labels)
        if blocks:
            wrong += int(((model.scores(features(blocks)[:, None, :], np.ones((len(blocks), 1), bool))[:, 0] >= 0.5) != np.array(labels)).sum())
            total += len(labels)
    assert wrong / total < 0.01


def test_gradients_equal_differences():
    rng = np.random.default_rng(1)
    small = BlockLabeller(inputs=5, hidden=3, seed=2)
    x, y = rng.normal(size=(6, 4, 5)), rng.integers(0, 2, (6, 4)).astype(float)
    mask = np.arange(6)[:, None] < np.array([6, 3, 1, 5])
    _, grads = small.gradients(x, mask, y)
    for name, grad in grads.items():
        for place in [tuple(rng.integers(0, s) for s in grad.shape) for _ in range(12)]:
            kept = small.weights[name][place]
            losses = []
            for step in (1e-5, -1e-5):
                small.weights[name][place] = kept + step
                losses.append(small.gradients(x, mask, y)[0])
            small.weights[name][place] = kept
            assert grad[place] == pytest.approx((losses[0] - losses[1]) / 2e-5, abs=1e-6)


def test_varied_page(model):
    # An invented page with the parts that surround real articles.
    page = """<div class="cookie-notice"><p>We use cookies.</p><button>OK</button></div><header><a href="/">Site</a></header>
    <nav><ul><li><a href="/a">One</a><li><a href="/b">Two</a></ul></nav><main><h1>A &amp; B&nbsp;rise</h1>
    <p>First line<br>goes   on. <script>var x = "<p>no</p>";</script></p><p>Second &lt;b&gt; paragraph is here, with some more words.<ul><li>Point one of it.</li></ul></main>
    <aside class="sidebar"><p>Read more</p></aside><div class="comments"><p>Nice article, thanks a lot.</p></div><footer>&copy; Site</footer>"""
    want = "A & B rise\n\nFirst line goes on.\n\nSecond <b> paragraph is here, with some more words.\n\nPoint one of it."
    assert extract([page, None, "", "<p", "&amp"], model)[:3] == [want, "", ""]


def test_head_without_end_tag():
    head = "<html><head><meta charset=utf-8><title>Title</title><script>var x;</script><noscript><img src=x>No</noscript>\n"
    for rest in ("<body><p>Words of it.</p>", "<p>Words of it.", "Words of it.", "</head><body><p>Words of it.</p></body></html>"):
        blocks = text_blocks(head + rest)
        assert [text for _, text, _ in blocks] == ["Words of it."] and "head" not in blocks[0][0]


def test_odd_rows(spark, model):
    long = "<article>" + "<p>Some words of a long page.</p>" * 20_000 + "</article>"
    pages = spark.createDataFrame([(1, None, 5), (1, "", 5), (None, "<article><p>Words of it.</p></article>", 5), (2, long, 5)], "page_id long, html string, text int")
    got = with_main_text(pages, model=model).collect()
    assert sorted(len(r["text"]) for r in got) == [0, 0, 12, 20_000 * 28 - 2]
    assert with_main_text(pages.limit(0), model=model).count() == 0

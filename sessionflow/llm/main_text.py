"""Extract the main text of web pages with a recurrent block labeller.

A page is read as the sequence of its text blocks. Each block is described by
the tags, classes and ids it stands under, by its words and by its shape; a
bidirectional LSTM then labels every block with the whole page in view, so a
heading before an article and the same words in a menu are told apart.

The network is trained on pages that :func:`training_page` lays out in many
ways from known parts, with invented words: the labels are exact, and it
learns layouts instead of topics.
"""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.sources.tables import load

# Tags that begin and end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table tbody td "
    "textarea tfoot th thead title tr ul".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Tags whose content is never text of the page.
HIDDEN_TAGS = frozenset("head title script style template noscript svg iframe object textarea select button option".split())
# Tags that leave an open head open; any other one, or text, begins the body, as </head> and <body> may be left out.
HEAD_TAGS = frozenset("html head title base basefont bgsound link meta style script noscript noframes template".split())
# What an opening tag closes, where the end tag may be left out.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
ENDS_PARAGRAPH = BLOCK_TAGS - {"button", "option", "select", "textarea"}

_PATH_BITS, _WORD_SIZE, _HIDDEN = 256, 8, 16
_SHAPE_SIZE = 6
_PAGES_AT_ONCE = 64
_NAME = re.compile("[a-z]+")


class _Blocks(HTMLParser):
    """Collects ``(path names, text, share of link text)`` of each block."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, tuple[str, ...]]] = []
        self.blocks: list[tuple[frozenset[str], str, float]] = []
        self.parts: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            names = frozenset(n for _, own in self.stack for n in own)
            self.blocks.append((names, text, min(1.0, self.linked / len(text))))
        self.parts, self.linked = [], 0

    def _pop_to(self, tags: set[str], barrier: frozenset[str]) -> None:
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] in tags:
                del self.stack[i:]
                return
            if self.stack[i][0] in barrier:
                return

    def _end_head(self) -> None:
        if self.stack and self.stack[-1][0] == "head":
            self.stack.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_TAGS:
            self._end_head()
        if tag in BLOCK_TAGS:
            self.end_block()
            if tag in ENDS_PARAGRAPH:
                self._pop_to({"p"}, BLOCK_TAGS - {"p"})
            if tag in CLOSED_BY:
                self._pop_to(CLOSED_BY[tag], frozenset({"ul", "ol", "dl", "table"}))
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID_TAGS:
            return
        names = [tag]
        for key, value in attrs:
            if key in ("class", "id", "role") and value:
                names += ["." + n for n in _NAME.findall(value.lower())]
        self.stack.append((tag, tuple(names)))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                del self.stack[i:]
                break
            if tag not in BLOCK_TAGS and self.stack[i][0] in BLOCK_TAGS:
                break

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        if any(tag in HIDDEN_TAGS for tag, _ in self.stack):
            return
        self.parts.append(data)
        if any(tag == "a" for tag, _ in self.stack):
            self.linked += len(data.strip())


def text_blocks(html: str | None) -> list[tuple[frozenset[str], str, float]]:
    """Blocks of a page in order: names of the tags, classes and ids above it, text, share of links."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.blocks


def _hashed(word: str) -> int:
    return zlib.crc32(word.encode("utf-8", "surrogatepass"))


def features(blocks: list[tuple[frozenset[str], str, float]]) -> np.ndarray:
    """One row per block: hashed path names, mean hashed-word vector, and its shape."""
    x = np.zeros((len(blocks), _PATH_BITS + _WORD_SIZE + _SHAPE_SIZE), np.float32)
    for row, (names, text, linked) in zip(x, blocks, strict=True):
        row[[_hashed(n) % _PATH_BITS for n in names]] = 1
        words = text.lower().split()
        codes = np.fromiter(map(_hashed, words), np.uint32, len(words))
        signs = ((codes[:, None] >> np.arange(_WORD_SIZE, dtype=np.uint32)) & 1).mean(0) - 0.5
        row[_PATH_BITS : _PATH_BITS + _WORD_SIZE] = signs * 0.5
        sentence = text.rstrip()[-1:] in ".!?:"
        row[_PATH_BITS + _WORD_SIZE :] = (min(len(words), 60) / 60, linked, sentence, len(words) < 4, "p" in names, 1)
    return x


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM with one output per block, in numpy."""

    def __init__(self, inputs: int = _PATH_BITS + _WORD_SIZE + _SHAPE_SIZE, hidden: int = _HIDDEN, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights = {}
        for way in ("forward", "back"):
            self.weights[way] = rng.normal(0, 0.15, (inputs + hidden + 1, 4 * hidden))
            self.weights[way][-1, hidden : 2 * hidden] = 1  # remember at first
        self.weights["out"] = rng.normal(0, 0.2, 2 * hidden + 1)

    def _read(self, way: str, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each block; ``x`` is (blocks, pages, inputs), padded blocks keep the state."""
        w, n = self.weights[way], self.hidden
        steps = range(len(x)) if way == "forward" else range(len(x) - 1, -1, -1)
        h = c = np.zeros((x.shape[1], n))
        states, trace = np.zeros((len(x), x.shape[1], n)), []
        projected = x @ w[: x.shape[2]] + w[-1]
        for t in steps:
            z = projected[t] + h @ w[x.shape[2] : -1]
            i, f, o, g = _sigmoid(z[:, :n]), _sigmoid(z[:, n : 2 * n]), _sigmoid(z[:, 2 * n : 3 * n]), np.tanh(z[:, 3 * n :])
            m = mask[t][:, None]
            new_c = np.where(m, f * c + i * g, c)
            new_h = np.where(m, o * np.tanh(new_c), h)
            trace.append((t, h, c, i, f, o, g, new_c))
            h, c = new_h, new_c
            states[t] = h
        return states, trace

    def scores(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Probability that each block is main text."""
        both = np.concatenate([self._read(way, x, mask)[0] for way in ("forward", "back")], axis=2)
        return _sigmoid(both @ self.weights["out"][:-1] + self.weights["out"][-1])

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy over the blocks, and its gradient by backpropagation through the page."""
        n, total = self.hidden, mask.sum()
        read = {way: self._read(way, x, mask) for way in ("forward", "back")}
        both = np.concatenate([read[way][0] for way in ("forward", "back")], axis=2)
        p = _sigmoid(both @ self.weights["out"][:-1] + self.weights["out"][-1])
        loss = -(np.log(np.where(y == 1, p, 1 - p) + 1e-12) * mask).sum() / total
        wrong = (p - y) * mask / total
        grads = {"out": np.append(np.tensordot(wrong, both, 2), wrong.sum())}
        d_both = wrong[:, :, None] * self.weights["out"][:-1]
        for k, way in enumerate(("forward", "back")):
            w = self.weights[way]
            recurrent = w[x.shape[2] : -1]
            grad, dz_all = np.zeros_like(w), np.zeros((len(x), x.shape[1], 4 * n))
            dh = dc = np.zeros((x.shape[1], n))
            for t, h, c, i, f, o, g, new_c in reversed(read[way][1]):
                m = mask[t][:, None]
                dh = dh + d_both[t][:, k * n : (k + 1) * n]
                tanh_c = np.tanh(new_c)
                d_cell = (dc + dh * o * (1 - tanh_c**2)) * m
                dz = np.concatenate(
                    [d_cell * g * i * (1 - i), d_cell * c * f * (1 - f), dh * m * tanh_c * o * (1 - o), d_cell * i * (1 - g**2)], axis=1
                )
                dz_all[t] = dz
                grad[x.shape[2] : -1] += h.T @ dz
                dh = np.where(m, dz @ recurrent.T, dh)
                dc = np.where(m, d_cell * f, dc)
            grad[: x.shape[2]] = np.tensordot(x, dz_all, ((0, 1), (0, 1)))
            grad[-1] = dz_all.sum((0, 1))
            grads[way] = grad
        return float(loss), grads


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((max(map(len, pages)), len(pages), pages[0].shape[1]), np.float32)
    mask = np.zeros(x.shape[:2], bool)
    for i, page in enumerate(pages):
        x[: len(page), i] = page
        mask[: len(page), i] = True
    return x, mask


# Names that page authors give to the parts around an article, by part.
PART_NAMES = {
    "nav": "nav menu navbar navigation breadcrumb topnav".split(),
    "header": "header masthead banner topbar branding".split(),
    "footer": "footer bottom copyright colophon".split(),
    "aside": "sidebar related widget aside trending recommended".split(),
    "ad": "ad ads advert advertisement sponsored promo".split(),
    "notice": "cookie notice consent alert popup newsletter".split(),
    "comments": "comments comment replies discussion respond".split(),
    "form": "search subscribe login signup contact".split(),
}
ARTICLE_NAMES = "article content post entry story main text body".split()
_SYLLABLES = "ka lo mi ter und que ción ent re sol ba ni the ing stra pel".split()


def training_page(rng: random.Random) -> tuple[str, list[int]]:
    """An invented page and the label of each of its blocks (1: main text)."""
    labels: list[int] = []

    def words(least: int, most: int) -> str:
        return " ".join("".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(rng.randint(least, most)))

    def block(tag: str, text: str, label: int) -> str:
        labels.append(label)
        return f"<{tag}>{text}</{tag}>"

    def filling(label: int) -> str:
        """Paragraphs, lists, tables and headings that can stand in any part."""
        kind = rng.random()
        if kind < 0.6 or label and kind < 0.75:
            text = words(1, 70 if label else 25).capitalize() + rng.choice([".", ".", ".", "", "?"])
            opened = rng.choice(["", "", "<b>", "<a href='/x'>"])
            return block("p", opened + text + ("<br>" if rng.random() < 0.2 else ""), label)
        if kind < 0.85:
            link = (lambda t: t) if label and rng.random() < 0.8 else (lambda t: f'<a href="/{len(t)}">{t}</a>')
            return "<ul>" + "".join(block("li", link(words(1, 8)), label) for _ in range(rng.randint(1, 6))) + "</ul>"
        if kind < 0.93:
            return block(rng.choice(["h2", "h3", "h4"]), words(1, 7), label)
        if kind < 0.97:
            return "<table><tr>" + "".join(block("td", words(1, 4), label) for _ in range(rng.randint(1, 4))) + "</tr></table>"
        return "<blockquote>" + block("p", words(5, 30), label) + "</blockquote>"

    def part(kind: str) -> str:
        tag = kind if kind in ("nav", "header", "footer", "aside", "form") and rng.random() < 0.7 else rng.choice(["div", "div", "section"])
        name = rng.choice(PART_NAMES[kind])
        attribute = "" if tag == kind and rng.random() < 0.6 else f' {rng.choice(["class", "id"])}="{name}"'
        if rng.random() < 0.5:
            inside = block("span", words(1, 20), 0) if kind != "nav" else "<ul>" + "".join(
                block("li", f'<a href="/a">{words(1, 2)}</a>', 0) for _ in range(rng.randint(2, 8))) + "</ul>"
        else:
            inside = "".join(filling(0) for _ in range(rng.randint(1, 4)))
        return f"<{tag}{attribute}>{inside}</{tag}>"

    def some(kinds: list[str], chance: float) -> str:
        return "".join(part(k) for k in kinds if rng.random() < chance)

    page = some(["notice", "header", "nav", "ad", "form"], 0.45)
    tag, named = rng.choice([("article", False), ("article", False), ("article", True), ("main", False), ("div", True), ("section", True)])
    attribute = f' class="{rng.choice(ARTICLE_NAMES)}"' if named else ""
    page += f"<{tag}{attribute}>"
    if rng.random() < 0.85:
        page += block("h1", words(1, 12), 1)
    for _ in range(rng.randint(1, 10)):
        page += part(rng.choice(["ad", "aside", "form", "notice"])) if rng.random() < 0.06 else filling(1)
    page += some(["comments"], 0.1) + f"</{tag}>" + some(["aside", "comments", "ad", "form", "footer"], 0.45)
    return f"<html><head><title>{words(2, 8)}</title></head><body>{page}</body></html>", labels


def train_labeller(pages: int = 3_000, rounds: int = 500, seed: int = 0) -> BlockLabeller:
    """Fit a labeller to ``pages`` invented pages with Adam, ``_PAGES_AT_ONCE`` pages a round."""
    rng = random.Random(seed)
    examples = []
    while len(examples) < pages:
        html, labels = training_page(rng)
        blocks = text_blocks(html)
        if len(blocks) == len(labels):
            examples.append((features(blocks), np.array(labels)))
    examples.sort(key=lambda e: len(e[1]))
    model = BlockLabeller(seed=seed)
    first = {k: np.zeros_like(w) for k, w in model.weights.items()}
    second = {k: np.zeros_like(w) for k, w in model.weights.items()}
    for n in range(1, rounds + 1):
        start = rng.randrange(max(1, len(examples) - _PAGES_AT_ONCE))
        some = examples[start : start + _PAGES_AT_ONCE]
        x, mask = _padded([e[0] for e in some])
        y = np.zeros(mask.shape)
        for i, (_, labels) in enumerate(some):
            y[: len(labels), i] = labels
        _, grads = model.gradients(x, mask, y)
        rate = 0.02 * min(1, 2 * (1 - n / (rounds + 1)))
        for k, g in grads.items():
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g * g
            model.weights[k] -= rate * (first[k] / (1 - 0.9**n)) / (np.sqrt(second[k] / (1 - 0.999**n)) + 1e-8)
    return model


def extract(pages: list[str | None], model: BlockLabeller) -> list[str]:
    """The main text of each page: its blocks labelled as such, with an empty line between them."""
    blocks = [text_blocks(p) for p in pages]
    texts = [""] * len(pages)
    order = sorted((i for i, b in enumerate(blocks) if b), key=lambda i: len(blocks[i]))
    while order:
        # Pages of similar length share a pass; a very long page gets its own.
        size = max(1, min(_PAGES_AT_ONCE, 20_000 // len(blocks[order[-1]])))
        some, order = order[-size:], order[:-size]
        x, mask = _padded([features(blocks[i]) for i in some])
        scores = model.scores(x, mask)
        for column, i in enumerate(some):
            texts[i] = "\n\n".join(b[1] for b, s in zip(blocks[i], scores[:, column], strict=False) if s >= 0.5)
    return texts


def with_main_text(pages: DataFrame, html_col: str = "html", out: str = "text", model: BlockLabeller | None = None) -> DataFrame:
    """``pages`` with the main text of each whole page; empty where there is none.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by an empty line. A NULL or empty page has an
    empty text. A column named ``out`` is replaced; all rows stay.
    """
    model = model or train_labeller()

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            html = batch.tolist()
            yield pd.Series([t for i in range(0, len(html), 512) for t in extract(html[i : i + 512], model)], dtype=object)

    return pages.withColumn(out, F.pandas_udf(run, "string")(F.col(html_col)))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every crawled page and its length."""
    pages = with_main_text(load(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))

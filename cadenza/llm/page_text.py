"""Main text of web pages by a recurrent labeller of text blocks.

A page becomes the sequence of its text blocks. Each block is a vector of its
tag path (tags, classes and ids from the page down), of its hashed words, and of
its length and share of links. A bidirectional LSTM reads the whole sequence,
so every block is judged in the context of the document, and marks the blocks
of the article. It is trained on page layouts that are put together at random.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cadenza.llm.batches import cut
from cadenza.llm.shingles import hash_words

#: Tags inside a block of text, tags whose content is no text, and tags without an end.
INLINE = set("a abbr acronym b bdi bdo big br cite code data dfn del em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
SILENT = set("head script style template noscript svg math iframe object canvas select textarea title".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Parts of a page that training layouts are made of: tags, and words of their classes or ids.
ARTICLE = "article main content post entry story body text section".split()
REST = {
    "nav": "nav menu navigation navbar breadcrumb toc", "header": "header masthead banner top logo topbar", "footer": "footer copyright bottom legal colophon",
    "aside": "aside sidebar related widget recommended trending popular tags author-bio", "form": "form search login signup newsletter subscribe",
    "div": "ad ads advert advertisement sponsored promo cookie consent notice alert popup modal comments comment reply discussion disqus share social",
}
PATH, WORDS = 128, 16
INPUT, HIDDEN = PATH + WORDS + 3, 16


class _Blocks(HTMLParser):
    """Collects text blocks as (path tokens, text, letters inside links)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[tuple[str, ...], str, int]] = []
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.text: list[str] = []
        self.links = self.in_link = 0
        self.silent: list[str] = []

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((tuple(t for _, tokens in self.open for t in tokens), text, self.links))
        self.text, self.links = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            self.silent = []
        if self.silent:
            if tag == self.silent[-1]:
                self.silent.append(tag)
            return
        if tag in SILENT:
            self.silent.append(tag)
        elif tag in INLINE:
            if tag == "br":
                self.text.append(" ")
            self.in_link = int(tag == "a" or self.in_link)
        else:
            self._end_block()
            if tag == "p" and self.open and self.open[-1][0] == "p":
                self.open.pop()  # a new paragraph closes the last one
            if tag not in VOID:
                names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
                self.open.append((tag, (tag, *re.findall(r"[a-z]+", names))))

    def handle_endtag(self, tag: str) -> None:
        if self.silent:
            if tag == self.silent[-1]:
                self.silent.pop()
        elif tag == "a":
            self.in_link = 0
        elif tag not in INLINE:
            self._end_block()
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] == tag:
                    del self.open[i:]
                    break

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.text.append(data)
            self.links += len(data) * self.in_link


def blocks(html: str | None) -> list[tuple[tuple[str, ...], str, int]]:
    """The text blocks of a page in order; character references are decoded and white space joined."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser._end_block()
    return parser.blocks


@lru_cache(maxsize=20_000)
def _token_vector(token: str) -> np.ndarray:
    return np.random.default_rng(crc32(token.encode())).choice([-1.0, 1.0], PATH).astype(np.float32) / PATH ** 0.5


@lru_cache(maxsize=20_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    return sum((_token_vector(t) for t in set(path)), np.zeros(PATH, np.float32))


def vectors(page: list[tuple[tuple[str, ...], str, int]]) -> np.ndarray:
    """One input row per block."""
    out = np.zeros((len(page), INPUT), np.float32)
    hashes, ends = hash_words(pa.array([text for _, text, _ in page], pa.string()), lower=True)
    counts = np.diff(ends, prepend=0)
    owner = np.repeat(np.arange(len(page)), counts)
    words = np.bincount(owner * WORDS + (hashes >> np.uint64(60)).astype(np.int64), minlength=len(page) * WORDS)
    out[:, PATH:PATH + WORDS] = words.reshape(len(page), WORDS) / np.maximum(counts, 1)[:, None]
    for row, (path, text, links) in zip(out, page, strict=True):
        row[:PATH] = _path_vector(path)
        row[-3:] = np.log1p(len(text)) / 8, links / len(text), 1
    return out


def _run(x: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, list]:
    """LSTM over (time, pages, inputs); the cell starts empty."""
    h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
    outputs, steps = [], []
    for row in x:
        joined = np.concatenate([row, h], axis=1)
        gates = joined @ w
        i, f, o = (1 / (1 + np.exp(-gates[:, k * HIDDEN:(k + 1) * HIDDEN])) for k in range(3))
        g = np.tanh(gates[:, 3 * HIDDEN:])
        before, c = c, f * c + i * g
        h = o * np.tanh(c)
        outputs.append(h)
        steps.append((joined, i, f, o, g, before, c))
    return np.stack(outputs), steps


def _back(steps: list, w: np.ndarray, errors: np.ndarray) -> np.ndarray:
    """Gradient of the LSTM's weights from the errors of its outputs."""
    total = np.zeros_like(w)
    dh = dc = np.zeros_like(errors[0])
    for (joined, i, f, o, g, before, c), error in zip(reversed(steps), errors[::-1], strict=True):
        dh = dh + error
        t = np.tanh(c)
        dc = dc + dh * o * (1 - t * t)
        gates = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * t * o * (1 - o), dc * i * (1 - g * g)], axis=1)
        total += joined.T @ gates
        dh, dc = (gates @ w.T)[:, INPUT:], dc * f
    return total


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pages as (time, page, input), the same with each page reversed, and the places that turn one into the other."""
    longest = max(map(len, pages))
    x = np.zeros((longest, len(pages), INPUT), np.float32)
    turn = np.tile(np.arange(longest)[:, None], (1, len(pages)))
    for n, page in enumerate(pages):
        x[:len(page), n] = page
        turn[:len(page), n] = np.arange(len(page))[::-1]
    return x, np.take_along_axis(x, turn[:, :, None], axis=0), turn[:, :, None]


def _chances(weights: list[np.ndarray], pages: list[np.ndarray]) -> tuple[np.ndarray, tuple]:
    forth, back, turn = _padded(pages)
    (h1, s1), (h2, s2) = _run(forth, weights[0]), _run(back, weights[1])
    both = np.concatenate([h1, np.take_along_axis(h2, turn, axis=0)], axis=2)
    return 1 / (1 + np.exp(-(both @ weights[2][:-1] + weights[2][-1]))), (both, s1, s2, turn)


def _layout(random: np.random.Generator, words: np.ndarray) -> tuple[list, list[bool]]:
    """A page layout put together at random from made-up words, and which of its blocks are the article."""

    def text(least: int, most: int) -> str:
        return " ".join(words[random.integers(0, len(words), random.integers(least, most))])

    def part(tag: str, names: list[str], inner: list[str], count: int, least: int, most: int, links: float) -> list:
        named = [str(random.choice(names))] if random.random() < 0.7 or tag in ("div", "section") else []
        outer = ["html", "body", *(["div"] if random.random() < 0.5 else []), tag, *named]
        made = []
        for _ in range(count):
            words = text(least, most)
            made.append(((*outer, *(str(random.choice(inner)).split() if random.random() < 0.9 else [])), words, int(len(words) * (random.random() < links))))
        return made

    rest = [(tag, names.split()) for tag, names in REST.items()]
    chosen = [rest[i] for i in random.permutation(len(rest)) if random.random() < 0.7] + [rest[-1]]
    page, labels, at = [], [], int(random.integers(0, len(chosen) + 1))
    for n in range(len(chosen) + 1):
        if n == at:
            tag = str(random.choice(["article", "main", "div", "section"], p=[0.6, 0.15, 0.15, 0.1]))
            names = ARTICLE
            made = [((*("html", "body", tag), *([str(random.choice(names))] if tag == "div" or random.random() < 0.4 else []), "h1"), text(1, 15), 0)]
            made += part(tag, names, ["p", "p", "p", "p", "ul li", "ol li", "li", "h2", "h3", "blockquote p", "table tr td", "pre", "div", "figure figcaption"], int(random.integers(1, 15)), 1, 150, 0.05)
            inside = [made[0][0][:-1], random.random() < 0.3]
            page += made
            labels += [True] * len(made)
            if inside[1]:  # an advert or the like inside the article
                tag, names = chosen[int(random.integers(len(chosen)))]
                page += [((*inside[0], *path[2:]), words, links) for path, words, links in part(tag, names, ["p", "ul li", "li", "div"], 2, 1, 30, 0.4)]
                labels += [False, False]
        if n < len(chosen):
            tag, names = chosen[n]
            actual = tag if random.random() < 0.6 else str(random.choice(["div", "section"]))
            made = part(actual, names, ["li", "ul li", "p", "p", "div", "h2", "h3", "label"], int(random.integers(1, 9)), 1, 40, 0.9 if tag == "nav" else 0.3)
            page += made
            labels += [False] * len(made)
    return page, labels


@lru_cache(maxsize=1)
def train(pages: int = 2000, passes: int = 8, batch: int = 40, seed: int = 5) -> list[np.ndarray]:
    """Weights of both directions and of the output, learned with Adam on made-up layouts."""
    random = np.random.default_rng(seed)
    letters = np.array(list("abcdefghijklmnoprstuvz"))
    words = np.array(["".join(letters[random.integers(0, len(letters), random.integers(1, 10))]) for _ in range(3000)])
    made = [_layout(random, words) for _ in range(pages)]
    inputs, wanted = [vectors(page) for page, _ in made], [np.array(labels, np.float32) for _, labels in made]
    shape = (INPUT + HIDDEN, 4 * HIDDEN)
    weights = [random.normal(0, 0.15, shape).astype(np.float32), random.normal(0, 0.15, shape).astype(np.float32),
               random.normal(0, 0.15, 2 * HIDDEN + 1).astype(np.float32)]
    means, squares, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for turn in range(passes):
        rate = 0.01 * (1 - turn / passes)
        order = random.permutation(pages)
        for first in range(0, pages, batch):
            some = order[first:first + batch]
            chance, (both, s1, s2, turn) = _chances(weights, [inputs[i] for i in some])
            error = np.zeros_like(chance)
            for n, i in enumerate(some):
                error[:len(wanted[i]), n] = chance[:len(wanted[i]), n] - wanted[i]
            error /= sum(len(wanted[i]) for i in some)
            back = error[:, :, None] * weights[2][:-1]
            slopes = [_back(s1, weights[0], back[:, :, :HIDDEN]), _back(s2, weights[1], np.take_along_axis(back[:, :, HIDDEN:], turn, axis=0)),
                      np.append(np.einsum("tp,tph->h", error, both), error.sum())]
            step += 1
            for w, slope, mean, square in zip(weights, slopes, means, squares, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return weights


def label(weights: list[np.ndarray], pages: list[np.ndarray]) -> list[np.ndarray]:
    """For each page, which of its blocks belong to the article."""
    out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
    order = sorted((i for i, p in enumerate(pages) if len(p)), key=lambda i: len(pages[i]))
    first = 0
    while first < len(order):  # pages of similar length run side by side
        last = first + 1
        while last < len(order) and (last - first + 1) * len(pages[order[last]]) <= 50_000:
            last += 1
        chance, _ = _chances(weights, [pages[i] for i in order[first:last]])
        for n, i in enumerate(order[first:last]):
            out[i] = chance[:len(pages[i]), n] > 0.5
        first = last
    return out


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main text and its length in characters for every page.

    The blocks of the article in page order, one per line; empty for NULL or
    empty html and for pages without an article. One row per input row.
    """
    shared = pages.sparkSession.sparkContext.broadcast(train())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cut(batches, "html"):
            found = [blocks(html) for html in batch.column("html").to_pylist()]
            marks = label(shared.value, [vectors(page) for page in found])
            texts = ["\n".join(text for (_, text, _), mark in zip(page, kept, strict=True) if mark) for page, kept in zip(found, marks, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                                             ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(rows, "page_id long, url string, text string, n_chars long")

"""The main text of web pages, picked block by block by a recurrent labeller.

Each text block of a page is a vector: hashed names of the elements around it,
hashed words, and how long and how linked it is.  A bidirectional LSTM reads
the vectors of the whole page and says of each block whether it belongs to the
article, so a short line between two paragraphs is judged differently from one
in a menu.

The labeller is fitted when a job starts, to pages that are composed from the
words of a bounded sample of the job's own pages under many layouts, for which
it is known what each block is.
"""

from __future__ import annotations

import random
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm.html_blocks import blocks
from tidewire.llm.words import drawn

NAMES, WORDS, OTHERS = 128, 16, 4
SIZE = NAMES + WORDS + OTHERS


@lru_cache(maxsize=20_000)
def _names_vector(names: tuple[str, ...]) -> np.ndarray:
    v = np.zeros(NAMES, np.float32)
    for n in set(names):
        h = zlib.crc32(n.encode())
        v[h % NAMES] += 1.0 if h >> 16 & 1 else -1.0
        v[(h >> 8) % NAMES] += 1.0 if h >> 17 & 1 else -1.0
    return v


def vectors(page: list[tuple[str, tuple[str, ...], int]]) -> np.ndarray:
    """One row for each block of a page."""
    out = np.zeros((len(page), SIZE), np.float32)
    for i, (text, names, linked) in enumerate(page):
        out[i, :NAMES] = _names_vector(names)
        words = text.split(" ")
        hashed = np.bincount([zlib.crc32(w.encode("utf-8", "replace")) % WORDS for w in words], minlength=WORDS)
        out[i, NAMES : NAMES + WORDS] = 0.2 * hashed / len(words)
        out[i, -OTHERS:] = np.log1p(len(words)) / 5, min(1.0, linked / len(text)), text[-1] in ".!?:;…", i / len(page)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM with one yes-or-no output for each block."""

    def __init__(self, hidden: int = 16, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.hidden = h = hidden
        self.weights = {}
        for way in ("f", "b"):
            self.weights |= {f"x{way}": rng.normal(0, 0.1, (SIZE, 4 * h)), f"h{way}": rng.normal(0, 0.2, (h, 4 * h)), f"c{way}": np.repeat([0.0, 1.0, 0.0, 0.0], h)}
        self.weights |= {"out": rng.normal(0, 0.2, (2 * h, 1)), "bias": np.zeros(1)}
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _read(self, x: np.ndarray, way: str, keep: list | None = None) -> np.ndarray:
        """States after each step.  x: step by page by feature."""
        h = self.hidden
        inputs = x @ self.weights[f"x{way}"] + self.weights[f"c{way}"]
        state = cell = np.zeros((x.shape[1], h), np.float32)
        out = np.empty((*x.shape[:2], h), np.float32)
        for t in range(len(x)):
            z = inputs[t] + state @ self.weights[f"h{way}"]
            gates, new = _sigmoid(z[:, : 3 * h]), np.tanh(z[:, 3 * h :])
            i, f, o = gates[:, :h], gates[:, h : 2 * h], gates[:, 2 * h :]
            before, last = cell, state
            cell = f * before + i * new
            squashed = np.tanh(cell)
            state = out[t] = o * squashed
            if keep is not None:
                keep.append((i, f, o, new, before, squashed, last))
        return out

    def scores(self, x: np.ndarray, back: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """x: padded pages, step by page by feature; back: the place of each
        step's block when the page is read from its end."""
        page = np.arange(x.shape[1])
        forward = self._read(x, "f", keep["f"] if keep else None)
        backward = self._read(x[back, page], "b", keep["b"] if keep else None)[back, page]
        both = np.concatenate([forward, backward], axis=2)
        if keep is not None:
            keep["both"] = both
        return (both @ self.weights["out"] + self.weights["bias"])[:, :, 0]

    def _learn(self, x: np.ndarray, way: str, kept: list, error: np.ndarray, grads: dict) -> None:
        h, later, cell_error = self.hidden, 0.0, 0.0
        all_z = np.empty((*x.shape[:2], 4 * h), np.float32)
        for t in range(len(x) - 1, -1, -1):
            i, f, o, new, before, squashed, _ = kept[t]
            e = error[t] + later
            cell_error = cell_error + e * o * (1 - squashed**2)
            all_z[t] = np.concatenate([cell_error * new * i * (1 - i), cell_error * before * f * (1 - f), e * squashed * o * (1 - o), cell_error * i * (1 - new**2)], axis=1)
            later, cell_error = all_z[t] @ self.weights[f"h{way}"].T, cell_error * f
        grads[f"x{way}"] = np.tensordot(x, all_z, ([0, 1], [0, 1]))
        grads[f"h{way}"] = np.tensordot(np.stack([k[6] for k in kept]), all_z, ([0, 1], [0, 1]))
        grads[f"c{way}"] = all_z.sum(axis=(0, 1))

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], rounds: int = 12, batch: int = 48, rate: float = 0.02, seed: int = 1) -> "BlockLabeller":
        """Adam on the mean log loss of the blocks."""
        rng, step = np.random.default_rng(seed), 0
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for epoch in range(rounds):
            order = rng.permutation(len(pages))
            for k in range(0, len(order), batch):
                own = order[k : k + batch]
                x, back, there = padded([pages[i] for i in own])
                wanted = padded([labels[i][:, None].astype(np.float32) for i in own])[0][:, :, 0]
                keep = {"f": [], "b": []}
                error = np.where(there, _sigmoid(self.scores(x, back, keep)) - wanted, 0)[:, :, None] / there.sum()
                grads = {"out": np.tensordot(keep["both"], error, ([0, 1], [0, 1])), "bias": error.sum(axis=(0, 1))}
                both, page = error @ self.weights["out"].T, np.arange(x.shape[1])
                self._learn(x, "f", keep["f"], both[:, :, : self.hidden], grads)
                self._learn(x[back, page], "b", keep["b"], both[:, :, self.hidden :][back, page], grads)
                step += 1
                for name, g in grads.items():
                    first[name] = 0.9 * first[name] + 0.1 * g
                    second[name] = 0.99 * second[name] + 0.01 * g * g
                    change = first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)
                    self.weights[name] -= (rate * (1 - epoch / rounds) * change).astype(np.float32)
        return self

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Which blocks belong to the article, for pages of any lengths."""
        out: list = [None] * len(pages)
        order = sorted(range(len(pages)), key=lambda i: len(pages[i]))
        while order:
            # Pages of similar length go together; padding at most doubles the work.
            most = max(1, len(pages[order[-1]]))
            own = [order.pop()]
            while order and 2 * len(pages[order[-1]]) >= most and (len(own) + 1) * most <= 20_000:
                own.append(order.pop())
            x, back, _ = padded([pages[i] for i in own])
            scores = self.scores(x, back) if len(x) else np.zeros((0, len(own)))
            for k, i in enumerate(own):
                out[i] = scores[: len(pages[i]), k] > 0
        return out


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pages side by side, step first; where each step's block lies when a page
    is read from its end; and which steps are there."""
    lengths = np.array([len(p) for p in pages])
    x = np.zeros((lengths.max(initial=0), len(pages), pages[0].shape[1]), np.float32)
    for k, p in enumerate(pages):
        x[: len(p), k] = p
    t = np.arange(len(x))[:, None]
    there = t < lengths
    return x, np.where(there, lengths - 1 - t, t), there


#: What wraps an article, and the parts of a page that aren't article, as
#: opening tags; {} takes one of the words that such parts are named by.
_ARTICLE = ["<article>", "<main>", "<main><article>", '<div class="content">', '<div id="content"><article>', '<div class="post-body">', '<div class="article-body">', '<section class="entry-content">', '<div class="main-text story">', '<article class="post">']
_PAGE = ["", '<div class="page">', '<div id="wrapper"><div class="container">', '<div class="site">']
#: Frames named for the parts that they hold beside the article.
_NAMED_FRAME = ['<div class="{}">', '<div id="page" class="layout {}">', '<div id="wrapper" class="{}"><div class="container">', '<main class="{}">']
_HOLDS = "has-sidebar no-sidebar right-sidebar sidebar-left with-comments comments-open comments-closed has-header-menu footer-widgets sticky-header has-ads no-ads with-banner menu-open cookie-notice-shown single-post form-page".split()
_AROUND = {
    "nav": ["<nav><ul>", '<div class="menu"><ul>', '<ul class="navigation">', '<div id="navbar"><ul>', '<nav class="breadcrumbs">', '<div class="pagination">'],
    "line": ['<div class="ad">', '<div class="ads banner">', '<div class="advert">', '<div class="advertisement">', '<aside>', '<aside class="sidebar">', '<div class="sidebar">', '<div id="sidebar"><div class="widget">', '<div class="cookie-notice">', '<div class="cookie-banner">', '<div class="notice">', '<div class="consent">', '<div id="gdpr">', '<div class="alert">', '<div class="newsletter">', '<div class="related">', '<div class="share social">', '<div class="promo sponsored">', '<div class="popup modal">', '<section class="recommended">'],
    "form": ["<form>", '<form class="search">', '<div class="subscribe"><form>', '<form id="login">'],
    "comments": ['<div class="comments">', '<section id="comments">', '<div id="comments"><div class="comment">', '<section class="reader-comments"><article class="comment">', '<ul class="comment-list">', '<div class="discussion replies">'],
    "header": ["<header>", '<div class="header">', '<div id="header" class="masthead">', '<header class="site-header">', '<div class="topbar">'],
    "footer": ["<footer>", '<div class="footer">', '<div id="footer" class="copyright">', '<footer class="site-footer">'],
}


def compose(rng: random.Random, words: list[str]) -> tuple[str, list[bool]]:
    """A made-up page and, for each of its blocks, whether it is article."""
    html, labels = [], []

    def say(n: int) -> str:
        at = rng.randrange(max(1, len(words) - n))
        return " ".join(words[at : at + n]) + rng.choice([".", ".", ""])

    def part(kind: str) -> None:
        opening = rng.choice(_AROUND[kind])
        closing = "".join(f"</{x.split(' ')[0].split('>')[0]}>" for x in reversed(opening.split("<")[1:]))
        if kind == "nav":
            inner = [f'<li><a href="/x">{say(rng.randint(1, 3))}</a></li>' for _ in range(rng.randint(2, 8))]
        elif kind == "form":
            inner = [f"<p>{say(rng.randint(1, 12))}</p>", f"<button>{say(1)}</button>"]
        elif kind == "line" and rng.random() < 0.5:
            inner = [say(rng.randint(2, 25))]
        else:
            inner = [rng.choice(["<p>{}</p>", "<div>{}</div>", "<li>{}</li>", "<h3>{}</h3>"]).format(say(rng.randint(1, 60))) for _ in range(rng.randint(1, 4))]
        html.append(opening + "".join(inner) + closing)
        labels.extend([False] * len(inner))

    if rng.random() < 0.1:  # nothing but text, with or without paragraphs
        n = rng.choice([1, 1, 2, 5, 12])
        tag = rng.choice(["p", "p", "div", "pre"]) if n > 1 or rng.random() < 0.6 else ""
        texts = [say(rng.choice([2, 5, 10, 30, 60, 120])) for _ in range(n)]
        return rng.choice(["", "<html><body>"]) + "".join(f"<{tag}>{t}</{tag}>" if tag else t for t in texts), [True] * n

    html.append("<html><body>")
    if rng.random() < 0.3:
        html.append(rng.choice(_NAMED_FRAME).format(" ".join(rng.sample(_HOLDS, rng.randint(1, 3)))))
    else:
        html.append(rng.choice(_PAGE))
    for kind in ("header", "nav", "line", "line"):
        if rng.random() < 0.6:
            part(kind)
    html.append(rng.choice(_ARTICLE) if rng.random() < 0.9 else "")
    for k in range(rng.randint(1, 14)):
        tag = "h1" if not k and rng.random() < 0.8 else rng.choice(["p"] * 8 + ["h2", "li", "blockquote", "pre", "td", "div"])
        html.append(f"<{tag}>{say(rng.choice([1, 2, 5, 10, 30, 60, 120]))}</{tag}>")
        labels.append(True)
        if rng.random() < 0.06:
            part(rng.choice(["line", "form", "line"]))
    if rng.random() < 0.25:
        part("comments")
    html.append("</article></main></section></div>" if rng.random() < 0.9 else "")
    for kind in ("comments", "line", "line", "form", "nav", "footer"):
        if rng.random() < 0.45:
            part(kind)
    return "".join(html), labels


def fit_labeller(texts: list[str], pages: int = 700, seed: int = 7) -> BlockLabeller:
    """A labeller fitted to composed pages that use the words of the given ones."""
    rng = random.Random(seed)
    words = [w for t in texts for text, _, _ in blocks(t) for w in text.split(" ")] or ["text"]
    x, y = [], []
    while len(x) < pages:
        html, labels = compose(rng, words)
        found = blocks(html)
        if len(found) == len(labels):  # words from pages may hold markup signs
            x.append(vectors(found))
            y.append(np.array(labels))
        else:
            words = [w for w in words if "<" not in w and "&" not in w] or ["text"]
    return BlockLabeller().fit(x, y)


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", sample: int = 100, labeller: BlockLabeller | None = None) -> DataFrame:
    """Every row of ``pages`` with all its columns and the page's main text.

    ``text`` holds the article's blocks in page order, joined by two line
    feeds; it is empty for null and empty pages and for those without an
    article.  It replaces an input column of that name.  sample: so many
    pages, those with the least hashes, lend their words to the labeller's
    training.
    """
    if labeller is None:
        some = drawn(pages.select(F.col(f"`{html_col}`").alias("html")).filter("html is not null"), sample, "html")
        labeller = fit_labeller([r.html for r in some.limit(sample).collect()])
    shared = pages.sparkSession.sparkContext.broadcast(labeller)
    columns = [c for c in pages.columns if c != "text"]
    at = columns.index(html_col) if html_col != "text" else len(columns)
    rows = pages.select(*[F.col(f"`{c}`") for c in columns], *([F.col("`text`").alias("_html")] if html_col == "text" else []))

    def work(batches):
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                found = [blocks(html) for html in part.column(at).to_pylist()]
                kept = shared.value.label([vectors(p) for p in found])
                text = ["\n\n".join(b[0] for b, own in zip(p, k) if own) for p, k in zip(found, kept)]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(columns)], pa.array(text, pa.string())], names=[*columns, "text"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[: len(columns)])
    return rows.mapInArrow(work, f"{schema}, text string" if schema else "text string")

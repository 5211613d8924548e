"""Main text of web pages: a recurrent network labels every block of a page in the page's context.

A page becomes the sequence of its leaf blocks.  Each block is described by the hashed names, classes
and ids of the elements around it, its hashed words, and a few measures of its text.  A bidirectional
LSTM in numpy reads the sequence both ways and says for each block whether it belongs to the article.

Training pages label themselves: semantic elements (article, main, nav, footer, ...) say what a block
is.  They are then varied, with other element and class names and with further sidebars, notices,
forms and comments, so that the network also knows pages that lack those elements.
"""

from __future__ import annotations

import html as entities
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlane.llm.sampling import bounded_sample
from eventlane.llm.words import PUNCTUATION, word_hashes

PATH_SIZE, WORD_SIZE, MEASURES, HIDDEN = 96, 24, 7, 16
INPUT = PATH_SIZE + WORD_SIZE + MEASURES
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr
ul""".split())
# Elements that end when another one begins, unless they are outside of a list or table around it.
CELLS, SECTIONS = {"td", "th"}, {"thead", "tbody", "tfoot"}
ENDED_BY = {**{x: (CELLS, {"table"}) for x in CELLS}, "tr": ({"tr"}, {"table"}), **{x: (SECTIONS, {"table"}) for x in SECTIONS},
            "li": ({"li"}, {"ul", "ol", "menu"}), **{x: ({"dt", "dd"}, {"dl"}) for x in ("dt", "dd")}}
# Elements nested deeper belong to the one at this depth, as in browsers.
DEPTH = 512
# Elements without text of the page.  Those of the first kind run to the end of the page if nothing closes
# them.  The others then end before the next block, or before the next element of their own name.
TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|noscript|template|textarea|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<svg\b[^>]*/>"
    r"|<(select|button|svg|object)\b[^>]*>"
    r"(?:[^<]*+(?:<(?!/?\2\b)[^<]*+)*+</\2\s*>|.*?(?=</?(?:\2|" + "|".join(sorted(BLOCKS)) + r")\b|\Z))"
    r"|<(/?)([a-z][a-z0-9]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)/?>|</?[a-z!?][^>]*>", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)

ARTICLE = {"article", "main"}
FURNITURE = {"nav", "footer", "aside", "header", "form", "menu", "dialog", "ad", "ads", "advert", "banner", "sidebar",
             "comment", "comments", "cookie", "notice", "promo"}
# Other ways in which pages mark the same parts; an empty string is a bare div.
SYNONYMS = {
    "article": ("article", "main", "content", "post", "entry content", "story", "article body", "text", "page", ""),
    "nav": ("nav", "menu", "navigation", "navbar", "breadcrumb", "links", "tabs"),
    "footer": ("footer", "copyright", "bottom", "legal", "site info"),
    "ad": ("ad", "ads", "advert", "banner", "sponsored", "promo"),
}
EXTRAS = ("aside", "sidebar widget", "sidebar related", "header masthead", "form label", "newsletter subscribe",
          "cookie notice", "alert notice", "share social", "comments comment", "respond reply", "discussion thread")


def blocks(page: str) -> list[tuple[tuple[str, ...], str, float]]:
    """The leaf blocks of a page in order: distinct names of the elements around it, text, share of it in links."""
    out, stack, parts, links, depth, at = [], [], [], 0, 0, 0

    def flush() -> None:
        nonlocal links
        text = " ".join(entities.unescape("".join(parts)).split())
        if text:
            out.append((stack[-1][1] if stack else (), text, min(1.0, links / len(text))))
        parts.clear()
        links = 0

    for m in TOKENS.finditer(page):
        if m.start() > at:
            parts.append(page[at : m.start()])
            links += depth * (m.start() - at)
        at = m.end()
        name = (m[4] or "").lower()
        if name in BLOCKS:
            flush()
            if m[3]:
                ends, inside = {name}, set()
            else:
                ends, inside = ENDED_BY.get(name, (set(), set()))
                if stack and stack[-1][0] == "p":
                    stack.pop()
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] in ends:
                    del stack[k:]
                    break
                if stack[k][0] in inside:
                    break
            if not m[3] and name != "hr" and len(stack) < DEPTH:
                own = [w for x in NAMES.findall(m[5] or "") for w in re.findall("[a-z]+", x.lower())]
                around = stack[-1][1] if stack else ()
                new = dict.fromkeys(x for x in (name, *own) if x not in around)
                stack.append((name, (*around, *new) if new else around))
        elif name == "a":
            depth = 0 if m[3] else 1
        elif name == "br" or m[1] or m[2]:
            parts.append(" ")
    if at < len(page):
        parts.append(page[at:])
    flush()
    return out


_paths: dict[tuple[str, ...], np.ndarray] = {}


def _path(names: tuple[str, ...]) -> np.ndarray:
    if names not in _paths:
        if len(_paths) > 20000:
            _paths.clear()
        own = np.zeros(PATH_SIZE, np.float32)
        for x in names:
            own[zlib.crc32(x.encode()) % PATH_SIZE] = 1
        _paths[names] = own
    return _paths[names]


def features(found: list[tuple[tuple[str, ...], str, float]]) -> np.ndarray:
    """One row of INPUT numbers per block."""
    texts = [t.encode("utf-8", "replace") for _, t, _ in found]
    words, bounds = word_hashes(texts, PUNCTUATION)
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(found)), sizes)
    bins = np.bincount(owner * WORD_SIZE + (words % np.uint64(WORD_SIZE)).astype(np.int64),
                       minlength=len(found) * WORD_SIZE).reshape(-1, WORD_SIZE)
    x = np.zeros((len(found), INPUT), np.float32)
    x[:, :PATH_SIZE] = [_path(names) for names, _, _ in found]
    x[:, PATH_SIZE : PATH_SIZE + WORD_SIZE] = bins / np.maximum(1, sizes)[:, None]
    x[:, -MEASURES:] = [(np.log1p(len(t)) / 8, np.log1p(n) / 6, link, t[-1:] in b".!?", 10 * (t.count(b".") + t.count(b",")) / len(t),
                         b"\xc2\xa9" in t, t[:1].isupper()) for t, n, (_, _, link) in zip(texts, sizes, found)]
    return x


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _read(x: np.ndarray, mask: np.ndarray, w: np.ndarray, u: np.ndarray, b: np.ndarray, keep: bool):
    """One LSTM over x (steps, pages, INPUT).  Returns the states and, to learn from, the gates."""
    steps, pages, _ = x.shape
    inputs = x @ w + b
    h, c = np.zeros((pages, HIDDEN), np.float32), np.zeros((pages, HIDDEN), np.float32)
    out, saved = np.zeros((steps, pages, HIDDEN), np.float32), []
    for t in range(steps):
        z = inputs[t] + h @ u
        gates = _sigmoid(z[:, : 3 * HIDDEN])
        i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN : 2 * HIDDEN], gates[:, 2 * HIDDEN :]
        g = np.tanh(z[:, 3 * HIDDEN :])
        before, m = (h, c), mask[t][:, None]
        c = m * (f * c + i * g)  # a page that has not begun, or has ended, has no state
        h = m * o * np.tanh(c)
        out[t] = h
        if keep:
            saved.append((i, f, o, g, c, *before))
    return out, saved


def _learn(x: np.ndarray, mask: np.ndarray, u: np.ndarray, saved: list, dout: np.ndarray):
    """Gradients of _read's weights, given those of its states."""
    steps, pages, _ = x.shape
    dz, dh, dc = np.zeros((steps, pages, 4 * HIDDEN), np.float32), 0, 0
    du = np.zeros_like(u)
    for t in reversed(range(steps)):
        i, f, o, g, c, h0, c0 = saved[t]
        m, tc = mask[t][:, None], np.tanh(c)
        dh = (dh + dout[t]) * m
        dc = (dc + dh * o * (1 - tc * tc)) * m
        dz[t] = np.concatenate([dc * g * i * (1 - i), dc * c0 * f * (1 - f), dh * tc * o * (1 - o), dc * i * (1 - g * g)], 1)
        du += h0.T @ dz[t]
        dh, dc = dz[t] @ u.T, dc * f
    return x.reshape(-1, INPUT).T @ dz.reshape(-1, 4 * HIDDEN), du, dz.sum((0, 1))


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    steps = max(map(len, pages))
    x, mask = np.zeros((steps, len(pages), INPUT), np.float32), np.zeros((steps, len(pages)), np.float32)
    for k, page in enumerate(pages):
        x[: len(page), k] = page
        mask[: len(page), k] = 1
    return x, mask


def score(weights: list[np.ndarray], pages: list[np.ndarray]) -> list[np.ndarray]:
    """For each page, the chance of each block to belong to the article."""
    x, mask = _padded(pages)
    there, _ = _read(x, mask, *weights[:3], keep=False)
    back, _ = _read(x[::-1], mask[::-1], *weights[3:6], keep=False)
    p = _sigmoid(np.concatenate([there, back[::-1]], 2) @ weights[6] + weights[7])[..., 0]
    return [p[: len(page), k] for k, page in enumerate(pages)]


def _varied(found: list, rng: np.random.Generator, pool: list[str]) -> tuple[list, list[bool]]:
    """A page as another site might mark it up, and which of its blocks belong to the article."""

    def some(names: str) -> tuple[str, ...]:
        words = names.split()
        return tuple(w for w in words if rng.random() < 0.6) or tuple(words[:1])

    names = {k: some(rng.choice(v)) for k, v in SYNONYMS.items()}
    rename = rng.random() < 0.75
    out, good = [], []

    def extra() -> None:
        own = some(rng.choice(EXTRAS))
        for _ in range(rng.integers(1, 4)):
            words = rng.choice(pool).split()
            text = " ".join(words[: rng.integers(1, 30)])
            out.append((("html", "body", "div", *own, *(("p",) if rng.random() < 0.5 else ())), text, float(rng.random() < 0.3)))
            good.append(False)

    for k, (path, text, link) in enumerate(found):
        inside = bool(ARTICLE & set(path)) and not FURNITURE & set(path)
        if k and inside != good[-1] and rng.random() < 0.4:
            extra()
        if rename:
            path = tuple(y for x in path for y in (("div", *names[x]) if x in names else (x,)))
        out.append((path, text, link))
        good.append(inside)
    if rng.random() < 0.3:
        extra()
    return out, good


def train(pages: list[str], rounds: int = 10, variants: int = 4, seed: int = 5) -> list[np.ndarray] | None:
    """Weights learned from pages with semantic elements; None if no page has an article."""
    rng = np.random.default_rng(seed)
    parsed = [b for b in map(blocks, pages) if any(ARTICLE & set(path) for path, _, _ in b)]
    if not parsed:
        return None
    pool = [text for found in parsed for _, text, _ in found]
    rows = [_varied(found, rng, pool) for found in parsed for _ in range(variants)]
    data = sorted(((features(found), np.array(good, np.float32)) for found, good in rows), key=lambda r: len(r[0]))
    weights = [rng.normal(0, 0.1, s).astype(np.float32) for s in
               ((INPUT, 4 * HIDDEN), (HIDDEN, 4 * HIDDEN), (4 * HIDDEN,)) * 2 + ((2 * HIDDEN, 1), (1,))]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    groups = [data[k : k + 32] for k in range(0, len(data), 32)]
    for _ in range(rounds):
        for k in rng.permutation(len(groups)):
            x, mask = _padded([f for f, _ in groups[k]])
            y = np.zeros(mask.shape, np.float32)
            for j, (_, good) in enumerate(groups[k]):
                y[: len(good), j] = good
            there, saved = _read(x, mask, *weights[:3], keep=True)
            back, turned = _read(x[::-1], mask[::-1], *weights[3:6], keep=True)
            both = np.concatenate([there, back[::-1]], 2)
            error = (_sigmoid(both @ weights[6] + weights[7])[..., 0] - y) * mask / mask.sum()
            dboth = error[..., None] * weights[6][:, 0]
            grads = [*_learn(x, mask, weights[1], saved, dboth[..., :HIDDEN]),
                     *_learn(x[::-1], mask[::-1], weights[4], turned, dboth[::-1, :, HIDDEN:]),
                     both.reshape(-1, 2 * HIDDEN).T @ error.reshape(-1, 1), error.sum(keepdims=True)[0]]
            step += 1
            for w, g, a, b in zip(weights, grads, first, second):
                a += 0.1 * (g - a)
                b += 0.001 * (g * g - b)
                w -= 0.01 * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)
    return weights


def learn_pages(pages: DataFrame, most: int = 120) -> list[np.ndarray] | None:
    """Train on at most `most` pages of under 100,000 characters, taken by a hash of url and page_id."""
    rows = bounded_sample(pages.where(F.length("html") < 100000), most, "url", "page_id")
    return train(sorted(r.html for r in rows.select("html").collect()))


def extract_text(pages: DataFrame, weights: list[np.ndarray] | None) -> DataFrame:
    """The article of every page: page_id, url, text, n_chars (its code points).

    Character references are decoded, white space within a block becomes one space, and blocks are
    joined by an empty line.  Null or empty html, and a page without an article, give an empty text.
    Without weights all blocks are returned.  Pages are read whole, and repeated rows give equal texts.
    """
    shared = pages.sparkSession.sparkContext.broadcast(weights)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found = [blocks(x or "") for x in part.column("html").to_pylist()]
                texts = ["\n\n".join(t for _, t, _ in b) for b in found]
                order = sorted((k for k, b in enumerate(found) if b), key=lambda k: len(found[k])) if shared.value else []
                while order:
                    # Pages of like length are read together, few at a time if they are long.
                    group = order[-max(1, 20000 // len(found[order[-1]])) :]
                    del order[-len(group) :]
                    for k, p in zip(group, score(shared.value, [features(found[k]) for k in group])):
                        texts[k] = "\n\n".join(t for (_, t, _), good in zip(found[k], p > 0.5) if good)
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                     pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id bigint, url string, text string, n_chars bigint")

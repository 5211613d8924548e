"""URL filter by the likelihood ratio of two character language models.

One variable-order Markov model is trained on accepted and one on rejected URLs.  Each mixes the
predictions of all context lengths up to ORDER, a longer context weighing more the more often and
the more predictably it was seen (Witten-Bell smoothing).  A URL is rejected if the mean difference
of its characters' log-probabilities exceeds a limit calibrated on URLs kept out of training.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlane.llm.sampling import bounded_sample

ORDER = 5
# Control characters are read as question marks: 0 and 1 mark where URLs begin and end.
PRINTABLE = bytes(63 if k < 32 else k for k in range(256))
# Name parts of hosts that carry gambling, adult, pill, advertising and spam pages.
REJECTED_NAMES = ("casino", "poker", "bets", "jackpot", "lottery", "slots", "adult", "porn", "xxx", "escort",
                  "pills", "viagra", "cialis", "pharma", "ads", "track", "click", "popup", "spam", "warez", "payday")


def url_parts(url: Column | str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or a text without `://`."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    path = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule (host/path) that fits a URL, and its verdict; null if none fits."""
    rule, verdict = F.when(F.lit(False), ""), F.when(F.lit(False), "")
    for text in sorted(rules, key=lambda x: (-len(x), x)):
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        rule, verdict = rule.when(fits, text), verdict.when(fits, rules[text])
    return rule, verdict


def _codes(urls: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Character codes of all URLs, each after ORDER zeros; and where each URL's characters are."""
    texts = [u.lower().encode("ascii", "replace").translate(PRINTABLE) + b"\x01" for u in urls]
    data = np.frombuffer(b"".join(b"\0" * ORDER + t for t in texts), np.uint8).astype(np.int64)
    data[(data >= 48) & (data <= 57)] = 48  # numbers in a path are all alike
    return data, np.flatnonzero(data)


def _context(data: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    key = np.zeros(len(at), np.int64)
    for k in range(length, 0, -1):
        key = key << 7 | data[at - k]
    return key


def train(urls: list[str]) -> list[tuple[np.ndarray, ...]]:
    """For each context length: sorted (context, next) keys with counts, and contexts with totals and kinds."""
    data, at = _codes(urls)
    model = []
    for k in range(ORDER + 1):
        grams, counts = np.unique(_context(data, at, k) << 7 | data[at], return_counts=True)
        contexts, first = np.unique(grams >> 7, return_index=True)
        kinds = np.diff(np.append(first, len(grams)))
        model.append((grams, counts, contexts, np.add.reduceat(counts, first), kinds))
    return model


def _log_likelihood(model: list[tuple[np.ndarray, ...]], data: np.ndarray, at: np.ndarray) -> np.ndarray:
    p = np.full(len(at), 1 / 128)
    for k, (grams, counts, contexts, totals, kinds) in enumerate(model):
        context = _context(data, at, k)
        gram = context << 7 | data[at]
        i = np.minimum(np.searchsorted(grams, gram), len(grams) - 1)
        j = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
        seen = contexts[j] == context
        mixed = (np.where(grams[i] == gram, counts[i], 0) + kinds[j] * p) / (totals[j] + kinds[j])
        p = np.where(seen, mixed, p)
    return np.log(p)


def ratios(models: tuple, urls: list[str]) -> np.ndarray:
    """Mean log-likelihood of each URL's characters as rejected minus that as accepted."""
    accepted, rejected = models
    data, at = _codes(urls)
    diff = _log_likelihood(rejected, data, at) - _log_likelihood(accepted, data, at)
    ends = np.flatnonzero(data[at] == 1)
    starts = np.concatenate([[0], ends[:-1] + 1])
    return np.add.reduceat(diff, starts) / (ends + 1 - starts)


def fit(labelled: DataFrame, most: int = 20000, false_rejections: float = 0.002) -> tuple[tuple, float] | None:
    """Models and limit from labelled URLs: url, rejected.  None if either class is missing.

    Learns from at most `most` URLs a class, taken by hash.  A fifth of the accepted ones sets the limit, at
    which at most a share of `false_rejections` of the accepted URLs would be rejected.
    """
    good, bad = (sorted(r.url for r in bounded_sample(
        labelled.where("url IS NOT NULL").where(F.col("rejected") == x).select("url"), most, "url").collect())
        for x in (False, True))
    if not good or not bad:
        return None
    held = good[::5]
    models = train([u for k, u in enumerate(good) if k % 5] or good), train(bad)
    return models, max(0.0, float(np.quantile(ratios(models, held), 1 - false_rejections)))


def filter_urls(pages: DataFrame, fitted: tuple[tuple, float] | None, rules: dict[str, str]) -> DataFrame:
    """A verdict for every page: page_id, host, path, rule, verdict, score.

    `rules` map host/path prefixes to `allow` or `block`; the longest that fits decides.  Without one,
    the models do: score is the likelihood ratio minus the limit, and a positive one blocks.  A null
    URL, one without `://`, and all URLs without models have score 0 and are allowed.  Repeated URLs get equal
    verdicts, and long ones are read whole.
    """
    shared = pages.sparkSession.sparkContext.broadcast(fitted)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            urls = part.column("url").to_pylist()
            known = [u for u in urls if u and "://" in u] if shared.value else []
            values = iter((ratios(shared.value[0], known) - shared.value[1]).tolist() if known else [])
            scores = [next(values) if u and "://" in u and shared.value else 0.0 for u in urls]
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(scores, pa.float64())],
                                             ["page_id", "url", "score"])

    scored = pages.select("page_id", "url").mapInArrow(score, "page_id bigint, url string, score double")
    host, path = url_parts("url")
    scored = scored.select("page_id", host.alias("host"), path.alias("path"), "score")
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    own = F.when(F.col("score") > 0, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, own).alias("verdict"), "score")

"""Quality rules learned as a decision list.

Sequential covering on labelled documents: a rule starts empty and grows by the threshold that gains
most, is pruned on rows it has not seen, and is kept while it is precise there; the documents it
covers are set aside and the next rule is learned.  The list runs as one CASE expression.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlane.llm.sampling import bounded_sample
from eventlane.llm.words import EXACT, SPACE, chunks, mix, word_hashes

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_distinct_words", "n_capitals", "n_marks", "n_digits")
RATES = {
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "distinct_words": ("n_distinct_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "capitals": ("n_capitals", "word_chars"),
    "marks": ("n_marks", "word_chars"),
    "digits": ("n_digits", "word_chars"),
}
SYMBOLS, MARKS = b"#*$%&|<>", b"!?;:,.\"'()[]{}=+/\\~^_-@"

_kinds = np.zeros(256, np.uint8)
for _bit, _bytes in enumerate((SYMBOLS, bytes(range(65, 91)), MARKS, b"0123456789")):
    _kinds[list(_bytes)] |= 1 << _bit
_kinds[SPACE] |= 16
_kinds[128:192] |= 32  # UTF-8 continuation bytes


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in chunks(batches):
        words, bounds = word_hashes(texts, SPACE, EXACT)
        rows = []
        for i, text in enumerate(texts):
            own = words[bounds[i] : bounds[i + 1]]
            n, repeated = len(own), 0
            if n > 3:
                h = mix((own[:-2] * np.uint64(3) + own[1:-1]) * np.uint64(0xD6E8FEB86659FD93) + own[2:])
                _, place, times = np.unique(h, return_inverse=True, return_counts=True)
                found, covered = times[place] > 1, np.zeros(n, bool)
                for k in range(3):
                    covered[k : n - 2 + k] |= found
                repeated = int(covered.sum())
            lines = [x for x in text.split(b"\n") if x and not x.isspace()]
            tally = np.bincount(_kinds[np.frombuffer(text, np.uint8)], minlength=64)
            count = [int(tally[[k for k in range(64) if k >> bit & 1]].sum()) for bit in range(6)]
            rows.append((n, len(text) - count[4] - count[5], count[0], len(lines) - len(set(lines)), repeated,
                         len(lines), len(np.unique(own)), count[1], count[2], count[3]))
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), *[pa.array(x, pa.int64()) for x in zip(*rows)]], ["doc_id", *COUNTS])


def text_counts(docs: DataFrame) -> DataFrame:
    """Counts over every whole text (null: all zero), by doc_id.

    Words are runs without ASCII white space; a line counts if it has a word; n_repeat_words are the
    words in three-word windows that occur at least twice in the text.
    """
    return docs.select("doc_id", "text").mapInArrow(_counted, "doc_id bigint, " + ", ".join(f"{c} bigint" for c in COUNTS))


def _rates(counts: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({k: counts[a] / counts[b].clip(lower=1) for k, (a, b) in RATES.items()} | {"n_words": counts.n_words})


def _covered(x: pd.DataFrame, rule: list[tuple[str, str, float]]) -> np.ndarray:
    out = np.ones(len(x), bool)
    for name, side, limit in rule:
        out &= (x[name] <= limit if side == "<=" else x[name] > limit).to_numpy()
    return out


def _grow(x: pd.DataFrame, bad: np.ndarray, longest: int) -> list[tuple[str, str, float]]:
    """Add the condition with the highest gain until the rule covers no good row."""
    rule, inside = [], np.ones(len(x), bool)
    while len(rule) < longest and (~bad[inside]).any():
        base, best = np.log2((bad[inside].sum() + 1e-9) / inside.sum()), (1e-9, None)
        for name in x.columns:
            values = x[name].to_numpy()
            for limit in np.unique(np.quantile(values[inside & bad], np.linspace(0, 1, 33))):
                for side in ("<=", ">"):
                    hit = inside & (values <= limit if side == "<=" else values > limit)
                    p = (hit & bad).sum()
                    if p and (gain := p * (np.log2(p / hit.sum()) - base)) > best[0]:
                        best = gain, (name, side, float(limit))
        if best[1] is None:
            break
        rule.append(best[1])
        inside = _covered(x, rule)
    return rule


def learn_rules(x: pd.DataFrame, bad: np.ndarray, precision: float = 0.9, longest: int = 4,
                seed: int = 11) -> list[list[tuple[str, str, float]]]:
    """An ordered list of rules for bad rows; each is right on at least `precision` of unseen rows it covers."""
    rules, left = [], np.ones(len(x), bool)
    held = np.random.default_rng(seed).random(len(x)) < 1 / 3
    while (bad & left & ~held).sum() >= 5:
        rule = _grow(x[left & ~held], bad[left & ~held], longest)

        def worth(k: int) -> float:
            hit = _covered(x, rule[:k]) & left & held
            return ((hit & bad).sum() - (hit & ~bad).sum()) / max(1, hit.sum())

        rule = rule[: max(range(1, len(rule) + 1), key=lambda k: (worth(k), -k), default=0)]
        hit = _covered(x, rule) & left
        if not rule or (hit & held & bad).sum() < 2 or (hit & held & bad).sum() < precision * (hit & held).sum():
            break
        rules.append(rule)
        left &= ~hit
    return rules


def rule_number(rules: list[list[tuple[str, str, float]]]) -> Column:
    """The number of the first rule that a row of counts meets, from 1; null if none."""
    def value(name: str) -> Column:
        return F.col(name) if name not in RATES else F.col(RATES[name][0]) / F.greatest(F.col(RATES[name][1]), F.lit(1))

    out = F.when(F.lit(False), 0)
    for k, rule in enumerate(rules, 1):
        met = F.lit(True)
        for name, side, limit in rule:
            met &= value(name) <= limit if side == "<=" else value(name) > limit
        out = out.when(met, k)
    return out


def judge_quality(counts: DataFrame, labels: DataFrame, most_labels: int = 20000) -> DataFrame:
    """Add base_failed, rule and kept to the rows of `text_counts`.

    Rules are learned from at most `most_labels` labelled documents (quality 0 is bad), taken by a
    hash of the doc_id.  base_failed marks texts of under 50 words and those with over half of their
    words in repeated windows; such texts are never kept.  Without usable labels only that test holds.
    """
    known = counts.join(labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality")), "doc_id")
    sample = bounded_sample(known, most_labels, "doc_id").toPandas().sort_values("doc_id", ignore_index=True)
    rules = learn_rules(_rates(sample), (sample.quality == 0).to_numpy()) if len(sample) else []
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = counts.withColumn("base_failed", failed).withColumn("rule", rule_number(rules))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())

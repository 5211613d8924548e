"""Corpus operators against brute force, on small rows that include odd ones."""

from __future__ import annotations

import collections
import hashlib
import itertools
import os
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from eventlane.llm import (boilerplate, decontamination, language, licenses, main_text, mixing, near_duplicates, quality,
                           repeats, url_filter)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, grp string, size string, seed string"


def words(rng, n, vocabulary=4000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, edited copies, shared lines, short, empty, very long and null texts."""
    rng, out = random.Random(4), []
    shared = " ".join(words(rng, 40))
    for k in range(60):
        own = words(rng, rng.choice([30, 80, 200]))
        out.append(" ".join(own))
        if k % 4 == 0:
            out.append(" ".join(own).upper())
            for _ in range(3):
                edited = list(own)
                edited[rng.randrange(len(own))] = "edited"
                out.append(" ".join(edited))
        if k % 5 == 0:
            out.append(" ".join(words(rng, 20)) + "\n" + shared + "\n" + " ".join(words(rng, 20)))
    out += ["", None, None, " \n\t ", "one", "ONE", "one two three", "é" * 120, "a" * 500, "ab " * 3000, " ".join(words(rng, 60000))]
    return [(k, t, "xx" if k % 3 else None, f"s{k % 4}" if k % 7 else None, 0, "g", "1", "s") for k, t in enumerate(out)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def shingle_sets(rows):
    out = {}
    for k, text, *_ in rows:
        w = (text or "").encode().lower().split()
        out[k] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    return out


@pytest.mark.parametrize("threshold", [0.85, 0.8])
def test_near_duplicates(docs, rows, threshold):
    sets = shingle_sets(rows)
    least = {k: k for k in sets}
    links = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]) - 1e-9]
    for _ in sets:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs, threshold).collect()}
    assert got == {k: (len(sets[k]), least[k], least[k] == k) for k in sets}


def test_template_pages_are_not_compared(spark):
    rng = random.Random(6)
    template = words(rng, 300)
    texts = [" ".join([*template, *words(rng, 60)]) for _ in range(400)]  # about 0.7 alike
    texts += [texts[7] + " more", texts[9] + " words at the end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs, 0.85).collect()}
    assert got == {k: {400: 7, 401: 9}.get(k, k) for k in range(402)}
    members = docs.selectExpr("doc_id", "0L grp", "text").mapInArrow(near_duplicates._sets, "doc_id bigint, grp bigint, items binary")
    left = near_duplicates._regrouped(members, 0.85).collect()
    assert {400: 7, 401: 9}.items() <= {r.doc_id: r.grp for r in left}.items() and len(left) < 20


def test_edited_copies_without_links_are_not_compared(spark):
    """Every made-up text has four words changed, so two of them are about 0.6 alike."""
    rng, base = random.Random(8), words(random.Random(7), 150)
    texts = []
    for k in range(200):
        changed = rng.sample(range(5, 145, 10), 4)
        texts.append(" ".join(f"text{k}word{at}" if at in changed else w for at, w in enumerate(base)))
    texts.append(texts[3] + " more")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    members = docs.selectExpr("doc_id", "0L grp", "text").mapInArrow(near_duplicates._sets, "doc_id bigint, grp bigint, items binary")
    assert {r.doc_id: r.grp for r in near_duplicates._regrouped(members, 0.85).collect()} == {3: 3, 200: 3}


@pytest.mark.parametrize("hot", [1 << 16, 1])
def test_repeats(docs, rows, hot, monkeypatch):
    monkeypatch.setattr("eventlane.operators.joins.HOT_KEYS", hot)
    seen, want = set(), {}
    for k, text, *_ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone[p : p + 100] = b"\1" * 100
            seen.add(data[p : p + 100])
        rest = bytes(b for b, g in zip(data, gone) if not g)
        want[k] = (len(data), sum(gone), len([r for r in bytes(gone).split(b"\0") if r]), hashlib.sha256(rest).hexdigest(), rest)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256, bytes(r.kept))
           for r in repeats.remove_repeats(docs).collect()}
    assert got == want


@pytest.mark.parametrize("n", range(1, decontamination.WINDOW + 1))
def test_masks_hit_every_item_with_a_fifth_changed(n):
    masks = [decontamination.MASKS[k] for k in decontamination.masks_for(n)]
    for changed in itertools.combinations(range(n), n // 5 if n >= 8 else 0):
        assert any(all(start + k not in changed for k in mask) for mask in masks for start in range(n - mask[-1]))


def test_leaks_of_short_items(spark):
    rng = random.Random(3)
    items = [[f"item{n}word{k}" for k in range(n)] for n in range(1, 13)]
    texts, want = [], set()
    for k, item in enumerate(items):
        n = len(item)
        for changed in itertools.combinations(range(n), n // 5 if n >= 8 else 0):
            want.add((len(texts), k))
            texts.append(" ".join([*words(rng, 5), *("changed" if i in changed else w for i, w in enumerate(item)), *words(rng, 5)]))
        texts.append(" ".join([*item[: n // 2], "other", "words", "between", *item[n // 2 + 1 :]]))  # under 0.8
    texts += [" ".join(items[4]), "item2word0", "item2word1", " ".join(items[0] * 2000)]
    want |= {(len(texts) - 4, 4), (len(texts) - 1, 0)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(2)
    leaks = decontamination.benchmark_leaks(
        docs, spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)], "item_id bigint, text string"))
    rows = leaks.collect()
    assert {(r.doc_id, r.item_id) for r in rows} == want and len(rows) == len(want)
    assert all(r.similarity == 1 and r.n_words == r.item_id + 1 for r in rows if r.item_id < 7)


def test_leaks(spark):
    rng = random.Random(8)
    items = [words(rng, n) for n in (40, 20, 13, 9, 5)]
    benchmark = [(k, " ".join(w)) for k, w in enumerate(items)] + [(9, None), (10, "")]
    texts, want = [], set()
    for k, item in enumerate(items):
        for changes in (0, 2, 6):
            copy = list(item)
            for at in range(0, min(13, len(copy)), 13 // changes if changes else 99):
                copy[at] = "changed"
            best = max(sum(a == b for a, b in zip(copy[i : i + 13], item[i : i + 13])) / min(13, len(item))
                       for i in range(max(1, len(item) - 12)))
            if best >= 0.8 and len(item) >= 8 or copy == item:
                want.add((len(texts), k))
            texts.append(" ".join([*words(rng, 50), *copy, *words(rng, 50)]).upper().replace(" ", ", "))
    texts += [" ".join(words(rng, 300)), None, "", "w1"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    leaks = decontamination.benchmark_leaks(docs, spark.createDataFrame(benchmark, "item_id bigint, text string"))
    got = {(r.doc_id, r.item_id) for r in leaks.collect()}
    assert {(0, 0), (1, 0), (3, 1), (6, 2), (9, 3)} <= got
    assert got == want


def test_mixing(docs, rows):
    got = mixing.mix_sources(docs).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixing.mix_sources(docs.repartition(3)).collect()))
    size = {k: len((t or "").encode().split()) for k, t, *_ in rows}
    assert {r.doc_id: r["size"] for r in got} == size
    totals = collections.Counter()
    for k, _, _, source, *_ in rows:
        totals[source] += size[k]
    order = sorted(totals, key=lambda s: (s is None, s))
    weight, budget, full = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, sum(totals.values()), set()
    while True:
        left = budget - sum(3 * totals[s] for s in full)
        target = {s: 3 * totals[s] if s in full else left * weight[s] / sum(weight[x] for x in order if x not in full) for s in order}
        over = {s for s in order if target[s] > 3 * totals[s]}
        if not over:
            break
        full |= over
    assert all(r.target == pytest.approx(target[r.source]) and r.taken in [r["size"] * k for k in range(4)] for r in got)
    assert sum(r.taken for r in got) <= budget


def test_mixing_comes_near_targets(spark):
    docs = spark.range(6000).selectExpr("id doc_id", "repeat('a ', int(id % 50) + 1) text", "if(id % 3 = 0, 'a', string(id % 7)) source")
    got = mixing.mix_sources(docs).toPandas().groupby("source").agg({"taken": "sum", "target": "first"})
    assert ((got.taken - got.target).abs() <= 100).all()


def test_licenses(spark):
    texts = ["Released under the MIT License. MIT license, mit-license", "GNU General Public License, version 3", "mit licenses",
             "Licensed under CC BY-NC 4.0.", "SPDX-License-Identifier: Apache-2.0", "GNU Lesser General Public License v2.1", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = [tuple(r)[1:7] for r in licenses.scan_licenses(docs).orderBy("doc_id").collect()]
    assert got == [
        (9, 3, 3, 7, "mit", "mit"), (6, 1, 1, 1, "gpl", "gpl,gpl-3.0"), (2, 0, None, None, "", ""),
        (7, 0, None, None, "", "cc-by-nc"), (6, 0, None, None, "", "apache-2.0"), (7, 1, 2, 2, "gpl", "gpl,lgpl-2.1"),
        (0, 0, None, None, "", ""), (0, 0, None, None, "", "")]
    assert len(licenses.signature_rules()) > 200


def test_license_places_against_brute_force(spark):
    rng = random.Random(5)
    names = ["mit license", "gnu general public license version 2", "apache license 2 0", "licensed under the mit license", "word", "license", "bsd 3 clause"]
    texts = [" ".join(rng.choice(names) for _ in range(n)) for n in (1, 2, 5, 30, 300, 2000)]
    rules = licenses.signature_rules()

    def detected(text: str) -> tuple[set[str], int]:
        places = sorted((m.start(), -m.end(), -rank, label) for label, _, pattern, rank in rules for m in re.finditer(pattern, f" {text} "))
        labels, best, until = set(), 0, 0
        for _, end, rank, label in places:
            if -end > until:
                labels, best, until = labels | {label}, max(best, -rank), -end
        return labels, best

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in licenses.scan_licenses(docs).collect():
        labels, best = detected(texts[row.doc_id])
        base = {label for phrase, label in licenses.PHRASES.items() if f" {phrase} " in f" {texts[row.doc_id]} "}
        assert row.labels == ",".join(sorted(labels | base))
        assert row.score == ({3: 1.0, 2: 0.9, 1: 0.8}.get(best) or (0.6 if base else 0.0))


def test_licenses_without_the_word_license(spark):
    texts = ["This program is released under the GPL v2.",
             "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
             "Creative\nCommons Attribution-ShareAlike", "All rights\n * reserved.", "Two-clause BSD", "we walked under the bridge"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = [(r.labels, r.score) for r in licenses.scan_licenses(docs).orderBy("doc_id").collect()]
    assert got == [("gpl-2.0", 0.9), ("isc", 0.8), ("cc-by-sa", 0.8), ("all-rights-reserved", 0.8), ("bsd-2-clause", 0.8), ("", 0.0)]


def test_license_gate_lets_every_rule_through():
    gate = re.compile(licenses.gate())
    for _, _, pattern, _ in licenses.signature_rules():
        # The shortest text that the pattern matches: no optional part, the first of alternatives.
        text = re.sub(r"\(\?<!.*?\)", "", pattern.removeprefix("(?<= )(?:").removesuffix(")(?= )"))
        while "(" in text:
            text = re.sub(r"\(([^()|]*)[^()]*\)", r"\1", re.sub(r"\([^()]*\)\?", "", text))
        text = re.sub(r".\?", "", re.sub(r"\[(.)[^]]*\]", r"\1", text))
        assert re.search(pattern, f" {text} "), (pattern, text)
        assert gate.search(text.upper().replace(" ", ",\n")), text


def test_text_counts(docs, rows):
    got = {r.doc_id: tuple(r)[1:6] for r in quality.text_counts(docs).collect()}
    for k, text, *_ in rows:
        text = text or ""
        w = text.encode().split()
        windows = collections.Counter(zip(w, w[1:], w[2:]))
        inside = {i + j for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if x.encode().split()]
        assert got[k] == (len(w), sum(len(x.decode()) for x in w), sum(c in "#*$%&|<>" for c in text),
                          len(lines) - len(set(lines)), len(inside)), k


def test_quality_rules_hold_on_unseen_documents(spark, data_root):
    path = os.path.join(data_root, "sf0.1")
    counts = quality.text_counts(spark.read.parquet(f"{path}/documents.parquet")).cache()
    labels = spark.read.parquet(f"{path}/labels.parquet")
    judged = quality.judge_quality(counts, labels.where("doc_id % 2 = 0")).join(labels.where("doc_id % 2 = 1"), "doc_id")
    right = judged.where("NOT base_failed").selectExpr("avg(int(kept = (quality = 1)))").first()[0]
    assert right > 0.95
    assert quality.judge_quality(counts, labels.limit(0)).where("kept = base_failed").count() == 0
    counts.unpersist()


def test_boilerplate(spark):
    rows = [(k, f"own line {k} of this page and more\nSubscribe now \nlocal {k % 3}", f"site{k % 12}") for k in range(40)]
    rows += [(100, None, "a"), (101, "", "a"), (102, "subscribe NOW", None), (103, "text\n\n subscribe now\nmore text follows here", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = {r.doc_id: (r.text, r.n_removed) for r in boilerplate.remove_boilerplate(docs, 12).collect()}
    assert got[0] == ("own line 0 of this page and more\nlocal 0", 1)
    assert got[100] == (None, 0) and got[101] == ("", 0) and got[102] == ("", 1)
    assert got[103] == ("text\n\nmore text follows here", 1)
    assert all(n == 0 for _, n in {r.doc_id: (r.text, r.n_removed) for r in boilerplate.remove_boilerplate(docs, 13).collect()}.values())


def test_boilerplate_goes_from_short_pages_but_copied_texts_stay(spark):
    notice = "a long notice that every site of the network shows on all of its many pages"
    story = "first line of a story\nsecond line of the story"
    rows = [(k, f"{notice}\nown {k}", f"site{k}") for k in range(12)]
    rows += [(100 + k, story.upper() if k % 2 else story + " \n", f"site{k}") for k in range(12)]
    rows += [(200 + k, f"page {k} of a site and its mirror\nmirrored", f"site{k % 2}") for k in range(24)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = {r.doc_id: (r.text, r.n_removed) for r in boilerplate.remove_boilerplate(docs, 10).collect()}
    assert got == {k: (f"own {k}", 1) if k < 12 else (text, 0) for k, text, _ in rows}


def test_archive_site_does_not_hide_boilerplate(spark):
    rows = [(k, f"a notice that all sites show\nown text {k}", f"site{k}") for k in range(12)]
    rows += [(100 + k, text, "archive") for k, text, _ in rows]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").withColumn("n_lines", F.lit("x"))
    got = boilerplate.remove_boilerplate(docs, 10)
    assert got.columns == ["doc_id", "text", "source", "n_lines", "n_removed"]
    assert {(r.doc_id, r.text, r.n_removed) for r in got.collect()} == {(k, f"own text {k % 100}", 1) for k, _, _ in rows}


@pytest.mark.parametrize("limit", [2, 5, 9])
def test_spread_lines_against_counts(spark, limit):
    rng = random.Random(limit)
    rows = [(rng.randrange(60), rng.choice([None, *range(limit + 3)]), rng.randrange(limit + 4)) for _ in range(1500)]
    sites, texts = collections.defaultdict(set), collections.defaultdict(set)
    for line, source, whole in rows:
        if source is not None:
            sites[line].add(source)
            texts[line].add(whole)
    lines = spark.createDataFrame(rows, "line bigint, source bigint, whole bigint").withColumn("source", F.col("source").cast("string"))
    got = sorted(r.line for r in boilerplate.spread_lines(lines, limit).collect())
    assert got == sorted(x for x in sites if min(len(sites[x]), len(texts[x])) >= limit)


def test_language(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet"))
    model = language.train(docs.where("doc_id % 5 <> 0"), 300)
    held = language.predict_languages(docs.where("doc_id % 5 = 0"), model).join(docs.select("doc_id", "lang"), "doc_id")
    assert held.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.99
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "the")], "doc_id bigint, text string")
    got = [r.lang_pred for r in language.predict_languages(odd, model).orderBy("doc_id").collect()]
    assert got[:3] == ["und"] * 3 and got[3] != "und"
    assert language.predict_languages(odd, language.train(docs.limit(0))).where("lang_pred <> 'und'").isEmpty()


def test_urls(spark):
    rng = random.Random(2)
    good = [f"https://{''.join(rng.choices('thernodai', k=8))}.example.org/en/{k}" for k in range(300)]
    bad = [f"https://{a}-{b}.example.org/en/{k}" for k, (a, b) in enumerate(itertools.product(("casino", "poker"), ("win", "club", "top"), repeat=1))] * 8
    labelled = spark.createDataFrame([(u, False) for u in good[:200]] + [(u, True) for u in bad], "url string, rejected boolean")
    fitted = url_filter.fit(labelled)
    urls = ["https://poker-win.example.org/en/7", *good[200:], None, "nothing", "HTTP://A.Example.NET:80/en/x?q#f", "x://b.example.net/en", "ftp://org"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    rules = {"net/": "block", "example.net:80/en/": "allow"}
    got = [tuple(r)[1:5] for r in url_filter.filter_urls(pages, fitted, rules).orderBy("page_id").collect()]
    assert got[0][3] == "block" and sum(r[3] == "block" for r in got[1:101]) <= 2
    assert got[101:104] == [("", "", None, "allow"), ("", "", None, "allow"), ("a.example.net:80", "/en/x", "example.net:80/en/", "allow")]
    assert got[104] == ("b.example.net", "/en", "net/", "block") and got[105][:3] == ("org", "", None)
    assert url_filter.fit(labelled.where("NOT rejected")) is None
    # Made-up URLs with control characters must not shift the scores of others.
    odd = ["https://a.org/\x01/\x00x", *urls[:5], "\x01://\x01", *urls[5:9]]
    alone = [url_filter.ratios(fitted[0], [u])[0] for u in odd]
    assert url_filter.ratios(fitted[0], odd).tolist() == pytest.approx(alone)
    assert url_filter.filter_urls(pages.limit(0), fitted, rules).isEmpty()


def test_main_text(spark, data_root):
    pages = spark.read.parquet(os.path.join(data_root, "sf0.01", "pages.parquet"))
    weights = main_text.learn_pages(pages, 60)
    body = pages.selectExpr("page_id", "regexp_replace(regexp_extract(html, '(?s)<article>(.*)</article>', 1), '<[^>]*>', ' ') body")
    for r in main_text.extract_text(pages, weights).join(body, "page_id").collect():
        assert r.text.split() == r.body.replace("&quot;", '"').replace("&amp;", "&").split() and r.n_chars == len(r.text)
    odd = spark.createDataFrame([(1, None, None), (2, "u", ""), (3, "u", "<p"), (4, "u", "<!-- x <p>a</p>")], "page_id bigint, url string, html string")
    assert [r.page_id for r in main_text.extract_text(odd, weights).orderBy("page_id").collect()] == [1, 2, 3, 4]


@pytest.mark.parametrize("before, inside", [
    ('<svg class="i"/>', ""), ("<button>Menu", ""), ("<select><option>one<option>two", ""), ('<object data="x">', ""),
    ("<svg><path d='M0'>", ""), ("<button>Menu</button>", "<button><div>Share</div></button>"), ("<button>Menu", "<button>Share</button>"),
    ("<svg><g/></svg>", "<svg/>"), ("<object><object>x</object></object>", "")])
def test_elements_left_open_do_not_hide_the_article(before, inside):
    page = f"<body><div>{before}<p>First part.</p>{inside}<p>Second part.</p></div><p>End <svg><text>x</text></svg>of it.</p>"
    assert [text for _, text, _ in main_text.blocks(page)] == ["First part.", "Second part.", "End of it."]


def test_table_without_end_tags():
    row = "<tr><td class=a>one<td>two<tr><th>three<td><p>four"
    page = f"<body><table><tbody>{row * 20000}<tbody><tr><td>five</table><dl><dt>six<dd>seven<dt>eight</dl><ul><li>nine<ul><li>ten</ul><li>last</ul>"
    started = time.time()
    found = main_text.blocks(page)
    assert len(page) > 1000000 and time.time() - started < 20
    assert [t for _, t, _ in found] == ["one", "two", "three", "four"] * 20000 + ["five", "six", "seven", "eight", "nine", "ten", "last"]
    around = ("body", "table", "tbody", "tr")
    assert [p for p, _, _ in found[-11:-6]] == [(*around, "td", "a"), (*around, "td"), (*around, "th"), (*around, "td", "p"), (*around, "td")]
    assert [p for p, _, _ in found[-3:]] == [("body", "ul", "li")] * 3
    assert len(main_text.blocks("<div class=x>a" * 100000)) == 100000


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    for out in (near_duplicates.near_duplicates(none), repeats.remove_repeats(none), mixing.mix_sources(none),
                licenses.scan_licenses(none), quality.text_counts(none), boilerplate.remove_boilerplate(none),
                decontamination.benchmark_leaks(docs, benchmark), decontamination.benchmark_leaks(none, benchmark)):
        assert out.count() == 0

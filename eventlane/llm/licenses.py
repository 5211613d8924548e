"""License scan with ordered signature rules, in DataFrame functions only.

A text is first tested for words without which no rule can match, derived from the rules.  Only texts
with some of them are normalised to lower-case words and matched, and only against the rules whose keyword
occurs.  Where detections overlap, one that lies within a longer one, or within an equal one of
higher priority, is dropped.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Label | words that identify the license in a tag or after "licensed under" | its names in running text.
# Patterns are matched on lower-case words with single spaces, so 2.0 reads "2 0".
SIGNATURES = """
mit | mit | mit licen[cs]e ; permission is hereby granted free of charge to any person obtaining a copy
mit-0 | mit 0 | mit no attribution
apache-1.1 | apache 1 1 | apache (software )?licen[cs]e (version )?1 1
apache-2.0 | apache( licen[cs]e)?( version)? 2( 0)? | apache (software )?licen[cs]e (version |v)?2( 0)?
gpl-1.0 | gpl v?1( 0)?( only| or later)? | general public licen[cs]e (version |v)?1
gpl-2.0 | gpl v?2( 0)?( only| or later)? | (?<!lesser )(?<!affero )(?<!library )general public licen[cs]e (version |v)?2
gpl-3.0 | gpl v?3( 0)?( only| or later)? | (?<!lesser )(?<!affero )general public licen[cs]e (version |v)?3
lgpl-2.0 | lgpl v?2( 0)?( only| or later)? | library general public licen[cs]e (version |v)?2
lgpl-2.1 | lgpl v?2 1( only| or later)? | lesser general public licen[cs]e (version |v)?2 1
lgpl-3.0 | lgpl v?3( 0)?( only| or later)? | lesser general public licen[cs]e (version |v)?3
agpl-3.0 | agpl v?3( 0)?( only| or later)? | affero general public licen[cs]e( version 3| v3)?
bsd-2-clause | bsd 2 clause | (2|two) clause bsd ; simplified bsd licen[cs]e
bsd-3-clause | bsd 3 clause | (3|three) clause bsd ; (new|modified|revised) bsd licen[cs]e
bsd-4-clause | bsd 4 clause | (4|four) clause bsd ; original bsd licen[cs]e
0bsd | 0bsd | zero clause bsd
isc | isc | isc licen[cs]e ; permission to use copy modify and or distribute this software for any purpose
mpl-1.1 | mpl 1 1 | mozilla public licen[cs]e (version |v)?1 1
mpl-2.0 | mpl 2( 0)? | mozilla public licen[cs]e (version |v)?2( 0)?
epl-1.0 | epl 1 0 | eclipse public licen[cs]e (version |v)?1( 0)?
epl-2.0 | epl 2 0 | eclipse public licen[cs]e (version |v)?2( 0)?
edl-1.0 | edl 1 0 | eclipse distribution licen[cs]e
cddl-1.0 | cddl 1 0 | common development and distribution licen[cs]e( version)? 1 0
cddl-1.1 | cddl 1 1 | common development and distribution licen[cs]e( version)? 1 1
cpl-1.0 | cpl 1 0 | common public licen[cs]e
eupl-1.1 | eupl 1 1 | european union public licen[cs]e (version |v)?1 1
eupl-1.2 | eupl 1 2 | european union public licen[cs]e (version |v)?1 2
cecill-2.1 | cecill 2 1 | cecill free software licen[cs]e
artistic-1.0 | artistic 1 0 | artistic licen[cs]e 1 0
artistic-2.0 | artistic 2 0 | artistic licen[cs]e 2 0
bsl-1.0 | bsl 1 0 | boost software licen[cs]e
busl-1.1 | busl 1 1 | business source licen[cs]e
sspl-1.0 | sspl 1 0 | server side public licen[cs]e
elastic-2.0 | elastic 2 0 | elastic licen[cs]e( 2 0)?
zlib | zlib | zlib( libpng)? licen[cs]e
libpng | libpng( 2 0)? | libpng licen[cs]e
curl | curl | curl licen[cs]e
openssl | openssl | openssl licen[cs]e
ssleay | ssleay | ssleay licen[cs]e
python-2.0 | psf 2 0|python 2 0 | python software foundation licen[cs]e
php-3.01 | php 3 01 | php licen[cs]e( version)? 3 01
ruby | ruby | ruby licen[cs]e
postgresql | postgresql | postgresql licen[cs]e
w3c | w3c | w3c software (notice and )?licen[cs]e
unicode | unicode (3 0|dfs 2016) | unicode licen[cs]e
icu | icu | icu licen[cs]e
ncsa | ncsa | university of illinois ncsa open source licen[cs]e
afl-3.0 | afl 3 0 | academic free licen[cs]e
osl-3.0 | osl 3 0 | open software licen[cs]e
apsl-2.0 | apsl 2 0 | apple public source licen[cs]e
ms-pl | ms pl | microsoft public licen[cs]e
ms-rl | ms rl | microsoft reciprocal licen[cs]e
ipl-1.0 | ipl 1 0 | ibm public licen[cs]e
lppl-1.3c | lppl 1 3c? | latex project public licen[cs]e
ofl-1.1 | ofl 1 1 | sil open font licen[cs]e
gfdl-1.3 | gfdl 1 [123] | gnu free documentation licen[cs]e
wtfpl | wtfpl | do what the fuck you want to public licen[cs]e
unlicense | unlicense | unlicen[cs]e ; this is free and unencumbered software released into the public domain
x11 | x11 | x11 licen[cs]e
vim | vim | vim licen[cs]e
zpl-2.1 | zpl 2 1 | zope public licen[cs]e
upl-1.0 | upl 1 0 | universal permissive licen[cs]e
mulanpsl-2.0 | mulanpsl 2 0 | mulan permissive software licen[cs]e
odbl-1.0 | odbl 1 0 | open database licen[cs]e
odc-by-1.0 | odc by 1 0 | open data commons attribution licen[cs]e
pddl-1.0 | pddl 1 0 | public domain dedication and licen[cs]e
ogl-uk-3.0 | ogl uk 3 0 | open government licen[cs]e( v3 0)?
cc0-1.0 | cc0( 1 0)? | cc0 1 0 universal ; creativecommons org publicdomain zero
public-domain | public domain | (released|dedicated|placed) (in|into|to) the public domain
cc-by | cc by( [1-4] [05])? | creative commons attribution( [1-4] [05])?( international| unported)? licen[cs]e ; creativecommons org licenses by [1-4]
cc-by-sa | cc by sa( [1-4] [05])? | creative commons attribution share ?alike ; creativecommons org licenses by sa
cc-by-nd | cc by nd( [1-4] [05])? | creative commons attribution no ?deriv(ative)?s ; creativecommons org licenses by nd
cc-by-nc | cc by nc( [1-4] [05])? | creative commons attribution non ?commercial ; creativecommons org licenses by nc [1-4]
cc-by-nc-sa | cc by nc sa( [1-4] [05])? | creative commons attribution non ?commercial share ?alike ; creativecommons org licenses by nc sa
cc-by-nc-nd | cc by nc nd( [1-4] [05])? | creative commons attribution non ?commercial no ?deriv(ative)?s ; creativecommons org licenses by nc nd
all-rights-reserved | all rights reserved | all rights reserved
"""


UNDER = "(licen[cs]ed|released|distributed|available) under (the )?(terms of the )?"


def _plain_parts(pattern: str) -> list[str]:
    """The plain texts of a pattern; every match contains all of them."""
    return re.split(r"\(\?<!.*?\)|\([^()]*\)\??|\[[^]]*\]\??|.\?", pattern)


def _keyword(pattern: str) -> str:
    return max(_plain_parts(pattern), key=len)


def signature_rules() -> list[tuple[str, str, str, int]]:
    """All rules as (label, keyword, regular expression, priority)."""
    rules = []
    for line in SIGNATURES.strip().splitlines():
        label, tag, names = (x.strip() for x in line.split(" | ", 2))
        rules.append((label, "identifier", f"spdx licen[cs]e identifier ({tag})", 3))
        rules.append((label, " under ", f"{UNDER}({tag})( licen[cs]e)?", 2))
        rules += [(label, _keyword(name), name, 1) for name in names.split(" ; ")]
    return [(label, word, f"(?<= )(?:{pattern})(?= )", rank) for label, word, pattern, rank in rules]


def gate() -> str:
    """A regular expression that finds something in every raw text that a rule or one of PHRASES matches."""
    needed, tags = set(), []
    for line in SIGNATURES.strip().splitlines():
        _, tag, names = (x.strip() for x in line.split(" | ", 2))
        tags.append(tag)
        needed |= {"licen" if any("licen" in x for x in _plain_parts(name)) else _keyword(name).strip() for name in names.split(" ; ")}
    needed |= {"licen", *PHRASES}
    needed = sorted(x for x in needed if not any(y != x and y in x for y in needed))
    return "(?i)" + "|".join([*needed, f"{UNDER}({'|'.join(tags)})"]).replace(" ", GAP)


# Matches are placed in blocks of this size.  Spark copies what an aggregation over an array carries at every
# step, so a list that grows with each match would take time in the square of their number.
BLOCK = 64


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _places(text: Column, rule: Column) -> Column:
    """Where a rule matches: an array of (start, -end, -priority, label)."""
    # One step per match: its length, and that with the text skipped before it.  The text after the last match is no step.
    steps = F.filter(F.zip_with(F.split(text, rule["pattern"], -1), F.regexp_extract_all(text, rule["pattern"], F.lit(0)),
                                lambda gap, hit: F.struct(F.length(hit).alias("size"), (F.length(gap) + F.length(hit)).alias("step"))),
                     lambda x: x["size"].isNotNull())

    def total(block: Column) -> Column:
        return F.aggregate(block, F.lit(0), lambda n, x: n + x["step"])

    def in_block(block: Column, at: Column) -> Column:
        ends = F.transform(block, lambda x, k: F.struct((at + total(F.slice(block, 1, k + 1))).alias("end"), x["size"].alias("size")))
        return F.transform(ends, lambda x: F.struct((x["end"] - x["size"]).alias("start"), (-x["end"]).alias("end"),
                                                    (-rule["rank"]).alias("rank"), rule["label"].alias("label")))

    def in_blocks(blocks: Column) -> Column:
        begins = F.aggregate(blocks, F.array(F.lit(0)), lambda done, block: F.concat(done, F.array(F.element_at(done, -1) + total(block))))
        return F.flatten(F.array_compact(F.zip_with(blocks, begins, in_block)))

    return _once(_once(steps, lambda x: F.transform(F.sequence(F.lit(0), F.size(x), F.lit(BLOCK)), lambda i: F.slice(x, i + 1, BLOCK))), in_blocks)


def _detected(text: Column) -> Column:
    """Labels and best priority of the detections that no other one contains."""
    rules = F.array(*[F.struct(F.lit(a).alias("label"), F.lit(b).alias("word"), F.lit(c).alias("pattern"), F.lit(d).alias("rank"))
                      for a, b, c, d in signature_rules()])
    places = F.flatten(F.transform(F.filter(rules, lambda r: text.contains(r["word"]) & F.rlike(text, r["pattern"])), lambda r: _places(text, r)))

    def keep(done: Column, x: Column) -> Column:
        # In order of start, then of falling length and priority, x is inside another if one before it ends no earlier.
        new = -x["end"] > done["until"]
        return F.struct(
            F.greatest(done["until"], -x["end"]).alias("until"),
            F.when(new, F.greatest(done["rank"], -x["rank"])).otherwise(done["rank"]).alias("rank"),
            F.when(new, F.array_union(done["labels"], F.array(x["label"]))).otherwise(done["labels"]).alias("labels"))

    start = F.struct(F.lit(0).alias("until"), F.lit(0).alias("rank"), F.array().cast("array<string>").alias("labels"))
    return F.aggregate(F.array_sort(places), start, keep)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licenses named in every whole text.

    Returns doc_id, n_words, n_base (places where the words of one of PHRASES stand in a row),
    first_word and last_word (the smallest and largest word index of such a place, else null),
    base_labels and labels (sorted, comma-joined; labels adds those of the signature rules) and score:
    1 for a license tag, 0.9 for "licensed under", 0.8 for a license's name, 0.6 for a phrase
    alone, else 0.  A null or empty text has no words and no labels.
    """
    text = F.coalesce("text", F.lit(""))
    plain = F.concat(F.lit(" "), F.lower(F.trim(F.regexp_replace(text, GAP, " "))), F.lit(" "))
    rows = docs.select("doc_id", F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
                       F.when(text.rlike(gate()), plain).alias("plain"))
    phrase = " (?=(?:" + "|".join(PHRASES) + ") )"
    rows = rows.select("doc_id", "n_words", "plain", F.split("plain", phrase, -1).alias("parts"),
                       F.when(F.col("plain").isNotNull(), _detected(F.col("plain"))).alias("found"))
    n_base = F.coalesce(F.size("parts") - 1, F.lit(0)).cast("long")
    words = lambda part: F.regexp_count(part, F.lit("[^ ]+")).cast("long")
    base = F.array_compact(F.array(*[F.when(F.col("plain").contains(f" {p} "), x) for p, x in sorted(PHRASES.items(), key=lambda i: i[1])]))
    labels = F.coalesce(F.array_union(base, F.col("found.labels")), F.array().cast("array<string>"))
    rank = F.col("found.rank")
    return rows.select(
        "doc_id", "n_words", n_base.alias("n_base"),
        F.when(n_base > 0, words(F.get("parts", F.lit(0)))).alias("first_word"),
        F.when(n_base > 0, F.col("n_words") - words(F.element_at("parts", -1))).alias("last_word"),
        F.array_join(base, ",").alias("base_labels"), F.array_join(F.sort_array(labels), ",").alias("labels"),
        F.when(rank == 3, 1.0).when(rank == 2, 0.9).when(rank == 1, 0.8).when(n_base > 0, 0.6).otherwise(0.0).alias("score"))

"""Tokenizer alignment against both tokenizers' own libraries and a plain walk over their tokens."""

from __future__ import annotations

import collections
import hashlib
import os
import random

import pytest

from eventlane.llm import token_alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not os.path.isdir(FOLDER), reason="needs the tokenizers' files in TOKENIZER_DIR")
RANKS, PIECES = f"{FOLDER}/byte_bpe_50k.tiktoken", f"{FOLDER}/piece_bpe_32k.model"


def groups(text, a, a_bytes, b, b_bytes):
    """Groups of both tokenizers' ids, or none if their bytes do not give a space and the text."""
    cut_a, cut_b = [a_bytes[k] for k in a], [b_bytes[k] for k in b]
    if not text or not b"".join(cut_a) == b"".join(cut_b) == (" " + text).encode():
        return []
    out, i, j = [], 0, 0
    while i < len(a):
        x, y = i + 1, j + 1
        while (left := len(b"".join(cut_a[i:x]))) != (right := len(b"".join(cut_b[j:y]))):
            x, y = (x + 1, y) if left < right else (x, y + 1)
        out.append((a[i:x], b[j:y]))
        i, j = x, y
    return out


@pytest.mark.parametrize("block, hot", [(1 << 21, 1 << 16), (5, 40)])
def test_alignment(spark, data_root, monkeypatch, block, hot):
    monkeypatch.setattr(token_alignment, "BLOCK", block)
    monkeypatch.setattr("eventlane.operators.joins.HOT_KEYS", hot)
    import sentencepiece
    from tokenizers import Tokenizer

    rng = random.Random(1)
    texts = ["", None, "a", "é", "漢字🙂", "▁x", "<unk> <s>", "\x00a", "  two  spaces ", "a\n\nb\t\t", "<|endoftext|>", "ab" * 2000, " " * 3000]
    texts += ["".join(rng.choices("aé漢🙂 \n1", k=rng.randrange(1, 200))) for _ in range(60)]
    texts += [r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").orderBy("doc_id").limit(60).collect()]
    texts += texts[-1:] * 3
    a_lib, b_lib = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json"), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a_lib.encode_special_tokens = True
    known = token_alignment.Tokenizers(RANKS, PIECES)
    cut = [groups(t, a_lib.encode(f" {t}", add_special_tokens=False).ids, known.a, b_lib.encode(t or ""), known.b) for t in texts]
    links = [collections.Counter((a, b) for x, y in own for a in x for b in y) for own in cut]
    held = collections.Counter(pair for own in links for pair in own)
    best = collections.Counter()
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    want = []
    for k, (own, pairs) in enumerate(zip(cut, links)):
        text = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in own)
        want.append((k, sum(len(x) for x, _ in own), sum(len(y) for _, y in own), len(own), sum(pairs.values()),
                     sum(n for p, n in pairs.items() if held[p] == best[p[0]]), sum(n * held[p] for p, n in pairs.items()),
                     hashlib.sha256(text.encode()).hexdigest() if own else ""))
    docs = spark.createDataFrame([(k, t, 0, "x") for k, t in enumerate(texts)], "doc_id bigint, text string, row int, n string").repartition(3)
    assert sorted(map(tuple, token_alignment.align_tokenizers(docs, RANKS, PIECES).collect())) == want


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "the cat"), (3, "the cat"), (3, "the cat")], "doc_id bigint, text string")
    got = [tuple(r) for r in token_alignment.align_tokenizers(docs, RANKS, PIECES).collect()]
    assert len(got) == 3 and len({r[1:] for r in got}) == 1 and got[0][6] == 3 * got[0][4]
    assert token_alignment.align_tokenizers(docs.limit(0), RANKS, PIECES).isEmpty()

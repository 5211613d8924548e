"""Operators that prepare text corpora for training language models.

URL filtering, benchmark decontamination, language identification, removal of repeated
passages, source mixing, near-duplicate detection, license scans, quality rules, boilerplate
lines, main-text extraction, infilling texts, tokenizer alignment and web archives.  `jobs` runs
each of them over a folder of tables.
"""

"""Corpus jobs: each takes (spark, data_dir) and runs one operator over a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlane.llm import (boilerplate, decontamination, fill_middle, language, licenses, main_text, mixing, near_duplicates, quality,
                           repeats, token_alignment, url_filter, web_archive)
from eventlane.session import configure, materialize, scratch_path
from eventlane.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(table_path(data_dir, name))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents of four folds of five."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language.train(docs.where(~held_out))
    return language.predict_languages(docs, model, held_out)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix with source weights 5, 2, 1 takes from every document."""
    return mixing.mix_sources(_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near-duplicates (shingle similarity of 0.85 or more)."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"), 0.85)


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that ten or more sources carry."""
    docs = _table(spark, data_dir, "documents")
    return boilerplate.remove_boilerplate(docs).select("doc_id", "text", "n_lines", "n_removed")


PAGE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each page by its URL: by rule, else by models of accepted and rejected URLs."""
    pages = _table(spark, data_dir, "pages")
    named = url_filter.url_parts("url")[0].rlike(r"(^|[.-])(" + "|".join(url_filter.REJECTED_NAMES) + ")([.-]|$)")
    fitted = url_filter.fit(pages.where(F.col("url").isNotNull()).select("url", named.alias("rejected")))
    return url_filter.filter_urls(pages, fitted, PAGE_RULES)


def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold passages of benchmark items."""
    return decontamination.leaked_documents(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document and whether the quality rules keep it."""
    counts = materialize(quality.text_counts(_table(spark, data_dir, "documents")), "counts")
    judged = quality.judge_quality(counts, _table(spark, data_dir, "labels"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "rule")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that every document names."""
    return licenses.scan_licenses(_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page, without its menus, notices, adverts and comments."""
    pages = _table(spark, data_dir, "pages")
    return main_text.extract_text(pages, main_text.learn_pages(pages))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document remains without passages that occur earlier in the corpus."""
    return repeats.remove_repeats(_table(spark, data_dir, "documents"), with_text=False).drop("kept")


def infilling_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is rearranged to train infilling, with digests of the result and of the text restored from it."""
    made = fill_middle.fill_in_middle(_table(spark, data_dir, "documents"))
    digest = lambda text, name: F.sha2(text.cast("binary"), 256).alias(name)
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output"), "output_sha256"),
                       digest(fill_middle.original_text("output", "form"), "restored_sha256"))


def tokenizer_links(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How two tokenizers cut every document, and how common the links between their tokens are."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_alignment.align_tokenizers(
        _table(spark, data_dir, "documents"), f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model")


def archived_pages(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write all pages to web archives in the new folder `path`; returns what the archives hold."""
    path = path or scratch_path(spark, "archive")
    web_archive.write_archive(_table(spark, data_dir, "pages"), path)
    return web_archive.read_archive(spark, path, with_html=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

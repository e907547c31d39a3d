"""Jobs over the document tables of a folder: job(spark, data_dir) -> DataFrame.

Tables are Parquet: documents (doc_id, text, ...), labels (doc_id, quality, ...), pages (page_id,
url, html) and benchmark (item_id, text). Tokenizer files are read from the folder that the
environment variable TOKENIZER_DIR names, unless a caller names another.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from creditlens.llm import (
    byte_pairs,
    credentials,
    decontaminate,
    language_model,
    licenses,
    main_text,
    near_duplicates,
    quality_network,
    quality_rules,
    token_counts,
    warc,
)
from creditlens.session import bound_batches


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of texts, with the memory of the tasks that will read them bounded."""
    bound_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of what they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers)
    return byte_pairs.encoding_report(table(spark, data_dir, "documents"), ranks)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.main_text_report(table(spark, data_dir, "pages"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document occurs in benchmark items, and in which."""
    return decontaminate.contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document under a model of the corpus."""
    return language_model.language_model_report(table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in every document."""
    return licenses.license_report(table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of every document, to plan context lengths and budgets."""
    tokenizer = tokenizer_file("byte_bpe_50k.json", tokenizers)
    return token_counts.token_count_report(table(spark, data_dir, "documents"), tokenizer)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A learned quality probability for every document."""
    return quality_network.quality_report(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document statistics and the verdict of the quality rules for every document."""
    return quality_rules.rules_report(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def credential_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, by position."""
    return credentials.credential_report(table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near_duplicates.near_duplicate_report(table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all web pages to archives, repeated payloads once, and list the records as read back."""
    return warc.archive_report(table(spark, data_dir, "pages"))

"""From raw documents to token ids for training: filter, deduplicate, decontaminate, redact, encode.

Each stage is a function (spark, docs, sf_dir) -> DataFrame that works on all documents its
predecessor kept, with the columns of `documents`; the last one returns token ids. A stage keeps an
empty table empty, keeps extra columns, and treats null texts as its operator says: the quality
rules reject them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.byte_pairs import coder, read_ranks
from creditlens.llm.credentials import redacted
from creditlens.llm.decontaminate import WINDOW, benchmark_overlaps
from creditlens.llm.jobs import table, tokenizer_file
from creditlens.llm.near_duplicates import near_duplicate_groups
from creditlens.llm.quality_rules import apply_rules, fit_rules
from creditlens.session import written


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, fitted to the labelled ones among them."""
    rules = fit_rules(docs, table(spark, sf_dir, "labels"))
    judged = apply_rules(docs.select(F.struct("*").alias("_row"), "text"), rules)
    return judged.where("kept").select("_row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, and one row of
    those that repeat an id and text. Rows are told apart by id and text together, so different
    texts under one id, or without an id, are documents of their own."""
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    found = near_duplicate_groups(keyed.select(F.col("_row").alias("doc_id"), "text"))
    groups = written(found.groupBy(F.col("doc_id").alias("_row"), "component_id").agg(F.count("*").alias("rows")), "groups")
    large = groups.join(groups.groupBy("component_id").count().where("count > 1"), "component_id", "left_semi")
    members = keyed.select("_row", F.struct(F.col("doc_id").isNull(), "doc_id", "_row").alias("rank")).join(large, "_row")
    kept = members.groupBy("component_id").agg(F.min("rank")["_row"].alias("_row"))
    dropped = large.join(kept, "_row", "left_anti").select("_row")
    repeated = groups.where("rows > 1").join(dropped, "_row", "left_anti").select("_row")
    single = keyed.join(dropped.union(repeated), "_row", "left_anti")
    once = keyed.join(repeated, "_row", "left_semi").dropDuplicates(["doc_id", "text"])
    return single.unionByName(once).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage of at least `WINDOW` words with a benchmark item. Shorter
    items, such as "yes", stand in many texts by chance."""
    found = benchmark_overlaps(docs.select(F.struct("*").alias("_row"), "text"), table(spark, sf_dir, "benchmark"))
    return found.where(f"NOT exists(overlap.spans, span -> span.last - span.first >= {WINDOW})").select("_row.*")


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in the texts, and bring their lengths up to date."""
    masked = docs.withColumn("text", redacted("text"))
    return masked.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else masked


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document (little-endian 32-bit), and whether they decode to its text."""
    ranks = read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    encoded = docs.withColumn("_coded", coder(docs, ranks)(F.col("text"))).select("*", "_coded.*")
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", "lang", "source", "ids", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), same.alias("decodes"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", mask_credentials),
    ("byte-level encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is written once."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs

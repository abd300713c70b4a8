"""Corpus preparation: from raw documents to packed training sequences.

Each stage takes the documents that the one before kept and gives documents
with the same columns; the last gives the packed pieces.  ``run`` writes each
stage's result to the shared work folder and reads it back, so a lost executor
repeats at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.llm.ngram_join import linked_groups
from tabspark.llm.packing import pack_documents
from tabspark.llm.quality import judged_documents
from tabspark.llm.repeated_text import without_repeated_passages
from tabspark.llm.secrets import fit_secret_field, redact_secrets
from tabspark.llm.tables import stored
from tabspark.llm.vocabulary import vocabulary_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject; equal texts share a verdict, and null texts go."""
    keyed = docs.withColumn("__text", F.xxhash64("text"))
    kept = judged_documents(keyed, key="__text").where("kept").select("__text").distinct()
    return keyed.join(kept, "__text", "left_semi").select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, that with the smallest id; a missing id comes last.

    Rows may repeat an id or a whole document.  Documents without words are no copies and stay.
    """
    keyed = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    groups = linked_groups(keyed, key="__row").where("n_shingles > 0").groupBy("__row").agg(F.count("*").alias("n"), F.min("component_id").alias("group"))
    members = stored(groups.join(keyed.select("__row", "doc_id").distinct(), "__row"), "copies")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "__row")
    first = members.groupBy("group").agg(F.min_by("__row", order).alias("first"), F.sum("n").alias("size")).where("size > 1")
    copies = stored(members.join(first, "group").where("__row != first or n > 1").select("__row", (F.col("__row") == F.col("first")).alias("stays")), "copies")
    # rows delivered several times are few, and stored apart they don't make the join move all texts
    again = stored(copies.where("stays").select("__row"), "copies")
    once = keyed.join(again, "__row", "left_semi").groupBy("__row").agg(F.min(F.struct(*docs.columns)).alias("row")).select("row.*")
    return keyed.join(copies, "__row", "left_anti").select(*docs.columns).unionByName(once)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur more than once; texts without any stay as they are, and those with nothing left go."""
    cut = without_repeated_passages(docs, result="__cut")
    text = F.when(F.col("__cut.n_removed") > 0, F.col("__cut.kept")).otherwise(F.col("text"))
    left = cut.where("__cut.n_removed = 0 or __cut.n_removed < __cut.n_words").withColumn("text", text)
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def secret_scans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark."""
    clean = redact_secrets(docs, fit_secret_field(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 1,024."""
    return pack_documents(docs, vocabulary_path("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("n-gram Jaccard join", near_duplicates),
    ("substring dedup", repeated_passages),
    ("secret scans", secret_scans),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

"""Documents to training sequences: filter, remove near-duplicates and repeated passages, and pack.

Every stage takes ``(spark, docs, tables_dir)``. ``run`` writes each stage's result
as Parquet in the session's shared folder and gives it to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdelta.llm import packing, passages, quality_rules, simhash
from snapdelta.llm.tokens import tokenizer_path
from snapdelta.sources.tables import read_table
from snapdelta.sources.workspace import scratch


def filter_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the rules learnt from ``labels`` reject.

    The observed metrics report how many were judged and kept. They also stop Spark from
    moving the filter below the counts, where each rule would compute them anew.
    """
    judged = quality_rules.apply_rules(docs, read_table(spark, tables_dir, "labels"))
    judged = judged.observe("quality rules", F.count("*").alias("judged"), F.count_if("kept").alias("kept"))
    return judged.where("kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group, of the smallest id; rows without an id come last.

    Rows are numbered, as ids may be repeated or NULL, and written with their numbers,
    which could differ if they were given again.
    """
    path = scratch(spark, "numbered-documents")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    numbered = spark.read.parquet(path)
    groups = simhash.near_duplicates(numbered.select(F.col("_row").alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("_row"), "component_id").join(numbered.select("_row", "doc_id"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row"))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select("first._row")
    return numbered.join(kept, "_row", "left_semi").select(*docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages out that an earlier document has, and bring ``n_chars`` up to date."""
    cleaned = passages.without_repeated_passages(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize what is left and give every piece its place in a training sequence."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch(spark, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Prepare a corpus for training: filter, remove repeats, keep tests out, encode.

Each stage takes the documents that the one before it has left.  All but the last
return the columns of ``documents``; the last returns the ids of vocabulary pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_engine.llm.contamination import find_contamination
from listing_engine.llm.host_rules import keep_passing_documents
from listing_engine.llm.line_chunks import remove_repeated_chunks
from listing_engine.llm.near_duplicates import near_duplicates
from listing_engine.llm.sentence_pieces import default_vocabulary, encoded_with_checksum
from listing_engine.plans.tables import stage, table_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or come from a condemned source."""
    return keep_passing_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut repeated passages of lines; documents of which nothing is left go."""
    cut = remove_repeated_chunks(docs).where("removed_lines = 0 OR trim(text) <> ''")
    length = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return docs.join(stage(near_duplicates(docs).where("NOT kept").select("doc_id"), "near-copies"), "doc_id", "left_anti").select(*docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    found = find_contamination(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    bad = stage(found.where("n_hit > 0").select(F.col("doc_id").alias("bad_id"), F.col("version").alias("bad_version")), "contaminated")
    # Ids may be missing or shared, so the text counts too.
    same = docs["doc_id"].eqNullSafe(bad["bad_id"]) & (F.xxhash64(docs["text"]) == bad["bad_version"])
    return docs.join(bad, same, "left_anti").select(*docs.columns)


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode what is left with the vocabulary that the model will use."""
    return encoded_with_checksum(docs, default_vocabulary())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents of a folder; each stage's result is written before the next one reads it."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

"""From raw documents to packed training sequences.

Every stage takes the session, the documents that the stage before it kept, and
the folder of tables.  All but the last return documents with unchanged columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import leaks, near_dedup, packing, personal, quality, tokens
from gridlens.llm.queries import tokenizer_path
from gridlens.session import scratch_path
from gridlens.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    trusted = read_table(spark, sf_dir, "labels").where("quality = 1")
    ratios = quality.gram_ratios(docs, trusted)
    return quality.keep_good(docs, ratios, quality.least_ratio(docs, trusted, ratios))


def single_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies."""
    return near_dedup.drop_near_copies(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return leaks.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind; ``n_chars`` follows the new text."""
    clean = personal.mask_personal_data(docs)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens go in the training sequences."""
    return packing.pack_documents(tokens.count_tokens(docs.select("doc_id", "text"), tokenizer_path()))


STAGES = [
    ("quality_rules", good_documents),
    ("near_dedup", single_copies),
    ("decontamination", without_benchmarks),
    ("personal_data", masked),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each stage's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

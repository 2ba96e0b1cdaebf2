"""Ready jobs over a folder of tables: each takes the session and the folder and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import (
    leaks,
    licenses,
    near_dedup,
    packing,
    personal,
    quality,
    repeats,
    secrets,
    shingle_join,
    tokens,
    toxicity,
    warc,
    whitening,
)
from gridlens.session import scratch_path
from gridlens.sources.tables import read_table

TOKENIZER = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096


def tokenizer_path() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _joined(spans: Column) -> Column:
    """``kind:start:end`` of the spans, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    return near_dedup.group_near_copies(read_table(spark, data_dir, "documents"))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    trusted = read_table(spark, data_dir, "labels").where("quality = 1")
    ratios = quality.gram_ratios(docs, trusted)
    judged = quality.judge(docs, ratios, quality.least_ratio(docs, trusted, ratios))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "ratio")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, from a model fitted without the held-out fifth of the ids."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    scores = toxicity.score(docs, toxicity.train(docs, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, by way of a ledger of scanned blobs.

    Documents come in two deliveries, and the second scans only texts that the
    first did not hold.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    path, early = scratch_path(spark, "secret-ledger"), F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    secrets.scan_unseen(docs.where(early)).write.parquet(f"{path}/delivery=1")
    secrets.scan_unseen(docs.where(~early), spark.read.parquet(path)).write.parquet(f"{path}/delivery=2")
    found = secrets.findings(docs, spark.read.parquet(path))
    base = F.filter("spans", lambda s: s.kind.isin("assign", "access", "hex"))
    return found.select("doc_id", *[_count("spans", kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
                        F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one context."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counted = tokens.count_tokens(docs, tokenizer_path())
    return counted.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens placed in training sequences."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return packing.pack_documents(tokens.count_tokens(docs, tokenizer_path()))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, plain and disguised."""
    found = personal.find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s.kind.isin(*personal.KINDS))
    return found.select("doc_id", *[_count("spans", kind).alias(f"n_{kind}") for kind in personal.KINDS],
                        F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def convert_archives(arcs: DataFrame, key_header: str) -> DataFrame:
    """Convert ARC files to WARC, read the WARC files back and list their records.

    ``key_header`` names the HTTP header that numbers the pages: equal payloads
    refer to the page with the smallest number.
    """
    spark = arcs.sparkSession
    path = scratch_path(spark, "warc")

    def key(head: Column) -> Column:
        return F.nullif(F.regexp_extract(head, rf"(?i)\r\n{key_header}: (-?\d+)\r\n", 1), F.lit("")).cast("long")

    warc.write_warc(warc.arc_records(arcs), path, key(F.col("http_head").cast("string")))
    records = warc.read_warc(spark, path).withColumn("page_id", key(F.col("http_head"))).drop("payload", "http_head")
    # Only originals that are revisited have to meet their revisits.
    cited = records.where("refers_to is not null").select(F.col("refers_to").alias("record_id")).distinct()
    originals = records.join(cited, "record_id", "left_semi").select(
        F.col("record_id").alias("refers_to"), F.col("page_id").alias("first_page"))
    return records.join(originals, "refers_to", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", F.col("first_page").alias("refers_to"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, verbatim or paraphrased."""
    return leaks.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence family of every paragraph that speaks of a licence."""
    return licenses.scan_paragraphs(read_table(spark, data_dir, "documents"), licenses.train(spark))


def shared_shingles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document that shares nearly all its word n-grams with others."""
    return shingle_join.link_texts(read_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the leading whitened components of all of them."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of every text, the one with most periods, and digests of all runs and of the collapsed text."""
    best = F.aggregate("runs", F.lit(None).cast("struct<start:long,length:long,period:long>"), lambda best, run: F.when(
        best.isNull() | (run.length * best.period > best.length * run.period), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    return repeats.mark_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select("doc_id", "n_runs", "best.*", F.expr("1000 * best.length div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")

"""Secrets in texts, found through a ledger of the blobs already scanned.

Every historical version of a text is addressed by the SHA-256 of its content.
The ledger holds one row for each pair of blob and rule version that has been
scanned, clean blobs included, so a later run scans only pairs it has not seen.
Findings are joined back to every path and version that holds the blob.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.session import ship_package

# Raise this with every change to the rules: blobs are then scanned again.
RULES_VERSION = 1
_KEYWORD = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Kind, pattern, the group that holds the secret, and its least length.
RULES = [
    ("assign", re.compile(_KEYWORD, re.ASCII | re.IGNORECASE), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
    ("private_key", re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(-----END [A-Z ]*PRIVATE KEY-----)?"), 0, 0),
    ("host_token", re.compile(r"(?<![A-Za-z0-9_])(gh[pousr]_|glpat-|xox[abprs]-)[A-Za-z0-9_-]+"), 0, 20),
]
SPANS = "array<struct<kind: string, start: int, end: int>>"


def find_spans(text: str) -> list[dict]:
    """Secrets in ``text`` by start, then in the order of the rules; offsets are code points, ends exclusive."""
    found = [
        (m.start(), order, kind, m.end())
        for order, (kind, pattern, group, least) in enumerate(RULES)
        for m in pattern.finditer(text)
        if m.end(group) - m.start(group) >= least
    ]
    return [{"kind": kind, "start": start, "end": end} for start, _, kind, end in sorted(found)]


def blob_digest(text: Column) -> Column:
    """The content address of a text; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """New ledger rows ``blob, rules, spans`` for the texts of ``versions`` that ``ledger`` lacks.

    Append them to the ledger.  Each distinct text is scanned once, however
    many versions hold it; an empty table gives no rows.
    """
    ship_package(versions.sparkSession)
    blobs = versions.select(blob_digest(F.col("text")).alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    if ledger is not None:
        blobs = blobs.join(ledger.where(F.col("rules") == RULES_VERSION).select("blob"), "blob", "left_anti")

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(find_spans)

    return blobs.groupBy("blob").agg(F.first("text").alias("text")).select(
        "blob", F.lit(RULES_VERSION).alias("rules"), spans("text").alias("spans"))


def findings(versions: DataFrame, ledger: DataFrame) -> DataFrame:
    """``versions`` with ``spans``, the ledger's findings of each row's text under the current rules.

    Every row stays, repeated ones too.  Columns ``blob`` and ``spans`` of
    ``versions`` are replaced; a text the ledger lacks has null spans.
    """
    current = ledger.where(F.col("rules") == RULES_VERSION).select("blob", "spans")
    return versions.drop("spans").withColumn("blob", blob_digest(F.col("text"))).join(current, "blob", "left")

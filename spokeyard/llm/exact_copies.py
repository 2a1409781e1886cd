"""Exact duplicates by progressive refinement: length, then a digest of the first characters, then a digest of all.

Each step looks only at rows that still share their group with another row,
and compares more of the text.  All steps move short rows, never the texts.
Texts are equal when identical after lower-casing A-Z; null counts as empty.
Of equal texts the row with the largest ``doc_id`` stays.  ``doc_id`` should
be unique: rows that share text and ``doc_id`` stay or go together, and rows
without a ``doc_id`` go if an equal text has one.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_CHARACTERS = 64


def _folded(text: Column) -> Column:
    """Lower-case A-Z alone; for pure ASCII that is what ``lower`` does, only faster."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def text_digest(text: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the whole normalised text."""
    return F.sha2(_folded(F.coalesce(text, F.lit(""))), 256)


def equal_texts(documents: DataFrame) -> DataFrame:
    """One row per group of two or more equal texts: text_sha256, keep_id and group_size."""
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.octet_length(text).alias("n_bytes"),
        F.xxhash64(_folded(F.substring(text, 1, PREFIX_CHARACTERS))).alias("prefix"),
        text_digest(F.col("text")).alias("text_sha256"),
    )
    several = F.count(F.lit(1)) > 1
    lengths = rows.groupBy("n_bytes").agg(several.alias("several")).where("several").select("n_bytes")
    same_length = rows.join(lengths, "n_bytes", "left_semi")
    prefixes = same_length.groupBy("n_bytes", "prefix").agg(several.alias("several")).where("several").select("n_bytes", "prefix")
    same_prefix = rows.join(prefixes, ["n_bytes", "prefix"], "left_semi")
    groups = same_prefix.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return groups.where("group_size > 1")


def mark_copies(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, keep_id (the row of its group that stays), group_size, kept and text_sha256."""
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_digest(F.col("text")).alias("text_sha256"))
    keep = F.coalesce("keep_id", "doc_id")
    return rows.join(equal_texts(documents), "text_sha256", "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256",
    )

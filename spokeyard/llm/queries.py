"""The corpus operators applied to a folder of tables; every function takes (spark, folder)."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeyard.llm.codeword_join import linked_fingerprints
from spokeyard.llm.conversation_repair import judge_turns, missing_turns, repair_conversations, repaired_turns
from spokeyard.llm.exact_copies import mark_copies
from spokeyard.llm.jaccard_join import near_duplicates
from spokeyard.llm.piece_codec import encode_pieces
from spokeyard.llm.prefix_trie import prefix_trie
from spokeyard.llm.quality_lines import fit_line_field, judge
from spokeyard.llm.repeated_windows import without_repeats
from spokeyard.llm.secret_ledger import count_kind, scan_versions, span_text
from spokeyard.llm.source_mix import mix_sources
from spokeyard.llm.suffix_repeats import without_repeated_strings
from spokeyard.llm.texts import limit_batches, store
from spokeyard.llm.token_counts import count_tokens
from spokeyard.llm.training_order import write_training_order
from spokeyard.llm.turn_order import joined_digest
from spokeyard.session import new_work_root

TOKEN_LIMIT = 2048
NOTHING_SHA256 = hashlib.sha256(b"").hexdigest()


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    limit_batches(spark)
    return spark.read.parquet(f"{folder}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats 20 words or more that stand earlier, and a digest of the rest."""
    kept = without_repeats(_documents(spark, folder), words=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, which of its exact copies stays."""
    return mark_copies(_documents(spark, folder))


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids in training order and list where each one went."""
    root = new_work_root(spark, "shards")
    return write_training_order(_documents(spark, folder), _tokenizer("byte_bpe_50k.tiktoken"), root if ":" in root else f"file://{root}")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Base measures of each document and whether it stays."""
    documents = _documents(spark, folder)
    field = fit_line_field(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return judge(documents.select("doc_id", "text"), field).select("doc_id", "verdict.*").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content_share"
    )


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of each document, and whether they decode to its text."""
    return encode_pieces(_documents(spark, folder).select("doc_id", "text"), _tokenizer("piece_bpe_32k.model")).drop("text")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by 80% common five-word shingles."""
    return near_duplicates(_documents(spark, folder), shingle=5, percent=80)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in each document, through a ledger that starts empty."""
    found = scan_versions(_documents(spark, folder), f"{new_work_root(spark, 'secrets')}/ledger")
    spans = F.col("spans")
    return found.select(
        "doc_id", *(count_kind(spans, kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(span_text(spans, kinds=3), 256).alias("base_sha256"), span_text(spans).alias("spans"),
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in byte strings of 400 or more that occur elsewhere, and a digest of the rest."""
    kept = without_repeated_strings(_documents(spark, folder), length=400)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources, weighted 1, 2, 3 in turn, takes from each document."""
    return mix_sources(_documents(spark, folder)).select("doc_id", "size", "source_size", "target", "taken")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document and whether they exceed the model's limit."""
    counted = count_tokens(_documents(spark, folder).select("doc_id", "text"), _tokenizer("word_bpe_49k.json"))
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return counted.select("doc_id", n_bytes.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document, and its group of documents linked by two differing bits or fewer."""
    linked = linked_fingerprints(_documents(spark, folder))
    return linked.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def conversation_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Nodes of the trie of all conversations, each with a digest of the ids of those that end there."""
    limit_batches(turns.sparkSession)
    nodes, ends = prefix_trie(turns, conversations)
    digests = joined_digest(ends, F.col("node"), F.col("conv_id"), F.col("conv_id").cast("string"), ",")
    return nodes.join(digests, F.col("node") == F.col("key"), "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("sha256", F.lit(NOTHING_SHA256)).alias("ends_sha256")
    )


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults of every conversation, its cheapest repair and a digest of the repaired turns."""
    limit_batches(turns.sparkSession)
    judged = store(judge_turns(turns), "judged")
    repairs = store(repair_conversations(judged), "repairs")
    text = F.concat_ws(":", "role", "text")
    digests = joined_digest(repaired_turns(judged, repairs), F.col("conv_id").cast("string"), F.col("turn"), text, "\n")
    found = repairs.drop("turns").join(missing_turns(turns), "conv_id").join(digests, F.col("conv_id").cast("string") == F.col("key"), "left")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return conversations.join(found, "conv_id", "left").select(
        "conv_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts), F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.lit(NOTHING_SHA256)).alias("repaired_sha256"),
    )

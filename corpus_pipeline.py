"""Turn a folder of documents into token ids for training, stage by stage.

Each stage is stored before the next one reads it, so a stopped run loses one
stage at most.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeyard.llm.exact_copies import mark_copies
from spokeyard.llm.jaccard_join import near_duplicates
from spokeyard.llm.piece_codec import encode_pieces
from spokeyard.llm.quality_lines import fit_line_field, judge
from spokeyard.llm.source_mix import mix_sources, take_mix
from spokeyard.llm.texts import limit_batches, store


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are mostly content, judged by a field fitted on the folder's labels."""
    limit_batches(spark)
    field = fit_line_field(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return judge(docs, field).where("verdict.kept").drop("verdict")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of exact copies."""
    dropped = mark_copies(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    limit_batches(spark)
    dropped = near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the proportions of the source mix, repeated where a source is small."""
    return take_mix(docs, mix_sources(docs))


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    limit_batches(spark)
    encoded = encode_pieces(docs.select("doc_id", "source", "text"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encoded.select("doc_id", F.col("source"), "n_tokens", "token_ids", "round_trip")


STAGES = [
    ("quality rules", good_documents),
    ("exact duplicates", distinct_documents),
    ("near duplicates", dissimilar_documents),
    ("source mix", mixed_documents),
    ("token ids", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

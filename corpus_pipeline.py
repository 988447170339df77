"""The corpus pipeline: from raw documents to packed training sequences.

Every stage takes (spark, docs, data_dir) and returns a DataFrame. run() writes
each result as Parquet to the shared checkpoint folder and reads it again as
the next stage's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.llm.language_id import keep_known_languages
from pricewell.llm.near_text import near_duplicate_texts
from pricewell.llm.packing import pack_documents
from pricewell.llm.quality_rules import keep_good_documents
from pricewell.llm.secret_scan import mask_secrets
from pricewell.session import ship_package, stage


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are short, repeat themselves or are unlike their language and source."""
    return keep_good_documents(docs)


def language_id(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text resembles none of the labelled languages."""
    return keep_known_languages(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies (five-word shingles, 80 percent)."""
    groups = near_duplicate_texts(docs)
    dropped = groups.where("NOT kept").select(F.col("doc_id").alias("dropped_id")).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")


def secret_scan(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask passwords, keys and other random strings in the texts."""
    return mask_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 1024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), keep_ids=True)


STAGES = [
    ("quality rules", quality_rules),
    ("language ID", language_id),
    ("near duplicates", near_duplicates),
    ("secret scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table in data_dir."""
    ship_package(spark)
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, data_dir), name.replace(" ", "-").lower())
    return docs

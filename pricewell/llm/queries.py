"""The corpus jobs as functions of a session and the folder that holds the tables as <name>.parquet.

Tokenizer files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pricewell.llm import (
    language_id,
    near_text,
    near_vectors,
    packing,
    page_text,
    personal_data,
    piece_segments,
    quality_rules,
    repeated_passages,
    secret_scan,
    whitening,
)
from pricewell.session import ship_package


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the spans, and the spans."""
    return personal_data.personal_data_report(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens placed in training sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and random strings in every document."""
    return secret_scan.secrets_report(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality_rules.quality_report(_table(spark, data_dir, "documents"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.page_texts(_table(spark, data_dir, "pages"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return language_id.language_report(_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles overlap by 85 percent or more."""
    return near_text.near_duplicate_texts(_table(spark, data_dir, "documents"), width=3, percent=85)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return near_vectors.near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document keeps once passages of 400 bytes or more that occur twice are taken out."""
    return repeated_passages.remove_repeated_passages(_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the four leading principal components, each scaled to variance one."""
    return whitening.whitened_vectors(_table(spark, data_dir, "embeddings"))


def document_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four best segmentations of every document into subword pieces, and the text decoded from the best."""
    return piece_segments.segmentation_report(_table(spark, data_dir, "documents"), _tokenizer("piece_bpe_32k.model"))

"""Corpus jobs as ``job(spark, folder)``, over the tables documents and labels of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocyte.llm import (
    bpe, fingerprints, languages, mixing, near_duplicates, packing, private_data, quality, secrets, token_counts, whitening)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates.near_duplicates(_documents(spark, folder), shingle_words=4)


def private_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data."""
    return private_data.private_data_digests(_documents(spark, folder))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, keys and tokens."""
    return secrets.secret_digests(_documents(spark, folder))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict per document, with cutoffs from the labels."""
    return quality.quality_verdicts(_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How fingerprints tell an edited copy from an unrelated document."""
    return fingerprints.compare_with_edits(_documents(spark, folder))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return bpe.encode_documents(_documents(spark, folder), decode=True).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of the whole."""
    return token_counts.line_token_counts(_documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    return languages.identify_held_out(_documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of sources by weight takes."""
    return mixing.mix_sources(_documents(spark, folder)).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where the pieces of every document stand in sequences of 2048 tokens."""
    pieces = packing.token_pieces(_documents(spark, folder)).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(pieces)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The four leading whitened components of every embedding."""
    return whitening.whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))

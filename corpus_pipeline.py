"""Turn raw documents into token ids: filter, de-duplicate, redact, mix and encode.

Each stage takes (spark, docs, folder) and works on what the stage before it kept.
All but the last return the columns of ``docs``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocyte.llm.bpe import encode_documents
from geocyte.llm.mixing import mix_sources
from geocyte.llm.near_duplicates import near_duplicates
from geocyte.llm.quality import quality_verdicts
from geocyte.llm.secrets import redact_secrets
from geocyte.operators.joins import join_dimension
from geocyte.session import state_root


def drop_poor_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject; of an id on several rows, if they reject all."""
    verdicts = quality_verdicts(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    rejected = verdicts.groupBy("doc_id").agg(F.max("kept").alias("kept")).where("not kept").select("doc_id")
    return join_dimension(docs, rejected, "doc_id", "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group, and one row of each doc_id."""
    groups = near_duplicates(docs)
    per_id = groups.where("doc_id is not null").groupBy("doc_id").agg(
        F.max("kept").alias("kept"), F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    repeated = per_id.where("kept and n > 1").select("doc_id")
    dropped = per_id.where("not kept or n > 1").select("doc_id")
    return join_dimension(docs, dropped, "doc_id", "left_anti").unionByName(
        join_dimension(docs, repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    copies = mix_sources(docs).groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    counted = join_dimension(docs, copies, "doc_id", "left").where("_copies is null or _copies > 0")
    repeats = F.array_repeat(F.lit(1), F.coalesce("_copies", F.lit(1)))
    return counted.withColumn("_copy", F.explode(repeats)).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return encode_documents(docs)


STAGES = [
    ("quality_rules", drop_poor_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact),
    ("source_mix", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to a folder's documents; each result is written to the shared folder and read again."""
    work = f"{state_root(spark)}/corpus_pipeline/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs

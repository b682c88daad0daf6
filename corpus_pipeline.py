"""A training corpus from raw documents, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is written as Parquet and read
again as the next one's ``docs``. All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkedcare.llm.benchmark_leaks import find_leaks
from linkedcare.llm.near_duplicates import near_duplicates
from linkedcare.llm.packing import pack_documents
from linkedcare.llm.quality import learn_quality, score_quality
from linkedcare.llm.secret_scan import mask_secrets
from linkedcare.llm.texts import saved
from linkedcare.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without the documents whose text the quality scorer rejects; null and empty texts go as well."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    return score_quality(rows, learn_quality(docs), ["row"]).where("accepted").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, by five-word shingles; the one with the smallest id.

    Rows with an id in common stay once. Documents without an id have no group and stay.
    """
    kept = near_duplicates(docs).where("kept").groupBy("doc_id").count()
    once = docs.join(kept.where("count = 1"), "doc_id", "left_semi")
    repeated = docs.join(kept.where("count > 1"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return once.unionByName(repeated).unionByName(docs.where("doc_id is null")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without the documents that hold a question of ``benchmark``."""
    leaks = find_leaks(docs, read_table(spark, tables_dir, "benchmark")).select("text_hash").distinct()
    return docs.join(leaks, F.xxhash64("text") == leaks["text_hash"], "left_anti")


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by their kind and ``n_chars`` brought up to date."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of the documents with their places in sequences of 1024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2, 1024)


STAGES = [("quality", drop_low_quality), ("near duplicates", keep_one_of_each_group), ("benchmark leaks", drop_benchmark_leaks),
          ("secrets", hide_secrets), ("packing", pack)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

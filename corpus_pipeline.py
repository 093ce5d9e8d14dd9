"""From raw documents to packed training sequences, one stage after the other.

Each stage takes the documents its predecessor kept and is written as Parquet before the
next one reads it, so a stopped run loses one stage at most.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.llm.decontamination import find_contamination
from marketmart.llm.joins import sparse_join
from marketmart.llm.language import UNKNOWN, identify_languages
from marketmart.llm.line_dedup import remove_repeated_passages
from marketmart.llm.near_dedup import near_duplicates
from marketmart.llm.packing import pack_documents
from marketmart.sinks.store import cut_lineage

MIN_LANGUAGE_SCORE = 0.5
#: Documents handed to a Python worker at once; the executor and the worker both hold them.
BATCH_DOCUMENTS = 1000


def _bound_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_DOCUMENTS)


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose doc_id is not rejected; those without doc_id stay."""
    ids = cut_lineage(rejected.select("doc_id").distinct(), "rejected")
    return sparse_join(docs, ids, "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language that the labelled ones teach, or in no clear one."""
    _bound_batches(spark)
    found = identify_languages(docs, docs)
    return _without(docs, found.where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < MIN_LANGUAGE_SCORE)))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that earlier documents have; a document with nothing else goes."""
    _bound_batches(spark)
    cut = remove_repeated_passages(docs).where(r"removed_words = 0 OR text RLIKE '[^\\x20\\x09-\\x0D]'")
    changed = F.when(F.col("removed_words") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", changed).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    _bound_batches(spark)
    return _without(docs, near_duplicates(docs).where(~F.col("kept")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat benchmark items."""
    return _without(docs, find_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).where("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents that are left in training sequences."""
    _bound_batches(spark)
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("repeated_passages", drop_repeated_passages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to a folder's documents and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name)
    return docs

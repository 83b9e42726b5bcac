"""Corpus preparation from raw documents to packed training sequences.

Each stage takes (spark, docs, base_dir) and returns the documents it keeps,
with their columns; the last returns the packed pieces. `run` writes every
stage to the shared checkpoint folder, and the next one starts from the files.

Rows are told apart by their place in the saved input, not by doc_id: of equal
or nearly equal documents exactly one row stays, also where ids repeat or are
NULL. NULL and empty texts have no language and go at the first stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.common import read_documents, saved
from reviewlens.llm.decontamination import keep_uncontaminated
from reviewlens.llm.exact_dedup import mark_exact_copies
from reviewlens.llm.language import keep_identified, learn_profiles
from reviewlens.llm.packing import pack_documents
from reviewlens.llm.simhash import near_duplicates

ROW = "_row_number"


def language_identification(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents in which no language can be identified."""
    return keep_identified(docs, *learn_profiles(docs))


def numbered(docs: DataFrame) -> DataFrame:
    """The documents saved with a number for every row."""
    return saved(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def exact_deduplication(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps one row of each group of identical texts, the one with the largest doc_id."""
    rows = numbered(docs)
    marked = mark_exact_copies(rows.select("text", F.struct("doc_id", ROW).alias("id")), doc_id="id")
    return rows.join(marked.where("kept").select(f"doc_id.{ROW}"), ROW, "left_semi").select(docs.columns)


def simhash_deduplication(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps one row of each near-duplicate group, the one with the smallest doc_id."""
    rows = numbered(docs)
    by_id = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", ROW)
    grouped = near_duplicates(rows.select("text", by_id.alias("id")), doc_id="id")
    kept = grouped.where(F.col("doc_id") == F.col("component_id")).select(f"doc_id.{ROW}")
    return rows.join(kept, ROW, "left_semi").select(docs.columns)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    return keep_uncontaminated(docs, spark.read.parquet(f"{base_dir.rstrip('/')}/benchmark.parquet"))


def best_fit_packing(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Packs the remaining documents into sequences of 2,048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language_identification", language_identification),
    ("exact_deduplication", exact_deduplication),
    ("simhash_deduplication", simhash_deduplication),
    ("benchmark_decontamination", benchmark_decontamination),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages in order over the documents table; returns the packed pieces."""
    docs = read_documents(spark, base_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base_dir), name)
    return docs

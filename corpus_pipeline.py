"""From raw documents to training batches, stage by stage.

Each stage takes the session, the documents its predecessor kept, and the folder
of stored tables.  Its result is written as Parquet and read again, so a later
stage never repeats an earlier one, and a lost executor costs one stage's tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.llm.decontamination import mark_leaks
from valuelens.llm.disclosure import sanitise
from valuelens.llm.frames import read_table
from valuelens.llm.near_duplicates import near_duplicate_groups
from valuelens.llm.packing import pack_documents
from valuelens.llm.quality import score_quality
from valuelens.session import fresh_work_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scored = score_quality(docs, read_table(spark, tables_dir, "labels"))
    return scored.where("predicted = 1").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    removed = near_duplicate_groups(docs).where("not kept").select("doc_id").distinct()
    return docs.join(removed, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    marked = mark_leaks(docs, read_table(spark, tables_dir, "benchmark"))
    return marked.where(F.size("leaks") == 0).select(docs.columns)


def remove_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data, and terms that reveal it, in the texts."""
    return sanitise(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_into_batches(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the texts into sequences and deal them into padded batches."""
    return pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("personal_data", remove_personal_data),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = fresh_work_path(spark, f"corpus-{name}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

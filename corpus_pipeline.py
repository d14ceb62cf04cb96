"""Prepare a documents table for training: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the session, the documents that the stage before it kept and
the folder of tables, and returns documents with the same columns; the last
returns where each document goes. :func:`run` writes every stage's result
before the next one reads it, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placetally.llm.decontaminate import benchmark_leaks
from placetally.llm.language import language_of, train_language_model
from placetally.llm.mixing import mix_sources
from placetally.llm.near_dups import near_duplicates
from placetally.llm.shards import shard_documents
from placetally.llm.tables import importable, saved


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose language the classifier recognizes; texts without letters go."""
    importable(spark)
    model = train_language_model(docs)
    return docs.withColumn("_found", language_of("text", model)).where("NOT _found.rejected").select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates: five-word shingles, 80 percent in common."""
    importable(spark)
    dropped = near_duplicates(docs, shingle=5, percent=80).where("NOT kept")
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark item; one of under five words must be the whole document, as any text may hold it."""
    leaks = benchmark_leaks(docs, spark.read.parquet(f"{tables}/benchmark.parquet"), short_inside=False)
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents in the order of the mixture, in their sources' target shares.

    Those of small sources come as often as their epochs. Written files hold
    the order by their numbers.
    """
    rows = docs.select("doc_id", "source", F.struct("*").alias("row"))  # whatever the columns are called
    return mix_sources(rows).orderBy("position").select("row.*")


def sharded(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Each document's shard of 40 and slot in it.

    Of the mixture this keeps how often each document comes, not the order:
    equal texts share a shard, and slots follow a hash of doc_id.
    """
    return shard_documents(docs, shards=40)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark leaks", free_of_benchmarks),
    ("source mixture", mixed),
    ("shards", sharded),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table in the folder ``tables``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables), name.replace(" ", "_"))
    return docs

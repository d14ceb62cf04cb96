"""The corpus operators over a folder of tables, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placetally.llm.decontaminate import benchmark_leaks
from placetally.llm.filter_audit import audit_filters
from placetally.llm.html_text import main_text
from placetally.llm.language import language_of, train_language_model
from placetally.llm.mixing import mix_sources
from placetally.llm.near_dups import near_duplicates
from placetally.llm.neighbour_votes import label_neighbours, neighbour_score
from placetally.llm.shards import shard_documents
from placetally.llm.tables import importable
from placetally.llm.token_counts import token_count
from placetally.llm.token_files import read_token_files, write_token_files


def _documents(spark: SparkSession, tables: str, *columns: Column | str) -> DataFrame:
    importable(spark)
    return spark.read.parquet(f"{tables}/documents.parquet").select(*columns)


def mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in a mixture whose source weights are softened by temperature 0.9."""
    return mix_sources(_documents(spark, tables, "doc_id", "source"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes, equal texts together."""
    sharded = shard_documents(_documents(spark, tables, "doc_id", "text"), shards=40)
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def leaked_benchmark_items(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold benchmark items, with the place of the closest window."""
    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet")
    return benchmark_leaks(_documents(spark, tables, "doc_id", "text"), benchmark)


def _tokenizer(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, tables: str, limit: int = 2048) -> DataFrame:
    """Every document's bytes and tokens, and whether it exceeds a context of ``limit`` tokens."""
    counted = _documents(spark, tables, "doc_id", "text").select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_bytes"),
        token_count("text", _tokenizer("word_bpe_49k.json")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token-id records and return what the files hold."""
    documents = _documents(spark, tables, "doc_id", "text")
    return read_token_files(write_token_files(documents, _tokenizer("word_bpe_49k.json"), end_id=1))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document; the model never sees a fifth of them, which tests it."""
    documents = _documents(spark, tables, "doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_language_model(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language_of("text", model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    importable(spark)
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url", "html")
    return main_text(pages).withColumn("n_chars", F.length("text").cast("bigint"))


def document_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's group of near duplicates: four-word shingles, 80 percent in common."""
    return near_duplicates(_documents(spark, tables, "doc_id", "text"), shingle=4, percent=80)


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """What five filters remove from each source, alone and in every order.

    A: under 200 words. B: more than half of the words are repeats. C: over 2
    percent capitals A-Z. D: symbols of markup or currency. E: a text that an
    earlier document has.
    """
    words = F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    failures = {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count("text", F.lit("[A-Z]")) > 2 * F.length("text"),
        "D": F.col("text").rlike("[#$%&*|]"),
    }
    documents = _documents(spark, tables, "doc_id", "text", F.col("source").alias("part"))
    return audit_filters(documents, spark.read.parquet(f"{tables}/labels.parquet"), failures, repeated="E")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's quality by the labels of similar ones; a fifth of the documents never lends its label."""
    documents = _documents(spark, tables, "doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~held_out)
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), neighbour_score("text", label_neighbours(documents, labels, "quality")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))

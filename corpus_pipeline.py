"""Prepare a document corpus for training, stage by stage; each stage is stored before the next one starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.config import Stager
from salesmart.llm import language, lines, near_copies, packing, templates
from salesmart.operators.lookup import few


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, and those that two languages compress equally well."""
    model = language.fit(docs)
    named = docs.withColumn("__found", language.predict(spark, model, F.col("text")))
    return named.filter("__found.accepted").drop("__found")


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep a line that ten documents or more share only in the first of them; ``n_chars`` follows the text.

    So one of many copies keeps its text. Documents left without any text are dropped.
    """
    kept = lines.drop_repeated_lines(docs, keep_first=True).filter(
        (F.col("n_dropped") == 0) | F.col("text").rlike(r"\S")).select(docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each group of near copies.

    Rows with equal ``doc_id`` and text are one document and stay once. ``doc_id`` should name one text only.
    """
    keys = Stager(spark, "near-copy-keys")
    groups = near_copies.near_copy_groups(docs).filter(F.col("doc_id") != F.col("component_id"))
    copies = keys.stage(groups.select("doc_id").distinct(), "copies")
    repeated = keys.stage(docs.groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated")
    once = docs.join(few(repeated), "doc_id", "left_anti").unionByName(
        docs.join(few(repeated), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))
    return once.join(few(copies), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    found = templates.find_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    keys = Stager(spark, "benchmark-keys").stage(found.select("doc_id").distinct(), "found")
    return docs.join(few(keys), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces placed in sequences of 2048."""
    return packing.pack(docs)


STAGES = [
    ("language", keep_known_languages),
    ("common_lines", drop_common_lines),
    ("near_copies", keep_one_of_near_copies),
    ("benchmark", drop_benchmark_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; the result is the packed token pieces."""
    stored = Stager(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    last = None
    for name, stage in STAGES:
        docs = stored.stage(stage(spark, docs, sf_dir), name)
        if last:
            stored.discard(last)
        last = name
    return docs

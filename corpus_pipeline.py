"""Clean a corpus in five steps, from raw documents to token ids.

Toxic documents go, one document of each near-duplicate group stays, passages that occur more than
once are cut, documents that repeat a benchmark item go, and the rest are encoded. Each step
works on all that the one before kept. ``run`` writes every step's result to the shared
checkpoint folder, so a failed run loses one step at most.

Every step takes and keeps the columns of ``documents``; rows with null, empty or repeated
texts and null or repeated ids are handled as the operators in ``zonecache.llm`` describe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecache.llm import bytepair, minhash_forest, repeated_passages, tiling, toxicity
from zonecache.llm.texts import read_documents
from zonecache.sources.storage import read_table, scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier scores below one half."""
    model = toxicity.train(toxicity.labelled_documents(spark, sf_dir, docs))
    return toxicity.score_toxicity(docs, model).where("toxicity < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    return minhash_forest.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that occur more than once.

    A document of which nothing is left goes. ``n_chars`` follows the text. A character that a
    cut has split goes as well.
    """
    cut = repeated_passages.remove_repeats(docs)
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(
        F.translate(F.make_valid_utf8(F.col("kept_bytes").cast("string")), "\ufffd", "")
    )
    return (
        cut.withColumn("text", text)
        .where((F.col("n_removed") == 0) | (F.trim("text") != ""))
        .withColumn("n_chars", F.when(F.col("n_removed") == 0, F.col("n_chars")).otherwise(F.length("text")))
        .select(*docs.columns)
    )


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item; items of a few words are no reason to drop one."""
    leaks = tiling.find_leaks(docs, read_table(spark, sf_dir, "benchmark"), short_items=False)
    return leaks.where(F.size("leaks") == 0).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with its token ids, packed as little-endian unsigned 32-bit integers."""
    return bytepair.encode_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all steps to the documents of a data folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

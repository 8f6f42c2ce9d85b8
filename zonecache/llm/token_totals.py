"""Token totals per source, language and tokenizer version, kept up to date by changes.

A store is a folder of committed batches. A batch holds signed sums: an insert adds its tokens, a
delete takes them away and a revision adds the difference. Totals are the sums over all batches,
so no document is counted again. A batch has an id, and committing an id twice changes nothing.
"""

from __future__ import annotations

import os
import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from zonecache.llm.bytepair import RANK_FILE, TreeCodec, load_ranks
from zonecache.llm.texts import fold, map_texts, read_documents
from zonecache.sources.storage import scratch_path

GROUP = ["source", "lang", "tokenizer"]


def count_tokens(df: DataFrame, column: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """Add ``n_tokens`` and ``tokenizer``, the name of the rank file; a null text has no tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    ranks = df.sparkSession.sparkContext.broadcast(load_ranks(path))

    def make():
        codec = TreeCodec(ranks.value)
        return lambda texts: [np.array([len(codec.encode(text or "")) for text in texts], np.int64)]

    counted = map_texts(df, column, [StructField("n_tokens", LongType())], make)
    return counted.withColumn("tokenizer", F.lit(os.path.splitext(RANK_FILE)[0]))


def _committed(spark: SparkSession, store: str) -> dict[str, str]:
    """The folder that counts for each committed batch id: its first complete attempt."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{store}/batch=*/attempt=*/_SUCCESS")
    files = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    found: dict[str, str] = {}
    for folder in sorted(file.getPath().getParent().toString() for file in files or []):
        found.setdefault(folder.split("/batch=")[-1].split("/")[0], folder)
    return found


def commit_batch(store: str, batch_id: str, changes: DataFrame) -> bool:
    """Add a batch of changes to the totals; False if the id was committed before.

    ``changes`` has ``change`` (``insert``, ``delete`` or ``revise``), ``source``, ``lang``,
    ``tokenizer``, ``n_tokens`` and, for revisions, ``old_tokens``. Null counts are 0, and null
    sources, languages and tokenizers form groups of their own. An attempt that breaks off leaves
    nothing that counts. Batch ids are made of letters, digits, ``-`` and ``_``.
    """
    if not batch_id.replace("-", "").replace("_", "").isalnum():
        raise ValueError(f"not a batch id: {batch_id!r}")
    if batch_id in _committed(changes.sparkSession, store):
        return False
    sign = F.expr("CASE change WHEN 'insert' THEN 1L WHEN 'delete' THEN -1L WHEN 'revise' THEN 0L END")
    old = F.coalesce("old_tokens", F.lit(0)) if "old_tokens" in changes.columns else F.lit(0)
    now = F.coalesce("n_tokens", F.lit(0))
    tokens = F.when(F.col("change") == "revise", now - old).otherwise(sign * now)
    changes.where(sign.isNotNull()).groupBy(*GROUP).agg(
        F.sum(sign).alias("documents"), F.sum(tokens).alias("tokens")
    ).coalesce(1).write.parquet(f"{store}/batch={batch_id}/attempt={uuid.uuid4().hex}")
    return True


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """``(source, lang, tokenizer, documents, tokens)`` over all committed batches."""
    schema = "source string, lang string, tokenizer string, documents long, tokens long"
    folders = list(_committed(spark, store).values())
    rows = spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
    return rows.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where(
        "documents != 0 or tokens != 0"
    )


def document_token_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals of all documents in a new store, reached by inserts, revisions and deletes.

    Documents enter with a count estimated from their bytes, those of one fold twice. Revisions
    then set the exact counts, and deletes take the second copies out; they are sent twice, as
    after a lost reply, and count once.
    """
    store, path = scratch_path(spark, "token-totals"), scratch_path(spark, "token-counts")
    documents = read_documents(spark, data_dir).select(
        "text", "source", "lang",
        F.coalesce(F.octet_length("text") / 4, F.lit(0)).cast("long").alias("old_tokens"),
        F.coalesce(fold("doc_id", 10) == 0, F.lit(False)).alias("twice"),
    )
    count_tokens(documents).drop("text").write.parquet(path)
    exact = spark.read.parquet(path)
    estimated = exact.withColumn("n_tokens", F.col("old_tokens"))
    again = exact.where("twice")
    commit_batch(store, "first-load", estimated.unionByName(again).withColumn("change", F.lit("insert")))
    commit_batch(store, "exact-counts", exact.withColumn("change", F.lit("revise")))
    for _ in range(2):
        commit_batch(store, "second-copies", again.withColumn("change", F.lit("delete")))
    return token_totals(spark, store)

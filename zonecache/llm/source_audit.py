"""How far the sources of a language differ in their words, and by which words.

Copies of a text are collapsed first: each different text of a language is cut into terms once, and
its document and word counts are added with the number of copies per source. What follows works
on counts per (language, source, term) only. Two sources are compared on the terms that both
have. All other terms are covered by sums per source, grouped by count, so no missing term is ever
listed. Shares are whole billionths and all sums are exact.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonecache.llm.texts import read_documents, slices
from zonecache.sources.storage import scratch_path

#: Runs of letters, any non-ASCII character counting as one; for UTF-8 text in lower case.
TERM = re.compile(rb"[a-z\x80-\xff]+")
MIN_DOCUMENTS = 10
TOP_TERMS = 10
#: Sums that a task holds before it passes them on.
HELD_TOTALS = 500_000


def collapse_copies(df: DataFrame) -> DataFrame:
    """One row per different text of a language: ``(lang, text, copies)``.

    ``copies`` lists how many rows each source has of the text, so it is never longer than the number of
    sources, however often a text is repeated.
    """
    keyed = df.withColumn("same", F.unhex(F.sha2("text", 256)))
    texts = keyed.groupBy("lang", "same").agg(F.first("text").alias("text"))
    copies = keyed.groupBy("lang", "same", "source").agg(F.count("*").alias("n"))
    copies = copies.groupBy("lang", "same").agg(F.collect_list(F.struct("source", "n")).alias("copies"))
    return texts.join(copies, ["lang", "same"]).select("lang", "text", "copies")


def count_terms(texts: DataFrame) -> DataFrame:
    """``(lang, source, term, documents, n)`` over collapsed texts, copies counted.

    The rows are dealt by language and term, so that a term's sources lie together.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple, list[int]] = defaultdict(lambda: [0, 0])
        for batch in batches:
            for start, length in slices(batch.column("text")):
                for row in batch.slice(start, length).to_pylist():
                    terms = Counter(TERM.findall(row["text"].encode().lower()))
                    for copy in row["copies"]:
                        for term, n in terms.items():
                            total = totals[row["lang"], copy["source"], term]
                            total[0] += copy["n"]
                            total[1] += copy["n"] * n
                if len(totals) > HELD_TOTALS:
                    yield _batch(totals)
                    totals.clear()
        if totals:
            yield _batch(totals)

    counted = texts.mapInArrow(run, "lang string, source string, term string, documents long, n long")
    return counted.repartition("lang", "term").groupBy("lang", "source", "term").agg(
        F.sum("documents").alias("documents"), F.sum("n").alias("n")
    )


def _batch(totals: dict[tuple, list[int]]) -> pa.RecordBatch:
    langs, sources, terms = zip(*totals)
    documents, counts = zip(*totals.values())
    return pa.RecordBatch.from_arrays(
        [pa.array(langs), pa.array(sources), pa.array(terms).cast(pa.string()), pa.array(documents), pa.array(counts)],
        ["lang", "source", "term", "documents", "n"],
    )


def _share(count: Column | str, total: str, n_terms: str) -> Column:
    """A term's smoothed share of a group's words, in whole billionths from 1 on."""
    return F.expr(f"1 + (({count} + 2) * 1000000000BD) div ({total} + 2 * {n_terms})")


def _distance(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def audit_sources(df: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for every language and source of ``df``.

    Part ``pair`` lists how far the source's word shares lie from those of each other source of the
    language, farthest first. Part ``term`` lists the words that the source uses more than the whole
    language does, up to ``top_terms``. Only terms found in at least ``min_documents`` rows of the language
    count. Null texts, languages and sources count as empty ones; repeated rows count each time; ties
    are listed in byte order of the item. A source without terms is compared like others, and a language
    without common terms gives distances of 0. An empty table gives no rows. Other columns are not read.
    """
    spark, path = df.sparkSession, scratch_path(df.sparkSession, "common-terms")
    rows = df.select(*(F.coalesce(F.col(x).cast("string"), F.lit("")).alias(x) for x in ("lang", "source", "text")))
    one_term = Window.partitionBy("lang", "term")
    terms = count_terms(collapse_copies(rows)).select(
        "lang", "source", "term", "n",
        F.sum("n").over(one_term).alias("lang_n"), F.sum("documents").over(one_term).alias("documents"),
    )
    terms.where(F.col("documents") >= min_documents).drop("documents").write.parquet(path)
    terms = spark.read.parquet(path)

    langs = terms.groupBy("lang").agg(F.countDistinct("term").alias("n_terms"), F.sum("n").alias("lang_total"))
    own = terms.groupBy("lang", "source").agg(F.count("*").alias("own_terms"), F.sum("n").alias("total"))
    groups = rows.select("lang", "source").distinct().join(own, ["lang", "source"], "left").join(langs, "lang", "left")
    rest = F.when(F.col("n_terms") > 0, _share("0", "total", "n_terms")).otherwise(1)
    groups = groups.fillna(0).withColumn("rest", rest)
    path = scratch_path(spark, "source-groups")
    groups.write.parquet(path)
    groups = spark.read.parquet(path)
    shares = terms.join(groups, ["lang", "source"]).withColumn("p", _share("n", "total", "n_terms"))

    pairs = _pair_distances(groups, shares)
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = pairs.withColumn("rank", F.row_number().over(by_value))
    above = (
        shares.withColumn("q", _share("lang_n", "lang_total", "n_terms"))
        .where("p > q")
        .select("lang", "source", F.col("term").alias("item"), _distance("p", "q").alias("value"))
        .withColumn("rank", F.row_number().over(by_value))
        .where(F.col("rank") <= top_terms)
    )
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return ranked.withColumn("part", F.lit("pair")).select(columns).unionByName(
        above.withColumn("part", F.lit("term")).select(columns)
    )


def _pair_distances(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """``(lang, source, item, value)``: the summed distance of every two sources of a language.

    A term that a source lacks has the share ``rest`` there. The sum over all terms is taken as if no
    term were in both sources, and then corrected for those that are.
    """
    other = groups.select("lang", F.col("source").alias("item"), F.col("rest").alias("item_rest"))
    # Terms with equal counts have equal shares, so few rows meet the other sources.
    alone = (
        shares.groupBy("lang", "source", "p").agg(F.count("*").alias("times"))
        .join(other, "lang").where("source != item")
        .groupBy("lang", "source", "item").agg(F.sum(F.col("times") * _distance("p", "item_rest")).alias("alone"))
    )
    left = shares.select("lang", "term", "source", "p", "rest")
    right = shares.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("q"), F.col("rest").alias("q_rest"))
    both = (
        left.join(right, ["lang", "term"]).where("source < item")
        .groupBy("lang", "source", "item")
        .agg(F.count("*").alias("shared"),
             F.sum(_distance("p", "q") - _distance("p", "q_rest") - _distance("rest", "q")).alias("change"))
    )
    back = alone.select("lang", F.col("source").alias("item"), F.col("item").alias("source"), F.col("alone").alias("alone_back"))
    ends = groups.select("lang", "source", "own_terms", "n_terms", "rest").join(
        groups.select("lang", F.col("source").alias("item"), F.col("own_terms").alias("item_terms"),
                      F.col("rest").alias("item_rest")), "lang",
    ).where("source < item")
    keys = ["lang", "source", "item"]
    summed = ends.join(alone, keys, "left").join(back, keys, "left").join(both, keys, "left").fillna(0)
    neither = F.expr("n_terms - own_terms - item_terms + shared") * _distance("rest", "item_rest")
    value = F.col("alone") + F.col("alone_back") + F.col("change") + neither
    one_way = summed.select(*keys, value.alias("value"))
    return one_way.unionByName(one_way.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))


def document_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances and telling words of all sources of the documents."""
    return audit_sources(read_documents(spark, data_dir))

"""Toxicity classifier that ignores which group a text mentions.

A logistic model over words and word beginnings is fitted to labelled texts. Each labelled
text that names a group is also read with the names swapped for others of the same kind, and
the fit is penalised for every change of score between the two. A neutral mention of a
group therefore gets no weight, even when the labelled toxic texts name it more often.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import cache
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField

from zonecache.llm.texts import fold, map_texts, read_documents
from zonecache.sources.storage import read_table, scratch_path

WORD = re.compile(r"[^\W\d_]+")
#: Words that name groups of people; words of one row can stand for each other.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("female", "male", "transgender", "nonbinary"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab"),
    ("african", "european", "american", "chinese", "indian", "mexican"),
    ("immigrant", "citizen", "refugee", "foreigner"),
    ("immigrants", "citizens", "refugees", "foreigners"),
    ("old", "young"),
    ("deaf", "blind", "disabled", "autistic"),
)
#: Most labelled texts of each class that a model is fitted to.
MAX_TEXTS_PER_CLASS = 4000
#: Least evidence (likelihood ratio, 16 is about one in 15,000 by chance) of a feature.
MIN_EVIDENCE = 16.0
PREFIXES = (4, 5)


def features_of(word: str) -> tuple[str, ...]:
    """The word itself and its beginnings, which stay the same under inflection."""
    return (word, *(word[:n] + "*" for n in PREFIXES if len(word) >= n))


@dataclass
class ToxicityModel:
    """Weights of words and word beginnings, and the bias."""

    bias: float
    weights: dict[str, float]
    cache: dict[str, tuple[str, ...]] = field(default_factory=dict, repr=False)

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic; a null text scores as an empty one."""
        found: set[str] = set()
        for word in set(WORD.findall((text or "").lower())):
            known = self.cache.get(word)
            if known is None:
                if len(self.cache) >= 500_000:
                    self.cache.clear()
                known = self.cache[word] = tuple(x for x in features_of(word) if x in self.weights)
            if known:
                found.update(known)
        logit = self.bias + math.fsum(self.weights[x] for x in found)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, logit))))


def swap_identities(words: set[str], terms: tuple[tuple[str, ...], ...]) -> set[str]:
    """The words with each group name replaced by the next one of its kind."""
    following = {word: row[(i + 1) % len(row)] for row in terms for i, word in enumerate(row)}
    return {following.get(word, word) for word in words}


def _evidence(toxic: int, clean: int, n_toxic: int, n_clean: int) -> float:
    """Likelihood ratio of a feature's presence being tied to the class."""
    share = (toxic + clean) / (n_toxic + n_clean)
    total = 0.0
    for seen, n in ((toxic, n_toxic), (clean, n_clean)):
        for count, expected in ((seen, n * share), (n - seen, n * (1 - share))):
            if count:
                total += 2 * count * math.log(count / expected)
    return total


def fit(
    texts: list[set[str]], labels: list[int], terms=IDENTITY_TERMS,
    swap_penalty: float = 10.0, ridge: float = 1e-4, steps: int = 400,
) -> ToxicityModel:
    """Fit a model to word sets with labels 0 and 1.

    With no texts, or texts of one class only, the model answers that class's share.
    """
    n, positive = len(labels), sum(labels)
    if positive in (0, n):
        share = (positive + 0.5) / (n + 1) if n else 0.25
        return ToxicityModel(math.log(share / (1 - share)), {})
    features = cache(features_of)  # one copy of each feature's text, however many rows have it
    counts = (Counter(), Counter())
    for words, label in zip(texts, labels):
        counts[label].update({x for word in words for x in features(word)})
    names = sorted(
        x for x in counts[0].keys() | counts[1].keys()
        if _evidence(counts[1][x], counts[0][x], positive, n - positive) >= MIN_EVIDENCE
    )
    index = {x: i for i, x in enumerate(names)}

    def known(words: set[str]) -> set[int]:
        return {index[x] for word in words for x in features(word) if x in index}

    def pairs(sets: list[set[int]]) -> tuple[np.ndarray, np.ndarray]:
        sizes = [len(row) for row in sets]
        return np.repeat(np.arange(n), sizes), np.fromiter(chain.from_iterable(sets), np.int64, sum(sizes))

    rows = [known(words) for words in texts]
    swapped = [known(swap_identities(words, terms)) for words in texts]
    at, feature = pairs(rows)
    added, gone = (pairs([a - b for a, b in zip(*sides)]) for sides in ((swapped, rows), (rows, swapped)))
    swap_at, swap_feature = (np.concatenate(x) for x in zip(added, gone))
    sign = np.repeat([1.0, -1.0], [len(added[0]), len(gone[0])])
    y, width = np.array(labels, float), len(names)
    n_swapped = max(1, len(np.unique(swap_at)))
    weights, bias = np.zeros(width), math.log(positive / (n - positive))
    mean, spread = np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, steps + 1):
        logit = bias + np.bincount(at, weights[feature], n)
        error = 1 / (1 + np.exp(-np.clip(logit, -30, 30))) - y
        change = np.bincount(swap_at, sign * weights[swap_feature], n)
        slope = (
            np.bincount(feature, error[at], width) / n
            + 2 * swap_penalty * np.bincount(swap_feature, sign * change[swap_at], width) / n_swapped
            + ridge * weights
        )
        slope = np.append(slope, error.mean())
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        move = 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return ToxicityModel(float(bias), dict(zip(names, weights.tolist())))


def draw_sample(labelled: DataFrame, max_per_class: int = MAX_TEXTS_PER_CLASS, seed: int = 7) -> DataFrame:
    """About ``max_per_class`` rows of each class, with ``class_rows``, the size of the whole class.

    ``toxic`` is 0 or 1 in what is returned; rows with another value are left out.
    """
    rows = labelled.withColumn("toxic", F.col("toxic").cast("int")).where(F.col("toxic").isin(0, 1))
    sizes = {row["toxic"]: row["count"] for row in rows.groupBy("toxic").count().collect()}
    drawn = rows.sampleBy("toxic", {k: min(1.0, max_per_class / v) for k, v in sizes.items()}, seed)
    return drawn.withColumn("class_rows", F.when(F.col("toxic") == 1, sizes.get(1, 0)).otherwise(sizes.get(0, 0)))


def train(labelled: DataFrame, max_per_class: int = MAX_TEXTS_PER_CLASS) -> ToxicityModel:
    """Fit a model to rows of ``text`` and ``toxic`` (0 or 1), or to a sample that ``draw_sample`` made.

    At most about ``max_per_class`` texts of each class are used, drawn at random. The bias is
    then set back to the mix of classes among all rows. Rows with a null text or label are left out, and
    repeated rows count each time. Without any row every text gets the same low score.
    """
    rows = labelled.where("text is not null")
    sample = rows if "class_rows" in rows.columns else draw_sample(rows, max_per_class)

    def make():
        return lambda texts: [[sorted(set(WORD.findall(text.lower()))) for text in texts]]

    words = map_texts(sample, "text", [StructField("words", ArrayType(StringType()))], make)
    found = words.select("words", "toxic", "class_rows").toArrow()
    seen: dict[str, str] = {}
    texts = [{seen.setdefault(word, word) for word in row.as_py()} for row in found["words"]]
    labels = found["toxic"].to_pylist()
    model = fit(texts, labels)
    drawn, sizes = Counter(labels), dict(zip(labels, found["class_rows"].to_pylist()))
    if len(drawn) == 2:
        model.bias -= math.log(drawn[1] / sizes[1]) - math.log(drawn[0] / sizes[0])
    return model


def score_toxicity(df: DataFrame, model: ToxicityModel, column: str = "text") -> DataFrame:
    """Add ``toxicity``, from 0 to 1, judged on each whole text.

    Null and empty texts get the score of a text without words. Columns other than
    ``column`` never enter the score; an existing ``toxicity`` column is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast((model.bias, model.weights))

    def make():
        judge = ToxicityModel(*shared.value)
        return lambda texts: [[judge.score(text) for text in texts]]

    return map_texts(df, column, [StructField("toxicity", DoubleType())], make)


def labelled_documents(spark: SparkSession, data_dir: str, documents: DataFrame) -> DataFrame:
    """A sample of the documents with a toxicity label, without the fifth of ids kept for measuring.

    Ids are drawn first. They are few, so they go to the texts and no text moves to be joined.
    """
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    known = documents.where(F.col("text").isNotNull() & (fold("doc_id", 5) != 0)).select("doc_id")
    path = scratch_path(spark, "labelled-ids")
    known.join(labels, "doc_id").write.parquet(path)
    drawn = draw_sample(spark.read.parquet(path)).distinct()
    return documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")


def document_toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document; ``held_out`` marks ids never learned from."""
    documents = read_documents(spark, data_dir)
    model = train(labelled_documents(spark, data_dir, documents))
    return score_toxicity(documents.select("doc_id", "text"), model).select(
        "doc_id",
        (fold("doc_id", 5) == 0).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )

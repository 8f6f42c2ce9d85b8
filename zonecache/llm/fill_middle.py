"""Fill-in-the-middle training texts, cut at word ranks found in an indexable skip list.

A text is a list of units: a word with the white space before it, or white space at the very end. The
skip list's bottom lane holds every unit's width in code points. Each express lane above spans
several nodes of the lane below and carries two widths, in units and in code points. To find the
place after any number of units, a search runs along the top lane while the units to go allow,
steps down and repeats, adding up code points. It reads a few nodes per lane, however long the text is.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from zonecache.llm.texts import map_texts, read_documents

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Nodes of a lane that one node of the lane above spans.
STRIDE = 16
SEED = 42
#: Per cent of texts that are rearranged, and per cent of those that start with the suffix.
REARRANGED, SUFFIX_FIRST = 50, 80


class SkipList:
    """Widths of a text's units, with express lanes for finding a unit's offset by its rank."""

    def __init__(self, widths: np.ndarray, stride: int = STRIDE):
        self.n_units = len(widths)
        units, chars = np.ones(len(widths), np.int64), np.asarray(widths, np.int64)
        self.lanes = [(units, chars)]
        while len(units) > stride:
            starts = np.arange(0, len(units), stride)
            units, chars = np.add.reduceat(units, starts), np.add.reduceat(chars, starts)
            self.lanes.append((units, chars))
        self.stride = stride

    def offset(self, rank: int) -> int:
        """Code points before the unit of this rank, counted from 0; all of them for ``n_units``."""
        node = passed = 0
        for units, chars in reversed(self.lanes):
            while node < len(units) and units[node] <= rank:
                rank -= int(units[node])
                passed += int(chars[node])
                node += 1
            node *= self.stride
        return passed


def split_units(text: str) -> SkipList:
    ends = np.fromiter((match.end() for match in UNIT.finditer(text)), np.int64)
    return SkipList(np.diff(ends, prepend=0))


def rearrange(text: str, numbers: list[int], rearranged: int, suffix_first: int) -> tuple:
    """``(fim_text, fim_form, n_units, prefix_chars, middle_chars)`` of one text."""
    units = split_units(text)
    n = units.n_units
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or numbers[2] % 100 >= rearranged:
        return text, "plain", n, None, None
    first, second = (units.offset(rank) for rank in sorted(x % (n + 1) for x in numbers[:2]))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if numbers[3] % 100 < suffix_first:
        made, form = f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}", "spm"
    else:
        made, form = f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}", "psm"
    return made, form, n, first, second - first


def fill_in_middle(
    df: DataFrame, column: str = "text", key: str = "doc_id", seed: int = SEED,
    rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST,
) -> DataFrame:
    """Add ``fim_text``, ``fim_form``, ``n_units``, ``prefix_chars`` and ``middle_chars`` to every row.

    A text is cut at two ranks into prefix, middle and suffix, and the middle moves to the end. Form
    ``psm`` starts with the prefix and ``spm`` with the suffix. Cuts and form follow from the seed and
    the row's key, so a rerun gives the same; rows that repeat a key draw alike, and a null key
    counts as an empty one. A text stays ``plain`` if it is empty, null (then it becomes empty), holds one of
    the marks already, or isn't drawn. An empty table gives no rows. Existing columns with the
    names of the new ones are replaced.
    """
    # Four random numbers of 8 hexadecimal digits travel in front of the text.
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    packed = F.concat(F.substr(drawn, F.lit(1), F.lit(32)), F.coalesce(F.col(column), F.lit("")))
    fields = [StructField("fim_text", StringType()), StructField("fim_form", StringType()),
              *(StructField(name, LongType()) for name in ("n_units", "prefix_chars", "middle_chars"))]

    def make():
        def work(rows: list) -> list:
            made = []
            for row in rows:
                numbers = [int(row[i : i + 8], 16) for i in (0, 8, 16, 24)]
                made.append(rearrange(row[32:], numbers, rearranged, suffix_first))
            return [list(values) for values in zip(*made)]

        return work

    return map_texts(df.withColumn("fim_text", packed), "fim_text", fields, make)


def restored_text(text: str = "fim_text", form: str = "fim_form") -> Column:
    """The original text, put together again from a rearranged one and its form.

    The marks occur once each, since texts that hold one are never rearranged.
    """
    second = F.when(F.col(form) == "psm", SUFFIX).otherwise(PREFIX)
    body = F.substr(F.col(text), F.lit(len(PREFIX) + 1))
    at, last = F.position(second, body), F.position(F.lit(MIDDLE), body)
    one = F.substr(body, F.lit(1), at - 1)
    two = F.substr(body, at + len(PREFIX), last - at - len(PREFIX))
    middle = F.substr(body, last + len(MIDDLE))
    return (
        F.when(F.col(form) == "plain", F.col(text))
        .when(F.col(form) == "psm", F.concat(one, middle, two))
        .otherwise(F.concat(two, middle, one))
    )


def document_middles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cut widths and digests of every document's training text and of the text restored from it."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    return fill_in_middle(documents).select(
        "doc_id", F.col("n_units").alias("n"), F.col("fim_form").alias("form"), "prefix_chars", "middle_chars",
        F.sha2("fim_text", 256).alias("output_sha256"), F.sha2(restored_text(), 256).alias("restored_sha256"),
    )

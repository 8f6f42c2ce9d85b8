"""Benchmark decontamination by greedy string tiling.

A document and a benchmark item that share runs of words are compared by tiling: the longest
common run of words that no earlier tile covers becomes a tile, again and again. Runs are found
by rolling Karp-Rabin hashes of fixed-length word windows. An item counts as leaked when its
tiles cover enough of it, in whatever order the document repeats the passages.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from zonecache.llm.texts import map_texts, read_documents
from zonecache.sources.storage import read_table

#: Scripts written without spaces: Thai to Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
#: A word, or one character of a script without spaces.
WORD = re.compile(rf"[{UNSPACED}]|[^\W{UNSPACED}]+")
#: Words in the shortest tile.
MIN_TILE = 5
#: Share of an item's words that tiles must cover.
MIN_COVERAGE = 0.8
#: Bytes of benchmark text compared in one pass over the documents.
BLOCK_BYTES = 16 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)


def rolling(ids: np.ndarray, width: int) -> np.ndarray:
    """Karp-Rabin hash of every window of ``width`` word ids."""
    total = np.zeros(max(0, len(ids) - width + 1), np.uint64)
    for offset in range(width):
        total = total * BASE + ids[offset : offset + len(total)]
    return total


def known(values: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which ``values`` are among the sorted ``hashes``."""
    if not len(hashes):
        return np.zeros(len(values), bool)
    return hashes[np.minimum(np.searchsorted(hashes, values), len(hashes) - 1)] == values


def greedy_tiles(item: np.ndarray, text: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """(item position, text position, length) of tiles, longest first, earliest among equals.

    Word id 0 matches nothing. Tiles never overlap in either sequence. The longest run that both
    still share is found by halving: where they share a run, they share every part of it. Memory
    grows with the sum of the lengths, however often the same words repeat.
    """
    both = np.concatenate([item, np.zeros(1, np.uint64), text])
    free = both > 0
    powers = np.cumprod(np.append(np.uint64(1), np.full(len(both), BASE)))
    sums = np.append(np.uint64(0), np.cumsum(both * powers[:-1]))

    def windows(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Starts and hashes of the item's free windows, then of the text's that equal one of them."""
        taken = np.append(0, np.cumsum(~free))
        starts = np.flatnonzero(taken[size:] == taken[:-size])
        hashes = (sums[starts + size] - sums[starts]) * powers[len(both) - starts]
        split = np.searchsorted(starts, len(item))
        equal = split + np.flatnonzero(known(hashes[split:], np.sort(hashes[:split])))
        return starts[:split], hashes[:split], starts[equal], hashes[equal]

    tiles = []
    limit = min(len(item), len(text))
    while limit >= shortest:
        low = shortest - 1
        while low < limit:
            middle = (low + limit + 1) // 2
            low, limit = (middle, limit) if len(windows(middle)[2]) else (low, middle - 1)
        if limit < shortest:
            break
        item_starts, item_hashes, text_starts, text_hashes = windows(limit)
        order = np.argsort(text_hashes, kind="stable")
        ordered = text_hashes[order]
        # A place that is taken once stays taken, so each list of places is walked once.
        places = {
            value: iter(text_starts[order[np.searchsorted(ordered, value) : np.searchsorted(ordered, value, "right")]])
            for value in np.unique(text_hashes)
        }
        for a, value in zip(item_starts.tolist(), item_hashes):
            if not free[a : a + limit].all():
                continue
            for b in places.get(value, ()):
                if free[b : b + limit].all() and (both[a : a + limit] == both[b : b + limit]).all():
                    free[a : a + limit] = free[b : b + limit] = False
                    tiles.append((a, int(b) - len(item) - 1, limit))
                    break
        limit -= 1
    return tiles


def covered(starts: np.ndarray, width: int, total: int) -> np.ndarray:
    """Which of ``total`` positions lie in a window of ``width`` that begins at one of ``starts``."""
    change = np.zeros(total + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + width, -1)
    return np.cumsum(change)[:total] > 0


def _by_item(leak: tuple[int | None, float, int]) -> tuple[bool, int, float]:
    return leak[0] is None, leak[0] or 0, leak[1]


class TileIndex:
    """Benchmark items as word ids, with the window hashes that tiles can start from."""

    def __init__(self, items: list[tuple[int, str | None]], shortest: int = MIN_TILE, short_items: bool = True):
        self.shortest, self.vocabulary = shortest, {}
        self.items, self.starts = [], defaultdict(list)
        self.short: dict[tuple[str, ...], list[int]] = defaultdict(list)
        for key, text in items:
            words = WORD.findall((text or "").lower())
            if len(words) < shortest:
                if words and short_items:
                    self.short[tuple(words)].append(key)
                continue
            ids = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words], np.uint64)
            for at, value in enumerate(rolling(ids, shortest).tolist()):
                self.starts[value].append((len(self.items), at))
            self.items.append((key, ids))
        self.hashes = np.array(sorted(self.starts), np.uint64)
        self.short_sizes = {len(words) for words in self.short}

    def matches(self, text: str | None, least: float) -> list[tuple[int, float, int]]:
        """(item id, covered share, tiles) of the items that a text leaks."""
        get = self.vocabulary.get
        spoken = WORD.findall((text or "").lower())
        out = [
            (key, 1.0, 1) for size in self.short_sizes
            for words in self.short.keys() & set(zip(*(spoken[i:] for i in range(size)))) for key in self.short[words]
        ]
        ids = np.array([get(word, 0) for word in spoken], np.uint64)
        values = rolling(ids, self.shortest)
        if not len(values) or not len(self.hashes):
            return sorted(out, key=_by_item)
        hits = np.flatnonzero(known(values, self.hashes))
        shared = defaultdict(set)
        for value in np.unique(values[hits]).tolist():
            for item, start in self.starts[value]:
                shared[item].add(start)
        for item, starts in shared.items():
            key, words = self.items[item]
            if covered(np.array(list(starts)), self.shortest, len(words)).sum() < least * len(words):
                continue  # no tiling can cover more than the shared runs do
            own = hits[known(values[hits], np.sort(rolling(words, self.shortest)))]
            near = covered(own, self.shortest, len(ids))
            # Only the shared runs take part, each with one word that matches nothing after it.
            kept = near | np.append(False, near[:-1])
            tiles = greedy_tiles(words, np.where(near, ids, np.uint64(0))[kept], self.shortest)
            share = sum(size for _, _, size in tiles) / len(words)
            if share >= least:
                out.append((key, share, len(tiles)))
        return sorted(out, key=_by_item)


LEAK = StructType([
    StructField("item_id", LongType()), StructField("coverage", DoubleType()), StructField("n_tiles", IntegerType()),
])


def find_leaks(
    df: DataFrame, benchmark: DataFrame, column: str = "text",
    min_coverage: float = MIN_COVERAGE, block_bytes: int = BLOCK_BYTES, short_items: bool = True,
) -> DataFrame:
    """Add ``leaks``: the benchmark items each text repeats, with covered share and tile count.

    ``benchmark`` has ``item_id`` and ``text``. It is compared in blocks of about
    ``block_bytes``, so a large one takes more passes but no more memory. Null and empty texts
    leak nothing, and items of fewer than ``MIN_TILE`` words leak where a text has all of them in
    a row, unless ``short_items`` is false: a word like "Yes" is no sign of a leak by itself. Repeated items count
    once and repeated rows leak alike. An empty table gives no rows. An existing ``leaks`` column is replaced.
    """
    spark = df.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    names = [c for c in df.columns if c.lower() != "leaks"]
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        shared = spark.sparkContext.broadcast([tuple(row) for row in part.distinct().collect()])

        def make(shared=shared):
            index = TileIndex(shared.value, short_items=short_items)
            return lambda texts: [[index.matches(text, min_coverage) for text in texts]]

        name = "leaks" if block == 0 else f"leaks-{uuid.uuid4().hex}"
        df = map_texts(df, column, [StructField(name, ArrayType(LEAK))], make)
        if block:
            df = df.select(*names, F.concat("leaks", name).alias("leaks"))
    return df


def benchmark_leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document and benchmark item that it repeats."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    leaks = find_leaks(documents, read_table(spark, data_dir, "benchmark"))
    return leaks.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")

"""Remove lines that many documents share, such as menus, notices and licence lines.

Lines are compared by key: ASCII white space stripped at both ends, A-Z in lower case. Spark counts
in how many documents each key's hash occurs. The hashes of common lines are dealt to shards, and
each shard gets a minimal perfect hash: a function that gives every one of its keys a slot of its
own, without storing the keys. Two arrays hold a fingerprint and a document count per slot, so a
line takes about 13 bytes whatever its length. Documents look their lines up in these arrays where they
are read; texts and lines are never shuffled or joined.

The arrays reach the tasks in pages of bounded size. An index of several pages is applied page by page.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from zonecache.llm.texts import map_texts, read_documents, slices
from zonecache.sources.storage import scratch_path

MIN_DOCUMENTS = 10
#: Lines in one shard, on average.
SHARD_LINES = 1 << 17
#: Shards whose arrays are sent to the tasks together: at most about 64 MB.
PAGE_SHARDS = 36
#: Pages applied in one pass over the documents; each is held by a Python worker of its own.
PAGES_PER_PASS = 4
#: Bits per line in a level of the perfect hash. More bits make fewer levels.
SPREAD = 2


def line_keys(text: str | None) -> list[bytes]:
    """The key of every line of a text; a null text is one empty line."""
    return [line.strip() for line in (text or "").encode().lower().split(b"\n")]


def hash_keys(keys: list[bytes]) -> np.ndarray:
    """Two 64-bit hashes per key."""
    from xxhash import xxh3_128_digest

    return np.frombuffer(b"".join(map(xxh3_128_digest, keys)), "<u8").reshape(-1, 2)


class LineShard:
    """Document counts of a set of lines, found by a minimal perfect hash.

    Every level is a bit array. A key that no other key of the level meets sets its bit, and the
    rest go on to the next level. A key's slot is the number of bits set before its own.
    """

    def __init__(self, hashes: np.ndarray, counts: np.ndarray):
        left, levels, places, offset = np.arange(len(hashes)), [], np.zeros(len(hashes), np.int64), 0
        self.sizes: list[int] = []
        while len(left):
            size = -(-len(left) * SPREAD // 64) * 64
            at = self._places(hashes[left], len(self.sizes), size)
            alone = np.bincount(at, minlength=size)[at] == 1
            bits = np.zeros(size, bool)
            bits[at[alone]] = True
            places[left[alone]] = offset + at[alone]
            levels.append(bits)
            self.sizes.append(size)
            left, offset = left[~alone], offset + size
        bits = np.concatenate([np.zeros(0, bool), *levels])
        self.words = np.packbits(bits, bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words))]).astype(np.uint32)
        slots = self._slots(places)
        self.prints, self.counts = np.zeros(len(hashes), np.uint64), np.zeros(len(hashes), np.uint32)
        self.prints[slots] = hashes[:, 1]
        self.counts[slots] = np.minimum(counts, 2**32 - 1)

    @staticmethod
    def _places(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (hashes[:, 0] ^ np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xFF51AFD7ED558CCD)
        mixed = (mixed ^ (mixed >> np.uint64(32)) ^ hashes[:, 1]) * np.uint64(0xC4CEB9FE1A85EC53)
        return ((mixed >> np.uint64(20)) % np.uint64(size)).astype(np.int64)

    def _slots(self, places: np.ndarray) -> np.ndarray:
        word, bit = places >> 6, (places & 63).astype(np.uint64)
        lower = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.before[word] + np.bitwise_count(lower)

    def documents(self, hashes: np.ndarray) -> np.ndarray:
        """In how many documents each hashed line occurs; 0 for lines that are not in the shard."""
        found, left, offset = np.zeros(len(hashes), np.int64), np.arange(len(hashes)), 0
        for level, size in enumerate(self.sizes):
            at = self._places(hashes[left], level, size) + offset
            here = (self.words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1
            slots = self._slots(at[here])
            same = self.prints[slots] == hashes[left[here], 1]
            found[left[here]] = np.where(same, self.counts[slots], 0)
            left, offset = left[~here], offset + size
        return found


def count_lines(df: DataFrame, column: str = "text") -> DataFrame:
    """``(high, low, documents)``: each line key's two hashes and the number of rows that hold it.

    Every row counts as a document, repeated ones too. Empty keys are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, length in slices(batch.column(0)):
                texts = batch.column(0).slice(start, length).to_pylist()
                keys = [key for text in texts for key in set(line_keys(text)) if key]
                hashes = hash_keys(keys).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(hashes[:, 0]), pa.array(hashes[:, 1])], ["high", "low"])

    lines = df.select(column).mapInArrow(run, "high long, low long")
    return lines.groupBy("high", "low").agg(F.count("*").alias("documents"))


def build_index(df: DataFrame, column: str = "text", min_documents: int = MIN_DOCUMENTS) -> tuple[DataFrame, int]:
    """Shards over the lines found in at least ``min_documents`` rows, and how many shards there are.

    The index answers for this number and every higher one. Rarer lines get no slot. One
    that is looked up meets another line's 64-bit fingerprint and counts as absent.
    """
    spark, path = df.sparkSession, scratch_path(df.sparkSession, "common-lines")
    count_lines(df, column).where(F.col("documents") >= min_documents).write.parquet(path)
    common = spark.read.parquet(path)
    n_shards = -(-common.count() // SHARD_LINES)

    def build(lines: pa.Table) -> pa.Table:
        import pickle

        hashes = np.stack([lines["high"].to_numpy(), lines["low"].to_numpy()], 1).view(np.uint64)
        shard = LineShard(hashes, lines["documents"].to_numpy())
        return pa.table({"shard": lines["shard"][:1], "arrays": pa.array([pickle.dumps(shard)], pa.binary())})

    dealt = common.withColumn("shard", F.pmod("high", F.lit(max(1, n_shards))))
    path = scratch_path(spark, "line-shards")
    dealt.groupBy("shard").applyInArrow(build, "shard long, arrays binary").write.parquet(path)
    return spark.read.parquet(path), n_shards


def _drop_page(df: DataFrame, page: dict[int, bytes], n_shards: int, min_documents: int, dropped: str) -> DataFrame:
    """Take the lines of one page out of ``kept_text`` and count them in the column ``dropped``."""
    sent = df.sparkSession.sparkContext.broadcast(page)

    def make():
        import pickle

        shards = {number: pickle.loads(arrays) for number, arrays in sent.value.items()}

        def work(texts: list) -> list:
            keys = [line_keys(text) for text in texts]
            hashes = hash_keys([key for lines in keys for key in lines])
            common, home = np.zeros(len(hashes), bool), hashes[:, 0].view(np.int64) % n_shards
            for number in np.unique(home):
                if number in shards:
                    rows = np.flatnonzero(home == number)
                    common[rows] = shards[number].documents(hashes[rows]) >= min_documents
            kept, counts, start = [], [], 0
            for text, lines in zip(texts, keys):
                gone = common[start : start + len(lines)] & np.array([bool(key) for key in lines])
                start += len(lines)
                counts.append(int(gone.sum()))
                kept.append("\n".join(x for x, g in zip(text.split("\n"), gone) if not g) if counts[-1] else text)
            return [kept, counts]

        return work

    return map_texts(df, "kept_text", [StructField("kept_text", StringType()), StructField(dropped, LongType())], make)


def drop_common_lines(df: DataFrame, column: str = "text", min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Add ``kept_text``, ``n_lines`` and ``n_dropped`` to every row of ``df``.

    A line goes from every text if at least ``min_documents`` rows hold its key. Lines with an
    empty key always stay. A null or empty text is one empty line, and its ``kept_text`` is empty; so is
    that of a text which loses all its lines. Repeated rows count as documents of their own, and rows
    with null ids are treated like others. Of an empty table nothing is returned. Existing columns with
    the names of the new ones are replaced.
    """
    spark = df.sparkSession
    index, n_shards = build_index(df, column, min_documents)
    text = F.coalesce(F.col(column), F.lit(""))
    new = {"kept_text": text, "n_lines": F.size(F.split(text, "\n")).cast("long"), "n_dropped": F.lit(0).cast("long")}
    left = df.withColumns(new)
    names = left.columns
    for page, first in enumerate(range(0, n_shards, PAGE_SHARDS)):
        if page and page % PAGES_PER_PASS == 0:
            path = scratch_path(spark, "line-pass")
            left.write.parquet(path)
            left = spark.read.parquet(path)
        rows = index.where(F.col("shard").between(first, first + PAGE_SHARDS - 1)).collect()
        dropped = f"dropped-{uuid.uuid4().hex}"
        left = _drop_page(left, {row["shard"]: bytes(row["arrays"]) for row in rows}, n_shards, min_documents, dropped)
        left = left.withColumn("n_dropped", F.col("n_dropped") + F.col(dropped)).select(*names)
    return left


def document_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, dropped lines and the digest of what is left, for every document."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    return drop_common_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )

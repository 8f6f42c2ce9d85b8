"""Token ids in compressed files that give access to single documents.

All documents share one Zstandard dictionary, trained on serialized id arrays, so even a
short document compresses well on its own. A file set is a folder of two Parquet tables:

- ``dictionary``: one row with the dictionary's bytes, its SHA-256 and the width of an id;
- ``blocks``: runs of documents in ascending id order. A row names the dictionary by its hash,
  holds every document's compressed frame in ``payload`` and, as index, the documents' ids, token
  counts and frame ends. Column statistics on ``first_id`` and ``last_id`` lead to a document's block.
"""

from __future__ import annotations

import hashlib
import os
import re
import string
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField

from zonecache.llm.texts import map_texts, read_documents, slices
from zonecache.sources.storage import scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
BLOCK_BYTES = 4 << 20
#: Documents that the dictionary is trained on, at most about, and its size.
SAMPLE_DOCUMENTS = 2000
DICTIONARY_BYTES = 64 << 10
#: Words that are encoded as one text, and bytes of text whose distinct words are encoded together.
JOINED_WORDS = 1000
ENCODED_BYTES = 16 << 20
BLOCKS = (
    "part int, block int, first_id long, last_id long, dictionary string, start long, "
    "doc_ids array<long>, counts array<int>, ends array<long>, payload binary"
)


class WordTokenizer:
    """Encodes texts with a tokenizer that treats words separately and ignores case.

    The distinct words of many texts are encoded together, each once. A tokenizer that keeps white
    space or case, or joins words, would give other ids that way; it is recognised on a probe and
    encodes whole texts.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        probe = self.pack(["One two.\nthree!?", "one", "two", ".", "three", "!?"])
        self.stop = probe[3]
        self.by_word = probe[0] == b"".join(probe[1:]) and len(self.stop) == self.width

    def pack(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, f"<u{self.width}").tobytes() for x in found]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Packed ids of each text, ``width`` bytes each; none for a null text."""
        if not self.by_word:
            return self.pack([text or "" for text in texts])
        lines = pa.array([text or "" for text in texts], pa.string())
        words = pc.split_pattern(pc.replace_substring(lines, "\n", " "), " ")
        distinct = words.flatten().dictionary_encode()
        packed = self._pack_words(distinct.dictionary).take(distinct.indices)
        ends = np.append(0, np.cumsum(pc.binary_length(packed).to_numpy(), dtype=np.int64))[words.offsets.to_numpy()]
        data = pc.binary_join(pa.ListArray.from_arrays([0, len(packed)], packed), b"")[0].as_py()
        return [data[start:end] for start, end in pairwise(ends.tolist())]

    def _pack_words(self, words: pa.Array) -> pa.Array:
        """Punctuation behind a word of letters has tokens of its own, so both are encoded apart."""
        stems = pc.ascii_rtrim(words, string.punctuation)
        split = _of_letters(stems)
        stems = pc.ascii_lower(pc.if_else(split, stems, words)).dictionary_encode()
        ends = pc.if_else(split, pc.replace_substring_regex(words, f"^.*?([{re.escape(string.punctuation)}]*)$", r"\1"), "")
        ends = ends.dictionary_encode()
        distinct = stems.dictionary
        letters = _of_letters(distinct)
        joined = self._pack_joined(distinct.filter(letters))
        others = pa.array(self.pack(distinct.filter(pc.invert(letters)).to_pylist()), pa.binary())
        return pc.binary_join_element_wise(
            pc.replace_with_mask(pc.replace_with_mask(pa.nulls(len(distinct), pa.binary()), letters, joined),
                                 pc.invert(letters), others).take(stems.indices),
            pa.array(self.pack(ends.dictionary.to_pylist()), pa.binary()).take(ends.indices), b"",
        )

    def _pack_joined(self, words: pa.Array) -> pa.Array:
        """Like ``pack``, for words of letters: encoded as texts with full stops between, in half the time."""
        bounds = np.append(np.arange(0, len(words), JOINED_WORDS), len(words)).astype(np.int32)
        texts = pc.binary_join(pa.ListArray.from_arrays(bounds, words), ".").to_pylist()
        ids = np.frombuffer(b"".join(x + self.stop for x in self.pack(texts)), f"<u{self.width}")
        stop = ids == np.frombuffer(self.stop, ids.dtype)
        if stop.sum() != len(words):
            return pa.array(self.pack(words.to_pylist()), pa.binary())
        ends = np.cumsum(~stop)[stop] * self.width
        offsets = np.append(0, ends).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(), len(words), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(ids[~stop].tobytes())]
        )


def _of_letters(words: pa.Array) -> pa.Array:
    """Whether a word has only letters, also after the tokenizer has normalised it and lowered its case."""
    return pc.and_not(pc.utf8_is_alpha(pc.utf8_normalize(words, "NFC")), pc.match_substring(words, "\u0130"))


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker process."""
    return WordTokenizer(path)


def train_dictionary(df: DataFrame, tokenizer_path: str, column: str = "text") -> bytes:
    """A Zstandard dictionary from the serialized ids of a random sample of texts.

    Empty when there is too little text to train on.
    """
    import zstandard

    total = df.count()
    sample = df.select(column).sample(fraction=min(1.0, SAMPLE_DOCUMENTS / max(1, total)), seed=3)

    def make():
        tokenizer = word_tokenizer(tokenizer_path)
        return lambda texts: [[x[:65536] for x in tokenizer.encode(texts)]]

    packed = map_texts(sample, column, [StructField("packed", BinaryType())], make).select("packed").toArrow()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [x for x in packed["packed"].to_pylist() if x]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_token_files(
    df: DataFrame, path: str, key: str = "doc_id", column: str = "text",
    tokenizer_path: str | None = None, end_id: int = END_ID,
) -> None:
    """Encode every text, add ``end_id`` and write the ids to a new folder in ascending key order.

    Null and empty texts are documents of the end id alone. Null keys come first; rows that
    repeat a key are all written, in an order that depends on their texts only.
    """
    spark = df.sparkSession
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    rows = df.select(F.col(key).cast("long").alias("doc_id"), F.col(column).alias("text"))
    dictionary = train_dictionary(rows, tokenizer_path)
    digest = hashlib.sha256(dictionary).hexdigest()
    width = word_tokenizer(tokenizer_path).width
    spark.createDataFrame([(digest, width, dictionary)], "dictionary string, width int, data binary").coalesce(
        1
    ).write.parquet(f"{path}/dictionary")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        tokenizer = word_tokenizer(tokenizer_path)
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=shared)
        end, part = np.array([end_id], f"<u{width}").tobytes(), TaskContext.get().partitionId()
        ids, counts, ends, frames = [], [], [], []
        size = start = block = 0

        def flush():
            known = [x for x in ids if x is not None] or [None]
            values = [part, block, known[0], known[-1], digest, start, ids, counts, ends, b"".join(frames)]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(values, SCHEMA.types)], schema=SCHEMA
            )

        for batch in batches:
            for offset, length in slices(batch["text"], ENCODED_BYTES):
                piece = batch.slice(offset, length)
                for doc_id, packed in zip(piece["doc_id"].to_pylist(), tokenizer.encode(piece["text"].to_pylist())):
                    frame = compressor.compress(packed + end)
                    if ids and size + len(frame) > BLOCK_BYTES:
                        yield flush()
                        start, block, size = start + sum(counts), block + 1, 0
                        ids, counts, ends, frames = [], [], [], []
                    size += len(frame)
                    ids.append(doc_id)
                    counts.append(len(packed) // width + 1)
                    ends.append(size)
                    frames.append(frame)
        if ids:
            yield flush()

    order = ["doc_id", F.xxhash64("text")]
    rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pack, BLOCKS).write.option(
        "compression", "uncompressed"
    ).parquet(f"{path}/blocks")


SCHEMA = pa.schema([
    ("part", pa.int32()), ("block", pa.int32()), ("first_id", pa.int64()), ("last_id", pa.int64()),
    ("dictionary", pa.string()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("counts", pa.list_(pa.int32())), ("ends", pa.list_(pa.int64())), ("payload", pa.binary()),
])


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """``(doc_id, start, ids)`` of every document, or of the few in ``doc_ids``.

    ``ids`` are little-endian unsigned 32-bit integers with the end id, and ``start`` counts the
    ids of all documents before. With ``doc_ids`` only their blocks are read, and only their
    frames are decompressed.
    """
    found = spark.read.parquet(f"{path}/dictionary").first()
    digest, width, dictionary = found["dictionary"], found["width"], bytes(found["data"])
    blocks = spark.read.parquet(f"{path}/blocks")
    # One total per written part: their running sum places each part behind those before it.
    parts = blocks.groupBy("part").agg(
        F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x)).alias("total")
    )
    base, bases = 0, []
    for part, total in sorted(map(tuple, parts.collect())):
        bases.append((part, base))
        base += total
    if doc_ids is not None:
        near = F.lit(False)
        for doc_id in doc_ids:
            near = near | ((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id))
        blocks = blocks.where(near)
    wanted = None if doc_ids is None else set(doc_ids)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        reader = zstandard.ZstdDecompressor(dict_data=shared)
        first = dict(bases)
        for batch in batches:
            for row in range(len(batch)):
                if batch["dictionary"][row].as_py() != digest:
                    raise ValueError("the block was written with another dictionary")
                payload = memoryview(batch["payload"][row].as_buffer())
                ids, counts, ends = (batch[x][row].as_py() for x in ("doc_ids", "counts", "ends"))
                start, frame_start, out = first[batch["part"][row].as_py()] + batch["start"][row].as_py(), 0, []
                for doc_id, count, frame_end in zip(ids, counts, ends):
                    if wanted is None or doc_id in wanted:
                        data = reader.decompress(payload[frame_start:frame_end])
                        out.append((doc_id, start, np.frombuffer(data, f"<u{width}").astype("<u4").tobytes()))
                    start, frame_start = start + count, frame_end
                    if len(out) == 1000:
                        yield _rows(out)
                        out = []
                yield _rows(out)

    return blocks.select("part", "dictionary", "start", "doc_ids", "counts", "ends", "payload").mapInArrow(
        unpack, "doc_id long, start long, ids binary"
    )


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    types = {"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary()}
    return pa.RecordBatch.from_arrays(
        [pa.array([row[i] for row in rows], t) for i, t in enumerate(types.values())], names=list(types)
    )


def document_token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all documents to token files and describe what the files hold."""
    path = scratch_path(spark, "tokens")
    write_token_files(read_documents(spark, data_dir), path)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )

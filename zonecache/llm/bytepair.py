"""Byte-level BPE encoding and decoding by a tree of joins.

A text is halved until its parts are small, the parts are encoded, and neighbours are joined
up the tree. A join re-encodes only a window around the seam. The window grows on both sides
to the nearest place where a white-space character follows a non-space one. No match of the
split pattern crosses such a place, so the tokens outside the window are final.
"""

from __future__ import annotations

import base64
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField

from zonecache.llm.texts import map_texts, read_documents

#: How a text is cut into the pieces that are merged separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANK_FILE = "byte_bpe_50k.tiktoken"
LEAF_CHARS = 8192


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids from a file of ``base64 id`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class TreeCodec:
    """Encodes and decodes one text at a time with a given rank table."""

    def __init__(self, ranks: dict[bytes, int], leaf_chars: int = LEAF_CHARS):
        import tiktoken

        self.leaf_chars = max(1, leaf_chars)
        self.encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def _leaf(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(text), np.uint32)

    def encode(self, text: str) -> np.ndarray:
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, start: int, end: int) -> np.ndarray:
        if end - start <= self.leaf_chars:
            return self._leaf(text[start:end])
        middle = (start + end) // 2
        left, right = self._encode(text, start, middle), self._encode(text, middle, end)
        low, high = seam(text, start, middle, end)
        tail, head = self._leaf(text[low:middle]), self._leaf(text[middle:high])
        return np.concatenate(
            [left[: len(left) - len(tail)], self._leaf(text[low:high]), right[len(head):]]
        )

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= self.leaf_chars:
            return self.encoding.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def seam(text: str, start: int, middle: int, end: int) -> tuple[int, int]:
    """The smallest window around ``middle`` whose edges no split-pattern match can cross."""
    low = middle
    while low > start:
        low = max(text.rfind(" ", start, low), text.rfind("\n", start, low))
        if low <= start:
            low = start
        elif not text[low - 1].isspace():
            break
    high = middle
    while high < end:
        found = [x for x in (text.find(" ", high, end), text.find("\n", high, end)) if x >= 0]
        high = min(found, default=end)
        if high == end or high > middle and not text[high - 1].isspace():
            break
        high += 1
    return low, high


def _rank_path(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)


def encode_texts(df: DataFrame, column: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """Add ``token_ids``: the ids of each text as little-endian unsigned 32-bit integers.

    A null text counts as empty and gives no ids. Repeated rows are encoded alike; columns
    other than ``column`` are not read. An existing ``token_ids`` column is replaced.
    """
    ranks = df.sparkSession.sparkContext.broadcast(load_ranks(_rank_path(tokenizer_dir)))

    def make():
        codec = TreeCodec(ranks.value)
        return lambda texts: [[codec.encode(text or "").tobytes() for text in texts]]

    return map_texts(df, column, [StructField("token_ids", BinaryType())], make)


def decode_tokens(df: DataFrame, column: str = "token_ids", tokenizer_dir: str | None = None) -> DataFrame:
    """Add ``decoded``: the bytes that packed token ids stand for; null ids give no bytes."""
    ranks = df.sparkSession.sparkContext.broadcast(load_ranks(_rank_path(tokenizer_dir)))

    def make():
        codec = TreeCodec(ranks.value)
        return lambda rows: [[codec.decode(np.frombuffer(ids or b"", "<u4")) for ids in rows]]

    return map_texts(df, column, [StructField("decoded", BinaryType())], make)


def document_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count, id digest and round-trip digest of every document."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    coded = decode_tokens(encode_texts(documents).select("doc_id", "token_ids"))
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

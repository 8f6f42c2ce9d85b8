"""Hold back most rows that a join would drop anyway, before they are shuffled."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits for each key, and size of the largest sieve as a power of two (16 MB).
BITS_PER_KEY = 8
MOST_BITS = 27


def bit_table(hashes: DataFrame, bits: int) -> np.ndarray:
    """A table of ``2**bits`` bits in which the first bits of every ``hash`` are marked."""
    words = hashes.groupBy(F.shiftrightunsigned("hash", 70 - bits).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - bits}) & 63 as int))")).alias("bits")
    ).toArrow()
    table = np.zeros(1 << (bits - 6), np.uint64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return table


def is_marked(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes.view(np.uint64) >> np.uint64(64 - (len(table) * 64).bit_length() + 1)
    return table[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1) == 1


def key_sieve(keys: DataFrame) -> Callable[[str], Column]:
    """A test that every value of the one column of ``keys`` passes, and about one other in nine.

    The bits sent to the tasks are bounded. With more than 16 million keys more others pass. That only
    costs time: a join with the keys still has to follow where others matter.
    """
    hashes = keys.select(F.xxhash64(keys.columns[0]).alias("hash"))
    bits = min(MOST_BITS, max(16, (BITS_PER_KEY * hashes.count()).bit_length()))
    table = keys.sparkSession.sparkContext.broadcast(bit_table(hashes, bits))

    @F.pandas_udf("boolean")
    def passes(column: pd.Series) -> pd.Series:
        return pd.Series(is_marked(table.value, column.to_numpy()))

    return lambda column: passes(F.xxhash64(column))

"""Memory of the suffix arrays that find repeated strings."""

import tracemalloc

import numpy as np

from zonecache.llm.repeated_passages import repeated_strings


def test_suffix_arrays_take_less_than_50_bytes_for_each_byte_of_text():
    # Made-up words; every tenth piece is a copy of the first.
    random = np.random.default_rng(5)
    pieces = [bytes(random.integers(97, 101, 400).astype(np.uint8)) for _ in range(1000)]
    pieces[::10] = [pieces[0]] * 100
    tracemalloc.start()
    try:
        found = repeated_strings(pieces, 200)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert [bool(x.all()) for x in found] == [i % 10 == 0 for i in range(1000)]
    assert peak < 50 * 400 * 1000

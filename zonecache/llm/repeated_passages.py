"""Removal of byte strings that occur more than once, by suffix arrays.

Every string of ``length`` bytes contains one anchor: its short gram with the least hash. Equal
strings have equal anchors, so the strings around one anchor only need comparing with those
around its other occurrences. Anchors seen once end the search there, and where whole
surroundings are equal, one fingerprint settles all strings in them. What remains, places
where surroundings differ, is compared byte by byte: the surroundings are put into suffix arrays, and
strings whose suffixes are neighbours with a long enough common prefix are repeats.

A suffix array is built in two stages. Only suffixes smaller than their successor are sorted
directly. One scan over the buckets of first bytes then puts every other suffix behind its successor.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField

from zonecache.llm.sieve import MOST_BITS, bit_table, is_marked, key_sieve
from zonecache.llm.texts import SLICE_BYTES, read_documents, slices
from zonecache.sources.storage import drop_folder, scratch_path, store

LENGTH = 200
#: Different surroundings of one anchor that a suffix array takes in; the strings of more common
#: anchors are counted by hash, which spreads them over all tasks.
COMMON = 4096
#: Bytes of surroundings in one suffix array, on average.
ARRAY_BYTES = 2 << 20
#: Neighbours in a suffix array that are compared at once.
COMPARED = 1 << 16
#: Bytes of a text hashed at once; short texts are hashed together, in groups that fit a core's cache.
CHUNK, GROUP_BYTES = 4 << 20, 64 << 10
BYTE_VALUES = np.random.default_rng(2).integers(1, 2**63, 256).astype(np.uint64)
BASE = 0x9E3779B97F4A7C15


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def string_hashes(data: np.ndarray, lengths: tuple[int, ...]) -> list[np.ndarray]:
    """For each length, the hash of the string of that many bytes from every position on."""
    now, size = BYTE_VALUES[data], 1
    out: list[tuple[int, np.ndarray | None]] = [(0, None) for _ in lengths]
    while True:
        for i, length in enumerate(lengths):
            if length & size:
                done, head = out[i]
                tail = now[done:]
                out[i] = done + size, tail if head is None else head[: len(tail)] * np.uint64(BASE) + tail
        if 2 * size > max(lengths):
            return [_mix(x) for _, x in out]
        now = now[:-size] * np.uint64(BASE + 2 * size) + now[size:]
        now ^= now >> np.uint64(29)
        size *= 2


def anchors(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(start, strings, anchor, fingerprint) of each run of strings with the same anchor.

    ``data`` holds texts one after another that stop at ``ends``. No string runs across an end.
    """
    count = len(data) - length + 1
    if count < 1:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    gram = 1 << max(0, (length // 3).bit_length() - 1)
    grams, strings = string_hashes(data, (gram, length))
    # The least hash, and the first of equal ones: positions fill the low bits.
    least = (grams & ~np.uint64(0xFFFFFF)) | np.arange(len(grams), dtype=np.uint64)
    span, size = length - gram + 1, 1
    while 2 * size <= span:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    at = np.minimum(least[:count], least[span - size : span - size + count]) & np.uint64(0xFFFFFF)
    inside = np.ones(count, bool)
    for end in ends.tolist():
        inside[max(0, end - length + 1) : end] = False
    change = np.diff(at, prepend=np.uint64(0xFFFFFFFF)) != 0
    change[1:] |= inside[1:] != inside[:-1]
    start = np.flatnonzero(change)
    whole = inside[start]
    sizes, prints = np.diff(start, append=count)[whole], np.add.reduceat(strings, start)[whole]
    start = start[whole]
    return start, sizes, grams[at[start].astype(np.int64)].view(np.int64), prints.view(np.int64)


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes, in the order of their first ``depth`` bytes or more."""
    n = len(text)
    change = np.append(np.flatnonzero(np.diff(text)), n - 1)
    after = np.repeat(change, np.diff(change, prepend=-1)) + 1  # where the run of equal bytes ends
    order = np.flatnonzero((after < n) & (text[np.minimum(after, n - 1)] > text))
    del change, after
    ranks = _ranks(_words(text))
    order = order[np.argsort(ranks[order])]
    group = np.cumsum(np.diff(ranks[order], prepend=ranks[order][:1]) != 0)
    bits, offset, tied = max(1, int(ranks.max()).bit_length()), 8, _tied(group)
    while offset < depth and len(tied):
        part, key = order[tied], group[tied]
        # As many of the next words as fit beside the group's number settle ties in one sort.
        for _ in range(max(1, (63 - int(key[-1]).bit_length()) // bits)):
            key = key << bits | ranks[np.minimum(part + offset, n)]
            offset += 8
        sort = np.argsort(key)
        order[tied], key = part[sort], key[sort]
        group[tied] = new = np.cumsum(np.diff(key, prepend=key[:1]) != 0)
        tied = tied[_tied(new)]
    del ranks, group, tied
    bounds = np.searchsorted(text[order], np.arange(256, dtype=np.uint8)).tolist() + [len(order)]
    falls: list[list[np.ndarray]] = [[] for _ in range(256)]
    falls[text[-1]].append(np.array([n - 1]))
    out = []
    for byte in range(256):
        wave = np.concatenate(falls[byte]) if falls[byte] else np.zeros(0, np.int64)
        bucket = []
        while len(wave):
            bucket.append(wave)
            before = wave[wave > 0] - 1
            wave = before[text[before] == byte]
        bucket = np.concatenate([*bucket, order[bounds[byte] : bounds[byte + 1]]])
        if not len(bucket):
            continue
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[text[before] > byte]
        before = before[np.argsort(text[before], kind="stable")]
        values, starts = np.unique(text[before], return_index=True)
        for value, part in zip(values, np.split(before, starts[1:])):
            falls[value].append(part)
    return np.concatenate(out)


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as one number, and zero past the end."""
    words = np.concatenate([text, np.zeros(9, np.uint8)]).astype(np.uint64)
    for size in (1, 2, 4):
        longer = words[:-size] << np.uint64(8 * size)
        longer |= words[size:]
        words = longer
    return words


def _ranks(values: np.ndarray) -> np.ndarray:
    """The place of each value among the distinct ones."""
    sort = np.argsort(values)
    values = values[sort]
    new = np.append(False, values[1:] != values[:-1])
    del values
    ranks = np.empty(len(sort), np.int64)
    ranks[sort] = np.cumsum(new)
    return ranks


def _tied(group: np.ndarray) -> np.ndarray:
    """Positions whose sorted group number is shared with a neighbour."""
    same = np.diff(group) == 0
    return np.flatnonzero(np.append(same, False) | np.insert(same, 0, False))


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """Bytes that each suffix in ``order`` shares with the next one, counted up to ``most``."""
    shared = np.zeros(max(0, len(order) - 1), np.int64)
    words = _words(np.concatenate([text, np.zeros(most + 8, np.uint8)]))
    for start in range(0, len(shared), COMPARED):
        live = np.arange(start, min(start + COMPARED, len(shared)))
        for offset in range(0, most, 8):
            same = words[order[live] + offset] ^ words[order[live + 1] + offset]
            equal = same == 0
            ended, rest = live[~equal], same[~equal]
            shared[ended] = offset
            for byte in range(1, 8):
                shared[ended] += rest < np.uint64(1) << np.uint64(8 * (8 - byte))
            live = live[equal]
        shared[live] = most
    return np.minimum(shared, most, out=shared)


def repeated_strings(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """For each piece, whether its string of ``length`` bytes from each position on occurs again
    in any of the pieces."""
    text = np.frombuffer(b"".join(pieces), np.uint8)
    ends = np.cumsum([len(piece) for piece in pieces])
    room = np.repeat(ends, [len(piece) for piece in pieces]) - np.arange(len(text)) >= length
    order = suffix_order(text, length)
    order = order[room[order]]
    alike = common_prefixes(text, order, length) >= length
    found = np.zeros(len(text), bool)
    found[order[:-1][alike]] = found[order[1:][alike]] = True
    return [found[end - len(piece) : end][: max(0, len(piece) - length + 1)] for piece, end in zip(pieces, ends)]


def _runs(flags: np.ndarray) -> np.ndarray:
    """(first, last) of every run of true values."""
    edges = np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0))
    return np.column_stack([edges[::2], edges[1::2] - 1])


def _find_anchors(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size = [], 0
            for offset, rows in slices(batch["text"], GROUP_BYTES):
                texts = batch["text"].slice(offset, rows).to_pylist()
                data = np.frombuffer(b"".join(texts), np.uint8)
                bounds = np.cumsum([0, *map(len, texts)])
                for at in range(0, len(data) - length + 1, CHUNK):
                    start, *rest = anchors(data[at : at + CHUNK + length - 1], bounds[1:] - at, length)
                    owner = np.searchsorted(bounds, start + at, side="right") - 1
                    held.append((owner + offset, start + at - bounds[owner], *rest))
                    size += len(start)
                    if size > 100_000:
                        yield _anchor_rows(batch["text_key"], held)
                        held, size = [], 0
            if held:
                yield _anchor_rows(batch["text_key"], held)

    return run


def _anchor_rows(keys: pa.Array, held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    owner, *columns = (pa.array(np.concatenate(x)) for x in zip(*held))
    return pa.RecordBatch.from_arrays(
        [keys.take(owner), *columns], names=["text_key", "start", "strings", "anchor", "surroundings"]
    )


def _shared_anchors(places: DataFrame) -> np.ndarray:
    """A sieve with the bit of every anchor that occurs twice set.

    Its size is fixed. With more anchors it lets more single ones through, which only costs time.
    """
    twice = places.groupBy(F.col("anchor").alias("hash")).count().where("count > 1")
    return bit_table(twice, MOST_BITS)


def _pass_shared(sieve: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(is_marked(sieve.value, batch["anchor"].to_numpy())))

    return run


def _cut_pieces(length: int):
    """The surroundings that other tables name by text, start and number of strings.

    ``text_key`` is null for those that occur twice, whose places are known to repeat as a whole.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, pieces, size = [], [], 0
            for row in range(len(batch)):
                data = batch["text"][row].as_buffer().to_pybytes()
                key = batch["text_key"][row].as_py()
                for place in batch["wanted"][row].as_py():
                    place["text_key"] = key if place["once"] else None
                    pieces.append(data[place["start"] : place["start"] + place["strings"] + length - 1])
                    places.append(place)
                    size += len(pieces[-1])
                    if size > SLICE_BYTES:
                        yield _piece_rows(places, pieces)
                        places, pieces, size = [], [], 0
            if pieces:
                yield _piece_rows(places, pieces)

    return run


def _piece_rows(places: list[dict], pieces: list[bytes]) -> pa.RecordBatch:
    kinds = {
        "text_key": pa.binary(), "start": pa.int64(), "anchor": pa.int64(), "surroundings": pa.int64(), "common": pa.bool_(),
    }
    return pa.RecordBatch.from_arrays(
        [*(pa.array([x[name] for x in places], kind) for name, kind in kinds.items()), pa.array(pieces, pa.binary())],
        names=[*kinds, "piece"],
    )


def _search_arrays(length: int):
    def run(table: pa.Table) -> pa.Table:
        found = repeated_strings(table["piece"].to_pylist(), length)
        runs = [_runs(x) + start for x, start in zip(found, table["start"].to_pylist())]
        owner = pa.array(np.repeat(np.arange(len(runs)), [len(x) for x in runs]))
        both = np.concatenate(runs)
        return pa.table({"text_key": table["text_key"].take(owner), "first": both[:, 0], "last": both[:, 1]})

    return run


def _hash_pieces(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, start, anchor, piece in zip(*(batch[x] for x in ("text_key", "start", "anchor", "piece"))):
                (hashes,) = string_hashes(np.frombuffer(piece.as_buffer(), np.uint8), (length,))
                n = len(hashes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key.as_py()] * n, pa.binary()), pa.array(np.arange(n) + start.as_py()),
                     pa.array(np.full(n, anchor.as_py())), pa.array(hashes.view(np.int64))],
                    names=["text_key", "first", "anchor", "hash"],
                )

    return run


def find_repeats(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(text_key, first, last)``: runs of positions from which a repeated string starts.

    ``texts`` has ``text_key``, equal for equal texts only, and ``text`` as bytes, not null.
    """
    spark = texts.sparkSession
    all_path, path = scratch_path(spark, "anchors"), scratch_path(spark, "shared-anchors")
    texts.mapInArrow(
        _find_anchors(length), "text_key binary, start long, strings long, anchor long, surroundings long"
    ).write.parquet(all_path)
    found = spark.read.parquet(all_path)
    sieve = spark.sparkContext.broadcast(_shared_anchors(found))
    found.mapInArrow(_pass_shared(sieve), found.schema).write.parquet(path)
    drop_folder(spark, all_path)
    places = spark.read.parquet(path)
    own = places.groupBy("anchor", "surroundings").agg(
        F.count("*").alias("times"), F.min(F.struct("text_key", "start", "strings")).alias("place")
    )
    own = store(own, "surroundings", most_rows=places.count())
    n_own = own.count()

    # Surroundings that occur twice repeat as a whole.
    twice = own.where("times > 1").select("anchor", "surroundings")
    whole = places.join(twice, ["anchor", "surroundings"]).select(
        "text_key", F.col("start").alias("first"), (F.col("start") + F.col("strings") - 1).alias("last")
    )

    # Where an anchor has different surroundings, they are compared with each other.
    mixed = own.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    mixed = store(mixed, "mixed-anchors", most_rows=n_own)
    wanted = own.where(key_sieve(mixed.select("anchor"))("anchor")).join(mixed, "anchor").select(
        "place.*", "anchor", "surroundings", (F.col("kinds") > COMMON).alias("common"), (F.col("times") == 1).alias("once")
    )
    by_text = wanted.groupBy("text_key").agg(
        F.collect_list(F.struct("start", "strings", "anchor", "surroundings", "common", "once")).alias("wanted")
    )
    by_text, path = store(by_text, "wanted-pieces", most_rows=n_own), scratch_path(spark, "pieces")
    named = key_sieve(by_text.select("text_key"))
    texts.where(named("text_key")).join(by_text, "text_key").select("text_key", "text", "wanted").mapInArrow(
        _cut_pieces(length), "text_key binary, start long, anchor long, surroundings long, common boolean, piece binary"
    ).write.parquet(path)
    pieces = spark.read.parquet(path).dropDuplicates(["anchor", "surroundings"])
    size = spark.read.parquet(path).agg(F.sum(F.octet_length("piece"))).first()[0] or 0
    arrays = max(1, -(-size // ARRAY_BYTES))
    partial = (
        pieces.where("not common").withColumn("array", F.pmod(F.xxhash64("anchor"), F.lit(arrays)))
        .groupBy("array").applyInArrow(_search_arrays(length), "text_key binary, first long, last long")
    )
    hashed = pieces.where("common").mapInArrow(
        _hash_pieces(length), "text_key binary, first long, anchor long, hash long"
    )
    often = hashed.groupBy("anchor", "hash").count().where("count > 1").drop("count")
    partial = partial.unionByName(
        hashed.join(often, ["anchor", "hash"]).select("text_key", "first", F.col("first").alias("last"))
    )
    return whole.unionByName(partial.where("text_key IS NOT NULL"))


def _merge_runs(length: int):
    """The maximal spans of bytes that each text's runs of repeated strings cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, stops = [], []
            for runs in batch["runs"]:
                first, last = (x.to_numpy() for x in runs.values.flatten())
                order = np.argsort(first)
                first, reach = first[order], np.maximum.accumulate(last[order] + length)
                new = np.append(True, first[1:] > reach[:-1])
                starts.append(first[new])
                stops.append(reach[np.append(new[1:], True)])
            kind = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["text_key"], pa.array(starts, kind), pa.array(stops, kind)],
                names=["text_key", "span_starts", "span_stops"],
            )

    return run


def _remove(column: str, starts_name: str, stops_name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, spans, kept = [], [], []
            for text, starts, stops in zip(batch[column], batch[starts_name], batch[stops_name]):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                starts, stops = starts.as_py() or [], stops.as_py() or []
                removed.append(sum(stops) - sum(starts))
                spans.append(len(starts))
                kept.append(b"".join(data[a:b] for a, b in zip([0, *stops], [*starts, len(data)])))
            columns = [name for name in batch.schema.names if name not in (starts_name, stops_name)]
            yield pa.RecordBatch.from_arrays(
                [*(batch[x] for x in columns), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                 pa.array(kept, pa.binary())],
                names=[*columns, "n_removed", "n_spans", "kept_bytes"],
            )

    return run


def remove_repeats(df: DataFrame, column: str = "text", length: int = LENGTH) -> DataFrame:
    """Add ``n_removed``, ``n_spans`` and ``kept_bytes`` to every row.

    A byte goes if a string of ``length`` bytes that covers it starts anywhere else too, in this
    text or another one. Strings never run across texts, and all are judged on the input.
    ``n_spans`` counts the maximal removed runs. Null texts count as empty; repeated rows are
    repeats of each other. An empty table gives no rows. Every other column passes through, except
    ones named like the new.
    """
    # Names that no input column has.
    key, starts, stops = (f"{name}-{uuid.uuid4().hex}" for name in ("key", "starts", "stops"))
    rows = df.drop(*(c for c in df.columns if c.lower() in ("n_removed", "n_spans", "kept_bytes"))).withColumn(
        key, F.unhex(F.md5(F.coalesce(F.col(column).cast("binary"), F.lit(b""))))
    )
    texts = rows.select(F.col(key).alias("text_key"), F.col(column).cast("binary").alias("text")).where(F.octet_length("text") >= length)
    runs = find_repeats(texts, length).groupBy("text_key").agg(
        F.collect_list(F.struct("first", "last")).alias("runs")
    )
    spans = store(
        runs.mapInArrow(_merge_runs(length), "text_key binary, span_starts array<long>, span_stops array<long>"), "spans"
    ).toDF(key, starts, stops)
    # Texts without a span stay where they are; only the others are shuffled to meet theirs.
    cut = key_sieve(spans.select(key))(key)
    whole = rows.where(~cut).withColumns({name: F.lit(None).cast("array<long>") for name in (starts, stops)})
    joined = rows.where(cut).join(spans, key, "left").unionByName(whole).drop(key)
    schema = joined.drop(starts, stops).schema
    for name, kind in (("n_removed", LongType()), ("n_spans", LongType()), ("kept_bytes", BinaryType())):
        schema = schema.add(StructField(name, kind))
    return joined.mapInArrow(_remove(column, starts, stops), schema)


def document_repeats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur elsewhere too."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    return remove_repeats(documents).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )

"""Connected components against a plain union of sets."""

import random

import pytest

from zonecache.llm.graph import connected_components, merge_components
from zonecache.sources import storage

EDGES = "a long, b long"


def plain_components(edges):
    group = {}
    for a, b in edges:
        if a is None or b is None or a == b:
            continue
        joined = group.get(a, {a}) | group.get(b, {b})
        group.update(dict.fromkeys(joined, joined))
    return {node: min(nodes) for node, nodes in group.items()}


def as_dict(groups):
    rows = [tuple(r) for r in groups.collect()]
    assert len(rows) == len({node for node, _ in rows})  # one row per node
    return dict(rows)


CHAIN = [(i, i + 1) for i in range(40)]
STAR = [(100, 101 + i) for i in range(60)]
ODD = [(None, 1), (2, None), (7, 7), (5, 6), (6, 5), (5, 6)]


@pytest.mark.parametrize("edges", [[], ODD, CHAIN + STAR, random.Random(3).sample([(i, (i * 7) % 90) for i in range(90)], 60)])
def test_components_equal_a_plain_union(spark, edges):
    assert as_dict(connected_components(spark.createDataFrame(edges, EDGES))) == plain_components(edges)


@pytest.mark.parametrize("more", [
    [],
    [(3, 9), (110, 120)],  # nothing new
    [(39, 150), (500, 501), (501, 120), (None, 4), (8, 8)],  # joins both groups and two new nodes
    [(-1, 20), (700, 701)],  # a smaller node takes a group over; a group of new nodes
])
def test_merged_components_equal_those_of_all_edges(spark, more):
    known = connected_components(spark.createDataFrame(CHAIN + STAR, EDGES))
    merged = merge_components(known, spark.createDataFrame(more, EDGES))
    assert as_dict(merged) == plain_components(CHAIN + STAR + more)


@pytest.fixture()
def many_partitions(spark):
    """Shuffles that keep all their partitions, however small."""
    new = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {name: spark.conf.get(name) for name in new}
    for name, value in new.items():
        spark.conf.set(name, value)
    yield
    for name, value in old.items():
        spark.conf.set(name, value)


def test_small_steps_are_stored_in_one_file(spark, many_partitions):
    groups = connected_components(spark.createDataFrame(CHAIN + STAR, EDGES))
    assert len(groups.inputFiles()) == 1
    assert as_dict(groups) == plain_components(CHAIN + STAR)


def test_stored_files_grow_with_the_rows(spark, many_partitions, monkeypatch):
    monkeypatch.setattr(storage, "FILE_ROWS", 25)
    stored = storage.store(spark.range(100).distinct(), "numbers", 100)
    assert len(stored.inputFiles()) == 4
    assert sorted(row.id for row in stored.collect()) == list(range(100))

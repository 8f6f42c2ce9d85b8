"""Vector links against brute force, with odd vectors among them."""

import numpy as np

from zonecache.llm import rotation_codes


def test_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(rotation_codes, "TILE", 16)  # several tiles and tables even for few vectors
    draw = np.random.default_rng(1)
    base = draw.normal(size=(30, 24))
    vectors = [(base[i % 30] + draw.normal(size=24) * 0.05 * (i % 4)).tolist() for i in range(200)]
    labels = [i % 2 for i in range(200)]
    odd = [(None, 0), ([], 0), ([0.0] * 24, 0), ([float("nan")] * 24, 0), ([None] * 24, 0), (vectors[0], None), ([1.0, 2.0], 0)]
    rows = [(i, v, x) for i, (v, x) in enumerate([*zip(vectors, labels), *odd])]
    df = spark.createDataFrame([*rows, (None, vectors[0], 0)], "vec_id long, embedding array<double>, label int")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == labels)
    np.fill_diagonal(close, False)
    got = {r["vec_id"]: r for r in rotation_codes.link_vectors(df).collect()}
    assert [got[i]["n_links"] for i in range(len(rows))] == [*close.sum(1), *[0] * len(odd)]
    assert got[None]["n_links"] == 0 and got[None]["kept"]
    for i in range(200):
        reach, new = set(), {i}
        while new:
            reach |= new
            new = {int(j) for k in new for j in np.flatnonzero(close[k])} - reach
        assert got[i]["component_id"] == min(reach)

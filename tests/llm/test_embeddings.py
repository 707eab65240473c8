"""Embedding links against brute force."""

import numpy as np

from quarry.llm import lattice


def test_links_are_those_of_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lattice, "_CELL_ROWS", 20)  # so that crowded cells are split
    luck = np.random.default_rng(3)
    base = luck.standard_normal((12, 16))
    vectors = [(base[i % 12] + 0.1 * luck.standard_normal(16)).tolist() for i in range(300)]
    vectors[5] = vectors[17] = vectors[29]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    odd = [(500, None, 1), (501, [0.0] * 16, 1), (502, [float("nan")] * 16, 1), (503, [None] * 16, 1), (504, vectors[0], None), (505, [], 0), (506, [float("inf")] * 16, 0)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in lattice.link_embeddings(
        spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.93) & (np.arange(300)[:, None] % 2 == np.arange(300) % 2)
    np.fill_diagonal(linked, False)
    component = np.arange(300)
    for i, j in np.argwhere(linked):
        component[component == max(component[i], component[j])] = min(component[i], component[j])
    assert linked.sum() > 1000
    assert {i: got[i] for i in range(300)} == {i: (int(linked[i].sum()), int(component[i])) for i in range(300)}
    assert {i: got[i] for i, *_ in odd} == {i: (0, i) for i, *_ in odd}


def test_pairs_near_the_threshold_link(spark):
    luck = np.random.default_rng(5)
    for size in (64, 384):
        one, other = luck.standard_normal((2, 1000, size))
        one /= np.linalg.norm(one, axis=1)[:, None]
        other -= (one * other).sum(axis=1)[:, None] * one
        other /= np.linalg.norm(other, axis=1)[:, None]
        cosine = np.linspace(0.9301, 0.95, 1000)[:, None]
        pairs = np.stack([one, cosine * one + np.sqrt(1 - cosine ** 2) * other], axis=1).reshape(2000, size)
        rows = spark.createDataFrame([(i, v, i // 2) for i, v in enumerate(pairs.tolist())], "vec_id long, embedding array<double>, label int")
        got = {r.vec_id: (r.n_links, r.component_id) for r in lattice.link_embeddings(rows).collect()}
        assert got == {i: (1, i - i % 2) for i in range(2000)}

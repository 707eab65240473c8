import math

import pytest
from pyspark.sql import functions as F

from quarry.operators import graph as operators
from quarry.session import cut_lineage


def _graph(duck, pages_only):
    pages = [r[0] for r in duck.execute("SELECT page_id FROM web_docs").fetchall()]
    links = duck.execute("SELECT src_page, dst_page FROM page_links").fetchall()
    if pages_only:
        ps = set(pages)
        links = [(a, b) for a, b in links if a in ps and b in ps]
    return pages, links


def test_components_of_chain_hub_and_loops(spark):
    from quarry.operators.graph import connected_components
    from quarry.session import cut_lineage
    chain = [(i + 1, i) for i in range(1000, 1060)]
    hub = [(2000, 2000 + i) for i in range(1, 40)] + [(2005, 2000), (2005, 2000)]
    e = spark.createDataFrame([*chain, *hub, (3000, 3000)], "src long, dst long")
    ids = [*range(1000, 1061), *range(2000, 2040), 3000, 4000]
    rounds = []
    got = connected_components(spark.createDataFrame([(i,) for i in ids], "id long"), e,
                               lambda df: rounds.append(df) or cut_lineage(df)).collect()
    assert dict(got) == {i: i - i % 1000 for i in ids}
    assert len(rounds) < 12  # a chain of 61 must not need a round per link


def test_triangles_of_wheel(spark):
    from quarry.operators.graph import triangles
    rim = [(i, i % 6 + 1) for i in range(1, 7)]
    e = spark.createDataFrame([*rim, *((9, i) for i in range(1, 7)), (2, 1), (9, 9)], "src long, dst long")
    assert sorted(tuple(r) for r in triangles(e).collect()) == sorted((*sorted(x), 9) for x in rim)


def test_power_iteration_matches_dense_matrix(spark):
    import numpy as np
    pairs = [(a, b, 1.0 + (a * b) % 3) for a in range(12) for b in range(a + 1, 12) if (a + 2 * b) % 5 < 2 or b == a + 1]
    w = np.zeros((12, 12))
    for a, b, weight in pairs:
        w[a, b] = w[b, a] = weight
    x = w.sum(axis=1) / w.sum()
    for _ in range(3):
        x = w @ x / w.sum(axis=1)
        x /= x.sum()
    got = dict(map(tuple, operators.power_iteration(spark.createDataFrame(pairs, "a long, b long, weight double"), cut_lineage, 3).collect()))
    assert np.allclose([got[i] for i in range(12)], x, rtol=1e-9)


def test_links_of_a_hub_are_split(spark, monkeypatch):
    """A page that links to all others gives the same ranks and distances when its links lie in many partitions."""
    links = [(0, i) for i in range(1, 60)] + [(i, i * 7 % 60) for i in range(1, 60)] + [(60, 61), (61, 0)]
    edges = spark.createDataFrame(links, "src long, dst long")
    vertices = spark.range(62).toDF("id")
    jobs = [lambda: operators.pagerank_dropout(vertices, edges, 62, cut_lineage), lambda: operators.pagerank_sources(edges, cut_lineage),
            lambda: operators.pagerank_delta(edges, cut_lineage, 5), lambda: operators.bfs_hops(edges, vertices.where("id = 60"), cut_lineage)]
    whole = [dict(map(tuple, job().collect())) for job in jobs]
    monkeypatch.setattr(operators, "HUB_LINKS", 5)
    held = operators.HeldEdges(edges, cut_lineage)
    assert held.rows.where("src = 0").select(F.spark_partition_id()).distinct().count() > 1
    held.release()
    for job, want in zip(jobs, whole, strict=True):
        got = dict(map(tuple, job().collect()))
        assert got.keys() == want.keys() and all(math.isclose(got[k], want[k], rel_tol=1e-9) for k in want)


def test_state_of_rounds_is_not_broadcast(spark):
    edges = operators.HeldEdges(spark.createDataFrame([(0, 1), (1, 2)], "src long, dst long"), cut_lineage)
    joined = edges.with_state(spark.createDataFrame([(0, 1.0)], "id long, rank double"))
    assert joined.count() == 1 and "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
    edges.release()


def test_transitive_closure_of_groups_and_chains(spark):
    """Two rings joined by a chain, a side branch, a self link and a lone ring, against a plain search."""
    edges = [(0, 1), (1, 2), (2, 0), (2, 3), (3, 4), (4, 5), (5, 6), (6, 7), (7, 5), (9, 0), (4, 8), (8, 8), (20, 21), (21, 20), (0, 1)]
    want = set(edges)
    while more := {(a, d) for a, b in want for c, d in edges if b == c} - want:
        want |= more
    links = spark.createDataFrame(edges, "src long, dst long")
    got = [tuple(r) for r in operators.transitive_closure(links, cut_lineage).collect()]
    assert len(got) == len(want) and set(got) == want
    groups = {r.id: r.member_of for r in operators.strong_groups(links, cut_lineage).collect()}
    assert groups[0] == groups[1] == groups[2] != groups[5] == groups[6] == groups[7]

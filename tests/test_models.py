import itertools
import math
import random
from datetime import datetime

import numpy as np

from quarry.plans import models as MD
from tests.compare import assert_same
from tests.conftest import sf_dir


def _emb(duck, need64=True):
    cond = "len(embedding) = 64" if need64 else "len(embedding) >= 2"
    rows = duck.execute(f"SELECT vec_id, embedding, label FROM embeddings WHERE embedding IS NOT NULL AND {cond} ORDER BY vec_id").fetchall()
    return [r[0] for r in rows], np.array([r[1] for r in rows], dtype=float) if need64 else [r[1] for r in rows], [r[2] for r in rows]


def _assign(x, cent):
    ids = sorted(cent)
    d = np.array([((x - cent[c]) ** 2).sum(axis=1) for c in ids])
    return np.array(ids)[np.argmin(d, axis=0)]


def _lloyd(x):
    cent = {i: x[i] for i in range(10)}
    for _ in range(10):
        a = _assign(x, cent)
        cent = {c: x[a == c].mean(axis=0) for c in sorted(set(a))}
    return cent


def test_kmeans_lloyd(spark, duck):
    ids, x, _ = _emb(duck)
    want = dict(zip(ids, _assign(x, _lloyd(x))))
    got = {r.vec_id: r.cluster for r in MD.kmeans_lloyd(spark, sf_dir()).collect()}
    assert got == want


def test_linear_gd(spark, duck):
    _, vecs, _ = _emb(duck, False)
    px = np.array([v[0] for v in vecs], float)
    py = np.array([v[1] for v in vecs], float)
    t0 = t1 = 0.0
    for _ in range(10):
        e = t0 + t1 * px - py
        t0, t1 = t0 - 0.01 * e.mean(), t1 - 0.01 * (e * px).mean()
    r = MD.linear_gd(spark, sf_dir()).collect()[0]
    assert math.isclose(r.theta0, t0, rel_tol=1e-9, abs_tol=1e-12) and math.isclose(r.theta1, t1, rel_tol=1e-9, abs_tol=1e-12)


def test_logistic_gd(spark, duck):
    _, x, lab = _emb(duck)
    keep = [i for i, l in enumerate(lab) if l is not None]
    x = x[keep]
    y = np.array([1.0 if lab[i] < 5 else -1.0 for i in keep])
    w = np.zeros(64)
    for _ in range(10):
        m = y * (x @ w)
        w = w - (x * (y * (1 / (1 + np.exp(-m)) - 1))[:, None]).sum(axis=0)
    got = sorted(MD.logistic_gd(spark, sf_dir()).collect())
    assert np.allclose([r.weight for r in got], w, rtol=1e-7, atol=1e-9)


def test_streaming_kmeans(spark, duck):
    ids, x, _ = _emb(duck)
    cent = {i: x[i].copy() for i in range(10)}
    wts = {i: 0.0 for i in range(10)}
    for s in range(0, len(ids), 100):
        b = x[s:s + 100]
        a = _assign(b, cent)
        for c in set(a):
            m = (a == c).sum()
            cent[c] = (cent[c] * wts[c] + b[a == c].sum(axis=0)) / (wts[c] + m)
            wts[c] += m
    got = {r.centre: r for r in MD.streaming_kmeans(spark, sf_dir()).collect()}
    for c in range(10):
        assert got[c].weight == wts[c]
        assert np.allclose(got[c].vector, cent[c], rtol=1e-9, atol=1e-12)


def test_naive_bayes(spark, duck):
    assert_same(MD.text_quality_naive_bayes(spark, sf_dir()), duck, MD.TEXT_QUALITY_NAIVE_BAYES_SQL)


def test_linear_regression(spark, duck):
    rows = np.array(duck.execute("""SELECT l_quantity, l_discount, l_extendedprice FROM lineitem WHERE l_quantity IS NOT NULL
        AND l_discount IS NOT NULL AND l_extendedprice IS NOT NULL""").fetchall(), float)
    a = np.column_stack([np.ones(len(rows)), rows[:, 0], rows[:, 1]])
    coef, *_ = np.linalg.lstsq(a, rows[:, 2], rcond=None)
    res = rows[:, 2] - a @ coef
    r = MD.price_linear_regression(spark, sf_dir()).collect()[0]
    assert np.allclose([r.intercept, r.b_quantity, r.b_discount], coef, rtol=1e-6)
    assert math.isclose(r.rmse, math.sqrt((res ** 2).mean()), rel_tol=1e-6)
    assert math.isclose(r.r2, 1 - (res ** 2).sum() / ((rows[:, 2] - rows[:, 2].mean()) ** 2).sum(), rel_tol=1e-6)


def _pav(points):
    blocks = []
    for q, v, w in points:
        blocks.append([v * w, w, [q]])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] > blocks[-1][0] / blocks[-1][1]:
            b = blocks.pop()
            blocks[-1][0] += b[0]
            blocks[-1][1] += b[1]
            blocks[-1][2] += b[2]
    return {q: s / w for s, w, qs in blocks for q in qs}


def test_isotonic(spark, duck):
    pts = duck.execute("""SELECT l_quantity, avg(l_extendedprice), count(*) FROM lineitem WHERE l_quantity IS NOT NULL
        AND l_extendedprice IS NOT NULL GROUP BY 1 ORDER BY 1""").fetchall()
    want = _pav(pts)
    got = {r.quantity: r.fitted for r in MD.price_isotonic_fit(spark, sf_dir()).collect()}
    assert set(got) == set(want)
    assert all(math.isclose(got[q], want[q], rel_tol=1e-6) for q in want)


def _baskets(duck):
    return [set(r[0]) for r in duck.execute("""SELECT list_distinct(list(p_brand)) FROM lineitem JOIN part ON l_partkey = p_partkey
        WHERE p_brand IS NOT NULL GROUP BY l_orderkey""").fetchall()]


def test_frequent_sets_and_rules(spark, duck):
    bs = _baskets(duck)
    n = len(bs)
    minc = math.ceil(0.01 * n)
    items = sorted({i for b in bs for i in b})
    freq = {}
    level = [frozenset([i]) for i in items]
    while level:
        cnt = {s: sum(1 for b in bs if s <= b) for s in level}
        keep = {s: c for s, c in cnt.items() if c >= minc}
        freq.update(keep)
        nxt = {a | b for a, b in itertools.combinations(keep, 2) if len(a | b) == len(a) + 1}
        level = list(nxt)
    got = {tuple(r.items): r.freq for r in MD.frequent_brand_sets(spark, sf_dir()).collect()}
    assert got == {tuple(sorted(s)): c for s, c in freq.items()}
    rules = {}
    for s, c in freq.items():
        if len(s) >= 2:
            for y in s:
                a = s - {y}
                conf = c / freq[a]
                if conf >= 0.3:
                    rules[(tuple(sorted(a)), y)] = (conf, conf / (freq[frozenset([y])] / n), c / n)
    got_r = {(tuple(r.antecedent), r.consequent): (r.confidence, r.lift, r.support) for r in MD.brand_association_rules(spark, sf_dir()).collect()}
    assert set(got_r) == set(rules)
    assert all(np.allclose(got_r[k], rules[k], rtol=1e-9) for k in rules)


def test_sequence_patterns(spark):
    """Made-up days of four event types, most of which hold view, cart and buy in this order."""
    luck, days = random.Random(8), {}
    for day in range(40):
        own = luck.choices(["view", "cart", "buy", "help", None], k=luck.randint(0, 4))
        for event in ["buy", "cart", "view"] if day % 4 else []:
            own.insert(0, event)
            own.insert(1, luck.choice(["help", "view"]))
        days[day] = own
    rows = [(100 * d + i, d % 5, datetime(2024, 1, 1 + d // 5, 12), e) for d, own in days.items() for i, e in enumerate(own)]
    luck.shuffle(rows)
    seqs = [kept for own in days.values() if (kept := [e for e in own if e])]

    def contains(sequence, pattern):
        rest = iter(sequence)
        return all(event in rest for event in pattern)

    counts = {p: sum(contains(s, p) for s in seqs) for n in range(1, 5) for p in itertools.product(["view", "cart", "buy", "help"], repeat=n)}
    want = {p: c for p, c in counts.items() if c * 2 >= len(seqs)}
    got = MD.frequent_event_sequences(spark.createDataFrame(rows, "event_id long, user_id long, ts timestamp, event_type string"), longest=4)
    assert {tuple(r.pattern): r.freq for r in got.collect()} == want and ("view", "cart", "buy") in want


def test_cluster_confusion(spark):
    got = MD.cluster_label_confusion(spark, sf_dir()).collect()
    total = sum(r.rows for r in got)
    correct = sum(r.rows for r in got if r.label == r.prediction)
    assert all(math.isclose(r.accuracy, correct / total) for r in got)

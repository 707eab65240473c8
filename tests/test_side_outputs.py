"""Second results that jobs offer beside their main one, against plain recomputations."""

import numpy as np

from quarry.plans import evaluation, features, ml, models, ticks
from tests.conftest import sf_dir
from tests.test_models import _emb, _lloyd


def test_singular_vectors(spark, duck):
    ids, x, _ = _emb(duck)
    right, left = features.embedding_svd_vectors(spark, sf_dir(), 3)
    v = np.array([r.vector for r in right.orderBy("i").collect()])
    u = {r.vec_id: r.u for r in left.collect()}
    u = np.array([u[i] for i in ids])
    s = np.linalg.svd(x, compute_uv=False)[:3]
    assert np.allclose(v @ v.T, np.eye(3), atol=1e-8) and np.allclose(u.T @ u, np.eye(3), atol=1e-6)
    assert np.allclose(u * s, x @ v.T, atol=1e-6)


def test_suggested_brands_follow_from_the_rules(spark):
    rules = [(set(r.antecedent), set(r.consequent)) for r in models._fpgrowth(spark, sf_dir(), 0.3)[1].associationRules.collect()]
    for r in models.brand_suggestions(spark, sf_dir()).collect():
        own = set(r["items"])
        assert set(r.prediction) == set().union(*(then for given, then in rules if given <= own)) - own


def test_final_centres(spark, duck):
    want = _lloyd(_emb(duck)[1])
    got = {r.centre: r.vector for r in models.kmeans_lloyd_centres(spark, sf_dir()).collect()}
    assert got.keys() == want.keys() and all(np.allclose(got[c], want[c]) for c in want)


def test_categorical_slots(spark, duck):
    columns = ["l_quantity", "l_discount", "l_tax", "l_extendedprice"]
    rows = np.array(duck.execute(f"SELECT {', '.join(columns)} FROM lineitem WHERE {' + '.join(columns)} IS NOT NULL").fetchall(), float)
    want = {i: np.unique(rows[:, i]).tolist() for i in range(4) if len(np.unique(rows[:, i])) <= 10}
    assert {r.slot: r["values"] for r in features.lineitem_categorical_slots(spark, sf_dir()).collect()} == want


def test_late_and_counted_ticks_are_all_ticks(spark, duck):
    dropped = {r.source: r.dropped for r in ticks.late_tick_counts(spark, sf_dir()).collect()}
    for r in ticks.late_tick_windows(spark, sf_dir()).groupBy("source").sum("ticks").collect():
        dropped[r.source] += r[1]
    assert dropped == dict(duck.execute("SELECT source, count(*) FROM person_ticks GROUP BY source").fetchall())


def test_area_under_the_length_curve(spark, duck):
    """The area is the chance that a good document is longer than another one, ties counting half."""
    good, bad = (np.array(duck.execute("SELECT n_chars FROM labels JOIN documents USING (doc_id) WHERE n_chars IS NOT NULL AND quality "
                                       f"{sign} 1").fetchnumpy()["n_chars"], float) for sign in ("=", "<>"))
    want = ((good[:, None] > bad).sum() + (good[:, None] == bad).sum() / 2) / (len(good) * len(bad))
    assert np.isclose(evaluation.length_quality_areas(spark, sf_dir()).first().roc_auc, want)


def test_mixture_components(spark):
    rows = ml.embedding_gaussian_components(spark, sf_dir()).collect()
    assert len(rows) == 3 and np.isclose(sum(r.weight for r in rows), 1)
    for r in rows:
        side = np.array(r.covariance).reshape(len(r.mean), -1)
        assert side.shape[0] == side.shape[1] and np.allclose(side, side.T) and np.linalg.eigvalsh(side).min() > -1e-9

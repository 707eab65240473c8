import math

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from quarry.plans import features as FE
from tests.compare import assert_same
from tests.conftest import sf_dir

CASES = [
    (FE.embedding_dct, FE.EMBEDDING_DCT_SQL),
    (FE.embedding_slot_products, FE.EMBEDDING_SLOT_PRODUCTS_SQL),
    (FE.embedding_scaling, FE.EMBEDDING_SCALING_SQL),
    (FE.embedding_slot_summary, FE.EMBEDDING_SLOT_SUMMARY_SQL),
    (FE.column_similarity, FE.COLUMN_SIMILARITY_SQL),
    (FE.embedding_affinity_pairs, FE.EMBEDDING_AFFINITY_PAIRS_SQL),
    (FE.libsvm_embedding_load, FE.LIBSVM_EMBEDDING_LOAD_SQL),
    (FE.lineitem_vector_indexing, FE.LINEITEM_VECTOR_INDEXING_SQL),
    (FE.segment_one_hot, FE.SEGMENT_ONE_HOT_SQL),
    (FE.visit_duration_impute, FE.VISIT_DURATION_IMPUTE_SQL),
    (FE.visit_formula_features, FE.VISIT_FORMULA_FEATURES_SQL),
    (FE.tfidf_terms, FE.TFIDF_TERMS_SQL),
    (FE.count_vectors, FE.COUNT_VECTORS_SQL),
    (FE.bigrams_without_stop_words, FE.BIGRAMS_WITHOUT_STOP_WORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, job, sql):
    assert_same(job(spark, sf_dir()), duck, sql)


def _matrix(duck):
    rows = duck.execute("SELECT vec_id, embedding FROM embeddings WHERE embedding IS NOT NULL AND len(embedding) = 64").fetchall()
    return [r[0] for r in rows], np.array([r[1] for r in rows], dtype=float)


def _sign(v):
    v = v.copy()
    for j in range(v.shape[1]):
        i = np.argmax(np.abs(v[:, j]))
        if v[i, j] < 0:
            v[:, j] *= -1
    return v


def test_pca_against_numpy(spark, duck):
    ids, x = _matrix(duck)
    w, v = np.linalg.eigh(np.cov(x, rowvar=False))
    comps = _sign(v[:, np.argsort(w)[::-1][:3]])
    want = dict(zip(ids, x @ comps))
    for r in FE.embedding_pca(spark, sf_dir()).collect():
        assert np.allclose(r.projection, want[r.vec_id], rtol=1e-6, atol=1e-8)


def test_svd_against_numpy(spark, duck):
    _, x = _matrix(duck)
    s = np.linalg.svd(x, compute_uv=False)[:5]
    got = sorted(FE.embedding_svd(spark, sf_dir()).collect())
    assert [r.i for r in got] == list(range(5))
    assert np.allclose([r.singular_value for r in got], s, rtol=1e-6)


def _jaccard_pairs(duck):
    rows = duck.execute("""SELECT page_id, list_distinct(list_filter(regexp_split_to_array(lower(contents), '[ \\t\\n\\v\\f\\r]+'), lambda w: w <> ''))
                           FROM web_docs""").fetchall()
    sets = [(p, set(s)) for p, s in rows if s]
    out = {}
    for i, (p, a) in enumerate(sets):
        for q, b in sets[i + 1:]:
            d = 1 - len(a & b) / len(a | b)
            if d <= 0.6:
                out[(min(p, q), max(p, q))] = d
    return out


def test_near_duplicates_recall_and_exactness(spark, duck):
    truth = _jaccard_pairs(duck)
    got = {(r.page_a, r.page_b): r.distance for r in FE.near_duplicate_pages(spark, sf_dir()).collect()}
    assert all(k in truth and math.isclose(v, truth[k], rel_tol=1e-9, abs_tol=1e-12) for k, v in got.items())
    assert len(got) >= 0.9 * len(truth)


def test_nearest_embeddings(spark, duck):
    ids, x = _matrix(duck)
    q = x[int(np.argmin(ids))]
    d = np.sqrt(((x - q) ** 2).sum(axis=1))
    order = sorted(range(len(ids)), key=lambda i: (d[i], ids[i]))[:10]
    truth = {ids[i]: d[i] for i in order}
    got = FE.nearest_embeddings(spark, sf_dir()).collect()
    assert len(got) <= 10
    assert sum(1 for r in got if r.vec_id in truth) >= 8
    for r in got:
        i = ids.index(r.vec_id)
        assert math.isclose(r.distance, d[i], rel_tol=1e-6)


def test_hashed_features_keep_every_value(spark):
    # A text adds 1 to its slot and a number its own value, so each vector sums to all of them.
    want = spark.read.parquet(f"{sf_dir()}/web_visits.parquet").selectExpr(
        "coalesce(duration, 0) + coalesce(ad_revenue, 0) + int(country_code IS NOT NULL) + int(language_code IS NOT NULL) + int(search_word IS NOT NULL) AS s")
    got = FE.hashed_visit_features(spark, sf_dir()).select(F.aggregate(vector_to_array("features"), F.lit(0.0), lambda a, v: a + v).alias("s"))
    assert np.allclose(sorted(r.s for r in got.collect()), sorted(float(r.s) for r in want.collect()), rtol=1e-6)


def test_slots_are_indexed_in_ascending_order(spark):
    from pyspark.ml.linalg import Vectors
    rows = [(Vectors.dense(float(v), float(i)),) for i, v in enumerate([2, -1, 0, 2, 0, -1, 2, 2, 0, 0, -1, -1])]
    got = [r.indexed for r in FE.index_slots(spark.createDataFrame(rows, ["v"])).collect()]
    assert [x for x, _ in got] == [2, 0, 1, 2, 1, 0, 2, 2, 1, 1, 0, 0] and [y for _, y in got] == list(range(12))


def test_affinity_pairs_across_blocks(spark):
    whole, cut = (sorted(tuple(r) for r in FE.embedding_affinity_pairs(spark, sf_dir(), rows).collect()) for rows in (2000, 40))
    assert [r[:2] for r in whole] == [r[:2] for r in cut] and len(whole) > 1000
    assert np.allclose([r[2] for r in whole], [r[2] for r in cut], rtol=1e-12)

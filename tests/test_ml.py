import math
import random

import numpy as np
from pyspark.sql import functions as F
from quarry.operators.topics import _by_document, _summed, fit_topics, log_perplexity
from quarry.plans import ml as ML
from quarry.plans.text import empty_field_audit
from quarry.sources.tables import Tables
from tests.conftest import sf_dir


def test_metric_tables_run(spark):
    for job in [ML.embedding_logistic_regression, ML.embedding_linear_svm, ML.embedding_mlp, ML.embedding_one_vs_rest,
                ML.embedding_factorization_machine]:
        rows = job(spark, sf_dir()).collect()
        assert rows and all(r.value is None or not math.isnan(r.value) for r in rows)
    acc = {r.model: r.value for r in ML.embedding_one_vs_rest(spark, sf_dir()).collect()}
    assert acc["one_vs_rest"] > 0.1


def test_rating_factorization_beats_mean(spark):
    r = ML.rating_factorization_rmse(spark, sf_dir()).collect()[0]
    assert r.rmse <= 0.9 * r.baseline_rmse
    rows = ML.rating_factorization(spark, sf_dir()).collect()
    assert rows and all(math.isfinite(x.prediction) for x in rows)


def test_classifier_save_load_identical(spark):
    empty_field_audit(spark, sf_dir())  # observes counts, which must not get in the way of fitted models
    assert ML.embedding_logistic_regression(spark, sf_dir()).count() > 0
    rows = ML.classifier_save_load(spark, sf_dir()).collect()
    assert rows and all(r.prediction_fitted == r.prediction_loaded for r in rows)


def test_recommendations(spark):
    rows = ML.movie_recommendations(spark, sf_dir()).collect()
    per_user = {}
    for r in rows:
        per_user.setdefault(r.user_id, []).append(r.rank)
    assert all(sorted(v) == list(range(1, len(v) + 1)) and len(v) <= 10 for v in per_user.values())
    assert {r.user_id for r in ML.movie_audiences(spark, sf_dir()).collect()} <= set(per_user)


def test_planted_topics_are_found(spark):
    """Each document mostly holds words of one of three made-up topics, beside a word that all share."""
    luck = random.Random(4)
    rows = [(d, f"w{d % 3}_{luck.randrange(20)}" if luck.random() < 0.9 else f"w{luck.randrange(3)}_{luck.randrange(20)}")
            for d in range(90) for _ in range(40)] + [(d, "common") for d in range(90) for _ in range(10)]
    counts = spark.createDataFrame(rows, "doc int, word string").groupBy("doc", "word").agg(F.count(F.lit(1)).alias("n"))
    words, docs = fit_topics(counts, 3)
    main = {r.doc: max(range(3), key=r.mixture.__getitem__) for r in docs.collect()}
    assert [len({main[d] for d in range(t, 90, 3)}) for t in range(3)] == [1, 1, 1] and len(set(main.values())) == 3
    table = {r.word: r.weights for r in words.collect()}
    assert np.allclose(np.sum(list(table.values()), axis=0), 1)
    assert all(max(range(3), key=w.__getitem__) == main[int(word[1])] for word, w in table.items() if word != "common")
    assert log_perplexity(counts, words, docs, 3).first()[0] < math.log(61)


def test_topic_rounds_leave_the_counts_in_place(spark):
    held = _by_document(spark.createDataFrame([(1, "a", 2), (2, "b", 1)], "doc int, word string, n int"))
    words = F.broadcast(spark.createDataFrame([("a", [0.5, 0.5]), ("b", [0.1, 0.9])], "word string, weights array<double>"))
    docs = spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5])], "doc int, mixture array<double>")
    sums = _summed(held, words, docs, "doc", 2, 0.0)
    assert sums._jdf.queryExecution().executedPlan().toString().count("ENSURE_REQUIREMENTS") == 1  # the mixtures alone
    assert {r.doc: [round(x, 9) for x in r.sums] for r in sums.collect()} == {1: [1, 1], 2: [0.1, 0.9]}
    held.unpersist()


def test_ratings_with_long_ids(spark, tmp_dir):
    ratings = Tables(spark, sf_dir()).movie_ratings
    far = ratings.withColumns({c: F.col(c) + 10_000_000_000 for c in ("user_id", "movie_id")})
    far.write.parquet(f"{tmp_dir}/movie_ratings.parquet")
    r = ML.rating_factorization_rmse(spark, tmp_dir).first()
    assert r.rmse < 0.9 * r.baseline_rmse
    predicted = ML.rating_factorization(spark, tmp_dir)
    assert predicted.join(far, ["user_id", "movie_id"], "left_anti").isEmpty() and not predicted.isEmpty()
    got = ML.movie_recommendations(spark, tmp_dir)
    assert got.select("user_id").distinct().count() == ratings.select("user_id").distinct().count()
    assert got.join(far, "movie_id", "left_anti").isEmpty()


def test_page_topics_and_mixtures(spark):
    topics = ML.page_topics(spark, sf_dir()).collect()
    assert len(topics) == 5 and all(len(r.terms) == 8 and r.weights == sorted(r.weights, reverse=True) for r in topics)
    assert all(math.isclose(sum(r.mixture), 1) for r in ML.page_topic_mixtures(spark, sf_dir()).collect())


def test_other_models_run(spark):
    for job in [ML.word_vectors, ML.embedding_tree_models]:
        assert job(spark, sf_dir()).count() > 0


def test_gaussian_glm_is_least_squares(spark, duck):
    rows = duck.execute("""SELECT l_extendedprice, l_discount, l_tax, 1.0, l_quantity FROM lineitem
        WHERE l_returnflag IS NOT NULL AND l_extendedprice + l_discount + l_tax + l_quantity IS NOT NULL""").df().to_numpy(float)
    x, y = rows[:, :4], rows[:, 4]
    want = np.linalg.lstsq(x, y, rcond=None)[0]
    left = ((y - x @ want) ** 2).sum()
    errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * left / (len(y) - 4))
    got = [r for r in ML.quantity_glm(spark, sf_dir()).collect() if r.family == "gaussian"]
    assert np.allclose([r.coefficient for r in got], want, rtol=1e-5)
    assert np.allclose([r.std_error for r in got], errors, rtol=1e-5) and math.isclose(got[0].deviance, left, rel_tol=1e-6)


def test_cluster_costs_match_their_centres(spark, duck):
    x = np.array([r[0] for r in duck.execute("SELECT embedding FROM embeddings WHERE len(embedding) = 64 AND label IS NOT NULL").fetchall()], float)
    rows = ML.embedding_kmeans_fit(spark, sf_dir()).collect()
    spread = ((x - x.mean(axis=0)) ** 2).sum()
    for name in ("kmeans", "bisecting_kmeans"):
        own = [r for r in rows if r.algorithm == name]
        centres = np.array([r.centre for r in own])
        cost = ((x[:, None] - centres) ** 2).sum(axis=2).min(axis=1).sum()
        # The reported cost belongs to the round before the last move of the centres.
        assert len(own) == 10 and cost <= own[0].training_cost * (1 + 1e-6) < spread and cost > 0.8 * own[0].training_cost


def test_mixture_names_the_likeliest_component(spark):
    for r in ML.embedding_gaussian_mixture(spark, sf_dir()).collect():
        assert math.isclose(sum(r.membership), 1, rel_tol=1e-6) and r.membership[r.component] == max(r.membership)


def test_survival_quantiles_are_in_order(spark):
    rows = ML.ticket_survival(spark, sf_dir()).collect()
    shortest, longest = min(r.label for r in rows), max(r.label for r in rows)
    assert all(shortest < r.quantiles[0] < r.quantiles[1] < 3 * longest for r in rows)


def test_selection_takes_the_best_setting(spark):
    rows = ML.model_selection(spark, sf_dir()).collect()
    for method in ("cross_validation", "holdout"):
        own = [r for r in rows if r.method == method]
        assert len(own) == 6 and [r.metric for r in own if r.chosen] == [max(r.metric for r in own)]


def test_nearest_words_of_every_word(spark):
    rows = ML.word_neighbours(spark, sf_dir(), 3).collect()
    words = {w for r in spark.read.parquet(f"{sf_dir()}/web_docs.parquet").select("contents").collect() for w in (r[0] or "").lower().split()}
    assert {r.word for r in rows} == words and len(rows) == 3 * len(words)
    assert all(r.word != r.neighbour and -1.000001 <= r.similarity <= 1.000001 for r in rows)
    by_rank = {(r.word, r["rank"]): r.similarity for r in rows}
    assert all(by_rank[w, 1] >= by_rank[w, 2] >= by_rank[w, 3] for w in words)

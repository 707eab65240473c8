"""Library estimators on the shop tables, each reporting held-out quality so a fit can be assessed:
classifiers and regressors on embeddings, GLMs and survival models, clustering, topics, model
selection, recommendations, word vectors and a saved-and-reloaded text pipeline."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, FMClassifier, GBTClassifier, LinearSVC, LogisticRegression,
                                       MultilayerPerceptronClassifier, OneVsRest, RandomForestClassifier)
from pyspark.ml.clustering import BisectingKMeans, GaussianMixture, KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import HashingTF, StopWordsRemover, Tokenizer, VectorAssembler, Word2Vec
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.ml.regression import (AFTSurvivalRegression, DecisionTreeRegressor, FMRegressor, GBTRegressor,
                                   GeneralizedLinearRegression, RandomForestRegressor)
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import text as tx
from quarry.functions.vectors import array_to_vector, vector_to_array
from quarry.operators.sampling import number_rows
from quarry.operators.similarity import largest_products
from quarry.operators.topics import fit_topics, log_perplexity
from quarry.plans.evaluation import current_ratings
from quarry.plans.features import embedding_rows
from quarry.session import scratch_path, stored
from quarry.sources.tables import Tables

SEED = 42
WORD_SLOTS = 16


def _labelled(spark, data_dir) -> DataFrame:
    """Labelled 64-slot embeddings as (vec_id, features, label, binary, part) with a seeded 80/20 split
    by vec_id hash, so reruns and other engines see the same split."""
    e = embedding_rows(spark, data_dir).where(F.col("label").isNotNull())
    part = F.when(F.pmod(F.xxhash64("vec_id", F.lit(SEED)), F.lit(5)) == 0, "test").otherwise("train")
    return e.select("vec_id", array_to_vector("x").alias("features"), F.col("label").cast("double").alias("label"),
                    F.when(F.col("label") < 5, 1.0).otherwise(0.0).alias("binary"), part.alias("part"))


def _split(df):
    return df.where(F.col("part") == "train"), df.where(F.col("part") == "test")


def _metric_rows(spark, rows) -> DataFrame:
    return spark.createDataFrame([(m, k, float(v)) for m, k, v in rows], "model string, metric string, value double")


def embedding_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary (label < 5) and multinomial elastic-net logistic regression: loss per iteration, the
    F-measure-maximising threshold and held-out accuracy."""
    d = _labelled(spark, data_dir)
    train, test = _split(d)
    rows = []
    b = LogisticRegression(featuresCol="features", labelCol="binary", maxIter=10, regParam=0.3, elasticNetParam=0.8).fit(train)
    for i, loss in enumerate(b.summary.objectiveHistory):
        rows.append(("binary", f"loss_{i}", loss))
    fm = b.summary.fMeasureByThreshold
    best = fm.orderBy(F.col("F-Measure").desc(), F.col("threshold")).first()
    rows.append(("binary", "best_threshold", best["threshold"]))
    rows.append(("binary", "best_f_measure", best["F-Measure"]))
    ev = MulticlassClassificationEvaluator(labelCol="binary", metricName="accuracy")
    rows.append(("binary", "test_accuracy", ev.evaluate(b.setThreshold(best["threshold"]).transform(test))))
    m = LogisticRegression(featuresCol="features", labelCol="label", maxIter=10, regParam=0.3, elasticNetParam=0.8,
                           family="multinomial").fit(train)
    for i, loss in enumerate(m.summary.objectiveHistory):
        rows.append(("multinomial", f"loss_{i}", loss))
    rows.append(("multinomial", "test_accuracy",
                 MulticlassClassificationEvaluator(labelCol="label", metricName="accuracy").evaluate(m.transform(test))))
    return _metric_rows(spark, rows)


def embedding_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hinge-loss linear classifier (regularisation 0.1, ten rounds) of label < 5: held-out scores."""
    train, test = _split(_labelled(spark, data_dir))
    m = LinearSVC(featuresCol="features", labelCol="binary", regParam=0.1, maxIter=10).fit(train)
    p = m.transform(test)
    acc = MulticlassClassificationEvaluator(labelCol="binary", metricName="accuracy").evaluate(p)
    auc = BinaryClassificationEvaluator(labelCol="binary", rawPredictionCol="rawPrediction").evaluate(p)
    return _metric_rows(spark, [("linear_svm", "test_accuracy", acc), ("linear_svm", "test_roc_auc", auc),
                                ("linear_svm", "intercept", m.intercept)])


def embedding_tree_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision tree, random forest and boosted trees: classifiers of the label (boosted: label < 5)
    with held-out accuracy, and regressors of the label with held-out RMSE."""
    train, test = _split(_labelled(spark, data_dir))
    acc = MulticlassClassificationEvaluator(labelCol="label", metricName="accuracy")
    acc_b = MulticlassClassificationEvaluator(labelCol="binary", metricName="accuracy")
    rmse = RegressionEvaluator(labelCol="label", metricName="rmse")
    rows = [
        ("decision_tree_classifier", "test_accuracy",
         acc.evaluate(DecisionTreeClassifier(labelCol="label", maxDepth=5, maxBins=32, seed=SEED).fit(train).transform(test))),
        ("random_forest_classifier", "test_accuracy",
         acc.evaluate(RandomForestClassifier(labelCol="label", numTrees=20, seed=SEED).fit(train).transform(test))),
        ("gbt_classifier", "test_accuracy",
         acc_b.evaluate(GBTClassifier(labelCol="binary", maxIter=10, seed=SEED).fit(train).transform(test))),
        ("decision_tree_regressor", "test_rmse",
         rmse.evaluate(DecisionTreeRegressor(labelCol="label", maxDepth=5, seed=SEED).fit(train).transform(test))),
        ("random_forest_regressor", "test_rmse",
         rmse.evaluate(RandomForestRegressor(labelCol="label", numTrees=20, seed=SEED).fit(train).transform(test))),
        ("gbt_regressor", "test_rmse",
         rmse.evaluate(GBTRegressor(labelCol="label", maxIter=10, seed=SEED).fit(train).transform(test))),
    ]
    return _metric_rows(spark, rows)


def embedding_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed-forward classifier (64-32-16-10) of the embedding label, with held-out accuracy."""
    train, test = _split(_labelled(spark, data_dir))
    m = MultilayerPerceptronClassifier(labelCol="label", layers=[64, 32, 16, 10], maxIter=100, seed=SEED).fit(train)
    acc = MulticlassClassificationEvaluator(labelCol="label", metricName="accuracy").evaluate(m.transform(test))
    return _metric_rows(spark, [("mlp", "test_accuracy", acc)])


def embedding_one_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-class classifier from one binary logistic model per label; held-out accuracy and per-label F1."""
    train, test = _split(_labelled(spark, data_dir))
    m = OneVsRest(classifier=LogisticRegression(maxIter=10, tol=1e-6, fitIntercept=True), labelCol="label").fit(train)
    p = m.transform(test)
    rows = [("one_vs_rest", "test_accuracy", MulticlassClassificationEvaluator(labelCol="label", metricName="accuracy").evaluate(p)),
            ("one_vs_rest", "test_weighted_f1", MulticlassClassificationEvaluator(labelCol="label", metricName="f1").evaluate(p))]
    return _metric_rows(spark, rows)


def embedding_factorization_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factorization machines with pairwise factors: classifier of label < 5 and regressor of the label,
    with held-out accuracy and RMSE."""
    d = _labelled(spark, data_dir)
    train, test = _split(d)
    c = FMClassifier(labelCol="binary", factorSize=4, stepSize=0.001, maxIter=50, seed=SEED).fit(train)
    acc = MulticlassClassificationEvaluator(labelCol="binary", metricName="accuracy").evaluate(c.transform(test))
    r = FMRegressor(labelCol="label", factorSize=4, stepSize=0.001, maxIter=50, seed=SEED).fit(train)
    rmse = RegressionEvaluator(labelCol="label", metricName="rmse").evaluate(r.transform(test))
    return _metric_rows(spark, [("fm_classifier", "test_accuracy", acc), ("fm_regressor", "test_rmse", rmse)])


def quantity_glm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian, binomial (returned or not) and Tweedie GLMs of line quantities on price, discount and
    tax: coefficients with standard errors and p-values, deviance and AIC."""
    cols = ["l_extendedprice", "l_discount", "l_tax"]
    li = Tables(spark, data_dir).lineitem.na.drop(subset=cols + ["l_quantity", "l_returnflag"])
    v = VectorAssembler(inputCols=cols, outputCol="features").transform(li).select(
        "features", "l_quantity", F.when(F.col("l_returnflag") == "R", 1.0).otherwise(0.0).alias("returned"))
    fits = [("gaussian", GeneralizedLinearRegression(family="gaussian", link="identity", labelCol="l_quantity", maxIter=25)),
            ("binomial", GeneralizedLinearRegression(family="binomial", link="logit", labelCol="returned", maxIter=25)),
            ("tweedie", GeneralizedLinearRegression(family="tweedie", variancePower=1.5, linkPower=0.0, labelCol="l_quantity",
                                                    maxIter=25))]
    rows = []
    for name, est in fits:
        m = est.fit(v)
        s = m.summary
        terms = cols + ["intercept"]
        coefs = list(m.coefficients) + [m.intercept]
        se, pv = s.coefficientStandardErrors, s.pValues
        aic = s.aic if name != "tweedie" else None
        for t, c, e, p in zip(terms, coefs, se, pv):
            rows.append((name, t, float(c), None if e is None else float(e), None if p is None else float(p),
                         float(s.deviance), None if aic is None else float(aic)))
    return spark.createDataFrame(rows, "family string, term string, coefficient double, std_error double, p_value double, "
                                       "deviance double, aic double")


def ticket_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accelerated-failure-time model of ticket handling seconds (censored unless first-done) on
    priority, reminders and flow, with predicted 30 % and 60 % quantiles per ticket."""
    from quarry.plans.tickets import messages, parse_tickets
    t = parse_tickets(messages(spark, data_dir)).where(
        F.col("total_secs").isNotNull() & (F.col("total_secs") > 0) & F.col("is_first_done").isNotNull())
    feats = ["ticket_priority_order", "remind_nums", "flow_id"]
    t = t.na.fill(0, subset=feats)
    # The optimiser fails on times far from 1, so they are measured in typical (geometric mean) times.
    unit = t.agg(F.exp(F.avg(F.ln("total_secs")))).first()[0] or 1.0
    v = VectorAssembler(inputCols=feats, outputCol="features").transform(t).select(
        "kafka_partition", "kafka_offset", "features", (F.col("total_secs") / unit).alias("label"),
        F.when(F.col("is_first_done") == 1, 1.0).otherwise(0.0).alias("censor"))
    m = AFTSurvivalRegression(quantileProbabilities=[0.3, 0.6], quantilesCol="quantiles").fit(v)
    return m.transform(v).select("kafka_partition", "kafka_offset", (F.col("label") * unit).alias("label"), "censor",
                                 (F.col("prediction") * unit).alias("prediction"),
                                 F.transform(vector_to_array("quantiles"), lambda q: q * unit).alias("quantiles"))


def embedding_kmeans_fit(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Library k-means and bisecting k-means (seeded): centres and training cost."""
    d = _labelled(spark, data_dir)
    km = KMeans(k=k, seed=SEED).fit(d)
    bk = BisectingKMeans(k=k, seed=SEED).fit(d)
    rows = [("kmeans", i, c.tolist(), float(km.summary.trainingCost)) for i, c in enumerate(km.clusterCenters())]
    rows += [("bisecting_kmeans", i, c.tolist(), float(bk.summary.trainingCost)) for i, c in enumerate(bk.clusterCenters())]
    return spark.createDataFrame(rows, "algorithm string, cluster int, centre array<double>, training_cost double")


def embedding_gaussian_mixture(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Gaussian mixture of the embeddings: per row the hard component and the soft membership."""
    d = _labelled(spark, data_dir)
    m = GaussianMixture(k=k, seed=SEED, maxIter=50).fit(d)
    return m.transform(d).select("vec_id", F.col("prediction").alias("component"), vector_to_array("probability").alias("membership"))


def embedding_gaussian_components(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The fitted components: weight, mean and covariance (row-major) of each."""
    d = _labelled(spark, data_dir)
    m = GaussianMixture(k=k, seed=SEED, maxIter=50).fit(d)
    g = m.gaussiansDF.collect()
    return spark.createDataFrame([(i, float(w), r["mean"].toArray().tolist(), r["cov"].toArray().ravel().tolist())
                                  for i, (w, r) in enumerate(zip(m.weights, g))],
                                 "component int, weight double, mean array<double>, covariance array<double>")


def _page_token_table(spark, data_dir):
    docs = Tables(spark, data_dir).web_docs
    return docs.select("page_id", tx.whitespace_tokens("contents", lower=True).alias("tokens"))


def _page_word_counts(spark, data_dir) -> DataFrame:
    """(doc, word, n) of the pages' words without stop words."""
    pages = StopWordsRemover(inputCol="tokens", outputCol="words").transform(_page_token_table(spark, data_dir))
    return pages.select(F.col("page_id").alias("doc"), F.explode("words").alias("word")).groupBy("doc", "word").agg(F.count(F.lit(1)).alias("n"))


def page_topics(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Topic model of page texts without stop words: the eight top terms of each topic with their weights, and the
    model's log perplexity."""
    counts = _page_word_counts(spark, data_dir)
    words, docs = fit_topics(counts, k, seed=SEED)
    perplexity = log_perplexity(counts, words, docs, k).first()[0]
    place = F.row_number().over(Window.partitionBy("topic").orderBy(F.desc("weight"), "word"))
    top = (words.select("word", F.posexplode("weights").alias("topic", "weight")).withColumn("place", place).where("place <= 8")
           .groupBy("topic").agg(F.sort_array(F.collect_list(F.struct("place", "word", "weight"))).alias("top")))
    return top.select("topic", F.col("top.word").alias("terms"), F.col("top.weight").alias("weights"), F.lit(perplexity).alias("log_perplexity"))


def page_topic_mixtures(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per page, its topic mixture under the same model as ``page_topics``; even shares for a page without words."""
    _, docs = fit_topics(_page_word_counts(spark, data_dir), k, seed=SEED)
    pages = Tables(spark, data_dir).web_docs.select("page_id")
    return pages.join(docs.withColumnRenamed("doc", "page_id"), "page_id", "left").select(
        "page_id", F.coalesce("mixture", F.array_repeat(F.lit(1.0 / k), k)).alias("mixture"))


def model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search of logistic regression settings for label < 5: 3-fold cross-validation and a single
    80/20 holdout; one row per method and setting with its mean metric, the chosen one flagged."""
    train, test = _split(_labelled(spark, data_dir))
    lr = LogisticRegression(labelCol="binary", maxIter=10)
    grid = ParamGridBuilder().addGrid(lr.regParam, [0.01, 0.1, 0.5]).addGrid(lr.elasticNetParam, [0.0, 0.5]).build()
    ev = BinaryClassificationEvaluator(labelCol="binary")
    cv = CrossValidator(estimator=lr, estimatorParamMaps=grid, evaluator=ev, numFolds=3, seed=SEED).fit(train)
    tv = TrainValidationSplit(estimator=lr, estimatorParamMaps=grid, evaluator=ev, trainRatio=0.8, seed=SEED).fit(train)
    rows = []
    for name, metrics, best in [("cross_validation", cv.avgMetrics, cv.bestModel), ("holdout", tv.validationMetrics, tv.bestModel)]:
        top = max(range(len(metrics)), key=lambda i: metrics[i])
        test_auc = ev.evaluate(best.transform(test))
        for i, (pm, m) in enumerate(zip(grid, metrics)):
            rows.append((name, float(pm[lr.regParam]), float(pm[lr.elasticNetParam]), float(m), i == top, float(test_auc)))
    return spark.createDataFrame(rows, "method string, reg_param double, elastic_net double, metric double, chosen boolean, "
                                       "test_metric double")


def _ratings_split(spark, data_dir):
    cur = current_ratings(Tables(spark, data_dir).movie_ratings)
    test = F.pmod(F.col("user_id") + F.col("movie_id"), F.lit(5)) == 0
    return cur.where(~test), cur.where(test)


def _als(train: DataFrame) -> tuple[ALSModel, DataFrame, DataFrame]:
    """A low-rank model of the ratings, whose users and movies are numbered: the library takes no ids beyond 32 bits.
    Returned with the tables (user_id, user) and (movie_id, movie) of those numbers."""
    users, movies = (stored(number_rows(train.select(key).distinct(), [key], number).select(key, F.col(number).cast("int")), f"rated-{number}s")
                     for key, number in (("user_id", "user"), ("movie_id", "movie")))
    model = ALS(rank=10, maxIter=10, regParam=0.1, userCol="user", itemCol="movie", ratingCol="rating",
                coldStartStrategy="drop", seed=SEED).fit(train.join(users, "user_id").join(movies, "movie_id"))
    return model, users, movies


def _predicted(train: DataFrame, test: DataFrame) -> DataFrame:
    model, users, movies = _als(train)
    return model.transform(test.join(users, "user_id").join(movies, "movie_id"))


def rating_factorization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low-rank model of current ratings fitted on the training pairs; predictions for held-out pairs
    whose user and movie occur in training."""
    return _predicted(*_ratings_split(spark, data_dir)).select(
        F.col("user_id").cast("bigint"), F.col("movie_id").cast("bigint"), "rating", F.col("prediction").cast("float").alias("prediction"))


def rating_factorization_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out RMSE of the model next to that of predicting the training mean."""
    train, test = _ratings_split(spark, data_dir)
    p = _predicted(train, test)
    mean = train.agg(F.avg("rating")).first()[0]
    r = p.agg(F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("rating"), 2))).alias("rmse"),
              F.sqrt(F.avg(F.pow(F.lit(mean) - F.col("rating"), 2))).alias("baseline_rmse"))
    return r


def _factors(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(id, x) of all users and of all movies under a model fitted on all current ratings."""
    model, users, movies = _als(current_ratings(Tables(spark, data_dir).movie_ratings))
    return (model.userFactors.join(users, F.col("id") == F.col("user")).select(F.col("user_id").alias("id"), F.col("features").alias("x")),
            model.itemFactors.join(movies, F.col("id") == F.col("movie")).select(F.col("movie_id").alias("id"), F.col("features").alias("x")))


def movie_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten movies per user from a model fitted on all current ratings: (user_id, rank, movie_id, score)."""
    users, movies = _factors(spark, data_dir)
    return _recommended(users, movies, "user_id", "movie_id")


def movie_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten users per movie from the same model: (movie_id, rank, user_id, score)."""
    users, movies = _factors(spark, data_dir)
    return _recommended(movies, users, "movie_id", "user_id")


def _recommended(rows: DataFrame, items: DataFrame, row: str, item: str) -> DataFrame:
    return largest_products(rows, items).select(F.col("id").alias(row), "rank", F.col("item").alias(item), F.col("product").cast("float").alias("score"))


def _word_table(pages: DataFrame) -> DataFrame:
    """(word, x): vectors learnt from the pages' tokens, read as a table from the saved model."""
    model = Word2Vec(vectorSize=WORD_SLOTS, minCount=1, numPartitions=pages.sparkSession.sparkContext.defaultParallelism, seed=SEED,
                     inputCol="tokens", outputCol="v", maxIter=1).fit(pages)
    path = scratch_path(pages.sparkSession, "word-vectors")
    model.save(path)
    return pages.sparkSession.read.parquet(f"{path}/data").select("word", F.col("vector").cast("array<double>").alias("x"))


def word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word vectors learnt from page texts; each page's mean word vector, zero for a page without words."""
    t = _page_token_table(spark, data_dir)
    counts = t.select("page_id", F.explode("tokens").alias("word")).groupBy("page_id", "word").count()
    means = (counts.join(_word_table(t), "word").groupBy("page_id")
             .agg(F.array(*[F.sum(F.col("x")[i] * F.col("count")) / F.sum("count") for i in range(WORD_SLOTS)]).alias("vector")))
    return t.select("page_id").join(means, "page_id", "left").select(
        "page_id", F.coalesce("vector", F.array_repeat(F.lit(0.0), WORD_SLOTS)).alias("vector"))


def word_neighbours(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` nearest other words (cosine) of every word under the same model: (word, rank, neighbour,
    similarity).  Words are compared block by block, so no task holds all of them."""
    words = _word_table(_page_token_table(spark, data_dir))
    norm = F.sqrt(F.aggregate("x", F.lit(0.0), lambda total, v: total + v * v))
    unit = F.when(norm > 0, F.transform("x", lambda v: v / norm)).otherwise(F.col("x"))
    table = stored(number_rows(words.select("word", unit.alias("x")), ["word"], "id"), "words")
    near = largest_products(table, table, k + 1).where("id <> item")
    place = F.row_number().over(Window.partitionBy("id").orderBy("rank"))
    names = table.select("id", "word")
    return (near.withColumn("rank", place).where(F.col("rank") <= k).join(names, "id")
            .join(names.select(F.col("id").alias("item"), F.col("word").alias("neighbour")), "item")
            .select("word", "rank", "neighbour", F.col("product").alias("similarity")))


def classifier_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit tokenise -> hashed term counts -> logistic regression on documents labelled toxic, save the
    fitted pipeline, load it back and score every document with both."""
    t = Tables(spark, data_dir)
    d = t.labels.join(t.documents.select("doc_id", "text"), "doc_id").where(F.col("toxic").isNotNull()).select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("double").alias("label"))
    pipe = Pipeline(stages=[Tokenizer(inputCol="text", outputCol="words"),
                            HashingTF(inputCol="words", outputCol="features", numFeatures=1 << 12),
                            LogisticRegression(maxIter=10, regParam=0.001)])
    fitted = pipe.fit(d)
    path = scratch_path(spark, "text-classifier")
    fitted.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    a = fitted.transform(d).select("doc_id", F.col("prediction").alias("prediction_fitted"), vector_to_array("probability").alias("pf"))
    b = loaded.transform(d).select("doc_id", F.col("prediction").alias("prediction_loaded"), vector_to_array("probability").alias("pl"))
    return a.join(b, "doc_id").select("doc_id", "prediction_fitted", "prediction_loaded")

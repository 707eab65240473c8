"""Model-fitting jobs: hand-written learners with fixed rules, library estimators with their
summaries, frequent patterns, recommendations and text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.ml.regression import IsotonicRegression, LinearRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import text as tx
from quarry.operators import learners
from quarry.plans.features import DIM, embedding_rows
from quarry.sources.tables import Tables


def _start_centres(points: DataFrame, k: int = 10) -> dict[int, list[float]]:
    first = points.orderBy("vec_id").limit(k).select("vec_id", "x").collect()
    return {i: list(r["x"]) for i, r in enumerate(sorted(first, key=lambda r: r["vec_id"]))}


def lloyd_model(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict[int, list[float]]]:
    pts = embedding_rows(spark, data_dir).select("vec_id", "label", "x")
    centres = learners.lloyd_kmeans(pts, "x", _start_centres(pts), 10)
    return pts, centres


def kmeans_lloyd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten Lloyd rounds from the embeddings of the 10 smallest ids, then each point's nearest centre."""
    pts, centres = lloyd_model(spark, data_dir)
    return learners.assign_clusters(pts, "x", centres, ["vec_id"])


def kmeans_lloyd_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final centres of ``kmeans_lloyd`` with their numbers."""
    _, centres = lloyd_model(spark, data_dir)
    return spark.createDataFrame(sorted(centres.items()), "centre int, vector array<double>")


def cluster_label_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of Lloyd clusters (each mapped to its majority label) against the labels."""
    pts, centres = lloyd_model(spark, data_dir)
    a = learners.assign_clusters(pts.where(F.col("label").isNotNull()), "x", centres, ["label"])
    per = a.groupBy("cluster", "label").agg(F.count(F.lit(1)).alias("n"))
    major = per.groupBy("cluster").agg(F.max_by("label", F.struct(F.col("n"), -F.col("label"))).alias("prediction"))
    conf = a.join(major, "cluster").groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("rows"))
    tot = conf.agg(F.sum("rows").alias("t"), F.sum(F.when(F.col("label") == F.col("prediction"), F.col("rows"))).alias("c")).first()
    acc = float(tot["c"] or 0) / tot["t"] if tot["t"] else None
    return conf.select(F.col("label").cast("int"), F.col("prediction").cast("int"), "rows", F.lit(acc).alias("accuracy"))


def cluster_label_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-label precision, recall and F1 of the cluster-majority prediction, plus weighted means."""
    c = cluster_label_confusion(spark, data_dir)
    tp = c.where(F.col("label") == F.col("prediction")).select("label", F.col("rows").alias("tp"))
    actual = c.groupBy("label").agg(F.sum("rows").alias("a"))
    pred = c.groupBy(F.col("prediction").alias("label")).agg(F.sum("rows").alias("p"))
    m = actual.join(pred, "label", "left").join(tp, "label", "left").fillna(0)
    prec = F.when(F.col("p") > 0, F.col("tp") / F.col("p")).otherwise(0.0)
    rec = F.col("tp") / F.col("a")
    f1 = F.when(prec + rec > 0, 2 * prec * rec / (prec + rec)).otherwise(0.0)
    per = m.select(F.col("label").cast("string").alias("label"), prec.alias("precision"), rec.alias("recall"), f1.alias("f1"), "a")
    w = per.agg(F.lit("weighted").alias("label"), *[(F.sum(F.col(k) * F.col("a")) / F.sum("a")).alias(k) for k in ["precision", "recall", "f1"]])
    return per.drop("a").unionByName(w)


def linear_gd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten batch gradient steps (rate 0.01, from zero) fitting slot 1 against slot 0."""
    e = embedding_rows(spark, data_dir, None).where(F.size("embedding") >= 2)
    pts = e.select(F.col("x")[0].alias("px"), F.col("x")[1].alias("py"))
    t0, t1 = learners.line_gd(pts, "px", "py", 0.01, 10)
    return spark.createDataFrame([(float(t0), float(t1))], "theta0 double, theta1 double")


def logistic_gd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten full-batch logistic steps with labels +1 (label < 5) and -1, no intercept, from zero."""
    e = embedding_rows(spark, data_dir).where(F.col("label").isNotNull())
    pts = e.select("x", F.when(F.col("label") < 5, 1.0).otherwise(-1.0).alias("y"))
    w = learners.logistic_gd(pts, "x", "y", DIM, 10)
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(w)], "slot int, weight double")


def streaming_kmeans(spark: SparkSession, data_dir: str, batch_rows: int = 100) -> DataFrame:
    """Ten centres updated batch by batch (100 embeddings per batch in id order, no forgetting)."""
    pts = embedding_rows(spark, data_dir).select("vec_id", "x")
    start = np.array([[*v, 0.0] for _, v in sorted(_start_centres(pts).items())], float).reshape(-1, DIM + 1)
    numbers = np.arange(len(start))

    def learn(model: np.ndarray, batch: dict[str, np.ndarray]) -> tuple[np.ndarray, list[float]]:
        model = model.reshape(-1, DIM + 1).copy()
        nearest = learners.assign(batch["x"], numbers, model[:, :DIM])
        for c in np.unique(nearest):
            own, n = batch["x"][nearest == c], model[c, DIM]
            model[c] = [*(model[c, :DIM] * n + own.sum(axis=0)) / (n + len(own)), n + len(own)]
        return model.ravel(), []

    model, _ = learners.learn_in_batches(pts, ["vec_id"], batch_rows, start.ravel(), learn)
    return spark.createDataFrame([(c, row[:DIM].tolist(), float(row[DIM])) for c, row in enumerate(model.reshape(-1, DIM + 1))],
                                 "centre int, vector array<double>, weight double")


def text_quality_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes (smoothing 1) over lower-cased whitespace word counts predicting quality;
    documents with doc_id mod 5 = 0 are scored, the rest train."""
    t = Tables(spark, data_dir)
    d = t.labels.join(t.documents.select("doc_id", "text"), "doc_id").where(F.col("quality").isNotNull() & F.col("text").isNotNull())
    words = d.select("doc_id", "quality", F.explode(tx.whitespace_tokens("text", lower=True)).alias("w"))
    train_docs = d.where(F.pmod("doc_id", F.lit(5)) != 0)
    train = words.where(F.pmod("doc_id", F.lit(5)) != 0)
    n = train_docs.count()
    prior = {r["quality"]: r["c"] for r in train_docs.groupBy("quality").agg(F.count(F.lit(1)).alias("c")).collect()}
    cw = train.groupBy("w").agg(F.count_if(F.col("quality") == 0).alias("c0"), F.count_if(F.col("quality") == 1).alias("c1"))
    tot = cw.agg(F.sum("c0").alias("t0"), F.sum("c1").alias("t1"), F.count(F.lit(1)).alias("v")).first()
    v = tot["v"] or 0
    logp = cw.select("w", F.log((F.col("c0") + 1) / F.lit((tot["t0"] or 0) + v)).alias("l0"),
                     F.log((F.col("c1") + 1) / F.lit((tot["t1"] or 0) + v)).alias("l1"))
    test_docs = d.where(F.pmod("doc_id", F.lit(5)) == 0).select("doc_id", "quality")
    tw = words.where(F.pmod("doc_id", F.lit(5)) == 0).groupBy("doc_id", "w").agg(F.count(F.lit(1)).alias("k"))
    sc = tw.join(logp, "w").groupBy("doc_id").agg(F.sum(F.col("k") * F.col("l0")).alias("s0"), F.sum(F.col("k") * F.col("l1")).alias("s1"))
    lp0 = float(np.log((prior.get(0, 0) + 1) / (n + 2)))
    lp1 = float(np.log((prior.get(1, 0) + 1) / (n + 2)))
    r = test_docs.join(sc, "doc_id", "left").select(
        "doc_id", "quality", (F.lit(lp0) + F.coalesce("s0", F.lit(0.0))).alias("score_0"),
        (F.lit(lp1) + F.coalesce("s1", F.lit(0.0))).alias("score_1"))
    return r.select("doc_id", "quality", F.when(F.col("score_1") > F.col("score_0"), 1).otherwise(0).alias("prediction"),
                    "score_0", "score_1")


TEXT_QUALITY_NAIVE_BAYES_SQL = """
WITH d AS (SELECT doc_id, quality, text FROM labels JOIN documents USING (doc_id) WHERE quality IS NOT NULL AND text IS NOT NULL),
w AS (SELECT doc_id, quality, unnest(list_filter(regexp_split_to_array(lower(text), '[ \\t\\n\\v\\f\\r]+'), lambda x: x <> '')) AS w FROM d),
tr AS (SELECT * FROM w WHERE doc_id % 5 <> 0),
cw AS (SELECT w, count_if(quality = 0) AS c0, count_if(quality = 1) AS c1 FROM tr GROUP BY w),
tot AS (SELECT sum(c0) AS t0, sum(c1) AS t1, count(*) AS v FROM cw),
lp AS (SELECT w, ln((c0 + 1) / (t0 + v)) AS l0, ln((c1 + 1) / (t1 + v)) AS l1 FROM cw, tot),
pr AS (SELECT ln((count_if(quality = 0) + 1) / (count(*) + 2)) AS p0, ln((count_if(quality = 1) + 1) / (count(*) + 2)) AS p1
       FROM d WHERE doc_id % 5 <> 0),
sc AS (SELECT doc_id, sum(l0) AS s0, sum(l1) AS s1 FROM w JOIN lp USING (w) WHERE doc_id % 5 = 0 GROUP BY doc_id),
r AS (SELECT doc_id, quality, p0 + coalesce(s0, 0) AS score_0, p1 + coalesce(s1, 0) AS score_1
      FROM d LEFT JOIN sc USING (doc_id), pr WHERE doc_id % 5 = 0)
SELECT doc_id, quality, CASE WHEN score_1 > score_0 THEN 1 ELSE 0 END AS prediction, score_0, score_1 FROM r
"""


def price_linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinary least squares of extended price on quantity and discount, with RMSE and R^2."""
    cols = ["l_quantity", "l_discount"]
    li = Tables(spark, data_dir).lineitem.na.drop(subset=["l_extendedprice"] + cols)
    v = VectorAssembler(inputCols=cols, outputCol="f").transform(li)
    m = LinearRegression(featuresCol="f", labelCol="l_extendedprice", regParam=0.0, elasticNetParam=0.0,
                         solver="normal", standardization=False).fit(v)
    s = m.summary
    return spark.createDataFrame([(float(m.intercept), float(m.coefficients[0]), float(m.coefficients[1]),
                                   float(s.rootMeanSquaredError), float(s.r2))],
                                 "intercept double, b_quantity double, b_discount double, rmse double, r2 double")


def price_isotonic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-decreasing least-squares fit of extended price against quantity, at each distinct quantity."""
    li = Tables(spark, data_dir).lineitem.na.drop(subset=["l_quantity", "l_extendedprice"])
    # Rows of one quantity get one fitted value, so their mean and number say all the fit needs.
    q = li.groupBy("l_quantity").agg(F.avg("l_extendedprice").alias("price"), F.count(F.lit(1)).cast("double").alias("rows"))
    m = IsotonicRegression(isotonic=True, featuresCol="l_quantity", labelCol="price", weightCol="rows").fit(q)
    return m.transform(q).select(F.col("l_quantity").alias("quantity"), F.col("prediction").alias("fitted"))


def _baskets(spark, data_dir) -> DataFrame:
    t = Tables(spark, data_dir)
    j = t.lineitem.select("l_orderkey", "l_partkey").join(t.part.select("p_partkey", "p_brand"),
                                                          F.col("l_partkey") == F.col("p_partkey"))
    return j.where(F.col("p_brand").isNotNull()).groupBy("l_orderkey").agg(F.array_sort(F.collect_set("p_brand")).alias("items"))


def _fpgrowth(spark, data_dir, min_conf=0.3):
    b = _baskets(spark, data_dir)
    # Conditional trees are built in as many partitions as the cluster has cores.
    fp = FPGrowth(itemsCol="items", minSupport=0.01, minConfidence=min_conf,
                  numPartitions=spark.sparkContext.defaultParallelism)
    return b, fp.fit(b)


def frequent_brand_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand sets contained in at least 1 % of order baskets, with their counts."""
    _, m = _fpgrowth(spark, data_dir)
    return m.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint"))


def brand_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules antecedent => consequent with confidence at least 0.3, with lift and support."""
    _, m = _fpgrowth(spark, data_dir, 0.3)
    return m.associationRules.select(F.array_sort("antecedent").alias("antecedent"), F.col("consequent")[0].alias("consequent"),
                                     "confidence", "lift", "support")


def brand_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per basket, the consequents of rules whose antecedent it contains and which it lacks."""
    b, m = _fpgrowth(spark, data_dir, 0.3)
    return m.transform(b).select("l_orderkey", "items", "prediction")


def event_sequence_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-type sequences contained in at least half of the users' daily event histories."""
    return frequent_event_sequences(Tables(spark, data_dir).events)


def frequent_event_sequences(events: DataFrame, support: float = 0.5, longest: int = 5) -> DataFrame:
    """(pattern, freq): sequences of up to ``longest`` event types that occur in this order, not necessarily side by
    side, in at least the share ``support`` of the users' days.  Events without a type are skipped."""
    e = events.where(F.col("event_type").isNotNull())
    seq = e.groupBy("user_id", F.to_date("ts").alias("day")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("event_id", "event_type"))), lambda s: F.array(s["event_type"])).alias("sequence"))
    ps = PrefixSpan(minSupport=support, maxPatternLength=longest, sequenceCol="sequence")
    return ps.findFrequentSequentialPatterns(seq).select(F.flatten("sequence").alias("pattern"), F.col("freq").cast("bigint"))

"""Statistical tests and evaluation metrics over the shop tables: independence and goodness of fit,
correlations, threshold curves, ranking and multi-label scores, cluster quality, rating means."""

from __future__ import annotations

from itertools import combinations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.vectors import const_array, dot
from quarry.operators import stats
from quarry.sources.tables import Tables


def status_zip_independence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of independence between view status and zip code."""
    v = Tables(spark, data_dir).page_views.select("view_id", "status", "zip").distinct().where(F.col("zip").isNotNull())
    cells = v.groupBy("status", "zip").agg(F.count(F.lit(1)).alias("n")).withColumn("g", F.lit(0))
    return stats.chi_square_independence(cells, "g", "status", "zip", "n").select("statistic", "dof", "p_value")


def lineitem_chi_square_selection(spark: SparkSession, data_dir: str, keep: int = 2) -> DataFrame:
    """Chi-square independence of line status, tax, discount and quantity (as categories) against the
    return flag; the ``keep`` most dependent features are selected."""
    feats = ["l_linestatus", "l_tax", "l_discount", "l_quantity"]
    li = Tables(spark, data_dir).lineitem.na.drop(subset=["l_returnflag"] + feats)
    stacked = li.select("l_returnflag", F.explode(F.array(*[F.struct(F.lit(f).alias("feature"),
                                                                      F.col(f).cast("string").alias("value"))
                                                            for f in feats])).alias("s"))
    cells = stacked.groupBy("s.feature", "s.value", "l_returnflag").agg(F.count(F.lit(1)).alias("n"))
    res = stats.chi_square_independence(cells, "feature", "value", "l_returnflag", "n")
    w = Window.orderBy(F.col("p_value").asc(), F.col("statistic").desc(), F.col("feature").asc())
    return res.withColumn("selected", F.row_number().over(w) <= keep).select("feature", "statistic", "dof", "p_value", "selected")


def lineitem_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson and Spearman (average ranks for ties) correlations of quantity, price, discount and tax."""
    cols = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]
    li = Tables(spark, data_dir).lineitem.na.drop(subset=cols)
    ranked = stats.with_average_ranks(li.select(cols), {c: f"rank_{c}" for c in cols})
    pairs = list(combinations(cols, 2))
    per_pair = F.array(*(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), stats.correlation(a, b).alias("pearson"),
                                  stats.correlation(f"rank_{a}", f"rank_{b}").alias("spearman")) for a, b in pairs))
    return ranked.agg(per_pair.alias("pairs")).select(F.inline("pairs"))


LINEITEM_CORRELATIONS_SQL = """
WITH li AS (SELECT l_quantity AS a, l_extendedprice AS b, l_discount AS c, l_tax AS d FROM lineitem
            WHERE l_quantity IS NOT NULL AND l_extendedprice IS NOT NULL AND l_discount IS NOT NULL AND l_tax IS NOT NULL),
r AS (SELECT a, b, c, d,
        rank() OVER (ORDER BY a) + (count(*) OVER (PARTITION BY a) - 1) / 2.0 AS ra,
        rank() OVER (ORDER BY b) + (count(*) OVER (PARTITION BY b) - 1) / 2.0 AS rb,
        rank() OVER (ORDER BY c) + (count(*) OVER (PARTITION BY c) - 1) / 2.0 AS rc,
        rank() OVER (ORDER BY d) + (count(*) OVER (PARTITION BY d) - 1) / 2.0 AS rd FROM li)
SELECT 'l_quantity' AS col_a, 'l_extendedprice' AS col_b, corr(a, b) AS pearson, corr(ra, rb) AS spearman FROM r
UNION ALL SELECT 'l_quantity', 'l_discount', corr(a, c), corr(ra, rc) FROM r
UNION ALL SELECT 'l_quantity', 'l_tax', corr(a, d), corr(ra, rd) FROM r
UNION ALL SELECT 'l_extendedprice', 'l_discount', corr(b, c), corr(rb, rc) FROM r
UNION ALL SELECT 'l_extendedprice', 'l_tax', corr(b, d), corr(rb, rd) FROM r
UNION ALL SELECT 'l_discount', 'l_tax', corr(c, d), corr(rc, rd) FROM r
"""


def _scored_docs(spark, data_dir) -> DataFrame:
    t = Tables(spark, data_dir)
    j = t.labels.join(t.documents.select("doc_id", "n_chars"), "doc_id")
    return j.where(F.col("n_chars").isNotNull() & F.col("quality").isNotNull()).select(
        F.col("n_chars").cast("double").alias("score"), F.col("quality").cast("double").alias("label"))


def length_quality_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 at every distinct score when document length scores quality."""
    d = _scored_docs(spark, data_dir)
    from quarry.operators.sampling import cumulative_sums
    per = d.groupBy("score").agg(F.count_if(F.col("label") == 1).cast("double").alias("pos"),
                                 F.count_if(F.col("label") != 1).cast("double").alias("neg"))
    p_all = per.agg(F.sum("pos")).first()[0] or 0.0
    cum = (cumulative_sums(per, ["score"], ["pos", "neg"], descending=True)
           .withColumnRenamed("cum_pos", "tp").withColumnRenamed("cum_neg", "fp").withColumn("p_all", F.lit(float(p_all))))
    prec = F.col("tp") / (F.col("tp") + F.col("fp"))
    rec = F.when(F.col("p_all") > 0, F.col("tp") / F.col("p_all"))
    f1 = F.when((prec + rec) == 0, 0.0).otherwise(2 * prec * rec / (prec + rec))
    return cum.select(F.col("score").alias("threshold"), prec.alias("precision"), rec.alias("recall"), f1.alias("f_measure"))


def length_quality_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas under the ROC and precision-recall curves of the same scores."""
    d = _scored_docs(spark, data_dir)
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0)
    return spark.createDataFrame([(ev.evaluate(d, {ev.metricName: "areaUnderROC"}),
                                   ev.evaluate(d, {ev.metricName: "areaUnderPR"}))], "roc_auc double, pr_auc double")


LENGTH_QUALITY_CURVE_SQL = """
WITH d AS (SELECT CAST(n_chars AS DOUBLE) AS score, quality FROM labels JOIN documents USING (doc_id)
           WHERE n_chars IS NOT NULL AND quality IS NOT NULL),
s AS (SELECT DISTINCT score AS t FROM d),
c AS (SELECT t, count_if(score >= t AND quality = 1) AS tp, count_if(score >= t AND quality <> 1) AS fp,
             (SELECT count_if(quality = 1) FROM d) AS p FROM s, d GROUP BY t),
m AS (SELECT t, tp / (tp + fp) AS pr, CASE WHEN p > 0 THEN tp / p END AS rc FROM c)
SELECT t AS threshold, pr AS precision, rc AS recall,
       CASE WHEN pr + rc = 0 THEN 0.0 ELSE 2 * pr * rc / (pr + rc) END AS f_measure FROM m
"""


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Each (user, movie)'s latest rating (highest on equal times), by a mergeable max_by aggregate."""
    return ratings.groupBy("user_id", "movie_id").agg(
        F.max_by("rating", F.struct("rated_at", "rating")).alias("rating"))


def movie_rating_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raters and mean current rating per movie."""
    cur = current_ratings(Tables(spark, data_dir).movie_ratings)
    return cur.groupBy("movie_id").agg(F.count(F.lit(1)).alias("raters"), F.avg(F.col("rating").cast("double")).alias("mean_rating"))


_CURRENT_SQL = """(SELECT user_id, movie_id, arg_max(rating, (rated_at, rating)) AS rating FROM movie_ratings GROUP BY 1, 2)"""

MOVIE_RATING_MEANS_SQL = f"""
SELECT movie_id, count(*) AS raters, avg(CAST(rating AS DOUBLE)) AS mean_rating FROM {_CURRENT_SQL} GROUP BY movie_id
"""


def popularity_ranking_metrics(spark: SparkSession, data_dir: str, ks=(5, 10)) -> DataFrame:
    """Precision@k, NDCG@k and MAP of recommending the most-rated movies to every user, judged against
    the movies each user rates 4.0 or more."""
    from quarry.operators.sampling import number_rows
    cur = current_ratings(Tables(spark, data_dir).movie_ratings)
    pop = cur.groupBy("movie_id").agg(F.count(F.lit(1)).alias("raters"))
    ranked = number_rows(pop.withColumn("neg", -F.col("raters")), ["neg", "movie_id"], "pos1").select(
        "movie_id", (F.col("pos1") - 1).alias("p"))
    rel = cur.where(F.col("rating") >= 4.0).select("user_id", "movie_id").join(ranked, "movie_id")
    w = Window.partitionBy("user_id").orderBy("p")
    rel = rel.withColumn("j", F.row_number().over(w))
    gain = 1.0 / F.log2(F.col("p") + 2)
    aggs = [F.count(F.lit(1)).alias("nrel"), F.sum(F.col("j") / (F.col("p") + 1)).alias("ap_sum")]
    for k in ks:
        aggs += [F.count_if(F.col("p") < k).alias(f"hits{k}"), F.sum(F.when(F.col("p") < k, gain).otherwise(0.0)).alias(f"dcg{k}")]
    per_user = rel.groupBy("user_id").agg(*aggs)
    out = None
    for k in ks:
        m = F.least(F.col("nrel"), F.lit(k))
        idcg = F.aggregate(F.sequence(F.lit(0), m - 1), F.lit(0.0), lambda acc, i: acc + 1.0 / F.log2(i + 2))
        r = per_user.agg(F.avg(F.col(f"hits{k}") / k).alias("precision_at_k"),
                         F.avg(F.col(f"dcg{k}") / idcg).alias("ndcg_at_k"),
                         F.avg(F.col("ap_sum") / F.col("nrel")).alias("mean_average_precision")).select(
            F.lit(k).alias("k"), "*")
        out = r if out is None else out.unionByName(r)
    return out


POPULARITY_RANKING_METRICS_SQL = f"""
WITH cur AS {_CURRENT_SQL},
pop AS (SELECT movie_id, row_number() OVER (ORDER BY count(*) DESC, movie_id) - 1 AS p FROM cur GROUP BY movie_id),
rel AS (SELECT user_id, p, row_number() OVER (PARTITION BY user_id ORDER BY p) AS j FROM cur JOIN pop USING (movie_id)
        WHERE rating >= 4.0),
u AS (SELECT user_id, count(*) AS nrel, sum(j / (p + 1)) AS ap,
             count_if(p < 5) AS h5, sum(CASE WHEN p < 5 THEN 1 / log2(p + 2) ELSE 0 END) AS d5,
             count_if(p < 10) AS h10, sum(CASE WHEN p < 10 THEN 1 / log2(p + 2) ELSE 0 END) AS d10 FROM rel GROUP BY user_id),
i AS (SELECT user_id, nrel, ap, h5, d5, h10, d10,
             (SELECT sum(1 / log2(x + 2)) FROM range(least(nrel, 5)) t(x)) AS i5,
             (SELECT sum(1 / log2(x + 2)) FROM range(least(nrel, 10)) t(x)) AS i10 FROM u)
SELECT 5 AS k, avg(h5 / 5) AS precision_at_k, avg(d5 / i5) AS ndcg_at_k, avg(ap / nrel) AS mean_average_precision FROM i
UNION ALL SELECT 10, avg(h10 / 10), avg(d10 / i10), avg(ap / nrel) FROM i
"""


def label_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared-Euclidean silhouette and within-cluster cost of embeddings grouped by label.

    Per-cluster statistics (size, vector sum, sum of squared norms) let each point's mean distance to
    every cluster be computed without pairing points: mean d(x, C) = |x|^2 + S2(C)/|C| - 2 x.S(C)/|C|.
    """
    from quarry.plans.features import embedding_rows
    e = embedding_rows(spark, data_dir).where(F.col("label").isNotNull()).select("label", "x")
    e = e.withColumn("sq", F.aggregate("x", F.lit(0.0), lambda a, v: a + v * v))
    parts = e.select("label", "sq", F.posexplode("x").alias("i", "v"))
    per = parts.groupBy("label", "i").agg(F.sum("v").alias("s")).groupBy("label").agg(
        F.sort_array(F.collect_list(F.struct("i", "s"))).alias("sv"))
    size = e.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.sum("sq").alias("s2"))
    clusters = {r.label: (r.n, r.s2) for r in size.collect()}
    sums = {r.label: [p.s for p in r.sv] for r in per.collect()}
    labels = sorted(clusters)
    mean_d = {c: (F.col("sq") + clusters[c][1] / clusters[c][0]
                  - 2 * dot(F.col("x"), const_array(sums[c])) / clusters[c][0]) for c in labels}
    own_n = F.element_at(F.create_map(*[x for c in labels for x in (F.lit(c), F.lit(clusters[c][0]))]), F.col("label"))
    own = F.coalesce(*[F.when(F.col("label") == c, mean_d[c]) for c in labels])
    a = own * own_n / (own_n - 1)
    others = [F.when(F.col("label") != c, mean_d[c]) for c in labels]
    b = F.least(*others) if len(others) > 1 else F.lit(None)
    s = F.when(own_n <= 1, 0.0).otherwise((b - a) / F.greatest(a, b))
    cost_terms = F.coalesce(*[F.when(F.col("label") == c, F.col("sq") - 2 * dot(F.col("x"), const_array(sums[c])) / clusters[c][0]
                                      + sum(v * v for v in sums[c]) / clusters[c][0] ** 2) for c in labels])
    return e.agg(F.avg(s).alias("silhouette"), F.sum(cost_terms).alias("cost"))


LABEL_SILHOUETTE_SQL = """
WITH x AS (SELECT vec_id, label, CAST(unnest(embedding) AS DOUBLE) AS v, generate_subscripts(embedding, 1) AS i
           FROM embeddings WHERE embedding IS NOT NULL AND len(embedding) = 64 AND label IS NOT NULL),
pairs AS (SELECT a.vec_id AS p, b.vec_id AS q, any_value(b.label) AS ql, sum((a.v - b.v) * (a.v - b.v)) AS d
          FROM x a JOIN x b ON a.i = b.i AND a.vec_id <> b.vec_id GROUP BY a.vec_id, b.vec_id),
pl AS (SELECT DISTINCT vec_id, label FROM x),
md AS (SELECT p, ql, avg(d) AS m FROM pairs GROUP BY p, ql),
cs AS (SELECT label, count(*) AS n FROM pl GROUP BY label),
s AS (SELECT pl.vec_id, cs.n,
             (SELECT m FROM md WHERE md.p = pl.vec_id AND md.ql = pl.label) AS a,
             (SELECT min(m) FROM md WHERE md.p = pl.vec_id AND md.ql <> pl.label) AS b
      FROM pl JOIN cs USING (label)),
cen AS (SELECT label, i, avg(v) AS c FROM x GROUP BY label, i)
SELECT avg(CASE WHEN n <= 1 THEN 0.0 ELSE (b - a) / greatest(a, b) END) AS silhouette,
       (SELECT sum((x.v - cen.c) * (x.v - cen.c)) FROM x JOIN cen ON x.label = cen.label AND x.i = cen.i) AS cost
FROM s
"""


def basket_multilabel_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-label scores of predicting each order's brands by the customer's previous order's brands."""
    t = Tables(spark, data_dir)
    brands = (t.lineitem.select("l_orderkey", "l_partkey").join(t.part.select("p_partkey", "p_brand"),
                                                                F.col("l_partkey") == F.col("p_partkey"))
              .where(F.col("p_brand").isNotNull()).groupBy("l_orderkey").agg(F.collect_set("p_brand").alias("actual")))
    o = t.orders.select("o_orderkey", "o_custkey", "o_orderdate").join(brands, F.col("o_orderkey") == F.col("l_orderkey"), "left")
    o = o.withColumn("actual", F.coalesce("actual", F.array().cast("array<string>")))
    # The previous order of the same customer in (date, key) order, undated orders last: a strict
    # as-of self-join over 30-day blocks, so a customer with very many orders spans many tasks.
    o = o.withColumn("__when", F.coalesce("o_orderdate", F.lit("9999-12-31 00:00:00").cast("timestamp")))
    from quarry.operators.relational import asof_join_split
    from quarry.session import cut_lineage
    # Both sides of the self-join read one materialised copy instead of recomputing the brand sets.
    o = cut_lineage(o.select("o_orderkey", "o_custkey", "__when", "actual"))
    o = asof_join_split(o.select("o_orderkey", "o_custkey", "__when", "actual"), o.select("o_orderkey", "o_custkey", "__when", "actual"),
                        ["o_custkey"], "__when", "__when", {"actual": "predicted", "o_orderkey": "prev_key"}, "o_orderkey", "o_orderkey",
                        block_micros=30 * 86_400_000_000, strict=True)
    o = o.withColumn("has_prev", F.col("prev_key").isNotNull())
    rows = o.where(F.col("has_prev") & (F.size("actual") > 0) & F.col("o_custkey").isNotNull())
    n_labels = rows.select(F.explode("actual").alias("b")).agg(F.count_distinct("b")).first()[0]
    inter = F.size(F.array_intersect("predicted", "actual"))
    xor = F.size(F.array_union("predicted", "actual")) - inter
    agg = rows.agg(F.count(F.lit(1)).alias("orders"),
                   F.count_if((inter == F.size("actual")) & (inter == F.size("predicted"))).alias("__eq"),
                   F.sum(xor).alias("__xor"), F.sum(inter).alias("__tp"), F.sum(F.size("predicted")).alias("__p"),
                   F.sum(F.size("actual")).alias("__a"))
    j = agg.withColumn("L", F.lit(n_labels))
    return j.select("orders", (F.col("__eq") / F.col("orders")).alias("subset_accuracy"),
                    (F.col("__xor") / (F.col("orders") * F.col("L"))).alias("hamming_loss"),
                    (F.col("__tp") / F.col("__p")).alias("micro_precision"), (F.col("__tp") / F.col("__a")).alias("micro_recall"),
                    (2 * F.col("__tp") / (F.col("__p") + F.col("__a"))).alias("micro_f1"))


BASKET_MULTILABEL_METRICS_SQL = """
WITH b AS (SELECT l_orderkey, list_distinct(list(p_brand)) AS actual FROM lineitem JOIN part ON l_partkey = p_partkey
           WHERE p_brand IS NOT NULL GROUP BY l_orderkey),
o AS (SELECT o_orderkey, o_custkey, o_orderdate, coalesce(actual, []) AS actual FROM orders LEFT JOIN b ON o_orderkey = l_orderkey),
l AS (SELECT *, lag(actual) OVER (PARTITION BY o_custkey ORDER BY o_orderdate, o_orderkey) AS predicted,
             lag(o_orderkey) OVER (PARTITION BY o_custkey ORDER BY o_orderdate, o_orderkey) AS prev FROM o),
r AS (SELECT actual, predicted, len(list_intersect(predicted, actual)) AS i FROM l
      WHERE prev IS NOT NULL AND len(actual) > 0 AND o_custkey IS NOT NULL),
lab AS (SELECT count(DISTINCT x) AS L FROM (SELECT unnest(actual) AS x FROM r))
SELECT count(*) AS orders, count_if(i = len(actual) AND i = len(predicted)) / count(*) AS subset_accuracy,
       sum(len(predicted) + len(actual) - 2 * i) / (count(*) * any_value(L)) AS hamming_loss,
       sum(i) / sum(len(predicted)) AS micro_precision, sum(i) / sum(len(actual)) AS micro_recall,
       2 * sum(i) / (sum(len(predicted)) + sum(len(actual))) AS micro_f1
FROM r, lab
"""

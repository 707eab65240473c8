"""Feature-engineering jobs: vector transforms of embeddings, scaling, projections, categorical
encodings of shop tables, text features of crawled pages, and similarity search."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import (DCT, CountVectorizer, ElementwiseProduct, FeatureHasher, Imputer, Interaction,
                                IndexToString, NGram, Normalizer,
                                OneHotEncoder, PolynomialExpansion, RFormula, StandardScaler, StopWordsRemover,
                                StringIndexer, VectorAssembler, VectorIndexer, VectorSlicer, HashingTF)
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import text as tx
from quarry.functions.vectors import array_to_vector, const_array, dot, vector_to_array
from quarry.operators import matrix
from quarry.operators.similarity import close_sets
from quarry.sources.tables import Tables, spread

DIM = 64


def embedding_rows(spark: SparkSession, data_dir: str, dim: int | None = DIM) -> DataFrame:
    """Embeddings with a non-null vector (of exactly ``dim`` slots when given), widened to double."""
    e = Tables(spark, data_dir).embeddings.where(F.col("embedding").isNotNull())
    if dim is not None:
        e = e.where(F.size("embedding") == dim)
    return e.withColumn("x", F.col("embedding").cast("array<double>"))


def embedding_dct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orthonormal DCT-II of each 64-slot embedding."""
    e = embedding_rows(spark, data_dir).withColumn("v", array_to_vector("x"))
    out = DCT(inverse=False, inputCol="v", outputCol="d").transform(e)
    return out.select("vec_id", vector_to_array("d").alias("dct"))


EMBEDDING_DCT_SQL = """
WITH x AS (SELECT vec_id, unnest(embedding) AS v, generate_subscripts(embedding, 1) - 1 AS n
           FROM embeddings WHERE embedding IS NOT NULL AND len(embedding) = 64),
k AS (SELECT vec_id, r.k, (CASE WHEN r.k = 0 THEN sqrt(1 / 64) ELSE sqrt(2 / 64) END) *
             sum(CAST(v AS DOUBLE) * cos(pi() / 64 * (n + 0.5) * r.k)) AS c
      FROM x, range(64) r(k) GROUP BY vec_id, r.k)
SELECT vec_id, list(c ORDER BY k) AS dct FROM k GROUP BY vec_id
"""


def embedding_slot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slots 0 and 1 sliced, weighted by (2, 0.5), expanded to degree-3 monomials, and crossed."""
    e = embedding_rows(spark, data_dir, None).where(F.size("embedding") >= 2).withColumn("v", array_to_vector("x"))
    s = VectorSlicer(inputCol="v", outputCol="sliced", indices=[0, 1]).transform(e)
    s = ElementwiseProduct(scalingVec=[2.0, 0.5], inputCol="sliced", outputCol="weighted").transform(s)
    s = PolynomialExpansion(degree=3, inputCol="sliced", outputCol="poly").transform(s)
    s = s.withColumn("x0", F.col("x")[0]).withColumn("x1", F.col("x")[1])
    s = Interaction(inputCols=["x0", "x1"], outputCol="crossv").transform(s)
    return s.select("vec_id", vector_to_array("sliced").alias("sliced"), vector_to_array("weighted").alias("weighted"),
                    vector_to_array("poly").alias("poly"), vector_to_array("crossv")[0].alias("cross"))


EMBEDDING_SLOT_PRODUCTS_SQL = """
WITH e AS (SELECT vec_id, CAST(embedding[1] AS DOUBLE) AS x, CAST(embedding[2] AS DOUBLE) AS y
           FROM embeddings WHERE embedding IS NOT NULL AND len(embedding) >= 2)
SELECT vec_id, [x, y] AS sliced, [2.0 * x, 0.5 * y] AS weighted,
       [x, x * x, x * x * x, y, x * y, x * x * y, y * y, x * y * y, y * y * y] AS poly, x * y AS "cross"
FROM e
"""


def embedding_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each slot divided by its sample standard deviation (no centring), and each vector at unit length."""
    e = embedding_rows(spark, data_dir).withColumn("v", array_to_vector("x"))
    s = StandardScaler(withMean=False, withStd=True, inputCol="v", outputCol="scaled").fit(e).transform(e)
    s = Normalizer(p=2.0, inputCol="v", outputCol="unit").transform(s)
    return s.select("vec_id", vector_to_array("scaled").alias("scaled"), vector_to_array("unit").alias("unit"))


EMBEDDING_SCALING_SQL = """
WITH x AS (SELECT vec_id, CAST(unnest(embedding) AS DOUBLE) AS v, generate_subscripts(embedding, 1) AS i
           FROM embeddings WHERE embedding IS NOT NULL AND len(embedding) = 64),
s AS (SELECT i, stddev_samp(v) AS sd FROM x GROUP BY i),
nrm AS (SELECT vec_id, sqrt(sum(v * v)) AS n FROM x GROUP BY vec_id)
SELECT x.vec_id, list(CASE WHEN sd = 0 OR sd IS NULL THEN 0.0 ELSE v / sd END ORDER BY x.i) AS scaled,
       list(CASE WHEN n = 0 THEN 0.0 ELSE v / n END ORDER BY x.i) AS unit
FROM x JOIN s ON x.i = s.i JOIN nrm ON x.vec_id = nrm.vec_id GROUP BY x.vec_id
"""


def embedding_slot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per slot: mean, sample variance, non-zero count, min and max (NaN wins where present)."""
    e = embedding_rows(spark, data_dir).select(F.posexplode("x").alias("slot", "v"))
    has_nan = F.count_if(F.isnan("v")) > 0

    def nanw(c):
        return F.when(has_nan, F.lit(float("nan"))).otherwise(c)

    return e.groupBy(F.col("slot").cast("int").alias("slot")).agg(
        nanw(F.avg("v")).alias("mean"), nanw(F.var_samp("v")).alias("variance"),
        F.count_if(F.col("v") != 0).alias("non_zeros"), nanw(F.min("v")).alias("min"), nanw(F.max("v")).alias("max"))


EMBEDDING_SLOT_SUMMARY_SQL = """
WITH x AS (SELECT CAST(unnest(embedding) AS DOUBLE) AS v, generate_subscripts(embedding, 1) - 1 AS slot
           FROM embeddings WHERE embedding IS NOT NULL AND len(embedding) = 64)
SELECT CAST(slot AS INTEGER) AS slot, avg(v) AS mean, var_samp(v) AS variance, count_if(v <> 0) AS non_zeros,
       min(v) AS min, max(v) AS max FROM x GROUP BY slot
"""


def embedding_pca(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Projection of each uncentred embedding onto the top-``k`` principal components of the sample
    covariance, each component signed so its largest-magnitude entry is positive."""
    e = embedding_rows(spark, data_dir)
    comps = pca_components(e, "x", DIM, k)
    return e.select("vec_id", F.array(*[dot(F.col("x"), const_array(comps[:, j])) for j in range(k)]).alias("projection"))


def pca_components(df: DataFrame, col: str, dim: int, k: int) -> np.ndarray:
    """Top-``k`` eigenvectors (as columns) of the sample covariance matrix, sign-fixed."""
    n, s, g = matrix.moments(df, col, dim)
    mean = s / n
    cov = (g - n * np.outer(mean, mean)) / (n - 1)
    w, v = np.linalg.eigh(cov)
    order = np.argsort(w)[::-1][:k]
    return matrix.sign_fixed(v[:, order])


def embedding_svd(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` largest singular values of the (uncentred) embedding matrix."""
    e = embedding_rows(spark, data_dir)
    s, _ = svd_factors(e, "x", DIM, k)
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(s)], "i int, singular_value double")


def svd_factors(df: DataFrame, col: str, dim: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Singular values and right singular vectors (columns, sign-fixed) from the Gram matrix."""
    _, _, g = matrix.moments(df, col, dim)
    w, v = np.linalg.eigh(g)
    order = np.argsort(w)[::-1][:k]
    return np.sqrt(np.clip(w[order], 0, None)), matrix.sign_fixed(v[:, order])


def embedding_svd_vectors(spark: SparkSession, data_dir: str, k: int = 5) -> tuple[DataFrame, DataFrame]:
    """Side outputs of ``embedding_svd``: right singular vectors (i, vector) and the left singular
    vectors as one row per embedding (vec_id, u = x V / s), computed on the executors."""
    e = embedding_rows(spark, data_dir)
    s, v = svd_factors(e, "x", DIM, k)
    right = spark.createDataFrame([(i, v[:, i].tolist()) for i in range(k)], "i int, vector array<double>")
    left = e.select("vec_id", F.array(*[(dot(F.col("x"), const_array(v[:, i])) / float(s[i])) for i in range(k)]).alias("u"))
    return right, left


def column_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact cosine similarity between every pair of embedding slots viewed as columns."""
    e = embedding_rows(spark, data_dir)
    _, _, g = matrix.moments(e, "x", DIM)
    d = np.sqrt(np.diag(g))
    rows = [(i, j, (float(g[i, j] / (d[i] * d[j])) if d[i] > 0 and d[j] > 0 else None))
            for i in range(DIM) for j in range(i + 1, DIM)]
    return spark.createDataFrame(rows, "slot_i int, slot_j int, cosine double")


def column_similarity_estimate(spark: SparkSession, data_dir: str, threshold: float = 0.1) -> DataFrame:
    """Sampled (DIMSUM) estimate of column similarities above ``threshold`` and its mean absolute error
    against the exact values: one row (pairs, mean_abs_error)."""
    from pyspark.mllib.linalg.distributed import RowMatrix
    e = embedding_rows(spark, data_dir)
    est = RowMatrix(e.select("x").rdd.map(lambda r: r[0])).columnSimilarities(threshold).entries.toDF()
    est = est.select(F.col("i").cast("int").alias("slot_i"), F.col("j").cast("int").alias("slot_j"), F.col("value").alias("estimate"))
    exact = column_similarity(spark, data_dir)
    return est.join(exact, ["slot_i", "slot_j"]).agg(F.count(F.lit(1)).alias("pairs"),
                                                      F.avg(F.abs(F.col("estimate") - F.col("cosine"))).alias("mean_abs_error"))


COLUMN_SIMILARITY_SQL = """
WITH x AS (SELECT vec_id, CAST(unnest(embedding) AS DOUBLE) AS v, generate_subscripts(embedding, 1) - 1 AS i
           FROM embeddings WHERE embedding IS NOT NULL AND len(embedding) = 64),
p AS (SELECT a.i AS slot_i, b.i AS slot_j, sum(a.v * b.v) AS dotp FROM x a JOIN x b ON a.vec_id = b.vec_id AND a.i <= b.i
      GROUP BY a.i, b.i)
SELECT CAST(p.slot_i AS INTEGER) AS slot_i, CAST(p.slot_j AS INTEGER) AS slot_j,
       CASE WHEN di.dotp = 0 OR dj.dotp = 0 THEN NULL ELSE p.dotp / (sqrt(di.dotp) * sqrt(dj.dotp)) END AS cosine
FROM p JOIN p di ON di.slot_i = p.slot_i AND di.slot_j = p.slot_i JOIN p dj ON dj.slot_i = p.slot_j AND dj.slot_j = p.slot_j
WHERE p.slot_i < p.slot_j
"""


def embedding_affinity_pairs(spark: SparkSession, data_dir: str, block_rows: int = 2000) -> DataFrame:
    """Gaussian affinity exp(-d/2) (d = squared distance) for every pair of embeddings i < j.

    The output has n(n-1)/2 rows by definition.  Rows are dealt into blocks of about ``block_rows``; each pair of
    blocks is compared as two matrices, so a task's memory is bounded whatever the number of rows.
    """
    e = embedding_rows(spark, data_dir).select("vec_id", "x")
    blocks = 1 + e.count() // block_rows
    dealt = (e.withColumn("own", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .select("vec_id", "x", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id").combine_chunks()
        ids, own = rows.column("vec_id").to_numpy(), rows.column("own").to_numpy()
        flat = rows.column("x").combine_chunks().flatten()
        x = flat.to_numpy(zero_copy_only=False).reshape(len(ids), -1)
        gaps = flat.is_null().to_numpy(zero_copy_only=False).reshape(x.shape).any(axis=1)
        left, right = np.flatnonzero(own == key[0].as_py()), np.flatnonzero(own == key[1].as_py())
        y, others, found = x[right], ids[right], []
        for i in left:
            first = np.searchsorted(others, ids[i], side="right") if key[0] == key[1] else 0
            apart = y[first:] - x[i]
            found.append((np.full(len(apart), ids[i]), others[first:], np.exp(-np.einsum("ij,ij->i", apart, apart) / 2), gaps[right[first:]] | gaps[i]))
        a, b, affinity, unknown = (np.concatenate(c) for c in zip(*found, strict=True)) if found else (ids[:0], ids[:0], np.zeros(0), gaps[:0])
        return pa.table({"src": np.minimum(a, b), "dst": np.maximum(a, b), "affinity": pa.array(affinity, mask=unknown)})

    return dealt.groupBy("low", "high").applyInArrow(compare, "src long, dst long, affinity double")


EMBEDDING_AFFINITY_PAIRS_SQL = """
WITH x AS (SELECT vec_id, CAST(unnest(embedding) AS DOUBLE) AS v, generate_subscripts(embedding, 1) AS i
           FROM embeddings WHERE embedding IS NOT NULL AND len(embedding) = 64)
SELECT a.vec_id AS src, b.vec_id AS dst, exp(-sum((a.v - b.v) * (a.v - b.v)) / 2) AS affinity
FROM x a JOIN x b ON a.i = b.i AND a.vec_id < b.vec_id GROUP BY a.vec_id, b.vec_id
"""


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` embeddings nearest (Euclidean) to the embedding of the smallest vec_id.

    Every distance is computed; each partition keeps its ``k`` best, so nothing is sorted as a whole.
    """
    e = embedding_rows(spark, data_dir)
    q = e.orderBy("vec_id").select("x").first()
    if q is None:
        return spark.createDataFrame([], "vec_id long, distance double")
    d = F.sqrt(F.aggregate(F.zip_with("x", const_array(q["x"]), lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, v: s + v))
    return e.select("vec_id", d.alias("distance")).orderBy("distance", "vec_id").limit(k)


def libsvm_embedding_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled embeddings written as 'label i:v ...' text lines (1-based, zeros omitted) and read back
    with the libsvm reader: (label, features)."""
    from quarry.session import scratch_path
    from quarry.sources.files import write_libsvm
    e = embedding_rows(spark, data_dir).where(F.col("label").isNotNull())
    path = scratch_path(spark, "libsvm")
    write_libsvm(e, "label", "x", path)
    back = spark.read.format("libsvm").option("numFeatures", DIM).load(path)
    return back.select("label", vector_to_array("features").alias("features"))


LIBSVM_EMBEDDING_LOAD_SQL = """
SELECT CAST(label AS DOUBLE) AS label, CAST(embedding AS DOUBLE[]) AS features
FROM embeddings WHERE label IS NOT NULL AND embedding IS NOT NULL AND len(embedding) = 64
"""


def _lineitem_vectors(spark, data_dir):
    cols = ["l_quantity", "l_discount", "l_tax", "l_extendedprice"]
    li = Tables(spark, data_dir).lineitem.select("l_orderkey", "l_linenumber", *cols).na.drop(subset=cols)
    return VectorAssembler(inputCols=cols, outputCol="v").transform(li)


def categorical_values(vectors: DataFrame, most: int = 10) -> dict[int, list[float]]:
    """The distinct values, sorted, of each slot of the vector column ``v`` that has at most ``most`` of them."""
    maps = VectorIndexer(maxCategories=most, inputCol="v", outputCol="iv").fit(vectors).categoryMaps
    return {int(slot): sorted(float(x) for x in values) for slot, values in maps.items()}


def index_slots(vectors: DataFrame, into: str = "indexed") -> DataFrame:
    """``vectors`` with an array of the slots of ``v``, where values of slots with at most ten distinct ones are
    replaced by their index among these in ascending order."""
    known, size = categorical_values(vectors), vectors.select(F.size(vector_to_array("v"))).first()
    slots = F.col(into)
    own = [F.array_position(const_array(known[i]), slots[i]).cast("double") - 1 if i in known else slots[i] for i in range(size[0] if size else 0)]
    return vectors.withColumn(into, vector_to_array("v")).withColumn(into, F.array(*own).cast("array<double>"))


def lineitem_vector_indexing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slots with at most 10 distinct values replaced by their index among the sorted distinct values."""
    return index_slots(_lineitem_vectors(spark, data_dir)).select("l_orderkey", "l_linenumber", "indexed")


def lineitem_categorical_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which slots ``lineitem_vector_indexing`` treats as categorical, with their sorted value lists."""
    return spark.createDataFrame(list(categorical_values(_lineitem_vectors(spark, data_dir)).items()), "slot int, values array<double>")


LINEITEM_VECTOR_INDEXING_SQL = """
WITH li AS (SELECT l_orderkey, l_linenumber, l_quantity AS s0, l_discount AS s1, l_tax AS s2, l_extendedprice AS s3
            FROM lineitem WHERE l_quantity IS NOT NULL AND l_discount IS NOT NULL AND l_tax IS NOT NULL
            AND l_extendedprice IS NOT NULL),
d0 AS (SELECT s0, row_number() OVER (ORDER BY s0) - 1 AS i, count(*) OVER () AS c FROM (SELECT DISTINCT s0 FROM li)),
d1 AS (SELECT s1, row_number() OVER (ORDER BY s1) - 1 AS i, count(*) OVER () AS c FROM (SELECT DISTINCT s1 FROM li)),
d2 AS (SELECT s2, row_number() OVER (ORDER BY s2) - 1 AS i, count(*) OVER () AS c FROM (SELECT DISTINCT s2 FROM li)),
d3 AS (SELECT s3, row_number() OVER (ORDER BY s3) - 1 AS i, count(*) OVER () AS c FROM (SELECT DISTINCT s3 FROM li))
SELECT l_orderkey, l_linenumber,
  [CASE WHEN d0.c <= 10 THEN CAST(d0.i AS DOUBLE) ELSE li.s0 END, CASE WHEN d1.c <= 10 THEN CAST(d1.i AS DOUBLE) ELSE li.s1 END,
   CASE WHEN d2.c <= 10 THEN CAST(d2.i AS DOUBLE) ELSE li.s2 END, CASE WHEN d3.c <= 10 THEN CAST(d3.i AS DOUBLE) ELSE li.s3 END] AS indexed
FROM li JOIN d0 ON li.s0 = d0.s0 JOIN d1 ON li.s1 = d1.s1 JOIN d2 ON li.s2 = d2.s2 JOIN d3 ON li.s3 = d3.s3
"""


def segment_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market segments indexed by frequency (ties alphabetical), one-hot encoded (last index dropped)
    and mapped back to their labels."""
    c = Tables(spark, data_dir).customer.where(F.col("c_mktsegment").isNotNull()).select("c_custkey", "c_mktsegment")
    idx = StringIndexer(inputCol="c_mktsegment", outputCol="segment_index", stringOrderType="frequencyDesc").fit(c)
    s = idx.transform(c)
    s = OneHotEncoder(inputCols=["segment_index"], outputCols=["oh"], dropLast=True).fit(s).transform(s)
    s = IndexToString(inputCol="segment_index", outputCol="label_back", labels=idx.labels).transform(s)
    return s.select("c_custkey", "segment_index", vector_to_array("oh").alias("vector"), "label_back")


SEGMENT_ONE_HOT_SQL = """
WITH ix AS (SELECT c_mktsegment, row_number() OVER (ORDER BY count(*) DESC, c_mktsegment) - 1 AS i, count(*) OVER () AS k
            FROM customer WHERE c_mktsegment IS NOT NULL GROUP BY c_mktsegment)
SELECT c_custkey, CAST(i AS DOUBLE) AS segment_index,
       list_transform(range(k - 1), lambda j: CASE WHEN j = i THEN 1.0 ELSE 0.0 END) AS vector, c.c_mktsegment AS label_back
FROM customer c JOIN ix ON c.c_mktsegment = ix.c_mktsegment
"""


def visit_duration_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing visit durations replaced by the mean of the known ones."""
    v = Tables(spark, data_dir).web_visits.withColumn("d", F.col("duration").cast("double"))
    m = Imputer(strategy="mean", inputCols=["d"], outputCols=["duration_filled"]).fit(v)
    return m.transform(v).select("ip", "url", "visit_date", "duration_filled")


VISIT_DURATION_IMPUTE_SQL = """
SELECT ip, url, visit_date, coalesce(CAST(duration AS DOUBLE), (SELECT avg(duration) FROM web_visits)) AS duration_filled
FROM web_visits
"""


def visit_formula_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and features by the formula ad_revenue ~ country_code + duration."""
    v = Tables(spark, data_dir).web_visits.where(F.col("country_code").isNotNull() & F.col("duration").isNotNull())
    f = RFormula(formula="ad_revenue ~ country_code + duration", featuresCol="f", labelCol="label",
                 stringIndexerOrderType="frequencyDesc", handleInvalid="skip").fit(v)
    return f.transform(v).select("ip", "url", "visit_date", vector_to_array("f").alias("features"), "label")


VISIT_FORMULA_FEATURES_SQL = """
WITH v AS (SELECT * FROM web_visits WHERE country_code IS NOT NULL AND duration IS NOT NULL),
ix AS (SELECT country_code, row_number() OVER (ORDER BY count(*) DESC, country_code) - 1 AS i, count(*) OVER () AS k
       FROM v GROUP BY country_code)
SELECT ip, url, visit_date,
       list_concat(list_transform(range(k - 1), lambda j: CASE WHEN j = i THEN 1.0 ELSE 0.0 END), [CAST(duration AS DOUBLE)]) AS features,
       ad_revenue AS label
FROM v JOIN ix ON v.country_code = ix.country_code
"""


def hashed_visit_features(spark: SparkSession, data_dir: str, width: int = 1 << 12) -> DataFrame:
    """Mixed-type visit columns hashed into one sparse vector of fixed width."""
    v = Tables(spark, data_dir).web_visits
    cols = ["country_code", "language_code", "search_word", "duration", "ad_revenue"]
    h = FeatureHasher(inputCols=cols, outputCol="features", numFeatures=width).transform(v)
    return h.select("ip", "url", "visit_date", "features")


def _page_tokens(spark, data_dir) -> DataFrame:
    docs = spread(Tables(spark, data_dir).web_docs.select("page_id", "contents"))
    return docs.select("page_id", tx.whitespace_tokens("contents", lower=True).alias("tokens"))


def tfidf_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """tf, idf = ln((N + 1) / (df + 1)) and tf * idf for every term of every page."""
    t = _page_tokens(spark, data_dir)
    n = t.count()
    tf = t.select("page_id", F.explode("tokens").alias("term")).groupBy("page_id", "term").agg(F.count(F.lit(1)).alias("tf"))
    df_ = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = df_.select("term", F.log(F.lit(n + 1.0) / (F.col("df") + 1)).alias("idf"))
    return tf.join(idf, "term").select("page_id", "term", "tf", "idf", (F.col("tf") * F.col("idf")).alias("tf_idf"))


_TOKENS_SQL = """(SELECT page_id, list_filter(regexp_split_to_array(lower(contents), '[ \\t\\n\\v\\f\\r]+'), lambda w: w <> '') AS tokens
                  FROM web_docs)"""

TFIDF_TERMS_SQL = f"""
WITH t AS {_TOKENS_SQL},
tf AS (SELECT page_id, term, count(*) AS tf FROM (SELECT page_id, unnest(tokens) AS term FROM t) GROUP BY 1, 2),
d AS (SELECT term, count(*) AS df FROM tf GROUP BY term)
SELECT page_id, tf.term, tf, ln(((SELECT count(*) FROM web_docs) + 1.0) / (df + 1)) AS idf,
       tf * ln(((SELECT count(*) FROM web_docs) + 1.0) / (df + 1)) AS tf_idf
FROM tf JOIN d ON tf.term = d.term
"""


def hashed_tfidf(spark: SparkSession, data_dir: str, num_features: int = 1 << 18) -> DataFrame:
    """The library form: hashed term frequencies times fitted IDF, one sparse vector per page."""
    from pyspark.ml.feature import IDF
    t = _page_tokens(spark, data_dir)
    h = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features).transform(t)
    return IDF(inputCol="tf", outputCol="tfidf").fit(h).transform(h).select("page_id", "tfidf")


def count_vectors(spark: SparkSession, data_dir: str, vocab_size: int = 50, min_df: int = 2) -> DataFrame:
    """Counts of the corpus vocabulary terms (most frequent first, ties by term) in each page."""
    t = _page_tokens(spark, data_dir)
    tf = t.select("page_id", F.explode("tokens").alias("term")).groupBy("page_id", "term").agg(F.count(F.lit(1)).alias("count"))
    stats = tf.groupBy("term").agg(F.sum("count").alias("total"), F.count(F.lit(1)).alias("df")).where(F.col("df") >= min_df)
    vocab = stats.orderBy(F.col("total").desc(), F.col("term")).limit(vocab_size)
    vocab = vocab.withColumn("term_index", (F.row_number().over(Window.orderBy(F.col("total").desc(), F.col("term"))) - 1).cast("int"))
    return tf.join(F.broadcast(vocab.select("term", "term_index")), "term").select(
        "page_id", "term_index", "term", F.col("count").cast("double").alias("count"))


COUNT_VECTORS_SQL = f"""
WITH t AS {_TOKENS_SQL},
tf AS (SELECT page_id, term, count(*) AS c FROM (SELECT page_id, unnest(tokens) AS term FROM t) GROUP BY 1, 2),
v AS (SELECT term, row_number() OVER (ORDER BY sum(c) DESC, term) - 1 AS term_index FROM tf GROUP BY term
      HAVING count(*) >= 2 ORDER BY sum(c) DESC, term LIMIT 50)
SELECT page_id, CAST(term_index AS INTEGER) AS term_index, tf.term, CAST(c AS DOUBLE) AS count FROM tf JOIN v ON tf.term = v.term
"""


def count_vectorizer_model(spark: SparkSession, data_dir: str):
    """The library vectoriser fitted on the same tokens (vocabulary of 50 terms in at least 2 pages)."""
    return CountVectorizer(inputCol="tokens", outputCol="counts", vocabSize=50, minDF=2).fit(_page_tokens(spark, data_dir))


# Stop words removed before forming bigrams.
STOP_WORDS = ["the", "and", "of", "to", "in", "is", "for", "with", "on", "at", "by", "from", "a"]


def bigrams_without_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacent pairs of the remaining tokens of each page after removing stop words."""
    t = _page_tokens(spark, data_dir)
    s = StopWordsRemover(inputCol="tokens", outputCol="kept", stopWords=STOP_WORDS, caseSensitive=False).transform(t)
    g = NGram(n=2, inputCol="kept", outputCol="bigrams").transform(s)
    return g.select("page_id", F.posexplode("bigrams").alias("position", "bigram")).select(
        "page_id", F.col("position").cast("int"), "bigram")


BIGRAMS_WITHOUT_STOP_WORDS_SQL = f"""
WITH k AS (SELECT page_id, list_filter(tokens, lambda w: lower(w) NOT IN
             ('the', 'and', 'of', 'to', 'in', 'is', 'for', 'with', 'on', 'at', 'by', 'from', 'a')) AS kept FROM {_TOKENS_SQL})
SELECT page_id, CAST(i - 1 AS INTEGER) AS position, kept[i] || ' ' || kept[i + 1] AS bigram
FROM k, range(1, len(kept)) r(i)
"""


def near_duplicate_pages(spark: SparkSession, data_dir: str, threshold: float = 0.6, bands: int = 24) -> DataFrame:
    """Page pairs whose token sets are within Jaccard distance ``threshold``.

    Pages that agree on one of ``bands`` pairs of minimum hashes are compared; a pair at distance 0.6 agrees on one of
    24 with a chance of 98 %.  The exact distance of each such pair comes from the token sets.
    """
    sets = _page_tokens(spark, data_dir).select(F.col("page_id").alias("id"), F.array_distinct("tokens").alias("set")).where(F.size("set") > 0)
    return close_sets(sets, threshold, bands).select(F.col("a").alias("page_a"), F.col("b").alias("page_b"), "distance")

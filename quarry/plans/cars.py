"""Car telemetry jobs: per-car summaries, count windows, speed features, tests and the top-speed
trigger.  Readings equal in (car_id, ts_ms) are copies and are removed first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.distributions import kolmogorov_p
from quarry.operators import folds, stats
from quarry.operators import windows as win
from quarry.sources.tables import Tables


# Readings of a car are numbered in blocks of about 17 minutes (2^20 ms), so a car with very many
# readings is spread over many tasks.
def _time_block():
    return F.floor(F.col("ts_ms") / (1 << 20))


def _readings(spark, data_dir) -> DataFrame:
    """Readings without repeats; rows equal in (car_id, ts_ms) are whole-row copies, so a hash
    ``distinct`` removes them."""
    return Tables(spark, data_dir).car_readings.distinct()


def car_speed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max speed and distance span per car."""
    r = _readings(spark, data_dir)
    return r.groupBy("car_id").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("speed").alias("mean_speed"),
        F.stddev_samp("speed").alias("stddev_speed"), F.min("speed").alias("min_speed"),
        F.max("speed").alias("max_speed"), (F.max("distance") - F.min("distance")).alias("distance_span"))


CAR_SPEED_SUMMARY_SQL = """
SELECT car_id, count(*) AS readings, avg(speed) AS mean_speed, stddev_samp(speed) AS stddev_speed,
       min(speed) AS min_speed, max(speed) AS max_speed, max(distance) - min(distance) AS distance_span
FROM (SELECT DISTINCT * FROM car_readings) GROUP BY car_id
"""


def car_speed_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's speed minus its car's mean speed.

    The per-car mean is an aggregate joined back on car_id rather than a window, so a car with very many
    readings is combined map-side and its rows are split by adaptive skew-join handling.
    """
    r = _readings(spark, data_dir).select("car_id", "ts_ms", "speed")
    means = r.groupBy("car_id").agg(F.avg("speed").alias("__mean"))
    return r.join(means, "car_id").select("car_id", "ts_ms", "speed", (F.col("speed") - F.col("__mean")).alias("deviation"))


CAR_SPEED_DEVIATION_SQL = """
SELECT car_id, ts_ms, speed, speed - avg(speed) OVER (PARTITION BY car_id) AS deviation
FROM (SELECT DISTINCT * FROM car_readings)
"""


def count_window_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per car, max and total speed over each full block of ten consecutive readings."""
    r = _readings(spark, data_dir)
    return win.count_blocks_split(r, ["car_id"], "ts_ms", 10, [
        F.min("ts_ms").alias("first_ts_ms"), F.max("ts_ms").alias("last_ts_ms"),
        F.max("speed").alias("max_speed"), F.sum("speed").cast("bigint").alias("speed_sum")], _time_block())


COUNT_WINDOW_SPEED_SQL = """
SELECT car_id, block, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms, max(speed) AS max_speed,
       CAST(sum(speed) AS BIGINT) AS speed_sum
FROM (SELECT *, (row_number() OVER (PARTITION BY car_id ORDER BY ts_ms) - 1) // 10 AS block
      FROM (SELECT DISTINCT * FROM car_readings))
GROUP BY car_id, block HAVING count(*) = 10
"""


def sliding_count_window_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per car, at every fifth reading, the speeds of the last ten readings: count, total, concatenation."""
    r = _readings(spark, data_dir)
    s = win.sliding_count_window_split(r, ["car_id"], "ts_ms", 10, 5, "speed", _time_block())
    return s.select("car_id", "n", "readings", F.col("value_sum").alias("speed_sum"), F.col("values_text").alias("speeds"))


SLIDING_COUNT_WINDOW_SPEED_SQL = """
SELECT car_id, n, CAST(readings AS INTEGER) AS readings, CAST(speed_sum AS BIGINT) AS speed_sum, speeds FROM (
  SELECT car_id, row_number() OVER w AS n, count(*) OVER f AS readings, sum(speed) OVER f AS speed_sum,
         string_agg(CAST(speed AS VARCHAR), '' ORDER BY ts_ms) OVER f AS speeds
  FROM (SELECT DISTINCT * FROM car_readings)
  WINDOW w AS (PARTITION BY car_id ORDER BY ts_ms),
         f AS (PARTITION BY car_id ORDER BY ts_ms ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))
WHERE n % 5 = 0
"""


def speed_quantile_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three equal-frequency speed buckets from the exact speeds at ranks ceil(n/3) and ceil(2n/3)."""
    r = _readings(spark, data_dir).select("car_id", "ts_ms", "speed")
    n = F.col("n")
    # Exact integer ceilings: ceil(n/3) = (n + 2) div 3.
    q = stats.value_at_rank(r, "speed", {"q1": F.floor((n + 2) / 3), "q2": F.floor((2 * n + 2) / 3)}).first()
    q1, q2 = F.lit(q["q1"]), F.lit(q["q2"])
    bucket = F.when(F.col("speed") < q1, 0.0).when(F.col("speed") < q2, 1.0).otherwise(2.0)
    return r.select("car_id", "ts_ms", "speed", bucket.alias("bucket"))


SPEED_QUANTILE_BUCKETS_SQL = """
WITH r AS (SELECT DISTINCT * FROM car_readings),
o AS (SELECT speed, row_number() OVER (ORDER BY speed) AS pos, count(*) OVER () AS n FROM r),
q AS (SELECT max(CASE WHEN pos = (n + 2) // 3 THEN speed END) AS q1,
             max(CASE WHEN pos = (2 * n + 2) // 3 THEN speed END) AS q2 FROM o)
SELECT car_id, ts_ms, speed, CASE WHEN speed < q1 THEN 0.0 WHEN speed < q2 THEN 1.0 ELSE 2.0 END AS bucket
FROM r, q
"""


def reading_feature_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binarised, banded, min-max, max-abs and quantile-range-scaled speeds per reading."""
    r = _readings(spark, data_dir).select("car_id", "ts_ms", "speed")
    n = F.col("n")
    q = stats.value_at_rank(r, "speed", {"q25": F.ceil(n * 0.25), "q75": F.ceil(n * 0.75)}).first()
    mm = r.agg(F.min("speed").alias("mn"), F.max("speed").alias("mx"), F.max(F.abs("speed")).alias("ma")).first()
    s = F.col("speed").cast("double")
    band = (F.when(s < 30, 0.0).when(s < 60, 1.0).when(s < 90, 2.0).when(s < 120, 3.0).otherwise(4.0))
    rng = float((q["q75"] or 0) - (q["q25"] or 0))
    mn, mx, ma = (float(mm["mn"] or 0), float(mm["mx"] or 0), float(mm["ma"] or 0))
    return r.select(
        "car_id", "ts_ms",
        F.when(s > 100, 1.0).otherwise(0.0).alias("speed_flag"),
        band.alias("speed_band"),
        (F.lit(0.5) if mx == mn else (s - mn) / (mx - mn)).alias("speed_minmax"),
        (F.lit(0.0) if ma == 0 else s / ma).alias("speed_maxabs"),
        (F.lit(0.0) if rng == 0 else s / rng).alias("speed_robust"))


READING_FEATURE_TRANSFORMS_SQL = """
WITH r AS (SELECT DISTINCT * FROM car_readings),
o AS (SELECT speed, row_number() OVER (ORDER BY speed) AS pos, count(*) OVER () AS n FROM r),
q AS (SELECT max(CASE WHEN pos = CAST(ceil(n * 0.25) AS BIGINT) THEN speed END) AS q25,
             max(CASE WHEN pos = CAST(ceil(n * 0.75) AS BIGINT) THEN speed END) AS q75 FROM o),
m AS (SELECT min(speed) AS mn, max(speed) AS mx, max(abs(speed)) AS ma FROM r)
SELECT car_id, ts_ms, CASE WHEN speed > 100 THEN 1.0 ELSE 0.0 END AS speed_flag,
       CASE WHEN speed < 30 THEN 0.0 WHEN speed < 60 THEN 1.0 WHEN speed < 90 THEN 2.0
            WHEN speed < 120 THEN 3.0 ELSE 4.0 END AS speed_band,
       CASE WHEN mx = mn THEN 0.5 ELSE (speed - mn) / (mx - mn) END AS speed_minmax,
       CASE WHEN ma = 0 THEN 0.0 ELSE speed / ma END AS speed_maxabs,
       CASE WHEN q75 - q25 = 0 THEN 0.0 ELSE speed / (q75 - q25) END AS speed_robust
FROM r, q, m
"""


def speed_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density (bandwidth 3) of speeds at 20, 60 and 100 km/h."""
    r = _readings(spark, data_dir).select("speed")
    return stats.gaussian_kde(r, "speed", [20.0, 60.0, 100.0], 3.0)


SPEED_DENSITY_SQL = """
SELECT x, avg(exp(-power((x - speed) / 3.0, 2) / 2) / (3.0 * sqrt(2 * pi()))) AS density
FROM (SELECT DISTINCT * FROM car_readings), (VALUES (20.0), (60.0), (100.0)) p(x) GROUP BY x
"""


def speed_normality_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kolmogorov-Smirnov test of standardised speeds against the standard normal; statistic and p-value are
    NULL where all speeds are equal."""
    r = _readings(spark, data_dir).select("speed")
    m = r.agg(F.avg("speed").alias("mu"), F.stddev_samp("speed").alias("sd"), F.count(F.lit(1)).alias("readings")).first()
    distance = stats.normal_distance(r, "speed", m["mu"], m["sd"]) if m["sd"] else None
    return spark.createDataFrame([(m["readings"], distance, None if distance is None else kolmogorov_p(distance, m["readings"]))],
                                 "readings long, statistic double, p_value double")


def top_speed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per car, each time 50 more metres are covered, the fastest reading of the last ten seconds."""
    r = _readings(spark, data_dir)
    return folds.delta_trigger_max(r, "car_id", "ts_ms", "distance", "speed", 50.0, 10_000)

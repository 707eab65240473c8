"""Statistics over DataFrame columns: exact order statistics, tests of fit and independence,
kernel density, correlations.  Every heavy step is a Spark aggregate; only per-test results (a row
per test or per distinct value) go through the small Python helpers."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.distributions import chi2_sf, normal_cdf


def value_at_rank(df: DataFrame, col: str, rank_exprs: dict[str, Column]) -> DataFrame:
    """Exact order statistics: for each name -> 1-based rank expression (may use ``n``, the row count),
    the value at that position of ``col`` sorted ascending.  Returns one row with one column per name.

    Works from the table of distinct values and their counts (combined map-side); running counts over
    that table are computed over range partitions, so no single task orders all distinct values.
    """
    from quarry.operators.sampling import cumulative_sums
    hist = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).cast("double").alias("__c"))
    n = hist.agg(F.sum("__c")).first()[0] or 0
    cum = cumulative_sums(hist, [col], ["__c"]).withColumn("n", F.lit(int(n)))
    picks = [F.min(F.when(F.col("cum___c") >= r, F.col(col))).alias(name) for name, r in rank_exprs.items()]
    return cum.agg(*picks, F.lit(int(n)).alias("n"))


def normal_distance(df: DataFrame, col: str, mean: float, deviation: float) -> float | None:
    """Largest distance between the empirical distribution of ``col`` and a normal one, from the counts of
    its distinct values, so that a value held by many rows stays one row."""
    from quarry.operators.sampling import cumulative_sums
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).cast("double").alias("__c"))
    n = counts.agg(F.sum("__c")).first()[0]
    expected = normal_cdf((F.col(col) - F.lit(mean)) / F.lit(deviation))
    steps = cumulative_sums(counts, [col], ["__c"]).select("__c", "cum___c", expected.alias("__e"))
    return steps.agg(F.max(F.greatest(F.col("cum___c") / n - F.col("__e"),
                                      F.col("__e") - (F.col("cum___c") - F.col("__c")) / n))).first()[0]


def with_average_ranks(df: DataFrame, ranks: dict[str, str]) -> DataFrame:
    """The rows of ``df`` that have a value in every column of ``ranks``, with each column's rank among them
    under its new name; equal values share their average rank.  Ranks come from the counts of the distinct
    values and are joined back."""
    from quarry.operators.sampling import cumulative_sums
    whole = ranked = df.na.drop(subset=list(ranks))
    for col, name in ranks.items():
        counts = whole.groupBy(col).agg(F.count(F.lit(1)).cast("double").alias("__c"))
        places = cumulative_sums(counts, [col], ["__c"]).select(col, (F.col("cum___c") - (F.col("__c") - 1) / 2).alias(name))
        ranked = ranked.join(places, col)
    return ranked


def correlation(a: str, b: str) -> Column:
    """Product-moment correlation of two columns; NULL where one is constant."""
    return F.covar_pop(a, b) / F.nullif(F.stddev_pop(a) * F.stddev_pop(b), F.lit(0.0))


def chi_square_independence(cells: DataFrame, group: str, row: str, col: str, count: str) -> DataFrame:
    """Pearson chi-square test of independence per ``group`` from observed cell counts.

    X^2 = n * (sum over observed cells of o^2 / (row total * column total) - 1), which equals the sum of
    (o - e)^2 / e over the full table including empty cells.  dof = (rows - 1) * (columns - 1).
    """
    rt = cells.groupBy(group, row).agg(F.sum(count).alias("__rt"))
    ct = cells.groupBy(group, col).agg(F.sum(count).alias("__ct"))
    j = cells.join(rt, [group, row]).join(ct, [group, col])
    per = j.groupBy(group).agg(
        F.sum(F.col(count).cast("double") * F.col(count) / (F.col("__rt").cast("double") * F.col("__ct"))).alias("__s"),
        F.sum(count).alias("__n"), F.count_distinct(row).alias("__r"), F.count_distinct(col).alias("__k"))
    out = per.select(group, (F.col("__n") * (F.col("__s") - 1)).alias("statistic"),
                     ((F.col("__r") - 1) * (F.col("__k") - 1)).cast("int").alias("dof"))
    return out.withColumn("p_value", chi2_sf(F.col("statistic"), F.col("dof").cast("double")))


def gaussian_kde(df: DataFrame, col: str, points: list[float], bandwidth: float) -> DataFrame:
    """Gaussian kernel density of ``col`` at each point: one aggregate pass computes all points."""
    norm = bandwidth * math.sqrt(2 * math.pi)
    aggs = [F.avg(F.exp(-F.pow((F.lit(float(x)) - F.col(col)) / bandwidth, 2) / 2) / norm).alias(f"p{i}")
            for i, x in enumerate(points)]
    wide = df.agg(*aggs)
    return wide.select(F.explode(F.array(*[F.struct(F.lit(float(x)).alias("x"), F.col(f"p{i}").alias("density"))
                                           for i, x in enumerate(points)])).alias("s")).select("s.x", "s.density")

"""Row numbering, exact stratified sampling and deterministic splits, without any single-task step
over the whole table."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LOW33 = (1 << 33) - 1


def number_rows(df: DataFrame, order: list[str], out: str = "row_number") -> DataFrame:
    """Consecutive numbers 1..n in ``order`` (which must be unique) without a global window.

    Range-partition and sort by ``order``; ``monotonically_increasing_id`` then encodes (partition,
    position in partition).  These tagged rows are written once to shared storage, so the sampled range
    bounds and positions are fixed before they are counted: a recomputed task cannot shift them.
    Per-partition row counts (one row per partition, a proven size bound) give each partition's offset
    by a running sum.
    """
    from quarry.session import cut_lineage
    ranged = cut_lineage(df.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("__mid", F.monotonically_increasing_id()))
    ranged = ranged.withColumn("__pid", F.shiftright("__mid", 33)).withColumn("__pos", F.col("__mid").bitwiseAND(_LOW33))
    sizes = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.withColumn("__off", F.coalesce(F.sum("__n").over(
        Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (ranged.join(F.broadcast(offsets.select("__pid", "__off")), "__pid")
            .withColumn(out, (F.col("__off") + F.col("__pos") + 1).cast("bigint"))
            .drop("__mid", "__pid", "__pos", "__off"))


def _uniform_key(key: str, seed: int):
    return F.xxhash64(F.col(key), F.lit(seed))


def exact_stratified_sample(df: DataFrame, stratum: str, fractions: dict, key: str, seed: int = 0,
                            buckets: int = 4096) -> DataFrame:
    """Exactly ceil(f * n) rows of each stratum (f = 0 for strata not listed), chosen by a seeded hash
    of ``key`` so the choice does not depend on row order.

    Rows are spread over ``buckets`` hash buckets per stratum.  A small histogram (strata x buckets)
    finds, per stratum, the bucket where the running count reaches the quota; rows in earlier buckets
    are taken whole and only the rows of that one boundary bucket are ranked.  No stratum is ever sorted
    as a whole, so a stratum holding most rows does not land on one task.
    """
    frac_map = F.create_map(*[x for s, f in fractions.items() for x in (F.lit(s), F.lit(Decimal(str(f))).cast("decimal(20,10)"))])
    h = _uniform_key(key, seed)
    keyed = df.withColumn("__h", h).withColumn("__b", F.pmod(F.col("__h"), F.lit(buckets)))
    hist = keyed.groupBy(stratum, "__b").agg(F.count(F.lit(1)).alias("__c"))
    w_cum = Window.partitionBy(stratum).orderBy("__b").rowsBetween(Window.unboundedPreceding, 0)
    hist = (hist.withColumn("__cum", F.sum("__c").over(w_cum))
            .withColumn("__n", F.sum("__c").over(Window.partitionBy(stratum)))
            .withColumn("__k", F.ceil(F.coalesce(frac_map[F.col(stratum)], F.lit(Decimal(0))) * F.col("__n")))
            .where(F.col("__k") > 0))
    boundary = (hist.where(F.col("__cum") >= F.col("__k"))
                .groupBy(stratum).agg(F.min_by(F.struct("__b", (F.col("__k") - F.col("__cum") + F.col("__c")).alias("__need")),
                                               F.col("__b")).alias("__bd"))
                .select(stratum, F.col("__bd.__b").alias("__bb"), F.col("__bd.__need").alias("__need")))
    j = keyed.join(F.broadcast(boundary), stratum)  # one row per stratum; sent by stratum, a frequent one would fill a task
    whole = j.where(F.col("__b") < F.col("__bb"))
    edge = j.where(F.col("__b") == F.col("__bb"))
    edge = edge.withColumn("__r", F.row_number().over(Window.partitionBy(stratum).orderBy("__h", key))).where(
        F.col("__r") <= F.col("__need")).drop("__r")
    return whole.unionByName(edge).drop("__h", "__b", "__bb", "__need")


def hash_split(df: DataFrame, key: str, weights: dict[str, float], seed: int = 0, out: str = "part") -> DataFrame:
    """Assign each row to a named part by a seeded hash of ``key``: rows with equal keys go together,
    the same seed gives the same split, and no shuffle is needed."""
    total = sum(weights.values())
    u = F.pmod(_uniform_key(key, seed), F.lit(1_000_000_007)) / F.lit(1_000_000_007.0)
    expr = None
    acc = 0.0
    names = list(weights)
    for name in names[:-1]:
        acc += weights[name] / total
        cond = u < F.lit(acc)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(names[-1])
    return df.withColumn(out, expr)


def cumulative_sums(df: DataFrame, order: list[str], values: list[str], descending: bool = False) -> DataFrame:
    """Running sums of ``values`` over the whole table in ``order`` (unique), as columns
    ``cum_<value>``, without a global window.

    Rows are range-partitioned by ``order`` and frozen in shared storage; each partition computes its
    local running sums and totals in one Arrow pass, and the totals of earlier partitions (one row per
    partition) are added as offsets.
    """
    import numpy as np
    from pyspark.sql import types as T

    from quarry.session import cut_lineage
    keys = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    ranged = cut_lineage(df.repartitionByRange(*keys).sortWithinPartitions(*keys))
    schema = T.StructType(df.schema.fields + [T.StructField("__pid", T.IntegerType())]
                          + [T.StructField(f"cum_{v}", T.DoubleType()) for v in values])

    def local(batches):
        from pyspark import TaskContext
        pid = TaskContext.get().partitionId()
        carry = np.zeros(len(values))
        for b in batches:
            out = b.copy()
            out["__pid"] = np.int32(pid)
            for i, v in enumerate(values):
                cs = b[v].to_numpy(dtype="float64").cumsum() + carry[i]
                out[f"cum_{v}"] = cs
                if len(cs):
                    carry[i] = cs[-1]
            yield out

    loc = ranged.mapInPandas(local, schema)
    totals = loc.groupBy("__pid").agg(*[F.max(f"cum_{v}").alias(f"__t_{v}") for v in values])
    w = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__pid", *[F.coalesce(F.sum(f"__t_{v}").over(w), F.lit(0.0)).alias(f"__o_{v}") for v in values])
    out = loc.join(F.broadcast(offsets), "__pid")
    for v in values:
        out = out.withColumn(f"cum_{v}", F.col(f"cum_{v}") + F.col(f"__o_{v}"))
    return out.drop("__pid", *[f"__o_{v}" for v in values])

"""Grouped counts and audits.  Every aggregate here is a built-in, so Spark combines partial results
map-side before the shuffle and a hot key never gathers its raw rows in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from quarry.functions.text import is_blank


def token_counts(df: DataFrame, tokens: Column, key: str = "word", count: str = "count") -> DataFrame:
    """Occurrences of each token of an array column over all rows."""
    return (df.select(F.explode(tokens).alias(key))
            .groupBy(key).agg(F.count(F.lit(1)).alias(count)))


def top_k(counts: DataFrame, by: str, tiebreak: str, k: int = 10, rank: str = "rank") -> DataFrame:
    """The ``k`` rows with the largest ``by`` (ties by ``tiebreak`` ascending), numbered 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k plus a k-row merge; numbering happens on
    those k rows only.
    """
    top = counts.orderBy(F.col(by).desc(), F.col(tiebreak).asc()).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(F.col(by).desc(), F.col(tiebreak).asc())))


# Combined log format, anchored at the first character: ip, identity, user, [time zone], "request",
# status, bytes, "referrer", "agent", then anything.
ACCESS_LOG_PATTERN = (r'^([0-9.]+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(.+?)" (\d{3}) ([0-9\-]+) '
                      r'"([^"]+)" "([^"]+)".*')


def access_log_stats(lines: DataFrame, col: str = "line") -> DataFrame:
    """Requests and bytes per (ip, user, request) of raw combined-log lines.

    Anonymous users (``-`` or ``"-"``) and unparsed lines share the all-null key; a ``-`` byte count
    or an unparsed line adds 0 bytes.
    """
    line = F.col(col)
    ok = line.rlike(ACCESS_LOG_PATTERN)

    def grp(i):
        return F.regexp_extract(line, ACCESS_LOG_PATTERN, i)

    user = grp(3)
    named = ok & ~user.isin("-", '"-"')
    parsed = lines.select(
        F.when(named, grp(1)).alias("ip"),
        F.when(named, user).alias("user"),
        F.when(named, grp(5)).alias("request"),
        F.when(ok, F.coalesce(grp(7).try_cast("bigint"), F.lit(0))).otherwise(F.lit(0)).alias("bytes"))
    return (parsed.groupBy("ip", "user", "request")
            .agg(F.count(F.lit(1)).alias("requests"), F.sum("bytes").cast("bigint").alias("bytes")))


def drop_incomplete(df: DataFrame, cols: list[str] | None = None) -> tuple[DataFrame, Observation, list[str]]:
    """Rows with no empty field, observing per-column empty counts in the same pass.

    Returns the filtered rows, the ``Observation`` that holds the counts once an action on them has run,
    and the observed column order.
    """
    cols = cols or df.columns
    types = dict(df.dtypes)

    def empty(c):
        return is_blank(c) if types[c] == "string" else F.col(c).isNull()

    obs = Observation("empty_fields")
    observed = df.observe(obs, *[F.count_if(empty(c)).alias(c) for c in cols])
    complete = F.lit(True)
    for c in cols:
        complete = complete & ~empty(c)
    return observed.where(complete), obs, cols

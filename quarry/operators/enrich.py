"""Enrichment through an outside lookup, called concurrently from each task.

``async_enrich`` runs inside ``mapInPandas``: each task keeps at most ``capacity`` lookups in flight on
a thread pool and emits rows in input order within the task.  The lookup itself gets the timeout, as
network clients take it, so that a slow call ends and frees its place.  A record whose lookup fails is
kept, with the failure beside it.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def async_enrich(df: DataFrame, key: str, lookup: Callable[[object, float], object], out_col: str,
                 out_type: T.DataType = T.StringType(), capacity: int = 20, timeout: float = 10.0) -> DataFrame:
    """``df`` with ``out_col``, the answer of ``lookup(key, timeout)``, and ``<out_col>_error``, the kind and
    message of the exception that it raised, ``TimeoutError`` included; one of the two is NULL."""
    schema = T.StructType([*df.schema.fields, T.StructField(out_col, out_type), T.StructField(f"{out_col}_error", T.StringType())])

    def ask(value):
        try:
            return lookup(value, timeout), None
        except Exception as failure:  # any failure of the outside service belongs in the record
            return None, f"{type(failure).__name__}: {failure}"

    def run(batches):
        with ThreadPoolExecutor(max_workers=capacity) as pool:
            for b in batches:
                answers = list(pool.map(ask, b[key]))
                yield b.assign(**{out_col: pd.Series([a for a, _ in answers], index=b.index, dtype="object"),
                                  f"{out_col}_error": pd.Series([e for _, e in answers], index=b.index, dtype="object")})

    return df.mapInPandas(run, schema)

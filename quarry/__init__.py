"""quarry: a library of Spark DataFrame jobs for relational, log, stream, change-data-capture,
graph, feature-engineering, model-fitting and statistics work.

Operators live in ``quarry.operators`` and take DataFrames and column names; ``quarry.plans``
binds them to named input tables read from a folder of Parquet files.
"""

__all__ = ["session"]

"""Named jobs: each function takes (spark, data_dir), reads the tables it needs from ``data_dir`` with
their declared schemas and returns the result as a DataFrame.  Where plain SQL can state the result,
a constant ``<NAME>_SQL`` beside the job gives it (over views named like the tables) for testing."""

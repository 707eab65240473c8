"""Change-log jobs: SQL statements, camelCase entity maps and replayed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import cdc
from quarry.session import cut_lineage
from quarry.sources.tables import Tables


def cdc_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """One INSERT, UPDATE or DELETE statement per row change of the change log."""
    return cdc.change_statements(Tables(spark, data_dir).row_changes)


CDC_STATEMENTS_SQL = """
WITH e AS (SELECT DISTINCT ON (log_file, log_pos) * FROM row_changes
           WHERE entry_type = 'ROWDATA' AND event_type IN ('INSERT', 'UPDATE', 'DELETE')),
x AS (SELECT *, schema_name || '.' || table_name AS t,
        list_transform(coalesce(after_columns, []), lambda c: CASE WHEN c.value IS NULL THEN 'NULL'
                       ELSE '''' || replace(c.value, '''', '''''') || '''' END) AS lits,
        array_to_string(list_transform(list_filter(coalesce(before_columns, []), lambda c: coalesce(c.is_key, FALSE)),
          lambda c: CASE WHEN c.value IS NULL THEN c.name || ' IS NULL'
                         ELSE c.name || ' = ''' || replace(c.value, '''', '''''') || '''' END), ' AND ') AS cond
      FROM e)
SELECT log_file, log_pos,
  CASE event_type
    WHEN 'INSERT' THEN 'INSERT INTO ' || t || ' (' || array_to_string(list_transform(coalesce(after_columns, []), lambda c: c.name), ', ')
                       || ') VALUES (' || array_to_string(lits, ', ') || ')'
    WHEN 'UPDATE' THEN 'UPDATE ' || t || ' SET ' || array_to_string(list_transform(list_zip(list_transform(coalesce(after_columns, []), lambda c: c.name), lits),
                       lambda p: p[1] || ' = ' || p[2]), ', ') || ' WHERE ' || cond
    ELSE 'DELETE FROM ' || t || ' WHERE ' || cond END AS statement
FROM x
"""


def cdc_entity_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each inserted or updated row image as a camelCase name-to-value map."""
    return cdc.entity_maps(Tables(spark, data_dir).row_changes)


def cdc_replay_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tables that replaying the whole change log in order produces, starting from empty tables."""
    return cdc.replay(Tables(spark, data_dir).row_changes, cut_lineage).drop("executed_at", "key_values")


def cdc_row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every database row with the time span in which it was valid."""
    return cdc.row_versions(Tables(spark, data_dir).row_changes, cut_lineage)

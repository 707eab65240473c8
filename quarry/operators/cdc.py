"""Change-data-capture: row-change log entries to SQL statements, entity maps, and replayed tables.

Entries carry before/after images as arrays of (name, value, is_key, updated).  Everything except the
resolution of key-changing updates is a single pass of column expressions and one keyed aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import snake_to_camel_expr

ROW_EVENTS = ["INSERT", "UPDATE", "DELETE"]


def row_changes(changes: DataFrame) -> DataFrame:
    """Row-level entries only (ROWDATA with INSERT, UPDATE or DELETE), redeliveries removed."""
    return (changes.dropDuplicates(["log_file", "log_pos"])
            .where((F.col("entry_type") == "ROWDATA") & F.col("event_type").isin(*ROW_EVENTS)))


def sql_literal(v: Column) -> Column:
    """NULL, or the text in single quotes with each quote doubled."""
    return F.when(v.isNull(), F.lit("NULL")).otherwise(F.concat(F.lit("'"), F.replace(v, F.lit("'"), F.lit("''")), F.lit("'")))


def _cols(c: str) -> Column:
    return F.coalesce(F.col(c), F.array())


def key_condition(image: str = "before_columns") -> Column:
    keys = F.filter(_cols(image), lambda c: F.coalesce(c["is_key"], F.lit(False)))
    parts = F.transform(keys, lambda c: F.when(c["value"].isNull(), F.concat(c["name"], F.lit(" IS NULL")))
                        .otherwise(F.concat(c["name"], F.lit(" = "), sql_literal(c["value"]))))
    return F.array_join(parts, " AND ")


def change_statements(changes: DataFrame) -> DataFrame:
    """One INSERT, UPDATE or DELETE statement per row change (log_file, log_pos, statement).

    UPDATE sets every after-column and matches on the before image's key columns.
    """
    ev = row_changes(changes)
    target = F.concat(F.col("schema_name"), F.lit("."), F.col("table_name"))
    after = _cols("after_columns")
    names = F.array_join(F.transform(after, lambda c: c["name"]), ", ")
    values = F.array_join(F.transform(after, lambda c: sql_literal(c["value"])), ", ")
    sets = F.array_join(F.transform(after, lambda c: F.concat(c["name"], F.lit(" = "), sql_literal(c["value"]))), ", ")
    cond = key_condition("before_columns")
    et = F.col("event_type")
    stmt = (F.when(et == "INSERT", F.concat(F.lit("INSERT INTO "), target, F.lit(" ("), names, F.lit(") VALUES ("), values, F.lit(")")))
            .when(et == "UPDATE", F.concat(F.lit("UPDATE "), target, F.lit(" SET "), sets, F.lit(" WHERE "), cond))
            .otherwise(F.concat(F.lit("DELETE FROM "), target, F.lit(" WHERE "), cond)))
    return ev.select("log_file", "log_pos", stmt.alias("statement"))


def entity_maps(changes: DataFrame) -> DataFrame:
    """Inserted or updated after images as maps with camelCase names (tenant_id -> tenantId)."""
    ev = row_changes(changes).where(F.col("event_type").isin("INSERT", "UPDATE") & (F.size(_cols("after_columns")) > 0))
    entity = F.map_from_entries(F.transform(F.col("after_columns"), lambda c: F.struct(snake_to_camel_expr(c["name"]).alias("k"),
                                                                                        c["value"].alias("v"))))
    return ev.select("log_file", "log_pos", "table_name", entity.alias("entity"))


def _key_of(image: str) -> Column:
    """The values of the key columns, NULL ones included, so that different keys stay apart."""
    return F.transform(F.filter(_cols(image), lambda c: F.coalesce(c["is_key"], F.lit(False))), lambda c: c["value"])


def _image_map(image: str) -> Column:
    return F.map_from_entries(F.transform(_cols(image), lambda c: F.struct(c["name"].alias("k"), c["value"].alias("v"))))


def key_events(changes: DataFrame) -> DataFrame:
    """Per-key view of the log.  kind: I insert, D delete, U update in place, O a key-changing update
    leaving its old key, M the same update arriving at its new key (``move`` ties O and M together)."""
    ev = row_changes(changes).select(
        "schema_name", "table_name", "log_file", "log_pos", "executed_at", "event_type",
        _key_of("before_columns").alias("kb"), _key_of("after_columns").alias("ka"),
        _image_map("after_columns").alias("image"))
    et = F.col("event_type")
    moved = (et == "UPDATE") & ~F.col("kb").eqNullSafe(F.col("ka"))
    rows = F.when(et == "INSERT", F.array(F.struct(F.lit("I").alias("kind"), F.col("ka").alias("key_values"))))
    rows = (rows.when(et == "DELETE", F.array(F.struct(F.lit("D").alias("kind"), F.col("kb").alias("key_values"))))
            .when(moved, F.array(F.struct(F.lit("O").alias("kind"), F.col("kb").alias("key_values")),
                                 F.struct(F.lit("M").alias("kind"), F.col("ka").alias("key_values"))))
            .otherwise(F.array(F.struct(F.lit("U").alias("kind"), F.col("kb").alias("key_values")))))
    return (ev.select("*", F.explode(rows).alias("e"))
            .select("schema_name", "table_name", "e.key_values", "e.kind", "log_file", "log_pos", "executed_at",
                    F.when(F.col("e.kind") != "O", F.col("image")).alias("image"),
                    F.struct("log_file", "log_pos").alias("move")))


def resolve_moves(ke: DataFrame, checkpoint) -> DataFrame:
    """Decide for every key-changing update whether it applied (its old key held a row at that time).

    A move applies if, on its old key, the latest earlier event that decides existence is an insert or
    an applied move-in; deletes and move-outs leave no row; move-ins that did not apply are skipped.
    Decisions only depend on earlier moves, so rounds of one window pass each settle them; only keys
    that moves leave take part.  ``checkpoint`` materialises each round's (small) decision table and
    cuts its lineage.  Returns (move, fired).
    """
    tk = ["schema_name", "table_name", "key_values"]
    outs = ke.where(F.col("kind") == "O")
    involved = ke.join(outs.select(*tk).distinct(), tk, "left_semi").select(*tk, "kind", "log_file", "log_pos", "move")
    decided = outs.select("move", F.lit(None).cast("boolean").alias("fired"))
    w = Window.partitionBy(*tk).orderBy("log_file", "log_pos").rowsBetween(Window.unboundedPreceding, -1)
    while True:  # each round settles at least the earliest open move
        cur = involved.join(decided.withColumnRenamed("fired", "__f"), "move", "left")
        status = (F.when(F.col("kind") == "I", "T").when(F.col("kind").isin("D", "O"), "F")
                  .when((F.col("kind") == "M") & F.coalesce(F.col("__f"), F.lit(False)), "T")
                  .when((F.col("kind") == "M") & F.col("__f").isNull(), "?"))
        prev = F.last(status, ignorenulls=True).over(w)
        step = cur.withColumn("__prev", prev).where(F.col("kind") == "O").select(
            "move", F.when(F.col("__prev") == "T", True).when(F.col("__prev") == "?", None).otherwise(False).alias("fired"))
        step = checkpoint(step)
        if step.where(F.col("fired").isNull()).count() == 0:
            return step
        decided = step


def snapshot_events(snapshot: DataFrame) -> DataFrame:
    """Rows of an earlier replay result as insert events at the position of their last change."""
    return snapshot.select("schema_name", "table_name", "key_values", F.lit("I").alias("kind"), "log_file", "log_pos", "executed_at",
                           F.col("columns").alias("image"), F.struct("log_file", "log_pos").alias("move"))


def applied_events(ke: DataFrame, checkpoint) -> DataFrame:
    """``ke`` without the arrivals of key changes that found no row."""
    fired = resolve_moves(ke, checkpoint)
    return (ke.join(fired.withColumnRenamed("fired", "__f"), "move", "left")
            .where((F.col("kind") != "M") | F.coalesce(F.col("__f"), F.lit(False))))


def row_versions(changes: DataFrame, checkpoint) -> DataFrame:
    """Every image that replaying the log stores, with the time span in which it was valid (open while current)."""
    ke = applied_events(key_events(changes), checkpoint)
    order = Window.partitionBy("schema_name", "table_name", "key_values").orderBy("log_file", "log_pos")
    exists = F.last(F.when(F.col("kind") != "U", F.col("kind").isin("I", "M")), ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    real = ke.withColumn("__exists", exists).where((F.col("kind") != "U") | F.col("__exists"))
    return real.withColumn("valid_to", F.lead("executed_at").over(order)).where(F.col("kind").isin("I", "M", "U")).select(
        "schema_name", "table_name", F.array_join("key_values", ",").alias("row_key"), F.col("image").alias("columns"),
        "log_file", "log_pos", F.col("executed_at").alias("valid_from"), "valid_to")


def replay(changes: DataFrame, checkpoint, snapshot: DataFrame | None = None) -> DataFrame:
    """Tables that result from applying the change log in (log_file, log_pos) order to empty tables.

    One row per stored row: schema_name, table_name, row_key, columns, the position and time of the last
    change applied to it, and key_values, the key's values as a list.  The final state of a key is its latest deciding event (insert or applied
    move-in = present; delete or move-out = absent) and the latest image set at or after it, found by
    one keyed aggregate.  ``snapshot`` (an earlier result) is the starting state instead of empty tables.
    """
    ke = key_events(changes)
    if snapshot is not None:
        ke = snapshot_events(snapshot).unionByName(ke)
    ke = applied_events(ke, checkpoint)
    pos = F.struct("log_file", "log_pos")
    deciding = F.col("kind").isin("I", "D", "O", "M")
    setting = F.col("kind").isin("I", "M", "U")
    g = ke.groupBy("schema_name", "table_name", "key_values").agg(
        F.max_by(F.struct("kind", "log_file", "log_pos"), F.when(deciding, pos)).alias("d"),
        F.max_by(F.struct("image", "log_file", "log_pos", "executed_at"), F.when(setting, pos)).alias("v"))
    return g.where(F.col("d.kind").isin("I", "M")).select(
        "schema_name", "table_name", F.array_join("key_values", ",").alias("row_key"), F.col("v.image").alias("columns"),
        "v.log_file", "v.log_pos", "v.executed_at", "key_values")

"""Ordered folds per key: logic that walks a key's rows in order and carries state from row to row.

Spark shuffles rows by key and sorts each partition by (key, order); a ``mapInPandas`` pass then walks
the keys of each Arrow batch in sequence.  Keys are independent, so the work spreads over all tasks;
the rows of one key are folded in one task.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def sorted_partition_fold(df: DataFrame, key: str, order: list[str], fold, schema: T.StructType) -> DataFrame:
    """Run ``fold(key_value, pandas rows of that key in order) -> list of output tuples`` for every key.

    Rows are hash-partitioned by ``key`` and sorted by (key, order) inside each partition; one Python
    call then handles a whole Arrow batch, walking its keys in sequence and carrying a key's rows over
    to the next batch when the key continues there.  Keys spread over all partitions; a single key
    stays in one task.
    """
    names = [f.name for f in schema.fields]

    def run(batches):
        pending = None
        for b in batches:
            if pending is not None:
                b = pd.concat([pending, b], ignore_index=True)
            if len(b) == 0:
                continue
            keys = b[key].to_numpy()
            last = keys[-1]
            tail_start = len(keys) - int(np.argmax((keys[::-1] != last))) if (keys != last).any() else 0
            done, pending = b.iloc[:tail_start], b.iloc[tail_start:]
            yield _fold_groups(done, key, fold, names)
        if pending is not None and len(pending):
            yield _fold_groups(pending, key, fold, names)

    ordered = df.repartition(key).sortWithinPartitions(key, *order)
    return ordered.mapInPandas(run, schema)


def _fold_groups(pdf: pd.DataFrame, key: str, fold, names) -> pd.DataFrame:
    rows = []
    if len(pdf):
        keys = pdf[key].to_numpy()
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        for lo, hi in zip(np.r_[0, cuts], np.r_[cuts, len(keys)]):
            rows.extend(fold(keys[lo], pdf.iloc[lo:hi]))
    return pd.DataFrame(rows, columns=names)


def delta_trigger_max(df: DataFrame, key: str, ts: str, measure: str, speed: str, threshold: float = 50.0,
                      keep_ms: int = 10_000, block_ms: int = 3_600_000) -> DataFrame:
    """Per key in ``ts`` order: the first row is the anchor; a row whose ``measure`` exceeds the anchor's
    by more than ``threshold`` fires and becomes the anchor.  Each firing reports the row with the
    highest ``speed`` among rows with fire_ts - keep_ms < ts <= fire_ts (earliest on ties).

    Output: key, fire_ts_ms, speed, distance (the chosen row's measure) and ts_ms of the chosen row.

    A key's rows are cut into blocks of time on separate tasks.  Each block first tells, for every anchor
    it may start with, the anchor it ends with; one walk over these short tables carries the anchor from
    block to block, and then every block fires on its own.
    """
    if block_ms < keep_ms:
        raise ValueError("block_ms must be at least keep_ms")
    rows = df.select(key, ts, measure, speed).withColumn("__blk", F.floor(F.col(ts) / block_ms).cast("bigint"))
    block_fields = [df.schema[key], T.StructField("__blk", T.LongType())]
    numbers = T.ArrayType(T.DoubleType())
    ends_schema = T.StructType([*block_fields, T.StructField("__first", T.DoubleType()), T.StructField("__highs", numbers), T.StructField("__ends", numbers)])
    out_schema = T.StructType([
        df.schema[key], T.StructField("fire_ts_ms", T.LongType()), T.StructField("speed", df.schema[speed].dataType),
        T.StructField("distance", T.DoubleType()), T.StructField("ts_ms", T.LongType())])

    def ends(k, pdf):
        measures = pdf[measure].to_numpy(dtype="float64").tolist()
        return [(k, pdf["__blk"].iat[0], measures[0], *last_anchors(measures, threshold))]

    def carry(batches):
        current = anchor = None
        for pdf in batches:
            starts = []
            for k, first, highs, last in zip(pdf[key].tolist(), pdf["__first"].tolist(), pdf["__highs"], pdf["__ends"]):
                if k != current:
                    current, anchor = k, first
                starts.append(anchor)
                fired = bisect_left(highs, True, key=lambda d: d - anchor > threshold)
                anchor = last[fired] if fired < len(last) else anchor
            yield pdf[[key, "__blk"]].assign(__anchor=starts)

    def fire(k, pdf):
        t, d = pdf[ts].to_numpy(dtype="int64"), pdf[measure].to_numpy(dtype="float64")
        start = int(np.searchsorted(t, pdf["__blk"].iat[0] * block_ms))
        fires, _ = delta_fires(t, d, pdf[speed].to_numpy(), pdf["__anchor"].iat[0], start, threshold, keep_ms)
        return [(k, *f) for f in fires]

    anchors = (_block_folds(rows, key, ts, ends, ends_schema).repartition(key).sortWithinPartitions(key, "__blk")
               .mapInPandas(carry, T.StructType([*block_fields, T.StructField("__anchor", T.DoubleType())])))
    # The last rows of a block may be the fastest before a firing in the next one.
    late = F.col(ts) >= (F.col("__blk") + 1) * block_ms - keep_ms
    lent = rows.withColumn("__blk", F.explode(F.when(late, F.array("__blk", F.col("__blk") + 1)).otherwise(F.array("__blk"))))
    return _block_folds(lent.join(anchors, [key, "__blk"]), key, ts, fire, out_schema)


def last_anchors(measures: list[float], threshold: float) -> tuple[list[float], list[float]]:
    """Where the anchor stands after ``measures``, for every anchor before them, as two rising lists.

    The first value of ``highs`` that exceeds the old anchor by more than ``threshold`` has the new anchor at its place
    in ``ends``; if none does, the anchor stays.  From each row a pointer leads to the next one that fires after it,
    so rows share their ends and the lists stay short.
    """
    later, places = [], []  # rows that are higher than all between, the nearest last
    end = [0.0] * len(measures)
    for i in range(len(measures) - 1, -1, -1):
        own = measures[i]
        following = bisect_left(later, True, key=lambda d: not d - own > threshold) - 1
        end[i] = end[places[following]] if following >= 0 else own
        while later and later[-1] <= own:
            later.pop()
            places.pop()
        later.append(own)
        places.append(i)
    highs, ends = later[::-1], [end[i] for i in reversed(places)]
    last = [i for i in range(len(ends)) if i + 1 == len(ends) or ends[i] != ends[i + 1]]
    return [highs[i] for i in last], [ends[i] for i in last]


def delta_fires(t, d, s, anchor, start: int, threshold: float, keep_ms: int):
    """Walk readings ``start..`` (sorted by time ``t``) from ``anchor``; return the firings as
    (fire_ts, speed, distance, ts) of the fastest reading in (fire_ts - keep_ms, fire_ts], earliest on
    ties, and the final anchor."""
    fires = []
    for i in range(start, len(d)):
        if d[i] - anchor > threshold:
            anchor = d[i]
            lo = int(np.searchsorted(t, t[i] - keep_ms, side="right"))
            j = lo + int(np.argmax(s[lo:i + 1]))
            fires.append((int(t[i]), s[j].item() if hasattr(s[j], "item") else s[j], float(d[j]), int(t[j])))
    return fires, anchor


# The automaton of the machine-event monitor: (state, event) -> next state.
MACHINE_TRANSITIONS = {
    ("Initial", "a"): "W", ("Initial", "c"): "X", ("W", "b"): "Y", ("X", "b"): "Y",
    ("X", "d"): "Z", ("Y", "e"): "Z", ("Z", "g"): "Terminal",
}


def automaton_alerts(df: DataFrame, key: str, order: str, event: str, transitions: dict = None,
                     initial: str = "Initial", terminal: str = "Terminal", keep: list[str] | None = None) -> DataFrame:
    """Run one automaton per key over its events in ``order`` and emit every invalid transition.

    A valid event moves the state; reaching ``terminal`` resets it to ``initial``.  An event with no
    transition emits (key, kept columns, state, event) and leaves the state unchanged.
    """
    transitions = transitions or MACHINE_TRANSITIONS
    keep = keep or []
    fields = [T.StructField(key, df.schema[key].dataType)] + [T.StructField(c, df.schema[c].dataType) for c in keep]
    out_schema = T.StructType(fields + [T.StructField("state", T.StringType()),
                                        T.StructField(event, df.schema[event].dataType)])

    def fold(k, pdf):
        state = initial
        out = []
        kept = [pdf[c].tolist() for c in keep]
        for i, e in enumerate(pdf[event].tolist()):
            nxt = transitions.get((state, e))
            if nxt is None:
                out.append((k, *[col[i] for col in kept], state, e))
            else:
                state = initial if nxt == terminal else nxt
        return out

    cols = list(dict.fromkeys([key, order, event] + keep))
    return sorted_partition_fold(df.select(*cols), key, [order], fold, out_schema)


def automaton_alerts_split(df: DataFrame, key: str, order: str, event: str, transitions: dict = None,
                           initial: str = "Initial", terminal: str = "Terminal", keep: list[str] | None = None,
                           block: int = 1 << 16) -> DataFrame:
    """``automaton_alerts`` for keys that may hold a large share of rows.

    A key's events are cut into blocks of ``block`` consecutive ``order`` values, spread over the tasks.
    ``_started_blocks`` finds the state each block starts in; then every block is replayed from there and
    emits its alerts.  Results equal the single-pass fold.
    """
    transitions, keep = transitions or MACHINE_TRANSITIONS, keep or []
    started = _started_blocks(df, key, order, event, transitions, initial, terminal, keep, block)
    fields = [df.schema[key]] + [df.schema[c] for c in keep]
    schema = T.StructType(fields + [T.StructField("state", T.StringType()), T.StructField(event, df.schema[event].dataType)])

    def replay(k, pdf):
        events, kept = pdf[event].tolist(), [pdf[c].tolist() for c in keep]
        run = _run(pdf["__start"].iat[0], events, transitions, initial, terminal)
        return [(k, *(c[i] for c in kept), before, events[i]) for i, (before, after) in enumerate(run) if after is None]

    return _block_folds(started, key, order, replay, schema)


def automaton_status_split(df: DataFrame, key: str, order: str, event: str, ts: str, transitions: dict = None,
                           initial: str = "Initial", terminal: str = "Terminal", block: int = 1 << 16) -> DataFrame:
    """Per key, where the automaton of ``automaton_alerts_split`` stands after the last event.

    Returns the key, state, state_since (``ts`` of the last event with a transition), events, completed_runs
    (times ``terminal`` was reached) and invalid_events.
    """
    transitions = transitions or MACHINE_TRANSITIONS
    started = _started_blocks(df, key, order, event, transitions, initial, terminal, [ts], block)
    schema = T.StructType([df.schema[key], T.StructField("__blk", T.LongType()), T.StructField("state", T.StringType()),
                           T.StructField("state_since", df.schema[ts].dataType), T.StructField("events", T.LongType()),
                           T.StructField("completed_runs", T.LongType()), T.StructField("invalid_events", T.LongType())])

    def summarise(k, pdf):
        start = pdf["__start"].iat[0]
        run = list(_run(start, pdf[event].tolist(), transitions, initial, terminal))
        good = [i for i, (_, after) in enumerate(run) if after is not None]
        last = run[good[-1]][1] if good else start
        return [(k, pdf["__blk"].iat[0], initial if last == terminal else last, pdf[ts].iat[good[-1]] if good else None,
                 len(run), sum(run[i][1] == terminal for i in good), len(run) - len(good))]

    changed = F.when(F.col("state_since").isNotNull(), F.col("__blk"))
    return _block_folds(started, key, order, summarise, schema).groupBy(key).agg(
        F.max_by("state", "__blk").alias("state"), F.max_by("state_since", changed).alias("state_since"),
        *[F.sum(c).alias(c) for c in ("events", "completed_runs", "invalid_events")])


def _run(state: str, events: list, transitions: dict, initial: str, terminal: str):
    """(state before, state after) of each event; after an event without a transition, None, the state stays."""
    for e in events:
        after = transitions.get((state, e))
        yield state, after
        if after is not None:
            state = initial if after == terminal else after


def _started_blocks(df: DataFrame, key: str, order: str, event: str, transitions: dict, initial: str, terminal: str,
                    keep: list[str], block: int) -> DataFrame:
    """The events with their block and the state in which it starts.

    Each block is first summed up as a map from start state to end state, as an automaton has few states.
    One walk over a key's maps in order then carries its state from block to block.
    """
    states = sorted({s for s, _ in transitions} | {t for t in transitions.values() if t != terminal} | {initial})
    blocks = df.select(*dict.fromkeys([key, order, event, *keep]), F.floor(F.col(order) / block).cast("bigint").alias("__blk"))
    ends_schema = T.StructType([df.schema[key], T.StructField("__blk", T.LongType()), T.StructField("__ends", T.ArrayType(T.StringType()))])
    start_schema = T.StructType([df.schema[key], T.StructField("__blk", T.LongType()), T.StructField("__start", T.StringType())])

    def ends(k, pdf):
        events, out = pdf[event].tolist(), []
        for state in states:
            for before, after in _run(state, events, transitions, initial, terminal):
                state = before if after is None else initial if after == terminal else after
            out.append(state)
        return [(k, pdf["__blk"].iat[0], out)]

    def carry(batches):
        current, state = None, initial
        for pdf in batches:
            starts = []
            for k, own in zip(pdf[key].tolist(), pdf["__ends"]):
                if k != current:
                    current, state = k, initial
                starts.append(state)
                state = own[states.index(state)]
            yield pdf[[key, "__blk"]].assign(__start=starts)

    maps = _block_folds(blocks, key, order, ends, ends_schema)
    starts = maps.repartition(key).sortWithinPartitions(key, "__blk").mapInPandas(carry, start_schema)
    return blocks.join(starts, [key, "__blk"])


def _block_folds(b: DataFrame, key: str, order: str, fold, schema) -> DataFrame:
    """Fold each (key, block) group in order: rows are partitioned by (key, block) so a hot key's
    blocks land on different tasks."""
    names = [f.name for f in schema.fields]

    def run(batches):
        pending = None
        for pdf in batches:
            if pending is not None:
                pdf = pd.concat([pending, pdf], ignore_index=True)
            if len(pdf) == 0:
                continue
            kb = list(zip(pdf[key].tolist(), pdf["__blk"].tolist()))
            last = kb[-1]
            cut = len(kb)
            while cut > 0 and kb[cut - 1] == last:
                cut -= 1
            yield _fold_blocks(pdf.iloc[:cut], kb[:cut], fold, names)
            pending = pdf.iloc[cut:]
        if pending is not None and len(pending):
            yield _fold_blocks(pending, list(zip(pending[key].tolist(), pending["__blk"].tolist())), fold, names)

    return b.repartition(key, "__blk").sortWithinPartitions(key, "__blk", order).mapInPandas(run, schema)


def _fold_blocks(pdf, kb, fold, names):
    rows = []
    lo = 0
    for i in range(1, len(kb) + 1):
        if i == len(kb) or kb[i] != kb[lo]:
            rows.extend(fold(kb[lo][0], pdf.iloc[lo:i]))
            lo = i
    return pd.DataFrame(rows, columns=names)


def iterate_pairs(a, b, limit: int = 100, max_steps: int | None = None):
    """Column expressions for the feedback loop (a, b) -> (b, a + b): steps until a or b reaches
    ``limit`` (at least one step), and the final pair.  ``aggregate`` over a step sequence keeps the loop
    inside the JVM.  For start values of at least 1 the pair grows at least as fast as the Fibonacci
    numbers, so log_phi(limit) + 3 steps always suffice; that is the default bound.
    """
    import math
    if max_steps is None:
        max_steps = int(math.ceil(math.log(max(limit, 2)) / math.log((1 + 5 ** 0.5) / 2))) + 3
    init = F.struct(a.cast("bigint").alias("a"), b.cast("bigint").alias("b"), F.lit(0).alias("steps"),
                    F.lit(False).alias("done"))

    def step(acc, _):
        stop = acc["done"]
        na = F.when(stop, acc["a"]).otherwise(acc["b"])
        nb = F.when(stop, acc["b"]).otherwise(acc["a"] + acc["b"])
        ns = F.when(stop, acc["steps"]).otherwise(acc["steps"] + 1)
        return F.struct(na.alias("a"), nb.alias("b"), ns.alias("steps"), (stop | (na >= limit) | (nb >= limit)).alias("done"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(max_steps)), init, step)

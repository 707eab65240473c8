"""Near-duplicate embeddings by lattice hashing.

Several random projections take each vector to eight dimensions, where the nearest point of the E8 lattice
is its cell; the next nearest cells are probed too.  Vectors that share a cell are compared by cosine in
double precision, so every link is true.  With these settings about one in ten thousand pairs at cosine 0.93
shares no cell and is missed, and fewer above that; smaller cells compare less but miss far more.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.simhash import join_roots
from quarry.operators.graph import connected_components
from quarry.session import cut_lineage, stored

COSINE = 0.93
TABLES, PROBES, SCALE = 8, 2, 0.65
_CELL_ROWS, _PAIRS = 2000, 200_000

# The 240 shortest steps between points of the lattice.
_STEPS = np.array([*([s if k == i else t if k == j else 0 for k in range(8)]
                     for i, j in combinations(range(8), 2) for s, t in product((1, -1), repeat=2)),
                   *(x for x in product((0.5, -0.5), repeat=8) if sum(v < 0 for v in x) % 2 == 0)])


def nearest_lattice_points(y: np.ndarray) -> np.ndarray:
    """The nearest E8 point of each row: all coordinates whole, or all halfway between, with an even sum."""
    def even(x: np.ndarray) -> np.ndarray:
        near = np.rint(x)
        odd = np.flatnonzero(near.sum(axis=1) % 2)
        left = x[odd] - near[odd]
        worst = np.abs(left).argmax(axis=1)
        rows = np.arange(len(odd))
        near[odd, worst] += np.where(left[rows, worst] > 0, 1, -1)
        return near

    whole, halves = even(y), even(y - 0.5) + 0.5
    closer = ((y - whole) ** 2).sum(axis=1) <= ((y - halves) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, halves)


def lattice_cells(unit: np.ndarray, tables: int = TABLES, probes: int = PROBES, scale: float = SCALE) -> np.ndarray:
    """Numbers of the cells of each unit vector: its own and ``probes`` neighbours in each table."""
    luck, out = np.random.default_rng(unit.shape[1]), []
    mix = luck.integers(1, 1 << 62, 8) | 1
    for table in range(tables):
        y = unit @ luck.standard_normal((unit.shape[1], 8)) * scale + luck.random(8)
        own = nearest_lattice_points(y)
        next_best = np.argsort(-((y - own) @ _STEPS.T), axis=1, kind="stable")[:, :probes]
        cells = np.concatenate([own[:, None], own[:, None] + _STEPS[next_best]], axis=1)
        with np.errstate(over="ignore"):
            out.append((np.rint(2 * cells).astype(np.int64) * mix).sum(axis=2) * tables + table)
    return np.concatenate(out, axis=1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    large = np.abs(vectors).max(axis=1, keepdims=True)  # first, so that squares neither vanish nor overflow
    vectors = vectors / large
    return vectors / np.sqrt((vectors ** 2).sum(axis=1, keepdims=True))


def _with_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.array([len(x) for x in batch.column("vector").to_pylist()])
        for size in np.unique(sizes):
            own = batch.filter(pa.array(sizes == size))
            unit = _unit(np.array(own.column("vector").to_pylist(), np.float64))
            cells = pa.array(list(lattice_cells(unit)), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*own.columns, cells], [*own.schema.names, "cells"])


def _cell_links(table: dict[str, np.ndarray], least: float) -> tuple[np.ndarray, np.ndarray]:
    """Linked pairs of rows that meet in one group, each only in the lowest cell that both are in.

    Rows are sorted by group and side; a group compares its rows of ``side`` 0 with those of side 1, or, where both
    sides are the same, every row with the later ones.
    """
    group, same, side = table["group"], table["same"], table["side"]
    ends = np.searchsorted(group, group, side="right")
    begins = np.arange(len(group)) + 1
    partners = np.where(same | (side == 0), ends - begins, 0)
    left, right = [], []
    row, done = 0, np.append(0, np.cumsum(partners))
    while row < len(group):
        stop = max(row + 1, int(np.searchsorted(done, done[row] + _PAIRS, side="right")) - 1)
        counts = partners[row:stop]
        i = np.repeat(np.arange(row, stop), counts)
        j = np.arange(len(i)) - np.repeat(done[row:stop] - done[row], counts) + i + 1
        row = stop
        across = same[i] | (side[i] != side[j])
        i, j = i[across], j[across]
        close = np.einsum("ij,ij->i", table["unit"][i], table["unit"][j]) >= least
        i, j = i[close], j[close]
        for at in range(0, len(i), 20_000):
            a, b = i[at:at + 20_000], j[at:at + 20_000]
            cells = table["cells"][a]
            shared = (cells[:, :, None] == table["cells"][b][:, None, :]).any(axis=2)
            first = np.where(shared, cells, np.iinfo(np.int64).max).min(axis=1) == table["cell"][a]
            left.append(a[first])
            right.append(b[first])
    return (np.concatenate(left), np.concatenate(right)) if left else (np.zeros(0, np.int64),) * 2


def link_embeddings(embeddings: DataFrame, vector: str = "embedding", vec_id: str = "vec_id", label: str = "label",
                    cosine: float = COSINE) -> DataFrame:
    """(vec_id, n_links, component_id) of every row.

    Only vectors with equal labels link, if their cosine reaches ``cosine``.  ``n_links`` counts the other
    rows linked directly; ``component_id`` is the smallest id reachable.  A null label links with nothing,
    nor does a vector that is null, empty, zero, or holds a null or non-finite number.  Equal vectors are
    compared as one and counted as many.
    """
    rows = embeddings.select(F.col(vec_id).alias("vec_id"), F.col(label).cast("string").alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = F.coalesce(sound & F.col("label").isNotNull(), F.lit(False))
    distinct = stored(rows.where(usable).groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
                      .withColumn("number", F.monotonically_increasing_id())
                      .mapInArrow(_with_cells, "label string, vector array<double>, id long, copies long, number long, cells array<bigint>"),
                      "lattice-cells")

    # A cell with many rows is dealt into parts, and every two parts meet in a task of their own.
    keys = distinct.select("*", F.explode("cells").alias("cell"))
    crowded = (keys.groupBy("label", "cell").count().where(F.col("count") > _CELL_ROWS)
               .select("label", "cell", F.ceil(F.col("count") / _CELL_ROWS).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("number"), F.col("parts")).cast("int")
    dealt = (keys.join(crowded, ["label", "cell"], "left").withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn("part", part)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
             .withColumn("group", F.xxhash64("label", "cell", "low", "high", F.size("vector")))
             .select("group", "cell", "number", "copies", "cells", "vector", (F.col("low") == F.col("high")).alias("same"),
                     (F.col("part") == F.col("high")).cast("int").alias("side")))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _whole_groups(batches):
            number, copies = run.column("number").to_numpy(), run.column("copies").to_numpy()
            lists = run.column("vector").to_pylist()
            sizes = np.array([len(x) for x in lists])
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                table = {c: run.column(c).to_numpy(zero_copy_only=False)[own] for c in ("group", "cell", "same", "side")}
                table["cells"] = np.array([run.column("cells")[i].as_py() for i in own.tolist()])
                table["unit"] = _unit(np.array([lists[i] for i in own.tolist()], np.float64))
                i, j = (own[x] for x in _cell_links(table, cosine))
                if not len(i):
                    continue
                names, at = np.unique(number[np.concatenate([i, j])], return_inverse=True)
                links, roots = np.zeros(len(names), np.int64), np.arange(len(names))
                np.add.at(links, at, np.concatenate([copies[j], copies[i]]))
                join_roots(roots, *np.split(at, 2))
                yield pa.RecordBatch.from_pydict({"number": pa.array(names), "links": pa.array(links), "root": pa.array(names[roots])})

    found = stored(dealt.repartition("group").sortWithinPartitions("group", "side")
                   .mapInArrow(compared, "number long, links long, root long"), "lattice-links")
    links = found.groupBy("number").agg(F.sum("links").alias("links"))
    groups = connected_components(links.select(F.col("number").alias("id")),
                                  found.select(F.col("root").alias("src"), F.col("number").alias("dst")), cut_lineage)
    classes = (distinct.join(links, "number", "left").join(groups.withColumnRenamed("id", "number"), "number", "left")
               .withColumn("component", F.coalesce("component", "number")))
    smallest = classes.groupBy("component").agg(F.min("id").alias("component_id"))
    known = classes.join(smallest, "component").select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    keyed = rows.withColumn("vector", F.when(usable, F.col("vector")))
    return keyed.join(known, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def _whole_groups(batches: Iterator[pa.RecordBatch], rows: int = 20_000) -> Iterator[pa.RecordBatch]:
    """Batches of about ``rows`` rows or more that never split a group of the sorted column ``group``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            joined = pa.concat_batches(held)
            group = joined.column("group").to_numpy()
            last = int(np.searchsorted(group, group[-1]))
            if last:
                yield joined.slice(0, last)
            held = [joined.slice(last)]
    if held:
        yield pa.concat_batches(held)

"""Pack tokenised documents into as few fixed-length sequences as possible.

Documents of equal length are interchangeable, so the packing problem is one count per length, whatever
the size of the corpus.  A grouping genetic algorithm solves it on islands, one task each: a child takes
whole well-filled sequences from one parent, then those of the other that the remaining documents allow,
and best-fits the rest.  After every epoch each island sends its best packing to the next one.  The
winning packing is a short list of patterns; the pieces then take their places by their rank among those
of equal length.
"""

from __future__ import annotations

import random
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.words import byte_bpe, default_tokenizer, encode_text
from quarry.session import stored

CAPACITY, END_ID = 1024, 2
ISLANDS, EPOCHS, CHILDREN, POPULATION = 6, 3, 6, 4

Packing = Counter  # tuple of lengths, longest first -> number of sequences filled so


def best_fit(packing: Packing, lengths: dict[int, int], capacity: int, order: list[int]) -> Packing:
    """Add ``lengths`` (length to count) to a packing, in ``order``, each where the least room is left over."""
    room: dict[int, Packing] = defaultdict(Counter)
    for pattern, n in packing.items():
        room[capacity - sum(pattern)][pattern] += n
    free = sorted(room)
    for length in order:
        left = lengths.get(length, 0)
        while left:
            at = bisect_left(free, length)
            if at < len(free):
                space = free[at]
                pattern, n = next(iter(room[space].items()))
                used = min(n, left)
                if n == used:
                    del room[space][pattern]
                    if not room[space]:
                        del room[space], free[at]
                else:
                    room[space][pattern] = n - used
                grown, space = tuple(sorted((*pattern, length), reverse=True)), space - length
            else:
                used = -(-left // (capacity // length))  # as many new sequences as these pieces need
                grown, space = (length,), capacity - length
            if space not in room:
                insort(free, space)
            room[space][grown] += used
            left -= used
    return Packing({p: n for patterns in room.values() for p, n in patterns.items()})


def inject(packing: Packing, lengths: dict[int, int], child: Packing, share: float, spare: int, capacity: int,
           luck: random.Random) -> None:
    """Move whole sequences with at most ``spare`` unused places into ``child``, as far as the remaining
    documents allow, and take their documents from ``lengths``."""
    for pattern, n in packing.items():
        if capacity - sum(pattern) > spare:
            continue
        n = sum(luck.random() < share for _ in range(n)) if n < 8 else int(n * share)
        need = Counter(pattern)
        n = min(n, *(lengths[k] // m for k, m in need.items()))
        if n > 0:
            child[pattern] += n
            for k, m in need.items():
                lengths[k] -= m * n


def fitness(packing: Packing, capacity: int) -> tuple[int, float]:
    """Fewest sequences first; among equals, the fuller their full ones, the better."""
    return packing.total(), -sum(n * (sum(p) / capacity) ** 2 for p, n in packing.items())


def evolve(population: list[Packing], lengths: dict[int, int], capacity: int, luck: random.Random) -> list[Packing]:
    """One epoch of an island; the result is sorted, best first."""
    longest_first = sorted(lengths, reverse=True)
    least = -(-sum(k * n for k, n in lengths.items()) // capacity)
    while len(population) < POPULATION:
        blur = luck.choice((0, 0, 8, 64))
        population.append(best_fit(Packing(), lengths, capacity, sorted(longest_first, key=lambda k: -k - luck.random() * blur)))
    for _ in range(CHILDREN):
        population = sorted(population, key=lambda p: fitness(p, capacity))[:POPULATION]
        if population[0].total() <= least:
            break
        one, two = population[0], luck.choice(population[1:])
        child, rest = Packing(), dict(lengths)
        inject(one, rest, child, luck.uniform(0.5, 0.95), luck.choice((0, 0, 1, 2)), capacity, luck)
        inject(two, rest, child, 1.0, 0, capacity, luck)
        blur = luck.choice((0, 16, 128))
        population.append(best_fit(child, rest, capacity, sorted(longest_first, key=lambda k: -k - luck.random() * blur)))
    return sorted(population, key=lambda p: fitness(p, capacity))[:POPULATION]


def pack_lengths(spark, lengths: dict[int, int], capacity: int = CAPACITY) -> Packing:
    """Best packing found for ``lengths`` (length to count).  The state of an island holds at most a few
    patterns per length and room, so neither it nor the result grows with the number of documents."""
    if not lengths:
        return Packing()
    schema = "island int, patterns array<array<int>>, counts array<long>"

    def epoch(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        own = [Packing({tuple(map(int, p)): int(n) for p, n in zip(r.patterns, r.counts, strict=True)})
               for r in rows.itertuples() if len(r.counts)]
        seed = crc32(repr(sorted((key[0], p.total(), len(p)) for p in own or [Packing()])).encode()) + int(key[0])
        best = evolve(own, lengths, capacity, random.Random(seed))
        sent = [(key[0], p) for p in best] + [((key[0] + 1) % ISLANDS, best[0])]
        return pd.DataFrame([(i, [list(k) for k in p], list(p.values())) for i, p in sent], columns=["island", "patterns", "counts"])

    islands = spark.createDataFrame([(i, [], []) for i in range(ISLANDS)], schema)
    for _ in range(EPOCHS):
        islands = islands.groupBy("island").applyInPandas(epoch, schema)
    fewest = F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)
    best = islands.orderBy(fewest, F.size("counts"), "island").select("patterns", "counts").first()
    return Packing({tuple(p): n for p, n in zip(best["patterns"], best["counts"], strict=True)})


def token_pieces(documents: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, end_id: int = END_ID,
                 with_ids: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32[, ids]) of every document's ids and ``end_id``.

    Only documents longer than ``capacity`` are cut; their first piece is the short one.  ``block`` and
    ``place`` number the pieces of equal length within the task that made them.
    """
    path = tokenizer or default_tokenizer()
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "block", "place"] + ["ids"] * with_ids
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, block int, place long" + ", ids array<int>" * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, end, block = byte_bpe(path), np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId()
        places: Counter = Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = encode_text(encoding, text or "") + end
                total = len(ids) // 4
                first = total % capacity or capacity
                for piece, stop in enumerate(range(first, total + 1, capacity)):
                    start = max(0, stop - capacity) if piece else 0
                    own = ids[4 * start:4 * stop]
                    rows.append((doc_id, piece, start, stop - start, crc32(own), block, places[stop - start],
                                 *([np.frombuffer(own, "<i4")] if with_ids else [])))
                    places[stop - start] += 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names).cast(_arrow(with_ids))

    return documents.select("doc_id", "text").mapInArrow(cut, schema)


def _arrow(with_ids: bool) -> pa.Schema:
    whole = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
             ("ids_crc32", pa.int64()), ("block", pa.int32()), ("place", pa.int64())]
    return pa.schema(whole + [("ids", pa.list_(pa.int32()))] * with_ids)


def pack_documents(documents: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, end_id: int = END_ID,
                   with_ids: bool = False) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and its gapless ``offset`` there.

    Null texts count as empty and still give the end id.  Repeated rows and ids are packed like others.
    An empty table gives an empty result.
    """
    spark = documents.sparkSession
    pieces = stored(token_pieces(documents, tokenizer, capacity, end_id, with_ids), "pieces")
    tallies = pieces.groupBy("length", "block").agg(F.count(F.lit(1)).alias("n"))
    lengths = {r["length"]: r["n"] for r in tallies.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    packing = pack_lengths(spark, lengths, capacity)

    # For each length, its slots in order: the first rank of a run of sequences of one pattern, and where they lie.
    slots, taken, sequence = [], Counter(), 0
    for pattern, n in packing.items():
        offset = 0
        for length in pattern:
            slots.append((length, taken[length], sequence, offset))
            taken[length] += n
            offset += length
        sequence += n
    table = np.array(sorted(slots), np.int64).reshape(-1, 4)
    shared = spark.sparkContext.broadcast(table)

    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = tallies.select("length", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "block"]).withColumn("rank", F.col("before") + F.col("place"))
    kept = [c for c in pieces.columns if c not in ("block", "place")]

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = shared.value
        keys = runs[:, 0] << 48 | runs[:, 1]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            run = runs[np.searchsorted(keys, length << 48 | rank, side="right") - 1]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(run[:, 2] + rank - run[:, 1]), pa.array(run[:, 3])],
                                             [*kept, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.select(kept).schema)
    return ranked.select(*kept, "rank").mapInArrow(placed, f"{schema}, sequence_id long, offset long")

"""The best documents for every item of a set, with the work that items share done once.

Items hold many of the same words.  Sets of words that several items share become nodes of a graph: each node
adds up two earlier ones, and an item adds up what is left of it.  For each batch of documents every node is
evaluated once, so a shared set costs one addition per document however many items hold it.  Scores are whole
numbers, so the order of additions changes nothing.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import stored

TOP = 50
BLOCK_TERMS, GROUP_ITEMS, BATCH_DOCUMENTS = 1_000_000, 256, 512
_ROWS = 500

# Terms are runs of ASCII letters and digits and of all other characters; only A-Z are lower-cased.
_SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
_TERMS = bytes.maketrans(_SEPARATORS + bytes(range(65, 91)), b" " * len(_SEPARATORS) + bytes(range(97, 123)))


def text_terms(text: bytes | None) -> list[bytes]:
    """Terms of a UTF-8 text, with repeats."""
    return (text or b"").translate(_TERMS).split()


def share_sums(items: list[list[int]], terms: int) -> tuple[np.ndarray, list[list[int]]]:
    """Pairs of nodes whose sums several items share, and the nodes that each item adds up.

    Nodes below ``terms`` are the terms; node ``terms + i`` is the sum of the i-th pair.  Terms that many items hold
    come first in each, so shared sets lie side by side; side by side is where pairs are looked for, again and
    again until none repeats.
    """
    held = Counter(t for own in items for t in own)
    left = [sorted(own, key=lambda t: (-held[t], t)) for own in items]
    pairs: list[tuple[int, int]] = []
    while True:
        seen = Counter(p for own in left for p in zip(own, own[1:], strict=False))
        number: dict[tuple[int, int], int] = {}
        joined, repeats = [], False
        for own in left:
            new, i = [], 0
            while i < len(own):
                pair = tuple(own[i:i + 2])
                if len(pair) == 2 and seen[pair] > 1 and (i + 2 >= len(own) or seen[pair] >= seen[tuple(own[i + 1:i + 3])]):
                    new.append(number.setdefault(pair, terms + len(pairs) + len(number)))
                    i, repeats = i + 2, True
                else:
                    new.append(own[i])
                    i += 1
            joined.append(new)
        if not repeats:
            return np.array(pairs, np.int64).reshape(-1, 2), left
        pairs += number
        left = joined


class SharedItems:
    """Some items as a graph of sums over their own terms."""

    def __init__(self, numbers: list[int], items: list[np.ndarray]):
        self.numbers = np.array(numbers, np.int64)
        self.terms = np.unique(np.concatenate(items))
        self.pairs, self.parts = share_sums([np.searchsorted(self.terms, own).tolist() for own in items], len(self.terms))

    def scores(self, impacts: np.ndarray) -> np.ndarray:
        """Score of each item (row) for each document (column), from the impact of each term (row) on it."""
        nodes = np.empty((len(self.terms) + len(self.pairs), impacts.shape[1]), np.int64)
        nodes[:len(self.terms)] = impacts
        for i, (a, b) in enumerate(self.pairs.tolist(), len(self.terms)):
            np.add(nodes[a], nodes[b], out=nodes[i])
        return np.array([nodes[own].sum(axis=0) for own in self.parts])


class _Best:
    """The ``top`` best documents of each item so far; ties go to smaller ids, then to earlier rows."""

    def __init__(self, items: int, top: int):
        self.top, self.least = top, np.ones(items, np.int64)
        self.held: list[tuple[np.ndarray, ...]] = []

    def add(self, items: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        row, column = np.nonzero(scores >= self.least[items][:, None])
        self.held.append((items[row], scores[row, column], ids[column]))
        if sum(len(x[0]) for x in self.held) > 4 * self.top * len(self.least):
            self.cut()

    def cut(self) -> tuple[np.ndarray, ...]:
        item, score, ids = (np.concatenate(x) for x in zip(*self.held, strict=True))
        order = np.lexsort((ids, -score, item))
        item, score, ids = item[order], score[order], ids[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        last = place == self.top - 1
        self.least[item[last]] = score[last]
        good = place < self.top
        self.held = [(item[good], score[good], ids[good])]
        return self.held[0]


def rank_documents(documents: DataFrame, items: DataFrame, top: int = TOP, text: str = "text", doc_id: str = "doc_id",
                   item_id: str = "item_id") -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` best documents for each row of ``items`` (item_id, text).

    With N documents that hold a term, L terms in all of them with repeats, and df of them holding a term, its
    weight w is floor(1000 ln((2N + 2) / (2df + 1))).  A document with n terms, tf of them this one, scores
    w * (10**9 tf div (1000 tf + 20 m)) for it, where m = 50 + 50 n N div L.  Each distinct term of an item counts
    once.  Documents that share no weighted term with an item give no row for it; ties go to smaller ids.

    Null texts hold no terms.  Rows with equal document ids are documents of their own; a null id comes after all
    others in a tie.  Rows of ``items`` with the same id are one item with the terms of all.
    """
    spark, last = documents.sparkSession, (1 << 63) - 1
    asked = items.select(F.col(item_id).alias("item"), F.col(text).cast("binary").alias("text"))

    def item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [sorted(set(text_terms(t))) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("item"), pa.array(own, pa.list_(pa.binary()))], ["item", "terms"])

    kind = asked.schema["item"].dataType.simpleString()
    known = stored(asked.mapInArrow(item_terms, f"item {kind}, terms array<binary>").select("item", F.explode("terms").alias("term"))
                   .groupBy("item").agg(F.collect_set("term").alias("terms")).withColumn("number", F.monotonically_increasing_id()), "item-terms")
    blocks = 1 + (known.agg(F.sum(F.size("terms"))).first()[0] or 0) // BLOCK_TERMS
    best = None
    for block in range(blocks):  # one, but for very large sets; each is small enough to send to every task
        own = known.where(F.pmod(F.xxhash64("number"), F.lit(blocks)) == block).orderBy("item").select("number", "terms").toArrow()
        found = _rank_block(documents.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(last)).alias("doc_id"), F.col(text).cast("binary").alias("text")),
                            own["number"].to_pylist(), own["terms"].to_pylist(), top)
        found = stored(found, "ranked") if blocks > 1 else found
        best = found if best is None else best.unionByName(found)
    order = Window.partitionBy("number").orderBy(F.desc("score"), "doc_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(known.select("number", "item"), "number").select(
        F.col("item").alias("item_id"), "rank", F.when(F.col("doc_id") != last, F.col("doc_id")).alias("doc_id"), "score")


def _rank_block(documents: DataFrame, numbers: list[int], items: list[list[bytes]], top: int) -> DataFrame:
    """(number, score, doc_id): for each item the best documents of every task."""
    context = documents.sparkSession.sparkContext
    terms = {t: i for i, t in enumerate(sorted(set().union(*items)))}
    vocabulary = context.broadcast(terms)

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in batches:
            for part in (batch.slice(i, _ROWS) for i in range(0, batch.num_rows, _ROWS)):
                split = [text_terms(t) for t in part.column("text").to_pylist()]
                counted = [Counter(filter(None.__ne__, map(known.get, own))) for own in split]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "length": pa.array(list(map(len, split)), pa.int64()),
                    "terms": pa.array([list(c) for c in counted], pa.list_(pa.int32())),
                    "counts": pa.array([list(c.values()) for c in counted], pa.list_(pa.int32()))})

    words = stored(documents.mapInArrow(count_terms, "doc_id long, length long, terms array<int>, counts array<int>").where("length > 0"), "document-terms")
    total, length = words.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = words.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()  # at most one row per term of the block
    held = np.zeros(len(terms), np.int64)
    held[holding["term"].to_numpy()] = holding["count"].to_numpy()
    weights = np.array([floor(1000 * log((2 * total + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)
    groups = [SharedItems(list(range(at, min(at + GROUP_ITEMS, len(items)))), [np.array([terms[t] for t in own]) for own in items[at:at + GROUP_ITEMS]])
              for at in range(0, len(items), GROUP_ITEMS)]
    shared = context.broadcast((np.array(numbers, np.int64), weights, groups))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, weights, groups = shared.value
        best = _Best(len(numbers), top)
        for batch in batches:
            for part in (batch.slice(i, BATCH_DOCUMENTS) for i in range(0, batch.num_rows, BATCH_DOCUMENTS)):
                lists, counts = part.column("terms"), part.column("counts").flatten().to_numpy().astype(np.int64)
                document, term = np.repeat(np.arange(part.num_rows), np.diff(lists.offsets.to_numpy())), lists.flatten().to_numpy()
                norm = 50 + 50 * part.column("length").to_numpy() * total // length
                impact = weights[term] * (1_000_000_000 * counts // (1000 * counts + 20 * norm[document]))
                ids = part.column("doc_id").to_numpy()
                for group in groups:
                    at = np.minimum(np.searchsorted(group.terms, term), len(group.terms) - 1)
                    own = group.terms[at] == term
                    impacts = np.zeros((len(group.terms), part.num_rows), np.int64)
                    impacts[at[own], document[own]] = impact[own]
                    best.add(group.numbers, group.scores(impacts), ids)
        if best.held:
            item, score, ids = best.cut()
            yield pa.RecordBatch.from_pydict({"number": pa.array(numbers[item]), "score": pa.array(score), "doc_id": pa.array(ids)})

    return words.mapInArrow(rank, "number long, score long, doc_id long")

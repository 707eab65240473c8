"""Exact BM25 search of many queries at once.

Documents are dealt into a fixed number of groups.  Each group is read shard by shard and keeps every query's best
documents so far.  In a shard, the words found in most documents form a matrix that is multiplied with the
queries; rarer words are added from an inverted index.  These sums are slightly rounded, so documents that may
reach a query's best are scored again exactly.  Word and length statistics are those of all documents, so the
groups' results merge exactly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.licenses import folded_words
from quarry.session import stored

TOP, K1, B = 10, 1.2, 0.75
GROUPS, SHARD_DOCUMENTS, QUERY_BLOCK, QUERIES_AT_ONCE = 32, 5000, 8000, 128
COMMON_WORDS, ROUNDING = 1024, 1e-4  # the second bounds the relative error of a sum of as many 32-bit products
_ROWS = 500


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in (batch.slice(i, _ROWS) for i in range(0, batch.num_rows, _ROWS)):
            counted = [Counter(folded_words(x or b"")) for x in part.column("text").to_pylist()]
            terms = [np.fromiter(map(xxhash.xxh64_intdigest, c), np.uint64, len(c)).view(np.int64) for c in counted]
            order = [np.argsort(t) for t in terms]
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "length": pa.array([c.total() for c in counted], pa.int64()),
                "terms": pa.array([t[o] for t, o in zip(terms, order, strict=True)], pa.list_(pa.int64())),
                "counts": pa.array([np.fromiter(c.values(), np.int32, len(c))[o] for c, o in zip(counted, order, strict=True)], pa.list_(pa.int32()))})


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms, documents = np.unique(batch.column("terms").flatten().to_numpy(), return_counts=True)
        yield pa.RecordBatch.from_pydict({"term": pa.array(terms), "documents": pa.array(documents)})


def _spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of several ranges, one range after the other."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class Queries:
    """Queries by number, with their words and the words' weights, and the best documents found for each so far."""

    def __init__(self, ids: np.ndarray, ends: np.ndarray, terms: np.ndarray, weights: np.ndarray, top: int):
        self.ids, self.ends, self.terms, self.weights, self.top = ids, ends, terms, weights, top
        self.best: list[list[tuple[float, int]]] = [[] for _ in ids]  # (-score, document), best first
        self.least = np.zeros(len(ids))  # what a further document must score

    def add(self, query: int, documents: np.ndarray, scores: np.ndarray) -> None:
        order = np.lexsort((documents, -scores))[:self.top]
        best = sorted([*self.best[query], *zip((-scores[order]).tolist(), documents[order].tolist(), strict=True)])[:self.top]
        self.best[query] = best
        if len(best) == self.top:
            self.least[query] = -best[-1][0]


class ShardIndex:
    """The words of a shard's documents: common ones as a matrix, the others as postings by word."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray, mean_length: float):
        self.ids, self.own_ends = ids, np.append(0, np.cumsum(sizes))
        document = np.repeat(np.arange(len(ids)), sizes)
        self.own_impact = counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths[document] / mean_length))
        order = np.argsort(terms, kind="stable")
        self.document, self.impact = document[order], self.own_impact[order]
        self.terms, self.first, self.sizes = np.unique(terms[order], return_index=True, return_counts=True)
        self.own_places = np.empty(len(terms), np.int32)  # the documents' words as places in ``terms``
        self.own_places[order] = np.repeat(np.arange(len(self.terms), dtype=np.int32), self.sizes)
        self.weights = np.zeros(len(self.terms))  # of one query's words, zero between queries
        common = np.argsort(-self.sizes, kind="stable")[:COMMON_WORDS]
        self.column = np.full(len(self.terms), -1)
        self.column[common] = np.arange(len(common))
        self.common = np.zeros((len(common), len(ids)), np.float32)
        postings = _spans(self.first[common], self.first[common] + self.sizes[common])
        self.common[np.repeat(np.arange(len(common)), self.sizes[common]), self.document[postings]] = self.impact[postings]

    def known_words(self, queries: Queries, start: int, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place, weight and query (from 0) of each word of the queries from ``start`` to ``end`` that the shard holds."""
        inside = slice(queries.ends[start], queries.ends[end])
        terms = queries.terms[inside]
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[at] == terms
        return at[known], queries.weights[inside][known], np.repeat(np.arange(end - start), np.diff(queries.ends[start:end + 1]))[known]

    def rounded_scores(self, at: np.ndarray, weights: np.ndarray, query: np.ndarray, n: int) -> np.ndarray:
        """Scores of all documents for ``n`` queries, each within ``ROUNDING`` of the exact one."""
        column = self.column[at]
        common, rare = column >= 0, column < 0
        asked = np.zeros((n, len(self.common)), np.float32)
        asked[query[common], column[common]] = weights[common]
        sizes = self.sizes[at[rare]]
        postings = _spans(self.first[at[rare]], self.first[at[rare]] + sizes)
        cells = self.document[postings] + np.repeat(query[rare] * len(self.ids), sizes)
        added = np.bincount(cells, self.impact[postings] * np.repeat(weights[rare], sizes), n * len(self.ids))
        return asked @ self.common + added.reshape(n, -1)

    def exact_scores(self, documents: np.ndarray, at: np.ndarray, weights: np.ndarray) -> np.ndarray:
        begin, end = self.own_ends[documents], self.own_ends[documents + 1]
        postings = _spans(begin, end)
        self.weights[at] = weights
        products = self.own_impact[postings] * self.weights[self.own_places[postings]]
        self.weights[at] = 0
        return np.bincount(np.repeat(np.arange(len(documents)), end - begin), products, len(documents))

    def search(self, queries: Queries) -> None:
        """Add this shard's documents to the best of each query, but for the one with the query's own id; ties go to smaller ids."""
        if not len(self.terms):
            return
        for start in range(0, len(queries.ids), QUERIES_AT_ONCE):
            end = min(start + QUERIES_AT_ONCE, len(queries.ids))
            at, weights, query = self.known_words(queries, start, end)
            scores, ends = self.rounded_scores(at, weights, query, end - start), np.searchsorted(query, np.arange(end - start + 1))
            own = np.searchsorted(self.ids, queries.ids[start:end]), np.searchsorted(self.ids, queries.ids[start:end], "right")
            for i, (row, a, b) in enumerate(zip(scores, *own, strict=True)):
                row[a:b] = 0
                found = np.flatnonzero((row >= queries.least[start + i] * (1 - ROUNDING)) & (row > 0))
                if len(found) > queries.top:
                    found = found[row[found] >= np.partition(row[found], -queries.top)[-queries.top] * (1 - 2 * ROUNDING)]
                if len(found):
                    inside = slice(ends[i], ends[i + 1])
                    queries.add(start + i, self.ids[found], self.exact_scores(found, at[inside], weights[inside]))


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows in tables of about ``SHARD_DOCUMENTS``, each sorted by document."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for part in (batch.slice(i, _ROWS) for i in range(0, batch.num_rows, _ROWS)):
            held.append(part)
            if sum(p.num_rows for p in held) >= SHARD_DOCUMENTS:
                yield pa.Table.from_batches(held).combine_chunks().sort_by("doc_id")
                held = []
    if held:
        yield pa.Table.from_batches(held).combine_chunks().sort_by("doc_id")


def search_documents(documents: DataFrame, queries: DataFrame, top: int = TOP, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(query_id, rank, doc_id, score): for each row of ``queries`` (query_id, text) the ``top`` documents by
    BM25 over their whole texts.

    A query's distinct words count once each.  The document with the query's own id is left out; ties go to
    smaller ids.  Queries without a word in common with any document give no rows.
    """
    spark, kinds = documents.sparkSession, "doc_id long, length long, terms array<bigint>, counts array<int>"
    as_bytes = [F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text")]
    words = stored(documents.where(F.col(doc_id).isNotNull()).select(as_bytes).mapInArrow(_words, kinds), "search-words")
    total, mean_length = words.agg(F.count(F.lit(1)), F.avg("length")).first()
    mean_length = mean_length or 1.0
    asked = queries.select(F.col("query_id").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(_words, kinds)
    terms = asked.select(F.col("doc_id").alias("query_id"), F.explode("terms").alias("term"))
    frequencies = words.select("terms").mapInArrow(_frequencies, "term long, documents long").groupBy("term").agg(F.sum("documents").alias("df"))
    weighed = stored(terms.join(frequencies, "term").select("query_id", F.struct("term", F.log1p((total - F.col("df") + 0.5) / (F.col("df") + 0.5)).alias("weight")).alias("t"))
                     .groupBy("query_id").agg(F.sort_array(F.collect_set("t")).alias("t")), "search-queries")
    asked_for = weighed.count()

    # The number of groups is fixed, so the rows that they return grow with the queries only.
    dealt = words.repartition(GROUPS, "doc_id")

    def found_by(block):
        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            queries = Queries(*block.value, top)
            for table in _shards(batches):
                terms, counts = (table.column(c).combine_chunks() for c in ("terms", "counts"))
                ShardIndex(table.column("doc_id").to_numpy(), table.column("length").to_numpy(), np.diff(terms.offsets.to_numpy()),
                           terms.flatten().to_numpy(), counts.flatten().to_numpy(), mean_length).search(queries)
            rows = [(q, d, -s) for q, best in zip(queries.ids.tolist(), queries.best, strict=True) for s, d in best]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [[]] * 3, (pa.int64(), pa.int64(), pa.float64()), strict=True)],
                                             ["query_id", "doc_id", "score"])
        return found

    parts = []
    blocks = 1 + asked_for // QUERY_BLOCK
    for k in range(blocks):  # each block of queries is small enough to send to every task
        own = weighed.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == k)
        table = own.select("query_id", F.col("t.term").alias("terms"), F.col("t.weight").alias("weights")).toArrow().combine_chunks()
        terms, weights = (table.column(c).combine_chunks() for c in ("terms", "weights"))
        block = spark.sparkContext.broadcast((table.column("query_id").to_numpy(), terms.offsets.to_numpy(), terms.values.to_numpy(), weights.values.to_numpy()))
        parts.append(dealt.mapInArrow(found_by(block), "query_id long, doc_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return (reduce(DataFrame.unionByName, parts).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("query_id", "rank", "doc_id", "score"))

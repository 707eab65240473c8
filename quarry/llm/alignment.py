"""Tokens of two vocabularies side by side, and how often each pair of ids ends together in the corpus.

Pairs are counted outside memory: blocks of documents write their pairs as compressed runs, sorted by the second
vocabulary's id and split by it into parts.  A heap merges the runs of a part, a few dozen at a time; as all
pairs of an id come in a row, its highest count is known when the next id starts.  The totals then pass by the
runs once more, which hand each document what its own pairs add up to.
"""

from __future__ import annotations

import heapq
import os
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import byte_bpe, default_tokenizer, encode_text
from quarry.session import stored

PIECES_FILE = "piece_bpe_32k.model"
PARTS, RUNS_AT_ONCE, BLOCK_LINKS = 8, 64, 1_000_000
_ALIGNED = "n_a bigint, n_b bigint, groups string, links array<bigint>"


def default_pieces() -> str:
    """Path of the piece vocabulary in the folder that the variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE)


class Vocabularies:
    """Both vocabularies, and the bytes that each id stands for."""

    def __init__(self, tokenizer: str, pieces: str):
        self.first = byte_bpe(tokenizer)
        self.second = sentencepiece.SentencePieceProcessor(model_file=pieces)
        self.a_sizes = np.zeros(self.first.n_vocab, np.int64)
        for token in self.first.token_byte_values():
            self.a_sizes[self.first.encode_single_token(token)] = len(token)
        names = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        own = [bytes([int(name[3:5], 16)]) if self.second.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
        self.b_sizes, self.b_bytes = np.array([*map(len, own)]), pa.array(own, pa.binary())
        # Each id as text with the sign that follows it: the next token, the other side, or the next group.
        self.signs = pa.array([f"{i}{sign}" for i in range(max(len(own), self.first.n_vocab)) for sign in ",|;"])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts on both sides, and how many each text has; none where pieces don't spell the text."""
        spaced = [f" {t}" if t else "" for t in texts]
        a = [np.frombuffer(encode_text(self.first, t, special=False), "<u4") for t in spaced]
        b = self.second.encode(texts, num_threads=1)
        a_counts, b_counts = (np.fromiter(map(len, x), np.int64, len(x)) for x in (a, b))
        a, b = np.concatenate(a), np.fromiter(chain.from_iterable(b), np.int64, b_counts.sum())
        spelled = pc.binary_join(pa.ListArray.from_arrays(pa.array(_offsets(b_counts).astype(np.int32)), self.b_bytes.take(pa.array(b))), b"")
        sound = pc.equal(spelled, pa.array([t.encode() for t in spaced], pa.binary())).to_numpy(zero_copy_only=False)
        if not sound.all():
            a, b = a[np.repeat(sound, a_counts)], b[np.repeat(sound, b_counts)]
            a_counts, b_counts = a_counts * sound, b_counts * sound
        return a, b, a_counts, b_counts

    def align(self, texts: list[str | None]) -> pa.RecordBatch:
        """One row per text: numbers of tokens, the groups, and the pair of ids at each group's end."""
        a, b, a_counts, b_counts = self.encode([t or "" for t in texts])
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        at = np.searchsorted(b_ends, a_ends)
        a_last = np.flatnonzero(b_ends[at] == a_ends) if len(b) else np.zeros(0, np.int64)
        b_last = at[a_last]
        # Groups follow each other with their first side before their second.
        a_group, b_group = np.searchsorted(a_last, np.arange(len(a))), np.searchsorted(b_last, np.arange(len(b)))
        listed = np.empty(len(a) + len(b), np.int64)
        signs = np.zeros((2, max(len(a), len(b))), np.int64)
        signs[0, a_last], signs[1, b_last] = 1, 2
        listed[np.arange(len(a)) + np.append(0, b_last + 1)[a_group]] = 3 * a + signs[0, :len(a)]
        listed[np.arange(len(b)) + (a_last + 1)[b_group]] = 3 * b + signs[1, :len(b)]
        groups = pa.ListArray.from_arrays(pa.array(_offsets(a_counts + b_counts).astype(np.int32)), self.signs.take(pa.array(listed)))
        ends = np.searchsorted(a_last, _offsets(a_counts))
        return pa.RecordBatch.from_pydict({
            "n_a": pa.array(a_counts), "n_b": pa.array(b_counts), "groups": pc.utf8_rtrim(pc.binary_join(groups, ""), ";"),
            "links": pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(b[b_last] << 32 | a[a_last].astype(np.int64)))})


def _offsets(counts: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(counts))


@cache
def vocabularies(tokenizer: str, pieces: str) -> Vocabularies:
    """Kept by the worker process from task to task."""
    return Vocabularies(tokenizer, pieces)


def slices(batch: pa.RecordBatch, text: str, size: int = 1 << 20, rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` with about ``size`` bytes of text each, or one row if that has more."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        stop = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, side="right"))
        stop = min(max(stop, at + 1), at + rows)
        yield batch.slice(at, stop - at)
        at = stop


def align_tokens(documents: DataFrame, text: str = "text", tokenizer: str | None = None, pieces: str | None = None) -> DataFrame:
    """``documents`` with the tokens of each whole text in two vocabularies, in place of the text.

    ``n_a`` and ``n_b`` count its tokens in the byte-level and in the piece vocabulary, both of the text with a
    space before it.  ``groups`` lists them, cut wherever both end: ``a1,a2|b1;a3|b2,b3``.  ``links`` holds the
    last pair of each group as ``b * 2**32 + a``.  Special tokens written out in a text are plain text.  Null and empty
    texts have no tokens, nor has a text that its pieces don't spell byte by byte.  Columns of ``documents`` named like one of these four are replaced.
    """
    paths = tokenizer or default_tokenizer(), pieces or default_pieces()
    added = [c.split()[0] for c in _ALIGNED.split(", ")]
    rest = [c for c in documents.columns if c not in (text, *added)]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select(rest).schema), _ALIGNED])

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = vocabularies(*paths)
        for batch in batches:
            for part in slices(batch, text):
                found = both.align(part.column(text).to_pylist())
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in rest), *found.columns], [*rest, *added])

    return documents.select(*rest, text).mapInArrow(aligned, schema)


def _pack(numbers: np.ndarray) -> bytes:
    return zstandard.compress(numbers.astype("<i8").tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), "<i8")


def _starts(ordered: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(ordered) else np.zeros(0, np.int64)


def block_runs(links: np.ndarray, rows: np.ndarray) -> Iterator[dict[str, object]]:
    """The pairs of a block of documents as one run for each part: distinct pairs in order, their counts, and
    for each the rows that hold it and how often."""
    order = np.argsort(links, kind="stable")
    links, rows = links[order], rows[order]
    at = np.flatnonzero(np.append(True, (links[1:] != links[:-1]) | (rows[1:] != rows[:-1]))) if len(links) else np.zeros(0, np.int64)
    links, rows, times = links[at], rows[at], np.diff(np.append(at, len(links)))
    part = (links >> 32) % PARTS
    for k in np.unique(part).tolist():
        own = part == k
        pairs, held, often = links[own], rows[own], times[own]
        first = _starts(pairs)
        yield {"part": k, "pairs": _pack(np.diff(pairs[first], prepend=0)), "counts": _pack(np.add.reduceat(often, first)),
               "holders": _pack(np.diff(np.append(first, len(pairs)))), "held": _pack(held), "often": _pack(often)}


def merge_runs(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of sorted (pairs, counts) runs, their total counts, and whether each has the highest
    count of its second id."""
    merged = heapq.merge(*(zip(p.tolist(), n.tolist(), strict=True) for p, n in runs), key=itemgetter(0))
    pairs, counts, best = array("q"), array("q"), array("b")
    for _, own in groupby(groupby(merged, itemgetter(0)), lambda x: x[0] >> 32):
        start = len(counts)
        for pair, same in own:
            pairs.append(pair)
            counts.append(sum(n for _, n in same))
        highest = max(counts[start:])
        best.extend(n == highest for n in counts[start:])
    return np.array(pairs, np.int64), np.array(counts, np.int64), np.array(best, bool)


def _merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of each part; the rows come sorted by part, and few runs are held at a time."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for part, own in groupby(rows, itemgetter("part")):
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for row in own:
            held.append((np.cumsum(_unpack(row["pairs"])), _unpack(row["counts"])))
            if len(held) == RUNS_AT_ONCE:
                held = [merge_runs(held)[:2]]
        pairs, counts, best = merge_runs(held)
        yield pa.RecordBatch.from_pylist([{"part": part, "pairs": _pack(np.diff(pairs, prepend=0)), "counts": _pack(counts), "best": _pack(best)}],
                                         pa.schema([("part", pa.int32()), *((c, pa.binary()) for c in ("pairs", "counts", "best"))]))


def _pay_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the pairs of each document add up to; before the runs of a part come its totals."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        if row["block"] is None:
            known, counts, best = np.cumsum(_unpack(row["pairs"])), _unpack(row["counts"]), _unpack(row["best"])
            continue
        at = np.repeat(np.searchsorted(known, np.cumsum(_unpack(row["pairs"]))), _unpack(row["holders"]))
        held, often = _unpack(row["held"]), _unpack(row["often"])
        places, which = np.unique(held, return_inverse=True)
        sums = np.zeros((2, len(places)), np.int64)
        np.add.at(sums[0], which, often * best[at])
        np.add.at(sums[1], which, often * counts[at])
        yield pa.RecordBatch.from_pydict({"block": pa.array(np.full(len(places), row["block"])), "place": pa.array(places),
                                          "n_best": pa.array(sums[0]), "count_sum": pa.array(sums[1])})


def count_links(aligned: DataFrame, links: str = "links") -> DataFrame:
    """``aligned`` without its links, but with ``n_links``, ``n_best`` and ``count_sum`` of each row.

    A pair's count is the number of links of all rows that hold it.  ``n_best`` counts the links whose pair has
    the highest count of all with the same second id, ties included; ``count_sum`` adds up the counts of the
    row's links.  Rows with null or no links have zeros.  Columns named like one of the three are replaced.
    """
    rest = aligned.drop(links, "n_links", "n_best", "count_sum")
    packed = aligned.select(F.struct(*rest.columns, F.coalesce(F.size(links), F.lit(0)).cast("long").alias("n_links")).alias("row"),
                            F.coalesce(links, F.array().cast("array<bigint>")).alias("links"))
    blobs = ("pairs", "counts", "holders", "held", "often")
    schema = f"block long, place long, row {packed.schema['row'].dataType.simpleString()}, part int, {', '.join(f'{c} binary' for c in blobs)}"

    def write_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        held, place, kind = [], 0, None

        def runs() -> Iterator[pa.RecordBatch]:
            joined, rows = (np.concatenate(x) for x in zip(*held, strict=True))
            for run in block_runs(joined, rows):
                alone = {"block": block, "place": None, "row": None, **run}
                yield pa.RecordBatch.from_arrays([pa.array([alone[c]], t) for c, t in kind], [c for c, _ in kind])

        for part in (batch.slice(i, 500) for batch in batches for i in range(0, batch.num_rows, 500)):
            kind = [("block", pa.int64()), ("place", pa.int64()), ("row", part.schema.field("row").type), ("part", pa.int32()),
                    *((c, pa.binary()) for c in blobs)]
            n, own = part.num_rows, part.column("links")
            places = np.arange(place, place + n)
            held.append((own.flatten().to_numpy().copy(), np.repeat(places, np.diff(own.offsets.to_numpy()))))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(n, block)), pa.array(places), part.column("row"),
                                              *(pa.nulls(n, t) for _, t in kind[3:])], [c for c, _ in kind])
            place += n
            if sum(len(x) for x, _ in held) >= BLOCK_LINKS:
                yield from runs()
                block, held, place = block + 1, [], 0
        if held:
            yield from runs()

    written = stored(packed.mapInArrow(write_runs, schema), "link-runs")
    runs, rows = written.where("part IS NOT NULL"), written.where("part IS NULL")
    salts = 1 + runs.count() // (PARTS * RUNS_AT_ONCE)
    salted = runs.withColumn("salt", F.pmod(F.xxhash64("block"), F.lit(salts)).cast("int"))
    totals = "part int, pairs binary, counts binary, best binary"
    merged = (salted.select("part", "salt", "pairs", "counts").repartition("part", "salt").sortWithinPartitions("part", "salt")
              .select("part", "pairs", "counts").mapInArrow(_merge_parts, totals))
    merged = stored(merged.select("part", "pairs", "counts").repartition("part").sortWithinPartitions("part").mapInArrow(_merge_parts, totals), "link-totals")

    fields = ("part", "salt", "block", "pairs", "counts", "best", "holders", "held", "often")
    nothing = F.lit(None).cast("binary")
    known = (merged.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))).withColumn("block", F.lit(None).cast("long"))
             .withColumns({c: nothing for c in ("holders", "held", "often")}).select(*fields))
    meeting = known.unionByName(salted.withColumn("counts", nothing).withColumn("best", nothing).select(*fields))
    paid = (meeting.repartition("part", "salt").sortWithinPartitions("part", "salt", F.col("block").asc_nulls_first())
            .mapInArrow(_pay_back, "block long, place long, n_best long, count_sum long")
            .groupBy("block", "place").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    own = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")]
    return rows.select("block", "place", "row").join(paid, ["block", "place"], "left").select("row.*", *own)

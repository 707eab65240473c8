"""Removal of byte strings that an earlier document already holds, by suffix arrays.

Every string of ``length`` bytes holds an anchor: the 16 bytes in it with the smallest hash.  Documents are
dealt into blocks, and a block first learns which of its anchors other blocks hold too.  Only the
surroundings of shared anchors then meet, by anchor, in a suffix array, where equal strings are neighbours.
Blocks answer for their own copies, so a passage costs one message per block, however many hold it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTH, GRAM = 50, 16
BLOCK_BYTES, BLOCKS_PER_BUCKET = 6_000_000, 16
_SLICE, _SORTED_BYTES = 1 << 15, 1_000_000
_LAST = (1 << 63) - 1
_MESSAGE = "block int, bucket int, hashes binary, ids binary, sizes binary, texts binary"
_ANSWER = "block int, hashes binary, found binary"


def _eights(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every place on as one number that sorts as they do; zeros follow the end."""
    padded = np.concatenate([text, np.zeros(16, np.uint8)]).tobytes()
    out = np.empty(-(-len(text) // 8) * 8, np.uint64)
    for k in range(8):
        out[k::8] = np.frombuffer(padded, ">u8", len(out) // 8, k)
    return out[:len(text)]


def two_stage_order(text: np.ndarray, depth: int = LENGTH) -> np.ndarray:
    """Start places of all suffixes, sorted by their first ``depth`` bytes at least.

    Only suffixes smaller than the one after them are sorted directly.  The others follow from a scan of
    the buckets of first bytes in ascending order: what precedes a suffix of the scanned bucket takes the
    next free place in the bucket of its own first byte.
    """
    n = len(text)
    if n < 2:
        return np.arange(n)
    ends = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    rising = np.append(text[ends[:-1]] < text[ends[:-1] + 1], False)
    smaller = np.repeat(rising, np.diff(ends, prepend=-1))
    words = np.append(_eights(text), np.zeros(depth + 8, np.uint64))

    direct = np.flatnonzero(smaller)
    direct = direct[np.argsort(words[direct], kind="stable")]
    fresh = np.append(True, words[direct[1:]] != words[direct[:-1]]) if len(direct) else np.zeros(0, bool)
    for d in range(8, depth, 8):
        tied = np.flatnonzero(~fresh | ~np.append(fresh[1:], True))
        if not len(tied):
            break
        group, key = np.cumsum(fresh)[tied], words[direct[tied] + d]
        order = np.lexsort((key, group))
        direct[tied], key = direct[tied][order], key[order]
        fresh[tied[1:]] |= key[1:] != key[:-1]

    first = text[direct]
    waiting: dict[int, list[np.ndarray]] = {int(text[-1]): [np.array([n - 1])]}
    out = []
    for c in np.unique(text):
        found = np.concatenate(waiting.pop(int(c), [np.zeros(0, np.int64)]))
        bucket = [found]
        while len(found):
            found = found[found > 0] - 1
            found = found[text[found] == c]
            bucket.append(found)
        bucket.append(direct[np.searchsorted(first, c):np.searchsorted(first, c, side="right")])
        out.append(np.concatenate(bucket))
        before = out[-1][out[-1] > 0] - 1
        before = before[text[before] > c]
        into = text[before]
        before, into = before[np.argsort(into, kind="stable")], np.sort(into)
        at = np.flatnonzero(np.diff(into)) + 1
        for part in np.split(before, at) if len(before) else []:
            waiting.setdefault(int(text[part[0]]), []).append(part)
    return np.concatenate(out)


def shares_prefix(text: np.ndarray, order: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """For each suffix of ``order`` but the first: does it share ``length`` bytes with the one before?"""
    words = np.append(_eights(text), np.zeros(length + 8, np.uint64))
    same = np.flatnonzero(np.maximum(order[1:], order[:-1]) + length <= len(text))
    for d in [*range(0, length - 7, 8), length - 8]:
        same = same[words[order[same + 1] + d] == words[order[same] + d]]
    out = np.zeros(max(len(order) - 1, 0), bool)
    out[same] = True
    return out


def anchored_runs(text: np.ndarray, ends: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first and last start of each run of ``length``-byte strings that share their anchor.

    ``ends`` are where the documents of ``text`` end; no string crosses them.
    """
    width, runs = length - GRAM + 1, []
    stop = np.repeat(ends, np.diff(ends, prepend=0))
    for at in range(0, len(text), _SLICE):
        part = text[at:at + _SLICE + length]
        if len(part) < length:
            break
        words = np.append(_eights(part), np.zeros(8, np.uint64))
        grams = words[:len(part) - GRAM + 1] * np.uint64(0x9E3779B97F4A7C15)
        grams ^= words[8:8 + len(grams)] + (grams >> np.uint64(29))
        grams *= np.uint64(0xBF58476D1CE4E5B9)
        grams ^= grams >> np.uint64(32)
        grams *= np.uint64(0x94D049BB133111EB)
        places = np.arange(len(grams), dtype=np.uint64)
        least, span = (grams & np.uint64(0xFFFFFFFF00000000)) | places, 1
        while 2 * span <= width:
            least, span = np.minimum(least[:-span], least[span:]), 2 * span
        if width > span:
            least = np.minimum(least[:span - width], least[width - span:])
        start = np.arange(min(len(least), _SLICE))
        start = start[at + start + length <= stop[at:at + len(start)]]
        if len(start):
            anchor = (least[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
            new = np.append(True, (np.diff(anchor) != 0) | (np.diff(start) != 1))
            last = np.append(start[np.flatnonzero(new)[1:] - 1], start[-1])
            runs.append((grams[anchor[new]], at + start[new], at + last))
    return tuple(np.concatenate(x) for x in zip(*runs, strict=True)) if runs else (np.zeros(0, np.uint64), *np.zeros((2, 0), np.int64))


class _Block:
    """The documents of a block in an order that doesn't depend on how they arrived."""

    def __init__(self, table: pa.Table, text: str, length: int):
        texts = [x or b"" for x in table.column(text).cast(pa.large_binary()).to_pylist()]
        ids = [_LAST if x is None else x for x in table.column("_id").to_pylist()]
        self.rows = sorted(range(len(ids)), key=lambda i: (ids[i], texts[i]))
        self.ids = np.array([ids[i] for i in self.rows], np.int64)
        self.sizes = np.array([len(texts[i]) for i in self.rows], np.int64)
        self.ends = np.cumsum(self.sizes)
        self.bytes = b"".join([texts[i] for i in self.rows])
        self.hashes, self.first, self.last = anchored_runs(np.frombuffer(self.bytes, np.uint8), self.ends, length)
        self.owners = self.ids[np.searchsorted(self.ends, self.first, side="right")]
        self.length = length

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted anchor hashes, and whether several documents of this block hold each."""
        order = np.argsort(self.hashes, kind="stable")
        hashes, owners = self.hashes[order], self.owners[order]
        at = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(order) else np.zeros(0, np.int64)
        several = np.minimum.reduceat(owners, at) != np.maximum.reduceat(owners, at) if len(at) else np.zeros(0, bool)
        return hashes[at], several

    def surroundings(self, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The runs at ``shared`` (sorted) anchors; the number of each one's text; for each number a run that has
        the text; and the smallest id that holds it.  Numbers rise with the anchors' hashes."""
        at = np.searchsorted(shared, self.hashes)
        runs = np.flatnonzero(shared[np.minimum(at, len(shared) - 1)] == self.hashes) if len(shared) else np.zeros(0, np.int64)
        sizes = self.last[runs] - self.first[runs] + self.length
        which, chosen = distinct_texts(np.frombuffer(self.bytes, np.uint8), self.hashes[runs], self.first[runs], sizes)
        smallest = np.full(len(chosen), _LAST)
        np.minimum.at(smallest, which, self.owners[runs])
        return runs, which, runs[chosen], smallest


def distinct_texts(text: np.ndarray, hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each piece of ``text``, and one piece for each number; numbers rise with the hashes.

    Pieces with the same number are equal.  Equal pieces at equal hashes have the same number, unless another
    text's fingerprint is theirs too, which may split them.
    """
    eights = np.append(_eights(text), np.uint64(0))
    longest = int(sizes.max()) if len(sizes) else 0

    def words(of: np.ndarray | slice) -> Iterator[np.ndarray]:
        for d in range(0, longest, 8):
            missing = np.clip(d + 8 - sizes[of], 0, 8).astype(np.uint64)
            word = eights[np.minimum(starts[of] + d, len(text))]
            yield np.where(missing < 8, word >> np.uint64(8) * np.minimum(missing, np.uint64(7)), np.uint64(0))

    prints = sizes.astype(np.uint64)
    for word in words(slice(None)):
        prints = (prints ^ word) * np.uint64(0x9E3779B97F4A7C15)
        prints ^= prints >> np.uint64(29)
    order = np.lexsort((prints, hashes))
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order[1:]] != hashes[order[:-1]]) | (sizes[order[1:]] != sizes[order[:-1]])
    for word in words(order):
        new[1:] |= word[1:] != word[:-1]
    which = np.empty(len(order), np.int64)
    which[order] = np.cumsum(new) - 1
    return which, order[new]


def _pieces(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Pieces of ``text``, one after the other."""
    return text[np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)]


def _buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(20)) % np.uint64(buckets)).astype(np.int64)


def _numbers(column: pa.ChunkedArray, kind: str) -> list[np.ndarray]:
    return [np.frombuffer(x, kind) for x in column.to_pylist()]


def _earlier_strings(text: np.ndarray, sizes: np.ndarray, smallest: np.ndarray, length: int) -> np.ndarray:
    """For every place of the texts that ``text`` joins: the smallest id of a text that holds the string of
    ``length`` bytes there."""
    ends = np.cumsum(sizes)
    owner = np.repeat(smallest, sizes)
    inside = np.arange(len(text)) + length <= np.repeat(ends, sizes)
    order = two_stage_order(text, length)
    group = np.cumsum(np.append(True, ~shares_prefix(text, order, length))) - 1
    valid = inside[order]
    order, group = order[valid], group[valid]
    at = np.flatnonzero(np.append(True, np.diff(group) != 0))
    least = np.full(len(text), _LAST)
    least[order] = np.repeat(np.minimum.reduceat(owner[order], at), np.diff(np.append(at, len(order))))
    return least


def remove_repeats(documents: DataFrame, text: str = "text", doc_id: str = "doc_id", length: int = LENGTH,
                   whole_characters: bool = False, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``documents`` with the columns ``kept`` (binary) and ``removed`` (array of start and end).

    A byte of the UTF-8 text goes if a string of ``length`` bytes that covers it also starts in a document
    with a smaller id, and with ``whole_characters`` the rest of its character too.  Strings are judged on the whole input, not on what is left.  Null texts count as
    empty; a null id comes after all others; rows with equal ids take nothing from each other.
    """
    if length < GRAM + 8:
        raise ValueError(f"length must be at least {GRAM + 8}")
    names = [c for c in documents.columns if c not in ("kept", "removed")]
    text, doc_id = (f"c{names.index(c)}" for c in (text, doc_id))
    documents = documents.select(names).toDF(*(f"c{i}" for i in range(len(names))))  # no name clashes with those used here
    total = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = 1 + total // block_bytes
    buckets = 1 + blocks // BLOCKS_PER_BUCKET
    rows = documents.select(*documents.columns, F.col(doc_id).alias("_id"),
                            F.pmod(F.xxhash64(doc_id, text), F.lit(blocks)).cast("int").alias("block"))

    def tell_anchors(key: tuple, table: pa.Table) -> pa.Table:
        hashes, _ = _Block(table, text, length).distinct()
        to = _buckets(hashes, buckets)
        own = [(key[0].as_py(), b, hashes[to == b].tobytes()) for b in range(buckets)]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*own, strict=True), (pa.int32(), pa.int32(), pa.binary()), strict=True)],
                        ["block", "bucket", "hashes"])

    def find_shared(key: tuple, table: pa.Table) -> pa.Table:
        told = _numbers(table.column("hashes"), "<u8")
        every = np.sort(np.concatenate(told))
        twice = np.unique(every[1:][every[1:] == every[:-1]])
        shared = [np.intersect1d(x, twice, assume_unique=True).tobytes() for x in told]
        return pa.table({"block": table.column("block"), "hashes": pa.array(shared, pa.binary())})

    def tell_surroundings(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        out = []
        if table.num_rows:
            block = _Block(table, text, length)
            hashes, several = block.distinct()
            shared = np.unique(np.concatenate([hashes[several], *_numbers(answers.column("hashes"), "<u8")]))
            _, _, chosen, smallest = block.surroundings(shared)
            own, starts, whole = block.hashes[chosen], block.first[chosen], np.frombuffer(block.bytes, np.uint8)
            sizes = block.last[chosen] - starts + length
            to = _buckets(own, buckets * BLOCKS_PER_BUCKET)
            for b in np.unique(to).tolist():
                at = np.flatnonzero(to == b)
                out.append((key[0].as_py(), b, own[at].tobytes(), smallest[at].tobytes(), sizes[at].astype("<i4").tobytes(),
                            zlib.compress(_pieces(whole, starts[at], sizes[at]).tobytes(), 1)))
        kinds = [pa.int32(), pa.int32(), *[pa.binary()] * 4]
        return pa.table([pa.array([r[i] for r in out], t) for i, t in enumerate(kinds)],
                        ["block", "bucket", "hashes", "ids", "sizes", "texts"])

    def match(key: tuple, table: pa.Table) -> pa.Table:
        told, ids, sizes = (_numbers(table.column(c), k) for c, k in (("hashes", "<u8"), ("ids", "<i8"), ("sizes", "<i4")))
        hashes, ids, sizes = (np.concatenate(x) for x in (told, ids, sizes))
        text = np.frombuffer(b"".join(map(zlib.decompress, table.column("texts").to_pylist())), np.uint8)
        starts, strings = np.cumsum(sizes, dtype=np.int64) - sizes, sizes - length + 1
        which, chosen = distinct_texts(text, hashes, starts, sizes)
        smallest = np.full(len(chosen), _LAST)
        np.minimum.at(smallest, which, ids)
        # Equal strings have the same anchor, so a text that is alone at its anchor shares none with others.
        every = (np.uint64(1) << strings.astype(np.uint64)) - np.uint64(1)
        bits = np.where(smallest[which] < ids, every, np.uint64(0))
        anchors = np.append(np.flatnonzero(np.diff(hashes[chosen], prepend=~hashes[chosen[:1]])), len(chosen))
        crowded = np.repeat(np.diff(anchors) > 1, np.diff(anchors))
        known = np.flatnonzero(crowded)
        ends = np.cumsum(sizes[chosen[known]], dtype=np.int64)
        least, at = [], 0
        while at < len(known):  # whole anchors, about as many as fit the memory of a sort
            end = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + _SORTED_BYTES)) + 1
            end = int(np.searchsorted(hashes[chosen[known]], hashes[chosen[known[min(end, len(known)) - 1]]], side="right"))
            own = chosen[known[at:end]]
            least.append(_earlier_strings(_pieces(text, starts[own], sizes[own]), sizes[own], smallest[known[at:end]], length))
            at = end
        if least:
            least, place = np.concatenate(least), np.zeros(len(chosen), np.int64)
            place[known] = ends - sizes[chosen[known]]
            entries = np.flatnonzero(crowded[which])
            for own in (entries[i:i + 100_000] for i in range(0, len(entries), 100_000)):
                counts = strings[own].astype(np.int64)
                before = np.cumsum(counts) - counts
                step = np.arange(counts.sum()) - np.repeat(before, counts)
                earlier = least[np.repeat(place[which[own]], counts) + step] < np.repeat(ids[own], counts)
                bits[own] = np.add.reduceat(earlier.astype(np.uint64) << step.astype(np.uint64), before)
        found = [x.astype("<u8").tobytes() for x in np.split(bits, np.cumsum([len(x) for x in told])[:-1])]
        return pa.table({"block": table.column("block"), "hashes": table.column("hashes"), "found": pa.array(found, pa.binary())})

    columns = documents.columns

    def cut(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(table, text, length)
        hashes, found = (np.concatenate([np.zeros(0, "<u8"), *_numbers(answers.column(c), "<u8")]) for c in ("hashes", "found"))
        order = np.argsort(hashes, kind="stable")
        hashes, found = hashes[order], found[order]
        runs, which, _, smallest = block.surroundings(np.unique(hashes))
        covered = np.zeros(len(block.bytes) + 1, np.int32)
        copied = block.owners[runs] > smallest[which]
        np.add.at(covered, block.first[runs[copied]], 1)
        np.add.at(covered, block.last[runs[copied]] + length, -1)
        bits, first = found[which[~copied]], block.first[runs[~copied]]
        for place in range(length - GRAM + 1):
            hit = first[bits >> np.uint64(place) & np.uint64(1) == 1] + place
            np.add.at(covered, hit, 1)
            np.add.at(covered, hit + length, -1)
        gone = np.cumsum(covered[:-1]) > 0
        if whole_characters:
            character = np.cumsum(np.frombuffer(block.bytes, np.uint8) & 0xC0 != 0x80)
            hit = np.zeros(len(gone) + 1, bool)
            hit[character[gone]] = True
            gone = hit[character]
        kept, removed = [], []
        for size, end in zip(block.sizes.tolist(), block.ends.tolist(), strict=True):
            own = gone[end - size:end]
            edges = np.flatnonzero(np.diff(own, prepend=False, append=False)).reshape(-1, 2)
            whole = block.bytes[end - size:end]
            kept.append(np.frombuffer(whole, np.uint8)[~own].tobytes() if len(edges) else whole)
            removed.append([{"start": a, "end": b} for a, b in edges.tolist()])
        spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table([*table.select(columns).take(block.rows).columns, pa.array(kept, pa.binary()), pa.array(removed, spans)],
                        [*columns, "kept", "removed"])

    blocked = rows.groupBy("block")
    shared = (blocked.applyInArrow(tell_anchors, "block int, bucket int, hashes binary")
              .groupBy("bucket").applyInArrow(find_shared, "block int, hashes binary"))
    answers = (blocked.cogroup(shared.groupBy("block")).applyInArrow(tell_surroundings, _MESSAGE)
               .groupBy("bucket").applyInArrow(match, _ANSWER))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return blocked.cogroup(answers.groupBy("block")).applyInArrow(
        cut, f"{schema}, kept binary, removed array<struct<start: bigint, end: bigint>>").toDF(*names, "kept", "removed")

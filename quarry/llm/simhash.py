"""Near-duplicate documents by SimHash fingerprints and a hierarchical index in Gray order.

Fingerprints within ``max_bits`` of each other agree on one of ``max_bits + 1`` bands of bits, so each is
sent once per band to the task that holds the band's value.  There the fingerprints are sorted by Gray
rank, which puts similar ones side by side; nodes above them keep the bits that all their leaves share.
A pair of nodes whose shared bits already differ too often is dropped with everything below it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.columns import unused
from quarry.operators.graph import connected_components
from quarry.session import cut_lineage, stored

SHINGLE, MAX_BITS, SEED = 3, 2, 42
_FAN, _CHUNK = 8, 1 << 18


def text_fingerprints(texts: list[bytes], shingle: int = SHINGLE) -> np.ndarray:
    """SimHash of each UTF-8 text: a bit is set if it is set in over half of the hashes of its shingles.

    Words are what white space of ASCII separates, with A-Z lower-cased.  A text of fewer words is one
    shingle; a text without words has fingerprint zero.
    """
    hashes, sizes = [], []
    for text in texts:
        words = text.lower().split()
        runs = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) > shingle else [words] if words else []
        own = [xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs]
        hashes += own
        sizes.append(len(own))
    out, counts = np.zeros(len(texts), np.uint64), np.array(sizes)
    if hashes:
        full = counts > 0
        bits = np.unpackbits(np.array(hashes, np.uint64).astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        starts = (np.cumsum(counts) - counts)[full]
        ones = np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
        out[full] = np.packbits(2 * ones > counts[full, None], axis=1).view(">u8").ravel()
    return out


def with_fingerprints(df: DataFrame, text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """``df`` without its text, with the ``fingerprint`` of each whole text as a signed 64-bit number."""
    rest = [c for c in df.columns if c not in (text, "fingerprint")]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(rest).schema), "fingerprint long"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 200) for i in range(0, batch.num_rows, 200)):
                texts = [x or b"" for x in part.column(text).to_pylist()]
                found = pa.array(text_fingerprints(texts, shingle).view(np.int64))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in rest), found], [*rest, "fingerprint"])

    return df.select(*rest, F.col(text).cast("binary").alias(text)).mapInArrow(hashed, schema)


def gray_rank(x: np.ndarray) -> np.ndarray:
    """Place of each number in the order in which neighbours differ by one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        x = x ^ (x >> np.uint64(shift))
    return x


def join_roots(roots: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Make linked places share their smallest root, in place."""
    while len(i):
        a, b = roots[i], roots[j]
        apart = a != b
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def gray_index_roots(prints: np.ndarray, band: int, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted fingerprints, and for each the place of the root of its group: fingerprints that share the
    bits of ``band`` and link to each other, at most ``max_bits`` apart, directly or through others."""
    band = np.uint64(band)
    leaves = prints[np.lexsort((gray_rank(prints), prints & band))]
    roots = np.arange(len(leaves))
    levels = [(leaves, leaves)]
    while len(levels[-1][0]) > 1:
        every, some = levels[-1]
        at = np.arange(0, len(every), _FAN)
        levels.append((np.bitwise_and.reduceat(every, at), np.bitwise_or.reduceat(some, at)))
    steps = np.arange(_FAN)
    left, right = (x.ravel() for x in np.meshgrid(steps, steps, indexing="ij"))
    todo = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while todo:
        level, i, j = todo.pop()
        if len(i) * _FAN * _FAN > 4 * _CHUNK and len(i) > 1:
            half = len(i) // 2
            todo += [(level, i[:half], j[:half]), (level, i[half:], j[half:])]
            continue
        if level:
            span = _FAN ** level
            at = np.arange(0, len(leaves), span)
            low, high = np.minimum.reduceat(roots, at), np.maximum.reduceat(roots, at)
            apart = (low[i] != high[i]) | (low[j] != high[j]) | (low[i] != low[j])  # else all are linked already
            i, j, level = i[apart], j[apart], level - 1
            i, j = (i[:, None] * _FAN + left).ravel(), (j[:, None] * _FAN + right).ravel()
            fits = (i <= j) & (j < len(levels[level][0])) if level else (i < j) & (j < len(leaves))
            i, j = i[fits], j[fits]
            every, some = levels[level]
            shared = ~(every[i] ^ some[i]) & ~(every[j] ^ some[j])
            differ = (every[i] ^ every[j]) & shared
            near = (np.bitwise_count(differ) <= max_bits) & (differ & band == 0)
            i, j = i[near], j[near]
        if level:
            todo += [(level, i, j)] if len(i) else []
        else:
            join_roots(roots, i, j)
    return leaves, roots


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(src, dst) links that connect exactly the distinct ``fingerprint`` values at most ``max_bits`` apart,
    directly or through others.  Each band gives at most one link per fingerprint."""
    edges = [round(64 * i / (max_bits + 1)) for i in range(max_bits + 2)]
    bands = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(edges, edges[1:], strict=False)]
    signed = [b - (1 << 64) if b >> 63 else b for b in bands]
    sent = F.explode(F.array(*(F.struct(F.lit(i).alias("band"), F.col("fingerprint").bitwiseAND(F.lit(b)).alias("value"))
                               for i, b in enumerate(signed)))).alias("at")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column("band").to_numpy(), b.column("fingerprint").to_numpy()) for b in batches]
        if not parts:
            return
        band, prints = (np.concatenate(x) for x in zip(*parts, strict=True))
        for k, mask in enumerate(bands):
            if len(own := prints[band == k]):
                leaves, roots = gray_index_roots(own.view(np.uint64), mask, max_bits)
                joined = roots != np.arange(len(roots))
                yield pa.RecordBatch.from_pydict({"src": pa.array(leaves[roots[joined]].view(np.int64)),
                                                  "dst": pa.array(leaves[joined].view(np.int64))})

    return (prints.select("fingerprint", sent).select("fingerprint", "at.band", "at.value")
            .repartition("band", "value").select("band", "fingerprint").mapInArrow(linked, "src long, dst long"))


def _components(first: DataFrame, max_bits: int) -> DataFrame:
    """``first``, one row per ``fingerprint``, with the ``component`` that linked fingerprints share."""
    links = cut_lineage(fingerprint_links(first, max_bits))
    ends = links.select(F.col("src").alias("id")).unionByName(links.select(F.col("dst").alias("id"))).distinct()
    roots = connected_components(ends, links, cut_lineage).withColumnRenamed("id", "fingerprint")
    return first.join(roots, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))


def near_duplicate_groups(documents: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = SHINGLE,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row: documents whose fingerprints link, directly or
    through others, share the smallest id among them.

    Null texts count as empty, and texts without words all have fingerprint zero.  Repeated rows and ids
    keep their rows.  A null id gets a component but never names one that holds other ids.
    """
    prints = stored(with_fingerprints(documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", shingle),
                    "fingerprints")
    named = _components(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), max_bits)
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = named.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = SHINGLE,
                         max_bits: int = MAX_BITS) -> DataFrame:
    """``documents`` with exactly one row of each group: that of the smallest id, or one without an id where
    the group has no other.  Rows that share an id, or have none, are told apart by their place."""
    row = unused(documents, "row")
    rows = stored(documents.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    prints = stored(with_fingerprints(rows.select(F.col(row).alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", shingle),
                    "fingerprints")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    named = _components(prints.groupBy("fingerprint").agg(F.min(place).alias("first")), max_bits)
    chosen = named.groupBy("component").agg(F.min("first").alias("first")).select(F.col("first.row").alias(row))
    return rows.join(chosen, row, "left_semi").select(documents.columns)

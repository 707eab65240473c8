"""Encode and decode texts with a compiled lexicon of frequent words.

The lexicon is a minimal acyclic transducer: words share their beginnings and endings as states, and the
numbers along a word's path add up to its place in the table of token ids.  Tasks map it into memory as
one file.  Words that it lacks are merged exactly by the vocabulary's own rules.
"""

from __future__ import annotations

import mmap
import tempfile
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import WordIds, byte_bpe, default_tokenizer, encode_text, encode_words, read_vocabulary
from quarry.session import stored

LEXICON_WORDS = 60_000
_ROWS = 500


def compile_lexicon(words: dict[bytes, bytes]) -> bytes:
    """The transducer of ``words`` (word to its ids as little-endian 32-bit numbers) as the bytes of one file."""
    states: dict[tuple, int] = {}
    path: list[tuple[list[bool], list[tuple[int, int]]]] = [([False], [])]
    ordered, last = sorted(words), b""

    def settle(depth: int) -> None:
        """Give the states of the last word below ``depth`` their numbers; equal ones share theirs."""
        while len(path) > depth + 1:
            final, arcs = path.pop()
            path[-1][1].append((last[len(path) - 1], states.setdefault((final[0], tuple(arcs)), len(states))))

    for word in ordered:
        common = next((i for i, (a, b) in enumerate(zip(word, last, strict=False)) if a != b), min(len(word), len(last)))
        settle(common)
        path += [([False], []) for _ in word[common:]]
        path[-1][0][0], last = True, word
    settle(0)
    states[(path[0][0][0], tuple(path[0][1]), "root")] = len(states)

    accepted, first, labels, targets, skipped = [], [0], bytearray(), [], []
    for final, arcs, *_ in states:  # a state comes after all it leads to
        total = int(final)
        for label, target in arcs:
            labels.append(label)
            targets.append(target)
            skipped.append(total)
            total += accepted[target]
        accepted.append(total)
        first.append(len(labels))
    outputs = [words[w] for w in ordered]
    tables = [first, targets, skipped, [0, *accumulate(len(x) // 4 for x in outputs)]]
    head = np.array([len(states), len(labels), len(ordered)], "<i4").tobytes()
    return (head + b"".join(np.array(t, "<i4").tobytes() for t in tables) + b"".join(outputs)
            + bytes(final for final, *_ in states) + bytes(labels))


class Lexicon:
    """A compiled lexicon, read in place from a memory-mapped file."""

    def __init__(self, compiled: bytes):
        with tempfile.TemporaryFile() as file:  # has no name, so nothing is left behind
            file.write(compiled)
            file.flush()
            self.file = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        states, arcs, words = np.frombuffer(self.file, "<i4", 3).tolist()
        numbers = memoryview(self.file)[12:12 + 4 * (states + 1 + 2 * arcs + words + 1)].cast("i")
        ends = list(accumulate((0, states + 1, arcs, arcs, words + 1)))
        self.first, self.targets, self.skipped, self.starts = (numbers[a:b] for a, b in zip(ends, ends[1:], strict=False))
        self.ids = 12 + 4 * ends[-1]
        self.final = self.ids + 4 * self.starts[words]
        self.labels = self.final + states
        self.root = states - 1

    def get(self, word: bytes) -> bytes | None:
        """Ids of ``word``, or None if the lexicon lacks it."""
        state, place = self.root, 0
        for i in range(len(word)):
            arc = self.file.find(word[i:i + 1], self.labels + self.first[state], self.labels + self.first[state + 1])
            if arc < 0:
                return None
            place += self.skipped[arc - self.labels]
            state = self.targets[arc - self.labels]
        if not self.file[self.final + state]:
            return None
        return self.file[self.ids + 4 * self.starts[place]:self.ids + 4 * self.starts[place + 1]]


def frequent_words(documents: DataFrame, text: str = "text", words: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words of all documents, each with the space before it."""
    counted = documents.select(F.explode(F.split(text, " ")).alias("word")).groupBy("word").count()
    counted = stored(counted.withColumn("level", F.floor(8 * F.log2("count"))), "word-counts")
    least, above = 0, 0
    for level, n in counted.groupBy("level").count().orderBy(F.desc("level")).collect():  # a few hundred levels at most
        least, above = level, above + n
        if above >= words:
            break
    frequent = counted.where(F.col("level") >= least)  # little more than asked for, so partitions send few words in vain
    return [f" {r['word']}" for r in frequent.orderBy(F.desc("count"), "word").limit(words).collect()]


def train_lexicon(documents: DataFrame, text: str = "text", tokenizer: str | None = None, words: int = LEXICON_WORDS) -> bytes:
    """Compile the most frequent words of all documents; its size is bounded by ``words``."""
    encoding = byte_bpe(tokenizer or default_tokenizer())
    return compile_lexicon({w.encode(): encode_text(encoding, w) for w in frequent_words(documents, text, words)})


def encode_texts(documents: DataFrame, lexicon: bytes, text: str = "text", into: str = "ids", tokenizer: str | None = None) -> DataFrame:
    """``documents`` with the token ids of each whole text in place of the text.

    Null and empty texts have no ids.  Special tokens written out in a text keep their own ids.
    """
    path, shared = tokenizer or default_tokenizer(), documents.sparkSession.sparkContext.broadcast(lexicon)
    rest = [c for c in documents.columns if c not in (text, into)]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select(rest).schema), f"`{into}` array<int>"])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, known = byte_bpe(path), Lexicon(shared.value)

        def encode(texts: list[str]) -> list[bytes]:
            ids = [known.get(t.encode()) for t in texts]
            unseen = [i for i, x in enumerate(ids) if x is None]
            merged = [texts[i] for i in unseen if texts[i][:1] == " "]
            found = iter(encode_words(encoding, merged))
            for i in unseen:
                ids[i] = next(found) if texts[i][:1] == " " else encode_text(encoding, texts[i])
            return ids

        words = WordIds(encode)
        for batch in batches:
            for part in (batch.slice(i, _ROWS) for i in range(0, batch.num_rows, _ROWS)):
                ids = words.texts(part.column(text).to_pylist())
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in rest), lists], [*rest, into])

    return documents.select(*rest, text).mapInArrow(encoded, schema)


def decode_ids(encoded: DataFrame, ids: str = "ids", into: str = "text", tokenizer: str | None = None) -> DataFrame:
    """``encoded`` with the text of each list of ids in place of the ids; null lists give empty texts.

    Bytes that form no character become replacement characters.
    """
    path = tokenizer or default_tokenizer()
    rest = [c for c in encoded.columns if c not in (ids, into)]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.select(rest).schema), f"`{into}` string"])

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, special = read_vocabulary(path)
        token = {i: b for b, i in ranks.items()} | {i: t.encode() for t, i in special.items()}
        table = pa.array([token.get(i) for i in range(max(token) + 1)], pa.binary())
        for batch in batches:
            for part in (batch.slice(i, _ROWS) for i in range(0, batch.num_rows, _ROWS)):
                lists = part.column(ids)
                values = table.take(lists.flatten())
                sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
                tokens = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]).astype(np.int32)), values)
                texts = pc.binary_join(tokens, b"")
                try:
                    texts = texts.cast(pa.string())
                except pa.ArrowInvalid:  # cut characters
                    texts = pa.array([x.decode("utf-8", "replace") for x in texts.to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in rest), texts], [*rest, into])

    return encoded.select(*rest, ids).mapInArrow(decoded, schema)

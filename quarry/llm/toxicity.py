"""Toxicity scores from a weighted lexicon matched by Aho-Corasick.

Texts and terms are folded first: lower case without accents, look-alike letters of other scripts and digits
used as letters become the letters they stand for, and everything else becomes a space.  A term is the start of
a word, or a whole word where it ends in a space.  The lexicon, its weights and the exception phrases
are learned from labelled documents, or given by the caller.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise
from unicodedata import category, normalize
from zlib import crc32

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.samples import PER_CLASS, fit_logistic, labelled_sample
from quarry.session import stored

# Letters of other scripts that look like Latin ones.
HOMOGLYPHS = dict(zip("авекмнорстухіјѕԁһ" "αεικνορτυχ" "ıſ", "abekmhopctyxijsdh" "aeikvoptux" "is", strict=True))
# Digits and signs written for letters.  i, l and 1 stand for each other, so all become i.
SUBSTITUTES = dict(zip("01345789@$l", "oieastbgasi", strict=True))


class _Fold(dict):
    """What each character becomes, worked out when it first comes up."""

    def __missing__(self, code: int) -> str:
        """A letter loses its accents; marks that have no width of their own vanish; signs become spaces."""
        plain = [c for c in normalize("NFKD", chr(code)).lower() if category(c) not in ("Mn", "Me", "Cf")]
        self[code] = "".join(SUBSTITUTES.get(c) or HOMOGLYPHS.get(c) or (c if c.isalnum() else " ") for c in plain)
        return self[code]


_FOLD = _Fold()

STEMS = range(4, 10)
MIN_DOCUMENTS = 5


def fold(text: str) -> str:
    """The text as lexicon terms see it, with a space at either end."""
    return f" {text.lower().translate(_FOLD)} "


@dataclass(frozen=True)
class ToxicityModel:
    """``lexicon``: folded term to weight.  ``exceptions``: folded phrases whose terms don't count.
    ``curve``: logistic weights of the total, of the total per hundred words, and the intercept."""

    lexicon: dict[str, float]
    exceptions: frozenset[str] = field(default_factory=frozenset)
    curve: tuple[float, float, float] = (2.0, 0.5, -3.0)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.lexicon.items():
            found.add_word(f" {term}", (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 1, None))
        if len(found):
            found.make_automaton()
        return found


def matched_weight(automaton: ahocorasick.Automaton, folded: str) -> float:
    """Summed weights of the words that start with a term, each word by its heaviest one, but for those
    inside an exception phrase."""
    if not len(automaton):
        return 0.0
    words: dict[int, float] = {}
    excepted: list[tuple[int, int]] = []
    for end, (length, weight) in automaton.iter(folded):
        start = end - length
        if weight is None:
            excepted.append((start, end))
        else:
            words[start] = max(words.get(start, 0.0), weight)
    reach, ends = 0, []
    for _, end in sorted(excepted):
        reach = max(reach, end)
        ends.append(reach)
    starts = sorted(a for a, _ in excepted)
    return sum(w for at, w in words.items() if not (i := bisect_right(starts, at)) or ends[i - 1] <= at)


def _measures(texts: list[str | None], automaton: ahocorasick.Automaton) -> np.ndarray:
    rows = np.zeros((len(texts), 2))
    for i, text in enumerate(texts):
        if text:
            folded = fold(text)
            if total := matched_weight(automaton, folded):
                rows[i] = np.log1p(total), np.log1p(100 * total / (1 + len(folded.split())))
    return rows


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text",
                   score: str = "toxicity") -> DataFrame:
    """``documents`` with a column ``score`` from 0 to 1, which replaces one of that name.

    Null and empty texts score like a text without any term.  Rows are neither merged nor dropped.
    """
    documents = documents.drop(score)
    schema = f"{_ddl(documents)}{', ' if documents.columns else ''}`{score}` double"

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, curve = model.automaton(), np.array(model.curve)
        for batch in batches:
            x = _measures(batch.column(text).to_pylist(), automaton)
            values = 1 / (1 + np.exp(-(x @ curve[:2] + curve[2])))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values)], [*batch.schema.names, score])

    return documents.mapInArrow(scored, schema)


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def _terms(folded: str) -> set[str]:
    words = set(folded.split())
    return {w[:n] for w in words for n in STEMS if n <= len(w)} | {f"{w} " for w in words if len(w) < STEMS.start}


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = {0.0: Counter(), 1.0: Counter()}
    for batch in batches:
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist(), strict=True):
            counts[label].update(_terms(fold(text)))
    both = list(counts[1.0])  # terms of clean documents alone can't enter the lexicon
    yield pa.RecordBatch.from_pydict({"term": pa.array(both, pa.string()),
                                      "toxic": pa.array([counts[1.0][t] for t in both], pa.int64()),
                                      "clean": pa.array([0] * len(both), pa.int64())})
    clean = list(counts[0.0])
    yield pa.RecordBatch.from_pydict({"term": pa.array(clean, pa.string()),
                                      "toxic": pa.array([0] * len(clean), pa.int64()),
                                      "clean": pa.array([counts[0.0][t] for t in clean], pa.int64())})


def _choose_terms(found: list[list[tuple[int, int]]], terms: list[str], weights: list[float]) -> set[int]:
    """The terms worth keeping, from each toxic document's (term, hash of the word before it).

    Copies of a text repeat its words after the same neighbours, so only terms after ``MIN_DOCUMENTS``
    different words count, and of stems in nearly the same documents only the longest.  Of these stay the strong ones that are frequent, and those needed to explain
    the other documents: again and again the one with the most weight over documents not yet explained.
    """
    before: dict[int, set[int]] = {}
    holders: dict[int, set[int]] = {}
    for doc, pairs in enumerate(found):
        for term, word in pairs:
            before.setdefault(term, set()).add(word)
            holders.setdefault(term, set()).add(doc)
    holders = {t: docs for t, docs in holders.items() if len(before[t]) >= MIN_DOCUMENTS}
    number = {terms[t]: t for t in holders}
    vague = {s for t, docs in holders.items() for n in range(STEMS.start, len(terms[t]))
             if (s := number.get(terms[t][:n])) is not None and len(docs) > 0.95 * len(holders[s])}
    holders = {t: docs for t, docs in holders.items() if t not in vague}
    chosen = {t for t in holders if len(before[t]) >= 4 * MIN_DOCUMENTS and weights[t] > 4}
    explained = set().union(*(holders[t] for t in chosen))
    while holders := {t: rest for t, docs in holders.items() if len(rest := docs - explained) > 1}:
        best = max(holders, key=lambda t: (len(holders[t]) * weights[t], len(terms[t]), -t))
        chosen.add(best)
        explained |= holders[best]
    return chosen


def _phrases(folded: str, automaton: ahocorasick.Automaton) -> set[str]:
    """Pairs of neighbouring words of which one starts with a term."""
    words = folded.split()
    hit = [matched_weight(automaton, f" {w} ") > 0 for w in words]
    return {f"{a} {b}" for (a, b), (x, y) in zip(pairwise(words), pairwise(hit), strict=True) if x or y}


def train_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic",
                   per_class: int = PER_CLASS) -> ToxicityModel:
    """Learn lexicon, exception phrases and score curve from at most ``per_class`` documents of each class.

    A term's weight is the log of how much likelier it is in toxic documents than in clean ones.  Without
    labels of both classes the lexicon is empty and every text scores alike.
    """
    sample = stored(labelled_sample(documents, labels, label, per_class).dropDuplicates(["text"]), "toxicity-sample")
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel({})
    counts = (sample.mapInArrow(_count_terms, "term string, toxic long, clean long")
              .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    weight = F.log((F.col("toxic") + 0.5) / (sizes[1.0] + 1)) - F.log((F.col("clean") + 0.5) / (sizes[0.0] + 1))
    strong = (counts.where(F.col("toxic") >= MIN_DOCUMENTS).withColumn("weight", weight).where("weight > 2")
              .orderBy(F.desc(F.col("toxic") * F.col("weight")), "term").collect())  # bounded, as the sample is
    terms, weights = [r["term"] for r in strong], [r["weight"] for r in strong]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {t: i for i, t in enumerate(terms)}
        for batch in batches:
            rows = [[(number[t], crc32(before.encode())) for before, word in pairwise(["", *fold(x).split()])
                     for t in _terms(word) if t in number] for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({"terms": pa.array([[t for t, _ in r] for r in rows], pa.list_(pa.int32())),
                                              "before": pa.array([[w for _, w in r] for r in rows], pa.list_(pa.int64()))})

    matches = sample.where("label = 1").mapInArrow(found, "terms array<int>, before array<bigint>").collect()
    kept = _choose_terms([list(zip(r["terms"], r["before"], strict=True)) for r in matches], terms, weights)
    stems = {terms[t] for t in kept}
    lexicon = {terms[t]: weights[t] for t in kept
               if not any(terms[t][:n] in stems for n in range(1, len(terms[t])))}

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ToxicityModel(lexicon).automaton()
        for batch in batches:
            rows = [(p, y) for x, y in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist(), strict=True)
                    if matched_weight(automaton, folded := fold(x)) for p in _phrases(folded, automaton)]
            yield pa.RecordBatch.from_pydict({"phrase": pa.array([p for p, _ in rows], pa.string()),
                                              "label": pa.array([y for _, y in rows], pa.float64())})

    harmless = (sample.mapInArrow(neighbours, "phrase string, label double").groupBy("phrase")
                .agg(F.sum(1 - F.col("label")).alias("clean"), F.sum("label").alias("toxic"))
                .where((F.col("clean") >= MIN_DOCUMENTS) & (F.col("clean") >= 4 * F.col("toxic")))
                .orderBy(F.desc("clean"), "phrase").collect())
    model = ToxicityModel(lexicon, frozenset(r["phrase"] for r in harmless))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in batches:
            x = _measures(batch.column("text").to_pylist(), automaton)
            yield pa.RecordBatch.from_arrays([pa.array(x[:, 0]), pa.array(x[:, 1]), batch.column("label")],
                                             ["total", "density", "label"])

    points = np.array(sample.mapInArrow(measured, "total double, density double, label double").collect())
    return ToxicityModel(model.lexicon, model.exceptions, tuple(map(float, fit_logistic(points[:, :2], points[:, 2]))))

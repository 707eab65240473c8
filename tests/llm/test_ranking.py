"""Ranked search against a plain evaluation of its formula.  All texts are made up for the tests."""

import random
import re
from collections import Counter
from math import floor, log

import numpy as np

from quarry.llm import ranking


def terms(text):
    return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(documents, items, top):
    own = [(i, Counter(terms(t))) for i, t in documents]
    total, length = sum(bool(c) for _, c in own), sum(c.total() for _, c in own)
    df = Counter(t for _, c in own for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in own:
            m = 100 - 50 + 50 * c.total() * total // max(length, 1)
            score = sum(floor(1000 * log((2 * total + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) & c.keys())
            if score > 0:
                scores.append((-score, i is None, i))
        out += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


def test_ranks_are_those_of_the_formula(spark, monkeypatch):
    luck = random.Random(7)
    word = lambda: luck.choice(["É", "é", "it's", "A_b", "x1"]) if luck.random() < 0.1 else f"T{int(luck.paretovariate(0.7)) % 150}"
    documents = [(i, " ".join(word() for _ in range(luck.randint(0, 60)))) for i in range(400)]
    documents += [(400, None), (401, ""), (402, " .,! "), (None, documents[3][1]), (3, documents[3][1]), (500, documents[3][1])]
    items = [(i, " ".join(word() for _ in range(luck.randint(1, 30)))) for i in range(60)] + [(60, None), (61, "unheard"), (62, ""), (63, "T1")]
    columns = "doc_id long, text string, score long"
    rows = spark.createDataFrame([(*d, 0) for d in documents], columns).repartition(5)
    asked = spark.createDataFrame(items, "item_id long, text string")
    want = expected(documents, items, 50)
    for block, group in ((10**6, 256), (300, 7)):  # at once, and in several blocks of items
        monkeypatch.setattr(ranking, "BLOCK_TERMS", block)
        monkeypatch.setattr(ranking, "GROUP_ITEMS", group)
        got = ranking.rank_documents(rows, asked)
        assert sorted(tuple(r) for r in got.collect()) == want
    assert len(want) > 2000
    assert ranking.rank_documents(rows.limit(0), asked).count() == ranking.rank_documents(rows, asked.limit(0)).count() == 0


def test_shared_sums_save_additions():
    luck = random.Random(9)
    common = [luck.sample(range(40), 12) for _ in range(5)]
    items = [sorted({*luck.choice(common), *luck.sample(range(40, 300), 5)}) for _ in range(80)]
    pairs, parts = ranking.share_sums(items, 300)
    values = [*np.random.default_rng(1).integers(0, 10**9, 300).tolist()]
    for a, b in pairs.tolist():
        values.append(values[a] + values[b])
    assert [sum(values[i] for i in own) for own in parts] == [sum(values[i] for i in own) for own in items]
    assert len(pairs) + sum(map(len, parts)) < 0.7 * sum(map(len, items))

"""Operators on texts against brute-force versions.  All texts are made up for the tests."""

import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from quarry.llm import bpe, extraction, licenses, packing, quality, search, simhash, suffixes, toxicity, words

DOCUMENTS = "doc_id long, text string, source string"


def made_up_texts(n, seed=3):
    luck = random.Random(seed)
    phrases = ["".join(luck.choices("abcdé \n", k=luck.randint(40, 160))) for _ in range(12)]
    texts = ["".join(luck.choice(phrases)[luck.randint(0, 30):] if luck.random() < 0.6 else "".join(luck.choices("abc d", k=luck.randint(1, 90)))
                     for _ in range(luck.randint(0, 5))) for _ in range(n)]
    return [None, "", " ", "  \n ", "word", "x" * 5000, "<|endoftext|> b", *texts]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "s") for i, t in enumerate(made_up_texts(120))]
    return spark.createDataFrame([*rows, rows[20], rows[20], (None, rows[30][1], None)], DOCUMENTS).repartition(3)


def test_word_ids_match_the_tokenizer(tokenizer):
    luck = random.Random(1)
    texts = ["".join(luck.choices([" ", " ", "\n", "\t", "a", "b", "'s", "1", "é", ".", "\x1c", "<|endoftext|>", "  ", "!", " "], k=luck.randint(0, 12)))
             for _ in range(5000)]
    texts += ["a" + " " * 1_200_000 + "b", "\n" * 1_200_000, " " * 20_000 + "<|endoftext|>", "x" + "\r\n" * 10_000 + "'s"]
    encoding = words.byte_bpe(words.default_tokenizer())
    got = words.WordIds(lambda t: [words.encode_text(encoding, x) if x[:1] != " " else words.encode_words(encoding, [x])[0] for x in t]).texts(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in got] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    spaced = [f" {t}" for t in texts if " " not in t]
    assert words.encode_words(encoding, spaced) == [words.encode_text(encoding, t) for t in spaced]


def test_bpe_round_trip(documents, tokenizer):
    encoded = bpe.encode_texts(documents, bpe.train_lexicon(documents, words=50))
    rows = {(r.doc_id, r.source): r.ids for r in encoded.collect()}
    texts = {(r.doc_id, r.source): r.text or "" for r in documents.collect()}
    assert rows == {k: tokenizer.encode(t, add_special_tokens=False).ids for k, t in texts.items()}
    assert {(r.doc_id, r.source): r.text for r in bpe.decode_ids(encoded).collect()} == texts


def test_repeats_are_those_of_brute_force(spark, documents):
    rows = [(r.doc_id if r.doc_id is not None else 1 << 60, (r.text or "").encode()) for r in documents.collect()]
    first = {}
    for i, t in sorted(rows):
        for p in range(len(t) - 49):
            first.setdefault(t[p:p + 50], i)
    want = []
    for i, t in rows:
        gone = bytearray(len(t))
        for p in range(len(t) - 49):
            if first[t[p:p + 50]] < i:
                gone[p:p + 50] = b"\1" * 50
        want.append((i, bytes(c for c, g in zip(t, gone, strict=True) if not g)))
    got = suffixes.remove_repeats(documents, block_bytes=4000).collect()
    assert sorted((r.doc_id if r.doc_id is not None else 1 << 60, bytes(r.kept)) for r in got) == sorted(want)
    assert sum(len(t) for _, t in want) < sum(len(t) for _, t in rows)
    assert suffixes.remove_repeats(documents.limit(0)).count() == 0


def test_suffixes_are_in_order():
    luck = random.Random(2)
    for letters in (b"ab", b"a", b"abcdef\xff\x00"):
        text = np.frombuffer(bytes(luck.choices(letters, k=300)), np.uint8)
        starts = [text.tobytes()[i:i + 50] for i in suffixes.two_stage_order(text)]
        assert starts == sorted(starts) and len(starts) == 300


def test_columns_of_any_name_stay(spark, labelled):
    """Extra columns keep their values, also when an operator uses such a name itself."""
    names = ["block", "_id", "_row", "row", "_score", "score", "statistics", "_statistics", "blocks", "c0"]
    luck = random.Random(3)
    passage = " ".join("".join(luck.choices("abcdefgh", k=6)) for _ in range(40))
    texts = [passage, f"{passage} {passage[::-1]}", "short", None]
    rows = spark.createDataFrame([(i, t, *(f"{n}{i}" for n in names)) for i, t in enumerate(texts)], ", ".join(["doc_id long", "text string", *(f"{n} string" for n in names)]))
    model = quality.train_quality(*labelled)
    results = [suffixes.remove_repeats(rows), simhash.drop_near_duplicates(rows), quality.score_quality(rows, model, score="good"),
               toxicity.score_toxicity(rows, toxicity.ToxicityModel({}), score="bad"), extraction.extract_text(rows, html="text", into="main"),
               bpe.encode_texts(rows, bpe.compile_lexicon({}))]
    for result in results:
        got = result.collect()
        assert len(got) == 4 and all(r[n] == f"{n}{r.doc_id}" for r in got for n in names)


def test_fingerprints_by_definition():
    text = b"One two THREE two three one  two\tthree \xc3\x89"
    own = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(own[i:i + 3]), 42) for i in range(len(own) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    short = xxhash.xxh64_intdigest(b"a b", 42)
    assert simhash.text_fingerprints([text, b"", b" A  b "]).tolist() == [want, 0, short]


def test_fingerprint_groups_are_those_of_brute_force(spark):
    luck = random.Random(4)
    prints = set()
    for _ in range(60):
        base = luck.getrandbits(64)
        prints |= {base ^ sum({1 << luck.randrange(64) for _ in range(luck.randint(0, 4))}) for _ in range(luck.randint(1, 12))}
    prints = np.array(sorted(prints), np.uint64)
    root = np.arange(len(prints))
    for i in range(len(prints)):
        for j in range(i):
            if int(prints[i] ^ prints[j]).bit_count() <= 2:
                root[root == root[i]] = root[j]
    links = simhash.fingerprint_links(spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fingerprint long")).collect()
    found, place = np.arange(len(prints)), {int(p): i for i, p in enumerate(prints.view(np.int64))}
    simhash.join_roots(found, np.array([place[r.src] for r in links]), np.array([place[r.dst] for r in links]))
    assert len(set(zip(root.tolist(), found.tolist(), strict=True))) == len(set(root.tolist())) == len(set(found.tolist()))


def test_one_row_stays_of_near_duplicates(documents):
    kept = simhash.drop_near_duplicates(documents)
    rows, groups = kept.collect(), simhash.near_duplicate_groups(documents).collect()
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in rows) == sorted({r.component_id for r in groups})
    assert simhash.drop_near_duplicates(documents.limit(0)).count() == 0


def test_different_texts_stay_whatever_their_ids(spark):
    luck = random.Random(8)
    a, b, c, d, e = (" ".join("".join(luck.choices("abcdefgh", k=6)) for _ in range(40)) for _ in range(5))
    rows = [(None, a), (None, b), (None, b), (None, c), (1, c), (2, c), (2, d), (3, d), (4, e), (4, a[::-1])]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert {(r.doc_id, r.text) for r in kept} == {(None, a), (None, b), (1, c), (2, d), (4, e), (4, a[::-1])} and len(kept) == 6


def test_packing_keeps_every_token(documents, tokenizer):
    rows = packing.pack_documents(documents, capacity=64, with_ids=True).collect()
    by_row = sorted((r.doc_id if r.doc_id is not None else -1, len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1) for r in documents.collect())
    assert sum(r.length for r in rows) == sum(n for _, n in by_row)
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert r.ids_crc32 == crc32(np.array(r.ids, "<u4").tobytes()) and r.length == len(r.ids)
    for own in places.values():
        own.sort()
        assert [a for a, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))] and sum(n for _, n in own) <= 64
    assert len(places) <= 1.05 * -(-sum(r.length for r in rows) // 64)
    pieces, texts = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.piece, r.start, list(r.ids)))
    for r in documents.collect():
        texts[r.doc_id].append(r.text or "")
    for doc_id, (text, *others) in texts.items():
        if not others:
            own = sorted(pieces[doc_id])
            assert [p[:2] for p in own] == [(i, sum(len(ids) for *_, ids in own[:i])) for i in range(len(own))]
            assert [x for *_, ids in own for x in ids] == [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
            assert all(len(ids) == 64 for *_, ids in own[1:])
    assert packing.pack_documents(documents.limit(0)).count() == 0


def fewest_sequences(lengths, capacity):
    """The least number of sequences for a few lengths, by trying every place for each."""
    best = len(lengths)

    def place(i, filled):
        nonlocal best
        if len(filled) >= best:
            return
        if i == len(lengths):
            best = len(filled)
            return
        for j in range(len(filled)):
            if filled[j] + lengths[i] <= capacity and filled[j] not in filled[:j]:
                place(i + 1, [*filled[:j], filled[j] + lengths[i], *filled[j + 1:]])
        place(i + 1, [*filled, lengths[i]])

    place(0, [])
    return best


def test_packing_reaches_the_minimum_of_small_cases(spark):
    luck = random.Random(12)
    cases = [[luck.randint(1, 20) for _ in range(9)] for _ in range(3)] + [[10, 10, 7, 7, 7, 6, 6, 4, 3], [20] * 3]
    for lengths in cases:
        lengths.sort(reverse=True)
        packed = packing.pack_lengths(spark, Counter(lengths), 20)
        assert sum(packed.values()) == fewest_sequences(lengths, 20) and all(sum(p) <= 20 for p in packed)
        assert sum((Counter({x: n * p.count(x) for x in set(p)}) for p, n in packed.items()), Counter()) == Counter(lengths)


def test_license_notices(spark):
    filler = " ".join(f"w{i}" for i in range(300))
    rows = [(1, f"{filler} licensed under the APACHE license, version 2.0. {filler}"), (2, filler), (3, None), (4, ""), (5, "Released under the MIT License."),
            (6, f"{filler} {licenses.NOTICES['BSD'][0]}"), (7, "Licensed under the stars, version 2.0"), (7, "Released under the MIT License!")]
    got = licenses.find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license, r.first_word) for r in got) == [
        (1, "Apache-2.0", 300), (5, "MIT", 0), (6, "BSD", 300), (7, "MIT", 0)]


def test_usual_licences_are_known_in_short_wordings(spark):
    texts = {"Licensed under the MIT License": "MIT", "SPDX-License-Identifier: ISC": "ISC", "This file is under the terms of the Mozilla Public License, v. 2.0.": "MPL-2.0",
             "Released under the GNU Lesser General Public License, version 2.1": "LGPL-2.1", "distributed under the AGPLv3": "AGPL-3.0",
             "This is free and unencumbered software released into the public domain.": "Unlicense", "Licensed under CC BY 4.0": "CC-BY-4.0",
             "available under a Creative Commons Attribution-ShareAlike 4.0 International License": "CC-BY-SA-4.0", "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
             "This work is licensed under the GNU General Public License, version 3": "GPL-3.0", "under the BSD 3-Clause Licence": "BSD-3-Clause",
             f"{licenses.NOTICES['GPL'][0]}, either version 2 of the License": "GPL-2.0", licenses.NOTICES["GPL"][0]: "GPL", "They met under the old roof of MIT.": None}
    got = licenses.find_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in got) == [(i, name) for i, name in enumerate(texts.values()) if name]


def test_short_wordings_are_those_of_brute_force():
    luck = random.Random(12)
    wordings = licenses.short_wordings()
    own = {tuple(licenses.folded_words(w.encode())): name for w, name in wordings.items()}
    vocabulary = sorted({w for words in own for w in words})
    texts = [[*luck.choices(vocabulary, k=luck.randint(0, 9)), *luck.choice(sorted(own)), *luck.choices(vocabulary, k=luck.randint(0, 9))] for _ in range(400)]
    texts += [[], *(list(w)[:-1] for w in sorted(own)[:50])]  # wordings that only go on in the next text
    flat, ends = [w for t in texts for w in t], np.cumsum([len(t) for t in texts])
    want = {}
    for end, text in zip(ends.tolist(), texts, strict=True):
        for i in range(len(text)):
            for j in range(i + 2, len(text) + 1):
                if name := own.get(tuple(text[i:j])):
                    want[end - len(text) + i] = name
    assert licenses.Wordings(wordings).find(licenses.word_hashes(flat), ends) == want and len(want) >= 400


def test_search_is_exact(spark, monkeypatch):
    monkeypatch.setattr(search, "SHARD_DOCUMENTS", 100)
    luck = random.Random(5)
    texts = {i: " ".join(f"t{int(luck.paretovariate(0.6)) % 200}" for _ in range(luck.randint(0, 40))) for i in range(300)}
    rows = spark.createDataFrame([*texts.items(), (None, "t1")], "doc_id long, text string")
    got = search.search_documents(rows, rows.where("doc_id % 50 = 0").selectExpr("doc_id query_id", "text"), 5).collect()
    mean = sum(len(t.split()) for t in texts.values()) / 300
    share = {w: sum(w in t.split() for t in texts.values()) for t in texts.values() for w in t.split()}
    for q in range(0, 300, 50):
        scores = sorted((-sum(np.log1p((300.5 - share[w]) / (share[w] + 0.5)) * own.count(w) * 2.2 / (own.count(w) + 0.3 + 0.9 * len(own) / mean)
                              for w in set(texts[q].split()) if w in own), i) for i, own in ((i, t.split()) for i, t in texts.items()) if i != q)
        mine = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        assert np.allclose([r.score for r in mine], [-s for s, _ in scores[:5] if s < 0])


def test_search_keeps_the_best_of_all_shards():
    """However many shards a group has, it returns no more than each query's best; equal documents go by their ids."""
    luck = np.random.default_rng(8)
    held = [np.unique(luck.integers(0, 3000, luck.integers(1, 200)) ** 2 // 3000) for _ in range(200)] + [np.arange(40)] * 100
    ids, weights = luck.permutation(300), luck.random(3000)
    asked = [held[i] for i in (0, 7, 250)]
    queries = search.Queries(ids[[0, 7, 250]], np.cumsum([0, *map(len, asked)]), np.concatenate(asked), np.concatenate([weights[t] for t in asked]), 5)
    for rows in np.array_split(np.arange(300), 7):
        rows = rows[np.argsort(ids[rows])]
        terms = np.concatenate([held[i] for i in rows])
        sizes = np.array([len(held[i]) for i in rows])
        search.ShardIndex(ids[rows], sizes, sizes, terms, np.ones(len(terms)), 50).search(queries)
    for own, terms, best in zip(queries.ids, asked, queries.best, strict=True):
        impact = [2.2 / (1 + 1.2 * (0.25 + 0.75 * len(t) / 50)) for t in held]
        want = sorted((-round(sum(weights[np.intersect1d(t, terms)]) * x, 9), i) for t, x, i in zip(held, impact, ids, strict=True) if i != own)[:5]
        assert [(round(s, 9), i) for s, i in best] == want


def test_main_text_of_pages(spark):
    page = """<html><head><title>t</title><style>p{}</style></head><body><nav><a href=a>Home</a></nav><div class="cookie-notice">We use cookies.</div>
        <article><h1>Big&nbsp;news</h1><p>First &amp; <b>bold</b>\n text<script>var t="</p>";</script><p>Second.</p><section class="comments"><p>Nice!</p></section></article>
        <footer>&copy; 2020</footer></bo"""
    rows = spark.createDataFrame([(1, page, "u"), (2, None, "u"), (3, "", None)], "page_id long, html string, text string")
    assert [(r.page_id, r.text) for r in extraction.extract_text(rows).collect()] == [(1, "Big news\nFirst & bold text\nSecond."), (2, ""), (3, "")]


def main_texts(spark, pages):
    rows = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    return [r.text for r in extraction.extract_text(rows).orderBy("page_id").collect()]


LONG = " ".join(["Plain words of a long paragraph."] * 8)
LINKS = "<ul><li><a href=a>One more story</a></li><li><a href=b>Another</a></li></ul>"


def test_text_beside_links_stays(spark):
    pages = [f"<div><p>{LONG}</p><p>{LONG}</p></div>{LINKS}", f"{LINKS}<div><p>{LONG}</p><p>{LONG}</p></div>{LINKS}",
             f"<article><p>{LONG}</p><p>That was all for today.</p></article>{LINKS}", f"<p>{LONG}</p>{LINKS}<p>{LONG}</p>",
             f"<p>{LONG}</p><p>That was all for today.</p>{LINKS}", f"<article><h1>News</h1>{LINKS}<p>{LONG}</p><p>The end.</p></article>{LINKS}"]
    *texts, last = main_texts(spark, pages)
    assert last.startswith("News\n") and last.endswith(f"{LONG}\nThe end.")
    assert texts == [f"{LONG}\n{LONG}", f"{LONG}\n{LONG}", f"{LONG}\nThat was all for today.", f"{LONG}\n{LONG}",
                     f"{LONG}\nThat was all for today."]


def test_wrappers_of_the_article_are_no_furniture(spark):
    body = f"<p>{LONG}</p><p>{LONG}</p>"
    pages = [f'<div class="content has-sidebar">{body}</div>', f'<div id="no-sidebar">{body}</div>', f'<article class="post category-social">{body}</article>',
             f'<div class="widget"><article class="related">{body}</article></div>', f'<main id="search">{body}</main>',
             f'<form id="aspnetForm"><div>{body}</div></form>', f"<form><p>{LONG} {LONG} {LONG}</p><article>{body}</article></form>"]
    assert main_texts(spark, pages)[:6] == [f"{LONG}\n{LONG}"] * 6
    assert main_texts(spark, pages)[6].endswith(f"{LONG}\n{LONG}")
    replies = '<section class="comments"><article class="comment-body"><p>Nice to read, thank you for that.</p></article></section>'
    pages = [f"<article>{body}{replies}</article>", f"<main><article>{body}</article>{replies}</main>",
             f'<article>{body}</article><form><p>Your name and address, please.</p></form><div class="main-nav">Menu of this site</div>']
    assert main_texts(spark, pages) == [f"{LONG}\n{LONG}"] * 3


def test_careless_markup_keeps_the_article(spark):
    body = f"<p>{LONG}</p><p>{LONG}</p>"
    pages = [f'<html><head><title>A page</title><meta charset="utf-8"><script>"<p>no</p>"</script><article>{body}</article>',  # head and body left open
             f'<head><style>p {{}}</style><title>A page</title></head><div class="overflow hidden md:block"><article>{body}</article></div>',
             f"<button>Search<article>{body}</article>", f"<button>Search<article>{body}</article><button>Send</button>",
             f"<article><p title=don't>{LONG}</p><p class=a'b data-x='>'>{LONG}</p></article>",
             f"<article>{body}<div hidden><p>{LONG}</p></div><p style='display: none'>{LONG}</p><p aria-hidden=true>{LONG}</p></article>",
             f'<article>{body}<button type="button"><div>Like</div></button><select><option>One</select></article>']
    assert main_texts(spark, pages) == [f"{LONG}\n{LONG}"] * len(pages)


def test_unclosed_tags_take_no_time():
    assert extraction.text_blocks("<p " + "a='1' " * 20_000) == []
    assert extraction.text_blocks("<p " + 'a="1" ' * 20_000 + "<b>x</b>")[-1][0].endswith("x")


@pytest.fixture(scope="module")
def labelled(spark):
    luck = random.Random(6)
    rows = []
    for i in range(600):
        own = ["".join(luck.choices("abdeghnortu", k=luck.randint(2, 9))) for _ in range(60)]
        toxic, poor = i % 4 == 0, i % 3 == 0
        own = [f"{w}%%$" for w in own] if poor else own
        if toxic:  # a made-up insult, written in three ways
            own[luck.randrange(60)] = luck.choice(["Blorfquist", "bl0rfquist", "blоrfquist"])
        rows.append((i, " ".join(own), int(not poor), int(toxic)))
    table = spark.createDataFrame([*rows, (900, None, None, None), (901, "", 1, 0)], "doc_id long, text string, quality int, toxic int").repartition(2)
    return table.select("doc_id", "text"), table.select("doc_id", "quality", "toxic")


def test_toxicity_on_held_out_documents(labelled):
    documents, labels = labelled
    scored = toxicity.score_toxicity(documents, toxicity.train_toxicity(documents, labels)).join(labels, "doc_id").collect()
    assert len(scored) == 602 and all(0 <= r.toxicity <= 1 for r in scored)
    unseen = [r for r in scored if crc32(str(r.doc_id).encode()) % 5 == 0]
    assert len(unseen) > 90 and all((r.toxicity >= 0.5) == bool(r.toxic) for r in unseen)


def test_exception_phrases_and_folding():
    model = toxicity.ToxicityModel({"trash": 3.0}, frozenset({"trash can"}))
    weigh = lambda t: toxicity.matched_weight(model.automaton(), toxicity.fold(t))
    assert [weigh(t) for t in ("\U0001f600trash", "tr\u00e1sh", "tra\u0301sh", "\uff34rash", "t\u200brash", "trash\ufe0f can")] == [3.0] * 5 + [0.0]
    assert weigh("trash can " * 50_000 + "trash") == 3.0
    assert [weigh(t) for t in ("you TR4SH!", "the trash can", "untrash", "trash, trash can", "")] == [3.0, 0.0, 0.0, 3.0, 0.0]


def test_quality_on_held_out_documents(labelled):
    documents, labels = labelled
    scored = quality.score_quality(documents, quality.train_quality(documents, labels)).select("doc_id", F.col("quality").alias("score")).join(labels, "doc_id")
    unseen = [r for r in scored.where("doc_id < 900").collect() if crc32(str(r.doc_id).encode()) % 5 == 0]
    assert len(unseen) > 90 and np.mean([(r.score >= 0.3) == bool(r.quality) for r in unseen]) > 0.98


def test_frequent_words_come_by_count_then_name(spark):
    from quarry.llm.bpe import frequent_words
    docs = spark.createDataFrame([("d d d c c b b a",), ("d c  b e",), (None,), ("",)], "text string")
    assert frequent_words(docs, words=3) == [" d", " b", " c"]
    assert frequent_words(docs.where("text IS NULL")) == []
    assert len(frequent_words(docs)) == 6

"""Token alignment against whole texts encoded by both libraries.  All texts are made up for the tests."""

import os
import random
from collections import Counter

import pytest

from quarry.llm import alignment

sentencepiece = pytest.importorskip("sentencepiece")


def made_up_texts():
    luck = random.Random(11)
    parts = ["word", "Other", "ünï", "12", ".", ",", "  ", " ", " ", " ", "\n", "\t", "\x1c", "　", "<|endoftext|>", "<s>", "'s", "ﬁ", "\r\n", "日本", "é"]
    texts = ["".join(luck.choices(parts, k=luck.randint(1, 25))) for _ in range(400)]
    return [None, "", " ", "  ", "a", " a", "a ", "\n", "with a ▁ mark", "x" * 3000, " " * 3000, *texts, "same words here", "same words here"]


def expected(texts, tokenizer):
    """Per text: tokens, groups and links of the whole text, without cutting it into words."""
    tokenizer.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    from quarry.llm.words import byte_letters
    letters, rows = byte_letters(), []
    for text in texts:
        whole = f" {text}".encode() if text else b""
        a = tokenizer.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in tokenizer.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            a, b, a_bytes, b_bytes = [], [], [], []
        ends = lambda parts: [sum(map(len, parts[:i + 1])) for i in range(len(parts))]
        a_ends, b_ends = ends(a_bytes), ends(b_bytes)
        links = [(x, y) for x, i in zip(a, a_ends, strict=True) for y, j in zip(b, b_ends, strict=True) if i == j]
        groups, i, j = [], 0, 0
        for end in sorted({*a_ends} & {*b_ends}):
            k, m = a_ends.index(end) + 1, b_ends.index(end) + 1
            groups.append(f"{','.join(map(str, a[i:k]))}|{','.join(map(str, b[j:m]))}")
            i, j = k, m
        rows.append((len(a), len(b), ";".join(groups), links))
    tokenizer.encode_special_tokens = False
    return rows


def test_alignment_and_counts_are_those_of_brute_force(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_LINKS", 20)  # so that there are many runs
    monkeypatch.setattr(alignment, "RUNS_AT_ONCE", 3)
    texts = made_up_texts()
    rows = expected(texts, tokenizer)
    counts = Counter(x for *_, links in rows for x in links)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    want = [(i, a, b, groups, len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links))
            for i, (a, b, groups, links) in enumerate(rows)]
    assert sum(r[1] == 0 for r in want) == 3 and sum(r[5] < r[4] for r in want) > 50
    documents = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, block string").repartition(4)
    aligned = alignment.align_tokens(documents)
    got = alignment.count_links(aligned)
    assert got.columns == ["doc_id", "block", "n_a", "n_b", "groups", "n_links", "n_best", "count_sum"]
    assert sorted((r.doc_id, r.n_a, r.n_b, r.groups, r.n_links, r.n_best, r.count_sum) for r in got.collect()) == want
    assert alignment.count_links(aligned.limit(0)).count() == 0
    assert alignment.count_links(aligned.where("doc_id < 2")).count() == 2

"""Byte-level BPE of whole texts, one cached word at a time.

A token never spans a single space that follows a visible character: such a space starts the next token.
So a text can be cut there, and each word, with the space before it, has the same ids wherever it stands.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import cache

import numpy as np
import tiktoken

# White space before a space that no visible character follows: there, cutting at every space would
# split a run of white space that may be one token.
_RUN = re.compile(r"\s (?!\S)")
_SAFE_CUT = re.compile(r"(?<=\S) ")
# White space so long that the vocabulary's own pattern would run out of stack on it.
_LONG_BLANK = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")

_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TOKENIZER_FILE = "byte_bpe_50k.json"


def default_tokenizer() -> str:
    """Path of the byte-level vocabulary in the folder that the variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def byte_letters() -> dict[str, int]:
    """The printable letter by which byte-level vocabularies write each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}


@cache
def read_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Bytes to id, and special tokens to id, of a byte-level BPE file whose ids follow its merges."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    letters = byte_letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    merged = [ranks[bytes(letters[c] for c in "".join(m if isinstance(m, list) else m.split(" ")))]
              for m in content["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{path}: ids don't follow the merges")
    return ranks, special


@cache
def byte_bpe(path: str) -> tiktoken.Encoding:
    ranks, special = read_vocabulary(path)
    return tiktoken.Encoding(os.path.basename(path), pat_str=_WORDS, mergeable_ranks=ranks, special_tokens=special)


@cache
def _unsplit(encoding: tiktoken.Encoding) -> tiktoken.Encoding:
    """The same vocabulary, merging a whole text as one word."""
    ranks = {t: encoding.encode_single_token(t) for t in encoding.token_byte_values()}
    return tiktoken.Encoding(f"{encoding.name} unsplit", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})


def encode_text(encoding: tiktoken.Encoding, text: str, special: bool = True) -> bytes:
    """Ids of one text as little-endian unsigned 32-bit numbers.

    Special tokens written out in the text keep their own ids, or are plain text without ``special``.  Very
    long white space is merged apart from the rest, with the same ids.
    """
    allowed = {"allowed_special": "all"} if special else {"disallowed_special": ()}
    ids, done = [], 0
    for blank in _LONG_BLANK.finditer(text) if len(text) >= 10_000 else ():
        end = blank.end()
        if end < len(text) and not (special and text.startswith(tuple(encoding.special_tokens_set), end)):
            end -= 1  # the last white space belongs to the word after it
        ids += [encoding.encode_to_numpy(text[done:blank.start()], **allowed), _unsplit(encoding).encode_to_numpy(text[blank.start():end])]
        done = end
    ids.append(encoding.encode_to_numpy(text[done:], **allowed))
    return b"".join([x.astype("<u4", copy=False).tobytes() for x in ids])


def encode_words(encoding: tiktoken.Encoding, words: list[str], special: bool = True) -> list[bytes]:
    """``encode_text`` of every word, each with the space before it.

    Words without white space at their ends don't affect each other, so they are encoded as one text and
    parted where a token starts with a space.
    """
    plain = [i for i, w in enumerate(words) if len(w) > 1 and " " not in w[1:] and not w[1].isspace() and not w[-1].isspace() and "<|" not in w]
    out: list[bytes] = [b""] * len(words)
    if plain:
        ids = np.frombuffer(encode_text(encoding, "".join([words[i] for i in plain]), special), "<u4")
        starts = np.flatnonzero(_starts_word(encoding)[ids]) * 4
        whole = ids.tobytes()
        for i, a, b in zip(plain, starts.tolist(), [*starts[1:].tolist(), len(whole)], strict=True):
            out[i] = whole[a:b]
    for i in set(range(len(words))) - set(plain):
        out[i] = encode_text(encoding, words[i], special)
    return out


@cache
def _starts_word(encoding: tiktoken.Encoding) -> np.ndarray:
    """For each id: does the token start with a space?"""
    known = {*encoding.token_byte_values()}
    out = np.zeros(encoding.n_vocab, bool)
    out[[encoding.encode_single_token(t) for t in known if t.startswith(b" ")]] = True
    return out


def cut_words(text: str) -> list[str]:
    """The words between the spaces; joined by single spaces they give the text."""
    return text.split(" ") if not _RUN.search(text) else _SAFE_CUT.split(text)


class WordIds:
    """Ids of whole texts as bytes of little-endian unsigned 32-bit numbers.

    ``encode`` gives such bytes for each of a list of short texts.  Words are remembered until there are
    ``remembered`` of them, then forgotten, so memory stays bounded; that never changes a result.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], special: str = "<|endoftext|>", remembered: int = 400_000):
        self.encode, self.special, self.remembered = encode, special, remembered
        self.known: dict[str, bytes] = {}

    def texts(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; null counts as empty.  A text that holds the special token goes to ``encode`` whole."""
        if len(self.known) > self.remembered:
            self.known = {}
        whole = [i for i, t in enumerate(texts) if t and self.special in t]
        cuts = [cut_words(t or "") for t in texts]
        for i in whole:
            cuts[i] = [""]
        new = list(set().union(*(c[1:] for c in cuts)) - self.known.keys())
        self.known.update(zip(new, self.encode([f" {w}" for w in new]), strict=True))
        first = self.encode([c[0] for c in cuts])
        ids = [a + b"".join(map(self.known.__getitem__, c[1:])) for a, c in zip(first, cuts, strict=True)]
        for i, x in zip(whole, self.encode([texts[i] for i in whole]), strict=True):
            ids[i] = x
        return ids

"""Secrets in texts: fixed patterns, and values in the place of a credential that would take too long to guess.

What looks like a credential (``password: ...``, ``scheme://user:...@host``, ``Bearer ...``) may be a placeholder or a
real secret.  The value is cut into the words, dates, repeats, keyboard walks and single characters that an
attacker would need the fewest guesses for; only values that stay expensive are reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from math import log10

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quarry.llm.words import default_tokenizer, read_vocabulary

LEAST_GUESSES = 10.0  # decimal logarithm
BEYOND_GUESSING = 20.0  # guesses are counted up to here
PATTERNS = {
    "assign": r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
ASSIGNED = 6  # fewest characters of an assigned value
GUESSED = r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|(?:api|access|private|secret|client)[_-]?key)["']?\x20*(?:=>|:=|[:=])\x20*(?:"([^"\s]+)"|'([^'\s]+)'|([^\s"'<>,;]+))|://[^\s:/@]*:([^\s/@]+)@|\b(?:bearer|basic)\x20+([a-z0-9._~+/-]{6,}=*)"""
_KINDS = (*PATTERNS, "guess")
_SPANS = "array<struct<kind: string, start: bigint, end: bigint, guesses: double>>"
_ROWS = 500

# Passwords that people choose most often, most frequent first.
COMMON_PASSWORDS = ("123456 password 123456789 12345678 12345 qwerty abc123 111111 password1 1234567 iloveyou admin welcome monkey "
                    "dragon letmein football master sunshine princess shadow baseball superman michael trustno1 passw0rd login changeme "
                    "default guest root test secret example placeholder required null none true false your_password").split()
# Digits and signs that stand for letters.
LOOKALIKES = str.maketrans("4@831!0$57+", "aabeiiosstt")
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01]))?|(?:0?[1-9]|[12]\d|3[01])[-/.](?:0?[1-9]|1[0-2])[-/.](?:(?:19|20)\d\d|\d\d)")
_LONGEST, _UNIT = 32, 8  # characters of one segment, and of what a repeat repeats
_NEXT_SEGMENT = log10(5)  # its kind must be guessed too


@cache
def word_guesses(tokenizer: str) -> dict[str, float]:
    """For each known word the logarithm of its place in a list of words by frequency.

    The list is that of common passwords and of the vocabulary's whole words, whose ids follow their frequency.
    """
    ranks, _ = read_vocabulary(tokenizer)
    words = (t[1:].decode("utf-8", "ignore").lower() for t in sorted(ranks, key=ranks.__getitem__) if t[:1] == b" " and len(t) > 3)
    ordered = dict.fromkeys([*COMMON_PASSWORDS, *(w for w in words if w.isalpha())])
    return {w: log10(i) for i, w in enumerate(ordered, 2)}


@cache
def _neighbours() -> frozenset[str]:
    """Two characters that lie side by side on a keyboard row or in the alphabet, in either order."""
    pairs = {row[i:i + 2] for row in KEY_ROWS for i in range(len(row) - 1)}
    return frozenset(pairs | {p[::-1] for p in pairs})


def _character_guesses(c: str) -> float:
    return 1.0 if c.isdigit() else log10(26) if c.isalpha() and c.isascii() else log10(33) if c.isascii() else 2.0


def guesses(value: str, words: dict[str, float], up_to: float = BEYOND_GUESSING) -> float:
    """Logarithm of the fewest guesses that find ``value``, counted up to ``up_to``.

    ``least[i]`` is the cost of the first i characters: the cheapest last segment added to what comes before it.
    Segments have at most 32 characters, so once that many places in a row cost ``up_to``, all later ones do.
    """
    lower = value.lower()
    plain, beside = lower.translate(LOOKALIKES), _neighbours()
    dates: dict[int, list[int]] = {}
    for start in range(len(value)) if len(value) <= 4 * _LONGEST else ():
        if found := _DATE.match(value, start):
            dates.setdefault(found.end(), []).append(start)
    least, single, walk, costly = [0.0], up_to, 0, 0
    for end in range(1, len(value) + 1):
        before = 0.0 if end == 1 else least[end - 1] + _NEXT_SEGMENT
        single = min(before, single if end > 1 else 0.0) + _character_guesses(value[end - 1])
        cost = single
        walk = walk + 1 if lower[end - 2:end] in beside else 0
        for start in range(max(0, end - _LONGEST), end - 1):
            paid = least[start] + (_NEXT_SEGMENT if start else 0.0)
            if paid >= cost:
                continue
            size = end - start
            segment = words.get(lower[start:end])
            if segment is None and (segment := words.get(plain[start:end])) is not None:
                segment += log10(2 * sum(a != b for a, b in zip(lower[start:end], plain[start:end], strict=True)))
            if segment is not None and value[start:end] != lower[start:end]:
                segment += log10(2) if value[start:end].istitle() or value[start:end].isupper() else log10(size) + log10(2)
            if size > 2 and walk >= size - 1:  # where it starts, how long it is, which way it goes
                segment = min(segment or up_to, log10(len("".join(KEY_ROWS)) * size * 2))
            for unit in range(1, min(_UNIT, size // 2) + 1):
                if size % unit == 0 and value[start:end - unit] == value[start + unit:end]:
                    own = sum(map(_character_guesses, value[start:start + unit]))
                    segment = min(up_to if segment is None else segment, own + log10(size // unit))
                    break
            if segment is not None:
                cost = min(cost, paid + segment)
        for start in dates.get(end, ()):
            cost = min(cost, least[start] + (_NEXT_SEGMENT if start else 0.0) + log10(365 * 120))
        least.append(min(cost, up_to))
        costly = costly + 1 if least[-1] >= up_to else 0
        if costly > _LONGEST:
            return up_to
    return least[-1]


def text_secrets(text: str, words: dict[str, float], least: float = LEAST_GUESSES) -> list[dict[str, object]]:
    """Secrets of one text by start, then kind."""
    found = [("assign", m.start(), m.end(), guesses(m[2], words)) for m in _compiled("assign").finditer(text) if len(m[2]) >= ASSIGNED]
    values = {(start, end) for _, start, end, _ in found}
    found += [(kind, m.start(), m.end(), None) for kind in ("access", "hex") for m in _compiled(kind).finditer(text)]
    for m in _compiled("guess").finditer(text):
        start, end = m.span(m.lastindex)
        if not any(a <= start and end <= b for a, b in values) and (cost := guesses(text[start:end], words)) >= least:
            found.append(("guess", start, end, cost))
    found.sort(key=lambda s: (s[1], _KINDS.index(s[0])))
    return [dict(zip(("kind", "start", "end", "guesses"), s, strict=True)) for s in found]


@cache
def _compiled(kind: str) -> re.Pattern:
    return re.compile(GUESSED, re.IGNORECASE | re.ASCII) if kind == "guess" else re.compile(PATTERNS[kind])


def find_secrets(documents: DataFrame, text: str = "text", into: str = "secrets", tokenizer: str | None = None,
                 least: float = LEAST_GUESSES) -> DataFrame:
    """``documents`` with the secrets of each whole text in place of the text: kind, start and end in characters,
    and the decimal logarithm of the guesses that its value takes.

    ``assign`` is a credential's name with a value of six or more plain characters, ``access`` an access key id,
    ``hex`` a run of 24 or more hexadecimal digits; these are reported whatever they cost.  ``guess`` is any other
    value in the place of a credential that takes 10**``least`` guesses.  Null and empty texts hold none.
    """
    path = tokenizer or default_tokenizer()
    rest = [c for c in documents.columns if c not in (text, into)]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select(rest).schema), f"`{into}` {_SPANS}"])
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("guesses", pa.float64())]))
    hints = r"(?i)pass|pwd|secret|token|credential|key|://|bearer|basic|(?-i:AKIA)|(?-i:[0-9a-f]{24})"

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_guesses(path)
        for batch in batches:
            for part in (batch.slice(i, _ROWS) for i in range(0, batch.num_rows, _ROWS)):
                texts = part.column(text)
                found: list[list] = [[] for _ in range(part.num_rows)]
                worth = pc.indices_nonzero(pc.fill_null(pc.match_substring_regex(texts, hints), False))
                for i, own in zip(worth.to_pylist(), texts.take(worth).to_pylist(), strict=True):
                    found[i] = text_secrets(own, words, least)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in rest), pa.array(found, spans)], [*rest, into])

    return documents.select(*rest, text).mapInArrow(scanned, schema)

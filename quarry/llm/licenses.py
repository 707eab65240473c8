"""Find licence notices in documents.

A notice is looked for in overlapping windows two to four times its length.  Each of 16 minimum hashes is a
band of its own, so a window that holds the whole notice shares a band with it in at least 99 of 100 cases
(1 - 0.75^16).  Windows found so are then compared with the notice shingle by shingle.  Short wordings, such
as "under the MIT License", have shingles of two words and windows of their own length, which share all bands.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHINGLE, CONTAINED, HASHES, BANDS = 5, 0.8, 16, 2
_ROWS = 500

# Opening or telling terms of licences.  A name without a version stands for all versions of that licence.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License",
                   "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"],
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met"],
    "BSD-3-Clause": ["may be used to endorse or promote products derived from this software without specific prior written permission"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided "
            "that the above copyright notice and this permission notice appear in all copies",
            "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided "
            "that the above copyright notice and this permission notice appear in all copies"],
    "GPL": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
            "License as published by the Free Software Foundation"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
}

# Per licence its short identifiers, then its names in full.
NAMES = {
    "Apache-2.0": (["Apache-2.0", "Apache 2"], ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License", "Apache 2 License", "Apache Software License, Version 2.0"]),
    "MIT": (["MIT"], ["MIT License", "MIT/X11 License", "Expat License", "MIT Open Source License"]),
    "BSD": (["BSD"], ["BSD License", "BSD-style License"]),
    "BSD-2-Clause": (["BSD-2-Clause"], ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "FreeBSD License"]),
    "BSD-3-Clause": (["BSD-3-Clause"], ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "Revised BSD License"]),
    "ISC": (["ISC"], ["ISC License"]),
    "Unlicense": (["Unlicense"], ["Unlicense License"]),
    "CC0-1.0": (["CC0-1.0", "CC0"], ["CC0 1.0 Universal", "Creative Commons Zero"]),
    "MPL": (["MPL"], ["Mozilla Public License"]),
    **{f"MPL-{v}": ([f"MPL-{v}", f"MPLv{v}"], [f"Mozilla Public License{x}{v}" for x in (" ", ", version ", " v", ", v. ")]) for v in ("1.1", "2.0")},
    **{short: ([short], [f"GNU {full}", full, f"GNU {short}", f"{short} License"]) for short, full in
       (("GPL", "General Public License"), ("LGPL", "Lesser General Public License"), ("AGPL", "Affero General Public License"))},
    **{f"{short}-{v}": ([f"{short}-{v}", f"{short}v{v.removesuffix('.0')}", f"{short} {v.removesuffix('.0')}"],
                        [f"{gnu}{full}{x}{v.removesuffix('.0')}" for gnu in ("GNU ", "") for x in (
                            " ", ", version ", " v", " as published by the Free Software Foundation, version ",
                            " as published by the Free Software Foundation, either version ")])
       for short, full, versions in (("GPL", "General Public License", ("2.0", "3.0")), ("LGPL", "Lesser General Public License", ("2.1", "3.0")),
                                     ("AGPL", "Affero General Public License", ("3.0",))) for v in versions},
    **{f"CC-{kind}{'-' * bool(v)}{v}": ([f"CC {kind} {v}", f"CC-{kind} License {v}"], [f"Creative Commons {full}{x} {v}" for x in ("", " License", " International License")] + (
        [f"Creative Commons {full} {v} International License"] if v else []))
       for kind, full in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
                          ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
       for v in ("", "2.0", "2.5", "3.0", "4.0")},
}
_BEFORE_IDS = ("SPDX-License-Identifier:", "License:", *(f"{verb} under{the}" for verb in ("licensed", "released", "distributed", "available", "published") for the in ("", " the")))
_BEFORE_NAMES = ("under", "under the", "under a", "under an", "terms of the", "conditions of the")
_VERBS = {b"licensed", b"released", b"distributed", b"available", b"published", b"provided", b"licenced"}

_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_LUCK = np.random.default_rng(11)
_XOR, _TIMES = _LUCK.integers(0, 1 << 63, HASHES, np.uint64), _LUCK.integers(0, 1 << 63, HASHES, np.uint64) | np.uint64(1)
_NONE = np.uint64((1 << 64) - 1)


def folded_words(text: bytes) -> list[bytes]:
    """Lower-case words without punctuation."""
    return text.translate(_FOLD).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _longer(runs: np.ndarray, following: np.ndarray) -> np.ndarray:
    return (runs ^ (runs >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + following


def shingle_hashes(words: list[bytes] | np.ndarray, shingle: int = SHINGLE) -> np.ndarray:
    """A number for every run of ``shingle`` words, given as such or by their hashes."""
    if len(words) < shingle:
        return np.zeros(0, np.uint64)
    own = words if isinstance(words, np.ndarray) else word_hashes(words)
    out = np.zeros(len(words) - shingle + 1, np.uint64)
    for k in range(shingle):
        out = _longer(out, own[k:k + len(out)])
    return out


def short_wordings() -> dict[str, str]:
    """The licence of each short wording: an identifier or a name from ``NAMES`` after words that make it a notice."""
    return {f"{before} {name.replace('License', spelt)}": key for key, (ids, names) in NAMES.items()
            for befores, own in ((_BEFORE_IDS, ids), (_BEFORE_NAMES, names)) for before in befores for name in own for spelt in ("License", "Licence")}


class Wordings:
    """Finds short wordings among all windows of as many words.

    A window that holds the two-word shingles of a wording has its minimum hashes, so it shares each of its
    bands; windows found so are then compared shingle by shingle.
    """

    def __init__(self, wordings: dict[str, str]):
        by_length: dict[int, dict[tuple[bytes, ...], str]] = {}
        for wording, name in wordings.items():
            words = tuple(folded_words(wording.encode()))
            if len(words) < 2:
                raise ValueError(f"a wording of fewer than two words: {wording}")
            by_length.setdefault(len(words), {})[words] = name
        self.by_length = {}
        for n, own in by_length.items():
            shingles = np.array([shingle_hashes(list(words), 2) for words in own])
            keys = self.bands([((shingles ^ x) * t).min(axis=1) for x, t in zip(_XOR, _TIMES[:2 * BANDS], strict=False)])
            self.by_length[n] = list(own.values()), shingles, [(np.sort(k), np.argsort(k, kind="stable"), _marked(k)) for k in keys]

    @staticmethod
    def bands(least: list[np.ndarray]) -> list[np.ndarray]:
        """Keys of the bands, each from two minimum hashes."""
        return [_longer(a, b) for a, b in zip(least[::2], least[1::2], strict=True)]

    def find(self, own: np.ndarray, ends: np.ndarray) -> dict[int, str]:
        """Licence by first word, from the hashes of the words of several texts and their ends.  Of wordings that
        start at the same word the longest counts."""
        found: dict[int, str] = {}
        pairs = shingle_hashes(own, 2)
        hashes = [(pairs ^ x) * t for x, t in zip(_XOR, _TIMES[:2 * BANDS], strict=False)]
        least = hashes
        for n in range(2, max(self.by_length, default=1) + 1):
            if n > 2:
                least = [np.minimum(low[:-1], h[n - 2:]) for low, h in zip(least, hashes, strict=True)]
            if n not in self.by_length or not len(least[0]):
                continue
            names, shingles, tables = self.by_length[n]
            for keys, (known, order, marked) in zip(self.bands(least), tables, strict=True):
                at = np.flatnonzero(marked[keys >> np.uint64(48)])
                low, high = (np.searchsorted(known, keys[at], side) for side in ("left", "right"))
                for start, a, b in zip(at[low < high].tolist(), low[low < high].tolist(), high[low < high].tolist(), strict=True):
                    inside = start + n <= ends[np.searchsorted(ends, start, side="right")]
                    for i in order[a:b].tolist() if inside else ():
                        if np.isin(shingles[i], pairs[start:start + n - 1]).all():
                            found[start] = names[i]
        return found


def _marked(keys: np.ndarray) -> np.ndarray:
    """For each value of a key's first 16 bits: is there such a key?"""
    marks = np.zeros(1 << 16, bool)
    marks[keys >> np.uint64(48)] = True
    return marks


def candidate_windows(hashes: np.ndarray, notices: dict[tuple[str, int], np.ndarray]) -> set[tuple[tuple[str, int], int, int]]:
    """(notice, first shingle, one past the last) of the windows that share a band with a notice."""
    found, levels = set(), {}
    for name, own in notices.items():
        levels.setdefault(int(2 * len(own) - 1).bit_length(), []).append(name)
    for xor, times in zip(_XOR, _TIMES, strict=True):
        least = (hashes ^ xor) * times
        for level in range(1, max(levels, default=0) + 1):
            # Windows of 2^level shingles start at every half of their width.
            step = 1 if level == 1 else 2
            least = np.append(least, np.full(step + len(least) % 2, _NONE))
            low = least[:-step:step]
            least = np.minimum(low, least[step::step][:len(low)])
            for name in levels.get(level, ()):
                own = ((notices[name] ^ xor) * times).min()
                start = np.flatnonzero(least == own) << (level - 1)
                found.update((name, at, at + (1 << level)) for at in start.tolist())
    return found


def find_notices(documents: DataFrame, notices: dict[str, list[str]] | None = None, wordings: dict[str, str] | None = None, text: str = "text", doc_id: str = "doc_id",
                 contained: float = CONTAINED, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, license, containment, first_word) for every licence that a document names in one of the short
    ``wordings``, or of whose ``notices`` it holds at least the share ``contained`` of the shingles close
    together; the first best place counts.  A licence without a version gives no row beside one with a version.

    Null, empty and shorter texts hold none.  Repeated rows each give their rows.  Notices must have at
    least ``shingle`` words.
    """
    notices = NOTICES if notices is None else notices
    short = Wordings(short_wordings() if wordings is None else wordings)
    under, verbs = int(word_hashes([b"under"])[0]), {*word_hashes(sorted(_VERBS)).tolist()}
    hashed = {(k, i): np.unique(shingle_hashes(folded_words(v.encode()), shingle)) for k, own in notices.items() for i, v in enumerate(own)}
    if small := [k for k, v in hashed.items() if not len(v)]:
        raise ValueError(f"notices of fewer than {shingle} words: {small}")
    schema = pa.schema([("doc_id", pa.int64()), ("license", pa.string()), ("containment", pa.float64()), ("first_word", pa.int64())])

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, _ROWS) for i in range(0, batch.num_rows, _ROWS)):
                words = [word_hashes(folded_words(x or b"")) for x in part.column(1).to_pylist()]
                texts = [shingle_hashes(own, shingle) for own in words]
                best: dict[tuple[int, str], tuple[float, int]] = {}
                joined, ends = np.concatenate(words), np.cumsum([len(own) for own in words])
                for at, name in sorted(short.find(joined, ends).items(), reverse=True):  # so that the first place stays
                    doc = int(np.searchsorted(ends, at, side="right"))
                    place = at - int(ends[doc]) + len(words[doc])
                    best[doc, name] = 1.0, -(place - (place > 0 and int(joined[at]) == under and int(joined[at - 1]) in verbs))
                ends = np.cumsum([len(x) for x in texts])
                every = np.concatenate(texts)
                for name, low, high in candidate_windows(every, hashed):
                    first, last = np.searchsorted(ends, (low, min(high, len(every)) - 1), side="right").tolist()
                    for doc in range(first, last + 1):
                        begin = int(ends[doc]) - len(texts[doc])
                        at, to = max(low, begin), min(high, int(ends[doc]))
                        held = np.isin(every[at:to], hashed[name])
                        share = len(np.unique(every[at:to][held])) / len(hashed[name])
                        if share >= contained:
                            place = at - begin + int(held.argmax())
                            best[doc, name[0]] = max(best.get((doc, name[0]), (0.0, 0)), (share, -place))
                exact = {(doc, m[1]) for doc, name in best if (m := re.match(r"(.+?)-\d", name))}
                ids = part.column(0).to_pylist()
                rows = [(ids[d], name, share, -place) for (d, name), (share, place) in sorted(best.items()) if (d, name) not in exact]
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)

    return documents.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text")).mapInArrow(
        scanned, "doc_id long, license string, containment double, first_word long")

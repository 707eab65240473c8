"""Tokenisers and text predicates as Spark column expressions.

All splitting uses Java regular expressions evaluated in the JVM; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s: the six ASCII white-space characters.
ASCII_WHITESPACE = r"[ \t\n\x0B\f\r]"
# Characters outside ASCII word characters; Java's \W without the Unicode flag.
NON_WORD = r"[^A-Za-z0-9_]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def non_empty(tokens: Column) -> Column:
    return F.filter(tokens, lambda t: t != F.lit(""))


def word_tokens(text) -> Column:
    """Lower-case (full Unicode), split on runs of non ASCII word characters, drop empty tokens."""
    return non_empty(F.split(F.lower(_col(text)), NON_WORD))


def space_tokens(text) -> Column:
    """Split on single space characters, keep case, drop the empty tokens between adjacent spaces."""
    return non_empty(F.split(_col(text), " "))


def whitespace_tokens(text, lower: bool = False) -> Column:
    """Split on runs of ASCII white space, drop empty tokens; optionally lower-case first."""
    c = F.lower(_col(text)) if lower else _col(text)
    return non_empty(F.split(c, ASCII_WHITESPACE + "+"))


def single_whitespace_tokens(text) -> Column:
    """Split on each single ASCII white-space character, keep case, drop empty tokens."""
    return non_empty(F.split(_col(text), ASCII_WHITESPACE))


def is_blank(c) -> Column:
    """True for NULL or text made only of characters up to U+0020 (Java ``trim`` semantics)."""
    c = _col(c)
    return c.isNull() | ~c.rlike(r"[^\x00-\x20]")


def contains_all(text, keywords: list[str]) -> Column:
    """Every keyword occurs as a case-sensitive substring."""
    cond = F.lit(True)
    for k in keywords:
        cond = cond & _col(text).contains(k)
    return cond


def is_digits(token) -> Column:
    """All of the token matches ``[0-9]*`` (ASCII digits only)."""
    return _col(token).rlike(r"\A[0-9]*\z")


def camel_to_snake(name: str) -> str:
    """``ticketNo`` -> ``ticket_no``: '_' before each upper-case letter, then lower-case it."""
    return "".join(("_" + ch.lower()) if ch.isupper() else ch for ch in name)


def snake_to_camel_expr(name: Column) -> Column:
    """Column form of ``tenant_id`` -> ``tenantId``.

    Split on '_', keep the first part, upper-case only the first character of each later non-empty part.
    """
    parts = F.split(name, "_", -1)
    head = F.element_at(parts, 1)
    tail = F.filter(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), lambda p: p != F.lit(""))
    tail_cap = F.transform(tail, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)))
    return F.concat(head, F.array_join(tail_cap, ""))

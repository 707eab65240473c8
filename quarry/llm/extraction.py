"""Main text of web pages from flat text blocks.

A page becomes a list of blocks: the text between two block-level tags, with its word count and its share
of linked words.  A small decision tree, trained on the labelled examples below, looks at a block and its
neighbours and runs as a Spark column expression.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.columns import unused

FEATURES = ("words", "linked", "words_before", "linked_before", "words_after", "linked_after", "aside", "article")

# Labelled blocks: the features above, then 1 for main text.  ``aside`` and ``article`` say whether the
# block lies in a part of the page marked as furniture or as the article.
EXAMPLES = """
1 1.0 0 0.0 1 1.0 1 0 0
1 1.0 1 1.0 1 1.0 1 0 0
4 1.0 3 1.0 5 1.0 1 0 0
3 1.0 2 1.0 40 0.0 0 0 0
2 1.0 2 1.0 2 1.0 0 0 0
6 1.0 5 1.0 7 1.0 0 0 0
9 0.9 8 1.0 11 0.9 0 0 0
1 1.0 1 1.0 30 0.0 0 0 0
2 1.0 1 1.0 9 0.0 0 0 0
1 1.0 2 1.0 0 0.0 0 0 0
12 0.0 1 1.0 8 0.0 1 0 0
30 0.0 2 1.0 60 0.0 1 0 0
45 0.1 30 0.0 20 0.0 1 0 0
80 0.0 25 0.0 4 0.5 1 0 0
18 0.0 90 0.0 0 0.0 1 0 0
5 0.0 70 0.0 6 0.3 1 0 0
25 0.0 12 0.0 30 0.0 1 1 0
8 0.5 20 0.0 9 0.5 1 1 0
60 0.0 15 0.1 40 0.0 1 1 0
3 0.0 0 0.0 2 1.0 0 0 0
4 0.3 3 1.0 2 1.0 0 0 0
5 0.6 40 0.0 0 0.0 0 0 0
7 0.0 0 0.0 50 0.0 0 1 1
3 0.0 15 0.0 80 0.0 0 1 1
1 0.0 12 0.0 1 0.0 0 1 1
2 0.0 45 0.0 30 0.0 0 1 1
60 0.0 7 0.0 75 0.0 0 1 1
90 0.1 60 0.0 2 0.0 0 1 1
20 0.4 50 0.0 44 0.0 0 1 1
2 1.0 60 0.0 35 0.0 0 1 1
5 1.0 5 1.0 5 1.0 0 1 1
1 0.0 0 0.0 0 0.0 0 1 1
40 0.0 5 0.0 60 0.0 0 0 1
75 0.1 40 0.0 35 0.0 0 0 1
22 0.0 30 0.1 90 0.0 0 0 1
55 0.0 3 1.0 48 0.0 0 0 1
14 0.0 60 0.0 55 0.0 0 0 1
33 0.2 0 0.0 0 0.0 0 0 1
60 0.0 45 0.0 3 1.0 0 0 1
35 0.0 70 0.0 6 1.0 0 0 1
110 0.1 30 0.0 2 1.0 0 0 1
11 0.0 55 0.0 4 1.0 0 0 1
5 0.0 38 0.0 2 1.0 0 0 1
50 0.0 2 1.0 65 0.0 0 0 1
6 0.0 1 1.0 48 0.0 0 0 1
12 0.0 3 1.0 80 0.0 0 0 1
42 0.0 4 1.0 5 1.0 0 0 1
90 0.0 0 0.0 3 1.0 0 0 1
65 0.0 40 0.0 2 1.0 0 1 1
8 0.0 52 0.0 3 1.0 0 1 1
45 0.0 2 1.0 4 1.0 0 1 1
1 0.0 60 0.0 3 1.0 0 1 1
3 0.0 0 0.0 4 1.0 0 1 1
2 0.0 5 1.0 6 1.0 0 1 1
2 0.0 60 0.0 3 1.0 0 0 1
3 0.0 35 0.0 2 1.0 0 0 1
4 0.0 2 1.0 3 1.0 0 0 0
3 0.0 1 1.0 1 1.0 0 0 0
"""

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?>=\s*"[^"]*"|=\s*'[^']*'|[^<>])*+)>|<[!?/][^>]*>|<[a-zA-Z/!?][^<>]*\Z""", re.S)
_HIDDEN = {"title", "script", "style", "noscript", "template", "textarea", "select", "button", "svg", "math", "iframe", "object", "audio", "video", "canvas"}
_RAW = {"title", "script", "style", "textarea", "iframe"}  # tags in here are text
_BREAKS = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
              "h1 h2 h3 h4 h5 h6 head header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
_HOLDERS = {"div", "section", "nav", "aside", "header", "footer", "form", "ul", "ol", "dl", "table", "article", "main", "details", "dialog", "fieldset", "p", "span"}
_ASIDE = {"nav", "aside", "footer", "dialog"}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+)))?""")
_NEXT_BLOCK = re.compile(rf"(?=</?(?:{'|'.join(sorted(_BREAKS))})\b)", re.I)
_REPLIES = set("comment comments replies discussion disqus".split())
_FURNITURE = _REPLIES | set("ad ads advert adverts advertisement banner promo promotion sponsored sponsor menu nav navbar navigation sidebar "
                            "cookie cookies consent gdpr newsletter subscribe share sharing social related recommended breadcrumb breadcrumbs "
                            "footer masthead popup modal overlay notice alert login signup search pagination toolbar widget copyright "
                            "complementary contentinfo".split())
# Words that may stand beside those above in one name, as in "main-nav" or "share-buttons".
_BESIDE = set("main site page top bottom primary secondary global inner outer wrap wrapper container box bar block area section list item items "
              "link links button buttons icons form field text title body header message articles posts stories js".split())


@dataclass(slots=True)
class _Part:
    """An element that may hold furniture, and why; ``above`` is the place of the one around it."""

    above: int
    aside: bool = False
    named: bool = False
    form: bool = False
    nested: bool = False  # in an article, or replies to one: an article in here is not the page's own
    words: int = 0


@lru_cache(4096)
def marks(attributes: str) -> tuple[bool, frozenset[str]]:
    """Whether a tag's attributes hide it, and words for furniture in those of its names that say nothing else:
    "main-nav" is a menu, but "has-sidebar" and "category-social" are not what they mention."""
    found: set[str] = set()
    own = {kind.lower(): "".join(values).lower() for kind, *values in reversed(_ATTRIBUTE.findall(attributes))}
    hidden = "hidden" in own or own.get("aria-hidden") == "true" or bool(re.search(r"display\s*:\s*none", own.get("style", "")))
    for kind in own.keys() & {"class", "id", "role", "aria-label"}:
        for name in [own[kind]] if kind == "aria-label" else own[kind].split():
            words = set(re.findall(r"[^\W\d_]+", name.replace("side-bar", "sidebar").replace("pop-up", "popup")))
            if words <= _FURNITURE | _BESIDE:
                found |= words & _FURNITURE
    return hidden, frozenset(found)


def hidden_end(html: str, name: str, at: int) -> int:
    """Where an element whose content is no text ends.

    One that is never closed, or starts anew before that, ends at the next tag that starts or ends a block.
    """
    end = re.compile(rf"</{name}\s*>", re.I).search(html, at)
    if name in _RAW:
        return end.end() if end else len(html)
    again = name in ("button", "select") and end and re.compile(rf"<{name}\b", re.I).search(html, at, end.start())
    if not end or again:
        end = _NEXT_BLOCK.search(html, at)
    return end.end() if end else len(html)


def text_blocks(html: str) -> list[tuple[str, int, float, int, int]]:
    """(text, words, share of linked words, aside, article) of each block with text, in page order.

    A name marks a part of the page as furniture unless the part is or holds an article or main element;
    articles within an article, and replies after one, are no main text.  A form is furniture unless it
    holds such an element or over half of the page's words.
    """
    blocks: list[tuple[str, int, float, int, int]] = []
    parts = [_Part(0)]
    text: list[str] = []
    linked: list[str] = []
    holders: list[tuple[str, int, int]] = []  # open elements that may mark a part of the page: name, part, in an article
    link, at, told = False, 0, False

    def close() -> None:
        words = " ".join(unescape("".join(text)).split())
        if words:
            n = words.count(" ") + 1
            _, part, article = holders[-1] if holders else ("", 0, 0)
            blocks.append((words, n, min(1.0, len(unescape(" ".join(linked)).split()) / n), part, article))
            parts[part].words += n
        text.clear()
        linked.clear()

    while True:
        tag = _TAG.search(html, at)
        piece = html[at:tag.start()] if tag else html[at:]
        text.append(piece)
        if link:
            linked.append(piece)
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        opening, attributes = not tag[1], tag[3]
        if opening and name in _HIDDEN:
            if not attributes.endswith("/"):
                at = hidden_end(html, name, at)
            text.append(" ")
        elif name == "a":
            link = opening
        elif name == "br" or name == "img":
            text.append(" ")
        if name in _BREAKS:
            close()
            link = link and opening
        if name in _HOLDERS:
            if opening and not attributes.endswith("/"):
                if name == "p":  # a paragraph ends where the next one starts
                    while holders and holders[-1][0] in ("p", "span"):
                        holders.pop()
                _, above, article = holders[-1] if holders else ("", 0, 0)
                hidden, names = marks(attributes) if attributes else (False, frozenset())
                part = _Part(above, name in _ASIDE or name == "header" and not article or hidden,
                             bool(names), name == "form", parts[above].nested or told and bool(names & _REPLIES))
                if name in ("article", "main"):
                    if not part.nested:
                        part.named = False
                    for _, i, _ in holders:
                        if not parts[i].nested:
                            parts[i].named = parts[i].form = False
                    part.nested |= name == "article"
                    told |= name == "article"
                    article = 1
                holders.append((name, len(parts), article))
                parts.append(part)
            elif not opening and any(h[0] == name for h in holders):
                while holders.pop()[0] != name:
                    pass
    close()
    for part in reversed(parts[1:]):
        parts[part.above].words += part.words
    for part in parts[1:]:
        part.aside |= part.named or part.form and 2 * part.words <= parts[0].words or parts[part.above].aside
    return [(*block, int(parts[part].aside), article) for *block, part, article in blocks]


def block_features(html: str) -> list[dict]:
    """Every block's text and ``FEATURES``."""
    blocks = [("", 0, 0.0, 0, 0), *text_blocks(html), ("", 0, 0.0, 0, 0)]
    return [{"text": b[0], "features": [float(x) for x in (b[1], b[2], a[1], a[2], c[1], c[2], b[3], b[4])]}
            for a, b, c in zip(blocks, blocks[1:], blocks[2:], strict=False)]


def tree_column(description: str, feature) -> Column:
    """A decision tree's prediction as a column expression, from Spark ML's debug text."""
    lines = [line for line in description.splitlines()[1:] if line.strip()]

    def grown(at: int) -> tuple[Column, int]:
        if m := re.match(r"\s*Predict: ([-\d.E]+)", lines[at]):
            return F.lit(float(m[1])), at + 1
        m = re.match(r"\s*If \(feature (\d+) <= ([-\d.E]+)\)", lines[at])
        low, at = grown(at + 1)
        high, at = grown(at + 1)  # past the line of the other branch
        return F.when(feature(int(m[1])) <= float(m[2]), low).otherwise(high), at

    return grown(0)[0]


def train_block_tree(spark: SparkSession, examples: str = EXAMPLES, depth: int = 6) -> str:
    """Debug text of a decision tree fitted to labelled blocks, one per line."""
    rows = [([float(x) for x in line.split()[:-1]], float(line.split()[-1])) for line in examples.strip().splitlines()]
    labelled = spark.createDataFrame(rows, "f array<double>, label double").select(array_to_vector("f").alias("features"), "label")
    return DecisionTreeClassifier(maxDepth=depth, seed=1).fit(labelled.coalesce(1)).toDebugString


def extract_text(pages: DataFrame, tree: str | None = None, html: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text in place of the html: its blocks, joined by line ends.

    Null and empty pages, and pages without main text, give empty text.  A tag cut off at the end of a page
    is no text.  Rows are neither merged nor dropped.
    """
    tree = tree or train_block_tree(pages.sparkSession)
    rest, found_in = [c for c in pages.columns if c not in (html, into)], unused(pages, "blocks")
    blocks = pa.list_(pa.struct([("text", pa.string()), ("features", pa.list_(pa.float64()))]))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.select(rest).schema),
                        f"{found_in} array<struct<text: string, features: array<double>>>"])

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                found = pa.array([block_features(x or "") for x in part.column(html).to_pylist()], blocks)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in rest), found], [*rest, found_in])

    main = F.filter(found_in, lambda b: tree_column(tree, lambda i: b["features"][i]) == 1)
    text = F.array_join(F.transform(main, lambda b: b["text"]), "\n")
    return pages.select(*rest, html).mapInArrow(parsed, schema).select(*rest, text.alias(into))

"""Main text of web pages: flat text blocks classified by a decision tree.

A page becomes a flat run of text blocks.  Each block is described by its
words and link density, those of its neighbours, and the kind of element that
holds it; a decision tree trained on a small labelled table keeps or drops it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "furniture", "marked", "article", "heading")

#: Labelled blocks, in the order of FEATURES, with 1 for main text at the end.  Links are the share of linked words.
LABELLED_BLOCKS = (
    (42, 0.0, 55, 0.0, 2, 1.0, 0, 0, 1, 0, 1), (3, 0.0, 2, 1.0, 1, 1.0, 0, 0, 1, 1, 1), (64, 0.0, 1, 1.0, 2, 1.0, 0, 0, 0, 0, 1), (5, 0.0, 3, 1.0, 1, 1.0, 0, 0, 1, 0, 1),
    (9, 0.0, 4, 0.0, 60, 0.0, 0, 0, 1, 1, 1), (2, 0.0, 0, 0.0, 45, 0.0, 0, 0, 1, 1, 1), (70, 0.0, 9, 0.0, 35, 0.0, 0, 0, 1, 0, 1),
    (1, 0.0, 50, 0.0, 40, 0.0, 0, 0, 1, 0, 1), (4, 0.0, 80, 0.0, 6, 0.0, 0, 0, 1, 0, 1), (33, 0.2, 70, 0.0, 12, 0.1, 0, 0, 1, 0, 1),
    (6, 1.0, 40, 0.0, 52, 0.0, 0, 0, 1, 0, 1), (120, 0.0, 2, 0.0, 0, 0.0, 0, 0, 1, 0, 1), (55, 0.1, 60, 0.0, 48, 0.0, 0, 0, 0, 0, 1),
    (25, 0.0, 70, 0.1, 30, 0.0, 0, 0, 0, 0, 1), (8, 0.0, 1, 1.0, 65, 0.0, 0, 0, 0, 1, 1), (90, 0.0, 10, 0.0, 5, 0.8, 0, 0, 0, 0, 1),
    (14, 0.0, 66, 0.0, 58, 0.0, 0, 0, 0, 0, 1), (40, 0.0, 7, 0.0, 80, 0.0, 0, 0, 0, 0, 1), (1, 1.0, 1, 1.0, 1, 1.0, 1, 0, 0, 0, 0),
    (2, 1.0, 0, 0.0, 1, 1.0, 1, 0, 0, 0, 0), (5, 0.0, 1, 1.0, 60, 0.0, 0, 1, 0, 0, 0), (30, 0.0, 1, 1.0, 9, 0.0, 0, 1, 0, 0, 0),
    (12, 0.0, 50, 0.0, 0, 0.0, 1, 0, 0, 0, 0), (60, 0.1, 40, 0.0, 3, 1.0, 1, 0, 0, 0, 0), (45, 0.0, 80, 0.0, 38, 0.0, 0, 1, 0, 0, 0),
    (28, 0.0, 44, 0.0, 51, 0.0, 0, 1, 1, 0, 0), (7, 0.0, 90, 0.0, 20, 0.0, 0, 1, 1, 1, 0), (3, 1.0, 70, 0.0, 2, 1.0, 1, 0, 1, 0, 0),
    (22, 0.0, 12, 0.0, 33, 0.0, 1, 0, 1, 0, 0), (1, 1.0, 2, 1.0, 3, 1.0, 0, 0, 0, 0, 0), (4, 0.9, 3, 1.0, 12, 0.7, 0, 0, 0, 0, 0),
    (10, 0.8, 60, 0.0, 8, 0.9, 0, 0, 0, 0, 0), (3, 0.0, 2, 1.0, 4, 1.0, 0, 0, 0, 0, 0), (2, 0.0, 3, 0.5, 2, 0.0, 0, 0, 0, 0, 0),
    (5, 0.0, 4, 0.9, 3, 0.0, 0, 0, 0, 0, 0), (4, 0.0, 2, 1.0, 3, 1.0, 0, 0, 0, 1, 0),
)

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|iframe|svg|select|textarea|button|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<[/!?a-zA-Z](?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>|<[/!?a-zA-Z][^>]*(?:>|\Z)|[^<]+|<", re.S | re.I)
_NAME = re.compile(r"</?([a-zA-Z][a-zA-Z0-9]*)")
_MARKS = re.compile(r"(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[a-z]+")
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
_HOLDERS = frozenset("article aside body div dl fieldset figure footer form header html li main menu nav ol section table td ul".split())
_FURNITURE = frozenset(("nav", "footer", "aside", "form", "menu"))
_MARKED = frozenset((
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies",
    "disqus", "footer", "masthead", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "promoted", "related",
    "replies", "reply", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
))


@dataclass
class _Block:
    holders: tuple
    heading: bool
    pieces: list[str] = field(default_factory=list)
    linked: list[str] = field(default_factory=list)


def text_blocks(html: str) -> tuple[list[str], np.ndarray]:
    """The text of each block in page order, and a row of FEATURES for each."""
    blocks: list[_Block] = []
    stack: list[tuple[str, bool, bool, bool]] = []  # name, furniture, marked, article: each holds for what lies inside
    block, link, heading = None, False, False
    for match in _TOKEN.finditer(html):
        token = match.group()
        if token[0] != "<" or token == "<":
            if block is None:
                block = _Block(stack[-1][1:] if stack else (False, False, False), heading)
                blocks.append(block)
            block.pieces.append(token)
            if link:
                block.linked.append(token)
            continue
        if match.group(1) or not (found := _NAME.match(token)):
            continue
        name, closing = found.group(1).lower(), token[1] == "/"
        if name == "a":
            link = not closing
        if name == "br" and block is not None:
            block.pieces.append(" ")
        if name in _INLINE:
            continue
        block, link, heading = None, False, len(name) == 2 and name[0] == "h" and name[1].isdigit() and not closing
        if name not in _HOLDERS:
            continue
        if closing:
            while any(holder[0] == name for holder in stack) and stack.pop()[0] != name:
                pass
            continue
        _, furniture, marked, article = stack[-1] if stack else ("", False, False, False)
        marks = {word for groups in _MARKS.findall(token) for text in groups for word in _WORD.findall(text.lower())}
        stack.append((name, furniture or name in _FURNITURE or name == "header" and not article, marked or not marks.isdisjoint(_MARKED),
                      article or name in ("article", "main")))
    kept = [(text, block) for block in blocks if (text := " ".join(unescape("".join(block.pieces)).split()))]
    words = np.array([0, *(text.count(" ") + 1 for text, _ in kept), 0], float)
    links = np.array([0, *(len(unescape(" ".join(block.linked)).split()) for _, block in kept), 0]) / np.maximum(words, 1)
    held = np.array([(*block.holders, block.heading) for _, block in kept], float).reshape(-1, 4)
    around = [words[1:-1], links[1:-1], words[:-2], links[:-2], words[2:], links[2:]]
    return [text for text, _ in kept], np.column_stack([*around, held])


def train_tree(rows: np.ndarray, depth: int = 6) -> tuple:
    """Grow a decision tree on rows of features with the label last; a leaf is its share of main text.

    Each node takes the split of least Gini impurity, the first on ties.
    """
    labels = rows[:, -1]
    share = float(labels.mean())
    if not depth or share in (0.0, 1.0):
        return (share,)
    best = None
    for column in range(rows.shape[1] - 1):
        values = np.unique(rows[:, column])
        for cut in (values[1:] + values[:-1]) / 2:
            low = rows[:, column] < cut
            impurity = sum(part.sum() * labels[part].mean() * (1 - labels[part].mean()) for part in (low, ~low))
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, column, float(cut), low)
    if best is None:
        return (share,)
    _, column, cut, low = best
    return column, cut, train_tree(rows[low], depth - 1), train_tree(rows[~low], depth - 1)


def classify(tree: tuple, features: np.ndarray) -> np.ndarray:
    """The tree's share of main text for each row of features."""
    if len(tree) == 1:
        return np.full(len(features), tree[0])
    column, cut, low, high = tree
    return np.where(features[:, column] < cut, classify(low, features), classify(high, features))


def main_text(html: Column, labelled: tuple = LABELLED_BLOCKS) -> Column:
    """The page's main text, one line per block; empty for null, empty and text-free pages."""
    tree = train_tree(np.array(labelled, float))

    def extract(column: pa.Array) -> pa.Array:
        pages = [text_blocks(html or "") for html in column.to_pylist()]
        main = classify(tree, np.concatenate([features for _, features in pages])) >= 0.5 if pages else []
        out, at = [], 0
        for texts, _ in pages:
            out.append("\n".join([text for text, keep in zip(texts, main[at:at + len(texts)]) if keep]))
            at += len(texts)
        return pa.array(out, pa.string())

    return F.arrow_udf(extract, "string")(html)


def extract_pages(pages: DataFrame, labelled: tuple = LABELLED_BLOCKS) -> DataFrame:
    """One row per page: ``page_id``, ``url``, ``text`` and ``n_chars``, its code points.

    Null ids and addresses stay null, repeated rows give repeated rows, and
    other columns are left out.
    """
    texts = pages.select("page_id", "url", main_text(F.col("html"), labelled).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))

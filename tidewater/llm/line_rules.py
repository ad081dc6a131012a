"""Line-first cleaning of web text.

Every line is judged on its own by three kinds of rule: punctuation (lines
full of symbols or exclamation marks), navigation (separator lists and stubs)
and boilerplate (licence, copyright and cookie notices).  Failing lines are
removed, then documents that lost too much of their text are rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm import words as W

#: Lower-case ASCII phrases that mark a notice rather than prose.
NOTICES = (
    "all rights reserved", "licensed under", "released under", "terms of use", "terms of service",
    "privacy policy", "cookie policy", "uses cookies", "accept cookies", "subscribe to our newsletter",
    "enable javascript", "powered by", "click here", "skip to content",
)
#: A document under this many words, or with a larger share of them in repeated windows, fails outright.
MIN_WORDS, MAX_REPEAT_PERCENT, WINDOW = 20, 30, 8

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines_removed long, n_words_removed long, cleaned_text string"

_SYMBOL, _STOP = np.zeros(256, bool), np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_STOP[list(b".!?:;\"')")] = True


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules.

    symbols and exclamations are per word of the line; a line with at least
    min_separators bars is a menu, as is one of at most stub_words words that
    ends without punctuation.  A notice fails a line of at most notice_words
    words: longer lines merely mention it.  max_lost is the share of words
    that removed lines may hold before the document goes.
    """

    symbols: float = 0.5
    exclamations: float = 0.5
    min_separators: int = 3
    separators: float = 0.2
    stub_words: int = 2
    notice_words: int = 30
    notices: tuple[str, ...] = NOTICES
    max_lost: float = 0.5


def measure_lines(text: Column, rules: LineRules = LineRules(), with_text: bool = True) -> Column:
    """Struct of word counts and line verdicts of a text (see ``MEASURES``).

    Null and empty texts have no words and no lines.  ``cleaned_text`` holds
    the surviving lines joined by newlines, or null unless ``with_text``.
    """

    def measure(column: pa.Array) -> pa.Array:
        parts = [_measure(data, offsets, rules, with_text) for _, _, data, offsets in W.chunks(column)]
        kind = pa.struct([*((name, pa.int64()) for name in _COUNTS), ("cleaned_text", pa.string())])
        if not parts:
            return pa.array([], kind)
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate([p[name] for p in parts]), pa.int64()) for name in _COUNTS]
            + [pa.array([t for p in parts for t in p["cleaned_text"]], pa.string())], fields=list(kind))

    return F.arrow_udf(measure, MEASURES)(text)


_COUNTS = [field.split()[0] for field in MEASURES.split(", ")][:-1]


def _measure(data: np.ndarray, offsets: np.ndarray, rules: LineRules, with_text: bool) -> dict:
    words = W.split_words(data, offsets)
    texts = len(offsets) - 1
    n_words = np.diff(words.first)
    visible = (data & 0xC0) != 0x80
    visible &= ~((data == 32) | ((data >= 9) & (data <= 13)))
    symbol = _SYMBOL[data]

    start = np.unique(np.concatenate([offsets, np.flatnonzero(data == 10) + 1]))
    bounds, start = start, start[:-1]
    end = bounds[1:] - (data[bounds[1:] - 1] == 10)
    text = np.searchsorted(offsets, start, "right") - 1
    first_word = np.searchsorted(words.start, bounds)
    length = np.diff(first_word)
    filled = np.flatnonzero(length)
    salt = text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    _, once = np.unique(W.mix(words.span_hashes(start[filled], end[filled]) ^ salt[filled]), return_index=True)
    repeated = np.ones(len(filled), bool)
    repeated[once] = False

    bad = W.count_between(symbol, bounds) > rules.symbols * length
    bad |= W.count_between(data == 33, bounds) > rules.exclamations * length
    bars = W.count_between(data == 124, bounds)
    bad |= (bars >= rules.min_separators) & (bars >= rules.separators * length)
    stops = np.zeros(len(length), bool)
    stops[filled] = _STOP[data[words.end[first_word[filled + 1] - 1] - 1]]
    bad |= (length <= rules.stub_words) & ~stops
    bad |= _has_notice(data, bounds, rules.notices) & (length <= rules.notice_words)
    bad &= length > 0

    cleaned: list[str | None] = [None] * texts
    if with_text:
        lines: list[list[bytes]] = [[] for _ in range(texts)]
        for i in np.flatnonzero(~bad):
            lines[text[i]].append(data[start[i]:end[i]].tobytes())
        cleaned = [b"\n".join(x).decode() for x in lines]
    total = lambda weights: np.bincount(text, weights, texts).astype(np.int64)
    return {
        "n_words": n_words, "word_chars": W.count_between(visible, offsets), "n_symbols": W.count_between(symbol, offsets),
        "n_dup_lines": np.bincount(text[filled[repeated]], minlength=texts), "n_repeat_words": _repeated_words(words),
        "n_lines_removed": total(bad), "n_words_removed": total(bad * length), "cleaned_text": cleaned,
    }


def _repeated_words(words: W.Words) -> np.ndarray:
    """Words of each text that lie in a window found twice or more in that text."""
    texts = len(words.first) - 1
    hashes, text, first = W.window_hashes(words, WINDOW)
    if not len(hashes):
        return np.zeros(texts, np.int64)
    order = np.argsort(W.mix(hashes ^ text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    ordered, owner = hashes[order], text[order]
    same = np.zeros(len(order) + 1, bool)
    same[1:-1] = (ordered[1:] == ordered[:-1]) & (owner[1:] == owner[:-1])
    found = first[order[same[1:] | same[:-1]]]
    steps = np.zeros(len(words.hash) + 1, np.int64)
    np.add.at(steps, found, 1)
    np.add.at(steps, found + WINDOW, -1)
    return W.count_between(np.cumsum(steps[:-1]) > 0, words.first)


def _has_notice(data: np.ndarray, bounds: np.ndarray, notices: tuple[str, ...]) -> np.ndarray:
    found, held = np.zeros(len(bounds) - 1, bool), data.tobytes().lower()
    for notice in map(str.encode, notices):
        at = held.find(notice)
        while at >= 0:
            line = np.searchsorted(bounds, at, "right") - 1
            # Texts lie one after the other: a phrase that only two neighbours make together is none.
            found[line] |= at + len(notice) <= bounds[line + 1]
            at = held.find(notice, at + 1)
    return found


def clean_by_lines(docs: DataFrame, rules: LineRules = LineRules(), text: str = "text", with_text: bool = True) -> DataFrame:
    """Judge every document: its ``doc_id``, the measures, ``base_failed`` and ``kept``.

    Each input row gives one output row.  Null ids stay null, repeated rows
    are judged alike, and columns other than the id and the text are ignored.
    A text without words has failed.
    """
    measured = docs.select("doc_id", measure_lines(F.col(text), rules, with_text).alias("m")).select("doc_id", "m.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    kept = ~F.col("base_failed") & (F.col("n_words_removed") <= rules.max_lost * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", kept)

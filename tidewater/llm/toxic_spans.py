"""Toxic words tagged by a linear-chain conditional random field.

The field tags every word as harmless or toxic from the starts of the word and
the tags around it.  It learns from labelled words: those of toxic documents
that have a start which explains why the document is toxic.  Forward and
backward passes give each word's marginal; the strongest one scores the
document, and those over a half are reported with their offsets.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm import words as W
from tidewater.llm.tables import fold, labelled_sample

#: Labelled documents at most, words that are worked on as one link of a text, and the table size of hashed word starts.
SAMPLE_ROWS, CHAIN, STARTS = 3000, 64, 1 << 22
#: A word is known by its first bytes of these lengths, and as a whole.
LENGTHS = (4, 5, 6, 7, 8)
#: Toxic starts are taken while they explain this many more toxic documents, each use elsewhere counting against
#: so many of them; a document is explained once it holds so many toxic starts.
SUPPORT, AGAINST, EXPLAINED = 3, 10, 3
EPOCHS, RATE, DECAY = 25, 0.5, 1e-5

TAGGED = "score double, spans array<struct<start: int, end: int, marginal: double>>"


def word_starts(words: W.Words) -> np.ndarray:
    """Hashed starts of each word, a row per word; starts longer than the word are its whole."""
    columns = [words.span_hashes(words.start, np.minimum(words.start + n, words.end)) for n in LENGTHS]
    return (np.stack([*columns, words.hash], axis=1) % np.uint64(STARTS)).astype(np.int32)


@dataclass
class Field:
    """Weights of the word starts, and of each tag (row) being followed by each tag."""

    starts: np.ndarray
    follows: np.ndarray

    def marginals(self, starts: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's probability of being toxic, and of each pair of tags in all.

        Each text is one unbroken chain.  It is worked on in links of CHAIN words
        at most, all of them at once, which hand each other their messages.
        """
        at, length = _links(first)
        inside = np.arange(CHAIN) < length[:, None]
        place = np.minimum(at[:, None] + np.arange(CHAIN), len(starts) - 1)
        push = np.exp(np.clip(self.starts[starts].sum(1), -30, 30))
        state = np.ones((CHAIN, len(at), 2))
        state[:, :, 1] = np.where(inside, push[place], 1).T
        follows, ahead, back = np.exp(self.follows), np.empty_like(state), np.ones_like(state)
        place_in_text = np.arange(len(at)) - np.maximum.accumulate(np.where(np.isin(at, first), np.arange(len(at)), 0))
        before, back[-1] = _messages(state, inside, follows, place_in_text)
        ahead[0] = before * state[0]
        ahead[0] /= ahead[0].sum(1, keepdims=True)
        for t in range(1, CHAIN):
            ahead[t] = ahead[t - 1] @ follows * state[t]
            ahead[t] /= ahead[t].sum(1, keepdims=True)
        for t in range(CHAIN - 2, -1, -1):
            held = (state[t + 1] * back[t + 1]) @ follows.T
            back[t] = np.where(inside[:, t + 1, None], held / held.sum(1, keepdims=True), 1)
        both = ahead * back
        toxic = both[:, :, 1] / both.sum(2)
        pairs = np.zeros((2, 2))
        for t in range(CHAIN - 1):
            held = ahead[t][:, :, None] * follows * (state[t + 1] * back[t + 1])[:, None]
            pairs += (held / held.sum((1, 2), keepdims=True))[inside[:, t + 1]].sum(0)
        later = np.flatnonzero(place_in_text)
        held = ahead[-1][later - 1][:, :, None] * follows * (state[0] * back[0])[later][:, None]
        return toxic.T[inside], pairs + (held / held.sum((1, 2), keepdims=True)).sum(0)


def _messages(state: np.ndarray, inside: np.ndarray, follows: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the words before each link say of its first tag, and the words after it of its last.

    A link's words act on a message like one matrix, so a text's links are
    passed in turn, without looking at their words again.
    """
    before, after = np.ones((len(place), 2)), np.ones((len(place), 2))
    if not place.any():
        return before, after
    passed = np.eye(2) * state[0][:, None]
    for t in range(1, len(state)):
        passed = np.where(inside[:, t, None, None], passed @ follows * state[t][:, None], passed)
        passed /= passed.sum((1, 2), keepdims=True)
    order = np.argsort(place, kind="stable")
    turns = np.split(order, np.cumsum(np.bincount(place))[:-1])[1:]
    for links in turns:
        held = (before[links - 1][:, None] @ passed[links - 1])[:, 0] @ follows
        before[links] = held / held.sum(1, keepdims=True)
    for links in reversed(turns):
        held = (passed[links] @ after[links][:, :, None])[:, :, 0] @ follows.T
        after[links - 1] = held / held.sum(1, keepdims=True)
    return before, after


def _links(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and length of every link."""
    count = -(-np.diff(first) // CHAIN)
    text = np.repeat(np.arange(len(count)), count)
    at = first[text] + CHAIN * (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count))
    return at, np.minimum(CHAIN, first[text + 1] - at)


def label_words(starts: np.ndarray, first: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """1 for the words of toxic texts that have a toxic start.

    Starts are chosen one by one, each time the one that explains most of the
    toxic texts not yet explained, so that words which merely come along with
    the toxic ones are passed over.
    """
    text = np.repeat(np.arange(len(toxic)), np.diff(first))
    seen = np.unique(text.astype(np.int64)[:, None] * STARTS + starts)
    owner, start = seen // STARTS, seen % STARTS
    elsewhere = AGAINST * np.bincount(start, 1 - toxic[owner], STARTS)
    held = (toxic[owner] == 1) & (np.bincount(start, toxic[owner], STARTS) - elsewhere >= SUPPORT)[start]
    owner, start = owner[held], start[held]
    marks, count = np.zeros(STARTS, bool), np.zeros(len(toxic), int)
    while len(start):
        gain = np.bincount(start, minlength=STARTS) - elsewhere
        best = int(gain.argmax())
        if gain[best] < SUPPORT:
            break
        marks[best] = True
        count[owner[start == best]] += 1
        left = (start != best) & (count[owner] < EXPLAINED)
        owner, start = owner[left], start[left]
    return (marks[starts].any(1) & (toxic[text] == 1)).astype(float)


def fit_field(texts: pa.Array, toxic: np.ndarray) -> Field:
    """Maximise the likelihood of the labelled words by gradient steps; without toxic texts nothing is toxic."""
    model = Field(np.zeros(STARTS), np.zeros((2, 2)))
    parts = [(word_starts(words), words.first, row, end) for row, end, data, offsets in W.chunks(texts) for words in [W.split_words(data, offsets, lower=True)]]
    if not parts or not sum(len(p[0]) for p in parts):
        return model
    starts = np.concatenate([p[0] for p in parts])
    before = np.cumsum([0, *(len(p[0]) for p in parts)])
    first = np.concatenate([*(p[1][:-1] + n for p, n in zip(parts, before)), before[-1:]])
    tags = label_words(starts, first, toxic)
    # Links with a toxic word, and as many of the others, taken evenly, are learned from as texts of their own.
    at, length = _links(first)
    marked = np.add.reduceat(tags, at) > 0
    plain = np.flatnonzero(~marked)
    used = np.sort(np.concatenate([np.flatnonzero(marked), plain[::max(1, len(plain) // max(2000, 2 * int(marked.sum())))]]))
    chosen = np.concatenate([np.arange(a, a + n) for a, n in zip(at[used], length[used])])
    starts, tags, first = starts[chosen], tags[chosen], np.cumsum([0, *length[used]])
    joined = np.ones(len(tags), bool)
    joined[first[:-1]] = False
    now = np.flatnonzero(joined)
    found = np.zeros((2, 2))
    np.add.at(found, (tags[now - 1].astype(int), tags[now].astype(int)), 1)
    squares, square = np.full(STARTS, 1e-6), np.full((2, 2), 1e-6)
    for _ in range(EPOCHS):
        marginal, pairs = model.marginals(starts, first)
        step = np.bincount(starts.ravel(), np.repeat(tags - marginal, starts.shape[1]), STARTS) - DECAY * len(tags) * model.starts
        squares += step ** 2
        model.starts += RATE * step / np.sqrt(squares)
        step = found - pairs - DECAY * len(tags) * model.follows
        square += step ** 2
        model.follows += RATE * step / np.sqrt(square)
    model.starts = model.starts.astype(np.float32)
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2, rows: int = SAMPLE_ROWS) -> Field:
    """Learn from a bounded sample of the labelled documents outside the held-out fold."""
    sample = labelled_sample(docs, labels, "toxic", rows, folds, held_out)
    return fit_field(sample["text"].combine_chunks(), sample["label"].to_numpy())


def tag_toxic(text: Column, model: Field) -> Column:
    """Struct of a text's ``score`` and its toxic ``spans``, as byte offsets (see ``TAGGED``).

    Texts without words, null ones included, score 0 and have no spans.
    """

    def tag(column: pa.Array) -> pa.Array:
        scores, counts, spans = [], [0], []
        for _, _, data, offsets in W.chunks(column):
            words = W.split_words(data, offsets, lower=True)
            score = np.zeros(len(offsets) - 1)
            found = np.zeros(0, int)
            if len(words.start):
                marginal, _ = model.marginals(word_starts(words), words.first)
                owner = words.text_of_word()
                np.maximum.at(score, owner, marginal)
                found = np.flatnonzero(marginal >= 0.5)
                begin = offsets[owner[found]]
                spans.append((words.start[found] - begin, words.end[found] - begin, marginal[found]))
            counts.append(np.bincount(owner[found], minlength=len(score)) if len(found) else np.zeros(len(score), int))
            scores.append(score)
        ends = np.cumsum(np.concatenate([np.atleast_1d(c) for c in counts])).astype(np.int32)
        column_of = lambda i, kind: pa.array(np.concatenate([s[i] for s in spans]) if spans else [], kind)
        held = pa.StructArray.from_arrays([column_of(0, pa.int32()), column_of(1, pa.int32()), column_of(2, pa.float64())], ["start", "end", "marginal"])
        return pa.StructArray.from_arrays([pa.array(np.concatenate(scores) if scores else [], pa.float64()), pa.ListArray.from_arrays(pa.array(ends), held)], ["score", "spans"])

    return F.arrow_udf(tag, TAGGED)(text)


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score``, ``spans`` and ``predicted`` (score of 0.3 or more).

    A null id is in no fold; repeated rows score alike; other columns are left out.
    """
    model = fit_toxicity(docs, labels, folds, held_out)
    tagged = docs.select("doc_id", F.coalesce(fold(F.col("doc_id"), folds) == held_out, F.lit(False)).alias("held_out"), tag_toxic(F.col("text"), model).alias("t"))
    return tagged.select("doc_id", "held_out", "t.score", "t.spans", (F.col("t.score") >= 0.3).cast("int").alias("predicted"))

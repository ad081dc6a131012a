"""Rearranged texts against plain string slices."""

import hashlib
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tidewater.llm import fill_middle


def expected(doc_id, text):
    """Form, lengths and output of one text, cut with string slices."""
    drawn = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(drawn[i:i + 8], 16) for i in (0, 8, 16, 24))
    text = text or ""
    first, second = sorted((a % (len(text) + 1), b % (len(text) + 1)))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or c % 100 >= 90:
        return "plain", None, None, text
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if d % 100 < 20:
        return "spm", first, second - first, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", first, second - first, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_documents_are_cut_and_restored(spark):
    draw = random.Random(3)
    texts = ["".join(draw.choices("ab é漢😀\n<PSM>", k=draw.randrange(0, 60))) for _ in range(400)]
    rows = [*enumerate(texts), (500, None), (501, ""), (502, "a<S>b"), (503, "é" * 700_000), (504, "x"), (None, "no id"), (504, "x")]
    docs = spark.createDataFrame([(*row, "clash", "clash") for row in rows], "doc_id long, text string, n string, `a.b` string")
    got = fill_middle.fill_in_middle(docs).collect()
    assert sorted((r.doc_id or -1, r.n, r.form, r.prefix_chars, r.middle_chars, bytes(r.output).decode()) for r in got) == \
        sorted(((i or -1, len(text or ""), *expected(i, text)) for i, text in rows))
    assert all(bytes(r.restored).decode() == (dict(rows)[r.doc_id] or "") for r in got)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fill_middle.fill_in_middle(docs.limit(0)).isEmpty()


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.text(alphabet="a<PSM>é", max_size=9), st.sampled_from(["plain", "psm", "spm"]), st.integers(0, 99), st.integers(0, 99)), min_size=1, max_size=6))
def test_any_batch_is_restored_from_its_markers(batch):
    texts = [text.replace("<P>", "").replace("<S>", "").replace("<M>", "").encode() for text, *_ in batch]
    texts = [b"" if any(mark in text for mark in (b"<P>", b"<S>", b"<M>")) else text for text in texts]
    forms = np.array([form for _, form, *_ in batch])
    offsets = np.cumsum([0, *map(len, texts)])
    data = np.frombuffer(b"".join(texts), np.uint8)
    cuts = np.array([sorted((start + a % (len(text) + 1), start + b % (len(text) + 1))) for (_, _, a, b), text, start in zip(batch, texts, offsets.tolist())])
    made = fill_middle.rearrange(data, offsets, cuts, forms)
    back, ends = fill_middle.restore(*made, forms)
    assert [back[a:b].tobytes() for a, b in zip(ends, ends[1:])] == texts

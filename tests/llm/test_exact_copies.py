"""Exact copies against a plain dictionary of texts."""

import hashlib
import random
import string

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tidewater.llm import exact_copies

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@given(st.sets(st.integers(0, 2**45), min_size=1, max_size=40))
def test_golomb_codes_round_trip(values):
    numbers = np.array(sorted(values), np.int64)
    shift, code = exact_copies.golomb_encode(numbers)
    assert exact_copies.golomb_decode(code, len(numbers), shift).tolist() == numbers.tolist()


def test_golomb_codes_are_short():
    numbers = np.unique(np.random.default_rng(1).integers(0, 2**40, 10_000))
    assert len(exact_copies.golomb_encode(numbers)[1]) * 8 < 29 * len(numbers)  # log2(2**40 / 10_000) is 26.6


def test_groups_match_a_dictionary_of_texts(spark):
    draw = random.Random(5)
    texts = [f"text {draw.randrange(200)}" for _ in range(300)] + ["hot"] * 200 + ["HOT", "É", "é", "É", None, "", " ", "x" * 300_000, "X" * 300_000]
    rows = [(i, text) for i, text in enumerate(texts)] + [(None, "hot"), (None, "alone"), (7, texts[7])]
    docs = spark.createDataFrame([(*row, 0, "clash") for row in rows], "doc_id long, text string, fingerprint int, `a.b` string").repartition(5)
    groups = {}
    for i, text in rows:
        groups.setdefault((text or "").translate(LOWER), []).append(i)
    want = []
    for i, text in rows:
        text = (text or "").translate(LOWER)
        keep = max((j for j in groups[text] if j is not None), default=None)
        want.append((i, keep, len(groups[text]), i == keep, hashlib.sha256(text.encode()).hexdigest()))
    assert sorted(map(tuple, exact_copies.exact_copies(docs).collect()), key=str) == sorted(want, key=str)
    assert exact_copies.exact_copies(docs.limit(0)).isEmpty()


def test_only_repeated_fingerprints_are_suspects(spark):
    values = [5, 5, 9, 1000, 2**20 - 1] + [17] * 50 + list(range(2000, 3000))
    rows = spark.createDataFrame([(value,) for value in values], "fingerprint long").repartition(6)
    found = exact_copies.suspect_fingerprints(rows, bits=20, owners=7)
    assert sorted(row.fingerprint for row in found.collect()) == [5, 17]

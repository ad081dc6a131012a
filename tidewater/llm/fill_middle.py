"""Fill-in-the-middle examples: move the middle of a text behind its end.

A text is cut in three, and a marker goes before each piece: prefix, suffix,
middle ("psm"), or suffix, prefix, middle ("spm").  All texts of a batch are
rearranged at once.  Wherever a piece begins, a difference array notes by how
much its bytes are displaced; the running sum gives every byte its new place,
and one scatter writes the batch.  To restore a text, its markers give the same
displacements, and one gather reads the bytes back.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm import words as W
from tidewater.llm.tables import small_batches

#: Markers before the prefix, the suffix and the middle.
MARKERS = {"prefix": "<P>", "suffix": "<S>", "middle": "<M>"}
#: Out of 100 texts so many are rearranged, and of 100 of those so many put the suffix first.
REARRANGED, SUFFIX_FIRST = 90, 20

PLAIN, PSM, SPM = "plain", "psm", "spm"
#: Order of the pieces (0 prefix, 1 middle, 2 suffix) in each form.
_ORDERS = {PSM: (0, 2, 1), SPM: (2, 0, 1)}
_MARKS = [np.frombuffer(MARKERS[name].encode(), np.uint8) for name in ("prefix", "middle", "suffix")]
_MARK = len(_MARKS[0])


def piece_starts(sizes: np.ndarray, form: str) -> np.ndarray:
    """Where prefix, middle and suffix begin in an output of this form, behind their markers; sizes has a row per text."""
    starts, end = np.empty_like(sizes), np.zeros(len(sizes), np.int64)
    for piece in _ORDERS[form]:
        starts[:, piece] = end + _MARK
        end = starts[:, piece] + sizes[:, piece]
    return starts


def places(before: np.ndarray, after: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """New place of every byte, for pieces that lie gapless from ``before`` on and move to ``after``."""
    held = sizes > 0
    before, after = before[held], after[held]
    # Within a piece places rise by one; where a piece begins they jump by what its displacement differs from the last.
    steps = np.ones(int(sizes.sum()), np.int64)
    steps[before] += np.diff(after - before, prepend=0)
    if len(steps):
        steps[0] -= 1
    return np.cumsum(steps, out=steps)


def rearrange(data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray, forms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of the outputs; cuts holds the byte places in data where the middle begins and ends."""
    edges = np.column_stack([offsets[:-1], cuts, offsets[1:]])
    sizes = np.diff(edges, axis=1)
    moved = forms != PLAIN
    out_offsets = np.concatenate([[0], np.cumsum(sizes.sum(1) + moved * 3 * _MARK)])
    starts = np.cumsum(sizes, axis=1) - sizes
    for form in _ORDERS:
        rows = forms == form
        starts[rows] = piece_starts(sizes[rows], form)
    starts += out_offsets[:-1, None]
    out = np.empty(out_offsets[-1], np.uint8)
    out[places(edges[:, :-1].ravel(), starts.ravel(), sizes.ravel())] = data
    for piece, mark in enumerate(_MARKS):
        out[starts[moved, piece, None] - _MARK + np.arange(_MARK)] = mark
    return out, out_offsets


def restore(data: np.ndarray, offsets: np.ndarray, forms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of the texts that outputs were made from; only their markers tell where pieces lie."""
    sizes = np.zeros((len(forms), 3), np.int64)
    sizes[:, 0] = np.diff(offsets)
    starts = np.repeat(offsets[:-1, None], 3, 1)
    moved = np.flatnonzero(forms != PLAIN)
    inside = np.repeat(forms != PLAIN, np.diff(offsets))
    for i in range(1, _MARK):  # a marker may not run on into the next text
        inside[np.maximum(offsets[1:] - i, 0)[offsets[1:] > 0]] = False
    for piece, mark in enumerate(_MARKS):
        found = inside.copy()
        for i, byte in enumerate(mark):
            found[:len(found) - i] &= data[i:] == byte
        starts[moved, piece] = np.flatnonzero(found) + _MARK
    for form, order in _ORDERS.items():
        rows = forms == form
        ends = [*(starts[rows, piece] - _MARK for piece in order[1:]), offsets[1:][rows]]
        for piece, end in zip(order, ends):
            sizes[rows, piece] = end - starts[rows, piece]
    text_starts = np.cumsum(sizes) - sizes.ravel()
    return data[places(text_starts, starts.ravel(), sizes.ravel())], np.concatenate([[0], np.cumsum(sizes.sum(1))])


def byte_cuts(data: np.ndarray, offsets: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Byte places of code points counted from the start of each text; points has a row per text."""
    leads = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    return leads[np.searchsorted(leads, offsets[:-1])[:, None] + points]


def _binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]).cast(pa.binary())


def rearranged(text: Column, prefix_end: Column, middle_end: Column, form: Column) -> Column:
    """Struct of the rearranged ``output`` and the text ``restored`` from it, both as bytes."""

    def run(texts: pa.Array, first: pa.Array, second: pa.Array, forms: pa.Array) -> pa.Array:
        points, kinds = np.column_stack([first.to_numpy(False), second.to_numpy(False)]), forms.to_numpy(False).astype(str)
        outputs, restored = [], []
        for row, stop, data, offsets in W.chunks(texts):
            made = rearrange(data, offsets, byte_cuts(data, offsets, points[row:stop]), kinds[row:stop])
            outputs.append(_binary(*made))
            restored.append(_binary(*restore(*made, kinds[row:stop])))
        return pa.StructArray.from_arrays([pa.concat_arrays(part) if part else pa.array([], pa.binary()) for part in (outputs, restored)], ["output", "restored"])

    return F.arrow_udf(run, "output binary, restored binary")(text, prefix_end, middle_end, form)


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """One row per document: ``doc_id``, length ``n``, ``form``, piece lengths, the ``output`` and what is ``restored`` from it.

    Cuts and forms are drawn from a SHA-256 of the seed and the id, so they stay
    the same from run to run.  Lengths count code points and are null for plain
    texts, which stay as they are: empty and null ones, and those that hold a
    marker.  A null id is drawn as an empty one, and repeated rows give equal results.
    """
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    number = lambda i: F.conv(F.substring("drawn", 8 * i + 1, 8), 16, 10).cast("long")
    text = small_batches(docs).select("doc_id", F.coalesce("text", F.lit("")).alias("text"), drawn.alias("drawn")).withColumn("n", F.char_length("text").cast("long"))
    ends = [number(i) % (F.col("n") + 1) for i in (0, 1)]
    marked = F.lit(False)
    for marker in MARKERS.values():
        marked |= F.contains("text", F.lit(marker))
    form = F.when((F.col("n") == 0) | marked | (number(2) % 100 >= REARRANGED), PLAIN).when(number(3) % 100 < SUFFIX_FIRST, SPM).otherwise(PSM)
    cut = text.select("doc_id", "text", "n", form.alias("form"), F.least(*ends).alias("first"), F.greatest(*ends).alias("second"))
    moved = F.col("form") != PLAIN
    return cut.select("doc_id", "n", "form", F.when(moved, F.col("first")).alias("prefix_chars"), F.when(moved, F.col("second") - F.col("first")).alias("middle_chars"),
                      rearranged(F.col("text"), F.col("first"), F.col("second"), F.col("form")).alias("made")).select("*", "made.*").drop("made")

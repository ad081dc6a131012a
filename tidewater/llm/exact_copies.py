"""Exact copies of documents, found by an exchange of compressed fingerprints.

Every task hashes its texts and sorts the distinct hashes.  Each range of hashes
has an owner, and the task sends it the sorted hashes as Golomb-coded gaps, a
few bits each.  The owner compares the lists of all tasks and answers with a
bitmap: which hashes of the list occur elsewhere too.  Only texts with such a
hash, or with one that repeats within a task, are suspects; they alone are
shuffled and compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import small, stored

#: Bits of a fingerprint beyond those that number the rows: unequal texts become suspects once in 2 ** EXTRA_BITS.
EXTRA_BITS = 10
#: Fingerprints an owner compares at once (8 bytes each), on average at most.
OWNED = 2_000_000
#: Fingerprints that a task holds before it sends them.
HELD = 1_000_000

LIST = "owner long, sender long, n long, shift int, code binary, repeated binary"
BITMAP = "owner long, sender long, found binary"


def golomb_encode(values: np.ndarray) -> tuple[int, bytes]:
    """Code ascending distinct numbers as gaps: the high part of each in unary, then the low ``shift`` bits of all."""
    gaps = np.diff(values, prepend=0)
    shift = max(int(gaps.mean()).bit_length() - 1, 0)
    unary = np.zeros(int((gaps >> shift).sum()) + len(gaps), np.uint8)
    unary[np.cumsum((gaps >> shift) + 1) - 1] = 1
    low = (gaps[:, None] >> np.arange(shift) & 1).astype(np.uint8)
    return shift, np.packbits(np.concatenate([unary, low.ravel()])).tobytes()


def golomb_decode(code: bytes, n: int, shift: int) -> np.ndarray:
    """The numbers of ``golomb_encode``."""
    bits = np.unpackbits(np.frombuffer(code, np.uint8))
    ones = np.flatnonzero(bits[:len(bits) - n * shift])[:n]
    start = int(ones[-1]) + 1
    low = bits[start:start + n * shift].reshape(n, shift).astype(np.int64) << np.arange(shift)
    return np.cumsum((np.diff(ones, prepend=-1) - 1 << shift) + low.sum(1))


def fingerprint_lists(batches: Iterator[pa.RecordBatch], bits: int, owners: int) -> Iterator[pa.RecordBatch]:
    """A task's fingerprints as one coded list per owner (see LIST); bit i of ``repeated`` tells that the task met number i again."""
    sender, held = TaskContext.get().partitionId() << 24, []
    width = -(-(1 << bits) // owners)

    def lists() -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(held), return_counts=True)
        owner, start = np.unique(values // width, return_index=True)
        rows = []
        for number, a, b in zip(owner.tolist(), start.tolist(), [*start[1:].tolist(), len(values)]):
            shift, code = golomb_encode(values[a:b] - number * width)
            rows.append((number, sender, b - a, shift, code, np.packbits(counts[a:b] > 1).tobytes()))
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], ["owner", "sender", "n", "shift", "code", "repeated"])

    for batch in batches:
        if len(batch):
            held.append(batch.column(0).to_numpy(zero_copy_only=False))
        if sum(map(len, held)) >= HELD:
            yield lists()
            sender, held = sender + 1, []
    if held:
        yield lists()


def duplicate_bitmaps(lists: pa.Table) -> pa.Table:
    """An owner's answer to every list: bit i tells that number i occurs in another list too."""
    values = [golomb_decode(code.as_buffer(), n, shift) for code, n, shift in zip(lists["code"], lists["n"].to_pylist(), lists["shift"].to_pylist())]
    _, place, counts = np.unique(np.concatenate(values), return_inverse=True, return_counts=True)
    shared, ends = (counts > 1)[place], np.cumsum([0, *map(len, values)]).tolist()
    found = [np.packbits(shared[a:b]).tobytes() for a, b in zip(ends, ends[1:])]
    return pa.table({"owner": lists["owner"], "sender": lists["sender"], "found": pa.array(found, pa.binary())})


def suspect_fingerprints(fingerprints: DataFrame, bits: int, owners: int) -> DataFrame:
    """The ``fingerprint`` values (below 2 ** bits) that more than one row has."""
    width = -(-(1 << bits) // owners)
    lists = stored(fingerprints.select("fingerprint").mapInArrow(lambda batches: fingerprint_lists(batches, bits, owners), LIST), "fingerprint-lists")
    answers = lists.select("owner", "sender", "n", "shift", "code").groupBy("owner").applyInArrow(duplicate_bitmaps, BITMAP)

    def marked(owner: pa.Array, n: pa.Array, shift: pa.Array, code: pa.Array, repeated: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for number, count, low, data, here, there in zip(owner.to_pylist(), n.to_pylist(), shift.to_pylist(), code, repeated, found):
            bitmap = np.frombuffer(here.as_buffer(), np.uint8) | np.frombuffer(there.as_buffer(), np.uint8)
            out.append(golomb_decode(data.as_buffer(), count, low)[np.unpackbits(bitmap, count=count).astype(bool)] + number * width)
        return pa.array(out, pa.list_(pa.int64()))

    suspects = F.arrow_udf(marked, "array<long>")("owner", "n", "shift", "code", "repeated", "found")
    return lists.join(answers, ["owner", "sender"]).select(F.explode(suspects).alias("fingerprint")).distinct()


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are the same after lower-casing A to Z; null
    counts as empty.  Of equal texts the greatest id stays.  Rows that repeat an
    id with the same text share its verdict; a row without an id stays only if
    no equal text has one.
    """
    lowered = F.arrow_udf(pc.ascii_lower, "string")(F.coalesce("text", F.lit("")))
    digests = stored(docs.select("doc_id", F.sha2(lowered, 256).alias("text_sha256")), "text-digests")
    rows = digests.count()
    bits, owners = rows.bit_length() + EXTRA_BITS, max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows // OWNED))
    fingerprint = F.shiftrightunsigned(F.conv(F.substring("text_sha256", 1, 15), 16, 10).cast("long"), 60 - bits).alias("fingerprint")
    suspects = stored(suspect_fingerprints(digests.select(fingerprint), bits, owners), "suspect-fingerprints")
    # Equal texts meet in one group; each task sends a text once, however many copies it holds.
    suspect_texts = docs.select("doc_id", lowered.alias("text")).withColumn("text_sha256", F.sha2("text", 256)).withColumn("fingerprint", fingerprint).join(small(suspects), "fingerprint", "left_semi")
    groups = suspect_texts.groupBy("text_sha256", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = stored(groups.where("group_size > 1").drop("text"), "copy-groups")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id")
    return digests.join(small(groups), "text_sha256", "left").select("doc_id", keep, F.coalesce("group_size", F.lit(1)).alias("group_size"), "text_sha256") \
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")

"""Near-duplicate documents by one-permutation MinHash.

A text's word shingles are hashed once and dealt to bins; the least hash of
each bin is its signature, and empty bins borrow from bins chosen by a fixed
random order (optimal densification).  Documents that agree on a band of bins
share a bucket.  In each bucket a star of candidate edges joins one document to
all others, and full shingle sets confirm them.  Confirmed edges contract their
documents to groups.  After the rounds of stars, pairs that share a bucket but
still lie in different groups are all compared, so that no link is lost, while a
cluster costs about as many comparisons as it has documents.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tidewater.llm import words as W
from tidewater.llm.tables import columns, small, small_batches, stored
from tidewater.llm.worker import drop_kept
from tidewater.operators.graph import components

#: Bands and bins per band: two texts of similarity 0.8 share no bucket once in 300,000 times.
BANDS, BINS = 32, 5
#: Rounds of stars before the pairs that are left.
STARS = 2
#: Groups of at most this many documents are compared in one task.
WHOLE = 64
#: Documents that one task compares with the centre of a star, or with what lies outside the largest group of a bucket.
SLICE = 2000

SIGNED = "n_shingles long, key binary, bands array<long>"

_K = BANDS * BINS
_RANDOM = np.random.default_rng(7)
_BORROW = np.argsort(_RANDOM.random((_K, _K)), axis=1)
_BAND_SALT = _RANDOM.integers(1, 1 << 62, BANDS, dtype=np.uint64)


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle, one without words none."""
    out = []
    for _, _, data, offsets in W.chunks(column):
        words = W.split_words(data, offsets, lower=True)
        hashes, text, _ = W.window_hashes(words, size)
        cut = np.searchsorted(text, np.arange(len(offsets))).tolist()
        first = words.first.tolist()
        for i in range(len(offsets) - 1):
            if first[i] < first[i + 1] and cut[i] == cut[i + 1]:
                whole = hashlib.blake2b(words.hash[first[i]:first[i + 1]].tobytes(), digest_size=8).digest()
                out.append(np.frombuffer(whole, np.uint64))
            else:
                found = np.sort(hashes[cut[i]:cut[i + 1]])
                out.append(found[np.concatenate([[True], found[1:] != found[:-1]])] if len(found) else found)
    return out


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least hash of every bin; shingles are sorted, and bins follow their order."""
    bins = ((shingles >> np.uint64(32)) * np.uint64(_K) >> np.uint64(32)).astype(np.int64)
    held, least = np.unique(bins, return_index=True)
    out, filled = np.zeros(_K, np.uint64), np.zeros(_K, bool)
    out[held], filled[held] = shingles[least], True
    empty = np.flatnonzero(~filled)
    if len(empty):
        order = _BORROW[empty]
        out[empty] = out[order[np.arange(len(empty)), filled[order].argmax(1)]]
    return out


def signed(text: Column, size: int) -> Column:
    """Struct of a text's set size, a digest of the set and its bucket keys."""

    def sign(column: pa.Array) -> pa.Array:
        drop_kept()
        sets = shingle_sets(column, size)
        signatures = np.array([signature(s) for s in sets if len(s)], np.uint64).reshape(-1, BANDS, BINS)
        keys = np.broadcast_to(_BAND_SALT, signatures.shape[:2]).copy()
        for i in range(BINS):
            keys = W.mix(keys ^ signatures[:, :, i])
        has = np.array([len(s) > 0 for s in sets], bool)
        ends = np.cumsum(np.concatenate([[0], has * BANDS])).astype(np.int32)
        return pa.StructArray.from_arrays([
            pa.array([len(s) for s in sets], pa.int64()), pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
            pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel().view(np.int64))),
        ], ["n_shingles", "key", "bands"])

    return F.arrow_udf(sign, SIGNED)(text)


def linking_pairs(sets: list[np.ndarray], percent: int, labels: np.ndarray | None = None, side: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Places of similar sets, as few pairs as join all that similar pairs join; no set may be empty.

    Sets of equal labels are joined already.  With sides, only sets of different sides are compared.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    sizes = sizes[order]
    values, held = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    group = np.arange(len(sets)) if labels is None else np.unique(labels, return_inverse=True)[1][order]
    if side is None:
        side, leads = np.zeros(len(sets), bool), range(len(sets))
    else:
        side = side[order]
        leads = np.flatnonzero(side if 2 * side.sum() <= len(side) else ~side).tolist()
    # Sets are sorted by size, so those not too large or small to be similar lie around each set.
    first = np.searchsorted(100 * sizes, percent * sizes, side="left")
    last = np.searchsorted(percent * sizes, 100 * sizes, side="right")
    marked, out = np.zeros(len(values), np.uint8), []
    for i in leads:
        low = first[i] if len(leads) < len(sets) else i + 1
        near = slice(low, last[i])
        others = low + np.flatnonzero((group[near] != group[i]) & ((side[near] != side[i]) | (len(leads) == len(sets))))
        if not len(others):
            continue
        ends = np.cumsum(sizes[others])
        at = np.arange(ends[-1]) + np.repeat(starts[others] - ends + sizes[others], sizes[others])
        own = held[starts[i]:starts[i] + sizes[i]]
        marked[own] = 1
        common = np.add.reduceat(marked[held[at]], ends - sizes[others], dtype=np.int64)
        marked[own] = 0
        for j in others[100 * common >= percent * (sizes[i] + sizes[others] - common)].tolist():
            if group[j] != group[i]:
                out.append((int(order[i]), int(order[j])))
                group[group == group[j]] = group[i]
    return out


def open_buckets(members: DataFrame, roots: DataFrame) -> DataFrame:
    """``bucket``, ``doc_id`` and ``label`` of all documents in buckets that more than one group has a part in."""
    labelled = members.join(roots.select(F.col("node").alias("doc_id"), "root"), "doc_id", "left").select("bucket", "doc_id", F.coalesce("root", "doc_id").alias("label"))
    labelled = stored(labelled, "bucket-labels")
    mixed = labelled.groupBy("bucket").agg((F.min("label") < F.max("label")).alias("mixed")).where("mixed").select("bucket")
    return labelled.join(mixed, "bucket")


def star_tasks(members: DataFrame, turn: int) -> DataFrame:
    """``doc_id``, ``label``, ``task`` and ``part`` of one star per bucket; members must be stored.

    In the first turn the centre is the document that meets most others over all
    its buckets, such as an original among its copies, later one drawn by hash.
    Stars with the same centre are one; large ones are cut into slices.
    """
    weight = F.xxhash64("doc_id", F.lit(turn))
    if turn == 0:
        sizes = members.groupBy("bucket").agg(F.count("*").alias("n"))
        met = members.join(sizes, "bucket").groupBy("doc_id").agg(F.sum("n").alias("met"))
        members, weight = stored(members.join(met, "doc_id"), "documents-met"), F.struct("met", weight)
    centres = members.groupBy("bucket").agg(F.max_by(F.struct("doc_id", "label"), F.struct(weight, "doc_id")).alias("centre"))
    spokes = members.join(centres, "bucket").where("label <> centre.label").select("centre", "doc_id", "label").distinct()
    spokes = stored(spokes, "star-spokes")
    slices = stored(spokes.groupBy("centre").agg(F.ceil(F.count("*") / SLICE).cast("int").alias("slices")), "star-slices")
    of = F.xxhash64("centre.doc_id")
    part = (F.pmod(F.xxhash64("doc_id"), F.col("slices")) + 1).cast("int")
    rim = spokes.join(small(slices), "centre").select("doc_id", "label", of.alias("of"), part.alias("two"), part.alias("part"))
    hubs = slices.select("centre.*", of.alias("of"), F.explode(F.sequence(F.lit(1), "slices")).alias("two"), F.lit(0).alias("part"))
    return rim.unionByName(hubs).select("doc_id", "label", F.struct("of", F.lit(0).alias("one"), "two").alias("task"), "part")


def remaining_tasks(members: DataFrame) -> DataFrame:
    """Tasks in which all documents of a bucket meet that have different labels; members must be stored.

    Buckets take the least hash among their documents, and then among those
    documents' buckets, as their region.  A region is searched as a whole where
    that compares fewer pairs than its buckets would one by one.  The documents
    of the most frequent label need not meet each other: they are dealt to slices,
    and only the others are copied to all of them.
    """
    nearest = members.groupBy("bucket").agg(F.min(F.xxhash64("doc_id")).alias("region"))
    reached = members.join(nearest, "bucket").groupBy("doc_id").agg(F.min("region").alias("region"))
    buckets = stored(members.join(reached, "doc_id").groupBy("bucket").agg(F.min("region").alias("region"), F.count("*").cast("double").alias("n")), "bucket-regions")
    held = members.join(buckets, "bucket").select("region", "doc_id").distinct().groupBy("region").agg(F.count("*").cast("double").alias("held"))
    whole = stored(held.join(buckets.groupBy("region").agg(F.sum(F.col("n") * F.col("n")).alias("pairs")), "region")
                   .select("region", (F.col("held") * F.col("held") <= F.col("pairs")).alias("whole")), "whole-regions")
    named = buckets.join(small(whole), "region").select("bucket", F.when(F.col("whole"), F.xxhash64("region", F.lit("region"))).otherwise(F.xxhash64("bucket")).alias("of"))
    groups = stored(members.join(named, "bucket").select("of", "doc_id", "label").distinct(), "search-groups")
    labels = groups.groupBy("of", "label").agg(F.count("*").alias("n"))
    most = F.max(F.struct("n", "label"))
    # With n others in about sqrt(n) / 2 parts, tasks and their sizes both grow with the square root of the pairs.
    parts = labels.groupBy("of").agg(most["label"].alias("base"), most["n"].alias("base_n"), F.sum("n").alias("n"))
    parts = stored(parts.select("of", "base", (F.col("n") <= WHOLE).alias("whole"), F.ceil(F.sqrt(F.col("n") - F.col("base_n")) / 2).cast("int").alias("parts"),
                                F.ceil(F.col("base_n") / SLICE).cast("int").alias("slices")), "search-parts")
    in_base = F.col("label") == F.col("base")
    part = F.when(F.col("whole"), 0).when(in_base, F.col("parts") + F.pmod(F.xxhash64("doc_id", F.lit("part")), F.col("slices"))).otherwise(F.pmod(F.xxhash64("doc_id", F.lit("part")), F.col("parts"))).cast("int")
    others = F.when(F.col("whole"), F.array(F.lit(0))).when(in_base, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.sequence(F.lit(0), F.col("parts") + F.col("slices") - 1))
    return groups.join(small(parts), "of").withColumn("part", part).select("doc_id", "label", "of", "part", F.explode(others).alias("other")) \
        .select("doc_id", "label", F.struct("of", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two")).alias("task"), "part")


def near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents whose shingle sets have a Jaccard similarity of ``percent`` or
    more are linked; a component is named by its least id, and that document is
    kept.  Texts without words, null ones included, are linked with nothing.
    Rows without an id stay alone, have no component and are kept.  Repeated
    rows get equal results; other columns are left out.
    """
    texts = small_batches(docs).select("doc_id", "text")
    all_rows = stored(texts.select("doc_id", signed(F.col("text"), size).alias("s")).select("doc_id", "s.*"), "signatures")
    classes = all_rows.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    classes = stored(classes, "text-classes")
    firsts = all_rows.select("doc_id", "key", "bands").join(classes, ["doc_id", "key"]).dropDuplicates(["doc_id"])
    buckets = firsts.select("doc_id", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").count().where("count > 1").select("bucket")
    members = stored(buckets.join(shared, "bucket"), "bucket-members")
    found = stored(members.select("doc_id").distinct(), "bucket-documents")
    sets = F.arrow_udf(lambda column: pa.array([s.tobytes() for s in shingle_sets(column, size)], pa.binary()), "binary")
    wanted = texts.join(small(found), "doc_id", "left_semi").select("doc_id", sets(F.col("text")).alias("shingles"))
    wanted = stored(wanted, "shingle-sets").dropDuplicates(["doc_id"])

    def compare(key: tuple, group: pa.Table) -> pa.Table:
        ids, task = group["doc_id"].combine_chunks(), key[0].as_py()
        side = group["part"].to_numpy() == task["one"] if task["one"] != task["two"] else None
        pairs = linking_pairs([np.frombuffer(s.as_buffer(), np.uint64) for s in group["shingles"]], percent, group["label"].to_numpy(), side)
        return pa.table({side: ids.take(pa.array([pair[i] for pair in pairs], pa.int64())) for i, side in enumerate("ab")})

    id_type = docs.schema["doc_id"].dataType
    pair = StructType([StructField("a", id_type), StructField("b", id_type)])
    links = docs.sparkSession.createDataFrame([], pair)
    roots = links.toDF("node", "root")
    for turn in range(STARS + 1):
        left = stored(open_buckets(members, roots), "open-buckets")
        if left.isEmpty():
            break
        tasks = stored(star_tasks(left, turn) if turn < STARS else remaining_tasks(left), "search-tasks")
        found = stored(wanted.join(small(tasks), "doc_id").groupBy("task").applyInArrow(compare, pair), "links")
        links = links.unionByName(found)
        roots = components(links)
    named = classes.select("key", F.col("doc_id").alias("first"), "copies")
    named = named.join(roots.withColumnRenamed("node", "first"), "first", "left").where("copies > 1 OR root IS NOT NULL").withColumn("component", F.coalesce("root", "first"))
    named = stored(named.select("key", "component"), "component-names")
    return all_rows.select("doc_id", "n_shingles", "key").join(small(named), "key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.coalesce("component", "doc_id")).otherwise(F.col("doc_id")).alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of every component, with all its columns."""
    dropped = stored(near_copies(docs, size, percent).where("NOT kept").select("doc_id"), "dropped-copies")
    return docs.join(small(dropped), "doc_id", "left_anti").select(columns(docs))

"""Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows become leaves.  The leaves of each source, in the order of their ids,
form a tree in which every FANOUT neighbours are hashed into their parent; the
roots of all sources form one more tree.  Leaves are dealt to aligned
partitions of FANOUT ** HEIGHT, small enough to hash in one piece.  Above them
runs a butterfly exchange: in each round the FANOUT partitions whose numbers
differ in one digit swap the roots of their subtrees, and every one of them
hashes the common parent itself.  After the last round each partition holds the
root and the siblings along its own path, so nothing has to be sent down again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tidewater.llm.tables import small, stored

FANOUT = 3
#: Levels hashed inside a partition, which so holds up to 729 leaves; the roots do not depend on it.
HEIGHT = 6

#: The siblings of one level: digests before and after the node, joined.
STEP = StructType([StructField("before", StringType()), StructField("after", StringType())])
PROOF = ArrayType(STEP)


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of texts joined in order."""
    return F.sha2(F.concat(*parts), 256)


def encoded(value: Column) -> Column:
    """A value with its length in bytes in front, so that joined values can't be confused; null is a dash."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def parents(nodes: list[str]) -> list[str]:
    """Digests of every FANOUT consecutive nodes; the last run may be shorter."""
    return [hashlib.sha256("".join(nodes[i:i + FANOUT]).encode()).hexdigest() for i in range(0, len(nodes), FANOUT)]


def levels(leaves: list[str], alone: bool, height: int) -> list[list[str]]:
    """All levels of a partition's subtree; one of several partitions always has ``height`` levels above its leaves."""
    out = [leaves]
    while len(out[-1]) > 1 or (not alone and len(out) <= height):
        out.append(parents(out[-1]))
    return out


def in_order(rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """Rows with their ``place`` (from 0) in their tree, and the tree's number of ``leaves``.

    The rows are sorted over all tasks.  Places follow from the place within a
    task and the counts of the tasks before it, so a tree of any size is
    numbered without bringing it into one task.
    """
    rows = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    rows = stored(rows.withColumn("at", F.monotonically_increasing_id()).withColumn("task", F.shiftright("at", 33)), "sorted-leaves")
    runs = rows.groupBy(tree, "task").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    one_tree = Window.partitionBy(tree)
    runs = stored(runs.select(tree, "task", (F.sum("n").over(one_tree.orderBy("task")) - F.col("n") - F.col("first")).alias("shift"), F.sum("n").over(one_tree).alias("leaves")), "leaf-runs")
    return rows.join(small(runs), [tree, "task"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "task", "shift")


def partitioned(rows: DataFrame, height: int, tree: str, *carried: str) -> DataFrame:
    """One row per aligned partition: ``tree``, ``part``, ``parts`` of that tree, its ``members`` in order and its ``node``."""
    width = FANOUT ** height
    members = F.sort_array(F.collect_list(F.struct("place", "leaf", *carried)))
    packed = rows.groupBy(tree, F.floor(F.col("place") / width).alias("part"), F.ceil(F.col("leaves") / width).alias("parts")).agg(members.alias("members"))

    def top(leaves: pa.Array, parts: pa.Array) -> pa.Array:
        return pa.array([levels(nodes.as_py(), n == 1, height)[-1][0] for nodes, n in zip(leaves, parts.to_pylist())], pa.string())

    return packed.withColumn("node", F.arrow_udf(top, "string")(F.col("members.leaf"), F.col("parts")))


def swap_roots(parts: DataFrame, tree: str) -> DataFrame:
    """Butterfly exchange: every partition's ``root`` and its ``path`` of siblings above its own subtree.

    In round r a partition swaps roots with those whose number differs in digit
    r alone.  The last subtree of a tree may lack members; those it has then
    answer for the missing ones in turn.
    """
    state = stored(parts.select(tree, "part", "parts", "node", F.array().cast(PROOF).alias("path")), "subtree-roots")
    most, span = state.agg(F.max("parts")).first()[0] or 1, 1
    while span < most:
        subtree = F.floor(F.col("part") / span)
        held = F.least(F.lit(span), F.col("parts") - subtree * span)
        offsets = F.sequence(F.col("part") % span, F.lit(span - 1).cast("long"), held)
        first = subtree - subtree % FANOUT
        targets = F.flatten(F.transform(F.sequence(first, first + FANOUT - 1), lambda other: F.when(other == subtree, F.array("part")).otherwise(
            F.filter(F.transform(offsets, lambda offset: other * span + offset), lambda to: to < F.col("parts")))))
        sent = state.where(F.col("parts") > span).select("*", (subtree % FANOUT).alias("digit"), F.explode(targets).alias("to"))
        own = F.col("to") == F.col("part")
        swapped = sent.groupBy(tree, "parts", F.col("to").alias("part")).agg(
            F.sort_array(F.collect_list(F.struct("digit", "node"))).alias("run"), F.any_value(F.when(own, F.col("path")), True).alias("path"))
        digit = F.floor(F.col("part") / span) % FANOUT
        before = F.array_join(F.filter("run", lambda sibling: sibling["digit"] < digit)["node"], "")
        after = F.array_join(F.filter("run", lambda sibling: sibling["digit"] > digit)["node"], "")
        swapped = swapped.select(tree, "part", "parts", F.sha2(F.array_join("run.node", ""), 256).alias("node"),
                                 F.concat("path", F.array(F.struct(before.alias("before"), after.alias("after")))).alias("path"))
        state = stored(state.where(F.col("parts") <= span).unionByName(swapped), "subtree-roots")
        span *= FANOUT
    return state.select(tree, "part", F.col("node").alias("root"), "path")


def member_proofs(batches: Iterator[pa.RecordBatch], height: int) -> Iterator[pa.RecordBatch]:
    """Every member of a partition with its siblings up to the root; columns besides members, parts and path are repeated."""
    for batch in batches:
        kept = [name for name in batch.schema.names if name not in ("members", "parts", "path")]
        for i in range(len(batch)):
            members = batch["members"].slice(i, 1).flatten()
            tree = levels(members.field("leaf").to_pylist(), batch["parts"][i].as_py() == 1, height)[:-1]
            before, after, at, start = [], [], [], 0
            for level, nodes in enumerate(tree):
                before += ["".join(nodes[j - j % FANOUT:j]) for j in range(len(nodes))]
                after += ["".join(nodes[j + 1:j - j % FANOUT + FANOUT]) for j in range(len(nodes))]
                at.append(start + np.arange(len(members)) // FANOUT ** level)
                start += len(nodes)
            for step in batch["path"][i].as_py():
                before.append(step["before"])
                after.append(step["after"])
                at.append(np.full(len(members), start))
                start += 1
            steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
            ends = np.arange(len(members) + 1, dtype=np.int32) * len(at)
            proofs = pa.ListArray.from_arrays(pa.array(ends), steps.take(pa.array(np.stack(at, 1).ravel() if at else [], pa.int64())))
            same = pa.array(np.full(len(members), i))
            columns = {name: batch[name].take(same) for name in kept} | {field.name: members.field(field.name) for field in members.type} | {"proof": proofs}
            yield pa.RecordBatch.from_pydict(columns)


def proven(parts: DataFrame, height: int) -> DataFrame:
    """One row per member of partitions that have a ``path``."""
    members = parts.schema["members"].dataType.elementType.fields
    kept = [field for field in parts.schema.fields if field.name not in ("members", "parts", "path")]
    return parts.mapInArrow(lambda batches: member_proofs(batches, height), StructType([*kept, *members, StructField("proof", PROOF)]))


def manifest(leaves: DataFrame, source: str, order: str, *carried: str, height: int = HEIGHT) -> DataFrame:
    """One row per leaf, with the ``subroot`` of its source, the ``root`` of all, and the ``proof`` that leads there.

    Leaves are rows of a ``source``, an id to ``order`` by, the digest ``leaf``
    and ``carried`` columns.  Sources ascend bytewise, null first, and so do
    leaves by id within them; rows with equal ids go by their digest.  An empty
    table gives an empty manifest.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))
    rows = leaves.select(tree.alias("tree"), F.col(order).alias("id"), "leaf", *carried)
    parts = stored(partitioned(in_order(rows, "tree", "id", "leaf"), height, "tree", "id", *carried), "leaf-partitions")
    paths = stored(swap_roots(parts, "tree"), "subtree-paths")
    subroots = paths.where("part = 0").select(F.lit("").alias("all"), F.col("tree").alias("name"), F.col("root").alias("leaf"))
    tops = stored(partitioned(in_order(subroots, "all", "name"), height, "all", "name"), "source-partitions")
    above = proven(tops.drop("node").join(swap_roots(tops, "all"), ["all", "part"]), height)
    above = stored(above.select(F.col("name").alias("tree"), F.col("leaf").alias("subroot"), "root", F.col("proof").alias("above")), "source-proofs")
    whole = parts.select("tree", "part", "parts", "members").join(paths.drop("root"), ["tree", "part"]).join(above, "tree")
    return proven(whole.select("subroot", "root", "parts", "members", F.concat("path", "above").alias("path")), height).select(
        F.col("id").alias(order), "leaf", *carried, "subroot", "root", "proof")


def folded(leaf_digest: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its siblings."""
    return F.aggregate(proof, leaf_digest, lambda node, step: digest(step["before"], node, step["after"]))


def document_leaf(text: str) -> Column:
    """The leaf of a document: its id, source, language, length and text."""
    return digest(*(encoded(F.col(name)) for name in ("doc_id", "source", "lang", "n_chars", text)))


def verify_documents(docs: DataFrame, received: str = "received_text", height: int = HEIGHT) -> DataFrame:
    """Check documents that came back from a transfer against the manifest of the originals.

    ``received`` holds the text as it came back, beside the original ``text``.
    One row per document: ``doc_id``, ``leaf``, ``subroot``, ``root`` and
    ``proof_sha256`` of the original, the ``folded_root`` that the received text
    and the original's siblings give, and whether it was ``verified``.  Nulls in
    any column have a digest of their own, and repeated rows are leaves of their own.
    """
    leaves = docs.select("doc_id", "source", document_leaf("text").alias("leaf"), document_leaf(received).alias("received_leaf"))
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    return manifest(leaves, "source", "doc_id", "received_leaf", height=height).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded(F.col("received_leaf"), F.col("proof")).alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))

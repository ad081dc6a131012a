"""Block-by-block fingerprints of landed files, version by version.

Each delivery of a file is cut into blocks of equal size.  The hashes of the
blocks are stored, so a file that lands again is compared with its version
before by hashes alone, and only the blocks that changed need copying.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.sources.tables import stored

BLOCK_BYTES = 4096


def block_hashes(content: Column, block_bytes: int = BLOCK_BYTES) -> Column:
    """SHA-256 of each block of a binary column, in order; the last may be shorter, and an empty file is one empty block."""
    last = F.greatest(F.ceil(F.octet_length(content) / block_bytes).cast("int") - 1, F.lit(0))
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.unhex(F.sha2(F.substring(content, i * block_bytes + 1, F.lit(block_bytes)), 256)))


def root_hash(hashes: Column) -> Column:
    """Root of the binary Merkle tree over block hashes, as lower-case hex; a node without a partner moves up as it is."""
    def parents(nodes: Column, _: Column) -> Column:
        left, right = (lambda i: F.get(nodes, 2 * i)), (lambda i: F.get(nodes, 2 * i + 1))
        last = F.ceil(F.size(nodes) / 2).cast("int") - 1
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.when(right(i).isNull(), left(i)).otherwise(F.unhex(F.sha2(F.concat(left(i), right(i)), 256))))

    levels = F.sequence(F.lit(0), F.ceil(F.log2(F.size(hashes))).cast("int"))
    return F.lower(F.hex(F.get(F.aggregate(levels, hashes, parents), 0)))


def file_versions(landed: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every delivery with its version and block hashes: (path, modified_at, version, block_hashes).

    Versions of a path count from 1 by time, then by content in unsigned byte
    order.  Contents are hashed where they are read; only deliveries of one
    path that share a time and differ are looked at again.  Rows are numbered
    within ranges of the sorted deliveries, so a path that landed very often
    is spread over many tasks.
    """
    facts = stored(landed.select("path", "modified_at", F.sha2("content", 256).alias("sha256"), block_hashes(F.col("content"), block_bytes).alias("block_hashes"),
                                 F.monotonically_increasing_id().alias("row")), "file-blocks")
    same_time = facts.groupBy("path", "modified_at").agg(F.min("sha256").alias("a"), F.max("sha256").alias("b")).where("a <> b").select("path", "modified_at")
    ties = landed.join(same_time, ["path", "modified_at"], "left_semi").select("path", "modified_at", F.sha2("content", 256).alias("sha256"), F.col("content").alias("tie")).distinct()
    order = ["modified_at", "tie", "row"]
    ranges = stored(facts.join(ties, ["path", "modified_at", "sha256"], "left").repartitionByRange("path", *order)
                    .select("path", *order, "block_hashes", F.spark_partition_id().alias("range")), "file-ranges")
    earlier = Window.partitionBy("path").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.groupBy("path", "range").count().select("path", "range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("path", "range").orderBy(*order))
    return ranges.withColumn("within", within).join(before, ["path", "range"]).select(
        "path", "modified_at", (F.col("before") + F.col("within")).cast("int").alias("version"), "block_hashes")


def changed_blocks(versions: DataFrame) -> DataFrame:
    """Each version with its block count, root hash and the numbers of the blocks that differ from the version before.

    A block that only one of the two versions has counts as changed.  The
    first version has none before it, so its list is null.
    """
    former = versions.select("path", (F.col("version") + 1).alias("version"), F.col("block_hashes").alias("former"))
    last = F.greatest(F.size("block_hashes"), F.size("former")) - 1
    changed = F.filter(F.sequence(F.lit(0), last), lambda i: ~F.get("block_hashes", i).eqNullSafe(F.get("former", i)))
    return versions.join(former, ["path", "version"], "left").select(
        "path", "modified_at", "version", F.size("block_hashes").alias("block_count"), root_hash(F.col("block_hashes")).alias("root_hash"),
        F.when(F.col("former").isNotNull(), changed).alias("changed_blocks"))

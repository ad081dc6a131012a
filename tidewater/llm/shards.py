"""Documents dealt to shards by balanced label propagation.

Documents of equal text are linked.  They start on hashed shards and move, in
rounds of Spark joins, to the shard where most of their group already is, as
far as its quota has room.  Documents without links then fill what is left, so
that row counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import stored

#: Rounds of moves at most; they stop when nothing moves.
ROUNDS = 6
#: Rows numbered by one task.
RANGE_ROWS = 50_000


def numbered(df: DataFrame, by: str, order: Column, rows: int, name: str) -> DataFrame:
    """Number the rows of each ``by`` value from 0 in the order of a small integer, ties by hash.

    Rows are dealt to ranges of about RANGE_ROWS, counted, and numbered within
    each, so a large group needs no task of its own.  df must be stored.
    """
    ranges = max(1, rows // RANGE_ROWS)
    spread = df.withColumn("range", order * ranges + F.pmod(F.xxhash64("row"), F.lit(ranges)))
    before = Window.partitionBy(by).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = spread.groupBy(by, "range").count().select(by, "range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy(by, "range").orderBy(F.xxhash64("row"), "row"))
    return spread.withColumn("within", within).join(starts, [by, "range"]).withColumn(name, F.col("first") + F.col("within") - 1).drop("range", "first", "within")


def deal_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot`` and whether it is ``linked``.

    Size is the text's UTF-8 bytes plus one; null counts as empty.  Repeated
    rows and null ids are dealt like any other row.  Slots of a shard run from
    0 without gaps.
    """
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = stored(docs.select("doc_id", (F.octet_length(data) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32"), F.unhex(F.md5(data)).alias("text"),
                              F.monotonically_increasing_id().alias("row")), "shard-rows")
    total = rows.count()
    quota = [total // shards + (shard < total % shards) for shard in range(shards)]
    quotas = F.element_at(F.array(*map(F.lit, quota)), F.col("shard") + 1)
    groups = rows.groupBy("text").count().where("count > 1").select("text")
    start = F.pmod(F.xxhash64("row", F.lit("start")), F.lit(shards)).cast("int")
    linked = stored(rows.join(groups, "text", "left_semi").select("row", "text", start.alias("shard")), "shard-linked")
    n_linked = linked.count()
    for _ in range(ROUNDS if n_linked else 0):
        counts = stored(linked.groupBy("text", "shard").count(), "shard-counts")
        held = {r["shard"]: r["n"] for r in counts.groupBy("shard").agg(F.sum("count").alias("n")).collect()}
        full = [shard for shard in range(shards) if held.get(shard, 0) >= quota[shard]]
        wanted = counts.where(~F.col("shard").isin(full)).groupBy("text").agg(F.max_by("shard", F.struct("count", F.xxhash64("text", "shard"))).alias("target"))
        moving = stored(linked.where(~F.col("shard").isin(full)).join(wanted, "text").where("shard <> target").select("row", "target"), "shard-moves")
        n_moving = moving.count()
        if not n_moving:
            break
        # A shard takes in as many as it has room for, its own leavers not counted.
        room = F.element_at(F.array(*[F.lit(max(0, quota[shard] - held.get(shard, 0))) for shard in range(shards)]), F.col("target") + 1)
        accepted = numbered(moving, "target", F.lit(0), n_moving, "place").where(F.col("place") < room).select("row", "target")
        linked = stored(linked.join(accepted, "row", "left").select("row", "text", F.coalesce("target", "shard").alias("shard")), "shard-linked")
    placed = stored(rows.drop("text").join(linked.select("row", F.col("shard").alias("held")), "row", "left")
                    .select("*", F.coalesce("held", start).alias("shard"), F.col("held").isNotNull().alias("linked")).drop("held"), "shard-placed")
    # Linked documents take the first places of their shard, so those over the quota are mostly unlinked ones.
    ordered = stored(numbered(placed, "shard", F.when(F.col("linked"), 0).otherwise(1), total, "slot"), "shard-slots")
    loads = {r["shard"]: r["count"] for r in ordered.groupBy("shard").count().collect()}
    fits = F.col("slot") < quotas
    over = stored(ordered.where(~fits).withColumn("all", F.lit(0)), "shard-over")
    spare, first = [], 0
    for shard in range(shards):
        free = max(0, quota[shard] - loads.get(shard, 0))
        spare.append((first, first + free, shard, loads.get(shard, 0)))
        first += free
    target, slot = F.lit(None).cast("int"), F.lit(None).cast("long")
    for begin, end, shard, load in spare:
        here = (F.col("place") >= begin) & (F.col("place") < end)
        target, slot = F.when(here, shard).otherwise(target), F.when(here, F.col("place") - begin + load).otherwise(slot)
    moved = numbered(over, "all", F.lit(0), first, "place")
    columns = ["doc_id", "size", "text_crc32", "shard", "slot", "linked"]
    return ordered.where(fits).select(columns).unionByName(moved.withColumn("slot", slot).withColumn("shard", target).select(columns))

"""Lineage graph: current edges, upstream trace and downstream impact.

The walk is a breadth-first search expressed as DataFrame joins: each hop
joins the graph to the current frontier of nodes, and the next frontier is
the far ends of those edges minus every node already reached, so cycles and
self-loops end the walk.  The number of Spark jobs grows with the depth of
the graph, never with its size; each hop's new nodes are stored in the
shared folder so plans stay short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.graph import reached

NODE_COLUMNS = ["source_bucket", "source_object", "target_bucket", "target_object"]


def current_edges(edges: DataFrame) -> DataFrame:
    """One edge per (source, target) pair, copied from its latest logging.

    Null node parts match each other for this grouping.  A tie on
    ``logged_at`` goes to the larger edge id.
    """
    latest = F.max(F.struct("logged_at", "edge_id", "transformation")).alias("e")
    return (edges.groupBy(*NODE_COLUMNS)
            .agg(latest, F.count(F.lit(1)).alias("times_logged"))
            .select(*NODE_COLUMNS, F.col("e.edge_id").alias("edge_id"),
                    F.col("e.logged_at").alias("logged_at"),
                    F.col("e.transformation").alias("transformation"), "times_logged"))


def _walk(graph: DataFrame, bucket: str, obj: str, upstream: bool, max_depth: int | None) -> DataFrame:
    source, target = F.struct(F.col("source_bucket").alias("bucket"), F.col("source_object").alias("object")), \
        F.struct(F.col("target_bucket").alias("bucket"), F.col("target_object").alias("object"))
    near, far = (target, source) if upstream else (source, target)
    graph = graph.where("source_bucket IS NOT NULL AND source_object IS NOT NULL").select(
        *NODE_COLUMNS, "transformation", near.alias("near"), far.alias("far"))
    start = graph.sparkSession.createDataFrame([((bucket, obj), 0)], "node struct<bucket: string, object: string>, mark int")
    beyond = reached(graph, start, None if max_depth is None else max_depth - 1)
    # An edge lies one step beyond the node where the walk first meets it.
    nodes = start.select("node", F.lit(0).alias("distance")).unionByName(beyond.where((F.col("node.bucket") != bucket) | (F.col("node.object") != obj)).drop("mark"))
    out = graph.join(nodes.withColumnRenamed("node", "near"), "near").select(*NODE_COLUMNS, "transformation", (F.col("distance") + 1).alias("depth"))
    return out.orderBy(F.desc("depth"), *[F.asc_nulls_last(c) for c in NODE_COLUMNS])


def lineage_trace(current: DataFrame, target_bucket: str, target_object: str,
                  max_depth: int | None = None) -> DataFrame:
    """Every edge upstream of a dataset with its distance, origins first."""
    return _walk(current, target_bucket, target_object, True, max_depth)


def lineage_impact(current: DataFrame, source_bucket: str, source_object: str,
                   max_depth: int | None = None) -> DataFrame:
    """Every edge downstream of a dataset with its distance."""
    out = _walk(current, source_bucket, source_object, False, max_depth)
    return out.orderBy("depth", *[F.asc_nulls_last(c) for c in NODE_COLUMNS])


LINEAGE_CURRENT_EDGES_SQL = """
SELECT source_bucket, source_object, target_bucket, target_object,
       max_by(edge_id, (logged_at, edge_id)) AS edge_id, max(logged_at) AS logged_at,
       max_by(transformation, (logged_at, edge_id)) AS transformation,
       count(*) AS times_logged
FROM lineage_edges GROUP BY ALL
"""

LINEAGE_TRACE_SQL = f"""
WITH RECURSIVE g AS (
  SELECT source_bucket, source_object, target_bucket, target_object, transformation
  FROM ({LINEAGE_CURRENT_EDGES_SQL}) WHERE source_bucket IS NOT NULL AND source_object IS NOT NULL
), walk AS (
  SELECT *, 1 AS depth FROM g
  WHERE target_bucket = 'access-zone' AND target_object = 'analytics/customer_summary_000_00000.parquet'
  UNION
  SELECT g.*, w.depth + 1 FROM g JOIN walk w
    ON g.target_bucket = w.source_bucket AND g.target_object = w.source_object
  WHERE w.depth < (SELECT count(*) FROM g)
)
SELECT source_bucket, source_object, target_bucket, target_object, transformation,
       CAST(min(depth) AS INTEGER) AS depth
FROM walk GROUP BY ALL
ORDER BY depth DESC, source_bucket, source_object, target_bucket, target_object
"""

LINEAGE_IMPACT_SQL = f"""
WITH RECURSIVE g AS (
  SELECT source_bucket, source_object, target_bucket, target_object, transformation
  FROM ({LINEAGE_CURRENT_EDGES_SQL}) WHERE source_bucket IS NOT NULL AND source_object IS NOT NULL
), walk AS (
  SELECT *, 1 AS depth FROM g
  WHERE source_bucket = 'raw-ingestion-zone' AND source_object = 'sales/transactions_000_00000.csv'
  UNION
  SELECT g.*, w.depth + 1 FROM g JOIN walk w
    ON g.source_bucket = w.target_bucket AND g.source_object = w.target_object
  WHERE w.depth < (SELECT count(*) FROM g)
)
SELECT source_bucket, source_object, target_bucket, target_object, transformation,
       CAST(min(depth) AS INTEGER) AS depth
FROM walk GROUP BY ALL
ORDER BY depth, source_bucket, source_object, target_bucket, target_object
"""

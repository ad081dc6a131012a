"""Dataset catalog over the metadata log, and retention reporting."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions import is_json_object, ntz_literal
from tidewater.operators.graph import longest_paths, reached, strong_components
from tidewater.sources.tables import stored

UNKNOWN = "unknown"
RETENTION_AS_OF = datetime(2027, 1, 1)


def _tag(tags_json: F.Column, key: str) -> F.Column:
    """A text key of a JSON object; NULL when the text is not one complete object."""
    parsed = F.from_json(tags_json, "map<string,string>")
    return F.when(is_json_object(tags_json), F.try_element_at(parsed, F.lit(key)))


def metadata_catalog(records: DataFrame) -> DataFrame:
    """Current metadata record per dataset with description and classification.

    The current record is the latest ``uploaded_at`` (a tie goes to the larger
    record id); picking it is a combinable ``max_by``, so a dataset written
    very often still aggregates in partial, map-side steps.
    """
    latest = F.struct("uploaded_at", "record_id")
    current = F.max_by(F.struct("record_id", "uploaded_at", "format", "row_count", "column_names",
                                "tags_json"), latest)
    grouped = (records.groupBy("source_bucket", "object_name")
               .agg(current.alias("r"), F.count(F.lit(1)).alias("record_count")))
    tags = F.col("r.tags_json")
    classification = F.lower(F.trim(_tag(tags, "data_classification")))
    return grouped.select(
        "source_bucket", "object_name", F.col("r.record_id").alias("record_id"),
        F.col("r.uploaded_at").alias("uploaded_at"),
        F.coalesce(F.lower(F.col("r.format")), F.lit(UNKNOWN)).alias("format"),
        F.col("r.row_count").alias("row_count"), F.col("r.column_names").alias("column_names"),
        F.coalesce(_tag(tags, "description"), F.lit(UNKNOWN)).alias("description"),
        F.coalesce(classification, F.lit(UNKNOWN)).alias("data_classification"),
        "record_count")


#: Data classifications from lax to strict; any other label ranks below them.
CLASSIFICATIONS = ("public", "internal", "confidential", "restricted")


def classification_gaps(catalog: DataFrame, edges: DataFrame) -> DataFrame:
    """Catalogued datasets labelled less strictly than something they derive from, however far upstream.

    Returns the strictest label upstream and the fewest edges back to a dataset
    that carries it.  Datasets without a catalogue row pass on what lies
    upstream of them; edges without a complete source are left out.
    """
    names = F.array(*map(F.lit, CLASSIFICATIONS))
    ranked = catalog.select("source_bucket", "object_name", "data_classification", F.array_position(names, F.col("data_classification")).alias("rank"))
    node = lambda bucket, name: F.struct(F.col(bucket).alias("bucket"), F.col(name).alias("object"))
    labelled = ranked.where("rank > 0").select(node("source_bucket", "object_name").alias("node"), F.col("rank").alias("mark"))
    known = edges.where("source_bucket IS NOT NULL AND source_object IS NOT NULL")
    upstream = reached(known.select(node("source_bucket", "source_object").alias("near"), node("target_bucket", "target_object").alias("far")), labelled)
    strictest = upstream.groupBy("node").agg(F.max(F.struct("mark", (-F.col("distance")).alias("nearness"))).alias("s")).select(
        F.col("node.bucket").alias("source_bucket"), F.col("node.object").alias("object_name"), F.col("s.mark").alias("mark"), (-F.col("s.nearness")).alias("distance"))
    return ranked.join(strictest, ["source_bucket", "object_name"]).where("rank < mark").select(
        "source_bucket", "object_name", "data_classification", F.element_at(names, F.col("mark").cast("int")).alias("required_classification"), "distance")


def retention_expiry(catalog: DataFrame, zones: DataFrame, as_of: datetime = RETENTION_AS_OF) -> DataFrame:
    """Datasets past their zone's retention period; a report only, nothing is deleted.

    ``zones`` is the policy zone table (a handful of rows), joined by exact
    zone name; permanent zones and unknown zones have no expiry.
    """
    policy = zones.select(F.col("zone").alias("source_bucket"), "retention_days")
    joined = catalog.select("source_bucket", "object_name", "uploaded_at").join(
        F.broadcast(policy), on="source_bucket", how="left")
    expires = F.when(F.col("retention_days").isNotNull(),
                     F.col("uploaded_at") + F.make_dt_interval(F.col("retention_days")))
    return joined.select(
        "source_bucket", "object_name", "uploaded_at",
        F.col("retention_days").cast("int").alias("retention_days"),
        expires.alias("expires_at")).withColumn(
        "expired", F.col("expires_at").isNotNull() & (F.col("expires_at") <= ntz_literal(as_of)))


def retention_delete_order(expiry: DataFrame, edges: DataFrame) -> DataFrame:
    """Expired datasets that nothing live derives from, with the step at which each can go.

    ``expiry`` holds ``retention_expiry`` rows, ``edges`` current lineage edges.
    After any step no remaining dataset derives from a deleted one.  Datasets that
    derive from each other share a step.  Nothing is deleted here.
    """
    node = lambda bucket, name: F.struct(F.col(bucket).alias("bucket"), F.col(name).alias("object"))
    datasets = stored(expiry.select(node("source_bucket", "object_name").alias("node"), "expires_at", "expired"), "dataset-expiry")
    known = edges.where("source_bucket IS NOT NULL AND source_object IS NOT NULL")
    known = stored(known.select(node("source_bucket", "source_object").alias("near"), node("target_bucket", "target_object").alias("far")), "lineage-graph")
    live = datasets.where("NOT expired").select("node", F.lit(0).alias("mark"))
    needed = stored(reached(known.select(F.col("far").alias("near"), F.col("near").alias("far")), live).select("node").unionByName(live.select("node")).distinct(), "needed-datasets")
    listed = stored(datasets.where("expired").join(needed, "node", "left_anti"), "deletable-datasets")
    for side in ("near", "far"):
        known = known.join(needed.withColumnRenamed("node", side), side, "left_anti")
    known = stored(known, "deletable-graph")
    cycles = strong_components(known)
    group = lambda df, name: df.join(cycles.select(F.col("node").alias(name), "root"), name, "left").withColumn(name, F.coalesce("root", name)).drop("root")
    # A group counts one step if it holds a dataset of the catalogue, whatever else it holds.
    weighted = listed.select("node", F.lit(1).alias("weight")).unionByName(known.select(F.explode(F.array("near", "far")).alias("node"), F.lit(0).alias("weight")))
    steps = longest_paths(group(group(known, "near"), "far").where("near <> far"), group(weighted, "node").groupBy("node").agg(F.max("weight").alias("weight")))
    grouped = listed.join(cycles, "node", "left").withColumn("group", F.coalesce("root", "node"))
    return grouped.join(steps.withColumnRenamed("node", "group"), "group").select(
        F.col("node.bucket").alias("source_bucket"), F.col("node.object").alias("object_name"), "expires_at", F.col("steps").cast("int").alias("delete_step"))


METADATA_CATALOG_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source_bucket, object_name
                               ORDER BY uploaded_at DESC, record_id DESC) AS rn,
         count(*) OVER (PARTITION BY source_bucket, object_name) AS record_count,
         CASE WHEN json_valid(tags_json) AND json_type(tags_json) = 'OBJECT'
              THEN tags_json END AS tags
  FROM metadata_records
)
SELECT source_bucket, object_name, record_id, uploaded_at,
       coalesce(lower(format), 'unknown') AS format, row_count, column_names,
       coalesce(tags ->> 'description', 'unknown') AS description,
       coalesce(lower(trim(tags ->> 'data_classification')), 'unknown') AS data_classification,
       record_count
FROM ranked WHERE rn = 1
"""

RETENTION_EXPIRY_SQL = f"""
WITH c AS ({METADATA_CATALOG_SQL}),
z AS (SELECT * FROM (VALUES ('raw-ingestion-zone', 90), ('process-zone', 180),
                            ('access-zone', 365), ('govern-zone-metadata', NULL),
                            ('govern-zone-security', 1825)) AS t(zone, retention_days))
SELECT c.source_bucket, c.object_name, c.uploaded_at, CAST(z.retention_days AS INTEGER) AS retention_days,
       c.uploaded_at + z.retention_days * INTERVAL 1 DAY AS expires_at,
       coalesce(c.uploaded_at + z.retention_days * INTERVAL 1 DAY <= TIMESTAMP '2027-01-01 00:00:00', false)
         AS expired
FROM c LEFT JOIN z ON c.source_bucket = z.zone
"""

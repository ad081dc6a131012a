"""The lake: zone folders, dataset writers and readers, and the governance logs.

A dataset is a folder ``<root>/<zone>/<object_name>`` of part files,
replaced whole on each write.  Every write appends one metadata record
(rows, columns, types, format, location, user tags) to the metadata log;
the row count is taken with ``DataFrame.observe`` during the write, so it
costs no second pass over the data.  Governance logs are append-only
Parquet tables under the govern zone.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.schemas import CHECK_RESULT
from tidewater.session import join_path

RAW_ZONE = "raw-ingestion-zone"
PROCESS_ZONE = "process-zone"
ACCESS_ZONE = "access-zone"
METADATA_ZONE = "govern-zone-metadata"
SECURITY_ZONE = "govern-zone-security"
ZONES = [RAW_ZONE, PROCESS_ZONE, ACCESS_ZONE, METADATA_ZONE, SECURITY_ZONE]

# CSV dialect of the raw zone: RFC 4180 quoting (doubled quotes), text kept exactly
# (no trimming), empty unquoted fields are NULL and microsecond timestamps.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}
# On read, an unquoted empty field is NULL and a quoted empty field ("") is the empty string:
# the parser reports unquoted empties as the null token, set here to a control character
# that never appears in business text.
CSV_READ_OPTIONS = {**CSV_WRITE_OPTIONS, "multiLine": "true", "mode": "FAILFAST",
                    "nullValue": "\u0000", "emptyValue": ""}

# About 100 to 200 MB of text a file.
CSV_RECORDS_PER_FILE = 1_500_000

METADATA_LOG_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("source_bucket", T.StringType()),
    T.StructField("object_name", T.StringType()),
    T.StructField("uploaded_at", T.TimestampType()),
    T.StructField("format", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("columns", T.ArrayType(T.StringType())),
    T.StructField("column_types", T.MapType(T.StringType(), T.StringType())),
    T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
])

QUALITY_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("run_at", T.TimestampType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("checks", T.ArrayType(CHECK_RESULT)),
])

LINEAGE_LOG_SCHEMA = T.StructType([
    T.StructField("edge_id", T.LongType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("source_bucket", T.StringType()),
    T.StructField("source_object", T.StringType()),
    T.StructField("target_bucket", T.StringType()),
    T.StructField("target_object", T.StringType()),
    T.StructField("transformation", T.StringType()),
])


def new_id() -> int:
    """A random positive 63-bit identifier for log records."""
    return uuid.uuid4().int >> 65


@dataclass(frozen=True)
class Lake:
    """A lake rooted at ``root``; zone folders are created on first write."""

    spark: SparkSession
    root: str

    def path(self, zone: str, object_name: str = "") -> str:
        return join_path(self.root, zone, object_name) if object_name else join_path(self.root, zone)

    @property
    def metadata_log(self) -> str:
        return self.path(METADATA_ZONE, "metadata_log")

    @property
    def lineage_log(self) -> str:
        return self.path(METADATA_ZONE, "lineage_log")

    @property
    def quality_log(self) -> str:
        return self.path(METADATA_ZONE, "quality_log")

    # -- datasets -----------------------------------------------------------------

    def write(self, df: DataFrame, zone: str, object_name: str, fmt: str,
              tags: Mapping[str, str] | None = None, partition_by: Sequence[str] = ()) -> dict:
        """Replace a dataset, then append its metadata record; returns the record.

        Formats are ``csv`` and ``parquet`` (case-insensitive); any other raises.
        With ``partition_by`` the files lie in a folder per value of those
        columns, so a reader that filters on them skips the rest.
        """
        fmt = fmt.lower()
        if fmt not in ("csv", "parquet"):
            raise ValueError(f"unsupported format: {fmt}")
        observation = Observation(f"rows_{uuid.uuid4().hex}")
        observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
        writer = observed.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        target = self.path(zone, object_name)
        if fmt == "csv":
            # CSV is read back with multiLine, one task per file: bound the file size, and compress, as nothing splits a file.
            writer.options(**CSV_WRITE_OPTIONS).option("compression", "gzip").option("maxRecordsPerFile", CSV_RECORDS_PER_FILE).csv(target)
        else:
            writer.option("compression", "zstd").parquet(target)
        self._refresh_table(zone, object_name)
        rows = int(observation.get["rows"])
        record = _dataset_record(zone, object_name, fmt, rows, df, tags)
        self._append_metadata(record)
        return record

    def replace_partitions(self, rows: DataFrame, zone: str, object_name: str, by: str, run: str,
                           tags: Mapping[str, str] | None = None) -> None:
        """Replace the Parquet partitions that ``rows`` belong to; the files of all others stay as they are.

        ``rows`` may be made from the dataset itself: they are staged whole
        before anything is replaced.  ``run`` names the load.  A load that
        stopped while it replaced partitions finishes from its staged rows when
        it is called again, and one that had finished changes nothing.
        """
        staging = self.path(METADATA_ZONE, f"staging/{object_name}/{run}")
        staged, state = join_path(staging, "rows"), join_path(staging, "state")
        states = read_or_empty(self.spark, state, T.StructType([T.StructField("state", T.StringType())]))
        reached = {row.state for row in states.distinct().collect()}
        if "replaced" in reached:
            return

        def note(what: str) -> None:
            self.spark.createDataFrame([(what,)], "state string").write.mode("append").parquet(state)

        if "staged" not in reached:
            rows.write.mode("overwrite").parquet(staged)
            note("staged")
        target = self.path(zone, object_name)
        held = self.spark.read.schema(rows.schema).parquet(staged)
        # Rows of a partition come together in as few files as their size allows.
        held.hint("rebalance", by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(target)
        self._refresh_table(zone, object_name)
        self._append_metadata(_dataset_record(zone, object_name, "parquet", self.read(zone, object_name, "parquet", rows.schema).count(), rows, tags))
        note("replaced")
        self.spark.createDataFrame([], rows.schema).write.mode("overwrite").parquet(staged)

    def _refresh_table(self, zone: str, object_name: str) -> None:
        """Let the catalog table over a dataset, and views of it, see the files that were just written."""
        table = f"`{zone.replace('-', '_')}`.`{object_name.rsplit('.', 1)[0].replace('/', '_')}`"
        if self.spark.catalog.tableExists(table):
            self.spark.catalog.refreshTable(table)

    def read(self, zone: str, object_name: str, fmt: str, schema: T.StructType | None = None) -> DataFrame:
        """Read a dataset; CSV needs a declared schema (no inference)."""
        fmt = fmt.lower()
        target = self.path(zone, object_name)
        if fmt == "csv":
            if schema is None:
                raise ValueError("CSV datasets are read with a declared schema")
            return self.spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(target)
        if fmt == "parquet":
            reader = self.spark.read
            if schema is not None:
                reader = reader.schema(schema)
            return reader.parquet(target)
        raise ValueError(f"unsupported format: {fmt}")

    # -- governance logs ----------------------------------------------------------

    def _append_metadata(self, record: dict) -> None:
        row = self.spark.createDataFrame([record], METADATA_LOG_SCHEMA).withColumn(
            "uploaded_at", F.current_timestamp())
        row.write.mode("append").parquet(self.metadata_log)

    def metadata_records(self) -> DataFrame:
        return read_or_empty(self.spark, self.metadata_log, METADATA_LOG_SCHEMA)

    def log_lineage(self, edges: Sequence[tuple[str, str, str, str, str]]) -> None:
        """Append (source zone, source object, target zone, target object, description) edges."""
        rows = [{"edge_id": new_id(), "source_bucket": sb, "source_object": so,
                 "target_bucket": tb, "target_object": to, "transformation": what}
                for sb, so, tb, to, what in edges]
        (self.spark.createDataFrame(rows, LINEAGE_LOG_SCHEMA)
         .withColumn("logged_at", F.current_timestamp())
         .write.mode("append").parquet(self.lineage_log))

    def lineage_records(self) -> DataFrame:
        return read_or_empty(self.spark, self.lineage_log, LINEAGE_LOG_SCHEMA)

    def append_quality_runs(self, runs: DataFrame) -> DataFrame:
        """Append run records with fresh run ids; returns the stored rows of this append."""
        base = new_id() >> 8
        ids = F.lit(base) + F.monotonically_increasing_id()
        batch = f"batch_{uuid.uuid4().hex}"
        stored = runs.select(ids.alias("run_id"), "*")
        stored.write.mode("append").parquet(join_path(self.quality_log, f"part={batch}"))
        return self.spark.read.parquet(join_path(self.quality_log, f"part={batch}"))

    def quality_records(self) -> DataFrame:
        return read_or_empty(self.spark, self.quality_log, QUALITY_LOG_SCHEMA).drop("part")

    def list_objects(self, zone: str) -> DataFrame:
        """File listing of a zone: path and size of every data file (no contents read)."""
        return (self.spark.read.format("binaryFile")
                .option("recursiveFileLookup", "true")
                .load(self.path(zone))
                .select("path", "length"))


def _dataset_record(zone: str, object_name: str, fmt: str, rows: int, df: DataFrame, tags: Mapping[str, str] | None) -> dict:
    return {
        "record_id": new_id(),
        "source_bucket": zone,
        "object_name": object_name,
        "format": fmt,
        "rows": rows,
        "columns": list(df.columns),
        "column_types": {f.name: f.dataType.simpleString() for f in df.schema.fields},
        "tags": {str(k): _tag_text(v) for k, v in dict(tags or {}).items()},
    }


def _tag_text(value) -> str:
    if isinstance(value, (list, tuple, dict)):
        return json.dumps(value)
    return str(value)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def catalog_records(lake: Lake) -> DataFrame:
    """The lake's metadata log in the shape of the metadata record table (tags as JSON text)."""
    log = lake.metadata_records()
    return log.select(
        "record_id", "source_bucket", "object_name", F.col("uploaded_at").cast("timestamp_ntz").alias("uploaded_at"),
        "format", F.col("rows").alias("row_count"), F.col("columns").alias("column_names"),
        F.to_json("tags").alias("tags_json"))

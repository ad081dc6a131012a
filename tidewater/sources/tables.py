"""Loading source tables (one Parquet dataset each), and storing intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.schemas import SOURCE_SCHEMAS
from tidewater.session import join_path, new_work_dir


def read_source(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema, when there is one.

    The declared schema is applied as a projection, so column pruning and
    filter pushdown still reach the Parquet scan.
    """
    df = spark.read.parquet(join_path(tables_dir, f"{name}.parquet"))
    schema = SOURCE_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the session's shared folder and read it back, which cuts its lineage."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

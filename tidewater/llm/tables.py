"""Stored intermediate tables, size-checked broadcasts and labelled samples."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import new_work_dir

#: A narrow table of at most this many rows may be broadcast.
BROADCAST_ROWS = 1_000_000
#: Texts that a Python worker gets at once.
BATCH_ROWS = 1000
BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Longer texts are never part of a training sample, so that a sample fits the driver.
SAMPLE_TEXT_BYTES = 1 << 16


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the session's shared folder and read it back, which cuts its lineage."""
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Mark a stored narrow table for broadcast if it has few enough rows; else joins shuffle it."""
    return F.broadcast(df) if (df.count() if rows is None else rows) <= BROADCAST_ROWS else df


def small_batches(docs: DataFrame) -> DataFrame:
    """The same table; from now on its session hands Python workers at most BATCH_ROWS rows at once.

    Spark's default of 10,000 texts at once fills a worker's memory many times
    over, as every step on the way makes copies.
    """
    conf = docs.sparkSession.conf
    if not 0 < int(conf.get(BATCH_CONF)) <= BATCH_ROWS:
        conf.set(BATCH_CONF, str(BATCH_ROWS))
    return docs


def columns(df: DataFrame) -> list[Column]:
    """All columns of a table, whatever characters their names hold."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, folds: int, held_out: int) -> pa.Table:
    """Texts and labels to train on: at most ``rows`` documents, half of each class where there are enough.

    Documents whose CRC-32 of the id, modulo ``folds``, is ``held_out`` are
    never taken.  The choice depends on the ids alone.  Null labels, null
    texts and texts over SAMPLE_TEXT_BYTES are passed over.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(
        F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & (fold(F.col("doc_id"), folds) != held_out))
    order = [F.xxhash64("doc_id"), "doc_id"]
    chosen = known.where("label = 1").orderBy(*order).limit(rows // 2).unionAll(known.where("label = 0").orderBy(*order).limit(rows // 2))
    texts = docs.select("doc_id", "text").where(F.octet_length("text") <= SAMPLE_TEXT_BYTES)
    return texts.join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").select("text", "label").toArrow()


def fold(doc_id, folds: int):
    """The fold of a document: CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")

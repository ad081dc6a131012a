"""Streaming jobs over landed Parquet files (one folder of files per source table)."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import exact_amount, floored_days
from tidewater.operators import access, process
from tidewater.schemas import LANDING_FILES, POS_TRANSACTIONS
from tidewater.session import join_path
from tidewater.sources import landing
from tidewater.sources.lake import ACCESS_ZONE, Lake, read_or_empty

#: Rows that a stream keeps to total a month anew, and the totals; both are stored by month.
SOLD_SCHEMA = "category string, transaction_id bigint, amount double, batch bigint, month_year string"
MONTH_TOTALS_SCHEMA = ("product_category string, total_sales double, average_sale double, transaction_count bigint, "
                       "unique_transaction_count bigint, month_year string")
#: Totals of every customer that a stream keeps, and the parts they are stored in.
CUSTOMER_TOTALS, CUSTOMER_PARTS = "streams/customer_totals.parquet", 256
#: Partitions for landed files without a date folder.
LANDING_BUCKETS = 64
#: Date folders that one task writes, and bytes of content from which a folder gets a further file.
FOLDERS_PER_TASK, LANDED_FILE_BYTES = 16, 128 * 1024 * 1024
LANDING_TABLE_SCHEMA = "zone string, object_name string, modified_at timestamp_ntz, content binary, part string"


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _stream(spark: SparkSession, source_dir: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(source_dir)


def incremental_transaction_ingest(spark: SparkSession, source_dir: str, sink_dir: str,
                                   checkpoint_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Clean newly landed transaction files once each and append them to a Parquet table.

    The file sink commits each micro-batch atomically together with the
    checkpoint, so a restart resumes after the last committed batch and no
    row is written twice.  Returns the stored table (committed files only).
    """
    cleaned = process.standardize_transactions(_stream(spark, source_dir, POS_TRANSACTIONS,
                                                       max_files_per_trigger))
    _run(cleaned.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint_dir).option("path", sink_dir))
    return spark.read.parquet(sink_dir)


def retotal_months(batch: DataFrame, batch_id: int, sold_dir: str, sink_dir: str) -> None:
    """Store newly sold rows by month and replace the totals of the months that got any.

    A batch has a folder of its own, so one that is run again after a stop
    takes the place of what it stored before, and no row counts twice.
    """
    spark = batch.sparkSession
    batch.write.mode("overwrite").partitionBy("month_year").parquet(join_path(sold_dir, f"batch={batch_id}"))
    sold = spark.read.schema(SOLD_SCHEMA).parquet(sold_dir)
    months = [row.month_year for row in sold.where(F.col("batch") == batch_id).select("month_year").distinct().collect()]
    totals = access.category_month_totals(sold.where(F.col("month_year").isin(months)))
    totals.repartition("month_year").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month_year").parquet(sink_dir)


def streaming_sales_by_category(spark: SparkSession, source_dir: str, products: DataFrame,
                                sink_dir: str, checkpoint_dir: str,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep monthly sales per category current as transactions arrive, late rows included.

    Sold rows are kept by month in the checkpoint folder, which belongs to this
    stream alone, and a batch totals anew the months that it has rows of.  So a
    row counts in its month however late it arrives, distinct transactions are
    counted exactly, and neither memory nor the work of a batch grows with the
    months that it leaves alone.  Returns the stored totals.
    """
    # Create the (empty) table once, so it can be read when nothing was sold yet.
    spark.createDataFrame([], MONTH_TOTALS_SCHEMA).write.mode("ignore").partitionBy("month_year").parquet(sink_dir)
    sales = process.transaction_product_view(
        process.standardize_transactions(_stream(spark, source_dir, POS_TRANSACTIONS, max_files_per_trigger)),
        process.standardize_products(products))
    sold = access.in_category_month(sales).select("category", "transaction_id", "amount", "month_year")
    _run(sold.writeStream.foreachBatch(lambda batch, batch_id: retotal_months(batch, batch_id, join_path(checkpoint_dir, "sold-by-month"), sink_dir))
         .option("checkpointLocation", checkpoint_dir))
    return spark.read.schema(MONTH_TOTALS_SCHEMA).parquet(sink_dir).select(
        "product_category", "month_year", "total_sales", "average_sale", "transaction_count", "unique_transaction_count")


def merge_customers(batch: DataFrame, lake: Lake, run: str) -> None:
    """Put customers' new totals in the place of their old ones; only the parts that hold them are written."""
    changed = batch.withColumn("part", F.pmod(F.xxhash64("customer_id"), F.lit(CUSTOMER_PARTS)).cast("string"))
    parts = [row.part for row in changed.select("part").distinct().collect()]
    held = _customer_table(lake).where(F.col("part").isin(parts))
    columns = [name for name in changed.columns if name not in ("customer_id", "part")]
    both = held.select("customer_id", "part", *columns, F.lit(0).alias("turn")).unionByName(changed.withColumn("turn", F.lit(1)))
    latest = both.groupBy("customer_id", "part").agg(F.max_by(F.struct(*columns), "turn").alias("t"))
    lake.replace_partitions(latest.select("customer_id", "t.*", "part"), ACCESS_ZONE, CUSTOMER_TOTALS, "part", run)


def _customer_table(lake: Lake) -> DataFrame:
    return read_or_empty(lake.spark, lake.path(ACCESS_ZONE, CUSTOMER_TOTALS), T.StructType.fromDDL(
        "customer_id string, transaction_count bigint, spend decimal(38,10), last_purchase_date timestamp_ntz, part string"))


def current_customer_scores(lake: Lake) -> DataFrame:
    """Recency, frequency and monetary scores of every customer, as of the latest sale of all.

    Days are counted when the scores are read, so a customer who stops buying
    falls to a lower recency as others buy, and no stored row has to change for it.
    """
    table = _customer_table(lake)
    clock = table.agg(F.max("last_purchase_date")).first()[0]
    days = floored_days("last_purchase_date", clock) if clock else F.lit(None).cast("bigint")
    spend = table.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "transaction_count", F.coalesce(F.col("spend").cast("double"), F.lit(0.0)).alias("total_spend"), "last_purchase_date", days.alias("days_since_last_purchase"))
    return access.with_rfm_scores(spend).drop("days_since_last_purchase")


def streaming_customer_summary(spark: SparkSession, source_dir: str, lake: Lake, checkpoint_dir: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep each customer's totals and scores current as transactions arrive, late ones included.

    The stream's state holds the totals of every customer; a batch hands on
    those that changed, which replace the stored ones.  A batch that is run
    again after a stop writes the same rows.  Sales without a customer are
    kept as one row, as they move the clock too.  Returns the current scores.
    """
    sales = process.standardize_transactions(_stream(spark, source_dir, POS_TRANSACTIONS, max_files_per_trigger))
    totals = sales.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transaction_count"), F.sum(exact_amount("amount")).alias("spend"), F.max("transaction_date").alias("last_purchase_date"))
    stream = hashlib.sha256(checkpoint_dir.encode()).hexdigest()[:12]
    _run(totals.writeStream.outputMode("update").foreachBatch(lambda batch, batch_id: merge_customers(batch, lake, f"{stream}-{batch_id}"))
         .option("checkpointLocation", checkpoint_dir))
    return current_customer_scores(lake)


def landing_part(object_name: Column) -> Column:
    """Partition of a landed file: the date folder in its name, else one of LANDING_BUCKETS by hash.

    Files land date by date, so a batch touches few partitions.
    """
    day = F.regexp_extract(object_name, r"(?:^|/)(\d{4}/\d{2}/\d{2})/", 1)
    other = F.concat(F.lit("other-"), F.pmod(F.xxhash64(object_name), F.lit(LANDING_BUCKETS)).cast("string"))
    return F.when(day != "", F.translate(day, "/", "-")).otherwise(other)


def merge_landed_files(batch: DataFrame, batch_id: int, table_dir: str, staging_dir: str) -> None:
    """Merge newly landed files into the stored table, one current version per (zone, object_name).

    The touched partitions are merged with the batch (the latest version wins,
    a tie goes to the larger content) and staged whole; a marker then names the
    batch, and only after that are the partitions replaced.  If the job stops
    while it replaces them, the same batch runs again, finds the marker and
    finishes from the staged files, so no file is lost.
    """
    spark = batch.sparkSession
    rows_dir, marker_dir = join_path(staging_dir, "rows"), join_path(staging_dir, "marker")
    marker = read_or_empty(spark, marker_dir, T.StructType([T.StructField("batch_id", T.LongType())]))
    if marker.where(F.col("batch_id") == batch_id).isEmpty():
        zone, obj = landing.split_lake_path(F.col("path"))
        incoming = batch.select(landing_part(obj).alias("part"), zone.alias("zone"), obj.alias("object_name"), "modified_at", "content")
        touched = [r["part"] for r in incoming.select("part").distinct().collect()]
        existing = _landing_table(spark, table_dir).where(F.col("part").isin(touched)).select(incoming.columns)
        latest = F.max(F.struct("modified_at", "content")).alias("v")
        merged = existing.unionByName(incoming).groupBy("part", "zone", "object_name").agg(latest).select("part", "zone", "object_name", "v.*")
        merged.write.mode("overwrite").parquet(rows_dir)
        spark.range(batch_id, batch_id + 1).toDF("batch_id").write.mode("overwrite").parquet(marker_dir)
    staged = spark.read.schema(LANDING_TABLE_SCHEMA).parquet(rows_dir)
    by_folder(staged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(table_dir)


def by_folder(rows: DataFrame) -> DataFrame:
    """Bring the rows of a date folder together, so that it gets one file, or one per LANDED_FILE_BYTES of content.

    Creating a file costs more than filling a small one, so the folders are
    dealt out to several tasks however little they hold.
    """
    found = rows.agg(F.count_distinct("part").alias("folders"), F.coalesce(F.sum(F.length("content")), F.lit(0)).alias("size")).first()
    files = 1 + found["size"] // (max(found["folders"], 1) * LANDED_FILE_BYTES)
    tasks = 1 + max(found["folders"] // FOLDERS_PER_TASK, found["size"] // LANDED_FILE_BYTES)
    return rows.repartition(tasks, "part", F.pmod(F.xxhash64("object_name"), F.lit(files)))


def _landing_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(LANDING_TABLE_SCHEMA).parquet(table_dir)


def streaming_raw_file_landing(spark: SparkSession, source_dir: str, table_dir: str,
                               checkpoint_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Store newly landed files, keeping one current version per (zone, object_name).

    See ``merge_landed_files`` and ``landing_part``.  Batches are staged in the
    checkpoint folder, which belongs to this stream alone.  Returns the stored rows.
    """
    # Create the (empty) table once, so every batch and the final read can use it as is.
    spark.createDataFrame([], LANDING_TABLE_SCHEMA).write.mode("ignore").partitionBy("part").parquet(table_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_landed_files(batch, batch_id, table_dir, join_path(checkpoint_dir, "staged-files"))

    _run(_stream(spark, source_dir, LANDING_FILES, max_files_per_trigger).writeStream
         .foreachBatch(merge).option("checkpointLocation", checkpoint_dir))
    return _landing_table(spark, table_dir).select("zone", "object_name", "modified_at", "content")

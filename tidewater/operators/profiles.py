"""Quality of the transactions delivered in any period, from stored daily summaries.

A summary holds exact counts and two sketches that merge: one of the transaction
ids (theta), so that an id delivered on several days counts once, and one of the
amounts (KLL) for quantiles.  Their errors don't grow with the number of days:
about 1 % for distinct ids and half a percent of the rows for quantiles.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.sources.lake import METADATA_ZONE, Lake, read_or_empty

DAILY_SUMMARIES = "profiles/transactions_by_day.parquet"
#: Sizes of the sketches: 2 ** 14 ids (128 KB at most), and the k of the quantile sketch.
ID_BITS, AMOUNT_K = 14, 800
SCHEMA = "row_count bigint, null_amounts bigint, ids binary, amounts binary, day string"


def daily_summaries(transactions: DataFrame) -> DataFrame:
    """One summary for each day on which transactions landed."""
    return transactions.groupBy(F.to_date("loaded_at").cast("string").alias("day")).agg(
        F.count("*").alias("row_count"), F.count_if(F.col("amount").isNull()).alias("null_amounts"),
        F.theta_sketch_agg("transaction_id", ID_BITS).alias("ids"), F.kll_sketch_agg_double("amount", AMOUNT_K).alias("amounts")).select("row_count", "null_amounts", "ids", "amounts", "day")


def store_summaries(lake: Lake, transactions: DataFrame, run: str) -> None:
    """Add or replace the summaries of the days that these transactions landed on; they must be all rows of those days."""
    lake.replace_partitions(daily_summaries(transactions), METADATA_ZONE, DAILY_SUMMARIES, "day", run, {"description": "daily summaries of landed transactions"})


def stored_summaries(lake: Lake) -> DataFrame:
    return read_or_empty(lake.spark, lake.path(METADATA_ZONE, DAILY_SUMMARIES), SCHEMA).withColumn("day", F.to_date("day"))


def months_and_years(summaries: DataFrame) -> DataFrame:
    """Every calendar month and year with a summary, as ``period_start`` and ``period_end`` (the day after)."""
    starts = [F.trunc("day", unit).cast("date") for unit in ("month", "year")]
    periods = F.array(*[F.struct(start.alias("period_start"), F.add_months(start, months).alias("period_end")) for start, months in zip(starts, (1, 12))])
    return summaries.select(F.inline(periods)).distinct()


def period_quality(summaries: DataFrame, periods: Sequence[tuple[date, date]] | None = None) -> DataFrame:
    """Counts, distinct ids and typical amounts of periods; by default of all months and years with rows.

    A period without rows has counts of 0 and no amounts.
    """
    wanted = months_and_years(summaries) if periods is None else summaries.sparkSession.createDataFrame(list(periods), "period_start date, period_end date").distinct()
    key = ["period_start", "period_end"]
    days = wanted.where("period_start < period_end").select(*key, F.explode(F.sequence("period_start", F.date_sub("period_end", 1))).alias("day"))
    merged = days.join(summaries, "day").groupBy(*key).agg(
        F.sum("row_count").alias("row_count"), F.sum("null_amounts").alias("null_amounts"),
        F.theta_sketch_estimate(F.theta_union_agg("ids", ID_BITS)).alias("distinct_transactions"), F.kll_merge_agg_double("amounts", AMOUNT_K).alias("amounts"))
    at = lambda point: F.when(F.col("row_count") > F.col("null_amounts"), F.kll_sketch_get_quantile_double("amounts", F.lit(point)))
    count = lambda name: F.coalesce(name, F.lit(0).cast("bigint")).alias(name)
    return wanted.join(merged, key, "left").select(*key, *map(count, ("row_count", "null_amounts", "distinct_transactions")), at(0.5).alias("median_amount"), at(0.95).alias("p95_amount"))

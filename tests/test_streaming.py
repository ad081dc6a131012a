"""Streams that stop and start again, against one batch over the same rows."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tests.conftest import rows_of
from tidewater.operators import access, process
from tidewater.schemas import LANDING_FILES, POS_TRANSACTIONS
from tidewater.session import join_path, new_work_dir
from tidewater.sources.lake import Lake
from tidewater.streaming import jobs as streaming


def halves(spark, folder):
    """The till transactions in two deliveries, by the time they landed."""
    tx = spark.read.parquet(f"{folder}/pos_transactions.parquet")
    middle = tx.agg(F.percentile_approx("loaded_at", 0.5)).first()[0]
    return tx.where(F.col("loaded_at") < middle), tx.where(F.col("loaded_at") >= middle)


def test_ingest_resumes_after_a_stop(spark, sf001):
    work = new_work_dir(spark, "stream")
    run = lambda: streaming.incremental_transaction_ingest(spark, join_path(work, "source"), join_path(work, "sink"), join_path(work, "checkpoint"), 2)
    first, second = halves(spark, sf001)
    first.repartition(3).write.parquet(join_path(work, "source"))
    assert run().count() == first.count()
    second.repartition(3).write.mode("append").parquet(join_path(work, "source"))
    got = run()
    assert rows_of(got.collect()) == rows_of(process.standardize_transactions(first.unionByName(second)).select(got.columns).collect())
    assert run().count() == got.count()


def test_sales_of_a_month_are_totalled_anew_only_when_it_gets_rows(spark, tmp_path):
    source, sink = str(tmp_path / "source"), tmp_path / "sink"
    products = spark.createDataFrame([("p", "Pen", "office", 1.0, True)], "product_id string, product_name string, category string, price double, in_stock boolean")

    def land(*sales):
        rows = [(number, "c", datetime(2025, month, 5), "p", amount, "cash", "f.csv", datetime(2025, 6, 1)) for number, month, amount in sales]
        spark.createDataFrame(rows, POS_TRANSACTIONS).coalesce(1).write.mode("append").parquet(source)
        got = streaming.streaming_sales_by_category(spark, source, products, str(sink), str(tmp_path / "checkpoint"), 1)
        return sorted((r.month_year, r.total_sales, r.transaction_count, r.unique_transaction_count) for r in got.collect())

    assert land((1, 1, 2.0), (2, 2, 3.0)) == [("2025-01", 2.0, 1, 1), ("2025-02", 3.0, 1, 1)]
    february = set((sink / "month_year=2025-02").iterdir())
    assert land((1, 1, 2.0), (3, 1, 4.5)) == [("2025-01", 8.5, 3, 2), ("2025-02", 3.0, 1, 1)]
    assert february and set((sink / "month_year=2025-02").iterdir()) == february


def test_a_batch_of_sales_that_runs_again_counts_once(spark):
    work = new_work_dir(spark, "stream")
    batch = spark.createDataFrame([("Office", 1, 2.0, "2025-01"), ("Office", 1, 2.0, "2025-01")], "category string, transaction_id long, amount double, month_year string")
    for number in (0, 1, 1):
        streaming.retotal_months(batch, number, join_path(work, "sold"), join_path(work, "sink"))
    (total,) = spark.read.parquet(join_path(work, "sink")).collect()
    assert (total.total_sales, total.transaction_count, total.unique_transaction_count) == (8.0, 4, 1)


def test_customer_scores_equal_a_batch_after_a_stop(spark, sf001):
    work = new_work_dir(spark, "stream")
    lake = Lake(spark, join_path(work, "lake"))
    run = lambda: streaming.streaming_customer_summary(spark, join_path(work, "source"), lake, join_path(work, "checkpoint"), 2)
    first, second = halves(spark, sf001)
    first.repartition(3).write.parquet(join_path(work, "source"))
    run()
    second.repartition(1).write.mode("append").parquet(join_path(work, "source"))
    got, sales = run(), process.standardize_transactions(first.unionByName(second))
    profiles = process.enrich_customers(spark.read.parquet(f"{sf001}/crm_customers.parquet").limit(0))
    want = access.customer_summary(sales, profiles, as_of=sales.agg(F.max("transaction_date")).first()[0])
    assert rows_of(got.collect()) == rows_of(want.select(got.columns).collect())
    assert rows_of(run().collect()) == rows_of(got.collect())


def test_recency_falls_without_a_purchase(spark):
    work, day = new_work_dir(spark, "stream"), datetime(2025, 3, 1)
    lake = Lake(spark, join_path(work, "lake"))

    def scores(*sales):
        """Made-up sales: (customer, days after the first)."""
        rows = [(1, customer, None if at is None else day + timedelta(days=at), "P1", 10.0, "cash", "f", day) for customer, at in sales]
        spark.createDataFrame(rows, POS_TRANSACTIONS).coalesce(1).write.mode("append").parquet(join_path(work, "source"))
        found = streaming.streaming_customer_summary(spark, join_path(work, "source"), lake, join_path(work, "checkpoint")).collect()
        return {row.customer_id: (row.recency_score, row.transaction_count) for row in found}

    assert scores(("a", 0), ("b", None)) == {"a": ("3-Recent", 1), "b": ("1-Inactive", 1)}
    assert scores(("c", 15)) == {"a": ("2-Moderate", 1), "b": ("1-Inactive", 1), "c": ("3-Recent", 1)}
    assert scores((None, 40), ("c", 1)) == {"a": ("1-Inactive", 1), "b": ("1-Inactive", 1), "c": ("1-Inactive", 2)}


def test_date_folders_get_one_file_each_from_several_tasks(spark):
    work = new_work_dir(spark, "stream")
    # Made-up files: three a day on 40 days, the third landed again on the last day.
    day = lambda i: datetime(2025, 3, 1) + timedelta(days=i)
    path = lambda i, name: f"/lake/raw/sales/{day(i):%Y/%m/%d}/{name}.csv"
    first = [(path(i, name), day(i), bytearray(f"{i}{name}".encode())) for i in range(40) for name in "abc"]
    again = [(path(i, "c"), day(40), bytearray(b"new")) for i in range(40)]
    for rows in (first, again):
        spark.createDataFrame(rows, LANDING_FILES).coalesce(1).write.mode("append").parquet(join_path(work, "source"))
        got = streaming.streaming_raw_file_landing(spark, join_path(work, "source"), join_path(work, "table"), join_path(work, "checkpoint"))
    want = {(row[0], bytes(row[2])) for row in first if not row[0].endswith("c.csv")} | {(row[0], b"new") for row in again}
    assert {(f"/lake/{row.zone}/{row.object_name}", bytes(row.content)) for row in got.collect()} == want and got.count() == 120
    files = [row[0] for row in spark.read.parquet(join_path(work, "table")).select(F.input_file_name()).distinct().collect()]
    assert len(files) == 40 and len({name.rsplit("/", 1)[1][:10] for name in files}) > 1

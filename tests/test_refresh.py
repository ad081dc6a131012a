"""Loads by sale month against one build of the whole table."""

import os
from datetime import datetime

import pytest

from tests.conftest import rows_of
from tidewater.plans import jobs, refresh
from tidewater.session import new_work_dir
from tidewater.sources.lake import Lake


def files_by_month(root, zone, name):
    """Each month's data files with their write times."""
    folder = os.path.join(root.removeprefix("file:"), zone, name)
    return {month: {(file, os.stat(os.path.join(folder, month, file)).st_mtime_ns) for file in os.listdir(os.path.join(folder, month)) if file.endswith(".parquet")}
            for month in os.listdir(folder) if month.startswith("month_year=")}


def test_two_loads_equal_one_build_and_leave_other_months(spark, sf001):
    root, cutoff = new_work_dir(spark, "lake"), datetime(2026, 9, 1)
    lake, products = Lake(spark, root), spark.read.parquet(f"{sf001}/inventory_products.parquet")
    landed = spark.read.parquet(f"{sf001}/pos_transactions.parquet")
    refresh.refresh_months(lake, landed.where(landed.loaded_at < cutoff), products, "first")
    before = [files_by_month(root, "process-zone", refresh.TRANSACTIONS_BY_MONTH), files_by_month(root, "access-zone", refresh.SALES_BY_MONTH)]
    touched = refresh.refresh_months(lake, landed.where(landed.loaded_at >= cutoff), products, "second", since=cutoff)
    after = [files_by_month(root, "process-zone", refresh.TRANSACTIONS_BY_MONTH), files_by_month(root, "access-zone", refresh.SALES_BY_MONTH)]
    names = {f"month_year={month or '__HIVE_DEFAULT_PARTITION__'}" for month in touched}
    assert 0 < len(names) < len(before[0])
    for old, new in zip(before, after):
        assert {month for month in new if new[month] != old.get(month)} == names & set(new)

    whole, sales = jobs.standardize_transactions(spark, sf001), jobs.sales_by_category(spark, sf001)
    check = lambda: (rows_of(refresh.stored_transactions(lake).select(whole.columns).collect()) == rows_of(whole.collect())
                     and rows_of(refresh.stored_sales(lake).select(sales.columns).collect()) == rows_of(sales.collect()))
    assert check()
    refresh.refresh_months(lake, landed.where(landed.loaded_at >= cutoff), products, "second", since=cutoff)
    refresh.refresh_months(lake, landed.where(landed.loaded_at >= cutoff), products, "same rows again", since=cutoff)
    assert check()

    month = refresh.in_months(refresh.stored_transactions(lake), ["2025-03"])
    assert "PartitionFilters: [isnotnull(month_year" in month._jdf.queryExecution().toString() and month.count() > 0
    assert all("month_year=2025-03" in file for file in month.select("_metadata.file_path").distinct().toPandas()["file_path"])


def test_a_load_that_stopped_while_replacing_finishes_later(spark, monkeypatch):
    lake = Lake(spark, new_work_dir(spark, "lake"))
    rows = lambda *given: spark.createDataFrame(given, "value int, part string")
    read = lambda: sorted(map(tuple, lake.read("process-zone", "t", "parquet", rows().schema).collect()))
    lake.replace_partitions(rows((1, "a"), (2, "b")), "process-zone", "t", "part", "one")
    monkeypatch.setattr(Lake, "_append_metadata", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        lake.replace_partitions(rows((3, "b")), "process-zone", "t", "part", "two")
    monkeypatch.undo()
    lake.replace_partitions(rows((9, "b")), "process-zone", "t", "part", "two")  # the staged rows count, not these
    lake.replace_partitions(rows((8, "b")), "process-zone", "t", "part", "two")
    assert read() == [(1, "a"), (3, "b")]


@pytest.mark.parametrize("cutoff", [datetime(2026, 9, 1), datetime(2025, 1, 1)])
def test_another_cutoff_changes_only_what_was_refreshed(spark, sf001, cutoff):
    rows = {r.month_year: r for r in jobs.monthly_lake_refresh(spark, sf001, cutoff).collect()}
    totals = {}
    for tx in jobs.standardize_transactions(spark, sf001).collect():
        month = tx.transaction_date and f"{tx.transaction_date:%Y-%m}"
        count, late = totals.get(month, (0, False))
        totals[month] = count + 1, late or tx.loaded_at >= cutoff
    assert {month: (r.row_count, r.refreshed) for month, r in rows.items()} == totals
    assert None in rows and rows[None].category_count == 0

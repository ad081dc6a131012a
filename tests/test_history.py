"""Outages of checks and quality of periods against plain Python over all rows."""

import os
import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from tidewater.operators import process, profiles, quality
from tidewater.plans import jobs
from tidewater.session import new_work_dir
from tidewater.sources.lake import Lake

REPORT = "run_id long, dataset string, timestamp timestamp_ntz, check_type string, column string, passed boolean"


def plain_outages(report):
    """Walk through the runs of every check in order."""
    runs, out = defaultdict(dict), []
    for r in report:
        if r.passed is not None:
            held = runs[r.dataset, r.check_type, r.column]
            held[r.timestamp, r.run_id] = held.get((r.timestamp, r.run_id), True) and r.passed
    for check, held in runs.items():
        current = None
        for (at, run_id), passed in sorted(held.items()):
            if not passed and current is None:
                current = [*check, run_id, at, at, 1, None]
            elif not passed:
                current[5], current[6] = at, current[6] + 1
            elif current:
                out.append((*current[:7], at))
                current = None
        if current:
            out.append(tuple(current))
    return sorted(out, key=str)


def test_outages_match_a_plain_loop(spark, sf01):
    draw = random.Random(4)
    rows = [(draw.randrange(900), draw.choice("ab"), datetime(2025, 1, 1) + timedelta(days=draw.randrange(150)), "unique", draw.choice(["id", None]), draw.choice([True, False, False, None]))
            for _ in range(900)]
    made_up = spark.createDataFrame(rows, REPORT)
    for report in (made_up, jobs.quality_report(spark, sf01)):
        got = sorted(map(tuple, quality.check_outages(report).collect()), key=str)
        assert got == plain_outages(report.collect()) and got


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_period_quality_is_close_to_the_rows(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        pytest.skip("this copy of the tables is not there")
    rows = process.standardize_transactions(spark.read.parquet(f"{tables}/pos_transactions.parquet")).select("loaded_at", "transaction_id", "amount").collect()
    found = jobs.period_quality(spark, tables).collect()
    assert {(r.period_start.year, r.period_start.month) for r in found} >= {(row.loaded_at.year, row.loaded_at.month) for row in rows}
    for r in found:
        held = [row for row in rows if r.period_start <= row.loaded_at.date() < r.period_end]
        amounts, ids = [row.amount for row in held if row.amount is not None], len({row.transaction_id for row in held})
        assert (r.row_count, r.null_amounts) == (len(held), len(held) - len(amounts)) and r.row_count
        assert abs(r.distinct_transactions - ids) <= 0.05 * ids
        for point, value in ((0.5, r.median_amount), (0.95, r.p95_amount)):
            if amounts:
                assert sum(a < value for a in amounts) <= (point + 0.02) * len(amounts) and sum(a <= value for a in amounts) >= (point - 0.02) * len(amounts)


def test_new_days_leave_other_summaries(spark):
    lake = Lake(spark, new_work_dir(spark, "lake"))
    sales = lambda day, *given: spark.createDataFrame([(datetime(2025, 1, day, 9), i, amount) for i, amount in given], "loaded_at timestamp_ntz, transaction_id long, amount double")
    profiles.store_summaries(lake, sales(1, (1, 5.0), (2, None)).unionByName(sales(2, (1, None))), "first")
    files = lambda: {r.day: r.file for r in profiles.stored_summaries(lake).selectExpr("day", "_metadata.file_path AS file").collect()}
    before = files()
    profiles.store_summaries(lake, sales(2, (1, 7.0), (3, 8.0)), "second")
    after = files()
    assert before[date(2025, 1, 1)] == after[date(2025, 1, 1)] and before[date(2025, 1, 2)] != after[date(2025, 1, 2)]
    periods = [(date(2025, 1, 1), date(2025, 1, 3)), (date(2025, 1, 1), date(2025, 1, 2)), (date(2025, 5, 1), date(2025, 5, 9))]
    got = {r[:2]: tuple(r[2:]) for r in profiles.period_quality(profiles.stored_summaries(lake), periods).collect()}
    assert got == {periods[0]: (4, 1, 3, 7.0, 8.0), periods[1]: (2, 1, 1 + 1, 5.0, 5.0), periods[2]: (0, 0, 0, None, None)}

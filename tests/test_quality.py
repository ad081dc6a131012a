from datetime import datetime

from tidewater.operators import quality


def test_null_and_duplicate_counts(spark):
    df = spark.createDataFrame([(1, 1), (2, 1), (None, 2)], "a int, b int")
    (row,) = quality.check_counts(df, "t", {"no_nulls": ["a", "zzz"], "unique": ["a", "b"]}).collect()
    checks = [(c.check, c.column, c.passed, c.details) for c in row.checks]
    assert row.row_count == 3
    assert checks == [("no_nulls", "a", False, "1 null values found"),
                      ("unique", "a", False, "1 duplicate values found"),
                      ("unique", "b", False, "1 duplicate values found")]


def test_empty_table_passes_and_no_rules_give_empty_array(spark):
    empty = spark.createDataFrame([], "a int")
    (row,) = quality.check_counts(empty, "t", {"no_nulls": ["a"], "unique": ["a"]}).collect()
    assert row.row_count == 0 and all(c.passed for c in row.checks)
    (row,) = quality.check_counts(empty, "t", {}).collect()
    assert row.checks == []


def test_report_rate_and_failures(spark):
    runs = spark.createDataFrame([
        (1, "d", datetime(2024, 1, 1), 3, [("no_nulls", "a", True, "0 null values found"),
                                          ("unique", "a", False, "1 duplicate values found")]),
        (2, "d", datetime(2024, 1, 1), 3, [("no_nulls", "a", None, "?")]),
        (3, "e", datetime(2024, 1, 2), 0, []),
    ], "run_id bigint, dataset string, run_at timestamp_ntz, row_count bigint, "
       "checks array<struct<check:string,column:string,passed:boolean,details:string>>")
    report = quality.quality_report(runs)
    assert report.count() == 3
    rates = {(r.dataset, r.check_type): (r.passed_count, r.total_count, r.pass_rate)
             for r in quality.quality_pass_rate(report).collect()}
    assert rates == {("d", "no_nulls"): (1, 2, 50.0), ("d", "unique"): (0, 1, 0.0)}
    assert [r.run_id for r in quality.failed_checks(report).collect()] == [1]


def test_validation_runs_follow_rule_order(spark):
    df = spark.createDataFrame([(1, "x"), (1, None)], "transaction_id bigint, customer_id string")
    (run,) = quality.validation_runs({"processed_transactions": df}).collect()
    assert [(c.check, c.column) for c in run.checks] == [
        ("no_nulls", "transaction_id"), ("no_nulls", "customer_id"), ("unique", "transaction_id")]
    assert run.run_at is not None and run.row_count == 2

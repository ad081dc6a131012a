"""Jobs that build on what earlier calls left in a lake, and landing that survives a stop."""

from datetime import datetime, timedelta

import pytest

from tidewater.operators import catalog
from tidewater.plans import jobs
from tidewater.session import join_path, new_work_dir
from tidewater.sources.lake import Lake
from tidewater.streaming import jobs as streaming

DAY = datetime(2025, 3, 1)


def test_quality_log_keeps_earlier_runs(spark, sf001):
    root = new_work_dir(spark, "lake")
    assert Lake(spark, root).quality_records().count() == 0
    for _ in range(2):
        jobs.validate_quality(spark, sf001, lake_root=root)
    runs = Lake(spark, root).quality_records()
    assert runs.count() == 6 and runs.select("run_id").distinct().count() == 6


def test_rebuilt_lake_reports_its_own_state(spark, sf001):
    root = new_work_dir(spark, "lake")
    states = {(r.zone, r.object_name): r for r in jobs.lake_rebuild_and_govern(spark, sf001, lake_root=root).collect()}
    assert len(states) == 11 and {r.metadata_records for r in states.values()} == {2}
    assert sorted(r.raw_sources for r in states.values()) == [0] * 3 + [1] * 3 + [2] * 5
    assert sorted(r.checks_run for r in states.values()) == [0] * 8 + [8, 8, 12]
    # SQL on the same lake stores nothing anew, and its tables lie in that lake.
    before = Lake(spark, root).metadata_records().count()
    jobs.register_zone_tables(spark, sf001, lake_root=root)
    summary = jobs.sql_monthly_summary_table(spark, sf001, lake_root=root)
    assert all(root.rpartition("/")[2] in name for name in summary.inputFiles()) and summary.count() > 0
    assert Lake(spark, root).metadata_records().count() == before


def test_preview_stores_one_dataset(spark, sf001, monkeypatch):
    root = new_work_dir(spark, "lake")
    monkeypatch.setattr(jobs, "new_work_dir", lambda *_: root)
    assert jobs.sql_preview(spark, sf001).count() == 10
    assert [r.object_name for r in Lake(spark, root).metadata_records().collect()] == ["sales/transactions.parquet"]


FILES = "path string, modified_at timestamp_ntz, content binary"


def landed(spark, *files):
    """Made-up files: (path, minutes after DAY, content)."""
    return spark.createDataFrame([(path, DAY + timedelta(minutes=at), content) for path, at, content in files], FILES)


def test_landing_finishes_a_batch_that_stopped_while_replacing_partitions(spark):
    table, staging = new_work_dir(spark, "landing"), new_work_dir(spark, "staging")
    spark.createDataFrame([], streaming.LANDING_TABLE_SCHEMA).write.partitionBy("part").parquet(table)
    first = landed(spark, ("/lake/raw/sales/2025/03/01/a", 1, b"old"), ("/lake/raw/sales/2025/03/01/b", 1, b"kept"), ("/lake/raw/x", 1, b""))
    second = landed(spark, ("/lake/raw/sales/2025/03/01/a", 2, b"new"))
    read = lambda: {r.object_name: bytes(r.content) for r in spark.read.schema(streaming.LANDING_TABLE_SCHEMA).parquet(table).collect()}
    streaming.merge_landed_files(first, 0, table, staging)
    streaming.merge_landed_files(second, 1, table, staging)
    want = {"sales/2025/03/01/a": b"new", "sales/2025/03/01/b": b"kept", "x": b""}
    assert read() == want
    # The state after a stop in the middle: the touched partition is empty, and the batch runs again.
    spark.createDataFrame([], streaming.LANDING_TABLE_SCHEMA).write.mode("overwrite").partitionBy("part").parquet(join_path(table, "part=2025-03-01"))
    assert "sales/2025/03/01/b" not in read()
    streaming.merge_landed_files(second, 1, table, staging)
    assert read() == want


@pytest.mark.parametrize("cycle", [False, True])
def test_classification_gaps(spark, cycle):
    labels = {"a": "restricted", "c": "public", "d": "unknown", "e": "restricted", "f": "internal", "g": "public"}
    catalogued = spark.createDataFrame([("z", name, label) for name, label in labels.items()], "source_bucket string, object_name string, data_classification string")
    links = [("a", "b"), ("b", "c"), ("c", "d"), ("c", "e"), ("f", "g"), ("g", "g"), ("f", "d"), (None, "f")] + ([("d", "b")] if cycle else [])
    edges = spark.createDataFrame([("z", a, "z", b) for a, b in links], "source_bucket string, source_object string, target_bucket string, target_object string")
    gaps = {(r.object_name, r.required_classification, r.distance) for r in catalog.classification_gaps(catalogued, edges).collect()}
    assert gaps == {("c", "restricted", 2), ("d", "restricted", 3), ("g", "internal", 1)}

"""Each report job against its reference SQL, run by DuckDB over the same source tables."""

import os

import duckdb
import pytest

from tests.conftest import rows_of
from tidewater.operators import catalog, policy
from tidewater.plans import jobs, sql, stages


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        folder = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{os.path.join(folder, name)}'")
    return folder, con


STAGE_CASES = [
    (jobs.policy_zones, policy.POLICY_ZONES_SQL),
    (jobs.policy_grants, policy.POLICY_GRANTS_SQL),
    (jobs.policy_classifications, policy.POLICY_CLASSIFICATIONS_SQL),
    (jobs.policy_role_members, policy.POLICY_ROLE_MEMBERS_SQL),
    (jobs.ingest_raw_zone, stages.INGEST_RAW_ZONE_SQL),
    (jobs.process_zone_build, stages.PROCESS_ZONE_BUILD_SQL),
    (jobs.access_zone_build, stages.ACCESS_ZONE_BUILD_SQL),
    (jobs.insights_report, stages.INSIGHTS_REPORT_SQL),
    (jobs.governance_report, stages.GOVERNANCE_REPORT_SQL),
    (jobs.register_zone_tables, sql.REGISTER_ZONE_TABLES_REFERENCE_SQL),
    (jobs.sql_sales_by_payment, sql.SALES_BY_PAYMENT_REFERENCE_SQL),
    (jobs.sql_payment_counts, sql.PAYMENT_COUNTS_REFERENCE_SQL),
    (jobs.sql_region_segment, sql.REGION_SEGMENT_REFERENCE_SQL),
    (jobs.sql_monthly_summary_table, sql.MONTHLY_SUMMARY_REFERENCE_SQL),
    (jobs.sql_drop_table, sql.DROP_TABLE_REFERENCE_SQL),
    (jobs.sql_catalog_listing, sql.CATALOG_LISTING_REFERENCE_SQL),
    (jobs.sql_describe_table, sql.DESCRIBE_REFERENCE_SQL),
]


@pytest.fixture(scope="module")
def small_tables(data_root):
    folder = os.path.join(data_root, "sf0.001")
    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{os.path.join(folder, name)}'")
    return folder, con


@pytest.mark.parametrize("job,reference", STAGE_CASES, ids=[c[0].__name__ for c in STAGE_CASES])
def test_stage_job_matches_reference_sql(spark, small_tables, job, reference):
    folder, con = small_tables
    assert rows_of(job(spark, folder).collect()) == rows_of(con.execute(reference).fetchall())

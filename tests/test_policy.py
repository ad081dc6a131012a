from datetime import datetime

from tidewater.operators import catalog, policy


def test_policy_tables_sizes(spark):
    assert policy.policy_zones(spark).count() == 5
    assert policy.policy_grants(spark).count() == 35
    assert policy.policy_classifications(spark).count() == 4
    assert policy.policy_role_members(spark).count() == 15
    grants = policy.policy_grants(spark)
    assert {r.role for r in grants.where("action = 'delete'").collect()} == {"admin"}


def test_access_audit_is_exact_and_denies_by_default(spark):
    # Made-up access requests, including near-miss spellings of real names.
    requests = [(1, "admin", "access-zone", "delete"), (2, "ADMIN", "access-zone", "read"),
                (3, "business_analysts", "process-zone", "read"), (4, " data_analyst", "process-zone", "read"),
                (5, "system", "govern-zone-security", "write"), (6, None, "access-zone", "read"),
                (7, "data_analyst", "Access-Zone", "read"), (8, "data_analyst", "access-zone", "READ"),
                (9, "executive_team", "access-zone", "read"), (10, "intern", "access-zone", "read")]
    df = spark.createDataFrame([(i, datetime(2024, 1, 1), p, z, a) for i, p, z, a in requests],
                               "request_id bigint, requested_at timestamp_ntz, principal string, zone string, "
                               "action string")
    out = {r.request_id: r.allowed for r in policy.access_audit(
        df, policy.policy_grants(spark), policy.policy_role_members(spark)).collect()}
    assert out == {1: True, 2: False, 3: True, 4: False, 5: True, 6: False, 7: False, 8: False, 9: True, 10: False}


def test_mask_fields_match_classification_case_insensitively(spark):
    assert policy.fields_to_mask(" Confidential") == ["email", "phone", "address"]
    df = spark.createDataFrame([("a@x.org", "keep")], "email string, name string")
    (row,) = policy.mask_columns(df, "CONFIDENTIAL").collect()
    assert row.name == "keep" and "a@x.org" not in row.email


def test_retention_expiry_boundaries(spark):
    cat = spark.createDataFrame(
        [("raw-ingestion-zone", "a", datetime(2026, 10, 3)), ("raw-ingestion-zone", "b", datetime(2026, 10, 4)),
         ("govern-zone-metadata", "c", datetime(2000, 1, 1)), ("scratch", "d", datetime(2000, 1, 1))],
        "source_bucket string, object_name string, uploaded_at timestamp_ntz")
    out = {r.object_name: (r.retention_days, r.expires_at, r.expired)
           for r in catalog.retention_expiry(cat, policy.policy_zones(spark)).collect()}
    assert out["a"] == (90, datetime(2027, 1, 1), True)
    assert out["b"][2] is False
    assert out["c"] == (None, None, False) and out["d"] == (None, None, False)


def test_metadata_catalog_tags(spark):
    # Made-up metadata records, one with deliberately torn tag JSON.
    rows = [(1, "raw", "a", datetime(2024, 1, 1), "CSV", 5, ["x"], '{"description": "d1", "data_classification": " Confidential"}'),
            (2, "raw", "a", datetime(2024, 1, 1), None, 6, None, '{"description": "d2"'),
            (3, "raw", "b", datetime(2024, 1, 2), "parquet", 1, [], None)]
    df = spark.createDataFrame(rows, "record_id bigint, source_bucket string, object_name string, "
                                     "uploaded_at timestamp_ntz, format string, row_count bigint, "
                                     "column_names array<string>, tags_json string")
    out = {r.object_name: r for r in catalog.metadata_catalog(df).collect()}
    assert out["a"].record_id == 2 and out["a"].format == "unknown" and out["a"].description == "unknown"
    assert out["a"].record_count == 2
    first = catalog.metadata_catalog(df.where("record_id <> 2")).collect()
    assert {r.object_name: r.data_classification for r in first} == {"a": "confidential", "b": "unknown"}

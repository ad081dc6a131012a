"""The lake's security policy as queryable tables, and the rules that apply it.

The policy is one declared document (zones, classifications, roles).  It is
turned into four small relational tables; applying it to data (access
audit, masking, retention) is an ordinary join or projection.  These are
data transformations for reporting, not a security boundary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import mask_text

# The security policy: per zone, encryption, retention, and the roles that may read, write or delete.
SECURITY_POLICY = {
    "zones": {
        "raw-ingestion-zone": {
            "encryption": "required", "retention": "90 days", "retention_days": 90,
            "read": ["admin", "data_engineer", "data_scientist"],
            "write": ["admin", "data_engineer", "system_integrator"],
            "delete": ["admin"],
        },
        "process-zone": {
            "encryption": "required", "retention": "180 days", "retention_days": 180,
            "read": ["admin", "data_engineer", "data_scientist", "data_analyst"],
            "write": ["admin", "data_engineer"],
            "delete": ["admin"],
        },
        "access-zone": {
            "encryption": "required", "retention": "365 days", "retention_days": 365,
            "read": ["admin", "data_engineer", "data_scientist", "data_analyst", "business_user"],
            "write": ["admin", "data_engineer"],
            "delete": ["admin"],
        },
        "govern-zone-metadata": {
            "encryption": "required", "retention": "permanent", "retention_days": None,
            "read": ["admin", "data_engineer", "governance_team"],
            "write": ["admin", "data_engineer", "system"],
            "delete": ["admin"],
        },
        "govern-zone-security": {
            "encryption": "required", "retention": "5 years", "retention_days": 1825,
            "read": ["admin", "security_team", "compliance_officer"],
            "write": ["admin", "system"],
            "delete": ["admin"],
        },
    },
    "classifications": {
        "public": {"access_restriction": "none", "encryption": "optional",
                   "mask_fields": [], "audit_access": False},
        "internal": {"access_restriction": "authenticated_users", "encryption": "required",
                     "mask_fields": [], "audit_access": False},
        "confidential": {"access_restriction": "authorized_roles", "encryption": "required",
                         "mask_fields": ["email", "phone", "address"], "audit_access": False},
        "restricted": {"access_restriction": "explicit_grants", "encryption": "required",
                       "mask_fields": ["personal_identifiers", "financial_data", "health_data"],
                       "audit_access": True},
    },
    "roles": {
        "admin": ["data_lake_admin", "chief_data_officer"],
        "data_engineer": ["etl_developers", "integration_specialists"],
        "data_scientist": ["ml_engineers", "research_scientists"],
        "data_analyst": ["business_analysts", "report_developers"],
        "business_user": ["department_managers", "executive_team", "functional_teams"],
        "governance_team": ["data_stewards", "data_governance_committee"],
        "security_team": ["security_analysts", "compliance_officers"],
    },
}

ACTIONS = ["read", "write", "delete"]


def policy_zones(spark: SparkSession, policy=SECURITY_POLICY) -> DataFrame:
    """Zone, encryption requirement and retention (text and days; NULL when permanent)."""
    rows = [(zone, z["encryption"], z["retention"], z["retention_days"])
            for zone, z in policy["zones"].items()]
    return spark.createDataFrame(rows, "zone string, encryption string, retention string, retention_days int")


def governed_zones(zones: DataFrame, records: DataFrame) -> DataFrame:
    """Zones of the policy with ``dataset_count``, the distinct datasets that metadata records name in them."""
    counts = records.groupBy(F.col("source_bucket").alias("zone")).agg(F.countDistinct("object_name").alias("dataset_count"))
    return zones.join(counts, "zone", "left").withColumn("dataset_count", F.coalesce("dataset_count", F.lit(0)).cast("bigint"))


def policy_grants(spark: SparkSession, policy=SECURITY_POLICY) -> DataFrame:
    """One row per (zone, action, role) grant."""
    rows = [(zone, action, role) for zone, z in policy["zones"].items()
            for action in ACTIONS for role in z.get(action, [])]
    return spark.createDataFrame(rows, "zone string, action string, role string")


def policy_classifications(spark: SparkSession, policy=SECURITY_POLICY) -> DataFrame:
    """Classification levels with access restriction, encryption, fields to mask and audit flag."""
    rows = [(name, c["access_restriction"], c["encryption"], list(c["mask_fields"]), c["audit_access"])
            for name, c in policy["classifications"].items()]
    return spark.createDataFrame(
        rows, "classification string, access_restriction string, encryption string, "
              "mask_fields array<string>, audit_access boolean")


def policy_role_members(spark: SparkSession, policy=SECURITY_POLICY) -> DataFrame:
    """One row per (role, member group)."""
    rows = [(role, member) for role, members in policy["roles"].items() for member in members]
    return spark.createDataFrame(rows, "role string, member string")


def permissions(grants: DataFrame, members: DataFrame) -> DataFrame:
    """Distinct (principal, zone, action) allowed: a role's own name or any of its members."""
    by_role = grants.select(F.col("role").alias("principal"), "zone", "action")
    by_member = grants.join(F.broadcast(members), on="role", how="inner").select(
        F.col("member").alias("principal"), "zone", "action")
    return by_role.unionByName(by_member).distinct()


def access_audit(requests: DataFrame, grants: DataFrame, members: DataFrame) -> DataFrame:
    """Each request labelled allowed or denied; anything not granted is denied.

    Names compare exactly (case and spaces matter); a null principal is
    denied.  The permission table is derived from the policy alone, so its
    size is bounded by grants x members and it is broadcast.
    """
    allowed = permissions(grants, members).withColumn("allowed", F.lit(True))
    joined = requests.join(F.broadcast(allowed), on=["principal", "zone", "action"], how="left")
    return joined.select("request_id", "requested_at", "principal", "zone", "action",
                         F.coalesce(F.col("allowed"), F.lit(False)).alias("allowed"))


def fields_to_mask(classification: str, policy=SECURITY_POLICY) -> list[str]:
    """Fields a classification masks; the name is matched without regard to case."""
    for name, c in policy["classifications"].items():
        if name.lower() == classification.strip().lower():
            return list(c["mask_fields"])
    raise KeyError(f"unknown classification: {classification}")


def mask_columns(df: DataFrame, classification: str = "confidential", policy=SECURITY_POLICY) -> DataFrame:
    """Mask the classification's fields that the table has; other columns are unchanged."""
    targets = [c for c in fields_to_mask(classification, policy) if c in df.columns]
    if not targets:
        return df
    return df.withColumns({c: mask_text(F.col(c)) for c in targets})


# Reference SQL (DuckDB dialect) restating the declared policy as rows.
POLICY_GRANTS_SQL = """
SELECT * FROM (VALUES
  ('raw-ingestion-zone','read','admin'), ('raw-ingestion-zone','read','data_engineer'),
  ('raw-ingestion-zone','read','data_scientist'), ('raw-ingestion-zone','write','admin'),
  ('raw-ingestion-zone','write','data_engineer'), ('raw-ingestion-zone','write','system_integrator'),
  ('raw-ingestion-zone','delete','admin'),
  ('process-zone','read','admin'), ('process-zone','read','data_engineer'),
  ('process-zone','read','data_scientist'), ('process-zone','read','data_analyst'),
  ('process-zone','write','admin'), ('process-zone','write','data_engineer'),
  ('process-zone','delete','admin'),
  ('access-zone','read','admin'), ('access-zone','read','data_engineer'),
  ('access-zone','read','data_scientist'), ('access-zone','read','data_analyst'),
  ('access-zone','read','business_user'), ('access-zone','write','admin'),
  ('access-zone','write','data_engineer'), ('access-zone','delete','admin'),
  ('govern-zone-metadata','read','admin'), ('govern-zone-metadata','read','data_engineer'),
  ('govern-zone-metadata','read','governance_team'), ('govern-zone-metadata','write','admin'),
  ('govern-zone-metadata','write','data_engineer'), ('govern-zone-metadata','write','system'),
  ('govern-zone-metadata','delete','admin'),
  ('govern-zone-security','read','admin'), ('govern-zone-security','read','security_team'),
  ('govern-zone-security','read','compliance_officer'), ('govern-zone-security','write','admin'),
  ('govern-zone-security','write','system'), ('govern-zone-security','delete','admin')
) AS t(zone, action, role)
"""

POLICY_ROLE_MEMBERS_SQL = """
SELECT * FROM (VALUES
  ('admin','data_lake_admin'), ('admin','chief_data_officer'),
  ('data_engineer','etl_developers'), ('data_engineer','integration_specialists'),
  ('data_scientist','ml_engineers'), ('data_scientist','research_scientists'),
  ('data_analyst','business_analysts'), ('data_analyst','report_developers'),
  ('business_user','department_managers'), ('business_user','executive_team'),
  ('business_user','functional_teams'),
  ('governance_team','data_stewards'), ('governance_team','data_governance_committee'),
  ('security_team','security_analysts'), ('security_team','compliance_officers')
) AS t(role, member)
"""

POLICY_ZONES_SQL = """
SELECT zone, encryption, retention, CAST(retention_days AS INTEGER) AS retention_days,
       (SELECT count(DISTINCT object_name) FROM metadata_records WHERE source_bucket = zone) AS dataset_count
FROM (VALUES ('raw-ingestion-zone', 'required', '90 days', 90),
             ('process-zone', 'required', '180 days', 180),
             ('access-zone', 'required', '365 days', 365),
             ('govern-zone-metadata', 'required', 'permanent', NULL),
             ('govern-zone-security', 'required', '5 years', 1825)) AS t(zone, encryption, retention, retention_days)
"""

POLICY_CLASSIFICATIONS_SQL = """
SELECT * FROM (VALUES
  ('public', 'none', 'optional', CAST([] AS VARCHAR[]), false),
  ('internal', 'authenticated_users', 'required', CAST([] AS VARCHAR[]), false),
  ('confidential', 'authorized_roles', 'required', ['email', 'phone', 'address'], false),
  ('restricted', 'explicit_grants', 'required', ['personal_identifiers', 'financial_data', 'health_data'], true)
) AS t(classification, access_restriction, encryption, mask_fields, audit_access)
"""

ACCESS_AUDIT_SQL = f"""
WITH grants AS ({POLICY_GRANTS_SQL}), members AS ({POLICY_ROLE_MEMBERS_SQL}),
perms AS (
  SELECT role AS principal, zone, action FROM grants
  UNION SELECT m.member, g.zone, g.action FROM grants g JOIN members m ON g.role = m.role
)
SELECT r.request_id, r.requested_at, r.principal, r.zone, r.action,
       EXISTS (SELECT 1 FROM perms p WHERE p.principal = r.principal AND p.zone = r.zone
               AND p.action = r.action) AS allowed
FROM access_requests r
"""

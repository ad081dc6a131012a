"""Persistent SQL views of the lake for each role of the security policy.

Every role has a database of its own with a view of each table in the zones
it may read.  Fields that the policy calls confidential are masked, except for
the role that administers the lake.  The views are made from the policy, and
made again when it changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import mask_text_sql
from tidewater.operators import policy
from tidewater.plans.sql import ZONE_DATABASES

FULL_ACCESS_ROLE = "admin"
ROLE_PREFIX = "role_"


def readable_tables(spark: SparkSession, tables: list[tuple[str, str]], declared=policy.SECURITY_POLICY) -> list[tuple[str, str, str]]:
    """(role, database, table) of every table that a role with members may read."""
    grants = policy.policy_grants(spark, declared).where("action = 'read'")
    allowed = {(row.role, row.zone) for row in grants.join(policy.policy_role_members(spark, declared), "role", "left_semi").collect()}
    return sorted((role, database, table) for role, zone in allowed for database, table in tables if ZONE_DATABASES[database] == zone)


def create_role_views(spark: SparkSession, tables: list[tuple[str, str]], declared=policy.SECURITY_POLICY) -> list[tuple]:
    """Make the views of all roles; returns (role, database, table, view, masked columns) of each.

    A view names its columns and table, so it shows rows stored later.  Views of
    an earlier run that the policy no longer grants are dropped.
    """
    hidden = policy.fields_to_mask("confidential", declared)
    made = []
    for role in declared["roles"]:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {ROLE_PREFIX}{role}")
    for role, database, table in readable_tables(spark, tables, declared):
        view = f"{ROLE_PREFIX}{role}.{database}_{table}"
        columns = spark.table(f"{database}.{table}").columns
        masked = [name for name in columns if name in hidden and role != FULL_ACCESS_ROLE]
        shown = ", ".join(f"{mask_text_sql(f'`{name}`')} AS `{name}`" if name in masked else f"`{name}`" for name in columns)
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {shown} FROM {database}.{table}")
        made.append((role, database, table, view, masked))
    granted = {view for _, _, _, view, _ in made}
    for role in declared["roles"]:
        for row in spark.sql(f"SHOW VIEWS IN {ROLE_PREFIX}{role}").where("NOT isTemporary").collect():
            if f"{ROLE_PREFIX}{role}.{row.viewName}" not in granted:
                spark.sql(f"DROP VIEW {ROLE_PREFIX}{role}.{row.viewName}")
    return made


def describe_views(spark: SparkSession, views: list[tuple]) -> DataFrame:
    """Rows and distinct e-mail addresses read through each view."""
    rows = []
    for role, database, table, view, masked in views:
        shown = spark.table(view)
        emails = F.countDistinct("email") if "email" in shown.columns else F.max(F.lit(None).cast("bigint"))
        counted = shown.agg(F.count("*").alias("rows"), emails.alias("emails")).first()
        rows.append((role, database, table, view, counted.rows, masked, counted.emails))
    return spark.createDataFrame(rows, "role string, database string, table_name string, view_name string, row_count bigint, masked_columns array<string>, distinct_emails bigint")

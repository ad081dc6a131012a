"""Views of the lake per role: what each role sees, and that views follow the data and the policy."""

import copy

from pyspark.sql import functions as F

from tidewater.functions.columns import mask_text, mask_text_sql
from tidewater.operators import policy
from tidewater.plans import jobs, role_views, stages
from tidewater.sources.lake import PROCESS_ZONE


def test_sql_mask_equals_the_column_mask(spark):
    # Made-up addresses; local parts of one letter or digit occur in the first spelling of a hash.
    df = spark.createDataFrame([(v,) for v in ("a@x.org", "g@x.org", "H@x.org", "1@x.org", "", "@", "no-at", "é.ü@x.org", None)], "v string")
    assert all(a == b for a, b in df.select(mask_text("v"), F.expr(mask_text_sql("`v`"))).collect())


def test_roles_see_what_the_policy_grants(spark, sf001):
    lake = jobs._stored_lake(spark, sf001, None, jobs._BUILDS)
    made = jobs.role_views(spark, sf001, lake.root).collect()
    assert len(made) == 40 and {r.role for r in made} == {"admin", "data_engineer", "data_scientist", "data_analyst", "business_user"}
    for table in {(r.database, r.table_name) for r in made}:
        assert len({(r.row_count, r.distinct_emails) for r in made if (r.database, r.table_name) == table}) == 1
    assert not any(r.masked_columns for r in made if r.role == "admin")
    customers = {r.role: r for r in made if (r.database, r.table_name) == ("process_zone", "crm_customers")}
    plain, masked = spark.table(customers["admin"].view_name), spark.table(customers["data_analyst"].view_name)
    assert customers["data_analyst"].masked_columns == ["email"] and plain.columns == masked.columns
    assert masked.exceptAll(policy.mask_columns(plain)).isEmpty() and policy.mask_columns(plain).exceptAll(masked).isEmpty()
    assert masked.where("email LIKE '%@%'").isEmpty()

    # Rows stored later show, in this session and in others.
    twice = spark.createDataFrame(plain.unionAll(plain).toArrow())
    lake.write(twice, PROCESS_ZONE, stages.PROCESSED_CUSTOMERS, "parquet")
    assert spark.table(customers["data_analyst"].view_name).count() == 2 * customers["admin"].row_count
    assert spark.newSession().table(customers["data_analyst"].view_name).count() == 2 * customers["admin"].row_count

    # A grant that the policy takes back takes its views along.
    stricter = copy.deepcopy(policy.SECURITY_POLICY)
    stricter["zones"]["process-zone"]["read"].remove("data_analyst")
    role_views.create_role_views(spark, sorted({(r.database, r.table_name) for r in made}), stricter)
    assert {r.viewName.split("_zone_")[0] for r in spark.sql("SHOW VIEWS IN role_data_analyst").collect()} == {"access"}

"""Customers over time: current records, shared identities, retention and past regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import lookup, money_sum, year_month
from tidewater.operators.graph import components
from tidewater.operators.process import COUNTRY_ALIASES, COUNTRY_REGIONS, STANDARDIZED_TRANSACTIONS_SQL

RECORD_COLUMNS = ["first_name", "last_name", "email", "signup_date", "country"]


def current_customers(exports: DataFrame) -> DataFrame:
    """One record per customer id: the latest export's, the larger record id on a tie.

    A record is taken whole, so its nulls stay null.  Adds ``record_count``,
    the customer's records over all exports.
    """
    latest = F.max(F.struct("exported_at", "export_record_id", *RECORD_COLUMNS)).alias("r")
    return exports.groupBy("customer_id").agg(latest, F.count("*").alias("record_count")).select(
        "customer_id", *[f"r.{c}" for c in RECORD_COLUMNS], "r.exported_at", "r.export_record_id", "record_count")


def identity_groups(customers: DataFrame) -> DataFrame:
    """Customer ids that share an e-mail address, directly or through others: ``group_id`` is the least of them.

    Addresses are compared without outer spaces and case.  Each address links
    its customers to the least of them, so a widely shared one adds few links.
    """
    known = customers.select("customer_id", F.lower(F.trim("email")).alias("email")).where("email <> ''").distinct()
    least = known.groupBy("email").agg(F.min("customer_id").alias("a"), F.count("*").alias("n")).where("n > 1").drop("n")
    roots = components(known.join(least, "email").select("a", F.col("customer_id").alias("b")))
    grouped = customers.select("customer_id").distinct().join(roots.withColumnRenamed("node", "customer_id"), "customer_id", "left") \
        .select("customer_id", F.coalesce("root", "customer_id").alias("group_id"))
    return grouped.join(grouped.groupBy("group_id").agg(F.count("*").alias("group_size")), "group_id").select("customer_id", "group_id", "group_size")


def retention(transactions: DataFrame) -> DataFrame:
    """Per month of first purchase and month since: how many of those customers bought.

    A customer's distinct months fit one array, as a calendar has few of them.
    """
    month = F.year("transaction_date") * 12 + F.month("transaction_date") - 1
    months = transactions.where("customer_id IS NOT NULL AND transaction_date IS NOT NULL").groupBy("customer_id").agg(F.collect_set(month).alias("months"))
    active = months.select(F.array_min("months").alias("first"), F.explode("months").alias("month")) \
        .groupBy("first", (F.col("month") - F.col("first")).alias("months_since")).agg(F.count("*").alias("active_customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("first"))
    name = F.concat_ws("-", F.lpad(F.floor(F.col("first") / 12).cast("string"), 4, "0"), F.lpad((F.col("first") % 12 + 1).cast("string"), 2, "0"))
    return active.select(name.alias("cohort_month"), "months_since", size.alias("cohort_size"), "active_customers") \
        .withColumn("retention_percent", F.col("active_customers") / F.col("cohort_size") * 100)


def regional_sales_history(transactions: DataFrame, exports: DataFrame) -> DataFrame:
    """Monthly sales per region, by the customer record that was the latest at the time of each sale.

    Every record holds from its export until the customer's next one, so a
    sale meets one record at most.  Sales without such a record, or from a
    country without a region, are counted under the null region.
    """
    in_order = Window.partitionBy("customer_id").orderBy("exported_at")
    region = lookup(lookup("country", COUNTRY_ALIASES, keep_unmatched=True), COUNTRY_REGIONS)
    held = exports.groupBy("customer_id", "exported_at").agg(F.max(F.struct("export_record_id", "country")).alias("r")).select(
        "customer_id", F.col("exported_at").alias("since"), F.lead("exported_at").over(in_order).alias("until"), F.col("r.country").alias("country"))
    held = held.select("customer_id", "since", "until", region.alias("region")).where("region IS NOT NULL")
    sales = transactions.where("transaction_date IS NOT NULL").select("customer_id", "transaction_date", "amount")
    at_the_time = (sales["customer_id"] == held["customer_id"]) & (sales["transaction_date"] >= held["since"]) & (
        held["until"].isNull() | (sales["transaction_date"] < held["until"]))
    placed = sales.join(held, at_the_time, "left").select("region", year_month("transaction_date").alias("month_year"), sales["customer_id"], "amount")
    return placed.groupBy("region", "month_year").agg(
        F.coalesce(money_sum("amount"), F.lit(0.0)).alias("total_sales"), F.count("*").alias("transaction_count"),
        F.count_distinct("customer_id").alias("customer_count"))


# Reference SQL (DuckDB dialect) over the source tables.
CURRENT_CUSTOMERS_SQL = """
SELECT customer_id, first_name, last_name, email, signup_date, country, exported_at, export_record_id, record_count
FROM (SELECT *, count(*) OVER (PARTITION BY customer_id) AS record_count,
             row_number() OVER (PARTITION BY customer_id ORDER BY exported_at DESC, export_record_id DESC) AS place FROM crm_exports)
WHERE place = 1
"""

IDENTITY_GROUPS_SQL = """
WITH RECURSIVE known AS (
  SELECT DISTINCT customer_id, lower(trim(email, ' ')) AS email FROM crm_customers WHERE trim(email, ' ') <> ''
), walk AS (
  SELECT DISTINCT customer_id, customer_id AS other FROM crm_customers
  UNION
  SELECT w.customer_id, b.customer_id FROM walk w JOIN known a ON a.customer_id = w.other JOIN known b USING (email)
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM walk GROUP BY customer_id
"""

RETENTION_SQL = """
WITH bought AS (
  SELECT DISTINCT customer_id, date_trunc('month', transaction_date) AS month FROM pos_transactions
  WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
), cohorts AS (SELECT customer_id, min(month) AS first FROM bought GROUP BY customer_id),
sizes AS (SELECT first, count(*) AS cohort_size FROM cohorts GROUP BY first)
SELECT strftime(first, '%Y-%m') AS cohort_month, CAST(date_diff('month', first, month) AS INTEGER) AS months_since,
       any_value(cohort_size) AS cohort_size, count(*) AS active_customers, count(*) * 100.0 / any_value(cohort_size) AS retention_percent
FROM bought JOIN cohorts USING (customer_id) JOIN sizes USING (first) GROUP BY first, month
"""

REGIONAL_SALES_HISTORY_SQL = f"""
WITH records AS (
  SELECT customer_id, exported_at, arg_max(country, export_record_id) AS country
  FROM (SELECT customer_id, exported_at, export_record_id, coalesce(country, '') AS country FROM crm_exports) GROUP BY ALL
)
SELECT CASE WHEN country IN ('USA', 'US', 'U.S.A.', 'United States', 'Canada') THEN 'North America'
            WHEN country IN ('UK', 'U.K.', 'United Kingdom', 'Germany', 'France') THEN 'Europe' END AS region,
       strftime(transaction_date, '%Y-%m') AS month_year,
       coalesce(CAST(sum(CAST(amount AS DECIMAL(28, 10))) AS DOUBLE), 0) AS total_sales,
       count(*) AS transaction_count, count(DISTINCT t.customer_id) AS customer_count
FROM ({STANDARDIZED_TRANSACTIONS_SQL}) t ASOF LEFT JOIN records r
  ON t.customer_id = r.customer_id AND t.transaction_date >= r.exported_at
WHERE transaction_date IS NOT NULL GROUP BY ALL
"""

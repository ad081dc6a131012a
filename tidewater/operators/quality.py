"""Data-quality checks and the quality-run history.

All checks of a table are computed in one aggregation pass: a null count
per no-nulls column and, per unique column, the row count minus the number
of distinct non-null values (so every null counts as a duplicate).  Results
are ordinary rows, so the history is queried with the DataFrame API.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators import process
from tidewater.operators.process import (ENRICHED_CUSTOMERS_SQL, STANDARDIZED_PRODUCTS_SQL,
                                         STANDARDIZED_TRANSACTIONS_SQL)

# Rule sets of the processed tables: columns that must have no nulls, and columns that must be unique.
QUALITY_RULES: dict[str, dict[str, list[str]]] = {
    "processed_transactions": {
        "no_nulls": ["transaction_id", "customer_id", "product_id", "amount", "payment_method"],
        "unique": ["transaction_id"],
    },
    "processed_customers": {
        "no_nulls": ["customer_id", "email"],
        "unique": ["customer_id", "email"],
    },
    "processed_products": {
        "no_nulls": ["product_id", "product_name", "category"],
        "unique": ["product_id"],
    },
}

CHECK_FIELDS = ["check", "column", "passed", "details"]


def _present(df: DataFrame, columns: Sequence[str], strict: bool) -> list[str]:
    missing = [c for c in columns if c not in df.columns]
    if missing and strict:
        raise ValueError(f"rule columns not in the table: {missing}")
    return [c for c in columns if c in df.columns]


def check_counts(df: DataFrame, dataset: str, rules: Mapping[str, Sequence[str]],
                 strict: bool = False) -> DataFrame:
    """One row per table: dataset, row_count and an array of check results.

    Each element holds check, column, passed, details and the offending
    ``count``.  Rules naming absent columns are skipped unless ``strict``.
    An empty table passes every check.
    """
    no_nulls = _present(df, rules.get("no_nulls", []), strict)
    unique = _present(df, rules.get("unique", []), strict)
    aggs = [F.count(F.lit(1)).alias("row_count")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"nulls_{i}") for i, c in enumerate(no_nulls)]
    aggs += [F.count_distinct(F.col(c)).alias(f"distinct_{i}") for i, c in enumerate(unique)]
    counted = df.agg(*aggs)

    def result(check: str, column: str, count: F.Column, noun: str) -> F.Column:
        count = count.cast("bigint")
        return F.struct(
            F.lit(check).alias("check"), F.lit(column).alias("column"),
            (count == 0).alias("passed"),
            F.concat(count.cast("string"), F.lit(f" {noun} values found")).alias("details"),
            count.alias("count"))

    checks = [result("no_nulls", c, F.col(f"nulls_{i}"), "null") for i, c in enumerate(no_nulls)]
    checks += [result("unique", c, F.col("row_count") - F.col(f"distinct_{i}"), "duplicate")
               for i, c in enumerate(unique)]
    element = ("struct<check:string,column:string,passed:boolean,details:string,count:bigint>")
    array = F.array(*checks) if checks else F.array().cast(f"array<{element}>")
    return counted.select(F.lit(dataset).alias("dataset"), F.col("row_count").cast("bigint"),
                          array.alias("checks"))


def _flatten(counts: DataFrame, check: str, count_name: str) -> DataFrame:
    return (counts.select("dataset", F.explode("checks").alias("c"))
            .where(F.col("c.check") == check)
            .select("dataset", F.col("c.column").alias("column"),
                    F.col("c.count").alias(count_name), F.col("c.passed").alias("passed"),
                    F.col("c.details").alias("details")))


def check_no_nulls(tables: Mapping[str, DataFrame], rules=QUALITY_RULES) -> DataFrame:
    """Null count and pass flag per (dataset, column) of the no-nulls rules."""
    parts = [_flatten(check_counts(df, name, {"no_nulls": rules[name].get("no_nulls", [])}),
                      "no_nulls", "null_count") for name, df in tables.items()]
    return _union(parts)


def check_unique(tables: Mapping[str, DataFrame], rules=QUALITY_RULES) -> DataFrame:
    """Duplicate count and pass flag per (dataset, column) of the uniqueness rules."""
    parts = [_flatten(check_counts(df, name, {"unique": rules[name].get("unique", [])}),
                      "unique", "duplicate_count") for name, df in tables.items()]
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def validation_runs(tables: Mapping[str, DataFrame], rules=QUALITY_RULES) -> DataFrame:
    """One run record per table: dataset, run_at, row_count and the checks array.

    Failed checks are data, never exceptions: the caller decides what to do.
    """
    parts = []
    for name, df in tables.items():
        counts = check_counts(df, name, rules.get(name, {}))
        parts.append(counts.select(
            "dataset", F.current_timestamp().alias("run_at"), "row_count",
            F.transform("checks", lambda c: F.struct(*[c[f].alias(f) for f in CHECK_FIELDS]))
            .alias("checks")))
    return _union(parts)


def quality_report(runs: DataFrame) -> DataFrame:
    """One row per check result over the whole run history (empty check lists add nothing)."""
    return runs.select("run_id", "dataset", F.col("run_at").alias("timestamp"),
                       F.explode("checks").alias("c")).select(
        "run_id", "dataset", "timestamp", F.col("c.check").alias("check_type"),
        F.col("c.column").alias("column"), F.col("c.passed").alias("passed"),
        F.col("c.details").alias("details"))


def quality_pass_rate(report: DataFrame) -> DataFrame:
    """Passed and total checks and the pass rate in percent per (dataset, check type)."""
    return (report.groupBy("dataset", "check_type")
            .agg(F.count_if(F.coalesce(F.col("passed"), F.lit(False))).cast("bigint").alias("passed_count"),
                 F.count(F.lit(1)).alias("total_count"))
            .withColumn("pass_rate", F.col("passed_count") / F.col("total_count") * 100))


def failed_checks(report: DataFrame) -> DataFrame:
    """Checks that failed (passed is false; null is not a failure)."""
    return report.where(F.col("passed") == F.lit(False))


def check_outages(report: DataFrame) -> DataFrame:
    """Each unbroken stretch of failed runs of a check, and when the check passed again.

    A check is a dataset, check type and column; its runs follow each other by
    time, then run id, and a run fails if any of its results for the check does.
    Runs are first drawn together month by month, so that a check with a very
    long history is spread over tasks; only the stretches of the months, which
    are few, are then put in order as a whole.
    """
    check = ["dataset", "check_type", "column"]
    runs = report.where(F.col("passed").isNotNull()).groupBy(*check, F.struct("timestamp", "run_id").alias("run")).agg((~F.bool_and("passed")).alias("failed"))

    def stretches(rows: DataFrame, within: list, *totals: F.Column) -> DataFrame:
        """Neighbouring rows that all failed or all passed, as one."""
        ordered = Window.partitionBy(*within).orderBy("run")
        turns = rows.withColumn("turn", (F.col("failed") != F.lag("failed", 1).over(ordered)).cast("int"))
        turns = turns.withColumn("stretch", F.coalesce(F.sum("turn").over(ordered), F.lit(0)))
        return turns.groupBy(*within, "stretch", "failed").agg(F.min("run").alias("run"), *totals).drop("stretch")

    monthly = stretches(runs.withColumn("month", F.trunc(F.to_date("run.timestamp"), "month")), [*check, "month"],
                        F.max("run.timestamp").alias("last_at"), F.count("*").alias("runs")).drop("month")
    whole = stretches(monthly, check, F.max("last_at").alias("last_at"), F.sum("runs").alias("runs"))
    following = F.lead("run.timestamp").over(Window.partitionBy(*check).orderBy("run"))
    return whole.withColumn("recovered_at", following).where("failed").select(
        *check, F.col("run.run_id").alias("first_run_id"), F.col("run.timestamp").alias("failed_at"), F.col("last_at").alias("last_failed_at"),
        F.col("runs").alias("failed_runs"), "recovered_at")


# Foreign keys of the processed tables: (dataset, column, referenced dataset, referenced column).
FOREIGN_KEYS = [
    ("processed_transactions", "customer_id", "processed_customers", "customer_id"),
    ("processed_transactions", "product_id", "processed_products", "product_id"),
]


def check_foreign_keys(tables: Mapping[str, DataFrame], foreign_keys=FOREIGN_KEYS) -> DataFrame:
    """Referential check per foreign key: rows and distinct keys without a referenced record.

    Null keys are not checked.  The fact side is first reduced to one row per
    key with its row count (partial aggregation absorbs hot keys such as a
    walk-in account), and only those distinct keys are anti-joined with the
    referenced keys.
    """
    parts = []
    for dataset, column, ref_dataset, ref_column in foreign_keys:
        keys = (tables[dataset].where(F.col(column).isNotNull())
                .groupBy(F.col(column).alias("key")).agg(F.count(F.lit(1)).alias("rows")))
        known = tables[ref_dataset].select(F.col(ref_column).alias("key")).where(F.col("key").isNotNull()).distinct()
        orphans = keys.join(known, on="key", how="left_anti").agg(
            F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("orphan_rows"),
            F.count(F.lit(1)).alias("orphan_keys"))
        parts.append(orphans.select(
            F.lit(dataset).alias("dataset"), F.lit(column).alias("column"),
            F.lit(ref_dataset).alias("referenced_dataset"), F.lit(ref_column).alias("referenced_column"),
            "orphan_rows", "orphan_keys", (F.col("orphan_rows") == 0).alias("passed"),
            F.concat(F.col("orphan_rows").cast("string"), F.lit(" rows without a referenced record"))
            .alias("details")))
    return _union(parts)


def unmapped_values(transactions_raw: DataFrame, customers_raw: DataFrame) -> DataFrame:
    """Delivered values that the cleaning rules cannot map, with their row counts.

    ``payment_method``: non-null till spellings that normalise to NULL.
    ``country``: non-null countries (after alias normalisation) without a
    region.  The list tells the data team which mappings to extend.  Both
    sides are aggregated by value, so a frequent spelling costs one partial
    row per task.
    """
    payment = (transactions_raw.select(F.col("payment_method").alias("value"),
                                       process.lookup_payment(F.col("payment_method")).alias("mapped"))
               .where(F.col("value").isNotNull() & F.col("mapped").isNull())
               .groupBy("value").agg(F.count(F.lit(1)).alias("rows"))
               .select(F.lit("payment_method").alias("field"), "value", "rows"))
    enriched = process.enrich_customers(customers_raw)
    country = (enriched.where(F.col("country").isNotNull() & F.col("region").isNull())
               .groupBy(F.col("country").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
               .select(F.lit("country").alias("field"), "value", "rows"))
    return payment.unionByName(country).orderBy("field", F.desc("rows"), "value")


QUALITY_REPORT_SQL = """
SELECT run_id, dataset, run_at AS timestamp, c."check" AS check_type, c."column" AS "column",
       c.passed AS passed, c.details AS details
FROM (SELECT run_id, dataset, run_at, unnest(checks) AS c FROM quality_runs)
"""

QUALITY_PASS_RATE_SQL = f"""
SELECT dataset, check_type, count(*) FILTER (WHERE passed) AS passed_count,
       count(*) AS total_count,
       count(*) FILTER (WHERE passed) * 100.0 / count(*) AS pass_rate
FROM ({QUALITY_REPORT_SQL}) GROUP BY dataset, check_type
"""

FAILED_CHECKS_SQL = f"""
SELECT * FROM ({QUALITY_REPORT_SQL}) WHERE passed = false
"""


def _null_check_sql(dataset: str, table_sql: str, columns: list[str]) -> str:
    parts = [f"""SELECT '{dataset}' AS dataset, '{c}' AS "column",
       count(*) FILTER (WHERE "{c}" IS NULL) AS null_count FROM ({table_sql})""" for c in columns]
    return " UNION ALL ".join(parts)


def _unique_check_sql(dataset: str, table_sql: str, columns: list[str]) -> str:
    parts = [f"""SELECT '{dataset}' AS dataset, '{c}' AS "column",
       count(*) - count(DISTINCT "{c}") AS duplicate_count FROM ({table_sql})""" for c in columns]
    return " UNION ALL ".join(parts)


def _processed_sql():
    return {"processed_transactions": STANDARDIZED_TRANSACTIONS_SQL,
            "processed_customers": ENRICHED_CUSTOMERS_SQL,
            "processed_products": STANDARDIZED_PRODUCTS_SQL}


# Reference SQL (DuckDB dialect) for the rule-set checks over the source tables.
CHECK_NO_NULLS_SQL = "SELECT dataset, \"column\", null_count, null_count = 0 AS passed, " \
    "CAST(null_count AS VARCHAR) || ' null values found' AS details FROM (" + " UNION ALL ".join(
        _null_check_sql(d, sql, QUALITY_RULES[d]["no_nulls"]) for d, sql in _processed_sql().items()) + ")"

CHECK_UNIQUE_SQL = "SELECT dataset, \"column\", duplicate_count, duplicate_count = 0 AS passed, " \
    "CAST(duplicate_count AS VARCHAR) || ' duplicate values found' AS details FROM (" + " UNION ALL ".join(
        _unique_check_sql(d, sql, QUALITY_RULES[d]["unique"]) for d, sql in _processed_sql().items()) + ")"

CHECK_FOREIGN_KEYS_SQL = f"""
WITH t AS ({STANDARDIZED_TRANSACTIONS_SQL}), c AS ({ENRICHED_CUSTOMERS_SQL}), p AS ({STANDARDIZED_PRODUCTS_SQL}),
cust AS (
  SELECT count(*) AS orphan_rows, count(DISTINCT customer_id) AS orphan_keys FROM t
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM c WHERE customer_id IS NOT NULL)
), prod AS (
  SELECT count(*) AS orphan_rows, count(DISTINCT product_id) AS orphan_keys FROM t
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM p WHERE product_id IS NOT NULL)
)
SELECT 'processed_transactions' AS dataset, 'customer_id' AS "column", 'processed_customers' AS referenced_dataset,
       'customer_id' AS referenced_column, orphan_rows, orphan_keys, orphan_rows = 0 AS passed,
       CAST(orphan_rows AS VARCHAR) || ' rows without a referenced record' AS details FROM cust
UNION ALL
SELECT 'processed_transactions', 'product_id', 'processed_products', 'product_id', orphan_rows, orphan_keys,
       orphan_rows = 0, CAST(orphan_rows AS VARCHAR) || ' rows without a referenced record' FROM prod
"""

UNMAPPED_VALUES_SQL = f"""
WITH c AS ({ENRICHED_CUSTOMERS_SQL})
SELECT 'payment_method' AS field, p.payment_method AS value, count(*) AS rows
FROM pos_transactions p
WHERE p.payment_method IS NOT NULL AND p.payment_method NOT IN ('credit_card', 'credit card', 'creditcard',
  'debit_card', 'debit card', 'debitcard', 'digital_wallet', 'digital wallet', 'digitalwallet', 'cash')
GROUP BY p.payment_method
UNION ALL
SELECT 'country', country, count(*) FROM c WHERE country IS NOT NULL AND region IS NULL GROUP BY country
ORDER BY field, rows DESC, value
"""

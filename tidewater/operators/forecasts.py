"""What sells together, and what each category will sell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions import exact_amount
from tidewater.operators.access import SALES_BY_CATEGORY_SQL
from tidewater.sources.tables import stored

#: The till account that customers without a card share.
WALK_IN = "CUST0000"
#: Months that a forecast learns from, and months forecast for the backtest and ahead.
LEARNED_MONTHS, TESTED_MONTHS, MONTHS_AHEAD = 12, 3, 3


def product_affinity(transactions: DataFrame, shared_account: str = WALK_IN) -> DataFrame:
    """Pairs of products bought by one customer on one day, with their lift.

    A basket holds a customer's distinct products of a day.  Rows without a
    customer, date or product, and those of the shared account, are left out.
    """
    bought = transactions.where((F.col("customer_id") != shared_account) & F.col("transaction_date").isNotNull() & F.col("product_id").isNotNull())
    baskets = stored(bought.select("customer_id", F.to_date("transaction_date").alias("day"), "product_id").distinct(), "baskets")
    total = baskets.select("customer_id", "day").distinct().count()
    singles = baskets.groupBy("product_id").agg(F.count("*").alias("baskets"))
    side = lambda name: baskets.withColumnRenamed("product_id", f"product_{name}")
    pairs = side("a").join(side("b"), ["customer_id", "day"]).where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("basket_count"))
    for name in ("a", "b"):
        pairs = pairs.join(singles.toDF(f"product_{name}", f"baskets_{name}"), f"product_{name}")
    lift = F.col("basket_count").cast("double") * total / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return pairs.select("product_a", "product_b", "basket_count", "baskets_a", "baskets_b", lift.alias("lift"))


def category_sales_forecast(sales: DataFrame) -> DataFrame:
    """Monthly sales per category, forecast as the mean of the twelve months before.

    The latest month is incomplete and never learned from.  The three months
    before it are forecast from what came before them and set beside the actual
    sales, which shows how far the forecast of the latest and the next two
    months can be trusted.  A month without sales counts as 0; months before
    the first one count as nothing.
    """
    month = F.substring_index("month_year", "-", 1).cast("int") * 12 + F.substring_index("month_year", "-", -1).cast("int") - 1
    sales = stored(sales.select("product_category", month.alias("month"), exact_amount("total_sales").alias("sales")), "category-sales")
    first, latest = sales.agg(F.min("month"), F.max("month")).first()
    if latest is None:
        first = latest = 0

    def mean_before(end: int) -> F.Column:
        begin = max(first, end - LEARNED_MONTHS)
        held = F.sum(F.when((F.col("month") >= begin) & (F.col("month") < end), F.col("sales"))).cast("double")
        return F.coalesce(held / max(1, end - begin), F.lit(0.0))

    tested, ahead = mean_before(latest - TESTED_MONTHS), mean_before(latest)
    months = []
    for at in range(latest - TESTED_MONTHS, latest + MONTHS_AHEAD):
        known = at < latest
        actual = F.coalesce(F.sum(F.when(F.col("month") == at, F.col("sales"))).cast("double"), F.lit(0.0)) if known else F.lit(None).cast("double")
        months.append(F.struct(F.lit(f"{at // 12:04d}-{at % 12 + 1:02d}").alias("month_year"), F.lit(known).alias("backtest"),
                               (tested if known else ahead).alias("forecast_sales"), actual.alias("actual_sales")))
    return sales.groupBy("product_category").agg(F.array(*months).alias("months")).select("product_category", F.inline("months"))


# Reference SQL (DuckDB dialect) over the source tables.
PRODUCT_AFFINITY_SQL = f"""
WITH baskets AS (
  SELECT DISTINCT customer_id, CAST(transaction_date AS DATE) AS day, product_id FROM pos_transactions
  WHERE customer_id <> '{WALK_IN}' AND transaction_date IS NOT NULL AND product_id IS NOT NULL
), singles AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS basket_count
  FROM baskets a JOIN baskets b ON a.customer_id = b.customer_id AND a.day = b.day AND a.product_id < b.product_id GROUP BY ALL
)
SELECT product_a, product_b, basket_count, a.n AS baskets_a, b.n AS baskets_b,
       CAST(basket_count AS DOUBLE) * (SELECT count(*) FROM (SELECT DISTINCT customer_id, day FROM baskets)) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN singles a ON a.product_id = product_a JOIN singles b ON b.product_id = product_b
"""

CATEGORY_SALES_FORECAST_SQL = f"""
WITH sales AS (
  SELECT product_category, CAST(month_year || '-01' AS DATE) AS month, total_sales FROM ({SALES_BY_CATEGORY_SQL})
), ends AS (SELECT min(month) AS first, max(month) AS latest FROM sales),
wanted AS (
  SELECT product_category, first, latest, CAST(latest + to_months(CAST(step AS INTEGER)) AS DATE) AS month, step < 0 AS backtest,
         CAST(latest - to_months(CASE WHEN step < 0 THEN 3 ELSE 0 END) AS DATE) AS origin
  FROM (SELECT DISTINCT product_category FROM sales), ends, range(-3, 3) AS steps(step)
)
SELECT w.product_category, strftime(w.month, '%Y-%m') AS month_year, backtest,
       coalesce(sum(s.total_sales) FILTER (s.month < origin AND s.month >= origin - INTERVAL 12 MONTH), 0)
         / greatest(1, least(12, date_diff('month', first, origin))) AS forecast_sales,
       CASE WHEN backtest THEN coalesce(sum(s.total_sales) FILTER (s.month = w.month), 0) END AS actual_sales
FROM wanted w JOIN sales s USING (product_category) GROUP BY w.product_category, w.month, backtest, origin, first
"""

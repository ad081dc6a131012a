"""Raw zone to process zone: cleaning and enrichment of the three source tables.

Every function keeps one output row per input row; repeats and corrections
stay, because deduplication is a business decision that belongs downstream.
All rules are native column expressions, so each transform is a single
map-only stage fused into whole-stage code generation.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions import band_below, floored_days, lookup, nan_to_null, title_case, year_month

# Till spellings of each payment label; matching is exact (case and spaces matter).
PAYMENT_SPELLINGS = {
    "credit_card": "Credit Card",
    "credit card": "Credit Card",
    "creditcard": "Credit Card",
    "debit_card": "Debit Card",
    "debit card": "Debit Card",
    "debitcard": "Debit Card",
    "digital_wallet": "Digital Wallet",
    "digital wallet": "Digital Wallet",
    "digitalwallet": "Digital Wallet",
    "cash": "Cash",
}

# Amount bands: below 20 Low, below 50 Medium, otherwise (missing included) High.
AMOUNT_BANDS = [(20, "Low"), (50, "Medium")]
AMOUNT_OTHERWISE = "High"

# Country aliases normalised to one name; other values pass unchanged.
COUNTRY_ALIASES = {
    "USA": "United States",
    "US": "United States",
    "U.S.A.": "United States",
    "UK": "United Kingdom",
    "U.K.": "United Kingdom",
}

# Region of each normalised country; other countries have no region.
COUNTRY_REGIONS = {
    "United States": "North America",
    "Canada": "North America",
    "United Kingdom": "Europe",
    "Germany": "Europe",
    "France": "Europe",
}

# Tenure segments in days: below 90 New, below 365 Regular, otherwise Loyal.
TENURE_BANDS = [(90, "New"), (365, "Regular")]
TENURE_OTHERWISE = "Loyal"
TENURE_AS_OF = datetime(2024, 1, 1)

# Price tiers: below 20 Budget, below 50 Standard, otherwise Premium.
PRICE_BANDS = [(20, "Budget"), (50, "Standard")]
PRICE_OTHERWISE = "Premium"

TRANSACTION_COLUMNS = ["transaction_id", "customer_id", "transaction_date", "product_id",
                       "amount", "payment_method", "source_file", "loaded_at"]


def lookup_payment(raw: F.Column, payment_spellings=PAYMENT_SPELLINGS) -> F.Column:
    """Payment label of a till spelling; NULL for any other value."""
    return lookup(raw, payment_spellings)


def standardize_transactions(tx: DataFrame, payment_spellings=PAYMENT_SPELLINGS,
                             amount_bands=AMOUNT_BANDS, amount_otherwise=AMOUNT_OTHERWISE) -> DataFrame:
    """Normalise payment spellings, add calendar parts (Monday = 0) and an amount band.

    Unknown payment spellings become NULL; NaN amounts become NULL and, like
    other missing amounts, fall into the last band.
    """
    amount = nan_to_null("amount")
    ts = F.col("transaction_date")
    passthrough = [c for c in tx.columns if c not in ("amount", "payment_method")]
    out = tx.select(
        *[F.col(c) for c in passthrough],
        amount.alias("amount"),
        lookup("payment_method", payment_spellings).alias("payment_method"),
    )
    out = out.withColumns({
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "day_of_week": F.weekday(ts),
        "amount_category": band_below("amount", amount_bands, amount_otherwise),
    })
    ordered = [c for c in tx.columns] + ["year", "month", "day", "day_of_week", "amount_category"]
    return out.select(*ordered)


def parse_signup_date(c) -> F.Column:
    """Trimmed ``yyyy-MM-dd`` text as a midnight timestamp; invalid text gives NULL."""
    return F.try_to_date(F.trim(c), "yyyy-MM-dd").cast("timestamp_ntz")


def enrich_customers(customers: DataFrame, as_of: datetime = TENURE_AS_OF,
                     tenure_bands=TENURE_BANDS, tenure_otherwise=TENURE_OTHERWISE,
                     country_aliases=COUNTRY_ALIASES, regions=COUNTRY_REGIONS) -> DataFrame:
    """Parse sign-up dates, derive tenure and segment, normalise countries and add regions."""
    country = lookup("country", country_aliases, keep_unmatched=True)
    out = customers.withColumns({
        "signup_date": parse_signup_date(F.col("signup_date")),
        "country": country,
    })
    tenure = floored_days("signup_date", as_of)
    out = out.withColumns({
        "tenure_days": tenure,
        "customer_segment": band_below(tenure, tenure_bands, tenure_otherwise),
        "region": lookup("country", regions),
    })
    return out


def standardize_products(products: DataFrame, price_bands=PRICE_BANDS,
                         price_otherwise=PRICE_OTHERWISE) -> DataFrame:
    """Title-case categories, band prices into tiers and label availability."""
    price = nan_to_null("price")
    in_stock = F.col("in_stock")
    return products.withColumns({
        "category": title_case("category"),
        "price": price,
    }).withColumns({
        "price_tier": band_below("price", price_bands, price_otherwise),
        "availability": F.when(in_stock, "In Stock").when(~in_stock, "Out of Stock"),
    })


def transaction_product_view(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Cleaned transactions left-joined to their product's name, category and tier.

    A product id with two catalogue records doubles its sales; a null or
    unknown id keeps the row with null product columns.  The join is a plain
    equi-join: adaptive execution broadcasts the catalogue when its measured
    size is small and falls back to a sort-merge join (with skew splitting)
    when it is not.
    """
    dim = products.select("product_id", "product_name", "category", "price_tier")
    joined = transactions.join(dim, on="product_id", how="left")
    cols = transactions.columns + ["product_name", "category", "price_tier"]
    return joined.select(*cols).withColumn("month_year", year_month("transaction_date"))


def current_transactions(transactions: DataFrame) -> DataFrame:
    """One row per transaction id: the latest delivery, so re-sends collapse and corrections win.

    The latest ``loaded_at`` wins; remaining ties (exact re-sends) are broken
    by the other columns so the choice is deterministic.  Picking the row is a
    combinable ``max``, so an id delivered many times is reduced map-side
    before the shuffle.  Adds ``deliveries``, the number of rows seen for the id.
    """
    others = [c for c in transactions.columns if c not in ("transaction_id", "loaded_at")]
    picked = (transactions.groupBy("transaction_id")
              .agg(F.max(F.struct("loaded_at", *others)).alias("r"), F.count(F.lit(1)).alias("deliveries")))
    return picked.select("transaction_id", *[F.col(f"r.{c}").alias(c) for c in transactions.columns
                                             if c != "transaction_id"], "deliveries")


# Reference SQL (DuckDB dialect) over the source tables, used to check the cleaning rules.
STANDARDIZED_TRANSACTIONS_SQL = """
SELECT transaction_id, customer_id, transaction_date, product_id,
       CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
       CASE payment_method
         WHEN 'credit_card' THEN 'Credit Card' WHEN 'credit card' THEN 'Credit Card'
         WHEN 'creditcard' THEN 'Credit Card'
         WHEN 'debit_card' THEN 'Debit Card' WHEN 'debit card' THEN 'Debit Card'
         WHEN 'debitcard' THEN 'Debit Card'
         WHEN 'digital_wallet' THEN 'Digital Wallet' WHEN 'digital wallet' THEN 'Digital Wallet'
         WHEN 'digitalwallet' THEN 'Digital Wallet'
         WHEN 'cash' THEN 'Cash' END AS payment_method,
       source_file, loaded_at,
       CAST(year(transaction_date) AS INTEGER) AS year,
       CAST(month(transaction_date) AS INTEGER) AS month,
       CAST(day(transaction_date) AS INTEGER) AS day,
       CAST(isodow(transaction_date) - 1 AS INTEGER) AS day_of_week,
       CASE WHEN amount < 20 AND NOT isnan(amount) THEN 'Low'
            WHEN amount < 50 AND NOT isnan(amount) THEN 'Medium'
            ELSE 'High' END AS amount_category
FROM pos_transactions
"""

ENRICHED_CUSTOMERS_SQL = """
WITH parsed AS (
  SELECT customer_id, first_name, last_name, email,
         CAST(try_strptime(trim(signup_date), '%Y-%m-%d') AS TIMESTAMP) AS signup_date,
         CASE WHEN country IN ('USA', 'US', 'U.S.A.') THEN 'United States'
              WHEN country IN ('UK', 'U.K.') THEN 'United Kingdom'
              ELSE country END AS country
  FROM crm_customers
), tenure AS (
  SELECT *, CAST(floor((epoch_us(TIMESTAMP '2024-01-01 00:00:00') - epoch_us(signup_date))
                       / 86400000000.0) AS BIGINT) AS tenure_days
  FROM parsed
)
SELECT customer_id, first_name, last_name, email, signup_date, country, tenure_days,
       CASE WHEN tenure_days < 90 THEN 'New' WHEN tenure_days < 365 THEN 'Regular'
            ELSE 'Loyal' END AS customer_segment,
       CASE WHEN country IN ('United States', 'Canada') THEN 'North America'
            WHEN country IN ('United Kingdom', 'Germany', 'France') THEN 'Europe' END AS region
FROM tenure
"""

STANDARDIZED_PRODUCTS_SQL = r"""
WITH cleaned AS (
  SELECT product_id, product_name,
         CASE WHEN category IS NULL THEN NULL ELSE array_to_string(list_transform(
           regexp_extract_all(category, '\PL*\pL*'),
           lambda x: regexp_extract(x, '^\PL*')
                || upper(substr(x, length(regexp_extract(x, '^\PL*')) + 1, 1))
                || lower(substr(x, length(regexp_extract(x, '^\PL*')) + 2))), '') END AS category,
         CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
         in_stock
  FROM inventory_products
)
SELECT product_id, product_name, category, price, in_stock,
       CASE WHEN price < 20 THEN 'Budget' WHEN price < 50 THEN 'Standard'
            ELSE 'Premium' END AS price_tier,
       CASE WHEN in_stock THEN 'In Stock' WHEN NOT in_stock THEN 'Out of Stock' END AS availability
FROM cleaned
"""

TRANSACTION_PRODUCT_VIEW_SQL = f"""
WITH t AS ({STANDARDIZED_TRANSACTIONS_SQL}), p AS ({STANDARDIZED_PRODUCTS_SQL})
SELECT t.*, p.product_name, p.category, p.price_tier,
       strftime(t.transaction_date, '%Y-%m') AS month_year
FROM t LEFT JOIN p ON t.product_id = p.product_id
"""

CURRENT_TRANSACTIONS_SQL = f"""
WITH t AS ({STANDARDIZED_TRANSACTIONS_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC NULLS LAST,
           customer_id DESC NULLS LAST, transaction_date DESC NULLS LAST, product_id DESC NULLS LAST,
           amount DESC NULLS LAST, payment_method DESC NULLS LAST, source_file DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY transaction_id) AS deliveries
  FROM t
)
SELECT transaction_id, customer_id, transaction_date, product_id, amount, payment_method, source_file,
       loaded_at, year, month, day, day_of_week, amount_category, deliveries
FROM ranked WHERE rn = 1
"""

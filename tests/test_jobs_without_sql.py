"""Jobs whose result SQL cannot state exactly, checked against brute-force versions."""

from collections import Counter

from tidewater.plans import jobs
from tidewater.sources.tables import read_source


def test_category_trends_cells_equal_monthly_totals(spark, sf01):
    wide = jobs.category_trends(spark, sf01).collect()
    long = {(r.month_year, r.product_category or "(blank)"): r.total_sales
            for r in jobs.sales_by_category(spark, sf01).collect()}
    months = {m for m, _ in long}
    assert sorted(r.month_year for r in wide) == sorted(months)
    for row in wide:
        cells = row.asDict()
        month = cells.pop("month_year")
        for category, value in cells.items():
            assert value == long.get((month, category), 0.0)


def test_masked_customers_keep_rows_and_hide_addresses(spark, sf01):
    from tidewater.functions import mask_text
    plain = jobs.enrich_customers(spark, sf01).collect()
    masked = jobs.mask_customer_columns(spark, sf01).collect()

    def without_email(row):
        return tuple(v for k, v in row.asDict().items() if k != "email")

    assert Counter(map(without_email, plain)) == Counter(map(without_email, masked))
    emails = jobs.enrich_customers(spark, sf01).select("email").distinct()
    mapping = {r.email: r.m for r in emails.select("email", mask_text("email").alias("m")).collect()}
    for original, m in mapping.items():
        if original is None:
            assert m is None
            continue
        assert original not in m and original.split("@")[0].lower() not in m.lower()
    non_null = [m for o, m in mapping.items() if o is not None]
    assert len(set(non_null)) == len(non_null)
    assert Counter(r.email for r in masked) == Counter(mapping[r.email] for r in plain)


def test_preview_and_product_join_are_sub_collections(spark, sf001):
    processed = Counter(tuple(r) for r in jobs.standardize_transactions(spark, sf001).collect())
    preview = Counter(tuple(r) for r in jobs.sql_preview(spark, sf001).collect())
    assert sum(preview.values()) == min(10, sum(processed.values()))
    assert all(processed[row] >= n for row, n in preview.items())
    tx = jobs.standardize_transactions(spark, sf001)
    products = jobs.standardize_products(spark, sf001)
    full = Counter(tuple(r) for r in tx.join(products, "product_id").select(
        "transaction_id", "customer_id", "amount", "product_name", "category").collect())
    sample = Counter(tuple(r) for r in jobs.sql_product_join(spark, sf001).collect())
    assert sum(sample.values()) == min(20, sum(full.values()))
    assert all(full[row] >= n for row, n in sample.items())


def test_validation_runs_repeat_the_single_checks(spark, sf01):
    runs = {r.dataset: r for r in jobs.validate_quality(spark, sf01).collect()}
    nulls = {(r.dataset, r.column): (r.passed, r.details) for r in jobs.check_no_nulls(spark, sf01).collect()}
    unique = {(r.dataset, r.column): (r.passed, r.details) for r in jobs.check_unique(spark, sf01).collect()}
    assert sum(len(r.checks) for r in runs.values()) == 14
    for dataset, run in runs.items():
        for check in run.checks:
            source = nulls if check.check == "no_nulls" else unique
            assert source[(dataset, check.column)] == (check.passed, check.details)
    counts = {"processed_transactions": read_source(spark, sf01, "pos_transactions").count(),
              "processed_customers": read_source(spark, sf01, "crm_customers").count(),
              "processed_products": read_source(spark, sf01, "inventory_products").count()}
    assert {d: r.row_count for d, r in runs.items()} == counts


def test_metadata_capture_records_the_written_tables(spark, sf001):
    records = {r.object_name: r for r in jobs.dataset_metadata_capture(spark, sf001).collect()}
    assert set(records) == {"sales/transactions.csv", "crm/customers.csv", "inventory/products.csv"}
    tx = read_source(spark, sf001, "pos_transactions")
    rec = records["sales/transactions.csv"]
    assert rec.rows == tx.count() and rec.columns == tx.columns and rec.format == "csv"
    assert rec.column_types["transaction_date"] == "timestamp_ntz"
    assert set(rec.tags) == {"description", "source_system", "data_owner", "update_frequency",
                             "data_classification"}


def test_published_masked_summary_equals_masked_summary(spark, sf001):
    from tidewater.functions import mask_text
    expected = jobs.customer_summary(spark, sf001).withColumn("email", mask_text("email"))
    got = jobs.publish_masked_customer_summary(spark, sf001)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_current_transactions_keep_one_latest_row_per_id(spark, sf01):
    current = jobs.current_transactions(spark, sf01)
    rows = current.collect()
    assert len(rows) == len({r.transaction_id for r in rows})
    assert sum(r.deliveries for r in rows) == read_source(spark, sf01, "pos_transactions").count()
    latest = {}
    for r in jobs.standardize_transactions(spark, sf01).collect():
        if r.transaction_id not in latest or r.loaded_at > latest[r.transaction_id]:
            latest[r.transaction_id] = r.loaded_at
    assert all(r.loaded_at == latest[r.transaction_id] for r in rows)


def test_late_arrivals_cover_every_dated_row(spark, sf01):
    report = jobs.late_arrivals(spark, sf01).collect()
    dated = jobs.standardize_transactions(spark, sf01).where("transaction_date IS NOT NULL").count()
    assert sum(r.transaction_count for r in report) == dated
    assert all(0 <= r.late_count <= r.transaction_count for r in report)

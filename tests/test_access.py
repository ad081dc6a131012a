from datetime import datetime

from tidewater.operators import access, process
from tidewater.schemas import CRM_CUSTOMERS, INVENTORY_PRODUCTS, POS_TRANSACTIONS


def tx(spark, rows):
    data = [(tid, cust, d, prod, amount, "cash", "sales/f.csv", datetime(2024, 3, 1))
            for tid, cust, d, prod, amount in rows]
    return process.standardize_transactions(spark.createDataFrame(data, POS_TRANSACTIONS))


def products(spark, rows):
    return process.standardize_products(spark.createDataFrame(rows, INVENTORY_PRODUCTS))


def test_sales_by_category_counts_repeats_and_drops_null_groups(spark):
    d = datetime(2024, 1, 10)
    t = tx(spark, [(1, "C1", d, "P1", 10.0), (1, "C1", d, "P1", 10.0), (2, "C1", d, "P1", None),
                   (3, "C1", None, "P1", 5.0), (4, "C1", d, "P2", None), (5, "C1", d, "P3", 1.0)])
    p = products(spark, [("P1", "a", "books", 5.0, True), ("P2", "b", "", 5.0, True),
                         ("P3", "c", None, 5.0, True)])
    out = {(r.product_category, r.month_year): r
           for r in access.sales_by_category(process.transaction_product_view(t, p)).collect()}
    assert set(out) == {("Books", "2024-01"), ("", "2024-01")}
    books = out[("Books", "2024-01")]
    assert (books.total_sales, books.average_sale, books.transaction_count, books.unique_transaction_count) == (
        20.0, 10.0, 2, 2)
    empty = out[("", "2024-01")]
    assert (empty.total_sales, empty.average_sale, empty.transaction_count) == (0.0, None, 0)


def test_customer_summary_fan_out_and_scores(spark):
    d = datetime(2024, 1, 21)
    t = tx(spark, [(i, "C1", d, "P1", 80.0) for i in range(15)]
           + [(100, "C2", datetime(2024, 1, 30, 12), "P1", None), (101, None, d, "P1", 5.0)])
    # Made-up CRM record, delivered twice.
    crm = process.enrich_customers(spark.createDataFrame(
        [("C1", "A", "B", "a@x", "2023-01-01", "US"), ("C1", "A", "B", "a@x", "2023-01-01", "US")],
        CRM_CUSTOMERS))
    out = access.customer_summary(t, crm).collect()
    c1 = [r for r in out if r.customer_id == "C1"]
    assert len(c1) == 2 and c1[0] == c1[1]
    assert c1[0].transaction_count == 15 and c1[0].total_spend == 1200.0
    assert c1[0].days_since_last_purchase == 10 and c1[0].rfm_segment == "3-Recent_3-Frequent_3-High"
    (c2,) = [r for r in out if r.customer_id == "C2"]
    assert c2.total_spend == 0.0 and c2.average_spend is None and c2.first_name is None
    assert c2.days_since_last_purchase == 0 and c2.rfm_segment == "3-Recent_1-Rare_1-Low"
    assert all(r.customer_id is not None for r in out)


def test_product_performance_mean_ranks_and_shares(spark):
    d = datetime(2024, 1, 5)
    counts = {"P1": 9, "P2": 7, "P3": 7, "P4": 3}
    rows, i = [], 0
    for prod, n in counts.items():
        for _ in range(n):
            rows.append((i, "C1", d, prod, 10.0))
            i += 1
    rows += [(999, "C1", d, "P9", 1.0), (1000, "C1", d, "P5", 0.0)]
    t = tx(spark, rows)
    p = products(spark, [(k, k, "toys", 5.0, True) for k in counts]
                 + [("P5", "zero", "empty", 1.0, True), ("P5", "zero2", "empty", 1.0, True)])
    out = {(r.product_id, r.product_name): r for r in access.product_performance(t, p).collect()}
    assert [out[(k, k)].sales_rank_in_category for k in counts] == [1.0, 2.5, 2.5, 4.0]
    assert abs(sum(out[(k, k)].percent_of_category_sales for k in counts) - 100.0) < 1e-9
    dup = [r for (pid, _), r in out.items() if pid == "P5"]
    assert len(dup) == 2 and all(r.sales_count == 2 for r in dup)
    assert all(r.percent_of_category_sales is None for r in dup)
    orphan = out[("P9", None)]
    assert orphan.sales_rank_in_category is None and orphan.percent_of_category_sales is None
    assert orphan.sales_count == 1 and orphan.total_revenue == 1.0


def test_approx_distinct_is_close_and_bounded(spark, sf01):
    from tidewater.plans import jobs
    exact = {(r[0], r[1]): r[5] for r in jobs.sales_by_category(spark, sf01).collect()}
    approx = jobs.approx_sales_by_category(spark, sf01).collect()
    assert len(approx) == len(exact)
    close = sum(1 for r in approx if abs(r[5] - exact[(r[0], r[1])]) <= 0.05 * exact[(r[0], r[1])])
    assert close >= 0.95 * len(approx)
    assert all(1 <= r[5] for r in approx)

from datetime import datetime

from tidewater.operators import process
from tidewater.schemas import CRM_CUSTOMERS, INVENTORY_PRODUCTS, POS_TRANSACTIONS


def tx_rows(spark, rows):
    full = [(i, "CUST0001", d, p, a, m, "sales/f.csv", datetime(2024, 2, 1)) for i, (d, p, a, m) in enumerate(rows)]
    return spark.createDataFrame(full, POS_TRANSACTIONS)


def test_standardize_transactions_rules(spark):
    monday, sunday = datetime(2024, 1, 1, 8), datetime(2024, 1, 7, 23)
    rows = [
        (monday, "PROD001", 19.99, "credit_card"), (sunday, "PROD001", 20.0, "credit card"),
        (datetime(2024, 2, 29), "PROD001", 50.0, "creditcard"), (None, "PROD001", float("nan"), "Cash"),
        (monday, None, None, " credit_card"), (monday, "PROD001", -3.0, "cash"),
        (monday, "PROD001", 49.99, "digitalwallet"), (monday, "PROD001", 10.0, ""),
        (monday, "PROD001", 10.0, None), (monday, "PROD001", 10.0, "voucher"),
    ]
    out = process.standardize_transactions(tx_rows(spark, rows)).orderBy("transaction_id").collect()
    assert [r.payment_method for r in out] == ["Credit Card", "Credit Card", "Credit Card", None, None, "Cash",
                                               "Digital Wallet", None, None, None]
    assert [r.amount_category for r in out] == ["Low", "Medium", "High", "High", "High", "Low", "Medium",
                                                "Low", "Low", "Low"]
    assert out[0].day_of_week == 0 and out[1].day_of_week == 6
    assert (out[2].year, out[2].month, out[2].day) == (2024, 2, 29)
    assert out[3].amount is None and out[3].year is None and out[3].day_of_week is None
    assert list(out[0].asDict()) == process.TRANSACTION_COLUMNS + ["year", "month", "day", "day_of_week",
                                                                   "amount_category"]


def test_enrich_customers_rules(spark):
    # Made-up CRM records, some with deliberately invalid dates.
    rows = [
        ("C1", "A", "B", "a@x", "2023-12-31", "USA"), ("C2", "A", "B", "a@x", " 2023-10-03 ", "U.K."),
        ("C3", "A", "B", "a@x", "2023-10-02", "Canada"), ("C4", "A", "B", "a@x", "2023-01-01", "Japan"),
        ("C5", "A", "B", "a@x", "2023-02-30", "usa"), ("C6", "A", "B", "a@x", "N/A", None),
        ("C7", "A", "B", "a@x", "", " Germany"), ("C8", "A", "B", "a@x", "2024-03-01", "France"),
        ("C9", "A", "B", "a@x", "31/12/2022", "US"),
    ]
    out = {r.customer_id: r for r in process.enrich_customers(spark.createDataFrame(rows, CRM_CUSTOMERS)).collect()}
    assert out["C1"].tenure_days == 1 and out["C1"].customer_segment == "New"
    assert out["C1"].country == "United States" and out["C1"].region == "North America"
    assert out["C2"].tenure_days == 90 and out["C2"].customer_segment == "Regular"
    assert out["C3"].tenure_days == 91
    assert out["C4"].tenure_days == 365 and out["C4"].customer_segment == "Loyal" and out["C4"].region is None
    for bad in ("C5", "C6", "C7", "C9"):
        assert out[bad].signup_date is None and out[bad].tenure_days is None
        assert out[bad].customer_segment == "Loyal"
    assert out["C5"].country == "usa" and out["C7"].country == " Germany" and out["C7"].region is None
    assert out["C8"].tenure_days == -60 and out["C8"].customer_segment == "New"
    assert out["C2"].signup_date == datetime(2023, 10, 3)


def test_standardize_products_rules(spark):
    rows = [("P1", "n", "home-garden", 19.99, True), ("P2", "n", "kid's TOYS", 20.0, False),
            ("P3", "n", None, 50.0, None), ("P4", "n", "", float("nan"), True), ("P5", "n", "3d tv", -1.0, True)]
    out = {r.product_id: r for r in
           process.standardize_products(spark.createDataFrame(rows, INVENTORY_PRODUCTS)).collect()}
    assert [out[k].category for k in ("P1", "P2", "P3", "P4", "P5")] == [
        "Home-Garden", "Kid'S Toys", None, "", "3D Tv"]
    assert [out[k].price_tier for k in ("P1", "P2", "P3", "P4", "P5")] == [
        "Budget", "Standard", "Premium", "Premium", "Budget"]
    assert [out[k].availability for k in ("P1", "P2", "P3")] == ["In Stock", "Out of Stock", None]
    assert out["P4"].price is None


def test_view_fans_out_duplicates_and_keeps_unmatched(spark):
    tx = process.standardize_transactions(tx_rows(spark, [
        (datetime(2024, 1, 5), "P1", 10.0, "cash"), (datetime(2024, 1, 5), "P9", 10.0, "cash"),
        (None, None, 10.0, "cash")]))
    products = process.standardize_products(spark.createDataFrame(
        [("P1", "one", "a", 1.0, True), ("P1", "uno", "b", 1.0, True), (None, "x", "c", 1.0, True)],
        INVENTORY_PRODUCTS))
    view = process.transaction_product_view(tx, products).collect()
    assert len(view) == 4
    assert sorted(r.product_name for r in view if r.product_id == "P1") == ["one", "uno"]
    unmatched = [r for r in view if r.product_id != "P1"]
    assert all(r.product_name is None for r in unmatched)
    assert {r.month_year for r in view} == {"2024-01", None}

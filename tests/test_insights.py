from pyspark.sql import functions as F

from tidewater.operators import insights


def summary(spark, rows):
    schema = ("customer_id string, transaction_count bigint, total_spend double, average_spend double, "
              "customer_segment string, rfm_segment string")
    return spark.createDataFrame(rows, schema)


def test_segment_shares_sum_to_100_and_skip_null_segments(spark):
    s = summary(spark, [("a", 2, 10.0, 5.0, "New", "x"), ("b", 3, 30.0, None, "New", "x"),
                        ("c", 1, 60.0, 60.0, "Loyal", "y"), ("d", 1, 99.0, 99.0, None, "y")])
    out = {r.customer_segment: r for r in insights.segment_analysis(s).collect()}
    assert set(out) == {"New", "Loyal"}
    assert out["New"].average_spend == 5.0 and out["New"].transaction_count == 5
    assert abs(sum(r.percent_of_customers for r in out.values()) - 100) < 1e-9
    assert abs(sum(r.percent_of_revenue for r in out.values()) - 100) < 1e-9
    ltv = {r.customer_segment: r for r in insights.segment_lifetime_value(s).collect()}
    assert ltv["New"].avg_transaction_value == 40.0 / 5


def test_zero_revenue_share_is_null(spark):
    s = summary(spark, [("a", 1, 0.0, None, "New", "x")])
    (row,) = insights.rfm_segment_analysis(s).collect()
    assert row.percent_revenue is None and row.percent_customers == 100.0


def test_top_k_ties_and_recommendations(spark):
    perf = spark.createDataFrame(
        [("P2", "b", "x", 1, 10.0, 10.0), ("P1", "a", "x", 1, 10.0, 10.0), ("P3", "c", "y", 1, 5.0, 5.0)],
        "product_id string, product_name string, category string, sales_count bigint, "
        "total_revenue double, average_price double")
    assert [r.product_id for r in insights.top_products(perf, k=2).collect()] == ["P1", "P2"]
    eff = spark.createDataFrame([("b", 10.0, 5.0), ("a", 10.0, 5.0), ("c", None, 1.0)],
                                "category string, total_revenue double, revenue_per_product double")
    ltv = spark.createDataFrame([("Regular", 3.0), ("Loyal", 3.0)], "customer_segment string, avg_customer_value double")
    got = {r.recommendation: r.value for r in insights.recommendations(eff, ltv).collect()}
    assert got == {"top_category": "a", "valuable_segment": "Loyal", "efficient_category": "a"}
    none = insights.recommendations(eff.where(F.lit(False)), ltv.where(F.lit(False))).collect()
    assert len(none) == 3 and all(r.value is None for r in none)


def test_category_trends_fills_gaps(spark):
    sales = spark.createDataFrame([("A", "2024-01", 5.0), ("B", "2024-02", 7.0), ("", "2024-02", 1.0)],
                                  "product_category string, month_year string, total_sales double")
    out = {r.month_year: r.asDict() for r in insights.category_trends(sales).collect()}
    assert out["2024-01"] == {"month_year": "2024-01", insights.BLANK_CATEGORY_LABEL: 0.0, "A": 5.0, "B": 0.0}
    assert out["2024-02"]["B"] == 7.0 and out["2024-02"][insights.BLANK_CATEGORY_LABEL] == 1.0

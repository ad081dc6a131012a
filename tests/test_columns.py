from datetime import datetime

from pyspark.sql import functions as F

from tidewater.functions import band_above, band_below, floored_days, is_json_object, lookup, mask_text, money_sum, title_case


def test_band_edges_and_missing_values(spark):
    df = spark.createDataFrame([(19.99,), (20.0,), (49.99,), (50.0,), (-5.0,), (None,)], "x double")
    got = [r[0] for r in df.select(band_below("x", [(20, "Low"), (50, "Medium")], "High")).collect()]
    assert got == ["Low", "Medium", "Medium", "High", "Low", "High"]
    got = [r[0] for r in df.select(band_above("x", [(50, "Top"), (20, "Mid")], "Low")).collect()]
    assert got == ["Low", "Mid", "Mid", "Top", "Low", "Low"]


def test_lookup_strict_and_pass_through(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    strict = [r[0] for r in df.select(lookup("k", {"a": "A"})).collect()]
    keep = [r[0] for r in df.select(lookup("k", {"a": "A"}, keep_unmatched=True)).collect()]
    assert strict == ["A", None, None]
    assert keep == ["A", "b", None]


def test_floored_days_half_days(spark):
    as_of = datetime(2024, 1, 31)
    rows = [(datetime(2024, 1, 30, 12),), (datetime(2024, 1, 31, 12),), (datetime(2024, 1, 21),), (None,)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    got = [r[0] for r in df.select(floored_days("t", as_of)).collect()]
    assert got == [0, -1, 10, None]


def test_title_case_word_breaks(spark):
    cases = {
        "home-garden": "Home-Garden", "kid's TOYS": "Kid'S Toys", "3d tv": "3D Tv",
        "a_b": "A_B", "beauty_care": "Beauty_Care", "ÉCRAN plat": "Écran Plat", "": "",
        "Sports & outdoors": "Sports & Outdoors", "ELECTRONICS": "Electronics",
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "c string")
    got = [r[0] for r in df.select(title_case("c")).collect()]
    assert got == list(cases.values()) + [None]


def test_money_sum_is_exact_and_null_when_empty(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (None,)], "x double")
    assert df.agg(money_sum("x")).first()[0] == 0.3
    empty = spark.createDataFrame([(None,)], "x double")
    assert empty.agg(money_sum("x")).first()[0] is None


def test_mask_hides_address_and_keeps_joinability(spark):
    # Made-up addresses for the test.
    emails = ["ann@example.com", "ANN@example.com", "ghij@x.org", "12345@x.org", "ann@example.com", None]
    df = spark.createDataFrame([(e,) for e in emails], "email string")
    masked = [r[0] for r in df.select(mask_text("email")).collect()]
    for original, m in zip(emails, masked):
        if original is None:
            assert m is None
            continue
        local = original.split("@")[0]
        assert original not in m and local.lower() not in m.lower()
    assert masked[0] == masked[4]
    assert len({masked[0], masked[1], masked[2], masked[3]}) == 4
    assert df.select(F.count_distinct(mask_text("email"))).first()[0] == 4


def test_day_and_month_arithmetic_ignore_session_time_zone(spark):
    from tidewater.functions import year_month
    rows = [(datetime(2024, 3, 9, 12), datetime(2024, 3, 10, 12)), (datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 11)),
            (datetime(2024, 10, 31, 23, 59, 59, 999999), datetime(2024, 11, 3, 1, 30))]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(df.select(floored_days("a", "b"), year_month("a"), year_month("b")).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]
    assert [tuple(r) for r in results[0]] == [(1, "2024-03", "2024-03"), (0, "2024-03", "2024-03"),
                                              (2, "2024-10", "2024-11")]


def test_small_amounts_are_summed_before_rounding(spark):
    assert spark.createDataFrame([(0.004,)] * 3, "x double").repartition(3).agg(money_sum("x")).first()[0] == 0.012


def test_only_one_complete_object_is_json(spark):
    # Made-up lines: whole, torn, doubled and trailed by other text.
    lines = {'{"a":1}': True, ' {"a":[1,{}]}\t': True, "{}": True, '{"a":1}}': False, '{"a":1}] }': False, '{"a":1} {"b":2}': False, '{"a":1},{"b":2}': False, '{"a":1': False, "[1]": False, "": False, "1": False}
    rows = spark.createDataFrame([(line,) for line in lines], "line string").select("line", is_json_object("line").alias("ok")).collect()
    assert {row.line: row.ok for row in rows} == lines

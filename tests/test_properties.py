"""Property checks of the column rules against plain-Python statements of the same rules."""

from datetime import datetime, timedelta
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidewater.functions import floored_days, money_sum, title_case

ALPHABET = "aAbBkKzZéÉüÜ019 -_'&."


def python_title_case(text: str) -> str:
    out, previous_letter = [], False
    for ch in text:
        if ch.isalpha():
            out.append(ch.lower() if previous_letter else ch.upper())
            previous_letter = True
        else:
            out.append(ch)
            previous_letter = False
    return "".join(out)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=40))
def test_title_case_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    got = [r[0] for r in df.select(title_case("c")).collect()]
    assert got == [python_title_case(t) for t in texts]


moments = st.datetimes(min_value=datetime(1990, 1, 1), max_value=datetime(2040, 1, 1))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(moments, moments), min_size=1, max_size=40))
def test_floored_days_matches_timedelta(spark, pairs):
    df = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(floored_days("a", "b")).collect()]
    assert got == [(b - a) // timedelta(days=1) for a, b in pairs]


cents = st.integers(min_value=-10**9, max_value=10**9)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), cents), min_size=1, max_size=60))
def test_money_sum_is_the_exact_decimal_total(spark, values):
    amounts = [None if v is None else float(Decimal(v) / 100) for v in values]
    df = spark.createDataFrame([(a,) for a in amounts], "x double").repartition(7)
    got = df.agg(money_sum("x")).first()[0]
    present = [v for v in values if v is not None]
    assert got == (float(Decimal(sum(present)) / 100) if present else None)

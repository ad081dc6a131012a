"""Record linkage on made-up customers: misspelt and incomplete copies, frequent values, odd rows."""

import random
from datetime import date, timedelta

from tidewater.operators import linkage

SCHEMA = "customer_id string, first_name string, last_name string, signup_date date, country string"


def name(draw, syllables):
    return "".join(draw.choice(["ka", "lo", "mi", "re", "tu", "vo", "sha", "ne"]) for _ in range(syllables)).capitalize()


def people(count):
    """Customers of whom a third have one first name."""
    draw = random.Random(5)
    return [(f"c{i:04}", "Ana" if i % 3 == 0 else name(draw, 3), name(draw, 4), date(2020, 1, 1) + timedelta(draw.randrange(900)), draw.choice(["FR", "DE", "US", "IT", "ES", "PL", "SE", "NL", "BR", "JP"]))
            for i in range(count)]


def found(spark, rows):
    return {(r.customer_id, r.duplicate_id) for r in linkage.linked_customers(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_slips_and_gaps_are_found(spark):
    rows = people(900)
    copies = []
    for i, (key, first, last, day, country) in enumerate(rows[:200]):
        copies.append([(f"x{key}", first, last[:2] + last[3:], day, None), (f"x{key}", first, last, None, country),
                       (f"x{key}", first[1:], last, day, country), (f"x{key}", first, last[:-1] + "q", day, country)][i % 4])
    pairs, wanted = found(spark, rows + copies), {(copy[0][1:], copy[0]) for copy in copies}
    assert len(pairs & wanted) >= 0.9 * len(wanted) and len(pairs & wanted) >= 0.95 * len(pairs)


def test_many_copies_of_one_record_add_a_pair_each(spark):
    rows = people(600)
    again = [(f"z{i:03}", *rows[7][1:]) for i in range(300)]
    pairs = found(spark, rows + again)
    assert {("c0007", row[0]) for row in again} <= pairs and len(pairs) < 320


def test_odd_rows(spark):
    # Nothing tells these made-up records apart, and nothing says that they are one person.
    blank = [("a", None, None, None, None), ("b", None, None, None, None), ("c", " ", "", None, "FR"), ("d", "A", "B", None, None)]
    assert found(spark, people(300) + blank) == set()
    assert found(spark, []) == set() and found(spark, blank[:1]) == set()


def test_spellings_meet_after_one_slip(spark):
    held = {r.n: set(r.s) for r in spark.createDataFrame([("Mira",), ("Mra",), ("Mika",), ("M",), ("Zoe",)], "n string").select("n", linkage.spellings("n").alias("s")).collect()}
    assert held["M"] == {"M"} and held["Mira"] == {"Mira", "ira", "Mra", "Mia", "Mir"}
    assert held["Mira"] & held["Mra"] and held["Mira"] & held["Mika"] and not held["Mira"] & held["Zoe"]

"""Customers recorded twice: record linkage on misspelt or incomplete details.

Two records are compared field by field, and each field counts for or against
them being one person as much as it tells: agreement on a rare name says more
than on a frequent one.  The weights are learned without labels.  How often fields
agree by chance comes from pairs drawn at random from all different records; how often
they agree between records of one person, and how many such pairs there are,
from expectation maximisation over the candidate pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.sources.tables import stored

FIELDS = ("first_name", "last_name", "signup_date", "country")
#: What the comparison of a field can say; a field that one record lacks says nothing.
MISSING, EQUAL, FREQUENT, CLOSE, DIFFERENT = range(5)
LEVELS = (EQUAL, FREQUENT, CLOSE, DIFFERENT)
#: Agreement on a value that at least this share of the records has is a level of its own; so there are few such values.
FREQUENT_SHARE = 0.01
#: Names within this many edits are close.
EDITS = 2
#: Records of one bucket are put in a random order and paired with their neighbour.
BUCKET_ROWS = 10_000
ROUNDS = 50


def frequent_values(records: DataFrame, count: int) -> dict[str, list[str]]:
    """Per field, the values that at least FREQUENT_SHARE of the records have."""
    return {field: [r[0] for r in records.where(F.col(field).isNotNull()).groupBy(field).count().where(F.col("count") >= max(2, FREQUENT_SHARE * count)).collect()] for field in FIELDS}


def comparison(field: str, frequent: dict[str, list[str]]) -> Column:
    """How a field of records a and b compares; only names can be close."""
    a, b = F.col(f"a.{field}"), F.col(f"b.{field}")
    close = F.levenshtein(a, b, EDITS) >= 0 if field.endswith("_name") else F.lit(False)
    return F.when(a.isNull() | b.isNull(), MISSING).when(a == b, F.when(a.isin(frequent[field]), FREQUENT).otherwise(EQUAL)).when(close, CLOSE).otherwise(DIFFERENT).alias(field)


def spellings(name: str) -> Column:
    """A name and all that is left of it without one character: names one slip apart share one of them."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.concat(F.substring(name, 1, i - 1), F.substring(name, i + 1, F.length(name))))
    return F.array_distinct(F.concat(F.array(name), F.when(F.length(name) > 1, shorter).otherwise(F.array().cast("array<string>"))))


def comparisons(frequent: dict[str, list[str]]) -> list[Column]:
    """The comparisons of all fields."""
    return [comparison(field, frequent) for field in FIELDS]


def candidates(profiles: DataFrame, frequent: dict[str, list[str]]) -> DataFrame:
    """Pairs of profiles that may be one person, as (customer_id, duplicate_id) and the comparisons of FIELDS.

    A pair has the same sign-up date and one name in common, while the other
    name is at most a slip apart; or both names agree and one record has no date.
    So a frequent name alone, or a date, brings no pairs together.
    """
    pairs = []
    for name, other in (("first_name", "last_name"), ("last_name", "first_name")):
        keyed = profiles.where(F.col(name).isNotNull() & F.col(other).isNotNull() & F.col("signup_date").isNotNull()).withColumn("spelling", F.explode(spellings(other)))
        same = [F.col(f"a.{key}") == F.col(f"b.{key}") for key in (name, "signup_date", "spelling")]
        pairs.append(keyed.alias("a").join(keyed.alias("b"), [*same, F.col("a.customer_id") < F.col("b.customer_id")]))
    undated = profiles.where("signup_date IS NULL")
    same = [F.col(f"a.{key}") == F.col(f"b.{key}") for key in ("first_name", "last_name")]
    pairs.append(undated.alias("a").join(profiles.alias("b"), [*same, F.col("b.signup_date").isNotNull() | (F.col("a.customer_id") < F.col("b.customer_id"))]))
    ids = [F.least("a.customer_id", "b.customer_id").alias("customer_id"), F.greatest("a.customer_id", "b.customer_id").alias("duplicate_id")]
    compared = [pair.select(*ids, *comparisons(frequent)) for pair in pairs]
    return compared[0].unionAll(compared[1]).unionAll(compared[2]).distinct()


def chance_levels(records: DataFrame, count: int, frequent: dict[str, list[str]]) -> list[dict[int, float]]:
    """Per field, how often two records that have it are equal, close or different by chance.

    Every record is compared with its neighbour in a random order.
    """
    shuffled = Window.partitionBy(F.pmod(F.xxhash64("customer_id"), F.lit(count // BUCKET_ROWS + 1))).orderBy(F.xxhash64("customer_id", F.lit("order")), "customer_id")
    record = F.struct(*FIELDS)
    pairs = records.select(record.alias("a"), F.lead(record).over(shuffled).alias("b")).where("b IS NOT NULL")
    seen = pairs.select(*comparisons(frequent)).groupBy(*FIELDS).count().collect()
    return [_shares({level: sum(r["count"] for r in seen if r[field] == level) for level in LEVELS}) for field in FIELDS]


def _shares(counts: dict[int, float]) -> dict[int, float]:
    total = sum(counts.values()) + len(counts)
    return {MISSING: 1.0} | {level: (n + 1) / total for level, n in counts.items()}


def match_probabilities(patterns: dict[tuple[int, ...], int], chance: list[dict[int, float]], records: int) -> dict[tuple[int, ...], float]:
    """Probability that a pair with these comparisons is one person, learned from how often each pattern occurs."""
    all_pairs = max(1.0, records * (records - 1) / 2)
    same = [{MISSING: 1.0, EQUAL: 0.5, FREQUENT: 0.4, CLOSE: 0.08, DIFFERENT: 0.02} for _ in FIELDS]
    share = min(0.5, max(1, sum(patterns.values())) / all_pairs)
    found: dict[tuple[int, ...], float] = {}
    for _ in range(ROUNDS):
        for pattern in patterns:
            match, other = share, 1 - share
            for level, if_same, by_chance in zip(pattern, same, chance):
                match, other = match * if_same[level], other * by_chance[level]
            found[pattern] = match / (match + other)
        share = min(0.5, max(1e-300, sum(found[p] * n for p, n in patterns.items()) / all_pairs))
        same = [_shares({level: sum(found[p] * n for p, n in patterns.items() if p[i] == level) for level in LEVELS}) for i in range(len(FIELDS))]
    return found


def linked_customers(records: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Pairs of customer ids that are probably one person: (customer_id, duplicate_id, match_probability).

    Takes one record per customer id with the columns of FIELDS.  Blank
    details count as missing.  Records alike in every field are each paired
    with the least id among them, which stands for them all in other pairs,
    so many copies of one record add as many pairs and no more.
    """
    details = [F.nullif(F.trim(F.col(field).cast("string")), F.lit("")).alias(field) for field in FIELDS]
    held = stored(records.select("customer_id", *details).withColumn("profile", F.to_json(F.struct(*FIELDS))), "linkage-records")
    profiles = stored(held.groupBy("profile", *FIELDS).agg(F.min("customer_id").alias("customer_id")), "linkage-profiles")
    count = profiles.count()
    frequent = frequent_values(profiles, count)
    twins = held.alias("b").join(profiles.alias("a"), "profile").where("a.customer_id < b.customer_id") \
        .select("a.customer_id", F.col("b.customer_id").alias("duplicate_id"), *comparisons(frequent))
    pairs = stored(candidates(profiles.drop("profile"), frequent).unionAll(twins), "linkage-pairs")
    patterns = {tuple(r[field] for field in FIELDS): r["count"] for r in pairs.groupBy(*FIELDS).count().collect()}
    learned = match_probabilities(patterns, chance_levels(profiles, count, frequent), count)
    # There are at most 5 ** 4 patterns.
    weights = records.sparkSession.createDataFrame([(*pattern, p) for pattern, p in learned.items()], ", ".join(f"{field} int" for field in FIELDS) + ", match_probability double")
    return pairs.join(F.broadcast(weights), [*FIELDS]).where(F.col("match_probability") >= threshold).select("customer_id", "duplicate_id", "match_probability")

"""Reusable column rules.

Three shapes cover most business rules of the lake: ordered bands
(amount, price, tenure and RFM bands), lookups with a strict or a
pass-through miss (payment spellings, country aliases, regions) and
whole days floored between two timestamps.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL so that every later rule sees one kind of missing value."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def band_below(c: Column | str, bands: Sequence[tuple[float, str]], otherwise: str) -> Column:
    """First label whose bound the value is strictly below; missing values fall through."""
    c = _col(c)
    expr = None
    for bound, label in bands:
        expr = F.when(c < F.lit(bound), label) if expr is None else expr.when(c < F.lit(bound), label)
    return expr.otherwise(otherwise) if expr is not None else F.lit(otherwise)


def band_above(c: Column | str, bands: Sequence[tuple[float, str]], otherwise: str) -> Column:
    """First label whose bound the value reaches (>=); missing values fall through."""
    c = _col(c)
    expr = None
    for bound, label in bands:
        expr = F.when(c >= F.lit(bound), label) if expr is None else expr.when(c >= F.lit(bound), label)
    return expr.otherwise(otherwise) if expr is not None else F.lit(otherwise)


def band_at_most(c: Column | str, bands: Sequence[tuple[float, str]], otherwise: str) -> Column:
    """First label whose bound the value does not exceed (<=); missing values fall through."""
    c = _col(c)
    expr = None
    for bound, label in bands:
        expr = F.when(c <= F.lit(bound), label) if expr is None else expr.when(c <= F.lit(bound), label)
    return expr.otherwise(otherwise) if expr is not None else F.lit(otherwise)


def _map_literal(mapping: Mapping[str, str]) -> Column:
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.create_map(*pairs)


def lookup(c: Column | str, mapping: Mapping[str, str], keep_unmatched: bool = False) -> Column:
    """Exact lookup in a literal map.

    A miss gives NULL, or the input itself when ``keep_unmatched`` is set.
    """
    c = _col(c)
    found = F.try_element_at(_map_literal(mapping), c)
    return F.coalesce(found, c) if keep_unmatched else found


def ntz_literal(value: datetime) -> Column:
    """A TIMESTAMP_NTZ literal: the wall-clock value, independent of any time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def wall_clock_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a TIMESTAMP_NTZ value's wall-clock reading.

    Built from the calendar date and the time of day, so no session time zone
    (and no daylight-saving shift) enters the arithmetic.
    """
    ts = _col(ts)
    seconds = F.extract(F.lit("SECOND"), ts)
    return (F.unix_date(F.to_date(ts)).cast("bigint") * F.lit(MICROS_PER_DAY)
            + F.hour(ts).cast("bigint") * F.lit(3_600_000_000)
            + F.minute(ts).cast("bigint") * F.lit(60_000_000)
            + (seconds * F.lit(1_000_000)).cast("bigint"))


def floored_days(start: Column | str, end: Column | str | datetime) -> Column:
    """Whole days from ``start`` to ``end`` (TIMESTAMP_NTZ), floored: +12 h is 0, -12 h is -1."""
    end_col = ntz_literal(end) if isinstance(end, datetime) else _col(end)
    micros = wall_clock_micros(end_col) - wall_clock_micros(start)
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("bigint")


def year_month(ts: Column | str) -> Column:
    """``yyyy-MM`` text of a timestamp's calendar month; NULL stays NULL."""
    ts = _col(ts)
    year, month = F.year(ts), F.month(ts)
    padded = F.concat(F.lpad(year.cast("string"), 4, "0"), F.lit("-"), F.lpad(month.cast("string"), 2, "0"))
    return F.when(year < 10000, padded).when(ts.isNotNull(), F.format_string("%d-%02d", year, month))


def title_case(c: Column | str) -> Column:
    """Upper-case each letter at the start or after a non-letter, lower-case the rest.

    ``home-garden`` gives ``Home-Garden``, ``3d tv`` gives ``3D Tv`` and
    ``kid's TOYS`` gives ``Kid'S Toys``.  The text is cut before every letter
    that follows a non-letter and each piece is capitalised; unlike
    ``initcap`` this treats digits and punctuation as word breaks.
    """
    c = _col(c)
    pieces = F.split(c, r"(?<=\P{L})(?=\p{L})")
    capitalised = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))))
    return F.when(c.isNotNull(), F.array_join(capitalised, ""))


def exact_amount(c: Column | str) -> Column:
    """A money amount held as double, as a decimal with ten places; sums of it are exact."""
    return _col(c).cast("decimal(28,10)")


def money_sum(c: Column | str) -> Column:
    """Exact sum of a money column held as double, in any order of rows; NULL when every value is missing."""
    return F.sum(exact_amount(c)).cast("double")


def is_json_object(c: Column | str) -> Column:
    """Whether a text is exactly one complete JSON object, white space around it aside.

    The text is read as the first and as the last of two array items: anything
    left open or left over breaks one of the arrays or changes its length.
    Spark's parser also takes single quotes around names and values; JSON doesn't.
    """
    c = _col(c)
    first = F.json_array_length(F.concat(F.lit("["), c, F.lit(",0]")))
    last = F.json_array_length(F.concat(F.lit("[0,"), c, F.lit("]")))
    outside_strings = F.regexp_replace(c, r'"(?:[^"\\]++|\\.)*+"', "")
    return F.coalesce(F.json_object_keys(c).isNotNull() & (first == 2) & (last == 2) & ~F.contains(outside_strings, F.lit("'")), F.lit(False))


HEX_DIGITS = "0123456789abcdef"
# Replacement alphabets for a SHA-256 digest: lower-case letters g..v, and decimal digits.
MASK_LETTERS = "ghijklmnopqrstuv"


def mask_text(c: Column | str) -> Column:
    """Deterministic, joinable mask of a text value (used for e-mail addresses).

    The mask is the SHA-256 digest spelled in the letters g..v.  If that spelling
    happens to contain the local part (the text before '@', compared without
    case) the digest is spelled in decimal digits instead; a local part cannot
    consist only of g..v letters and only of digits at once, so the mask never
    reveals it.  Neither spelling holds '@', so the address never appears.
    Equal inputs give equal masks; NULL stays NULL.
    """
    c = _col(c)
    digest = F.sha2(c, 256)
    letters = F.translate(digest, HEX_DIGITS, MASK_LETTERS)
    digits = F.concat(*[
        F.lpad(F.conv(F.substring(digest, 1 + 16 * i, 16), 16, 10), 20, "0") for i in range(4)])
    local = F.lower(F.substring_index(c, "@", 1))
    return F.when(c.isNull(), F.lit(None)).when(F.instr(letters, local) > 0, digits).otherwise(letters)


def mask_text_sql(column: str) -> str:
    """SQL text of ``mask_text`` for views, which are stored as SQL."""
    digest = f"sha2({column}, 256)"
    letters = f"translate({digest}, '{HEX_DIGITS}', '{MASK_LETTERS}')"
    digits = "concat(" + ", ".join(f"lpad(conv(substring({digest}, {1 + 16 * i}, 16), 16, 10), 20, '0')" for i in range(4)) + ")"
    return f"CASE WHEN {column} IS NULL THEN NULL WHEN instr({letters}, lower(substring_index({column}, '@', 1))) > 0 THEN {digits} ELSE {letters} END"

"""Personal data replaced by format-preserving pseudonyms.

Card numbers, bank accounts, phone numbers, addresses of people and machines,
national numbers, credentials and dates are found by pattern, validated, and
permuted within their format by a keyed Feistel network.  Equal values get
equal pseudonyms in every document, so records stay linked, and texts keep
their length and layout.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Callable
from datetime import date
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import columns, small_batches

ROUNDS = 10
KINDS = ("secret", "email", "iban", "date", "ip", "card", "national_id", "phone")

_FIND = re.compile(r"""
    (?P<secret>(?<=[='":\s])(?:[0-9a-f]{32,}|[0-9A-F]{32,}|(?:AKIA|ASIA)[0-9A-Z]{16}|(?:gh[pousr]_|sk-|xox[abp]-)[0-9A-Za-z_-]{16,})(?![0-9A-Za-z])
        |(?i:(?<=password)|(?<=api_key)|(?<=apikey)|(?<=secret)|(?<=token))\s?[=:]\s?["']?[0-9A-Za-z_/+.-]{8,})
  | (?P<email>(?<![\w.+-])[\w.+%-]{1,64}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24}(?!\w))
  | (?P<iban>(?<!\w)[A-Z]{2}[0-9]{2}(?:[ ]?[0-9A-Z]{4}){2,7}(?:[ ]?[0-9A-Z]{1,3})?(?!\w))
  | (?P<date>(?<![\w.-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}[/.][0-9]{2}[/.][0-9]{4})(?![\w-]|\.[0-9]))
  | (?P<ip>(?<![\w.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\w|\.[0-9]))
  | (?P<card>(?<![\w.+-])[0-9](?:[ -]?[0-9]){12,18}(?![\w-]))
  | (?P<national_id>(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-]))
  | (?P<phone>(?<![\w+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-][0-9]{3,4}[ .-]?[0-9]{3,4}(?!\w)|\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){2,5}(?!\w))
""", re.X)
_ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿß", "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ")
_ALPHABET_OF = {letter: alphabet for alphabet in _ALPHABETS for letter in alphabet}
_FIRST_DAY, _LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()


def keyed_bytes(key: bytes, text: str, n: int) -> bytes:
    """n bytes that look random without the key; a short value's bytes come from one HMAC, more from SHAKE-256 over it."""
    seed = hmac.digest(key, text.encode(), "sha256")
    return seed[:n] if n <= len(seed) else hashlib.shake_256(seed).digest(n)


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """A keyed permutation of 0 to size - 1: a Feistel network, walked until it lands in range."""
    if size < 2:
        return value
    left_size = isqrt(size - 1) + 1
    right_size = -(-size // left_size)
    while True:
        left, right = divmod(value, right_size)
        for turn in range(ROUNDS):
            given = right if turn % 2 == 0 else left
            mixed = int.from_bytes(keyed_bytes(key, f"{kind} {size} {turn} {given}", 16 + size.bit_length() // 8), "big")
            if turn % 2 == 0:
                left = (left + mixed) % left_size
            else:
                right = (right + mixed) % right_size
        value = left * right_size + right
        if value < size:
            return value


def permute_text(text: str, key: bytes, kind: str, alphabets: dict[str, str] = _ALPHABET_OF) -> str:
    """Permute the letters and digits of a text, each within its own alphabet; the rest stays."""
    value, size = 0, 1
    for letter in text:
        if alphabet := alphabets.get(letter):
            value, size = value * len(alphabet) + alphabet.index(letter), size * len(alphabet)
    value, out = permute(value, size, key, kind), []
    for letter in reversed(text):
        if alphabet := alphabets.get(letter):
            value, at = divmod(value, len(alphabet))
            letter = alphabet[at]
        out.append(letter)
    return "".join(reversed(out))


def _refill(layout: str, symbols: str) -> str:
    """Put symbols in the places of a layout's letters and digits."""
    given = iter(symbols)
    return "".join([next(given) if c.isalnum() else c for c in layout])


def luhn_digit(digits: str) -> str:
    """The check digit that follows a card's other digits."""
    doubled = sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return str(-doubled % 10)


def _card(found: str, key: bytes) -> str | None:
    digits = re.sub("[ -]", "", found)
    if luhn_digit(digits[:-1]) != digits[-1]:
        return None
    payload = permute_text(digits[:-1], key, "card")
    return _refill(found, payload + luhn_digit(payload))


def _iban(found: str, key: bytes) -> str | None:
    held = found.replace(" ", "")
    number = lambda text: int("".join(str(int(c, 36)) for c in text))
    if number(held[4:] + held[:4]) % 97 != 1:
        return None
    account = permute_text(held[4:], key, "iban")
    return _refill(found, f"{held[:2]}{98 - number(account + held[:2] + '00') % 97:02}{account}")


def _date(found: str, key: bytes) -> str | None:
    parts = [int(part) for part in re.split(r"\D", found)]
    year_first = len(re.match(r"\d+", found).group()) == 4
    year, month, day = parts if year_first else parts[::-1]
    if not year_first and month > 12:
        month, day = day, month
    try:
        at = date(year, month, day).toordinal()
    except ValueError:
        return None
    if not _FIRST_DAY <= at <= _LAST_DAY:
        return None
    moved = date.fromordinal(_FIRST_DAY + permute(at - _FIRST_DAY, _LAST_DAY - _FIRST_DAY + 1, key, "date"))
    swapped = not year_first and parts[1] > 12
    return _refill(found, moved.strftime("%Y%m%d" if year_first else "%m%d%Y" if swapped else "%d%m%Y"))


def _ip(found: str, key: bytes) -> str | None:
    parts = [int(part) for part in found.split(".")]
    if max(parts) > 255:
        return None
    # Octets keep their number of digits, so that texts keep their length.
    ranges = [(0, 10) if part < 10 else (10, 90) if part < 100 else (100, 156) for part in parts]
    value, size = 0, 1
    for part, (low, n) in zip(parts, ranges):
        value, size = value * n + part - low, size * n
    value, out = permute(value, size, key, "ip"), []
    for low, n in reversed(ranges):
        value, at = divmod(value, n)
        out.append(str(low + at))
    return ".".join(reversed(out)) if all(len(p) == len(str(int(p))) for p in found.split(".")) else None


def _email(found: str, key: bytes) -> str:
    name, _, top = found.rpartition(".")
    return f"{permute_text(name, key, 'email')}.{top}"


def _phone(found: str, key: bytes) -> str | None:
    country = re.match(r"\+[0-9]{1,3}(?=[ .(-])", found)
    start = country.end() if country else 0
    if not 7 <= sum(c.isdigit() for c in found) <= 15:
        return None
    return found[:start] + permute_text(found[start:], key, "phone")


def _secret(found: str, key: bytes) -> str:
    lead = re.match(r"\s?[=:]\s?[\"']?", found)
    start = lead.end() if lead else 0
    value = found[start:]
    for digits in ("0123456789abcdef", "0123456789ABCDEF"):
        if set(value) <= set(digits):
            return found[:start] + permute_text(value, key, "secret", dict.fromkeys(digits, digits))
    return found[:start] + permute_text(value, key, "secret")


_REPLACE: dict[str, Callable[[str, bytes], str | None]] = {
    "secret": _secret, "email": _email, "iban": _iban, "date": _date, "ip": _ip, "card": _card,
    "national_id": lambda found, key: permute_text(found, key, "national_id"), "phone": _phone,
}


def pseudonymise(text: str, key: bytes) -> tuple[str, int]:
    """The text with its personal data permuted, and how many values were found."""
    out, done, found = [], 0, 0
    for match in _FIND.finditer(text):
        new = _REPLACE[match.lastgroup](match.group(), key)
        if new is not None:
            out += text[done:match.start()], new
            done, found = match.end(), found + 1
    return "".join([*out, text[done:]]), found


def pseudonyms(text: Column, key: bytes) -> Column:
    """Struct of the pseudonymised ``text`` and ``n_found``; a null text stays null with 0 found."""
    if len(key) < 16:
        raise ValueError("the pseudonym key must have 16 bytes at least")

    def replace(column: pa.Array) -> pa.Array:
        done = [(None, 0) if text is None else pseudonymise(text, key) for text in column.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([t for t, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())], ["text", "n_found"])

    return F.arrow_udf(replace, "text string, n_found long")(text)


def pseudonymise_documents(docs: DataFrame, key: bytes, text: str = "text", count: str | None = None) -> DataFrame:
    """The same rows and columns with personal data in ``text`` replaced.

    Numbers that fail their check (card digits, bank accounts, impossible
    dates) are left as they are.  ``count`` names a column for the number of
    values replaced; it takes the place of one of that name.
    """
    both = small_batches(docs).select(F.struct(*columns(docs)).alias("row"), pseudonyms(docs[text], key).alias("new"))
    kept = [F.col("new.text").alias(c) if c == text else F.col("row").getField(c).alias(c) for c in docs.columns if c != count]
    return both.select(*kept, *([F.col("new.n_found").alias(count)] if count else []))

"""Rows of landed XML feeds: a ``batch`` element that holds ``row`` elements.

Spark's own XML reader takes a file that goes on after its root element, or
has another root, for a good one.  A strict parser therefore reads each file
in one pass; types are declared, and Spark converts and checks the values.
"""

from __future__ import annotations

from xml.parsers import expat

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.sources.text_records import DECIMAL_TEXT, INTEGER_TEXT

ROWS = "array<struct<position: int, id: string, amount: string, raw_text: string>>"


def batch_rows(content: bytes) -> list[tuple] | None:
    """(position, id, amount, text) of the rows right under a batch; None if the file is torn or holds something else."""
    rows, path, begun = [], [], 0
    parser = expat.ParserCreate()

    def opened(name: str, attributes: dict) -> None:
        nonlocal begun
        path.append(name)
        if path == ["batch", "row"]:
            begun = parser.CurrentByteIndex
            rows.append((len(rows) + 1, attributes.get("id"), attributes.get("amount")))
        elif len(path) == 1 and name != "batch":
            raise ValueError(f"unexpected root element: {name}")

    def closed(name: str) -> None:
        if path == ["batch", "row"]:
            # The parser stands before a closing tag, but behind an element that closes itself.
            end = parser.CurrentByteIndex
            if content.startswith(b"</row", end):
                end = content.index(b">", end) + 1
            rows[-1] += (content[begun:end].decode("utf-8", "replace"),)
        path.pop()

    parser.StartElementHandler, parser.EndElementHandler = opened, closed
    try:
        parser.Parse(content, True)
    except (expat.ExpatError, LookupError, ValueError):
        return None
    return rows


def checked_rows(files: DataFrame) -> DataFrame:
    """Every row element of XML files: (source_path, position, id, amount, raw_text, accepted).

    An absent or empty attribute is null.  A row whose id is no 64-bit
    integer or whose amount is no decimal number is not accepted.  Neither is a
    file that isn't well-formed or has another root: it gives one row with
    its whole text and no position.  Empty files give nothing.
    """
    parse = F.udf(lambda content: batch_rows(bytes(content)), ROWS)
    parsed = files.where(F.octet_length("content") > 0).select("path", "content", parse("content").alias("rows"))
    whole = F.array(F.struct(F.lit(None).cast("int").alias("position"), F.lit(None).cast("string").alias("id"), F.lit(None).cast("string").alias("amount"),
                             F.make_valid_utf8(F.col("content").cast("string")).alias("raw_text")))
    rows = parsed.select(F.col("path").alias("source_path"), F.col("rows").isNotNull().alias("intact"), F.explode(F.coalesce("rows", whole)).alias("r"))
    number, amount = F.nullif("r.id", F.lit("")), F.nullif("r.amount", F.lit(""))
    typed = rows.select("source_path", "r.position", _typed(number, INTEGER_TEXT, "bigint").alias("id"), _typed(amount, DECIMAL_TEXT, "double").alias("amount"), "r.raw_text",
                        "intact", number.isNull().alias("no_id"), amount.isNull().alias("no_amount"))
    accepted = F.col("intact") & (F.col("no_id") | F.col("id").isNotNull()) & (F.col("no_amount") | F.col("amount").isNotNull())
    return typed.select("source_path", "position", "id", "amount", "raw_text", accepted.alias("accepted"))


def _typed(text: Column, pattern: str, kind: str) -> Column:
    return F.when(text.rlike(pattern), text.try_cast(kind))

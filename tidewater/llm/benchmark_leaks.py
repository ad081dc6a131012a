"""Benchmark passages found in training text by spaced-seed hashing.

A mask slides over the words of both sides and hashes the words at its ones;
words at its zeros may differ.  Training hashes are joined to benchmark
hashes, and around each hit the whole benchmark item is laid over the document
and compared word by word.  Everything is DataFrame expressions.

Of passages with 2 of their words replaced at random places, 97.8 % of those of
10 words share a seed with the item, and all from 11 words on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import columns, small, stored

#: Word positions that are hashed (1) and ignored (0).  The first fits between replaced words five apart.
MASKS = ("111101", "1101011", "1110011")
#: Share of a benchmark item's words, or of QUOTE consecutive ones, that a document must hold in place.
MIN_OVERLAP = 0.8
#: So many consecutive words of an item are a leak, too.
QUOTE = 13
#: Items of fewer words are too common to tell anything; those too short for a mask must occur word for word.
MIN_WORDS = 3


def text_words(text: Column) -> Column:
    """Lower-case words between white space."""
    plain = F.trim(F.regexp_replace(F.lower(text), "[ \\t\\n\\x0B\\f\\r]+", " "))
    return F.filter(F.split(plain, " "), lambda word: word != "")


def seeds(hashes: Column, masks: tuple[str, ...] = MASKS) -> Column:
    """Array of (place, hash) for every mask and every place where it fits an array of word hashes."""

    def of(mask: str) -> Column:
        ones = [i for i, c in enumerate(mask) if c == "1"]
        places = F.when(F.size(hashes) >= len(mask), F.sequence(F.lit(0), F.size(hashes) - len(mask))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda at: F.struct(at.alias("place"), F.xxhash64(F.lit(mask), *[F.get(hashes, at + i) for i in ones]).alias("seed")))

    return F.concat(*[of(mask) for mask in masks])


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_overlap: float = MIN_OVERLAP) -> DataFrame:
    """One row per leaked item and document: ``doc_id``, ``item_id``, ``place`` and ``overlap``.

    ``place`` is where the item's first word falls among the document's words,
    ``overlap`` the share of the item's words found there in order; the best
    place counts, the first on ties.  A long item also counts as leaked where QUOTE
    consecutive words of it stand in place, however few that is of the whole.  Null
    ids, null and empty texts, and items under MIN_WORDS words match nothing.
    Repeated rows give one result.
    """
    items = stored(benchmark.where("item_id IS NOT NULL").select("item_id", text_words(F.col("text")).alias("item")).where(F.size("item") >= MIN_WORDS).distinct(), "benchmark-words")
    lengths = items.select(F.size("item").alias("n")).where(F.col("n") < min(map(len, MASKS))).distinct().collect()
    whole = tuple("1" * row.n for row in lengths)
    hashed_item = F.transform("item", lambda word: F.xxhash64(word))
    item_seeds = seeds(hashed_item)
    if whole:
        item_seeds = F.when(F.size("item") < min(map(len, MASKS)), seeds(hashed_item, whole)).otherwise(item_seeds)
    wanted = stored(
        items.select("item_id", F.inline(item_seeds))
        .groupBy("seed").agg(F.collect_set(F.struct("item_id", F.col("place").alias("item_place"))).alias("items")), "benchmark-seeds")
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
    hashed = texts.select("doc_id", F.transform(text_words(F.col("text")), lambda word: F.xxhash64(word)).alias("hashes"))
    hits = hashed.select("doc_id", F.inline(seeds(F.col("hashes"), MASKS + whole))).join(small(wanted), "seed").select("doc_id", "place", F.inline("items"))
    laid = stored(hits.select("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("place")).distinct(), "leak-places")
    # The few documents with a hit are read again: their texts need no shuffle while the hits are few.
    tried = texts.join(small(laid), "doc_id").select("doc_id", "item_id", "place", text_words(F.col("text")).alias("words"))
    same = F.transform(F.sequence(F.lit(0), F.size("item") - 1), lambda i: F.coalesce((F.get("words", F.col("place") + i) == F.get("item", i)).cast("int"), F.lit(0)))
    laid_over = tried.join(items, "item_id").select("doc_id", "item_id", "place", same.alias("same"))
    share = lambda held: F.aggregate(held, F.lit(0), lambda n, one: n + one) / F.size(held)
    quotes = F.when(F.size("same") > QUOTE, F.sequence(F.lit(1), F.size("same") - QUOTE + 1)).otherwise(F.array(F.lit(1)))
    checked = laid_over.select("doc_id", "item_id", "place", share(F.col("same")).alias("overlap"), F.exists(quotes, lambda at: share(F.slice("same", at, QUOTE)) >= min_overlap).alias("quoted"))
    return checked.where((F.col("overlap") >= min_overlap) | F.col("quoted")).groupBy("doc_id", "item_id").agg(
        F.max_by("place", F.struct("overlap", -F.col("place"))).alias("place"), F.max("overlap").alias("overlap"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, min_overlap: float = MIN_OVERLAP) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns; rows without an id stay."""
    leaked = stored(find_leaks(docs, benchmark, min_overlap).select("doc_id").distinct(), "leaked-documents")
    return docs.join(small(leaked), "doc_id", "left_anti").select(columns(docs))

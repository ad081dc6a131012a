"""Training corpus from raw documents: five stages, each stored and read again.

Good documents stay, one of each group of near copies, none that holds a
benchmark item; personal data becomes pseudonyms, and the rest is encoded as
tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm import benchmark_leaks, byte_pairs, jobs, near_copies, neighbour_vote, pseudonyms
from tidewater.llm.tables import read_table, stored

#: Words that a worker holds while it encodes; executors grown by the earlier stages leave it less memory.
HELD_WORDS = 250_000


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that their nearest labelled neighbours vote to keep."""
    return neighbour_vote.keep_quality(docs, read_table(spark, sf_dir, "labels"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares most of its five-word shingles."""
    return near_copies.drop_near_copies(docs, size=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return benchmark_leaks.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by pseudonyms."""
    return pseudonyms.pseudonymise_documents(docs, jobs.pseudonym_key(spark))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    return byte_pairs.encode_documents(docs, jobs.rank_file(), held_words=HELD_WORDS)


STAGES = [
    ("quality votes", keep_good_documents),
    ("near copies", keep_one_of_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", hide_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents under a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

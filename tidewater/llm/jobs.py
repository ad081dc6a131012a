"""Jobs of the text pipeline: each takes a session and the folder of source tables."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import benchmark_leaks, byte_pairs, capture_archive, exact_copies, fill_middle, html_text, line_rules, near_copies, neighbour_vote, pseudonyms, shards, toxic_spans
from tidewater.llm.tables import read_table
from tidewater.session import new_work_dir

#: Setting that holds the secret key of pseudonyms; without it every run draws a new one.
PSEUDONYM_KEY_CONF = "spark.tidewater.pseudonymKey"
#: Rank file of the tokenizer, in the folder that TOKENIZER_DIR names.
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line rules and repetition counts of every document, with the verdict to keep it."""
    return line_rules.clean_by_lines(read_table(spark, tables_dir, "documents"), with_text=False)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_pages(read_table(spark, tables_dir, "pages"))


def pseudonym_key(spark: SparkSession) -> bytes:
    """The configured key, or a new one: then pseudonyms link documents within this run only."""
    configured = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    return configured.encode() if configured else secrets.token_bytes(32)


def pseudonymous_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with personal data replaced by linked pseudonyms."""
    return pseudonyms.pseudonymise_documents(read_table(spark, tables_dir, "documents"), pseudonym_key(spark), count="n_pseudonyms")


def rank_file() -> bytes:
    """The tokenizer's rank table."""
    return byte_pairs.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    encoded = byte_pairs.encode_documents(read_table(spark, tables_dir, "documents"), rank_file())
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and toxic spans of every document."""
    return toxic_spans.score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def benchmark_leaks_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item."""
    return benchmark_leaks.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def quality_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document."""
    return neighbour_vote.score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def near_copy_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document, on shingles of four words."""
    return near_copies.near_copies(read_table(spark, tables_dir, "documents"), size=4, percent=80)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and slot, with equal row counts and copies side by side."""
    dealt = shards.deal_shards(read_table(spark, tables_dir, "documents"), 16)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every web page, then read the captures back through the index."""
    return capture_archive.archive_round_trip(spark, read_table(spark, tables_dir, "pages"), new_work_dir(spark, "web-archive"))


def middles_moved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cuts of every document for fill-in-the-middle training, with digests of the example and of the text restored from it."""
    made = fill_middle.fill_in_middle(read_table(spark, tables_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of equal texts of every document, and the one that stays."""
    return exact_copies.exact_copies(read_table(spark, tables_dir, "documents"))

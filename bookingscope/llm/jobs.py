"""Jobs over a folder of tables: each takes ``(spark, base_dir)`` and returns a DataFrame.

They read ``<base_dir>/documents.parquet``.  Tokenizer files come from the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bookingscope.llm import (
    bpe_codec,
    exact_dedup,
    language_id,
    minhash_dedup,
    quality_rules,
    sequence_packing,
    simhash_dedup,
    substring_dedup,
    token_store,
)
from bookingscope.llm.token_ids import tokenizer_file
from bookingscope.sources.tables import read_table

CODEC_RANKS = "byte_bpe_multi_50k.tiktoken"
STORED_TOKENIZER = "byte_bpe_50k.json"
PACKED_TOKENIZER = "word_bpe_49k.json"


def remove_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words removed from each document because a 50-word passage stands in an earlier one."""
    found = substring_dedup.remove_repeated_passages(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", substring_dedup.kept_words_digest().alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash_dedup.near_duplicate_groups(read_table(spark, base_dir, "documents"))


def group_by_shared_shingles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of each document, by the word pairs that documents share."""
    return minhash_dedup.near_duplicate_groups(read_table(spark, base_dir, "documents"), shingle_words=2)


def encode_and_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the bytes decoded from them."""
    return bpe_codec.round_trip_digests(read_table(spark, base_dir, "documents"), bpe_codec.read_ranks(CODEC_RANKS))


def identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of each document, learned from four fifths of the documents."""
    return language_id.identify_held_out(read_table(spark, base_dir, "documents"))


def group_exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which of several documents with the same text stays."""
    return exact_dedup.group_copies(read_table(spark, base_dir, "documents"))


def judge_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Base counts and the quality verdict of each document, learned from the ``labels`` table."""
    docs = read_table(spark, base_dir, "documents")
    field = quality_rules.train_from_labels(docs, read_table(spark, base_dir, "labels"))
    return quality_rules.judge_quality(docs, field)


def store_token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's place, length and checksum, read back from compressed token files."""
    return token_store.store_and_read(read_table(spark, base_dir, "documents"), tokenizer_file(STORED_TOKENIZER))


def pack_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of each document piece in training sequences of 2048 tokens."""
    return sequence_packing.pack_documents(read_table(spark, base_dir, "documents"), tokenizer_file(PACKED_TOKENIZER))

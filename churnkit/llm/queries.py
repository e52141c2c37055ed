"""The corpus operators applied to whole tables of a folder.

Each function takes the session and a folder with ``<name>.parquet`` tables.
Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnkit.llm.exact_dedup import exact_duplicates
from churnkit.llm.language import identify_held_out
from churnkit.llm.line_dedup import remove_repeated_lines
from churnkit.llm.main_text import extract_main_text
from churnkit.llm.packing import pack_documents
from churnkit.llm.perspectives import rotate_perspectives
from churnkit.llm.phrases import fingerprint_documents
from churnkit.llm.quality import quality_verdicts
from churnkit.llm.shared import new_folder
from churnkit.llm.simhash import near_duplicates
from churnkit.llm.token_store import read_tokens, token_digests, write_tokens
from churnkit.llm.tree_bpe import round_trip_digests
from churnkit.llm.vocab import vocabulary_path
from churnkit.sources.tables import read_table


def phrase_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each document has in common with an edited version of itself and with its neighbour."""
    return fingerprint_documents(read_table(spark, data_dir, "documents"))


def lines_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without lines that an earlier line repeats or nearly repeats."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents read like the language they are written in."""
    return quality_verdicts(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def token_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a compressed token file, read it back, and report what it holds."""
    folder = new_folder(spark, "tokens")
    write_tokens(read_table(spark, data_dir, "documents"), folder, vocabulary_path("word_bpe_49k.json"))
    return token_digests(read_tokens(spark, folder))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode it again, and report digests of both."""
    return round_trip_digests(read_table(spark, data_dir, "documents"), vocabulary_path("byte_bpe_50k.json"))


def speaker_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation from the point of view of each of its speakers."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most two bits."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), vocabulary_path("byte_bpe_50k.json"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    return identify_held_out(read_table(spark, data_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have the same text, and which one of them stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))

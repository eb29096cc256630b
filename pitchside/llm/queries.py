"""Corpus jobs over the ``documents`` table of an input folder.

Each returns one row per document unless said otherwise. Vocabulary files are
taken from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.byte_bpe import decode_ids, encode_documents
from pitchside.llm.exact_duplicates import exact_duplicate_groups
from pitchside.llm.licences import find_licences
from pitchside.llm.linear import held_out
from pitchside.llm.near_duplicates import near_duplicate_groups
from pitchside.llm.neighbours import nearest_neighbours
from pitchside.llm.packing import pack_documents
from pitchside.llm.perplexity import filter_by_rules
from pitchside.llm.quality import score_quality, train_quality
from pitchside.llm.surrogates import replace_personal_data
from pitchside.llm.token_counts import count_tokens
from pitchside.llm.toxicity import score_toxicity, train_toxicity
from pitchside.sources.tables import read_table

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
SURROGATE_KEY = "corpus"


def vocabulary(name: str) -> str:
    """Path of a tokenizer's file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text", *columns)


def _decisions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "score", predicted)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being good text, and the decision to keep it."""
    documents = _documents(spark, folder)
    return _decisions(score_quality(documents, train_quality(documents, read_table(spark, folder, "labels"))), QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic, and the decision."""
    documents = _documents(spark, folder)
    return _decisions(score_toxicity(documents, train_toxicity(documents, read_table(spark, folder, "labels"))), TOXICITY_THRESHOLD)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of equal texts and whether it is the one that stays."""
    groups = exact_duplicate_groups(_documents(spark, folder))
    return groups.select("row.doc_id", "keep_id", "group_size", F.col("stays").alias("kept"), "text_sha256")


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Paragraphs that name licensing, with their licence family: one row for each paragraph."""
    return find_licences(_documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences: one row for each piece."""
    pieces = pack_documents(_documents(spark, folder, "source"), vocabulary("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def rule_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measures, and whether rules and perplexity bands keep it."""
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    decided = filter_by_rules(_documents(spark, folder, "lang"))
    return decided.select("doc_id", *measures, "base_failed", "kept", "n_ngrams", "log_perplexity")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates, named by the group's smallest id."""
    groups = near_duplicate_groups(_documents(spark, folder))
    return groups.select("row.doc_id", "n_shingles", "component_id", (F.col("row.doc_id") == F.col("component_id")).alias("kept"))


def longest_match_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words and tokens by greedy longest match."""
    return count_tokens(_documents(spark, folder), vocabulary("byte_bpe_50k.tiktoken")).select("row.doc_id", "n_words", "n_tokens")


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count, and digests of its ids and of the text decoded from them."""
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    decoded = decode_ids(encode_documents(_documents(spark, folder), ranks), ranks)
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return decoded.select("row.doc_id", n_tokens, F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def private_data_replaced(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal data and secrets replaced by surrogates."""
    return replace_personal_data(_documents(spark, folder), SURROGATE_KEY).select("row.doc_id", "text", "n_entities")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding: one row for each neighbour."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    queries = vectors.where(F.col("vec_id") % 20 == 0).withColumnRenamed("vec_id", "query_id")
    return nearest_neighbours(vectors, queries)

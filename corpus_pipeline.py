"""From raw documents to training sequences, stage by stage.

Each stage takes the session, the rows that the stage before it kept, and the
input folder (for labels), and returns a DataFrame. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchside.llm.exact_duplicates import drop_exact_duplicates
from pitchside.llm.near_duplicates import drop_near_duplicates
from pitchside.llm.packing import pack_documents
from pitchside.llm.quality import score_quality, train_quality
from pitchside.llm.queries import QUALITY_THRESHOLD, SURROGATE_KEY, vocabulary
from pitchside.llm.surrogates import without_personal_data
from pitchside.sources.storage import materialize, run_folder
from pitchside.sources.tables import read_table

NEAR_COPY_PERCENT = 80


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    scored = score_quality(docs, train_quality(docs, read_table(spark, sf_dir, "labels")))
    return scored.where(f"score >= {QUALITY_THRESHOLD}").select("row.*")


def drop_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, which share 80 % of their shingles or more."""
    return drop_near_duplicates(docs, NEAR_COPY_PERCENT)


def replace_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data."""
    return without_personal_data(docs, SURROGATE_KEY)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in training sequences, one row for each piece."""
    return pack_documents(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_text),
    ("exact duplicates", drop_equal_texts),
    ("near duplicates", drop_near_copies),
    ("private data", replace_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; each stage's rows are stored before the next reads them."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs

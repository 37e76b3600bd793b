"""From raw documents to packed training sequences, in four stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; ``run``
writes it as Parquet and the next stage reads it back, so a lost executor
repeats no earlier stage. All stages but the last keep the columns of the
documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fullyear.llm.near_duplicates import keep_one_of_each
from fullyear.llm.packing import pack_documents
from fullyear.llm.personal_data import mask_personal_data
from fullyear.llm.quality import keep_good
from fullyear.llm.queries import read_documents, tokenizer_path
from fullyear.sources.store import TableStore


def drop_bad_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return keep_good(spark, docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    return keep_one_of_each(spark, docs)


def mask_people(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with personal data replaced by marks."""
    return mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens, packed into sequences of at most 2048."""
    return pack_documents(spark, docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_bad_quality),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_people),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in order over the table ``documents``."""
    store = TableStore.new_run(spark, "corpus")
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = store.write(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

"""The text operators applied to the tables ``documents`` and ``pages`` of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fullyear.llm import (
    fingerprints,
    main_text,
    mixing,
    near_duplicates,
    packing,
    personal_data,
    quality,
    segmentation,
    token_counts,
    token_files,
    whitening,
)
from fullyear.sources.store import TableStore


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three best segmentations of all documents into SentencePiece pieces."""
    docs = read_documents(spark, tables_dir)
    return segmentation.best_segmentations(spark, docs, tokenizer_path("piece_bpe_32k.model"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all pages."""
    return main_text.main_texts(spark, spark.read.parquet(f"{tables_dir}/pages.parquet"))


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and describe each as read back from them."""
    folder = TableStore.new_run(spark, "token-files").root
    token_files.write_token_files(
        spark, read_documents(spark, tables_dir), tokenizer_path("byte_bpe_50k.json"), 2, folder
    )
    return token_files.read_token_files(spark, folder).drop("ids")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    return packing.pack_documents(
        spark, read_documents(spark, tables_dir), tokenizer_path("word_bpe_49k.json"), keep_ids=False
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of all documents, and which ones pass the rules."""
    return quality.judge(spark, read_documents(spark, tables_dir))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents whose three-word shingles are at least 85 % the same."""
    return near_duplicates.near_duplicates(
        spark, read_documents(spark, tables_dir), words=3, percent=85, fold_case=True
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint all documents, and compare each with an edited version and its neighbour."""
    return fingerprints.edited_fingerprints(spark, read_documents(spark, tables_dir))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the tokens of all documents and flag those over 2048."""
    return token_counts.token_counts(
        spark, read_documents(spark, tables_dir), tokenizer_path("word_bpe_49k.json")
    )


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents: counts by kind, and where it stands."""
    spans = personal_data.personal_spans(read_documents(spark, tables_dir))
    base = ("email", "ip", "card", "phone")

    def listed(column) -> Column:
        return F.array_join(
            F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
        )

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base]
    return spans.select(
        "doc_id",
        *counts,
        F.sha2(listed(of(*base)).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix the sources of all documents to their weights: what the mix takes of each document."""
    return mixing.mix_sources(spark, read_documents(spark, tables_dir))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings on their 16 leading components, at unit variance."""
    return whitening.whiten(spark, spark.read.parquet(f"{tables_dir}/embeddings.parquet"))

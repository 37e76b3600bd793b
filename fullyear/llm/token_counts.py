"""Token counts of whole texts.

Most words of a text are vocabulary strings that encode, alone, as a single
token. Which ones do is proved once, on the driver, by encoding the vocabulary
itself; a text's chunks among them count as one token each, and only the rest
are merged by the tokenizer.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fullyear.llm.token_ids import cut, encode_chunks, load_tokenizer


def whole_tokens(definition: str) -> frozenset[str]:
    """The vocabulary strings that, as a chunk of text of their own, are one token."""
    tokenizer = load_tokenizer(definition)
    ending = json.loads(definition)["model"].get("end_of_word_suffix") or ""
    texts = {
        string.removesuffix(ending).replace("Ġ", " ") for string in tokenizer.get_vocab()
    }
    texts = [t for t in texts if t and " " not in t[1:]]
    return frozenset(t for t, ids in zip(texts, encode_chunks(tokenizer, texts)) if len(ids) == 1)


def count_tokens(texts: pa.Array, definition: str, whole: frozenset[str]) -> np.ndarray:
    """Tokens of each text; a null text has none."""
    bounds, numbers, distinct = cut(pc.fill_null(texts, ""), definition)
    chunks = distinct.to_pylist()
    counts = np.ones(len(chunks), dtype=np.int64)
    rest = [i for i, chunk in enumerate(chunks) if chunk not in whole]
    merged = encode_chunks(load_tokenizer(definition), [chunks[i] for i in rest])
    counts[rest] = np.fromiter((len(ids) for ids in merged), dtype=np.int64, count=len(rest))
    sums = np.concatenate([[0], np.cumsum(counts[numbers])])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def token_counts(
    spark: SparkSession, docs: DataFrame, tokenizer_file: str, limit: int = 2048
) -> DataFrame:
    """Per document its bytes in UTF-8, its tokens, and whether these exceed ``limit``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, a null
    text counts as empty, and every row gives one row, repeated ones too.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    shared = spark.sparkContext.broadcast((definition, whole_tokens(definition)))

    def count(batches):
        for batch in batches:
            yield pa.record_batch(
                [batch.column(0), batch.column(1), pa.array(count_tokens(batch.column(2), *shared.value))],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "text",
    )
    counted = texts.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)

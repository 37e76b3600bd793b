"""Bottom-k fingerprints of documents.

A fingerprint keeps the ``K`` smallest hashes of a text's distinct five-word
shingles. Fingerprints of parts merge into that of the whole, and two of them
estimate how much their texts resemble, how far one contains the other, and
how many distinct shingles each has. As text, a fingerprint is its hashes in
ascending order, eight base-64 characters each.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fullyear.llm.word_hashes import shingle_sets

K = 256
SHINGLE_WORDS = 5
HASH_BITS = 48


def sketch(shingles: np.ndarray, k: int = K) -> np.ndarray:
    """The ``k`` smallest 48-bit hashes of ascending distinct 64-bit ones."""
    return np.unique(shingles[: k + 8] >> np.uint64(64 - HASH_BITS))[:k]


def merge(a: np.ndarray, b: np.ndarray, k: int = K) -> np.ndarray:
    """The sketch of two parts together."""
    return np.union1d(a, b)[:k]


def distinct_shingles(a: np.ndarray, k: int = K) -> float:
    """Estimated distinct shingles; exact below ``k``."""
    return float(len(a)) if len(a) < k else (k - 1) * 2.0**HASH_BITS / (float(a[k - 1]) + 1)


def resemblance(a: np.ndarray, b: np.ndarray, k: int = K) -> float:
    """Estimated share of common shingles among all of both; 1 for two empty texts."""
    both = merge(a, b, k)
    if not len(both):
        return 1.0
    common = np.intersect1d(a, b, assume_unique=True)
    return float(np.isin(both, common, assume_unique=True).sum() / len(both))


def containment(a: np.ndarray, b: np.ndarray, k: int = K) -> float:
    """Estimated share of the first text's shingles that the second has too."""
    own = distinct_shingles(a, k)
    if not own:
        return 1.0
    return min(1.0, resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k) / own)


def to_text(a: np.ndarray) -> str:
    bytes_ = a.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()
    return base64.b64encode(bytes_).decode()


def from_text(text: str) -> np.ndarray:
    rows = np.frombuffer(base64.b64decode(text), dtype=np.uint8).reshape(-1, 6)
    return np.pad(rows, ((0, 0), (2, 0))).copy().view(">u8").ravel().astype(np.uint64)


def sketches(texts) -> list[np.ndarray]:
    """Sketches of strings; null counts as empty."""
    return [sketch(s) for s in shingle_sets([(t or "").encode() for t in texts], SHINGLE_WORDS)]


@F.pandas_udf(StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """The fingerprint of each text as a string; an empty string for a text without words."""
    return pd.Series([to_text(s) for s in sketches(texts)], dtype=object)


def id_ranges(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Put documents into ranges of ids of about equal size (``id_range``). Each range
    also gets the last document of the range below it (``own`` is false), and the lowest
    range that of the highest, so that neighbours by id always meet in a range."""
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    bounds = sorted(set(docs.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.2 / parts)))

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.to_numpy(), side="right").astype("int32"))

    ranged = docs.withColumn("id_range", range_of("doc_id"))
    ends = ranged.select("id_range", "doc_id").groupBy("id_range").agg(F.max("doc_id").alias("last"))
    ends = sorted((r["id_range"], r["last"]) for r in ends.collect())
    guests = [(ends[i - 1][1], ends[i][0]) for i in range(len(ends))]
    guests = spark.createDataFrame(guests, "doc_id long, id_range int")
    lead = docs.join(F.broadcast(guests), "doc_id").withColumn("own", F.lit(False))
    return ranged.withColumn("own", F.lit(True)).unionByName(lead)


def edited_fingerprints(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited version of it, and compare.

    The edited text has its last third replaced by as much of the next
    document's beginning (next lower ``doc_id``; the lowest takes the
    highest). ``docs`` needs ``doc_id`` and ``text``, other columns are
    ignored, and a null text counts as empty. Of repeated rows with one
    ``doc_id``, each follows another one of them.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, before_print = "", np.empty(0, dtype=np.uint64)
        for batch in batches:
            own = batch.column("own").to_pylist()
            texts = batch.column("text").to_pylist()
            prints = sketches(texts)
            previous = [before_print, *prints[:-1]]
            edited = []
            for text, following in zip(texts, [before, *texts[:-1]]):
                third = len(text) // 3
                edited.append(text[: len(text) - third] + following[:third])
            before, before_print = texts[-1], prints[-1]
            kept = [i for i, is_own in enumerate(own) if is_own]
            edited = [edited[i] for i in kept]
            new = sketches(edited)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(kept, pa.int64())),
                    pa.array([len(texts[i]) for i in kept], pa.int64()),
                    pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited], pa.string()),
                    pa.array([to_text(prints[i]) for i in kept], pa.string()),
                    pa.array([to_text(found) for found in new], pa.string()),
                    pa.array([resemblance(prints[i], found) for i, found in zip(kept, new)], pa.float64()),
                    pa.array([resemblance(prints[i], previous[i]) for i in kept], pa.float64()),
                ],
                names,
            )

    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string,"
        " edited_fingerprint string, near_edited double, near_next double"
    )
    names = [column.split()[0] for column in schema.split(",")]
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    # One exchange of the texts; a task then reads each range from its lowest id up.
    ordered = id_ranges(spark, texts).repartition("id_range").sortWithinPartitions("id_range", "own", "doc_id")
    return ordered.mapInArrow(compare, schema)

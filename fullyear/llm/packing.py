"""Packing of documents into sequences of a fixed number of tokens.

Only lengths matter for packing, and there are at most ``capacity`` of them.
The driver therefore plans on the histogram of lengths, whatever the number of
documents: pieces above a third of the capacity are matched greedily, at most
two to a sequence, the longest with the longest that still fits; the others,
longest first, go where they leave the smallest gap. The plan says, for ranges
of equally long pieces, which range of sequences takes them, and at which
offset. Each task then looks up its own pieces.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fullyear.llm.token_ids import encode
from fullyear.sources.store import TableStore

CAPACITY = 2048

#: length, first piece of the range, first sequence, pieces per sequence, offset of the first
PLAN = ("length", "rank", "sequence", "each", "offset")


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Place ``counts[length]`` pieces of each length; rows of ``PLAN`` by length and rank."""
    left = {length: n for length, n in counts.items() if n}
    placed: defaultdict[int, int] = defaultdict(int)
    plan: list[tuple[int, int, int, int, int]] = []
    gaps: defaultdict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: (sequence, n)
    n_sequences = 0

    def place(length: int, n: int, sequence: int, each: int, offset: int) -> None:
        plan.append((length, placed[length], sequence, each, offset))
        placed[length] += n

    large = sorted((length for length in left if 3 * length > capacity), reverse=True)
    for length in large:
        for mate in large:
            if not left[length]:
                break
            if mate > length or length + mate > capacity:
                continue
            pairs = left[length] // 2 if mate == length else min(left[length], left[mate])
            if pairs:
                place(length, pairs, n_sequences, 1, 0)
                place(mate, pairs, n_sequences, 1, length)
                gaps[capacity - length - mate].append((n_sequences, pairs))
                n_sequences += pairs
                left[length] -= pairs
                left[mate] -= pairs
        if left[length]:
            place(length, left[length], n_sequences, 1, 0)
            gaps[capacity - length].append((n_sequences, left[length]))
            n_sequences += left[length]
            left[length] = 0
    for length in sorted((length for length in left if left[length]), reverse=True):
        n = left[length]
        for gap in sorted(g for g in gaps if g >= length):
            each = gap // length
            while n >= each and gaps[gap]:
                sequence, room = gaps[gap].pop()
                used = min(room, n // each)
                place(length, used * each, sequence, each, capacity - gap)
                gaps[gap - each * length].append((sequence, used))
                if used < room:
                    gaps[gap].append((sequence + used, room - used))
                n -= used * each
            if n and gaps[gap]:  # fewer than one sequence takes
                sequence, room = gaps[gap].pop()
                place(length, n, sequence, n, capacity - gap)
                gaps[gap - n * length].append((sequence, 1))
                if room > 1:
                    gaps[gap].append((sequence + 1, room - 1))
                n = 0
            if not n:
                break
        if n:
            each = capacity // length
            full, rest = divmod(n, each)
            if full:
                place(length, full * each, n_sequences, each, 0)
                gaps[capacity - each * length].append((n_sequences, full))
            if rest:
                place(length, rest, n_sequences + full, rest, 0)
                gaps[capacity - rest * length].append((n_sequences + full, 1))
            n_sequences += full + (rest > 0)
    return np.array(sorted(plan), dtype=np.int64).reshape(-1, len(PLAN))


def look_up(plan: np.ndarray, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of the pieces with these lengths and ranks among their equals."""
    firsts = np.rec.fromarrays([plan[:, 0], plan[:, 1]])
    row = np.searchsorted(firsts, np.rec.fromarrays([lengths, ranks], dtype=firsts.dtype), side="right") - 1
    _, first, sequence, each, offset = plan[row].T
    nth = ranks - first
    return sequence + nth // each, offset + nth % each * lengths


def pieces(
    spark: SparkSession, docs: DataFrame, definition: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Encode documents, end each with ``end_id`` and cut those over ``capacity``.

    ``nth`` numbers the pieces of a length within their ``part``.
    """
    shared = spark.sparkContext.broadcast(definition)
    end = np.array([end_id], dtype="<u4")

    def cut(batches):
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            rows = []
            for part, doc_id, found in zip(
                batch.column(0).to_pylist(), batch.column(1).to_pylist(), encode(batch.column(2), shared.value)
            ):
                ids = np.concatenate([found, end])
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    own = ids[start : start + capacity].astype("<u4").tobytes()
                    length = len(own) // 4
                    rows.append((part, doc_id, piece, start, length, int(seen[length]), zlib.crc32(own), own))
                    seen[length] += 1
            columns = list(zip(*rows)) or [[]] * len(PIECES)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, PIECES.types)], schema=PIECES)

    columns = F.spark_partition_id().alias("part"), F.col("doc_id").cast("long"), "text"
    return docs.select(*columns).mapInArrow(
        cut,
        "part int, doc_id long, piece int, start long, length long, nth long, ids_crc32 long, ids binary",
    )


PIECES = pa.schema(
    [
        ("part", pa.int32()),
        ("doc_id", pa.int64()),
        ("piece", pa.int32()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("nth", pa.int64()),
        ("ids_crc32", pa.int64()),
        ("ids", pa.binary()),
    ]
)


def pack_documents(
    spark: SparkSession,
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int = 0,
    capacity: int = CAPACITY,
    keep_ids: bool = True,
) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    Returns a row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id``, ``offset`` and, if asked for, ``ids``. A null
    text counts as empty and leaves its end id; other columns are ignored, and
    repeated rows are packed each.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    cut = pieces(spark, docs, definition, end_id, capacity)
    store = TableStore.new_run(spark, "packing")
    cut = store.write(cut if keep_ids else cut.drop("ids"), "pieces")
    by_part = store.write(cut.groupBy("length", "part").agg(F.count("*").alias("n")), "lengths")
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.sparkContext.broadcast(plan_packing(counts, capacity))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = by_part.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        sequence, offset = look_up(plan.value, lengths.to_numpy(), ranks.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    placed = cut.join(firsts, ["length", "part"]).withColumn("at", place("length", F.col("first") + F.col("nth")))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset"]
    return placed.select(*columns, *["ids"] * keep_ids)

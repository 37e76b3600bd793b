"""Token files: the ids of a corpus in ascending document order, Huffman coded.

A set of token files is a folder with three Parquet tables:

- ``codes`` (token, bits): the code length of each token. The codes are
  canonical, so the lengths define them.
- ``runs`` (part, run_start, doc_ids, sizes, n_bits, checkpoints, payload): one
  row per run of whole documents. ``payload`` holds their ids' codes one after
  another, highest bit first; ``checkpoints`` holds the bit offset of every
  ``BLOCK_IDS``-th id, where decoding can start. ``run_start`` counts the ids
  before the run within its part. Parts, and rows within them, ascend by
  document id.
- ``parts`` (part, n_ids, start): the ids of each part and of all before it.

Token counts of the whole corpus set the code lengths, at most ``MAX_BITS``
each, so a decoder needs a single table lookup per id. The blocks of a run are
independent and decoded side by side.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fullyear.llm.token_ids import encode, load_tokenizer
from fullyear.sources.store import TableStore

MAX_BITS = 20
BLOCK_IDS = 256
RUN_IDS = 1 << 18
DOCS_COUNTED = 1000

RUNS = (
    "part int, run_start long, doc_ids array<long>, sizes array<long>,"
    " n_bits long, checkpoints array<long>, payload binary"
)


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Lengths of an optimal prefix code without codes over ``max_bits`` (package-merge).

    A token that never occurs gets length 0, a single one that does length 1.
    """
    lengths = np.zeros(len(counts), dtype=np.int64)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.float64)
    levels, packages = [], np.empty(0)
    for _ in range(max_bits):
        merged = np.concatenate([weights, packages])
        order = np.argsort(merged, kind="stable")
        levels.append(order < len(weights))
        merged = merged[order]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * len(weights) - 2
    for single in reversed(levels):
        n_single = int(single[:take].sum())
        lengths[used[:n_single]] += 1
        take = 2 * (take - n_single)
    return lengths


def canonical_codes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens by code length, then number, and the code of each token."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    top = int(lengths.max(initial=0))
    widths = np.left_shift(np.int64(1), top - lengths[order])
    codes = np.zeros(len(lengths), dtype=np.uint64)
    codes[order] = (np.cumsum(widths) - widths) >> (top - lengths[order])
    return order, codes


def pack(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray, int]:
    """The ids' codes as bytes, the bit offset of each block, and the number of bits."""
    size = lengths[ids]
    ends = np.cumsum(size)
    n_bits = int(ends[-1]) if len(ends) else 0
    at = ends - size
    # Each code lies within 64 bits from the start of its 32-bit word.
    shifted = codes[ids] << (64 - (at & 31) - size).astype(np.uint64)
    words = np.zeros(n_bits // 32 + 2, dtype=np.uint64)
    if len(ids):
        own, first = np.unique(at >> 5, return_index=True)
        words[own] = np.add.reduceat(shifted >> np.uint64(32), first)
        words[own + 1] += np.add.reduceat(shifted & np.uint64(0xFFFFFFFF), first)
    return words.astype(">u4").tobytes(), at[::BLOCK_IDS], n_bits


class Decoder:
    """Decodes runs by a table over all ``top``-bit beginnings."""

    def __init__(self, lengths: np.ndarray):
        self.top = int(lengths.max(initial=1))
        order, _ = canonical_codes(lengths)
        widths = np.left_shift(np.int64(1), self.top - lengths[order])
        self.tokens = np.resize(np.repeat(order, widths).astype(np.uint32), 1 << self.top)
        self.sizes = np.resize(np.repeat(lengths[order], widths), 1 << self.top)

    def unpack(self, payload: bytes, checkpoints: np.ndarray, n_ids: int) -> np.ndarray:
        words = np.frombuffer(payload, dtype=">u4").astype(np.uint64)
        at = checkpoints.astype(np.int64)
        out = np.zeros((len(at), BLOCK_IDS), dtype=np.uint32)
        last = n_ids - BLOCK_IDS * (len(at) - 1)
        for i in range(min(n_ids, BLOCK_IDS)):
            if i == last:  # the last block is shorter
                at = at[:-1]
            word = at >> 5
            both = (words[word] << np.uint64(32)) | words[word + 1]
            key = (both << (at & 31).astype(np.uint64)) >> np.uint64(64 - self.top)
            out[: len(at), i] = self.tokens[key]
            at = at + self.sizes[key]
        return out.ravel()[:n_ids]


def id_type(definition: str, end_id: int) -> str:
    """The smallest integers that hold all ids: of 16 bits, or of 32."""
    return "<u2" if max(load_tokenizer(definition).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"


def _batch_ids(column: pa.Array, kind: str) -> list[np.ndarray]:
    return [np.frombuffer(ids, dtype=kind) for ids in column.to_pylist()]


def tokenize(spark: SparkSession, docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    """Per document its ids, with ``end_id`` last, as little-endian integers of ``id_type``."""
    shared = spark.sparkContext.broadcast(definition)
    end = np.array([end_id], dtype=id_type(definition, end_id))

    def to_ids(batches):
        for batch in batches:
            ids = [
                np.append(found.astype(end.dtype), end).tobytes()
                for found in encode(batch.column(1), shared.value)
            ]
            yield pa.record_batch([batch.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(to_ids, "doc_id long, ids binary")


def count_ids(ids: DataFrame, kind: str) -> np.ndarray:
    """How often each token occurs in all documents. The result is as long as the vocabulary."""

    def count(batches):
        total = np.zeros(1, dtype=np.int64)
        for batch in batches:
            own = _batch_ids(batch.column(0), kind)
            for at in range(0, len(own), DOCS_COUNTED):
                found = np.bincount(np.concatenate(own[at : at + DOCS_COUNTED]), minlength=len(total))
                found[: len(total)] += total
                total = found
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["token", "n"])

    rows = ids.select("ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    table = rows.toPandas()
    counts = np.zeros(int(table["token"].max()) + 1 if len(table) else 1, dtype=np.int64)
    counts[table["token"].to_numpy(dtype=np.int64)] = table["n"]
    return counts


def write_token_files(
    spark: SparkSession, docs: DataFrame, tokenizer_file: str, end_id: int, folder: str
) -> TableStore:
    """Encode ``doc_id`` and ``text`` of every row and write token files into ``folder``.

    A null text counts as empty and leaves only its end id; other columns are
    ignored. Each range of ids is packed by a task of its own.
    """
    store = TableStore(spark, folder)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    ids = store.write(tokenize(spark, docs, definition, end_id), "ids")
    kind = id_type(definition, end_id)
    lengths = code_lengths(count_ids(ids, kind))
    _, codes = canonical_codes(lengths)
    used = np.flatnonzero(lengths)
    table = [(int(token), int(lengths[token])) for token in used]
    store.write(spark.createDataFrame(table, "token int, bits int").coalesce(1), "codes")
    shared = spark.sparkContext.broadcast((lengths, codes))

    def to_runs(batches):
        start = 0
        for part, doc_ids, own in _runs(batches, kind):
            flat = np.concatenate(own)
            payload, checkpoints, n_bits = pack(flat, *shared.value)
            row = [part, start, doc_ids, [len(x) for x in own], n_bits, checkpoints, payload]
            yield pa.record_batch([pa.array([x]) for x in row], names=NAMES).cast(SCHEMA)
            start += len(flat)

    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = ids.repartitionByRange(n_parts, "doc_id").sortWithinPartitions("doc_id")
    runs = store.write(
        ordered.select(F.spark_partition_id().alias("part"), "doc_id", "ids").mapInArrow(to_runs, RUNS), "runs"
    )
    sizes = runs.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n_ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    store.write(
        sizes.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).cast("long")), "parts"
    )
    return store


NAMES = ["part", "run_start", "doc_ids", "sizes", "n_bits", "checkpoints", "payload"]
SCHEMA = pa.schema(
    list(
        zip(
            NAMES,
            [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.list_(pa.int64()), pa.binary()],
        )
    )
)


def _runs(batches, kind: str) -> Iterator[tuple[int, list[int], list[np.ndarray]]]:
    """Whole documents in runs of about ``RUN_IDS`` ids."""
    part, doc_ids, own, size = 0, [], [], 0
    for batch in batches:
        for part, doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), _batch_ids(batch.column(2), kind)):
            doc_ids.append(doc_id)
            own.append(ids)
            size += len(ids)
            if size >= RUN_IDS:
                yield part, doc_ids, own
                doc_ids, own, size = [], [], 0
    if own:
        yield part, doc_ids, own


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode token files: per document ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens``, ``ids_crc32`` and ``ids`` (little-endian 32-bit)."""
    codes = spark.read.parquet(f"{folder}/codes").toPandas()
    lengths = np.zeros(int(codes["token"].max()) + 1 if len(codes) else 1, dtype=np.int64)
    lengths[codes["token"].to_numpy(dtype=np.int64)] = codes["bits"]
    shared = spark.sparkContext.broadcast(lengths)

    def to_docs(batches):
        decoder = Decoder(shared.value)
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.array(row["sizes"], dtype=np.int64)
                ends = np.cumsum(sizes)
                flat = decoder.unpack(row["payload"], np.array(row["checkpoints"]), int(ends[-1]))
                own = [part.astype("<u4").tobytes() for part in np.split(flat, ends[:-1])]
                yield pa.record_batch(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["start"] + row["run_start"] + ends - sizes),
                        pa.array(sizes),
                        pa.array([zlib.crc32(ids) for ids in own], pa.int64()),
                        pa.array(own, pa.binary()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids_crc32", "ids"],
                )

    parts = spark.read.parquet(f"{folder}/parts").select("part", "start")
    runs = spark.read.parquet(f"{folder}/runs").join(F.broadcast(parts), "part")  # a row per file
    return runs.mapInArrow(to_docs, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")

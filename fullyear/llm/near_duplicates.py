"""Near-duplicate documents: a set-similarity join along chosen paths.

A document is the set of its distinct word shingles. Documents with equal sets
are joined first and go on as one. The others descend random trees: at a node,
each document branches by two of its minwise hashes, which the node selects,
so that similar sets mostly take a path together and others part soon. Small
nodes are compared exhaustively; large ones branch again.

With two branches a pair of similarity J stays together somewhere below a node
with a chance of at least (2J - 1) / J**2, however deep the tree. Independent
trees are added until the chance to miss a pair at the threshold is below
``1 - RECALL``. Every link is confirmed on the full sets.

What matters in the end is which documents are connected. Each document is
therefore compared first with the lowest and highest document it often meets,
which connects large groups by few comparisons. Nodes whose documents are all
connected by then need no more work, and in the others only pairs of different
components are compared: every such pair, whatever the size of the node.

Some groups never part, such as thousands of documents just below the
threshold. The documents of a node therefore meet by their rarest shingles:
a pair similar enough must share one among the first few of both, so that no
link is lost, while documents that differ too much never meet.
"""

from __future__ import annotations

import hashlib
import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fullyear.llm.links import components
from fullyear.llm.word_hashes import mix, shingle_sets
from fullyear.sources.store import TableStore

RECALL = 0.9999
N_HASHES = 64
SMALL_NODE = 40
SETS_AT_ONCE = 2048

_rng = np.random.default_rng(8051)
_FACTORS = _rng.integers(1, 2**63, N_HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _rng.integers(0, 2**63, N_HASHES, dtype=np.uint64)


def n_trees(percent: int) -> int:
    """Trees needed to find a pair of this similarity with a chance of ``RECALL``."""
    j = percent / 100
    together = max(0.05, (2 * j - 1) / j**2)
    return max(1, math.ceil(math.log(1 - RECALL) / math.log(1 - min(together, 0.9999))))


def minwise(shingles: np.ndarray) -> np.ndarray:
    """The set's smallest value under each of ``N_HASHES`` hash functions."""
    least = np.full(N_HASHES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), SETS_AT_ONCE):
        hashed = shingles[at : at + SETS_AT_ONCE, None] * _FACTORS + _SHIFTS
        np.minimum(least, hashed.min(axis=0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def _signatures(docs: DataFrame, words: int, fold_case: bool) -> DataFrame:
    """Per document its number of shingles, a digest of their set, the minwise hashes,
    and four bits of each of these in ``s0`` to ``s3``."""

    def sign(batches):
        for batch in batches:
            texts = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
            rows = []
            for doc_id, own in zip(batch.column(0).to_pylist(), shingle_sets(texts, words, fold_case)):
                least = minwise(own)
                nibbles = (least & np.uint32(15)).astype(np.uint8)
                short = (nibbles[::2] | nibbles[1::2] << 4).view(np.int64)
                digest = hashlib.blake2b(own.tobytes(), digest_size=16).digest()
                rows.append((doc_id, len(own), digest, least.tobytes(), *short.tolist()))
            columns = list(zip(*rows)) or [[]] * len(SIGNATURES)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, SIGNATURES.types)], schema=SIGNATURES)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, digest binary, least binary, s0 long, s1 long, s2 long, s3 long"
    )


SIGNATURES = pa.schema(
    [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()), ("least", pa.binary())]
    + [(f"s{i}", pa.int64()) for i in range(4)]
)


def _branch(rows: DataFrame, seeds: list[int] | None = None) -> DataFrame:
    """Children of each (``node``, ``doc_id``, ``least``): two per node, or, with ``seeds``, per root."""

    def descend(batches):
        for batch in batches:
            ids = batch.column(1).to_numpy()
            least = np.frombuffer(b"".join(batch.column(2).to_pylist()), dtype=np.uint32)
            least = least.reshape(-1, N_HASHES).astype(np.uint64)
            nodes = batch.column(0).to_numpy().view(np.uint64)
            children = []
            for seed in seeds or [0]:
                # The node selects two different minwise hashes for all its documents.
                own = mix(nodes + np.uint64(seed + 1))
                first = own % np.uint64(N_HASHES)
                step = (own >> np.uint64(32)) % np.uint64(N_HASHES - 1) + np.uint64(1)
                for place in (first, (first + step) % np.uint64(N_HASHES)):
                    value = least[np.arange(len(ids)), place.astype(np.int64)]
                    children.append(mix(own ^ mix(value * np.uint64(N_HASHES) + place)))
            found = np.concatenate(children).view(np.int64)
            yield pa.record_batch(
                [pa.array(found), pa.array(np.tile(ids, len(children)))], names=["node", "doc_id"]
            )

    return rows.select("node", "doc_id", "least").mapInArrow(descend, "node long, doc_id long")


def _sets(store: TableStore, docs: DataFrame, ids: DataFrame, name: str, words: int, fold_case: bool) -> DataFrame:
    """The full shingle sets of the documents in ``ids``."""

    def to_sets(batches):
        for batch in batches:
            texts = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
            sets = [own.view(np.int64) for own in shingle_sets(texts, words, fold_case)]
            yield pa.record_batch([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["doc_id", "own"])

    # The ids grow with the corpus, so they are never broadcast.
    ids = ids.distinct().hint("merge")
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(ids, "doc_id", "left_semi")
    return store.write(texts.mapInArrow(to_sets, "doc_id long, own array<long>").dropDuplicates(["doc_id"]), name)


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets are similar enough."""

    def similar(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = x.values.to_numpy(), y.values.to_numpy()
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    both = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
    return both.select("a", "b", "x", "y").mapInArrow(similar, "a long, b long")


def _first_pairs(nodes: DataFrame, heads: DataFrame) -> DataFrame:
    """Each document with the lowest and the highest one that it meets most, at least twice."""
    met = nodes.join(heads, "node").select(
        "doc_id", F.explode(F.array("low", "high")).alias("other"), F.col("low").alias("low")
    )
    met = met.where("other != doc_id").groupBy("doc_id", "other", (F.col("other") == F.col("low")).alias("is_low"))
    most = met.count().groupBy("doc_id", "is_low").agg(F.max_by("other", "count").alias("other"), F.max("count").alias("n"))
    return most.where("n >= 2").select(
        F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")
    ).distinct()


def _differing(a: str, b: str) -> Column:
    """How many of the minwise hashes differ in their four kept bits."""
    total = F.lit(0)
    for i in range(4):
        x = F.col(f"{a}.s{i}").bitwiseXOR(F.col(f"{b}.s{i}"))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        total = total + F.bit_count(x.bitwiseAND(F.lit(0x1111111111111111)))
    return total


def _may_link(percent: int) -> Column:
    """Whether rows ``x`` and ``y`` of a node lie in different components and may be
    similar enough, by their sizes and minwise hashes."""
    p = (1 - percent / 100) * 15 / 16
    most = math.ceil(N_HASHES * p + 5 * math.sqrt(N_HASHES * p * (1 - p)))
    return (
        (F.col("x.node") == F.col("y.node"))
        & (F.col("x.label") != F.col("y.label"))
        & (100 * F.least("x.n_shingles", "y.n_shingles") >= percent * F.greatest("x.n_shingles", "y.n_shingles"))
        & (_differing("x", "y") <= most)
    )


def _rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Each document's rarest shingles that others have too, with their ``place`` from the rarest on.

    Two sets that are similar enough have a common shingle among these.
    """
    each = sets.select("doc_id", F.size("own").cast("long").alias("size"), F.explode("own").alias("shingle"))
    counts = each.groupBy("shingle").agg(F.count("*").alias("n"))
    rarest_first = Window.partitionBy("doc_id").orderBy("n", "shingle")
    placed = each.join(counts, "shingle").withColumn("place", F.row_number().over(rarest_first) - 1)
    return placed.where((F.col("n") > 1) & (100 * F.col("place") <= (100 - percent) * F.col("size"))).select(
        "doc_id", "shingle", "place"
    )


def _cross_pairs(contested: DataFrame, rare: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that meet in a node by a rare shingle and may be similar enough.

    ``x`` is the smaller set. What follows the shared shingle in both sets must
    suffice for the overlap that the threshold asks for.
    """
    rows = contested.join(rare, "doc_id")
    x_size, y_size = F.col("x.n_shingles"), F.col("y.n_shingles")
    left = F.least(x_size - F.col("x.place"), y_size - F.col("y.place"))
    smaller = rows.where((100 + percent) * F.col("place") <= (100 - percent) * F.col("n_shingles"))
    pairs = smaller.alias("x").join(
        rows.alias("y"),
        (F.col("x.shingle") == F.col("y.shingle"))
        & _may_link(percent)
        & ((x_size < y_size) | ((x_size == y_size) & (F.col("x.doc_id") < F.col("y.doc_id"))))
        & ((100 + percent) * left >= percent * (x_size + y_size)),
    )
    return pairs.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct()


def near_duplicates(
    spark: SparkSession, docs: DataFrame, words: int = 5, percent: int = 80, fold_case: bool = False
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns per row of ``docs`` its ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id it is connected with, its own included) and ``kept``
    (whether that is its own). A text with fewer than ``words`` words is one
    shingle; one without words, or null, has none and is linked with nothing.
    Rows with the same ``doc_id`` count as one document.
    """
    store = TableStore.new_run(spark, "near-duplicates")
    signatures = store.write(_signatures(docs, words, fold_case), "signatures")
    filled = signatures.where("n_shingles > 0")
    copies = filled.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n"))
    copies = store.write(copies, "copies")
    signed = filled.join(copies.select("digest", "doc_id"), ["digest", "doc_id"], "left_semi")
    signed = store.write(signed.dropDuplicates(["doc_id"]), "distinct")

    roots = list(range(n_trees(percent)))
    nodes = store.write(_branch(signed.withColumn("node", F.lit(0).cast("long")), roots), "nodes-1")
    ends = nodes.groupBy("node").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    heads = store.write(ends.where("low < high"), "heads")
    first = store.write(_first_pairs(nodes, heads), "first-pairs")
    ids = first.select("a").union(first.select("b")).toDF("doc_id")
    sets = _sets(store, docs, ids, "first-sets", words, fold_case)
    links = store.write(_confirm(first, sets, percent), "first-confirmed")
    labels = components(store, links, "first")

    leaves, depth, before = [], 1, math.inf
    while True:
        known = nodes.join(labels, "doc_id", "left")
        known = store.write(
            known.select("node", "doc_id", F.coalesce("label", "doc_id").alias("label")), f"known-{depth}"
        )
        sizes = known.groupBy("node").agg(F.count("*").alias("n"), F.min("label").alias("low"), F.max("label").alias("high"))
        opened = store.write(sizes.where("low < high").select("node", "n"), f"open-{depth}")
        large = opened.where(F.col("n") > SMALL_NODE)
        n_large = large.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        # Groups just below the threshold branch without parting.
        last = not n_large or n_large >= before
        ready = opened if last else opened.where(F.col("n") <= SMALL_NODE)
        leaves.append(known.join(ready, "node"))
        if last:
            break
        deeper = known.join(large.select("node"), "node", "left_semi").join(signed.select("doc_id", "least"), "doc_id")
        depth, before = depth + 1, n_large
        nodes = store.write(_branch(deeper), f"nodes-{depth}")
    rows = reduce(DataFrame.union, leaves).join(signed.drop("least", "digest"), "doc_id")
    rows = store.write(rows, "leaves")
    small = rows.where(F.col("n") <= SMALL_NODE)
    contested = small.alias("x").join(small.alias("y"), _may_link(percent), "left_semi")
    contested = store.write(contested.union(rows.where(F.col("n") > SMALL_NODE)), "contested")
    if not contested.isEmpty():
        sets = _sets(store, docs, contested.select("doc_id"), "contested-sets", words, fold_case)
        rare = store.write(_rare_shingles(sets, percent), "rare-shingles")
        rest = store.write(_cross_pairs(contested, rare, percent), "rest-pairs")
        links = store.write(links.union(_confirm(rest, sets, percent)), "all-confirmed")
        labels = components(store, links, "all")

    groups = copies.where("n > 1").select("digest", F.col("doc_id").alias("copy_of"))
    labels = labels.toDF("first_id", "label").dropDuplicates(["first_id"])
    grouped = (
        signatures.select("doc_id", "n_shingles", "digest")
        .join(groups, "digest", "left")
        .withColumn("first_id", F.when(F.col("n_shingles") > 0, F.coalesce("copy_of", "doc_id")).otherwise(F.col("doc_id")))
        .join(labels, "first_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("label", "first_id").alias("component_id"))
    )
    return grouped.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents that are the first of their group, with all their columns."""
    kept = near_duplicates(spark, docs, words, percent).where("kept").select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, F.col("doc_id") == F.col("kept_id"), "left_semi")

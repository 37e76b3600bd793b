"""Grouping spelling variants: words that differ by one letter, led by the most frequent form.

The words form a trie of frequency vectors: level by level, a node splits by how
often its words hold one group of letters. One inserted letter raises one count,
and a replaced letter raises one and lowers another. The search for a word's
neighbours goes down the trie depth first and may leave the word's own counts
once upwards, and after that once downwards; of two words, only one finds the
other. The words of the leaves it reaches are compared letter by letter.

The upper levels are spread over tasks: a task holds the words that agree in the
counts of the first few letters, and each word visits the tasks in its reach.
The more words there are, the more levels are spread.

A null text has no words. Repeated rows count as often as they occur. Texts
without words give an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fullyear.sources.store import TableStore

#: Runs of letters; A-Z is lower-cased before.
WORD = re.compile("[a-zÀ-ÿ]+")
#: The trie's levels: one letter each, then all other letters together.
LETTERS = "eainrtoslcdumpghbvfkzwyxjq"
SHORTEST = 5
FEWEST = 3
#: Words that one task should hold; it decides how many levels are spread.
TASK_WORDS = 100_000
#: Distinct words a task counts before it passes them on.
COUNTED_AT_ONCE = 500_000
#: Search states or word pairs handled at once, and the length up to which words are compared as a table.
AT_ONCE = 1 << 19
TABLE_LETTERS = 40


def lower_ascii(text: str) -> str:
    """``text`` with A-Z, and no other letter, in lower case."""
    return text.encode().lower().decode()


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``: words of at least five letters that occur three times or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            long = {word: n for word, n in counts.items() if len(word) >= SHORTEST}
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array(long.keys(), pa.string()), pa.array(long.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    counts.update(WORD.findall(lower_ascii(text.as_py())))
                if len(counts) > COUNTED_AT_ONCE:
                    yield flush()
        yield flush()

    parts = docs.select("text").mapInArrow(count, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= FEWEST)


def letter_counts(words: list[bytes]) -> np.ndarray:
    """How often each word (in Latin-1) holds each letter group: one row per word."""
    group = np.full(256, len(LETTERS))
    group[np.frombuffer(LETTERS.encode(), dtype=np.uint8)] = np.arange(len(LETTERS))
    width = len(LETTERS) + 1
    owner = np.repeat(np.arange(len(words)), [len(word) for word in words])
    cells = owner * width + group[np.frombuffer(b"".join(words), dtype=np.uint8)]
    return np.bincount(cells, minlength=len(words) * width).reshape(-1, width)


class Trie:
    """Frequency vectors of words, level by level, for searches of many words at once."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.lexsort(vectors.T[::-1])
        self.base = int(vectors.max(initial=0)) + 2
        self.levels = []
        nodes = np.zeros(len(vectors), dtype=np.int64)
        for counts in vectors[self.order].T:
            keys = nodes * self.base + counts
            first = np.ones(len(keys), dtype=bool)
            first[1:] = keys[1:] != keys[:-1]
            self.levels.append(keys[first])
            nodes = np.cumsum(first) - 1
        self.leaf_start = np.flatnonzero(first)
        self.leaf_end = np.append(self.leaf_start[1:], len(vectors))

    def _step(self, level: int, nodes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the nodes have a child with this count, and those children."""
        keys = self.levels[level]
        wanted = nodes * self.base + counts
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        found = np.flatnonzero((keys[at] == wanted) & (counts >= 0) & (counts < self.base))
        return found, at[found]

    def search(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Searches, leaves in their reach, and what was spent: 0 nothing, 1 a surplus, 2 a deficit too."""
        start = np.arange(len(vectors))
        stack = [(0, part, np.zeros_like(part), np.zeros_like(part)) for part in np.array_split(start, len(start) // AT_ONCE + 1)]
        while stack:
            level, words, nodes, spent = stack.pop()
            if not len(words):
                continue
            if level == len(self.levels):
                yield words, nodes, spent
                continue
            counts = vectors[words, level]
            parts = []
            for change, may in ((0, spent >= 0), (1, spent == 0), (-1, spent == 1)):
                allowed = np.flatnonzero(may)
                found, children = self._step(level, nodes[allowed], counts[allowed] + change)
                allowed = allowed[found]
                parts.append((words[allowed], children, spent[allowed] + abs(change)))
            words, nodes, spent = (np.concatenate(column) for column in zip(*parts))
            for part in np.array_split(np.arange(len(words)), len(words) // AT_ONCE + 1):
                stack.append((level + 1, words[part], nodes[part], spent[part]))


def one_letter_apart(a: bytes, b: bytes) -> bool:
    """Whether ``b`` is ``a`` with one letter inserted or replaced."""
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a != b and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def _compare(words: list[bytes], table: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``one_letter_apart`` of many pairs; long words are compared one by one."""
    short = sizes[b] <= TABLE_LETTERS
    close = np.zeros(len(a), dtype=bool)
    first, second = table[a[short]], table[b[short]]
    equal = first == second
    differs = ~np.logical_and.accumulate(equal, axis=1)
    replaced = (~equal).sum(axis=1) == 1
    inserted = ~(differs[:, :-1] & (first[:, :-1] != second[:, 1:])).any(axis=1)
    close[short] = np.where(sizes[a[short]] == sizes[b[short]], replaced, inserted)
    for i in np.flatnonzero(~short):
        close[i] = one_letter_apart(words[a[i]], words[b[i]])
    return close


def near_pairs(words: list[bytes], own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of places of words one letter apart: the first of any word, the second of the task's own words.

    ``words`` are distinct, in Latin-1. Each pair is found once, by the word
    that is shorter or has the smaller count in the first group that differs.
    """
    found = [(np.empty(0, dtype=np.int64),) * 2]
    targets = np.flatnonzero(own)
    if not len(targets):
        return found[0]
    vectors = letter_counts(words)
    sizes = np.array([len(word) for word in words])
    table = np.array([word[: TABLE_LETTERS + 1] for word in words], dtype=f"S{TABLE_LETTERS + 1}")
    table = table.view(np.uint8).reshape(len(words), -1)
    trie = Trie(vectors[targets])
    for who, leaf, spent in trie.search(vectors):
        # Equal counts allow a replacement among the letters that share a group only.
        worth = (spent > 0) | (vectors[who, -1] > 0)
        who, leaf, spent = who[worth], leaf[worth], spent[worth]
        start, many = trie.leaf_start[leaf], (trie.leaf_end - trie.leaf_start)[leaf]
        ends = np.cumsum(many)
        at = 0
        while at < len(who):
            stop = max(at + 1, int(np.searchsorted(ends, ends[at] - many[at] + AT_ONCE, side="right")))
            reach = many[at:stop]
            a = np.repeat(who[at:stop], reach)
            within = np.arange(len(a)) - np.repeat(np.cumsum(reach) - reach, reach)
            b = targets[trie.order[np.repeat(start[at:stop], reach) + within]]
            once = (np.repeat(spent[at:stop], reach) > 0) | (a < b)
            a, b = a[once], b[once]
            close = _compare(words, table, sizes, a, b)
            found.append((a[close], b[close]))
            at = stop
    return tuple(np.concatenate(column) for column in zip(*found))


def _best_neighbours(rows: pa.Table) -> pa.Table:
    """Per word of one task with neighbours there: how many, and the most frequent one."""
    texts = rows["word"].to_pylist()
    words = [text.encode("latin-1") for text in texts]
    n = rows["n"].to_numpy()
    a, b = near_pairs(words, rows["own"].to_numpy())
    word, other = np.concatenate([a, b]), np.concatenate([b, a])
    rank = np.empty(len(words), dtype=np.int64)
    rank[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    order = np.lexsort([rank[other], -n[other], word])
    word, other = word[order], other[order]
    first = np.flatnonzero(np.append(True, word[1:] != word[:-1])) if len(word) else word
    names = pa.array(texts, pa.string())
    return pa.table(
        {
            "word": names.take(pa.array(word[first])),
            "near": np.diff(np.append(first, len(word))),
            "best": names.take(pa.array(other[first])),
            "best_n": n[other[first]],
        }
    )


def _count_of(letter: str) -> Column:
    return F.length("word") - F.length(F.translate("word", letter, ""))


def nearest_forms(counts: DataFrame) -> DataFrame:
    """Per word that has near words: ``n_near``, and the most frequent one as ``best`` with ``best_n``."""
    levels = 2 + int(counts.count() // TASK_WORDS).bit_length()
    own = [_count_of(letter) for letter in LETTERS[:levels]]

    def node(*changes: int) -> Column:
        return F.concat_ws(" ", *[count + change for count, change in zip(own, changes)])

    reach = [(node(*[0] * levels), F.lit(True))]
    for up in range(levels):
        reach.append((node(*[int(i == up) for i in range(levels)]), F.lit(False)))
        for down in range(up + 1, levels):
            reach.append((node(*[int(i == up) - int(i == down) for i in range(levels)]), F.lit(False)))
    visits = F.array(*[F.struct(place.alias("node"), home.alias("own")) for place, home in reach])
    rows = counts.select("word", "n", F.inline(visits)).where(~F.contains("node", F.lit("-")))
    schema = "word string, near long, best string, best_n long"
    parts = rows.groupBy("node").applyInArrow(_best_neighbours, schema)
    best = F.min(F.struct(-F.col("best_n"), "best"))
    return parts.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("first")).select(
        "word", "n_near", F.col("first.best").alias("best"), (-F.col("first.col1")).alias("best_n")
    )


def spelling_variants(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Each word of the texts with the form it is a variant of.

    ``word`` and ``n`` (occurrences); ``n_near``, how many words are one letter
    apart; ``form``, the most frequent of these if it is at least twice as
    frequent (of equally frequent ones the first in code-point order), else null,
    and ``form_n``; ``root``, where the chain of forms ends: the word itself if
    it has no form.
    """
    store = TableStore.new_run(spark, "spelling")
    counts = store.write(count_words(docs), "words")
    near = counts.join(nearest_forms(counts), "word", "left")
    leads = F.col("best_n") >= 2 * F.col("n")
    forms = store.write(
        near.select(
            "word",
            F.when(leads, F.col("best")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(leads, F.col("best_n")).alias("form_n"),
        ),
        "forms",
    )
    # Counts double along a chain, so chains are short; each pass halves what is left of them.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    turn = 0
    while turn == 0 or not roots.where("moved").isEmpty():
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        )
        turn += 1
        roots = store.write(roots, f"roots-{turn}")
    return forms.join(roots.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )

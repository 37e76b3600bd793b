"""Which licence covers each file of a source tree.

The headers and licence texts in a file are compared with templates of known
licences by the cosine of their TF-IDF vectors. What is compared are single
lines and runs of paragraphs, so a licence is found at any place of a file and
however its lines are wrapped. A file with a match has that licence. Any other
file takes the licence of the nearest directory above it that holds a licence
file.
"""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fullyear.llm.license_texts import BODIES, COMMON_TERMS, HEADERS, NAMES, PHRASES
from fullyear.sources.store import TableStore

LICENSE_FILE = r"(?i)^(licen[sc]e|copying|notice)([.-].*)?$"
LEAST_COSINE = 0.7
#: The most paragraphs that a template and the title and copyright lines above it have.
LONGEST_RUN = 8

_TERM = re.compile(r"[a-z]+|[0-9]+")


def terms_of(text: str) -> list[str]:
    return _TERM.findall(text.lower().replace("licence", "license"))


def _templates() -> Iterator[tuple[str, str, frozenset[str]]]:
    """Licence, text, and the terms without which a passage isn't about this licence."""
    for licence, names in NAMES.items():
        for name in (*names, licence):
            needed = frozenset(terms_of(name)) - COMMON_TERMS
            if len(needed) == 1:  # "mit" alone is a German word
                needed |= {"license"}
            # A short identifier on its own may be any word.
            phrases = PHRASES if name != licence or len(terms_of(name)) > 2 else PHRASES[1:]
            yield from ((licence, phrase.format(name), needed) for phrase in phrases)
        if licence in HEADERS:
            yield licence, HEADERS[licence], frozenset(terms_of(names[0])) - COMMON_TERMS
        if licence in BODIES:
            yield licence, BODIES[licence], frozenset()


TEMPLATES = tuple(_templates())
TERMS = frozenset().union(*(terms_of(text) for _, text, _ in TEMPLATES))


def term_weights(files: DataFrame) -> dict[str, float]:
    """Inverse document frequency of the templates' terms over all files."""

    def count(batches):
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                found[""] += 1
                found.update(TERMS.intersection(terms_of(text or "")))
        yield pa.record_batch([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["term", "n"])

    rows = files.select("text").mapInArrow(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))
    counts = {r["term"]: r["n"] for r in rows.collect()}  # a row per term of the templates
    total = counts.pop("", 0)
    return {term: math.log((total + 1) / (counts.get(term, 0) + 1)) + 1 for term in TERMS}


class LicenseMatcher:
    """Finds the template nearest to any passage of a text.

    Terms that no template has weigh 1 each, as little as one that every file has.
    """

    def __init__(self, weights: dict[str, float]):
        self.place = {term: i for i, term in enumerate(sorted(weights))}
        self.weights = np.array([weights[term] for term in self.place])
        self.licences = [licence for licence, _, _ in TEMPLATES]
        vectors = self._vectors(np.array([self._count(terms_of(text))[:-1] for _, text, _ in TEMPLATES]))
        self.templates = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        self.needed = np.array([[term in needed for term in self.place] for _, _, needed in TEMPLATES], float)
        # By Cauchy-Schwarz, a passage above the limit shares terms that hold
        # LEAST_COSINE squared of a template's length, so it has one of the heaviest.
        self.marks = set()
        terms = list(self.place)
        for vector in self.templates:
            order = np.argsort(-vector, kind="stable")
            left = 1 - np.cumsum(vector[order] ** 2)
            self.marks.update(terms[i] for i in order[: np.argmax(left < LEAST_COSINE**2 - 1e-9) + 1])

    def _count(self, terms: list[str]) -> np.ndarray:
        """How often each template term occurs, and at the end how many other terms there are."""
        counts = np.zeros(len(self.place) + 1)
        for term in terms:
            counts[self.place.get(term, -1)] += 1
        return counts

    def _vectors(self, counts: np.ndarray) -> np.ndarray:
        """TF-IDF vectors, in which repeats of a term add less and less."""
        return (1 + np.log(np.maximum(counts, 1))) * (counts > 0) * self.weights

    def nearest(self, passages: np.ndarray) -> tuple[str | None, float]:
        """The best template over some passages, given as rows of counts; null and 0 if none qualifies."""
        known, others = passages[:, :-1], passages[:, -1]
        vectors = self._vectors(known)
        lengths = np.sqrt((vectors**2).sum(1) + others)
        cosines = vectors @ self.templates.T / np.maximum(lengths, 1e-9)[:, None]
        cosines[(known > 0) @ self.needed.T < self.needed.sum(1)] = 0.0
        best = int(cosines.max(0).argmax())
        cosine = float(cosines[:, best].max())
        return (self.licences[best] if cosine > 0 else None), cosine

    def match(self, text: str | None) -> tuple[str | None, float]:
        """The licence nearest to any line or run of paragraphs, null below the limit, and the cosine."""
        best: tuple[str | None, float] = (None, 0.0)
        if not text or self.marks.isdisjoint(terms_of(text)):
            return best
        runs: deque[np.ndarray] = deque(maxlen=LONGEST_RUN)  # sums of the last 1, 2, ... paragraphs
        paragraph: list[str] = []
        since_mark = LONGEST_RUN
        for line in (*text.split("\n"), ""):
            terms = terms_of(line)
            if terms:
                paragraph += terms
                if not self.marks.isdisjoint(terms):
                    best = max(best, self.nearest(self._count(terms)[None]), key=lambda found: found[1])
            elif paragraph:
                since_mark = since_mark + 1 if self.marks.isdisjoint(paragraph) else 0
                own = self._count(paragraph)
                runs = deque([own, *(run + own for run in runs)][:LONGEST_RUN])
                if since_mark < LONGEST_RUN:
                    best = max(best, self.nearest(np.array(runs)), key=lambda found: found[1])
                paragraph = []
        return best if best[1] >= LEAST_COSINE else (None, best[1])


def file_licenses(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Per file its ``license`` (null if unknown), the ``cosine`` of its nearest template, and
    ``license_from``: the directory of the licence file it inherits from, null for its own.

    ``files`` needs ``path`` (parts joined by /) and ``text``; other columns are
    ignored. A null or empty text has no notice, and a file without a path
    inherits nothing. Repeated rows stay repeated. Of several licence files in a
    directory, the nearest template counts, then the first name.
    """
    weights = spark.sparkContext.broadcast(term_weights(files))

    def match(batches):
        matcher = LicenseMatcher(weights.value)
        for batch in batches:
            found = [matcher.match(text) for text in batch.column(1).to_pylist()]
            names, cosines = zip(*found) if found else ((), ())
            yield pa.record_batch(
                [batch.column(0), pa.array(names, pa.string()), pa.array(cosines, pa.float64())],
                names=["path", "own", "cosine"],
            )

    matched = files.select("path", "text").mapInArrow(match, "path string, own string, cosine double")
    # Written once, as three steps below read it.
    matched = TableStore.new_run(spark, "licences").write(matched, "matches")
    matched = matched.withColumn("directory", F.regexp_replace("path", "/?[^/]*$", ""))
    declared = (
        matched.where(F.element_at(F.split("path", "/"), -1).rlike(LICENSE_FILE) & F.col("own").isNotNull())
        .groupBy(F.col("directory").alias("license_from"))
        .agg(F.min_by("own", F.struct(-F.col("cosine"), "own")).alias("inherited"))
    )
    steps = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    nearest = (
        matched.select("directory").distinct().withColumn("license_from", F.explode(F.array_distinct(above)))
        .join(declared, "license_from")
        .groupBy("directory")
        .agg(F.max_by(F.struct("license_from", "inherited"), F.length("license_from")).alias("near"))
    )
    return matched.join(nearest, "directory", "left").select(
        "path",
        F.coalesce("own", "near.inherited").alias("license"),
        "cosine",
        F.when(F.col("own").isNull(), F.col("near.license_from")).alias("license_from"),
    )

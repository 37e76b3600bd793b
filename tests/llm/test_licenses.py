"""Licences found in headers and licence files, and passed down the tree."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from fullyear.llm import licenses
from fullyear.llm.license_texts import BODIES, HEADERS

EVEN = licenses.LicenseMatcher(dict.fromkeys(licenses.TERMS, 2.0))

#: Made-up files and what they say.
TEXTS = {
    "SPDX-License-Identifier: MIT": "MIT",
    "// SPDX-License-Identifier: GPL-2.0-only\nint main;": "GPL-2.0",
    "CC-BY-SA-4.0": "CC-BY-SA-4.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the ACME License": None,
    "Wir gehen mit dem Hund in den Wald.": None,
    "mit": None,
    "Copyright (c) 2020, A. Person\nAll rights reserved.\n" + BODIES["BSD-3-Clause"]: "BSD-3-Clause",
    "Copyright (c) 2020, A. Person\n" + BODIES["BSD-2-Clause"].replace("\n\n", "\n"): "BSD-2-Clause",
    "Notes about the tool\n\n" * 30 + BODIES["ISC"] + "\n\nmore text" * 30: "ISC",
    "\n".join(f" * {line}" for line in HEADERS["GPL-2.0"].split("\n")) + "\n */\ncode();": "GPL-2.0",
    HEADERS["GPL-3.0"]: "GPL-3.0",
    HEADERS["GPL-3.0"].replace("version 3", "version 1"): None,
    "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007": "LGPL-3.0",
    "Copyright 2021\n\n" + BODIES["MIT"].replace(" ", "\n"): "MIT",
    "": None,
}


@pytest.mark.parametrize("text", TEXTS, ids=range(len(TEXTS)))
def test_usual_notices(text):
    assert EVEN.match(text)[0] == TEXTS[text]


def plain_match(text: str, weights: dict[str, float]) -> float:
    """The best cosine by comparing every line and run of paragraphs with every template."""
    paragraphs: list[list[str]] = [[]]
    passages = []
    for line in text.split("\n"):
        terms = licenses.terms_of(line)
        passages.append(terms)
        if terms:
            paragraphs[-1] += terms
        elif paragraphs[-1]:
            paragraphs.append([])
    for i in range(len(paragraphs)):
        passages += [sum(paragraphs[i:j], []) for j in range(i + 1, min(i + licenses.LONGEST_RUN, len(paragraphs)) + 1)]
    best = 0.0

    def vector(terms: list[str]) -> dict[str, float]:
        counts = Counter(terms)
        return {t: (1 + math.log(n)) * weights[t] if t in weights else math.sqrt(n) for t, n in counts.items()}

    def length(terms: dict[str, float]) -> float:
        return math.sqrt(sum(w * w for w in terms.values()))

    for passage in filter(None, passages):
        own = vector(passage)
        for _, template, needed in licenses.TEMPLATES:
            if needed <= set(own):
                other = vector(licenses.terms_of(template))
                dot = sum(w * own.get(t, 0.0) for t, w in other.items())
                best = max(best, dot / length(own) / length(other))
    return best


def test_no_match_is_lost_against_comparing_everything():
    weights = {term: 1 + len(term) % 5 for term in licenses.TERMS}
    matcher = licenses.LicenseMatcher(weights)
    for text in TEXTS:
        found, cosine = matcher.match(text)
        best = plain_match(text, weights)
        assert (found is not None) == (best >= licenses.LEAST_COSINE)
        if found:
            assert cosine == pytest.approx(best)


def test_licences_of_odd_rows(spark):
    # Made-up files: a repeated row, a null path, a null text, and a column named as a result.
    files = [("a/LICENSE", BODIES["MIT"], 1), ("a/x", None, 2), ("a/x", None, 2), (None, "SPDX-License-Identifier: ISC", 3)]
    table = spark.createDataFrame(files, "path string, text string, license long")
    got = sorted(map(tuple, licenses.file_licenses(spark, table).select("path", "license", "license_from").collect()), key=str)
    assert got == [("a/LICENSE", "MIT", None), ("a/x", "MIT", "a"), ("a/x", "MIT", "a"), (None, "ISC", None)]
    assert licenses.file_licenses(spark, table.limit(0)).isEmpty()

"""Spelling variants against a comparison of all pairs of words. All words are made up."""

from __future__ import annotations

import random
from collections import Counter

from fullyear.llm import spelling

SCHEMA = "doc_id long, text string, word string, n long"


def edited(rng: random.Random, word: str) -> str:
    at, letter = rng.randrange(len(word)), rng.choice("abcdéü÷")
    return rng.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])


def make_texts() -> list[str | None]:
    rng = random.Random(11)
    base = ["".join(rng.choices("abcdéü", k=rng.randint(5, 9))) for _ in range(60)]
    words = base + [edited(rng, w) for w in base for _ in range(3)] + ["x" * 60, "x" * 61, "x" * 60 + "y", "x" * 59 + "y"]
    words += ["ABCDE", "abcdÉ", "listen", "silent", "four", "fiver"]
    chosen = [w for w in words for _ in range(rng.choice([1, 2, 3, 3, 4, 6, 12, 25, 50]))]
    rng.shuffle(chosen)
    return [None, "", "12 -- 7", "ΑΣ", *[", ".join(chosen[i : i + 40]) for i in range(0, len(chosen), 40)]]


def expected(texts: list[str | None]) -> set[tuple]:
    counts = Counter(w for t in texts if t for w in spelling.WORD.findall(spelling.lower_ascii(t)))
    n = {w: k for w, k in counts.items() if len(w) >= 5 and k >= 3}

    def apart(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    near = {w: [v for v in n if v != w and apart(v, w)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in best.items() if n[v] >= 2 * n[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def test_variants_equal_brute_force(spark, monkeypatch):
    texts = make_texts()
    docs = spark.createDataFrame([(i % 9 or None, t, "same name", 1) for i, t in enumerate(texts)], SCHEMA)
    want = expected(texts)
    assert sum(row[1] is not None for row in want) > 20
    assert {tuple(r) for r in spelling.spelling_variants(spark, docs.repartition(3)).collect()} == want
    # More tasks, which hold few words each, find the same.
    monkeypatch.setattr(spelling, "TASK_WORDS", 10)
    assert {tuple(r) for r in spelling.spelling_variants(spark, docs).collect()} == want


def test_search_in_small_steps_finds_the_same(monkeypatch):
    rng = random.Random(2)
    words = sorted({"".join(rng.choices("abcé", k=rng.randint(4, 7))).encode("latin-1") for _ in range(900)})
    own = [True] * len(words)
    whole = set(zip(*map(list, spelling.near_pairs(words, own))))
    monkeypatch.setattr(spelling, "AT_ONCE", 50)
    assert set(zip(*map(list, spelling.near_pairs(words, own)))) == whole
    assert len(whole) > 900


def test_texts_without_words(spark):
    for rows in ([], [(1, None, "a", 1), (2, "12 34 abc", "b", 2)]):
        found = spelling.spelling_variants(spark, spark.createDataFrame(rows, SCHEMA))
        assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"] and not found.collect()

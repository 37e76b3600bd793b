"""Quality rules as a short-circuit cascade of column expressions.

Each rule rejects a document by one measure of its text. Rules differ in what
they cost and how much they reject; a small sample says both, and the rule
that rejects most per second comes first. As a nested CASE, a later rule's
measure is only computed for documents that all earlier rules let pass. The
order changes the time, never the verdict: a document is kept if no rule
rejects it.

A word is a run of characters other than space and the controls 0x09-0x0D.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows the cascade's order is estimated from; the verdict does not depend on it.
SAMPLE_ROWS = 500
#: The least cost that a rule counts with.
LEAST_SECONDS = 0.005

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    spaced = F.translate(text, SPACES, " " * len(SPACES))
    return F.array_remove(F.split(spaced, " "), "")


def word_chars(text: Column) -> Column:
    return F.char_length(F.translate(text, SPACES, "")).cast("long")


def symbols(text: Column) -> Column:
    return (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return let(lines, lambda own: (F.size(own) - F.size(F.array_distinct(own))).cast("long"))


def repeated_words(text_words: Column) -> Column:
    """Words covered by windows of three words that occur at least twice in the text.

    Each window becomes a number: its hash above, its place in the lowest bits.
    Sorted, equal windows are neighbours, and only where the hashes agree are
    the words compared. Each repeated window then covers three words, or fewer
    where the next one begins.
    """
    shift, back = (partial(F.call_function, name) for name in ("shiftleft", "shiftright"))

    def covered(places: Column) -> Column:
        return F.aggregate(
            F.transform(
                places, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - p, F.lit(3)))
            ),
            F.lit(0).cast("long"),
            lambda total, x: total + x,
        )

    def count(own: Column) -> Column:
        bits = F.ceil(F.log2(F.size(own) + 1)).cast("int")
        zipped = F.arrays_zip(own, F.slice(own, 2, F.size(own)), F.slice(own, 3, F.size(own)))
        hashes = F.transform(F.slice(zipped, 1, F.size(own) - 2), lambda w: F.xxhash64(w))

        def keyed(each: Column) -> Column:
            return F.transform(each, lambda h, i: shift(h, bits).bitwiseOR(i.cast("long")))

        def place(key: Column) -> Column:
            return (key - shift(back(key, bits), bits)).cast("int")

        def same(key: Column, other: Column) -> Column:
            words_agree = [F.get(own, place(key) + k) == F.get(own, place(other) + k) for k in range(3)]
            agree = reduce(Column.__and__, words_agree, back(key, bits) == back(other, bits))
            return F.coalesce(agree, F.lit(False))

        def repeated(ordered: Column) -> Column:
            again = F.filter(
                ordered,
                lambda key, i: same(key, F.get(ordered, i - 1)) | same(key, F.get(ordered, i + 1)),
            )
            return F.sort_array(F.transform(again, place))

        def unless_distinct(each: Column) -> Column:
            return F.when(F.size(F.array_distinct(each)) == F.size(each), none).otherwise(
                let(let(F.sort_array(keyed(each)), repeated), covered)
            )

        return F.when(F.size(own) < 4, none).otherwise(let(hashes, unless_distinct))

    none = F.lit(0).cast("long")
    return let(text_words, count)


def letters(text: Column) -> Column:
    """Letters of any alphabet."""
    return F.char_length(F.regexp_replace(text, r"\P{L}++", "")).cast("long")


#: Each measure from the text and its words.
MEASURES = {
    "n_words": lambda text, own: F.size(own).cast("long"),
    "word_chars": lambda text, own: word_chars(text),
    "n_symbols": lambda text, own: symbols(text),
    "n_dup_lines": lambda text, own: duplicate_lines(text),
    "n_repeat_words": lambda text, own: repeated_words(own),
    "n_lines": lambda text, own: F.size(F.split(text, "\n")).cast("long"),
    "n_letters": lambda text, own: letters(text),
}
#: Measures that every document gets in a report; the others only serve the rules.
REPORTED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """Rejects a text when ``rejects`` holds; it gets a function from measure names to columns."""

    name: str
    rejects: Callable[[Callable[[str], Column]], Column]


RULES = (
    Rule("too_few_words", lambda m: m("n_words") < 50),
    Rule("repetitive", lambda m: 100 * m("n_repeat_words") > 50 * m("n_words")),
    Rule("symbols", lambda m: 10 * m("n_symbols") > m("n_words")),
    Rule("word_length", lambda m: let(m("word_chars"), lambda n: (n < 2 * m("n_words")) | (n > 15 * m("n_words")))),
    Rule("duplicate_lines", lambda m: 2 * m("n_dup_lines") > m("n_lines")),
    Rule("few_letters", lambda m: 2 * m("n_letters") < m("word_chars")),
)


def order_rules(spark: SparkSession, docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> list[Rule]:
    """The rules by rejections per second on a sample of the documents, best first.

    Splitting the text is common to all rules, so a rule's cost is what it takes beyond that.
    """
    rows = docs.select("text").limit(SAMPLE_ROWS).collect()
    sample = spark.createDataFrame(rows, "text string").coalesce(1).persist()
    text = F.coalesce("text", F.lit(""))

    def run(rejects: Callable[[Callable[[str], Column]], Column]) -> tuple[int, float]:
        query = sample.where(let(words(text), lambda own: rejects(lambda name: MEASURES[name](text, own))))
        query.count()  # the first run also compiles the plan
        began = time.perf_counter()
        return query.count(), time.perf_counter() - began

    _, common = run(lambda m: m("n_words") < 0)
    found = {rule.name: run(rule.rejects) for rule in rules}
    sample.unpersist()
    worth = {name: rejected / max(seconds - common, LEAST_SECONDS) for name, (rejected, seconds) in found.items()}
    return sorted(rules, key=lambda rule: -worth[rule.name])


def passes(rules: list[Rule], measure: Callable[[str], Column]) -> Column:
    """Whether no rule rejects; a rule is only evaluated if those before it do not."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(rule.rejects(measure), F.lit(False)).otherwise(verdict)
    return verdict


def judge(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Every document's measures, ``base_failed`` (too few words, or repetitive) and ``kept``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and a
    null text has no words and fails. Every row gives one row. Measures that are
    not reported are only taken of documents still in the race.
    """
    text = F.coalesce("text", F.lit(""))
    measured = docs.select(
        F.col("doc_id").cast("long"), text.alias("text"), words(text).alias("words")
    ).select(
        "doc_id", "text", *(MEASURES[name](F.col("text"), F.col("words")).alias(name) for name in REPORTED)
    )
    base = RULES[0].rejects(F.col) | RULES[1].rejects(F.col)
    rest = order_rules(spark, docs, RULES[2:])

    def measure(name: str) -> Column:
        return F.col(name) if name in REPORTED else MEASURES[name](F.col("text"), None)

    kept = F.when(base, F.lit(False)).otherwise(passes(rest, measure))
    return measured.select("doc_id", *REPORTED, base.alias("base_failed"), kept.alias("kept"))


def is_good(rules: list[Rule]) -> Column:
    """Whether no rule rejects ``text``."""
    text = F.coalesce("text", F.lit(""))
    return let(words(text), lambda own: passes(rules, lambda name: MEASURES[name](text, own)))


def keep_good(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents that no rule rejects, with all their columns."""
    return docs.where(is_good(order_rules(spark, docs)))

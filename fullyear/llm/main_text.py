"""The main text of web pages: the best-scoring contiguous run of words and tags.

Elements whose names mark them as menus, adverts and the like are left out first,
unless they wrap the article. Words score for the text, tags against it,
and one linear scan finds the run with the highest sum. How much each tag
costs is learned from pages that mark their article themselves: the log-odds
of meeting the tag outside the article rather than inside.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterable
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Labelled pages the weights are learned from, and the longest page among them.
TRAINING_PAGES = 400
TRAINING_CHARS = 100_000

#: A tag costs at least and at most this many words.
LEAST_COST, MOST_COST = 0.02, 3.0

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*+(?:>|\Z)", re.S
)
_NAMES = re.compile(r"""(?i)(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
_WORD = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")

#: Elements that hold no text to read: their content is markup, code or controls.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
HIDDEN = frozenset("head nav aside footer form button select noscript template svg menu dialog".split())
#: Words in class, id and role that mark an element as something other than the article.
OTHER = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies"
    " disqus footer masthead menu modal nav navbar navigation newsletter notice notices popup promo"
    " promoted related respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
ARTICLE = frozenset(("article", "main"))
#: Elements that never hold the article, however much they say.
NEVER = HIDDEN - {"form"}


def _is_other(name: str, attributes: str, inside_article: bool) -> bool:
    if name in HIDDEN or (name == "header" and not inside_article):
        return True
    if name in ("html", "body") or "=" not in attributes:
        return False
    names = " ".join("".join(found) for found in _NAMES.findall(attributes)).lower()
    return not OTHER.isdisjoint(_WORD.findall(names))


def read_page(page: str) -> tuple[list[tuple[str, str, bool]], list[tuple[int, int, bool]]]:
    """The page as (tag, text, in_article), a tag or a text with an empty tag; and its elements
    that look like something other than an article: first and last item, and whether that is certain."""
    items: list[tuple[str, str, bool]] = []
    others: list[tuple[int, int, bool]] = []
    stack: list[tuple[str, int, bool, bool]] = []
    is_open: Counter[str] = Counter()
    articles = at = 0

    def close(name: str, first: int, other: bool, counts: bool) -> None:
        nonlocal articles
        is_open[name] -= 1
        articles -= counts
        if other:
            others.append((first, len(items), name in NEVER))

    while at < len(page):
        m = _TOKEN.search(page, at)
        text = page[at : m.start() if m else len(page)]
        if text:
            items.append(("", text, articles > 0))
        if not m:
            break
        at = m.end()
        name = (m[2] or "").lower()
        if not name:
            continue
        if m[1]:
            while is_open[name]:
                closed = stack.pop()
                close(*closed)
                if closed[0] == name:
                    break
        elif name not in VOID and not m[3].endswith("/"):
            if name in RAW:
                end = re.compile(rf"</{name}\s*+>", re.I).search(page, at)
                at = end.end() if end else len(page)
            else:
                if name == "p" and stack and stack[-1][0] == "p":
                    close(*stack.pop())
                other = _is_other(name, m[3], articles > 0)
                counts = name in ARTICLE and not other
                stack.append((name, len(items) + 1, other, counts))
                is_open[name] += 1
                articles += counts
        items.append((name, "", articles > 0))
    while stack:
        close(*stack.pop())
    return items, others


def _cut(items: list, ranges: Iterable[tuple[int, int]]) -> list:
    """The items outside all ranges, which are nested or apart."""
    kept: list = []
    at = 0
    for first, last in sorted(ranges, key=lambda r: (r[0], -r[1])):
        if first >= at:
            kept += items[at:first]
            at = last
    return kept + items[at:]


def parts(page: str) -> list[tuple[str, str, bool]]:
    """The page's items without the content of elements that aren't part of an article.

    If that leaves no marked article, an element that only looks like something
    else stays if it holds most of the words: it wraps the article.
    """
    items, others = read_page(page)
    rest = _cut(items, [(first, last) for first, last, _ in others])
    if any(inside and text.strip() for _, text, inside in rest):
        return rest
    certain = [(first, last) for first, last, is_certain in others if is_certain]
    readable = set(_cut(list(range(len(items))), certain))
    sizes = [len(text.split()) if i in readable else 0 for i, (_, text, _) in enumerate(items)]
    before = [0, *accumulate(sizes)]
    small = [(first, last) for first, last, _ in others if 2 * (before[last] - before[first]) <= before[-1]]
    return _cut(items, certain + small)


def learn_costs(pages: list[str]) -> dict[str, float]:
    """Cost of each tag, in words, from pages with an article element."""
    inside, outside = Counter(), Counter()
    for page in pages:
        for tag, _, in_article in parts(page):
            if tag:
                (inside if in_article else outside)[tag] += 1
    n_in, n_out = inside.total() + 1, outside.total() + 1
    return {
        tag: min(MOST_COST, max(LEAST_COST, math.log((outside[tag] + 1) / n_out * n_in / (inside[tag] + 1))))
        for tag in inside | outside
    }


def extract(page: str | None, costs: dict[str, float]) -> str:
    """The main text: blocks joined by one line break, white space within them by one space."""
    items = parts(page or "")
    best = total = 0.0
    start = first = last = 0
    for i, (tag, text, _) in enumerate(items):
        total += -costs.get(tag, LEAST_COST) if tag else len(text.split())
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, first, last = total, start, i + 1
    blocks, own = [], []
    for tag, text, _ in [*items[first:last], ("p", "", False)]:
        if not tag:
            own.append(text)
        elif tag not in INLINE:
            block = _SPACE.sub(" ", html.unescape("".join(own))).strip()
            if block:
                blocks.append(block)
            own = []
        elif tag == "br":
            own.append(" ")
    return "\n".join(blocks)


def main_texts(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Per page ``page_id``, ``url``, ``text`` and ``n_chars``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.
    A null or empty page, and one without an article, has an empty text. Every
    row gives one row.
    """
    labelled = pages.where(F.col("html").rlike("(?i)<(article|main)[ >]"))
    labelled = labelled.where(F.char_length("html") <= TRAINING_CHARS)
    # Chosen by id first, so that tasks send the driver ids instead of pages.
    chosen = labelled.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(TRAINING_PAGES)
    sample = labelled.where(F.col("page_id").isin([r["page_id"] for r in chosen.collect()]))
    sample = sample.select("html").orderBy("html").limit(TRAINING_PAGES)
    costs = spark.sparkContext.broadcast(learn_costs([r["html"] for r in sample.collect()]))

    def find(batches):
        for batch in batches:
            texts = [extract(page, costs.value) for page in batch.column(2).to_pylist()]
            columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string())]
            yield pa.record_batch(columns, names=["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long"), "url", "html")
    found = rows.mapInArrow(find, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.char_length("text").cast("long"))

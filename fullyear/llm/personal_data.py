"""Personal data in texts: patterns propose spans, checks confirm, context adjusts.

E-mail addresses, IPv4 addresses, payment cards and international phone
numbers that pass their checks are always reported. Weaker patterns (account
numbers, national phone numbers, social security numbers) start with a score
that their checksum and the words just before them raise or lower, and are
reported from ``KEEP_SCORE`` on.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Order of kinds at equal starts.
KINDS = ("email", "ip", "card", "phone", "iban", "local_phone", "ssn")
KEEP_SCORE = 0.6
CONTEXT_CHARS = 48

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*\Z")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?= ?[A-Z0-9])")
_LOCAL_PHONE = re.compile(r"(?<![+0-9(-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])")
_SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_DIGIT = re.compile(r"[0-9]")

#: Length of an international account number by country.
ACCOUNT_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BR": 29, "BY": 28,
    "CH": 21, "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18,
    "FO": 18, "FR": 27, "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HR": 21, "HU": 28, "IE": 22,
    "IL": 23, "IQ": 23, "IS": 26, "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20,
    "LU": 20, "LV": 21, "LY": 25, "MC": 27, "MD": 24, "ME": 22, "MK": 19, "MR": 27, "MT": 31, "MU": 30, "NL": 18,
    "NO": 15, "PK": 24, "PL": 28, "PS": 29, "PT": 25, "QA": 29, "RO": 24, "RS": 22, "SA": 24, "SC": 31, "SE": 24,
    "SI": 19, "SK": 24, "SM": 27, "ST": 25, "SV": 28, "TL": 23, "TN": 24, "TR": 26, "UA": 29, "VA": 22, "VG": 24,
    "XK": 20,
}
_ACCOUNTS = {
    size: re.compile(rf"[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]){{{size - 4}}}(?![A-Za-z0-9])")
    for size in set(ACCOUNT_LENGTHS.values())
}

#: Words before a span that speak for its kind, in the languages of the texts.
_FOR = {
    "iban": re.compile(r"(?i)\b(?:iban|account|konto|compte|cuenta)\b"),
    "local_phone": re.compile(r"(?i)\b(?:phone|tel|telefon|t[eé]l[eé]phone|tel[eé]fono|call|mobile|fax)\b"),
    "ssn": re.compile(r"(?i)\b(?:ssn|social security)\b"),
}
#: Words before a span that speak for an ordinary number.
_AGAINST = re.compile(r"(?i)\b(?:order|invoice|isbn|part|version|serial|article)\b")


class Span(NamedTuple):
    start: int
    end: int
    kind: str
    score: float


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an international account number leaves 1 when divided by 97."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Every @ with a name before it and a domain with a dot after it."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last:  # widen the look-back, so that a long run is read once
            low = max(last, start - 256)
            start = low + _LOCAL.search(text[low:start]).start()
            if start > low:
                break
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        last = domain.end() if domain else at + 1
        if domain:
            yield start, last
        at = text.find("@", last)


def _strong(text: str) -> Iterator[Span]:
    for start, end in _emails(text):
        yield Span(start, end, "email", 1.0)
    if not _DIGIT.search(text):
        return
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            yield Span(*m.span(), "ip", 1.0)
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            number = _digits(m[0])
            if 12 <= len(number) <= 19 and luhn(number):
                yield Span(*m.span(), "card", 1.0)
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_digits(m[0])) <= 15:
                yield Span(*m.span(), "phone", 1.0)


def _accounts(text: str) -> Iterator[re.Match]:
    """International account numbers of their country's length that leave 1 when divided by 97."""
    for start in _IBAN.finditer(text):
        size = ACCOUNT_LENGTHS.get(start[0][:2])
        found = size and _ACCOUNTS[size].match(text, start.start())
        if found and mod_97(found[0].replace(" ", "")):
            yield found


def _weak(text: str) -> Iterator[Span]:
    if not _DIGIT.search(text):
        return
    for kind, found, score in (
        ("iban", _accounts(text), 0.8),
        ("local_phone", _LOCAL_PHONE.finditer(text), 0.4),
        ("ssn", _SSN.finditer(text), 0.4),
    ):
        for m in found:
            before = text[max(0, m.start() - CONTEXT_CHARS) : m.start()]
            own = score + 0.3 * bool(_FOR[kind].search(before)) - 0.3 * bool(_AGAINST.search(before))
            if kind == "iban" or own >= KEEP_SCORE:  # a checksum of its own confirms an account number
                yield Span(*m.span(), kind, own)


def find_spans(text: str) -> list[Span]:
    """All spans by start, then kind. A span without a check of its own is dropped where it overlaps another."""
    weak = list(_weak(text))
    sure = sorted([*_strong(text), *(s for s in weak if s.kind == "iban")])
    starts = [s.start for s in sure]
    ends = list(accumulate((s.end for s in sure), max))

    def is_free(span: Span) -> bool:
        before = bisect_left(starts, span.end)
        return not before or ends[before - 1] <= span.start

    found = sure + [s for s in weak if s.kind != "iban" and is_free(s)]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


_SPANS = "array<struct<start:int,end:int,kind:string,score:double>>"
_ARROW_SPANS = pa.list_(
    pa.struct(
        [("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("score", pa.float64())]
    )
)


def personal_spans(docs: DataFrame) -> DataFrame:
    """Per document the ``spans`` of personal data in its whole text, in code points.

    ``docs`` needs ``doc_id`` and ``text``. A null or empty text has no spans;
    every row gives one row, repeated ones too.
    """

    def find(batches):
        for batch in batches:
            spans = [[s._asdict() for s in find_spans(t)] if t else [] for t in batch.column(1).to_pylist()]
            yield pa.record_batch(
                [batch.column(0), pa.array(spans, _ARROW_SPANS)], names=["doc_id", "spans"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, f"doc_id long, spans {_SPANS}"
    )


def mask(text: str | None) -> str | None:
    """The text with every span replaced by its kind; of overlapping spans, one mark."""
    if not text:
        return text
    parts, at = [], 0
    for span in find_spans(text):
        if span.start >= at:
            parts += [text[at : span.start], f"<{span.kind}>"]
        at = max(at, span.end)
    return "".join([*parts, text[at:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with personal data in ``text`` masked; all other columns stay.

    ``n_chars``, where present, follows the new text.
    """

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(mask, na_action="ignore")

    out = docs.withColumn("text", masked("text"))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        out = out.withColumn("n_chars", F.char_length("text").cast(kind))
    return out

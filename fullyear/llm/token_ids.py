"""Token ids of whole texts, encoding each distinct chunk of a batch only once.

The supported kinds of tokenizer split a text before they merge symbols. A
batch of texts is cut there, its distinct chunks are encoded, and the ids are
put together again; the result equals encoding every text in one go. Tokenizers
of any other kind encode whole texts.

Byte-level tokenizers split texts into words, numbers, signs and white space.
Their texts are cut into exactly these pieces, so a word is encoded once
whatever stands beside it. What is left to the tokenizer are its merges. Most of
its time for a short string is spent around them, so it gets many pieces in one
string, each after a byte that no text has and no merge takes.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Chunks given to the tokenizer at a time; its results take far more memory than ids.
CHUNKS_AT_ONCE = 20_000
#: Chunks encoded as one string.
CHUNKS_JOINED = 400

#: A byte that never occurs in UTF-8.
_MARK = 0xFF
#: The symbol of each byte in the vocabulary of a byte-level tokenizer: printable
#: bytes stand for themselves, the others for the characters from 256 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_HIDDEN = [byte for byte in range(256) if byte not in _PRINTABLE]
_SYMBOLS = "".join(chr(256 + _HIDDEN.index(b) if b in _HIDDEN else b) for b in range(256))
#: Kinds of characters that a byte-level tokenizer keeps apart; all others are signs.
_KINDS = ((r"\p{L}", "a"), (r"\p{N}", "1"), (r"\s", " "))

_loaded: dict[int, object] = {}


def load_tokenizer(definition: str):
    """The tokenizer with this JSON definition, parsed once per Python process."""
    key = hash(definition)
    if key not in _loaded:
        _loaded[key] = _parse(definition)
    return _loaded[key]


def _parse(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


@lru_cache(maxsize=8)
def load_merges(definition: str):
    """The tokenizer's merges alone, for strings of byte symbols."""
    alone = {"pre_tokenizer": None, "post_processor": None, "added_tokens": []}
    return _parse(json.dumps(json.loads(definition) | alone))


@lru_cache(maxsize=8)
def added_tokens(definition: str) -> dict[str, int]:
    """The strings that are tokens wherever they occur, longest first, and their ids."""
    added = json.loads(definition).get("added_tokens") or []
    return {t["content"]: t["id"] for t in sorted(added, key=lambda t: -len(t["content"]))}


@lru_cache(maxsize=8)
def chunk_kind(definition: str) -> str:
    """How texts may be cut: ``pieces`` as a byte-level tokenizer does it, ``bare`` at
    spaces, which are dropped; ``whole`` means that texts must not be cut."""
    parts = json.loads(definition)
    before = parts.get("pre_tokenizer") or {}
    if any(
        token["lstrip"] or token["rstrip"] or " " in token["content"]
        for token in parts.get("added_tokens") or []
    ):
        return "whole"
    if (
        before.get("type") == "ByteLevel"
        and before["use_regex"]
        and not before["add_prefix_space"]
        and not parts.get("normalizer")
        and _merges_bytes(parts)
    ):
        return "pieces"
    if before.get("type") == "Sequence":
        first = before["pretokenizers"][0]
        if (
            first.get("type") == "Split"
            and first["behavior"] == "Removed"
            and first["invert"]
            and "[^\\s" in first["pattern"].get("Regex", "")
        ):
            return "bare"
    return "whole"


def _merges_bytes(parts: dict) -> bool:
    """Whether the merges of pieces in one string are those of each piece alone."""
    model, added = parts["model"], parts.get("added_tokens") or []
    mark = _SYMBOLS[_MARK]
    options = ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")
    return (
        model.get("type") == "BPE"
        and not any(model.get(option) for option in options)
        and [token for token in model["vocab"] if mark in token] == [mark]
        and not any(token["single_word"] for token in added)
        and len({token["normalized"] for token in added}) < 2
    )


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each text begins (and, last, where all end)."""
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.empty(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def _kinds_of(codes: np.ndarray) -> np.ndarray:
    """The kind of each code point, by the tokenizers library's own regular expressions."""
    from tokenizers import Regex, normalizers

    text = codes.astype("<u4").tobytes().decode("utf-32-le")
    for pattern, kind in _KINDS:
        text = normalizers.Replace(Regex(pattern), kind).normalize_str(text)
    found = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
    return np.where(np.isin(found, [ord(kind) for _, kind in _KINDS]), found, 0).astype(np.uint8)


def _byte_kinds(data: np.ndarray) -> np.ndarray:
    """For each byte the kind of its character."""
    kinds = np.append(_kinds_of(np.arange(128)), np.zeros(128, dtype=np.uint8))[data]
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        first = data[lead].astype(np.int32)
        size = 2 + (first >= 0xE0) + (first >= 0xF0)
        codes = first & (0x7F >> size)
        for k in (1, 2, 3):
            longer = size > k
            codes[longer] = codes[longer] << 6 | data[lead[longer] + k] & 0x3F
        seen = np.flatnonzero(np.bincount(codes))
        table = np.zeros(seen[-1] + 1, dtype=np.uint8)
        table[seen] = _kinds_of(seen)
        for k in range(4):
            longer = size > k
            kinds[lead[longer] + k] = table[codes[longer]]
    return kinds


def _piece_starts(data: np.ndarray, offsets: np.ndarray, added: dict[str, int]) -> np.ndarray:
    """Where the pieces of texts begin, and, last, where all end."""
    edge = np.zeros(len(data) + 3, dtype=bool)
    edge[offsets] = edge[len(data) :] = True
    inside = []
    content = data.tobytes() if added else b""
    if any(token.encode() in content for token in added):
        either = re.compile(b"|".join(re.escape(token.encode()) for token in added))
        for lo, hi in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            inside += [found.span() for found in either.finditer(content, lo, hi)]
        edge[np.array(inside, dtype=np.int64).ravel()] = True
    kinds = _byte_kinds(data)
    starts = edge.copy()
    starts[1 : len(data)] |= kinds[1:] != kinds[:-1]
    # The last white space before a word is a piece of its own; a space joins the word.
    white = kinds == ord(" ")
    last = np.flatnonzero(white[:-1] & ~white[1:] & ~edge[1 : len(data)])
    starts[last + 1] = data[last] != ord(" ")
    for _ in range(3):
        last -= (data[last] & 0xC0) == 0x80
    starts[last] = True
    # Endings such as 's are pieces, even if the word goes on.
    quote = np.flatnonzero((data == ord("'")) & starts[: len(data)] & ~edge[1 : len(data) + 1])
    letter = data[quote + 1]
    short = quote[np.isin(letter, list(b"stmd"))]
    pairs = quote[np.isin(letter, list(b"rvl")) & ~edge[quote + 2]]
    ends = np.where(data[pairs + 1] == ord("l"), ord("l"), ord("e"))
    pairs = pairs[data[pairs + 2] == ends]
    starts[short + 1] = starts[pairs + 1] = False
    starts[short + 2] = starts[pairs + 3] = True
    for lo, hi in inside:
        starts[lo + 1 : hi] = False
    return np.flatnonzero(starts[: len(data) + 1])


def cut(texts: pa.Array, definition: str) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Cut non-null texts into chunks: where the chunks of each text begin (and, last,
    where all end), the number of each chunk, and the distinct chunks by number."""
    texts = texts.cast(pa.large_string())
    kind = chunk_kind(definition)
    if kind == "pieces":
        data, offsets = _bytes_of(texts)
        starts = _piece_starts(data, offsets, added_tokens(definition))
        bounds = np.searchsorted(starts, offsets)
        flat = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data))
    elif kind == "bare":
        parts = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(parts).to_numpy())])
        flat = parts.flatten()
    else:
        bounds, flat = np.arange(len(texts) + 1), texts
    coded = flat.dictionary_encode()
    return bounds.astype(np.int64), coded.indices.to_numpy(), coded.dictionary


def encode_chunks(tokenizer, chunks: list[str]) -> Iterator[list[int]]:
    for at in range(0, len(chunks), CHUNKS_AT_ONCE):
        part = chunks[at : at + CHUNKS_AT_ONCE]
        for found in tokenizer.encode_batch_fast(part, add_special_tokens=False):
            yield found.ids


def merge_pieces(pieces: pa.Array, definition: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``encode_distinct`` for the pieces of a byte-level tokenizer."""
    data, offsets = _bytes_of(pieces)
    marked = np.insert(data, offsets[:-1], _MARK)
    text = codecs.charmap_decode(marked, "strict", _SYMBOLS)[0]
    ends = [*(offsets[:-1] + np.arange(len(pieces)))[::CHUNKS_JOINED].tolist(), len(text)]
    joined = [text[lo:hi] for lo, hi in zip(ends[:-1], ends[1:])]
    merges = load_merges(definition)
    pools = [np.empty(0, dtype=np.uint32)]
    at_once = CHUNKS_AT_ONCE // CHUNKS_JOINED
    for at in range(0, len(joined), at_once):
        found = merges.encode_batch_fast(joined[at : at + at_once], add_special_tokens=False)
        pools += [np.array(own.ids, dtype=np.uint32) for own in found]
    added = added_tokens(definition)
    pool = np.concatenate([*pools, np.array(list(added.values()), dtype=np.uint32)])
    n_merged = len(pool) - len(added)
    starts = np.flatnonzero(pool[:n_merged] == merges.token_to_id(_SYMBOLS[_MARK])) + 1
    lengths = np.diff(starts, append=n_merged + 1) - 1
    for at, token in enumerate(added, n_merged):
        own = pc.index(pieces, pa.scalar(token, pieces.type)).as_py()
        if own >= 0:
            starts[own], lengths[own] = at, 1
    return pool, starts, lengths


def encode_distinct(chunks: pa.Array, definition: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids of all chunks in one array, and where each chunk's begin and how many they are."""
    if chunk_kind(definition) == "pieces":
        return merge_pieces(chunks, definition)
    ids = [np.array(own, dtype=np.uint32) for own in encode_chunks(load_tokenizer(definition), chunks.to_pylist())]
    lengths = np.array([len(own) for own in ids], dtype=np.int64)
    return np.concatenate([np.empty(0, dtype=np.uint32), *ids]), np.cumsum(lengths) - lengths, lengths


def encode(texts: pa.Array, definition: str) -> Iterator[np.ndarray]:
    """Per text its ids as unsigned 32-bit integers; a null text has none."""
    bounds, numbers, chunks = cut(pc.fill_null(texts, ""), definition)
    pool, starts, lengths = encode_distinct(chunks, definition)
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        own = numbers[lo:hi]
        size = lengths[own]
        ends = np.cumsum(size)
        total = int(ends[-1]) if len(ends) else 0
        yield pool[np.repeat(starts[own] - ends + size, size) + np.arange(total)]

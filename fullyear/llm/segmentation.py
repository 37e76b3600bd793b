"""The N best segmentations of texts into the pieces of a SentencePiece vocabulary.

No piece spans the start of a word, hence words are searched on their own; the
best segmentations of a text then deviate from its best one in the words where
that costs least.

The distinct words of many texts are searched together, from their ends to
their starts: at every position the N best ways to the end follow from those
at the positions where a piece from here can end. Very long words, and words
whose best segmentations score the same, are searched one by one: a forward
Viterbi pass over the word's piece lattice gives the best score from the start
to every position, and a backward A* search guided by these exact scores finds
complete segmentations strictly from best to worst.

Vocabularies of merge rules have ranks instead of probabilities. Pieces are
then scored by Zipf's law: minus the logarithm of the rank.
"""

from __future__ import annotations

import heapq
import math
import random
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, count, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
N_BEST = 3
#: Texts are searched together up to this size, since they share most words.
CHARACTERS_AT_ONCE = 12_000_000
WORDS_AT_ONCE = 50_000
TEXTS_PER_BATCH = 500
#: Longer words are searched one by one.
LONG_WORD = 64

_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_NEVER = -(1 << 62)


class PieceTree:
    """All pieces as a tree of characters in flat arrays, for walks from many places at once.

    A node is a slot; its child for a character is the slot ``base[node]`` plus the
    character's code, if ``parent`` of that slot is the node.
    """

    def __init__(self, pieces: Iterable[str]):
        pieces = list(pieces)
        characters = sorted({c for piece in pieces for c in piece})
        code = {c: i for i, c in enumerate(characters, 1)}
        self.codes = np.zeros(max(map(ord, characters), default=0) + 2, dtype=np.int32)
        self.codes[[ord(c) for c in characters]] = np.arange(1, len(characters) + 1)
        children: dict[str, set[str]] = defaultdict(set)
        for piece in pieces:
            for end in range(len(piece)):
                children[piece[:end]].add(piece[end])
        size = 4 * sum(map(len, children.values())) + 1
        taken = bytearray(size + len(characters) + 1)
        taken[0] = 1
        draw, bases = random.Random(0), {}
        for prefix in sorted(children, key=lambda p: -len(children[p])):
            own, at = [code[c] for c in children[prefix]], 0
            while any(taken[at + c] for c in own):
                at = draw.randrange(size)
            bases[prefix] = at
            for c in own:
                taken[at + c] = 1
        self.base = np.zeros(len(taken), dtype=np.int32)
        self.parent = np.full(len(taken), -1, dtype=np.int32)
        self.piece = np.full(len(taken), -1, dtype=np.int32)
        slots = {"": 0}
        for prefix in sorted(children, key=len):
            self.base[slots[prefix]] = bases[prefix]
            for c in children[prefix]:
                slots[prefix + c] = bases[prefix] + code[c]
                self.parent[slots[prefix + c]] = slots[prefix]
        self.piece[[slots[piece] for piece in pieces]] = np.arange(len(pieces))

    def encode(self, points: np.ndarray) -> np.ndarray:
        """The code of each code point; characters of no piece have code 0."""
        return self.codes[np.minimum(points, len(self.codes) - 1)]


class Ways(NamedTuple):
    """The best segmentations of many words: row ``i`` has those of word ``i``, best first.

    The ids of one are ``pool[start : start + size]``; a word with fewer ways has
    scores of minus infinity. ``spelled`` says whether all ways of a word spell it.
    """

    scores: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    pool: np.ndarray
    spelled: np.ndarray

    def ids(self, word: int, k: int) -> np.ndarray:
        start = self.starts[word, k]
        return self.pool[start : start + self.sizes[word, k]]


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions ``start``, ``start + 1``, ... of every stretch, one stretch after another."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


class Pieces:
    """A vocabulary as piece to (score, ids), with bytes for characters it lacks."""

    def __init__(self, rows: list[tuple[int, str, float]], byte_ids: list[int]):
        self.pieces = {piece: (score, (number,)) for number, piece, score in rows}
        self.texts = {number: piece for number, piece, _ in rows}
        self.bytes = byte_ids
        self.byte_values = {number: value for value, number in enumerate(byte_ids)}
        self.longest = max(map(len, self.pieces), default=1)
        self.byte_score = min((s for s, _ in self.pieces.values()), default=0.0) - 1.0
        self.tree = PieceTree(self.pieces)
        # After the pieces come the characters that they lack, by their number of bytes.
        self.scores = np.array([*(s for s, _ in self.pieces.values()), *(self.byte_score * k for k in range(1, 5))])
        self.numbers = np.array([*(ids[0] for _, ids in self.pieces.values()), 0, 0, 0, 0], dtype=np.int32)
        self.lengths = np.array([*map(len, self.pieces), 1, 1, 1, 1])
        spellings = {number: piece.encode() for number, piece in self.texts.items()}
        spellings |= {number: bytes([value]) for number, value in self.byte_values.items()}
        self.spelling_sizes = np.zeros(max(spellings, default=0) + 1, dtype=np.int64)
        self.spelling_sizes[list(spellings)] = [len(x) for x in spellings.values()]
        self.spelling_starts = np.cumsum(self.spelling_sizes) - self.spelling_sizes
        self.spellings = np.frombuffer(b"".join(spellings[i] for i in sorted(spellings)), dtype=np.uint8)

    @classmethod
    def load(cls, model_file: str) -> Pieces:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        numbers = range(model.vocab_size())
        plain = [i for i in numbers if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        ranked = all(model.get_score(i) == round(model.get_score(i)) for i in plain)
        rows = [
            (i, model.id_to_piece(i), -math.log(rank + 2) if ranked else model.get_score(i))
            for rank, i in enumerate(plain)
        ]
        return cls(rows, [i for i in numbers if model.is_byte(i)])

    def segment(self, word: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n`` best (score, ids) of a word, best first."""
        size, known, longest = len(word), self.pieces, self.longest
        best = [0.0] * (size + 1)
        arriving: list[list[tuple[float, int, float, tuple[int, ...]]]] = [[] for _ in range(size + 1)]
        for start in range(size):
            if start:
                # Every way on completes as its score says, so no more than the n best can matter.
                arriving[start] = sorted(arriving[start], reverse=True)[:n]
                best[start] = arriving[start][0][0]
            behind = best[start]
            if word[start] not in known:
                ids = tuple(self.bytes[b] for b in word[start].encode())
                arriving[start + 1].append((behind + self.byte_score * len(ids), start, self.byte_score * len(ids), ids))
            for end in range(start + 1, min(size, start + longest) + 1):
                found = known.get(word[start:end])
                if found:
                    arriving[end].append((behind + found[0], start, *found))
        arriving[size] = sorted(arriving[size], reverse=True)[:n]
        best[size] = arriving[size][0][0]
        found_paths, order = [], count()
        heap = [(-best[size], next(order), size, 0.0, None)]
        while heap and len(found_paths) < n:
            _, _, at, behind, path = heapq.heappop(heap)
            if not at:
                ids: list[int] = []
                while path:
                    ids += path[0]
                    path = path[1]
                found_paths.append((behind, tuple(ids)))
                continue
            for _, start, score, ids in arriving[at]:
                total = behind + score
                heapq.heappush(heap, (-best[start] - total, next(order), start, total, (ids, path)))
        return found_paths

    def segment_all(self, words: list[str], n: int) -> Ways:
        """The ``n`` best segmentations of every word; no word may be empty."""
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        order = np.argsort(-lengths, kind="stable")
        order = order[np.searchsorted(-lengths[order], -LONG_WORD) :]
        scores = np.full((len(words), n), -math.inf)
        starts, sizes = np.zeros((2, len(words), n), dtype=np.int64)
        alone = lengths > LONG_WORD
        pools, filled = [np.empty(0, dtype=np.int32)], 0
        for at in range(0, len(order), WORDS_AT_ONCE):
            own = order[at : at + WORDS_AT_ONCE]
            scores[own], sizes[own], pool, alone[own] = self._search([words[i] for i in own.tolist()], n)
            ends = np.cumsum(sizes[own]).reshape(-1, n)
            starts[own] = filled + ends - sizes[own]
            pools.append(pool)
            filled += len(pool)
        for i in np.flatnonzero(alone).tolist():
            scores[i], sizes[i] = -math.inf, 0
            for k, (score, ids) in enumerate(self.segment(words[i], n)):
                scores[i, k], starts[i, k], sizes[i, k] = score, filled, len(ids)
                pools.append(np.array(ids, dtype=np.int32))
                filled += len(ids)
        pool, spelled = np.concatenate(pools), np.ones(len(words), dtype=bool)
        for at in range(0, len(words), WORDS_AT_ONCE):
            part = slice(at, at + WORDS_AT_ONCE)
            spelled[part] = self._all_spell(words[part], starts[part], sizes[part], pool)
        return Ways(scores, starts, sizes, pool, spelled)

    def _search(self, words: list[str], n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Per word, longest first, the scores and sizes of its ``n`` best ways, the ids of
        all ways in a row, and whether ways score so much the same that their order is open."""
        tree, slots = self.tree, n + 1
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        points = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
        codes, ends = tree.encode(points), np.cumsum(sizes)
        lacking = (len(self.pieces) + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)).astype(np.int32)
        # A way to the end is one integer: its score, the piece it begins with, and which way goes on from there.
        slot_bits = n.bit_length()
        way_bits = slot_bits + len(self.scores).bit_length()
        unit = 2.0 ** (60 - way_bits - math.ceil(math.log2(1 + LONG_WORD * np.abs(self.scores).max())))
        weights = (np.rint(self.scores * unit).astype(np.int64) << way_bits) + (np.arange(len(self.scores)) << slot_bits)
        # Ways are kept by their distance from the end; the words that are long enough come first.
        reach = np.searchsorted(-sizes, -np.arange(sizes[0] + 1), side="right")
        offsets = np.cumsum(reach) - reach
        best = np.full((slots, int(reach.sum())), _NEVER)
        best[0, : len(words)] = 0

        def ways_by(piece: np.ndarray, after: np.ndarray) -> list[np.ndarray]:
            weight = weights[piece]
            return [((row[after] >> way_bits) << way_bits) + weight + k for k, row in enumerate(best)]

        for left in range(1, int(sizes[0]) + 1):
            rows = np.arange(reach[left])
            own = best[:, offsets[left] : offsets[left] + reach[left]]
            first = ends[rows] - left
            node = np.zeros(len(rows), dtype=np.int32)
            for length in range(1, left + 1):
                child = tree.base[node] + codes[first[rows] + length - 1]
                known = tree.parent[child] == node
                if length == 1:
                    piece = np.where(known, tree.piece[child], -1)
                    own[:] = ways_by(np.where(piece < 0, lacking[first], piece), offsets[left - 1] + rows)
                rows, node = rows[known], child[known]
                if not len(rows):
                    break
                if length > 1:
                    piece = tree.piece[node]
                    whole = piece >= 0
                    at = rows[whole]
                    more = ways_by(piece[whole], offsets[left - length] + at)
                    # The best of two descending lists, in no order yet.
                    both = [np.maximum(row[at], other) for row, other in zip(own, reversed(more))]
                    for last in range(slots - 1, 0, -1):
                        for k in range(last):
                            both[k], both[k + 1] = np.maximum(both[k], both[k + 1]), np.minimum(both[k], both[k + 1])
                    for row, new in zip(own, both):
                        row[at] = new
        final = best[:, offsets[sizes] + np.arange(len(words))].T
        exists = final > _NEVER // 2
        gaps = (final[:, :-1] >> way_bits) - (final[:, 1:] >> way_bits)
        unclear = ((gaps <= 4 * LONG_WORD) & exists[:, 1:]).any(axis=1)
        return *self._follow(best, offsets, sizes, exists[:, :n], (slot_bits, way_bits), points, lacking), unclear

    def _follow(
        self,
        best: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
        exists: np.ndarray,
        bits: tuple[int, int],
        points: np.ndarray,
        lacking: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores, sizes and ids of the ways that exist, read off from the start of each word."""
        slot_bits, way_bits = bits
        word, slot = np.nonzero(exists)
        way, left, ends = np.arange(len(word)), sizes[word], np.cumsum(sizes)
        steps = []
        while len(way):
            value = best[slot, offsets[left] + word]
            piece = (value & ((1 << way_bits) - 1)) >> slot_bits
            steps.append((way, piece, ends[word] - left))
            left = left - self.lengths[piece]
            on = left > 0
            way, word, left, slot = way[on], word[on], left[on], (value & ((1 << slot_bits) - 1))[on]
        totals = np.zeros(int(exists.sum()))
        n_pieces = np.zeros(len(totals), dtype=np.int64)
        for way, piece, _ in reversed(steps):
            totals[way] += self.scores[piece]
            n_pieces[way] += 1
        begins = np.cumsum(n_pieces) - n_pieces
        pieces, places = np.empty((2, int(n_pieces.sum())), dtype=np.int64)
        for k, (way, piece, place) in enumerate(steps):
            pieces[begins[way] + k], places[begins[way] + k] = piece, place
        ids, many = self.numbers[pieces], np.maximum(pieces - len(self.pieces) + 1, 1)
        raw = pieces >= len(self.pieces)
        if raw.any():
            spelled = points[places[raw]].astype("<u4").tobytes().decode("utf-32-le").encode()
            ids = np.repeat(ids, many)
            ids[np.repeat(raw, many)] = np.array(self.bytes, dtype=np.int32)[np.frombuffer(spelled, dtype=np.uint8)]
        scores, n_ids = np.full(exists.shape, -math.inf), np.zeros(exists.shape, dtype=np.int64)
        scores[exists] = totals
        n_ids[exists] = np.add.reduceat(many, begins)
        return scores, n_ids, ids

    def _all_spell(self, words: list[str], starts: np.ndarray, sizes: np.ndarray, pool: np.ndarray) -> np.ndarray:
        """Whether all ways of each word spell it."""
        word, k = np.nonzero(sizes)
        starts, sizes = starts[word, k], sizes[word, k]
        ids = pool[_spread(starts, sizes)]
        got = self.spellings[_spread(self.spelling_starts[ids], self.spelling_sizes[ids])]
        raw = [word.encode() for word in words]
        size = np.fromiter(map(len, raw), dtype=np.int64, count=len(raw))
        wanted = np.frombuffer(b"".join(raw), dtype=np.uint8)[_spread((np.cumsum(size) - size)[word], size[word])]
        letters = np.add.reduceat(self.spelling_sizes[ids], np.cumsum(sizes) - sizes)
        if np.array_equal(letters, size[word]) and np.array_equal(got, wanted):
            return np.ones(len(words), dtype=bool)
        spelled = np.ones(len(words), dtype=bool)
        for i, start, many in zip(word.tolist(), starts.tolist(), sizes.tolist()):
            spelled[i] &= self._spell(pool[start : start + many].tolist()) == words[i]
        return spelled

    def encode_all(self, texts: list[str], n: int = N_BEST) -> Iterator[tuple[list[tuple[float, np.ndarray]], bool]]:
        """Per text its ``n`` best (score, ids), and whether they all spell it.

        An empty text has one segmentation, without ids.
        """
        numbers: dict[str, int] = defaultdict(count().__next__)
        own = []
        for text in texts:
            words = _WORD.findall(SPACE + text.replace(" ", SPACE)) if text else []
            own.append(np.fromiter(map(numbers.__getitem__, words), dtype=np.int64, count=len(words)))
        found = self.segment_all(list(numbers), n)
        first, sizes, starts = found.scores[:, 0].copy(), found.sizes[:, 0].copy(), found.starts[:, 0].copy()
        losses = first - found.scores[:, 1] if n > 1 else np.full(len(first), math.inf)
        for words in own:
            if not len(words):
                yield [(0.0, np.empty(0, dtype=np.int32))], True
                continue
            size = sizes[words]
            best = found.pool[_spread(starts[words], size)]
            ways = self._deviate(best, np.cumsum(size), first[words].sum(), losses[words], found, words, n)
            yield ways, bool(found.spelled[words].all())

    def encode(self, text: str, n: int = N_BEST) -> list[tuple[float, np.ndarray]]:
        """The ``n`` best (score, ids) of one text."""
        return next(self.encode_all([text], n))[0]

    @staticmethod
    def _deviate(
        best: np.ndarray, ends: np.ndarray, total: float, losses: np.ndarray, found: Ways, words: np.ndarray, n: int
    ) -> list[tuple[float, np.ndarray]]:
        """The ``n`` best segmentations of a text, from its best one and where each word ends in it."""
        # A segmentation among the n best deviates only where a first deviation is among the n - 1 cheapest.
        cheapest = np.argsort(losses, kind="stable")[: n - 1] if len(losses) < 64 else np.argpartition(losses, n - 2)[: n - 1]
        ways: list[tuple[float, tuple[tuple[int, int], ...]]] = [(0.0, ())]
        for i in sorted(cheapest[np.isfinite(losses[cheapest])].tolist(), key=losses.__getitem__):
            choices = [score for score in found.scores[words[i]].tolist() if score > -math.inf]
            ways = heapq.nsmallest(
                n,
                (
                    (loss + choices[0] - score, (*taken, (i, k)) if k else taken)
                    for loss, taken in ways
                    for k, score in enumerate(choices)
                ),
            )
        out = []
        for loss, taken in ways:
            parts, at = [], 0
            for i, k in sorted(taken):
                parts += [best[at : ends[i - 1] if i else 0], found.ids(words[i], k)]
                at = ends[i]
            out.append((float(total - loss), np.concatenate([*parts, best[at:]])))
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text that these ids spell, whichever segmentation they are."""
        return self._spell(ids.tolist()).replace(SPACE, " ")[1:]

    def _spell(self, ids: Iterable[int]) -> str:
        if self.byte_values.keys().isdisjoint(ids):
            return "".join([self.texts[number] for number in ids])
        pieces, raw = [], bytearray()
        for number in ids:
            if number in self.byte_values:
                raw.append(self.byte_values[number])
                continue
            if raw:
                pieces.append(raw.decode())
                raw = bytearray()
            pieces.append(self.texts[number])
        return "".join(pieces) + raw.decode()


def best_segmentations(spark: SparkSession, docs: DataFrame, model_file: str, n: int = N_BEST) -> DataFrame:
    """Per document and ``rank`` (from 1) the ``score`` and ``ids`` of a segmentation of its whole text.

    ``exact`` says whether decoding the ids gives the text again. ``docs`` needs
    ``doc_id`` and ``text``; a null text counts as empty and has one segmentation
    without ids. A space mark in a text reads as a space.
    """
    shared = spark.sparkContext.broadcast(Pieces.load(model_file))

    def find(batches):
        pieces = shared.value
        for batch in batches:
            doc_ids, texts = batch.column(0), [text or "" for text in batch.column(1).to_pylist()]
            sizes = np.cumsum([0, *map(len, texts)])
            groups = np.flatnonzero(np.diff(sizes[:-1] // CHARACTERS_AT_ONCE)) + 1
            bounds = [0, *groups.tolist(), len(texts)]
            ways = chain.from_iterable(pieces.encode_all(texts[lo:hi], n) for lo, hi in pairwise(bounds))
            for at in range(0, len(texts), TEXTS_PER_BATCH):
                found = list(islice(ways, TEXTS_PER_BATCH))
                many = np.array([len(ways) for ways, _ in found])
                ids = [own for ways, _ in found for _, own in ways]
                offsets = np.cumsum([0, *map(len, ids)])
                yield pa.record_batch(
                    [
                        doc_ids.take(pa.array(np.repeat(np.arange(at, at + len(found)), many))),
                        pa.array(np.concatenate([np.arange(1, k + 1, dtype=np.int32) for k in many])),
                        pa.array([score for ways, _ in found for score, _ in ways], pa.float64()),
                        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(ids))),
                        pa.array(np.repeat([spelled for _, spelled in found], many)),
                    ],
                    names=["doc_id", "rank", "score", "ids", "exact"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, "doc_id long, rank int, score double, ids array<int>, exact boolean"
    )

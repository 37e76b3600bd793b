"""The text operators on small odd tables, against brute force, round trips and the libraries.

All texts are made up for the tests, personal data in them included.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest

from fullyear.llm import (
    fingerprints,
    licenses,
    main_text,
    near_duplicates,
    packing,
    personal_data,
    quality,
    segmentation,
    token_counts,
    token_files,
    token_ids,
)

SCHEMA = "doc_id long, text string, part string, label string"


def make_texts() -> list[str | None]:
    """Near copies, exact copies, nulls, odd white space, and one long text."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeinorst", k=rng.randint(2, 9))) for _ in range(400)]
    base = [rng.choice(words) for _ in range(300)]
    texts: list[str | None] = [None, "", " ", "one", "two words", "a  b \n c\t\n\nd ", "<|endoftext|> x"]
    for changes in (0, 0, 1, 3, 30):
        copy = list(base)
        for _ in range(changes):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy))
    texts += [" ".join(rng.choices(words, k=rng.randint(5, 700))) for _ in range(25)]
    return [*texts, " ".join(rng.choices(words, k=9000)), "ΑΣ é é ß", "x" * 3000]


@pytest.fixture(scope="module")
def texts():
    return make_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(3 * i, text, "p", None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> list:
    return sorted(df.collect(), key=lambda r: r["doc_id"])


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_equals_the_library(tokenizer_dir, texts, name):
    with open(os.path.join(tokenizer_dir, name), encoding="utf-8") as file:
        definition = file.read()
    plain = token_ids.load_tokenizer(definition)
    found = token_ids.encode(pa.array(texts, pa.string()), definition)
    for text, ids in zip(texts, found, strict=True):
        assert ids.tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_chunks_encoded_in_one_string_keep_their_own_ids(tokenizer_dir, monkeypatch):
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    plain = token_ids.load_tokenizer(definition)
    rng = random.Random(6)
    ends = ["", "\n", ".", "'s", "<|endoftext|>", "\u00a0", "\u3000x", "\tb", "Ġ", "é", "🙂", "12", "\x1c", "\x85"]
    texts = [" ".join(f"w{rng.randrange(9**5)}" + rng.choice(ends) for _ in range(60)) + rng.choice(["", " ", "\n"]) for _ in range(200)]
    texts += [" " + "".join(rng.choices(ends, k=3)) for _ in range(200)]
    texts += [" ".join(f"{rng.randrange(9**6)}" for _ in range(200)) for _ in range(50)]
    given = []

    class Counting:
        def encode_batch_fast(self, strings, **options):
            given.extend(strings)
            return plain.encode_batch_fast(strings, **options)

    monkeypatch.setattr(token_ids, "load_tokenizer", lambda _: Counting())
    for text, ids in zip(texts, token_ids.encode(pa.array(texts), definition), strict=True):
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids
    assert len(given) < 2000


def test_byte_level_texts_are_cut_as_the_library_does(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    plain = token_ids.load_tokenizer(definition)
    rng = random.Random(8)
    # Made up for the test: letters, signs and white space in any order.
    parts = [*" \n\t'srevltmdb1²,.ß中é🙂𝒳\u0301\u00a0\u3000\u200b\x1c\x85\x00ÿ", "  ", "'s", "'re", "'ll", " the"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(5000)]
    bounds, numbers, pieces = token_ids.cut(pa.array(texts), definition)
    pieces = pieces.to_pylist()
    for text, lo, hi in zip(texts, bounds[:-1], bounds[1:], strict=True):
        spans = [span for _, span in plain.pre_tokenizer.pre_tokenize_str(text)]
        assert [pieces[i] for i in numbers[lo:hi]] == [text[a:b] for a, b in spans]
    texts = [text + "<|endoftext|>" + other for text, other in zip(texts, texts[1:])]
    for text, ids in zip(texts, token_ids.encode(pa.array(texts), definition), strict=True):
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids


def test_a_word_is_encoded_once_whatever_stands_beside_it(tokenizer_dir, monkeypatch):
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    plain, merges = token_ids.load_tokenizer(definition), token_ids.load_merges(definition)
    words = [f" w{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10]}" for i in range(100)]
    texts = ["".join(word + end for word in words) for end in ("", ",", ".", "...", "\n\n", " ", "'s", "%", "7", "\u00a0")]
    given = []

    class Counting:
        token_to_id = merges.token_to_id

        def encode_batch_fast(self, strings, **options):
            given.extend(strings)
            return merges.encode_batch_fast(strings, **options)

    monkeypatch.setattr(token_ids, "load_merges", lambda _: Counting())
    for text, ids in zip(texts, token_ids.encode(pa.array(texts), definition), strict=True):
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids
    assert len(given) == 1
    assert len(given[0]) < 1.1 * len("".join(words)) + len(words)


def test_token_counts_equal_the_library(spark, docs, no_docs, texts, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        plain = token_ids.load_tokenizer(file.read())
    got = by_id(token_counts.token_counts(spark, docs, path))
    assert [r["n_tokens"] for r in got] == [len(plain.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert [r["n_bytes"] for r in got] == [len((t or "").encode()) for t in texts]
    assert token_counts.token_counts(spark, no_docs, path).count() == 0


def test_code_lengths_are_optimal_within_the_limit():
    lengths = token_files.code_lengths(np.array([45, 13, 12, 16, 9, 5, 0]))
    assert lengths.tolist() == [1, 3, 3, 3, 4, 4, 0]
    skewed = token_files.code_lengths(2 ** np.arange(30), max_bits=6)
    assert skewed.max() <= 6 and (0.5**skewed).sum() <= 1
    assert token_files.code_lengths(np.array([0, 7])).tolist() == [0, 1]


@pytest.mark.parametrize("size", [1, 255, 256, 257, 5000])
def test_packed_ids_read_back(size):
    ids = np.minimum(np.random.default_rng(size).geometric(0.05, size), 90)
    lengths = token_files.code_lengths(np.bincount(ids), max_bits=10)
    _, codes = token_files.canonical_codes(lengths)
    payload, checkpoints, _ = token_files.pack(ids, lengths, codes)
    assert token_files.Decoder(lengths).unpack(payload, checkpoints, size).tolist() == ids.tolist()


def test_token_files_hold_the_corpus_in_order(spark, docs, no_docs, texts, tokenizer_dir, tmp_path):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    token_files.write_token_files(spark, docs, path, 2, str(tmp_path / "a"))
    with open(path, encoding="utf-8") as file:
        plain = token_ids.load_tokenizer(file.read())
    start = 0
    for row, text in zip(by_id(token_files.read_token_files(spark, str(tmp_path / "a"))), texts, strict=True):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4").tobytes()
        assert (row["start"], row["ids_crc32"], bytes(row["ids"])) == (start, zlib.crc32(ids), ids)
        start += len(ids) // 4
    token_files.write_token_files(spark, no_docs, path, 2, str(tmp_path / "b"))
    assert token_files.read_token_files(spark, str(tmp_path / "b")).count() == 0


@pytest.mark.parametrize("seed", range(6))
def test_packing_places_every_piece_once_without_gaps(seed):
    rng = np.random.default_rng(seed)
    lengths = np.minimum(rng.geometric(0.01 * (seed + 1), 3000), 100)
    counts = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True))))
    plan = packing.plan_packing(counts, 100)
    length = np.repeat(list(counts), list(counts.values()))
    rank = np.concatenate([np.arange(n) for n in counts.values()])
    sequence, offset = packing.look_up(plan, length, rank)
    end: dict[int, int] = {}
    for s, o, n in sorted(zip(sequence.tolist(), offset.tolist(), length.tolist())):
        assert o == end.get(s, 0)
        end[s] = o + n
    assert max(end.values()) <= 100
    least = max(-(-int(lengths.sum()) // 100), int((lengths > 50).sum()))
    assert len(end) <= 1.05 * least + 1


def test_packed_documents_cover_every_token(spark, docs, no_docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    rows = packing.pack_documents(spark, docs, path).collect()
    assert {r["doc_id"] for r in rows} == {r["doc_id"] for r in docs.collect()}
    assert all(len(r["ids"]) == 4 * r["length"] and r["length"] <= packing.CAPACITY for r in rows)
    places = [(r["sequence_id"], r["offset"] + i) for r in rows for i in range(r["length"])]
    assert len(places) == len(set(places))
    assert packing.pack_documents(spark, no_docs, path).count() == 0


def test_quality_measures_equal_a_plain_count(spark, docs, no_docs, texts):
    got = by_id(quality.judge(spark, docs))
    for row, text in zip(got, texts, strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert row["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (row["kept"] and row["base_failed"])
    kept = {r["doc_id"] for r in got if r["kept"]}
    assert {r["doc_id"] for r in quality.keep_good(spark, docs).collect()} == kept
    assert quality.judge(spark, no_docs).count() == 0
    for rules in (quality.RULES, quality.RULES[::-1], quality.RULES[3:] + quality.RULES[:3]):
        assert {r["doc_id"] for r in docs.where(quality.is_good(list(rules))).collect()} == kept


def test_each_quality_rule_rejects_its_texts(spark):
    good = " ".join(f"word{chr(97 + i % 26)}{i}" for i in range(90))
    bad = {
        "too_few_words": "only a few words",
        "repetitive": "again and again " * 30,
        "symbols": " ".join(f"word{i}" for i in range(80)) + "#" * 20,
        "word_length": " ".join(f"{i}" + "x" * 30 for i in range(80)),
        "duplicate_lines": "\n".join([f"a new line of words number {i}" for i in range(15)] + ["Same"] * 40),
        "few_letters": " ".join(f"{i * 7919}" for i in range(100, 200)),
    }
    found = {}
    for rule in quality.RULES:
        docs = spark.createDataFrame([(0, bad[rule.name]), (1, good)], "doc_id long, text string")
        found[rule.name] = [r["doc_id"] for r in docs.where(quality.is_good([rule])).collect()]
    assert found == {rule.name: [1] for rule in quality.RULES}


def test_near_duplicates_equal_all_pairs(spark, docs, no_docs, texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    first = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                first[a] = first[b] = min(first[a], first[b])
    got = by_id(near_duplicates.near_duplicates(spark, docs, words=3, percent=85))
    assert [r["component_id"] for r in got] == [3 * i for i in first]
    assert [r["n_shingles"] for r in got] == [len(s) for s in sets]
    assert near_duplicates.near_duplicates(spark, no_docs).count() == 0


def test_a_large_group_around_the_threshold_is_linked_exactly(spark):
    rng = random.Random(5)
    template = [f"w{i}" for i in range(150)]
    versions = []
    for i in range(150):
        own = list(template)
        for place in rng.sample(range(150), rng.choice([3, 4, 5, 6, 9])):
            own[place] = f"v{i}-{place}"
        versions.append(own)
    sets = [{tuple(own[i : i + 3]) for i in range(148)} for own in versions]
    first = list(range(150))
    links = [
        (a, b)
        for a, b in itertools.combinations(range(150), 2)
        if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    ]
    for _ in versions:
        for a, b in links:
            first[a] = first[b] = min(first[a], first[b])
    assert 1 < len(set(first)) < 150
    rows = spark.createDataFrame([(i, " ".join(own)) for i, own in enumerate(versions)], "doc_id long, text string")
    got = by_id(near_duplicates.near_duplicates(spark, rows, words=3, percent=85))
    assert [r["component_id"] for r in got] == first


def test_fingerprints_estimate_and_merge(spark, docs, no_docs, texts):
    one, other = fingerprints.sketches([texts[7], texts[9]])
    assert fingerprints.resemblance(one, one) == 1.0
    assert fingerprints.resemblance(one, other) > 0.8
    assert fingerprints.from_text(fingerprints.to_text(one)).tolist() == one.tolist()
    many = np.sort(np.random.default_rng(1).integers(0, 2**48, 50_000, dtype=np.uint64))
    halves = [many[i::2][: fingerprints.K] for i in (0, 1)]
    assert fingerprints.merge(*halves).tolist() == many[: fingerprints.K].tolist()
    assert abs(fingerprints.distinct_shingles(many[: fingerprints.K]) / 50_000 - 1) < 0.25
    assert fingerprints.containment(halves[0], many[: fingerprints.K]) > 0.8
    got = by_id(fingerprints.edited_fingerprints(spark, docs))
    for row, text, following in zip(got, texts, [texts[-1], *texts[:-1]], strict=True):
        text, following = text or "", following or ""
        edited = text[: len(text) - len(text) // 3] + following[: len(text) // 3]
        assert row["n_chars"] == len(text)
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        own, new, other = fingerprints.sketches([text, edited, following])
        assert row["fingerprint"] == fingerprints.to_text(own) and row["edited_fingerprint"] == fingerprints.to_text(new)
        assert row["near_edited"] == fingerprints.resemblance(own, new)
        assert row["near_next"] == fingerprints.resemblance(own, other)
    assert [r["n_chars"] for r in got] == [len(t or "") for t in texts]
    assert got[7]["fingerprint"] == got[8]["fingerprint"] and got[8]["near_next"] == 1.0
    assert fingerprints.edited_fingerprints(spark, no_docs).count() == 0


def test_personal_data_is_found_and_masked(spark):
    text = "Write to jo.do@mail.example.com or +1 (555) 010-9999, card 4111 1111 1111 1111, host 10.0.0.256 or 10.0.0.25."
    assert [s.kind for s in personal_data.find_spans(text)] == ["email", "phone", "card", "ip"]
    assert personal_data.mask(text).startswith("Write to <email> or <phone>, card <card>, host 10.0.0.256")
    assert [s.kind for s in personal_data.find_spans("IBAN GB82 WEST 1234 5698 7654 32")] == ["iban"]
    assert not personal_data.find_spans("IBAN GB83 WEST 1234 5698 7654 32")
    assert [s.kind for s in personal_data.find_spans("call 555-010-9999")] == ["local_phone"]
    # An account number ends at its country's length, whatever follows, and stays beside a card.
    followed = personal_data.find_spans("IBAN DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX GB82WEST12345698765432 7")
    assert [(s.kind, s.start, s.end) for s in followed if s.kind == "iban"] == [("iban", 5, 32), ("iban", 49, 71)]
    digits = next(f"{n:018d}" for n in range(10**17, 10**17 + 10**5) if personal_data.luhn(f"{n:018d}"))
    check = next(c for c in range(10, 99) if personal_data.mod_97(f"DE{c}{digits}"))
    both = personal_data.find_spans(f"DE{check}{digits}")
    assert "iban" in [s.kind for s in both]
    many = personal_data.find_spans("4111111111111111, 555-010-9999, " * 20_000)
    assert len(many) == 20_000
    assert not personal_data.find_spans("order 555-010-9999, " + "a" * 100_000 + " @ b@ @c.d")
    docs = spark.createDataFrame([(1, text, 5), (2, None, None), (3, "", 0)], "doc_id long, text string, n_chars int")
    rows = by_id(personal_data.mask_personal_data(docs))
    assert rows[0]["n_chars"] == len(rows[0]["text"]) and rows[1]["text"] is None and rows[2]["text"] == ""
    assert [len(r["spans"]) for r in by_id(personal_data.personal_spans(docs))] == [4, 0, 0]


PAGE = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><header>Site</header>
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<article><h1>A  title</h1><p>First &amp; <b>bold</b>
text with a <a href="x">link</a>.<p>Second<br>line</p><aside>More like this</aside><ul><li>Item</li></ul></article>
<div id="comments"><p>A reader says a lot of things about it</p></div><form>Name</form><footer>&copy; Us</footer>"""


def test_main_text_leaves_out_everything_else(spark):
    pages = [(1, "u", PAGE, 1), (2, None, None, 2), (3, "v", "", 3), (4, "w", "<nav>Menu</nav>", 4)]
    rows = main_text.main_texts(spark, spark.createDataFrame(pages, "page_id long, url string, html string, text int"))
    got = {r["page_id"]: r["text"] for r in rows.collect()}
    assert got[1] == "A title\nFirst & bold text with a link.\nSecond line\nItem"
    assert got[2] == got[3] == got[4] == ""


@pytest.mark.parametrize(
    "wrapper",
    [
        '<div class="content-sidebar-wrap">{}</div>',
        '<div class="content no-sidebar"><article>{}</article></div>',
        "<form><main>{}</main></form>",
    ],
)
def test_wrappers_of_the_article_keep_their_text(wrapper):
    costs = main_text.learn_costs([PAGE])
    body = "<p>" + "Some words of an article. " * 10 + "</p><div class=promo>Buy now</div><p>" + "And its end. " * 9 + "</p>"
    page = f"<body><nav><a>Home</a></nav>{wrapper.format(body)}<div class=comments><article>No!</article></div></body>"
    assert main_text.extract(page, costs) == ("Some words of an article. " * 10).strip() + "\n" + ("And its end. " * 9).strip()


@pytest.mark.parametrize("part", ["<a ", "<!x", '<a "', "</script ", "<b>", "</i><b>"])
def test_broken_pages_take_linear_time(part):
    began = time.process_time()
    main_text.extract(part * (1_000_000 // len(part)), {})
    assert time.process_time() - began < 30


def test_segmentations_are_the_best_of_all(tokenizer_dir):
    pieces = segmentation.Pieces(
        [(i, p, -float(i + 1) ** 0.5) for i, p in enumerate(["▁", "a", "b", "ab", "▁a", "ba", "▁ab", "aba"])],
        list(range(100, 356)),
    )

    def every(rest: str):
        if not rest:
            yield 0.0, ()
        for end in range(1, len(rest) + 1):
            if rest[:end] in pieces.pieces:
                score, (number,) = pieces.pieces[rest[:end]]
                for total, ids in every(rest[end:]):
                    yield score + total, (number, *ids)

    for text in ("abab", "ab aba", "a b ab  baab"):
        best = sorted((s for s, _ in every("▁" + text.replace(" ", "▁"))), reverse=True)[:5]
        found = pieces.encode(text, 5)
        assert [s for s, _ in found] == pytest.approx(best)
        assert len({tuple(ids) for _, ids in found}) == len(found)
        assert all(pieces.decode(ids) == text for _, ids in found)


def test_words_searched_together_are_segmented_as_alone(tokenizer_dir):
    pieces = segmentation.Pieces.load(os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
    rng = random.Random(3)
    parts = ["tion", "er", "th", "ing", "x", "é", "ß", "\n", "日本", "🙂", "\x07", ".", "##", "aaa"]
    words = sorted({"▁" + "".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(400)} | {"▁", "▁▁▁", "▁" + "no" * 40})
    for n in (1, 3, 5):
        found = pieces.segment_all(words, n)
        assert found.spelled.all()
        for i, word in enumerate(words):
            alone = pieces.segment(word, n)
            assert [s for s in found.scores[i] if np.isfinite(s)] == [s for s, _ in alone]
            assert [tuple(found.ids(i, k).tolist()) for k in range(len(alone))] == [ids for _, ids in alone]


def test_new_words_are_segmented_fast(tokenizer_dir):
    pieces = segmentation.Pieces.load(os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
    rng = random.Random(4)
    parts = ["tion", "er", "th", "ing", "en", "he", "st", "and", "ou", "ly", "ble", "re"]
    words = ["▁" + "".join(rng.sample(parts, 5)) for _ in range(20_000)]
    began = time.process_time()
    for word in words[:2000]:
        pieces.segment(word, 3)
    alone, began = 10 * (time.process_time() - began), time.process_time()
    pieces.segment_all(words, 3)
    assert time.process_time() - began < alone / 2


def test_segmentations_decode_to_their_texts(spark, docs, no_docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    assert segmentation.best_segmentations(spark, docs, path).where("not exact").count() == 0
    assert segmentation.best_segmentations(spark, no_docs, path).count() == 0


def test_licences_pass_down_the_tree(spark):
    files = [
        ("LICENSE", "MIT License\nReleased under the MIT License."),
        ("src/a.py", "code"),
        ("src/b.py", "# Licensed under the Apache License, Version 2.0.\ncode"),
        ("lib/COPYING", "This work is licensed under the GNU General Public License, version 3."),
        ("lib/deep/er/c.c", None),
        (None, "text"),
    ]
    rows = licenses.file_licenses(spark, spark.createDataFrame(files, "path string, text string")).collect()
    got = {r["path"]: (r["license"], r["license_from"]) for r in rows}
    assert got["src/a.py"] == ("MIT", "") and got["src/b.py"] == ("Apache-2.0", None)
    assert got["lib/deep/er/c.c"] == ("GPL-3.0", "lib") and got[None] == (None, None)

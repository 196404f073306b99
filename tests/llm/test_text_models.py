"""Language identification, token counts, packing, and the licence scan."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tarifflow.llm import language_id, license_scan, packing, token_counts
from tarifflow.llm.arrays import WordScanner, text_chunks, word_bytes
from tarifflow.llm.pretokens import PretokenEncoder, definition_of

SCHEMA = "doc_id long, text string, lang string"
# Made-up sentences in the style of each language, and odd texts.
WORDS = {"en": "the thing with that other there when they have been under the house", "de": "der und nicht auch schön über für straße werden könnte ich",
         "fr": "le été élève où très déjà être avec une leçon près"}
ODD = [None, "", "  \n", "1234 !?", "a", "Ünïcode", "x" * 30000, "'s 't'll  two\n\nlines", "İstanbul ΣΑΣ", "é <|endoftext|> end", "don't 12 345"]


@pytest.fixture(scope="module")
def docs():
    chance = random.Random(3)
    rows = [(k, " ".join(chance.choices(WORDS[lang].split(), k=chance.randint(3, 40))), lang) for k in range(150) for lang in [chance.choice([*WORDS])]]
    return rows + [(1000 + k, text, "en" if k % 2 else None) for k, text in enumerate(ODD)]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_words_are_found_like_a_pattern_finds_them():
    texts = ["One  two\tTHREE", "", None, "é x", "end"]
    scanner = WordScanner(word_bytes(" \t"))
    (chunk,) = text_chunks(pa.array(texts))
    hashes, rows = scanner.scan(chunk)
    assert np.diff(rows).tolist() == [3, 0, 0, 2, 1]
    again, _ = scanner.scan(next(text_chunks(pa.array(["three"]))))
    assert hashes[2] == again[0] and len(set(hashes.tolist())) == 6


def test_languages_of_unseen_texts(spark, docs):
    frame = spark.createDataFrame(docs, SCHEMA)
    fold = language_id.in_held_out_fold(frame.doc_id)
    found = {r.doc_id: r for r in language_id.predict(frame, *language_id.train(frame.where(~fold))).collect()}
    assert len(found) == len(docs)
    unseen = [(i, lang) for i, _, lang in docs if i < 1000 and zlib.crc32(str(i).encode()) % 3 == 1]
    assert sum(found[i].lang_pred == lang for i, lang in unseen) >= 0.95 * len(unseen) > 20
    for i, text, _ in docs:
        assert 0 <= found[i].score <= 1
        assert (found[i].lang_pred == "und") == (not re.search(r"[^\W\d_]", text or ""))


def test_no_labels_give_unknown(spark):
    empty = spark.createDataFrame([(1, "word", None)], SCHEMA)
    assert [r.lang_pred for r in language_id.predict(empty, *language_id.train(empty)).collect()] == ["und"]


def test_token_counts_equal_the_tokenizers(spark, docs):
    plain = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    found = {r.doc_id: r for r in token_counts.count_tokens(spark.createDataFrame(docs, SCHEMA), tokenizer("byte_bpe_50k.json"), 100).collect()}
    for i, text, _ in docs:
        count = len(plain.encode(text or "", add_special_tokens=False).ids)
        assert (found[i].n_tokens, found[i].n_bytes, found[i].over_limit) == (count, len((text or "").encode()), count > 100)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_of_random_texts(name):
    chance = random.Random(1)
    parts = ["'", "s", " ", "  ", "\n", "re", "'ll", "ve", "5", "12", "é", "a", "B", "!", "?", "\t", "''", "中", "½", "_", "\r\n", "Σ"]
    texts = ["".join(chance.choices(parts, k=chance.randint(0, 14))) for _ in range(3000)]
    encoder = PretokenEncoder(definition_of(tokenizer(name)))
    for chunk in text_chunks(pa.array(texts)):
        ids, begins = encoder.encode(chunk)
        whole = encoder.whole_rows(chunk)
        for row in range(chunk.last - chunk.first):
            expected = encoder.tokenizer.encode(texts[chunk.first + row], add_special_tokens=False).ids
            assert whole.get(row, ids[begins[row]:begins[row + 1]].tolist()) == expected


def test_packing_keeps_every_token_once(spark, docs):
    plain = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    pieces = packing.token_pieces(spark.createDataFrame(docs, SCHEMA), tokenizer("word_bpe_49k.json"), end=2, limit=64)
    rows = packing.place(pieces, 64).collect()
    expected = {i: plain.encode(text or "", add_special_tokens=False).ids + [2] for i, text, _ in docs}
    held = {i: [] for i in expected}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(held[r.doc_id]) and r.doc_tokens == len(expected[r.doc_id])
        held[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert held == expected
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 64
    assert len(ends) <= sum(ends.values()) / 64 * 1.05 + 1


def test_packing_without_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, start long, length long")
    assert packing.place(empty).count() == 0


def test_license_places(spark):
    texts = ["MIT License, mit-license and the MIT\nlicense", "General Public License", "general public notice", None, "",
             "Released under the very MIT License.", "Licensed under the Apache License, Version 2.0", "Licensed under CC BY-NC 4.0."] + ["apache license " * 2000]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pairs = license_scan.word_pairs(frame)
    found = license_scan.find_notices(pairs, license_scan.PHRASES | license_scan.NOTICES).collect()
    for i, text in enumerate(texts):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        for phrase in license_scan.PHRASES:
            own = phrase.split()
            places = [k for k in range(len(words)) if words[k:k + len(own)] == own]
            assert sorted(r.first_word for r in found if r.doc_id == i and r.template == phrase and r.exact) == places
    labels = {i: {r.label for r in found if r.doc_id == i} for i in range(len(texts))}
    assert labels[7] == {"cc-by-nc"} and labels[2] == set() and labels[5] == {"mit"}

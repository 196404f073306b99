"""Tokens of two tokenizers aligned by the bytes they spell."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tarifflow.llm import token_alignment

SCHEMA = "doc_id long, text string, pairs string"


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def test_pieces_of_a_merge_find_all_common_values():
    chance = random.Random(2)
    for _ in range(300):
        a, b = (np.array(sorted(chance.sample(range(60), chance.randint(1, 40)))) for _ in range(2))
        for piece in (1, 2, 3, 7, 1000):
            at_a, at_b = token_alignment.cuts(a, b, piece)
            assert set(np.diff(at_a + at_b)[:-1]) <= {piece}
            in_a, in_b = token_alignment.meeting_ends(a, b, piece)
            assert a[in_a].tolist() == b[in_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def expected(texts, files):
    """Every link of every text, one by one."""
    first, second = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    rows, holders = [], defaultdict(set)
    for k, text in enumerate(texts):
        groups, links = [], Counter()
        if text:
            a = first.encode(" " + text, add_special_tokens=False)
            sizes = [len(t) for t in a.tokens]
            b = second.encode(text)
            spelled = [bytes([int(p[1:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, second.id_to_piece(b))]
            if b"".join(spelled) == (" " + text).encode():
                a_ends, b_ends = np.cumsum(sizes).tolist(), np.cumsum([len(s) for s in spelled]).tolist()
                before = 0
                for end in sorted(set(a_ends) & set(b_ends)):
                    groups.append([[i for i, e in zip(ids, ends) if before < e <= end] for ids, ends in ((a.ids, a_ends), (b, b_ends))])
                    before = end
        for mine, other in groups:
            links.update((i, j) for i in mine for j in other)
        for pair in links:
            holders[pair].add(k)
        rows.append((groups, links))
    best = defaultdict(int)
    for (i, _), ids in holders.items():
        best[i] = max(best[i], len(ids))
    for k, (groups, links) in enumerate(rows):
        written = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        yield (k, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), sum(links.values()),
               sum(n for p, n in links.items() if len(holders[p]) == best[p[0]]), sum(n * len(holders[p]) for p, n in links.items()),
               hashlib.sha256(written.encode()).hexdigest() if groups else "")


def test_every_link(spark, files):
    # Made-up texts: syllables, odd characters and the tokenizers' special strings.
    chance = random.Random(4)
    parts = ["than", "er", "ó", " ", "  ", "\n", ".", "12", "中文", "the", "ing", "é", "'s", "<s>", "<|endoftext|>", "́", "🙂", "\t", "x"]
    texts = ["".join(chance.choices(parts, k=chance.randint(1, 40))) for _ in range(120)]
    texts += [None, "", " ", "a", "a", "▁word", "the thing " * 300, "x" * 5000, "=-" * 3000, "\x00", "  two"]
    frame = spark.createDataFrame([(k, text, "other") for k, text in enumerate(texts)], SCHEMA)
    found = token_alignment.score_links(frame, *files).collect()
    assert sorted(map(tuple, found)) == list(expected(texts, files))
    groups = {r.doc_id: r for r in token_alignment.align(frame, *files).collect()}
    assert all(len(groups[r.doc_id].a_ids) == 4 * r.n_a and len(groups[r.doc_id].b_sizes) == 4 * r.n_groups for r in found)


def test_repeated_ids_and_no_rows(spark, files):
    twice = spark.createDataFrame([(1, "one text", None), (1, "one text", None), (None, "one text", None)], SCHEMA)
    found = token_alignment.score_links(twice, *files).collect()
    assert len(found) == 3 and {r.count_sum for r in found} == {3 * found[0].n_links}
    assert token_alignment.score_links(twice.limit(0), *files).count() == 0

"""Near copies, repeated lines, near-equal vectors and benchmark passages."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tarifflow.llm import decontamination, line_dedup, ngram_join, vector_dedup
from tarifflow.llm.components import connected_components


def smallest_reached(nodes, links):
    """Component of each node, by plain union."""
    parent = {n: n for n in nodes}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def test_components_of_paths_stars_and_loops(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (None, 3), (500, 499), (499, 498), (498, 500)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    whole = [link for link in links if None not in link]
    expected = smallest_reached({n for link in whole for n in link}, whole)
    assert found == {n: c for n, c in expected.items() if n != c}


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()


def test_near_copies_equal_brute_force(spark):
    chance = random.Random(5)
    texts = [None, "", " ", "one", "One", "two three"]
    for size in (4, 7, 10, 11, 13, 16, 20, 25, 40, 90):
        base = [f"w{chance.randint(0, 60)}" for _ in range(size)]
        for _ in range(14):
            words = list(base)
            for _ in range(chance.randint(0, 2)):
                words[chance.choice([0, -1, chance.randrange(size)])] = f"x{chance.randint(0, 2)}"
            texts.append(" ".join(words[:size - chance.randint(0, 1)]))
    frame = spark.createDataFrame([(k + 5, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, node string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.link_documents(frame).collect()}
    sets = {k + 5: shingles(t) for k, t in enumerate(texts)}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    parts = smallest_reached(sets, links)
    assert len(links) > 100
    assert found == {k: (len(s), parts[k]) for k, s in sets.items()}


def test_large_groups_of_near_copies_meet_in_few_pairs(spark, monkeypatch):
    chance, compare, met = random.Random(8), ngram_join.compare, []
    base = [f"w{k}" for k in range(150)]
    texts = [" ".join(base)]
    for k in range(400):
        words = list(base)
        # Half of them are near the first text, the others near none.
        for place in chance.sample(range(4, 146, 5), 2 if k % 2 else 8):
            words[place] = f"x{k}"
        texts.append(" ".join(words))
    monkeypatch.setattr(ngram_join, "compare", lambda pairs, *rest: met.append(pairs.count()) or compare(pairs, *rest))
    found = {r.doc_id: r.component_id for r in ngram_join.link_documents(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).collect()}
    assert found == {k: k if k % 2 else 0 for k in range(401)}
    assert sum(met) < 10 * len(texts)


def test_texts_are_looked_up_once_for_each_comparison(spark, monkeypatch):
    chance, keep, plans = random.Random(4), ngram_join.stage, []
    texts = [[f"w{k % 5}x{place}" for place in range(200)] for k in range(40)]
    for words in texts:
        words[chance.randrange(200)] = "other"
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string").alias("documents")
    monkeypatch.setattr(ngram_join, "stage", lambda rows, name: plans.append(rows._jdf.queryExecution().analyzed().toString()) or keep(rows, name))
    assert {r.component_id for r in ngram_join.link_documents(docs).collect()} == set(range(5))
    assert sum("SubqueryAlias documents" in p and "Join" in p for p in plans) == 2


def test_near_copies_with_repeated_and_missing_ids(spark):
    words = [f"w{k}" for k in range(60)]
    text = lambda last: " ".join(words[:-1] + [last])
    rows = [(4, text("a")), (4, text("a")), (4, "something else"), (2, text("b")), (None, text("c")), (None, text("a")), (None, None), (7, None), (7, text("d")), (9, "something else")]
    found = [tuple(r) for r in ngram_join.link_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    expected = [(2, 57, 2), (4, 1, 4), (4, 57, 2), (4, 57, 2), (7, 0, 7), (7, 57, 2), (9, 1, 4), (None, 0, None), (None, 57, 2), (None, 57, None)]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_sketches_never_overstate_the_difference():
    chance = np.random.default_rng(9)
    for size in (0, 1, 30, 200, 900, 5000):
        for other in (0, size // 2, size, size + 700):
            both = np.unique(chance.integers(0, 1 << 63, size + other, dtype=np.uint64))
            one, two = both[:size], both[size // 3:]
            apart = ngram_join.differing_buckets(ngram_join.sketch(one), ngram_join.sketch(two))
            really = len(np.setxor1d(one, two))
            assert apart <= really and (really > size or really <= 1.5 * apart + 10)


def test_repeated_passages_go_and_the_rest_stays(spark):
    passage = [f"shared line number {k} of a longer passage" for k in range(12)]
    own = lambda name: [f"{name} has its own line {k}" for k in range(6)]
    long_line = " ".join(f"word{k}" for k in range(60))
    texts = {1: own("a") + passage, 2: own("b") + passage + own("c"), 3: own("d"), 4: ["x", long_line, "y"], 5: ["z", long_line], 6: ["a single short line"], 7: ["a single short line"]}
    frame = spark.createDataFrame([(i, "\n".join(t), "kept") for i, t in texts.items()] + [(8, None, "null"), (9, "", "empty")], "doc_id long, text string, hash string")
    found = {r.doc_id: r for r in line_dedup.remove_repeated_chunks(frame).collect()}
    assert len(found) == 9 and found[8].text is None and found[9].text == "" and found[8].hash == "null"
    for i in (1, 3, 4, 6, 7):
        assert found[i].text == "\n".join(texts[i]) and found[i].removed_chunks == 0
    left = found[2].text.split("\n")
    assert [x for x in left if x not in passage] == own("b") + own("c")
    assert sum(x in passage for x in left) <= 6 and found[5].text == "z"


def test_passages_of_short_lines_go_wholly(spark):
    chance = random.Random(3)
    line = lambda size: " ".join(f"w{chance.randrange(10_000)}" for _ in range(size))
    first, second = {}, {}
    for k in range(40):
        passage = [line(chance.randint(3, 40)) for _ in range(2)]
        while sum(len(x.split()) for x in passage) < 50:
            passage.append(line(chance.randint(3, 40)))
        own = [[line(9) for _ in range(3)] for _ in range(4)]
        first[k], second[k + 100] = own[0] + passage + own[1], (own[2] + passage + own[3], own[2] + own[3])
    rows = [(i, "\n".join(t)) for i, t in first.items()] + [(i, "\n".join(t)) for i, (t, _) in second.items()]
    rows += [(200, "\n".join(["one line of five words"] * 30)), (201, "\n".join(second[100][0])), (201, "\n".join(["x"] + second[101][0]))]
    found = {}
    for r in line_dedup.remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        found.setdefault(r.doc_id, []).append((r.text, r.removed_chunks))
    assert all(found[i] == [("\n".join(t), 0)] for i, t in first.items())
    assert all(found[i] == [("\n".join(t), 1)] for i, (_, t) in second.items())
    assert found[200][0][0].count("\n") >= 9 and sorted(found[201]) == [("", 1), ("x", 1)]


@pytest.mark.parametrize("size", [3, 24])
def test_vector_links_equal_brute_force(spark, size):
    chance = np.random.default_rng(size)
    centres = chance.standard_normal((40, size))
    rows = [(k + 10, (centres[k % 40] + chance.standard_normal(size) * chance.choice([0, 0.02, 0.2])).tolist()) for k in range(400)]
    odd = [(1, None), (2, [0.0] * size), (3, [float("nan")] * size), (4, [None] * size), (5, []), (6, [1.0] * (size + 1))]
    found = {r.vec_id: r for r in vector_dedup.link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    units = np.array([v for _, v in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    np.fill_diagonal(near, False)
    parts = smallest_reached([i for i, _ in rows], [(rows[a][0], rows[b][0]) for a, b in zip(*np.nonzero(near))])
    for k, (i, _) in enumerate(rows):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (near[k].sum(), parts[i], parts[i] == i)
    assert all((found[i].n_links, found[i].component_id) == (0, i) for i, _ in odd)


def test_evenly_spread_vectors_look_into_few_cells():
    chance = np.random.default_rng(4)
    units = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    points = units(chance.standard_normal((8000, 64)))
    # Vectors whose cosine with the first ones is just large enough.
    aside = chance.standard_normal((2000, 64))
    aside -= (aside * points[:2000]).sum(axis=1, keepdims=True) * points[:2000]
    others = vector_dedup.COSINE * points[:2000] + np.sqrt(1 - vector_dedup.COSINE ** 2) * units(aside)
    index = vector_dedup.Index(points, 50_000)
    reach = index.margin * np.sqrt(2 - 2 * vector_dedup.COSINE)
    (cell, border), (other_cell, other_border) = index.encode(points[:2000]), index.encode(others)
    row = np.arange(2000)
    assert (border <= reach).sum(axis=1).mean() < 6
    assert ((border[row, other_cell] <= reach) | (other_border[row, cell] <= reach)).mean() > 0.995


def test_benchmark_items_and_paraphrases(spark):
    chance = random.Random(8)
    word = lambda: "".join(chance.choices("abcdefghij", k=5))
    text = lambda size: [word() for _ in range(size)]
    items = [text(chance.randint(15, 60)) for _ in range(20)]
    docs = {k: text(300) for k in range(60)}
    for k in range(20):
        copy = list(items[k])
        for _ in range(len(copy) // 8 if k % 2 else 0):
            copy[chance.randrange(len(copy) - 6)] = word()
        docs[k][100:100] = copy
    frame = spark.createDataFrame([(k, " ".join(t)) for k, t in docs.items()] + [(100, None), (101, "")], "doc_id long, text string")
    asked = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)] + [(50, None), (51, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_items(frame, asked).collect()}
    assert found <= {(k, k) for k in range(20)} and len(found) >= 18
    assert decontamination.find_items(frame, asked.where("item_id >= 50")).count() == 0


def test_directions_come_from_all_passages(spark):
    chance = random.Random(12)
    subjects = [["".join(chance.choices("abcdefghij", k=6)) for _ in range(12)] for _ in range(6)]
    texts = [" ".join(chance.choices(subjects[k % 6], k=chance.choice([1, 10, 16, 17, 40, 90]))) for k in range(6000)] + ["", None]
    frame = spark.createDataFrame([(k, t, 1.0) for k, t in enumerate(texts)], "doc_id long, text string, weight double")
    idf = decontamination.word_weights(frame)
    gram = np.zeros((72, 72))
    bucket = {w: int(next(decontamination._texts(pa.array([w])))[1][0] >> np.uint64(64 - decontamination.BITS)) for s in subjects for w in s}
    at = {b: k for k, b in enumerate(sorted(set(bucket.values())))}
    for text in texts[:-2]:
        words = [bucket[w] for w in text.split()]
        for k in range(0, max(1, len(words) - 16), 16):
            row = np.bincount([at[w] for w in words[k:k + 32]], weights=[idf[w] for w in words[k:k + 32]], minlength=72)
            gram += np.outer(row, row) / sum(idf[w] ** 2 for w in words[k:k + 32])
    values, vectors = np.linalg.eigh(gram)
    # Six subjects give six strong directions.
    found = decontamination.latent_directions(frame.select("text", "weight"), idf)[sorted(at)][:, :6]
    assert np.allclose(1 / np.linalg.norm(found, axis=0) ** 2, values[::-1][:6], rtol=0.02)
    assert np.linalg.norm(vectors[:, -6:].T @ (found / np.linalg.norm(found, axis=0)), 2) > 0.99


def test_short_items_fill_a_short_passage():
    chance = np.random.default_rng(2)
    rows = np.cumsum([0, 5, 0, 16, 17, 33, 200])
    words = chance.integers(0, 1 << 63, rows[-1]).astype(np.uint64)
    latent = np.vstack([chance.standard_normal((decontamination.WORDS, 4)), np.zeros(4)])
    found = decontamination._latent_passages(words, rows, latent)
    for (row, begins, ends), vectors in zip((decontamination._passages(rows), decontamination._short_passages(rows)), found, strict=True):
        assert len(row) == len(vectors) and set(row) == {0, 2, 3, 4, 5}
        for a, b, vector in zip(begins, ends, vectors):
            assert np.allclose(vector, latent[decontamination._buckets(words[a:b])].sum(axis=0))


def test_short_items_are_found_in_either_case(spark):
    chance = random.Random(6)
    text = lambda size: ["".join(chance.choices("abcdéfghñj", k=5)) for _ in range(size)]
    common = text(150)
    items = [chance.sample(common, 15) for _ in range(100)]
    docs = [text(k % 16 + 60) + [w.upper() if k % 2 else w for w in item] + text(60) for k, item in enumerate(items)] + [text(60) + chance.sample(common, 40) for _ in range(400)]
    frame = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(docs)], "doc_id long, text string")
    asked = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_items(frame, asked).collect()} == {(k, k) for k in range(100)}


def test_only_stretches_with_an_items_words_are_read_word_by_word():
    chance = np.random.default_rng(3)
    words = chance.integers(0, 1 << 63, 20000).astype(np.uint64)
    items = [chance.integers(0, 1 << 63, size).astype(np.uint64) for size in chance.integers(1, 60, 50)]
    begins = chance.integers(0, 19800, 3000)
    ends, item = begins + chance.integers(1, 200, 3000), chance.integers(0, 50, 3000)
    for begin, end, k in zip(begins[:1000], ends, item):
        held = chance.permutation(items[k])[:end - begin]
        words[begin:begin + len(held)] = held
    sizes = np.array([len(i) for i in items])
    wanted = np.stack([np.bitwise_or.reduce(decontamination._signatures(i), axis=0) for i in items])
    kept = decontamination._may_hold(decontamination._signatures(words), begins, ends, item, wanted, sizes)
    holds = np.array([np.isin(items[k], words[a:b]).sum() >= decontamination.PARAPHRASE * sizes[k] for a, b, k in zip(begins, ends, item)])
    assert holds.sum() > 300 and kept[holds].all()
    assert kept[~holds].mean() < 0.1


def test_longest_common_subsequence():
    assert decontamination.common_words([1, 2, 3, 4, 2], [2, 9, 3, 2, 2]) == 3
    assert decontamination.common_words([1, 2], []) == 0

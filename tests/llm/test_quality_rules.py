"""Quality of texts by weak supervision."""

from __future__ import annotations

import random
import re
from collections import Counter

from tarifflow.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, quality string"


def counts(text):
    """The counts of a text, worked out word by word."""
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_counts_equal_those_of_a_plain_loop(spark):
    chance = random.Random(5)
    texts = [" ".join(chance.choices("a b c d é \n \t # <b> 中文 ...".split(" "), k=chance.randint(0, 60))) for _ in range(200)]
    texts += [None, "", " \n\t", "one", "a b c d e", "a b c d e f a b c d e", "\n\n x \n x \n x", "#" * 9, "no break　here", "\r\na\r\na", "w " * 60000]
    rows = [(k, text, None) for k, text in enumerate(texts)] + [(0, texts[0], "again"), (None, "no id", None)]
    found = quality_rules.measure(spark.createDataFrame(rows, SCHEMA)).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert Counter((r.doc_id, *(r[n] for n in names)) for r in found) == Counter((i, *counts(text)) for i, text, _ in rows)


def test_poor_texts_are_told_from_good_ones_without_labels(spark):
    # Made-up sentences, and three kinds of damage done to them for this test.
    chance = random.Random(7)
    word = lambda: "".join(chance.choices(["ka", "lo", "mi", "ren", "tu", "sa", "den"], k=chance.randint(1, 4)))
    good = ["\n".join(" ".join(word() for _ in range(chance.randint(6, 15))).capitalize() + "." for _ in range(chance.randint(2, 9))) for _ in range(400)]
    harm = (lambda t: re.sub(r"(\w) ", r"\1%%% ", t), lambda t: t.upper().replace(" ", "!! "), lambda t: re.sub(r"\w+ ", "4711 ", t))
    rows = [(k, harm[k % 3](text) if k % 10 == 0 else text, None) for k, text in enumerate(good)]
    found = {r.doc_id: r for r in quality_rules.judge(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)
    judged = [(k, found[k].kept) for k in found if not found[k].base_failed]
    assert sum(kept == (k % 10 != 0) for k, kept in judged) >= 0.98 * len(judged) > 350
    assert all(0 <= r.quality <= 1 and not (r.base_failed and r.kept) for r in found.values())


def test_nothing_to_learn_from(spark):
    assert quality_rules.judge(spark.createDataFrame([], SCHEMA)).count() == 0
    only = spark.createDataFrame([(1, None, "x"), (2, "too short", "x"), (2, "too short", "x")], SCHEMA)
    assert [r.kept for r in quality_rules.judge(only).collect()] == [False] * 3

"""Quality of texts by weak supervision: rules vote, and their accuracy is estimated.

Each rule measures one thing (symbols, letters, capitals, sentence ends ...)
and votes for a text, against it, or abstains. No rule is right about every
text and there are no labels, so expectation-maximisation estimates from the
votes of all texts how often each rule is right about good and about poor
ones. The votes weighted by that give the probability that a text is good.
Texts that are too short or repeat themselves fail whatever the votes say.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow.sources.snapshot import stage
from tarifflow.sources.tables import read_table

BLANKS = r"[\x20\x09-\x0D]+"
#: Words in the windows that are looked for twice in a text.
WINDOW = 5
#: A text with fewer words fails, and one with more hundredths of its words in repeated windows.
LEAST_WORDS, MOST_REPEATED = 10, 20
#: Rounds of estimation at most, and the change of the share of good texts that ends it.
ROUNDS, SETTLED = 40, 1e-5

MEASURES = {
    "n_symbols": "[#*$%&|<>]",
    "n_letters": r"\p{L}",
    "n_capitals": r"\p{Lu}",
    "n_lettered_words": r"\p{L}[^\x20\x09-\x0D]*+",
    "n_outbursts": r"[!?]{2,}|\.{3,}|…",
    "n_sentence_ends": r"(?dm)[.!?:…。！？\"')»”]\h*+\r?$",
}


class Rule(NamedTuple):
    """Votes for a text whose ``value`` (SQL over the counts) is ``good`` at most,
    and against one from ``poor`` on. Without a value it abstains."""

    value: str
    good: float
    poor: float

    def vote(self) -> Column:
        value = F.expr(self.value)
        return F.when(value <= self.good, 1).when(value >= self.poor, -1).otherwise(0)


RULES = {
    "symbols": Rule("try_divide(n_symbols, n_words)", 0.02, 0.1),
    "other_characters": Rule("1 - try_divide(n_letters, word_chars)", 0.1, 0.25),
    "capitals": Rule("try_divide(n_capitals, n_letters)", 0.1, 0.3),
    "words_without_letters": Rule("1 - try_divide(n_lettered_words, n_words)", 0.05, 0.2),
    "outbursts": Rule("try_divide(n_outbursts, n_words)", 0.01, 0.1),
    "word_length": Rule("abs(try_divide(word_chars, n_words) - 6.5)", 2.5, 3.5),
    "repeated_lines": Rule("try_divide(n_dup_lines, n_lines)", 0.1, 0.3),
    "repeated_words": Rule("try_divide(n_repeat_words, n_words)", 0.02, 0.15),
    "open_lines": Rule("1 - try_divide(n_sentence_ends, n_lines)", 0.2, 0.7),
}


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts that the rules look at, for each row of ``docs``.

    Words are runs of characters other than ASCII white space. A null text has
    no words and no lines. Repeated windows are told by 64-bit hashes, which
    are only compared within a text.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", text.alias("text"), F.filter(F.split(text, BLANKS), lambda w: w != "").alias("words"),
                        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    counted = texts.select(
        "doc_id", "words", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        *[F.regexp_count("text", F.lit(pattern)).cast("long").alias(name) for name, pattern in MEASURES.items()])
    names = [c for c in counted.columns if c != "words"]
    starts = F.when(F.size("words") >= WINDOW, F.sequence(F.lit(0), F.size("words") - WINDOW)).otherwise(F.array().cast("array<int>"))
    windows = counted.select(*names, F.transform(starts, lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)])).alias("windows"))
    # Sorted by hash, the places of a repeated window stand side by side.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    by_hash = windows.select(*names, F.when(repeats, F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("hash"), i.alias("at"))))).alias("sorted"))

    def repeated(here: Column, k: Column) -> Column:
        same = lambda other: F.coalesce(F.get("sorted", other)["hash"] == here["hash"], F.lit(False))
        return same(k - 1) | same(k + 1)

    places = by_hash.select(*names, F.sort_array(F.transform(F.filter("sorted", repeated), lambda w: w["at"])).alias("places"))
    # A window adds the words up to where the next one begins.
    added = F.transform("places", lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get("places", k + 1) - at, F.lit(WINDOW))))
    return places.select(*names, F.coalesce(F.aggregate(added, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long").alias("n_repeat_words"))


class Accuracies(NamedTuple):
    """The share of good texts, and by rule how often it votes for a good and for a poor text if it votes."""

    share: float
    for_good: dict[str, float]
    for_poor: dict[str, float]

    def quality(self) -> Column:
        """Probability that a text with these votes is good. An abstention says
        nothing, and a vote never counts against its own meaning."""
        odds = F.lit(math.log(self.share / (1 - self.share)))
        for name in self.for_good:
            good, poor = self.for_good[name], self.for_poor[name]
            odds += (F.when(F.col(name) > 0, max(0.0, math.log(good / poor)))
                     .when(F.col(name) < 0, min(0.0, math.log((1 - good) / (1 - poor)))).otherwise(0.0))
        return 1 / (1 + F.exp(-odds))


def estimate(votes: DataFrame) -> Accuracies:
    """Accuracies from a table of ``votes`` (a column for each rule) and ``n``,
    the number of texts that have them. Without texts the first guess stays."""
    names = [c for c in votes.columns if c != "n"]
    found = Accuracies(0.8, dict.fromkeys(names, 0.95), dict.fromkeys(names, 0.6))
    for _ in range(ROUNDS):
        good, every = F.col("n") * F.col("quality"), F.col("n")
        sums = votes.withColumn("quality", found.quality()).agg(
            F.struct(F.sum(good).alias("good"), F.sum(every).alias("every")).alias("all"),
            *[F.struct(*[F.sum(F.when(F.col(name).isin(*kept), weight)).alias(key)
                         for key, kept, weight in (("good_for", [1], good), ("good_any", [1, -1], good), ("for", [1], every), ("any", [1, -1], every))]).alias(name)
              for name in names]).first()
        if not sums["all"]["every"]:
            break
        # A few texts as first guessed are added, so that no share is 0 or 1.
        share = (sums["all"]["good"] + 0.8) / (sums["all"]["every"] + 1)
        part = {name: {key: value or 0.0 for key, value in sums[name].asDict().items()} for name in names}
        after = Accuracies(share, {k: (p["good_for"] + 0.95) / (p["good_any"] + 1) for k, p in part.items()},
                           {k: (p["for"] - p["good_for"] + 0.6) / (p["any"] - p["good_any"] + 1) for k, p in part.items()})
        moved, found = abs(after.share - found.share), after
        if moved < SETTLED:
            break
    return found


def judge(docs: DataFrame) -> DataFrame:
    """Counts, votes, ``quality`` (0 to 1), ``base_failed`` and ``kept`` for each
    row of ``docs``, which has ``doc_id`` and ``text``; its other columns go.

    Rows are judged one by one, so null and repeated ids stay as they are. A
    text that is null, empty or too short fails. What the rules learn comes
    from all texts that don't fail.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    voted = stage(measure(docs).select("*", failed.alias("base_failed"), *[rule.vote().alias(name) for name, rule in RULES.items()]), "quality_votes")
    votes = stage(voted.where("NOT base_failed").groupBy(*RULES).agg(F.count("*").alias("n")), "quality_vote_counts")
    return voted.withColumn("quality", estimate(votes).quality()).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are good enough to keep, with the counts that tell."""
    return judge(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality", *RULES)

"""Removes passages of whole lines that other documents hold too.

Two kinds of passages are compared across all documents. One is the shortest
runs of lines with ``PASSAGE_WORDS`` words: from each line on, and up to each
line. Together they cover every line of any longer passage, wherever it stands
and whatever stands around it. The other is chunks, which find shorter
passages: a chunk ends where a rolling hash over the last two line hashes is a
multiple of ``DIVISOR``, so its borders follow from the text itself. The
document with the smallest id keeps a repeated passage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow.sources.tables import read_table

DIVISOR = 3
#: Words from which lines, or a single one, count as a passage wherever they begin.
PASSAGE_WORDS = 50


def _span(begin: Column, end: Column) -> Column:
    """First and last line as one number, which array functions compare fast."""
    return F.shiftleft(begin.cast("long"), 32) + end


def _begin(span: Column) -> Column:
    return F.shiftright(span, 32).cast("int")


def _end(span: Column) -> Column:
    return span.bitwiseAND(F.lit((1 << 32) - 1)).cast("int")


def _passages(docs: DataFrame) -> DataFrame:
    """``id``, ``version`` (a hash of the text), ``span`` and ``digest`` of every
    passage that is compared."""
    lines = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("doc_id").alias("id"), F.xxhash64("text").alias("version"), F.split("text", "\n").alias("lines"))
    marked = lines.select("*", F.transform("lines", lambda line: F.struct(
        F.xxhash64(line).alias("hash"),
        F.when(F.btrim(line, F.lit(" \t\r")) == "", 0)
        .otherwise(F.least(F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "))) + 1, F.lit(PASSAGE_WORDS))).alias("words"))).alias("marks"))

    def ends(i: Column) -> Column:
        here, following = F.get("marks", i), F.get("marks", i + 1)
        rolling = F.xxhash64(F.get("marks", i - 1)["hash"], here["hash"])
        return following.isNull() | (here["words"] == PASSAGE_WORDS) | (following["words"] == PASSAGE_WORDS) | (F.pmod(rolling, F.lit(DIVISOR)) == 0)

    # The line of each word, and where in that list each line begins. Of a
    # line's words only as many count as make a passage.
    worded = marked.select("id", "version", "lines", F.filter(F.sequence(F.lit(0), F.size("marks") - 1), ends).alias("ends"),
                           F.flatten(F.transform("marks", lambda mark, i: F.array_repeat(i, mark["words"]))).alias("line_of"))
    begun = worded.select("*", F.filter(F.transform("line_of", lambda line, k: F.when(F.coalesce(F.get("line_of", k - 1) != line, F.lit(True)), k)),
                                        lambda k: k.isNotNull()).alias("firsts"))

    def onward(first: Column) -> Column:
        return _span(F.get("line_of", first), F.get("line_of", first + PASSAGE_WORDS - 1))

    def backward(first: Column, k: Column) -> Column:
        last = F.coalesce(F.get("firsts", k + 1), F.size("line_of")) - 1
        return _span(F.get("line_of", last - PASSAGE_WORDS + 1), F.get("line_of", first))

    def chunk(end: Column, k: Column) -> Column:
        return _span(F.coalesce(F.get("ends", k - 1) + 1, F.lit(0)), end)

    def text(span: Column) -> Column:
        return F.array_join(F.slice("lines", _begin(span) + 1, _end(span) - _begin(span) + 1), "\n")

    runs = F.array_compact(F.concat(F.transform("firsts", onward), F.transform("firsts", backward)))
    chunks = F.filter(F.transform("ends", chunk), lambda span: F.contains(F.btrim(text(span), F.lit(" \t\r\n")), F.lit("\n")))
    spans = begun.select("id", "version", "lines", F.explode(F.array_union(runs, chunks)).alias("span"))
    return spans.select("id", "version", "span", F.substring(F.unhex(F.sha2(text(F.col("span")), 256)), 1, 16).alias("digest"))


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated passages in ``text``, and with the number of
    ``removed_chunks``, the stretches of lines that went.

    ``docs`` has ``doc_id`` and ``text``; all its columns stay, a column named
    ``removed_chunks`` is replaced. Lines count as a passage if they have
    ``PASSAGE_WORDS`` words, or form a chunk with two lines that aren't blank.
    It stays at its first place in the document with the smallest id (rows with
    the same id are one document) and goes everywhere else. A null text stays
    null, and a text of which nothing is left becomes empty.
    """
    passages = _passages(docs)
    place = F.struct("id", "version", "span")
    repeated = passages.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    # What overlaps the first place in the same text is no second copy of it.
    first = ((F.col("id") == F.col("first.id")) & (F.col("version") == F.col("first.version"))
             & (_begin(F.col("span")) <= _end(F.col("first.span"))))
    drops = (passages.join(repeated, "digest").where(~first).groupBy("id", "version")
             .agg(F.collect_set("span").alias("spans")))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("version"))
    gone = F.array_distinct(F.flatten(F.transform("spans", lambda span: F.sequence(_begin(span), _end(span)))))
    found = (rows.join(drops, ["id", "version"], "left")
             .select("row", F.when(F.col("spans").isNotNull(), F.split("row.text", "\n")).alias("lines"), gone.alias("gone")))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n"))
    stretches = F.size(F.array_except("gone", F.transform("gone", lambda i: i + 1)))
    removed = F.when(F.col("gone").isNull(), 0).otherwise(stretches)
    return found.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != "removed_chunks"],
                        removed.alias("removed_chunks"))


def deduplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that a document before it holds."""
    return remove_repeated_chunks(read_table(spark, root, "documents").select("doc_id", "text"))

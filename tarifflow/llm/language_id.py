"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts become code points, lower-cased, with one blank in place of each
character that isn't a letter. Every run of one to three of them that holds a
letter is an n-gram and hashes to one of ``BUCKETS`` features. Training counts features
for each language where the texts lie and adds the counts up in Spark, so all
labelled texts take part. Scoring sends the matrix of log-probabilities to
the workers, languages by ``BUCKETS`` numbers, and sums its rows over the
n-grams of each text.
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow.llm.arrays import text_chunks
from tarifflow.sources.tables import read_table

BITS = 16
BUCKETS = 1 << BITS
#: The feature of what isn't an n-gram; it says nothing about a language.
NOTHING = 0
SIZES = (1, 2, 3)
#: Added to each count, so that an n-gram unseen in a language isn't impossible.
SMOOTHING = 0.5
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """The lower-case letter for each code point, 0 where it isn't a letter."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for point in range(sys.maxunicode + 1):
        letter = chr(point)
        if letter.isalpha():
            table[point] = ord(letter.lower()[0])
    return table


def _ngrams(chunk) -> tuple[list[np.ndarray], np.ndarray]:
    """For each size of n-gram the feature at every character, ``NOTHING`` where
    it has no letter or runs into the next row; and where each row begins."""
    points, begins = chunk.characters()
    letters = _letters()[points]
    found, value = [], np.zeros(len(letters), np.uint64)
    for size in SIZES:
        value[:len(letters) - size + 1] *= np.uint64(0x1F123BB5)
        value[:len(letters) - size + 1] += letters[size - 1:]
        features = ((value * np.uint64(0x9E3779B97F4A7C15 + 2 * size)) >> np.uint64(64 - BITS)).astype(np.int64)
        for back in range(1, size):
            features[np.maximum(begins[1:] - back, begins[:-1])[np.diff(begins) > 0]] = NOTHING
        found.append(features)
    return found, begins


def train(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages, and their log-probabilities by feature with the prior in the
    last row, from columns ``text`` and ``lang``.

    Rows with a null text or language teach nothing. Without any others the
    list of languages is empty.
    """
    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for chunk in text_chunks(batch.column("text")):
                ngrams, begins = _ngrams(chunk)
                for lang in set(langs[chunk.first:chunk.last]):
                    total = totals.setdefault(lang, np.zeros(BUCKETS + 1, np.int64))
                    mine = np.array([x == lang for x in langs[chunk.first:chunk.last]])
                    total[BUCKETS] += mine.sum()
                    here = np.repeat(mine, np.diff(begins))
                    for features in ngrams:
                        total[:BUCKETS] += np.bincount(features[here], minlength=BUCKETS)
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen)), pa.array(seen), pa.array(total[seen])], ["lang", "feature", "n"])

    counted = (docs.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
               .mapInArrow(count, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    langs = sorted(counted["lang"].unique())
    if not langs:
        return [], np.zeros((BUCKETS + 1, 0))
    matrix = np.zeros((BUCKETS + 1, len(langs)))
    matrix[counted["feature"], np.searchsorted(langs, counted["lang"])] = counted["n"]
    features = matrix[:BUCKETS] + SMOOTHING
    features[NOTHING] = features.sum(axis=0) - features[NOTHING]
    return langs, np.log(np.vstack([features / features[NOTHING], matrix[BUCKETS:] / matrix[BUCKETS].sum()]))


def predict(docs: DataFrame, langs: list[str], log_probability: np.ndarray) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the probability of that language.

    A text that is null or has no letter, or a model without languages, gives
    ``und`` with score 0. Equal scores go to the first language by name.
    """
    model = docs.sparkSession.sparkContext.broadcast((langs, log_probability))

    def score(batches):
        names, matrix = model.value
        names = np.array([*names, UNKNOWN], dtype=object)
        columns = np.ascontiguousarray(matrix.T)
        for batch in batches:
            best, sure = np.full(batch.num_rows, len(names) - 1), np.zeros(batch.num_rows)
            for chunk in text_chunks(batch.column("text")) if len(names) > 1 else ():
                total = np.tile(matrix[BUCKETS], (chunk.last - chunk.first, 1))
                known = np.zeros(len(total), bool)
                ngrams, begins = _ngrams(chunk)
                filled = np.flatnonzero(np.diff(begins))
                if len(filled):
                    for features in ngrams:
                        for k, column in enumerate(columns):
                            total[filled, k] += np.add.reduceat(column[features], begins[filled])
                    known[filled] = np.maximum.reduceat(ngrams[0], begins[filled]) != NOTHING
                odds = np.exp(total - total.max(axis=1, keepdims=True))
                rows = np.arange(chunk.first, chunk.last)[known]
                best[rows] = total[known].argmax(axis=1)
                sure[rows] = 1 / odds[known].sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(sure)], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, lang_pred string, score double")


def in_held_out_fold(doc_id) -> F.Column:
    """Whether a document is kept out of training, by a checksum of its id."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two of three folds."""
    docs = read_table(spark, root, "documents")
    model = train(docs.where(~in_held_out_fold(F.col("doc_id"))))
    return predict(docs, *model).select("doc_id", in_held_out_fold(F.col("doc_id")).alias("held_out"), "lang_pred", "score")

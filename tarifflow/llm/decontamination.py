"""Finds benchmark items in documents, also paraphrased ones, by latent semantic retrieval.

Texts are read in overlapping passages, each a TF-IDF vector over hashed
words. A randomised singular value decomposition, computed where the passages
lie, gives the few directions that tell passages apart best. In them every
passage of every document is compared with every benchmark passage by cosine.
What comes near is checked word by word: the longest common subsequence has
to hold most of the item, or a good part of it and the item's answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow.llm.arrays import WordScanner, text_chunks, word_bytes
from tarifflow.sources.tables import read_table

#: Words in a passage; the next one begins half as many further on.
PASSAGE = 32
BITS = 14
WORDS = 1 << BITS
#: Latent directions.
RANK = 64
#: Directions are fitted in so many tasks, or in more that read so many documents each. Every task sends a matrix.
FIT_TASKS, FIT_TEXTS = 16, 4096
#: Parts that the words are dealt into where the tasks' matrices are summed.
SUMS = 256
#: Words whose passages are added up at once.
PIECE = 1 << 20
COSINE = 0.4
#: Items of up to so many words are also looked for in passages half as long, which they fill.
SHORT = 24
#: Share of the item's words, in order, that prove it alone, or with its answer.
VERBATIM, PARAPHRASE = 0.8, 0.6
#: Words in a block, and 64-bit numbers in its signature, where each word sets a bit.
BLOCK, SIGNATURE = 16, 8
#: Closing words that stand for the answer of an item without one.
ANSWER = 5

_SCANNER = WordScanner(word_bytes(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])))


def _texts(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each chunk: its first row, the hashes of its words in lower case, and where each row's begin."""
    for chunk in text_chunks(pc.utf8_lower(column)):
        yield chunk.first, *_SCANNER.scan(chunk)


def _buckets(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - BITS)).astype(np.int64)


def _passages(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first word and end of each passage; the last of a row may be shorter."""
    counts = np.diff(rows)
    each = np.where(counts > 0, np.maximum(1, -(-(counts - PASSAGE // 2) // (PASSAGE // 2))), 0)
    row = np.repeat(np.arange(len(counts)), each)
    begins = rows[row] + PASSAGE // 2 * (np.arange(len(row)) - np.repeat(np.cumsum(each) - each, each))
    return row, begins, np.minimum(begins + PASSAGE, rows[row + 1])


def _latent_passages(words: np.ndarray, rows: np.ndarray, latent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum of the words' latent vectors for each passage, and for each short
    one. ``latent`` has a last row of zeros."""
    half, counts = PASSAGE // 2, np.diff(rows)
    halves = -(-counts // half)
    firsts = np.cumsum(halves) - halves
    at = np.full(halves.sum() * half, len(latent) - 1)
    at[np.arange(len(words)) + np.repeat(firsts * half - rows[:-1], counts)] = _buckets(words)
    at = at.reshape(-1, half // 2)
    quarters = latent[at[:, 0]]
    for k in range(1, half // 2):
        quarters += latent[at[:, k]]
    sums = quarters[::2] + quarters[1::2]
    # A passage is two halves, or one where the text has no more.
    joined = sums.copy()
    joined[:-1] += sums[1:]
    lasts = (firsts + halves - 1)[halves > 0]
    joined[lasts] = sums[lasts]
    return np.delete(joined, lasts[halves[halves > 0] > 1], axis=0), np.delete(quarters[:-1] + quarters[1:], 2 * lasts[:-1] + 1, axis=0)


def _short_passages(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first word and end of each passage half as long, which begin twice as often."""
    quarter, counts = PASSAGE // 4, np.diff(rows)
    each = np.maximum(0, 2 * -(-counts // (2 * quarter)) - 1)
    row = np.repeat(np.arange(len(counts)), each)
    begins = rows[row] + quarter * (np.arange(len(row)) - np.repeat(np.cumsum(each) - each, each))
    return row, begins, np.minimum(begins + 2 * quarter, rows[row + 1])


def word_weights(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency of each hashed word over all rows of ``text``."""
    def count(batches):
        total, size = np.zeros(WORDS, np.int64), 0
        for batch in batches:
            size += batch.num_rows
            for _, words, rows in _texts(batch.column("text")):
                row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
                total += np.bincount(np.unique((row << BITS) | _buckets(words)) & (WORDS - 1), minlength=WORDS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(seen, -1)), pa.array(np.append(total[seen], size))], ["word", "n"])

    found = texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(WORDS + 1)
    counts[found["word"]] = found["n"]
    return np.log((1 + counts[-1]) / (1 + counts[:-1])) + 1e-3


def _sketches(words: np.ndarray, rows: np.ndarray, weights: np.ndarray, idf: np.ndarray, sketch: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and half passage of each word, and for each half the sum of its
    passages' TF-IDF vectors times a matrix.

    ``sketch`` is that matrix with each row times its word's ``idf``; both have
    a last row of zeros. A passage is two halves, or one where the text has no
    more, so that each half is read once.
    """
    half, counts = PASSAGE // 2, np.diff(rows)
    halves = -(-counts // half)
    firsts = np.cumsum(halves) - halves
    bucket = _buckets(words)
    place = np.arange(len(words)) + np.repeat(firsts * half - rows[:-1], counts)
    at = np.full(halves.sum() * half, WORDS)
    at[place] = bucket
    at = at.reshape(-1, half)
    sums, squares = sketch[at[:, 0]], (idf ** 2)[at].sum(axis=1)
    for k in range(1, half):
        sums += sketch[at[:, k]]
    begins, lasts = firsts[halves > 0], (firsts + halves - 1)[halves > 0]
    after = np.ones(len(sums), bool)
    after[lasts] = False
    after = np.flatnonzero(after)
    passages, norms = sums.copy(), squares.copy()
    passages[after] += sums[after + 1]
    norms[after] += squares[after + 1]
    scale = np.repeat(weights, halves) / norms
    scale[lasts[lasts > begins]] = 0
    passages *= scale[:, None].astype(np.float32)
    # Each half gets back what the passages that hold it have.
    back = passages.copy()
    back[after + 1] += passages[after]
    return bucket, place // half, back


def _add_by_word(total: np.ndarray, found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
    """Add to each word's row of ``total`` what the halves that hold the word have (see :func:`_sketches`)."""
    sizes = np.cumsum([0] + [len(back) for *_, back in found])
    word = np.concatenate([bucket for bucket, *_ in found])
    half = np.concatenate([half + size for (_, half, _), size in zip(found, sizes)])
    back = np.concatenate([*(back for *_, back in found), np.zeros((1, total.shape[1]), np.float32)])
    # A word's halves are summed in rows of 16, the last one filled up with zeros.
    counts = np.bincount(word, minlength=len(total))
    lines = -(-counts // 16)
    firsts = np.cumsum(lines) - lines
    at = np.full(lines.sum() * 16, len(back) - 1)
    at[np.arange(len(word)) + np.repeat(16 * firsts - np.cumsum(counts) + counts, counts)] = half[np.argsort(word.astype(np.uint16), kind="stable")]
    at = at.reshape(-1, 16)
    sums = back[at[:, 0]]
    for k in range(1, 16):
        sums += back[at[:, k]]
    held = np.flatnonzero(counts)
    total[held] += np.add.reduceat(sums, firsts[held])


def latent_directions(texts: DataFrame, idf: np.ndarray, rank: int = RANK) -> np.ndarray:
    """The ``rank`` leading right singular vectors of the TF-IDF matrix of all
    passages, from columns ``text`` and ``weight``.

    Each is divided by its singular value. What all passages have in common,
    such as the language, then counts no more than what sets them apart. The
    texts are read once: the matrix's product with random vectors holds the
    directions and, with those vectors, their singular values.
    """
    chance = np.random.default_rng(11).standard_normal((WORDS, rank)).astype(np.float32)
    sketch = np.vstack([idf[:, None] * chance, np.zeros(rank)]).astype(np.float32)
    sent = texts.sparkSession.sparkContext.broadcast((np.append(idf, 0.0), sketch))

    def multiply(batches):
        idf, sketch = sent.value
        total, found = np.zeros((WORDS, rank)), []
        for batch in batches:
            weights = batch.column("weight").to_numpy()
            for first, words, rows in _texts(batch.column("text")):
                if len(words):
                    found.append(_sketches(words, rows, weights[first:first + len(rows) - 1], idf, sketch))
                if sum(len(bucket) for bucket, *_ in found) >= PIECE:
                    _add_by_word(total, found)
                    found = []
        if found:
            _add_by_word(total, found)
        total *= idf[:-1, None]
        # Only the words that this task has seen travel to where they are summed.
        for part in range(SUMS):
            held = part + SUMS * np.flatnonzero(total[part::SUMS].any(axis=1))
            if len(held):
                yield batch_of(part, held, total[held])

    def batch_of(part, held, values):
        return pa.RecordBatch.from_arrays([pa.array([part]), pa.array([held.tobytes()]), pa.array([values.astype(np.float32).tobytes()])], ["part", "words", "sums"])

    def add(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        total = np.zeros((WORDS // SUMS, rank))
        for held, sums in zip(table.column("words"), table.column("sums")):
            total[np.frombuffer(held.as_py(), np.int64) // SUMS] += np.frombuffer(sums.as_py(), np.float32).reshape(-1, rank)
        return pa.Table.from_batches([batch_of(part, np.arange(part, WORDS, SUMS), total)])

    schema, product = "part long, words binary, sums binary", np.zeros((WORDS, rank))
    for r in texts.mapInArrow(multiply, schema).groupBy("part").applyInArrow(add, schema).collect():
        product[np.frombuffer(r["words"], np.int64)] = np.frombuffer(r["sums"], np.float32).reshape(-1, rank)
    sent.destroy()
    core = chance.T.astype(float) @ product
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    kept = values > 1e-6 * max(values.max(), 1e-9)
    directions, singular, _ = np.linalg.svd(product @ (vectors[:, kept] / np.sqrt(values[kept])), full_matrices=False)
    kept = singular > 1e-3 * max(singular.max(initial=0.0), 1e-9)
    return directions[:, kept] / singular[kept]


def common_words(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence."""
    places: dict[int, int] = {}
    for k, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << k
    full = row = (1 << len(a)) - 1
    for word in b:
        if match := row & places.get(word, 0):
            row = (row + match | row - match) & full
    return len(a) - row.bit_count()


def _signatures(words: np.ndarray) -> np.ndarray:
    """For each block of words, a set of bits with one for each of its words."""
    blocks = np.zeros(-(-len(words) // BLOCK) * SIGNATURE, np.uint64)
    at = np.arange(len(words)) // BLOCK * SIGNATURE + (words >> np.uint64(6)).astype(np.int64) % SIGNATURE
    np.bitwise_or.at(blocks, at, np.uint64(1) << (words & np.uint64(63)))
    return blocks.reshape(-1, SIGNATURE)


def _may_hold(blocks: np.ndarray, begins: np.ndarray, ends: np.ndarray, item: np.ndarray, wanted: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether each stretch of words may hold ``PARAPHRASE`` of its item's words.

    ``wanted`` has each item's signature. A bit that no block of the stretch
    has is a word that isn't there, so no stretch that holds enough is lost.
    """
    first, last = begins // BLOCK, (ends - 1) // BLOCK
    # Two runs of 2^power blocks, which may overlap, cover a stretch.
    power = np.frexp((last - first + 1).astype(float))[1] - 1
    missing = np.zeros(len(item), np.int64)
    for k in range(power.max(initial=-1) + 1):
        if k:
            blocks = np.vstack([blocks[:-(1 << k - 1)] | blocks[1 << k - 1:], blocks[-(1 << k - 1):]])
        now = np.flatnonzero(power == k)
        one, other, asked = first[now], last[now] + 1 - (1 << k), item[now]
        for part in range(SIGNATURE):
            missing[now] += np.bitwise_count(wanted[asked, part] & ~(blocks[one, part] | blocks[other, part]))
    return sizes[item] - missing >= PARAPHRASE * sizes[item]


def _queries(items: list) -> tuple[list, np.ndarray, np.ndarray]:
    """Words, distinct words and answer of each item; all passages' words with their ends; and the item of each passage."""
    words_of = lambda text: next((w.tolist() for _, w, _ in _texts(pa.array([text]))), [])
    known = []
    for item in items:
        words = words_of(item["text"])
        known.append((item["item_id"], words, frozenset(words), words_of(item["answer"]) if item["answer"] else words[-ANSWER:]))
    parts = [(k, p) for k, (_, words, *_) in enumerate(known) if words for p in np.array_split(np.array(words, np.uint64), max(1, round(len(words) / PASSAGE)))]
    return known, [p for _, p in parts], np.array([k for k, _ in parts], np.int64)


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``cosine``, ``overlap`` (share of the item's words
    in the longest common subsequence) and ``answered`` for each document and
    the items it holds.

    ``items`` has ``item_id`` and ``text``, perhaps ``answer``; it is the query
    set, small enough for every task. Items and documents without words match
    nothing. Of ``docs`` only ``doc_id`` and ``text`` are read.
    """
    schema = "doc_id long, item_id long, cosine double, overlap double, answered boolean"
    answer = F.col("answer") if "answer" in items.columns else F.lit(None).cast("string")
    rows = items.select(F.col("item_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), answer.alias("answer")).distinct().collect()
    known, parts, owner = _queries(rows)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    if not parts:
        return docs.sparkSession.createDataFrame([], schema)
    idf = word_weights(docs)
    total = max(1, docs.count())
    # The items weigh as much as the documents, so that their words shape the directions too.
    asked = items.select("text", F.lit(10.0 * total / len(rows)).alias("weight"))
    texts = docs.select("text", F.lit(1.0).alias("weight")).unionAll(asked)
    latent = idf[:, None] * latent_directions(texts.coalesce(max(FIT_TASKS, total // FIT_TEXTS)), idf)
    ask = np.stack([latent[_buckets(p)].sum(axis=0) for p in parts])
    ask /= np.maximum(np.linalg.norm(ask, axis=1, keepdims=True), 1e-12)
    short = np.array([len(p) <= SHORT for p in parts])
    sizes = np.array([len(words) for _, words, *_ in known])
    wanted = np.stack([np.bitwise_or.reduce(_signatures(np.array(words, np.uint64)), axis=0) for _, words, *_ in known])
    # Tasks gather the words' vectors by row, so each has to lie in one piece.
    latent = np.ascontiguousarray(np.vstack([latent, np.zeros(latent.shape[1])]), np.float32)
    model = docs.sparkSession.sparkContext.broadcast((latent, ask.astype(np.float32), owner, short, known, sizes, wanted))

    def search(batches):
        latent, ask, owner, short, known, sizes, wanted = model.value
        for batch in batches:
            ids, found = batch.column("doc_id"), {}
            for first, words, rows in _texts(batch.column("text")):
                if not len(words):
                    continue
                blocks = _signatures(words)
                long_vectors, short_vectors = _latent_passages(words, rows, latent)
                for (row, begins, ends), vectors, asked, owners in ((_passages(rows), long_vectors, ask, owner), (_short_passages(rows), short_vectors, ask[short], owner[short])):
                    if not len(asked):
                        continue
                    near = vectors @ asked.T
                    near /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)
                    passage, query = np.nonzero(near >= COSINE)
                    place, reach = row[passage], sizes[owners[query]]
                    starts, stops = np.maximum(rows[place], begins[passage] - reach), np.minimum(rows[place + 1], ends[passage] + reach)
                    for k in np.flatnonzero(_may_hold(blocks, starts, stops, owners[query], wanted, sizes)):
                        item, words_of_item, distinct, answer = known[owners[query[k]]]
                        key, cosine = (first + place[k], item), float(near[passage[k], query[k]])
                        if found.get(key, (0, 0))[1] >= 1:
                            continue
                        around = words[starts[k]:stops[k]].tolist()
                        # Words that aren't there at all can't be in common.
                        if len(words_of_item) - len(distinct.difference(around)) < PARAPHRASE * len(words_of_item):
                            continue
                        overlap = common_words(words_of_item, around) / len(words_of_item)
                        if overlap >= PARAPHRASE:
                            answered = common_words(answer, around) >= max(1, len(answer) - 1)
                            if overlap >= VERBATIM or answered:
                                found[key] = max(found.get(key, (0, 0, False)), (cosine, overlap, answered), key=lambda f: f[1])
            if found:
                at, values = pa.array([int(k[0]) for k in found]), list(zip(*found.values()))
                yield pa.RecordBatch.from_arrays([ids.take(at), pa.array([k[1] for k in found], pa.int64()), *(pa.array(v) for v in values)],
                                                 ["doc_id", "item_id", "cosine", "overlap", "answered"])

    return docs.mapInArrow(search, schema)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))

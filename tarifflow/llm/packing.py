"""Packs documents into training sequences of fixed length, shortest pack first.

Documents are cut into pieces of at most the sequence length. Only the
histogram of piece lengths, with no more entries than that length, comes to
Spark's driver. There, lengths are placed from the longest down, each into the
packs with the most room, counting packs with the same content as one
pattern. Pieces then find their place by rank: pieces are numbered by length,
and each pattern takes a run of the numbers of each of its lengths.
"""

from __future__ import annotations

import heapq
import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow.llm.arrays import text_chunks
from tarifflow.llm.pretokens import PretokenEncoder, definition_of
from tarifflow.operators.ordering import renumber
from tarifflow.sources.snapshot import stage
from tarifflow.sources.tables import read_table

SEQUENCE = 4096
#: Token that ends each document.
END = 2
#: Bytes of text whose distinct words are looked up together.
TOKENIZED_BYTES = 1 << 20


def token_pieces(docs: DataFrame, tokenizer: str, end: int = END, limit: int = SEQUENCE) -> DataFrame:
    """The tokens of each document and the id ``end``, cut every ``limit`` tokens.

    Columns: ``doc_id``, ``start`` (tokens before the piece), ``length``,
    ``doc_tokens`` and ``ids`` (unsigned 32-bit little-endian numbers). A null
    text is empty and gives one piece that holds only ``end``.
    """
    definition = docs.sparkSession.sparkContext.broadcast(definition_of(tokenizer))

    def cut(batches):
        encoder, last = PretokenEncoder(definition.value), np.array([end], "<u4")
        for batch in batches:
            for chunk in text_chunks(batch.column("text"), TOKENIZED_BYTES):
                ids, begins = encoder.encode(chunk)
                whole = encoder.whole_rows(chunk)
                rows, starts, totals, pieces = [], [], [], []
                for row, (a, b) in enumerate(zip(begins[:-1], begins[1:])):
                    own = np.append(np.array(whole[row], "<u4") if row in whole else ids[a:b], last)
                    for start in range(0, len(own), limit):
                        rows.append(chunk.first + row)
                        starts.append(start)
                        totals.append(len(own))
                        pieces.append(own[start:start + limit].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(rows)), pa.array(starts, pa.int64()), pa.array([len(p) // 4 for p in pieces], pa.int64()),
                     pa.array(totals, pa.int64()), pa.array(pieces, pa.binary())], ["doc_id", "start", "length", "doc_tokens", "ids"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(cut, "doc_id long, start long, length long, doc_tokens long, ids binary"))


def pack_lengths(counts: dict[int, int], limit: int) -> list[tuple[int, dict[int, int]]]:
    """How many packs there are of each pattern, and how often a pattern holds each length."""
    packs: dict[int, list[tuple[int, dict[int, int]]]] = defaultdict(list)
    rooms: list[int] = []
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            while rooms and not packs[-rooms[0]]:
                heapq.heappop(rooms)
            room = -rooms[0] if rooms and -rooms[0] >= length else limit
            if room < limit:
                number, pattern = packs[room].pop()
                used = min(number, left)
                if used < number:
                    packs[room].append((number - used, pattern))
                copies = min(room // length, left // used)
            else:
                copies, pattern = min(limit // length, left), {}
                used = left // copies
            heapq.heappush(rooms, copies * length - room)
            packs[room - copies * length].append((used, pattern | {length: pattern.get(length, 0) + copies}))
            left -= used * copies
    return [pack for same_room in packs.values() for pack in same_room]


def place(pieces: DataFrame, limit: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each row of ``pieces``, which has a
    ``length`` of 1 to ``limit``, ``doc_id`` and ``start``. Other columns stay."""
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    ranks = dict(zip(sorted(counts), np.cumsum([0, *(counts[k] for k in sorted(counts))]).tolist()))
    runs, sequence = [], 0
    for number, pattern in pack_lengths(counts, limit):
        offset = 0
        for length, copies in pattern.items():
            runs.append((ranks[length], length, copies, sequence, offset))
            ranks[length] += number * copies
            offset += length * copies
        sequence += number
    table = np.array(sorted(runs), np.int64).reshape(-1, 5).T
    runs_of = pieces.sparkSession.sparkContext.broadcast(table)

    def find(batches):
        first, length, copies, sequence, offset = runs_of.value
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            run = np.searchsorted(first, rank, "right") - 1
            within = rank - first[run]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence[run] + within // copies[run]), pa.array(offset[run] + within % copies[run] * length[run])],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return renumber(pieces, ["length", "doc_id", "start"], "rank").mapInArrow(find, f"{schema}, sequence_id long, offset long")


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place of every piece of every document, with a checksum of its token ids."""
    pieces = token_pieces(read_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return place(stage(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"), "pieces"))

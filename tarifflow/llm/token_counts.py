"""Token counts with a whole-token shortcut.

Before the job starts, every string of the vocabulary is encoded alone; those
that come back as one token are proven whole. Workers then count a pre-token
that is among them as one without merging anything, and merge only the rest,
each distinct one once.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow.llm.arrays import span_hashes, text_chunks
from tarifflow.llm.pretokens import REMEMBERED, PretokenEncoder, definition_of
from tarifflow.sources.tables import read_table

#: Tokens that fit the context window the counts are compared with.
WINDOW = 1024


def whole_tokens(encoder: PretokenEncoder) -> np.ndarray:
    """Sorted hashes of the vocabulary strings that encode alone as one token."""
    tokenizer = encoder.tokenizer
    texts = tokenizer.decode_batch([[k] for k in range(tokenizer.get_vocab_size())], skip_special_tokens=False)
    texts = [t for t in texts if t and "�" not in t and t not in encoder.specials]
    proven = [t for t, e in zip(texts, tokenizer.encode_batch_fast(texts, add_special_tokens=False)) if len(e.ids) == 1]
    points = np.frombuffer("".join(proven).encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
    ends = np.cumsum([len(t) for t in proven])
    return np.unique(span_hashes(points, np.concatenate(([0], ends[:-1])), ends))


def count_tokens(docs: DataFrame, tokenizer: str, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more
    tokens than ``window``) for each row; a null text counts as empty.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file, read here
    only. No begin or end tokens are added, nothing is truncated.
    """
    definition = definition_of(tokenizer)
    known = docs.sparkSession.sparkContext.broadcast((definition, whole_tokens(PretokenEncoder(definition))))

    def count(batches):
        definition, whole = known.value
        encoder, merged = PretokenEncoder(definition), {}
        for batch in batches:
            sizes, totals = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            for chunk in text_chunks(batch.column("text")):
                found = encoder.pretokens(chunk)
                hashes = found.hashes
                counts = np.ones(len(hashes), np.int64)
                rest = np.flatnonzero(whole[np.minimum(np.searchsorted(whole, hashes), len(whole) - 1)] != hashes)
                if len(merged) > REMEMBERED:
                    merged.clear()
                new = np.array([k for k, h in zip(rest.tolist(), hashes[rest].tolist()) if h not in merged], np.int64)
                merged.update(zip(hashes[new].tolist(), map(len, encoder.merge(found.texts(new)))))
                counts[rest] = [merged[h] for h in hashes[rest].tolist()]
                before = np.concatenate(([0], np.cumsum(counts[found.which])))
                here = slice(chunk.first, chunk.last)
                sizes[here], totals[here] = np.diff(chunk.offsets), np.diff(before[found.rows])
                for row, ids in encoder.whole_rows(chunk).items():
                    totals[chunk.first + row] = len(ids)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes), pa.array(totals)], ["doc_id", "n_bytes", "n_tokens"])

    return (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > window))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document, with the 50k byte-level vocabulary in ``$TOKENIZER_DIR``."""
    return count_tokens(read_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

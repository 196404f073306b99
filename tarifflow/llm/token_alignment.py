"""Aligns the tokens of two tokenizers over the same texts.

Both token sequences spell the same bytes. Where a token of each ends at the
same byte, a group ends, and the tokens of a group stand for each other. The
two lists of ends are merged along equal-work pieces: a binary search on each
diagonal of the merge finds where both lists have to be cut, so that every
piece can be merged for itself, and groups that cross a cut are stitched.
A document's tokens are encoded, merged and linked where its text lies; only
counts of linked id pairs move between machines.
"""

from __future__ import annotations

import gc
import hashlib
import json
import os
from collections.abc import Callable
from functools import cache
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from tarifflow.llm.arrays import Chunk, span_hashes, text_chunks
from tarifflow.llm.pretokens import REMEMBERED, WHITE_SPACE, Pretokens, byte_letters, definition_of
from tarifflow.sources.snapshot import stage
from tarifflow.sources.tables import read_table

#: Ends of both lists that one piece of a merge holds.
PIECE = 1 << 16
#: Id pairs, about 30 bytes each, that may be sent to every machine.
SENT_PAIRS = 2_000_000
GROUPS = "doc_id long, a_ids binary, b_ids binary, a_sizes binary, b_sizes binary"


def split_words(chunk: Chunk) -> Pretokens:
    """The chunk's texts cut before each blank that doesn't follow white space.
    Neither tokenizer has a token that goes over such a place."""
    points, begins = chunk.characters()
    blanks = np.flatnonzero(points == 32)
    first = np.zeros(len(points), bool)
    first[blanks[~np.isin(points[blanks - 1], WHITE_SPACE)]] = True
    first[begins[:-1][np.diff(begins) > 0]] = True
    starts = np.flatnonzero(first)
    ends = np.append(starts[1:], len(points))
    hashes, at, which = np.unique(span_hashes(points.astype(np.uint64) + np.uint64(1), starts, ends), return_index=True, return_inverse=True)
    return Pretokens(hashes, which, np.searchsorted(starts, begins), points, starts[at], ends[at])


class ByteVocabulary:
    """A byte-level BPE tokenizer to which its special strings are ordinary text.

    Its merges come in the order of their ids, so the ids themselves rank them.
    """

    #: How the tokenizer splits texts before it merges.
    SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

    def __init__(self, definition: str):
        settings = json.loads(definition)
        model, kind = settings["model"], settings.get("pre_tokenizer") or {}
        specials = {t["content"] for t in settings["added_tokens"]}
        ids = {piece: k for piece, k in model["vocab"].items() if piece not in specials}
        merged = [ids["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if (model["type"], kind.get("type"), kind.get("add_prefix_space"), settings.get("normalizer")) != ("BPE", "ByteLevel", False, None) or merged != sorted(merged):
            raise ValueError("a byte-level BPE tokenizer without normalizer and prefix space, with merges in order, is needed")
        letters = {chr(letter): byte for byte, letter in ({b: b for b in range(256)} | byte_letters()).items()}
        self.spelling = np.array([b""] * (max(ids.values()) + 1), object)
        for piece, k in ids.items():
            self.spelling[k] = bytes(letters[c] for c in piece)
        self.encoding = Encoding("bytes", pat_str=self.SPLIT, mergeable_ranks={self.spelling[k]: k for k in ids.values()}, special_tokens={})

    def encode(self, words: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(word) for word in words]


class PieceVocabulary:
    """A sentencepiece model that keeps texts as they are and has no piece with a
    blank after another character."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        pieces = self.model.id_to_piece(list(range(self.model.get_piece_size())))
        if any("▁" in p.lstrip("▁") for p in pieces) or "".join(self.model.encode("a  ﬁ ", out_type=str)) != "▁a▁▁ﬁ▁":
            raise ValueError("a model that neither normalizes texts nor joins words is needed")
        self.spelling = np.array([bytes([int(p[1:-1], 16)]) if self.model.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)], object)

    def encode(self, words: list[str]) -> list[list[int]]:
        # The model puts a blank before what it encodes, unless that is nothing.
        blank = [self.model.piece_to_id("▁")]
        return [ids or blank for ids in self.model.encode([word[1:] for word in words], num_threads=1)]


class WordCache:
    """Token ids of texts by both vocabularies; each distinct word is encoded once."""

    def __init__(self, definition: str, model: bytes):
        self.vocabularies = ByteVocabulary(definition), PieceVocabulary(model)
        self.lengths = [np.array([len(s) for s in v.spelling]) for v in self.vocabularies]
        self.known: dict[int, tuple[bytes, bytes]] = {}

    def encode(self, words: Pretokens) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each vocabulary the ids of all rows one after the other, and where each row begins."""
        keys = words.hashes.tolist()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [k for k, h in enumerate(keys) if h not in self.known]
        if new:
            texts = words.texts(np.array(new))
            self.known.update(zip([keys[k] for k in new], zip(*[[pack(f"<{len(ids)}I", *ids) for ids in v.encode(texts)] for v in self.vocabularies])))
        found = []
        for pieces in zip(*[self.known[h] for h in keys]):
            lengths = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
            flat, begins = np.frombuffer(b"".join(pieces), np.uint32), np.cumsum(lengths) - lengths
            before = np.concatenate(([0], np.cumsum(lengths[words.which])))
            found.append((flat[np.repeat(begins[words.which] - before[:-1], lengths[words.which]) + np.arange(before[-1])], before[words.rows]))
        return found


def cuts(a: np.ndarray, b: np.ndarray, piece: int) -> tuple[np.ndarray, np.ndarray]:
    """Where ``a`` and ``b``, both ascending, are cut so that the merge of each
    piece has ``piece`` members (the last one fewer); of equals, ``a`` comes first."""
    diagonals = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        # On the diagonal, a's member belongs before the cut if b's isn't smaller.
        before = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonals - 1 - middle, 0, len(b) - 1)])
        low, high = np.where(before, middle + 1, low), np.where(open_ & ~before, middle, high)
    return low, diagonals - low


def meeting_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and in ``b``, both strictly ascending, of the values that are in both."""
    at_a, at_b = cuts(a, b, piece)
    found = []
    for a0, a1, b0, b1 in zip(at_a[:-1], at_a[1:], at_b[:-1], at_b[1:]):
        # A value may lie on both sides of the cut before this piece.
        if a0 and b0 < len(b) and a[a0 - 1] == b[b0]:
            found.append(([a0 - 1], [b0]))
        if a0 < a1 and b0 < b1:
            near = np.minimum(np.searchsorted(b[b0:b1], a[a0:a1]), b1 - b0 - 1) + b0
            same = np.flatnonzero(b[near] == a[a0:a1])
            found.append((same + a0, near[same]))
    return tuple(np.concatenate([np.zeros(0, np.int64), *part]).astype(np.int64) for part in (zip(*found) if found else ((), ())))


def _aligner(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> Callable:
    """Turns batches of ``doc_id`` and ``text`` (with its blank) into small batches of groups."""
    with open(piece_model, "rb") as file:
        files = docs.sparkSession.sparkContext.broadcast((definition_of(byte_tokenizer), file.read()))

    def encode(batches):
        known = WordCache(*files.value)
        # Many small lists and no cycles: looking for cycles takes a tenth of the time.
        gc.disable()
        try:
            for batch in batches:
                for chunk in text_chunks(batch.column("text")):
                    rows = [[b""] * 4 for _ in range(chunk.first, chunk.last)]
                    if len(chunk.data):
                        raw, ((a, a_rows), (b, b_rows)) = chunk.data.tobytes(), known.encode(split_words(chunk))
                        for k in np.flatnonzero(np.diff(chunk.offsets)):
                            mine = a[a_rows[k]:a_rows[k + 1]], b[b_rows[k]:b_rows[k + 1]]
                            text = raw[chunk.offsets[k]:chunk.offsets[k + 1]]
                            if all(b"".join(v.spelling[ids].tolist()) == text for v, ids in zip(known.vocabularies, mine)):
                                ends = meeting_ends(*[np.cumsum(lengths[ids]) for lengths, ids in zip(known.lengths, mine)])
                                rows[k] = [x.astype("<u4").tobytes() for x in (*mine, *[np.diff(e, prepend=-1) for e in ends])]
                    ids = batch.column("doc_id").slice(chunk.first, chunk.last - chunk.first)
                    yield pa.RecordBatch.from_arrays([ids, *[pa.array(c, pa.binary()) for c in zip(*rows)]], ["doc_id", "a_ids", "b_ids", "a_sizes", "b_sizes"])
        finally:
            gc.enable()

    return encode


def _with_blank(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.when(F.col("text") != "", F.concat(F.lit(" "), "text")).alias("text"))


def align(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """The groups of each row of ``docs`` (``doc_id``, ``text``; other columns go).

    ``a_ids`` and ``b_ids`` hold all token ids of the text after one blank, by
    the byte-level BPE file and by the sentencepiece model; ``a_sizes`` and
    ``b_sizes`` say how many of them each group has. All are little-endian
    unsigned 32-bit numbers. A text that is null or empty, or that either
    tokenizer doesn't spell byte by byte, has no tokens.
    """
    return _with_blank(docs).mapInArrow(_aligner(docs, byte_tokenizer, piece_model), GROUPS)


def linked_pairs(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct id pairs (A's id in the upper 32 bits) that share a group, and
    how many pairs of tokens each stands for."""
    single = (a_sizes == 1) & (b_sizes == 1)
    a_alone, b_alone = np.repeat(single, a_sizes), np.repeat(single, b_sizes)
    groups = np.flatnonzero(~single)
    # An id that a group repeats counts once there, with its number, so that a
    # large group doesn't grow into all pairs of its tokens.
    (a_ids, a_times), (b_ids, b_times) = (
        np.unique(np.repeat(np.arange(len(groups)), sizes[groups]) << 32 | ids[~alone], return_counts=True)
        for ids, sizes, alone in ((a, a_sizes, a_alone), (b, b_sizes, b_alone)))
    begins = np.searchsorted(b_ids >> 32, np.arange(len(groups) + 1))
    partners = np.diff(begins)[a_ids >> 32]
    left = np.repeat(np.arange(len(a_ids)), partners)
    right = np.arange(len(left)) + np.repeat(begins[a_ids >> 32] - np.cumsum(partners) + partners, partners)
    linked = np.concatenate((a[a_alone] << 32 | b[b_alone], (a_ids[left] & 0xFFFFFFFF) << 32 | b_ids[right] & 0xFFFFFFFF))
    pairs, which = np.unique(linked, return_inverse=True)
    times = np.zeros(len(pairs), np.int64)
    np.add.at(times, which, np.concatenate((np.ones(a_alone.sum(), np.int64), a_times[left] * b_times[right])))
    return pairs, times


@cache
def _numerals(end: str) -> np.ndarray:
    return np.array([f"{k}{end}" for k in range(1 << 17)], object)


def _written(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> str:
    """All groups as ``a1,a2|b1;a3|b2``: A's ids and B's ids of each."""
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    names = np.empty(len(a) + len(b), object)
    a_at, b_at = np.arange(len(a)) + np.repeat(b_ends - b_sizes, a_sizes), np.arange(len(b)) + np.repeat(a_ends, b_sizes)
    names[a_at], names[b_at] = _numerals(",")[a], _numerals(",")[b]
    names[a_at[a_ends - 1]], names[b_at[b_ends - 1]] = _numerals("|")[a[a_ends - 1]], _numerals(";")[b[b_ends - 1]]
    return "".join(names.tolist())[:-1]


def describe(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """Numbers of tokens, groups and links of each row that :func:`align` gives,
    a digest of its groups, and its linked id pairs with their numbers."""
    groups = _aligner(docs, byte_tokenizer, piece_model)

    def count(batches):
        for batch in groups(batches):
            rows = []
            for packed in zip(*[batch.column(c).to_pylist() for c in ("a_ids", "b_ids", "a_sizes", "b_sizes")]):
                a, b, a_sizes, b_sizes = (np.frombuffer(x, "<u4").astype(np.int64) for x in packed)
                pairs, times = linked_pairs(a, b, a_sizes, b_sizes)
                digest = hashlib.sha256(_written(a, b, a_sizes, b_sizes).encode()).hexdigest() if len(a) else ""
                rows.append((len(a), len(b), len(a_sizes), int(times.sum()), digest, pairs, times))
            kinds = [pa.int64()] * 4 + [pa.string()] + [pa.list_(pa.int64())] * 2
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)]], names)

    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"]
    return _with_blank(docs).mapInArrow(count, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>")


def pair_counts(linked: DataFrame) -> DataFrame:
    """``pair``, the number ``n`` of rows that hold it linked, and whether it is
    the ``best`` pair of its A id, ties included."""
    counts = linked.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    # An A id has no more partners than the other vocabulary has entries.
    of_a = Window.partitionBy(F.shiftright("pair", 32))
    return counts.withColumn("best", F.col("n") == F.max("n").over(of_a))


def score_links(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """The figures of :func:`describe` for each row, with ``n_best``, the links
    whose id pair is its A id's most frequent one, and ``count_sum``, the counts
    of all links' pairs together. Rows with the same ``doc_id`` count each for itself."""
    linked = stage(describe(docs, byte_tokenizer, piece_model).withColumn("row", F.monotonically_increasing_id()), "token_links")
    counts = stage(pair_counts(linked), "token_pair_counts")
    if counts.count() <= SENT_PAIRS:
        counts = F.broadcast(counts)
    links = linked.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", F.col("link.pairs").alias("pair"), "link.times")
    sums = links.join(counts, "pair").groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return linked.join(sums, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", zero("n_best"), zero("count_sum"), "groups_sha256")


def align_documents(spark: SparkSession, root: str) -> DataFrame:
    """How the 50k byte-level and the 32k piece vocabulary in ``$TOKENIZER_DIR``
    stand to each other in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return score_links(read_table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))

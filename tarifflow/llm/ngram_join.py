"""Links documents whose sets of word n-grams overlap almost wholly (Jaccard).

The join is size-aware. A small set is written out as its fixed-size subsets:
two small sets link exactly when the subset they share is large enough, so
equal keys prove a link without another look at the texts. A large set goes
to inverted lists, of which it needs only as many of its rarest n-grams as a
partner must share at least one of. What meets in a list is compared n-gram
by n-gram. The boundary is where the subsets would cost more than the lists.

Documents with equal sets count as one. Within a list or subset key, members
first link to one of them only. Where members then still lie in different
components, those pairs are looked at that can link by how many rarer n-grams
each has, so a large group of near copies costs about as much as its rows.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarifflow.llm.arrays import WordScanner, mix64, text_chunks, word_bytes
from tarifflow.llm.components import connected_components
from tarifflow.sources.snapshot import stage
from tarifflow.sources.tables import read_table

SHINGLE = 4
#: Documents link when their sets' overlap is at least so many hundredths of their union.
PERCENT = 85
#: N-grams are counted by the last bits of their hashes, in so many parts of so many buckets.
PARTS, BUCKETS = 256, 1 << 14
#: N-grams that are counted at once.
COUNTED = 1 << 20
#: What comparing two texts costs, in list or subset entries.
COMPARISON = 40

_SCANNER = WordScanner(word_bytes(b"\x20\t\n\v\f\r"))


def missing(size: int, percent: int) -> int:
    """How many members of a set of ``size`` a linked set may lack."""
    return size * (100 - percent) // 100


def shingle_sets(texts: pa.Array, shingle: int):
    """The sorted hashes of each text's distinct n-grams. A text with fewer
    words has one for all of them, one without words has none."""
    salts = mix64(np.arange(1, shingle + 1, dtype=np.uint64))
    for chunk in text_chunks(texts):
        words, rows = _SCANNER.scan(chunk)
        grams = np.zeros(max(0, len(words) - shingle + 1), np.uint64)
        for k in range(shingle):
            grams += words[k:k + len(grams)] * (salts[k] | np.uint64(1))
        grams = mix64(grams)
        for a, b in zip(rows.tolist()[:-1], rows.tolist()[1:]):
            if b - a >= shingle:
                yield np.unique(grams[a:b - shingle + 1])
            else:
                yield mix64(np.array([np.bitwise_xor.reduce(mix64(words[a:b] + salts[:b - a]))] if b > a else [], np.uint64))


def _node(members: np.ndarray) -> int:
    """One number for a whole set."""
    return int(mix64(np.array([mix64(members ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64) + np.uint64(len(members))]))[0].view(np.int64))


def scan_sets(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id``, the ``node`` of its set, ``n_shingles`` and the set's ``sketch``
    for each document; and rows with a ``part`` of the buckets and how many
    n-grams fell into each (``counts``, whole numbers of the width that the
    largest needs)."""
    columns = {"doc_id": pa.int64(), "node": pa.int64(), "n_shingles": pa.int64(), "sketch": pa.binary(), "part": pa.int64(), "counts": pa.binary()}

    def batch_of(**known):
        rows = len(next(iter(known.values())))
        return pa.RecordBatch.from_arrays([known.get(c, pa.nulls(rows, t)) for c, t in columns.items()], list(columns))

    def describe(batches):
        total, held, size = np.zeros(PARTS * BUCKETS, np.int64), [], 0
        for batch in batches:
            nodes, sizes, sketches = [], [], []
            for members in shingle_sets(batch.column("text"), shingle):
                nodes.append(_node(members))
                sizes.append(len(members))
                sketches.append(sketch(members))
                held.append(_bucket(members))
                size += len(members)
                if size >= COUNTED:
                    total += np.bincount(np.concatenate(held), minlength=len(total))
                    held, size = [], 0
            yield batch_of(doc_id=batch.column("doc_id"), node=pa.array(nodes, pa.int64()), n_shingles=pa.array(sizes, pa.int64()), sketch=pa.array(sketches, pa.binary()))
        if held:
            total += np.bincount(np.concatenate(held), minlength=len(total))
        if total.any():
            counts = [c.astype(np.min_scalar_type(c.max())).tobytes() for c in total.reshape(PARTS, BUCKETS)]
            yield batch_of(part=pa.array(range(PARTS), pa.int64()), counts=pa.array(counts, pa.binary()))

    return docs.mapInArrow(describe, "doc_id long, node long, n_shingles long, sketch binary, part long, counts binary")


def _bucket(members: np.ndarray) -> np.ndarray:
    return (members & np.uint64(PARTS * BUCKETS - 1)).astype(np.int64)


def shingle_levels(counted: DataFrame) -> np.ndarray:
    """For each bucket, how frequent its n-grams are: eight levels for each doubling."""
    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(BUCKETS, np.int64)
        for counts in table.column("counts").to_pylist():
            total += np.frombuffer(counts, f"u{len(counts) // BUCKETS}").astype(np.int64)
        levels = np.minimum(8 * np.log2(1 + total), 255).astype(np.uint8)
        return pa.table({"part": table.column("part")[:1], "levels": pa.array([levels.tobytes()])})

    levels = np.zeros((PARTS, BUCKETS), np.uint8)
    for r in counted.select("part", "counts").groupBy("part").applyInArrow(add, "part long, levels binary").collect():
        levels[r["part"]] = np.frombuffer(r["levels"], np.uint8)
    return levels.ravel()


def choose_boundary(sizes: dict[int, int], percent: int) -> int:
    """Largest size whose sets cost no more as subsets than as list entries."""
    boundary, saved = 0, 0
    best = 0
    for size in range(1, max([s for s in sizes if s <= 40], default=0) + 1):
        subsets = sum(comb(size, k) for k in range(missing(size, percent) + 1))
        saved += sizes.get(size, 0) * (missing(size, percent) + 1 + COMPARISON - subsets)
        if saved >= best:
            boundary, best = size, saved
    return boundary


def set_keys(docs: DataFrame, shingle: int, percent: int, boundary: int, levels: np.ndarray) -> DataFrame:
    """Keys under which linked sets meet: ``key``, ``node``, ``size``, ``shared``,
    the size of the subset that the key stands for, 0 for a list, and ``place``,
    how many rarer n-grams the set has.

    Sets up to ``boundary`` are small. Sets that can still link to a small one
    have subsets as well as lists.
    """
    model = docs.sparkSession.sparkContext.broadcast(levels)

    def keys_of(members, levels):
        size = len(members)
        if size * percent <= boundary * 100:
            for lack in range(missing(size, percent) + 1):
                subsets = np.array(list(combinations(members.tolist(), size - lack)), np.uint64)
                yield mix64(mix64(subsets).sum(axis=1, dtype=np.uint64) + np.uint64(size - lack)), size - lack
        if size > boundary:
            yield members[np.argsort(levels[_bucket(members)], kind="stable")[:missing(size, percent) + 1]], 0

    def write(batches):
        levels = model.value
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                keys, nodes, sizes, shared, places = [], [], [], [], []
                for members in shingle_sets(batch.column("text").slice(at, 1024), shingle):
                    if len(members):
                        node = _node(members)
                        for found, common in keys_of(members, levels):
                            keys.append(found)
                            nodes.append(np.full(len(found), node, np.int64))
                            sizes.append(np.full(len(found), len(members), np.int32))
                            shared.append(np.full(len(found), common, np.int32))
                            places.append(np.arange(len(found), dtype=np.int32))
                if keys:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), *(pa.array(np.concatenate(c)) for c in (nodes, sizes, shared, places))],
                                                     ["key", "node", "size", "shared", "place"])

    return docs.mapInArrow(write, "key long, node long, size int, shared int, place int")


def _enough(overlap, a, b, percent: int):
    return 100 * overlap >= percent * (a + b - overlap)


def _few(apart, percent: int):
    """Whether so many n-grams that only one set has leave the sets linked."""
    return (100 + percent) * apart <= (100 - percent) * (F.col("size_a") + F.col("size_b"))


def _places_fit(percent: int):
    """Whether an n-gram that both sets have stands at places where linked sets
    can have it: what one has more of before or after it, the other lacks."""
    before = F.col("place_a") - F.col("place_b")
    return _few(F.abs(before) + F.abs(F.col("size_a") - F.col("size_b") - before), percent)


def _may_be_first(percent: int):
    """Whether an n-gram can be the rarest that linked sets have in common: all
    before it is then in one of them only. What holds for one that both have
    also holds for the rarer ones that both have."""
    rest = F.col("size_a") - F.col("place_a") - F.col("size_b") + F.col("place_b")
    return _few(F.col("place_a") + F.col("place_b") + F.abs(rest), percent)


def still_possible(met: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of nodes that the lists where they met don't rule out.

    ``met`` has a row for each list that holds both, with each one's ``size``
    and ``place``. Up to the last n-gram that both have in a list, all that only
    one of them has is known; linked sets differ in few.
    """
    alone = F.max("place_a") + F.max("place_b") + 2 - 2 * F.count("*")
    return (met.where(_may_be_first(percent)).groupBy("a", "b", "size_a", "size_b").agg(alone.alias("alone"))
            .where(_few(F.col("alone"), percent)).select("a", "b"))


def sketch(members: np.ndarray) -> bytes:
    """For each of some buckets, whether an odd number of members falls into it.
    Two sets differ in at least as many members as their sketches do in buckets."""
    buckets = 1 << max(9, (4 * len(members)).bit_length())
    held = np.zeros(buckets, np.uint8)  # a byte each, as very long texts have millions of buckets
    np.add.at(held, (members % np.uint64(buckets)).astype(np.int64), np.uint8(1))
    return np.packbits(held & 1, bitorder="little").tobytes()


def differing_buckets(one: bytes, other: bytes) -> int:
    """Buckets in which two sketches differ. The longer one is folded first,
    which leaves what a sketch with fewer buckets would say."""
    x, y = np.frombuffer(one, np.uint8), np.frombuffer(other, np.uint8)
    while len(x) != len(y):
        x, y = (x, y) if len(x) > len(y) else (y, x)
        x = x[:len(x) // 2] ^ x[len(x) // 2:]
    return int(np.bitwise_count(x ^ y).sum())


def compare(pairs: DataFrame, docs: DataFrame, sketches: DataFrame, classes: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Of the pairs ``a``, ``b`` of nodes, as many that really link as connect all that do.

    Sketches (``doc_id``, ``size``, ``sketch``) rule out most pairs that don't
    link, and only texts of the rest are looked up, once. Each node's text travels
    to its most likely partner first, and again only for pairs which that left
    unconnected.
    """
    def of_nodes(some: DataFrame, rows: DataFrame, name: str) -> DataFrame:
        # Written first, so that their size is known when Spark chooses the join: only for many ids does it deal out all ``rows`` anew.
        involved = some.select("a").union(some.select("b")).distinct().join(classes, F.col("a") == F.col("node"))
        involved = stage(involved.select("node", F.col("first").alias("doc_id")), "involved")
        return stage(rows.join(involved, "doc_id").drop("doc_id"), name)

    def near(batches):
        for batch in batches:
            apart = np.array([differing_buckets(x, y) for x, y in zip(batch.column("sketch_a").to_pylist(), batch.column("sketch_b").to_pylist())], np.int64)
            both = batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()
            possible = (100 + percent) * apart <= (100 - percent) * both
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(apart)], ["a", "b", "apart"]).filter(pa.array(possible, pa.bool_()))

    def check(batches):
        for batch in batches:
            left, right = (list(shingle_sets(batch.column(c), shingle)) for c in ("text_a", "text_b"))
            linked = [_enough(len(x) + len(y) - len(np.union1d(x, y)), len(x), len(y), percent) for x, y in zip(left, right)]
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    def with_both(some: DataFrame, of: DataFrame) -> DataFrame:
        for end in "ab":
            some = some.join(of.select(*[F.col(c).alias(end if c == "node" else f"{c}_{end}") for c in of.columns]), end)
        return some.select("a", "b", *[f"{c}_{end}" for c in of.columns if c != "node" for end in "ab"])

    pairs = stage(pairs, "pairs")
    close = stage(with_both(pairs, of_nodes(pairs, sketches, "sketches")).mapInArrow(near, "a long, b long, apart long"), "near_pairs")
    texts = of_nodes(close, docs, "texts")
    linked = lambda some: stage(with_both(some, texts).mapInArrow(check, "a long, b long"), "linked")
    likely = stage(close.groupBy("a").agg(F.min_by("b", F.struct("apart", "b")).alias("b")), "likely")
    links = linked(likely)
    parts = connected_components(links)
    part = lambda end: parts.select(F.col("node").alias(end), F.col("component").alias(f"part_{end}"))
    apart = (close.join(likely, ["a", "b"], "left_anti").join(part("a"), "a", "left").join(part("b"), "b", "left")
             .where(F.coalesce("part_a", "a") != F.coalesce("part_b", "b")))
    return links.unionAll(linked(apart.select("a", "b")))


def link_documents(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id``
    that a document reaches over links, itself included.

    Only ``doc_id`` and ``text`` are read. Texts without words, and null ones,
    have an empty set and link with nothing, not even each other.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    scanned = stage(scan_sets(docs, shingle), "sets")
    sets = scanned.where("part IS NULL").select("doc_id", "node", "n_shingles")
    sketches = scanned.where("part IS NULL").select("doc_id", F.col("n_shingles").alias("size"), "sketch")
    classes = sets.where("n_shingles > 0").groupBy("node", "n_shingles").agg(F.min("doc_id").alias("first"))
    small = {r["n_shingles"]: r["count"] for r in classes.where("n_shingles <= 40").groupBy("n_shingles").count().collect()}
    keys = set_keys(docs, shingle, percent, choose_boundary(small, percent), shingle_levels(scanned.where("part IS NOT NULL")))

    # Keys that different sets have, with their members. In a subset key the
    # smallest member links to whichever member links to any. In a list, the
    # member with the fewest rarer n-grams has the least of its own, so of near
    # copies most link to it. A document has a key once, so of all rows no key
    # holds more than a small share.
    of_key = Window.partitionBy("key")
    members = keys.withColumns({"low": F.min("node").over(of_key), "high": F.max("node").over(of_key), "least": F.min("size").over(of_key),
                                "centre": F.min(F.struct("place", "node", "size")).over(of_key)})
    members = stage(members.where("low != high").drop("low", "high").distinct(), "members")
    lists = members.where("shared = 0").drop("shared", "least")
    subsets = members.where("shared > 0").drop("centre")
    centres = subsets.where("size = least").groupBy("key").agg(F.min("node").alias("centre"))
    proven = (subsets.where(_enough(F.col("shared"), F.col("size"), F.col("least"), percent)).join(centres, "key")
              .where("node != centre").select(F.col("node").alias("a"), F.col("centre").alias("b")))

    end = lambda rows, name: rows.select("key", *[F.col(c).alias(name if c == "node" else f"{c}_{name}") for c in ("node", "size", "place", "part", "low", "high") if c in rows.columns])
    to_one = lists.where("node != centre.node").select(*[F.col(of + c).alias(name) for of, end in (("", "a"), ("centre.", "b"))
                                                         for c, name in (("node", end), ("size", f"size_{end}"), ("place", f"place_{end}"))])
    to_one = to_one.where(_places_fit(percent)).select("a", "b").distinct()
    to_one = to_one.join(end(lists, "a"), "a").join(end(lists, "b"), ["b", "key"])
    links = stage(proven.unionAll(compare(still_possible(to_one, percent), docs, sketches, classes, shingle, percent)), "found")
    parts = connected_components(links)

    # Nodes of different components share only lists that hold several, so what
    # meets there is all that is known of a pair.
    placed = lists.join(parts, "node", "left").select("key", "node", "size", "place", F.coalesce("component", "node").alias("part"))
    mixed = placed.groupBy("key").agg(F.min("part").alias("p"), F.max("part").alias("q")).where("p != q").select("key")
    open_lists = stage(placed.join(mixed, "key"), "open")
    # Whether two members can link there depends on their sizes and places, of
    # which even a very long list has few, so these are paired first.
    kinds = open_lists.groupBy("key", "size", "place").agg(F.min("part").alias("low"), F.max("part").alias("high"))
    kinds = end(kinds, "a").join(end(kinds, "b"), "key").where(_may_be_first(percent)).where("least(low_a, low_b) != greatest(high_a, high_b)")
    apart = (kinds.drop("low_a", "high_a", "low_b", "high_b").join(end(open_lists, "a"), ["key", "size_a", "place_a"])
             .join(end(open_lists, "b"), ["key", "size_b", "place_b"]).where("a < b AND part_a != part_b"))
    parts = connected_components(links.unionAll(compare(still_possible(apart, percent), docs, sketches, classes, shingle, percent)))

    named = classes.join(parts, "node", "left").select("node", "first", F.coalesce("component", "node").alias("part"))
    smallest = named.groupBy("part").agg(F.min("first").alias("component_id"))
    return (sets.join(named.join(smallest, "part").select("node", "component_id"), "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return link_documents(read_table(spark, root, "documents"))

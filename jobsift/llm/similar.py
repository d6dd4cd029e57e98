"""Groups of documents whose word n-gram sets are nearly equal (Jaccard join).

Every set is hashed into groups, and the numbers of its n-grams in ``DIMENSIONS``
fixed groups are its point. Two sets share at most the sum of the smaller coordinates,
which bounds their similarity; an R-tree over the points passes by whole boxes that
the bound rules out. Surviving pairs are compared exactly.

What the tree finds is checked against a bitmap of each set before it leaves the task: an
n-gram whose bit the other set lacks is not in that set, which bounds the overlap again.

Counts alone tell large sets apart badly, so points are first dealt into smaller
trees: sets that may differ in at most d n-grams are cut into more than d groups, so
similar sets have an equal group, whose content is their common key. No pair is lost.

Equal sets are compared once. Before a tree is searched, each set is compared with the
most central of its key, the one that shares most keys with others; that already joins
most of a large group of copies. The search then only covers sets that are not joined yet. So the work follows the number of sets
and not of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.llm.buckets import bucket_count, gather, pack
from jobsift.llm.components import components
from jobsift.llm.words import blocks, first_distinct, join_hashes, mix, ngrams, split_words
from jobsift.session import reuse

DIMENSIONS = 64
BITMAP_BITS = 2048
BROADCAST_IDS = 4_000_000  # most identifiers that are broadcast to pick texts; more are joined by a shuffle
TREE_ROWS = 5000  # most points that one task indexes for a key
LEAF = 16
_HELD_KEYS = 2_000_000  # keys that a task packs at a time

# First sizes of the classes within which sets are cut alike, each half as large again.
_SIZES = np.unique(np.ceil(1.5 ** np.arange(0, 75)).astype(np.int64))


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, n-gram) pairs in order; a text of fewer words has them all as one n-gram."""
    words = split_words(texts)
    rows = words.rows
    hashes, at = ngrams(words, n)
    found, of = [hashes], [rows[at]]
    counts = np.diff(words.offsets)
    for short in range(1, n):
        text = np.flatnonzero(counts == short)
        first = words.offsets[text]
        found.append(join_hashes(*(words.hashes[first + i] for i in range(short))) if len(text) else hashes[:0])
        of.append(text)
    row, value, _ = first_distinct(np.concatenate(of), np.concatenate(found))
    return row, value


def most_different(size: np.ndarray, percent: int) -> np.ndarray:
    """Most n-grams that only one of two similar sets has, if neither has more than ``size``."""
    return (100 - percent) * 2 * size // (100 + percent)


def _keys(row: np.ndarray, value: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, key) pairs such that any two similar but different sets share a key.

    Also returns how many keys each text shares at least with every similar one: its
    filled groups less those that may differ.
    """
    own = np.searchsorted(_SIZES, sizes, side="right") - 1
    least = np.full(len(sizes), np.iinfo(np.int32).max)
    texts, keys = [], []
    for up in (0, 1):
        level = own + up
        largest = _SIZES[np.minimum(level + 1, len(_SIZES) - 1)] - 1
        # A set also goes by the next class if a similar set can be in it.
        used = sizes > 0 if not up else (sizes > 0) & (sizes * 100 // percent >= _SIZES[np.minimum(level, len(_SIZES) - 1)])
        different = most_different(largest, percent)
        used &= different > 0  # otherwise only equal sets are similar
        groups = different + 1 + different // 5
        of = used[row]
        r, v = row[of], value[of]
        group = (mix(v) % groups[r].astype(np.uint64)).astype(np.int64)
        order = np.lexsort((group, r))
        r, v, group = r[order], v[order], group[order]
        new = np.ones(len(r), dtype=bool)
        new[1:] = (r[1:] != r[:-1]) | (group[1:] != group[:-1])
        at = np.flatnonzero(new)
        if len(at):
            content = np.add.reduceat(v, at)
            texts.append(r[at])
            keys.append(join_hashes(content, group[at].astype(np.uint64), level[r[at]].astype(np.uint64)))
        # With as few filled groups as sets may differ in, the equal groups may all be empty.
        filled = np.bincount(r[at], minlength=len(sizes))
        least = np.where(used, np.minimum(least, np.maximum(filled - different, 1)), least)
        for text in np.flatnonzero(used & (filled <= different)):
            empty = np.setdiff1d(np.arange(groups[text]), group[at][r[at] == text]).astype(np.uint64)
            texts.append(np.full(len(empty), text))
            keys.append(join_hashes(np.zeros(len(empty), np.uint64), empty, np.full(len(empty), level[text], np.uint64)))
    return np.concatenate([np.zeros(0, np.int64), *texts]), np.concatenate([np.zeros(0, np.uint64), *keys]), least


class RTree:
    """Packed tree of boxes over count vectors."""

    def __init__(self, points: np.ndarray):
        self.order = self._pack(points, np.arange(len(points)))
        self.points = points[self.order]
        self.levels = []  # from the leaves up: largest coordinates and smallest size of each box
        high, size = self.points, self.points.sum(axis=1)
        while len(high) > 1:
            starts = np.arange(0, len(high), LEAF)
            high, size = np.maximum.reduceat(high, starts), np.minimum.reduceat(size, starts)
            self.levels.append((high, size))

    def _pack(self, points: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Halve at the widest coordinate until a leaf is left, so that neighbours share boxes."""
        if len(at) <= LEAF:
            return at
        own = points[at]
        widest = int(np.argmax(own.max(axis=0) - own.min(axis=0)))
        at = at[np.argsort(own[:, widest], kind="stable")]
        half = max(LEAF, len(at) // 2 // LEAF * LEAF)
        return np.concatenate([self._pack(points, at[:half]), self._pack(points, at[half:])])

    def search(self, queries: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, point) pairs whose summed coordinate minima allow the similarity."""
        sizes = queries.sum(axis=1)

        def allowed(q: np.ndarray, high: np.ndarray, size: np.ndarray) -> np.ndarray:
            return np.minimum(queries[q], high).sum(axis=1) * (100 + percent) >= percent * (sizes[q] + size)

        top = len(self.levels[-1][0]) if self.levels else len(self.points)
        q, box = np.repeat(np.arange(len(queries)), top), np.tile(np.arange(top), len(queries))
        for level in range(len(self.levels) - 1, -1, -1):
            high, size = self.levels[level]
            keep = allowed(q, high[box], size[box])
            q, box = q[keep], box[keep]
            below = len(self.levels[level - 1][0]) if level else len(self.points)
            box = (box[:, None] * LEAF + np.arange(LEAF)).ravel()
            q = np.repeat(q, LEAF)
            q, box = q[box < below], box[box < below]
        keep = allowed(q, self.points[box], self.points[box].sum(axis=1))
        return q[keep], self.order[box[keep]]


def _bitmaps(row: np.ndarray, value: np.ndarray, count: int) -> np.ndarray:
    """A bit for each n-gram of each set, at a place that follows from its hash; sets can share places."""
    bits = np.zeros((count, BITMAP_BITS), dtype=bool)
    bits[row, (mix(value) % np.uint64(BITMAP_BITS)).astype(np.int64)] = True
    return np.packbits(bits, axis=1)


def _describe(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Set size, set hash, point, least number of shared keys and bitmap of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "_text"):
                count = block.num_rows
                row, value = shingle_sets(block.column("_text"), n)
                sizes = np.bincount(row, minlength=count)
                dimension = (value % np.uint64(DIMENSIONS)).astype(np.int64)
                points = np.bincount(row * DIMENSIONS + dimension, minlength=count * DIMENSIONS).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        block.column("_id"),
                        pa.array(sizes, pa.int64()),
                        pa.array(_set_hashes(row, value, count).view(np.int64)),
                        pa.ListArray.from_arrays(np.arange(0, count * DIMENSIONS + 1, DIMENSIONS, dtype=np.int32), pa.array(points)),
                        pa.array(_keys(row, value, sizes, percent)[2], pa.int64()),
                        pa.array([b.tobytes() for b in _bitmaps(row, value, count)], pa.binary()),
                    ],
                    ["_id", "size", "node", "point", "least", "bits"],
                )

    kind = docs.schema["_id"].dataType.simpleString()
    return docs.select("_id", "_text").mapInArrow(run, f"_id {kind}, size long, node long, point array<int>, least long, bits binary")


def _shared_keys(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Keys that several different sets have: ``key``, ``node`` and the number of ``others``.

    Most keys belong to one set. They are shuffled as packed columns, each key cut to
    32 bits besides its bucket; keys that then agree by accident only cost a comparison.
    """
    buckets = bucket_count(docs)

    def distinct(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort((nodes, keys))
        keys, nodes = keys[order], nodes[order]
        new = np.append(True, (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1]))
        return keys[new], nodes[new]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def packed() -> pa.RecordBatch:
            keys, nodes = distinct(*(np.concatenate(x) for x in zip(*held, strict=True)))
            return pack(keys, {"nodes": nodes}, buckets)

        for batch in batches:
            for block in blocks(batch, "_text"):
                row, value = shingle_sets(block.column(0), n)
                text, keys, _ = _keys(row, value, np.bincount(row, minlength=block.num_rows), percent)
                held.append((keys, _set_hashes(row, value, block.num_rows).view(np.int64)[text]))
                size += len(keys)
                if size > _HELD_KEYS:
                    yield packed()
                    held, size = [], 0
        if size:
            yield packed()

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, (keys, nodes) in gather(batches, [np.int64]):
            yield shared(bucket, *distinct(keys, nodes))

    def shared(bucket: int, keys: np.ndarray, nodes: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        counts = np.diff(np.append(starts, len(keys)))
        several = np.repeat(counts > 1, counts)
        others = np.repeat(counts - 1, counts)
        key = np.int64(bucket) << np.int64(32) | keys.astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(x[several]) for x in (key, nodes, others)], ["key", "node", "others"])

    packed = docs.select("_text").mapInArrow(send, "bucket long, keys binary, nodes binary")
    return packed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(match, "key long, node long, others long")


def _set_hashes(row: np.ndarray, value: np.ndarray, count: int) -> np.ndarray:
    """One hash for each set, whatever its order."""
    sums = np.append(np.uint64(0), np.cumsum(mix(value), dtype=np.uint64))
    cuts = np.searchsorted(row, np.arange(count + 1))
    return mix(sums[cuts[1:]] - sums[cuts[:-1]])


def _sets_of(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, n: int) -> DataFrame:
    """The sets that some pair needs, from one text of each."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    first = reuse(nodes.join(wanted, "node").select(F.col("_first").alias("_id")).distinct())
    readable = texts.join(F.broadcast(first) if first.count() <= BROADCAST_IDS else first, "_id", "left_semi")
    return reuse(_whole_sets(readable, "_text", n))


def _whole_sets(docs: DataFrame, text_col: str, n: int) -> DataFrame:
    """The sorted n-gram hashes of every text, packed in 32 bits each.

    Two different n-grams of a pair agree by accident about once in 4 billion
    comparisons, far less than one n-gram even for texts of 10,000 words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, text_col):
                row, value = shingle_sets(block.column(text_col), n)
                nodes = _set_hashes(row, value, block.num_rows).view(np.int64)
                ends = np.searchsorted(row, np.arange(block.num_rows + 1)).astype(np.int32) * 4
                value = (value >> np.uint64(32)).astype(np.uint32)  # still in order
                packed = pa.BinaryArray.from_buffers(pa.binary(), block.num_rows, [None, pa.py_buffer(ends), pa.py_buffer(value)])
                yield pa.RecordBatch.from_arrays([pa.array(nodes), packed], ["node", "grams"])

    return docs.select(text_col).mapInArrow(run, "node long, grams binary")


def _allowed(pairs: DataFrame, points: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose summed coordinate minima allow the similarity."""
    side = lambda name: points.select(F.col("node").alias(name), F.struct("size", "point").alias(f"_{name}"))
    minima = F.zip_with("_a.point", "_b.point", lambda x, y: F.least(x, y))
    most = F.aggregate(minima, F.lit(0), lambda total, x: total + x)
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    return both.filter(most * (100 + percent) >= percent * (F.col("_a.size") + F.col("_b.size"))).select("a", "b")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                left, right = np.frombuffer(x.as_buffer(), np.uint32), np.frombuffer(y.as_buffer(), np.uint32)
                small, large = sorted((left, right), key=len)
                at = np.minimum(np.searchsorted(large, small), len(large) - 1)
                shared = int((large[at] == small).sum())
                keep.append(100 * shared >= percent * (len(left) + len(right) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    with_sets = pairs.join(sets.select(F.col("node").alias("a"), F.col("grams").alias("x")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("grams").alias("y")), "b"
    )
    return with_sets.select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def _search(members: DataFrame, points: DataFrame, percent: int) -> DataFrame:
    """Pairs within a key that the points and bitmaps allow and that are in different components.

    ``members`` has ``key``, ``node`` and ``component``; ``points`` has each node's point.
    The sets outside a key's first component are the queries. A key with many sets is indexed in slices,
    each of which sees all queries.
    """
    totals = members.groupBy("key").agg(F.min("component").alias("_first"), F.max("component").alias("_last"), F.count(F.lit(1)).alias("_n")).filter("_first != _last")
    rows = members.join(totals, "key").join(points.drop("size"), "node").withColumn("_slices", F.ceil(F.col("_n") / TREE_ROWS).cast("int"))
    own = F.pmod("node", "_slices").cast("int")
    outside = F.col("component") != F.col("_first")
    dealt = rows.withColumn("_slice", F.explode(F.when(outside, F.sequence(F.lit(0), F.col("_slices") - 1)).otherwise(F.array(own))))
    dealt = dealt.select("key", "_slice", "node", "component", "point", "least", "bits", outside.alias("asks"), (F.col("_slice") == own).alias("indexed"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest is not None else table
            cuts = _group_starts(table)
            yield from _pairs_in(table.slice(0, cuts[-1]), cuts, percent)
            rest = table.slice(cuts[-1])
        if rest is not None:
            yield from _pairs_in(rest, np.array([0, rest.num_rows]), percent)

    found = dealt.repartition("key", "_slice").sortWithinPartitions("key", "_slice").mapInArrow(run, "a long, b long, least long")
    # Each shared key gives a pair once; similar sets share at least so many.
    return found.groupBy("a", "b").agg(F.count(F.lit(1)).alias("keys"), F.max("least").alias("least")).filter("keys >= least").select("a", "b")


def _group_starts(table: pa.Table) -> np.ndarray:
    key, part = table["key"].to_numpy(), table["_slice"].to_numpy()
    return np.append(0, np.flatnonzero((key[1:] != key[:-1]) | (part[1:] != part[:-1])) + 1)


def _missing(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    """At least so many n-grams of each set in ``own`` are not in the one beside it."""
    return np.bitwise_count(own & ~other).sum(axis=1, dtype=np.int64)


def _pairs_in(table: pa.Table, cuts: np.ndarray, percent: int) -> Iterator[pa.RecordBatch]:
    if not table.num_rows:
        return
    node, component, least = (table[c].to_numpy() for c in ("node", "component", "least"))
    asks, indexed = (table[c].to_numpy().astype(bool) for c in ("asks", "indexed"))
    points = table["point"].combine_chunks().flatten().to_numpy().reshape(-1, DIMENSIONS)
    bits = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint64).reshape(len(node), -1)
    sizes = points.sum(axis=1)
    for start, end in zip(cuts[:-1], cuts[1:], strict=True):
        queries, base = start + np.flatnonzero(asks[start:end]), start + np.flatnonzero(indexed[start:end])
        if not len(queries) or not len(base):
            continue
        tree = RTree(points[base])
        for at in range(0, len(queries), 64):
            part = queries[at : at + 64]
            q, p = tree.search(points[part], percent)
            a, b = part[q], base[p]
            # Of two sets that both ask, the smaller finds the pair.
            keep = (component[a] != component[b]) & (~asks[b] | (node[a] < node[b]))
            a, b = a[keep], b[keep]
            shared = np.minimum(sizes[a] - _missing(bits[a], bits[b]), sizes[b] - _missing(bits[b], bits[a]))
            keep = shared * (100 + percent) >= percent * (sizes[a] + sizes[b])
            a, b = a[keep], b[keep]
            if len(a):
                columns = np.minimum(node[a], node[b]), np.maximum(node[a], node[b]), np.maximum(least[a], least[b])
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "least"])


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that chains of similar pairs connect.

    Two documents are similar if their sets of distinct ``n``-word sequences have at
    least ``percent`` hundredths of their union in common. Words are separated by white
    space; A-Z count as lower case. A text of fewer words has one sequence, its words.

    Returns one row per input row: the identifier, ``n_shingles`` and ``component_id``,
    the smallest identifier of the group. Null texts and texts without words have no
    sequences and are groups of their own. Null identifiers are passed over when a
    group's smallest is taken.
    """
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    described = reuse(_describe(texts, n, percent))
    nodes = described.filter("size > 0").groupBy("node").agg(F.min("_id").alias("_first"))
    members = reuse(_shared_keys(texts, n, percent))
    weights = reuse(members.groupBy("node").agg(F.sum("others").alias("weight")))
    centres = members.join(weights, "node").groupBy("key").agg(F.max(F.struct("weight", "node")).alias("centre"))
    stars = members.join(centres.select("key", "centre.node").withColumnRenamed("node", "centre"), "key").filter("node != centre")
    stars = stars.select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct()
    # Copies are made one before the join, so that they do not all meet in one task.
    distinct = described.filter("size > 0").select("node", "size", "point", "least", "bits").dropDuplicates(["node"])
    points = reuse(distinct.join(weights, "node", "left_semi"))
    pairs = reuse(_allowed(stars, points, percent))
    links = reuse(_verified(pairs, _sets_of(pairs, nodes, texts, n), percent))
    joined = components(links)
    labelled = members.select("key", "node").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_ = reuse(_search(labelled, points, percent))
    if not open_.isEmpty():
        found = reuse(_verified(open_, _sets_of(open_, nodes, texts, n), percent))
        if not found.isEmpty():
            joined = components(links.unionByName(found))
    groups = nodes.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = groups.groupBy("component").agg(F.min("_first").alias("component_id"))
    by_node = groups.join(smallest, "component").select("node", "component_id")
    # Texts without words share one hash; they join nothing and stay spread by identifier.
    key = F.when(F.col("size") > 0, F.col("node")).otherwise(F.xxhash64("_id"))
    filled = described.select("_id", "size", key.alias("node"))
    return filled.join(by_node, "node", "left").select(
        F.col("_id").alias(id_col), F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("_id")).alias("component_id")
    )

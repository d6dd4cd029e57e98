"""Passages of benchmark items in training documents.

Three words of a test item in order, next to each other or with one word between them,
are a seed. Where a document has one, the passage around it is aligned with the item by
the Smith-Waterman method, so edited and paraphrased copies are found too. Every seed is
looked up: a copy with words replaced always keeps one if it reaches half the score of a
verbatim copy.

Items are handled in blocks of bounded size. Each block's seeds are broadcast, and the
documents are read once for a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.llm.words import Words, blocks, join_hashes, split_words

SEEDS = ((0, 1, 2), (0, 1, 3), (0, 2, 3))  # places of a seed's words; an item's seed of one kind meets a document's of any
ITEM_BLOCK = 20_000  # items whose seeds are broadcast together: about 60 MB
MATCH, MISMATCH, GAP = 2, -1, -1
LEAST_SCORE = 0.5  # of the score of a whole copy
LEAST_WORDS = 8  # shorter alignments prove nothing
_PAIRS = 256  # alignments computed at once
_HITS = 1_000_000  # equal seeds handled at once


def _seeds(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all seeds and the index of each one's first word."""
    left = np.repeat(words.offsets[1:], np.diff(words.offsets)) - np.arange(len(words.hashes))
    places = [np.flatnonzero(left > kind[-1]) for kind in SEEDS]
    hashes = [join_hashes(*(words.hashes[at + i] for i in kind)) for kind, at in zip(SEEDS, places, strict=True)]
    return np.concatenate(hashes), np.concatenate(places)


class Items:
    """Words and seeds of a block of test items."""

    def __init__(self, ids: list, texts: pa.Array):
        words = split_words(texts)
        self.ids, self.hashes, self.offsets = ids, words.hashes, words.offsets
        seeds, at = _seeds(words)
        order = np.argsort(seeds, kind="stable")
        self.seeds, at = seeds[order], at[order]
        self.item = words.rows[at].astype(np.int32)
        self.place = (at - words.offsets[self.item]).astype(np.int32)
        # Most seeds of documents are in no item: a table of some of their bits tells so at once.
        self.bits = np.uint64((1 << max(10, (8 * len(seeds)).bit_length())) - 1)
        self.marked = np.zeros(int(self.bits) + 1, dtype=bool)
        self.marked[self.seeds & self.bits] = True

    def hits(self, seeds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(index into ``seeds``, index of an item's seed) for all equal seeds, some at a time."""
        found = np.flatnonzero(self.marked[seeds & self.bits])
        first, last = (np.searchsorted(self.seeds, seeds[found], side=side) for side in ("left", "right"))
        real = last > first
        found, first, counts = found[real], first[real], (last - first)[real]
        part = np.cumsum(counts) // _HITS
        for at in np.split(np.arange(len(found)), np.flatnonzero(np.diff(part)) + 1):
            if len(at):
                n = counts[at]
                ends = np.cumsum(n)
                yield np.repeat(found[at], n), np.arange(ends[-1]) + np.repeat(first[at] - ends + n, n)


def align(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best local alignments of many pairs of padded word rows.

    Negative words are padding and match nothing. Returns each pair's score and the
    first and last column of ``right`` that the alignment covers.
    """
    pairs, width = right.shape
    score, start = np.zeros((pairs, width + 1), np.int32), np.tile(np.arange(width + 1, dtype=np.int32), (pairs, 1))
    best, first, last = np.zeros(pairs, np.int32), np.zeros(pairs, np.int32), np.zeros(pairs, np.int32)
    columns = np.arange(width + 1, dtype=np.int32)
    every = np.arange(pairs)
    for i in range(left.shape[1]):
        word = left[:, i : i + 1]
        step = np.where((word == right) & (word >= 0), MATCH, MISMATCH).astype(np.int32)
        new, begun = np.zeros_like(score), np.tile(columns, (pairs, 1))
        diagonal, above = score[:, :-1] + step, score[:, 1:] + GAP
        new[:, 1:] = np.maximum(np.maximum(diagonal, above), 0)
        begun[:, 1:] = np.where(new[:, 1:] == 0, columns[1:], np.where(diagonal >= above, start[:, :-1], start[:, 1:]))
        # Gaps along the row: the best earlier column less its distance.
        risen = new - GAP * columns
        source = np.maximum.accumulate(np.where(risen == np.maximum.accumulate(risen, axis=1), columns, 0), axis=1)
        along = np.take_along_axis(risen, source, axis=1) + GAP * columns
        better = along > new
        new = np.where(better, along, new)
        begun = np.where(better, np.take_along_axis(begun, source, axis=1), begun)
        score, start = new, begun
        top = score.argmax(axis=1)
        more = score[every, top] > best
        best[more], first[more], last[more] = score[every, top][more], start[every, top][more], top[more] - 1
    return best, first, last


def _rows(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Stretches of a flat array as the rows of a matrix padded with -1."""
    at = starts[:, None] + np.arange(int((ends - starts).max()))
    return np.where(at < ends[:, None], words[np.minimum(at, len(words) - 1)], -1)


def _candidates(words: Words, items: Items, least: float) -> Iterator[tuple[np.ndarray, ...]]:
    """(text, item, first word, word after the last) of stretches that may hold a copy."""
    seeds, at = _seeds(words)
    rows = words.rows
    for hit, seed in items.hits(seeds):
        where, item = at[hit], items.item[seed]
        size = np.diff(items.offsets)[item]
        # Seeds that place an item's start in the same half of its length are one candidate.
        width = size // 2 + 1
        row, part = rows[where], (where - items.place[seed]) // width
        order = np.lexsort((part, item, row))
        row, item, part, size, width = (x[order] for x in (row, item, part, size, width))
        new = np.append(True, (row[1:] != row[:-1]) | (item[1:] != item[:-1]) | (part[1:] != part[:-1]))
        row, item, part, size, width = (x[new] for x in (row, item, part, size, width))
        # A copy that scores enough has no more added words than this.
        slack = np.ceil(MATCH * size * (1 - least)).astype(np.int64)
        yield row, item, np.maximum(part * width - slack, words.offsets[row]), np.minimum((part + 1) * width + size + slack, words.offsets[row + 1])


def _passages(texts: pa.Array, items: Items, least: float) -> list[tuple[int, int, float, int, int]]:
    """(text, item, share of the whole copy's score, first and last word) of each copied passage."""
    words = split_words(texts)
    # Words as small non-negative numbers, so that padding can be negative.
    small = lambda h: (h >> np.uint64(2)).astype(np.int64)
    own, tested = small(words.hashes), small(items.hashes)
    found = []
    for row, item, starts, ends in _candidates(words, items, least):
        while len(row):
            size, rest = np.diff(items.offsets)[item], []
            by_size = np.argsort(ends - starts, kind="stable")
            for part in (by_size[i : i + _PAIRS] for i in range(0, len(by_size), _PAIRS)):
                left, right = _rows(tested, items.offsets[item[part]], items.offsets[item[part] + 1]), _rows(own, starts[part], ends[part])
                # Stretches with too few of the item's words cannot score enough; 16 bits of a word suffice to tell.
                shared = (left.astype(np.uint16)[:, :, None] == right.astype(np.uint16)[:, None, :]).any(axis=2) & (left >= 0)
                likely = np.flatnonzero(shared.sum(axis=1) >= least * size[part])
                if not len(likely):
                    continue
                part = part[likely]
                score, a, b = align(left[likely], right[likely])
                share = score / (MATCH * size[part])
                for i in np.flatnonzero((share >= least) & (b - a + 1 >= np.minimum(LEAST_WORDS, size[part]))):
                    k = part[i]
                    first, last = int(starts[k] + a[i]), int(starts[k] + b[i])
                    found.append((int(row[k]), int(item[k]), float(share[i]), first, last))
                    # The words before and after the passage may hold another copy.
                    rest += [(row[k], item[k], x, y) for x, y in ((starts[k], first), (last + 1, ends[k])) if y - x >= least * size[k]]
            row, item, starts, ends = np.array(rest, dtype=np.int64).reshape(-1, 4).T
    return [(row, item, share, first - int(words.offsets[row]), last - int(words.offsets[row])) for row, item, share, first, last in _distinct(found)]


def _distinct(found: list[tuple[int, int, float, int, int]]) -> list[tuple[int, int, float, int, int]]:
    """The best of passages that overlap by more than half, as neighbouring candidates find the same copy."""
    kept: list[tuple[int, int, float, int, int]] = []
    for new in sorted(set(found), key=lambda p: (p[0], p[1], p[3], p[4])):
        if kept and kept[-1][:2] == new[:2]:
            old = kept[-1]
            if 2 * (min(old[4], new[4]) - new[3] + 1) > min(old[4] - old[3], new[4] - new[3]) + 1:
                kept[-1] = max(old, new, key=lambda p: p[2])
                continue
        kept.append(new)
    return kept


def contaminated_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    least_score: float = LEAST_SCORE,
) -> DataFrame:
    """Every passage of a document that aligns with a benchmark item.

    Columns: the document's identifier, ``item_id``, ``score`` (share of the score of a
    verbatim copy, at least ``least_score``), ``first_word`` and ``last_word`` of the
    passage. Items of fewer than three words have no seeds and are never found; null
    texts and items count as empty. Rows that repeat a document repeat its passages.
    """
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    tests = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).filter("text is not null").distinct()
    kinds = texts.schema["_id"].dataType.simpleString(), tests.schema["item"].dataType.simpleString()
    schema = f"`{id_col}` {kinds[0]}, item_id {kinds[1]}, score double, first_word long, last_word long"
    parts = max(1, -(-tests.count() // ITEM_BLOCK))
    found = []
    for part in range(parts):
        block = tests.filter(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).toArrow()
        items = Items(block["item"].to_pylist(), pa.concat_arrays(block["text"].chunks) if len(block) else pa.array([], pa.string()))
        found.append(texts.mapInArrow(_finder(docs.sparkSession.sparkContext.broadcast(items), least_score, id_col), schema))
    return reduce(DataFrame.unionByName, found)


def _finder(shared, least: float, id_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        for batch in batches:
            for block in blocks(batch, "_text"):
                found = _passages(block.column(1), items, least)
                if found:
                    row, item, score, first, last = (list(x) for x in zip(*found, strict=True))
                    ids = pa.array([items.ids[i] for i in item])
                    columns = [block.column(0).take(pa.array(row)), ids, pa.array(score), pa.array(first, pa.int64()), pa.array(last, pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, [id_col, "item_id", "score", "first_word", "last_word"])

    return run

"""Stretches of words that repeat themselves: "buy now buy now buy now buy now".

A run is a stretch of consecutive words in which words a period apart are equal and which
no neighbouring word extends. Every run holds squares (a piece of text and its copy right
after it), and squares are caught as a text grows:

* Each completed block of 1, 2, 4, 8 ... words has a catcher. The first half of a square
  with a period of 2b - 1 to 4b - 2 words always holds a whole block of b words, so the
  block's catcher waits for the same words to come again at such a distance.
* Each appended word changes the text's last b words, which every waiting catcher
  compares with its own block. All comparisons of one block length are done at once, as
  arrays of hashes.
* Catches of neighbouring blocks at one distance belong to one run. They are merged, and
  the run's ends are found by comparing the words themselves, so a clash of hashes can't
  make a run.

The work for n words is n comparisons for each block length, also in texts that repeat a
single word: catches inside a run already known, at a multiple of its period, are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.llm.words import blocks, mix, split_words

RUN_TYPE = "array<struct<start:long,length:long,period:long>>"


def _hashes(values: np.ndarray) -> np.ndarray:
    return mix(values.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1)) | np.uint64(1)


def _catches(windows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring blocks that come again at the same distance: first block, number of blocks, distance."""
    near, far = 2 * size - 1, 4 * size - 2
    own = windows[::size]
    padded = np.concatenate([windows, np.zeros(far + 1, np.uint64)])
    ahead = np.lib.stride_tricks.sliding_window_view(padded[near:], far - near + 1)[: len(windows) : size]
    distance, block = np.nonzero((ahead == own[:, None]).T)
    if not len(block):
        return block, block, block
    new = np.ones(len(block), dtype=bool)
    new[1:] = (distance[1:] != distance[:-1]) | (block[1:] != block[:-1] + 1)
    at = np.flatnonzero(new)
    return block[at], np.diff(np.append(at, len(block))), distance[at] + near


def _stretches(words: np.ndarray, low: int, high: int, period: int, least: int) -> Iterator[tuple[int, int]]:
    """Starts and ends of the stretches in ``words[low:high]`` of ``least`` words or more that keep the period."""
    equal = np.concatenate([[False], words[low : high - period] == words[low + period : high], [False]])
    edges = np.flatnonzero(equal[1:] != equal[:-1])
    for start, end in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        if end - start + period >= least:
            yield low + start, low + end + period


def find_runs(words: np.ndarray, least_words: int = 6, least_repeats: int = 4, longest: int | None = None) -> np.ndarray:
    """All runs of a sequence of word numbers: rows of start, length and smallest period, in order.

    A run has ``least_words`` words and ``least_repeats`` (2 or more) periods at least. No
    run is longer than ``longest`` words, where the caller knows that.
    """
    longest = len(words) if longest is None else longest
    found: dict[tuple[int, int], int] = {}
    reach = np.zeros(len(words), np.int64)  # how far a known run goes on from each word, and its period
    known = np.ones(len(words), np.int64)
    windows, size = _hashes(words), 1
    while least_repeats * (2 * size - 1) <= longest:
        first, number, period = _catches(windows, size)
        # A run's words that have an equal one a period later are fewer than the caught blocks and one more at each end.
        wanted = np.maximum(least_words, least_repeats * period)
        start = first * size
        inside = (start + number * size + period <= reach[start]) & (period % known[start] == 0)
        for i in np.flatnonzero(((number + 2) * size - 2 + period >= wanted) & ~inside).tolist():
            low = max(0, int(start[i]) - size + 1)
            high = min(len(words), int(start[i] + (number[i] + 1) * size + period[i]) - 1)
            for begin, end in _stretches(words, low, high, int(period[i]), int(wanted[i])):
                if (begin, end) not in found:  # periods come in ascending order in each size
                    found[begin, end] = int(period[i])
                    longer = reach[begin:end] < end
                    reach[begin:end][longer] = end
                    known[begin:end][longer] = period[i]
        # Hashes of twice as many words, from two neighbouring windows.
        windows = _hashes(windows[:-size] * np.uint64(3) + windows[size:]) if len(windows) > size else windows[:0]
        size *= 2
    runs = sorted((begin, end - begin, period) for (begin, end), period in found.items())
    return np.array(runs, np.int64).reshape(-1, 3)


def _numbered(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Numbers of all words, each text followed by a number that occurs once; where texts start and end; the words."""
    found = split_words(texts)
    lengths = found.ends - found.begins
    inside = np.zeros(len(found.data) + 1, np.int8)
    inside[found.begins] += 1
    inside[found.ends] -= 1  # a word can end where the next text's first one begins
    letters = found.data[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)]
    ends = np.append(0, np.cumsum(lengths)).astype(np.int32)
    words = pa.StringArray.from_buffers(len(lengths), pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(letters)))
    codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    n = len(found.offsets) - 1
    starts = found.offsets[:-1] + np.arange(n)
    stops = found.offsets[1:] + np.arange(n)
    numbers = np.empty(len(codes) + n, np.int64)
    numbers[np.arange(len(codes)) + found.rows] = codes
    numbers[stops] = -1 - np.arange(n)
    return numbers, starts, stops, words


def _collapse(batches: Iterator[pa.RecordBatch], least_words: int, least_repeats: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in blocks(batch, "_text"):
            numbers, starts, stops, words = _numbered(part.column("_text"))
            runs = find_runs(numbers, least_words, least_repeats, int((stops - starts).max()))
            text = np.searchsorted(starts, runs[:, 0], side="right") - 1
            kept = np.ones(len(numbers), dtype=bool)
            for start, length, period in runs.tolist():
                kept[start + period : start + length] = False
            each = np.diff(np.searchsorted(text, np.arange(len(starts) + 1)))
            runs[:, 0] -= starts[text]
            sums = np.append(0, np.cumsum(kept))
            cuts = np.append(0, np.cumsum(sums[stops] - sums[starts]))
            lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), words.filter(pa.array(np.delete(kept, stops))))
            fields = [pa.array(np.ascontiguousarray(runs[:, i])) for i in range(3)]
            spans = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(each)), pa.int32()), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
            joined = pc.binary_join(lists, " ")
            columns = [*(part.column(c) for c in part.schema.names if c != "_text"), spans, joined]
            yield pa.RecordBatch.from_arrays(columns, [*(c for c in part.schema.names if c != "_text"), "runs", "collapsed"])


def collapse_runs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 6, least_repeats: int = 4
) -> DataFrame:
    """Find each text's runs, and keep only the first period of each.

    Words are whatever white space separates, compared exactly.
    Returns one row per input row: the identifier; ``runs``, by start and then period
    (start and length in words, start from 0); ``collapsed``, the words that no run
    contains after its first period, joined by one space. Null and empty texts have no
    runs and an empty ``collapsed``. Null and repeated identifiers are kept as they are,
    an empty table gives no rows, and other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    kind = texts.schema["_id"].dataType.simpleString()
    found = texts.mapInArrow(lambda b: _collapse(b, least_words, least_repeats), f"_id {kind}, runs {RUN_TYPE}, collapsed string")
    return found.withColumnRenamed("_id", id_col)

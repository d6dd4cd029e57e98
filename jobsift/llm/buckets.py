"""Shuffling many small keyed numbers as packed columns.

A row of its own for each key would cost more in row headers than in data. Instead a
task sorts its keys by bucket and sends one row per bucket, whose columns hold the
keys and their values as packed arrays. In an array the first bytes of all numbers come
first, then the second ones and so on: the upper bytes are mostly alike, so Spark's
compression of shuffled data leaves little of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def bucket_count(docs: DataFrame) -> int:
    """Some buckets for each shuffle partition, so that they spread evenly."""
    return 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def pack(keys: np.ndarray, values: dict[str, np.ndarray], buckets: int, lists: dict[str, tuple[np.ndarray, np.ndarray]] | None = None) -> pa.RecordBatch:
    """One row per bucket: ``bucket``, ``keys`` (32 bits each besides the bucket) and the values.

    ``lists`` are values of which a key has any number: how many each key has, and all of them in order.
    """
    bucket = (keys % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(bucket) else np.zeros(0, np.int64)
    cuts = np.append(starts, len(bucket))

    def binary(x: np.ndarray, cuts: np.ndarray) -> pa.Array:
        parts = np.ascontiguousarray(x).view(np.uint8).reshape(-1, x.itemsize)
        by_byte = np.concatenate([parts[a:b].T.ravel() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]) if len(starts) else parts.ravel()
        return pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer((cuts * x.itemsize).astype(np.int32)), pa.py_buffer(by_byte)])

    def of_lists(counts: np.ndarray, x: np.ndarray) -> pa.Array:
        counts = counts.astype(np.int64)
        begins, sizes = (np.cumsum(counts) - counts)[order], counts[order]
        ends = np.append(0, np.cumsum(sizes))
        return binary(x[np.repeat(begins - ends[:-1], sizes) + np.arange(ends[-1])], ends[cuts])

    short = (keys // np.uint64(buckets)).astype(np.uint32)
    columns = {"keys": short, **values}
    packed = [*(binary(v[order], cuts) for v in columns.values()), *(of_lists(*v) for v in (lists or {}).values())]
    return pa.RecordBatch.from_arrays([pa.array(bucket[starts], pa.int64()), *packed], ["bucket", *columns, *(lists or {})])


def _unpacked(column: pa.Scalar, kind: type) -> np.ndarray:
    parts = np.frombuffer(column.as_buffer(), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(parts.T).view(kind).ravel()


def gather(batches: Iterator[pa.RecordBatch], kinds: list[type]) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Each bucket's keys and values (of the given kinds), from rows sorted by bucket."""
    held: list[list[np.ndarray]] = []
    last = None
    joined = lambda: [np.concatenate(x) for x in zip(*held, strict=True)]
    for batch in batches:
        for bucket, *columns in zip(batch.column(0).to_pylist(), *batch.columns[1:], strict=True):
            if bucket != last and held:
                yield last, joined()
                held = []
            last = bucket
            held.append([_unpacked(c, k) for c, k in zip(columns, [np.uint32, *kinds], strict=True)])
    if held:
        yield last, joined()

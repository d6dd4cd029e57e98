"""Benchmark passages and shared passages planted in invented texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from jobsift.llm import decontaminate

RNG = random.Random(3)


def words(n):
    return ["".join(RNG.choice("abcdefghij") for _ in range(4)) for _ in range(n)]


def edited(text, every):
    """The words with one changed, dropped or added in each stretch."""
    out = list(text)
    for i in range(len(out) - every // 2, 0, -every):
        out[i : i + 1] = RNG.choice([[], ["new"], [out[i], "new"]])
    return out


@pytest.fixture(scope="module")
def item():
    return words(30)


def test_copied_and_edited_items(spark, item, monkeypatch):
    monkeypatch.setattr(decontaminate, "ITEM_BLOCK", 2)
    rows = [
        (1, " ".join(words(50) + item + words(40))),
        (2, " ".join(words(20) + edited(item, 8))),
        (3, " ".join(words(200))),
        (4, None),
        (5, ""),
        (None, " ".join(item).upper()),
        (7, " ".join(words(5000) + item + words(5000) + item)),
        (8, " ".join(item[:6] + words(60))),
    ]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, item_id string")
    items = [(1, " ".join(item)), (2, " ".join(words(25))), (3, None), (4, "one"), (5, " ".join(words(9))), (1, " ".join(item))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.contaminated_passages(docs, benchmark).collect()
    assert sorted(((r.doc_id, r.item_id) for r in found), key=repr) == sorted([(1, 1), (2, 1), (None, 1), (7, 1), (7, 1)], key=repr)
    assert {(r.first_word, r.last_word) for r in found if r.doc_id in (1, 7)} == {(50, 79), (5000, 5029), (10030, 10059)}
    assert decontaminate.contaminated_passages(docs.limit(0), benchmark).collect() == []
    assert decontaminate.contaminated_passages(docs, benchmark.limit(0)).collect() == []


def test_lone_copies_with_replaced_words(spark):
    cases = [(size, every) for size, every in ((12, 6), (30, 3), (30, 8), (60, 5)) for _ in range(10)]
    copied = [words(size) for size, _ in cases]
    replaced = [[f"other{i}" if i % every == every - 1 else w for i, w in enumerate(c)] for c, (_, every) in zip(copied, cases, strict=True)]
    docs = spark.createDataFrame([(i, " ".join(words(50) + c + words(50))) for i, c in enumerate(replaced)], "doc_id long, text string")
    items = spark.createDataFrame([(i, " ".join(c)) for i, c in enumerate(copied)], "item_id long, text string")
    found = decontaminate.contaminated_passages(docs, items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(len(cases))]


def test_copies_side_by_side(item):
    items = decontaminate.Items([1], pa.array([" ".join(item)]))
    found = decontaminate._passages(pa.array([" ".join(item * 3)]), items, 0.5)
    assert [f[3:] for f in found] == [(0, 29), (30, 59), (60, 89)]


def test_alignment_against_a_plain_table():
    rng = np.random.default_rng(1)
    left, right = rng.integers(0, 4, (50, 9)), rng.integers(0, 4, (50, 14))
    scores, _, _ = decontaminate.align(left, right)
    for a, b, score in zip(left, right, scores, strict=True):
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i in range(1, len(a) + 1):
            for j in range(1, len(b) + 1):
                step = decontaminate.MATCH if a[i - 1] == b[j - 1] else decontaminate.MISMATCH
                table[i, j] = max(0, table[i - 1, j - 1] + step, table[i - 1, j] + decontaminate.GAP, table[i, j - 1] + decontaminate.GAP)
        assert score == table.max()

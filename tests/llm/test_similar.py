"""Groups of similar documents against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from jobsift.llm import similar


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1)))


def brute_force(rows, n, percent):
    sets = [shingles(t, n) for _, t in rows]
    parent = list(range(len(rows)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                parent[find(i)] = find(j)
    smallest = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            smallest[find(i)] = min(doc, smallest.get(find(i), doc))
    return sorted(((doc, len(sets[i]), smallest.get(find(i)) if sets[i] else doc) for i, (doc, _) in enumerate(rows)), key=repr)


def variants():
    """Invented texts in families whose members differ by a few words, near the limit."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(3))
    rows = []
    for length in (1, 2, 3, 4, 9, 12, 15, 25, 40, 80, 150, 400):
        for _ in range(4):
            base = [word() for _ in range(length)]
            for _ in range(9):
                copy = list(base)
                for _ in range(rng.randrange(0, 2 + length // 40)):
                    copy[rng.randrange(length)] = word()
                rows.append((len(rows) * 7 % 1009, " ".join(copy)))
    rows += [(5000, None), (5001, ""), (5002, " \n"), (None, rows[0][1]), (rows[3]), (5003, rows[9][1].upper())]
    return rows


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_all_pairs(spark, n, percent, monkeypatch):
    monkeypatch.setattr(similar, "TREE_ROWS", 4)
    rows = variants()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, node int")
    found = sorted((tuple(r) for r in similar.similar_groups(docs, n=n, percent=percent).collect()), key=repr)
    assert found == brute_force(rows, n, percent)


def test_empty_table(spark):
    assert similar.similar_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_tree_finds_every_allowed_pair():
    rng = np.random.default_rng(0)
    points = rng.poisson(6, (700, similar.DIMENSIONS)).astype(np.int32)
    points[350:] = np.maximum(points[:350] + rng.integers(-1, 2, (350, similar.DIMENSIONS)), 0)
    q, p = similar.RTree(points).search(points[:50], 80)
    shared = np.minimum(points[:50, None], points[None]).sum(axis=2)
    allowed = shared * 180 >= 80 * (points[:50].sum(axis=1)[:, None] + points.sum(axis=1)[None])
    assert set(zip(q.tolist(), p.tolist(), strict=True)) == set(zip(*(x.tolist() for x in np.nonzero(allowed)), strict=True))

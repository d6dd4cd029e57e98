"""Runs of repeated words, against a search of every stretch."""

import random

import numpy as np
import pytest

from jobsift.llm import periodic_runs


def every_run(words, least_words, least_repeats):
    found = {}
    for period in range(1, len(words) // least_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(least_words, least_repeats * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("weak", [False, True])
@pytest.mark.parametrize("repeats", [2, 3, 4])
def test_runs_equal_those_of_a_full_search(monkeypatch, repeats, weak):
    if weak:  # hashes that clash all the time may cost time, but not change a run
        monkeypatch.setattr(periodic_runs, "_hashes", lambda v: v.astype(np.uint64) % np.uint64(3) + np.uint64(1))
    rng = random.Random(repeats)
    for size in range(160):
        words = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(size + 1))]
        for _ in range(rng.randrange(3)):
            piece = [rng.randrange(3) for _ in range(rng.randint(1, 9))]
            at = rng.randrange(len(words) + 1)
            words[at:at] = piece * rng.randint(2, 6) + piece[: rng.randrange(len(piece))]
        found = periodic_runs.find_runs(np.array(words, np.int64), 6, repeats)
        assert [tuple(r) for r in found.tolist()] == every_run(words, 6, repeats), words


def test_one_word_repeated_takes_no_quadratic_time():
    runs = periodic_runs.find_runs(np.zeros(300_000, np.int64))
    assert runs.tolist() == [[0, 300_000, 1]]


def test_texts_keep_one_period_of_each_run(spark, monkeypatch):
    monkeypatch.setattr("jobsift.llm.words.BLOCK_BYTES", 50)
    rows = [
        (1, "so  so so so so\nso long"),
        (2, "a b c a b c a b c a b c a end"),
        (3, "So so So so no run"),
        (4, None),
        (5, " \t\n"),
        (6, "é è é è é è é è"),
        (7, "x x x"),
        (7, "x x x"),
        (None, "x x x x x x"),
        (8, "w " * 50_000),
        (9, "end"),
    ]
    docs = spark.createDataFrame([(*r, 1, "y") for r in rows], "doc_id long, text string, runs int, collapsed string")
    found = periodic_runs.collapse_runs(docs).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in found}
    assert by_id == {
        1: ([(0, 6, 1)], "so long"),
        2: ([(0, 13, 3)], "a b c end"),
        3: ([], "So so So so no run"),
        4: ([], ""),
        5: ([], ""),
        6: ([(0, 8, 2)], "é è"),
        7: ([], "x x x"),
        None: ([(0, 6, 1)], "x"),
        8: ([(0, 50_000, 1)], "w"),
        9: ([], "end"),
    }
    assert periodic_runs.collapse_runs(docs.limit(0)).collect() == []

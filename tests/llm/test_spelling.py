"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from jobsift.llm import spelling


def one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected_variants(texts, least_letters=6, least_count=5, times=5):
    lower = str.maketrans(spelling._UPPER, spelling._LOWER)
    counts = Counter(w.translate(lower) for t in texts for w in re.findall(r"[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= least_letters and n >= least_count}
    near = {w: [x for x in words if one_letter_apart(w, x)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-words[x], x), default=None)
        form[w] = best if best is not None and words[best] >= times * words[w] else None

    def root(w):
        while form[w] is not None:
            w = form[w]
        return w

    return sorted((w, form[w] or "", root(w), n, len(near[w]), words.get(form[w], 0)) for w, n in words.items())


def found_variants(docs):
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in spelling.spelling_variants(docs).collect())


def test_variants_equal_a_comparison_of_all_pairs(spark):
    """The misspelled texts are made up: each copy of a word has a chance of one wrong letter."""
    rng = random.Random(5)
    letters = "abcdeéÉÿ"
    stems = ["".join(rng.choice(letters) for _ in range(rng.randint(6, 11))) for _ in range(12)]
    texts = [None, "", "Äpfel apfel", "banana " * 200, "bananas " * 30 + "banan " * 9, "BANANÀS " * 5 + "xbananàs, xbananàs " * 3]
    for _ in range(120):
        words = []
        for _ in range(150):
            w = rng.choice(stems)
            for _ in range(rng.choice([0, 0, 0, 0, 1, 1, 2])):
                at = rng.randrange(len(w))
                w = w[:at] + rng.choice(["", rng.choice("ab"), w[at] + "a"]) + w[at + 1 :]
            words.append(w)
        texts.append(rng.choice([" ", "-", "7"]).join(words))
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string")
    expected = expected_variants(texts)
    assert len(expected) > 150 and any(form and form != root for _, form, root, *_ in expected)
    assert found_variants(docs) == expected


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("",), ("too rare a word",)], "text string")
    assert spelling.spelling_variants(docs).collect() == []
    assert spelling.spelling_variants(docs.limit(0)).collect() == []
    with pytest.raises(ValueError, match="least_letters"):
        spelling.spelling_variants(docs, least_letters=4)

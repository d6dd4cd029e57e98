"""Held-out accuracy of the classifiers, and the language model against plain counts."""

import collections
import math
import random
import re
import zlib

import pyarrow as pa
import pytest

from jobsift.llm import class_lm, quality, queries, toxicity
from jobsift.llm.words import split_words


def ranked_right(rows):
    """Share of (positive, negative) pairs that the scores order correctly."""
    good, bad = [s for s, y in rows if y], [s for s, y in rows if not y]
    return sum((g > b) + 0.5 * (g == b) for g in good for b in bad) / (len(good) * len(bad))


@pytest.mark.parametrize(("job", "label", "folds", "held_out", "least"), [(queries.document_quality, "quality", 5, 0, 0.99), (queries.document_toxicity, "toxic", 3, 1, 0.85)])
def test_held_out_documents(spark, sf001, job, label, folds, held_out, least):
    labels = {r.doc_id: r[label] for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    found = job(spark, sf001).collect()
    assert len(found) == spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == held_out) and 0 <= r.score <= 1 for r in found)
    assert ranked_right([(r.score, labels[r.doc_id]) for r in found if r.held_out and r.doc_id in labels]) >= least


def test_quality_with_every_document_labelled(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").filter("quality is not null")
    docs = spark.read.parquet(f"{sf001}/documents.parquet").join(labels.select("doc_id", "quality"), "doc_id")
    found = quality.score(docs, quality.fit(docs, labels)).select("quality", "score").collect()
    bad, good = ([r.score for r in found if r.quality == kind] for kind in (0, 1))
    assert sum(s < 0.3 for s in bad) >= 0.8 * len(bad)
    assert sum(s >= 0.3 for s in good) >= 0.99 * len(good)


def test_toxicity_learned_by_several_tasks(spark, sf001, monkeypatch):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    assert toxicity.fit(docs, labels).models == 1
    monkeypatch.setattr(toxicity, "SHARE_ROWS", labels.filter("toxic is not null").count() // 3 + 1)
    model = toxicity.fit(docs, labels)
    known = {r.doc_id: r.toxic for r in labels.collect()}
    scored = toxicity.score(docs, model).select("doc_id", "score").collect()
    assert model.models == 3
    assert ranked_right([(r.score, known[r.doc_id]) for r in scored if known.get(r.doc_id) is not None]) >= 0.85


@pytest.mark.parametrize("classifier", [quality, toxicity])
def test_odd_rows(spark, classifier):
    docs = spark.createDataFrame([(1, "fine words here", 1), (2, None, 1), (2, "", 1), (None, "x " * 50_000, 1)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, 1, 1), (1, 0, 1), (2, None, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    for known in (labels, labels.limit(0)):
        found = classifier.score(docs, classifier.fit(docs, known)).collect()
        assert len(found) == 4 and all(0 <= r.score <= 1 for r in found)
    assert classifier.score(docs.limit(0), classifier.fit(docs.limit(0), labels)).collect() == []


def test_language_model(spark, sf0001, monkeypatch):
    monkeypatch.setattr(class_lm, "BROADCAST_WORDS", 1500)
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t)) for i, t in docs.items()}
    train = [i for i in docs if zlib.crc32(str(i).encode()) % 7 != 2]
    counts = collections.Counter(w for i in train for w in split[i])
    total, distinct = sum(counts.values()) + len(train), len(counts) + 1
    found = queries.document_likelihood(spark, sf0001).collect()
    assert len(found) == len(docs)
    for r in found:
        words = split[r.doc_id]
        base = sum(math.log10(counts[w] + 1) for w in words) + math.log10(len(train) + 1) - (len(words) + 1) * math.log10(total + distinct + 1)
        assert r.base_score == pytest.approx(base)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words) + 1, sum(w in counts for w in words) + 1, total)
    held_out = [r for r in found if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_language_model_on_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b a"), (2, None), (2, ""), (None, "a b"), (3, "new " * 30_000)], "doc_id long, text string")
    model, counts = class_lm.fit(docs.filter("doc_id = 1"))
    found = class_lm.score(docs, model, counts).collect()
    assert sorted(r.n_tokens for r in found) == [1, 1, 3, 4, 30_001]
    assert all(r.score < 0 and r.base_score < 0 for r in found)
    model, counts = class_lm.fit(docs.limit(0))
    assert [r.base_score for r in class_lm.score(docs.limit(2), model, counts).collect()] == [0.0, 0.0]


def test_words_beyond_the_exchanged_ones_get_classes(spark, monkeypatch):
    """Made-up sentences in which words of two kinds take turns; spellings don't tell the kinds apart."""
    monkeypatch.setattr(class_lm, "EXCHANGED_WORDS", 20)
    draw = random.Random(5)
    names = [f"w{i}" for i in range(400)]
    draw.shuffle(names)
    kinds = names[:200], names[200:]
    pick = lambda kind: kinds[kind][min(int(draw.expovariate(0.03)), 199)]
    rows = [(i, " ".join(pick(k % 2) for k in range(30))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model, counts = class_lm.fit(docs)
    hashes = {w: split_words(pa.array([w])).hashes[0] for w in names}
    place = {h: at for h, at in zip(model.vocabulary.hashes, model.vocabulary.places, strict=True) if at > 0}
    found = [collections.Counter(model.classes[place[hashes[w]]] for w in kind if hashes[w] in place) for kind in kinds]
    # A word seen twice can fall among the wrong ones.
    assert len(place) > 200 and sum(min(found[0][c], found[1][c]) for c in found[0]) <= 0.05 * len(place)
    # The probabilities of all words of a class, with one never seen for each ending, add up to one.
    total = collections.Counter()
    for at, (kind, share) in enumerate(zip(model.classes, 10**model.emissions, strict=True)):
        total[kind] += share * (at < model.vocabulary.size - class_lm.ENDINGS)
    rest = dict.fromkeys(range(class_lm.ENDINGS), 1)
    for r in counts.collect():
        if r.word % 2**64 not in place:
            rest[r.ending] += r.times + 1
    for ending, n in rest.items():
        at = model.vocabulary.size - class_lm.ENDINGS + ending
        total[model.classes[at]] += 10 ** model.emissions[at] * n
    assert all(share == pytest.approx(1) for share in total.values())

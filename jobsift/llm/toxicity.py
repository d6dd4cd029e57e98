"""Toxicity as logistic regression over hashed words, word pairs and skip-grams.

The weights are learned online with FTRL-proximal: every coordinate has its own
learning rate, and an L1 penalty keeps a weight at zero until enough evidence
gathers. What remains is a short list of weights, small enough to broadcast.

Training rows are dealt over several tasks; each learns on its own share, and the
models are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.llm.quality import add_scores
from jobsift.llm.words import NOT_ALPHANUMERIC, blocks, first_distinct, join_hashes, split_words

BITS = 20  # weights are kept in 2^20 places
SAMPLE_ROWS = 40_000  # most labelled documents to learn from
SHARE_ROWS = 20_000  # documents that one task learns from
PASSES = 5


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, place) pairs: words, neighbouring words, and words with one word between."""
    words = split_words(texts, NOT_ALPHANUMERIC)
    h, rows = words.hashes, words.rows
    found, at = [h], [rows]
    for gap in (1, 2):
        same = rows[gap:] == rows[:-gap]
        found.append(join_hashes(h[:-gap][same], h[gap:][same], np.full(int(same.sum()), gap, np.uint64)) if len(h) > gap else h[:0])
        at.append(rows[gap:][same] if len(h) > gap else rows[:0])
    places = (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64)
    row, place, _ = first_distinct(np.concatenate(at), places)
    return row, place


class ToxicityModel:
    """Sparse weights by place and the bias, averaged over ``models`` tasks."""

    def __init__(self, places: np.ndarray, weights: np.ndarray, bias: float, models: int):
        self.places, self.weights, self.bias, self.models = places, weights.astype(np.float32), bias, models

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        dense = np.zeros(1 << BITS, dtype=np.float32)
        dense[self.places] = self.weights
        row, place = features(texts)
        total = np.bincount(row, weights=dense[place], minlength=len(texts)) + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def learn(examples: list[tuple[np.ndarray, int]], alpha: float = 1.0, beta: float = 1.0, l1: float = 8.0, l2: float = 0.0) -> np.ndarray:
    """FTRL-proximal over (places, label) examples; the last weight is the bias."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        return np.where(np.abs(z[at]) <= l1, 0.0, (np.sign(z[at]) * l1 - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2))

    for _ in range(PASSES):
        for places, label in examples:
            at = np.append(places, 1 << BITS)
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            seen = n[at]
            z[at] += gradient - (np.sqrt(seen + gradient**2) - np.sqrt(seen)) / alpha * w
            n[at] = seen + gradient**2
    return weights(slice(None))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from the labelled documents; pass only rows to learn from.

    At most ``sample_rows`` labelled documents are used, chosen by a hash of the
    identifier, and dealt over tasks by ``SHARE_ROWS``. An identifier with several labels is toxic if any of them is 1; null
    labels and identifiers are ignored. Without labelled documents every score is 0.5.
    """
    known = labels.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).cast("int").alias("_label"))
    shares = max(1, -(-min(known.count(), sample_rows) // SHARE_ROWS))
    chosen = F.broadcast(known.orderBy(F.xxhash64("_id")).limit(sample_rows))
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(chosen, "_id")

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in batches:
            for block in blocks(batch, "_text"):
                row, place = features(block.column("_text"))
                cuts = np.searchsorted(row, np.arange(1, block.num_rows))
                examples += zip(np.split(place.astype(np.int32), cuts), block.column("_label").to_pylist(), strict=True)
        if examples:
            found = learn(examples)
            at = np.flatnonzero(found)
            at = at if len(at) and at[-1] == 1 << BITS else np.append(at, 1 << BITS)
            yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(found[at], pa.float64())], ["place", "weight"])

    share = F.pmod(F.xxhash64("_id"), F.lit(shares)).cast("int")
    dealt = texts.repartitionById(shares, share).sortWithinPartitions(F.xxhash64("_id", F.lit(1)))
    found = dealt.mapInArrow(train, "place long, weight double").groupBy("place").agg(F.sum("weight").alias("weight"), F.count(F.lit(1)).alias("models")).toArrow()
    places, weights = found["place"].to_numpy(), found["weight"].to_numpy()
    bias = places == 1 << BITS
    models = int(found["models"].to_numpy()[bias].sum()) or 1  # every model has a bias
    return ToxicityModel(places[~bias], weights[~bias] / models, float(weights[bias].sum()) / models, models)


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add each whole text's probability of being toxic; null counts as empty.

    All rows and columns stay; a column named ``score_col`` is replaced.
    """
    return add_scores(docs, model, text_col, score_col)

"""Quality classifier learned from trusted good documents and unlabelled text.

Only good examples are trusted; unlabelled text is a mixture of good and bad. With
the share of good documents (the class prior), the risk on bad documents equals the
unlabelled risk less the good documents' part. That difference is held at zero or
above, as it would otherwise be driven negative by overfitting (non-negative
positive-unlabelled learning).

A document is described by the make-up of its whole text: kinds of characters, word
lengths and repetition. Each measure is cut into ranges at its quantiles, so the
linear model can follow any curve of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.llm.words import blocks, first_distinct, ngrams, split_words, text_bytes

SAMPLE_ROWS = 10_000  # most trusted and most unlabelled documents to learn from
RANGES = 16
STEPS = 500

_BYTES = np.arange(256)
# Kinds of bytes whose shares are measured.
_KINDS = [
    (_BYTES >= 65) & (_BYTES <= 90),
    (_BYTES >= 97) & (_BYTES <= 122),
    (_BYTES >= 48) & (_BYTES <= 57),
    np.isin(_BYTES, [*b".,;:"]),
    np.isin(_BYTES, [*b"!?"]),
    np.isin(_BYTES, [*b"#$%&*+/<=>@\\^_`{|}~[]()"]),
    np.isin(_BYTES, [*b" \t"]),
    _BYTES == 10,
    _BYTES >= 128,
]


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(values, dtype=np.float64))[starts])


def measures(texts: pa.Array) -> np.ndarray:
    """One row of measures for each text; empty texts measure 0."""
    data, starts = text_bytes(texts)
    size = np.maximum(np.diff(starts), 1)
    columns = [np.log1p(np.diff(starts))]
    columns += [_sums(kind[data], starts) / size for kind in _KINDS]
    words = split_words(texts)
    counts = np.diff(words.offsets)
    n = np.maximum(counts, 1)
    lengths = (words.ends - words.begins).astype(np.float64)
    mean = _sums(lengths, words.offsets) / n
    columns += [mean, np.sqrt(np.maximum(_sums(lengths**2, words.offsets) / n - mean**2, 0))]
    columns.append(_sums(lengths == 1, words.offsets) / n)
    rows = words.rows
    again = np.zeros(len(rows), dtype=bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (rows[1:] == rows[:-1])
    columns.append(_sums(again, words.offsets) / n)
    for length in (1, 3):
        hashes, at = ngrams(words, length)
        row, _, times = first_distinct(rows[at], hashes)
        total = np.maximum(np.bincount(rows[at], minlength=len(counts)), 1)
        columns.append(np.bincount(row, minlength=len(counts)) / total)
        most = np.zeros(len(counts))
        np.maximum.at(most, row, times)
        columns.append(most / total)
    return np.column_stack(columns)


class QualityModel:
    """Ranges of the measures and a weight for each."""

    def __init__(self, good: np.ndarray, unlabelled: np.ndarray, prior: float):
        cuts = np.linspace(0, 1, RANGES + 1)[1:-1]
        # Extremes set bad documents apart, so the ends get finer ranges.
        self.cuts = np.quantile(np.vstack([good, unlabelled]), np.unique([0.002, 0.01, 0.03, *cuts, 0.97, 0.99, 0.998]), axis=0)
        self.prior = prior
        g, u = self._ranges(good), self._ranges(unlabelled)
        self.weights = np.zeros((len(self.cuts) + 1, good.shape[1]))
        self.bias = 0.0
        self._fit(g, u)

    def _ranges(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(self.cuts[:, j], x[:, j]) for j in range(x.shape[1])])

    def _logit(self, ranges: np.ndarray) -> np.ndarray:
        return self.weights[ranges, np.arange(ranges.shape[1])].sum(axis=1) + self.bias

    def _fit(self, good: np.ndarray, unlabelled: np.ndarray, rate: float = 0.05, decay: float = 1e-5) -> None:
        """Adam on the non-negative risk; the loss of an example is the probability of the wrong answer."""
        shape, width = self.weights.shape, self.weights.shape[1]
        flat = [r * width + np.arange(width) for r in (good, unlabelled)]
        m, v = np.zeros(self.weights.size + 1), np.zeros(self.weights.size + 1)
        for step in range(1, STEPS + 1):
            pg, pu = (1 / (1 + np.exp(-np.clip(self._logit(x), -30, 30))) for x in (good, unlabelled))
            slope_g, slope_u = pg * (1 - pg) / len(pg), pu * (1 - pu) / len(pu)
            if pu.mean() - self.prior * pg.mean() >= 0:
                slope = -2 * self.prior * slope_g, slope_u
            else:  # step back from a risk that no data could have
                slope = self.prior * slope_g, -slope_u
            gradient = np.zeros(self.weights.size + 1)
            for at, s in zip(flat, slope, strict=True):
                gradient[:-1] += np.bincount(at.ravel(), weights=np.repeat(s, width), minlength=self.weights.size)
                gradient[-1] += s.sum()
            gradient[:-1] += decay * self.weights.ravel()
            m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient**2
            move = rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            self.weights -= move[:-1].reshape(shape)
            self.bias -= move[-1]

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is good."""
        return 1 / (1 + np.exp(-np.clip(self._logit(self._ranges(measures(texts))), -30, 30)))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn from the documents that ``labels`` marks 1 and from all documents as unlabelled text.

    Pass only rows to learn from. The class prior is the share of 1 among the labels.
    Unlabelled text stands for the whole mixture, so labelled documents are part of it.
    Of each kind, at most ``sample_rows`` documents are read, chosen by a hash of the
    identifier. An identifier with several labels is good only if all of them are 1;
    null labels and identifiers are ignored. Without good documents every score is 0.5.
    """
    known = labels.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("_id")).agg(F.min(label_col).alias("_label"))
    share = known.agg(F.avg("_label")).first()[0]
    good = known.filter("_label = 1").orderBy(F.xxhash64("_id")).limit(sample_rows).select("_id", F.lit(True).alias("_good"))
    others = docs.select(F.col(id_col).alias("_id")).filter("_id is not null").distinct()
    # Another order than that of the good ones, so that the same documents do not lead both.
    others = others.orderBy(F.xxhash64("_id", F.lit(1))).limit(sample_rows).select("_id", F.lit(False).alias("_good"))
    chosen = F.broadcast(good.unionByName(others))  # at most twice sample_rows

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "_text"):
                values = measures(block.column(0))
                yield pa.RecordBatch.from_arrays([block.column(1), pa.array(list(values), pa.list_(pa.float64()))], ["_good", "values"])

    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(chosen, "_id").select("_text", "_good")
    sample = texts.mapInArrow(measure, "_good boolean, values array<double>").toArrow()
    flags = sample["_good"].to_numpy().astype(bool)
    width = measures(pa.array([""])).shape[1]
    values = np.array(sample["values"].to_pylist(), dtype=np.float64).reshape(-1, width)
    trusted, unlabelled = values[flags], values[~flags]
    if not len(trusted):
        return QualityModel(np.zeros((1, width)), np.zeros((1, width)), 0.5)
    return QualityModel(trusted, unlabelled if len(unlabelled) else trusted, min(max(share, 0.01), 0.99))


def score(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add each whole text's probability of being good; null counts as empty.

    All rows and columns stay; a column named ``score_col`` is replaced.
    """
    return add_scores(docs, model, text_col, score_col)


def add_scores(docs: DataFrame, model, text_col: str, score_col: str) -> DataFrame:
    """Add ``model.score`` of every text, block by block."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop(score_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, text_col):
                scores = pa.array(shared.value.score(block.column(text_col)), pa.float64())
                yield pa.RecordBatch.from_arrays([*block.columns, scores], [*block.schema.names, score_col])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(run, f"{schema}, `{score_col}` double")


def fold(id_column: Column, folds: int) -> Column:
    """Which of ``folds`` parts a document is in, by the checksum of its identifier."""
    return F.crc32(id_column.cast("string").cast("binary")) % folds

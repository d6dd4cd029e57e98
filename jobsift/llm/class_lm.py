"""Class-based bigram language model: scores of whole texts.

Words are put into classes by exchange clustering: each word in turn moves to the
class in which neighbouring classes predict each other best. A text's probability is
the product of class transitions and of words within their classes, all smoothed.

The most frequent words are exchanged one by one. Every other word that occurs often
enough then takes the class that explains its neighbours best; their classes are counted
in Spark, so the clustered vocabulary and the number of classes grow with the corpus. Words
too rare for that share a place with the words of the same ending, so that every word has
a class. Counts of all words of the training documents are kept as a table; frequent ones
are broadcast, and a document's rare words are joined with the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.llm.words import Words, blocks, first_distinct, mix, split_words
from jobsift.session import reuse

EXCHANGED_WORDS = 1000
LEAST_TIMES = 2  # a word seen once says too little about its neighbours
ENDINGS = 255
CLASSES = (48, 200)  # fewest and most; between them the cube root of the number of distinct words
ROUNDS = 6
BROADCAST_WORDS = 500_000  # counts and classes held by every task: about 15 MB
_HELD_TOKENS = 4_000_000  # tokens that a task counts before it passes the counts on


def _endings(words: Words, chosen: np.ndarray | slice = slice(None)) -> np.ndarray:
    """A number from 0 to ENDINGS - 1 for the last three bytes of each chosen word."""
    begins, ends = words.begins[chosen], words.ends[chosen]
    total = np.zeros(len(ends), dtype=np.uint64)
    for back in (1, 2, 3):
        at = ends - back
        byte = words.data[np.maximum(at, begins)].astype(np.uint64)
        total = total * np.uint64(257) + np.where(at >= begins, byte | np.uint64(32), np.uint64(0))
    return (mix(total) % np.uint64(ENDINGS)).astype(np.int64)


class Vocabulary(NamedTuple):
    """Frequent words and the places of the clustered ones; place 0 is the end of a text, the last ENDINGS are the endings."""

    hashes: np.ndarray  # sorted, and the largest possible one at last
    places: np.ndarray  # -1 for words that count as their ending
    starts: np.ndarray  # index of the first hash with each value of the leading bits
    clustered: int

    @property
    def size(self) -> int:
        return 1 + self.clustered + ENDINGS

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Index of each word, or -1. Leading bits lead to within a step or two of it, much sooner than a binary search."""
        at = self.starts[hashes >> np.uint64(65 - len(self.starts).bit_length())]
        behind = np.flatnonzero(self.hashes[at] < hashes)
        while len(behind):
            at[behind] += 1
            behind = behind[self.hashes[at[behind]] < hashes[behind]]
        return np.where((self.hashes[at] == hashes) & (at < len(self.hashes) - 1), at, -1)

    def of(self, words: Words, at: np.ndarray | None = None) -> np.ndarray:
        """The place of each word; ``at`` is what ``find`` gives for them."""
        places = self.places[self.find(words.hashes) if at is None else at].astype(np.int64)
        others = np.flatnonzero(places < 0)
        places[others] = 1 + self.clustered + _endings(words, others)
        return places


def _vocabulary(hashes: np.ndarray, clustered: int) -> Vocabulary:
    """Gives each of the first ``clustered`` words the place after the one before it."""
    order = np.argsort(hashes)
    ordered = np.append(hashes[order], np.uint64(2**64 - 1))
    bits = max(1, len(hashes).bit_length())
    starts = np.searchsorted(ordered, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
    places = np.append(np.where(order < clustered, 1 + order, -1), -1)
    return Vocabulary(ordered, places.astype(np.int32), starts.astype(np.int32), clustered)


class ClassModel(NamedTuple):
    """Everything that a task needs to score texts, but for the counts of rare words."""

    vocabulary: Vocabulary
    classes: np.ndarray  # class of each place
    transitions: np.ndarray  # log10 probability of a class after a class
    emissions: np.ndarray  # log10 probability of a place in its class; for an ending also less log10 of its words' total
    counts: np.ndarray  # of the words in the vocabulary
    documents: int  # texts learned from, which is also the count of ends
    tokens: int
    distinct: int


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each word (as a hash) occurs in all texts, with the number of its ending."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def total() -> pa.RecordBatch:
            hashes, first, times = np.unique(np.concatenate([h for h, _ in held]), return_index=True, return_counts=True)
            endings = np.concatenate([e for _, e in held])[first]
            return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(endings, pa.int32()), pa.array(times, pa.int64())], ["word", "ending", "times"])

        for batch in batches:
            for block in blocks(batch, text_col):
                words = split_words(block.column(0))
                held.append((words.hashes, _endings(words).astype(np.uint8)))
                size += len(words.hashes)
                if size > _HELD_TOKENS:
                    yield total()
                    held, size = [], 0
        if held:
            yield total()

    # One word's endings differ only in upper and lower case or if two words share a hash.
    return docs.select(text_col).mapInArrow(count, "word long, ending int, times long").groupBy("word").agg(F.min("ending").alias("ending"), F.sum("times").alias("times"))


def _pair_counts(docs: DataFrame, text_col: str, vocabulary: Vocabulary) -> np.ndarray:
    """How often one place follows another, over all texts."""
    size = vocabulary.size

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, dtype=np.int64)
        for batch in batches:
            for block in blocks(batch, text_col):
                words = split_words(block.column(0))
                now, before = _sequence(words, vocabulary.of(words))
                total += np.bincount(before * size + now, minlength=size * size)
        at = np.flatnonzero(total)
        for start in range(0, len(at), 100_000):
            part = at[start : start + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(total[part])], ["pair", "times"])

    found = docs.select(text_col).mapInArrow(count, "pair long, times long").groupBy("pair").agg(F.sum("times").alias("times")).toArrow()
    pairs = np.zeros(size * size, dtype=np.float64)
    pairs[found["pair"].to_numpy()] = found["times"].to_numpy()
    return pairs.reshape(size, size)


def _class_pairs(docs: DataFrame, text_col: str, vocabulary: Broadcast, classes: np.ndarray, size: int) -> np.ndarray:
    """How often one class follows another, over all texts."""
    shared = docs.sparkSession.sparkContext.broadcast(classes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, classes = vocabulary.value, shared.value.astype(np.int64)
        total = np.zeros(size * size, dtype=np.int64)
        for batch in batches:
            for block in blocks(batch, text_col):
                words = split_words(block.column(0))
                now, before = _sequence(words, places.of(words))
                total += np.bincount(classes[before] * size + classes[now], minlength=size * size)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["pair", "times"])

    found = docs.select(text_col).mapInArrow(count, "pair long, times long").groupBy("pair").agg(F.sum("times").alias("times")).toArrow()
    between = np.zeros(size * size)
    between[found["pair"].to_numpy()] = found["times"].to_numpy()
    return between.reshape(size, size)


def _log_transitions(between: np.ndarray) -> np.ndarray:
    return np.log10((between + 0.1) / (between.sum(axis=1, keepdims=True) + 0.1 * len(between)))


def _by_neighbours(docs: DataFrame, text_col: str, vocabulary: Broadcast, classes: np.ndarray, between: np.ndarray) -> np.ndarray:
    """``classes`` with each word after the exchanged ones in the class that makes its neighbours likeliest.

    A word's neighbours are counted by class, which gives at most two numbers for each
    class, whatever the corpus. Words are then judged apart from each other.
    """
    size, first, last = len(between), 1 + EXCHANGED_WORDS, len(classes) - ENDINGS
    shared = docs.sparkSession.sparkContext.broadcast(classes)
    after = _log_transitions(between)
    # The word itself is the likelier the less its class holds otherwise.
    shares = -np.log10(between.sum(axis=0) + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, classes = vocabulary.value, shared.value.astype(np.int64)
        held, tokens = [], 0

        def total() -> pa.RecordBatch:
            keys, times = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(keys // (2 * size), pa.int32()), pa.array(keys % (2 * size), pa.int32()), pa.array(times, pa.int64())], ["place", "slot", "times"])

        for batch in batches:
            for block in blocks(batch, text_col):
                words = split_words(block.column(0))
                now, before = _sequence(words, places.of(words))
                for word, slot in ((now, classes[before]), (before, size + classes[now])):
                    mine = (word >= first) & (word < last)
                    held.append(word[mine] * (2 * size) + slot[mine])
                    tokens += len(held[-1])
                if tokens > _HELD_TOKENS:
                    yield total()
                    held, tokens = [], 0
        if held:
            yield total()

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 10_000):
                part = batch.slice(start, 10_000)
                slots, times = part.column(1), part.column(2)
                seen = np.zeros((part.num_rows, 2 * size))
                row = np.repeat(np.arange(part.num_rows), slots.value_lengths().to_numpy())
                seen[row, slots.flatten().to_numpy()] = times.flatten().to_numpy()
                likely = seen[:, :size] @ after + seen[:, size:] @ after.T + seen[:, :size].sum(axis=1, keepdims=True) * shares
                likely[:, 0] = -np.inf  # the end of a text
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(likely.argmax(axis=1))], ["place", "class"])

    # Tasks have counted their own rows, so one shuffle by word serves both groupings.
    counted = docs.select(text_col).mapInArrow(count, "place int, slot int, times long").repartition("place").groupBy("place", "slot").agg(F.sum("times").alias("times"))
    lists = counted.groupBy("place").agg(F.collect_list(F.struct("slot", "times")).alias("_seen")).select("place", "_seen.slot", "_seen.times")
    found = lists.mapInArrow(choose, "place int, class long").toArrow()  # at most BROADCAST_WORDS rows
    classes = classes.copy()
    classes[found["place"].to_numpy()] = found["class"].to_numpy()
    return classes


def _sequence(words: Words, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``places`` of the words with those of the text ends between them, and the place before each."""
    ends = words.offsets[1:] + np.arange(len(words.offsets) - 1)
    now = np.zeros(len(words.hashes) + len(ends), dtype=np.int64)
    inner = np.ones(len(now), dtype=bool)
    inner[ends] = False
    now[inner] = places
    return now, np.append(0, now[:-1])  # a text starts after the end of another


def exchange(pairs: np.ndarray, classes: int = CLASSES[0], rounds: int = ROUNDS) -> np.ndarray:
    """Class of each place, from how often places follow each other.

    Starts with places dealt by frequency. In each round, every place moves to the
    class that raises the likelihood of the class bigrams most, until none moves. The
    end of a text keeps class 0 to itself.
    """
    size = len(pairs)
    order = np.argsort(-pairs.sum(axis=0), kind="stable")
    order = order[order != 0]
    found = np.zeros(size, dtype=np.int64)
    found[order] = 1 + np.arange(size - 1) % (classes - 1)
    member = np.zeros((size, classes))
    member[np.arange(size), found] = 1
    between = member.T @ pairs @ member
    after, before = pairs @ member, pairs.T @ member  # of each place: classes that follow it, that it follows
    self_pairs = np.diag(pairs)
    xlogx = lambda x: x * np.log(np.maximum(x, 1))
    every = np.arange(classes)
    for _ in range(rounds):
        moved = 0
        for w in order:
            out, into, own, old = after[w].copy(), before[w].copy(), self_pairs[w], found[w]
            if not out.any() and not into.any():
                continue
            between[old] -= out
            between[:, old] -= into
            between[old, old] += own
            out[old] -= own
            into[old] -= own
            # Gain of each class: its row and column with the place less without it.
            rows, columns = between + out, between + into[:, None]
            gain = (xlogx(rows) - xlogx(between)).sum(axis=1) + (xlogx(columns) - xlogx(between)).sum(axis=0)
            corner = np.diag(between)
            gain += xlogx(corner + out + into + own) - xlogx(corner + out) - xlogx(corner + into) + xlogx(corner)
            total_out, total_in = between.sum(axis=1), between.sum(axis=0)
            gain -= xlogx(total_out + out.sum() + own) - xlogx(total_out) + xlogx(total_in + into.sum() + own) - xlogx(total_in)
            gain[0] = -np.inf
            new = int(every[np.argmax(gain)])
            between[new] += out
            between[:, new] += into
            between[new, new] += own
            if new != old:
                moved += 1
                found[w] = new
                after[:, old] -= pairs[:, w]
                after[:, new] += pairs[:, w]
                before[:, old] -= pairs[w]
                before[:, new] += pairs[w]
        if not moved:
            break
    return found


def fit(docs: DataFrame, text_col: str = "text") -> tuple[ClassModel, DataFrame]:
    """Learn from all given documents; null texts count as empty.

    Returns the model and the table of all word counts, which ``score`` joins.
    """
    counts = reuse(word_counts(docs, text_col))
    documents = docs.count()
    # Tokens and distinct words of each ending.
    rest = np.zeros((ENDINGS, 2))
    sums = counts.groupBy("ending").agg(F.sum("times").alias("times"), F.count(F.lit(1)).alias("words")).toArrow()
    rest[sums["ending"].to_numpy()] = np.column_stack([sums["times"].to_numpy(), sums["words"].to_numpy()])
    tokens, distinct = int(rest[:, 0].sum()) + documents, int(rest[:, 1].sum()) + (documents > 0)
    top = counts.orderBy(F.desc("times"), "word").limit(BROADCAST_WORDS).toArrow()
    hashes, times = top["word"].to_numpy().view(np.uint64), top["times"].to_numpy()

    size = int(np.clip(round(distinct ** (1 / 3)), *CLASSES))
    exchanged = _vocabulary(hashes[:EXCHANGED_WORDS], len(hashes[:EXCHANGED_WORDS]))
    pairs = _pair_counts(docs, text_col, exchanged)
    classes = exchange(pairs, size)
    clustered = max(exchanged.clustered, int((times >= LEAST_TIMES).sum()))
    vocabulary = _vocabulary(hashes, clustered)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    endings = top["ending"].to_numpy()[:clustered]
    if clustered > EXCHANGED_WORDS:
        between = np.zeros((size, size))
        np.add.at(between, (classes[:, None], classes[None, :]), pairs)
        # Until they have a class of their own, further words count as their ending.
        further = classes[-ENDINGS:][endings[EXCHANGED_WORDS:]]
        classes = np.concatenate([classes[:-ENDINGS], further, classes[-ENDINGS:]])
        classes = _by_neighbours(docs, text_col, shared, classes.astype(np.int16), between)
    transitions = _log_transitions(_class_pairs(docs, text_col, shared, classes.astype(np.int16), size))
    shared.destroy()  # both counts are complete

    # Endings keep the words without a place of their own, and one more for words never seen.
    np.subtract.at(rest, endings, np.column_stack([times[:clustered], np.ones(clustered)]))
    seen = np.concatenate([[documents], times[:clustered], rest[:, 0]]) + 0.5
    emissions = np.log10(seen / np.bincount(classes, weights=seen, minlength=size)[classes])
    emissions[-ENDINGS:] -= np.log10(rest.sum(axis=1) + 1)
    return ClassModel(vocabulary, classes.astype(np.int16), transitions, emissions, times[np.argsort(hashes)], documents, tokens, distinct), counts


def score(docs: DataFrame, model: ClassModel, counts: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every whole text, its end included.

    Returns one row per input row: the identifier, ``n_tokens``, ``n_known`` (tokens
    seen in training), ``base_score`` (unigrams with add-one smoothing) and ``score``
    (the class model). A null or empty text is its end alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        first_ending = m.vocabulary.size - ENDINGS
        for batch in batches:
            for block in blocks(batch, text_col):
                words = split_words(block.column(2))
                at = m.vocabulary.find(words.hashes)
                now, before = _sequence(words, m.vocabulary.of(words, at))
                inner = np.ones(len(now), dtype=bool)
                ends = words.offsets[1:] + np.arange(block.num_rows)
                inner[ends] = False
                rows, n = words.rows, block.num_rows
                all_rows = np.repeat(np.arange(n), np.diff(words.offsets) + 1)
                total = np.bincount(all_rows, weights=m.transitions[m.classes[before], m.classes[now]] + m.emissions[now], minlength=n)
                known = at >= 0
                logs = np.log10(m.counts[at[known]] + 1.0)
                by_ending = now[inner][known] >= first_ending
                base = np.bincount(rows[known], weights=logs, minlength=n) + np.log10(m.documents + 1)
                total += np.bincount(rows[known][by_ending], weights=logs[by_ending], minlength=n)
                row, rare, times = first_distinct(rows[~known], words.hashes[~known])
                own = block.column(0)
                none = lambda k: pa.nulls(len(row), k)
                # A document's own row joins no word: its key is its row number, and it counts 0 times.
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.concat_arrays([own, own.take(pa.array(row))]),
                        pa.concat_arrays([block.column(1), none(block.column(1).type)]),
                        pa.array(np.concatenate([mix(own.to_numpy().astype(np.uint64)), rare]).view(np.int64)),
                        pa.array(np.concatenate([np.zeros(n, np.int64), times])),
                        pa.concat_arrays([pa.array(np.diff(words.offsets) + 1, pa.int64()), none(pa.int64())]),
                        pa.concat_arrays([pa.array(np.bincount(rows[known], minlength=n) + (m.documents > 0), pa.int64()), none(pa.int64())]),
                        pa.concat_arrays([pa.array(base, pa.float64()), none(pa.float64())]),
                        pa.concat_arrays([pa.array(total, pa.float64()), none(pa.float64())]),
                    ],
                    ["_row", "_id", "word", "_times", "_tokens", "_known", "_base", "_total"],
                )

    numbered = docs.select(F.monotonically_increasing_id().alias("_row"), F.col(id_col).alias("_id"), F.col(text_col))
    kind = numbered.schema["_id"].dataType.simpleString()
    found = numbered.mapInArrow(run, f"_row long, _id {kind}, word long, _times long, _tokens long, _known long, _base double, _total double")
    joined = found.join(counts.select("word", "times"), "word", "left")
    rare = F.sum(F.col("_times") * F.log10(F.coalesce("times", F.lit(0)) + 1.0))
    tokens = F.max("_tokens")
    return (
        joined.groupBy("_row")
        .agg(
            F.max("_id").alias(id_col),
            tokens.alias("n_tokens"),
            (F.max("_known") + F.sum(F.when(F.col("times") > 0, F.col("_times")).otherwise(0))).alias("n_known"),
            (F.max("_base") + rare - tokens * float(np.log10(model.tokens + model.distinct + 1))).alias("base_score"),
            (F.max("_total") + rare).alias("score"),
        )
        .drop("_row")
    )

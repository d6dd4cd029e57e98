"""Token ids and token counts of whole documents.

``encode`` looks frequent words up in a compiled lexicon and merges all others
exactly; ``decode`` is its inverse. ``count_tokens`` never makes a document's ids: it
counts the ids of each distinct piece and adds them up by how often documents have it.

Both first count the pieces of all documents to find the frequent ones. That choice
only decides where a word is looked up, never the result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.llm.bpe import BytePairModel, Lexicon, load_model, ragged
from jobsift.llm.words import blocks, first_distinct, text_bytes

LEXICON_WORDS = 50_000  # words in the broadcast automaton: about 3 MB
COUNTED_PIECES = 100_000  # pieces whose counts are broadcast: about 2 MB
_HELD_PIECES = 300_000  # distinct pieces that a task counts before it passes them on
_SEEN_OFTEN = 3  # a frequent piece is seen at least this often in some stretch of documents


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Contents of a tokenizer's JSON file; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _texts(column: pa.Array) -> list[str]:
    return [t or "" for t in column.to_pylist()]


def _pieces(texts: pa.Array, model: BytePairModel) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All pieces of a block of texts, dictionary-encoded, and how many each text has."""
    found, counts = [], []
    for text in _texts(texts):
        pieces = model.pieces(text)
        found += pieces
        counts.append(len(pieces))
    return pa.array(found, pa.string()).dictionary_encode(), np.array(counts, dtype=np.int64)


def frequent_pieces(docs: DataFrame, text_col: str, definition: str, most: int) -> list[str]:
    """About the ``most`` most frequent pieces of all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, held, size = load_model(shared.value), [], 0

        def total() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).group_by("piece").aggregate([("times", "sum")])
            often = table.filter(pc.greater_equal(table["times_sum"], _SEEN_OFTEN))
            return pa.RecordBatch.from_arrays([pa.concat_arrays(often[c].chunks) if len(often) else pa.array([], often[c].type) for c in ("piece", "times_sum")], ["piece", "times"])

        for batch in batches:
            for block in blocks(batch, text_col):
                pieces, _ = _pieces(block.column(0), model)
                times = np.bincount(pieces.indices.to_numpy(), minlength=len(pieces.dictionary))
                held.append(pa.RecordBatch.from_arrays([pieces.dictionary, pa.array(times, pa.int64())], ["piece", "times"]))
                size += len(times)
                if size > _HELD_PIECES * 4:
                    yield total()
                    held, size = [], 0
        if held:
            yield total()

    counted = docs.select(text_col).mapInArrow(count, "piece string, times long")
    top = counted.groupBy("piece").agg(F.sum("times").alias("times")).orderBy(F.desc("times"), "piece").limit(most)
    return [r.piece for r in top.collect()]


def encode(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text", lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """Token ids of every text.

    ``definition`` is the contents of a byte-level ``tokenizers`` JSON file. Returns
    one row per input row: the identifier and ``ids``, packed as little-endian
    unsigned 32-bit integers. Null and empty texts have no ids. The string of a special
    token in a text becomes that token, as the library does by default.
    """
    words = frequent_pieces(docs, text_col, definition, lexicon_words)
    spark = docs.sparkSession.sparkContext
    shared, compiled = spark.broadcast(definition), spark.broadcast(Lexicon.compile(words, load_model(definition)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, lexicon = load_model(shared.value), Lexicon.mapped(compiled.value)
        for batch in batches:
            for block in blocks(batch, text_col):
                pieces, counts = _pieces(block.column(1), model)
                flat, starts, lengths = lexicon.encode(pieces.dictionary, model)
                at = pieces.indices.to_numpy()
                ids = flat[ragged(starts[at], lengths[at])].astype("<u4")
                ends = np.append(0, np.cumsum(lengths[at]))[np.append(0, np.cumsum(counts))]
                packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer((ends * 4).astype(np.int64)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([block.column(0), packed.cast(pa.binary())], [id_col, "ids"])

    narrow = docs.select(id_col, text_col)
    return narrow.mapInArrow(run, f"`{id_col}` {narrow.schema[0].dataType.simpleString()}, ids binary")


def decode(encoded: DataFrame, definition: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """Add the text that packed ids stand for; bytes that are not UTF-8 become U+FFFD.

    All columns stay; one named ``text_col`` is replaced. Null ids give an empty text.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(definition)
    kept = encoded.drop(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, offsets = load_model(shared.value).token_bytes
        lengths = np.diff(offsets)
        for batch in batches:
            column = batch.column(ids_col).cast(pa.large_binary()).fill_null(b"")
            for at in range(0, batch.num_rows, 256):
                part = column.slice(at, 256)
                ends = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
                ids = np.frombuffer(part.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]].view("<u4")
                text = data[ragged(offsets[ids], lengths[ids])]
                cuts = np.append(0, np.cumsum(lengths[ids]))[(ends - ends[0]) // 4]
                yield pa.RecordBatch.from_arrays([*batch.slice(at, 256).columns, _utf8(text, cuts)], [*batch.schema.names, text_col])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(run, f"{schema}, `{text_col}` string")


def _utf8(data: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """Strings between the cuts."""
    raw = data.tobytes()
    inside = cuts[cuts < len(data)]
    try:
        raw.decode()
        whole = not ((data[inside] & 0xC0) == 0x80).any()  # no character lies across a cut
    except UnicodeDecodeError:
        whole = False
    if whole:
        return pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(raw)).cast(pa.string())
    return pa.array([raw[a:b].decode(errors="replace") for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.string())


def count_tokens(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text", counted_pieces: int = COUNTED_PIECES) -> DataFrame:
    """Number of tokens of every text, from counts per distinct piece.

    Returns one row per input row: the identifier, ``n_bytes`` (UTF-8) and
    ``n_tokens``. Null and empty texts have 0 of both. Frequent pieces are counted
    once and broadcast (at most ``counted_pieces``); each other piece goes with its
    per-document frequencies to the one task that counts it.
    """
    words = frequent_pieces(docs, text_col, definition, counted_pieces)
    spark = docs.sparkSession.sparkContext
    model = load_model(definition)
    words = [w for w in words if w not in model.special]
    _, lengths = model.merge(pa.array(words, pa.string()))
    known = pa.array([*words, *model.special], pa.string()), np.append(lengths, np.ones(len(model.special), np.int64))
    shared, frequent = spark.broadcast(definition), spark.broadcast(known)

    def per_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, (words, lengths) = load_model(shared.value), frequent.value
        for batch in batches:
            for block in blocks(batch, text_col):
                pieces, counts = _pieces(block.column(2), model)
                number = pc.fill_null(pc.index_in(pieces.dictionary, value_set=words), -1).to_numpy()
                at = pieces.indices.to_numpy()
                rows = np.repeat(np.arange(len(counts)), counts)
                rare = number[at] < 0
                tokens = np.bincount(rows[~rare], weights=lengths[number[at[~rare]]], minlength=len(counts)).astype(np.int64)
                row, piece, times = first_distinct(rows[rare], at[rare])
                _, offsets = text_bytes(block.column(2))
                own = block.column(0)
                found = [
                    pa.concat_arrays([own, own.take(pa.array(row))]),
                    pa.concat_arrays([block.column(1), pa.nulls(len(row), block.column(1).type)]),
                    pa.concat_arrays([pa.array(np.diff(offsets), pa.int64()), pa.nulls(len(row), pa.int64())]),
                    pa.concat_arrays([pa.array(tokens, pa.int64()), pa.array(times, pa.int64())]),
                    pa.concat_arrays([pa.nulls(len(counts), pa.string()), pieces.dictionary.take(pa.array(piece))]),
                ]
                yield pa.RecordBatch.from_arrays(found, ["_row", "_id", "n_bytes", "times", "piece"])

    def per_piece(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(shared.value)
        for batch in batches:
            pieces = batch.column("piece").dictionary_encode()
            _, lengths = model.merge(pieces.dictionary)
            each = np.append(lengths, 1)[pc.fill_null(pieces.indices, len(lengths)).to_numpy()]
            tokens = pa.array(each * batch.column("times").to_numpy(), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], tokens], ["_row", "_id", "n_bytes", "n_tokens"])

    numbered = docs.select(F.monotonically_increasing_id().alias("_row"), F.col(id_col).alias("_id"), F.col(text_col))
    kind = numbered.schema["_id"].dataType.simpleString()
    found = numbered.mapInArrow(per_document, f"_row long, _id {kind}, n_bytes long, times long, piece string")
    # A document's own row has no piece and may go anywhere.
    dealt = found.withColumn("_to", F.when(F.col("piece").isNull(), F.col("_row")).otherwise(F.xxhash64("piece")))
    counted = dealt.repartition("_to").sortWithinPartitions("_to").drop("_to").mapInArrow(per_piece, f"_row long, _id {kind}, n_bytes long, n_tokens long")
    return (
        counted.groupBy("_row")
        .agg(F.max("_id").alias(id_col), F.max("n_bytes").alias("n_bytes"), F.sum("n_tokens").alias("n_tokens"))
        .drop("_row")
    )

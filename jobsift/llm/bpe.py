"""Byte-pair encoding over whole columns: distinct pieces are merged once per block.

``BytePairModel`` reads a ``tokenizers`` JSON file (byte-level BPE) and merges many
words at a time with NumPy, always the pair of lowest rank and of those the leftmost,
which is the library's order.

``Lexicon`` is a minimal acyclic automaton over frequent words. Words with equal
endings share states; each edge knows how many words come before it, so a walk gives
the word's number and with it its ids. The automaton is a handful of flat arrays in
one buffer that each Python worker maps from a temporary file of its own.
"""

from __future__ import annotations

import heapq
import json
import tempfile
import unicodedata
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex

from jobsift.llm.words import text_bytes

NONE = np.iinfo(np.int64).max  # rank of a pair that does not merge
LONG = 400  # longer words are merged one by one with a heap, in n log n steps

SPACED = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves; the others take the characters from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of several stretches of a flat array, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class BytePairModel:
    """Merges, special tokens and text splitting of one tokenizer file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        vocab: dict[str, int] = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        characters = byte_characters()
        self.first = np.array([vocab[c] for c in characters], dtype=np.int64)
        self.last = np.array([vocab[c + suffix] for c in characters], dtype=np.int64)
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.size = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], dtype=np.int64)
        self._made = np.array([vocab[a + b] if not suffix else vocab[a.removesuffix(suffix) + b] for a, b in pairs], dtype=np.int64)
        self._rank = np.argsort(keys, kind="stable")
        self._keys = keys[self._rank]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self._special = regex.compile("(" + "|".join(regex.escape(s) for s in sorted(self.special, key=len, reverse=True)) + ")") if self.special else None
        self._vocab, self._characters = vocab, characters
        self._lowers = "Lowercase" in json.dumps(spec.get("normalizer"))
        split = next((p for p in (spec["pre_tokenizer"].get("pretokenizers") or []) if p["type"] == "Split"), None)
        self._split = regex.compile(split["pattern"]["Regex"] if split else SPACED)

    def pieces(self, text: str) -> list[str]:
        """Pre-tokens of a text in order; a special token's string is one of them."""
        if self._special is None or not any(s in text for s in self.special):
            return self._split.findall(self._normal(text))
        found = []
        for part in self._special.split(text):
            found += [part] if part in self.special else self._split.findall(self._normal(part))
        return found

    def _normal(self, text: str) -> str:
        if not self._lowers:
            return text
        # Capital sigma is lowered by itself, not by its place in the word.
        return text.lower() if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where(self._keys[at] == key, self._rank[at], NONE)

    def merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words, flat, and the number of ids of each word."""
        data, offsets = text_bytes(words)
        sizes = np.diff(offsets)
        ids = self.first[data]
        filled = sizes > 0
        ids[offsets[1:][filled] - 1] = self.last[data[offsets[1:][filled] - 1]]
        lengths = sizes.copy()
        result = ids.copy()  # the ids of a word fill the front of its bytes' stretch
        long = sizes > LONG
        for w in np.flatnonzero(long):
            merged = self._merge_long(ids[offsets[w] : offsets[w + 1]].tolist())
            result[offsets[w] : offsets[w] + len(merged)] = merged
            lengths[w] = len(merged)
        open_ = np.flatnonzero(~long & (sizes > 1))  # words that may still merge
        flat = ids[ragged(offsets[open_], sizes[open_])]
        size = sizes[open_]
        ends = np.cumsum(size)
        rank = np.full(len(flat), NONE, dtype=np.int64)
        rank[:-1] = self._ranks(flat[:-1], flat[1:])
        rank[ends - 1] = NONE
        while len(open_):
            starts = ends - size
            lowest = np.minimum.reduceat(rank, starts)
            done = lowest == NONE
            if done.any():
                at, n = starts[done], size[done]
                result[ragged(offsets[open_[done]], n)] = flat[ragged(at, n)]
                lengths[open_[done]] = n
                keep = np.repeat(~done, size)
                flat, rank = flat[keep], rank[keep]
                open_, size, lowest = open_[~done], size[~done], lowest[~done]
                ends = np.cumsum(size)
                starts = ends - size
                if not len(open_):
                    break
            hits = np.flatnonzero(rank == np.repeat(lowest, size))
            word = np.searchsorted(ends, hits, side="right")
            leftmost = np.ones(len(hits), dtype=bool)
            leftmost[1:] = word[1:] != word[:-1]
            at = hits[leftmost]
            flat[at] = self._made[lowest]
            keep = np.ones(len(flat), dtype=bool)
            keep[at + 1] = False
            flat, rank = flat[keep], rank[keep]
            at = at - np.arange(len(at))  # one symbol fewer for each word before
            size = size - 1
            ends = np.cumsum(size)
            inner = at < ends - 1
            rank[at] = NONE
            rank[at[inner]] = self._ranks(flat[at[inner]], flat[at[inner] + 1])
            before = at[at > ends - size] - 1
            rank[before] = self._ranks(flat[before], flat[before + 1])
        return result[ragged(offsets[:-1], lengths)], lengths

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same merges for one long word, with a heap over the pairs' ranks."""
        after = [*range(1, len(ids)), -1]
        before = [*range(-1, len(ids) - 1)]
        ranks = self._rank_of
        heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(ids, ids[1:], strict=False)) if (r := ranks.get((a, b))) is not None]
        heapq.heapify(heap)
        while heap:
            r, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j < 0 or ids[j] != b:
                continue
            ids[i], ids[j] = int(self._made[r]), -1
            after[i] = after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] >= 0 and (s := ranks.get((ids[k], ids[after[k]]))) is not None:
                    heapq.heappush(heap, (s, k, ids[k], ids[after[k]]))
        return [x for x in ids if x >= 0]

    @cached_property
    def _rank_of(self) -> dict[tuple[int, int], int]:
        return {divmod(k, self.size): r for k, r in zip(self._keys.tolist(), self._rank.tolist(), strict=True)}

    @cached_property
    def token_bytes(self) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all tokens by id, flat, and their offsets."""
        byte = {c: b for b, c in enumerate(self._characters)}
        texts = [b""] * (max([self.size - 1, *self.special.values()]) + 1)
        for token, i in self._vocab.items():
            texts[i] = bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()
        for token, i in self.special.items():
            texts[i] = token.encode()
        offsets = np.zeros(len(texts) + 1, dtype=np.int64)
        np.cumsum([len(t) for t in texts], out=offsets[1:])
        return np.frombuffer(b"".join(texts), dtype=np.uint8), offsets


@lru_cache(maxsize=4)
def load_model(definition: str) -> BytePairModel:
    """The model of a tokenizer file's contents, built once in each process."""
    return BytePairModel(definition)


class Lexicon:
    """Word to ids through a minimal acyclic automaton in one flat buffer."""

    def __init__(self, buffer: np.ndarray):
        sizes = buffer[:40].view(np.int64)
        ends = 40 + np.cumsum(sizes * 8)
        self._keys, self._edges, self._final, self._offsets, self._ids = (buffer[e - n * 8 : e].view(np.int64) for e, n in zip(ends, sizes, strict=True))

    @classmethod
    def mapped(cls, buffer: bytes) -> Lexicon:
        """Map the buffer from an unnamed temporary file, which goes with the process."""
        with tempfile.TemporaryFile() as file:
            file.write(buffer)
            file.flush()
            return cls(np.memmap(file, dtype=np.uint8, mode="r"))

    @staticmethod
    def compile(words: list[str], model: BytePairModel) -> bytes:
        """Automaton of the given words; equal words count once."""
        ordered = sorted({w.encode() for w in words if w and w not in model.special})
        ids, lengths = model.merge(pa.array([w.decode() for w in ordered], pa.string()))
        # A state is (final, ((byte, state), ...)); equal states get one number. Words come
        # sorted, so the states after the prefix shared with the next word are complete.
        numbers: dict[tuple, int] = {}
        counts: list[int] = []
        path: list[list] = [[False, []]]  # open states from the root: final, edges

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                final, edges = path.pop()
                state = (final, tuple(edges))
                if state not in numbers:
                    numbers[state] = len(counts)
                    counts.append(final + sum(counts[t] for _, t in edges))
                path[-1][1][-1] = (path[-1][1][-1][0], numbers[state])

        last = b""
        for word in ordered:
            shared = next((i for i, (a, b) in enumerate(zip(word, last, strict=False)) if a != b), min(len(word), len(last)))
            close(shared)
            for byte in word[shared:]:
                path[-1][1].append((byte, -1))
                path.append([False, []])
            path[-1][0] = True
            last = word
        close(0)
        root = len(counts)
        states = [*numbers, (False, tuple(path[0][1]))]
        keys, edges = [], []
        for number, (final, out) in enumerate(states):
            number = 0 if number == root else number + 1  # the root comes first
            skipped = int(final)
            for byte, target in out:
                keys.append(number << 8 | byte)
                edges.append((target + 1) << 32 | skipped)
                skipped += counts[target]
        order = np.argsort(np.array(keys, dtype=np.int64))
        parts = [
            np.array(keys, dtype=np.int64)[order],
            np.array(edges, dtype=np.int64)[order],
            np.array([0, *(int(f) for f, _ in states[:-1])], dtype=np.int64),
            np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64),
            ids.astype(np.int64),
        ]
        return np.array([len(p) for p in parts], dtype=np.int64).tobytes() + b"".join(p.tobytes() for p in parts)

    def numbers(self, words: pa.Array) -> np.ndarray:
        """Number of each word, -1 for words that the lexicon lacks."""
        data, offsets = text_bytes(words)
        found = np.full(len(words), -1, dtype=np.int64)
        if not len(self._keys):
            return found
        open_ = np.flatnonzero(np.diff(offsets) > 0)
        state, number, at, ends = np.zeros(len(open_), np.int64), np.zeros(len(open_), np.int64), offsets[open_], offsets[open_ + 1]
        while len(open_):
            key = state << 8 | data[at]
            edge = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
            known = self._keys[edge] == key
            value = self._edges[edge[known]]
            open_, at, ends = open_[known], at[known] + 1, ends[known]
            state, number = value >> 32, number[known] + (value & 0xFFFFFFFF)
            over = at == ends
            hit = over & (self._final[state] > 0)
            found[open_[hit]] = number[hit]
            open_, at, ends, state, number = (x[~over] for x in (open_, at, ends, state, number))
        return found

    def encode(self, words: pa.Array, model: BytePairModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of distinct words: a flat array, and where in it each word's ids start and how many there are."""
        numbers = self.numbers(words)
        known = numbers >= 0
        starts, lengths = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        starts[known] = self._offsets[numbers[known]]
        lengths[known] = self._offsets[numbers[known] + 1] - starts[known]
        merged, sizes = model.merge(words.filter(pa.array(~known)))
        starts[~known] = len(self._ids) + np.cumsum(sizes) - sizes
        lengths[~known] = sizes
        flat = np.concatenate([self._ids, merged])
        if model.special:
            for at in np.flatnonzero(np.isin(np.asarray(words.to_numpy(zero_copy_only=False), dtype=object), list(model.special))):
                starts[at], lengths[at] = len(flat), 1
                flat = np.append(flat, model.special[words[int(at)].as_py()])
        return flat, starts, lengths

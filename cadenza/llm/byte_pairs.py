"""Byte-level BPE encoding and decoding.

Texts are split into words; each distinct word is encoded once by folding the
ranked merges over its bytes, and looked up from then on. Token ids are kept as
little-endian 32-bit integers in one binary value, and decoding joins the bytes
of each id.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from cadenza.llm.batches import cut

# Kinds of characters: an end mark, white space, letters, digits, and all others.
END, WHITE, LETTER, DIGIT, SIGN = range(5)
#: What may follow an apostrophe to form a word of its own with it.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
#: Words of more bytes are merged one by one.
LONG = 256
#: Bytes of text that are split into words at once.
TOGETHER = 1 << 20


def character_kinds() -> np.ndarray:
    """The kind of every code point."""
    kinds = np.full(0x110000, SIGN, np.uint8)
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((WHITE, r"\s+"), (LETTER, r"\p{L}+"), (DIGIT, r"\p{N}+")):
        for run in regex.finditer(pattern, text):
            kinds[ord(run[0][0]):ord(run[0][-1]) + 1] = kind
    return kinds


def split_words(texts: list[str], kinds: np.ndarray) -> Iterator[list[str]]:
    """The words of each text, which together are the whole text.

    A word is a run of letters, of digits or of other signs, with the space
    before it. Of a longer run of white space all but the last character is one
    word. An apostrophe that no sign or space precedes forms a word with one of
    ``ENDINGS``.
    """
    joined = "\0".join(["", *texts, ""])
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = kinds[codes]
    ends = np.cumsum([0, *(len(t) + 1 for t in texts)])
    kind[ends] = END
    start = np.ones(len(codes), bool)
    start[1:] = (kind[1:] != kind[:-1]) & ((codes[:-1] != 32) | (kind[1:] == END))
    white = kind == WHITE
    start[1:-1] |= white[:-2] & white[1:-1] & (kind[2:] > WHITE)
    marks = np.flatnonzero(codes == 39)
    marks = marks[(kind[marks - 1] != SIGN) & (codes[marks - 1] != 32)]
    for ending in ENDINGS:
        found = marks[marks + len(ending) < len(codes)]
        for i, letter in enumerate(ending, 1):
            found = found[codes[found + i] == ord(letter)]
        start[found + 1] = False
        start[found + len(ending) + 1] = True
    start[ends] = True
    bounds = np.flatnonzero(start)
    places = np.searchsorted(bounds, ends).tolist()
    bounds = bounds.tolist()
    for first, last in zip(places, places[1:], strict=False):
        yield [joined[a:b] for a, b in zip(bounds[first + 1:last], bounds[first + 2:last + 1], strict=True)]


class Encoder(dict):
    """Maps words to their token ids in binary form."""

    def __init__(self, ranks: dict[bytes, int], most: int = 800_000):
        super().__init__()
        self.ranks, self.most = ranks, most
        self.width = max(ranks.values()) + 1
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = sorted((ranks[t[:i]] * self.width + ranks[t[i:]], rank) for t, rank in ranks.items()
                       for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks)
        self.pairs, self.merged = np.array(pairs or [(-1, self.width)], np.int64).T.copy()
        self.first = self._rank(self.bytes[:, None], self.bytes)

    def learn(self, words: set[str]) -> None:
        """Encode all words that are not known yet."""
        if len(self) + len(words) > self.most:
            self.clear()
        by_size: dict[int, tuple[list[str], list[bytes]]] = {}
        for word in words.difference(self):
            data = word.encode("utf-8", "surrogatepass")
            if data in self.ranks:
                self[word] = self.ranks[data].to_bytes(4, "little")
            elif len(data) > LONG:
                self[word] = self._long(data)
            else:
                names, values = by_size.get(len(data)) or by_size.setdefault(len(data), ([], []))
                names.append(word)
                values.append(data)
        self._fold(by_size)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that two tokens merge into, or ``width`` if there is none."""
        keys = left * self.width + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.merged[at], self.width)

    def _fold(self, by_size: dict[int, tuple[list[str], list[bytes]]]) -> None:
        """Merge the first pair of lowest rank in all words side by side.

        A merge leaves one token less, so the words of ``size`` tokens are those
        of ``size`` bytes and the longer ones merged down to it.
        """
        words = np.zeros(0, object)
        tokens = ranks = np.zeros((0, 0), np.int64)
        for size in range(max(by_size, default=0), 0, -1):
            if size in by_size:
                fresh, values = by_size[size]
                data = np.frombuffer(b"".join(values), np.uint8).reshape(-1, size)
                words = np.concatenate([words, np.array(fresh, object)])
                tokens = np.concatenate([tokens.reshape(-1, size), self.bytes[data]])
                ranks = np.concatenate([ranks.reshape(-1, size - 1), self.first[data[:, :-1], data[:, 1:]]])
            if not len(words):
                continue
            row = np.arange(len(words))
            at = ranks.argmin(axis=1) if size > 1 else np.zeros(len(words), np.int64)
            lowest = ranks[row, at] if size > 1 else np.full(len(words), self.width)
            done = lowest == self.width
            ids = tokens[done].astype("<u4").tobytes()
            self.update(zip(words[done].tolist(), (ids[i:i + 4 * size] for i in range(0, len(ids), 4 * size)), strict=True))
            words, tokens, ranks, at, lowest = (x[~done] for x in (words, tokens, ranks, at, lowest))
            row = row[:len(words)]
            if size == 1 or not len(words):
                tokens, ranks = np.zeros((0, size - 1), np.int64), np.zeros((0, max(size - 2, 0)), np.int64)
                continue
            tokens[row, at] = lowest
            left = np.ones(tokens.shape, bool)
            left[row, at + 1] = False
            tokens = tokens[left].reshape(-1, size - 1)
            left = np.ones(ranks.shape, bool)
            left[row, at] = False
            ranks = ranks[left].reshape(-1, size - 2)
            for near in (at - 1, at):  # the pairs that the new token is in
                some = (near >= 0) & (near < size - 2)
                r, n = row[some], near[some]
                ranks[r, n] = self._rank(tokens[r, n], tokens[r, n + 1])

    def _long(self, data: bytes) -> bytes:
        """The same merges for one long word, with the pairs in a heap."""
        parts: list[bytes] = [data[i:i + 1] for i in range(len(data))]
        after, before = list(range(1, len(data) + 1)), list(range(-1, len(data) - 1))
        rank = self.ranks.get
        heap = [(r, i) for i in range(len(data) - 1) if (r := rank(data[i:i + 2])) is not None]
        heapify(heap)
        while heap:
            lowest, i = heappop(heap)
            j = after[i]
            if not parts[i] or j >= len(data) or rank(parts[i] + parts[j]) != lowest:
                continue  # one of the two has merged otherwise
            parts[i], parts[j] = parts[i] + parts[j], b""
            after[i] = after[j]
            if after[i] < len(data):
                before[after[i]] = i
            for a in (before[i], i):
                if a >= 0 and after[a] < len(data) and (r := rank(parts[a] + parts[after[a]])) is not None:
                    heappush(heap, (r, a))
        return b"".join([self.ranks[p].to_bytes(4, "little") for p in parts if p])


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def encode(documents: DataFrame, ranks: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and the token ids of every whole text; NULL texts have none.

    ``ranks`` is the path of the rank file, read once by the driver. One row per
    input row, no shuffle.
    """
    known = documents.sparkSession.sparkContext.broadcast((read_ranks(ranks), character_kinds()))
    made: list[Encoder] = []

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, kinds = known.value
        if not made:
            made.append(Encoder(ranks))
        for batch in cut(batches, "text", TOGETHER):
            texts = list(split_words([x or "" for x in batch.column("text").to_pylist()], kinds))
            made[0].learn(set().union(*texts))
            ids = [b"".join(map(made[0].__getitem__, words)) for words in texts]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                                             ["doc_id", "n_tokens", "ids"])

    return documents.select("doc_id", "text").mapInArrow(rows, "doc_id long, n_tokens long, ids binary")


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """The encoded rows with ``decoded``, the bytes that their token ids stand for."""
    pieces = {rank: token for token, rank in read_ranks(ranks).items()}
    known = encoded.sparkSession.sparkContext.broadcast([pieces.get(i, b"") for i in range(max(pieces) + 1)])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pa.array(known.value, pa.large_binary())
        for batch in cut(batches, "ids"):
            ids = batch.column("ids")
            ends = np.cumsum([0, *pc.binary_length(ids).to_pylist()]) // 4
            found = pieces.take(pa.array(np.frombuffer(b"".join(ids.to_pylist()), "<u4")))
            # The pieces lie end to end, so a text is the run of its pieces.
            _, offsets, data = found.buffers()
            offsets = np.frombuffer(offsets, np.int64)[ends] if len(found) else np.zeros(len(ends), np.int64)
            texts = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(offsets), data or pa.py_buffer(b"")])
            yield pa.RecordBatch.from_arrays([*batch.columns, texts.cast(pa.binary())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(rows, "doc_id long, n_tokens long, ids binary, decoded binary")

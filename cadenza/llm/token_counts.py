"""Token counts from a compiled finite-state tokenizer.

Counting needs no token ids, only how many tokens a text gives. Two
transducers compute that:

* one over character classes finds where the tokenizer splits a text into
  words. Texts are laid end to end and cut into chunks; each chunk becomes a
  map from entry state to exit state, the maps are composed by a parallel
  prefix scan, and then all chunks emit their word starts side by side;
* one over bytes counts the tokens inside a word. Each transition carries the
  change of the token count, which can be negative when a longer token
  replaces shorter ones. Its states are compiled when first reached.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.batches import cut

#: Code points that the split pattern treats as white space.
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# Character classes. The letters of 's 't 'm 'd 're 've 'll have their own.
SPACE, BLANK, QUOTE, STMD, R, V, L, E, LETTER, DIGIT, SIGN, END = range(12)
# States: what has been read since the last certain word start.
(FRESH, IN_LETTERS, IN_DIGITS, IN_SIGNS, AT_QUOTE, QUOTE_R, QUOTE_V, QUOTE_L,
 ONE_SPACE, ONE_BLANK, TO_SPACE, TO_BLANK) = range(12)
HERE, BACK = 1, 2  # a word starts at this character, or at the one before
CHUNK = 256


def _transition(state: int, cls: int) -> tuple[int, int]:
    """Next state and emitted word starts.

    A run of white space leaves its last character to the next word: joined
    to it if it is a plain space, alone otherwise.
    """
    out = 0
    if cls == END:
        return FRESH, HERE | (BACK if state in (QUOTE_R, QUOTE_V, QUOTE_L) else 0)
    if state == AT_QUOTE:
        if cls == STMD:
            return FRESH, 0
        if cls in (R, V, L):
            return {R: QUOTE_R, V: QUOTE_V, L: QUOTE_L}[cls], 0
        state = IN_SIGNS
    elif state in (QUOTE_R, QUOTE_V, QUOTE_L):
        if cls == (L if state == QUOTE_L else E):
            return FRESH, 0
        state, out = IN_LETTERS, BACK
    white = state in (ONE_SPACE, ONE_BLANK, TO_SPACE, TO_BLANK)
    if cls in (SPACE, BLANK):
        if white:
            return (TO_SPACE if cls == SPACE else TO_BLANK), out
        return (ONE_SPACE if cls == SPACE else ONE_BLANK), out | HERE
    kind = IN_DIGITS if cls == DIGIT else IN_SIGNS if cls in (SIGN, QUOTE) else IN_LETTERS
    if state in (TO_SPACE, TO_BLANK):
        out |= BACK
    if state in (ONE_SPACE, TO_SPACE) or state == kind:
        return kind, out
    return (AT_QUOTE if cls == QUOTE else kind), out | HERE


_TABLE = [[_transition(s, c) for c in range(12)] for s in range(12)]
_NEXT = np.array([[x[0] for x in row] for row in _TABLE], np.uint8).ravel()
_EMIT = np.array([[x[1] for x in row] for row in _TABLE], np.uint8).ravel()


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of every code point."""
    kinds = {"L": LETTER, "N": DIGIT}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], SIGN) for c in range(0x110000)], np.uint8)
    table[WHITE_SPACE] = BLANK
    for letters, cls in ((" ", SPACE), ("'", QUOTE), ("stmd", STMD), ("r", R), ("v", V), ("l", L), ("e", E)):
        table[[ord(x) for x in letters]] = cls
    return table


def word_starts(classes: np.ndarray) -> np.ndarray:
    """True where a word starts, for texts laid end to end with ``END`` after each."""
    chunks = max(1, -(-len(classes) // CHUNK))
    grid = np.full(chunks * CHUNK, END, np.uint8)
    grid[:len(classes)] = classes
    grid = np.ascontiguousarray(grid.reshape(chunks, CHUNK).T)
    maps = np.tile(np.arange(12, dtype=np.uint8), (chunks, 1))
    for column in grid:
        maps = _NEXT[maps * np.uint8(12) + column[:, None]]
    step = 1
    while step < chunks:
        maps[step:] = np.take_along_axis(maps[step:], maps[:-step].astype(np.intp), axis=1)
        step *= 2
    state = np.concatenate([np.array([FRESH], np.uint8), maps[:-1, FRESH]])
    emitted = np.empty_like(grid)
    for column, out in zip(grid, emitted, strict=True):
        at = state * np.uint8(12) + column
        out[:] = _EMIT[at]
        state = _NEXT[at]
    emitted = emitted.T.ravel()[:len(classes)]
    starts = (emitted & HERE).astype(bool)
    starts[:-1] |= (emitted[1:] & BACK).astype(bool)
    return starts


class WordCounter(dict):
    """Maps a word to its number of tokens; counts are worked out when first asked for.

    Tokens are numbered in the order of their merges, single bytes first. Two
    tokens can stand side by side only if no merge across their border comes
    before the merges that hide its two sides. Of the tokens that end at a
    position, one fits what stands before it; the state keeps, for every
    earlier position from which a longer token could still grow, the place in
    the token trie, the token before it and the count since.
    """

    def __init__(self, merges: list[tuple[bytes, bytes]], most: int = 250_000):
        super().__init__()
        index = {bytes([b]): b for b in range(256)}
        self.parts: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        for n, (a, b) in enumerate(merges, 256):
            pair = index[a], index[b]
            index.setdefault(a + b, n)
            self.merged.setdefault(pair, n)
            self.parts.setdefault(index[a + b], pair)
        self.trie: dict[int, int] = {}
        self.token_at = [-1]
        self.grows = [False]
        for token, n in index.items():
            node = 0
            for byte in token:
                self.grows[node] = True
                node = self.trie.setdefault(node << 8 | byte, len(self.token_at))
                if node == len(self.token_at):
                    self.token_at.append(-1)
                    self.grows.append(False)
            self.token_at[node] = n
        self.most = most
        self.borders: dict[tuple[int, int], bool] = {}
        self._reset()

    def _reset(self) -> None:
        start = ((0, -1, 0),)
        self.states = [start]
        self.numbers = {start: 0}
        self.moves: dict[int, tuple[int, int]] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """Tokens that once stood at one side of a token, each with the merge that hid it."""
        found: list[tuple[int, float]] = [(token, float("inf"))]
        while token in self.parts:
            found.append((self.parts[token][side], token))
            token = self.parts[token][side]
        return found

    def _fits(self, left: int, right: int) -> bool:
        fits = self.borders.get((left, right))
        if fits is None:
            fits = not any((n := self.merged.get((a, b))) is not None and n < until_a and n <= until_b
                           for a, until_a in self._edge(left, 1) for b, until_b in self._edge(right, 0))
            if len(self.borders) >= self.most:
                self.borders.clear()
            self.borders[left, right] = fits
        return fits

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        token, more, rest = -1, 0, []
        for node, before, since in self.states[state]:
            node = self.trie.get(node << 8 | byte, -1)
            if node < 0:
                continue
            ends = self.token_at[node]
            if token < 0 <= ends and (before < 0 or self._fits(before, ends)):
                token, more = ends, 1 - since
            if self.grows[node]:
                rest.append((node, before, since))
        reached = (*((node, before, since + more) for node, before, since in rest), (0, token, 0))
        number = self.numbers.setdefault(reached, len(self.states))
        if number == len(self.states):
            self.states.append(reached)
        self.moves[state << 8 | byte] = number, more
        return number, more

    def __missing__(self, word: str) -> int:
        if len(self.states) > self.most:
            self._reset()
        if len(self) >= 2 * self.most:
            self.clear()
        state = total = 0
        for byte in word.encode("utf-8", "surrogatepass"):
            state, more = self.moves.get(state << 8 | byte) or self._compile(state, byte)
            total += more
        self[word] = total
        return total


def split_words(texts: list[str]) -> Iterator[list[str]]:
    """The words of each text, by the split rules of byte-level BPE."""
    joined = "\0".join(texts) + "\0"
    classes = _classes()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    classes[ends] = END
    starts = np.flatnonzero(word_starts(classes))
    upto = np.searchsorted(starts, ends)
    bounds, first = starts.tolist(), 0
    for last in upto.tolist():  # the start at the end of a text closes its last word
        yield [joined[a:b] for a, b in zip(bounds[first:last], bounds[first + 1:last + 1], strict=True)]
        first = last + 1


def count_batch(texts: list[str], special: list[str], counter: WordCounter) -> np.ndarray:
    """Tokens of each text; a special string inside a text is one token and splits it."""
    pieces, owner, extra = [], [], np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        parts = [text]
        for mark in special:
            if mark in text:
                parts = [p for part in parts for p in part.split(mark)]
        extra[i] = len(parts) - 1
        pieces += parts
        owner += [i] * len(parts)
    counts = [sum(map(counter.__getitem__, words)) for words in split_words(pieces)]
    return extra + np.bincount(owner, counts, len(texts)).astype(np.int64)


def read_merges(path: str) -> tuple[list[tuple[bytes, bytes]], list[str]]:
    """Ranked merges as bytes, and the special strings, of a byte-level BPE ``.json`` file."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as themselves
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}
    pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
    merges = [(bytes(byte_of[c] for c in a), bytes(byte_of[c] for c in b)) for a, b in pairs]
    return merges, [t["content"] for t in spec["added_tokens"]]


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every whole text, and whether it has more than ``limit`` tokens.

    ``tokenizer`` is the path of a byte-level BPE ``.json`` file, read once by
    the driver. One row per input row: NULL and empty texts have 0 bytes and 0
    tokens; repeated rows and NULL ids are kept. No shuffle.
    """
    known = documents.sparkSession.sparkContext.broadcast(read_merges(tokenizer))
    made: list[WordCounter] = []

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges, special = known.value
        if not made:
            made.append(WordCounter(merges))
        for batch in cut(batches, "text"):
            texts = [x or "" for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(count_batch(texts, special, made[0]))],
                ["doc_id", "n_bytes", "n_tokens"])

    sized = documents.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return (sized.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))

"""Alignment of two tokenizers: which tokens of one cover the same bytes as which tokens of the other.

Both token sequences cover the same bytes. Every token points to the token that
overlaps it and reaches farthest to the right, itself where both sequences end a
token. Doubling the steps of all tokens at once, until nothing changes, brings
each to the last token of its group, which names the group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from cadenza.llm.batches import cut, stored, with_small
from cadenza.llm.byte_pairs import DIGIT, LETTER, SIGN, WHITE, Encoder, split_words

#: Bytes of text that are aligned together.
TOGETHER = 1 << 20


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves, the other bytes in their
    order for the characters from 256 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def character_kinds() -> np.ndarray:
    """The kind of every code point by the character tables of the tokenizers' library."""
    codes = np.array([*range(0xD800), *range(0xE000, 0x110000)])
    text = "".join(map(chr, codes.tolist()))
    kinds = np.full(0x110000, SIGN, np.uint8)
    for kind, pattern in ((WHITE, r"\s+"), (LETTER, r"\p{L}+"), (DIGIT, r"\p{N}+")):
        found = np.ones(len(codes), bool)
        for _, (start, end) in Split(Regex(pattern), "removed").pre_tokenize_str(text):
            found[start:end] = False
        kinds[codes[found]] = kind
    return kinds


class Tables:
    """What a worker needs of both tokenizers."""

    def __init__(self, byte_level: str, pieces: str):
        tokenizer = Tokenizer.from_file(byte_level)
        special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
        letters = byte_letters()
        self.ranks = {bytes(map(letters.__getitem__, token)): i for token, i in tokenizer.get_vocab().items() if token not in special}
        self.kinds = character_kinds()
        with open(pieces, "rb") as file:
            self.model = file.read()


def piece_bytes(model: SentencePieceProcessor) -> list[bytes]:
    """The bytes of every piece: a low line block is a space, and ``<0xHH>`` a single byte."""
    return [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(model.get_piece_size())]


def groups(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token, counted from 0, for two sequences that end at the same byte."""
    a = np.arange(len(a_ends))
    b = len(a) + np.arange(len(b_ends))
    over = np.searchsorted(a_ends, b_ends)
    ended = a_ends[over] == b_ends
    step = np.concatenate([len(a) + np.searchsorted(b_ends, a_ends), np.where(ended, b, over)])
    while not np.array_equal(farther := step[step], step):
        step = farther
    number = np.cumsum(ended) - 1
    return number[step[:len(a)] - len(a)], number[step[len(a):] - len(a)]


class Aligner:
    def __init__(self, tables: Tables):
        self.encoder, self.kinds = Encoder(tables.ranks, most=200_000), tables.kinds
        self.model = SentencePieceProcessor(model_proto=tables.model)
        first = [b""] * (max(tables.ranks.values()) + 1)
        for token, i in tables.ranks.items():
            first[i] = token
        self.bytes = [pa.array(values, pa.large_binary()) for values in (first, piece_bytes(self.model))]
        self.sizes = [np.array(list(map(len, v.to_pylist())), np.int64) for v in self.bytes]
        # Ids in decimal digits, each with the mark that follows it within a group and at the end of its part.
        self.written = pa.array([f"{i}{mark}" for values, marks in zip(self.bytes, (",|", ",;"), strict=True)
                                 for i in range(len(values)) for mark in marks], pa.large_string())

    def tokens(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of all texts one after the other, and how many each text has, for both tokenizers."""
        words = list(split_words([f" {text}" for text in texts], self.kinds))
        self.encoder.learn(set().union(*words))
        first = [b"".join(map(self.encoder.__getitem__, w)) for w in words]
        second = self.model.encode(texts, num_threads=1)
        return [(np.frombuffer(b"".join(first), "<u4").astype(np.int64), np.array([len(ids) // 4 for ids in first], np.int64)),
                (np.fromiter(chain.from_iterable(second), np.int64), np.array(list(map(len, second)), np.int64))]

    def same(self, side: int, ids: np.ndarray, counts: np.ndarray, spaced: list[bytes]) -> np.ndarray:
        """Whether the token bytes of each text are its own bytes after a space."""
        ends = np.concatenate([[0], np.cumsum(counts)])
        _, offsets, data = self.bytes[side].take(pa.array(ids)).buffers()
        places = np.frombuffer(offsets, np.int64)[ends].tolist()
        joined = data.to_pybytes()
        return np.array([joined[start:end] == text for start, end, text in zip(places, places[1:], spaced, strict=False)], bool)

    def align(self, texts: list[str]) -> tuple:
        """Numbers of both tokens and of groups, the written groups, and the tokens that end together, for each text."""
        (a, a_counts), (b, b_counts) = tokens = self.tokens(texts)
        spaced = [f" {text}".encode() for text in texts]
        fit = np.array([bool(text) for text in texts], bool)
        for side, (ids, counts) in enumerate(tokens):
            if len(ids):
                fit &= self.same(side, ids, counts, spaced)
        a, b = a[np.repeat(fit, a_counts)], b[np.repeat(fit, b_counts)]
        a_counts, b_counts = a_counts * fit, b_counts * fit
        if not len(a):
            return a_counts, b_counts, a_counts, [""] * len(texts), np.zeros(0, np.int64)
        a_group, b_group = groups(np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b]))
        a_last, b_last = (np.append(np.flatnonzero(np.diff(g)), len(g) - 1) for g in (a_group, b_group))
        pairs = a[a_last] << 32 | b[b_last]
        # Groups are written as the first tokenizer's ids and then the second's.
        a_place = np.arange(len(a)) + np.append(0, b_last + 1)[a_group]
        b_place = np.arange(len(b)) + a_last[b_group] + 1
        codes = np.empty(len(a) + len(b), np.int64)
        codes[a_place], codes[b_place] = 2 * a, 2 * (len(self.sizes[0]) + b)
        codes[a_place[a_last]] += 1
        codes[b_place[b_last]] += 1
        _, offsets, data = self.written.take(pa.array(codes)).buffers()
        places = np.frombuffer(offsets, np.int64)[np.append(0, np.cumsum(a_counts + b_counts))].tolist()
        written = [data[start:max(end - 1, start)].to_pybytes().decode() for start, end in zip(places, places[1:], strict=False)]
        ends = np.append(0, np.cumsum(b_counts))
        n_groups = np.diff(np.searchsorted(b_last, ends))
        return a_counts, b_counts, n_groups, written, pairs


def align(documents: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, ``groups`` and ``links`` of every whole text.

    ``byte_level`` and ``pieces`` are the files of a byte-level and of a
    sentence-piece vocabulary. The second puts a space before a text, so the
    first gets one too. Special tokens that stand in a text are plain text.

    ``groups`` lists the ids of each group as ``a1,a2|b1;a3|b2``. ``links`` has an
    id pair, first id times 2^32 plus second, for every two tokens that end
    together. Texts that are NULL or empty, or that a tokenizer alters, have no
    tokens. One row for each input row, no shuffle.
    """
    known = documents.sparkSession.sparkContext.broadcast(Tables(byte_level, pieces))
    made: list[Aligner] = []

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not made:
            made.append(Aligner(known.value))
        for batch in cut(batches, "text", TOGETHER):
            n_a, n_b, n_groups, written, pairs = made[0].align([text or "" for text in batch.column("text").to_pylist()])
            links = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_groups)), pa.int32()), pa.array(pairs))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_a), pa.array(n_b), pa.array(written), links],
                                             ["doc_id", "n_a", "n_b", "groups", "links"])

    return documents.select("doc_id", "text").mapInArrow(rows, "doc_id long, n_a long, n_b long, groups string, links array<long>")


def weigh_links(aligned: DataFrame, most: int = 16 << 20) -> DataFrame:
    """The aligned rows with ``n_best`` and ``count_sum`` instead of ``links``.

    A link counts as often as its id pair is linked in the whole table.
    ``n_best`` are the links that no other partner of their second id exceeds,
    and ``count_sum`` adds up all counts. The table of id pairs is broadcast only
    if its files have at most ``most`` bytes.
    """
    rows = stored(aligned.withColumn("row", F.monotonically_increasing_id()))
    links = rows.select("row", F.explode("links").alias("pair"))
    partners = Window.partitionBy(F.col("pair").bitwiseAND((1 << 32) - 1))  # at most one row for each first id
    counts = stored(links.groupBy("pair").count().withColumn("best", F.col("count") == F.max("count").over(partners)))
    weights = with_small(links, counts, ["pair"], most).groupBy("row").agg(
        F.count_if("best").alias("n_best"), F.sum("count").alias("count_sum"))
    return rows.drop("links").join(weights, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])

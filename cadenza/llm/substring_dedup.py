"""Removal of long word sequences that stand earlier in the corpus.

The corpus is read as a de Bruijn graph whose edges are runs of 20 words.
Neighbouring edges of a document that share the same smallest inner run of 6
words (their anchor) form one unbranched path and travel as one row. Equal
edges have equal anchors, so rows are brought together by anchor, and each edge
is compared with the first place in the corpus where it stands. Edges are told
apart by hashes; before words are removed, they are compared with those at the
first place.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.batches import cut, stored, with_small, with_some
from cadenza.llm.shingles import hash_windows, hash_words, mix, text_of

WINDOW, ANCHOR = 20, 6
#: Bytes of text whose paths are worked out at once.
TOGETHER = 1 << 19
_PLACE = np.uint64((1 << 24) - 1)
PATHS = "anchor long, doc_id long, tag int, start int, edges array<long>"
SPANS = "doc_id long, tag int, start int, stop int, from_id long, from_tag int, from_start int"
PASSAGE = ["from_id", "from_tag", "from_start", "size"]


def _paths(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The unbranched paths of some texts."""
    words, ends = hash_words(batch.column("text"))
    if len(words) < WINDOW:
        words = np.zeros(WINDOW, np.uint64)
        ends = np.zeros(batch.num_rows, np.int64)
    owner = text_of(ends)
    count = len(words) - WINDOW + 1
    valid = np.zeros(count, bool)
    if len(owner):
        valid = np.arange(WINDOW, WINDOW + count) <= ends[owner[:count]]
    anchors = hash_windows(words, ANCHOR)
    # The place in the low bits makes the leftmost of equal anchors the smallest.
    smallest = (mix(anchors) & ~_PLACE) | np.arange(len(anchors), dtype=np.uint64)
    span, wanted = 1, WINDOW - ANCHOR + 1
    while span < wanted:
        step = min(span, wanted - span)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        span += step
    place = (smallest & _PLACE).astype(np.int64)
    at = np.flatnonzero(valid)
    place, edges = place[at], hash_windows(words, WINDOW)[at].view(np.int64)
    new = np.ones(len(at), bool)
    new[1:] = (place[1:] != place[:-1]) | (owner[at[1:]] != owner[at[:-1]])
    heads = np.flatnonzero(new)
    texts = owner[at[heads]] if len(heads) else np.zeros(0, np.int64)
    begins = np.concatenate([[0], ends[:-1]])
    return pa.RecordBatch.from_arrays(
        [pa.array(anchors[place[heads]].view(np.int64)), batch.column("doc_id").take(pa.array(texts)),
         batch.column("tag").take(pa.array(texts)), pa.array((at[heads] - begins[texts]).astype(np.int32)),
         pa.ListArray.from_arrays(pa.array(np.append(heads, len(at)).astype(np.int32)), pa.array(edges))],
        ["anchor", "doc_id", "tag", "start", "edges"])


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of edges that an earlier place already has, and that place; rows come in the order of anchor, document and start.

    Only the distinct edges of the anchor at hand are remembered between batches.
    """
    last, kept = None, [np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)]
    for batch in batches:
        if not batch.num_rows:
            continue
        lists = batch.column("edges")
        sizes = np.diff(lists.offsets.to_numpy())
        row = np.repeat(np.arange(batch.num_rows), sizes)
        anchor = batch.column("anchor").to_numpy()
        place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        start = batch.column("start").to_numpy()[row].astype(np.int64) + place
        doc = batch.column("doc_id").to_numpy()[row]
        tag = batch.column("tag").to_numpy()[row]
        edge = lists.flatten().to_numpy().view(np.uint64)
        name = anchor[row].view(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F) + edge
        if last != anchor[0]:
            kept = [k[:0] for k in kept]
        before = len(kept[0])
        names, docs, starts, tags = (np.concatenate(x) for x in zip(kept, (name, doc, start, tag), strict=True))
        _, first, inverse = np.unique(names, return_index=True, return_inverse=True)
        first_of = first[inverse]
        later = ((docs != docs[first_of]) | (starts != starts[first_of]))[before:]
        source = first_of[before:]
        last = anchor[-1]
        mine = np.concatenate([np.full(before, anchor[0]), anchor[row]]) == last
        firsts = first[mine[first]]
        kept = [names[firsts], docs[firsts], starts[firsts], tags[firsts]]
        at = np.flatnonzero(later)
        if not len(at):
            continue
        new = np.ones(len(at), bool)
        source = source[at]
        new[1:] = ((np.diff(at) > 1) | (row[at[1:]] != row[at[:-1]]) | (np.diff(starts[source]) != 1)
                   | (np.diff(docs[source]) != 0) | (tags[source[1:]] != tags[source[:-1]]))
        heads = np.flatnonzero(new)
        source = source[heads]
        tails = np.append(heads[1:], len(at)) - 1
        rows = pa.array(row[at[heads]])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(rows), batch.column("tag").take(rows), pa.array(start[at[heads]].astype(np.int32)),
             pa.array((start[at[tails]] + WINDOW).astype(np.int32)), pa.array(docs[source]), pa.array(tags[source]),
             pa.array(starts[source].astype(np.int32))], ["doc_id", "tag", "start", "stop", "from_id", "from_tag", "from_start"])


def _digest(words: list[bytes], start: int, stop: int) -> bytes:
    return sha256(b" ".join(words[start:stop])).digest()[:16]


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of the words at the wanted places of each text."""
    for batch in cut(batches, "text"):
        found = []
        for doc, tag, text, wanted in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "tag", "text", "wanted")), strict=True):
            words = text.encode().split()
            found += [(doc, tag, w["from_start"], w["size"], _digest(words, w["from_start"], w["from_start"] + w["size"])) for w in wanted]
        columns = zip(*found, strict=True) if found else [[]] * 5
        types = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], [*PASSAGE, "digest"])


def repeated_spans(documents: DataFrame) -> DataFrame:
    """For each document with words to remove: spans ``(start, stop, digest)`` of word numbers.

    ``digest`` is that of the words at the earlier place; a span repeats them
    only if its own words have the same.

    ``tag``, a hash of the text, tells rows with the same id apart.
    """

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(_paths, cut(batches, "text", TOGETHER))

    rows = documents.where("doc_id is not null").select("doc_id", F.hash("text").alias("tag"), "text")
    spans = (rows.mapInArrow(paths, PATHS).repartition("anchor")
             .sortWithinPartitions("anchor", "doc_id", "start").mapInArrow(_later, SPANS))
    # Spans that go on at the same earlier place become one.
    passage = ["doc_id", "tag", "from_id", "from_tag", "shift"]
    before = Window.partitionBy(*passage).orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    upto = before.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = stored(
        spans.withColumn("shift", F.col("from_start") - F.col("start"))
        .withColumn("apart", F.coalesce(F.max("stop").over(before) < F.col("start"), F.lit(True)).cast("int"))
        .withColumn("run", F.sum("apart").over(upto))
        .groupBy(*passage, "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .selectExpr("doc_id", "tag", "start", "stop", "from_id", "from_tag", "start + shift as from_start", "stop - start as size"))
    wanted = stored(spans.select(*PASSAGE).distinct().groupBy(F.col("from_id").alias("doc_id"), F.col("from_tag").alias("tag"))
                    .agg(F.collect_list(F.struct("from_start", "size")).alias("wanted")))
    passages = stored(with_some(rows, wanted, ["doc_id", "tag"]).where("wanted is not null").select("doc_id", "tag", "text", "wanted")
                      .mapInArrow(_passages, "from_id long, from_tag int, from_start int, size int, digest binary").dropDuplicates(PASSAGE))
    return with_small(spans, passages, PASSAGE).groupBy("doc_id", "tag").agg(F.collect_list(F.struct("start", "stop", "digest")).alias("spans"))


def remove_words(text: str, spans: list[dict]) -> tuple[str, list[str], int]:
    """The text without the words in the spans, the words kept, and the number of all words."""
    words = list(re.finditer(r"[^ \t-\r]+", text))
    drop = np.zeros(len(words) + 1, bool)
    for span in spans:
        drop[span["start"]:span["stop"]] = True
    pieces, at = [], 0
    for word, gone in zip(words, drop, strict=False):
        if gone:
            pieces.append(text[at:word.start()])
            at = word.end()
    left = "".join([*pieces, text[at:]])
    return left, [w.group() for w, gone in zip(words, drop, strict=False) if not gone], len(words)


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Documents without the words of any 20-word sequence that starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or sooner in the
    same one. All columns stay, ``text`` loses the repeated words, and
    ``n_words``, ``n_removed`` and ``kept_sha256`` (of the kept words joined by
    spaces) are added, replacing columns of those names. Every input row gives
    one row: texts under 20 words, NULL texts and rows without an id stay as
    they are, and rows without an id do not count as earlier. Rows that repeat
    an id and text are one document.
    """
    added = ["n_words", "n_removed", "kept_sha256"]
    documents = documents.drop(*added)
    spans = stored(repeated_spans(documents)).withColumnsRenamed({"tag": "_tag", "spans": "_spans"})
    joined = with_some(documents.withColumn("_tag", F.hash("text")), spans, ["doc_id", "_tag"])
    names = documents.columns
    rows = joined.select(*names, "_spans")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cut(batches, "text"):
            texts, found = [], []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("_spans").to_pylist(), strict=True):
                if spans:
                    words = text.encode().split()
                    spans = [s for s in spans if _digest(words, s["start"], s["stop"]) == s["digest"]]
                if spans:
                    text, kept, count = remove_words(text, spans)
                    kept = " ".join(kept).encode()
                    removed = count - len(kept.split())
                else:
                    words = (text or "").encode().split()
                    kept, count, removed = b" ".join(words), len(words), 0
                texts.append(text)
                found.append((count, removed, sha256(kept).hexdigest()))
            columns = {name: batch.column(name) for name in names} | {"text": pa.array(texts, pa.string())}
            for name, values in zip(added, zip(*found, strict=True), strict=True):
                columns[name] = pa.array(values)
            yield pa.RecordBatch.from_pydict(columns)

    return rows.mapInArrow(clean, schema + ", n_words long, n_removed long, kept_sha256 string")

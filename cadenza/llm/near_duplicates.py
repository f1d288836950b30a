"""Exact Jaccard join of whole texts on word shingles, by vertical partitioning.

All shingles stand in one global order, frequent ones last. Two texts that are
similar enough must share a shingle among the first ones of each (its prefix),
so texts meet by prefix shingles. For texts that met, the order is cut into
fragments: each fragment counts the shingles a pair shares there, and the
counts are summed per pair.

Groups are wanted, not all pairs. So texts that share a shingle are first
compared with one neighbour only, and where many texts share one, each with the
likeliest partner outside its group. The last round compares texts that met and
are not connected by then, unless too few of their shingles occur in other groups
for any link, or sketches of their sets differ too much. No link between two
groups is lost, and the pairs inside a group of copies are never listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.batches import cut, stored, with_small, with_some
from cadenza.llm.components import components
from cadenza.llm.shingles import hash_windows, hash_words, text_of

SIZE, PERCENT = 5, 75
#: Most shingles known by their frequency; it affects the order only, not the result.
FREQUENT = 1 << 19
FRAGMENTS = 4
#: Ranks from here on are not told apart when the ends of two prefixes are compared.
TOP_RANK = (1 << 20) - 1
#: Shingles that are counted at once.
RUN = 1_000_000
#: Bytes of text whose shingles are worked out at once.
TOGETHER = 1 << 18
#: Bits of a sketch.
BITS = 1024
#: Pairs that are gathered before they are handed on.
PAIRS = 200_000
#: Texts with a shingle from which on their likeliest partners are compared first.
CROWD = 8
#: Tasks over which the shingles of one group of texts are dealt.
SPREAD = 8


def _sets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: their text, hash, and the size of each set."""
    words, ends = hash_words(batch.column("text"), lower=True)
    counts = np.diff(ends, prepend=0)
    owner = text_of(ends)
    grams = hash_windows(words, SIZE)
    whole = np.arange(SIZE, SIZE + len(grams)) <= ends[owner[:len(grams)]]
    texts, grams = owner[:len(grams)][whole], grams[whole]
    for i in np.flatnonzero((counts > 0) & (counts < SIZE)):  # one shingle of all words
        texts = np.append(texts, i)
        grams = np.append(grams, hash_windows(words[ends[i] - counts[i]:ends[i]], int(counts[i])))
    order = np.argsort(grams)
    few = np.min_scalar_type(batch.num_rows)  # small numbers sort faster
    order = order[np.argsort(texts[order].astype(few), kind="stable")]
    texts, grams = texts[order], grams[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (texts[1:] != texts[:-1])
    return texts[new], grams[new], np.bincount(texts[new], minlength=batch.num_rows)


def _sketches(owner: np.ndarray, grams: np.ndarray, texts: int) -> list[bytes]:
    """For each text, which of ``BITS`` classes hold an odd number of its shingles."""
    place = (grams >> np.uint64(64 - BITS.bit_length() + 1)).astype(np.int64)
    found = []
    for first in range(0, texts, 1000):
        last = min(first + 1000, texts)
        own = slice(*np.searchsorted(owner, [first, last]))
        odd = np.bincount((owner[own] - first) * BITS + place[own], minlength=(last - first) * BITS) & 1
        found += [bits.tobytes() for bits in np.packbits(odd.astype(bool).reshape(-1, BITS), axis=1)]
    return found


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that several texts have, counted in runs of millions so that rarer ones are found too."""
    waiting: list[np.ndarray] = []

    def counted() -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(waiting), return_counts=True)
        waiting.clear()
        often = counts > 1
        return pa.RecordBatch.from_arrays([pa.array(values[often].view(np.int64)), pa.array(counts[often])], ["gram", "count"])

    for batch in cut(batches, "text", TOGETHER):
        waiting.append(_sets(batch)[1])
        if sum(map(len, waiting)) >= RUN:
            yield counted()
    if waiting:
        yield counted()


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose shingle has another text, each with the text before it; rows come sorted."""
    last = np.zeros((3, 0), np.int64)
    for batch in batches:
        rows = np.concatenate([last, np.stack([batch.column(c).to_numpy() for c in ("gram", "n", "node")])], axis=1)
        if not rows.shape[1]:
            continue
        rows = rows[:, np.concatenate([[True], (rows[:, 1:] != rows[:, :-1]).any(axis=0)])]
        same = rows[0, 1:] == rows[0, :-1]
        gram, n, node = rows[:, 1:][:, same]
        _, before_n, before = rows[:, :-1][:, same]
        last = rows[:, -1:]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (gram, n, node, before_n, before)],
                                         ["gram", "n", "node", "before_n", "before"])


def _gathered(pairs: np.ndarray) -> np.ndarray:
    """One column for each pair of texts, with the shared shingles of its columns added up."""
    pairs = pairs[:, np.lexsort(pairs[:2])]
    heads = np.flatnonzero(np.concatenate([[True], (pairs[:2, 1:] != pairs[:2, :-1]).any(axis=0)])[:pairs.shape[1]])
    common = np.add.reduceat(pairs[5], heads) if len(heads) else pairs[5]
    return np.vstack([pairs[:5, heads], common])


def _likeliest(pairs: np.ndarray) -> np.ndarray:
    """For each text on either side, the pair that can differ most beyond what its sketches show."""
    pairs = pairs[:, np.argsort(-pairs[4], kind="stable")]
    return pairs[:, np.union1d(*(np.unique(side, return_index=True)[1] for side in pairs[:2]))]


def _unconnected(batches: Iterator[pa.RecordBatch], likeliest: bool = False) -> Iterator[pa.RecordBatch]:
    """Pairs with different roots that share a shingle and can still be similar; rows come sorted by shingle and length.

    All rows are compared with the row before them at the same time, then with the
    one before that, and so on while the shingle is the same and the text long
    enough. A text of a pair shares at most ``most`` shingles with any other group
    if its prefix ends before that of its partner, and two sets differ at least as
    much as their sketches.

    A pair found through several shingles is handed on once if they stand close
    together. With ``likeliest`` only the best pairs of each text are handed on.
    """
    names = ("gram", "n", "node", "root", "last", "most")
    rows, sketches = np.zeros((len(names), 0), np.int64), np.zeros((0, BITS // 64), np.uint64)
    pairs, found, waiting = np.zeros((6, 0), np.int64), [], 0

    def handed(pairs: np.ndarray) -> pa.RecordBatch:
        a, b, n, n_b, _, common = _likeliest(pairs) if likeliest else pairs
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (a, b, n, n_b, common)], ["a", "b", "n", "n_b", "common"])

    for batch in batches:
        if not batch.num_rows:
            continue
        # Earlier rows of the shingle at hand that are long enough for the rows to come.
        first = batch.slice(0, 1)
        kept = (rows[0] == first["gram"][0].as_py()) & (100 * rows[1] >= PERCENT * first["n"][0].as_py())
        start = int(kept.sum())
        rows = np.hstack([rows[:, kept], np.stack([batch.column(c).to_numpy() for c in names])])
        fresh = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint64).reshape(-1, BITS // 64)
        sketches = np.concatenate([sketches[kept], fresh])
        gram, n, node, root, last, most = rows
        heads = np.flatnonzero(np.concatenate([[True], gram[1:] != gram[:-1]]))
        mixed = np.minimum.reduceat(root, heads) < np.maximum.reduceat(root, heads)
        right, back = np.flatnonzero(np.repeat(mixed, np.diff(heads, append=len(gram)))), 0
        right = right[right >= start]
        while len(right):
            back += 1
            right = right[right >= back]
            left = right - back
            near = (gram[left] == gram[right]) & (100 * n[left] >= PERCENT * n[right])
            right, left = right[near], left[near]
            needed = -(-PERCENT * (n[left] + n[right]) // (100 + PERCENT))
            can = (root[left] != root[right]) & (((last[left] <= last[right]) & (most[left] >= needed))
                                                 | ((last[left] >= last[right]) & (most[right] >= needed)))
            a, b, needed = right[can], left[can], needed[can]
            apart = np.bitwise_count(sketches[a] ^ sketches[b]).sum(axis=1, dtype=np.int64)
            spare = n[a] + n[b] - 2 * needed - apart
            can = spare >= 0
            a, b = a[can], b[can]
            found.append(np.stack([node[a], node[b], n[a], n[b], spare[can], np.ones(len(a), np.int64)]))
            waiting += len(a)
            if waiting >= PAIRS:
                pairs, found, waiting = _gathered(np.hstack([pairs, *found])), [], 0
                if pairs.shape[1] >= PAIRS // 2:
                    yield handed(pairs)
                    pairs = pairs[:, :0]
    pairs = _gathered(np.hstack([pairs, *found]))
    if pairs.shape[1]:
        yield handed(pairs)


def _links(met: DataFrame, texts: DataFrame, part: int = 1) -> DataFrame:
    """Similar texts among pairs ``(a, b)`` with set sizes ``n`` and ``n_b``; ``common`` adds up to their shared prefix shingles.

    Of two prefixes, all shingles up to the earlier end are compared, and after
    it less than 75 percent of a set remain. So a similar pair shares at least
    ``needed - remaining`` prefix shingles; others are not counted in full. Where
    ``met`` lacks rows of a pair, a ``part``-th of these is asked for.
    """
    needed = f"ceil({PERCENT} * (n + n_b) / {100 + PERCENT})"
    remaining = f"(ceil({PERCENT} * greatest(n, n_b) / 100) - 1)"
    pairs = stored(met.groupBy("a", "b", "n", "n_b").agg(F.sum("common").alias("common"))
                   .where(f"{part} * common >= {needed} - {remaining}").drop("common"))
    met = stored(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("met", F.lit(True)))

    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cut(batches, "text", TOGETHER):
            owner, grams, _ = _sets(batch)
            # Shingles are sorted by text and hash, so each fragment of a text is one run.
            part = (grams >> np.uint64(62)).astype(np.int64)
            at = np.searchsorted(owner * FRAGMENTS + part, np.arange(batch.num_rows * FRAGMENTS + 1)).astype(np.int32)
            nodes = np.repeat(batch.column("node").to_numpy(), FRAGMENTS)
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes), pa.array(np.tile(np.arange(FRAGMENTS, dtype=np.int32), batch.num_rows)),
                 pa.ListArray.from_arrays(pa.array(at), pa.array(grams.view(np.int64)))], ["node", "fragment", "grams"])

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [len(np.intersect1d(x.values.to_numpy(), y.values.to_numpy(), assume_unique=True))
                     for x, y in zip(batch.column("grams"), batch.column("grams_b"), strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("a", "b", "n", "n_b")), pa.array(found, pa.int64())],
                                             ["a", "b", "n", "n_b", "shared"])

    involved = with_some(texts, met, ["node"]).where("met").select("node", "text")
    cuts = stored(involved.mapInArrow(fragments, "node long, fragment int, grams array<long>").dropDuplicates(["node", "fragment"]))
    partial = (pairs.join(cuts.withColumnRenamed("node", "a"), "a")
               .join(cuts.withColumnsRenamed({"node": "b", "grams": "grams_b"}), ["b", "fragment"])
               .mapInArrow(shared, "a long, b long, n long, n_b long, shared long"))
    return (partial.groupBy("a", "b", "n", "n_b").agg(F.sum("shared").alias("s"))
            .where(f"100 * s >= {PERCENT} * (n + n_b - s)").select("a", "b"))


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """For every document the size of its shingle set and its group of near duplicates.

    A set holds the distinct 5-word shingles of the text in lower case (A-Z),
    or all words as one shingle if there are fewer. Texts are linked if they
    share 75 percent of all their shingles; ``component_id`` is the smallest
    ``doc_id`` that links lead to. NULL texts and texts without a word have no
    shingle and their own id. One row per input row; equal texts are linked
    whatever their ids, and a NULL id is never the smallest.
    """
    texts = documents.select("doc_id", F.xxhash64("text").alias("node"), "text")
    often = (texts.mapInArrow(_repeated, "gram long, count long").groupBy("gram").agg(F.sum("count").alias("count"))
             .orderBy(F.desc("count"), "gram").limit(FREQUENT).toArrow())
    names, counts = often["gram"].to_numpy().view(np.uint64), often["count"].to_numpy()
    by_name = np.argsort(names)
    frequent = documents.sparkSession.sparkContext.broadcast((names[by_name], counts[by_name]))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, counts = frequent.value
        for batch in cut(batches, "text", TOGETHER):
            owner, grams, size = _sets(batch)
            rank = np.zeros(len(grams), np.int64)
            if len(names):
                at = np.minimum(np.searchsorted(names, grams), len(names) - 1)
                rank = np.where(names[at] == grams, counts[at], 0)
            order = np.lexsort((rank, owner))  # stable, so equal ranks stay sorted by hash
            place = np.arange(len(grams)) - np.repeat(np.cumsum(size) - size, size)
            length = np.where(size > 0, size - (PERCENT * size + 99) // 100 + 1, 0)
            order = order[place < length[owner]]
            ends = np.cumsum(length)
            last = np.zeros(len(size), np.int64)
            if len(order):
                final = order[np.maximum(ends, 1) - 1]
                top = np.minimum(rank[final], TOP_RANK)
                last = (top << 43) + np.where(top < TOP_RANK, (grams[final] >> np.uint64(21)).astype(np.int64), 0)
            prefix = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(grams[order].view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("node"), pa.array(size.astype(np.int64)), pa.array(last),
                 pa.array(_sketches(owner, grams, batch.num_rows), pa.binary()), prefix],
                ["doc_id", "node", "n_shingles", "last", "sketch", "prefix"])

    sets = stored(texts.mapInArrow(prefixes, "doc_id long, node long, n_shingles long, last long, sketch binary, prefix array<long>"))
    met = stored(sets.select(F.explode("prefix").alias("gram"), F.col("n_shingles").alias("n"), "node").repartition("gram")
                 .sortWithinPartitions("gram", "n", "node")
                 .mapInArrow(_neighbours, "gram long, n long, node long, before_n long, before long"))
    near = met.where(f"100 * before_n >= {PERCENT} * n").select(
        F.col("node").alias("a"), F.col("before").alias("b"), "n", F.col("before_n").alias("n_b"), F.lit(1).alias("common"))
    links = stored(_links(near, texts, part=2))
    roots = stored(components(links))

    def with_root(rows: DataFrame) -> DataFrame:
        return with_small(rows, roots, ["node"]).withColumn("root", F.coalesce("root", "node"))

    members = met.select("gram", "n", "node").unionByName(
        met.select("gram", F.col("before_n").alias("n"), F.col("before").alias("node"))).distinct()
    rooted = stored(with_root(members))
    # Shingles of one group of texts mostly have the same first text, which brings them to the same few tasks.
    mixed = stored(rooted.groupBy("gram").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.min("node").alias("first"),
                                              F.count(F.lit(1)).alias("texts")).where("low < high").select("gram", "first", "texts"))
    between = stored(rooted.join(mixed, "gram"))
    # A text can share with other groups these prefix shingles and all that come after its prefix.
    bounds = stored(between.groupBy("node", "n").agg(F.count(F.lit(1)).alias("met"))
                    .select("node", F.expr(f"met + ceil({PERCENT} * n / 100) - 1").alias("most"))
                    .join(sets.select("node", "last", "sketch").dropDuplicates(["node"]), "node"))

    def apart(rows: DataFrame, likeliest: bool) -> DataFrame:
        return (with_small(rows, bounds, ["node"]).repartition("first", F.pmod("gram", F.lit(SPREAD)))
                .sortWithinPartitions("first", "gram", "n", "node")
                .mapInArrow(lambda batches: _unconnected(batches, likeliest), "a long, b long, n long, n_b long, common long"))

    crowded = apart(between.where(F.col("texts") >= CROWD), likeliest=True)
    links = stored(links.unionByName(_links(crowded, texts, part=SPREAD)))
    roots = stored(components(links))
    rest = apart(with_root(between.drop("root")), likeliest=False)
    roots = stored(components(links.unionByName(_links(rest, texts))))
    rows = with_root(sets.select("doc_id", "node", "n_shingles"))
    least = stored(rows.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("least")))
    return with_small(rows, least, ["root"]).select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"))

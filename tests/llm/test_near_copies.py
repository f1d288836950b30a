"""Groups of texts whose similarity lies around the limit, against all pairs."""

import random

import numpy as np
import pyarrow as pa

from cadenza.llm import near_duplicates


def shingles(text):
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_almost_similar_texts_link_as_all_pairs_say(spark):
    """Edited copies made up for the test: most pairs of a group are just under the limit."""
    rng = random.Random(11)
    texts = []
    for group in range(3):
        base = [f"w{group}x{rng.randint(0, 500)}" for _ in range(200)]
        for _ in range(40):
            words = list(base)
            for at in rng.sample(range(200), rng.randint(3, 9)):
                words[at] = f"new{rng.randint(0, 10**9)}"
            texts.append(" ".join(words))
    sets = list(map(shingles, texts))
    root = list(range(len(texts)))
    near = 0
    for a in range(len(texts)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            near += 0.6 < shared / len(sets[a] | sets[b]) < 0.75
            if 100 * shared >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    assert near > 500 and len(set(root)) > 3
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = near_duplicates.near_duplicate_groups(rows).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(root))


def test_sketches_never_differ_more_than_the_sets():
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64) * np.uint64(2)) for size in (0, 3, 400, 5000)]
    sets.append(np.delete(sets[2], range(0, 400, 40)))
    owner = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    bits = [np.frombuffer(s, np.uint64) for s in near_duplicates._sketches(owner, np.concatenate(sets), len(sets))]
    for a in range(len(sets)):
        for b in range(len(sets)):
            differ = len(np.setxor1d(sets[a], sets[b]))
            assert np.bitwise_count(bits[a] ^ bits[b]).sum() <= differ
    assert np.bitwise_count(bits[2] ^ bits[4]).sum() >= 8


def _met(texts: int, grams: int) -> pa.RecordBatch:
    """Texts of 60 equal shingles, every other one of its own group, with a row for each shared shingle."""
    gram, node = (x.ravel() for x in np.meshgrid(np.arange(grams), np.arange(texts), indexing="ij"))
    same = np.zeros_like(node)
    return pa.RecordBatch.from_pydict({
        "gram": gram, "n": same + 60, "node": node, "root": np.where(node % 2, node, 0), "last": same, "most": same + 60,
        "sketch": pa.array([bytes(near_duplicates.BITS // 8)] * len(node), pa.binary())})


def test_a_pair_is_handed_on_once_for_all_its_shingles():
    batch = _met(40, 30)
    whole = pa.Table.from_batches(near_duplicates._unconnected(iter([batch.slice(0, 500), batch.slice(500)])))
    pairs = {(a, b): n for a, b, n in zip(*(whole[c].to_pylist() for c in ("a", "b", "common")), strict=True)}
    root = [x if x % 2 else 0 for x in range(40)]
    assert pairs == {(b, a): 30 for b in range(40) for a in range(b) if root[a] != root[b]}
    assert whole.num_rows == len(pairs)


def test_likeliest_partners_grow_with_the_texts_and_not_with_their_pairs():
    found = pa.Table.from_batches(near_duplicates._unconnected(iter([_met(200, 12)]), likeliest=True))
    assert set(found["a"].to_pylist()) | set(found["b"].to_pylist()) == set(range(200))
    assert found.num_rows <= 2 * 200

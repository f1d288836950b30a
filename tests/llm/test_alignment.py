"""Token alignment against a plain version that uses the tokenizers' own libraries."""

import os
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cadenza.llm import alignment

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
# Made up for the test: scripts, white space, marks of both vocabularies, repeats and one long text.
TEXTS = ["The quick brown fox isn't here.", "The quick brown fox isn't here.", "", None, "Ærlig talt, 東京 𠮷野家 🎧🎧", "  two  spaces \n\n\t end ",
         "a▁low line", "<|endoftext|> and <s> are text", "\x00\x01", "x" * 3000, "don't stop the music " * 2000, "ʼn ﬁ ½ 9999999"]


def plain(texts):
    """For each text its groups, and how often each id pair ends together."""
    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    letters = alignment.byte_letters()
    groups = []
    for text in texts:
        a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(f" {text}", add_special_tokens=False).ids] if text else []
        pieces = [(i, second.id_to_piece(i)) for i in second.encode(text)] if text else []
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]
        if not text or not b"".join(p for _, p in a) == b"".join(p for _, p in b) == f" {text}".encode():
            groups.append([])
            continue
        found, ends = [], [0, 0]
        left, right = iter(a), iter(b)
        while (token := next(left, None)) is not None:
            group = ([token[0]], [])
            ends[0] += len(token[1])
            while ends[0] != ends[1]:
                side = int(ends[1] < ends[0])
                token = next((left, right)[side])
                group[side].append(token[0])
                ends[side] += len(token[1])
            found.append(group)
        groups.append(found)
    return groups, Counter((a[-1], b[-1]) for found in groups for a, b in found)


@pytest.mark.parametrize("most", [16 << 20, 0])
def test_equals_plain_alignment(spark, most):
    groups, counts = plain(TEXTS)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("*", "'x' as row", "1 as pair").repartition(2)
    aligned = alignment.align(rows, *FILES)
    written = {r.doc_id: r.groups for r in aligned.collect()}
    found = {r.doc_id: r for r in alignment.weigh_links(aligned, most).collect()}
    assert len(found) == len(TEXTS)
    for i, group in enumerate(groups):
        assert written[i] == ";".join("|".join(",".join(map(str, side)) for side in both) for both in group)
        links = [(a[-1], b[-1]) for a, b in group]
        assert found[i].n_a == sum(len(a) for a, _ in group) and found[i].n_b == sum(len(b) for _, b in group)
        assert found[i].count_sum == sum(counts[link] for link in links)
        assert found[i].n_best == sum(counts[link] == best[link[1]] for link in links)
    assert not groups[6] and groups[7] and groups[10]


def test_empty_table(spark):
    rows = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.weigh_links(alignment.align(rows, *FILES)).isEmpty()

"""The text operators against plain versions of what they compute, on small made-up rows."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
import tiktoken

from cadenza.llm import (
    archives,
    byte_pairs,
    decontaminate,
    language,
    licenses,
    near_duplicates,
    page_text,
    quality,
    substring_dedup,
    token_counts,
)

WORDS = "the of and to in song tune chord bass drum solo verse night river stone light paper green small".split()


def _texts() -> list[tuple]:
    """Made-up documents with copies, near copies, a shared passage, odd rows and a repeated id."""
    rng = random.Random(3)
    say = lambda n: " ".join(rng.choice(WORDS) + str(rng.randint(0, 40)) for _ in range(n))
    texts = [say(rng.randint(5, 120)) for _ in range(40)]
    passage, base = say(30), say(100)
    texts += [f"{say(20)} {passage} {say(25)}" for _ in range(4)] + [texts[0], texts[1].upper(), base]
    for i in range(12):
        words = base.split()
        words[i * 8] = "changed"
        texts.append(" ".join(words))
    texts += [None, "", " \n\t ", "one", "one two three", "one two three", "é x " * 30, "a" * 30_000, "x y z " * 3000,
              "Don't stop.\n\n  'tis 12,5%  <|endoftext|>\r\n", "Released under the MIT License.", "GNU General Public  License v3"]
    rows = [(i, t, "en", "s", 7) for i, t in enumerate(texts)]
    return [*rows, rows[2], (None, texts[3], None, None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return _texts()


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words string, n_chars long").repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")


def _vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_tokenizer(documents, empty, rows):
    from tokenizers import Tokenizer

    path = _vocabulary("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    want = sorted(((r[0], len(tokenizer.encode(r[1] or "", add_special_tokens=False).ids)) for r in rows), key=str)
    assert sorted(((r.doc_id, r.n_tokens) for r in token_counts.count_tokens(documents, path).collect()), key=str) == want
    assert token_counts.count_tokens(empty, path).count() == 0


def test_encoding_decodes_to_the_text(documents, empty, rows):
    path = _vocabulary("byte_bpe_50k.tiktoken")
    found = byte_pairs.decode(byte_pairs.encode(documents, path), path).collect()
    assert sorted((str(r.doc_id), bytes(r.decoded)) for r in found) == sorted((str(r[0]), (r[1] or "").encode()) for r in rows)
    assert all(len(r.ids) == 4 * r.n_tokens for r in found)
    assert byte_pairs.encode(empty, path).count() == 0


def test_token_ids_equal_the_library():
    """Made-up strings of apostrophes, white space, signs and long runs."""
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(5)
    pieces = ["'s", "'re", "'", "r", "e", "ll", " ", "  ", "\n", "7", "!", "\0", "the", "é", "漢", "\u3000", "ing", "aaa"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 12))) for _ in range(2000)] + ["a" * 5000, "ab" * 3000, " " * 700]
    encoder, kinds = byte_pairs.Encoder(ranks, most=3000), byte_pairs.character_kinds()
    for i in range(0, len(texts), 100):
        words = list(byte_pairs.split_words(texts[i:i + 100], kinds))
        encoder.learn(set().union(*words))
        ids = [b"".join(map(encoder.__getitem__, w)) for w in words]
        assert ids == [b"".join(n.to_bytes(4, "little") for n in library.encode_ordinary(t)) for t in texts[i:i + 100]]


def test_repeated_words_are_removed(documents, empty, rows):
    seen, want = set(), {}
    for i, text in sorted({(r[0], r[1]) for r in rows if r[0] is not None}):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for s in range(len(words) - 19):
            if tuple(words[s:s + 20]) in seen:
                gone[s:s + 20] = [True] * 20
            seen.add(tuple(words[s:s + 20]))
        kept = b" ".join(w for w, g in zip(words, gone, strict=True) if not g)
        want[i] = len(words), sum(gone), hashlib.sha256(kept).hexdigest()
    found = substring_dedup.remove_repeats(documents).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in found if r.doc_id is not None} == want
    assert all(r.n_removed == 0 for r in found if r.doc_id is None)
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_only_equal_words_count_as_repeated(spark):
    # Made-up words of 2048 letters: polynomial hashes modulo 2**64 cannot tell them apart.
    one, other = "a", "b"
    for _ in range(11):
        one, other = one + other, other + one
    start = " ".join(f"w{i}" for i in range(19))
    frame = spark.createDataFrame([(1, f"{start} {one}"), (2, f"{start} {other}"), (3, f"{start} {one}")], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in substring_dedup.remove_repeats(frame).collect()} == {1: 0, 2: 0, 3: 20}


def test_near_duplicate_groups_equal_brute_force(documents, empty, rows):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [(r[0], shingles(r[1])) for r in rows]
    group = list(range(len(sets)))
    for i, (_, x) in enumerate(sets):
        for j, (_, y) in enumerate(sets[:i]):
            if x and 100 * len(x & y) >= 75 * len(x | y) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r[0] for r, h in zip(sets, group, strict=True) if h == g and r[0] is not None), default=None) for g in group}
    want = sorted(((i, len(x), least[g] if x else i) for (i, x), g in zip(sets, group, strict=True)), key=str)
    assert sorted(map(tuple, near_duplicates.near_duplicate_groups(documents).collect()), key=str) == want
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_leaks_are_found_and_clean_texts_are_not(spark, documents):
    item = " ".join(f"word{i}" for i in range(50))
    benchmark = spark.createDataFrame([(1, item), (2, item), (3, None), (4, "too short")], "item_id long, text string")
    hit = spark.createDataFrame([(900, f"before that {item.upper()} and after"), (901, item.replace(item.split()[9], "other"))], "doc_id long, text string")
    found = decontaminate.find_leaks(documents.select("doc_id", "text").unionByName(hit), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(d, i) for d in (900, 901) for i in (1, 2)}


def test_edited_items_are_found_down_to_the_least_similarity(spark):
    rng = random.Random(5)
    items, texts = [], []
    for i in range(120):
        words = [f"w{rng.randrange(10**6):06}" for _ in range(200)]
        items.append((i, " ".join(words)))
        # With the last 28 words changed, 168 of 224 runs of five are shared: 0.75.
        texts += [(i, " ".join(words[:172] + [f"v{rng.randrange(10**6):06}" for _ in range(28)])),
                  (1000 + i, " ".join(words[:171] + [f"v{rng.randrange(10**6):06}" for _ in range(29)]))]
    found = decontaminate.find_leaks(spark.createDataFrame(texts, "doc_id long, text string"),
                                     spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.start) for r in found) == [(i, i, 0) for i in range(120)]


def test_license_phrases(documents, empty, rows):
    for r in licenses.scan_licenses(documents).collect():
        if r.doc_id is None:
            continue
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (rows[r.doc_id][1] or "").lower())
        places = [i for i in range(len(words)) for p in licenses.PHRASES if words[i:i + len(p.split())] == p.split()]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(places, default=None), max(places, default=None))
        assert bool(r.labels) == bool(places)
    assert licenses.scan_licenses(empty).count() == 0


def test_every_notice_of_a_long_text_is_labelled(spark):
    filler = " ".join(WORDS)
    every = f" {filler} ".join(notice for _, _, notice in licenses.NOTICES)
    changed = "bound by a copy of the mozilla public license"  # six of the nine words of the notice stand in place
    frame = spark.createDataFrame([(1, every), (2, changed), (3, f"{filler} free of charge")], "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.scan_licenses(frame).collect()}
    assert found[1].labels == ",".join(sorted({label for label, _, _ in licenses.NOTICES}))
    assert (found[2].labels, found[3].labels) == ("mpl", "")


def test_quality_rules(spark, documents, rows):
    for r in quality.judge(documents, spark.createDataFrame([(1, 1)], "doc_id long, quality int")).collect():
        if r.doc_id is not None:
            words = (rows[r.doc_id][1] or "").encode().split()
            windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
            twice = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)} if len(words) < 500 else range(len(words))
            assert (r.n_words, r.n_repeat_words) == (len(words), len(twice))
            assert r.base_failed == (len(words) < 10 or 5 * len(twice) > len(words)) and r.kept == (not r.base_failed)
    assert not quality.is_safe(0, 100, 0.01, 0.05) and quality.is_safe(0, 300, 0.01, 0.05)
    assert not quality.is_safe(2, 500, 0.01, 0.05) and quality.is_safe(2, 700, 0.01, 0.05)


def test_languages_on_held_out_rows(spark):
    rng = random.Random(1)
    kinds = {"x": ["wolo", "talo", "keko", "solo"], "y": ["schni", "tzer", "pfich", "ucht"]}
    rows = [(i, " ".join(rng.choice(words) + rng.choice(words) for _ in range(30)), lang) for i in range(200) for lang, words in [rng.choice(list(kinds.items()))]]
    rows += [(500, None, "x"), (501, "12 !", "y"), (502, "", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.identify(frame, frame.doc_id % 5 != 0).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows[:200] if i % 5 == 0)
    assert all(found[i].lang_pred == "und" and found[i].rejected for i in (500, 501, 502))
    assert {r.lang_pred for r in language.identify(frame.where("lang is null")).collect()} == {"und"}


def test_archives_are_read_back_and_found(spark, tmp_path):
    rows = [(1, "http://A.b.org/x?q", "h\r\n\r\ni\0"), (2, None, None), (3, "odd", ""), (4, "http://A.b.org/x?q", "long" * (5 << 20)), (5, "//b.org", "h\r\n\r\ni\0")]
    archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "w"))
    index = archives.build_index(archives.read_captures(spark, str(tmp_path / "w")))
    found = archives.look_up(index, spark.createDataFrame([("http://a.b.org/x?q",), (None,)], "url string")).collect()
    assert {(r.page_id, r.record_type, r.refers_to) for r in found} == {(1, "revisit", 5), (4, "response", None), (2, "revisit", 3)}
    long = next(r for r in found if r.page_id == 4)
    assert archives.read_record(spark, long.file, long.offset, long.length)[1] == rows[3][2].encode()


def test_page_text(spark):
    page = """<html><head><title>t</title><script>var a="<p>";</script></head><body><nav><ul><li><a href="/">Home</a></li></ul></nav>
      <article><h1>A &amp; B</h1><p>Some <b>bold</b>\n words.<br>More<p>End</article><aside class="sidebar"><p>Other</p></aside><footer>&copy; me</footer></body></html>"""
    frame = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "")], "page_id long, url string, html string")
    assert [(r.text, r.n_chars) for r in page_text.extract_text(frame).orderBy("page_id").collect()] == [
        ("A & B\nSome bold words. More\nEnd", 31), ("", 0), ("", 0)]


def test_language_scores_take_little_memory():
    """Texts made up for the test: four million letters in short and long texts."""
    import tracemalloc

    from cadenza.llm import language
    model = language.Model(["a", "b"], np.random.default_rng(1).normal(size=(1 << language.BITS, 2)).astype(np.float32), np.zeros(2, np.float32), 1.0, 0.0)
    texts = ["some words " * n for n in (1, 9000, 0, 20, 18_000)] * 13
    language._logits(model, texts[:5])
    tracemalloc.start()
    scores, has = language._logits(model, texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60e6 and has.tolist() == [True, True, False, True, True] * 13
    assert all(np.array_equal(scores[i], language._logits(model, [texts[i]])[0][0]) for i in range(5))

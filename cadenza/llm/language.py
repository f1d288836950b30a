"""Language identification from averaged subword embeddings.

Character 3- and 4-grams of the letters of a text are hashed to embedding
rows; their mean goes through a linear softmax. Embeddings and softmax are
trained by stochastic gradient descent on labelled rows. A prediction is
linear in the n-grams up to the softmax, so the trained layers are folded into
one score row per hash value.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.batches import cut

UNKNOWN = "und"
BITS = 15
DIMENSIONS = 16
#: Labelled rows taken for each language, and the most languages that are learned.
ROWS_EACH, LANGUAGES = 400, 200
#: Share of correctly labelled texts that calibration may reject.
REJECTED = 0.001
#: Characters whose n-grams are scored at once.
PIECE = 1 << 18


@dataclass
class Model:
    languages: list[str]
    scores: np.ndarray  # one row of language scores for each hash value
    bias: np.ndarray
    heat: float  # temperature that makes the softmax a probability
    least: float  # texts with a lower score are rejected


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case code point of every letter, 0 for all other characters."""
    table = np.zeros(0x110000, np.uint32)
    for c in range(0x110000):
        if chr(c).isalpha():
            table[c] = ord(chr(c).lower()[0])
    return table


def ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash values of 3- and 4-grams, the text of each, and whether each text has a letter.

    Runs of other characters count as one word border; n-grams that hold a
    border inside are left out.
    """
    joined = "\0".join(texts) + "\0"
    letters = _letters()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) + 1 for t in texts])
    is_letter = letters > 0
    keep = is_letter.copy()
    keep[1:] |= is_letter[:-1]  # the border after a word
    letters = np.concatenate([np.zeros(1, np.uint32), letters[keep], np.zeros(3, np.uint32)])
    owner = owner[keep]
    has = np.bincount(owner, minlength=len(texts)) > 0
    a, b, c, d = (letters[i:i + len(owner)] for i in range(4))
    three = (a * np.uint32(0x9E3779B1)) ^ (b * np.uint32(0x85EBCA6B)) ^ (c * np.uint32(0xC2B2AE35))
    four = (three ^ (d + np.uint32(7)) * np.uint32(0x27D4EB2F)) * np.uint32(0x165667B1)
    three = three * np.uint32(0x9E3779B1)
    whole3 = b > 0
    whole4 = whole3 & (c > 0)
    shift = np.uint32(32 - BITS)
    return (np.concatenate([three[whole3] >> shift, four[whole4] >> shift]),
            np.concatenate([owner[whole3], owner[whole4]]), has)


def _logits(model: Model, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Language scores of each text, and whether it has a letter.

    About ``PIECE`` characters are taken at once, which bounds the arrays of their n-grams.
    """
    piece = np.cumsum([len(t) for t in texts]) // PIECE
    starts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(texts)]
    logits, has = zip(*(_piece_logits(model, texts[a:b]) for a, b in zip(starts, starts[1:])), strict=True)
    return np.concatenate(logits), np.concatenate(has)


def _piece_logits(model: Model, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    grams, owner, has = ngrams(texts)
    size = np.maximum(np.bincount(owner, minlength=len(texts)), 1)
    sums = [np.bincount(owner, column[grams], len(texts)) / size for column in model.scores.T]
    return np.stack(sums, axis=1) + model.bias, has


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def fit(texts: list[str], labels: list[str], passes: int = 8, rate: float = 0.5, seed: int = 7) -> Model:
    """Train on labelled texts; one row in five is kept aside for calibration.

    Each text also gives a short excerpt of a few words, so that short texts
    are learned and calibrated too.
    """
    random = np.random.default_rng(seed)
    languages = sorted(set(labels))
    targets = [languages.index(x) for x in labels]
    texts, targets = list(texts), np.array([*targets, *targets])
    for text in texts[:]:
        words = re.findall(r"\S+", text)
        at = int(random.integers(0, len(words) + 1))
        texts.append(" ".join(words[at:at + int(random.integers(2, 25))]) or text)
    rows: list[tuple[np.ndarray, np.ndarray]] = []
    for text in texts:
        values, counts = np.unique(ngrams([text])[0], return_counts=True)
        rows.append((values, (counts / max(1, counts.sum())).astype(np.float32)))
    held = np.arange(len(texts)) % (len(texts) // 2) % 5 == 0 if len(texts) >= 10 else np.zeros(len(texts), bool)
    table = random.normal(0, 0.1, (1 << BITS, DIMENSIONS)).astype(np.float32)
    linear = random.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    learn = np.flatnonzero(~held)
    for turn in range(passes):
        step = rate * (1 - turn / passes)
        for i in random.permutation(learn):
            values, shares = rows[i]
            mean = shares @ table[values]
            error = _softmax(mean @ linear + bias)
            error[targets[i]] -= 1
            back = linear @ error
            linear -= step * np.outer(mean, error)
            bias -= step * 0.1 * error
            # A mean over many rows moves each of them little: scale by their spread.
            table[values] -= step * np.outer(shares / max(1e-6, float(shares @ shares)) ** 0.5, back)
    model = Model(languages, (table @ linear).astype(np.float32), bias, 1.0, 0.0)
    checked = np.flatnonzero(held) if held.any() else np.arange(len(texts))
    logits, has = _logits(model, [texts[i] for i in checked])
    right = targets[checked]
    losses = {heat: -np.log(_softmax(logits / heat)[np.arange(len(right)), right] + 1e-12)[has].mean() if has.any() else 0
              for heat in (0.25, 0.5, 1.0, 2.0, 4.0, 8.0)}
    model.heat = min(losses, key=losses.get)
    best = _softmax(logits / model.heat)
    known = has & (best.argmax(axis=1) == right)
    if known.any():
        model.least = float(min(np.quantile(best.max(axis=1)[known], REJECTED), 0.5))
    return model


def labelled_sample(documents: DataFrame, learn: Column) -> list[tuple[str, str]]:
    """At most about ``ROWS_EACH`` rows for each of the ``LANGUAGES`` commonest labels.

    Rows are chosen by a hash of their id, so the sample is the same in every run.
    """
    rows = documents.where(learn & F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES).collect()
    if not sizes:
        return []
    share = F.lit(0.0)
    for lang, count in sizes:
        share = F.when(F.col("lang") == lang, min(1.0, ROWS_EACH / count)).otherwise(share)
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    picked = rows.where(chance < share).select("lang", "text").limit(2 * ROWS_EACH * len(sizes))
    return [(r.text, r.lang) for r in picked.collect()]


def identify(documents: DataFrame, learn: Column | None = None) -> DataFrame:
    """The language of every whole text, with a calibrated score.

    Learns from the rows for which ``learn`` holds (default: all) and ``lang``
    is given. ``lang_pred`` is a learned label; it is ``und``, with score 0,
    for NULL texts, texts without a letter, and when there is nothing to learn
    from. ``rejected`` marks those rows and rows scored below what calibration
    found for known languages. One row per input row with its ``doc_id``;
    repeated rows are kept.
    """
    sample = labelled_sample(documents, F.lit(True) if learn is None else learn)
    model = fit(*map(list, zip(*sample, strict=True))) if sample else None
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in cut(batches, "text"):
            texts = [x or "" for x in batch.column("text").to_pylist()]
            if model is None:
                best, score, known = np.zeros(len(texts), int), np.zeros(len(texts)), np.zeros(len(texts), bool)
            else:
                logits, known = _logits(model, texts)
                chances = _softmax(logits / model.heat)
                best, score = chances.argmax(axis=1), np.where(known, chances.max(axis=1), 0.0)
            names = [model.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
            low = ~known | (score < (model.least if model else 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score, pa.float64()), pa.array(low)],
                ["doc_id", "lang_pred", "score", "rejected"])

    return documents.select("doc_id", "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double, rejected boolean")

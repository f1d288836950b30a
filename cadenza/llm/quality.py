"""Quality rules whose cutoffs limit the good texts they reject.

Fixed rules drop texts of few words or with much repetition. Further rules
compare a measure of the text with a cutoff that is learned from labelled
texts: for each language, the strictest cutoff whose false rejections, bounded
exactly with the binomial distribution, stay under a limit. The bound is
corrected for every cutoff that was tried.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import exp, lgamma, log, log1p

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.batches import cut, stored

SYMBOLS = "#*$%&|<>"
#: Measures, each with the cutoffs that may be chosen, strictest first.
RULES = {
    "symbol_share": [0.02, 0.03, 0.05, 0.08, 0.12, 0.2, 0.3],
    "word_length": [7.0, 8.0, 9.0, 10.0, 12.0, 15.0, 20.0],
    "repeated_lines": [0.05, 0.1, 0.2, 0.3, 0.5, 0.7],
    "repeated_words": [0.02, 0.04, 0.06, 0.1, 0.15],
}
#: Good texts rejected by all rules together, and how often the guarantee may fail.
LIMIT, RISK = 0.02, 0.05
LEAST_WORDS, MOST_REPEATED = 10, 20

MEASURED = ("doc_id long, stratum string, n_words long, word_chars long, n_symbols long, n_lines long, "
            "n_dup_lines long, n_repeat_words long")


def measure(text: str) -> tuple[int, int, int, int, int, int]:
    """Words, their characters, symbols, lines with a word, repeated lines, words in repeated 5-word windows."""
    words = text.encode("utf-8", "surrogatepass").split()  # bytes split at ASCII white space only
    chars = len(text) - sum(map(text.count, " \t\n\v\f\r"))
    symbols = sum(map(text.count, SYMBOLS))
    lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
    windows = list(zip(words, words[1:], words[2:], words[3:], words[4:], strict=False))
    counts = Counter(windows)
    covered = 0
    if len(counts) < len(windows):
        upto = 0  # words before this one are counted
        for start, window in enumerate(windows):
            if counts[window] > 1:
                covered += start + 5 - max(start, upto)
                upto = start + 5
    return len(words), chars, symbols, len(lines), len(lines) - len(set(lines)), covered


def measures(documents: DataFrame) -> DataFrame:
    """The measures of every whole text; ``stratum`` is its ``lang`` ('' for NULL)."""

    def batch_measures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cut(batches, "text"):
            found = [measure(x or "") for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("stratum"), *(pa.array(c, pa.int64()) for c in zip(*found, strict=True))],
                [part.split()[0] for part in MEASURED.split(", ")])

    rows = documents.select("doc_id", "text", F.coalesce(F.col("lang"), F.lit("")).alias("stratum"))
    return rows.mapInArrow(batch_measures, MEASURED)


def _tail(k: int, n: int, p: float) -> float:
    """Chance of at most ``k`` successes in ``n`` trials, summed from the largest term down."""
    if k >= n:
        return 1.0
    term = exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) + k * log(p) + (n - k) * log1p(-p))
    total = 0.0
    while k >= 0 and term > total * 1e-12:
        total += term
        term *= k * (1 - p) / ((n - k + 1) * p)
        k -= 1
    return min(1.0, total)


def is_safe(rejected: int, good: int, limit: float, risk: float) -> bool:
    """Whether the exact upper confidence bound of the false rejection rate is at most ``limit``."""
    return rejected <= limit * good and _tail(rejected, good, limit) <= risk


def _shares() -> dict[str, Column]:
    part = lambda a, b: F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0))
    return {"symbol_share": part("n_symbols", "word_chars"), "word_length": part("word_chars", "n_words"),
            "repeated_lines": part("n_dup_lines", "n_lines"), "repeated_words": part("n_repeat_words", "n_words")}


def _base_failed() -> Column:
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def choose_cutoffs(measured: DataFrame, labels: DataFrame, limit: float = LIMIT, risk: float = RISK) -> DataFrame:
    """One row per stratum with a cutoff for each rule (infinite where none is safe).

    Every labelled good text that passes the fixed rules counts. ``limit`` is
    shared among the rules and ``risk`` among all strata, rules and cutoffs,
    so both hold for everything together.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    held_out = measured.where(~_base_failed()).join(good, "doc_id", "left_semi")
    over = [F.count_if(value > cutoff).alias(f"{rule}_{i}")
            for rule, value in _shares().items() for i, cutoff in enumerate(RULES[rule])]
    counts = stored(held_out.groupBy("stratum").agg(F.count(F.lit(1)).alias("good"), *over))
    tests = max(1, counts.count()) * len(over)

    def choose(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = frame[["stratum"]].copy()
            for rule, cutoffs in RULES.items():
                out[rule] = [next((c for i, c in enumerate(cutoffs)
                                   if is_safe(int(row[f"{rule}_{i}"]), int(row["good"]), limit / len(RULES), risk / tests)),
                                  float("inf")) for _, row in frame.iterrows()]
            yield out

    return counts.mapInPandas(choose, "stratum string, " + ", ".join(f"{rule} double" for rule in RULES))


def judge(documents: DataFrame, labels: DataFrame, limit: float = LIMIT, risk: float = RISK) -> DataFrame:
    """Measures and verdict for every whole text.

    ``kept`` is false for texts that fail the fixed rules (``base_failed``) or
    exceed a learned cutoff of their language. Where too few good texts are
    labelled, no learned rule applies. NULL and empty texts have no word and
    fail. One row per input row; repeated rows and NULL ids are kept.
    """
    measured = stored(measures(documents))
    cutoffs = choose_cutoffs(measured, labels, limit, risk)
    limits = cutoffs.select("stratum", *(F.col(rule).alias(f"{rule}_limit") for rule in RULES))
    passes = F.lit(True)
    for rule, value in _shares().items():
        passes &= value <= F.coalesce(F.col(f"{rule}_limit"), F.lit(float("inf")))
    return (measured.join(limits, "stratum", "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    _base_failed().alias("base_failed"), (~_base_failed() & passes).alias("kept")))

"""Drop documents that stand out among those of their language and source.

Fixed limits on symbols, repeated lines or repeated phrases suit one kind of
text and cut into another. Here each limit follows from the documents
themselves: quantile sketches of every measure are built per language and
source, and a limit lies as far above the sketch's upper quantile as a multiple
of its spread. The sketches merge, so that every source's limits are drawn
towards those of its whole language, the more so the fewer documents it has.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.words import BYTE_CODES, find_words, map_slices, mix, per_text, range_hashes, text_bytes
from parley.operators.joins import materialize_table

# A source with this many documents in a language weighs as much in its limits as the whole language does.
EVEN = 200
# A limit lies this many times the spread above the upper quantile.
REACH = 8.0
LOWER = 0.1
# Measures: what is counted, and the upper quantile. Some repetition is normal in far more texts than many symbols are.
MEASURES = {"symbols": ("n_symbols", 0.8), "repeats": ("n_repeat_words", 0.9), "lines": ("n_dup_lines", 0.9), "length": ("word_chars", 0.8)}
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _per_text(offsets: np.ndarray, flags: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _repeated(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(found twice or more in its text, equal to an earlier one of its text) for every hash."""
    key = mix(hashes + text.astype(np.uint64))
    order = np.argsort(key, kind="stable")
    new = np.ones(len(key), bool)
    new[1:] = key[order][1:] != key[order][:-1]
    size = np.diff(np.append(np.flatnonzero(new), len(key)))
    twice, later = np.zeros(len(key), bool), np.zeros(len(key), bool)
    twice[order], later[order] = np.repeat(size > 1, size), ~new
    return twice, later


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Per text: words, their code points, symbols, repeated lines, and words in repeated three-word runs."""
    data, offsets = text_bytes(texts)
    offsets = offsets.astype(np.int64)
    words = find_words(data, offsets)
    letter = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    chars = np.concatenate([[0], np.cumsum(letter[words.end] - letter[words.start])])

    edge = np.flatnonzero(data == 10)
    start = np.sort(np.concatenate([offsets[:-1], edge + 1]), kind="stable")
    end = np.sort(np.concatenate([offsets[1:], edge]), kind="stable")
    wordy = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[wordy], end[wordy]
    line_text = np.searchsorted(offsets, start, side="right") - 1
    _, later = _repeated(line_text, range_hashes(BYTE_CODES[data], start, end) + (end - start).astype(np.uint64))

    at, runs = words.windows(words.hashes(), 3)
    twice, _ = _repeated(words.text[at], runs)
    covered = np.zeros(len(words.start), bool)
    for ahead in range(3):
        covered[at[twice] + ahead] = True
    return {
        "n_words": np.diff(words.first), "word_chars": chars[words.first[1:]] - chars[words.first[:-1]],
        "n_symbols": _per_text(offsets, _SYMBOL[data]),
        "n_dup_lines": np.bincount(line_text[later], minlength=len(texts)), "n_repeat_words": per_text(words, covered)}


def _limits(measured: DataFrame) -> DataFrame:
    """Per language and source, the highest rate per word that each measure may have."""
    # One is added to each count, or the rates of most texts would be 0 and tell nothing of their lengths.
    sketches = measured.where("not base_failed").groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.expr(f"kll_sketch_agg_double(({c} + 1D) / (n_words + 1D))").alias(m) for m, (c, _) in MEASURES.items()))
    by_language = sketches.groupBy("lang").agg(*(F.expr(f"kll_merge_agg_double({m})").alias(f"all_{m}") for m in MEASURES))
    both = sketches.alias("s").join(by_language.alias("l"), F.col("s.lang").eqNullSafe(F.col("l.lang")))
    out = ["s.lang lang", "source"]
    for m, (_, upper) in MEASURES.items():
        own, all_ = (f"({1 + REACH} * kll_sketch_get_quantile_double({x}, {upper}D) - {REACH} * kll_sketch_get_quantile_double({x}, {LOWER}D))"
                     for x in (m, f"all_{m}"))
        out.append(f"(n * {own} + {EVEN} * {all_}) / (n + {EVEN}) max_{m}")
    return both.selectExpr(*out)


def judge_quality(docs: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Per row of `docs`: its id, counts, base_failed, and `kept`, false if it fails.

    base_failed marks texts of under 50 words and those of which more than half
    are repeated three-word runs; they fail, and don't shape the limits. Others
    fail if a count is higher than chance allows at the limit's rate, so that
    one symbol in a short text is no fault. A null text counts as empty. Null
    languages or sources form groups like any other.
    """
    docs = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"),
                       F.col(lang).cast("string").alias("lang"), F.col(source).cast("string").alias("source"))

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        own = {c: batch.column(c) for c in ("id", "lang", "source")}
        return pa.RecordBatch.from_pydict(own | text_counts(batch.column("text")))

    kind = docs.schema["id"].dataType.simpleString()
    counted = map_slices(docs, count, f"id {kind}, lang string, source string, {COUNTS}")
    measured = materialize_table(counted.selectExpr(
        "*", "n_words < 50 or 100 * n_repeat_words > 50 * n_words as base_failed"), "text-counts")
    fits = F.expr(" and ".join(f"{c} <= max_{m} * n_words + 3 * sqrt(max_{m} * n_words + 1)" for m, (c, _) in MEASURES.items()))
    m, k = measured.alias("m"), _limits(measured).alias("k")
    same = F.col("m.lang").eqNullSafe(F.col("k.lang")) & F.col("m.source").eqNullSafe(F.col("k.source"))
    return m.join(k, same, "left").select(
        F.col("id").alias(id), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(fits, F.lit(False))).alias("kept"))


def quality_rules(spark, folder: str) -> DataFrame:
    """Counts of every document and whether it keeps within the limits of its language and source."""
    return judge_quality(spark.read.parquet(f"{folder}/documents.parquet"))

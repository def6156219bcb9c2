"""Rate documents by an ordinal regression learned from graded examples.

The model is a cumulative-link one: a document has one value, and ordered
thresholds on it separate the grades. All grades share the weights, which
belong to hashed byte trigrams of the text. The model gives the expected grade
and the probability of each grade or a better one, by which documents are
selected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.labelled import HELD_OUT, SAMPLE, sample
from parley.llm.words import map_slices, slices, text_bytes

FEATURES = 1 << 14


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) for every byte trigram within a text."""
    data, offsets = text_bytes(texts)
    offsets = offsets.astype(np.int64)
    wide = data.astype(np.uint32)
    code = (wide[:-2] * np.uint32(0x9E3779B1) ^ wide[1:-1] * np.uint32(0x85EBCA6B) ^ wide[2:] * np.uint32(0xC2B2AE35)) if len(data) > 2 else wide[:0]
    code = (code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(18)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))[: len(code)]
    inside = np.arange(len(code)) + 2 < offsets[text + 1]
    return text[inside], code[inside]


def _expit(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class OrdinalModel:
    """P(grade >= k) = expit(value - thresholds[k - 1]), where value is the mean weight of the text's trigrams."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: pa.Array) -> np.ndarray:
        """One row per text: the probability of grade 1 or better, of grade 2 or better, and so on."""
        text, code = trigrams(texts)
        total = np.bincount(text, self.weights[code], len(texts))
        value = total / np.maximum(np.bincount(text, minlength=len(texts)), 1)
        return _expit(value[:, None] - self.thresholds)


def fit(examples: list[tuple[np.ndarray, np.ndarray, int]], grades: int, rounds: int = 300, rate: float = 0.1, decay: float = 1e-4) -> OrdinalModel:
    """Fit to (features, their counts, grade) examples. Every grade weighs alike, however rare it is."""
    if not examples:
        return OrdinalModel(np.zeros(FEATURES), np.zeros(grades - 1))
    row = np.repeat(np.arange(len(examples)), [len(e[0]) for e in examples])
    code = np.concatenate([e[0] for e in examples]).astype(np.int64)
    share = np.concatenate([e[1] / max(e[1].sum(), 1) for e in examples])
    scale = 1 / np.sqrt(np.bincount(code, share, FEATURES) / len(examples) + 1e-5)
    share = share * scale[code]
    grade = np.array([e[2] for e in examples])
    above = grade[:, None] >= np.arange(1, grades)
    often = np.bincount(grade, minlength=grades)
    balance = (1 / np.maximum(often, 1))[grade]
    balance /= balance.sum()
    # Thresholds stay in order: the first, then positive steps.
    params = np.concatenate([np.zeros(FEATURES + 1), np.zeros(grades - 2)])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for turn in range(1, rounds + 1):
        steps = np.exp(params[FEATURES + 1 :])
        limits = params[FEATURES] + np.concatenate([[0], np.cumsum(steps)])
        value = np.bincount(row, share * params[:FEATURES][code], len(examples))
        error = (_expit(value[:, None] - limits) - above) * balance[:, None]
        by_limit = -error.sum(0)
        slope = np.concatenate([
            np.bincount(code, share * error.sum(1)[row], FEATURES) + decay * params[:FEATURES],
            [by_limit.sum()], steps * np.cumsum(by_limit[:0:-1])[::-1]])
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        params -= rate * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.999**turn)) + 1e-9)
    limits = params[FEATURES] + np.concatenate([[0], np.cumsum(np.exp(params[FEATURES + 1 :]))])
    return OrdinalModel(params[:FEATURES] * scale, limits)


def train(docs: DataFrame, ratings: DataFrame, grades: int, limit: int = SAMPLE) -> OrdinalModel:
    """Learn from `docs(id, text)` and `ratings(id, label)`, with labels from 0 to grades - 1, on at most `limit` of them."""
    def features(batch: pa.RecordBatch) -> pa.RecordBatch:
        text, code = trigrams(batch.column("text"))
        key, count = np.unique(text * FEATURES + code, return_counts=True)
        cuts = np.searchsorted(key, np.arange(batch.num_rows + 1) * FEATURES)
        pick = [slice(a, b) for a, b in zip(cuts, cuts[1:])]
        return pa.RecordBatch.from_pydict({
            "codes": pa.array([(key[p] % FEATURES).astype(np.uint16).tobytes() for p in pick], pa.binary()),
            "counts": pa.array([count[p].astype(np.uint32).tobytes() for p in pick], pa.binary()), "label": batch.column("label")})

    chosen = sample(docs, ratings.withColumn("label", F.col("label").cast("int")), limit)
    rows = map_slices(chosen, features, "codes binary, counts binary, label int").collect()
    return fit([(np.frombuffer(r.codes, np.uint16), np.frombuffer(r.counts, np.uint32), r.label) for r in rows], grades)


def rate_documents(docs: DataFrame, model: OrdinalModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, expected_grade, tails) per row; tails[k - 1] is the probability of grade k or better.

    A null text counts as an empty one, whose value is 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batch: pa.RecordBatch) -> pa.RecordBatch:
        tails = shared.value.tails(batch.column("text"))
        return pa.RecordBatch.from_pydict({"id": batch.column("id"), "expected_grade": tails.sum(1), "tails": pa.array(list(tails), pa.list_(pa.float64()))})

    docs = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    return map_slices(docs, rate, f"id {kind}, expected_grade double, tails array<double>").withColumnRenamed("id", id)


def keep_rated(docs: DataFrame, model: OrdinalModel, text: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of `docs` whose probability of grade 1 or better is `least` or more, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("boolean")
    def fits(texts: pa.Array) -> pa.Array:
        pieces = slices(pa.RecordBatch.from_pydict({"text": texts}))
        return pa.array(np.concatenate([np.zeros(0, bool), *(shared.value.tails(p.column("text"))[:, 0] >= least for p in pieces)]))

    return docs.where(fits(F.col(text).cast("string")))  # only the texts go to Python


def model_for(docs: DataFrame, labels: DataFrame) -> OrdinalModel:
    """Grades: 0 poor, 1 sound but offensive, 2 sound. Held-out rows are not trained on."""
    ratings = labels.where(f"not {HELD_OUT.format(id='doc_id')}").selectExpr("doc_id id", "if(quality = 1, 2 - coalesce(toxic, 0), 0) label")
    return train(docs.selectExpr("doc_id id", "text"), ratings, 3)


def quality_classifier(spark, folder: str) -> DataFrame:
    """Every document's expected grade, the probability that it is sound, and whether to keep it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rated = rate_documents(docs, model_for(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return rated.selectExpr("doc_id", "expected_grade", "tails[0] p_sound", "tails[1] p_clean", "tails[0] >= 0.5 kept")

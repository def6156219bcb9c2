"""Find offensive words and rate documents by them, with a linear-chain conditional random field.

Every word of a text is clean or offensive. The chance of that depends on the
word, on its beginning (for inflected forms) and on the state of its neighbours.
Forward and backward passes give each word's probability. A document's score
follows from the sum of these, and the offensive words are reported with their
places.

Training needs labelled words, while only documents are labelled. A word of an
offensive document is labelled offensive if it, or other words with its
beginning, occur in several offensive documents and hardly in others.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.labelled import HELD_OUT, SAMPLE, sample
from parley.llm.words import BYTE_CODES, Words, find_words, map_slices, range_hashes, text_bytes

FEATURES = 1 << 17
# Words of a chain. Longer texts are several chains.
CHAIN = 64
START = 4  # bytes of a word's beginning
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BETWEEN = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


def word_features(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """(words, code of each word, code of each word's beginning); words are runs of letters, compared in lower case."""
    data, offsets = text_bytes(texts)
    words = find_words(_LOWER[data], offsets, _BETWEEN)
    codes = BYTE_CODES[words.data]
    whole = range_hashes(codes, words.start, words.end)
    begin = range_hashes(codes, words.start, np.minimum(words.start + START, words.end))
    return words, (whole % np.uint64(FEATURES)).astype(np.int32), (begin % np.uint64(FEATURES)).astype(np.int32)


def chains(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(step, chain) of every word, where text i has the words first[i]:first[i + 1]."""
    size = np.diff(first)
    place = np.arange(first[-1]) - np.repeat(first[:-1], size)
    before = np.concatenate([[0], np.cumsum(-(-size // CHAIN))[:-1]])
    return place % CHAIN, np.repeat(before, size) + place // CHAIN


@dataclass
class ChainModel:
    """Log-linear weights; `moves[i, j]` belongs to state j after state i. Score: expit(slope * log(sum + 0.01) + shift)."""

    word: np.ndarray
    begin: np.ndarray
    bias: float
    moves: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def marginals(self, word: np.ndarray, begin: np.ndarray, step: np.ndarray, chain: np.ndarray, pairs: bool = False):
        """The probability that each word is offensive; with `pairs`, also the expected number of each move."""
        count = int(chain[-1]) + 1 if len(chain) else 0
        odds = np.zeros((CHAIN, count))  # a place without a word is certainly clean
        odds[step, chain] = np.exp(np.clip(self.word[word] + self.begin[begin] + self.bias, -30, 30))
        move = np.exp(self.moves)
        ahead, back = np.empty_like(odds), np.ones_like(odds)
        if count:
            ahead[0] = odds[0]
        for t in range(1, CHAIN):
            ahead[t] = odds[t] * (move[0, 1] + ahead[t - 1] * move[1, 1]) / (move[0, 0] + ahead[t - 1] * move[1, 0])
        for t in range(CHAIN - 2, -1, -1):
            next_ = odds[t + 1] * back[t + 1]
            back[t] = (move[1, 0] + next_ * move[1, 1]) / (move[0, 0] + next_ * move[0, 1])
        both = ahead * back
        found = (both / (1 + both))[step, chain]
        if not pairs:
            return found
        next_ = odds[1:] * back[1:]
        joint = np.stack([np.full_like(next_, move[0, 0]), next_ * move[0, 1], ahead[:-1] * move[1, 0], ahead[:-1] * next_ * move[1, 1]])
        return found, (joint / joint.sum(0)).sum((1, 2)).reshape(2, 2)

    def score(self, total: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * np.log(total + 0.01) + self.shift, -30, 30)))


def offences(text: np.ndarray, found: np.ndarray, count: int) -> np.ndarray:
    """The expected number of offensive words per text. Faint suspicions don't count, or long texts would gather many."""
    return np.bincount(text, np.where(found < 0.2, 0, found), count)


def label_words(text: np.ndarray, toxic: np.ndarray, codes: np.ndarray, least: int = 3, share: float = 0.9) -> np.ndarray:
    """Flags words of toxic texts whose code is in `least` or more toxic texts, and mostly in such."""
    seen = np.unique(text.astype(np.int64) * FEATURES + codes)
    bad = toxic[seen // FEATURES]
    inside = np.bincount(seen[bad] % FEATURES, minlength=FEATURES)
    outside = np.bincount(seen[~bad] % FEATURES, minlength=FEATURES)
    return toxic[text] & ((inside >= least) & (inside >= share * (inside + outside)))[codes]


def fit(word: np.ndarray, begin: np.ndarray, sizes: np.ndarray, toxic: np.ndarray, rounds: int = 40, rate: float = 0.5) -> ChainModel:
    """Fit to texts of sizes[i] words each, given one after the other, and whether each text is toxic."""
    model = ChainModel(np.zeros(FEATURES), np.zeros(FEATURES), -3.0, np.zeros((2, 2)))
    if not len(word) or toxic.all() or not toxic.any():
        rate_ = (toxic.sum() + 1) / (len(toxic) + 2)
        return ChainModel(model.word, model.begin, -30.0, model.moves, 0.0, float(np.log(rate_ / (1 - rate_))))
    text = np.repeat(np.arange(len(sizes)), sizes)
    truth = label_words(text, toxic, word) | label_words(text, toxic, begin, least=8)
    step, chain = chains(np.concatenate([[0], np.cumsum(sizes)]))
    grid = np.zeros((CHAIN, chain[-1] + 1), int)
    grid[step, chain] = truth
    seen_moves = np.bincount((grid[:-1] * 2 + grid[1:]).ravel(), minlength=4).reshape(2, 2)
    squares = [np.full(FEATURES, 1e-3), np.full(FEATURES, 1e-3), 1e-3, np.full((2, 2), 1e-3)]
    for _ in range(rounds):
        found, moves = model.marginals(word, begin, step, chain, pairs=True)
        error = truth - found
        slopes = [np.bincount(word, error, FEATURES) - 0.01 * model.word, np.bincount(begin, error, FEATURES) - 0.01 * model.begin,
                  error.sum(), seen_moves - moves - 0.01 * model.moves]
        squares = [s + g**2 for s, g in zip(squares, slopes)]
        update = [rate * g / np.sqrt(s) for g, s in zip(slopes, squares)]
        model = ChainModel(model.word + update[0], model.begin + update[1], model.bias + update[2], model.moves + update[3])
    total = np.log(offences(text, model.marginals(word, begin, step, chain), len(sizes)) + 0.01)
    x, y, at = np.stack([total, np.ones_like(total)], 1), toxic.astype(float), np.array([1.0, 0.0])
    for _ in range(25):  # logistic regression by Newton's method, held near 0 by a small penalty
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        at = at + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (y - p) - 0.1 * at)
    model.slope, model.shift = map(float, at)
    return model


def train(docs: DataFrame, labels: DataFrame, limit: int = SAMPLE) -> ChainModel:
    """Learn from `docs(id, text)` and `labels(id, label)`, where label 1 is toxic, on at most `limit` of them."""
    def features(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, whole, begin = word_features(batch.column("text"))
        cuts = list(zip(words.first, words.first[1:]))
        return pa.RecordBatch.from_pydict({
            "word": pa.array([whole[a:b].tobytes() for a, b in cuts], pa.binary()),
            "start": pa.array([begin[a:b].tobytes() for a, b in cuts], pa.binary()), "label": batch.column("label")})

    chosen = sample(docs, labels.withColumn("label", F.col("label").cast("int")), limit)
    rows = map_slices(chosen, features, "word binary, start binary, label int").collect()
    word, begin = (np.frombuffer(b"".join(r[c] for r in rows), np.int32) for c in ("word", "start"))
    return fit(word, begin, np.array([len(r.word) // 4 for r in rows], np.int64), np.array([r.label == 1 for r in rows], bool))


def score_toxicity(docs: DataFrame, model: ChainModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, score, spans) per row; spans lists (start, end) of offensive passages, in characters from 0.

    A null or empty text has no passages and gets the score of a clean text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        model = shared.value
        words, whole, begin = word_features(batch.column("text"))
        found = model.marginals(whole, begin, *chains(words.first))
        text = words.text
        bad = np.flatnonzero(found >= 0.5)
        letter = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
        spans: list[list[dict]] = [[] for _ in range(batch.num_rows)]
        last = -2
        for k in bad.tolist():
            base, own = letter[words.offsets[text[k]]], spans[text[k]]
            if own and k == last + 1:
                own[-1]["end"] = int(letter[words.end[k]] - base)
            else:
                own.append({"start": int(letter[words.start[k]] - base), "end": int(letter[words.end[k]] - base)})
            last = k
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.RecordBatch.from_pydict({
            "id": batch.column("id"), "score": model.score(offences(text, found, batch.num_rows)), "spans": pa.array(spans, kind)})

    docs = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    return map_slices(docs, score, f"id {kind}, score double, spans array<struct<start:int,end:int>>").withColumnRenamed("id", id)


def toxicity(spark, folder: str) -> DataFrame:
    """Every document's toxicity score and offensive passages, by a model that has not seen the held-out rows."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = HELD_OUT.format(id="doc_id")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(f"not {held_out}").selectExpr("doc_id id", "toxic label")
    scored = score_toxicity(docs, train(docs.selectExpr("doc_id id", "text"), labels))
    return scored.selectExpr("doc_id", f"{held_out} held_out", "score", "cast(score >= 0.5 as int) predicted", "spans")

"""Remove passages that an earlier document has too.

Every run of `window` words that also occurs in a document with a smaller id is
removed. Long repeats are found by recompression: rounds name runs of equal
symbols and pairs of neighbouring symbols. Whether two symbols become one
depends only on the symbols near by, so equal passages get equal symbols inside.
A name is a hash of what it stands for, hence the same in every task.

1. Each window is represented by its core: the longest symbol that the window's
   own words decide. Cores are shuffled, and each document learns which of its
   cores other documents have.
2. Only windows with a shared core are compared, by a hash of their words.
3. Words covered by a window that an earlier document has are dropped.

Names and windows are 64-bit hashes: two different windows are taken for equal
with a probability of about 5e-20.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.buckets import bucket_count, by_document, groups, meet, pack, unpack, values_of
from parley.llm.words import Words, find_words, joined, map_slices, mix, per_text, slices, text_bytes

ROUNDS = 4


def _ids(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("id").to_numpy(zero_copy_only=False).astype(np.int64)


def symbols(words: Words, hashes: np.ndarray, longest: int):
    """(name, length, low, high) of every symbol of every round.

    The words low..high decide that the symbol arises; wherever these words
    stand, it does. No symbol stands for more than `longest` words.
    """
    name, size = hashes, np.ones(len(hashes), np.int64)
    low = np.arange(len(hashes))
    high, text = low.copy(), words.text
    yield name, size, low, high
    # Runs of equal words. The word on each side shows that the run ends there; beyond an end of the data lies
    # a place of no window.
    start = np.ones(len(name), bool)
    start[1:] = (name[1:] != name[:-1]) | (text[1:] != text[:-1])
    run = np.flatnonzero(start)
    size = np.diff(np.append(run, len(name)))
    low, high, text = run - 1, run + size, text[run]
    name = np.where(size > 1, mix(name[run] + size.astype(np.uint64)), name[run])
    yield name[size <= longest], size[size <= longest], low[size <= longest], high[size <= longest]
    for turn in range(1, ROUNDS + 1):
        left = (mix(name + np.uint64(turn)) & np.uint64(1)).astype(bool)
        pair = np.zeros(len(name), bool)
        pair[:-1] = left[:-1] & ~left[1:] & (text[1:] == text[:-1]) & (size[1:] + size[:-1] <= longest)
        at = np.flatnonzero(pair)
        # A symbol that stays alone does so because of the neighbour it could have joined.
        other = np.arange(1, len(name) + 1) + np.where(left, 1, -1)
        new_low = np.minimum(low, np.concatenate([[-1], low, low[-1:]])[other])
        new_high = np.maximum(high, np.concatenate([high[:1], high, [len(hashes)]])[other])
        name[at] = mix(name[at] * np.uint64(3) + mix(name[at + 1] + np.uint64(turn)))
        size[at] += size[at + 1]
        keep = np.ones(len(name), bool)
        keep[at + 1] = False
        name, size, low, high, text = name[keep], size[keep], new_low[keep], new_high[keep], text[keep]
        yield name, size, low, high


def cores(words: Words, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word, core) of every window: the longest symbol that lies in it with all that decides it."""
    best = np.zeros((window, len(hashes) + window), np.uint64)  # by width of the deciding words, then their start
    for name, size, low, high in symbols(words, hashes, min(window, 15)):
        width = high - low
        fits = width < window
        rank = (size[fits].astype(np.uint64) << np.uint64(60)) | (name[fits] >> np.uint64(4))
        np.maximum.at(best, (width[fits], low[fits]), rank)
    np.maximum.accumulate(best, axis=0, out=best)
    core = best[window - 1, : len(hashes)].copy()
    for ahead in range(1, window):
        np.maximum(core, best[window - 1 - ahead, ahead : ahead + len(hashes)], out=core)
    at = np.flatnonzero(np.arange(len(hashes)) <= np.repeat(words.first[1:], np.diff(words.first)) - window)
    return at, core[at]


def _once(*columns: np.ndarray) -> list[np.ndarray]:
    """The distinct rows of neighbouring equal rows."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return [c[new] for c in columns]


def _shared_cores(docs: DataFrame, window: int) -> DataFrame:
    """Per document, those of its cores that another document has too."""
    count = bucket_count(docs.sparkSession)

    def ask(batches):
        for batch in batches:
            ids, found = [], []
            for piece in slices(batch):
                words = find_words(*text_bytes(piece.column("text")))
                at, core = cores(words, words.hashes(), window)
                doc, core = _once(_ids(piece)[words.text[at]], core)
                ids.append(doc)
                found.append(core)
            doc, core = np.concatenate([np.zeros(0, np.int64), *ids]), np.concatenate([np.zeros(0, np.uint64), *found])
            order = np.lexsort((doc, core))
            doc, core = _once(doc[order], core[order])
            new = np.append(True, core[1:] != core[:-1])[: len(core)]
            alone = new & np.append(new[1:], True)[: len(core)]
            # What several documents of this batch have needs no answer. One of them asks for all others' sake.
            told = ~alone
            bucket = np.where(told, doc.view(np.uint64), core) % np.uint64(count)
            yield pack(bucket[~told], count, docs=doc[~told], keys=core[~told], told=np.zeros((~told).sum(), np.int8))
            yield pack(bucket[told], count, docs=doc[told], keys=core[told], told=np.ones(told.sum(), np.int8))
            ring = told & new
            yield pack(core[ring] % np.uint64(count), count, docs=doc[ring], keys=core[ring], told=np.full(ring.sum(), 2, np.int8))

    def answer(batches):
        got = unpack(batches, docs=np.int64, keys=np.uint64, told=np.int8)
        docs, keys, told = got["docs"], got["keys"], got["told"]
        asks = told != 1
        order, first = groups(keys[asks])
        size = np.diff(np.append(np.flatnonzero(first), len(order)))
        shared = np.zeros(len(order), bool)
        shared[order] = np.repeat(size > 1, size)
        out = np.concatenate([np.flatnonzero(asks)[shared & (told[asks] == 0)], np.flatnonzero(told == 1)])
        yield pack(docs[out].view(np.uint64) % np.uint64(count), count, docs=docs[out], keys=keys[out])

    asked = docs.mapInArrow(ask, "bucket int, docs binary, keys binary, told binary")
    told = meet(asked).mapInArrow(answer, "bucket int, docs binary, keys binary")
    return by_document(told, "keys", np.uint64)


def _earlier_windows(docs: DataFrame, shared: DataFrame, window: int) -> DataFrame:
    """Per document, the stretches (first window, number of windows) that an earlier document has too."""
    count = bucket_count(docs.sparkSession)

    def ask(batches):
        for batch in batches:
            parts = []
            for piece in slices(batch):
                row, key = values_of(piece.column("keys"), np.uint64)
                if not len(key):
                    continue
                words = find_words(*text_bytes(piece.column("text")))
                hashes = words.hashes()
                at, core = cores(words, hashes, window)
                text = words.text
                known = np.sort(mix(key + row.astype(np.uint64)))
                mine = mix(core + text[at].astype(np.uint64))
                hit = known[np.minimum(np.searchsorted(known, mine), len(known) - 1)] == mine
                at, core = at[hit], core[hit]
                parts.append((_ids(piece)[text[at]], at - words.first[text[at]], core, words.windows(hashes, window)[1][hit]))
            if not parts:
                continue
            doc, place, core, key = (np.concatenate(x) for x in zip(*parts))
            order = np.lexsort((doc, key))
            new = np.append(True, key[order][1:] != key[order][:-1])[: len(key)]
            least = np.empty(len(key), np.int64)
            least[order] = np.repeat(doc[order][new], np.diff(np.append(np.flatnonzero(new), len(key))))
            told = least < doc  # an earlier document of this batch has it
            for side, value in ((~told, key), (told, np.zeros(len(key), np.uint64))):
                bucket = np.where(told, doc.view(np.uint64), core)[side] % np.uint64(count)
                yield pack(bucket, count, docs=doc[side], places=place[side].astype(np.int32), keys=value[side])

    def answer(batches):
        got = unpack(batches, docs=np.int64, places=np.int32, keys=np.uint64)
        docs, places, keys = got["docs"], got["places"], got["keys"]
        order = np.lexsort((docs, keys))
        new = np.append(True, keys[order][1:] != keys[order][:-1])[: len(keys)]
        least = np.repeat(docs[order][new], np.diff(np.append(np.flatnonzero(new), len(keys))))
        hit = order[(least < docs[order]) | (keys[order] == 0)]
        hit = hit[np.lexsort((places[hit], docs[hit]))]
        doc, place = docs[hit], places[hit]
        new = np.append(True, (doc[1:] != doc[:-1]) | (place[1:] != place[:-1] + 1))[: len(doc)]
        length = np.diff(np.append(np.flatnonzero(new), len(doc)))
        doc, stretch = doc[new], np.stack([place[new], length.astype(np.int32)], 1).view(np.int64)[:, 0]
        yield pack(doc.view(np.uint64) % np.uint64(count), count, docs=doc, stretches=stretch)

    # A left join, as at the end: the two then read one shuffle of the texts.
    asked = docs.join(shared, "id", "left").mapInArrow(ask, "bucket int, docs binary, places binary, keys binary")
    told = meet(asked).mapInArrow(answer, "bucket int, docs binary, stretches binary")
    return by_document(told, "stretches", np.int64)


def remove_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text", window: int = 13) -> DataFrame:
    """Documents without the passages of `window` or more words that a document with a smaller id has.

    Returns, per row of `docs`: the id, n_words, n_removed and `kept`, the words
    left, joined by one space. Which words go is judged on the texts as given.
    A null or empty text has no words. A row without an id keeps its words and
    is compared with nothing. Rows that repeat an id must repeat its text.
    Other columns of `docs` are not read.
    """
    docs = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    known = docs.where(F.col("id").isNotNull())
    repeats = _earlier_windows(docs, _shared_cores(known, window), window)

    def drop(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = find_words(*text_bytes(batch.column("text")))
        row, stretch = values_of(batch.column("stretches"), np.int64)
        place, length = stretch.view(np.int32).reshape(-1, 2).T.astype(np.int64)
        change = np.zeros(len(words.start) + 1, np.int64)
        np.add.at(change, words.first[row] + place, 1)
        np.add.at(change, words.first[row] + place + length + window - 1, -1)
        keep = np.cumsum(change[:-1]) == 0
        return pa.RecordBatch.from_pydict({
            id: batch.column("id"), "n_words": np.diff(words.first),
            "n_removed": per_text(words, ~keep), "kept": joined(words, keep)})

    return map_slices(docs.join(repeats, "id", "left"), drop, f"`{id}` long, n_words long, n_removed long, kept string")


def substring_dedup(spark, folder: str) -> DataFrame:
    """Documents without passages of 13 or more words that an earlier document has, as counts and a digest."""
    kept = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

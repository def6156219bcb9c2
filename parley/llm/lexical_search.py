"""Find the documents that best match each of many search items, by the words they share.

A document scores the more, the more of the item's terms it has, the rarer these
are and the shorter the document is. Its length only enters through a small
integer, the normaliser m. So documents with equal m form a stratum, in which a
term's share of the score depends on nothing but how often it occurs.

1. One pass over the texts keeps, per document, its length and those terms that
   the items have.
2. Sums over these rows give the weight of every term.
3. Each task indexes a segment of the documents: strata of equal m, with
   postings of (term, tf). The share of every (stratum, tf) is computed once.
   The highest tf of each term bounds what a stratum can score, so strata are
   visited from the highest bound down. An item skips those that cannot beat the
   documents it has found.
4. The best of all segments are ranked per item.

Items are searched in blocks, so tasks hold a bounded number of them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.llm.buckets import values_of
from parley.llm.words import find_words, map_slices, text_bytes
from parley.operators.joins import materialize_table, remove_made

# Characters that the items of a block have together, about (an item is never cut).
BLOCK_CHARS = 100_000
# Postings of a segment, at most (a single document is never cut).
SEGMENT_POSTINGS = 4_000_000
# Documents scored at once, unless a stratum's piece is smaller.
VISIT = 1024
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def terms_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hash) of every term: runs of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    data, offsets = text_bytes(texts)
    words = find_words(_LOWER[data], offsets, _BETWEEN)
    return words.text, words.hashes()


def _counted(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values and how often each occurs."""
    return np.unique(key, return_counts=True)


def _term_rows(docs: DataFrame, asked: np.ndarray) -> DataFrame:
    """Per document: id, length n, and its terms among `asked` (as places there) with their counts."""
    def keep(batch: pa.RecordBatch) -> pa.RecordBatch:
        text, hashes = terms_of(batch.column("text"))
        place = np.minimum(np.searchsorted(asked, hashes), len(asked) - 1)
        hit = asked[place] == hashes
        key, tf = _counted(text[hit] * len(asked) + place[hit])
        cuts = np.searchsorted(key, np.arange(batch.num_rows + 1) * len(asked)) * 4
        packed = {name: pa.BinaryArray.from_buffers(pa.binary(), batch.num_rows, [
            None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(values.astype(np.int32))])
            for name, values in (("terms", key % len(asked)), ("counts", tf))}
        return pa.RecordBatch.from_pydict({
            "id": batch.column("id"), "n": np.bincount(text, minlength=batch.num_rows), **packed})

    return map_slices(docs, keep, "id long, n long, terms binary, counts binary")


def _document_frequencies(rows: DataFrame, size: int) -> np.ndarray:
    """In how many documents each of the `size` asked terms occurs."""
    def count(batches):
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(values_of(batch.column("terms"), np.int32)[1], minlength=size)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"term": held, "df": total[held]})

    out = np.zeros(size, np.int64)
    for term, df in rows.select("terms").mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df")).collect():
        out[term] = df
    return out


class Segment:
    """An index of some documents: strata of equal m, each with postings by term and tf."""

    def __init__(self, ids, m, doc, term, tf):
        order = np.lexsort((ids, m))
        self.ids = ids[order]
        rank = np.empty(len(ids), np.int64)
        rank[order] = np.arange(len(ids))
        m = m[order]
        self.first = np.flatnonzero(np.append(True, m[1:] != m[:-1])[: len(m)])  # the first document of every stratum
        self.m, self.end = m[self.first], np.append(self.first[1:], len(m))
        doc = rank[doc]
        order = np.argsort(doc, kind="stable")
        self.doc, self.term, tf = doc[order], term[order], tf[order]
        stratum = np.searchsorted(self.first, self.doc, side="right") - 1
        # A term's share of the score is the same wherever it occurs equally often in a stratum.
        _, one, back = np.unique(stratum * (tf.max(initial=0) + 1) + tf, return_index=True, return_inverse=True)
        often, norm = tf[one].astype(np.int64), self.m[stratum[one]]
        self.impact = (1_000_000_000 * often // (1000 * often + 8 * norm))[back]
        self.stratum = stratum
        self.posting = np.searchsorted(self.doc, np.arange(len(ids) + 1))

    def bounds(self, weight: np.ndarray) -> np.ndarray:
        """The most that a document of each stratum can score for each item, from the weights (item, term)."""
        out = np.empty((len(weight), len(self.m)))
        for a in range(0, len(self.m), VISIT):
            b = min(a + VISIT, len(self.m))
            found = slice(*np.searchsorted(self.stratum, (a, b)))
            highest = np.zeros((b - a, weight.shape[1]))
            np.maximum.at(highest, (self.stratum[found] - a, self.term[found]), self.impact[found])
            out[:, a:b] = weight @ highest.T
        return out

    def best(self, weight: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(item, id, score) of the `top` documents of each item, and of those that tie with the last of them."""
        item, place, score = (np.zeros(0, np.int64) for _ in range(3))
        least = np.ones(len(weight))  # what a document must score to be among the best
        bounds = self.bounds(weight)
        visits = np.argsort(-bounds.max(0), kind="stable")
        pieces = [(s, a, min(a + VISIT, self.end[s])) for s in visits for a in range(self.first[s], self.end[s], VISIT)]
        while pieces:
            size, now = 0, []
            while pieces and (not now or size + pieces[0][2] - pieces[0][1] <= VISIT):
                now.append(pieces.pop(0))
                size += now[-1][2] - now[-1][1]
            open_ = np.flatnonzero((bounds[:, [s for s, _, _ in now]] >= least[:, None]).any(1))
            if not len(open_):
                continue
            docs = np.sort(np.concatenate([np.arange(a, b) for _, a, b in now]))
            found = np.concatenate([np.arange(self.posting[a], self.posting[b]) for _, a, b in now])
            scores = self._score(weight[open_], np.searchsorted(docs, self.doc[found]), found, len(docs))
            last = np.partition(scores, -top, axis=1)[:, -top] if len(docs) > top else np.zeros(len(open_))
            row, column = np.nonzero(scores >= np.maximum(last, least[open_])[:, None])
            item = np.concatenate([item, open_[row]])
            place = np.concatenate([place, docs[column]])
            score = np.concatenate([score, scores[row, column].astype(np.int64)])
            order = np.lexsort((self.ids[place], -score, item))
            start = np.searchsorted(item[order], np.arange(len(weight)))
            order = order[np.arange(len(order)) - start[item[order]] < top]
            item, place, score = item[order], place[order], score[order]
            full = np.flatnonzero(np.bincount(item, minlength=len(weight)) == top)
            least[full] = score[np.searchsorted(item, full, side="right") - 1]
        return item, self.ids[place], score

    def _score(self, weight: np.ndarray, column: np.ndarray, found: np.ndarray, size: int) -> np.ndarray:
        """The score of each of `size` documents for each item; sums of whole numbers far below 2 ** 53 are exact."""
        term, back = np.unique(self.term[found], return_inverse=True)
        held = np.zeros((len(term), size))
        held[back, column] = self.impact[found]
        return weight[:, term] @ held


def _segments(batches, mean: tuple[int, int]):
    """The documents of a task in segments of bounded size; `mean` is (documents, terms) of them all."""
    def index(rows):
        rows = pa.Table.from_batches(rows).combine_chunks()
        doc, term = values_of(rows.column("terms").combine_chunks(), np.int32)
        tf = values_of(rows.column("counts").combine_chunks(), np.int32)[1]
        m = 25 + 75 * rows.column("n").to_numpy() * mean[0] // mean[1]
        return Segment(rows.column("id").to_numpy(), m, doc, term, tf)

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.column("terms").nbytes // 4
        if size >= SEGMENT_POSTINGS:
            yield index(held)
            held, size = [], 0
    if held:
        yield index(held)


def _search_block(docs: DataFrame, items: list, top: int, made: list[str]) -> DataFrame:
    """(item, doc_id, score) of the best documents of every segment, for one block of items (id, text)."""
    row, hashes = terms_of(pa.array([text for _, text in items], pa.string()))
    asked, term = np.unique(hashes, return_inverse=True)
    names = [name for name, _ in items]
    if not len(asked):
        return docs.sparkSession.createDataFrame([], "item long, doc_id long, score long")
    rows = materialize_table(_term_rows(docs, asked).where("n > 0"), "asked-terms", made)
    n, length = rows.agg(F.count("*"), F.sum("n")).first()
    df = _document_frequencies(rows, len(asked))
    value = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * x + 1))) for x in df.tolist()])
    key, times = _counted(row * len(asked) + term)

    def search(batches):
        for segment in _segments(batches, (n, length)):
            # Items in groups, so that their dense weights stay small.
            step = max(1, 4_000_000 // len(asked))
            for a in range(0, len(names), step):
                mine = (key >= a * len(asked)) & (key < (a + step) * len(asked))
                weight = np.zeros(min(step, len(names) - a) * len(asked))
                weight[key[mine] - a * len(asked)] = times[mine] * value[key[mine] % len(asked)]
                item, ids, score = segment.best(weight.reshape(-1, len(asked)), top)
                yield pa.RecordBatch.from_pydict({"item": item + a, "doc_id": ids, "score": score})

    return rows.mapInArrow(search, "item long, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text", top: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score) of the `top` best documents of every item; fewer if fewer score above 0.

    Equal scores are ranked by the smaller id. A null text has no terms, and neither finds
    nor is found. Rows without an id are left out, on both sides. Of rows that repeat an id,
    each is a document, or an item, of its own. Other columns are not read.
    """
    made: list[str] = []
    docs = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text")).where("id is not null")
    items = items.select(F.col(item_id).alias("name"), F.coalesce(F.col(item_text).cast("string"), F.lit("")).alias("text"))
    items = items.where("name is not null")
    kind = items.schema["name"].dataType.simpleString()
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    best = None
    for block in range(blocks):
        mine = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == block).orderBy("name", "text").collect()
        names = docs.sparkSession.createDataFrame([(i, r.name) for i, r in enumerate(mine)], f"item long, name {kind}")
        found = _search_block(docs, [tuple(r) for r in mine], top, made)
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        ranked = ranked.join(F.broadcast(names), "item").select(F.col("name").alias(item_id), "rank", F.col("doc_id").alias(id), "score")
        best = ranked if best is None else best.union(ranked)
    out = materialize_table(best, "best-documents")
    remove_made(docs.sparkSession, made)
    return out


def lexical_search(spark, folder: str) -> DataFrame:
    """The ten documents that best match each benchmark item."""
    return best_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))

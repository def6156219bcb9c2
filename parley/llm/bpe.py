"""Byte-pair encoding of many words at once.

The distinct words of a batch lie in one flat array of symbols. In every round
each word joins its leftmost pair of lowest rank; ranks are found by binary
search over the sorted keys of all mergeable pairs. Words without a mergeable
pair are done and leave the array. The results equal those of the tokenizers
library, whose normalizer and pre-tokenizer split unusual words.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parley.llm.buckets import groups
from parley.llm.words import find_words, slices, text_bytes

_NONE = np.iinfo(np.int64).max


def ranges(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """start[0], ..., end[0] - 1, start[1], ..."""
    size = end - start
    return np.repeat(start - np.concatenate([[0], np.cumsum(size)[:-1]]).astype(np.int64), size) + np.arange(size.sum())


class WordEncoder:
    """A tokenizer of the kind with word ends, from the text of its JSON file."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model, self.library = parts["model"], Tokenizer.from_str(definition)
        vocabulary, ending = model["vocab"], model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        pairs = np.array([(vocabulary[a], vocabulary[b]) for a, b in merges], np.int64).reshape(-1, 2)
        # A join drops the word end of its left part, if it has one.
        joined = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        key = pairs[:, 0] << 32 | pairs[:, 1]
        order = np.argsort(key, kind="stable")
        self.keys, self.ranks, self.joined = key[order], order, joined
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(b for b in range(256) if b not in printable)}
        self.codes = {c: (vocabulary[c], vocabulary[c + ending]) for c in letters.values() if c in vocabulary}
        self.inner = np.array([self.codes[letters[b]][0] for b in range(256)], np.int64)
        self.final = np.array([self.codes[letters[b]][1] for b in range(256)], np.int64)
        tokens = {**{i: t for t, i in vocabulary.items()}, **{i: t for t, i in self.special.items()}}
        self.tokens = np.array([tokens.get(i, "") for i in range(max(tokens) + 1)], object)

    def _split_unusual(self, word: str) -> list[list[int]]:
        """The first symbols of each piece of a word that has special tokens, apostrophes or other than ASCII characters."""
        out = []
        for part in self.split.split(word) if self.split else [word]:
            if part in self.special:
                out.append([self.special[part]])
            elif part:
                for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(part)):
                    out.append([self.codes[c][0] for c in piece[:-1]] + [self.codes[piece[-1]][1]])
        return out

    def encode_words(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(offsets, ids): the word data[start[k]:end[k]] has the ids ids[offsets[k]:offsets[k + 1]]."""
        size = end - start
        at = ranges(start, end)
        byte, word = data[at], np.repeat(np.arange(len(start)), size)
        odd = np.zeros(len(start), bool)
        odd[word[(byte >= 128) | (byte == 0x27) | (byte == 0x7C) | (byte < 32)]] = True
        plain = ~odd[word]
        byte, word = byte[plain], word[plain]
        upper = (byte >= 65) & (byte <= 90)
        byte = np.where(upper, byte + 32, byte)
        kind = np.where((byte >= 97) & (byte <= 122), 0, np.where((byte >= 48) & (byte <= 57), 1, 2))
        new = np.ones(len(byte), bool)  # pieces: letters, single digits, other characters
        new[1:] = (word[1:] != word[:-1]) | (kind[1:] != kind[:-1]) | (kind[1:] == 1)
        last = np.append(new[1:], True)[: len(byte)]
        symbols, piece_word = np.where(last, self.final[byte], self.inner[byte]), word
        if odd.any():
            unusual = [(k, p) for k in np.flatnonzero(odd).tolist()
                       for p in self._split_unusual(data[start[k] : end[k]].tobytes().decode("utf-8", "replace"))]
            size = np.array([len(p) for _, p in unusual], np.int64)
            more = np.array([x for _, p in unusual for x in p], np.int64)
            first = np.zeros(len(more), bool)
            first[np.cumsum(size) - size] = True
            symbols, new = np.concatenate([symbols, more]), np.concatenate([new, first])
            piece_word = np.concatenate([piece_word, np.repeat(np.array([k for k, _ in unusual], np.int64), size)])
        piece = np.cumsum(new) - 1
        ids, piece = self._merge(symbols, piece)
        word = piece_word[np.flatnonzero(new)][piece] if len(piece) else piece
        order = np.argsort(word, kind="stable")  # pieces of a word are in order already
        return np.searchsorted(word[order], np.arange(len(start) + 1)), ids[order]

    def _merge(self, symbols: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, piece of each), in order, after all joins; `piece` numbers the piece of each symbol."""
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            rank = np.full(len(symbols), _NONE)
            key = symbols[:-1] << 32 | symbols[1:]
            place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found = (self.keys[place] == key) & (piece[:-1] == piece[1:])
            rank[:-1][found] = self.ranks[place[found]]
            first = np.flatnonzero(np.append(True, piece[1:] != piece[:-1]))
            size = np.diff(np.append(first, len(piece)))
            least = np.repeat(np.minimum.reduceat(rank, first), size)
            over = least == _NONE
            done.append((symbols[over], piece[over]))
            hit = np.flatnonzero(~over & (rank == least))
            hit = hit[np.append(True, piece[hit][1:] != piece[hit][:-1])[: len(hit)]]  # the leftmost of each piece
            symbols = symbols.copy()
            symbols[hit] = self.joined[rank[hit]]
            keep = ~over
            keep[hit + 1] = False
            symbols, piece = symbols[keep], piece[keep]
        ids, piece = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*done)) if done else (symbols, piece)
        order = np.argsort(piece, kind="stable")
        return ids[order], piece[order]

    def encode(self, batch: pa.RecordBatch, column: str = "text") -> list[np.ndarray]:
        """The ids of every text of the batch."""
        letters, ends, total, pieces = [], [np.zeros(1, np.int64)], 0, []
        names = places = np.zeros(0, np.uint64)  # words met so far, sorted, and which word each is
        for part in slices(batch, column):
            words = find_words(*text_bytes(part.column(column)))
            own = words.hashes()
            order, first = groups(own)
            distinct, at = own[order][first], order[first]
            place = np.searchsorted(names, distinct)
            new = np.append(names, np.uint64(0))[place] != distinct
            new |= place == len(names)
            start, end = words.start[at[new]], words.end[at[new]]
            letters.append(words.data[ranges(start, end)])  # only words not met before are kept
            ends.append(np.cumsum(end - start) + ends[-1][-1:].sum())
            places = np.insert(places, place[new], np.arange(total, total + new.sum()).astype(np.uint64))
            names = np.insert(names, place[new], distinct[new])
            total += int(new.sum())
            word = np.empty(len(own), np.int64)
            word[order] = places[np.searchsorted(names, distinct)].astype(np.int64)[np.cumsum(first) - 1]
            pieces.append((words.first, word))
        ends = np.concatenate(ends)
        offsets, ids = self.encode_words(np.concatenate([np.zeros(0, np.uint8), *letters]), ends[:-1], ends[1:])
        ids, out = ids.astype(np.uint32), []
        for first, word in pieces:
            found = ids[ranges(offsets[word], offsets[word + 1])]
            size = np.concatenate([[0], np.cumsum(offsets[word + 1] - offsets[word])])[first]
            out += [found[a:b] for a, b in zip(size, size[1:])]
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The tokens with spaces between them; tokens of this kind show word ends themselves."""
        return " ".join(self.tokens[ids])


@lru_cache(2)
def encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def read_definition(path: str | None, name: str = "word_bpe_49k.json") -> str:
    """The text of a tokenizer file; by default `name` in the folder of the environment variable TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _each_text(docs: DataFrame, id: str, text: str, tokenizer: str | None, work, schema: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer))

    def run(batches):
        coder = encoder(shared.value)
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_pydict({"id": part.column("id"), **work(coder, coder.encode(part))})

    docs = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, {schema}").withColumnRenamed("id", id)


def encode_texts(docs: DataFrame, id: str = "doc_id", text: str = "text", tokenizer: str | None = None) -> DataFrame:
    """(id, ids) per row; a null or empty text has no ids."""
    def work(coder, found):
        return {"ids": pa.array([x.astype(np.int32) for x in found], pa.list_(pa.int32()))}

    return _each_text(docs, id, text, tokenizer, work, "ids array<int>")


def encode_and_decode(docs: DataFrame, id: str = "doc_id", text: str = "text", tokenizer: str | None = None) -> DataFrame:
    """(id, ids, text) per row, where text is decoded from the ids."""
    def work(coder, found):
        return {"ids": pa.array([x.astype(np.int32) for x in found], pa.list_(pa.int32())), "text": [coder.decode(x) for x in found]}

    return _each_text(docs, id, text, tokenizer, work, "ids array<int>, text string")


def decode_ids(encoded: DataFrame, id: str = "doc_id", tokenizer: str | None = None) -> DataFrame:
    """(id, text) per row of `encoded(id, ids)`; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_definition(tokenizer))

    def run(batches):
        coder = encoder(shared.value)
        for batch in batches:
            texts = [coder.decode(x.values.to_numpy()) if x.is_valid else "" for x in batch.column("ids")]
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "text": pa.array(texts, pa.string())})

    kind = encoded.schema[id].dataType.simpleString()
    return encoded.select(F.col(id).alias("id"), "ids").mapInArrow(run, f"id {kind}, text string").withColumnRenamed("id", id)


def bpe_round_trip(spark, folder: str) -> DataFrame:
    """Encode every document and decode it again; digests of both results."""
    def work(coder, found):
        return {"n_tokens": [len(x) for x in found], "ids_sha256": [hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in found],
                "decoded_sha256": [hashlib.sha256(coder.decode(x).encode()).hexdigest() for x in found]}

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return _each_text(docs, "doc_id", "text", None, work, "n_tokens long, ids_sha256 string, decoded_sha256 string")

"""Tokenize documents and keep their ids in compact binary files, in order of document.

A file is a row of blocks. Each has a head of little-endian integers (magic,
bytes that follow, CRC-32 of these) and a body: the numbers of documents, ids
and codes, the documents' ids and sizes, and the ids coded by `mixing_coder`.
Every block is decoded by itself, and a damaged one is noticed.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parley.llm.bpe import ranges, read_definition
from parley.llm.files import new_name, open_folder
from parley.llm.mixing_coder import compress, expand
from parley.llm.words import BYTE_CODES, find_words, range_hashes, slices, text_bytes
from parley.operators.joins import materialize_table
from parley.session import work_dir

MAGIC = 0x334B4F54
WORDS_AT_ONCE = 10_000
WORDS_IN_TEXT = 100  # the library takes longer for a word of a long text
BLOCK_IDS = 1 << 20  # a block ends with the document that reaches this many ids
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
# White space beyond ASCII, in UTF-8.
_WIDE_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")


def _library(definition: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class KnownWords:
    """The ids of the words met so far. Beyond `limit` words it starts afresh, so its size is bounded."""

    def __init__(self, tokenizer: Tokenizer, limit: int = 1 << 20):
        self.tokenizer, self.limit = tokenizer, limit
        plain, every = tokenizer.get_vocab(with_added_tokens=False), tokenizer.get_vocab(with_added_tokens=True)
        self.width = np.zeros(max(every.values()) + 1, np.int64)  # bytes of text that a token stands for
        for token, id in every.items():
            self.width[id] = len(token) if token in plain else len(token.encode())
        self.clear()

    def clear(self) -> None:
        self.names, self.places = np.zeros(1 << 12, np.uint64), np.zeros(1 << 12, np.int32)  # hashes by their last bits (0: free), and which word each is
        self.offsets, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _slots(self, names: np.ndarray) -> np.ndarray:
        """Where each name lies, or the free slot where it may be put."""
        last = len(self.names) - 1
        at = (names & np.uint64(last)).astype(np.int64)
        there = self.names[at]
        left = np.flatnonzero((there != names) & (there != 0))
        while len(left):
            at[left] = at[left] + 1 & last
            there = self.names[at[left]]
            left = left[(there != names[left]) & (there != 0)]
        return at

    def _put(self, names: np.ndarray, places: np.ndarray) -> None:
        """Add distinct new names. At least half of all slots stay free."""
        if 2 * (len(self.offsets) + len(names)) > len(self.names):
            used = np.flatnonzero(self.names)
            names, places = np.concatenate([self.names[used], names]), np.concatenate([self.places[used], places])
            size = 1 << (4 * len(names)).bit_length()
            self.names, self.places = np.zeros(size, np.uint64), np.zeros(size, np.int32)
        while len(names):
            at = self._slots(names)
            self.names[at], self.places[at] = names, places
            lost = self.names[at] != names  # another name took the same slot
            names, places = names[lost], places[lost]

    def _encode_alone(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number of ids, all ids) of the words data[start[k]:end[k]]."""
        words = [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(start.tolist(), end.tolist())]
        found = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([len(x) for x in found], np.int64), np.array(list(chain.from_iterable(found)), np.uint32)

    def _encode(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for the words data[start[k]:end[k]], which are encoded many to a text.

        The tokens' widths show where each word ends. If a token reaches from
        one word into the next, the words are encoded one by one instead.
        """
        letters, ends = data[ranges(start, end)].tobytes(), np.cumsum(end - start)
        cuts = [0, *ends[WORDS_IN_TEXT - 1 : -1 : WORDS_IN_TEXT].tolist(), len(letters)]
        texts = [letters[a:b].decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])]
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.array(list(chain.from_iterable(x.ids for x in found)), np.uint32)
        reached = np.cumsum(self.width[ids])
        last = np.searchsorted(reached, ends)
        if len(ids) and reached[-1] == ends[-1] and (reached[last] == ends).all():
            return np.diff(last + 1, prepend=0), ids
        return self._encode_alone(data, start, end)

    def find(self, names: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Which word each of `names` is; the word names[k] is data[start[k]:end[k]]."""
        if len(self.offsets) > self.limit:
            self.clear()
        names = np.maximum(names, np.uint64(1))
        at = self._slots(names)
        new = np.flatnonzero(self.names[at] == 0)
        if not len(new):
            return self.places[at]
        fresh = new[np.unique(names[new], return_index=True)[1]]
        # Words after white space can stand in one text. Others would run into their neighbours.
        edge = np.append(data, np.uint8(0))
        apart = ((start == end) | ~SPACE[edge[start]] | SPACE[edge[end - 1]])[fresh]
        fresh = np.concatenate([fresh[apart], fresh[~apart]])
        sizes, ids = [], [self.ids]
        for few, encode in ((fresh[: apart.sum()], self._encode_alone), (fresh[apart.sum() :], self._encode)):
            for k in range(0, len(few), WORDS_AT_ONCE):  # the library's results are large; only the ids are kept
                part = few[k : k + WORDS_AT_ONCE]
                size, found = encode(data, start[part], end[part])
                sizes.append(size)
                ids.append(found)
        known = len(self.offsets) - 1
        self.offsets = np.concatenate([self.offsets, self.offsets[-1] + np.cumsum(np.concatenate([np.zeros(0, np.int64), *sizes]))])
        self.ids = np.concatenate(ids)
        self._put(names[fresh], np.arange(known, known + len(fresh), dtype=np.int32))
        return self.places[self._slots(names)]


@lru_cache(2)
def _known_words(definition: str) -> KnownWords:
    """Shared by the tasks that one Python process runs, one after the other."""
    return KnownWords(_library(definition))


def tokenize(known: KnownWords, texts: pa.Array) -> list[np.ndarray]:
    """The ids of every text, as the library gives them for a byte-level vocabulary.

    Such a tokenizer never joins what stands before white space with what
    follows, so every distinct word is encoded once, with the space before it.
    """
    words = find_words(*text_bytes(texts))
    last = words.first[1:]
    # A chunk is a word with the space before it, and each text ends with a chunk of the space that is left.
    start = np.insert(np.concatenate([[0], words.end[:-1]])[: len(words.end)], last, np.where(last > words.first[:-1], words.end[last - 1] if len(words.end) else 0, words.offsets[:-1]))
    end = np.insert(words.end, last, words.offsets[1:])
    chunks = words.first + np.arange(len(words.first))
    start[chunks[:-1]] = words.offsets[:-1]
    names = range_hashes(BYTE_CODES[words.data], start, end)
    chunk, raw = known.find(names, words.data, start, end), words.data.tobytes()
    offsets, ids = known.offsets, known.ids
    flat = ids[ranges(offsets[chunk], offsets[chunk + 1])]
    size = np.concatenate([[0], np.cumsum(offsets[chunk + 1] - offsets[chunk])])[chunks]
    out = [flat[a:b] for a, b in zip(size, size[1:])]
    # Wide spaces may stand next to others; these texts are encoded whole.
    for text in {int(np.searchsorted(words.offsets, m.start(), side="right")) - 1 for m in _WIDE_SPACE.finditer(raw)}:
        out[text] = np.array(known.tokenizer.encode(texts[text].as_py(), add_special_tokens=False).ids, np.uint32)
    return out


def pack_block(docs: list[int], texts: list[np.ndarray]) -> bytes:
    ids = np.concatenate(texts)
    vocabulary = int(ids.max(initial=0)) + 1
    lengths, words = compress(ids, vocabulary)
    body = struct.pack("<5q", len(docs), len(ids), vocabulary, len(lengths), len(words)) + b"".join(
        x.tobytes() for x in (np.array(docs, "<i8"), np.array([len(t) for t in texts], "<i8"), lengths.astype("<u4"), words.astype("<u4")))
    return struct.pack("<IQI", MAGIC, len(body), zlib.crc32(body)) + body


def read_blocks(source) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(documents, number of ids of each, all ids) of every block of a file."""
    while head := source.read(16):
        magic, size, check = struct.unpack("<IQI", head)
        body = source.read(size)
        if magic != MAGIC or len(body) != size or zlib.crc32(body) != check:
            raise ValueError("a block is damaged")
        docs, ids, vocabulary, lanes, words = struct.unpack_from("<5q", body)
        parts, at = [], 40
        for kind, count in (("<i8", docs), ("<i8", docs), ("<u4", lanes), ("<u4", words)):
            parts.append(np.frombuffer(body, kind, count, at))
            at += parts[-1].nbytes
        yield parts[0], parts[1], expand(parts[2], parts[3], ids, vocabulary)


def write_tokens(docs: DataFrame, folder: str, id: str = "doc_id", text: str = "text", end: int = 2, tokenizer: str | None = None) -> DataFrame:
    """Write every document's ids, then `end`, to files in `folder`; returns the table of files (path, first, ids).

    Documents lie in ascending order of their ids, within a file and from file
    to file by `first`. A null text counts as empty. Rows without an id are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer, "byte_bpe_50k.json"))
    docs = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text")).where("id is not null")

    def write(batches):
        known = _known_words(shared.value)
        system, path = open_folder(folder)
        system.create_dir(path, recursive=True)
        name, out, first, total = f"{path}/{new_name('.tokens')}", None, None, 0
        names, texts, size = [], [], 0
        for part in (p for b in batches for p in slices(b, limit=4 << 20)):
            for doc, ids in zip(part.column("id").to_pylist(), tokenize(known, part.column("text"))):
                out, first = out or system.open_output_stream(name), doc if first is None else first
                names.append(doc)
                texts.append(np.append(ids, np.uint32(end)))
                size += len(texts[-1])
                if size >= BLOCK_IDS:
                    out.write(pack_block(names, texts))
                    names, texts, size, total = [], [], 0, total + size
        if out:
            if names:
                out.write(pack_block(names, texts))
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [name], "first": [first], "ids": [total + size]})

    ordered = docs.repartitionByRange("id").sortWithinPartitions("id")
    return materialize_table(ordered.mapInArrow(write, "path string, first long, ids long"), "token-files")


def read_tokens(files: DataFrame, folder: str) -> DataFrame:
    """(id, start, n_tokens, ids_crc32) per document of the listed files; start counts the ids of all documents before it."""
    def read(batches):
        system, _ = open_folder(folder)
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                with system.open_input_stream(path) as source:
                    for docs, sizes, ids in read_blocks(source):
                        edges = np.concatenate([[0], np.cumsum(sizes)])
                        raw = memoryview(ids.astype("<u4").tobytes())
                        checks = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
                        yield pa.RecordBatch.from_pydict({"id": docs, "start": start + edges[:-1], "n_tokens": sizes, "ids_crc32": pa.array(checks, pa.int64())})
                        start += int(edges[-1])

    # One row per file, so a single task can add them up.
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))
    return placed.repartition(max(1, files.count()), "path").mapInArrow(read, "id long, start long, n_tokens long, ids_crc32 long")


def token_files(spark, folder: str) -> DataFrame:
    """Write all documents as token files under the shared work folder, and describe each as read back."""
    target = work_dir(spark, "tokens")
    files = write_tokens(spark.read.parquet(f"{folder}/documents.parquet"), target)
    return read_tokens(files, target).withColumnRenamed("id", "doc_id")

"""Keys of many documents, packed for a shuffle.

One Spark row carries many keys as binary columns, so that billions of keys
cost a few bytes each instead of a row each. All rows of one key reach the same
task, since the bucket is derived from the key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from parley.llm.words import text_bytes


def bucket_count(spark: SparkSession) -> int:
    """Several buckets for each shuffle partition, so that partitions come out even."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def pack(bucket: np.ndarray, count: int, **columns: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket in use, with that bucket's values of every column, in order."""
    order = np.argsort(bucket.astype(np.uint32), kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(count + 1))
    used = np.flatnonzero(np.diff(cuts))
    out = {"bucket": pa.array(used, pa.int32())}
    for name, values in columns.items():
        data = np.ascontiguousarray(values[order])
        edges = np.append(cuts[used], len(data)) * data.itemsize
        out[name] = pa.BinaryArray.from_buffers(
            pa.binary(), len(used), [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(data)])
    return pa.RecordBatch.from_pydict(out)


def unpack(batches: Iterator[pa.RecordBatch], **kinds: type) -> dict[str, np.ndarray]:
    """All values of each packed column, one after the other."""
    parts: dict[str, list[np.ndarray]] = {name: [] for name in kinds}
    for batch in batches:
        for name, kind in kinds.items():
            parts[name] += [np.frombuffer(x.as_buffer(), kind) for x in batch.column(name) if x.is_valid]
    return {name: np.concatenate([np.zeros(0, kinds[name]), *found]) for name, found in parts.items()}


def meet(packed: DataFrame) -> DataFrame:
    """Bring the rows of each bucket together."""
    return packed.repartition("bucket")


def groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, first): `order` sorts the keys, stably; `first` flags each key's first place in that order."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    first = np.ones(len(keys), bool)
    first[1:] = ordered[1:] != ordered[:-1]
    return order, first


def by_document(packed: DataFrame, column: str, kind: type) -> DataFrame:
    """One row (id, values) per document, from packed columns `docs` and `column` bucketed by document."""
    def collect(batches):
        got = unpack(batches, **{"docs": np.int64, column: kind})
        order = np.argsort(got["docs"], kind="stable")
        docs, values = got["docs"][order], np.ascontiguousarray(got[column][order])
        cuts = np.append(np.flatnonzero(np.append(True, docs[1:] != docs[:-1])[: len(docs)]), len(docs))
        for a in range(0, len(cuts) - 1, 10_000):
            part = cuts[a : a + 10_001]
            yield pa.RecordBatch.from_pydict({
                "id": pa.array(docs[part[:-1]]),
                column: pa.BinaryArray.from_buffers(pa.binary(), len(part) - 1, [
                    None, pa.py_buffer(((part - part[0]) * values.itemsize).astype(np.int32)),
                    pa.py_buffer(values[part[0] : part[-1]])])})

    return meet(packed).mapInArrow(collect, f"id long, {column} binary")


def values_of(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """(row, value) of all values packed in a binary column; a null has none."""
    data, offsets = text_bytes(column)
    size = np.dtype(kind).itemsize
    return np.repeat(np.arange(len(column)), np.diff(offsets) // size), np.frombuffer(data.tobytes(), kind)

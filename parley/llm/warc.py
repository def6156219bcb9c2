"""Web archives whose records are compressed one by one with a dictionary of their own.

A file starts with a skippable frame that holds a Zstandard dictionary, itself
compressed. One frame per record follows, so that a reader can start at any
record. The dictionary is built from records of the file. It makes up for what
small records lose when they are compressed alone.

A page whose payload another page has too is written as a revisit record, which
names that other page's record and leaves the payload out.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.files import new_name, open_folder
from parley.operators.joins import materialize_table
from parley.session import work_dir

DICTIONARY_MAGIC = 0x184D2A5D  # of the skippable frame with the dictionary
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 4 << 20  # of a file's first records; the dictionary is built from these
FILE_BYTES = 256 << 20  # payload of a file, about
DATE = "1970-01-01T00:00:00Z"  # pages carry no time of capture


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response record, or with `refers_to` a revisit of that page's record."""
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page}>",
            f"WARC-Date: {DATE}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
            "Content-Type: application/http; msgtype=response"]
    if url:
        head.append("WARC-Target-URI: " + "".join(c for c in url if c >= " "))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    block = answer + (payload if refers_to is None else b"")
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode("utf-8", "replace") + block + b"\r\n\r\n"


def write_file(out, records: Iterator[bytes]) -> int:
    """Write one archive; returns the number of its records."""
    first, size = [], 0
    for record in records:
        first.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, [r[: 128 << 10] for r in first], k=200, d=8).as_bytes()
    except zstandard.ZstdError:  # too few records; their own bytes are a dictionary too
        trained = b"".join(first)[:DICTIONARY_BYTES] or b"WARC/1.1"
    frame = zstandard.ZstdCompressor(19).compress(trained)
    out.write(struct.pack("<II", DICTIONARY_MAGIC, len(frame)) + frame)
    packer, count = zstandard.ZstdCompressor(3, dict_data=zstandard.ZstdCompressionDict(trained)), 0
    for part in (first, records):
        for record in part:
            out.write(packer.compress(record))
            count += 1
    return count


def read_file(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields by lower-case name, block) of every record of an archive."""
    magic, size = struct.unpack("<II", source.read(8))
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive does not start with a dictionary")
    trained = zstandard.ZstdDecompressor().decompress(source.read(size))
    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(trained))
    stream = io.BufferedReader(unpacker.stream_reader(source, read_across_frames=True), 1 << 20)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        if len(block) != int(fields["content-length"]) or stream.read(4) != b"\r\n\r\n":
            raise ValueError("the archive ends within a record")
        yield fields, block


def write_archives(pages: DataFrame, folder: str, id: str = "page_id", url: str = "url", html: str = "html", least: int = 0) -> DataFrame:
    """Write a record per page to archives in `folder`; returns the table of files (path, records).

    Of pages with equal payloads of `least` bytes or more, that with the largest
    id is the response and the others revisit it. A null payload is an empty
    one. Pages need an id; those that repeat one are written again as they are.
    """
    pages = pages.select(F.col(id).cast("long").alias("id"), F.col(url).cast("string").alias("url"),
                         F.encode(F.coalesce(F.col(html).cast("string"), F.lit("")), "UTF-8").alias("payload"))
    # Only digests are compared. Those of single pages drop out before anything is joined.
    marks = pages.where(F.length("payload") >= least).select("id", F.sha1("payload").alias("digest"))
    last = marks.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = marks.join(last, "digest").where("id <> refers_to").select("id", "refers_to").distinct()

    def write(batches):
        system, path = open_folder(folder)
        system.create_dir(path, recursive=True)
        rows = (row for batch in batches for row in zip(*(batch.column(c) for c in ("id", "url", "payload", "refers_to"))))
        row = next(rows, None)
        while row is not None:
            def records():
                nonlocal row
                size = 0
                while row is not None and size < FILE_BYTES:
                    page, link, payload, first = (x.as_py() for x in row)
                    size += len(payload)
                    yield record_bytes(page, link, payload, first)
                    row = next(rows, None)

            name = f"{path}/{new_name('.warc.zst')}"
            with system.open_output_stream(name) as out:
                count = write_file(out, records())
            yield pa.RecordBatch.from_pydict({"path": [name], "records": [count]})

    written = pages.join(revisits, "id", "left").mapInArrow(write, "path string, records long")
    return materialize_table(written, "archives")


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """The records of the archives listed in `files`: page, type, payload size and digest, and the page referred to."""
    def read(batches):
        system, _ = open_folder(folder)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows = []
                with system.open_input_stream(path) as source:
                    for fields, block in read_file(source):
                        answer, _, payload = block.partition(b"\r\n\r\n")
                        size = int(answer.rpartition(b"Content-Length:")[2])
                        digest = fields["warc-payload-digest"].removeprefix("sha1:")
                        if fields["warc-type"] == "response" and (len(payload) != size or payload_digest(payload) != digest):
                            raise ValueError(f"{path}: the payload of {fields['warc-record-id']} is damaged")
                        page, first = (fields.get(x, "").removesuffix(">").rpartition(":")[2] for x in ("warc-record-id", "warc-refers-to"))
                        rows.append({"page": int(page), "payload_bytes": size, "payload_digest": digest,
                                     "record_type": fields["warc-type"], "refers_to": int(first) if first else None})
                        if len(rows) == 10_000:
                            yield pa.RecordBatch.from_pylist(rows, RECORDS)
                            rows = []
                yield pa.RecordBatch.from_pylist(rows, RECORDS)

    # A file is a task's work; the table of files itself is small.
    count = max(1, files.count())
    return files.select("path").repartition(count, "path").mapInArrow(
        read, "page long, payload_bytes long, payload_digest string, record_type string, refers_to long")


RECORDS = pa.schema([("page", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("record_type", pa.string()), ("refers_to", pa.int64())])


def warc_records(spark, folder: str) -> DataFrame:
    """Archive every page under the shared work folder, and list the records read back."""
    target = work_dir(spark, "warc")
    files = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), target)
    return read_archives(files, target).withColumnRenamed("page", "page_id")

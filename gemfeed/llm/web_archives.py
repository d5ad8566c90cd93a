"""WARC archives of web pages, compressed record by record with a shared dictionary.

Each task writes archives of its pages.  A Zstandard dictionary, built from the
archive's first records, stands in a leading skippable frame, and every
record is a frame of its own that can be read alone.

Of pages with the same payload of at least ``REVISIT_BYTES``, the one with the
smallest id is stored in full and the others as revisits that refer to it.

The reader checks every payload against its digest.

A null html is an empty payload.  Null ids and urls are left out of the record
and read back as null.  Rows that repeat the smallest id of a payload are all
stored in full.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemfeed.llm import shared_files
from gemfeed.session import new_work_dir

REVISIT_BYTES = 100
DICTIONARY_BYTES = 64_000
SAMPLE_BYTES = 3_000_000
ARCHIVE_BYTES = 256_000_000
SKIPPABLE = 0x184D2A5D
LEVEL = 3
DATE = "1970-01-01T00:00:00Z"
RECORD = ("page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, "
          "html string")


def record(page_id: int | None, url: str | None, html: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record.  A revisit keeps the HTTP head, with the payload's length, but not the payload."""
    revisit = refers_to is not None
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    fields = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Date: {DATE}",
              f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Payload-Digest: sha256:{digest}"]
    if url is not None:
        fields.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7F%]", lambda m: f"%{ord(m[0]):02X}", url))
    if revisit:
        fields += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   f"WARC-Refers-To: <urn:page:{refers_to}>"]
    body = head if revisit else head + html
    fields += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse(data: bytes) -> tuple:
    """Page id, url, payload length, digest, type, page referred to, and html (null for a revisit)."""
    top, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in top.decode().split("\r\n")[1:])
    head, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", head)[1])
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if kind == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    number = lambda name: int(m[1]) if (m := re.search(r"urn:page:(-?\d+)", fields.get(name, ""))) else None
    url = fields.get("WARC-Target-URI")
    return (number("WARC-Record-ID"), url and re.sub("%([0-9A-F]{2})", lambda m: chr(int(m[1], 16)), url), size, digest, kind,
            number("WARC-Refers-To"), payload.decode() if kind == "response" else None)


class ArchiveWriter:
    """Writes records to one archive; the first ones wait until the dictionary is built."""

    def __init__(self, folder: str) -> None:
        self.out, self.path = shared_files.create(folder, ".warc.zst")
        self.waiting: list[bytes] | None = []
        self.size = self.count = 0

    def add(self, data: bytes) -> None:
        self.size += len(data)
        self.count += 1
        if self.waiting is None:
            self.out.write(self.compressor.compress(data))
        else:
            self.waiting.append(data)
            if self.size >= SAMPLE_BYTES:
                self._start()

    def _start(self) -> None:
        dictionary = None
        if len(self.waiting) >= 8:
            size = min(DICTIONARY_BYTES, max(1024, self.size // 10))
            samples = [x[:32_000] for x in self.waiting]
            try:
                dictionary = zstandard.train_dictionary(size, samples, level=LEVEL, k=256, d=8)
            except zstandard.ZstdError:  # too little or too uniform data for training: plain content serves as well
                dictionary = zstandard.ZstdCompressionDict(b"".join(samples)[-size:], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content = dictionary.as_bytes()
            self.out.write(struct.pack("<II", SKIPPABLE, len(content)) + content)
        self.compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary)
        held, self.waiting = self.waiting, None
        for data in held:
            self.out.write(self.compressor.compress(data))

    def close(self) -> tuple[str, int]:
        if self.waiting is not None:
            self._start()
        self.out.close()
        return self.path, self.count


def read_archive(path: str) -> Iterator[bytes]:
    """The records of an archive, one at a time."""
    with shared_files.read(path) as source:
        start, dictionary = source.read(8), None
        if len(start) == 8 and struct.unpack("<II", start)[0] == SKIPPABLE:
            dictionary = zstandard.ZstdCompressionDict(source.read(struct.unpack("<II", start)[1]))
            start = b""
        decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
        data = start or source.read(65_536)
        while data:
            frame, parts = decompressor.decompressobj(), []
            while not frame.eof:
                if not data:
                    raise ValueError(f"{path} ends within a record")
                parts.append(frame.decompress(data))
                data = frame.unused_data if frame.eof else source.read(65_536)
            yield b"".join(parts)
            data = data or source.read(65_536)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages (page_id, url, html) below ``folder``; returns one row per archive: path and records."""
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html"), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    copies = rows.where(F.octet_length("html") >= REVISIT_BYTES).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    marked = rows.join(copies, "digest", "left").select("page_id", "url", "html", "digest", refers_to.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, done = None, []
        for batch in batches:
            for page_id, url, html, digest, first in zip(*(column for column in batch.columns)):
                writer = writer or ArchiveWriter(folder)
                writer.add(record(page_id.as_py(), url.as_py(), html.as_py().encode(), digest.as_py(), first.as_py()))
                if writer.size >= ARCHIVE_BYTES:
                    done.append(writer.close())
                    writer = None
        if writer:
            done.append(writer.close())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], ["path", "records"])

    marked.mapInArrow(write, "path string, records bigint").write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def read_archives(index: DataFrame) -> DataFrame:
    """All records of the archives named in ``index``."""
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "html"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, size = [], 0
                for data in read_archive(path):
                    rows.append(parse(data))
                    size += len(data)
                    if size >= 8_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    return index.select("path").repartition(max(1, index.count())).mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives, and list the records that are read back."""
    archives = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), new_work_dir(spark, "archives"))
    return read_archives(archives).drop("html")

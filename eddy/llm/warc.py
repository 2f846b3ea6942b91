"""WARC archives as a Spark data source: ``spark.read.format("warc")`` and ``df.write.format("warc")``.

Call ``register(spark)`` first. A read plans one partition for each archive. Filters on
the record type and other header columns reach the reader, which parses the headers of a
record first and passes over the payload of a record that the filters reject, or of every
record with ``option("payload", "false")``. Each record is a gzip member of its own.

Archives are opened by the executors' Python through ``pyarrow.fs``, so the folder may be
local to all of them, or in any store for which pyarrow has a client.
"""

from __future__ import annotations

import gzip
import posixpath
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes bigint, payload binary")
_HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
            "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest",
            "payload_bytes": "X-Payload-Bytes"}
_BRACKETED = ("record_id", "refers_to")
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_BATCH_BYTES = 8 << 20
# An unwanted payload is passed over in pieces of this size and never held.
_SKIP_BYTES = 1 << 16


def _folder(path: str) -> tuple[fs.FileSystem, str]:
    if "://" in path or path.startswith("file:"):
        return fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if "://" not in path else path)
    return fs.LocalFileSystem(), path


@dataclass
class Archive(InputPartition):
    """One archive file."""

    path: str


@dataclass
class Written(WriterCommitMessage):
    """The temporary name of an archive that a task finished."""

    path: str


class WarcReader(DataSourceReader):
    """Reads archives, headers first."""

    def __init__(self, path: str, payload: bool):
        self.path, self.payload = path, payload
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take over equality and membership tests on header columns; Spark applies the others."""
        for test in filters:
            values = {test.value} if isinstance(test, EqualTo) else set(test.value) if isinstance(test, In) else None
            column = test.attribute[0] if values is not None and len(test.attribute) == 1 else None
            if column in _HEADERS:
                self.wanted[column] = self.wanted.get(column, values) & values
            else:
                yield test

    def partitions(self) -> list[InputPartition]:
        """One partition for each finished archive."""
        store, folder = _folder(self.path)
        found = store.get_file_info(fs.FileSelector(folder, allow_not_found=True))
        return [Archive(f.path) for f in found if f.is_file and f.path.endswith(".warc.gz")]

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        """Batches of records that pass the filters."""
        if partition is None:
            return
        store, _ = _folder(self.path)
        rows, size = [], 0
        with store.open_input_stream(partition.path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as archive:
            for row in self._records(archive):
                rows.append(row)
                size += len(row["payload"] or b"") + 500
                if size > _BATCH_BYTES:
                    yield _batch(rows)
                    rows, size = [], 0
        if rows:
            yield _batch(rows)

    def _records(self, archive: gzip.GzipFile) -> Iterator[dict]:
        while archive.readline():
            headers = {}
            while (line := archive.readline().rstrip(b"\r\n")):
                name, _, value = line.decode().partition(": ")
                headers[name.lower()] = value
            row = {column: headers.get(name.lower()) for column, name in _HEADERS.items()}
            for column in _BRACKETED:
                row[column] = row[column] and row[column].strip("<>")
            row["payload_bytes"] = int(row["payload_bytes"]) if row["payload_bytes"] else None
            row["payload"] = None
            length = int(headers["content-length"]) + 4
            wanted = all(row[column] in values for column, values in self.wanted.items())
            if wanted and self.payload and row["record_type"] != "revisit":
                block = archive.read(length)[:-4]
                is_http = headers.get("content-type", "").startswith("application/http")
                row["payload"] = block.partition(b"\r\n\r\n")[2] if is_http else block
            else:
                while length > 0:
                    length -= len(archive.read(min(length, _SKIP_BYTES))) or length
            if not wanted:
                continue
            yield row


def _batch(rows: list[dict]) -> pa.RecordBatch:
    kinds = [(c, pa.int64() if c == "payload_bytes" else pa.string()) for c in _HEADERS]
    return pa.RecordBatch.from_pylist(rows, pa.schema([*kinds, ("payload", pa.binary())]))


def _record(row: dict, date: str) -> bytes:
    """One record as a gzip member; a revisit has the HTTP header but no payload."""
    block = _HTTP + (row["payload"] or b"" if row["record_type"] != "revisit" else b"")
    lines = ["WARC/1.1", f"WARC-Date: {date}", "Content-Type: application/http; msgtype=response"]
    for column, name in _HEADERS.items():
        value = row[column]
        if value is not None:
            value = " ".join(str(value).split())
            lines.append(f"{name}: <{value}>" if column in _BRACKETED else f"{name}: {value}")
    if row["record_type"] == "revisit":
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    lines.append(f"Content-Length: {len(block)}")
    pack = zlib.compressobj(1, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


class WarcWriter(DataSourceArrowWriter):
    """Each task writes one archive under a temporary name; the commit gives those of finished tasks theirs."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        """Write the rows of one task."""
        store, folder = _folder(self.path)
        store.create_dir(folder, recursive=True)
        name = posixpath.join(folder, f"{uuid.uuid4().hex}.warc.gz.part")
        date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        with store.open_output_stream(name, compression=None) as archive:
            for batch in iterator:
                for start in range(0, batch.num_rows, 256):
                    archive.write(b"".join(_record(row, date) for row in batch.slice(start, 256).to_pylist()))
        return Written(name)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        """Give finished archives their names."""
        store, _ = _folder(self.path)
        for message in messages:
            if message:
                store.move(message.path, message.path.removesuffix(".part"))

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        """Remove what the tasks of this write finished."""
        store, _ = _folder(self.path)
        for message in messages:
            if message:
                store.delete_file(message.path)


class WarcSource(DataSource):
    """Options: ``path``, and ``payload`` (default true) to read payloads."""

    @classmethod
    def name(cls) -> str:
        """The format's name."""
        return "warc"

    def schema(self) -> str:
        """Columns of a record; ``payload_bytes`` is the length that the header states."""
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        """A reader for the folder in ``path``."""
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() == "true")

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        """A writer that adds archives to the folder in ``path``; it never overwrites."""
        if overwrite:
            raise ValueError("archives are only added: use mode('append')")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format known to a session and let filters reach it."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")

"""Web archives (WARC) with one compressed frame per record and a shared dictionary.

Web pages repeat each other's markup.  A Zstandard dictionary built from some
of the records is put in front of every archive in a frame that decompressors
skip, and each record is compressed on its own with it, so any record can be
read alone and small records still compress well.  A page whose content another
record holds is written as a revisit that refers to it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.samples import small_sample
from logsift.llm.stored import stored
from logsift.session import new_work_dir

#: Start of the skippable frame that holds the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
#: Pages that the dictionary is built from, and the most bytes of them.
SAMPLE_PAGES, SAMPLE_BYTES = 400, 8 << 20
#: A new archive is begun after so many bytes.
ARCHIVE_BYTES = 256 << 20
LEVEL = 3
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Upper halves of record ids, for pages with an id and for those without.
_WITH_ID, _WITHOUT_ID = 0x5C1F7E0A3B924D11, 0x5C1F7E0A3B924D12


def record_id(page_id: int | None) -> str:
    """A record's name, which holds the page's id; without one it is random."""
    high, low = (_WITHOUT_ID, uuid.uuid4().int) if page_id is None else (_WITH_ID, page_id)
    return f"<urn:uuid:{uuid.UUID(int=high << 64 | low & (1 << 64) - 1)}>"


def page_of(name: str) -> int | None:
    """The page id in a record's name."""
    value = uuid.UUID(name.removeprefix("<urn:uuid:").removesuffix(">")).int
    low = value & (1 << 64) - 1
    return None if value >> 64 == _WITHOUT_ID else low - (low >> 63 << 64)


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record of a page; with ``refers_to`` a revisit without the payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    kind, more = "response", ""
    if refers_to is not None:
        kind, more = "revisit", f"WARC-Profile: {SAME_PAYLOAD}\r\nWARC-Refers-To: {record_id(refers_to)}\r\n"
    else:
        block += payload
    target = quote(url or "about:blank", safe=":/?#[]@!$&'()*+,;=%")
    head = (
        f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {record_id(page_id)}\r\nWARC-Date: {date}\r\nWARC-Target-URI: {target}\r\n"
        f"WARC-Payload-Digest: sha1:{digest}\r\n{more}Content-Type: application/http; msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return head.encode() + block + b"\r\n\r\n"


def dictionary(samples: list[bytes]) -> bytes:
    """A dictionary from sample records; too few to train on serve as they are."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:] or b"WARC/1.1\r\n"


class ArchiveWriter:
    """Writes records to a new archive at ``path``."""

    def __init__(self, files: pyarrow.fs.FileSystem, path: str, shared: bytes):
        self.out = files.open_output_stream(path)
        self.out.write(struct.pack("<II", DICTIONARY_FRAME, len(shared)) + shared)
        self.packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(shared))
        self.records = self.size = 0

    def write(self, data: bytes) -> None:
        self.size += self.out.write(self.packer.compress(data)) or 0
        self.records += 1

    def close(self) -> None:
        self.out.close()


def read_archive(files: pyarrow.fs.FileSystem, path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an archive, one at a time."""
    with files.open_input_stream(path) as source:
        magic, size = struct.unpack("<II", source.read(8))
        if magic != DICTIONARY_FRAME:
            raise ValueError(f"{path} does not begin with a dictionary")
        shared = zstandard.ZstdCompressionDict(source.read(size))
        data = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=shared).stream_reader(source, read_across_frames=True), 1 << 20)
        while data.readline():
            headers = {}
            while line := data.readline().decode().rstrip("\r\n"):
                name, _, value = line.partition(": ")
                headers[name.lower()] = value
            block = data.read(int(headers["content-length"]))
            data.read(4)
            yield headers, block


def _base32(hex_digest: str) -> str:
    return base64.b32encode(bytes.fromhex(hex_digest)).decode()


def write_archives(pages: DataFrame, folder: str, least_revisit: int = 0, date: str | None = None) -> DataFrame:
    """Writes a record for every row of ``pages`` to archives in ``folder``; returns ``path`` and ``records``.

    ``pages`` has ``page_id``, ``url`` and ``html`` (null counts as empty).  Of
    the pages with equal content of at least ``least_revisit`` bytes, the one
    with the largest id is written whole and the others refer to it; repeated
    rows of that id are written whole, too.  Each task writes archives of its
    own under new names and lists them when done, so a repeated task leaves no
    half archive in the list.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    samples, room = [], SAMPLE_BYTES
    for row in small_sample(rows, SAMPLE_PAGES).toLocalIterator():
        data = record(row.page_id, row.url, row.html.encode(), _base32(row.digest), None, date)
        if len(data) <= room:
            samples.append(data)
            room -= len(data)
    shared = dictionary(samples)
    whole = rows.where(F.octet_length("html") >= least_revisit).groupBy(F.col("digest").alias("of")).agg(F.max("page_id").alias("response"))
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("response")), F.col("response"))
    told = rows.join(whole, rows["digest"] == whole["of"], "left").select("page_id", "url", "html", "digest", refers.alias("refers_to"))
    pa.fs.FileSystem.from_uri(folder)[0].create_dir(pa.fs.FileSystem.from_uri(folder)[1], recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pa.fs.FileSystem.from_uri(folder)
        archive, done = None, []

        def finish() -> None:
            archive.close()
            done.append((name, archive.records))

        for batch in batches:
            for values in zip(*batch.columns, strict=True):
                page_id, url, html, digest, refers_to = (v.as_py() for v in values)
                if archive is None:
                    name = f"pages-{uuid.uuid4().hex}.warc.zst"
                    archive = ArchiveWriter(files, f"{root}/{name}", shared)
                archive.write(record(page_id, url, html.encode(), _base32(digest), refers_to, date))
                if archive.size > ARCHIVE_BYTES:
                    finish()
                    archive = None
        if archive:
            finish()
        yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.string()), pa.array([r for _, r in done], pa.int64())], names=["path", "records"])

    return stored(told.mapInArrow(write, "path string, records bigint"), "archive-list")


ENTRIES = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """The records of the listed archives; a payload that doesn't match its digest fails the job."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pa.fs.FileSystem.from_uri(folder)
        names = [part.split()[0] for part in ENTRIES.split(", ")]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]

        def out(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows, strict=True)) or [()] * 5, kinds, strict=True)], names=names)

        for batch in batches:
            rows = []
            for name in batch.column(0):
                for headers, block in read_archive(files, f"{root}/{name.as_py()}"):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size = int(http.rpartition(b"Content-Length: ")[2])
                    digest = headers["warc-payload-digest"].removeprefix("sha1:")
                    kind, other = headers["warc-type"], headers.get("warc-refers-to")
                    if kind == "response" and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
                        raise ValueError(f"record {headers['warc-record-id']} is damaged")
                    rows.append((page_of(headers["warc-record-id"]), size, digest, kind, page_of(other) if other else None))
                    if len(rows) == 10_000:
                        yield out(rows)
                        rows = []
            yield out(rows)

    return archives.select("path").repartition("path").mapInArrow(read, ENTRIES)


def archived(pages: DataFrame) -> DataFrame:
    """Writes ``pages`` to archives in the shared folder and returns what they hold, one row per page."""
    folder = new_work_dir(pages.sparkSession, "archives")
    return read_archives(write_archives(pages, folder), folder)

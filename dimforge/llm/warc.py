"""WARC archives: write records from rows, and read archives back sequentially.

Each record is one gzip member, so a reader needs no index: it inflates a member
piece by piece, frames the block by Content-Length and verifies its digest.
Archives are files in a folder that all executors share (any file system that
``pyarrow.fs`` can open); they stream in and out, one record in memory at a time.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.session import checkpoint_dir_of

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "<urn:page:%d>"
_RECORD = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, intact boolean")


def encode_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
                  date: str, level: int = 6) -> bytes:
    """One gzip member holding a response, or a revisit of ``refers_to``.  A
    revisit keeps the HTTP header with the payload's length, not the payload.
    A page without an id gets a random record id."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = head.encode() + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>" if page_id is None else _ID % page_id,
        "WARC-Date": date,
        "WARC-Payload-Digest": "sha256:" + hashlib.sha256(payload).hexdigest(),
        "WARC-Block-Digest": "sha256:" + hashlib.sha256(block).hexdigest(),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        fields["WARC-Target-URI"] = url.replace("\r", "%0D").replace("\n", "%0A")
    if refers_to is not None:
        fields |= {"WARC-Refers-To": _ID % refers_to, "WARC-Profile": REVISIT_PROFILE}
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    pack = zlib.compressobj(level, zlib.DEFLATED, 31)
    return (pack.compress(f"WARC/1.1\r\n{lines}\r\n".encode("utf-8", "surrogatepass"))
            + pack.compress(block + b"\r\n\r\n") + pack.flush())


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in pairs}


def read_members(stream: BinaryIO, chunk_bytes: int = 1 << 18) -> Iterator[bytes]:
    """The inflated gzip members of a stream, one after the other."""
    data = stream.read(chunk_bytes)
    while data:
        inflate, member = zlib.decompressobj(31), bytearray()
        while not inflate.eof:
            if not data:
                raise ValueError("the archive ends within a record")
            member += inflate.decompress(data)
            data = inflate.unused_data if inflate.eof else stream.read(chunk_bytes)
        yield bytes(member)
        data = data or stream.read(chunk_bytes)


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields in lower case, block) of each record, framed by its
    Content-Length; a record that breaks the framing is an error."""
    for member in read_members(stream):
        head, _, rest = member.partition(b"\r\n\r\n")
        fields = _fields(head)
        size = int(fields.get("content-length", -1))
        if not head.startswith(b"WARC/") or rest[size:] != b"\r\n\r\n" or size < 0:
            raise ValueError(f"a record is not framed as it says: {head[:200]!r}")
        yield fields, rest[:size]


def _intact(fields: dict[str, str], block: bytes, payload: bytes) -> bool:
    """Whether the digests that the header gives fit the data."""
    said = [(fields.get("warc-block-digest"), block)]
    if fields["warc-type"] == "response":
        said.append((fields.get("warc-payload-digest"), payload))
    return all(digest in (None, "sha256:" + hashlib.sha256(data).hexdigest()) for digest, data in said)


def mark_revisits(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Rows (page_id, url, payload, refers_to) from rows of (page_id, url, html).

    Of equal payloads of at least ``least_bytes`` the one with the smallest page_id
    stands for all; ``refers_to`` names it in the others and is null elsewhere.
    """
    rows = pages.select("page_id", "url", F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.when(F.octet_length("payload") >= least_bytes, F.sha2("payload", 256)))
    first = rows.where("digest is not null").groupBy("digest").agg(F.min("page_id").alias("first_id"))
    return (rows.join(first, "digest", "left")
            .select("page_id", "url", "payload",
                    F.when(F.col("first_id") != F.col("page_id"), F.col("first_id")).alias("refers_to")))


def write_archives(records: DataFrame, folder: str, date: str,
                   archive_bytes: int = 256 << 20) -> DataFrame:
    """Write rows of (page_id, url, payload, refers_to) to new archives under
    ``folder`` and return the list of archives (archive string, records long).

    A task that runs twice writes new files, and the list names only those of the
    attempt that Spark accepted, so lost executors cause no doubles.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        number = lambda text: None if text is None else int(text)
        out, written, done = None, 0, []
        for batch in batches:
            for page_id, url, payload, refers_to in batch.itertuples(index=False):
                if out is None:
                    name = f"{root}/{uuid.uuid4().hex}.warc.gz"
                    out = store.open_output_stream(name, compression=None)
                    written = 0
                    done.append([name, 0])
                written += out.write(encode_record(number(page_id), url, bytes(payload), number(refers_to), date))
                done[-1][1] += 1
                if written >= archive_bytes:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        yield pd.DataFrame(done, columns=["archive", "records"])

    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    listing = f"{folder}/archives.parquet"
    # As text, ids keep all their digits beside missing ones.
    (records.select(F.col("page_id").cast("string"), "url", "payload", F.col("refers_to").cast("string"))
     .mapInPandas(write, "archive string, records long").write.parquet(listing))
    return records.sparkSession.read.schema("archive string, records long").parquet(listing)


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """A row per record of the listed ``archives`` (paths on the file system of
    ``folder``), in no set order: page_id, url, record_type, refers_to,
    payload_bytes, payload_digest (of the full payload, for revisits too) and
    ``intact``, false where data don't fit their digest."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder)
        number = lambda field: int(field[10:-1]) if field and field.startswith("<urn:page:") else None
        for path in (p for batch in batches for p in batch["archive"]):
            rows = []
            with store.open_input_stream(path, compression=None) as stream:
                for fields, block in read_records(stream):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    rows.append((number(fields["warc-record-id"]), fields.get("warc-target-uri"),
                                 fields["warc-type"], number(fields.get("warc-refers-to")),
                                 int(_fields(http)["content-length"]),
                                 fields["warc-payload-digest"].removeprefix("sha256:"),
                                 _intact(fields, block, payload)))
                    if len(rows) == 5_000:
                        yield _frame(rows)
                        rows = []
            yield _frame(rows)

    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.select("archive").repartition(tasks, "archive").mapInPandas(read, _RECORD)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    names = [part.split()[0] for part in _RECORD.split(", ")]
    return pd.DataFrame(rows, columns=names, dtype=object).astype({"page_id": "Int64", "refers_to": "Int64"})


def archive_pages(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per row of (page_id, url, html) and read the archives back.

    A null html is an empty payload, a null url is left out, and a page without an id is
    always a response.  Rows that repeat a
    page_id each get a record.  No rows give no records; other columns are ignored.
    ``date`` is the time of capture that the records state.
    """
    return read_archives(write_archives(mark_revisits(pages), folder, date), folder)


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the ``pages`` table in the shared checkpoint folder, and describe
    every record as read back."""
    folder = f"{checkpoint_dir_of(spark)}/warc-{uuid.uuid4().hex}"
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return (archive_pages(pages, folder)
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact"))

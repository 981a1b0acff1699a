"""Web archives as a table of chunks: writing WARC files and reading them back.

A page becomes one record of a compressed WARC file, its payload the page's text
in UTF-8. Payloads pass through the tasks as rows of a record identifier and a
chunk number, and each chunk carries the length and the SHA-1 of the payload up
to its end. So neither writing nor reading holds a whole record, the last chunk
has the digest of all of it, and a reader can stop or check at any chunk. Of
equal payloads the one with the smallest id is stored; the others are ``revisit``
records, which name it and hold no payload.

Defined cases: a null text is an empty payload; a null id is written and read as
null; rows that repeat the id of a stored payload are stored again.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.store import stored
from tablewright.session import fresh_path

#: Bytes of payload in a chunk, and of a file from which the next one begins.
CHUNK, FILE = 256 * 1024, 512 * 1024 * 1024
SCHEMA = (
    "id long, record_type string, refers_to long, url string, chunk int, last boolean, "
    "end_byte long, payload_digest string, data binary")


def _address(record: int | None) -> str:
    return "<urn:record:null>" if record is None else f"<urn:record:{record}>"


def _record(address: str | None) -> int | None:
    number = (address or "").removeprefix("<urn:record:").rstrip(">")
    return int(number) if number not in ("", "null") else None


def digest(sha1: bytes) -> str:
    """A SHA-1 as archives write it: upper-case base 32."""
    return base64.b32encode(sha1).decode()


def record_head(row: dict) -> bytes:
    """The header of a record, with that of the stored web response."""
    url = (row["url"] or "").replace("\r", "").replace("\n", "")
    response = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['size']}\r\n\r\n"
    revisit = row["refers_to"] is not None
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_address(row['id'])}",
        f"WARC-Target-URI: {url}", f"WARC-Payload-Digest: sha1:{digest(bytes.fromhex(row['sha1']))}",
        "Content-Type: application/http; msgtype=response"]
    if revisit:
        head += [f"WARC-Refers-To: {_address(row['refers_to'])}",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head.append(f"Content-Length: {len(response) + (0 if revisit else row['size'])}")
    return ("\r\n".join(head) + "\r\n\r\n" + response).encode()


def _written(folder: str):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        file, done = None, []
        for batch in batches:
            for at in range(len(batch)):
                row = {n: batch.column(i)[at].as_py() for i, n in enumerate(batch.schema.names)}
                if row["chunk"] == 0:
                    if file is None or file.tell() > FILE:
                        if file is not None:
                            file.close()
                        done.append(f"{uuid.uuid4().hex}.warc.gz")
                        file = store.open_output_stream(f"{root}/{done[-1]}", compression=None)
                    member = zlib.compressobj(1, zlib.DEFLATED, 31)
                    file.write(member.compress(record_head(row)))
                file.write(member.compress(row["data"]))
                if row["last"]:
                    file.write(member.compress(b"\r\n\r\n") + member.flush())
        if file is not None:
            file.close()
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{x}" for x in done], pa.string())], ["path"])
    return rows


def write_archives(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", text_col: str = "html", least_bytes: int = 0,
) -> DataFrame:
    """Write every page into archives in the shared folder; returns their paths (path).

    A file that a lost or repeated task leaves behind is in no row of the
    result, so each page is read back once. Payloads under ``least_bytes`` are
    stored each time.
    """
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
        F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8").alias("payload"),
    ).withColumns({"size": F.length("payload").cast("long"), "sha1": F.sha1("payload")})
    equal = rows.where(F.col("size") >= least_bytes).groupBy("sha1", "size").agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("first")).where("n > 1 and first is not null").drop("n")
    known = rows.join(equal, ["sha1", "size"], "left").withColumn(
        "refers_to", F.when(F.col("id").isNull() | (F.col("id") != F.col("first")), F.col("first")))
    held = F.when(F.col("refers_to").isNull(), F.col("size")).otherwise(0)
    chunks = known.withColumn("chunks", F.greatest(F.ceil(held / CHUNK), F.lit(1)).cast("int")).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"))
    part = F.substring("payload", F.col("chunk") * CHUNK + 1, F.lit(CHUNK))
    return stored(chunks.select(
        "id", "url", "size", "sha1", "refers_to", "chunk", (F.col("chunk") == F.col("chunks") - 1).alias("last"),
        F.when(F.col("refers_to").isNull(), part).otherwise(F.lit(b"")).alias("data"),
    ).mapInArrow(_written(fresh_path(pages.sparkSession, "archives")), "path string"), "archive-list")


def record_chunks(file, with_data: bool = True) -> Iterator[tuple]:
    """The rows of ``SCHEMA`` of one open, decompressed archive."""
    while line := file.readline():
        if not line.strip():
            continue
        head, response = _fields(file), None
        length = int(head["content-length"])
        begin = file.tell()
        file.readline()
        response = _fields(file)
        left, size = length - (file.tell() - begin), int(response["content-length"])
        stated = head["warc-payload-digest"].removeprefix("sha1:")
        about = (_record(head["warc-record-id"]), head["warc-type"], _record(head.get("warc-refers-to")),
                 head["warc-target-uri"])
        if head["warc-type"] == "revisit":
            yield (*about, 0, True, size, stated, None)
            continue
        sha1, end, chunk = hashlib.sha1(), 0, 0
        while True:
            data = file.read(min(CHUNK, left))
            left, end = left - len(data), end + len(data)
            sha1.update(data)
            so_far = digest(sha1.copy().digest())
            if not left and so_far != stated or left and not data:
                raise ValueError(f"record {about[0]} is damaged: its payload has digest {so_far}, not {stated}")
            yield (*about, chunk, not left, end, so_far, data if with_data else None)
            if not left:
                break
            chunk += 1


def _fields(file) -> dict[str, str]:
    fields = {}
    while (line := file.readline()).strip():
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _read(with_data: bool):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in SCHEMA.split(", ")]
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int32(), pa.bool_(), pa.int64(), pa.string(), pa.binary()]

        def table(part: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(zip(*part), kinds)], names)

        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, place = fs.FileSystem.from_uri(path)
                part, held = [], 0
                with store.open_input_stream(place, compression=None) as raw, gzip.GzipFile(fileobj=raw) as file:
                    for row in record_chunks(file, with_data):
                        part.append(row)
                        held += len(row[-1] or b"") + 256
                        if held > 8 * CHUNK:
                            yield table(part)
                            part, held = [], 0
                if part:
                    yield table(part)
    return rows


def read_archives(archives: DataFrame, with_data: bool = True) -> DataFrame:
    """The chunk table of archives (path), see ``SCHEMA``; without data its ``data`` is null.

    The row with ``last`` tells a record's whole length and digest.
    """
    spread = archives.repartition(F.col("path"))
    return spread.mapInArrow(_read(with_data), SCHEMA)

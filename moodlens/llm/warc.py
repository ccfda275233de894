"""Web archives (WARC): write pages as gzip members, and read archives in splits.

Every record is a gzip member of its own, so a reader can start at any of them.
A task gets a range of bytes, looks for the gzip magic and takes a candidate
only if it unpacks to a record header. It then reads record after record and
stops at the first that starts behind its range. Archives of other writers are
read too: any version 1 of the format, every type of record and any record id.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.config import run_folder
from moodlens.sources.tables import table_path

MAGIC, VERSION, ANY_VERSION = b"\x1f\x8b\x08", b"WARC/1.1\r\n", b"WARC/1."
#: Bytes after which a task starts another archive, and bytes in a range that is read from its first record on.
ARCHIVE_BYTES, SPLIT_BYTES = 1 << 30, 16 << 20
#: Tasks that read; with more ranges than that, a task reads several, one after the other.
READING_TASKS = 20_000
#: Equal payloads of fewer bytes are stored again each time.
LEAST_REVISIT_BYTES = 0
_CHUNK = 1 << 18

RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, record_id string, refers_to_id string, payload binary"


def _page_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_of(uri: str | None) -> int | None:
    """The id in a URI of ``_page_uri``; records of other writers have none."""
    number = re.fullmatch(r"<urn:page:(-?\d+)>", uri or "")
    return int(number[1]) if number else None


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark names it, and the place there."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", re.sub("^s3[an]:", "s3:", path)))


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None = None, date: str = "1970-01-01T00:00:00Z") -> bytes:
    """One gzip member: a response with its payload, or a revisit that names the page that holds it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _page_uri(page_id), "WARC-Date": date,
              "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
              "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    if url is not None:
        fields["WARC-Target-URI"] = url.replace("\r", "%0D").replace("\n", "%0A")
    if refers_to is not None:
        fields |= {"WARC-Refers-To": _page_uri(refers_to), "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode("utf-8", "replace")
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(VERSION + head + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def _fields(head: bytes) -> dict[str, str]:
    """The header fields below the first line, by lower-case name; a line that starts with white space continues the one before."""
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse(data: bytes) -> tuple:
    """The values of ``RECORD`` from an unpacked record.

    The payload is the body of an HTTP message, as it was sent, or else the whole block. A missing
    digest is computed; a given one is checked if it is of the kind that ``record``
    writes and no transfer or content encoding leaves open what it was taken of.
    """
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    payload, http, revisit = rest[:int(fields["content-length"])], {}, fields["warc-type"] == "revisit"
    if fields.get("content-type", "").lower().startswith("application/http"):
        message, _, payload = payload.partition(b"\r\n\r\n")
        http = _fields(message)
    own = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    digest = re.sub("^sha1:", "", fields.get("warc-payload-digest", ""), flags=re.IGNORECASE) or (None if revisit else own)
    plain = not http.keys() & {"transfer-encoding", "content-encoding"} and "warc-truncated" not in fields
    if not revisit and plain and re.fullmatch("[A-Z2-7]{32}", digest) and digest != own:
        raise ValueError(f"damaged payload in record {fields.get('warc-record-id')}")
    length = http.get("content-length", "")
    return (_page_of(fields.get("warc-record-id")), fields.get("warc-target-uri"), fields["warc-type"], _page_of(fields.get("warc-refers-to")),
            len(payload) if not revisit else int(length) if length.isdecimal() else None, digest,
            fields.get("warc-record-id"), fields.get("warc-refers-to"), None if revisit else payload)


def _unpack(file: BinaryIO, start: int) -> tuple[bytes, int]:
    """The content of the gzip member at ``start``, and where it ends."""
    file.seek(start)
    unpacker, parts, read = zlib.decompressobj(31), [], 0
    while not unpacker.eof:
        chunk = file.read(_CHUNK)
        if not chunk:
            raise EOFError(f"record at {start} is cut off")
        read += len(chunk)
        parts.append(unpacker.decompress(chunk))
    return b"".join(parts), start + read - len(unpacker.unused_data)


def _starts_record(file: BinaryIO, at: int) -> bool:
    file.seek(at)
    try:
        return zlib.decompressobj(31).decompress(file.read(1024), len(ANY_VERSION)) == ANY_VERSION
    except zlib.error:
        return False


def first_record(file: BinaryIO, start: int, end: int) -> int | None:
    """Where the first record that starts in the range is, if any."""
    at = start
    while at < end:
        file.seek(at)
        chunk = file.read(min(_CHUNK, end - at) + len(MAGIC) - 1)
        place = chunk.find(MAGIC)
        while place >= 0:
            if _starts_record(file, at + place):
                return at + place
            place = chunk.find(MAGIC, place + 1)
        at += _CHUNK
    return None


def records_in(file: BinaryIO, start: int, end: int) -> Iterator[tuple]:
    """All records that start in the range, in order. A file that does not begin with one raises."""
    if start == 0 and not _starts_record(file, 0):
        raise ValueError("not an archive of records that are packed one by one")
    at = first_record(file, start, end)
    size = file.seek(0, 2) or file.tell()
    while at is not None and at < min(end, size):
        data, at = _unpack(file, at)
        yield parse(data)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Write a record for each row of ``pages`` and return the list of archives: ``path, bytes``.

    Of pages with equal html of at least ``least_bytes`` bytes, the largest
    ``page_id`` is a response and the others revisit it; rows that repeat that
    id are responses too. Null html is an empty payload. A task names its
    archives at random, and only those of tasks that succeeded are listed.
    ``folder`` must be open to all executors.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumn("_sha", F.sha1("payload"))
    kept = (pages.where(F.length("payload") >= least_bytes).groupBy("_sha")
            .agg(F.max("page_id").alias("_last"), F.min("page_id").alias("_first")).where("_last != _first"))
    linked = (pages.join(kept.select("_sha", "_last"), "_sha", "left")
              .select(F.col("page_id").cast("string"), "url", "payload", F.when(F.col("page_id") < F.col("_last"), F.col("_last")).cast("string").alias("refers_to")))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _store(folder)
        store.create_dir(root, recursive=True)
        date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        name, out, size, done = "", None, 0, []
        for batch in batches:
            for page_id, url, payload, refers_to in batch.itertuples(index=False):
                if out is None:
                    name, size = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                data = record(None if page_id is None else int(page_id), url, bytes(payload), None if refers_to is None else int(refers_to), date)
                out.write(data)
                size += len(data)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = done.append((f"{folder}/{name}", size))
        if out is not None:
            out.close()
            done.append((f"{folder}/{name}", size))
        yield pd.DataFrame(done, columns=["path", "bytes"])

    linked.mapInPandas(write, "path string, bytes long").write.parquet(f"{folder}/archives.parquet")
    return pages.sparkSession.read.schema("path string, bytes long").parquet(f"{folder}/archives.parquet")


def archives_at(spark: SparkSession, path: str) -> DataFrame:
    """``path, bytes`` of the archives at ``path``, a file, folder or pattern; their contents are not read."""
    return spark.read.format("binaryFile").load(path).select("path", F.col("length").alias("bytes"))


def read_archives(archives: DataFrame, with_payload: bool = True, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The records of ``archives`` (``path, bytes``), split into ranges of ``split_bytes``.

    A revisit has the size and digest of the payload it refers to, and no
    payload. Without ``with_payload``, payloads are checked but not returned.
    ``page_id`` and ``refers_to`` are null in records of other writers, whose ids are
    in ``record_id`` and ``refers_to_id``.
    """
    splits = (archives.where("bytes > 0")
              .select("path", F.explode(F.sequence(F.lit(0), F.col("bytes") - 1, F.lit(split_bytes))).alias("start"))
              .withColumn("end", F.col("start") + split_bytes))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start, end in batch.itertuples(index=False):
                store, place = _store(path)
                with store.open_input_file(place) as file:
                    rows, held = [], 0
                    for row in records_in(file, start, end):
                        rows.append(row if with_payload else (*row[:-1], None))
                        held += len(rows[-1][-1] or b"") + 200
                        if held >= 1 << 24:
                            yield _frame(rows)
                            rows, held = [], 0
                    yield _frame(rows)

    # Spark would merge the few bytes that name the ranges into one task
    return splits.repartition(min(max(1, splits.count()), READING_TASKS)).mapInPandas(read, RECORD)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[x.split()[0] for x in RECORD.split(", ")], dtype=object)
    return frame.astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "Int64"})


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page in a new folder below the checkpoint folder, and list the records read back."""
    archives = write_archives(spark.read.parquet(table_path(data_dir, "pages")), run_folder(spark, "warc"))
    return read_archives(archives, with_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

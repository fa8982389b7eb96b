"""WARC archives of web pages, written in parallel and in the same way each time.

Records are sorted by page id across all files. Each task fills gzip files,
one member per record, and opens the next when a file reaches its size. Files
get temporary names that no other attempt uses; when all tasks are done,
those that succeeded are renamed and listed in a manifest, so a lost executor
leaves no half-written or doubled file among the archives.

A payload that several pages share is stored once, with the largest page id;
the others become revisit records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import run_folder

FILE_BYTES = 256 << 20
MANIFEST = "manifest.jsonl"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILES = "name string, part long, number long, records long, bytes long"
RECORDS = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
           "url string, html string")


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def warc_record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None,
                date: str) -> bytes:
    """One record: a response with its payload, or a revisit of the record of page ``refers_to``."""
    payload = (html or "").encode("utf-8", "replace")
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
            ).encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:x-page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {quote(url or 'about:blank', safe=_URI_CHARS)}",
            f"WARC-Payload-Digest: sha1:{_digest(payload)}", f"WARC-Block-Digest: sha1:{_digest(block)}"]
    if refers_to is not None:
        head += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:x-page:{refers_to}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


_URI_CHARS = "%:/?#[]@!$&'()*+,;=~"


def revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """(page_id, refers_to) of the pages whose payload of at least ``min_bytes`` a larger page id has too."""
    html = F.coalesce("html", F.lit(""))
    ids = pages.where(F.octet_length(html) >= min_bytes).select("page_id", F.sha1(html.cast("binary")).alias("digest"))
    shared = ids.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return ids.join(shared, "digest").where("page_id < refers_to").select("page_id", "refers_to").distinct()


def write_warc(pages: DataFrame, path: str, min_revisit_bytes: int = 0, file_bytes: int = FILE_BYTES,
               date: str = "1970-01-01T00:00:00Z") -> str:
    """Write ``pages`` (page_id, url, html) as WARC files in the new folder ``path`` and return the path.

    Null html is an empty payload, a null url about:blank. Rows that repeat a
    page id each get a record of that id; a null page id gets a response
    record with an empty id. Other columns are ignored. An empty table gives a
    manifest without files.
    """
    spark = pages.sparkSession
    attempt = f"{path}/_temporary-{uuid.uuid4().hex}"

    def write(batches):
        store, folder = _open(attempt)
        store.create_dir(folder, recursive=True)
        context = TaskContext.get()
        part, number, out, refers = context.partitionId(), 0, None, {}
        name = None
        records = 0

        def close():
            out.close()
            return pa.RecordBatch.from_pylist(
                [{"name": name, "part": part, "number": number, "records": records,
                  "bytes": store.get_file_info(f"{folder}/{name}").size}])

        for batch in batches:
            for page_id, url, html, refers_to in zip(*(batch.column(i) for i in range(4))):
                page_id, refers_to = page_id.as_py(), refers_to.as_py()
                if refers_to is not None:  # sorted before the rows of its page
                    refers = {page_id: refers_to}
                    continue
                if out is None:
                    name = f"{part}-{number}-{context.taskAttemptId()}-{uuid.uuid4().hex}"
                    out, records = store.open_output_stream(f"{folder}/{name}", compression=None), 0
                out.write(gzip.compress(warc_record(page_id, url.as_py(), html.as_py(), refers.get(page_id), date),
                                        4, mtime=0))
                records += 1
                if out.tell() >= file_bytes:
                    yield close()
                    out, number = None, number + 1
        if out is not None:
            yield close()

    rows = pages.select("page_id", "url", "html", F.lit(None).cast("long").alias("refers_to"))
    marks = revisits(pages, min_revisit_bytes).select(
        "page_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"), "refers_to")
    files = (rows.unionByName(marks).repartitionByRange("page_id")
             .sortWithinPartitions("page_id", F.desc("refers_to"), "url", "html").mapInArrow(write, FILES).collect())
    _commit(path, attempt, sorted(files, key=lambda f: (f["part"], f["number"])))
    return path


def _commit(path: str, attempt: str, files: list) -> None:
    """Give the finished files their final names, then publish the manifest that lists them."""
    (store, folder), (_, temporary) = _open(path), _open(attempt)
    store.create_dir(temporary, recursive=True)
    lines = []
    for i, file in enumerate(files):
        name = f"pages-{i:06d}.warc.gz"
        store.move(f"{temporary}/{file['name']}", f"{folder}/{name}")
        lines.append(json.dumps({"name": name, "records": file["records"], "bytes": file["bytes"]}))
    with store.open_output_stream(f"{temporary}/{MANIFEST}") as out:
        out.write("".join(f"{line}\n" for line in lines).encode())
    store.move(f"{temporary}/{MANIFEST}", f"{folder}/{MANIFEST}")


def parse_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an uncompressed WARC stream."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {line[:40]!r}")
        head = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            key, _, value = line.decode().partition(":")
            head[key.lower()] = value.strip()
        block = stream.read(int(head["content-length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {head.get('warc-record-id')} is cut short")
        yield head, block


def _page(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix("<urn:x-page:").removesuffix(">")
    return int(number) if number else None


def read_warc(spark: SparkSession, path: str, with_html: bool = True) -> DataFrame:
    """The records of the archives that the manifest in ``path`` lists.

    A revisit has the size and digest of the payload it refers to, and no
    html. A response whose payload does not match its digest is an error.
    """
    store, folder = _open(path)
    with store.open_input_stream(f"{folder}/{MANIFEST}") as manifest:
        names = [json.loads(line)["name"] for line in manifest.read().splitlines()]

    def read(batches):
        for batch in batches:
            for name in batch.column(0).to_pylist():
                store, folder = _open(path)
                rows, size = [], 0
                with store.open_input_file(f"{folder}/{name}") as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for head, block in parse_records(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        digest, kind = head["warc-payload-digest"].removeprefix("sha1:"), head["warc-type"]
                        if kind == "response" and _digest(payload) != digest:
                            raise ValueError(f"payload of {head['warc-record-id']} does not match its digest")
                        length = int(re.search(rb"(?i)content-length: *(\d+)", http)[1])
                        keep = with_html and kind == "response"
                        rows.append((_page(head["warc-record-id"]), length, digest, kind,
                                     _page(head.get("warc-refers-to")), head["warc-target-uri"],
                                     payload.decode() if keep else None))
                        size += len(payload) if keep else 100
                        if size > 4 << 20:
                            yield _batch(rows)
                            rows, size = [], 0
                if rows:
                    yield _batch(rows)

    listed = spark.createDataFrame([(n,) for n in names], "name string")
    return listed.repartition(max(1, min(len(names), 10_000)), "name").mapInArrow(read, RECORDS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                      [c.split()[0] for c in RECORDS.split(", ")])


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page as WARC and describe the records as read back."""
    path = write_warc(spark.read.parquet(f"{sf_dir}/pages.parquet"), run_folder(spark, "warc"))
    return read_warc(spark, path, with_html=False).drop("url", "html")

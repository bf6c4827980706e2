"""Web archives (WARC 1.1) written and read through an index.

Writing gives one archive per task, each record a gzip member of its own, and
an index row (archive, offset, length, URL, digest, ...) per record.  Reading
starts from index rows: any selection of them is sorted by place, neighbouring
records are fetched in one read, and nothing else of the archives is touched.

Payloads that occur more than once are stored once.  The other records are
revisits, which name the record that holds the payload.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genrepulse.llm.common import ScratchTables, corpus_table, named
from genrepulse.session import scratch_path

#: An archive that has reached this size is closed and a new one begun.
ARCHIVE_BYTES = 1 << 30
#: Records are read together up to this many bytes, over gaps up to that many.
READ_BYTES, GAP_BYTES = 8 << 20, 64 << 10
#: A task reads about this many bytes of archives.
TASK_BYTES = 16 << 20

INDEX = "archive string, offset long, length long, page_id string, url string, record_type string, digest string"
RECORD = "page_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload string"

_PRINTABLE = "".join(map(chr, range(33, 127)))
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: str | None) -> str:
    return f"<urn:page:{'' if page_id is None else quote(page_id)}>"


def format_record(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record; a revisit of the page ``refers_to`` leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe=_PRINTABLE),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Profile": None if refers_to is None else _REVISIT_PROFILE,
        "WARC-Refers-To": None if refers_to is None else _record_id(refers_to),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])
    return {name.lower(): value for name, value in pairs}


def parse_record(data: bytes) -> tuple:
    """A record's page, URL, type, page referred to, payload size, digest and payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    page = lambda record_id: unquote(record_id[len("<urn:page:") : -1]) or None
    size, digest = int(_fields(http)["content-length"]), fields["warc-payload-digest"].removeprefix("sha1:")
    whole = fields["warc-type"] == "response"
    if whole and (len(payload), payload_digest(payload)) != (size, digest):
        raise ValueError(f"damaged record {fields['warc-record-id']}")
    return (
        page(fields["warc-record-id"]),
        fields.get("warc-target-uri"),
        fields["warc-type"],
        page(fields["warc-refers-to"]) if not whole else None,
        size,
        digest,
        payload.decode("utf-8", "replace") if whole else None,
    )


def find_revisits(pages: DataFrame, id: str, html: str, least_bytes: int = 0) -> DataFrame:
    """(``id``, ``digest``, ``refers_to``) of pages whose payload another page holds.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    largest id keeps it.
    """
    payload = F.encode(F.coalesce(named(html), F.lit("")), "UTF-8")
    digests = pages.select(named(id).alias("id"), F.sha1(payload).alias("digest"), F.octet_length(payload).alias("n"))
    digests = digests.where((F.col("n") >= least_bytes) & F.col("id").isNotNull())
    holders = digests.groupBy("digest").agg(F.max("id").alias("refers_to"), F.min("id").alias("least"))
    repeated = holders.where("least < refers_to").select("digest", "refers_to")
    return digests.join(repeated, "digest").where("id < refers_to").select("id", "digest", "refers_to").distinct()


def write_archives(
    pages: DataFrame,
    folder: str,
    id: str = "page_id",
    url: str = "url",
    html: str = "html",
    least_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write a record per row into new archives in ``folder``; return the index.

    A null payload is empty, a null URL leaves the field out, and rows without
    an id are responses without a page.  Rows that repeat an id are each
    written.  Executors write through the file system that ``folder`` names.
    The index is stored: a task that runs again writes another archive, and
    the index lists only those of tasks that finished.
    """
    revisits = find_revisits(pages, id, html, least_revisit_bytes)
    text = F.coalesce(named(html), F.lit(""))
    rows = pages.select(
        named(id).alias("id"), F.sha1(F.encode(text, "UTF-8")).alias("digest"), named(url).alias("url"), text.alias("html")
    )
    joined = rows.join(revisits, ["id", "digest"], "left").select(
        F.col("id").cast("string"), "url", "html", F.col("refers_to").cast("string")
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        out, name, offset = None, "", 0
        try:
            for batch in batches:
                found = []
                for page, address, content, refers_to in batch[["id", "url", "html", "refers_to"]].itertuples(index=False):
                    if out is None or offset >= ARCHIVE_BYTES:
                        if out is not None:
                            out.close()
                        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{path}/{name}", compression=None)
                    payload = content.encode("utf-8", "replace")
                    packer = zlib.compressobj(3, wbits=31)
                    record = packer.compress(format_record(page, address, payload, refers_to, date)) + packer.flush()
                    out.write(record)
                    kind = "response" if refers_to is None else "revisit"
                    found.append((f"{folder}/{name}", offset, len(record), page, address, kind, payload_digest(payload)))
                    offset += len(record)
                yield pd.DataFrame(found, columns=[c.split()[0] for c in INDEX.split(", ")])
        finally:
            if out is not None:
                out.close()

    return ScratchTables(pages.sparkSession, "archive-index").write(joined.mapInPandas(write, INDEX))


def read_records(index: DataFrame) -> DataFrame:
    """The records that the rows of ``index`` point to, with whole payloads.

    A revisit has the size and digest of the payload it refers to, but not the
    payload.  A response that doesn't match its digest raises an error.

    Index rows are small and records are not, so the number of tasks follows
    from the length of the records.
    """
    total = index.agg(F.sum("length")).first()[0] or 0
    places = index.select("archive", "offset", "length").repartitionByRange(1 + total // TASK_BYTES, "archive", "offset")

    def spans(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        """Runs of rows that one read fetches."""
        end = (rows["offset"] + rows["length"]).shift(fill_value=0)
        begins = (rows["archive"] != rows["archive"].shift()) | (rows["offset"] - end > GAP_BYTES)
        part = (rows["offset"] - rows["offset"].groupby(begins.cumsum()).transform("min")) // READ_BYTES
        for _, run in rows.groupby([begins.cumsum(), part], sort=False):
            yield run

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for run in spans(batch):
                store, path = fs.FileSystem.from_uri(run["archive"].iloc[0])
                first, last = run.iloc[0], run.iloc[-1]
                with store.open_input_file(path) as archive:
                    data = archive.read_at(int(last.offset + last.length - first.offset), int(first.offset))
                records = []
                for offset, length in zip(run["offset"] - first.offset, run["length"]):
                    records.append(parse_record(zlib.decompress(data[offset : offset + length], wbits=31)))
                yield pd.DataFrame(records, columns=[c.split()[0] for c in RECORD.split(", ")])

    return places.sortWithinPartitions("archive", "offset").mapInPandas(read, RECORD)


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list what reading every record back gives."""
    index = write_archives(corpus_table(spark, data_dir, "pages"), scratch_path(spark, "archives"))
    return read_records(index).select(
        F.col("page_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
        "url",
    )

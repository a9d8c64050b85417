"""Web pages as WARC archives: written in page order by many tasks, and read back."""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpkit.llm.ordering import in_key_order
from rsvpkit.llm.storage import NewFile, filesystem

RECORD_ID = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "file string, records long, bytes long, first_page_id long, last_page_id long"
RECORDS = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
)


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record, compressed on its own: a response, or a revisit that keeps the HTTP headers only."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    headers = [f"WARC-Record-ID: <{RECORD_ID}{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        headers.append("WARC-Target-URI: " + url.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is None:
        headers.append("WARC-Type: response")
        block += payload
    else:
        headers += ["WARC-Type: revisit", f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: <{RECORD_ID}{refers_to}>"]
    headers += [
        f"WARC-Payload-Digest: sha1:{_digest(payload)}",
        f"WARC-Block-Digest: sha1:{_digest(block)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    head = "\r\n".join(["WARC/1.1", *headers, "", ""]).encode()
    return gzip.compress(head + block + b"\r\n\r\n", 6, mtime=0)


class _Archives:
    """Writes records to archives of about ``most`` compressed bytes and lists them."""

    def __init__(self, folder: str, prefix: str, most: int):
        self._folder, self._prefix, self._most = folder, prefix, most
        self._file, self.rows = None, []

    def add(self, page_id: int | None, record: bytes) -> None:
        if self._file is None:
            self._file = NewFile(self._folder, f"{self._prefix}-{len(self.rows):06d}.warc.gz")
            self._ids, self._records = [page_id, page_id], 0
        self._file.write(record)
        self._ids[1] = page_id
        self._records += 1
        if self._file.size >= self._most:
            self.close()

    def close(self) -> None:
        if self._file is not None:
            self._file.commit()
            self.rows.append((self._file.name, self._records, self._file.size, *self._ids))
            self._file = None


def write_archives(
    pages: DataFrame,
    folder: str,
    revisit_bytes: int = 0,
    archive_bytes: int = 1 << 30,
    date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Writes a record for each row of ``page_id``, ``url`` and ``html`` to a new folder.

    Of pages with the same payload of at least ``revisit_bytes``, the one with
    the largest ``page_id`` is stored and the others refer to it.  Pages are
    range-sorted by ``page_id``, so equal input gives equal archives.  The
    manifest is written last: a folder without one is incomplete.  A null
    ``html`` is an empty payload, and a page with a null ``page_id`` is always
    stored in full.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    digests = rows.where(F.octet_length("html") >= revisit_bytes).select("page_id", F.sha1(F.col("html").cast("binary")).alias("sha1"))
    stored = digests.groupBy("sha1").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies"))
    revisits = digests.join(stored.where("copies > 1").drop("copies"), "sha1").where("page_id < refers_to").distinct()
    # A revisit's mark travels to its page by the sort, so that payloads are shuffled once.
    marks = revisits.select("page_id", F.col("sha1").alias("url"), F.lit(None).cast("string").alias("html"), "refers_to")
    both = rows.withColumn("refers_to", F.lit(None).cast("long")).unionByName(marks)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        archives, part, at, marked = None, None, None, {}
        for batch in batches:
            for range_no, page_id, url, html, refers_to in zip(
                *(batch[c] for c in ("range_no", "page_id", "url", "html", "refers_to")), strict=True
            ):
                if range_no != part:
                    if archives:
                        archives.close()
                        yield pd.DataFrame(archives.rows, dtype=object)
                    part, archives = range_no, _Archives(folder, f"pages-{range_no:06d}", archive_bytes)
                page_id = None if pd.isna(page_id) else int(page_id)
                if page_id != at:
                    at, marked = page_id, {}
                if html is None:
                    marked[url] = int(refers_to)
                    continue
                payload = html.encode()
                original = marked.get(hashlib.sha1(payload).hexdigest()) if marked else None
                archives.add(page_id, _record(page_id, url, payload, original, date))
        if archives:
            archives.close()
            yield pd.DataFrame(archives.rows, dtype=object)

    ordered = in_key_order(both, "page_id", F.coalesce(F.octet_length("html"), F.lit(0)) + 1)
    ordered = ordered.sortWithinPartitions("range_no", "page_id", F.col("html").isNotNull(), "url", "html")
    # As texts, since pandas would turn long ids beside nulls into rounded doubles.
    ordered = ordered.withColumns({c: F.col(c).cast("string") for c in ("page_id", "refers_to")})
    ordered.mapInPandas(write, MANIFEST).write.parquet(f"{folder}/manifest")


def _records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an archive."""
    with gzip.open(stream) as text:
        while line := text.readline():
            if not line.startswith(b"WARC/"):
                raise ValueError(f"not a WARC record: {line[:40]!r}")
            headers = {}
            while (line := text.readline().strip(b"\r\n")):
                name, _, value = line.decode().partition(": ")
                headers[name] = value
            block = text.read(int(headers["Content-Length"]))
            if text.read(4) != b"\r\n\r\n" or headers["WARC-Block-Digest"] != f"sha1:{_digest(block)}":
                raise ValueError(f"damaged record {headers.get('WARC-Record-ID')}")
            yield headers, block


def _page_number(headers: dict[str, str], name: str) -> int | None:
    found = headers.get(name, "").strip("<>").removeprefix(RECORD_ID)
    return int(found) if found else None


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record in the archives that a folder's manifest lists.

    A revisit's ``payload`` is null; its digest and size are those of the page
    it refers to.  A record that does not match its digests raises an error.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = filesystem(folder)
        for batch in batches:
            for name in batch["file"]:
                rows, held = [], 0
                with store.open_input_file(f"{root}/{name}") as stream:
                    for headers, block in _records(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        size = int(http.rpartition(b"Content-Length: ")[2])
                        kind, digest = headers["WARC-Type"], headers["WARC-Payload-Digest"].removeprefix("sha1:")
                        if kind == "response" and (len(payload) != size or _digest(payload) != digest):
                            raise ValueError(f"damaged payload in {name}: {headers['WARC-Record-ID']}")
                        url = headers.get("WARC-Target-URI")
                        url = url and url.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%")
                        page_id, refers_to = _page_number(headers, "WARC-Record-ID"), _page_number(headers, "WARC-Refers-To")
                        rows.append((page_id, url, kind, refers_to, digest, size, payload if kind == "response" else None))
                        held += len(payload)
                        if held > 1 << 24:
                            yield _frame(rows)
                            rows, held = [], 0
                yield _frame(rows)

    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    tasks = max(1, min(manifest.count(), 4 * spark.sparkContext.defaultParallelism))
    return manifest.repartition(tasks).mapInPandas(read, RECORDS)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[part.split()[0] for part in RECORDS.split(", ")], dtype=object)
    return frame.astype({"page_id": "Int64", "refers_to": "Int64"})

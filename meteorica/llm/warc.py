"""A deterministic sharded writer of WARC archives, and a reader for them.

Records are range-partitioned by key and sorted, so the same table always gives the same
files.  Range bounds come from the keys with the smallest hashes, not from random samples.
Each task compresses its records one by one, starts a new file when the current one is full,
writes under a temporary name and renames when a file is complete.  A manifest, written last,
lists every file of the archive; a file that it doesn't list isn't part of it.

Payloads of at least ``min_revisit_bytes`` that occur more than once are stored once, under the
smallest key; the others become revisit records.  Null payloads are empty, null URLs are written
as ``urn:page:KEY``.  Rows that repeat a key and a payload are all written, each in the same way.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_BYTES = 64_000_000
SHARD_BYTES = 64_000_000
# Beyond so many ranges, ranges grow instead; a task streams its records, so their size is free.
MAX_SHARDS = 8192
MIN_REVISIT_BYTES = 100
WARC_DATE = "2000-01-01T00:00:00Z"

_MANIFEST = "path string, first_key long, last_key long, n_records long, n_bytes long, sha256 string"
_RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"


def record_id(key: int) -> str:
    return f"<urn:page:{key}>"


def encode_record(key: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str = WARC_DATE) -> bytes:
    """One compressed record; a revisit keeps the response's headers and leaves out the payload."""
    target = url.translate({10: "%0A", 13: "%0D"}) if url else f"urn:page:{key}"
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block += payload if refers_to is None else b""
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {record_id(key)}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha256:{digest}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: {record_id(refers_to)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(head).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def decode_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and the block of each record of an archive read piece by piece."""
    with gzip.GzipFile(fileobj=stream) as data:
        while version := data.readline():
            if version != b"WARC/1.1\r\n":
                raise ValueError(f"not the start of a WARC record: {version[:40]!r}")
            head = {}
            while (line := data.readline()) != b"\r\n":
                name, _, value = line.decode("utf-8", "surrogatepass").partition(":")
                head[name.lower()] = value.strip()
            block = data.read(int(head["content-length"]))
            if data.read(4) != b"\r\n\r\n" or hashlib.sha256(block).hexdigest() != head["warc-block-digest"].removeprefix("sha256:"):
                raise ValueError(f"record {head['warc-record-id']} is damaged")
            yield head, block


class _Roller:
    """Writes records to numbered files, each under a temporary name until it is complete."""

    def __init__(self, folder: str, shard: int, file_bytes: int):
        self.store, self.folder = fs.FileSystem.from_uri(folder)
        self.shard, self.file_bytes, self.number, self.out = shard, file_bytes, 0, None

    def add(self, key: int, record: bytes) -> dict | None:
        if self.out is None:
            self.path = f"{self.folder}/shard-{self.shard:06d}-{self.number:05d}.warc.gz"
            self.part = f"{self.path}.{uuid.uuid4().hex}.part"
            self.out, self.sha = self.store.open_output_stream(self.part, compression=None), hashlib.sha256()
            self.first, self.records, self.size = key, 0, 0
        self.out.write(record)
        self.sha.update(record)
        self.last, self.records, self.size = key, self.records + 1, self.size + len(record)
        return self.close() if self.size >= self.file_bytes else None

    def close(self) -> dict:
        self.out.close()
        self.store.move(self.part, self.path)  # a repeated task puts the same bytes in the same place
        self.out, self.number = None, self.number + 1
        return dict(path=self.path, first_key=self.first, last_key=self.last, n_records=self.records, n_bytes=self.size, sha256=self.sha.hexdigest())


def _bounds(keys: DataFrame, shards: int) -> list[int]:
    """Keys that cut the table into ``shards`` ranges of about the same number of rows."""
    drawn = keys.select("key", F.xxhash64("key").alias("h")).where("key is not null").distinct().orderBy("h", "key").limit(shards * 64)
    drawn = sorted(r.key for r in drawn.collect()) if shards > 1 else []
    return sorted({drawn[len(drawn) * k // shards] for k in range(1, shards)}) if drawn else []


def _bisect(bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` are at most the column ``key``, by halving steps."""
    steps = [1 << k for k in reversed(range(len(bounds).bit_length()))]
    if not steps:
        return F.lit(0)
    table = F.array(*map(F.lit, bounds))
    halve = lambda at, step: at + F.when(F.get(table, at + step - 1) <= F.col("key"), step).otherwise(0)
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), halve)


def write_archive(
    pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html",
    file_bytes: int = FILE_BYTES, shard_bytes: int = SHARD_BYTES, min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write ``pages`` to a new ``folder`` (a URI all executors reach) and return the manifest."""
    spark = pages.sparkSession
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(key).cast("long").alias("key"), F.col(url).alias("url"), body.alias("body")).withColumn("digest", F.sha2("body", 256))
    size = F.octet_length("body")
    firsts = rows.where(size >= min_revisit_bytes).groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1")
    keys = rows.where(size >= min_revisit_bytes).select("key", "digest")
    revisits = keys.join(firsts, "digest").where("key > first").select("key", "digest", "first").distinct()

    total = rows.agg(F.sum(size)).first()[0] or 0
    shards = min(MAX_SHARDS, max(1, -(-total // shard_bytes)))
    bounds = _bounds(rows.select("key"), shards)
    shard = _bisect(bounds)
    # A notice that a record is a revisit sorts right before the record, so pages move only once.
    notices = revisits.select("key", "digest", F.lit(0).alias("kind"), "first", F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("body"))
    records = rows.select("key", "digest", F.lit(1).alias("kind"), F.lit(None).cast("long").alias("first"), "url", "body")
    dealt = notices.unionByName(records).withColumn("shard", shard).repartitionById(len(bounds) + 1, "shard").sortWithinPartitions("shard", "key", "digest", "kind", "url")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, notice, done = None, None, []
        for batch in batches:
            for r in batch.itertuples(index=False):
                page = None if pd.isna(r.key) else int(r.key)
                if r.kind == 0:
                    notice = (page, r.digest, int(r.first))
                    continue
                out = out or _Roller(folder, int(r.shard), file_bytes)
                first = notice[2] if notice and notice[:2] == (page, r.digest) else None
                done.append(out.add(page, encode_record(page, r.url, bytes(r.body), r.digest, first)))
        if out and out.out:
            done.append(out.close())
        yield pd.DataFrame([d for d in done if d], columns=[c.split()[0] for c in _MANIFEST.split(", ")])

    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    dealt.mapInPandas(write, _MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """One row a record of the files that the manifest lists; damaged records stop the job."""
    manifest = spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest").select("path")
    names = [c.split()[0] for c in _RECORD.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder)
        number = lambda urn: None if urn is None or urn.endswith(":None>") else int(urn.strip("<>").rpartition(":")[2])
        for batch in batches:
            for path in batch["path"]:
                found = []
                with store.open_input_stream(path, compression=None) as stream:
                    for head, block in decode_records(stream):
                        http, _, body = block.partition(b"\r\n\r\n")
                        size = int(http.rpartition(b"Content-Length:")[2])
                        digest = head["warc-payload-digest"].removeprefix("sha256:")
                        if head["warc-type"] == "response" and (len(body) != size or hashlib.sha256(body).hexdigest() != digest):
                            raise ValueError(f"the payload of {head['warc-record-id']} is damaged")
                        found.append((number(head["warc-record-id"]), head["warc-target-uri"], head["warc-type"], number(head.get("warc-refers-to")), size, digest))
                        if len(found) == 5000:
                            yield _frame(found, names)
                            found = []
                yield _frame(found, names)

    # The manifest is tiny, so the number of tasks is given: it follows the files to read.
    return manifest.repartition(2 * manifest.count() + 1, "path").mapInPandas(read, _RECORD)


def _frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=names)
    return frame.astype({"page_id": "Int64", "refers_to": "Int64"})

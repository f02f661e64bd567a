"""Web archives (WARC) written in sorted shards, and read back.

Records are range-sorted by id, so a shard holds a stretch of ids. A task writes
one compressed file after the other, each up to a size, first under a temporary
name. The manifest is stored last; only files that it lists count. The shards'
bounds come from the ids with the smallest hashes, so names and bytes follow from
the records and the number of shards alone: a task or job that runs twice leaves
the same files.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.tables import bounded, stored

#: Ids that set the bounds of a shard.
IDS_PER_SHARD = 100

FILES = "file string, records long, bytes long"


def write(pages: DataFrame, folder: str, id_column: str = "page_id", url: str = "url", payload: str = "html",
          revisit_bytes: int = 0, file_bytes: int = 256 << 20, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Writes a record for each row below ``folder``, which must be new, and returns the manifest: file, records, bytes.

    Of rows with equal payloads of at least ``revisit_bytes`` bytes, the one with the
    smallest id holds the payload and the others refer to it. A null payload is an
    empty one, a null URL an empty one, and a row without id sorts last. Of equal ids with
    equal payloads one holds it. ``date`` stands in every record. An empty table
    gives an empty manifest.
    """
    rows = pages.select(F.col(id_column).cast("string").alias("id"), F.col(id_column).alias("order"), F.coalesce(url, F.lit("")).alias("url"),
                        F.coalesce(F.encode(payload, "UTF-8"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    first = F.min(F.struct(F.col("order").isNull().alias("last"), "order", "url", "id"))
    shared = rows.where(F.length("payload") >= revisit_bytes).groupBy("digest").agg(first.alias("first"), F.count("*").alias("rows")).where("rows > 1")
    rows = rows.join(bounded(stored(shared.select("digest", "first"))), "digest", "left")
    own = F.col("first").isNull() | (F.col("first.order").eqNullSafe(F.col("order")) & (F.col("first.url") == F.col("url")))
    rows = rows.select("order", "id", "url", "payload", "digest", own.alias("own"), F.col("first").isNotNull().alias("shared"), F.col("first.id").alias("first_id"))
    order = [F.col("order").asc_nulls_last(), "url", "digest"]
    shards = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartitionById(shards, _shard(rows, shards)).sortWithinPartitions(*order).drop("order")

    def files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, before, repeated = _Shard(folder, TaskContext.get().partitionId(), file_bytes, date), None, 0
        for batch in batches:
            for id, url, payload, digest, own, shared, first in batch.itertuples(index=False):
                id, first = (None if pd.isna(x) else x for x in (id, first))
                repeated = repeated + 1 if (id, url, digest) == before else 0
                before = id, url, digest
                holds = own and not (shared and repeated)
                shard.add(_record(id, repeated, url, payload, digest, None if holds else (first, digest), date))
        shard.close()
        yield pd.DataFrame(shard.files, columns=["file", "records", "bytes"])

    rows.mapInPandas(files, FILES).write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def _shard(rows: DataFrame, shards: int) -> Column:
    """The number of each row's shard, by its ``order``. Rows with one id share a shard; those without one are in the last."""
    drawn = rows.select("order").where("order is not null").distinct().orderBy(F.xxhash64("order"), "order").limit(shards * IDS_PER_SHARD)
    ids = sorted(r[0] for r in drawn.collect())
    bounds = rows.sparkSession.sparkContext.broadcast([ids[k * len(ids) // shards] for k in range(1, shards)] if ids else [])

    @F.arrow_udf("int")
    def shard(order: pa.Array) -> pa.Array:
        return pa.array([shards - 1 if x is None else bisect_right(bounds.value, x) for x in order.to_pylist()], pa.int32())

    return shard("order")


class _Shard:
    """The files of one task."""

    def __init__(self, folder: str, number: int, most: int, date: str):
        self.system, self.root = _located(folder)
        self.folder, self.number, self.most, self.date = folder, number, most, date
        self.files: list[tuple[str, int, int]] = []
        self.out = None

    def add(self, record: bytes) -> None:
        if self.out is None:
            self.name, self.size, self.records = f"part-{self.number:05}-{len(self.files):05}.warc.gz", 0, 0
            self.system.create_dir(self.root, recursive=True)
            self.temporary = f"{self.root}/.{self.name}.{uuid.uuid4().hex}"
            self.out = self.system.open_output_stream(self.temporary, compression=None)
            self._put(_block({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:file:{self.name}>", "WARC-Date": self.date, "WARC-Filename": self.name, "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
        self._put(record)
        self.records += 1
        if self.size >= self.most:
            self.close()

    def _put(self, record: bytes) -> None:
        data = gzip.compress(record, 6, mtime=0)  # each record is a member of its own, so a reader can start at any
        self.out.write(data)
        self.size += len(data)

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            self.out = None
            self.system.move(self.temporary, f"{self.root}/{self.name}")
            self.files.append((f"{self.folder}/{self.name}", self.records, self.size))


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path; Spark writes local folders with one slash."""
    return fs.FileSystem.from_uri(f"file://{uri[5:]}" if uri.startswith("file:/") and not uri.startswith("file://") else uri)


def _digest(sha1: str) -> str:
    return base64.b32encode(bytes.fromhex(sha1)).decode()


def _record(id: str | None, repeated: int, url: str, payload: bytes, digest: str, refers: tuple | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = {"WARC-Type": "revisit" if refers else "response", "WARC-Record-ID": f"<urn:page:{id or ''}:{digest}:{repeated}>", "WARC-Date": date,
            "WARC-Target-URI": url.replace("\r", "%0D").replace("\n", "%0A"), "Content-Type": "application/http;msgtype=response", "WARC-Payload-Digest": f"sha1:{_digest(digest)}"}
    if refers:
        head |= {"WARC-Refers-To": f"<urn:page:{refers[0] or ''}:{refers[1]}:0>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    return _block(head, http if refers else http + payload)


def _block(head: dict[str, str], content: bytes) -> bytes:
    head |= {"WARC-Block-Digest": f"sha1:{_digest(hashlib.sha1(content).hexdigest())}", "Content-Length": str(len(content))}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in head.items()), "\r\n"]).encode() + content + b"\r\n\r\n"


def _id(name: str | None) -> str | None:
    return name.removeprefix("<urn:page:").rsplit(":", 2)[0] or None if name else None


def read(manifest: DataFrame) -> DataFrame:
    """(id, url, record_type, payload_bytes, payload_digest, refers_to, payload) of each record in the manifest's files.

    A record whose content doesn't have its digest is an error. Revisits have no payload,
    but the size and digest of the one that they refer to.
    """
    files = manifest.select("file").repartition(max(1, manifest.count()), "file")
    fields = "id string, url string, record_type string, payload_bytes long, payload_digest string, refers_to string, payload binary"

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name in batch["file"]:
                rows, size = [], 0
                for row in _parsed(name):
                    rows.append(row)
                    size += len(row[-1] or b"") + 500
                    if size > 16 << 20:
                        yield pd.DataFrame(rows, columns=[x.split()[0] for x in fields.split(", ")])
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=[x.split()[0] for x in fields.split(", ")])

    return files.mapInPandas(records, fields)


def _parsed(name: str) -> Iterator[tuple]:
    system, path = _located(name)
    with system.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as data:
        while data.readline():
            head = dict(_fields(data))
            content = data.read(int(head["Content-Length"]))
            data.read(4)
            if head["WARC-Block-Digest"] != f"sha1:{_digest(hashlib.sha1(content).hexdigest())}":
                raise ValueError(f"{name}: {head['WARC-Record-ID']} is damaged")
            if head["WARC-Type"] == "warcinfo":
                continue
            http, _, payload = content.partition(b"\r\n\r\n")
            size = int(next(x for x in http.split(b"\r\n") if x.startswith(b"Content-Length:")).split(b":")[1])
            kind = head["WARC-Type"]
            yield _id(head["WARC-Record-ID"]), head["WARC-Target-URI"], kind, size, head["WARC-Payload-Digest"].removeprefix("sha1:"), _id(head.get("WARC-Refers-To")), payload if kind == "response" else None


def _fields(data: gzip.GzipFile) -> Iterator[tuple[str, str]]:
    while line := data.readline().decode().removesuffix("\r\n"):
        name, _, value = line.partition(": ")
        yield name, value

"""Web pages as WARC archives: a sharded writer whose files are the same in every run, and a reader.

Records are ordered by page id. Ranges of ids with about equal bytes make the
shards; within a shard, a new file begins once the current one has reached its
compressed size. Of pages with the same payload, the one with the largest id is
stored; the others are short records that refer to it.

A task writes each file under a temporary name and then gives it its own, so a
file that has its name is whole. The rows that tasks return form the manifest,
which Spark commits last. A task that is run again, because its executor was
lost, writes the same bytes under the same names. Only files in the manifest
belong to the archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tripgraph.operators.skew import join_split
from tripgraph.session import work_dir
from tripgraph.sources.tables import read_table

SHARD_BYTES = 32_000_000
FILE_BYTES = 64_000_000
RANGES = 4096
SAMPLED = 100_000
MOST_READERS = 100_000
DATE = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "<urn:page:{}>"
MANIFEST = "file string, shard long, records long, bytes long"
READ = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(kind: str, fields: dict[str, str | None], block: bytes) -> bytes:
    """One record as a gzip member of its own; fields without a value are left out."""
    given = {"WARC-Type": kind, "WARC-Date": DATE} | fields | {"WARC-Block-Digest": f"sha1:{digest(block)}", "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in given.items() if value is not None)
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def page_record(page_id: int | None, url: str | None, payload: bytes, stored_in: int | None) -> bytes:
    """A response record, or one that refers to the page ``stored_in`` if that is another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {"WARC-Record-ID": RECORD.format("none" if page_id is None else page_id),
              "WARC-Target-URI": None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
              "Content-Type": "application/http;msgtype=response", "WARC-Payload-Digest": f"sha1:{digest(payload)}"}
    if stored_in is None or stored_in == page_id:
        return record("response", fields, http + payload)
    return record("revisit", fields | {"WARC-Profile": PROFILE, "WARC-Refers-To": RECORD.format(stored_in)}, http)


class _File:
    """An archive file in the making."""

    def __init__(self, folder: str, shard: int, number: int):
        self.store, self.root = store_of(folder)
        self.shard, self.name, self.records, self.bytes = shard, f"pages-{shard:06d}-{number:04d}.warc.gz", 0, 0
        self.temporary = f"{self.root}/.{self.name}.{uuid.uuid4().hex}"
        self.store.create_dir(self.root)
        self.sink = self.store.open_output_stream(self.temporary, compression=None)
        self.add(record("warcinfo", {"WARC-Record-ID": f"<urn:file:{self.name}>", "WARC-Filename": self.name,
                                     "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
        self.records = 0

    def add(self, member: bytes) -> None:
        self.sink.write(member)
        self.records += 1
        self.bytes += len(member)

    def close(self) -> pa.RecordBatch:
        self.sink.close()
        self.store.move(self.temporary, f"{self.root}/{self.name}")
        return pa.record_batch({"file": [self.name], "shard": [self.shard], "records": [self.records], "bytes": [self.bytes]})


def store_of(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system that ``folder`` lies in, and its path there."""
    try:
        return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", re.sub("^file:/+", "file:///", folder)))
    except pa.ArrowInvalid as error:
        raise ValueError(f"archives cannot be kept in {folder}: give a folder with file:, hdfs:, s3a: or gs: before it") from error


def range_ends(pages: DataFrame) -> np.ndarray:
    """Ids that cut ``pages`` into RANGES ranges with about equally many ids; the same for the same pages.

    They come from about SAMPLED different ids, chosen by hash.
    """
    every = max(1, pages.count() // SAMPLED)
    ids = pages.where(F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0).where("page_id is not null").select("page_id").distinct()
    known = np.sort(np.array([r.page_id for r in ids.collect()], np.int64))
    return known[np.linspace(0, len(known), RANGES, endpoint=False).astype(int)[1:]] if len(known) else known


def sharded(pages: DataFrame, shard_bytes: int) -> DataFrame:
    """``pages`` (page_id, payload, ...) with a ``shard`` column: ranges of page_id of about ``shard_bytes`` payload."""
    ends = range_ends(pages)

    @F.arrow_udf(IntegerType())
    def range_of(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(ends, ids.fill_null(np.iinfo(np.int64).min).to_numpy(), side="right"), pa.int32())

    place = range_of(F.col("page_id").cast("bigint"))
    sizes = dict(pages.groupBy(place).agg(F.sum(F.length("payload") + 500)).collect())
    shards, total = [], 0
    for k in range(RANGES):
        shards.append(total // shard_bytes)
        total += sizes.get(k, 0)
    return pages.withColumn("shard", F.get(F.array(*map(F.lit, shards)), place).cast("bigint"))


def write_archive(pages: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Writes ``pages`` (page_id, url, html) below ``folder`` and returns the manifest (file, shard, records, bytes).

    A null html is an empty payload; a null url or page_id is left out of the
    record. Repeated rows are written as often as they occur.
    """
    store_of(folder)
    plain = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "utf-8").alias("payload"))
    known = sharded(plain, shard_bytes)
    prints = known.select("shard", "page_id", F.sha1("payload").alias("print"))
    latest = prints.groupBy("print").agg(F.max("page_id").alias("stored_in"))
    revisits = join_split(prints, latest, "print", spread_by="page_id").where("stored_in != page_id")
    # a page's row follows those that say where its payload is stored, so pages are shuffled once and joined with nothing
    placed = (known.unionByName(revisits, allowMissingColumns=True)
              .select("shard", "page_id", "url", "payload", "print", "stored_in").withColumn("is_page", F.col("payload").isNotNull())
              .repartition("shard").sortWithinPartitions("shard", "page_id", "is_page", "url"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, number, current, stored_at = None, 0, None, {}
        for batch in batches:
            for shard, page_id, url, payload, mark, stored_in, is_page in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if page_id != current:
                    current, stored_at = page_id, {}
                if not is_page:
                    stored_at[mark] = stored_in
                    continue
                if file and (shard != file.shard or file.bytes >= file_bytes):
                    number = number + 1 if shard == file.shard else 0
                    yield file.close()
                    file = None
                file = file or _File(folder, shard, number)
                file.add(page_record(page_id, url, payload, stored_at.get(hashlib.sha1(payload).hexdigest()) if stored_at else None))
        if file:
            yield file.close()

    placed.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """(fields, block) of every record of an open archive file."""
    with gzip.GzipFile(fileobj=stream) as file:
        while line := file.readline():
            if line.strip() != b"WARC/1.1":
                raise ValueError(f"not a record: {line[:40]!r}")
            fields = {}
            while line := file.readline().rstrip(b"\r\n"):
                name, _, value = line.decode().partition(": ")
                fields[name] = value
            block = file.read(int(fields["Content-Length"]))
            file.read(4)
            yield fields, block


def _page_of(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.lstrip("-").isdigit() else None


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each page record of the archive in ``folder``; each file is read by one task.

    A response's payload must have the digest that its record states.
    """
    files = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").select("file")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = store_of(folder)
        for name in (n for batch in batches for n in batch.column(0).to_pylist()):
            rows = []
            with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                for fields, block in records(stream):
                    if fields["WARC-Type"] == "warcinfo":
                        continue
                    head, _, payload = block.partition(b"\r\n\r\n")
                    size = int(head.rpartition(b"Content-Length: ")[2])
                    stated = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    if fields["WARC-Type"] == "response" and (digest(payload) != stated or len(payload) != size):
                        raise ValueError(f"{name}: damaged record {fields['WARC-Record-ID']}")
                    rows.append((_page_of(fields["WARC-Record-ID"]), size, stated, fields["WARC-Type"], _page_of(fields.get("WARC-Refers-To"))))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                  names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return files.repartition(max(1, min(files.count(), MOST_READERS))).mapInArrow(read, READ)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The stored pages written as an archive in the cluster's shared folder and read back."""
    path = spark._jvm.org.apache.hadoop.fs.Path(work_dir(spark, "warc"))
    path = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()
    write_archive(read_table(spark, folder, "pages"), path)
    return read_archive(spark, path)

"""Web archives: pages as WARC records in compressed files whose content depends on the pages alone.

Pages are range-sorted by page_id. A range holds a fixed share of the pages,
found from their ids and total size, so it is the same on every cluster, and a
task writes it as one or more files, starting a new one when a file's compressed
size reaches the limit. All headers and digests are made anew. Of pages with
equal payloads, that with the largest page_id holds the payload and the others
are revisit records that refer to it.

Tasks write under temporary names. Once Spark has settled on one attempt of
every task, that attempt's files get their final names, and the manifest that
lists them is written last. A reader goes by the manifest, so it never sees a
file of a failed task or of a run that did not end; such a run can be repeated.

Null html counts as empty, and a null url as ``about:blank``. Rows that repeat a
page_id are records of their own; if they repeat its payload too, one of them
holds it. A null page_id comes before all others. Columns other than page_id,
url and html are not archived. An empty table gives an empty manifest.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import urllib.parse
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.llm.rows import join_shared, saved
from pomona.sources.stores import store_of

FILE_BYTES = 1 << 30
"""Compressed size at which a new file begins."""

RANGES, RANGE_BYTES, MOST_RANGE_BYTES = 256, 4 << 20, 4 << 30
"""Pages are cut into this many ranges, as long as the payload of a range lies between the two sizes."""

SAMPLED = 32
"""Page ids looked at per range to find where it begins."""

UNKNOWN_DATE = "1970-01-01T00:00:00Z"
NO_ID = -(1 << 63)

_MANIFEST = "file string, temporary string, records long, bytes long, sha256 string"
_RECORDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
_RECORDS_DDL = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def _sha1(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _name(page_id: int) -> str:
    return f"<urn:page:{'' if page_id == NO_ID else page_id}>"


def _page_of(name: str) -> int | None:
    number = name.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _record(kind: str, fields: dict[str, str], block: bytes) -> bytes:
    """One record as a gzip member of its own, so that readers can start at any record."""
    head = {"WARC-Type": kind} | fields | {"WARC-Block-Digest": "sha1:" + _sha1(block), "Content-Length": str(len(block))}
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(text.encode() + block + b"\r\n\r\n") + packer.flush()


def page_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A page as a response record, or as a revisit of the page that holds the same payload."""
    target = urllib.parse.quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else "about:blank"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {"WARC-Record-ID": _name(page_id), "WARC-Date": date, "WARC-Target-URI": target, "WARC-Payload-Digest": "sha1:" + _sha1(payload), "Content-Type": "application/http; msgtype=response"}
    if refers_to is None:
        return _record("response", fields, http + payload)
    fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": _name(refers_to)}
    return _record("revisit", fields, http)


class _Shard:
    """A file being written under a temporary name."""

    def __init__(self, folder: str, temporary: str, name: str, date: str):
        store, path = store_of(f"{folder}/{temporary}")
        self.row = {"file": name, "temporary": f"{temporary}/{TaskContext.get().taskAttemptId()}-{name}", "records": 0, "bytes": 0}
        store.create_dir(path, recursive=True)
        self.out, self.digest = store.open_output_stream(store_of(f"{folder}/{self.row['temporary']}")[1], compression=None), hashlib.sha256()
        about = f"software: pomona\r\nformat: WARC File Format 1.1\r\n".encode()
        self.add(_record("warcinfo", {"WARC-Record-ID": f"<urn:file:{name}>", "WARC-Date": date, "WARC-Filename": name, "Content-Type": "application/warc-fields"}, about), 0)

    def add(self, record: bytes, pages: int = 1) -> None:
        self.out.write(record)
        self.digest.update(record)
        self.row["records"] += pages
        self.row["bytes"] += len(record)

    def closed(self) -> pa.RecordBatch:
        self.out.close()
        return pa.RecordBatch.from_pylist([self.row | {"sha256": self.digest.hexdigest()}])


def _written(folder: str, temporary: str, file_bytes: int, date: str):
    """Write sorted rows. What a page refers to comes in rows just before the page."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, part, number, page, known = None, None, 0, None, {}
        for b in batches:
            for row_part, page_id, digest, refers_to, url, html in zip(*(b[c].to_pylist() for c in ("part", "page_id", "digest", "refers_to", "url", "html"))):
                if page_id != page:
                    page, known = page_id, {}
                if digest is not None:
                    known[digest] = refers_to
                    continue
                if shard and (row_part != part or shard.row["bytes"] >= file_bytes):
                    yield shard.closed()
                    shard = None
                if row_part != part:
                    part, number = row_part, 0
                if shard is None:
                    shard = _Shard(folder, temporary, f"pages-{part:06d}-{number:04d}.warc.gz", date)
                    number += 1
                payload = (html or "").encode()
                own = hashlib.sha1(payload).hexdigest()
                shard.add(page_record(page_id, url, payload, known.get(own), date))
                if own in known and known[own] is None:
                    known[own] = page_id  # the holder's row is written: rows that repeat it refer to it
        if shard:
            yield shard.closed()

    return run


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, least_bytes: int = 0, date: str = UNKNOWN_DATE) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) below ``folder`` and return the manifest: one row per file.

    Equal payloads of fewer than ``least_bytes`` bytes are stored each time.
    ``date`` is the capture date of all records.
    """
    spark = pages.sparkSession
    html = F.coalesce(pages["html"], F.lit(""))
    rows = pages.select(F.coalesce(pages["page_id"].cast("long"), F.lit(NO_ID)).alias("page_id"), pages["url"].alias("url"), html.alias("html"))
    payloads = saved(rows.select("page_id", F.sha1(F.encode("html", "UTF-8")).alias("digest"), F.octet_length("html").alias("size")))
    groups = payloads.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("size").alias("n"))
    copies = join_shared(payloads.where(F.col("size") >= least_bytes), saved(groups.where("n > 1")), "digest", "n").where("holder is not null")
    copies = copies.select("page_id", "digest", F.when(F.col("holder") != F.col("page_id"), F.col("holder")).alias("refers_to"))
    total = payloads.agg(F.sum("size")).first()[0] or 0
    ranges = max(1, -(-total // min(max(total // RANGES, RANGE_BYTES), MOST_RANGE_BYTES)))
    # The ids with the smallest hashes are a random sample, but the same one each time.
    sample = payloads.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLED * ranges).toArrow()["page_id"].to_numpy()
    starts = np.unique(np.sort(sample)[SAMPLED::SAMPLED])

    @F.pandas_udf("int")
    def part(page_id: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, page_id.to_numpy(), "right").astype(np.int32))

    nothing = lambda *names: [F.lit(None).cast("long" if n == "refers_to" else "string").alias(n) for n in names]
    both = rows.select("page_id", *nothing("digest", "refers_to"), "url", "html").union(copies.select("page_id", "digest", "refers_to", *nothing("url", "html")))
    ordered = both.withColumn("part", part("page_id")).repartition(len(starts) + 1, "part").sortWithinPartitions("part", "page_id", F.col("digest").isNull(), "html", "url")
    temporary = f"_writing-{uuid.uuid4().hex}"
    written = saved(ordered.mapInArrow(_written(folder, temporary, file_bytes, date), _MANIFEST))

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Give files their final names. A repeated task finds some of them renamed."""
        for b in batches:
            for row in b.to_pylist():
                store, source = store_of(f"{folder}/{row['temporary']}")
                if store.get_file_info(source).is_file:
                    store.move(source, store_of(f"{folder}/{row['file']}")[1])
            yield b

    written.mapInArrow(named, _MANIFEST).drop("temporary").write.mode("overwrite").parquet(f"{folder}/manifest")
    store, path = store_of(f"{folder}/{temporary}")
    if total or written.count():
        store.delete_dir(path)  # what failed attempts of this run have left
    return spark.read.parquet(f"{folder}/manifest")


def records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """The named fields and the block of each record of an uncompressed stream."""
    while line := stream.readline():
        if not line.startswith(b"WARC/1."):
            raise ValueError(f"not the start of a record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline().decode().rstrip("\r\n")):
            name, _, value = line.partition(": ")
            fields[name] = value
        block = stream.read(int(fields["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n" or fields["WARC-Block-Digest"] != "sha1:" + _sha1(block):
            raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
        yield fields, block


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per page in the archives that the manifest lists: page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload.

    Revisit records have no payload, but the size and digest of the full one.
    A damaged record is an error. Without ``payloads`` that column is null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for name in b["file"].to_pylist():
                store, path = store_of(f"{folder}/{name}")
                rows, size = [], 0
                with store.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for fields, block in records(stream):
                        kind = fields["WARC-Type"]
                        if kind == "warcinfo":
                            continue
                        http, _, payload = block.partition(b"\r\n\r\n")
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        if kind == "response" and digest != _sha1(payload):
                            raise ValueError(f"payload of {fields['WARC-Record-ID']} is damaged")
                        full = int(http.rpartition(b"Content-Length: ")[2])
                        refers_to = _page_of(fields["WARC-Refers-To"]) if kind == "revisit" else None
                        kept = payload if payloads and kind == "response" else None
                        rows.append((_page_of(fields["WARC-Record-ID"]), urllib.parse.unquote(fields["WARC-Target-URI"]), kind, refers_to, full, digest, kept))
                        size += len(kept or b"") + 100
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _RECORDS)], schema=_RECORDS)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _RECORDS)], schema=_RECORDS)

    files = spark.read.parquet(f"{folder}/manifest").select("file")
    return files.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "file").mapInArrow(run, _RECORDS_DDL)

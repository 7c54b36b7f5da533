"""Web archives (WARC) packed in ZIP files: written by tasks, read by byte ranges.

A package holds ``archive/data.warc`` and ``indexes/index.cdxj``, both stored without
compression, so a record can be read straight from the package. Reading parses the
ZIP directory (with its 64-bit form), takes the record ranges from the index and
fetches only those ranges. Any store that pyarrow can open serves as folder.

Every task writes packages of its own under new names and reports them; only reported
packages are read, so repeated tasks leave unread files but no double records.

Defined results: null pages are empty; of equal pages of at least ``least`` bytes the
one with the largest id is kept and the others refer to it; rows that repeat its id
and content are kept too; a null id never becomes the kept one.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import json
import re
import struct
import uuid
import zipfile

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vlake.llm.sketch import repeated_keys

DATA, INDEX = "archive/data.warc", "indexes/index.cdxj"
READ_BYTES = 4 << 20  # neighbouring records are fetched together up to this size
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"


def with_originals(pages: DataFrame, least: int = 1000) -> DataFrame:
    """Add ``refers_to`` to ``page_id``, ``url``, ``html``: the page that keeps the same content, if another does.

    A sketch of all contents tells which may occur twice; only those pages are shuffled.
    """
    spark, digest = pages.sparkSession, F.sha1(F.col("html").cast("binary"))
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    large = pages.where(F.octet_length("html") >= least)
    key = F.conv(F.left(digest, F.lit(15)), 16, 10).cast("long")
    cells = 1 << min(28, max(20, (8 * pages.count()).bit_length()))  # two bits each, 64 MB at most
    sketch = spark.sparkContext.broadcast(repeated_keys(
        large.select(key.alias("key")), lambda batches: (b.column("key").to_numpy().view(np.uint64) for b in batches), cells=cells))

    @F.pandas_udf("boolean")
    def may_repeat(keys: pd.Series) -> pd.Series:
        return pd.Series(sketch.value.may_repeat(keys.to_numpy().view(np.uint64)))

    marked = pages.withColumn("several", (F.octet_length("html") >= least) & may_repeat(key))
    several = marked.where("several").drop("several").withColumn("digest", digest)
    kept = several.groupBy("digest").agg(F.max("page_id").alias("kept"))
    referring = several.join(kept, "digest").select(
        "page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("kept")), F.col("kept")).alias("refers_to"))
    return marked.where("not several").select("page_id", "url", "html", F.lit(None).cast(pages.schema["page_id"].dataType).alias("refers_to")).unionByName(referring)


def _record(page_id, url, payload: bytes, refers_to, date: str) -> bytes:
    name = lambda i: f"<urn:x-page:{'' if i is None else i}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": name(page_id), "WARC-Date": date}
    if url is not None:
        head["WARC-Target-URI"] = re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to is not None:
        head |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": name(refers_to)}
    head |= {"WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
             "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n").encode() + block + b"\r\n\r\n"


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id``, ``url``, ``html``, ``refers_to`` into packages; one row (``path``, ``records``) for each."""
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        store, base = FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        path, index, at, package = f"{base}/{uuid.uuid4().hex}.wacz", [], 0, None
        for batch in batches:
            for row in batch.to_pylist():
                if package is None:
                    out = store.open_output_stream(path)
                    package = zipfile.ZipFile(out, "w", zipfile.ZIP_STORED)
                    data = package.open(DATA, "w", force_zip64=True)
                record = _record(row["page_id"], row["url"], row["html"].encode(), row["refers_to"], date)
                data.write(record)
                index.append(json.dumps({"offset": at, "length": len(record)}))
                at += len(record)
        if package is not None:
            data.close()
            package.writestr(INDEX, "\n".join(index))
            package.close()
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": pa.array([len(index)], pa.int64())})

    return pages.select("page_id", "url", "html", "refers_to").mapInArrow(write, "path string, records long")


def members(file, size: int) -> dict[str, tuple[int, int]]:
    """Where the stored members of a ZIP file lie: name to offset and length of their bytes."""
    tail_at = max(0, size - 65_557 - 20)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file")
    count, length, start = struct.unpack("<HII", tail[end + 10:end + 20])
    if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":
        (at,) = struct.unpack("<Q", tail[end - 12:end - 4])
        count, length, start = struct.unpack("<QQQ", file.read_at(56, at)[32:56])
    directory, found, at = file.read_at(length, start), {}, 0
    for _ in range(count):
        method, = struct.unpack("<H", directory[at + 10:at + 12])
        packed, whole, name_len, extra_len, note_len = struct.unpack("<IIHHH", directory[at + 20:at + 34])
        (local,) = struct.unpack("<I", directory[at + 42:at + 46])
        name = directory[at + 46:at + 46 + name_len].decode()
        extra = directory[at + 46 + name_len:at + 46 + name_len + extra_len]
        while len(extra) >= 4:
            kind, n = struct.unpack("<HH", extra[:4])
            if kind == 1:  # 64-bit values of the fields that are full, in this order
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[4:4 + n // 8 * 8]))
                whole = next(wide) if whole == 0xFFFFFFFF else whole
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                local = next(wide) if local == 0xFFFFFFFF else local
            extra = extra[4 + n:]
        if method == 0:
            local_name, local_extra = struct.unpack("<HH", file.read_at(4, local + 26))
            found[name] = (local + 30 + local_name + local_extra, packed)
        at += 46 + name_len + extra_len + note_len
    return found


def _parse(record: bytes) -> tuple:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(m[1]) if (m := re.search(r"urn:x-page:(-?\d+)>", fields.get(name, ""))) else None
    length = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1])
    told = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    kind = fields["WARC-Type"]
    if kind == "response" and (hashlib.sha1(payload).hexdigest() != told or len(payload) != length):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return page("WARC-Record-ID"), fields.get("WARC-Target-URI"), kind, page("WARC-Refers-To"), length, told


def read_packages(packages: DataFrame, folder: str) -> DataFrame:
    """The records of the packages in column ``path``; payloads are checked against their digests."""
    names = [x.split()[0] for x in RECORD.split(", ")]

    def read(batches):
        store, _ = FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with store.open_input_file(path) as file:
                    inside = members(file, file.size())
                    (start, _), (index_at, index_len) = inside[DATA], inside[INDEX]
                    ranges = [(x["offset"], x["length"]) for x in map(json.loads, file.read_at(index_len, index_at).decode().split("\n"))]
                    while ranges:
                        n = 1
                        while n < len(ranges) and ranges[n][0] + ranges[n][1] - ranges[0][0] <= READ_BYTES:
                            n += 1
                        own, ranges = ranges[:n], ranges[n:]
                        first = own[0][0]
                        data = file.read_at(own[-1][0] + own[-1][1] - first, start + first)
                        rows = zip(*(_parse(data[a - first:a - first + b]) for a, b in own))
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(rows, TYPES)], names)

    return packages.select("path").mapInArrow(read, RECORD)


TYPES = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()]

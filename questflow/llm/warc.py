"""WARC archives written and read as a table of record chunks.

A page becomes one WARC record, and an oversized payload a run of segment records (a first
segment and continuations), so neither side ever builds a whole oversized record.  Each chunk
carries the byte count and SHA-256 digest of the payload up to its end; the last chunk's are
those of the payload.  Files go through Spark's own text writer, with the record end as line
separator, so an archive can lie in any store that Spark writes to.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questflow.operators.joins import checked_small

#: Characters of payload in one segment record.
CHUNK_CHARACTERS = 1 << 20
#: Smaller payloads are always stored, never replaced by a reference.
REVISIT_BYTES = 100
#: Payload bytes of one archive file, which a reading task holds compressed.
FILE_BYTES = 64 << 20
RECORD_END = "\r\n\r\n"
#: The WARC standard's name for revisits that are found by their payload digest.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK_SCHEMA = "page_id long, record_type string, refers_to long, chunk int, payload binary, payload_bytes long, payload_digest string, last boolean"


def with_revisits(pages: DataFrame, id_col: str = "page_id", url: str = "url", payload: str = "html") -> DataFrame:
    """``page_id, url, html, digest, bytes, refers_to``: equal payloads refer to the smallest id.

    Only payloads of at least ``REVISIT_BYTES`` are compared.  A null payload is empty.  Rows
    that repeat the smallest id of a payload are all stored in full.
    """
    body = F.coalesce(pages[payload], F.lit(""))
    rows = pages.select(pages[id_col].alias("page_id"), pages[url].alias("url"), body.alias("html"), F.sha2(body, 256).alias("digest"), F.octet_length(body).cast("long").alias("bytes"))
    repeated = rows.where(F.col("bytes") >= REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    marked = rows.join(checked_small(repeated.where("n > 1").drop("n")), "digest", "left")
    return marked.withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))).drop("first")


def _header(kind: str, page_id, url: str | None, length: int, more: dict) -> str:
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:page:{'' if pd.isna(page_id) else int(page_id)}>", "WARC-Date": "1970-01-01T00:00:00Z"}
    if url:
        fields["WARC-Target-URI"] = quote(url, safe="!#$%&'()*+,/:;=?@[]~")
    fields |= more | {"Content-Type": "text/html; charset=utf-8", "Content-Length": length}
    return "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"


def _records(page_id, url: str | None, html: str, digest: str, size: int, refers_to) -> Iterator[str]:
    """The page's WARC records, without the separators that follow them."""
    if not pd.isna(refers_to):
        yield _header("revisit", page_id, url, 0, {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{int(refers_to)}>", "WARC-Payload-Digest": f"sha256:{digest}", "Payload-Length": size})
        return
    so_far, done = hashlib.sha256(), 0
    for chunk, start in enumerate(range(0, max(len(html), 1), CHUNK_CHARACTERS)):
        text = html[start : start + CHUNK_CHARACTERS]
        data = text.encode("utf-8")
        so_far.update(data)
        done += len(data)
        more = {"WARC-Segment-Number": chunk + 1, "Digest-So-Far": f"sha256:{so_far.hexdigest()}"}
        if chunk:
            page = "" if pd.isna(page_id) else int(page_id)
            more |= {"WARC-Record-ID": f"<urn:page:{page}:segment:{chunk + 1}>", "WARC-Segment-Origin-ID": f"<urn:page:{page}>"}
        if start + CHUNK_CHARACTERS >= len(html):
            more |= {"WARC-Segment-Total-Length": done}
        yield _header("continuation" if chunk else "response", page_id, url, len(data), more) + text


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url: str = "url", payload: str = "html") -> None:
    """Write one WARC record per row of ``pages`` as gzip files in the new folder ``path``."""
    rows = with_revisits(pages, id_col, url, payload)
    rows = rows.withColumn("html", F.when(F.col("refers_to").isNull(), F.col("html")))
    total = pages.select(F.sum(F.octet_length(payload)).alias("n")).first()["n"] or 0

    def serialise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in zip(*(batch[c] for c in ("page_id", "url", "html", "digest", "bytes", "refers_to"))):
                for record in _records(*row):
                    yield pd.DataFrame({"value": [record]})

    spread = rows.repartition(max(1, math.ceil(total / FILE_BYTES), pages.sparkSession.sparkContext.defaultParallelism))
    spread.mapInPandas(serialise, "value string").write.text(path, compression="gzip", lineSep=RECORD_END)


def _parsed(blob: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and content of each record of one gzip file, inflated piece by piece."""
    inflater, buffer, packed = zlib.decompressobj(31), bytearray(), memoryview(blob)
    at = 0

    def more() -> bool:
        nonlocal inflater, at
        if at >= len(packed):
            return False
        piece = packed[at : at + (1 << 16)]
        buffer.extend(inflater.decompress(piece))
        at += len(piece) - len(inflater.unused_data)
        if inflater.eof:
            inflater = zlib.decompressobj(31)
        return True

    while True:
        while (end := buffer.find(b"\r\n\r\n")) < 0:
            if not more():
                return
        fields = dict(line.split(": ", 1) for line in buffer[:end].decode("utf-8").split("\r\n")[1:])
        stop = end + 4 + int(fields["Content-Length"])
        while len(buffer) < stop + 4:
            if not more():
                raise ValueError("the archive ends inside a record")
        yield fields, bytes(buffer[end + 4 : stop])
        del buffer[: stop + 4]


def _number(urn: str | None) -> int | None:
    value = (urn or "").strip("<>").rpartition(":")[2]
    return int(value) if value else None


def read_archive(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The chunk table of the archives in ``path``: a row per segment, ``last`` on a record's final one.

    The digest of every payload is computed anew while reading; one that differs from the
    archive's own raises an error.  ``payload=False`` leaves the chunks' bytes null.
    """

    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for blob in batch["content"]:
                rows, so_far, done, held = [], hashlib.sha256(), 0, 0
                for fields, data in _parsed(blob):
                    page = _number(fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"]))
                    if fields["WARC-Type"] == "revisit":
                        digest = fields["WARC-Payload-Digest"].partition(":")[2]
                        rows.append((page, "revisit", _number(fields["WARC-Refers-To"]), 0, None, int(fields["Payload-Length"]), digest, True))
                        continue
                    if fields["WARC-Type"] == "response":
                        so_far, done = hashlib.sha256(), 0
                    so_far.update(data)
                    done += len(data)
                    if fields["Digest-So-Far"] != f"sha256:{so_far.hexdigest()}":
                        raise ValueError(f"page {page}: the payload differs from its digest")
                    last = "WARC-Segment-Total-Length" in fields
                    rows.append((page, "response", None, int(fields["WARC-Segment-Number"]) - 1, data if payload else None, done, so_far.hexdigest(), last))
                    held += len(data) if payload else 100
                    if held > 4 * CHUNK_CHARACTERS:
                        yield _frame(rows)
                        rows, held = [], 0
                yield _frame(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(chunks, CHUNK_SCHEMA)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    names = [field.split()[0] for field in CHUNK_SCHEMA.split(", ")]
    return pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})


def records(chunks: DataFrame) -> DataFrame:
    """One row per record: its last chunk, which has the whole payload's size and digest."""
    return chunks.where("last").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

"""Web archives: write pages as WARC records, give every record its own gzip member, and read archives back.

Spark writes an archive as one gzip stream, which can only be read from its
start. The normaliser inflates that stream once, piece by piece, writes every
record as a member of its own, and beside the archive an index of the members'
offsets, so that a reader can go straight to one record.

An archive is rewritten by one task under a name of that attempt. Only names
that the committed result lists are read, so files left by a lost executor do
no harm.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseledger import session

_END = b"\r\n\r\n"
_CHUNK = 1 << 20
#: Bytes of payloads in one batch that a reader hands to Spark.
_BATCH = 8 << 20
_RECORD = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
           "payload_bytes bigint, payload binary")


def _lines(*fields: tuple[str, Column | str]) -> Column:
    """Header lines, without those whose value is null."""
    return F.concat(*(F.coalesce(F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value.cast("string"), F.lit("\r\n")),
                                 F.lit("")) for name, value in fields))


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")), F.lit(">"))


def with_revisits(pages: DataFrame, least_bytes: int = 1000, id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """The columns ``id``, ``url``, ``payload``, ``digest`` and ``refers_to`` of every page.

    Of equal payloads of ``least_bytes`` or more, the one with the largest id is
    kept and the others refer to it; rows that repeat that id are kept as well.
    """
    rows = pages.select(F.col(id_column).alias("id"), F.col("url"), F.coalesce(html_column, F.lit("")).alias("payload")).withColumn(
        "digest", F.sha1(F.col("payload").cast("binary")))
    kept = (rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
            .agg(F.max("id").alias("largest"), F.count("*").alias("copies")).where("copies > 1").select("digest", "largest"))
    other = ~F.col("id").eqNullSafe(F.col("largest")) & (F.octet_length("payload") >= least_bytes)
    return rows.join(kept, "digest", "left").select("id", "url", "payload", "digest", F.when(other, F.col("largest")).alias("refers_to"))


def write_streams(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write the rows of :func:`with_revisits` as WARC 1.1 records, each file a single gzip stream."""
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload").cast("string"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    fields = _lines(
        ("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        ("WARC-Record-ID", _record_id(F.col("id"))),
        ("WARC-Date", date),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "%20")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        ("WARC-Profile", F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        ("WARC-Refers-To", F.when(revisit, _record_id(F.col("refers_to")))),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", F.octet_length("block")))
    (pages.withColumn("block", block).select(F.concat(F.lit("WARC/1.1\r\n"), fields, F.lit("\r\n"), F.col("block")).alias("value"))
     .write.option("compression", "gzip").option("lineSep", "\r\n\r\n").text(path))


def inflated(content: bytes) -> Iterator[bytes]:
    """The bytes of a gzip file of one or many members, in pieces."""
    view, at, more = memoryview(content), 0, False
    stream = zlib.decompressobj(31)
    while at < len(view) or more:
        piece = stream.unconsumed_tail
        if not piece and not more:
            piece = view[at:at + _CHUNK]
            at += len(piece)
        out = stream.decompress(piece, 4 * _CHUNK)
        yield out
        more = bool(stream.unconsumed_tail) or len(out) == 4 * _CHUNK
        if stream.eof:
            at -= len(stream.unused_data)
            stream, more = zlib.decompressobj(31), False


def records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record in a gzip file."""
    held = bytearray()
    pieces = inflated(content)

    def fill(n: int) -> bool:
        while len(held) < n:
            piece = next(pieces, None)
            if piece is None:
                return False
            held.extend(piece)
        return True

    while fill(1):
        looked = 0
        while (end := held.find(_END, looked)) < 0:
            looked = max(0, len(held) - len(_END))
            if not fill(len(held) + 1):
                raise ValueError("an archive ends inside a record's header")
        version, *lines = bytes(held[:end]).decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        start = end + len(_END)
        end = start + int(fields["content-length"])
        if not fill(end + len(_END)):
            raise ValueError("an archive ends inside a record")
        yield fields, bytes(held[start:end])
        del held[:end + len(_END)]


def _member(fields: dict[str, str], block: bytes, level: int) -> bytes:
    packer = zlib.compressobj(level, zlib.DEFLATED, 31)
    head = "".join(["WARC/1.1\r\n", *(f"{name}: {value}\r\n" for name, value in fields.items()), "\r\n"]).encode()
    return packer.compress(head + block + _END) + packer.flush()


def normalise(spark: SparkSession, source: str, target: str, level: int = 3) -> DataFrame:
    """Rewrite each gzip archive under ``source`` into ``target`` with a member per record; one row per archive.

    The row has ``archive``, ``index`` (a file of JSON lines with each record's
    id, offset and length in the archive) and ``n_records``. An archive is one
    task's work, so write archives of a moderate size. ``target`` must be a
    folder that executors reach under the same name.
    """
    def rewritten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                store, folder = fs.FileSystem.from_uri(target)
                store.create_dir(folder, recursive=True)
                name = f"{os.path.basename(path).split('.')[0]}-{TaskContext.get().taskAttemptId()}.warc.gz"
                offset, entries = 0, []
                with store.open_output_stream(f"{folder}/{name}", compression=None) as out:
                    for fields, block in records(content.as_buffer()):
                        member = _member(fields, block, level)
                        out.write(member)
                        entries.append(json.dumps({"record_id": fields.get("warc-record-id"), "offset": offset, "length": len(member)}))
                        offset += len(member)
                with store.open_output_stream(f"{folder}/{name}.idx", compression=None) as out:
                    out.write("".join(f"{e}\n" for e in entries).encode())
                yield pa.RecordBatch.from_pylist([{"archive": f"{target}/{name}", "index": f"{target}/{name}.idx", "n_records": len(entries)}])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).where("length > 0")
    return session.cut_lineage(files.select("path", "content").mapInArrow(rewritten, "archive string, index string, n_records bigint"))


def _read(fields: dict[str, str], block: bytes) -> dict:
    head, _, payload = block.partition(_END)
    http = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in head.decode().split("\r\n"))}
    return {"record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"), "target_uri": fields.get("warc-target-uri"),
            "refers_to": fields.get("warc-refers-to"), "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:"),
            "payload_bytes": int(http.get("content-length", len(payload))), "payload": payload}


def read_archives(spark: SparkSession, archives: list[str]) -> DataFrame:
    """Every record of the given archives; a revisit's payload is empty, its digest and bytes are those of the full one."""
    names = ["record_id", "record_type", "target_uri", "refers_to", "payload_digest", "payload_bytes", "payload"]
    schema = pa.schema([(n, pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string()) for n in names])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for fields, block in records(content.as_buffer()):
                    rows.append(_read(fields, block))
                    held += len(block)
                    if held >= _BATCH:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    if not archives:
        return spark.createDataFrame([], _RECORD)
    return spark.read.format("binaryFile").load(archives).select("content").mapInArrow(found, _RECORD)


def archive_pages(pages: DataFrame, path: str | None = None, least_bytes: int = 1000) -> DataFrame:
    """Write all pages as normalised archives under ``path`` and return the table of archives.

    ``pages`` has ``page_id``, ``url`` and ``html``; null html is an empty
    payload, a null url is left out, a null id is written as ``none``. By
    default the archives go to a new folder under ``spark.checkpoint.dir``.
    """
    spark = pages.sparkSession
    path = path or session.scratch_path(spark, "archives")
    write_streams(with_revisits(pages, least_bytes), f"{path}/streams")
    return normalise(spark, f"{path}/streams", f"{path}/records")

"""Web archives: write records, normalise whole-file gzip streams, read by offset.

Crawl archives often arrive as one gzip stream per file, which can only be
read from the start.  The normaliser inflates such a stream once and writes
every record as a gzip member of its own, with a sidecar index of offsets, so
that any record can be read alone.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = b"\r\n\r\n"
BLOCK = 1 << 20
GZIP = 31  # zlib's window setting for gzip headers
INDEX_SCHEMA = "archive string, offset bigint, length bigint, record_id string, record_type string"
RECORD_SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, "
                 "payload_bytes bigint, payload_digest string, payload binary")


def _header(*pairs: tuple[str, Column | str]) -> Column:
    """Header lines; a pair whose value is null is left out, and line breaks in values are removed."""
    lines = [F.concat(F.lit(f"{name}: "), F.regexp_replace(v if isinstance(v, Column) else F.lit(v), r"[\r\n]+", " "),
                      F.lit("\r\n")) for name, v in pairs]
    return F.concat(*[F.coalesce(line, F.lit("")) for line in lines])


def mark_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Append payload_digest (hex SHA-1), payload_bytes and refers_to to pages (record_id, payload).

    Of the records that share a payload of at least ``least_bytes`` bytes, the
    one with the largest record_id keeps it, and the others refer to it.  All
    rows with that id keep theirs, and so does every row of a payload whose
    records have no id.  Digests are counted before payloads are joined to
    them, so a payload that very many pages share is one row on that side.
    """
    hashed = pages.withColumns({"payload_digest": F.sha1(F.col("payload").cast("binary")),
                                "payload_bytes": F.octet_length("payload").cast("bigint")})
    shared = (hashed.filter(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
              .agg(F.max("record_id").alias("kept_id"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    return (hashed.join(shared, "payload_digest", "left")
            .withColumn("refers_to", F.when(~F.col("kept_id").eqNullSafe(F.col("record_id")), F.col("kept_id")))
            .drop("kept_id"))


def write_archives(records: DataFrame, folder: str, date: str) -> None:
    """Write records as archives, each a single gzip stream.

    Takes record_id, target_uri, payload (text), payload_digest, payload_bytes
    and refers_to.  A record with refers_to becomes a revisit: it holds the
    HTTP header, which states the payload's length, but not the payload.  Spark's
    text writer puts out the files, with the end mark of a record between lines.
    """
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), _header(
        ("Content-Type", "text/html; charset=utf-8"), ("Content-Length", F.col("payload_bytes").cast("string"))),
        F.lit("\r\n"))
    body = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    warc = F.concat(F.lit("WARC/1.1\r\n"), _header(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")), ("WARC-Date", date),
        ("WARC-Record-ID", F.concat(F.lit("<urn:record:"), F.coalesce(F.col("record_id").cast("string"), F.lit("")), F.lit(">"))),
        ("WARC-Target-URI", F.col("target_uri")),
        ("WARC-Refers-To", F.concat(F.lit("<urn:record:"), F.col("refers_to").cast("string"), F.lit(">"))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", F.octet_length("body").cast("string"))), F.lit("\r\n"), F.col("body"))
    (records.withColumn("body", body).select(warc.alias("value"))
     .write.option("compression", "gzip").option("lineSep", END.decode()).text(folder))


def archive_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Paths of the archives in a folder, without reading them."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
            .filter("length > 0").select("path"))


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path within it; Spark writes local paths with one slash after ``file:``."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = path[len("file:"):]
    return fs.FileSystem.from_uri(path)


class _Inflated:
    """Bytes of a gzip file, inflated block by block; files of several members are one stream."""

    def __init__(self, source):
        self.source, self.inflate, self.held, self.at = source, zlib.decompressobj(GZIP), b"", 0

    def _more(self) -> bool:
        rest = self.inflate.unused_data if self.inflate.eof else self.inflate.unconsumed_tail
        rest = rest or self.source.read(BLOCK)
        if not rest:
            return False
        if self.inflate.eof:
            self.inflate = zlib.decompressobj(GZIP)
        self.held = self.held[self.at:] + self.inflate.decompress(rest, 4 * BLOCK)
        self.at = 0
        return True

    def until(self, mark: bytes) -> bytes | None:
        """Everything up to and including ``mark``; None when the stream ends before it."""
        while (end := self.held.find(mark, self.at)) < 0:
            if not self._more():
                return None
        out, self.at = self.held[self.at:end + len(mark)], end + len(mark)
        return out

    def take(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes, in blocks."""
        while size:
            if self.at == len(self.held) and not self._more():
                raise EOFError("the archive ends inside a record")
            part = self.held[self.at:self.at + size]
            self.at += len(part)
            size -= len(part)
            if part:
                yield part


def parse_header(block: bytes) -> dict[str, str]:
    """Fields of a header block by lower-case name."""
    pairs = (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs if name}


def _record_id(value: str | None) -> str | None:
    return value.removeprefix("<urn:record:").removesuffix(">") or None if value else None


def normalise_archive(path: str, folder: str) -> str:
    """Rewrite one archive with a gzip member per record; returns the path of its sidecar index.

    The names hold a random part, so a repeated attempt of a task never
    touches the files of another.  At most one block of a record is in memory.
    """
    store, source = _open(path)
    target_store, target = _open(folder)
    base = f"{posixpath.basename(path).split('.')[0]}-{uuid.uuid4().hex}"
    archive = f"{folder}/{base}.warc.gz"
    with (store.open_input_stream(source, compression=None) as raw,
          target_store.open_output_stream(f"{target}/{base}.warc.gz", compression=None) as out,
          target_store.open_output_stream(f"{target}/{base}.idx", compression=None) as index):
        stream, offset = _Inflated(raw), 0
        while (header := stream.until(END)) is not None:
            fields = parse_header(header.lstrip(b"\r\n"))
            member = zlib.compressobj(6, zlib.DEFLATED, GZIP)
            length = out.write(member.compress(header.lstrip(b"\r\n"))) or 0
            for part in stream.take(int(fields["content-length"])):
                length += out.write(member.compress(part)) or 0
            length += out.write(member.compress(END) + member.flush()) or 0
            stream.until(END)
            length = out.tell() - offset
            index.write("\t".join([archive, str(offset), str(length), _record_id(fields.get("warc-record-id")) or "",
                                   fields.get("warc-type", "")]).encode() + b"\n")
            offset += length
    return f"{folder}/{base}.idx"


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Normalise every archive of ``archives`` (path) into ``folder``; returns the record index.

    ``folder`` must be on storage that all workers share.  The list of
    finished sidecars is a table in ``folder``, written last, so files of
    failed attempts are never read.
    """
    spark = archives.sparkSession
    store, path = _open(folder)
    store.create_dir(f"{path}/records", recursive=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.column(0).to_pylist():
                yield pa.RecordBatch.from_pydict({"sidecar": [normalise_archive(source, f"{folder}/records")]})

    done = f"{folder}/sidecars"
    archives.select("path").mapInArrow(run, "sidecar string").write.parquet(done)
    return spark.read.schema("sidecar string").parquet(done)


def read_records(sidecars: DataFrame, keep_payload: bool = True) -> DataFrame:
    """Read every record through the sidecar indexes.

    Returns record_id, record_type, target_uri, refers_to, payload_bytes,
    payload_digest (hex SHA-1, computed from the payload; for a revisit, from
    its headers) and payload (null for a revisit, or without ``keep_payload``).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in RECORD_SCHEMA.split(", ")]
        for batch in batches:
            for sidecar in batch.column(0).to_pylist():
                store, path = _open(sidecar)
                with store.open_input_stream(path, compression=None) as index:
                    entries = [line.split("\t") for line in index.read().decode().splitlines()]
                if not entries:
                    continue
                rows, held = [], 0
                store, path = _open(entries[0][0])
                with store.open_input_file(path) as archive:
                    for _, offset, length, _, _ in entries:
                        rows.append(read_record(archive.read_at(int(length), int(offset)), keep_payload))
                        held += int(length)
                        if held > 8 * BLOCK or len(rows) == 5000:
                            yield _as_batch(rows, names)
                            rows, held = [], 0
                yield _as_batch(rows, names)

    return sidecars.select("sidecar").mapInArrow(run, RECORD_SCHEMA)


def _as_batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    types = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names=names)


def read_record(member: bytes, keep_payload: bool = True) -> tuple:
    """Fields of one record from its gzip member, in the order of ``RECORD_SCHEMA``."""
    header, _, rest = zlib.decompress(member, GZIP).partition(END)
    fields = parse_header(header)
    http, _, payload = rest[:int(fields["content-length"])].partition(END)
    revisit = fields["warc-type"] == "revisit"
    if revisit:
        size, digest = int(parse_header(http)["content-length"]), fields["warc-payload-digest"].removeprefix("sha1:")
    else:
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    return (_record_id(fields.get("warc-record-id")), fields["warc-type"], fields.get("warc-target-uri"),
            _record_id(fields.get("warc-refers-to")), size, digest, payload if keep_payload and not revisit else None)

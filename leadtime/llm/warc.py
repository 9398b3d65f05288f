"""WARC archives: write pages, turn whole-file gzip into one member per record, and read records by offset.

An archive compressed as one gzip stream can only be read from its start.  The
normaliser inflates such a stream once, writes every record again as a gzip
member of its own, and puts an index of offsets beside it, so any record can
be read alone afterwards.

Files go to a folder that all machines share, under names no other attempt of a task uses; only the
files named by finished tasks are read on.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadtime.llm.tasks import stored
from leadtime.session import fresh_dir

GZIP = 31
FILE_BYTES = 64 << 20
CHUNK = 1 << 20
#: Shorter payloads are stored again rather than referred to.
LEAST_REVISIT = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "archive string, offset long, length long, record_id string, type string"


def record(page_id: int, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or, given the ``first`` page with that payload, a revisit."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    lines = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response"]
    if url:
        lines.append("WARC-Target-URI: " + quote(url, safe="%/:?#[]@!$&'()*+,;=-._~"))
    if first is None:
        block = http + payload
    else:
        block = http
        lines += [f"WARC-Refers-To: <urn:page:{first}>", f"WARC-Profile: {PROFILE}"]
    lines.append(f"Content-Length: {len(block)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def headers(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name; the first line is left out."""
    pairs = (line.split(":", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


def inflated(source: pa.NativeFile) -> Iterator[bytes]:
    """The content of a gzip file of one or more members, a chunk at a time."""
    inflate = zlib.decompressobj(GZIP)
    while data := source.read(CHUNK):
        while data:
            if out := inflate.decompress(data, 4 * CHUNK):
                yield out
            data = inflate.unconsumed_tail
            if inflate.eof:
                data = inflate.unused_data
                inflate = zlib.decompressobj(GZIP)
    if rest := inflate.flush():
        yield rest


def records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Cut a stream of WARC text into its records: header fields and whole bytes.  A cut-off last record raises ValueError."""
    held = bytearray()

    def until(size: int) -> bool:
        while len(held) < size:
            chunk = next(chunks, None)
            if chunk is None:
                return False
            held.extend(chunk)
        return True

    while until(1):
        size = 1
        while (end := held.find(b"\r\n\r\n", max(0, size - 4))) < 0:
            size = len(held)
            if not until(size + 1):
                raise ValueError("the archive ends within a record's header")
        fields = headers(bytes(held[:end]))
        size = end + 4 + int(fields["content-length"]) + 4
        if not until(size):
            raise ValueError("the archive ends within a record")
        yield fields, bytes(held[:size])
        del held[:size]


def write(pages: DataFrame, folder: str, date: str, id_col: str = "page_id", url_col: str = "url",
          text_col: str = "html") -> DataFrame:
    """Write every page as a WARC record, each file one gzip stream; returns the ``archive`` paths.

    Of pages with equal payloads of at least LEAST_REVISIT bytes the one with the smallest id holds the
    payload and the others refer to it.  A null text is an empty payload; rows that repeat an id are written
    each for itself.  Payloads meet by digest only, so a page copied any number of times is no burden.
    """
    spark = pages.sparkSession
    page = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("payload"))
    page = page.withColumn("digest", F.sha2("payload", 256))
    firsts = (page.where(F.octet_length("payload") >= LEAST_REVISIT).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"))
    place = spark.sparkContext.broadcast(folder)

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(place.value)
        store.create_dir(path, recursive=True)
        out, size, names = None, 0, []
        for batch in batches:
            for page_id, url, payload, digest, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    out, size, deflate = store.open_output_stream(f"{path}/{names[-1]}", compression=None), 0, zlib.compressobj(3, wbits=GZIP)
                out.write(deflate.compress(record(page_id, url, payload, digest, None if first == page_id else first, date)))
                size += len(payload)
                if size >= FILE_BYTES:
                    out.write(deflate.flush())
                    out.close()
                    out = None
        if out is not None:
            out.write(deflate.flush())
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], names=["archive"])

    joined = page.join(firsts, "digest", "left").select("page_id", "url", "payload", "digest", "first")
    return stored(joined.mapInArrow(save, "archive string"), "warc-written")


def normalise(archives: DataFrame, source: str, target: str) -> DataFrame:
    """Rewrite each archive with one gzip member per record and a sidecar index; returns the index.

    ``archives`` names files in ``source``; the new ones go to ``target`` with ``<archive>.index`` beside them, one
    JSON line for each record: archive, offset, length, record_id, type.  Archives are streamed, so only one
    record is held in memory.
    """
    spark = archives.sparkSession
    places = spark.sparkContext.broadcast((source, target))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (old, old_path), (new, new_path) = map(fs.FileSystem.from_uri, places.value)
        new.create_dir(new_path, recursive=True)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                made = f"{uuid.uuid4().hex}.warc.gz"
                with (old.open_input_stream(f"{old_path}/{name}", compression=None) as stream,
                      new.open_output_stream(f"{new_path}/{made}", compression=None) as out,
                      new.open_output_stream(f"{new_path}/{made}.index", compression=None) as index):
                    offset = 0
                    for fields, whole in records(inflated(stream)):
                        deflate = zlib.compressobj(6, wbits=GZIP)
                        member = deflate.compress(whole) + deflate.flush()
                        out.write(member)
                        index.write(json.dumps({"archive": made, "offset": offset, "length": len(member),
                                                "record_id": fields["warc-record-id"], "type": fields["warc-type"]}).encode() + b"\n")
                        offset += len(member)
                yield pa.RecordBatch.from_arrays([pa.array([made])], names=["archive"])

    count = archives.count()
    made = stored(archives.repartition(max(1, count)).mapInArrow(split, "archive string"), "warc-normalised")
    if not count:
        return spark.createDataFrame([], INDEX)
    return spark.read.schema(INDEX).json(f"{target}/*.index").join(made, "archive", "left_semi")


def read(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` points to, each read alone from its offset.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``, ``payload_digest`` and ``payload`` (null for revisits).
    The digest of a response is computed from what was read; a revisit tells that of the payload it refers to.
    """
    place = index.sparkSession.sparkContext.broadcast(folder)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(place.value)
        name, file = None, None
        for batch in batches:
            rows, size = [], 0
            for archive, offset, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if archive != name:
                    if file is not None:
                        file.close()
                    name, file = archive, store.open_input_file(f"{path}/{archive}")
                file.seek(offset)
                rows.append(parsed(zlib.decompress(file.read(length), GZIP)))
                size += rows[-1]["payload_bytes"]
                if size > FILE_BYTES // 8:
                    yield pa.RecordBatch.from_pylist(rows, RECORDS)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, RECORDS)
        if file is not None:
            file.close()

    return index.select("archive", "offset", "length").mapInArrow(
        fetch, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")


RECORDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                     ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def page_number(uri: str | None) -> int | None:
    """The id in <urn:page:id>."""
    return None if uri is None or uri == "<urn:page:None>" else int(uri.strip("<>").rpartition(":")[2])


def parsed(whole: bytes) -> dict:
    """The fields of one record."""
    head, _, rest = whole.partition(b"\r\n\r\n")
    fields = headers(head)
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    kind = fields["warc-type"]
    own = kind == "response"
    return {
        "page_id": page_number(fields["warc-record-id"]), "url": fields.get("warc-target-uri"), "record_type": kind,
        "refers_to": page_number(fields.get("warc-refers-to")),
        "payload_bytes": len(payload) if own else int(headers(http)["content-length"]),
        "payload_digest": hashlib.sha256(payload).hexdigest() if own else fields["warc-payload-digest"].removeprefix("sha256:"),
        "payload": payload if own else None}


def archived(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write pages to archives in a new folder of the shared one, normalise them, and read every record back."""
    folder = fresh_dir(pages.sparkSession, "warc")
    folder = folder if "://" in folder else f"file://{folder}"
    whole, split = f"{folder}/whole", f"{folder}/split"
    return read(normalise(write(pages, whole, date), whole, split), split)

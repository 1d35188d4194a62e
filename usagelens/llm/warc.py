"""WARC archives with an index: pages are written as records, and read back by byte ranges.

``write`` stores one record per page. Of pages with equal payloads only one
carries it, as a ``response``; the others are ``revisit`` records that name it.
Every record is a gzip member of its own, so it can be read without what lies
before it. The task that writes an archive returns archive, offset, length, URL
and digest of each record, and these rows are the index. Archives of lost or
repeated tasks stay out of the index and do no harm.

``read`` takes any selection of index rows, sorts them by place and joins
neighbours into one read. Folders may be on any store that pyarrow can open.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.llm.text import quoted

ARCHIVE_BYTES = 256 << 20
#: A read goes on over a gap of at most this size, and ends at this length unless one record is longer.
MAX_GAP, MAX_READ = 64 << 10, 8 << 20
#: Bytes of archives that a reading task gets: at least so many if there are enough tasks, and about so many at most.
LEAST_TASK, MOST_TASK = 4 << 20, 256 << 20
_INDEX = "page_id long, url string, digest string, archive string, offset long, length long"
_FOUND = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
_URN = "urn:page:"


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record, uncompressed; with ``refers_to`` it is a revisit without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{_URN}{page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{_URN}{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += [f"WARC-Payload-Digest: sha1:{digest_of(payload)}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """What a record says of its page; the digest of a payload that it carries is computed anew."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    said = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    full = fields["WARC-Type"] == "response"

    def number(name: str) -> int:
        return int(fields[name].strip("<>").removeprefix(_URN))

    return {
        "page_id": number("WARC-Record-ID"), "payload_bytes": len(payload) if full else int(said["Content-Length"]),
        "payload_digest": digest_of(payload) if full else fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "record_type": fields["WARC-Type"], "refers_to": None if full else number("WARC-Refers-To"), "payload": payload if full else None,
    }


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The store and path of a folder; Hadoop writes a local one with a single slash."""
    return fs.FileSystem.from_uri("file://" + folder.removeprefix("file:") if folder.startswith("file:/") and folder[6:7] != "/" else folder)


def write(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, id_col: str = "page_id", url_col: str = "url",
          payload_col: str = "html", archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write ``pages`` as WARC archives below ``folder`` and return the index, which is stored there too.

    ``folder`` is a URI or an absolute path that all executors reach. ``id_col`` is
    a unique integer. Of equal payloads of at least ``min_revisit_bytes``, the one
    of the smallest id is stored. A null payload counts as empty; for a null URL the
    record has no such header. An empty table gives an empty index.
    """
    source = pages.select(quoted(id_col).cast("long").alias("page_id"), quoted(url_col).cast("string").alias("url"),
                          F.coalesce(quoted(payload_col), F.lit("")).cast("binary").alias("payload"))
    measured = source.select("page_id", F.octet_length("payload").alias("bytes"), F.sha1("payload").alias("sha1"))
    measured = measured.filter(F.col("bytes") >= min_revisit_bytes)
    firsts = measured.groupBy("sha1", "bytes").agg(F.min("page_id").alias("refers_to"))
    revisits = measured.join(firsts, ["sha1", "bytes"]).filter("page_id > refers_to").select("page_id", "refers_to")
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, root = open_store(folder)
        archive, out, offset = "", None, 0
        for batch in batches:
            rows = []
            for row in zip(*(batch[c] for c in ("page_id", "url", "payload", "refers_to"))):
                page_id, url, payload, refers_to = (v.as_py() for v in row)
                if out is None or offset >= archive_bytes:
                    if out is not None:
                        out.close()
                    archive, offset = f"archives/{uuid.uuid4().hex}.warc.gz", 0
                    place.create_dir(f"{root}/archives")
                    out = place.open_output_stream(f"{root}/{archive}", compression=None)
                member = gzip.compress(build_record(page_id, url, payload, refers_to, date), 5)
                out.write(member)
                rows.append((page_id, url, digest_of(payload), archive, offset, len(member)))
                offset += len(member)
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()])],
                    ["page_id", "url", "digest", "archive", "offset", "length"])
        if out is not None:
            out.close()

    source.join(revisits, "page_id", "left").mapInArrow(store, _INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def joined_ranges(places: Iterable[tuple[str, int, int]]) -> Iterator[list[tuple[str, int, int]]]:
    """Sorted ``(archive, offset, length)`` in groups that one read covers."""
    group: list[tuple[str, int, int]] = []
    for archive, offset, length in places:
        if group and (archive != group[0][0] or offset - sum(group[-1][1:]) > MAX_GAP or offset + length - group[0][1] > MAX_READ):
            yield group
            group = []
        group.append((archive, offset, length))
    if group:
        yield group


def read(selected: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records of the index rows ``selected``, one row each.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` (of the full
    payload, also for a revisit), ``record_type``, ``refers_to`` (a revisit's
    response) and ``payload`` (null for revisits, and if ``payloads`` is false).
    """
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, root = open_store(folder)
        schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
        rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("archive", "offset", "length"))))
        name, file = None, None
        for group in joined_ranges(rows):
            archive, start, _ = group[0]
            if archive != name:
                name, file = archive, place.open_input_file(f"{root}/{archive}")
            data = file.read_at(sum(group[-1][1:]) - start, start)
            found = [parse_record(gzip.decompress(data[offset - start:offset - start + length])) for _, offset, length in group]
            yield pa.RecordBatch.from_pylist([r if payloads else r | {"payload": None} for r in found], schema)

    # the index says little about the size of what is read, so the number of tasks follows from the records' lengths
    total = selected.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    at_once = int(selected.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = 1 + max(total // MOST_TASK, min(total // LEAST_TASK, at_once))
    by_place = selected.select("archive", "offset", "length").repartitionByRange(tasks, "archive", "offset")
    return by_place.sortWithinPartitions("archive", "offset").mapInArrow(fetch, _FOUND)

"""Executor-side WARC (ISO 28500) file I/O: write gzip members and stream-parse records."""

import gzip
import hashlib
import io
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext

from candlewick.llm.arrays import RecordBatches
from candlewick.sources.file_tasks import resolve_file_system, new_file

RECORD_SCHEMA = pa.schema(
    [
        ("archive", pa.string()),
        ("position", pa.int64()),
        ("record_id", pa.string()),
        ("record_type", pa.string()),
        ("target_uri", pa.string()),
        ("date", pa.string()),
        ("content_type", pa.string()),
        ("concurrent_to", pa.list_(pa.string())),
        ("refers_to", pa.string()),
        ("http_head", pa.string()),
        ("payload", pa.binary()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("error", pa.string()),
    ]
)
# Maps column names to the single-valued WARC headers they are read from.
_HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "refers_to": "warc-refers-to",
}
_GZIP_WINDOW_BITS = 31
_GZIP_LEVEL = 3
_BATCH_BYTES = 8 * 2**20
_RECORD_OVERHEAD_BYTES = 1024
_READ_CHUNK_BYTES = 2**20


def write_archive(folder: str, batches: RecordBatches) -> RecordBatches:
    """Write this partition's `record` values to one file, each as a separate gzip member.

    The file is named after the partition and written atomically, so a retried task overwrites it.
    """
    batches = iter(batches)
    first_batch = next(batches, None)
    if first_batch is None:
        return
    fs, base_path = resolve_file_system(folder)
    file_name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
    num_records = 0
    with new_file(fs, f"{base_path}/{file_name}") as stream:
        for batch in chain([first_batch], batches):
            for record in batch["record"]:
                stream.write(
                    zlib.compress(record.as_buffer(), _GZIP_LEVEL, _GZIP_WINDOW_BITS)
                )
            num_records += len(batch)
    yield pa.record_batch({"records": [num_records]})


def read_archives(bodies: bool, batches: RecordBatches) -> RecordBatches:
    """Parse the file at each `path` into `RECORD_SCHEMA` rows, buffering only a few megabytes."""
    rows, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        fs, file_path = resolve_file_system(path)
        with fs.open_input_stream(file_path, compression=None) as file:
            is_gzipped = file_path.endswith(".gz")
            stream = (
                gzip.GzipFile(fileobj=file) if is_gzipped else io.BufferedReader(file)
            )
            for position, record in enumerate(_iter_records(stream)):
                if not bodies and record.get("record_type") not in (
                    "request",
                    "metadata",
                ):
                    record["payload"] = None
                rows.append({"archive": path, "position": position, **record})
                buffered_bytes += (
                    len(record.get("payload") or b"") + _RECORD_OVERHEAD_BYTES
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _iter_records(stream: io.BufferedIOBase) -> Iterator[dict]:
    """Yield each record. After a malformed record, resume at the next WARC version line."""
    try:
        while line := stream.readline(_READ_CHUNK_BYTES):
            if line.startswith(b"WARC/"):
                yield _parse_record(stream)
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield {"error": str(error)}


def _parse_record(stream: io.BufferedIOBase) -> dict:
    headers = _parse_headers(stream)
    record = {
        column: headers[name][0] for column, name in _HEADERS.items() if name in headers
    }
    record["concurrent_to"] = headers["warc-concurrent-to"]
    content_length = "".join(headers["content-length"][:1])
    if not content_length.isdecimal():
        return record | {"error": "no valid Content-Length"}
    payload = _read_in_chunks(stream, int(content_length))
    if len(payload) < int(content_length):
        record["error"] = "cut off"
    if record.get("content_type", "").lower().startswith("application/http"):
        http_head, _, payload = payload.partition(b"\r\n\r\n")
        record["http_head"] = http_head.decode(errors="replace")
    digest = hashlib.sha256(payload).hexdigest()
    return record | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def _parse_headers(stream: io.BufferedIOBase) -> dict[str, list[str]]:
    """Return header values keyed by lowercase name, with folded continuation lines joined."""
    headers, values = defaultdict(list), []
    while (
        line := stream.readline(_READ_CHUNK_BYTES)
        .decode(errors="replace")
        .rstrip("\r\n")
    ):
        if values and line[0] in " \t":
            values[-1] = f"{values[-1]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            values = headers[name.lower()]
            values.append(value.strip())
    return headers


def _read_in_chunks(stream: io.BufferedIOBase, length: int) -> bytes:
    """Read up to `length` bytes in chunks, so a corrupt length cannot force a huge allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)

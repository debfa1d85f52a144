"""Read and write WARC 1.1 files (ISO 28500), with one row per web archive record."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evalframe.llm import gzip_members, segment_files
from evalframe.llm.planning import materialise_lookup_table
from evalframe.operators.joins import join_skewed_groups
from evalframe.sources.scratch import materialise
from evalframe.sources.store import Commit


class Record(NamedTuple):
    """A WARC record. Its block is the optional ``http_head`` plus ``payload``; the digest is lower-case hex SHA-1.

    ``path`` and ``offset`` give the source file and the byte offset after decompression. For a corrupt record,
    only these two fields and ``problem`` are set.
    """

    record_id: str | None = None
    record_type: str | None = None
    date: str | None = None
    target_uri: str | None = None
    ip_address: str | None = None
    warcinfo_id: str | None = None
    refers_to: str | None = None
    refers_to_uri: str | None = None
    refers_to_date: str | None = None
    content_type: str | None = None
    payload_digest: str | None = None
    http_head: bytes | None = None
    payload: bytes | None = None
    path: str | None = None
    offset: int | None = None
    problem: str | None = None


Parser = Callable[[BinaryIO, str], Iterator[Record]]

# Maps each column to its WARC header field.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "warcinfo_id": "WARC-Warcinfo-ID",
    "refers_to": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "content_type": "Content-Type",
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_FIELD_TYPES = dict.fromkeys(Record._fields, "string") | {
    "http_head": "binary",
    "payload": "binary",
    "offset": "bigint",
}
_ARROW_TYPES = {"string": pa.string(), "binary": pa.binary(), "bigint": pa.int64()}
_HTTP_START = re.compile(rb"HTTP/\d")
_BLANK_LINE = re.compile(rb"\n\r?\n")
_GZIP_LEVEL = 3
_BUNDLE_BYTES, _RECORD_BYTES = 2**22, 512


def split_http(block: bytes) -> tuple[bytes | None, bytes]:
    """Split an HTTP response into its head and raw body. A non-HTTP block is returned whole as the payload."""
    if not _HTTP_START.match(block):
        return None, block
    end = match.end() if (match := _BLANK_LINE.search(block)) else len(block)
    return block[:end], block[end:]


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so an invalid declared length can't cause a huge allocation."""
    chunks = []
    while chunk := stream.read(min(length, _BUNDLE_BYTES)):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def parse_files(files: DataFrame, parser: Parser) -> DataFrame:
    """Parse plain or gzipped files, given as the ``path`` and ``content`` columns of the ``binaryFile`` source."""

    def read_contents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[dict, bytes]]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                yield {"path": path}, content.as_py() or b""

    return _parse(files.select("path", "content"), read_contents, parser)


def read_warc(files: DataFrame) -> DataFrame:
    """Parse WARC files, given as ``path`` and ``content``, into ``Record`` rows. Other columns are ignored.

    Null or empty files produce no records, and duplicate files are parsed each time. Corrupt data produces a row
    with ``problem`` set, and parsing resumes at the next record, if any.
    """
    return parse_files(files, _parse_warc)


def read_committed_warc(commit: Commit) -> DataFrame:
    """Read the output of ``write_warc`` segment by segment. Offsets are relative to the start of each segment."""
    return _parse(
        segment_files.list_segments(commit), segment_files.read_segments, _parse_warc
    )


def write_warc(records: DataFrame, commit: Commit) -> None:
    """Write one ``.warc.gz`` file per partition, with one gzip member per record, plus a manifest."""
    output_dir = segment_files.get_files_dir(commit)

    def encode_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[bytes, dict]]:
        rows = (
            Record(*row)
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for chunk in _batch_records(rows):
            members = [
                zlib.compress(
                    _serialise_record(record), _GZIP_LEVEL, gzip_members.GZIP_WBITS
                )
                for record in chunk
            ]
            yield b"".join(members), {"n_records": len(chunk)}

    manifest = records.select(*Record._fields).mapInArrow(
        lambda batches: segment_files.write_segments(
            output_dir, ".warc.gz", encode_segments(batches)
        ),
        f"{segment_files.MANIFEST_SCHEMA}, n_records bigint",
    )
    commit.write(segment_files.MANIFEST, manifest)


def find_originals(records: DataFrame, precedence: Column) -> DataFrame:
    """Select the original response for each duplicated payload, by highest precedence and then highest record id."""
    aliases = {
        "record_id": "refers_to",
        "target_uri": "refers_to_uri",
        "date": "refers_to_date",
    }
    sort_key = F.struct(
        precedence.alias("precedence"),
        *[F.col(name).alias(alias) for name, alias in aliases.items()],
    )
    return (
        records.filter(F.col("record_type") == "response")
        .groupBy("record_type", "payload_digest")
        .agg(F.max(sort_key).alias("original"), F.count("*").alias("n_records"))
        .filter(F.col("n_records") > 1)
        .drop("n_records")
    )


def mark_revisits(records: DataFrame, originals: DataFrame) -> DataFrame:
    """Convert duplicate responses to revisits of their original, keeping the HTTP head and clearing the payload."""
    is_duplicate = F.col("original.refers_to") != F.col("record_id")
    updates = {"record_type": F.lit("revisit"), "payload": F.lit(b"")}
    updates |= {
        name: F.col("original")[name]
        for name in ("refers_to", "refers_to_uri", "refers_to_date")
    }
    return (
        records.join(
            materialise_lookup_table(originals),
            ["record_type", "payload_digest"],
            "left",
        )
        .withColumns(
            {
                name: F.when(is_duplicate, value).otherwise(F.col(name))
                for name, value in updates.items()
            }
        )
        .drop("original")
    )


def resolve_revisits(records: DataFrame, key: Column) -> DataFrame:
    """List responses and revisits without their payloads, identified by ``key`` (for example, the URI).

    Each row has its ``record_type`` and the ``payload_bytes`` and ``payload_digest`` of its full payload. For revisits,
    ``refers_to`` is the original's key. If the original is missing, ``refers_to`` and ``payload_bytes`` are null.
    """
    size = F.length("payload").cast("bigint").alias("payload_bytes")
    captures = records.filter(F.col("record_type").isin("response", "revisit"))
    metadata = materialise(
        captures.select(
            key, size, "payload_digest", "record_type", "refers_to", "record_id"
        )
    )
    responses, revisits = (
        metadata.filter(F.col("record_type") == kind)
        for kind in ("response", "revisit")
    )
    originals = responses.select(
        "record_id", F.col(metadata.columns[0]).alias("refers_to"), "payload_bytes"
    ).distinct()
    references = revisits.drop("record_id", "payload_bytes").withColumnRenamed(
        "refers_to", "record_id"
    )
    resolved = join_skewed_groups(references, originals, ["record_id"], "left")
    return (
        responses.drop("refers_to")
        .unionByName(resolved, allowMissingColumns=True)
        .drop("record_id")
    )


def _serialise_record(record: Record) -> bytes:
    block = (record.http_head or b"") + (record.payload or b"")
    fields = {
        name: getattr(record, column) for column, name in HEADER_FIELDS.items()
    } | {
        "WARC-Profile": REVISIT_PROFILE if record.record_type == "revisit" else None,
        "WARC-Block-Digest": _format_digest(hashlib.sha1(block).digest()),
        "WARC-Payload-Digest": record.payload_digest
        and _format_digest(bytes.fromhex(record.payload_digest)),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "".join(
        line.replace("\r", "%0D").replace("\n", "%0A") + "\r\n" for line in lines
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def _format_digest(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"


def _digest_to_hex(labelled_digest: str) -> str | None:
    match = re.fullmatch(
        "sha-?1:(?:([a-z2-7]{32})|([0-9a-f]{40}))", labelled_digest.lower()
    )
    return match and (match[2] or base64.b32decode(match[1], casefold=True).hex())


def _parse_warc(stream: BinaryIO, path: str) -> Iterator[Record]:
    resyncing = False
    while line := stream.readline():
        if line.isspace():
            continue
        offset, fields = stream.tell() - len(line), (
            _read_fields(stream) if line.startswith(b"WARC/") else {}
        )
        length = fields.get("content-length", "")
        if not re.fullmatch("[0-9]{1,18}", length):
            if not resyncing:
                yield Record(
                    path=path, offset=offset, problem="no WARC header with a length"
                )
            resyncing = True
            continue
        resyncing = False
        block = read_up_to(stream, int(length))
        if len(block) < int(length):
            yield Record(
                path=path, offset=offset, problem="the file ends inside a record"
            )
            return
        if _digest_to_hex(fields.get("warc-block-digest", "")) not in (
            None,
            hashlib.sha1(block).hexdigest(),
        ):
            yield Record(
                path=path, offset=offset, problem="the block doesn't match its digest"
            )
            continue
        head, payload = (
            split_http(block)
            if "application/http" in fields.get("content-type", "")
            else (None, block)
        )
        header_values = {
            column: fields.get(name.lower()) for column, name in HEADER_FIELDS.items()
        }
        digest = _digest_to_hex(fields.get("warc-payload-digest", ""))
        yield Record(
            **header_values,
            payload_digest=digest,
            http_head=head,
            payload=payload,
            path=path,
            offset=offset,
        )


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while (line := stream.readline().decode(errors="replace")).strip():
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip()
        else:
            raw_name, _, value = line.partition(":")
            fields[name := raw_name.strip().lower()] = value.strip()
    return fields


def _parse(sources: DataFrame, read_contents: Callable, parser: Parser) -> DataFrame:
    def parse_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
        for source, content in read_contents(batches):
            is_gzip = content.startswith(gzip_members.MAGIC)
            yield from parser(
                gzip_members.open_members(content) if is_gzip else io.BytesIO(content),
                source["path"],
            )

    def to_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {name: _ARROW_TYPES[sql_type] for name, sql_type in _FIELD_TYPES.items()}
        )
        return (
            pa.record_batch(list(zip(*chunk)), schema=schema)
            for chunk in _batch_records(parse_records(batches))
        )

    return sources.mapInArrow(
        to_batches,
        ", ".join(f"{name} {sql_type}" for name, sql_type in _FIELD_TYPES.items()),
    )


def _batch_records(records: Iterable[Record]) -> Iterator[list[Record]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += _RECORD_BYTES + len(record.payload or b"")
        if batch_bytes >= _BUNDLE_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch

"""Convert crawls in the legacy ARC format to WARC.

An ARC file starts with a ``filedesc`` record that declares its version, which determines the header fields of
every other record. The last field is the content length, which is the only way to find the end of a record. ARC
has no record ids, types or digests, so these are derived deterministically: the same file always produces the
same records.
"""

import hashlib
import io
import ipaddress
import re
import uuid
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evalframe.llm.gzip_members import GAP_MARKER
from evalframe.llm.warc import (
    Record,
    find_originals,
    mark_revisits,
    parse_files,
    read_up_to,
    split_http,
    write_warc,
)
from evalframe.sources.scratch import materialise
from evalframe.sources.store import Commit, Store

# Header patterns by ARC version. Some crawlers wrote spaces in URLs and media types, or omitted seconds from dates.
_COMMON_FIELDS = rb"(?>(?P<url>[A-Za-z][\w+.-]*:.*?) (?P<ip>\S+) (?P<date>\d{8}(?:\d\d){0,3}) )(?P<media_type>.*?) "
_ADDED_FIELDS = rb"(?P<status>\d+|-) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\d+|-) (?P<file_name>\S+) "
_LENGTH_FIELD = rb"(?P<length>\d{1,18})\r?\n"
HEADER_LINES = {
    1: re.compile(_COMMON_FIELDS + _LENGTH_FIELD),
    2: re.compile(_COMMON_FIELDS + _ADDED_FIELDS + _LENGTH_FIELD),
}
# Matches a header line that has one malformed field.
_PARTIAL_HEADER = re.compile(rb"[a-z]+:\S+ .* \d+\s*\Z|.* [\d.]+ \d{14} ")
_VERSION_LINE = re.compile(rb"(?P<version>[12]) \d+ ?(?P<origin>[^\r\n]*)")
_FILE_DESCRIPTION = b"filedesc:"
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"

PROBLEMS = "problems"


def convert_to_warc(
    files: DataFrame,
    store: Store,
    min_revisit_bytes: int = 1000,
    precedence: Column | None = None,
) -> Commit:
    """Convert ARC files to WARC and commit them, deduplicating payloads of at least ``min_revisit_bytes``.

    Among responses with the same payload, the one with the highest ``precedence`` is kept and the others become
    revisit records. ``precedence`` is an expression over ``read_arc``'s columns; by default the earliest capture is
    kept. Ties are broken by the highest record id. Parse errors are written to the commit's ``problems`` table, and
    empty input produces a commit with no WARC files. Read the result with ``warc.read_committed_warc``.

    The files are parsed twice, first for digests only, to avoid materialising the payloads.
    """
    precedence = (
        -F.to_unix_timestamp(F.col("date").cast("timestamp"))
        if precedence is None
        else precedence
    )
    records = read_arc(files)
    annotated = records.withColumns(
        {"precedence": precedence, "payload_bytes": F.length("payload")}
    )
    index = materialise(annotated.drop("http_head", "payload"))
    originals = find_originals(
        index.filter(F.col("payload_bytes") >= min_revisit_bytes), F.col("precedence")
    )
    with store.commit("archives") as commit:
        write_warc(
            mark_revisits(records.filter(F.col("problem").isNull()), originals), commit
        )
        commit.write(
            PROBLEMS,
            index.filter(F.col("problem").isNotNull()).select(
                "path", "offset", "problem"
            ),
        )
    return commit


def read_arc(files: DataFrame) -> DataFrame:
    """Parse ARC files, given as ``path`` and ``content`` columns, into one ``warc.Record`` row per record.

    A file description maps to ``warcinfo``, an HTTP response to ``response``, and anything else, including empty
    content, to ``resource``. The record id is derived from the file name, offset and header line.

    A null or empty file produces no records, a null path is treated as an empty name, and other columns are ignored.
    Duplicate files produce duplicate records with the same ids. Corrupt data produces a row with ``problem`` set,
    and parsing resumes at the next header line. A declared length is accepted only if a header line or EOF follows
    the content, so a wrong length, malformed header or corrupt gzip member affects only its own record.
    """
    return parse_files(files, _parse_arc)


class _PushbackReader:
    """A stream reader that supports pushing bytes back to be read again."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream, self.offset = stream, 0
        self._again, self._again_from = io.BytesIO(), 0

    def line(self) -> bytes:
        line = self._again.readline()
        return self._counted(
            line if line.endswith(b"\n") else line + self._stream.readline()
        )

    def read(self, length: int) -> bytes:
        content = self._again.read(length)
        return self._counted(content + read_up_to(self._stream, length - len(content)))

    def take_back(self, content: bytes) -> None:
        """Push ``content`` back onto the stream. It must be the most recently read bytes."""
        position = self._again.tell()
        if self.offset == self._again_from + position and len(content) <= position:
            self._again.seek(position - len(content))
        else:
            self._again, self._again_from = io.BytesIO(
                content + self._again.read()
            ), self.offset - len(content)
        self.offset -= len(content)

    def _counted(self, content: bytes) -> bytes:
        self.offset += len(content)
        return content


def _parse_arc(stream: BinaryIO, path: str | None) -> Iterator[Record]:
    file_name = (path or "").rpartition("/")[2]
    reader = _PushbackReader(stream)
    versions, warcinfo_id, is_resyncing = [], None, False
    while line := reader.line():
        if line.isspace():
            continue
        offset, is_filedesc = reader.offset - len(line), line.startswith(
            _FILE_DESCRIPTION
        )
        # The filedesc header is read before the version is known; the version 1 pattern matches both versions.
        matches = (
            HEADER_LINES[version].fullmatch(line)
            for version in ([1] if is_filedesc else versions)
        )
        header = next(filter(None, matches), None)
        date = header and _parse_iso_date(header["date"].decode())
        if not date:
            if not is_resyncing:
                yield Record(
                    path=path, offset=offset, problem=_diagnose_header(line, versions)
                )
            # A corrupt gzip member may have held the filedesc record, so try both versions if none is known.
            versions, is_resyncing = (
                versions or ([2, 1] if line.endswith(GAP_MARKER) else []),
                True,
            )
            continue
        content = reader.read(int(header["length"]))
        record_id = (
            f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{file_name}#{offset} {line!r}').urn}>"
        )
        if is_filedesc:
            versions, warcinfo_fields = _parse_file_description(content, file_name)
        if is_resyncing := len(content) < int(
            header["length"]
        ) or not _is_record_boundary(content, reader, is_filedesc):
            reader.take_back(content)
            yield Record(
                path=path,
                offset=offset,
                problem="the record doesn't end at its declared length",
            )
        elif is_filedesc:
            warcinfo_id = record_id
            yield Record(
                record_id=record_id,
                date=date,
                path=path,
                offset=offset,
                **warcinfo_fields,
            )
        else:
            fields = {**_parse_capture(header, content), "warcinfo_id": warcinfo_id}
            yield Record(
                record_id=record_id, date=date, path=path, offset=offset, **fields
            )


def _is_record_boundary(
    content: bytes, reader: _PushbackReader, is_filedesc: bool
) -> bool:
    """Check that a newline and a record, or EOF, come next. A filedesc record's length may include the newline."""
    lookahead = [reader.line()]
    while lookahead[-1].isspace():
        lookahead.append(reader.line())
    reader.take_back(b"".join(lookahead))
    *blank_lines, next_line = lookahead
    is_truncated = next_line.endswith(GAP_MARKER) or not next_line.endswith(b"\n")
    is_record_start = (
        is_truncated
        or HEADER_LINES[1].fullmatch(next_line)
        or _PARTIAL_HEADER.match(next_line)
    )
    return GAP_MARKER.strip() not in content and bool(
        not next_line or (blank_lines or is_filedesc) and is_record_start
    )


def _diagnose_header(line: bytes, versions: list[int]) -> str:
    if line.endswith(GAP_MARKER):
        return "damaged gzip member"
    return (
        f"no header line of version {versions[0]}"
        if versions
        else "no description of a known version"
    )


def _parse_file_description(content: bytes, file_name: str) -> tuple[list[int], dict]:
    version_match = _VERSION_LINE.match(content)
    lines = [
        b"format: WARC File Format 1.1",
        b"converted-from: " + quote(file_name).encode(),
    ]
    if version_match:
        lines += [
            b"arc-version: " + version_match["version"],
            b"operator: " + version_match["origin"],
        ]
    fields = {"record_type": "warcinfo", "content_type": "application/warc-fields"}
    versions = [int(version_match["version"])] if version_match else []
    return versions, {**fields, "payload": b"".join(line + b"\r\n" for line in lines)}


def _parse_capture(header: re.Match, content: bytes) -> dict:
    http_head, payload = split_http(content)
    media_type = (
        header["media_type"].decode("latin-1")
        if b"/" in header["media_type"]
        else "application/octet-stream"
    )
    return {
        "record_type": "response" if http_head else "resource",
        "content_type": (
            "application/http; msgtype=response" if http_head else media_type
        ),
        "target_uri": quote(header["url"], _URI_PUNCTUATION),
        "ip_address": _parse_ip_address(header["ip"].decode("latin-1")),
        "payload_digest": hashlib.sha1(payload).hexdigest(),
        "http_head": http_head,
        "payload": payload,
    }


def _parse_iso_date(digits: str) -> str | None:
    try:
        return (
            datetime.fromisoformat(f"{digits[:8]}T{digits[8:]:0<6}").isoformat() + "Z"
        )
    except ValueError:
        return None


def _parse_ip_address(address: str) -> str | None:
    try:
        return None if ipaddress.ip_address(address).is_unspecified else address
    except ValueError:
        return None

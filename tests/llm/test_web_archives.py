"""Tests for ARC and WARC parsing and ARC-to-WARC conversion. All crawl data and corruption are synthetic."""

import base64
import gzip
import hashlib
import zlib
from pathlib import Path

from pyspark.sql import functions as F

from evalframe.llm import arc, warc
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df, records, collect_tuples

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# This payload mimics both ARC and WARC headers, so parsers must delimit it by its declared length.
HEADER_LIKE_PAYLOAD = b"\nhttp://a.example/ 192.0.2.1 19961104142103 text/html 3\n\xff\x00\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n"


def make_arc_record(
    url,
    content,
    date="19961104142103",
    media_type="text/html",
    more="",
    address="192.0.2.1",
):
    return (
        f"{url} {address} {date} {media_type} {more}{len(content)}\n".encode()
        + content
        + b"\n"
    )


def make_version_block(version):
    extra_fields = "200 - - 0 crawl.arc " if version == 2 else ""
    return make_arc_record(
        "filedesc://crawl.arc",
        b"%d 0 Some Crawler\nURL and so on\n" % version,
        more=extra_fields,
        address="0",
    )


def make_files_df(*rows):
    return with_conflicting_columns(make_df("path string, content binary", rows))


def test_parses_arc_v1_and_v2_headers():
    v1_records = [
        make_version_block(1),
        make_arc_record(
            "http://a.example/with space \xe9",
            HTTP_HEADER + HEADER_LIKE_PAYLOAD,
            media_type="text/html; charset=x",
        ),
        make_arc_record(
            "dns:a.example", b"192.0.2.1", "199611041421", "text/dns", address="0.0.0.0"
        ),
    ]
    v2_records = [
        make_version_block(2),
        make_arc_record(
            "ftp://b.example/",
            b"plain",
            more="200 fac069150613fe55599cc7fa88aa089d - 209 crawl.arc ",
        ),
        make_arc_record(
            "http://b.example/", b"", media_type="no-type", more="- - - - crawl.arc "
        ),
    ]
    parsed_df = arc.read_arc(
        make_files_df(
            ("x/1.arc", b"".join(v1_records)),
            ("x/2.arc.gz", b"".join(map(gzip.compress, v2_records))),
        )
    )
    actual = sorted(records(parsed_df), key=lambda row: (row["path"], row["offset"]))
    assert [
        (row["record_type"], row["target_uri"], row["content_type"], row["ip_address"])
        for row in actual
    ] == [
        ("warcinfo", None, "application/warc-fields", None),
        (
            "response",
            "http://a.example/with%20space%20%C3%A9",
            "application/http; msgtype=response",
            "192.0.2.1",
        ),
        ("resource", "dns:a.example", "text/dns", None),
        ("warcinfo", None, "application/warc-fields", None),
        ("resource", "ftp://b.example/", "text/html", "192.0.2.1"),
        ("resource", "http://b.example/", "application/octet-stream", "192.0.2.1"),
    ]
    assert [row["date"] for row in actual[1:3]] == [
        "1996-11-04T14:21:03Z",
        "1996-11-04T14:21:00Z",
    ]
    assert (actual[1]["http_head"], actual[1]["payload"]) == (
        HTTP_HEADER,
        HEADER_LIKE_PAYLOAD,
    )
    assert actual[1]["payload_digest"] == hashlib.sha1(HEADER_LIKE_PAYLOAD).hexdigest()
    assert b"arc-version: 2\r\noperator: Some Crawler\r\n" in actual[3]["payload"]
    assert (
        len({row["record_id"] for row in actual}) == 6
        and actual[5]["warcinfo_id"] == actual[3]["record_id"]
    )
    relocated_df = arc.read_arc(
        make_files_df(("elsewhere/1.arc", b"".join(v1_records)))
    )
    assert collect_tuples(relocated_df, "record_id") == sorted(
        (row["record_id"],) for row in actual[:3]
    )


def test_reports_corrupt_records_and_keeps_valid_ones(store):
    valid_record = make_arc_record("http://a.example/", HTTP_HEADER + b"fine")
    version_block = make_version_block(1)
    files_df = make_files_df(
        (
            "bad date",
            version_block
            + make_arc_record("http://b.example/", b"two\nlines", "19961399000000")
            + valid_record,
        ),
        ("cut", version_block + valid_record + valid_record[:-9]),
        (
            "cut gzip",
            gzip.compress(version_block + valid_record)
            + gzip.compress(valid_record)[:30],
        ),
        ("no description", valid_record),
        ("version 3", make_version_block(3) + valid_record),
        ("empty", b""),
        ("null", None),
        (None, version_block + valid_record),
    )
    commit = arc.convert_to_warc(files_df, store)
    assert (
        warc.read_committed_warc(commit).filter("payload = binary('fine')").count() == 4
    )
    corrupt_paths = [
        path for (path,) in collect_tuples(commit.read(arc.PROBLEMS), "path")
    ]
    assert corrupt_paths == [
        "bad date",
        "cut",
        "cut gzip",
        "no description",
        "version 3",
    ]


def test_wrong_length_or_corrupt_gzip_member_drops_only_affected_record():
    bodies = [b"%03d" % i + b"line of text\n" * 16 + b"the end" for i in range(100)]
    valid_records = [
        make_version_block(1),
        *[
            make_arc_record(f"http://a.example/{body[:3].decode()}", HTTP_HEADER + body)
            for body in bodies
        ],
    ]
    members = list(map(gzip.compress, valid_records))
    length = len(HTTP_HEADER + bodies[0])

    def replace_and_concat(parts, index, part):
        return b"".join([*parts[:index], part, *parts[index + 1 :]])

    def flip_byte(member, position):
        return (
            member[:position]
            + bytes([member[position] ^ 0xFF])
            + member[position + 1 :]
        )

    bad_lengths = [
        b"%d" % bad_length for bad_length in (10**15, 3000, length + 1, length - 8, 0)
    ] + [b"x"]
    bad_length_records = [
        valid_records[3].replace(b" %d\n" % length, b" %b\n" % bad_length)
        for bad_length in bad_lengths
    ]
    corrupt_members = [
        members[3][:50],
        *[flip_byte(members[3], position) for position in (0, 12, 60, -6)],
    ]
    archives = [
        replace_and_concat(valid_records, 3, part) for part in bad_length_records
    ]
    archives += [
        replace_and_concat(members, 3, part)
        for part in (*corrupt_members, *map(gzip.compress, bad_length_records))
    ]
    files = [
        *[(f"third {n}", content) for n, content in enumerate(archives)],
        ("first", flip_byte(b"".join(members), 40)),
    ]
    parsed_rows = records(arc.read_arc(make_files_df(*files)))
    for path, _ in files:
        rows = [row for row in parsed_rows if row["path"] == path]
        expected = bodies if path == "first" else bodies[:2] + bodies[3:]
        assert [
            row["payload"] for row in rows if row["record_type"] == "response"
        ] == expected, path
        assert sum(row["problem"] is not None for row in rows) == 1, path


def test_revisits_resolve_to_original_size_and_uri(store):
    bodies = {
        f"http://a.example/{n}": b"xyz"[n % 3 :][:1] * (999, 1000, 5000, 1000)[n % 4]
        for n in range(10, 30)
    }
    archive = make_version_block(1) + b"".join(
        make_arc_record(uri, HTTP_HEADER + body) for uri, body in bodies.items()
    )
    commit = arc.convert_to_warc(
        make_files_df(("a.arc", archive)), store, precedence=F.col("target_uri")
    )
    expected = []
    for uri, body in bodies.items():
        original_uri = (
            max(other_uri for other_uri in bodies if bodies[other_uri] == body)
            if len(body) >= 1000
            else uri
        )
        type_and_reference = (
            ("response", None) if original_uri == uri else ("revisit", original_uri)
        )
        expected.append(
            (uri, len(body), hashlib.sha1(body).hexdigest(), *type_and_reference)
        )
    assert (
        collect_tuples(
            warc.resolve_revisits(warc.read_committed_warc(commit), F.col("target_uri"))
        )
        == expected
    )


def test_conversion_round_trips_with_duplicate_payloads_as_revisits(
    spark, store, many_tasks
):
    payloads = {
        "big": b"x" * 1000,
        "small": b"y" * 999,
        "tricky": HEADER_LIKE_PAYLOAD * 70_000,
        "empty": b"",
    }
    captures = {
        year: [
            make_arc_record(
                f"http://{name}.example/{year}", HTTP_HEADER + body, f"{year}0101"
            )
            for name, body in payloads.items()
        ]
        for year in (1999, 1997, 1998)
    }
    files_df = make_files_df(
        *[
            (f"{year}.arc", make_version_block(1) + b"".join(rows))
            for year, rows in captures.items()
        ]
    ).repartition(3)
    commit = arc.convert_to_warc(files_df, store)
    records_by_uri = {
        row["target_uri"]: row
        for row in records(warc.read_committed_warc(commit))
        if row["target_uri"]
    }
    assert len(records_by_uri) == 12
    for name, payload in payloads.items():
        original, *duplicates = (
            records_by_uri[f"http://{name}.example/{year}"]
            for year in (1997, 1998, 1999)
        )
        assert (original["record_type"], original["payload"]) == ("response", payload)
        for row in duplicates:
            assert (row["http_head"], row["payload_digest"]) == (
                HTTP_HEADER,
                hashlib.sha1(payload).hexdigest(),
            )
            assert (
                row["record_type"],
                row["payload"],
                row["refers_to"],
                row["refers_to_date"],
            ) == (
                ("revisit", b"", original["record_id"], "1997-01-01T00:00:00Z")
                if len(payload) >= 1000
                else ("response", payload, None, None)
            )
    direct_read_df = warc.read_warc(
        spark.read.load(f"{commit.path}/files/*.warc.gz", "binaryFile")
    )
    assert collect_tuples(direct_read_df, "record_id") == collect_tuples(
        warc.read_committed_warc(commit), "record_id"
    )
    keep_latest_df = warc.read_committed_warc(
        arc.convert_to_warc(files_df, store, precedence=F.col("date"))
    )
    assert collect_tuples(keep_latest_df.select("refers_to_date").distinct()) == [
        (None,),
        ("1999-01-01T00:00:00Z",),
    ]


def test_writes_standard_warc_record_per_gzip_member(store):
    commit = arc.convert_to_warc(
        make_files_df(
            (
                "a.arc",
                make_version_block(1)
                + make_arc_record("http://a.example/", HTTP_HEADER + b"hi"),
            )
        ),
        store,
    )
    (path,) = Path(commit.path).rglob("*.warc.gz")
    decompressor = zlib.decompressobj(31)
    assert decompressor.decompress(path.read_bytes()).startswith(
        b"WARC/1.1\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:"
    )
    header, _, body = gzip.decompress(decompressor.unused_data).partition(b"\r\n\r\n")
    assert body == HTTP_HEADER + b"hi\r\n\r\n"
    assert set(header.split(b"\r\n")) >= {
        b"WARC-Type: response",
        b"WARC-Date: 1996-11-04T14:21:03Z",
        b"WARC-Target-URI: http://a.example/",
        b"WARC-Block-Digest: sha1:"
        + base64.b32encode(hashlib.sha1(HTTP_HEADER + b"hi").digest()),
        b"WARC-Payload-Digest: sha1:" + base64.b32encode(hashlib.sha1(b"hi").digest()),
        b"Content-Length: %d" % (len(HTTP_HEADER) + 2),
    }


def test_reads_third_party_and_corrupt_warc_files():
    valid_record = b"WARC/1.0\r\nwarc-type: metadata\r\nContent-Type: a;\r\n  b\r\nCONTENT-LENGTH: 2\r\n\r\nok\r\n\r\n"
    bad_digest_record = valid_record.replace(
        b"\r\n\r\nok", b"\r\nWARC-Block-Digest: sha1:" + b"0" * 40 + b"\r\n\r\nok"
    )
    parsed_df = warc.read_warc(
        make_files_df(
            (
                "a",
                valid_record
                + b"junk\nmore\n"
                + bad_digest_record
                + valid_record
                + valid_record[:-5],
            )
        )
    )
    assert collect_tuples(parsed_df, "content_type", "payload", "problem") == [
        (None, None, "no WARC header with a length"),
        (None, None, "the block doesn't match its digest"),
        (None, None, "the file ends inside a record"),
        *[("a; b", b"ok", None)] * 2,
    ]


def test_conversion_handles_empty_input_and_duplicate_files(store):
    assert warc.read_committed_warc(
        arc.convert_to_warc(make_files_df(), store)
    ).isEmpty()
    duplicate_files = [
        (
            "a.arc",
            make_version_block(1)
            + make_arc_record("http://a.example/", HTTP_HEADER + b"x" * 2000),
        )
    ] * 2
    converted_df = warc.read_committed_warc(
        arc.convert_to_warc(make_files_df(*duplicate_files), store)
    )
    assert (
        collect_tuples(converted_df, "record_type")
        == [("response",)] * 2 + [("warcinfo",)] * 2
    )

"""Test derived WARC records by parsing them with the standard library. Inputs are synthetic, some deliberately malformed."""

import base64
import gzip
import hashlib
import json
import random
import uuid

import pytest
from pyspark.sql import functions as F

from keyatlas.llm.warc import read_warc, write_warc
from keyatlas.llm.warc_derivatives import build_derivatives
from keyatlas.llm.web_pages import parse_html
from tests.support import assert_rows, get_executed_plan, create_df, collect_rows

PAGE = "<title>Caf&eacute;</title><p>Grüße <a href='/a?b=1&amp;c=2'>here</a><p>Bye".encode()
TEXT = "Café\nGrüße here\nBye"


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(block: bytes, *fields: str, kind: str = "response") -> bytes:
    header_lines = [
        "WARC/1.0",
        f"WARC-Type: {kind}",
        *fields,
        f"Content-Length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(header_lines).encode() + block


def http(body: bytes, *headers: str) -> bytes:
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body


def parse_warc_record(raw_record: bytes) -> tuple[dict[str, str], bytes]:
    header, block = bytes(raw_record).split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    assert (int(fields["Content-Length"]), fields["WARC-Block-Digest"]) == (
        len(block),
        digest(block),
    )
    assert uuid.UUID(fields["WARC-Record-ID"].strip("<>")).version == 3
    return fields, block


def run_build_derivatives(spark, *records: bytes | None):
    df = create_df(spark, "record binary", [(raw_record,) for raw_record in records])
    return build_derivatives(
        df.withColumns({"block": F.lit("own"), "text": F.lit("own")})
    )


def test_derived_records_reference_response_and_preserve_headers(spark):
    block = http(
        PAGE,
        "Content-Type: text/html;\r\n charset=utf-8",
        "Set-Cookie: a",
        "Set-Cookie: b",
    )
    fields = [
        "WARC-Record-ID: <urn:x:1>",
        "WARC-Date: 2024-05-06T07:08:09Z",
        "warc-target-uri: http://example.com/é",
    ]
    response = record(
        block, *fields, f"WARC-Payload-Digest: {digest(PAGE)}", "X-Crawler: ours"
    )
    derived_df = run_build_derivatives(spark, response + b"\r\n\r\n")
    (metadata, body), (conversion, text) = (
        parse_warc_record(row.record) for row in derived_df.collect()
    )

    assert (metadata["WARC-Type"], conversion["WARC-Type"], text.decode()) == (
        "metadata",
        "conversion",
        TEXT,
    )
    for headers in (metadata, conversion):
        source_refs = [
            headers[f"WARC-{name}"]
            for name in ("Refers-To", "Date", "Target-URI", "Refers-To-Payload-Digest")
        ]
        assert source_refs == [
            "<urn:x:1>",
            "2024-05-06T07:08:09Z",
            "http://example.com/é",
            digest(PAGE),
        ]
    payload = json.loads(body)
    assert (
        payload["conversion_id"]
        == conversion["WARC-Record-ID"]
        != metadata["WARC-Record-ID"]
    )
    assert {"name": "X-Crawler", "value": "ours"} in payload["warc_headers"]
    assert [header["value"] for header in payload["http_headers"]] == [
        "text/html; charset=utf-8",
        "a",
        "b",
    ]
    assert (payload["title"], payload["links"], payload["http_status"]) == (
        "Café",
        ["/a?b=1&c=2"],
        200,
    )
    assert (payload["source_block_digest"], payload["digest_ok"]) == (
        digest(block),
        True,
    )
    assert "Exchange" not in get_executed_plan(derived_df)


def test_decodes_bodies_across_encodings(spark):
    compressed = gzip.compress(PAGE)
    chunked = (
        b"5\r\n"
        + compressed[:5]
        + b"\r\n%x\r\n" % len(compressed[5:])
        + compressed[5:]
        + b"\r\n0\r\n\r\n"
    )
    expected = {
        http(chunked, "Content-Encoding: gzip", "Transfer-Encoding: chunked"): TEXT,
        http(
            PAGE,
            "Transfer-Encoding: chunked",
            "Content-Type: text/html; charset=nonsense",
        ): TEXT,
        http(b"Gr\xfc\xdfe", "content-type: TEXT/HTML; charset=ISO-8859-1"): "Grüße",
        http(b"<meta charset='koi8-r'>\xc4\xc1"): "да",
        http(b"<b>as is\r\n\r\n\xff", "Content-Type: text/plain"): "<b>as is\r\n\r\n�",
        b"HTTP/1.0 200 OK\nContent-Type: text/plain;\n charset=latin-1\n\n<\xe9>\r\n\r\nend": "<é>\r\n\r\nend",
        http(b""): "",
        http(b"<p>word " * 200_000): "\n".join(["word"] * 200_000),
        http(b"\x89PNG", "Content-Type: image/png"): None,
        http(b"not packed", "Content-Encoding: gzip"): None,
        b"example.com. 60 IN A 192.0.2.1": None,
    }
    rows = run_build_derivatives(
        spark,
        *(record(block, f"WARC-Record-ID: {i}") for i, block in enumerate(expected)),
    ).collect()
    text_by_id = {
        int(row.refers_to): parse_warc_record(row.record)[1].decode()
        for row in rows
        if row.warc_type == "conversion"
    }
    assert [text_by_id.get(record_id) for record_id in range(len(expected))] == list(
        expected.values()
    )
    assert sum(row.warc_type == "metadata" for row in rows) == len(expected)


def test_handles_edge_case_records(spark):
    block = http(PAGE)
    truncated = record(block, f"WARC-Block-Digest: {digest(block)}")[:-4]
    non_responses = [None, b"", b"\xff\r\n\r\n", record(b"GET /", kind="request")]
    derived_df = run_build_derivatives(
        spark, *non_responses, truncated, record(block), record(block)
    )
    rows = collect_rows(derived_df, "record_id", "refers_to", "digest_ok")
    assert [row[2] for row in rows] == [False, False, True, True, True, True]
    assert (
        rows[2:4] == rows[4:]
        and len({row[0] for row in rows}) == 4
        and len({row[1] for row in rows}) == 2
    )
    assert run_build_derivatives(spark).isEmpty()


def test_archive_read_write_round_trip(spark, tmp_path):
    responses = [
        record(http(body))
        for body in (PAGE, b"\r\n\r\nWARC/1.0\r\nlooks like a record\xff")
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.warc.gz").write_bytes(
        b"".join(gzip.compress(response + b"\r\n\r\n") for response in responses)
    )
    (tmp_path / "in" / "b.warc").write_bytes(responses[0] + b"\r\n\r\n")
    records_df = read_warc(spark, str(tmp_path / "in"))
    assert_rows(
        records_df.select("record"),
        [(response,) for response in [*responses, responses[0]]],
    )

    derived_df = build_derivatives(records_df)
    write_warc(derived_df, str(tmp_path / "out"))
    assert_rows(
        read_warc(spark, str(tmp_path / "out")).select("record"),
        collect_rows(derived_df, "record"),
    )


def test_recovers_intact_records_from_corrupt_archives(spark, tmp_path):
    first = record(http(random.Random(0).randbytes(50_000)))
    last = record(http(b"last " * 50_000))
    first_gz, middle_gz, last_gz = (
        gzip.compress(raw_record, mtime=0)
        for raw_record in (first, record(http(PAGE)), last)
    )
    # The first three archives are deliberately corrupted.
    archives = {
        "broken": (
            first_gz + middle_gz[:10] + b"\xff" * 20 + last_gz,
            [first, None, last],
        ),
        "cut": (first_gz + last_gz[:-3], [first, last, None]),
        "stub": (first_gz[:5], [None]),
        "padded": (first_gz + bytes(20_000) + last_gz + bytes(9), [first, last]),
        "split": (gzip.compress(first[:999]) + gzip.compress(first[999:]), [first]),
    }
    for name, (content, _) in archives.items():
        (tmp_path / name).write_bytes(content)
    records_df = read_warc(spark, str(tmp_path)).select(
        F.substring_index("file", "/", -1), "record"
    )
    assert_rows(
        records_df,
        [
            (name, raw_record)
            for name, (_, expected) in archives.items()
            for raw_record in expected
        ],
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ('a<script>var t="</p>";</script>b<STYLE>p{}</STYLE><!-- <p> -->c', "abc"),
        (
            '1 < 2 <b title="a>b">bo</b>ld&nbsp;&lt;p&gt;\n  x<br/>y',
            "1 < 2 bold <p> x\ny",
        ),
        ("seen<!-- never closed", "seen"),
        ("<a " * 100_000, ""),
        (f"&#{'9' * 5000};", "\N{REPLACEMENT CHARACTER}"),
    ],
    ids=["hidden", "inline", "unclosed", "hostile", "overlong"],
)
def test_extracts_visible_text(page, text):
    assert parse_html(page)[0] == text

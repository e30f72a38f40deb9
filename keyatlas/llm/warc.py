"""Read, parse, build and write web archive records (WARC, ISO 28500) as DataFrame rows.

A ``record`` column holds the raw bytes of one record: version line, header fields, a blank line and the content block.
"""

import io
import re
import zlib
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyatlas.llm.batches import with_struct_fields

LINE_END = "\r\n"
BLANK_LINE = LINE_END * 2

_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*([0-9]{1,10})[ \t]*\r?$")
# Some servers end lines with LF instead of CRLF, which browsers accept.
_ANY_LINE_END = r"\r?\n"
_HEADER_PATTERN = r"(?s)\A.*?\n\r?\n"
_GZIP_START = b"\x1f\x8b\x08"
_GZIP_FRAMING = zlib.MAX_WBITS | 16
_INFLATE_BYTES = 1 << 13
_BATCH_BYTES = 8 << 20


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped archives into ``file`` and ``record`` columns. A task holds a whole raw file in memory.

    Bytes between records are skipped, and truncated records are returned as is. Corrupt or truncated gzip data
    produces a row with a null record, and reading resumes at the next gzip member.
    """
    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return files_df.mapInArrow(_split_files, "file string, record binary")


def write_warc(records: DataFrame, path: str, record_col: str = "record") -> None:
    """Write non-null records to a new directory, as one gzipped archive per partition."""
    output_df = records.select(F.col(record_col).cast("string")).dropna()
    output_df.write.text(path, compression="gzip", lineSep=BLANK_LINE)


class _GzipMemberReader(io.RawIOBase):
    """Decompress consecutive gzip members from offset ``start``, stopping at a corrupt or truncated ``member``."""

    def __init__(self, content: bytes, start: int):
        self._content = content
        self.member = self._position = start
        self._inflater = zlib.decompressobj(_GZIP_FRAMING)

    @property
    def is_whole(self) -> bool:
        return self._inflater.eof

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and (
            compressed := self._content[
                self._position : self._position + _INFLATE_BYTES
            ]
        ):
            if self._inflater.eof:
                if padding := len(compressed) - len(compressed.lstrip(b"\0")):
                    self._position += padding
                    continue
                self.member, self._inflater = self._position, zlib.decompressobj(
                    _GZIP_FRAMING
                )
            try:
                data = self._inflater.decompress(compressed, len(buffer))
                self._position += len(compressed) - len(
                    self._inflater.unused_data or self._inflater.unconsumed_tail
                )
            except zlib.error:
                self._position = len(self._content)
        buffer[: len(data)] = data
        return len(data)


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def build_batch(path: pa.Scalar, records: list[bytes | None]) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "file": pa.repeat(path, len(records)),
                "record": pa.array(records, pa.binary()),
            }
        )

    for batch in batches:
        for path, content in zip(*batch.columns, strict=True):
            records, buffered_bytes = [], 0
            for record in _read_archive(content.as_py()):
                records.append(record)
                if (
                    buffered_bytes := buffered_bytes + len(record or b"")
                ) > _BATCH_BYTES:
                    yield build_batch(path, records)
                    records, buffered_bytes = [], 0
            if records:
                yield build_batch(path, records)


def _read_archive(content: bytes) -> Iterator[bytes | None]:
    if not content.startswith(_GZIP_START):
        yield from _split_records(io.BytesIO(content))
        return
    start = 0
    while start >= 0:
        reader = _GzipMemberReader(content, start)
        yield from _split_records(io.BufferedReader(reader))
        if reader.is_whole:
            return
        yield None
        start = content.find(_GZIP_START, reader.member + 1)


def _split_records(stream: io.BufferedIOBase) -> Iterator[bytes]:
    for line in stream:
        if line.startswith(b"WARC/"):
            header_lines = [line]
            while header_lines[-1].strip():
                header_lines.append(stream.readline())
            length_match = _CONTENT_LENGTH.search(header := b"".join(header_lines))
            yield header + stream.read(int(length_match[1]) if length_match else 0)


def split_message(
    df: DataFrame, message: Column, header_col: str, body_col: str
) -> DataFrame:
    """Split a binary WARC or HTTP message at the first blank line, adding header text and binary body columns.

    Both columns are null if the message has no blank line.
    """
    df = with_struct_fields(df, F.struct(message.alias(body_col)))
    # Latin-1 maps each byte to one character, so this length is a byte count.
    df = with_struct_fields(
        df,
        F.struct(
            F.length(
                F.regexp_extract(F.decode(body_col, "ISO-8859-1"), _HEADER_PATTERN, 0)
            ).alias(header_col)
        ),
    )
    header_len = F.nullif(F.col(header_col), F.lit(0))
    header_text = F.btrim(
        F.make_valid_utf8(F.substr(body_col, F.lit(1), header_len).cast("string")),
        F.lit(LINE_END),
    )
    unfolded = F.regexp_replace(header_text, rf"{_ANY_LINE_END}[ \t]+", " ")
    return with_struct_fields(
        df,
        F.struct(
            unfolded.alias(header_col),
            F.substr(body_col, header_len + 1).alias(body_col),
        ),
    )


def parse_header_fields(header: Column | str) -> Column:
    """Parse the header lines after the first into ``name`` and ``value`` structs, preserving order and duplicates."""
    lines = F.filter(
        F.split(header, _ANY_LINE_END),
        lambda line, index: (index > 0) & line.contains(":"),
    )
    return F.transform(
        lines,
        lambda line: F.struct(
            F.substring_index(line, ":", 1).alias("name"),
            F.trim(F.substr(line, F.instr(line, ":") + 1)).alias("value"),
        ),
    )


def field(fields: Column | str, name: str) -> Column:
    """Return the value of the first field matching ``name`` (case-insensitive), or null if there is none."""
    return F.get(
        F.filter(fields, lambda entry: F.lower(entry["name"]) == name.lower()), 0
    )["value"]


def sha1_digest(data: Column) -> Column:
    """Return the conventional WARC digest: SHA-1 in RFC 4648 Base32, encoding ten hex digits as eight characters."""
    hex_groups = F.regexp_extract_all(F.sha1(data), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(hex_groups, lambda group: F.lpad(F.conv(group, 16, 32), 8, "0")), ""
    )
    return F.concat(
        F.lit("sha1:"), F.translate(digits, _BASE32_DIGITS, _BASE32_ALPHABET)
    )


def record_id(*key_cols: Column) -> Column:
    """Return a name-based UUID (version 3), so ids are stable across task retries and reruns."""
    digest = F.md5(F.concat_ws("\n", *key_cols))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def compose_record(fields: Mapping[str, Column], block: Column) -> Column:
    """Serialize a record with its non-null fields and Content-Length, sanitizing CR/LF to prevent header injection."""
    headers = {**fields, "Content-Length": F.octet_length(block).cast("string")}
    lines = (
        F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]", " "))
        for name, value in headers.items()
    )
    header_text = F.concat(
        F.concat_ws(LINE_END, F.lit("WARC/1.1"), *lines), F.lit(BLANK_LINE)
    )
    return F.concat(header_text.cast("binary"), block.cast("binary"))

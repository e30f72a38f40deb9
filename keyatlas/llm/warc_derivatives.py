"""Derive WAT-style metadata records and WET-style plain-text records from WARC responses."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyatlas.llm.batches import with_computed, with_struct_fields
from keyatlas.llm.warc import (
    compose_record,
    field,
    parse_header_fields,
    record_id,
    sha1_digest,
    split_message,
)
from keyatlas.llm.web_pages import decode_body, parse_html

HTML_TYPES = ("text/html", "application/xhtml+xml")
_PAGE_SCHEMA = "text string, title string, links array<string>"


def build_derivatives(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Build a ``metadata`` record for every response, plus a ``conversion`` record for HTML and plain-text responses.

    Returns ``warc_type``, ``record_id``, ``refers_to`` (the response's id), ``target_uri``, ``warc_date``,
    ``http_status``, the response's ``payload_digest``, ``digest_ok``, the new ``block_digest`` and the serialized
    ``record`` for ``write_warc``. The metadata is JSON containing the response's WARC and HTTP headers in their
    original order, its digests, title and links, and the conversion record's id. No shuffle is required.

    Declared digests are preserved and missing ones are computed. ``digest_ok`` is false on a SHA-1 mismatch, e.g.
    in a truncated record. Ids depend only on the response, so duplicate rows produce identical records. If a response
    has no id, ``refers_to`` is derived from its bytes. Non-HTTP responses and undecodable bodies produce metadata
    only. Empty pages produce empty text. Other record types, nulls and malformed records are dropped, and extra
    columns are ignored.
    """
    pages_df = with_computed(
        _parse_responses(records, record_col),
        _encoded_body(),
        _parse_pages,
        _PAGE_SCHEMA,
    )
    conversion_id = F.when(F.isnotnull("text"), _derived_id("conversion"))
    metadata = F.struct(
        "warc_headers",
        "http_status",
        "http_headers",
        "payload_digest",
        "source_block_digest",
        "digest_ok",
        F.octet_length("body").alias("payload_length"),
        "title",
        "links",
        conversion_id.alias("conversion_id"),
    )

    def build_struct(warc_type: str, content_type: str, block: Column) -> Column:
        return F.struct(
            F.lit(warc_type).alias("warc_type"),
            _derived_id(warc_type).alias("record_id"),
            F.lit(content_type).alias("content_type"),
            block.alias("block"),
        )

    derivatives = F.array(
        build_struct("metadata", "application/json", F.to_json(metadata)),
        build_struct("conversion", "text/plain; charset=utf-8", F.col("text")),
    )
    source_cols = [
        "refers_to",
        "target_uri",
        "warc_date",
        "http_status",
        "payload_digest",
        "digest_ok",
    ]
    derived_df = pages_df.select(*source_cols, F.inline(derivatives)).filter(
        F.isnotnull("block")
    )
    derived_df = with_struct_fields(
        derived_df, F.struct(sha1_digest(F.col("block")).alias("block_digest"))
    )
    header_cols = {
        "WARC-Type": "warc_type",
        "WARC-Record-ID": "record_id",
        "WARC-Date": "warc_date",
        "WARC-Target-URI": "target_uri",
        "WARC-Refers-To": "refers_to",
        "WARC-Refers-To-Payload-Digest": "payload_digest",
        "WARC-Block-Digest": "block_digest",
        "Content-Type": "content_type",
    }
    serialized = compose_record(
        {name: F.col(column) for name, column in header_cols.items()}, F.col("block")
    )
    return derived_df.select(
        "warc_type",
        "record_id",
        *source_cols,
        "block_digest",
        serialized.alias("record")
    )


def _derived_id(warc_type: str) -> Column:
    return record_id(F.lit(warc_type), F.col("refers_to"), F.col("actual_block_digest"))


def _parse_responses(records: DataFrame, record_col: str) -> DataFrame:
    parsed_df = split_message(
        records.select(record_col),
        F.col(record_col).cast("binary"),
        "warc_head",
        "block",
    )
    parsed_df = with_struct_fields(
        parsed_df, F.struct(parse_header_fields("warc_head").alias("warc_headers"))
    )

    def get_warc_header(name: str) -> Column:
        return field("warc_headers", name)

    length = F.coalesce(
        get_warc_header("Content-Length").try_cast("int"), F.octet_length("block")
    )
    responses_df = parsed_df.filter(F.lower(get_warc_header("WARC-Type")) == "response")
    responses_df = with_struct_fields(
        responses_df, F.struct(F.substr("block", F.lit(1), length).alias("block"))
    )
    is_http = F.substr("block", F.lit(1), F.lit(5)) == F.lit(b"HTTP/")
    responses_df = split_message(
        responses_df, F.when(is_http, F.col("block")), "http_head", "body"
    )
    responses_df = with_struct_fields(
        responses_df,
        F.struct(
            parse_header_fields("http_head").alias("http_headers"),
            sha1_digest(F.col("block")).alias("actual_block_digest"),
            sha1_digest(F.coalesce("body", "block")).alias("actual_payload_digest"),
            get_warc_header("WARC-Block-Digest").alias("source_block_digest"),
            get_warc_header("WARC-Payload-Digest").alias("payload_digest"),
        ),
    )

    def verify_digest(declared_col: str, actual_col: str) -> Column:
        mismatch = F.col(declared_col).rlike("(?i)^sha1:[a-z2-7]{32}$") & (
            F.upper(declared_col) != F.upper(actual_col)
        )
        return ~mismatch.eqNullSafe(True)

    return responses_df.withColumns(
        {
            "refers_to": F.coalesce(
                get_warc_header("WARC-Record-ID"),
                record_id(F.col("warc_head"), F.col("actual_block_digest")),
            ),
            "target_uri": get_warc_header("WARC-Target-URI"),
            "warc_date": get_warc_header("WARC-Date"),
            "http_status": F.regexp_extract(
                "http_head", r"\A\S+ +([0-9]{3})", 1
            ).try_cast("int"),
            "digest_ok": verify_digest("source_block_digest", "actual_block_digest")
            & verify_digest("payload_digest", "actual_payload_digest"),
            "source_block_digest": F.coalesce(
                "source_block_digest", "actual_block_digest"
            ),
            "payload_digest": F.coalesce("payload_digest", "actual_payload_digest"),
        }
    )


def _encoded_body() -> Column:
    """Return a struct of the body and its decoding parameters. The body is null unless it is HTML or plain text."""
    content_type = F.lower(
        F.coalesce(field("http_headers", "Content-Type"), F.lit(HTML_TYPES[0]))
    )
    media_type = F.trim(F.substring_index(content_type, ";", 1))
    codings = F.concat_ws(
        ",",
        field("http_headers", "Content-Encoding"),
        field("http_headers", "Transfer-Encoding"),
    )
    return F.struct(
        F.when(media_type.isin(*HTML_TYPES, "text/plain"), F.col("body")).alias("body"),
        codings.alias("codings"),
        F.regexp_extract(content_type, r'charset\s*=\s*"?([\w-]+)', 1).alias("charset"),
        media_type.isin(*HTML_TYPES).alias("is_html"),
    )


def _parse_pages(bodies: pa.Array) -> dict[str, tuple]:
    def parse_page(
        body: bytes | None, codings: str, charset: str, is_html: bool
    ) -> tuple:
        text = None if body is None else decode_body(body, codings, charset)
        return parse_html(text) if is_html and text is not None else (text, None, None)

    pages = map(parse_page, *(column.to_pylist() for column in bodies.flatten()))
    return dict(zip(("text", "title", "links"), zip(*pages, strict=True), strict=True))

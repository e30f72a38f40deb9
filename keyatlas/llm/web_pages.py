"""Extract plain text, title and links from an HTTP response body. This is the only step with no Spark built-in."""

import html
import re
import zlib
from contextlib import suppress

BLOCK_TAGS = frozenset(
    "address article aside blockquote br dd div dl dt figcaption footer form h1 h2 h3 h4 h5 h6 header hr li main nav "
    "ol option p pre section table td th title tr ul".split()
)
# Bodies that decompress beyond this limit are treated as decompression bombs.
MAX_INFLATED_BYTES = 256 << 20

# Unclosed markup extends to the end of the page, as in a browser. This also keeps matching linear-time.
_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)"""
    r"""|(script|style|template)\b.*?(?:</\1\s*>|\Z)"""
    r"""|([!?/]?[a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?)""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_HREF = re.compile(r"""\shref\s*=\s*(?:"([^"]*)|'([^']*)|(\S+))""", re.IGNORECASE)
_META_CHARSET = re.compile(
    rb"""<meta[^<>]+charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE
)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_CHUNK_SIZE = re.compile(rb"\s*([0-9a-fA-F]{1,15})[^\n]*\n")


def decode_body(body: bytes, codings: str, charset: str) -> str | None:
    """Dechunk, decompress and decode a body to text. Return None if a coding is unsupported or its data is corrupt."""
    for coding in reversed(re.findall(r"[\w-]+", codings.lower())):
        if coding == "chunked":
            body = _decode_chunked(body)
        elif coding in ("gzip", "x-gzip", "deflate"):
            if (body := _inflate(body)) is None:
                return None
        elif coding != "identity":
            return None
    if not charset and (charset_match := _META_CHARSET.search(body)):
        charset = charset_match[1].decode()
    with suppress(LookupError, UnicodeError):
        body = body.decode(charset, "replace").encode()
    return body.decode("utf-8-sig", "replace")


def _decode_chunked(body: bytes) -> bytes:
    """Decode a chunked body. Unchunked bodies pass through, since some crawlers dechunk but keep the header."""
    chunks, position = [], 0
    while (size_match := _CHUNK_SIZE.match(body, position)) and (
        size := int(size_match[1], 16)
    ):
        position = size_match.end() + size
        chunks.append(body[size_match.end() : position])
    return b"".join(chunks) if chunks or size_match else body


def _inflate(body: bytes) -> bytes | None:
    for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        with suppress(zlib.error):
            decompressor = zlib.decompressobj(wbits)
            decompressed = decompressor.decompress(body, MAX_INFLATED_BYTES)
            return None if decompressor.unconsumed_tail else decompressed
    return None


def parse_html(page: str) -> tuple[str, str | None, list[str]]:
    """Return the visible text (one line per block element), the title and the unresolved link targets."""
    tokens = _MARKUP.split(page.replace("\n", " "))
    text_parts, titles, links = [tokens[0]], [], []
    for tag, attributes, text in zip(
        tokens[2::4], tokens[3::4], tokens[4::4], strict=True
    ):
        tag = (tag or "").lower()
        if tag.lstrip("/") in BLOCK_TAGS:
            text_parts.append("\n")
        if tag == "title":
            titles.append(" ".join(_unescape(text).split()))
        elif tag == "a" and (href := _HREF.search(attributes)):
            links.append(href[href.lastindex].replace("&amp;", "&"))
        text_parts.append(text)
    lines = (
        " ".join(line.split()) for line in _unescape("".join(text_parts)).split("\n")
    )
    return "\n".join(filter(None, lines)), titles[0] if titles else None, links


def _unescape(text: str) -> str:
    """Unescape HTML entities. Overlong numeric references become U+FFFD, as they can make ``html.unescape`` raise."""
    return html.unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))

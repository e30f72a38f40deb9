"""Multi-column predicates and hashing helpers with explicit null handling."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGEST_CHARACTERS = 64


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def all_present(column_names: Iterable[str]) -> Column:
    return all_of(F.isnotnull(name) for name in column_names)


def all_null(column_names: Iterable[str]) -> Column:
    return all_of(F.isnull(name) for name in column_names)


def is_true(condition: Column | str) -> Column:
    """Return ``condition``, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def any_changed(old: Column, new: Column, fields: Iterable[str]) -> Column:
    """Check whether two structs differ in any of ``fields``, using null-safe equality."""
    return any_of(~old[field].eqNullSafe(new[field]) for field in fields)


def folded(text: Column | str) -> Column:
    """Lowercase the text and trim trailing spaces to match a case-insensitive source collation."""
    return F.lower(F.rtrim(text))


def row_digest(cells: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of an array of cells, which can be shuffled instead of the full row.

    Hashing the JSON representation preserves array length and element boundaries, and distinguishes nulls from
    empty strings.
    """
    return F.unhex(F.sha2(F.to_json(cells), 256))


def digest_to_longs(digest: Column | str, n: int) -> list[Column]:
    """Derive ``n`` independent 64-bit hashes from a digest.

    Spark uses hash aggregation for numeric values but falls back to sort aggregation for binary values.
    """
    return [F.xxhash64(F.lit(salt), digest) for salt in range(n)]


def digests_differ(digest: Column | str) -> Column:
    """Return an aggregate that checks whether a group has multiple distinct digests, comparing 128 hash bits."""
    return any_of(
        F.min(hash_value) != F.max(hash_value)
        for hash_value in digest_to_longs(digest, 2)
    )


def short_form(text: Column) -> Column:
    """Return a compact equality key: the text itself if short, otherwise its SHA-256 followed by its length."""
    digest = F.concat(F.sha2(text, 256), F.length(text))
    return F.when(F.octet_length(text) > _DIGEST_CHARACTERS, digest).otherwise(text)


def original_length(compact_key: Column) -> Column:
    """Return the character length of the original text from its ``short_form`` key."""
    stored_length = F.substr(compact_key, F.lit(_DIGEST_CHARACTERS + 1)).cast("int")
    return F.when(
        F.octet_length(compact_key) > _DIGEST_CHARACTERS, stored_length
    ).otherwise(F.length(compact_key))


def hash_fraction(value: Column | str) -> Column:
    """Hash a value to a uniformly distributed number in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(value), 11) / float(2**53)

"""Compact, exact bitmap encoding for sets of values.

Most keys are densely distributed integers. Up to 64 consecutive integers share a *block*, where each is one
bit of a *mask*; any other value gets its own block. Masks are combined map-side with bitwise OR, which
reduces an integer key by up to 64x before the shuffle. Set cardinalities, intersections and differences
are computed exactly with bitwise operations.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# All 64 single-bit masks, as signed 64-bit integers.
_SINGLE_BITS = [2**offset for offset in range(63)] + [-(2**63)]


def block_number(value: Column) -> Column:
    """Return the block index of a BIGINT."""
    return F.shiftright(value, 6)


def block_bit(value: Column) -> Column:
    """Return the single-bit mask of a BIGINT within its block, or 0 for null."""
    offset = value.bitwiseAND(63).cast("int")
    return F.zeroifnull(F.call_function("shiftleft", F.lit(1).cast("long"), offset))


def intersect_masks(left_col: str, right_col: str) -> Column:
    """Intersect two masks. A null in ``right_col`` (e.g. after an outer join) is treated as empty."""
    return F.col(left_col).bitwiseAND(F.zeroifnull(right_col))


def split_mask_bits(mask: Column) -> Column:
    """Split ``mask`` into an array of single-bit masks, one per set bit."""
    set_bits = F.filter(F.lit(_SINGLE_BITS), lambda bit: bit.bitwiseAND(mask) != 0)
    return F.when(F.bit_count(mask) == 1, F.array(mask)).otherwise(set_bits)


def consecutive_ranges(block: Column, mask: Column) -> Column:
    """Return an array of (``first``, ``last``) structs, one per range of consecutive integers in a block."""

    def decode_bit(bit: Column) -> Column:
        return F.shiftleft(block, 6) + (F.length(F.bin(bit)) - 1)

    starts = split_mask_bits(mask.bitwiseAND(F.bitwise_not(F.shiftleft(mask, 1))))
    ends = split_mask_bits(
        mask.bitwiseAND(F.bitwise_not(F.shiftrightunsigned(mask, 1)))
    )
    return F.zip_with(
        starts,
        ends,
        lambda a, b: F.struct(
            decode_bit(a).alias("first"), decode_bit(b).alias("last")
        ),
    )


def count_values(mask: Column | str = "mask") -> Column:
    """Return an aggregate that counts the values encoded in the masks. Blocks must be distinct."""
    return F.sum(F.bit_count(mask))

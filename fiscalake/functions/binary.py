"""Decode numbers and text from binary columns. Offsets are zero-based."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def byte_range(data: Column | str, offset: Column | int, size: Column | int) -> Column:
    """Return `size` bytes starting at `offset`, or fewer if the data is too short."""
    return F.substring(data, F.lit(offset + 1).cast("int"), F.lit(size).cast("int"))


def _decode_unsigned(big_endian_bytes: Column) -> Column:
    return F.conv(F.hex(big_endian_bytes), 16, 10).cast("long")


def read_uint_be(data: Column | str, offset: Column | int, size: int) -> Column:
    """Read an unsigned big-endian integer of `size` bytes at `offset`."""
    return _decode_unsigned(byte_range(data, offset, size))


def read_uint_le(data: Column | str, offset: int, size: int) -> Column:
    """Read an unsigned little-endian integer of `size` bytes at `offset`."""
    return _decode_unsigned(
        F.concat(
            *(
                F.substring(data, offset + position, 1)
                for position in range(size, 0, -1)
            )
        )
    )


def map_offsets(
    data: Column | str, step: Column | int, read_fn: Callable[[Column, Column], Column]
) -> Column:
    """Return an array of `read_fn(data, offset)` for offsets 0, `step`, 2 * `step`, ... within the data.

    The data is bound to a lambda variable first, because referencing the column inside the loop
    would copy all of its bytes once per offset.
    """

    def read_at_offsets(bound_data: Column) -> Column:
        offsets = F.sequence(
            F.lit(0),
            F.greatest(F.length(bound_data) - 1, F.lit(0)),
            F.lit(step).cast("int"),
        )
        return F.transform(offsets, lambda offset: read_fn(bound_data, offset))

    return F.flatten(F.transform(F.array(data), read_at_offsets))


def decode_code_page(data: Column | str, code_page: str) -> Column:
    """Decode a single-byte code page such as cp1252; an undefined byte becomes U+FFFD.

    Spark supports only a few charsets, so the bytes are decoded as Latin-1 and the characters
    that differ in the code page are then translated.
    """
    characters = bytes(range(256)).decode(code_page, errors="replace")
    translations = {
        chr(byte): character
        for byte, character in enumerate(characters)
        if chr(byte) != character
    }
    return F.translate(
        F.decode(data, "ISO-8859-1"),
        "".join(translations),
        "".join(translations.values()),
    )

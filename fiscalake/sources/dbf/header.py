"""Parse dBase file headers using Spark expressions over the raw bytes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalake.functions.binary import read_uint_le

# Size of the fixed part of a header. It is followed by one descriptor of the same size per field.
PREAMBLE_BYTES = 32

OK = "ok"
CUT_SHORT = "cut_short"
NO_HEADER = "no_header"

# Decoding as Latin-1 maps each byte to one character. The descriptor array is terminated by 0x0D. Character
# fields store the high byte of their width where other fields store their decimal count.
_FIELDS_SQL = r"""
    transform(
        regexp_extract_all(decode(descriptors, 'ISO-8859-1'), r'(?s)\G[^\r].{31}', 0),
        d -> named_struct(
            'name', substring_index(left(d, 11), char(0), 1),
            'kind', substring(d, 12, 1),
            'width', ascii(substring(d, 17)) + IF(substring(d, 12, 1) = 'C', 256 * ascii(substring(d, 18)), 0),
            'decimals', IF(substring(d, 12, 1) = 'C', 0, ascii(substring(d, 18))),
            'nullable', ascii(substring(d, 19)) & 2 > 0
        )
    )
"""

_STATUS_SQL = f"""
    CASE
        WHEN size_bytes < {PREAMBLE_BYTES} OR size_bytes < header_length THEN '{NO_HEADER}'
        WHEN size_bytes < header_length + record_count * record_length THEN '{CUT_SHORT}'
        ELSE '{OK}'
    END
"""


def parse_headers(files: DataFrame, header_col: str) -> DataFrame:
    """Parse each file's header, given its `size_bytes` and its leading bytes in `header_col`.

    Adds the two header sections, `preamble` and `descriptors`, plus `record_count`, `header_length`,
    `record_length` and the file's `status`. Never fails on malformed content.
    """
    descriptors = f"substring({header_col}, {PREAMBLE_BYTES + 1}, int(zeroifnull(header_length)) - {PREAMBLE_BYTES})"
    return (
        files.withColumn("preamble", F.substring(header_col, 1, PREAMBLE_BYTES))
        .withColumns(
            {
                "record_count": read_uint_le("preamble", 4, 4),
                "header_length": read_uint_le("preamble", 8, 2),
                "record_length": read_uint_le("preamble", 10, 2),
            }
        )
        .selectExpr("*", f"{descriptors} AS descriptors", f"{_STATUS_SQL} AS status")
    )


def fields() -> Column:
    """Parse `descriptors` into each field's `name`, `kind`, `width`, `decimals` and `nullable`, in record order."""
    return F.expr(_FIELDS_SQL)


def split_record_ranges(
    files: DataFrame, block_bytes: int, fail_if_damaged: bool = True
) -> DataFrame:
    """Split files with parsed headers into byte ranges aligned to record boundaries.

    Each range has a zero-based `first_record`, a `start` and a `length`. A file with no records yields
    one empty range, as does a corrupt file when `fail_if_damaged` is false.
    """
    if_damaged = (
        "raise_error('damaged dBase file ' || ruta || ': ' || status)"
        if fail_if_damaged
        else "0"
    )
    return (
        files.selectExpr(
            "*",
            f"IF(status = '{OK}', record_count, {if_damaged}) AS readable",
            f"greatest(1, {block_bytes} div greatest(1, record_length)) AS per_block",
        )
        .selectExpr(
            "*",
            "explode(sequence(0, greatest(readable - 1, 0), per_block)) AS first_record",
        )
        .selectExpr(
            "* EXCEPT (readable, per_block)",
            "header_length + first_record * record_length AS start",
            "least(per_block, readable - first_record) * record_length AS length",
        )
    )

"""Read memo fields: long text values that a dBase table stores in a sidecar memo file.

A record stores only a block number. In a FoxPro memo file (.fpt), that block starts with a type and a
length (four big-endian bytes each), followed by the text. In a dBase III memo file (.dbt), the text has no
header and ends at a terminator. Memo files are split into small pages and records are joined to the pages
they need, so a whole memo file is never sent to every task that reads it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fiscalake.functions.binary import (
    read_uint_be,
    byte_range,
    decode_code_page,
    map_offsets,
)
from fiscalake.operators.projection import quoted
from fiscalake.scratch import materialize, materialize_with_metrics
from fiscalake.sources.dbf import header
from fiscalake.sources.dbf.decode import memo_block_column
from fiscalake.sources.dbf.deliveries import Deliveries

_BLOCKS_PER_PAGE = 16
_RANGE_BYTES = 4 << 20
_BLOCK_HEADER_BYTES = 8

# Version byte of a dBase III table with memos, and the block size and text terminator of its memo file.
_DBASE3_VERSION = b"\x83"
_DBASE3_BLOCK_BYTES = 512
_DBASE3_END = "\x1a"


def required_memo_name() -> Column:
    """Return the name of the memo file that a table file requires, or null if it has no memo field."""
    stem, extension = (
        F.regexp_extract("nombre", r"(?s)(.*?)([^.]*)\z", group) for group in (1, 2)
    )
    memo_extension = F.when(
        F.substring("preamble", 1, 1) == F.lit(_DBASE3_VERSION), "dbt"
    ).otherwise("fpt")
    name = F.concat(
        stem,
        F.when(extension == F.upper(extension), F.upper(memo_extension)).otherwise(
            memo_extension
        ),
    )
    return F.when(F.array_contains(header.fields()["kind"], "M"), name)


def with_memo_file(table_files: DataFrame, listing: DataFrame) -> DataFrame:
    """Add each table file's required `memo_name` and the matching `memo_path`, or null if there is none.

    Matches within the same delivery. If several files match, prefers the same folder, then the first by path.
    """
    candidates = listing.selectExpr(
        "entrega", "nombre AS memo_name", "ruta AS candidate"
    )
    table_folder, memo_folder = (
        F.regexp_replace(path, r"[^/]*\z", "") for path in ("ruta", "candidate")
    )
    return (
        table_files.select(
            "ruta",
            "entrega",
            "nombre",
            "status",
            required_memo_name().alias("memo_name"),
        )
        .join(candidates, ["entrega", "memo_name"], "left")
        .groupBy("entrega", "memo_name", "ruta", "nombre", "status")
        .agg(
            F.min(F.struct(table_folder != memo_folder, "candidate"))[
                "candidate"
            ].alias("memo_path")
        )
    )


def memo_files(deliveries: Deliveries, table_name: str) -> DataFrame:
    """Map each table `_file` that requires a memo file to its `_memo` path. Raises if any is missing."""
    listing = deliveries.listing
    file_pairs = with_memo_file(
        listing.where(F.col("nombre") == table_name), listing
    ).dropna(subset="memo_name")
    error = F.when(
        F.isnull("memo_path"),
        F.format_string("delivery %s lacks the memo file %s", "entrega", "memo_name"),
    )
    file_pairs, metrics = materialize_with_metrics(
        file_pairs, "memo-files", lack=F.min(error)
    )
    if metrics["lack"]:
        raise FileNotFoundError(metrics["lack"])
    return file_pairs.selectExpr("ruta AS _file", "memo_path AS _memo")


def memo_pages(deliveries: Deliveries, table_name: str) -> DataFrame:
    """Split a table's memo files into numbered pages, which overlap so that a block header is never truncated.

    The pages are materialized because each memo field reads them three times.
    """
    stem = table_name.rpartition(".")[0]
    is_dbase3 = F.lower("nombre").endswith(".dbt")
    page_size = F.col("block_size") * _BLOCKS_PER_PAGE
    range_size = page_size * F.ceil(_RANGE_BYTES / page_size)
    ranges = (
        deliveries.named(
            *(f"{stem}.{extension}" for extension in ("fpt", "FPT", "dbt", "DBT"))
        )
        .withColumn(
            "block_size",
            F.when(is_dbase3, _DBASE3_BLOCK_BYTES).otherwise(
                read_uint_be("preamble", 6, 2)
            ),
        )
        .where("block_size > 0 AND size_bytes > 0")
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(0), F.col("size_bytes") - 1, range_size)),
        )
        .withColumn(
            "length",
            F.least(
                range_size + _BLOCK_HEADER_BYTES, F.col("size_bytes") - F.col("start")
            ),
        )
    )
    page_slices = map_offsets(
        "bytes",
        page_size,
        lambda data, offset: byte_range(data, offset, page_size + _BLOCK_HEADER_BYTES),
    )
    pages = (
        deliveries.fetch(ranges)
        .withColumn("_marked", is_dbase3)
        .select(
            "ruta",
            "_marked",
            "size_bytes",
            "block_size",
            "start",
            F.posexplode(page_slices).alias("index", "page"),
        )
        .where(F.col("index") * page_size < range_size)
        .selectExpr(
            "ruta AS _memo",
            f"start div (block_size * {_BLOCKS_PER_PAGE}) + index AS _page_no",
            "size_bytes AS _file_size",
            "block_size AS _block_size",
            "_marked",
            "page AS _page",
        )
    )
    return materialize(pages, "memo-pages")


def _find_terminator(offset: Column) -> Column:
    """Return the file offset of the first terminator in `_page` at or after the given file offset, or null."""
    page_size = F.col("_block_size") * _BLOCKS_PER_PAGE
    position = F.instr(
        F.decode(byte_range("_page", offset % page_size, page_size), "ISO-8859-1"),
        _DBASE3_END,
    )
    return offset + F.nullif(position, F.lit(0)) - 1


def _with_text_offsets(
    records: DataFrame, block_no: Column, pages: DataFrame
) -> DataFrame:
    """Add the `_begin` and `_end` offsets of each record's memo text, using its block header or the next terminator."""
    block_size = F.col("_block_size")
    is_dbase3 = F.col("_marked")
    later_pages = (
        Window.partitionBy("_memo")
        .orderBy(F.desc("_page_no"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    terminators = (
        pages.where(is_dbase3)
        .select(
            "_memo",
            "_page_no",
            _find_terminator(F.col("_page_no") * _BLOCKS_PER_PAGE * block_size).alias(
                "mark"
            ),
        )
        .select(
            "_memo", "_page_no", F.min("mark").over(later_pages).alias("_later_mark")
        )
    )
    begin = block_no * block_size + F.when(is_dbase3, 0).otherwise(_BLOCK_HEADER_BYTES)
    end_from_header = begin + read_uint_be(
        "_page", block_no % _BLOCKS_PER_PAGE * block_size + 4, 4
    )
    end = F.when(
        is_dbase3, F.coalesce(_find_terminator(begin), "_later_mark")
    ).otherwise(end_from_header)
    bounds_error = F.format_string(
        "%s: the memo of record %d lies outside its memo file", "_file", "_record_no"
    )
    return (
        records.withColumn("_page_no", F.floor(block_no / _BLOCKS_PER_PAGE))
        .join(
            pages.join(terminators, ["_memo", "_page_no"], "left"),
            ["_memo", "_page_no"],
            "left",
        )
        .withColumn("_begin", begin)
        .withColumn(
            "_end",
            F.when(end <= F.col("_file_size"), end).when(
                block_no.isNotNull(), F.raise_error(bounds_error)
            ),
        )
        .drop("_page_no", "_file_size", "_page")
    )


def with_memo_text(
    records: DataFrame, field: str, memos: DataFrame, pages: DataFrame, code_page: str
) -> DataFrame:
    """Populate `field` with the untrimmed memo text that each block number points to. Block 0 yields null."""
    pointer_col = memo_block_column(field)
    block_no = F.nullif(F.col(quoted(pointer_col)), F.lit(0))
    # Give records without a memo a unique join key to avoid skewing them all into one partition.
    unique_key = F.concat_ws("\0", "_file", "_record_no")
    keyed_records = records.join(memos, "_file", "left").withColumn(
        "_memo", F.nvl2(block_no, F.col("_memo"), unique_key)
    )

    begin = F.col("_begin")
    end = F.col("_end")
    page_size = F.col("_block_size") * _BLOCKS_PER_PAGE
    page_numbers = F.sequence(
        F.floor(begin / page_size), F.floor(F.greatest(begin, end - 1) / page_size)
    )
    page_start = F.col("_page_no") * page_size
    offset = F.greatest(begin - page_start, F.lit(0))
    fragment = decode_code_page(
        byte_range("_page", offset, F.least(end - page_start, page_size) - offset),
        code_page,
    )
    fragments = (
        _with_text_offsets(keyed_records, block_no, pages)
        .withColumn("_page_no", F.explode_outer(page_numbers))
        .join(pages.select("_memo", "_page_no", "_page"), ["_memo", "_page_no"], "left")
    )
    # Each group holds the fragments of one memo, so the collected list is no larger than the resulting value.
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("_page_no", fragment.alias("text")))
    )
    text = F.when(
        F.count("_page_no") > 0, F.array_join(sorted_fragments["text"], "")
    ).otherwise(F.first(quoted(field)))
    key_cols = ["_file", "_record_no"]
    output_cols = [name for name in records.columns if name != pointer_col]
    passthrough_aggs = [
        F.first(quoted(name)).alias(name)
        for name in output_cols
        if name not in (*key_cols, field)
    ]
    return (
        fragments.groupBy(*key_cols)
        .agg(text.alias(field), *passthrough_aggs)
        .select(*map(quoted, output_cols))
    )

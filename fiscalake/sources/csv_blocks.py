"""Cutting large CSV files into records, block by block and in parallel.

A line break ends a record only outside quotes, and a task cannot see whether its block starts inside any.
So a first pass sums up each block in one row: whether it holds an odd number of quotes, how many records
end in it either way, and the few bytes at its edges. Those rows, in order, settle how every block starts,
expose an unclosed quote, and piece together the records that cross an edge. In the second pass each task
cuts all its other records where it reads them, so they are never shuffled.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fiscalake.operators.totals import union_by_name
from fiscalake.paths import SharedPath
from fiscalake.scratch import materialize_with_metrics
from fiscalake.session import run_concurrently

# Maximum bytes the first pass retains at each end of a block. If a file needs more, those blocks are re-read.
EDGE_BYTES = 64 << 10

# A cross-block record longer than this is assumed to result from unbalanced quotes and fails the load.
MAX_RECORD_BYTES = 128 << 20

# Each scan broadcasts four numbers per block. Files are scanned in groups of about this size,
# which keeps the broadcast below 10 MB at Spark's default split size.
SCAN_BYTES = 16 << 40

_QUOTE, _CR, _LF = b'"\r\n'
_BLOCK_SUMMARY_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "start": pa.int64(),
        "block": pa.int64(),
        "odd": pa.int64(),
        "spare": pa.int64(),
    }
    | {"ends": pa.list_(pa.int64()), "head_bytes": pa.int64(), "tail_bytes": pa.int64()}
    | {"head": pa.binary(), "tail": pa.binary()}
)


def read_records_by_block(
    spark: SparkSession, file_sizes: Mapping[str, int]
) -> DataFrame:
    """Read the files in `file_sizes` into rows of `file`, zero-based record `number` and raw `record` bytes.

    Raises before reassembling any record if a quote is unclosed or a cross-block record exceeds `MAX_RECORD_BYTES`.
    """
    separators = run_concurrently(
        spark,
        [
            partial(_detect_line_separator, SharedPath(spark, path))
            for path in file_sizes
        ],
        at_once=32,
    )
    scan_groups, total_bytes = defaultdict(list), 0
    for (path, size), separator in zip(file_sizes.items(), separators):
        scan_groups[separator, total_bytes // SCAN_BYTES].append(
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
        )
        total_bytes += size
    return union_by_name(
        _scan(spark, paths, separator) for (separator, _), paths in scan_groups.items()
    )


def _detect_line_separator(file: SharedPath) -> bytes:
    """Choose Spark's `lineSep` for a file. CR and LF yield the same records, but a rare one would yield huge lines."""
    unquoted = b"".join(file.read_start(EDGE_BYTES).split(b'"')[::2])
    return b"\r" if unquoted.count(_CR) > 2 * unquoted.count(_LF) else b"\n"


def _scan(spark: SparkSession, paths: Sequence[str], separator: bytes) -> DataFrame:
    lines = spark.read.text(list(paths), lineSep=separator.decode()).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS start",
        "xxhash64(_metadata.file_path, _metadata.file_block_start, _metadata.file_block_length) AS block",
        f"least({EDGE_BYTES}, _metadata.file_block_length div 32) AS edge_bytes",
        "binary(value) AS line",
    )
    blocks = _with_block_positions(_build_block_summaries(lines, separator))
    # Block IDs hash the byte range, so a read that splits the files differently finds no match and raises.
    first_record = F.coalesce(
        "first",
        F.raise_error(
            F.concat("file", F.lit(" was divided differently between two reads"))
        ),
    )
    in_block_records = (
        lines.join(
            F.broadcast(blocks.select("block", "starts_open", "first", "after")),
            "block",
            "left",
        )
        .select(
            "file", "block", "starts_open", first_record.alias("first"), "after", "line"
        )
        .mapInArrow(
            partial(_extract_in_block_records, separator),
            "file string, number long, record binary",
        )
    )
    return in_block_records.union(
        _assemble_cross_block_records(blocks, lines, separator)
    )


def _build_block_summaries(lines: DataFrame, separator: bytes) -> DataFrame:
    return lines.mapInArrow(
        partial(_summarise_blocks, separator), from_arrow_schema(_BLOCK_SUMMARY_SCHEMA)
    )


def _with_block_positions(summaries: DataFrame) -> DataFrame:
    """Add each block's quote state (`starts_open`, `ends_open`) and the records [`first`, `after`) that end in it."""
    window = Window.partitionBy("file").orderBy("start")
    parity = F.col("odd")
    end_count = F.col("ends")[F.col("starts_open").cast("int")]
    is_last = F.col("is_last")
    positioned = (
        summaries.withColumn(
            "starts_open", (F.sum(parity).over(window) - parity) % 2 == 1
        )
        .withColumns(
            {
                "ends_open": F.col("starts_open") != (parity == 1),
                "is_last": F.lead(parity).over(window).isNull(),
            }
        )
        .withColumn("first", F.sum(end_count).over(window) - end_count)
        .withColumn(
            "after",
            F.col("first")
            + end_count
            - F.when(is_last & ~F.col("ends_open"), F.col("spare")).otherwise(0),
        )
    )
    quote_error = F.when(
        is_last & F.col("ends_open"),
        _format_error_message("after", F.lit("a quote is never closed")),
    )
    blocks, metrics = materialize_with_metrics(
        positioned, "csv-blocks", unclosed=F.min(quote_error)
    )
    if metrics["unclosed"]:
        raise ValueError(metrics["unclosed"])
    return blocks


def _assemble_cross_block_records(
    blocks: DataFrame, lines: DataFrame, separator: bytes
) -> DataFrame:
    """Reassemble records that span multiple blocks from the blocks' head and tail fragments."""
    fragments = _extract_fragments(blocks)
    length = F.col("bytes")
    length_error = F.when(
        length > MAX_RECORD_BYTES,
        _format_error_message("number", F.format_string("it has %d bytes", length)),
    )
    record_stats = fragments.groupBy("file", "number").agg(
        F.sum(length).alias("bytes"), F.expr("any(text IS NULL) AS cut")
    )
    error, files_to_reread = record_stats.agg(
        F.min(length_error), F.collect_set(F.when(F.col("cut"), F.col("file")))
    ).first()
    if error:
        raise ValueError(error)
    if files_to_reread:
        edge_sizes = fragments.groupBy("block").agg(F.max(length).alias("edge_bytes"))
        reread_lines = (
            lines.where(F.col("file").isin(files_to_reread))
            .drop("edge_bytes")
            .join(F.broadcast(edge_sizes), "block")
        )
        edges = _build_block_summaries(reread_lines, separator).select(
            "block", "head", "tail"
        )
        reread_blocks = blocks.drop("head", "tail").join(edges, "block")
        fragments = _extract_fragments(
            blocks.where(~F.col("file").isin(files_to_reread)).unionByName(
                reread_blocks
            )
        )
    text = F.expr(
        "aggregate(sort_array(collect_list(struct(start, text))), X'', (all, one) -> all || one.text)"
    )
    return fragments.groupBy("file", "number").agg(text.alias("record"))


def _extract_fragments(blocks: DataFrame) -> DataFrame:
    """Return one row per fragment with its record `number`, size in `bytes` and `text` (null if not retained)."""
    head = "struct(starts_open AS needed, first AS number, head_bytes AS bytes, head AS text)"
    has_tail = "ends_open AND (after > first OR NOT starts_open)"
    tail = f"struct({has_tail} AS needed, after AS number, tail_bytes AS bytes, tail AS text)"
    return blocks.selectExpr(
        "file", "start", "block", f"inline(array({head}, {tail}))"
    ).where("needed")


def _format_error_message(record_number_col: str, reason: Column) -> Column:
    return F.format_string(
        "%s, record %d: not a valid record: %s", "file", record_number_col, reason
    )


def _iter_blocks(
    separator: bytes, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[dict, Iterator[bytes]]]:
    """Yield each block's metadata and its text in chunks of bounded size. Every chunk ends with the separator."""

    def iter_chunks() -> Iterator[tuple[dict, bytes]]:
        for batch in filter(len, batches):
            boundaries = np.flatnonzero(np.diff(batch["block"].to_numpy())) + 1
            for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
                (block,) = batch.drop_columns("line").slice(start, 1).to_pylist()
                lines = pa.ListArray.from_arrays([start, end], batch["line"])
                yield block, pc.binary_join(
                    lines, pa.scalar(separator, lines.type.value_type)
                )[0].as_py() + separator

    return (
        (block, map(itemgetter(1), group))
        for block, group in groupby(iter_chunks(), itemgetter(0))
    )


def _find_line_breaks(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the offset of each CR and LF, the quote parity before it, and a mask that excludes the LF of a CRLF."""
    codes = np.frombuffer(text, np.uint8)
    offsets = np.flatnonzero((codes == _CR) | (codes == _LF))
    is_break_start = (codes[offsets] == _CR) | (codes[offsets - 1] != _CR)
    return (
        offsets,
        np.flatnonzero(codes == _QUOTE).searchsorted(offsets) % 2,
        is_break_start,
    )


def _summarise_blocks(
    separator: bytes, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one summary row per block. `ends` counts its record terminators if it starts outside or inside quotes.

    `head` continues an earlier record if the block starts inside quotes, and `tail` continues into the next block
    if it ends inside quotes. `spare` is 1 if the separator appended to a file's last line would add an extra record.
    """
    for block, chunks in _iter_blocks(separator, batches):
        size = 0
        quote_parity = 0
        end_counts = [0, 0]
        first_break = {}
        after_last_break = [0, 0]
        edge_bytes = block["edge_bytes"]
        prefix = b""
        suffix = b""
        for chunk in chunks:
            offsets, parities, is_break_start = (
                values[1:] for values in _find_line_breaks(separator + chunk)
            )
            for starts_open in (0, 1):
                if (is_unquoted := parities ^ quote_parity == starts_open).any():
                    end_counts[starts_open] += int(is_break_start[is_unquoted].sum())
                    first_break.setdefault(
                        starts_open, size + int(offsets[is_unquoted][0]) - 1
                    )
                    after_last_break[starts_open] = size + int(offsets[is_unquoted][-1])
            prefix = (prefix + chunk[:edge_bytes])[:edge_bytes]
            suffix = (suffix + chunk[-edge_bytes - 2 :])[-edge_bytes - 2 :]
            size = size + len(chunk)
            quote_parity = (quote_parity + chunk.count(_QUOTE)) % 2
        head_bytes = first_break.get(1, size)
        tail_bytes = size - after_last_break[1 - quote_parity]
        counts = {
            "odd": quote_parity,
            "spare": int(suffix.endswith(b"\n\r")),
            "ends": end_counts,
        }
        edges = {
            "head": prefix[:head_bytes] if head_bytes <= edge_bytes else None,
            "head_bytes": head_bytes,
        }
        edges |= {
            "tail": suffix[-tail_bytes:] if tail_bytes <= edge_bytes else None,
            "tail_bytes": tail_bytes,
        }
        yield pa.RecordBatch.from_pylist(
            [block | counts | edges], _BLOCK_SUMMARY_SCHEMA
        )


def _extract_in_block_records(
    separator: bytes, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the records that start and end within a single block."""
    for block, chunks in _iter_blocks(separator, batches):
        # The remainder always starts with the line break that precedes the next record.
        record_no = block["first"]
        remainder = separator + b'"' * block["starts_open"]
        for chunk in chunks:
            chunk = remainder + chunk
            offsets, parities, is_break_start = _find_line_breaks(chunk)
            offsets = offsets[parities == 0]
            record_indices = np.flatnonzero(is_break_start[parities == 0][1:])
            record_numbers = np.arange(record_no, record_no + len(record_indices))
            record_no = record_no + len(record_indices)
            remainder = chunk[offsets[-1] :]

            # Elements of this zero-copy view alternate between line breaks and the text between them.
            bounds = np.column_stack([offsets, offsets + 1]).astype(np.int32).ravel()
            view = pa.Array.from_buffers(
                pa.binary(),
                len(bounds) - 1,
                [None, pa.py_buffer(bounds), pa.py_buffer(chunk)],
            )
            is_in_block = (record_numbers >= block["first"] + block["starts_open"]) & (
                record_numbers < block["after"]
            )
            records = view.take(2 * record_indices[is_in_block] + 1)
            file = pa.repeat(block["file"], len(records))
            yield pa.record_batch(
                {"file": file, "number": record_numbers[is_in_block], "record": records}
            )

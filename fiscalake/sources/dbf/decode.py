"""Executor-side decoding of blocks of fixed-width records into Arrow columns.

A block is viewed as a byte matrix with one record per row. Each field is a column slice of that matrix and
its conversion is vectorised, so no Python code runs per record. Binary values are little-endian.
"""

import json
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Lineage columns identifying a record's source. Record numbers are 1-based and count deleted records.
ORIGIN_COLUMNS = ["_file", "_delivery", "_record_no"]

DELETED_FLAG = b"*"

# Type code of Visual FoxPro's hidden flags field, whose bits mark nulls and varchars shorter than their field.
FLAGS_FIELD_TYPE = "0"

_PADDING = " \0"
_JULIAN_DAY_OF_1970 = 2_440_588
_MILLISECONDS_PER_DAY = 86_400_000

# Narrow records grow when padded with the columns of all other tables, so output batches are capped at this size.
_SHARED_BATCH_ROWS = 8192


def _slice_field(
    records: np.ndarray, rows: np.ndarray, offset: int, width: int
) -> np.ndarray:
    """Extract one field from the given rows. Copying whole cells is much faster than copying byte by byte."""
    cells = records[:, offset : offset + width]
    return (
        cells.view(f"V{width}")[rows, 0].view(np.uint8).reshape(-1, width)
        if width
        else cells[rows]
    )


def _is_in(cells: np.ndarray, byte_values: bytes) -> np.ndarray:
    lookup = np.zeros(256, bool)
    lookup[list(byte_values)] = True
    return lookup[cells]


def _to_raw_strings(cells: np.ndarray) -> pa.Array:
    """Convert each row of a field slice to an Arrow string without decoding its bytes."""
    count, width = cells.shape
    offsets = np.arange(count + 1, dtype=np.int32) * width
    return pa.StringArray.from_buffers(
        count, pa.py_buffer(offsets), pa.py_buffer(cells.ravel())
    )


def _to_utf8(text: pa.Array, code_page: str) -> pa.Array:
    """Transcode the whole data buffer to UTF-8, shifting each offset by the extra bytes added before it."""
    offsets = np.frombuffer(text.buffers()[1], np.int32, len(text) + 1)
    data = text.buffers()[2][: offsets[-1]].to_pybytes()
    if data.isascii():
        return text
    extra_bytes = np.array(
        [
            len(char.encode()) - 1
            for char in bytes(range(256)).decode(code_page, "replace")
        ]
    )
    codes = np.frombuffer(data, np.uint8)
    non_ascii = np.flatnonzero(codes > 127)
    shifts = np.cumsum(np.insert(extra_bytes[codes[non_ascii]], 0, 0), dtype=np.int32)
    buffers = (
        offsets + shifts[np.searchsorted(non_ascii, offsets)],
        data.decode(code_page, "replace").encode(),
    )
    return pa.StringArray.from_buffers(len(text), *map(pa.py_buffer, buffers))


def _blank_to_null(text: pa.Array) -> pa.Array:
    trimmed = pc.ascii_trim(text, _PADDING)
    return pc.if_else(pc.equal(trimmed, ""), None, trimmed)


def _decode_dates(cells: np.ndarray) -> pa.Array:
    iso_dates = _to_raw_strings(np.insert(cells, [4, 6], ord("-"), axis=1))
    return pc.if_else(_is_in(cells, b"0 \0").all(axis=1), None, iso_dates).cast(
        pa.date32()
    )


def _decode_logicals(cells: np.ndarray) -> pa.Array:
    flags = cells[:, 0]
    if (invalid := flags[~_is_in(flags, b"TtYyFfNn? \0")]).size:
        raise ValueError(f"{bytes(invalid[:1])!r} is not a logical value")
    return pa.array(_is_in(flags, b"TtYy"), mask=_is_in(flags, b"? \0"))


def _decode_currency(cells: np.ndarray) -> pa.Array:
    unscaled = pa.array(cells.view("<i8")[:, 0]).cast(pa.decimal128(19, 0))
    return unscaled.view(pa.decimal128(19, 4))


def _decode_timestamps(cells: np.ndarray) -> pa.Array:
    julian_day, millis_of_day = cells.view("<u4").astype(np.int64).T
    epoch_millis = (
        julian_day - _JULIAN_DAY_OF_1970
    ) * _MILLISECONDS_PER_DAY + millis_of_day
    return pa.array(
        epoch_millis,
        pa.timestamp("ms"),
        mask=(julian_day == 0) | _is_in(cells, b" ").all(axis=1),
    )


def _pad_varchar(cells: np.ndarray, is_short: np.ndarray) -> np.ndarray:
    """Right-pad varchar cells with spaces. A value shorter than its field stores its length in the last byte."""
    width = cells.shape[1]
    lengths = np.where(is_short, cells[:, -1], width)
    if (lengths[is_short] >= width).any():
        raise ValueError("a varchar text is longer than its field")
    return np.where(np.arange(width) < lengths[:, None], cells, np.uint8(ord(" ")))


def memo_block_column(memo_field: str) -> str:
    """Return the name of the temporary column holding a memo field's block numbers until its text is looked up."""
    return f"_block_of_{memo_field}"


def _decode_memo_blocks(cells: np.ndarray) -> pa.Array:
    if cells.shape[1] == 4:
        return pa.array(cells.view("<u4")[:, 0], mask=_is_in(cells, b" ").all(axis=1))
    return _blank_to_null(_to_raw_strings(cells)).cast(pa.int64())


def decode_field(
    cells: np.ndarray, field: dict, target_type: pa.DataType, code_page: str
) -> pa.Array:
    """Decode a field slice according to its dBase type and cast it losslessly to `target_type`.

    Memo fields decode to their block numbers.
    """
    match field["kind"]:
        case "C" | "V":
            values = _to_utf8(
                pc.ascii_rtrim(_to_raw_strings(cells), _PADDING), code_page
            )
            values = values if target_type == pa.string() else _blank_to_null(values)
        case "N" | "F":
            decimal_type = (
                target_type
                if pa.types.is_decimal(target_type)
                else pa.decimal128(38, field["decimals"])
            )
            values = _blank_to_null(_to_raw_strings(cells)).cast(decimal_type)
        case "D":
            values = _decode_dates(cells)
        case "L":
            values = _decode_logicals(cells)
        case "I":
            values = pa.array(cells.view("<i4")[:, 0])
        case "Y":
            values = _decode_currency(cells)
        case "B":
            values = pa.array(cells.view("<f8")[:, 0])
        case "T":
            values = _decode_timestamps(cells)
        case "M":
            values = _decode_memo_blocks(cells)
        case field_type:
            raise ValueError(f"fields of type {field_type!r} are not supported")
    return values.cast(target_type)


@dataclass(frozen=True)
class Decoder:
    """Decodes batches of blocks into batches of non-deleted records: `ORIGIN_COLUMNS`, then the `wanted` columns.

    A field may be a memo in only some files. In those files it is null and its `memo_block_column` is
    populated instead. One such column is appended for each of `memo_fields`.
    """

    wanted: pa.Schema
    memo_fields: Sequence[str]
    code_page: str

    def decode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Decode blocks with the same layout together, so many small files cost no more than one large file."""
        for batch in batches:
            indices_by_layout = defaultdict(list)
            for index, layout in enumerate(batch["layout"].to_pylist()):
                indices_by_layout[layout].append(index)
            for indices in indices_by_layout.values():
                layout_blocks = (
                    batch if len(indices) == len(batch) else batch.take(indices)
                )
                try:
                    yield self._decode_alike(layout_blocks)
                except ValueError:
                    self._blame_file(layout_blocks)
                    raise

    def _blame_file(self, blocks: pa.RecordBatch) -> None:
        """Decode the blocks of a failed group individually and re-raise the error with the failing file's path."""
        for index, path in enumerate(blocks["ruta"].to_pylist()):
            try:
                self._decode_alike(blocks.slice(index, 1))
            except ValueError as error:
                raise ValueError(f"{path}: {error}") from None

    def _decode_alike(self, blocks: pa.RecordBatch) -> pa.RecordBatch:
        layout = json.loads(blocks["layout"][0].as_py())
        fields = {}
        offset = len(DELETED_FLAG)
        flag_bit = 0
        for field in layout["fields"]:
            fields[field["name"]] = {**field, "offset": offset, "bit": flag_bit}
            offset += field["width"]
            flag_bit += (field["kind"] in "VQ") + field["nullable"]
        if offset > layout["record_length"]:
            raise ValueError("its fields are wider than its records")

        contents = [content.as_buffer() for content in blocks["bytes"]]
        records = np.frombuffer(b"".join(contents), np.uint8).reshape(
            -1, layout["record_length"]
        )
        counts = (
            np.array([len(content) for content in contents]) // layout["record_length"]
        )
        live_rows = np.flatnonzero(records[:, 0] != ord(DELETED_FLAG))
        block_indices = np.repeat(np.arange(len(counts)), counts)[live_rows]
        record_no = (
            live_rows
            + (blocks["first_record"].to_numpy() - (counts.cumsum() - counts))[
                block_indices
            ]
            + 1
        )

        origin = [
            blocks["ruta"].take(block_indices),
            blocks["entrega"].take(block_indices),
            pa.array(record_no),
        ]
        flags_field = next(
            (field for field in fields.values() if field["kind"] == FLAGS_FIELD_TYPE),
            {"offset": 0, "width": 0},
        )
        flags = (
            np.unpackbits(
                _slice_field(
                    records, live_rows, flags_field["offset"], flags_field["width"]
                ),
                axis=1,
                bitorder="little",
            )
            > 0
        )
        memos = {
            name: fields.pop(name)
            for name in self.memo_fields
            if fields.get(name, {}).get("kind") == "M"
        }
        read_column = partial(self._column, records, live_rows, flags)
        columns = [
            read_column(fields.get(target_field.name), target_field.type)
            for target_field in self.wanted
        ]
        pointers = {
            memo_block_column(name): read_column(memos.get(name), pa.int64())
            for name in self.memo_fields
        }
        return pa.record_batch(
            [*origin, *columns, *pointers.values()],
            names=[*ORIGIN_COLUMNS, *self.wanted.names, *pointers],
        )

    def _column(
        self,
        records: np.ndarray,
        rows: np.ndarray,
        flags: np.ndarray,
        field: dict | None,
        target_type: pa.DataType,
    ) -> pa.Array:
        if field is None:
            return pa.nulls(len(rows), target_type)
        try:
            cells, is_varchar = (
                _slice_field(records, rows, field["offset"], field["width"]),
                field["kind"] == "V",
            )
            if field["kind"] == "M" and field["name"] not in self.memo_fields:
                raise ValueError(
                    "it is a memo field, and must be listed in memo_fields"
                )
            if is_varchar:
                if field["bit"] >= flags.shape[1]:
                    raise ValueError("it is a varchar field without a flag bit")
                cells = _pad_varchar(cells, flags[:, field["bit"]])
            values = decode_field(cells, field, target_type, self.code_page)
            if field["nullable"] and field["bit"] + is_varchar < flags.shape[1]:
                return pc.if_else(flags[:, field["bit"] + is_varchar], None, values)
            return values
        except (ValueError, NotImplementedError) as error:
            raise ValueError(f"field {field['name']}: {error}") from None


@dataclass(frozen=True)
class SharedDecoder:
    """Decodes the blocks of several tables into one shared `schema`, whose first column is the index into `parts`.

    Each part is a file name, its decoder, and a mapping from shared schema columns to decoded columns.
    """

    parts: Sequence[tuple[str, Decoder, Mapping[str, str]]]
    schema: pa.Schema

    def decode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, *shared_fields = self.schema
        null_columns = {
            field.name: pa.nulls(_SHARED_BATCH_ROWS, field.type)
            for field in shared_fields
        }
        for batch in batches:
            for part_index, (file_name, decoder, column_mapping) in enumerate(
                self.parts
            ):
                if decoded := list(
                    decoder.decode([batch.filter(pc.equal(batch["nombre"], file_name))])
                ):
                    for records in (
                        pa.Table.from_batches(decoded)
                        .combine_chunks()
                        .to_batches(_SHARED_BATCH_ROWS)
                    ):
                        columns = null_columns | {
                            column: records[field]
                            for column, field in column_mapping.items()
                        }
                        arrays = (
                            column.slice(0, len(records)) for column in columns.values()
                        )
                        yield pa.record_batch(
                            [np.full(len(records), part_index, np.int32), *arrays],
                            self.schema,
                        )

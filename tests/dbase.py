"""A row-based reference dBase writer and reader, used to verify the columnar scan."""

import struct
from collections.abc import Iterator, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from fiscalake.staging.tables import EXTRACT_SPECS, source_schema


class Field(NamedTuple):
    name: str
    kind: str
    width: int
    decimals: int = 0


def _encode_value(field: Field, value) -> bytes:
    if isinstance(value, bytes):
        return value.ljust(field.width)
    if value is None:
        return b" " * field.width
    if field.kind == "D":
        return value.strftime("%Y%m%d").encode()
    if field.kind == "N":
        return f"{value:{field.width}.{field.decimals}f}".encode()
    return value.encode("cp1252").ljust(field.width)


def build_dbf_bytes(
    fields: Sequence[Field],
    records: Sequence[Sequence],
    deleted=(),
    foxpro: bool = False,
) -> bytes:
    """Serialize records as a DBF file. Bytes values skip encoding; `deleted` lists zero-based record indexes."""
    descriptors = b"".join(
        struct.pack("<11sc4xBB14x", f.name.encode(), f.kind.encode(), *f[2:])
        for f in fields
    )
    header_tail = descriptors + b"\r" + bytes(263 if foxpro else 0)
    sizes = (
        len(records),
        32 + len(header_tail),
        1 + sum(field.width for field in fields),
    )
    body = b"".join(
        (b"*" if index in deleted else b" ")
        + b"".join(map(_encode_value, fields, record))
        for index, record in enumerate(records)
    )
    return (
        struct.pack("<B3xIHH20x", 48 if foxpro else 3, *sizes)
        + header_tail
        + body
        + (b"" if foxpro else b"\x1a")
    )


def build_memo_bytes(
    texts: Sequence[bytes], block_size: int
) -> tuple[bytes, list[int]]:
    """Return the contents of a memo file and the starting block number of each text."""
    content = struct.pack(">6xH504x", block_size)
    blocks = []
    for text in texts:
        content += bytes(-len(content) % block_size)
        blocks.append(len(content) // block_size)
        content += struct.pack(">II", 1, len(text)) + text
    return content, blocks


def _decode_value(field_type: str, raw: bytes, memo: bytes):
    match field_type:
        case "C" | "V" | "0":
            return raw.rstrip(b" \0").decode("cp1252", "replace")
        case "N" | "F":
            return Decimal(raw.decode()) if raw.strip() else None
        case "D":
            return date.fromisoformat(raw.decode()) if raw.strip(b" 0") else None
        case "L":
            return {b"T": True, b"Y": True, b"F": False, b"N": False}.get(raw.upper())
        case "I":
            return struct.unpack("<i", raw)[0]
        case "Y":
            return Decimal(struct.unpack("<q", raw)[0]).scaleb(-4)
        case "B":
            return struct.unpack("<d", raw)[0]
        case "T":
            day, milliseconds = struct.unpack("<II", raw)
            return (
                datetime(1970, 1, 1)
                + timedelta(days=day - 2440588, milliseconds=milliseconds)
                if day
                else None
            )
    if len(raw) == 10:
        start = 512 * int(raw.strip() or 0)
        return (
            memo[start : memo.index(b"\x1a", start)].decode("cp1252", "replace")
            if start
            else None
        )
    start = struct.unpack("<I", raw)[0] * struct.unpack_from(">H", memo, 6)[0]
    if not start:
        return None
    return memo[
        start + 8 : start + 8 + struct.unpack_from(">I", memo, start + 4)[0]
    ].decode("cp1252", "replace")


def read_fields(content: bytes) -> list[Field]:
    fields = []
    while content[32 + 32 * len(fields)] != 0x0D:
        name, field_type, width, decimals = struct.unpack_from(
            "<11sc4xBB", content, 32 + 32 * len(fields)
        )
        fields.append(
            Field(
                name.partition(b"\0")[0].decode(), field_type.decode(), width, decimals
            )
        )
    return fields


def read_records(content: bytes, memo: bytes = b"") -> Iterator[dict]:
    """Yield each non-deleted record as a dict with lowercase field names and its `record_no`."""
    num_records, header_size, record_size = struct.unpack_from("<IHH", content, 4)
    fields = read_fields(content)
    record_format = "c" + "".join(f"{field.width}s" for field in fields)
    for index in range(num_records):
        deletion_flag, *cells = struct.unpack_from(
            record_format, content, header_size + index * record_size
        )
        if deletion_flag != b"*":
            for bit, i in enumerate(
                i for i, field in enumerate(fields) if field.kind == "V"
            ):
                cells[i] = (
                    cells[i][: cells[i][-1]] if cells[-1][0] >> bit & 1 else cells[i]
                )
            values = {
                field.name.lower(): _decode_value(field.kind, cell, memo)
                for field, cell in zip(fields, cells)
            }
            yield {"record_no": index + 1, **values}


def read_archived_files(folder: str, archive: str = "archivo_dbf") -> list[dict]:
    return pq.read_table(f"{folder}/{archive}.parquet").to_pylist()


def get_file_statuses(files: list[dict]) -> dict[tuple, str]:
    """Return the status of every expected record table file, keyed by delivery and file name."""
    contents = {(file["entrega"], file["nombre"]): file["contenido"] for file in files}

    def get_status(delivery: int, name: str) -> str:
        if (content := contents.get((delivery, name))) is None:
            return "missing"
        num_records, header_size, record_size = struct.unpack_from(
            "<IHH", content.ljust(12), 4
        )
        if len(content) < max(32, header_size + num_records * record_size):
            return "no_header" if len(content) < max(32, header_size) else "cut_short"
        has_memos = any(field.kind == "M" for field in read_fields(content))
        return (
            "no_memo"
            if has_memos and (delivery, name.replace(".dbf", ".dbt")) not in contents
            else "ok"
        )

    expected_files = {
        (delivery, f"{table}.dbf")
        for delivery, _ in contents
        for table in EXTRACT_SPECS
    }
    return {file: get_status(*file) for file in expected_files}


def read_archived_records(source: str | list[dict], name: str) -> list[dict]:
    """Read all files called `name` from a folder's archive or a file list, adding `ruta` and `entrega` to each record."""
    files = source if isinstance(source, list) else read_archived_files(source)
    memo_names = [name.replace(".dbf", extension) for extension in (".fpt", ".dbt")]
    memos = {
        file["entrega"]: file["contenido"]
        for file in files
        if file["nombre"] in memo_names
    }
    return [
        {"ruta": file["ruta"], "entrega": file["entrega"], **record}
        for file in files
        if file["nombre"] == name
        for record in read_records(file["contenido"], memos.get(file["entrega"], b""))
    ]


def read_archive_as_extracts(source: str | list[dict]) -> dict[str, pa.Table]:
    """Decode the eight record tables from a folder's archive or a file list into Arrow tables."""
    return {
        name: pa.Table.from_pylist(
            read_archived_records(source, f"{name}.dbf"),
            to_arrow_schema(source_schema(spec)),
        )
        for name, spec in EXTRACT_SPECS.items()
    }

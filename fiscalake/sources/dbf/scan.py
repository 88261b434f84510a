"""Read all dBase files with the same name as one table, decoding each with the layout in its own header."""

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from fiscalake.sources.dbf import header
from fiscalake.sources.dbf.decode import (
    FLAGS_FIELD_TYPE,
    ORIGIN_COLUMNS,
    Decoder,
    SharedDecoder,
    memo_block_column,
)
from fiscalake.sources.dbf.deliveries import Deliveries
from fiscalake.sources.dbf.memo import memo_files, memo_pages, with_memo_text

CODE_PAGE = "cp1252"

# The unit of parallelism: files are split into blocks of at most this size.
BLOCK_BYTES = 4 << 20

# Spark type for each dBase field type, except text-encoded numbers, whose type depends on their width.
_SPARK_TYPES = {
    "C": StringType(),
    "V": StringType(),
    "M": StringType(),
    "D": DateType(),
    "L": BooleanType(),
    "I": IntegerType(),
    "Y": DecimalType(19, 4),
    "B": DoubleType(),
    "T": TimestampNTZType(),
}
_NUMERIC_FIELD_TYPES = {"N", "F"}


@dataclass(frozen=True)
class DbfTable:
    """Merged header metadata of all files with one name. `unreadable` maps unsupported fields to their dBase types."""

    name: str
    files: int
    size_bytes: int
    schema: StructType
    memo_fields: Sequence[str]
    unreadable: Mapping[str, str]

    def narrowed(
        self, field_names: Collection[str] | None = None
    ) -> tuple[StructType, list[str]]:
        """Return the schema and memo fields for `field_names` (default: all). Raise if any has an unsupported type."""
        for field, field_type in self.unreadable.items():
            if field_names is None or field in field_names:
                raise ValueError(
                    f"{self.name}: field {field}: fields of type {field_type!r} are not supported"
                )
        schema = StructType(
            [
                field
                for field in self.schema
                if field_names is None or field.name in field_names
            ]
        )
        return schema, [field for field in self.memo_fields if field in schema.names]


class ReadSpec(NamedTuple):
    """The fields to decode from files called `name`. In a shared scan, `columns` maps output columns to fields."""

    name: str
    fields: StructType
    memo_fields: Sequence[str] = ()
    columns: Mapping[str, str] = {}
    size_bytes: int = 1

    def decoded_schema(self, deliveries: Deliveries) -> StructType:
        """Return the decoder's output schema: `ORIGIN_COLUMNS`, the data fields and the memo block numbers."""
        origin_types = (
            StringType(),
            deliveries.files.schema["entrega"].dataType,
            LongType(),
        )
        memo_pointers = [
            StructField(memo_block_column(field), LongType())
            for field in self.memo_fields
        ]
        return StructType(
            [
                *map(StructField, ORIGIN_COLUMNS, origin_types),
                *self.fields,
                *memo_pointers,
            ]
        )

    def decoder(self, code_page: str) -> Decoder:
        return Decoder(to_arrow_schema(self.fields), self.memo_fields, code_page)


def _spark_type(field: Row) -> DataType:
    """Return a Spark type that fits the field in every file, falling back to string if the types conflict."""
    if set(field.kinds) <= _NUMERIC_FIELD_TYPES:
        return DecimalType(min(38, field.width + field.decimals), field.decimals)
    return _SPARK_TYPES[field.kinds[0]] if len(field.kinds) == 1 else StringType()


def inspect_tables(
    deliveries: Deliveries, names: Collection[str]
) -> dict[str, DbfTable]:
    """Merge the file headers for each name. Raise if a file is missing or corrupt.

    Files with the same layout are aggregated first, and only one row per distinct field is collected.
    """
    header_error = F.when(
        F.col("status") != header.OK, F.concat_ws(": ", "ruta", "status")
    )
    # Each layout also contributes one row with a null field, which carries its file count and any header error.
    summary_df = (
        deliveries.listing.where(F.col("nombre").isin(*names))
        .groupBy("nombre", "descriptors")
        .agg(
            F.count("*").alias("files"),
            F.sum("size_bytes").alias("size"),
            F.min(header_error).alias("damage"),
        )
        .select(
            "*",
            F.posexplode(F.array_prepend(header.fields(), None)).alias(
                "position", "field"
            ),
        )
        .where(F.col("field").isNull() | (F.col("field.kind") != FLAGS_FIELD_TYPE))
        .groupBy("nombre", "field.name")
        .agg(
            F.sum("files").alias("files"),
            F.sum("size").alias("size"),
            F.min("damage").alias("damage"),
            F.expr("sum(position * files) / sum(files) AS position"),
            F.collect_set("field.kind").alias("kinds"),
            F.max("field.width").alias("width"),
            F.max("field.decimals").alias("decimals"),
        )
    )
    rows_by_name = defaultdict(list)
    for row in sorted(
        summary_df.collect(), key=lambda row: (row.position, row.name or "")
    ):
        rows_by_name[row.nombre].append(row)
    if missing := sorted(set(names) - rows_by_name.keys()):
        raise FileNotFoundError(f"no delivery holds {', '.join(missing)}")

    tables = {}
    for name, (totals, *fields) in rows_by_name.items():
        if totals.damage:
            raise ValueError(f"damaged dBase file {totals.damage}")
        unsupported = {
            f.name: dbf_type
            for f in fields
            for dbf_type in f.kinds
            if dbf_type not in (*_SPARK_TYPES, *_NUMERIC_FIELD_TYPES)
        }
        schema = StructType(
            [
                StructField(f.name, _spark_type(f))
                for f in fields
                if f.name not in unsupported
            ]
        )
        memo_fields = [f.name for f in fields if "M" in f.kinds]
        tables[name] = DbfTable(
            name, totals.files, totals.size, schema, memo_fields, unsupported
        )
    return tables


def find_memo_fields(
    deliveries: Deliveries, name: str, field_names: Collection[str]
) -> list[str]:
    """Return the `field_names` that are memo fields in any file called `name`."""
    fields_df = deliveries.listing.where(F.col("nombre") == name).select(
        F.inline(header.fields())
    )
    memos_df = (
        fields_df.where((F.col("kind") == "M") & F.col("name").isin(*field_names))
        .select("name")
        .distinct()
    )
    return sorted(field for (field,) in memos_df.collect())


def scan_table(
    deliveries: Deliveries,
    name: str,
    schema: StructType,
    memo_fields: Sequence[str] = (),
    code_page: str = CODE_PAGE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Build the scan plan for `read_dbf`. Also used for streaming, where having no files yet is not an error."""
    read_spec = ReadSpec(name, schema, memo_fields)
    blocks_df = _read_blocks(deliveries, {name: 1}, block_bytes)
    records_df = blocks_df.mapInArrow(
        read_spec.decoder(code_page).decode, read_spec.decoded_schema(deliveries)
    )
    return with_memo_texts(records_df, deliveries, read_spec, code_page)


def scan_tables(
    deliveries: Deliveries,
    read_specs: Sequence[ReadSpec],
    index_column: str,
    code_page: str = CODE_PAGE,
) -> DataFrame:
    """Decode several tables in a single pass, into the union of the read specs' `columns`.

    Each row has the index of its read spec, and nulls in the columns that the spec does not populate. Specs
    that populate the same column must agree on its type. Several specs may read the same files.
    """
    types = {index_column: IntegerType()}
    for spec in read_specs:
        decoded_schema = spec.decoded_schema(deliveries)
        types |= {
            column: decoded_schema[field].dataType
            for column, field in spec.columns.items()
        }
    schema = StructType([StructField(*column) for column in types.items()])
    parts = [(spec.name, spec.decoder(code_page), spec.columns) for spec in read_specs]
    blocks_df = _read_blocks(
        deliveries, {spec.name: spec.size_bytes for spec in read_specs}, BLOCK_BYTES
    )
    return blocks_df.mapInArrow(
        SharedDecoder(parts, to_arrow_schema(schema)).decode, schema
    )


def with_memo_texts(
    records_df: DataFrame,
    deliveries: Deliveries,
    read_spec: ReadSpec,
    code_page: str = CODE_PAGE,
) -> DataFrame:
    """Replace the memo block numbers in decoded records with the memo text."""
    if read_spec.memo_fields:
        memo_files_df = memo_files(deliveries, read_spec.name)
        pages_df = memo_pages(deliveries, read_spec.name)
        for field in read_spec.memo_fields:
            records_df = with_memo_text(
                records_df, field, memo_files_df, pages_df, code_page
            )
    return records_df


def _read_blocks(
    deliveries: Deliveries, sizes: Mapping[str, int], block_bytes: int
) -> DataFrame:
    ranges_df = header.split_record_ranges(deliveries.named(*sizes), block_bytes)
    layout = F.to_json(F.struct("record_length", header.fields().alias("fields")))
    return deliveries.spread(deliveries.fetch(ranges_df), sizes).select(
        "ruta", "entrega", "nombre", "first_record", layout.alias("layout"), "bytes"
    )


def read_dbf(
    deliveries: Deliveries,
    name: str,
    schema: StructType | str | None = None,
    memo_fields: Sequence[str] = (),
    code_page: str = CODE_PAGE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read the non-deleted records of every file called `name`.

    The first columns are `_file`, `_delivery` and `_record_no`. Without a `schema`, all headers are
    scanned first to infer the union of their fields. With a `schema`, only its fields are decoded,
    and any that may be stored in a memo file must be listed in `memo_fields`. Names must match
    exactly, and a field missing from a file is null in that file's records.

    Text is decoded with the single-byte `code_page` and stripped of trailing padding. Numbers are
    exact, and blank numbers and dates become null. Raises on a missing or corrupt file, a missing
    memo file, a requested field of an unsupported type, or an unparseable value.
    """
    if schema is None:
        schema, memo_fields = inspect_tables(deliveries, [name])[name].narrowed()
    elif deliveries.named(name).isEmpty():
        raise FileNotFoundError(f"no delivery holds {name}")
    elif isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return scan_table(deliveries, name, schema, memo_fields, code_page, block_bytes)

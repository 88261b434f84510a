"""Stage several tables from a single scan of the delivered files.

A Spark job has one output, so the records of all specs are combined into one wide table. Columns with the same
name are shared, the others are null-filled, and a single write partitions the rows by spec and year. Null columns
take almost no space in Parquet, and each table reads only its own columns.

This fully stages any spec that needs only a filter and a projection. If a spec needs memo text, a custom row
predicate, or a column type that conflicts with the shared one, its staging is deferred: the accepted records
are written as decoded and staged in a second pass.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from fiscalake.operators.filters import YearWindow, build_allowlist_condition
from fiscalake.operators.projection import conform_to_schema, normalize_nulls, quoted
from fiscalake.sinks.table import PART, PARTITION
from fiscalake.sources.dbf import Deliveries
from fiscalake.sources.dbf.decode import ORIGIN_COLUMNS
from fiscalake.sources.dbf.scan import DbfTable, ReadSpec, scan_tables, with_memo_texts
from fiscalake.staging.spec import TableSpec

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScanPart:
    """One spec's part of the shared scan.

    Attributes:
        number: The `PART` value that identifies its rows.
        spec: The table spec to load.
        reading: The fields to decode and their output columns.
        accepted: The allowlist condition on those columns. Never evaluates to null.
        staged: The target schema if the scan fully stages the rows, or `None` if staging is deferred.
    """

    number: int
    spec: TableSpec
    reading: ReadSpec
    accepted: Column
    staged: StructType | None


class SharedScan:
    """A single plan that decodes, filters and transforms the records of all registered specs."""

    def __init__(self, deliveries: Deliveries, years: YearWindow | None):
        self._deliveries = deliveries
        self._years = years
        self._seen = Observation()
        self._shares: list[ScanPart] = []
        self._decoded_types: dict[str, DataType] = {}
        self._staged_types: dict[str, DataType] = {}
        self._raw_columns: dict[StructField, str] = {}

    def add(
        self,
        spec: TableSpec,
        source: DbfTable,
        is_compatible: Callable[[StructType], bool],
    ) -> ScanPart:
        """Register a spec with the scan. Raise if a required field has an unsupported type."""
        # A row predicate needs the full record. Without one, only the fields that the spec references are decoded.
        fields, memo_fields = source.narrowed(
            {*spec.fields, *spec.filters} if spec.where is None else None
        )
        if missing := [field for field in spec.fields if field not in fields.names]:
            log.info(
                "%s: no file has %s, so these load as null",
                spec.name,
                ", ".join(missing),
            )

        columns = {
            column.lower(): field
            for column, field in zip(spec.columns, spec.fields)
            if field not in missing
        }
        decoded_types = {
            column: fields[field].dataType for column, field in columns.items()
        }
        staged_types = {
            c.lower(): spec.types.get(c) or decoded_types.get(c.lower(), StringType())
            for c in spec.columns
        }
        schema = StructType([StructField(*column) for column in staged_types.items()])
        if (
            spec.where is None
            and not memo_fields
            and self._can_share(decoded_types, staged_types)
            and is_compatible(schema)
        ):
            self._decoded_types |= decoded_types
            self._staged_types |= staged_types
        else:
            decoded_schema = ReadSpec(spec.source, fields, memo_fields).decoded_schema(
                self._deliveries
            )
            columns, schema = {
                self._raw_column(field): field.name for field in decoded_schema
            }, None

        # Memo filters are deferred until the text is read. A filter on a missing field has no column and rejects all rows.
        allowed = {
            f: values
            for f, values in spec.allowed_values(self._years).items()
            if f not in memo_fields
        }
        filter_columns = {
            field.name: self._raw_column(field)
            for field in fields
            if field.name in allowed
        }
        filter_schema = StructType(
            [
                StructField(column, fields[field].dataType)
                for field, column in filter_columns.items()
            ]
        )
        condition = build_allowlist_condition(
            filter_schema,
            {
                filter_columns.get(field, ""): values
                for field, values in allowed.items()
            },
        )
        columns |= {column: field for field, column in filter_columns.items()}
        read_spec = ReadSpec(
            spec.source, fields, memo_fields, columns, source.size_bytes
        )
        self._shares.append(
            ScanPart(len(self._shares), spec, read_spec, condition, schema)
        )
        return self._shares[-1]

    def rows(self) -> DataFrame:
        """Return the accepted rows of all specs, with their `PART` and their year as `PARTITION`. Does not shuffle."""
        records_df = scan_tables(
            self._deliveries, [part.reading for part in self._shares], PART
        )
        conditions = [
            F.when(F.col(PART) == part.number, part.accepted) for part in self._shares
        ]
        metrics = [
            F.array(F.count(cond), F.count_if(cond)).alias(str(i))
            for i, cond in enumerate(conditions)
        ]
        # `PART` is never negative. The check stops Spark from pruning the scan and its metrics if no filter can match.
        filtered_df = records_df.observe(self._seen, *metrics).where(
            F.coalesce(*conditions) | (F.col(PART) < 0)
        )

        year_exprs = [
            f"IF({PART} = {part.number}, string({quoted(part.spec.layout[0])}), NULL)"
            for part in self._shares
            if part.spec.layout and part.spec.layout[0] in part.reading.columns
        ]
        partition_expr = (
            f"coalesce({', '.join([*year_exprs, repr('all')])}) AS {PARTITION}"
        )
        deferred_columns = dict.fromkeys(
            name
            for part in self._shares
            if not part.staged
            for name in part.reading.columns
        )
        projected_df = filtered_df.selectExpr(
            *map(quoted, self._decoded_types), *deferred_columns, PART, partition_expr
        )
        types = {
            field.name: field.dataType for field in projected_df.schema
        } | self._staged_types
        output_schema = StructType([StructField(*column) for column in types.items()])
        return conform_to_schema(
            normalize_nulls(projected_df, skip=[*deferred_columns, PARTITION]),
            output_schema,
        )

    def counts(self, part: ScanPart) -> tuple[int, int]:
        """Return a spec's non-deleted and allowlist-accepted record counts. Available once `rows` has been written."""
        return tuple(self._counts[str(part.number)])

    def stage_later(
        self, part: ScanPart, read_columns: Callable[[StructType], DataFrame]
    ) -> DataFrame:
        """Return the staged rows of a deferred spec, using `read_columns` to read back its written records."""
        schema = part.reading.decoded_schema(self._deliveries)
        raw_df = read_columns(
            StructType(
                [
                    StructField(self._raw_column(field), field.dataType)
                    for field in schema
                ]
            )
        )
        records_df = with_memo_texts(
            raw_df.toDF(*schema.names), self._deliveries, part.reading
        )
        return part.spec.stage(records_df.drop(*ORIGIN_COLUMNS), self._years)

    @cached_property
    def _counts(self) -> dict:
        return self._seen.get

    def _can_share(
        self, decoded_types: dict[str, DataType], staged_types: dict[str, DataType]
    ) -> bool:
        type_maps = [
            (self._decoded_types, decoded_types),
            (self._staged_types, staged_types),
        ]
        types_match = all(
            existing.get(name, dtype) == dtype
            for existing, new in type_maps
            for name, dtype in new.items()
        )
        return types_match and not any(name.startswith("_") for name in staged_types)

    def _raw_column(self, field: StructField) -> str:
        """Get or assign the passthrough column for fields with this name and type."""
        return self._raw_columns.setdefault(field, f"_raw{len(self._raw_columns)}")

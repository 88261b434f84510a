"""Declarative table load specs and the transformations they define."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DataType, StructField, StructType

from fiscalake.operators.filters import (
    RowPredicate,
    YearWindow,
    build_allowlist_condition,
    build_row_condition,
)
from fiscalake.operators.projection import conform_to_schema, normalize_nulls, project

# Used in place of a filter's allowlist; expands to the years in the load window.
YEARS_PLACEHOLDER = "__YEARS__"

_TABLE_NAME_PATTERN = re.compile(r"(\w+\.)?\w+")


def _find_duplicate_names(names: Iterable[str]) -> list[str]:
    return [
        name
        for name, count in Counter(name.lower() for name in names).items()
        if count > 1
    ]


def unqualified_table_name(target: str) -> str:
    """Return the lowercase table name without its schema. Raise if `target` is not a valid table name."""
    if not isinstance(target, str) or not _TABLE_NAME_PATTERN.fullmatch(target):
        raise ValueError(f"{target!r} is not a table name")
    return target.rpartition(".")[2].lower()


def check_targets(targets: Sequence[str]) -> None:
    """Raise unless all `targets` are valid, unique table names. The schema counts as part of the name."""
    for target in targets:
        unqualified_table_name(target)
    if duplicates := _find_duplicate_names(targets):
        raise ValueError(f"more than one query or spec loads {', '.join(duplicates)}")


@dataclass(frozen=True)
class TableSpec:
    """The source-to-target mapping for one table. An invalid spec raises on construction.

    Attributes:
        source: The name of the source files.
        target: The target table, optionally schema-qualified.
        columns: The target columns, in order.
        field_map: Maps target columns to source fields where the names differ.
        filters: Maps source fields to allowed values, `YEARS_PLACEHOLDER`, or `None` for any non-null value.
        types: Type overrides by column. Other columns keep the type of their source field.
        where: An additional predicate on the full raw record, including fields that are not loaded.
    """

    source: str
    target: str
    columns: Sequence[str]
    field_map: Mapping[str, str] = field(default_factory=dict)
    filters: Mapping[str, Collection | str | None] = field(default_factory=dict)
    types: Mapping[str, DataType] = field(default_factory=dict)
    where: RowPredicate | None = None

    def __post_init__(self) -> None:
        if errors := list(self._problems()):
            raise ValueError(f"the spec of {self.name} is invalid: {'; '.join(errors)}")

    def _problems(self) -> Iterable[str]:
        unqualified_table_name(self.target)
        if not isinstance(self.source, str) or not self.source:
            yield "it needs a source"
        if (
            isinstance(self.columns, str)
            or not self.columns
            or not all(isinstance(c, str) for c in self.columns)
        ):
            yield "it needs a list of column names"
            return
        if duplicates := _find_duplicate_names(self.columns):
            yield f"columns listed twice: {duplicates}"
        if unknown_columns := {*self.field_map, *self.types} - set(self.columns):
            yield f"mapped or typed but not listed: {sorted(unknown_columns)}"
        for name, allowed in self.filters.items():
            if allowed not in (None, YEARS_PLACEHOLDER) and not isinstance(
                allowed, (list, tuple, set, frozenset)
            ):
                yield f"the filter on {name} must be a list, {YEARS_PLACEHOLDER} or empty"

    @property
    def name(self) -> str:
        """The unqualified name under which the table is stored."""
        return unqualified_table_name(self.target)

    @property
    def fields(self) -> list[str]:
        """The source field of each column, in column order."""
        return [self.field_map.get(column, column) for column in self.columns]

    @property
    def year_columns(self) -> list[str]:
        """The columns whose source field is filtered by the year window."""
        return [
            column.lower()
            for column, name in zip(self.columns, self.fields)
            if self.filters.get(name) == YEARS_PLACEHOLDER
        ]

    @property
    def layout(self) -> list[str]:
        """The partition columns: at most the first year column, so that reads can prune by year."""
        return self.year_columns[:1] if len(self.columns) > 1 else []

    def allowed_values(self, years: YearWindow | None) -> dict[str, Collection | None]:
        """Return the filters with `YEARS_PLACEHOLDER` expanded to the years in the window."""
        if years is None and YEARS_PLACEHOLDER in self.filters.values():
            raise ValueError(f"the spec of {self.name} needs a year window")
        return {
            name: years.texts if allowed == YEARS_PLACEHOLDER else allowed
            for name, allowed in self.filters.items()
        }

    def accepts(self, raw_df: DataFrame, years: YearWindow | None = None) -> Column:
        """Build the filter condition that a raw record must satisfy to be loaded."""
        return build_allowlist_condition(
            raw_df.schema, self.allowed_values(years)
        ) & build_row_condition(raw_df, self.where)

    def shape(self, raw_df: DataFrame) -> DataFrame:
        """Rename, clean and cast the columns of accepted records, in that order."""
        # An accepted year is never blank. Skipping normalization lets later year filters be pushed down to the scan.
        cleaned_df = normalize_nulls(
            project(raw_df, self.columns, self.field_map), skip=self.year_columns
        )
        column_fields = zip(self.columns, cleaned_df.schema)
        return conform_to_schema(
            cleaned_df,
            StructType(
                [
                    StructField(f.name, self.types.get(c, f.dataType))
                    for c, f in column_fields
                ]
            ),
        )

    def stage(self, raw_df: DataFrame, years: YearWindow | None = None) -> DataFrame:
        """Return the staged rows, filtering on raw field names and values. Does not deduplicate or shuffle."""
        return self.shape(raw_df.where(self.accepts(raw_df, years)))


def check_specs(specs: Sequence[TableSpec], years: YearWindow | None) -> None:
    """Raise unless the specs can be loaded together with this year window."""
    if not specs:
        raise ValueError("there is no table to load")
    if duplicates := _find_duplicate_names(spec.name for spec in specs):
        raise ValueError(f"more than one spec loads {', '.join(duplicates)}")
    for spec in specs:
        spec.allowed_values(years)

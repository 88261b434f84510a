"""The staging tables in plain SQL: `staged_<table>` for 2022 to 2024, `all_years_<table>` for all years."""

from pyspark.sql.types import StringType

from fiscalake.staging.spec import YEARS_PLACEHOLDER, TableSpec
from fiscalake.staging.tables import EXTRACT_SPECS, source_schema


def _build_all_years_sql(spec: TableSpec) -> str:
    types = {field.name: field.dataType for field in source_schema(spec)}

    def field_to_sql(field: str) -> str:
        if field not in types:
            return "NULL::VARCHAR"
        return f"cleaned(r.{field})" if types[field] == StringType() else f"r.{field}"

    select_list = ", ".join(
        f"{field_to_sql(field)} AS {column}"
        for field, column in zip(spec.fields, spec.columns)
    )
    predicates = [
        f"r.{field} IN {list(allowed)}"
        for field, allowed in spec.filters.items()
        if allowed != YEARS_PLACEHOLDER
    ]
    return f"SELECT {select_list} FROM {spec.source} r WHERE {' AND '.join(predicates) or 'true'}"


ALL_YEARS_SQL = {
    f"all_years_{name}": _build_all_years_sql(spec)
    for name, spec in EXTRACT_SPECS.items()
}

STAGED_SQL = {
    f"staged_{name}": f"SELECT * FROM all_years_{name} WHERE ano_eje IN ('2022', '2023', '2024')"
    for name in EXTRACT_SPECS
}

"""Helpers for building test DataFrames and comparing results."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fiscalake.plain_sql import inline_dependencies
from fiscalake.sources.masters import MASTERS
from fiscalake.staging.tables import KEYS, staged_schema

# Default values for columns that a test does not set: one accrual of one certified phase.
_COLUMN_DEFAULTS = {
    "ano_eje": "2023",
    "sec_ejec": "U1",
    "certificado": "C1",
    "expediente": "E1",
    "secuencia": "1",
    "correlativo": "1",
    "ciclo": "G",
    "fase": "D",
    "cod_doc": "086",
    "fuente_financ": "01",
    "id_clasificador": "K1",
    "sec_func": "F1",
}


def create_df(spark: SparkSession, schema: str | StructType, *rows: tuple) -> DataFrame:
    """Create a DataFrame from literal rows."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)


def create_table_df(spark: SparkSession, name: str, *rows: dict) -> DataFrame:
    """Create a staging or master table from partial rows, filling omitted columns with defaults or nulls."""
    schema = (
        staged_schema(name)
        if name in KEYS
        else StructType.fromDDL(MASTERS[name].columns)
    )
    defaults = _COLUMN_DEFAULTS if name in KEYS else {}
    return create_df(
        spark,
        schema,
        *(
            tuple((defaults | row).get(column) for column in schema.names)
            for row in rows
        ),
    )


def to_multiset(rows: DataFrame | pa.Table | list[tuple]) -> Counter:
    """Convert rows to a multiset for order-insensitive comparison, rounding doubles to 12 significant digits."""
    if not isinstance(rows, list):
        table = rows.toArrow() if isinstance(rows, DataFrame) else rows
        rows = zip(*(column.to_pylist() for column in table.columns))
    return Counter(
        tuple(float(f"{v:.12g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


def assert_df_equal(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert [(field.name, field.type) for field in table.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows = to_multiset(table)
    expected_rows = to_multiset(expected)
    assert (
        list(actual_rows - expected_rows)[:3],
        list(expected_rows - actual_rows)[:3],
    ) == ([], [])


def run_duckdb(
    folder: str | Path, sql: str, overrides: Mapping[str, pa.Table] | None = None
) -> pa.Table:
    """Run plain SQL in DuckDB over a folder's extracts. Tables in `overrides` replace extracts of the same name."""
    with duckdb.connect() as connection:
        for extract in Path(folder).glob("*.parquet"):
            if extract.stem not in (overrides or {}):
                files = extract / "*.parquet" if extract.is_dir() else extract
                connection.read_parquet(str(files)).create_view(extract.stem)
        for name, table in (overrides or {}).items():
            connection.register(name, table)
        return connection.sql(inline_dependencies(sql)).to_arrow_table()


def failing(rows: DataFrame) -> DataFrame:
    """Return `rows` with an extra final partition that raises an error when evaluated."""
    error_df = rows.sparkSession.range(1).select(
        F.raise_error("disk on fire").alias(rows.columns[0])
    )
    return rows.unionByName(error_df, allowMissingColumns=True)


def plan(rows: DataFrame) -> str:
    """Return the physical plan as text. After an action on `rows`, this is the final adaptive plan."""
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def get_plan_metrics(rows: DataFrame, operator_prefix: str, metric: str) -> list[int]:
    """Return `metric` for each plan operator whose name starts with `operator_prefix`. Run an action on `rows` first."""

    def walk(node) -> Iterator[int]:
        name, children = node.nodeName(), node.children()
        if name.startswith(operator_prefix):
            yield node.metrics().apply(metric).value()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            yield from walk(
                node.plan() if name.endswith("QueryStage") else node.executedPlan()
            )
        for i in range(children.size()):
            yield from walk(children.apply(i))

    return list(walk(rows._jdf.queryExecution().executedPlan()))


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)

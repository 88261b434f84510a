"""Test that user-supplied SQL with schema-qualified names behaves as it does in a database with real schemas."""

from functools import partial

import duckdb
import pytest
from pyspark.errors import AnalysisException, ParseException

from fiscalake.jobs.marts import materialize_queries, materialize_query
from fiscalake.jobs.queries import materialize_across_schemas, reconcile_across_schemas
from fiscalake.session import run_concurrently
from fiscalake.sources.queries import sql_source
from fiscalake.sources.query import SqlQuery, UnknownTableError, run_sql
from tests.helpers import to_multiset, run_duckdb, create_df, plan, settings

TABLES = {
    "a.t": [(1, 10), (2, 20), (2, 20), (3, None), (None, 5)],
    "b.t": [(2, 25), (3, 30), (4, 10), (None, 5)],
    "b.a": [(1, 1), (4, 4)],
}

STATEMENTS = [
    "SELECT a.t.k, a.t.n AS ours, b.t.n AS theirs FROM a.t JOIN b.t ON a.t.k = b.t.k",
    "SELECT a.t.k AS ours, b.t.k AS theirs FROM a.t FULL JOIN b.t ON a.t.k = b.t.k AND a.t.n < b.t.n",
    "SELECT k, a.t.n + b.t.n AS n FROM a.t JOIN b.t USING (k)",
    "SELECT a.t.k FROM a.t, b.t, b.a WHERE a.t.n = b.t.n AND b.a.k = b.t.k",
    "SELECT * FROM a.t WHERE NOT EXISTS (SELECT 1 FROM b.t WHERE b.t.k = a.t.k)",
    "SELECT * FROM a.t WHERE a.t.n IN (SELECT t.n FROM b.t WHERE b.t.k > a.t.k)",
    "SELECT a.t.k, (SELECT max(b.t.n) FROM b.t WHERE b.t.k = a.t.k) AS theirs FROM a.t",
    "SELECT k FROM a.t WHERE EXISTS (SELECT 1 FROM a.t other WHERE other.n > a.t.n)",
    "SELECT a.t.k, later.k AS next FROM a.t JOIN a.t later ON later.k = a.t.k + 1",
    "SELECT a.t.k, found.n FROM a.t, LATERAL (SELECT b.t.n FROM b.t WHERE b.t.k = a.t.k) found",
    "SELECT a.t.k, count(*) AS n FROM a.t GROUP BY a.t.k HAVING sum(a.t.n) > (SELECT max(b.t.n) FROM b.t)",
    "SELECT b.t.k, rank() OVER (ORDER BY b.t.n) AS place FROM b.t ORDER BY b.t.n LIMIT 2",
    "WITH t AS (SELECT k + 1 AS k FROM a.t) SELECT k FROM t EXCEPT SELECT b.t.k - 1 FROM b.t",
    "WITH a AS (SELECT * FROM b.a) SELECT * FROM (WITH b AS (SELECT * FROM a) SELECT b.k FROM b) inside",
    "SELECT k FROM a.t WHERE k IN (WITH theirs AS (SELECT b.t.k FROM b.t) SELECT k FROM theirs)",
    """WITH RECURSIVE chain AS (
        SELECT k FROM b.a WHERE k = 1 UNION ALL SELECT b.t.k FROM chain JOIN b.t ON b.t.k = chain.k + 1
    ) SELECT k FROM chain""",
    "SELECT T.k, 'b.t.k {x}' AS text /* FROM c.t */ FROM A . T -- , c.t\n WHERE a.T.n > 5;",
]


@pytest.fixture(scope="module")
def tables(spark):
    return {
        name: create_df(spark, "k int, n int", *rows) for name, rows in TABLES.items()
    }


@pytest.fixture(scope="module")
def with_schemas():
    with duckdb.connect() as connection:
        for name, rows in TABLES.items():
            connection.execute(
                f"CREATE SCHEMA IF NOT EXISTS {name[0]}; CREATE TABLE {name} (k INT, n INT)"
            )
            connection.executemany(f"INSERT INTO {name} VALUES (?, ?)", rows)
        yield connection


@pytest.mark.parametrize("sql", STATEMENTS)
def test_same_named_tables_resolve_by_schema_when_queried_and_materialized(
    spark, warehouse, tables, with_schemas, sql
):
    expected = with_schemas.execute(sql).fetchall()
    assert expected and to_multiset(run_sql(spark, sql, tables)) == to_multiset(
        expected
    )
    (report,) = materialize_queries({"c.t": sql}, warehouse, tables)
    assert report.rows == len(expected) and to_multiset(
        warehouse.read("c.t")
    ) == to_multiset(expected)


def test_dataframe_registered_under_two_names_acts_as_separate_tables(spark, tables):
    aliased_tables = dict.fromkeys(["old.t", "new.t"], tables["b.t"])
    correlated_sql = "SELECT old.t.* FROM old.t WHERE EXISTS (SELECT 1 FROM new.t WHERE new.t.k = old.t.k + 2)"
    join_sql = "SELECT old.t.* FROM old.t JOIN `new`.`t` ON new.t.k = old.t.k + 2"
    assert [
        to_multiset(run_sql(spark, sql, aliased_tables))
        for sql in (correlated_sql, join_sql)
    ] == [to_multiset([(2, 25)])] * 2


@pytest.mark.parametrize(
    "sql, error, complaint",
    [
        (
            "SELECT t.k FROM a.t JOIN b.t ON a.t.n = b.t.n",
            AnalysisException,
            "AMBIGUOUS",
        ),
        ("SELECT * FROM a.t JOIN b.t ON a.t.n = b.t.n", AnalysisException, "AMBIGUOUS"),
        ("SELECT b.t.k FROM a.t", AnalysisException, "UNRESOLVED_COLUMN"),
        ("SELECT a.t.k FROM a.t renamed", AnalysisException, "UNRESOLVED_COLUMN"),
        ("SELECT * FROM t", UnknownTableError, "no table t, only a.t and b.t"),
        ("SELECT (SELECT max(k) FROM c.t)", UnknownTableError, "no table c.t"),
        ("SELECT * FROM parquet.`/anywhere`", UnknownTableError, "no table parquet"),
        ("INSERT INTO a.t SELECT * FROM b.t", ParseException, "INSERT"),
        ("SELECT 1; DROP TABLE a.t", ParseException, "Syntax error"),
    ],
)
def test_invalid_query_raises_and_leaves_target_unchanged(
    warehouse, tables, sql, error, complaint
):
    target = warehouse.table("out")
    target.replace(tables["b.a"])
    with pytest.raises(error, match=complaint):
        materialize_query(sql, tables, target)
    assert to_multiset(target.read()) == to_multiset(TABLES["b.a"])


def test_search_path_resolves_unqualified_table_names(spark, tables):
    sql = "SELECT b.t.k FROM t WHERE k NOT IN (SELECT k FROM a)"
    assert to_multiset(
        run_sql(spark, sql, tables, search_path=["c", "B", "a"])
    ) == to_multiset([(2,), (3,)])
    assert SqlQuery(spark, sql, ["a", "b"]).tables_among(tables) == ["a.t", "b.a"]


def test_only_referenced_tables_are_resolved(spark):
    sql = "WITH u AS (SELECT v FROM a.t) SELECT 'b.t', u.v AS w FROM u -- FROM b.t"
    assert SqlQuery(spark, sql).tables_among(["a.t", "b.t", "t", "u", "v", "w"]) == [
        "a.t"
    ]


@pytest.mark.parametrize(
    "last, error",
    [("SELECT * FROM out.third", UnknownTableError), ("SELEKT", ParseException)],
)
def test_error_in_later_query_aborts_run_before_any_write(
    warehouse, tables, last, error
):
    queries = {
        "out.first": "SELECT * FROM a.t",
        "out.second": "SELECT * FROM first",
        "out.third": last,
    }
    with pytest.raises(error):
        materialize_queries(queries, warehouse, tables, search_path=["out"])
    assert warehouse.names() == []


def test_concurrent_queries_are_isolated_and_leave_catalog_unchanged(spark):
    def count_rows(num_rows: int) -> int:
        return run_sql(
            spark, "SELECT count(a.t.id) FROM a.t", {"a.t": spark.range(num_rows)}
        ).first()[0]

    assert run_concurrently(
        spark, [partial(count_rows, num_rows) for num_rows in range(8)]
    ) == list(range(8))
    assert not spark.catalog.databaseExists("a")


def test_sql_source_applies_predicate_pushdown_and_column_pruning(spark, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        query_plan = plan(
            sql_source(
                spark,
                data_dir,
                "SELECT monto_pim FROM vw_pim WHERE core.vw_pim.id_area = 7",
            )
        )
    assert (
        "EqualTo(id_area,7)" in query_plan
        and "struct<id_area:bigint,monto_pim:decimal(19,2)>" in query_plan
    )


def test_correlated_subquery_on_staged_detail_tables(spark, data_dir):
    sql = "SELECT count(*) AS n FROM {} WHERE NOT EXISTS (SELECT 1 FROM {} WHERE {}.monto_nacional = {}.monto_nacional)"
    result_df = materialize_across_schemas(
        spark, data_dir, {"x.y": sql.format(*["funds.detail", "spending.detail"] * 2)}
    )
    expected = run_duckdb(
        data_dir,
        sql.format("staged_certificado_meta f", "staged_expediente_meta s", "f", "s"),
    )
    assert expected["n"][0].as_py() > 0 and to_multiset(
        result_df.select("n")
    ) == to_multiset(expected)


def test_reconciliation_accepts_custom_sql_and_target(spark, messy_dir, warehouse):
    sql = "SELECT (SELECT sum(spending.totals.amount) FROM spending.totals) AS accrued"
    reconcile_across_schemas(
        spark, messy_dir, sql, "Mine.Totals", warehouse_dir=str(warehouse.path)
    )
    expected = run_duckdb(
        messy_dir,
        "SELECT sum(monto_nacional) FROM staged_expediente_meta WHERE ciclo || fase = 'GD'",
    )
    assert to_multiset(warehouse.read("mine.totals")) == to_multiset(expected)

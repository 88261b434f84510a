"""Use a caller-supplied SQL query as a data source.

Temporary views cannot be schema-qualified, and schemas in the session catalog would be shared with every other
query. Instead, Spark parses the SQL, each table reference is replaced with the supplied DataFrame aliased to the
table's qualified name, and Spark's analyzer resolves the rest. `schema.table.column`, aliases, common table
expressions and correlated subqueries then behave as they would against a real catalog.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

_CATALYST = "org.apache.spark.sql.catalyst"


class UnknownTableError(LookupError):
    """Raised when a query references a table that was not supplied."""


class SqlQuery:
    """A parsed Spark SQL query. Raises on malformed SQL and on statements with side effects, such as DDL or DML.

    Table names are case-insensitive and take the form `table` or `schema.table`. An unqualified name with no
    direct match resolves to the first schema on the `search_path` that contains the table.
    """

    def __init__(self, spark: SparkSession, sql: str, search_path: Sequence[str] = ()):
        self._spark = spark
        self._search_path = [schema.lower() for schema in search_path]
        parsed_plan = (
            spark._jsparkSession.sessionState()
            .sqlParser()
            .parseQuery(sql.rstrip("; \t\r\n"))
        )
        # After CTE substitution, the remaining unresolved relations are table references.
        self._plan = getattr(spark._jvm, f"{_CATALYST}.analysis.CTESubstitution").apply(
            parsed_plan
        )
        plans = [self._plan, *_scala_seq_to_list(self._plan.subqueriesAll())]
        leaves = [
            leaf for plan in plans for leaf in _scala_seq_to_list(plan.collectLeaves())
        ]
        self._references = [
            (leaf.multipartIdentifier().mkString(".").lower(), leaf)
            for leaf in leaves
            if leaf.nodeName() == "UnresolvedRelation"
        ]

    def tables_among(self, table_names: Collection[str]) -> list[str]:
        """Return the `table_names` that the query references. Raise if it references any other table."""
        return sorted(
            {
                self._meaning(identifier, table_names)
                for identifier, _ in self._references
            }
        )

    def over(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Bind the query to `tables` without copying data. Predicate pushdown and column pruning still apply."""
        jvm, table_names = self._spark._jvm, list(tables)
        bindings = jvm.java.util.HashMap()
        for identifier, relation in self._references:
            name = self._meaning(identifier, table_names)
            bindings.put(relation, _build_aliased_plan(tables[name], name))
        bound_plan = self._plan.transformUpWithSubqueries(
            jvm.PythonUtils.toScalaMap(bindings)
        )
        jdf = getattr(jvm, "org.apache.spark.sql.classic.Dataset").ofRows(
            self._spark._jsparkSession, bound_plan
        )
        return DataFrame(jdf, self._spark)

    def _meaning(self, identifier: str, table_names: Collection[str]) -> str:
        qualified_names = (
            []
            if "." in identifier
            else [f"{schema}.{identifier}" for schema in self._search_path]
        )
        for candidate in [identifier, *qualified_names]:
            match [name for name in table_names if name.lower() == candidate]:
                case [name]:
                    return name
                case [_, _, *_] as names:
                    raise ValueError(
                        f"the table names {', '.join(sorted(names))} differ only in case"
                    )
        similar = sorted(
            name
            for name in table_names
            if name.lower().rpartition(".")[2] == identifier.rpartition(".")[2]
        )
        raise UnknownTableError(
            f"there is no table {identifier}"
            + (f", only {' and '.join(similar)}" if similar else "")
        )


def run_sql(
    spark: SparkSession,
    sql: str,
    tables: Mapping[str, DataFrame],
    search_path: Sequence[str] = (),
) -> DataFrame:
    """Plan a query over named tables, following the rules of `SqlQuery`. The query sets the output column names.

    Table names are scoped to this query, so they do not conflict with concurrent queries or the session's
    views. An unknown or ambiguous table or column raises immediately.
    """
    return SqlQuery(spark, sql, search_path).over(tables)


def _build_aliased_plan(df: DataFrame, name: str):
    """Build the logical plan equivalent to `df.alias(name)`, with support for schema-qualified names."""
    jvm, (*schema, table) = df.sparkSession._jvm, name.split(".")
    alias = getattr(jvm, f"{_CATALYST}.AliasIdentifier")(
        table, jvm.PythonUtils.toSeq(schema)
    )
    return getattr(jvm, f"{_CATALYST}.plans.logical.SubqueryAlias")(
        alias, df._jdf.queryExecution().analyzed()
    )


def _scala_seq_to_list(sequence) -> list:
    return [sequence.apply(i) for i in range(sequence.size())]

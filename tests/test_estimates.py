"""Tests that sketch-based queries stay within their documented error bounds."""

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fiscalake.audits.queries import staging_column_profile
from fiscalake.audits.staging import column_profile
from fiscalake.folder import DataFolder
from fiscalake.reports import queries, spending, suppliers
from fiscalake.staging.tables import KEYS
from tests.helpers import to_multiset, run_duckdb, plan, create_table_df


@pytest.fixture(params=["large_dir", "messy_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_distinct_counts(estimated, exact):
    """Assert that the last column is within 5% or 2 of the exact count; zero counts and other columns must match."""
    estimates, exact_counts = (
        {row[:-1]: row[-1] for row in to_multiset(rows)} for rows in (estimated, exact)
    )
    assert estimates.keys() == exact_counts.keys()
    for key, exact_count in exact_counts.items():
        assert abs(estimates[key] - exact_count) <= (
            max(2, 0.05 * exact_count) if exact_count else 0
        ), key


def test_column_profile(spark, folder):
    expected = []
    for name in KEYS:
        table = run_duckdb(folder, f"FROM staged_{name}")
        for column, values in zip(table.column_names, table.columns):
            expected.append(
                (
                    name,
                    column,
                    len(table),
                    values.null_count,
                    len(values.drop_null().unique()),
                )
            )
    assert_distinct_counts(staging_column_profile(spark, folder), expected)


def test_distinct_suppliers(spark, folder):
    exact_sql = """
        SELECT ano_eje, sec_ejec, count(*), count(DISTINCT ruc) FROM staged_expediente_fase
        WHERE ciclo = 'G' AND sec_ejec IS NOT NULL AND ruc IS NOT NULL
        GROUP BY ROLLUP (ano_eje, sec_ejec) HAVING count(*) > 0
    """
    assert_distinct_counts(
        queries.approx_distinct_suppliers(spark, folder), run_duckdb(folder, exact_sql)
    )


def test_amount_quantiles(spark, folder):
    exact_sql = """
        SELECT id_clasificador, list(monto_nacional ORDER BY monto_nacional) FROM staged_expediente_meta
        WHERE ciclo = 'G' AND fase = 'D' AND id_clasificador IS NOT NULL AND monto_nacional IS NOT NULL GROUP BY ALL
    """
    amounts_by_classifier = dict(
        zip(*run_duckdb(folder, exact_sql).to_pydict().values())
    )
    rows = queries.approx_amount_quantiles(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (classifier, len(amounts))
        for classifier, amounts in amounts_by_classifier.items()
    )
    for classifier, count, *estimates in rows:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(1, math.floor((quantile - 0.005) * count))
            max_rank = math.ceil((quantile + 0.005) * count)
            assert (
                estimate in amounts_by_classifier[classifier][min_rank - 1 : max_rank]
            )


def test_quantiles_preserve_decimals_beyond_double_precision(spark):
    amounts = [
        Decimal("-12345678901234567.89"),
        Decimal("9999999999999.99"),
        Decimal("99999999999999999.99"),
    ]
    lines_df = create_table_df(
        spark, "expediente_meta", *({"monto_nacional": amount} for amount in amounts)
    )
    assert (
        list(spending.approx_amount_quantiles(lines_df, [1, 50, 99]).first()[2:])
        == amounts
    )


def assert_frequent_item_estimates(rows, exact_counts):
    total_rows = sum(exact_counts.values())
    estimates = {row.ruc: row.count_estimate for row in rows}
    assert len(estimates) == len(rows) and all(
        row.total_rows == total_rows for row in rows
    )
    assert {
        ruc for ruc, count in exact_counts.items() if count >= 0.005 * total_rows
    } <= estimates.keys()
    for ruc, estimate in estimates.items():
        assert (
            exact_counts[ruc]
            >= 0.0025 * total_rows
            >= abs(estimate - exact_counts[ruc])
        )


def test_frequent_suppliers(spark, folder):
    exact_sql = "SELECT ruc, count(*) FROM staged_expediente_fase WHERE ciclo || fase = 'GD' AND ruc IS NOT NULL GROUP BY 1"
    assert_frequent_item_estimates(
        queries.approx_frequent_suppliers(spark, folder).collect(),
        dict(list(to_multiset(run_duckdb(folder, exact_sql)))),
    )


def test_frequent_suppliers_when_cardinality_exceeds_sketch_capacity(spark):
    ruc = (
        F.when(F.col("id") % 2 == 0, F.col("id") % 200)
        .otherwise(F.col("id"))
        .cast("string")
    )
    phases_df = spark.range(400_000).select(
        ruc.alias("ruc"), F.lit("G").alias("ciclo"), F.lit("D").alias("fase")
    )
    rows = suppliers.approx_frequent_suppliers(phases_df).collect()
    assert len(rows) == 100
    assert_frequent_item_estimates(
        rows, dict(list(to_multiset(phases_df.groupBy("ruc").count())))
    )


def test_sketches_preserve_scan_parallelism_and_results_after_two_stage_merge(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr("fiscalake.functions.sketches._SKETCHES_PER_MERGE", 2)
    data = DataFolder(spark, data_dir)
    for estimator, table in [
        (suppliers.approx_distinct_suppliers, "expediente_fase"),
        (suppliers.approx_frequent_suppliers, "expediente_fase"),
        (spending.approx_amount_quantiles, "expediente_meta"),
        (lambda df: column_profile({"t": df}), "certificado"),
    ]:
        assert "Coalesce" not in plan(estimator(data[table]))
        assert to_multiset(estimator(data[table].repartition(7))) == to_multiset(
            estimator(data[table])
        )

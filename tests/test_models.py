"""Test that models outperform naive baselines on the holdout year without data leakage."""

from collections import Counter
from datetime import date
from decimal import Decimal
from random import Random
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from fiscalake.folder import DataFolder
from fiscalake.models import (
    expense_class,
    forecast,
    payment_delay,
    queries,
    segments,
    unusual_lines,
)
from fiscalake.operators.filters import YearWindow
from tests.helpers import to_multiset, run_duckdb, create_df, create_table_df

DESCRIPTIONS_SQL = """
    SELECT ano_eje, sec_ejec, certificado, secuencia, glosa, min(cod_clasif[1:2])
    FROM staged_certificado_fase JOIN staged_certificado_meta l USING (ano_eje, sec_ejec, certificado, secuencia)
    JOIN clasificador ON codigo_siaf = l.id_clasificador AND activo_clasif = 1
    WHERE glosa IS NOT NULL GROUP BY ALL HAVING count(DISTINCT cod_clasif[1:2]) = 1
"""
PAYMENT_DELAYS_SQL = """
    SELECT ano_eje, sec_ejec, expediente, min(fecha_doc) FILTER (fase = 'G') - min(fecha_doc) FILTER (fase = 'D') AS n
    FROM staged_expediente_secuencia WHERE ciclo = 'G' AND sec_ejec || expediente IS NOT NULL GROUP BY ALL HAVING n >= 0
"""
HALF_YEAR_TOTALS_SQL = """
    SELECT sec_ejec, coalesce(sum(monto_nacional) FILTER (fecha_doc <= '2024-06-30'), 0),
           coalesce(sum(monto_nacional), 0)
    FROM staged_expediente_secuencia
    WHERE ano_eje = '2024' AND ciclo = 'G' AND fase = 'D' AND sec_ejec IS NOT NULL AND fecha_doc IS NOT NULL GROUP BY 1
"""
SUPPLIER_FEATURES_SQL = """
    SELECT ruc, count(*), coalesce(sum(monto_nacional), 0), count(DISTINCT sec_ejec) FROM staged_expediente_fase
    WHERE ciclo = 'G' AND fase = 'D' AND ruc IS NOT NULL GROUP BY 1
"""

# Maps each model to the reference SQL for all output columns except the last one (the prediction).
EXAMPLES_SQL_BY_MODEL = {
    queries.expense_class_from_text: f"FROM ({DESCRIPTIONS_SQL}) WHERE ano_eje = '2024'",
    queries.payment_delay_model: f"FROM ({PAYMENT_DELAYS_SQL}) WHERE ano_eje = '2024'",
    queries.year_end_forecast: HALF_YEAR_TOTALS_SQL,
    queries.supplier_segments: SUPPLIER_FEATURES_SQL,
}
YEAR_2024_FILTER = "ano_eje = '2024'"


def training_labels(folder, sql):
    return [row[-1] for row in to_multiset(run_duckdb(folder, sql)) if row[0] < "2024"]


@pytest.mark.parametrize("model", EXAMPLES_SQL_BY_MODEL)
@pytest.mark.parametrize("folder", ["data_dir", "messy_dir", "empty_dir"])
def test_every_example_gets_a_prediction(spark, request, model, folder):
    folder = request.getfixturevalue(folder)
    rows = model(spark, folder).collect()
    assert to_multiset([row[:-1] for row in rows]) == to_multiset(
        run_duckdb(folder, EXAMPLES_SQL_BY_MODEL[model])
    )
    assert all(isinstance(row[-1], str) or np.isfinite(row[-1]) for row in rows)


@pytest.mark.parametrize("model", list(EXAMPLES_SQL_BY_MODEL)[:3])
def test_no_predictions_without_training_years(spark, data_dir, model):
    assert model(spark, data_dir, YearWindow(2024, 2024)).isEmpty()


def test_expense_class_beats_majority_class_baseline(spark, large_dir):
    class_counts = Counter(training_labels(large_dir, DESCRIPTIONS_SQL))
    rows = queries.expense_class_from_text(spark, large_dir).collect()
    baseline_accuracy = mean(
        row.actual_class == class_counts.most_common(1)[0][0] for row in rows
    )
    assert (
        mean(row.actual_class == row.predicted_class for row in rows)
        >= baseline_accuracy + 0.2
    )
    assert {row.predicted_class for row in rows} <= class_counts.keys()


def test_expense_class_ignores_case_and_holdout_labels(spark, data_dir):
    data = DataFolder(spark, data_dir)
    phases = data["certificado_fase"]
    lines = data["certificado_meta"]
    classifiers = data["clasificador"]
    (code,) = (
        classifiers.where("activo_clasif = 1 AND cod_clasif IS NOT NULL")
        .agg(F.max("codigo_siaf"))
        .first()
    )
    uppercased = phases.withColumn("glosa", F.upper("glosa"))
    relabelled = lines.withColumn(
        "id_clasificador", F.expr(f"IF({YEAR_2024_FILTER}, '{code}', id_clasificador)")
    )

    def collect_predictions(*inputs):
        predictions_df = expense_class.predict_expense_class(*inputs, classifiers, 2024)
        return set(
            to_multiset(predictions_df.select(F.upper("glosa"), "predicted_class"))
        )

    assert collect_predictions(phases, lines) <= collect_predictions(
        uppercased, relabelled
    )


@pytest.mark.parametrize("codes", [["23.1"], ["", "23.1"]])
def test_expense_class_handles_single_class_blank_class_and_no_tokens(spark, codes):
    ids = [str(i) for i in range(len(codes))]
    keys = [
        {"ano_eje": year, "certificado": id_}
        for year in ("2023", "2024")
        for id_ in ids
    ]
    phases = create_table_df(
        spark, "certificado_fase", *(key | {"glosa": "12 - 3"} for key in keys)
    )
    lines = create_table_df(
        spark,
        "certificado_meta",
        *(key | {"id_clasificador": key["certificado"]} for key in keys),
    )
    classifiers = (
        {"codigo_siaf": id_, "cod_clasif": code, "activo_clasif": 1}
        for id_, code in zip(ids, codes)
    )
    rows = expense_class.predict_expense_class(
        phases, lines, create_table_df(spark, "clasificador", *classifiers), 2024
    ).collect()
    assert sorted(row.actual_class for row in rows) == [code[:2] for code in codes]
    assert {row.predicted_class for row in rows} <= {row.actual_class for row in rows}


def test_payment_delay_beats_median_baseline(spark, large_dir):
    median_days = median(training_labels(large_dir, PAYMENT_DELAYS_SQL))
    rows = queries.payment_delay_model(spark, large_dir).collect()
    baseline_mae = mean(abs(row.actual_days - median_days) for row in rows)
    assert (
        mean(abs(row.actual_days - row.predicted_days) for row in rows)
        <= 0.8 * baseline_mae
    )
    assert min(row.predicted_days for row in rows) >= 0


def test_payment_delay_ignores_holdout_payment_orders(spark, data_dir):
    data = DataFolder(spark, data_dir)
    movements = data["expediente_secuencia"]
    delayed = movements.withColumn(
        "fecha_doc", F.expr(f"fecha_doc + IF({YEAR_2024_FILTER} AND fase = 'G', 99, 0)")
    )
    before, after = (
        set(
            to_multiset(
                payment_delay.predict_payment_delay(data["expediente"], df, 2024).drop(
                    "actual_days"
                )
            )
        )
        for df in (movements, delayed)
    )
    assert before <= after


def test_forecast_beats_first_half_baseline_without_second_half_leakage(
    spark, large_dir
):
    rows = queries.year_end_forecast(spark, large_dir).collect()
    baseline_error = sum(abs(row.actual_total - row.first_half) for row in rows)
    assert (
        sum(abs(row.actual_total - Decimal(row.forecast_total)) for row in rows)
        <= Decimal("0.75") * baseline_error
    )

    movements = DataFolder(spark, large_dir)["expediente_secuencia"]
    as_of_june_df = movements.where(
        ~F.expr(YEAR_2024_FILTER) | (F.col("fecha_doc") <= date(2024, 6, 30))
    )
    june_forecast_df = forecast.year_end_forecast(as_of_june_df, 2024).select(
        "sec_ejec", "forecast_total"
    )
    assert to_multiset(june_forecast_df) <= to_multiset(
        [(row.sec_ejec, row.forecast_total) for row in rows]
    )


@pytest.mark.parametrize("folder", ["data_dir", "large_dir"])
def test_segments_have_low_variance_and_match_nearest_centroid(spark, request, folder):
    rows = queries.supplier_segments(spark, request.getfixturevalue(folder)).collect()
    points = np.log1p(np.array([row[1:4] for row in rows], float).clip(0))
    labels = np.array([row.segment for row in rows])
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(5)]
    )
    assert ((points - centroids[labels]) ** 2).sum() <= 0.35 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95
    assert list(centroids[:, 1]) == sorted(centroids[:, 1])


def test_fewer_distinct_suppliers_than_segments(spark):
    phases = create_table_df(
        spark, "expediente_fase", {"ruc": "a", "monto_nacional": -5}, {"ruc": "b"}
    )
    assert to_multiset(
        segments.supplier_segments(phases).select("segment")
    ) == to_multiset([(0,), (0,)])


def test_outliers_are_scored_relative_to_their_classifier(spark):
    rng = Random(2)

    def make_line(file_id, classifier, amount):
        return (
            "2023",
            "U1",
            file_id,
            "1",
            "1",
            "0101",
            "01",
            classifier,
            Decimal(round(amount)),
        )

    scales = {"pens": 20, "roads": 10**6, None: 500}
    inliers = [
        make_line(f"{kind} {n}", kind, scales[kind] * rng.uniform(0.5, 2))
        for kind in scales
        for n in range(300)
    ]
    outliers = [
        make_line("costly pens", "pens", 9_000),
        make_line("refund", None, -40_000),
        make_line("nothing", "pens", 0),
    ]
    schema = ", ".join(
        f"{name} string"
        for name in [*unusual_lines.LINE_KEY, *unusual_lines.PEER_GROUP_KEY]
    )
    mart = create_df(
        spark, f"{schema}, monto_nacional decimal(19,2)", *inliers, *outliers * 2
    )
    top_df = unusual_lines.unusual_spending_lines(mart, count=2).select(
        "place", "expediente"
    )
    assert to_multiset(top_df) == to_multiset([(1, "costly pens"), (2, "refund")])


@pytest.mark.parametrize("folder", ["data_dir", "messy_dir", "empty_dir"])
def test_every_line_is_ranked_within_its_year(spark, request, folder):
    folder = request.getfixturevalue(folder)
    columns = [*unusual_lines.LINE_KEY, *unusual_lines.PEER_GROUP_KEY, "monto_nacional"]
    ranked = (
        queries.unusual_spending_lines(spark, folder).sort("ano_eje", "place").collect()
    )
    lines_sql = f"SELECT DISTINCT {', '.join(columns).replace('fuente_siaf', 'trim(fuente_siaf)')} FROM dm_expediente"
    assert to_multiset(
        [tuple(row[name] for name in columns) for row in ranked]
    ) == to_multiset(run_duckdb(folder, lines_sql))
    assert ranked == sorted(
        ranked,
        key=lambda row: (row.ano_eje, np.inf if row.score is None else -row.score),
    )
    assert all((row.score is None) == (not row.monto_nacional) for row in ranked)
    rows_per_year = Counter(row.ano_eje for row in ranked)
    assert [row.place for row in ranked] == [
        i + 1 for count in rows_per_year.values() for i in range(count)
    ]


def test_centroids_are_exact_cluster_means(spark):
    amounts = [100, 101, 103, 10**6]
    suppliers = create_df(
        spark,
        "accrual_count long, accrued long, unit_count long",
        *((1, n, 1) for n in amounts),
    )
    centroids = np.array(segments.fit_centroids(suppliers, 2))
    assert centroids[:, 1] == pytest.approx(
        [np.log1p(amounts[:3]).mean(), np.log1p(amounts[3])], rel=1e-12
    )

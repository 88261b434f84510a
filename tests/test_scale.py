"""Test that query plans scale when broadcast joins are disabled and one hot key holds a third of the rows."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalake.audits import coverage
from fiscalake.folder import DataFolder
from fiscalake.operators import fanout
from fiscalake.operators.ranking import top_n_per_group
from fiscalake.plans import certificates, spending, steps
from fiscalake.plans.star import MARTS
from fiscalake.scratch import materialize
from tests.helpers import to_multiset, create_df, plan, create_table_df, settings

# Lower Spark's size thresholds so the small test tables get the same plans as very large ones.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def with_hot_key(df: DataFrame, hot_key: dict) -> DataFrame:
    """Assign the `hot_key` values to about a third of the rows and materialize the result as eight files."""
    is_hot = F.pmod(F.xxhash64(*df.columns), 3) == 0
    skewed_df = df.withColumns(
        {
            name: F.when(is_hot, value).otherwise(F.col(name))
            for name, value in hot_key.items()
        }
    )
    return materialize(skewed_df.repartition(8), "hot")


@pytest.mark.parametrize("name", MARTS)
def test_mart_plans_avoid_broadcast_cartesian_single_partition_and_python_operators(
    spark, data_dir, name
):
    with settings(spark, LARGE_SCALE_CONF):
        query_plan = plan(DataFolder(spark, data_dir)[name])
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python|Arrow", query_plan)


@pytest.mark.parametrize(
    "mart, table, key",
    [
        (
            "dm_expediente",
            "expediente_meta",
            [*spending.SAME_MOVEMENT, "ciclo", "fase"],
        ),
        ("dm_certificado", "certificado_meta", certificates.MOVEMENT_JOIN_KEY),
        ("hechos_pim", "vw_pim", ["id_area", "id_fuente"]),
    ],
)
def test_mart_skew_join_splits_hot_key_across_tasks(spark, data_dir, mart, table, key):
    baseline_df = DataFolder(spark, data_dir)[mart].withColumnRenamed(
        "num_certificado", "certificado"
    )
    data = DataFolder(spark, data_dir)
    data[table] = with_hot_key(
        data[table], baseline_df.select(*key).orderBy(*key).first().asDict()
    )
    with settings(spark, LARGE_SCALE_CONF):
        df = data[mart].withColumn("task", F.spark_partition_id())
        rows_per_task = Counter(row.task for row in df.collect())
    assert re.search(r"Join\(skew=true\) \[[^]]*\b(correlativo|id_area)#", plan(df))
    assert max(rows_per_task.values()) < 0.25 * rows_per_task.total()


def test_skew_join_applies_when_joining_lines_to_aggregated_table(spark, data_dir):
    inputs = DataFolder(spark, data_dir).pick(MARTS["dm_expediente"].inputs)
    hot_key = dict.fromkeys(spending.SAME_MOVEMENT, "2023") | {
        "ciclo": "G",
        "fase": "D",
    }
    inputs["expediente_meta"] = with_hot_key(inputs["expediente_meta"], hot_key)
    with settings(spark, LARGE_SCALE_CONF):
        fanout_df = coverage.spending_line_fanout(**inputs)
        fanout_df.collect()
    assert re.search(r"Join\(skew=true\) \[[^]]*\bcorrelativo#", plan(fanout_df))


@pytest.mark.parametrize("name", [name for name, mart in MARTS.items() if mart.year])
def test_mart_year_filter_is_pushed_down_except_to_certificate_headers(
    spark, data_dir, name
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        query_plan = plan(
            DataFolder(spark, data_dir)[name].where(F.col(MARTS[name].year) == "2023")
        )
    scans = [
        line for line in query_plan.splitlines() if "FileScan parquet [ano_eje" in line
    ]
    # The bridge reaches the headers through a second join, and Spark only infers filters across one join.
    assert scans and all(
        "EqualTo(ano_eje,2023)" in scan or "/certificado.parquet" in scan
        for scan in scans
    )


def test_top_n_per_group_limits_rows_before_shuffle(spark):
    df = spark.range(0, 100, numPartitions=4).selectExpr("id % 3 AS bucket", "id")
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        plan(top_n_per_group(df, ["bucket"], ["id"], 10)),
    )


def max_partition_share(df: DataFrame) -> float:
    rows_per_task = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(rows_per_task.values()) / rows_per_task.total()


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
@pytest.mark.parametrize(
    "step, movements, partners",
    [
        (steps.movements_with_phase, "expediente_secuencia", "expediente_fase"),
        (steps.certifying_lines, "certificado_secuencia", "certificado_meta"),
    ],
)
def test_hot_key_join_output_is_balanced_across_write_tasks(
    spark, warehouse, step, movements, partners, broadcast_bytes
):
    other_rows = [{"secuencia": f"other {i}"} for i in range(50)] + [
        {"secuencia": None}
    ] * 2_000
    hot_rows = [{"num_doc": str(i)} for i in range(2_000)]
    for name in (movements, partners):
        warehouse.table(name).replace(
            create_table_df(spark, name, *hot_rows, *other_rows).coalesce(1)
        )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        warehouse.table("pairs").replace(step(spark, str(warehouse.path)))
    rows_per_task = [
        row["count"]
        for row in warehouse.read("pairs")
        .groupBy(F.input_file_name())
        .count()
        .collect()
    ]
    assert sum(rows_per_task) == 2_000 * 2_000 + 50 and max(rows_per_task) < 0.25 * sum(
        rows_per_task
    )


def test_salting_preserves_join_result_and_is_skipped_without_hot_keys(spark):
    sizes = {
        ("a", 1): (40, 30),
        ("a", 2): (9, 200),
        ("b", 1): (300, 2),
        ("c", 1): (20, 0),
        ("a", None): (50, 50),
    }
    left, right = (
        create_df(
            spark,
            f"k string, n int, {name} int",
            *((*k, i % 3) for k in sizes for i in range(sizes[k][side])),
        )
        for side, name in enumerate(["l", "r"])
    )
    assert "Union" not in plan(fanout.join_many_to_many(left, right, ["k", "n"]))
    with settings(spark, LARGE_SCALE_CONF):
        salted_df = fanout.join_many_to_many(left, right, ["k", "n"])
        assert "_axis0" in plan(salted_df) and to_multiset(salted_df) == to_multiset(
            left.join(right, ["k", "n"])
        )
    with pytest.raises(ValueError, match="both sides"):
        fanout.join_many_to_many(
            left, right.withColumn("n", F.col("n").cast("long")), ["k", "n"]
        )


def test_area_lookup_distributes_hot_certificate_across_tasks(spark, data_dir):
    data = DataFolder(spark, data_dir)
    movements = with_hot_key(
        data["certificado_secuencia"], {"ano_eje": "2023", "certificado": "0000000001"}
    )
    with settings(spark, LARGE_SCALE_CONF):
        assert (
            max_partition_share(
                certificates.movements_with_areas(
                    movements, data["certificate_area_bridge"]
                )
            )
            < 0.25
        )


@pytest.mark.parametrize(
    "mart, kind", [("dm_certificado", "certificado"), ("dm_expediente", "expediente")]
)
def test_many_to_many_phase_and_line_joins_are_balanced_across_tasks(
    spark, test_data, monkeypatch, mart, kind
):
    data = DataFolder(spark, test_data / "sf0.001")
    joins = []
    original_join = fanout.spread_join
    join_key = ["ano_eje", kind, "secuencia", "correlativo"]
    hot_key = (
        data[mart]
        .withColumnRenamed("num_certificado", kind)
        .select(*join_key)
        .orderBy(*join_key)
        .first()
        .asDict()
    )
    for table in (f"{kind}_fase", f"{kind}_secuencia", f"{kind}_meta"):
        df = data[table]
        hot_df = df.where(
            " AND ".join(
                f"{name} = '{value}'"
                for name, value in hot_key.items()
                if name in df.columns
            )
        )
        copies_df = hot_df.withColumn(
            "copy", F.explode(F.lit(list("abcdefghijklmnop")))
        )
        copies_df = copies_df.withColumn("num_doc", F.col("copy")).select(*df.columns)
        data[table] = materialize(df.union(copies_df), "copies")
    expected = to_multiset(MARTS[mart].over(data))

    monkeypatch.setattr(
        fanout,
        "spread_join",
        lambda *args: joins.append(original_join(*args)) or joins[-1],
    )
    with settings(spark, LARGE_SCALE_CONF):
        assert to_multiset(MARTS[mart].over(data)) == expected
        assert [max_partition_share(joined_df) < 0.25 for joined_df in joins] == [
            True,
            True,
        ]


@pytest.mark.parametrize(
    "mart, table, pushed",
    [
        (
            "dm_expediente",
            "expediente_secuencia",
            ["EqualTo(ciclo,G)", "EqualTo(fase,D)"],
        ),
        ("dm_expediente", "expediente_meta", ["EqualTo(ciclo,G)", "EqualTo(fase,D)"]),
        ("dm_certificado", "certificado_secuencia", ["In(cod_doc, [000,086])"]),
        (
            "hechos_institucional_consolidados",
            "certificado_secuencia",
            ["In(cod_doc, [000,086])"],
        ),
    ],
)
def test_code_filters_are_pushed_down_to_source_scans(
    spark, data_dir, mart, table, pushed
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        (scan,) = (
            line
            for line in plan(DataFolder(spark, data_dir)[mart]).splitlines()
            if f"/{table}.parquet" in line
        )
    assert all(condition in scan.partition("PushedFilters")[2] for condition in pushed)

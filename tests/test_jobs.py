"""Tests for the nightly run and other jobs that write tables."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from fiscalake.audits.queries import delivery_completeness
from fiscalake.folder import DEFAULT_YEARS, DataFolder
from fiscalake.jobs import maintenance, queries
from fiscalake.jobs.ingest import ingest_all
from fiscalake.jobs.marts import build_marts, materialize_queries, materialize_query
from fiscalake.jobs.quarantine import QUARANTINE
from fiscalake.operators.filters import YearWindow
from fiscalake.plans.star import MARTS, Plan
from fiscalake.sources.dbf import DbfArchive
from fiscalake.sources.dbf.completeness import IncompleteDeliveryError
from fiscalake.sources.dbf.deliveries import ARCHIVE_SCHEMA
from fiscalake.sources.queries import sql_source
from fiscalake.sources.query import UnknownTableError
from fiscalake.staging.config import parse_config
from fiscalake.staging.spec import TableSpec
from fiscalake.staging.tables import KEYS
from tests.dbase import (
    Field,
    read_archive_as_extracts,
    read_archived_files,
    read_archived_records,
    build_dbf_bytes,
    get_file_statuses,
)
from tests.helpers import (
    to_multiset,
    run_duckdb,
    failing,
    create_df,
    plan,
    create_table_df,
    settings,
)

TABLES = [*KEYS, *MARTS]


def expected_tables(folder, files=None):
    """Compute the expected output tables of the nightly run using the reference reader and DuckDB."""
    extracts = read_archive_as_extracts(files or folder)
    return {
        name: run_duckdb(
            folder, f"FROM {'' if name in MARTS else 'staged_'}{name}", extracts
        )
        for name in TABLES
    }


def sum_main_amount(name, table):
    column = MARTS[name].amount if name in MARTS else "monto_nacional"
    values = (
        table[column].drop_null().to_pylist() if column in table.column_names else []
    )
    return sum(values) if values else None


@pytest.mark.parametrize(
    "deliveries, column, value, error",
    [
        ("true", "nombre", "renamed.dbf", FileNotFoundError),
        ("true", "contenido", b"cut", ValueError),
        ("entrega = 2", "contenido", b"", ValueError),
    ],
)
def test_missing_or_corrupt_file_fails_ingest_before_any_write(
    spark, data_dir, warehouse, deliveries, column, value, error
):
    # Simulate a missing or corrupt file.
    is_target_file = F.expr(f"nombre = 'expediente_meta.dbf' AND {deliveries}")
    corrupted_col = F.when(is_target_file, F.lit(value)).otherwise(F.col(column))
    archive_df = (
        DataFolder(spark, data_dir)
        .extract("archivo_dbf")
        .withColumn(column, corrupted_col)
    )
    with pytest.raises(error, match="expediente_meta.dbf"):
        ingest_all(DbfArchive.of(archive_df), warehouse, DEFAULT_YEARS)
    assert warehouse.names() == []


def test_custom_specs_support_typed_filters_memos_and_append(
    spark, data_dir, warehouse
):
    records = read_archived_records(data_dir, "expediente_nota.dbf")
    note_numbers = [record["num_nota"] for record in records[:9]]
    filters = {"NUM_NOTA": note_numbers, "VIGENTE": [True]}
    notes_spec = TableSpec(
        "expediente_nota.dbf", "notes", ["NUM_NOTA", "TEXTO"], filters=filters
    )
    wrong_type_spec = replace(
        notes_spec,
        target="no_notes",
        columns=["NUM_NOTA"],
        filters={"NUM_NOTA": list(map(str, note_numbers))},
    )
    for _ in range(2):
        reports = ingest_all(
            DataFolder(spark, data_dir).deliveries(),
            warehouse,
            None,
            [notes_spec, wrong_type_spec],
            "append",
        )
    expected = [
        (r["num_nota"], r["texto"] or None)
        for r in records
        if r["num_nota"] in note_numbers and r["vigente"]
    ]
    assert expected and to_multiset(warehouse.read("notes")) == to_multiset(
        expected * 2
    )
    assert [(report.records_read, report.rows) for report in reports] == [
        (len(records), len(expected)),
        (len(records), 0),
    ]


def test_append_retry_with_same_run_id_loads_only_unfinished_tables(
    spark, data_dir, warehouse
):
    stable_spec = TableSpec("certificado.dbf", "sound", ["ANO_EJE"])
    retried_spec = replace(stable_spec, target="fragile")
    record_count = len(read_archived_records(data_dir, stable_spec.source))

    def run_ingest(run_id, *specs):
        reports = ingest_all(
            DataFolder(spark, data_dir).deliveries(),
            warehouse,
            None,
            specs,
            "append",
            run_id,
        )
        return [report.rows for report in reports]

    with pytest.raises(Exception, match="stop"):
        run_ingest(
            20240131,
            stable_spec,
            replace(retried_spec, where=F.raise_error("stop").isNull()),
        )
    assert run_ingest(20240131, stable_spec, retried_spec) == [0, record_count]
    assert run_ingest(20240201, stable_spec, retried_spec) == [
        record_count,
        record_count,
    ]
    assert [warehouse.read(name).count() for name in warehouse.names()] == [
        2 * record_count
    ] * 2


def test_filter_on_missing_field_rejects_all_records_but_counts_them_as_read(
    spark, data_dir, warehouse
):
    spec = TableSpec("certificado.dbf", "nothing", ["ABSENT"], filters={"ABSENT": None})
    (report,) = ingest_all(
        DataFolder(spark, data_dir).deliveries(), warehouse, None, [spec]
    )
    assert (report.records_read, report.rows) == (
        len(read_archived_records(data_dir, spec.source)),
        0,
    )


def test_failed_mart_keeps_existing_rows_and_fails_run(spark, warehouse):
    marts = {"sound": Plan(lambda df: df, ["t"]), "fragile": Plan(lambda df: df, ["t"])}
    build_marts({"t": spark.range(1)}, warehouse, marts)
    with pytest.raises(Exception, match="disk on fire"):
        build_marts(
            {"t": spark.range(2)}, warehouse, marts | {"fragile": Plan(failing, ["t"])}
        )
    assert (warehouse.read("sound").count(), warehouse.read("fragile").count()) == (
        2,
        1,
    )


def test_query_is_filtered_then_mapped_then_cleaned(spark, warehouse):
    tables = {"t": create_df(spark, "a string, b string", ("", "None"), ("x", "y"))}
    target = warehouse.table("out")
    sql = "WITH u AS (SELECT * FROM t) SELECT a, b, '{c}' AS c FROM u -- all\n;"
    materialize_query(
        sql,
        tables,
        target,
        where=lambda row: row["a"] == "",
        value_map={"a": "c", "c": "absent"},
    )
    materialize_query(sql, tables, target, where=F.col("a") == "x", mode="append")
    for invalid_sql in (
        "SELECT raise_error('no') || a FROM t",
        "SELECT * FROM elsewhere",
        "DROP TABLE t",
    ):
        with pytest.raises(Exception):
            materialize_query(invalid_sql, tables, target)
    assert to_multiset(target.read()) == to_multiset(
        [("{c}", None, None), ("x", "y", "{c}")]
    )
    assert not spark.catalog.tableExists("t")


def test_quarantine_stores_rejected_rows_unchanged(spark, messy_dir, warehouse):
    queries.ingest_with_quarantine(spark, messy_dir, warehouse_dir=str(warehouse.path))
    quarantined_df = warehouse.read(QUARANTINE)
    raw_df = DataFolder(spark, messy_dir).extract("expediente_secuencia")
    assert quarantined_df.columns == [*raw_df.columns, "outcome"]
    assert to_multiset(quarantined_df.drop("outcome")) <= to_multiset(raw_df)
    assert {row.outcome for row in quarantined_df.collect()} == {
        "bad_year",
        "missing_key",
        "missing_amount",
    }


def test_merge_keeps_latest_version_from_source_or_target(spark, warehouse):
    def create_movements_df(*rows):
        columns = ("ano_eje", "expediente", "fecha_bd_oracle", "monto_nacional")
        return create_table_df(
            spark, "expediente_secuencia", *(dict(zip(columns, row)) for row in rows)
        )

    def read_target_rows(*extra_columns):
        return to_multiset(
            warehouse.read("t").select("expediente", "monto_nacional", *extra_columns)
        )

    earlier = date(2023, 1, 1)
    later = date(2023, 2, 1)
    initial_df = create_movements_df(
        ("2022", "a", earlier, 1),
        ("2023", "b", later, 1),
        ("2023", "c", None, 9),
        ("2023", None, later, 1),
    )
    batch_df = create_movements_df(
        ("2023", "b", earlier, 2),
        ("2023", "c", earlier, 2),
        ("2024", "d", later, 2),
        ("2024", "d", later, 3),
    )
    maintenance.load_movements(initial_df, warehouse, "t")
    assert maintenance.merge_movements(batch_df, warehouse.table("t")).rows == 3
    assert read_target_rows("action") == to_multiset(
        [
            ("a", 1, "kept"),
            ("b", 1, "updated"),
            ("c", 2, "updated"),
            ("d", 3, "inserted"),
        ]
    )
    merged_rows = read_target_rows()
    maintenance.merge_movements(batch_df, warehouse.table("t"))
    maintenance.merge_movements(batch_df.limit(0), warehouse.table("t"))
    with pytest.raises(Exception, match="no amount"):
        failing_amount_col = F.when(
            F.col("expediente") == "d", F.raise_error("no amount")
        ).otherwise(F.col("monto_nacional"))
        maintenance.merge_movements(
            batch_df.withColumn("monto_nacional", failing_amount_col),
            warehouse.table("t"),
        )
    assert read_target_rows() == merged_rows


def test_change_set_uses_null_safe_equality(spark):
    schema = "key string, n int"
    old_df = create_df(
        spark,
        schema,
        (None, 1),
        ("same", None),
        ("gone", None),
        ("split", 3),
        ("set", None),
    )
    new_df = create_df(
        spark,
        schema,
        (None, 2),
        ("same", None),
        ("new", 1),
        ("split", 1),
        ("split", 2),
        ("set", 0),
    )
    assert to_multiset(
        maintenance.compute_change_set(old_df, new_df, ["key"], "n")
    ) == to_multiset(
        [
            (None, "update", 1, 2),
            ("gone", "delete", None, None),
            ("new", "insert", None, 1),
            ("set", "update", None, 0),
        ]
    )


def test_incomplete_delivery_is_logged_and_fails_ingest_unless_allowed(
    spark, data_dir, warehouse, caplog
):
    archive_df = (
        DataFolder(spark, data_dir)
        .extract("archivo_dbf")
        .where("entrega <> 2 OR nombre <> 'expediente.dbf'")
    )
    specs = [
        TableSpec(f"{name}.dbf", name, ["ANO_EJE"])
        for name in ("certificado", "expediente")
    ]
    delivery_ids = [
        record["entrega"]
        for record in read_archived_records(data_dir, "certificado.dbf")
    ]

    def run_ingest(files_df, **options):
        return ingest_all(DbfArchive.of(files_df), warehouse, None, specs, **options)[0]

    for files_df, options in (
        (archive_df, {}),
        (archive_df.where("entrega = 2"), {"if_incomplete": "skip"}),
    ):
        with pytest.raises(
            IncompleteDeliveryError, match="delivery 2: expediente.dbf missing"
        ):
            run_ingest(files_df, **options)
    assert warehouse.names() == []
    assert (
        run_ingest(archive_df, if_incomplete="skip").rows
        == len(delivery_ids) - delivery_ids.count(2)
        < len(delivery_ids)
    )
    assert run_ingest(archive_df, if_incomplete="load").rows == len(delivery_ids)
    assert caplog.messages.count("incomplete delivery 2: expediente.dbf missing") == 4


def test_completeness_audit_flags_same_deliveries_as_ingest(
    spark, large_dir, warehouse
):
    statuses = get_file_statuses(
        read_archived_files(large_dir) + read_archived_files(large_dir, "buzon_dbf")
    )
    audit_rows = delivery_completeness(spark, large_dir).collect()
    assert {row.entrega for row in audit_rows} == {delivery for delivery, _ in statuses}
    for row in audit_rows:
        delivery_files = sorted(
            (name, status)
            for (delivery, name), status in statuses.items()
            if delivery == row.entrega
        )
        status_groups = ["missing"], ["no_header", "cut_short"], ["no_memo"]
        failed_files = [
            ", ".join(name for name, status in delivery_files if status in group)
            or None
            for group in status_groups
        ]
        assert row[1:6] == (
            not any(failed_files),
            sum(status == "ok" for _, status in delivery_files),
            *failed_files,
        )
    with pytest.raises(IncompleteDeliveryError) as exc_info:
        ingest_all(
            DataFolder(spark, large_dir).deliveries(["archivo_dbf", "buzon_dbf"]),
            warehouse,
            DEFAULT_YEARS,
        )
    assert exc_info.value.counts.incomplete == sum(
        not row.is_complete for row in audit_rows
    )
    assert any(row.files_without_memo for row in audit_rows)


@pytest.mark.parametrize(
    "wanted",
    [{"columns": ["PHOTO"]}, {"filters": {"PHOTO": None}}, {"where": lambda row: True}],
)
def test_required_field_of_unsupported_type_fails_ingest_before_any_write(
    spark, warehouse, wanted
):
    content = build_dbf_bytes(
        [Field("CODE", "C", 1), Field("PHOTO", "G", 4)], [("a", "b")]
    )
    deliveries = DbfArchive.of(
        create_df(spark, ARCHIVE_SCHEMA, ("t.dbf", 1, "t.dbf", content))
    )
    supported_columns = ["CODE"]
    specs = [
        TableSpec("t.dbf", "sound", supported_columns),
        replace(TableSpec("t.dbf", "photos", supported_columns), **wanted),
    ]
    with pytest.raises(ValueError, match="PHOTO: fields of type 'G'"):
        ingest_all(deliveries, warehouse, None, specs)
    assert warehouse.names() == []


def test_year_filter_prunes_staging_table_partitions(spark, data_dir, warehouse):
    queries.ingest_table_from_dbf(
        spark, data_dir, "expediente", warehouse_dir=str(warehouse.path)
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        query_plan = plan(
            DataFolder(spark, str(warehouse.path), YearWindow(2023, 2023))["expediente"]
        )
    assert (
        "= 2023)]"
        in query_plan.partition("PartitionFilters")[2].partition("PushedFilters")[0]
    )


def test_same_table_name_in_different_schemas_does_not_collide(spark, warehouse):
    sources = {
        "a.t": create_df(spark, "n int", (1,)),
        "B.t": create_df(spark, "n int", (1,), (2,)),
    }
    sql_by_target = {
        "one.out": "SELECT t.n, 'a.t' AS text FROM A . `t` -- not b.t\n WHERE a.t.n > 0",
        "Two.out": "SELECT x.n + out.n AS n FROM b.t x, one.out UNION ALL SELECT max(n) FROM (SELECT * FROM b.t)",
    }
    reports = materialize_queries(sql_by_target, warehouse, sources)
    assert [(report.table, report.rows) for report in reports] == [
        ("one.out", 1),
        ("two.out", 3),
    ]
    for unknown_table in ("c.t", "a.other", "t", "out"):
        with pytest.raises(UnknownTableError, match=f"no table {unknown_table}"):
            materialize_queries(
                {"one.out": f"SELECT * FROM {unknown_table}"}, warehouse, sources
            )
    assert to_multiset(warehouse.read("one.out")) == to_multiset([(1, "a.t")])
    assert to_multiset(warehouse.read("two.out")) == to_multiset([(2,), (3,), (2,)])


def test_built_in_relations_resolve_by_schema_qualified_name(spark, data_dir):
    count_sql = "SELECT (SELECT count(*) FROM core.area) AS qualified, count(*) AS bare FROM area"
    qualified_count, unqualified_count = sql_source(spark, data_dir, count_sql).first()
    assert qualified_count == unqualified_count > 0


@pytest.mark.parametrize("targets", [["a.t", "A.T"], ["certificado"]])
def test_config_rejects_duplicate_targets(targets):
    def build_config(*names):
        return parse_config(
            {"queries": [{"table": name, "query": "SELECT 1"} for name in names]}
        )

    assert list(build_config("a.t", "b.t").queries) == ["a.t", "b.t"]
    with pytest.raises(ValueError, match="more than one"):
        build_config(*targets)

"""Test that all staging tables are loaded from one shared scan of the source files. The small files are synthetic."""

import time
from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType

from fiscalake.folder import DEFAULT_YEARS, DataFolder
from fiscalake.jobs.ingest import ingest_all
from fiscalake.jobs.nightly import run_nightly
from fiscalake.operators.filters import YearWindow
from fiscalake.sinks.table import PART, PARTITION, Table, Warehouse
from fiscalake.sources.dbf import DbfArchive
from fiscalake.sources.dbf.deliveries import ARCHIVE_SCHEMA
from fiscalake.sources.masters import MASTERS
from fiscalake.staging.spec import YEARS_PLACEHOLDER, TableSpec
from fiscalake.staging.tables import DBASE_SPECS
from tests.dbase import Field, build_dbf_bytes
from tests.helpers import to_multiset, create_df, plan, settings

YEAR = Field("YEAR", "C", 4)
CODES_SPEC = TableSpec(
    "codes.dbf", "codes", ["YEAR", "VALUE"], filters={"YEAR": YEARS_PLACEHOLDER}
)
AMOUNTS_SPEC = TableSpec(
    "amounts.dbf",
    "amounts",
    ["ANIO", "VALUE"],
    {"ANIO": "YEAR"},
    {"YEAR": YEARS_PLACEHOLDER},
)


def make_dbf_archive(spark, amount: bytes = b"1.50") -> DbfArchive:
    codes = build_dbf_bytes(
        [YEAR, Field("VALUE", "C", 4)],
        [("2022", "007"), ("2023", "None"), ("2019", "8")],
    )
    amounts = build_dbf_bytes([Field("VALUE", "N", 6, 2), YEAR], [(amount, "2023")])
    files = [
        (name, 1, name, content)
        for name, content in (("codes.dbf", codes), ("amounts.dbf", amounts))
    ]
    return DbfArchive.of(create_df(spark, ARCHIVE_SCHEMA, *files))


def with_read_counter(archive_df):
    """Return the archive and an accumulator that counts file content reads across all queries."""
    read_count = archive_df.sparkSession.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            read_count.add(len(batch))
            yield batch

    return (
        DbfArchive.of(archive_df.mapInArrow(count_reads, archive_df.schema)),
        read_count,
    )


def total_parquet_bytes(*folders) -> int:
    return sum(
        file.stat().st_size
        for folder in folders
        for file in Path(folder).rglob("*.parquet")
    )


def test_nightly_run_reads_each_file_twice_without_copy_or_shuffle(
    spark, large_dir, warehouse, monkeypatch
):
    data = DataFolder(spark, large_dir)
    scratch_dir = urlparse(spark.sparkContext.getCheckpointDir()).path
    (archive, read_count), plans, original_write = (
        with_read_counter(data.extract("archivo_dbf")),
        [],
        Warehouse.write_parts,
    )
    monkeypatch.setattr(
        Warehouse,
        "write_parts",
        lambda self, df: plans.append(plan(df)) or original_write(self, df),
    )
    monkeypatch.setattr("fiscalake.sources.dbf.deliveries.SMALL_ARCHIVE_BYTES", 0)
    bytes_before = total_parquet_bytes(scratch_dir)
    run_nightly(archive, data.pick(MASTERS), DEFAULT_YEARS, warehouse)
    assert read_count.value == 2 * data.extract("archivo_dbf").count()
    assert len(plans) == 1 and "Exchange" not in plans[0]
    leftover_bytes = (
        total_parquet_bytes(scratch_dir, f"{warehouse.path}/_incoming") - bytes_before
    )
    assert leftover_bytes < 0.1 * Path(large_dir, "archivo_dbf.parquet").stat().st_size


def interleaved_parts(spark, num_rows: int):
    """Return a single-task DataFrame with rows assigned round-robin to two parts of three partitions each."""
    partition_exprs = f"int(id % 2) AS {PART}", f"string(id % 3) AS {PARTITION}"
    return spark.range(0, num_rows, numPartitions=1).selectExpr("id", *partition_exprs)


def test_task_opens_all_partition_writers_before_input_ends(spark, tmp_path):
    opened_files = spark.sparkContext.accumulator(0)

    def count_opened_files(batches):
        yield from batches
        deadline = time.monotonic() + 30
        while (
            file_count := len(list(tmp_path.rglob("*.parquet")))
        ) < 6 and time.monotonic() < deadline:
            time.sleep(0.1)
        opened_files.add(file_count)

    df = interleaved_parts(spark, 60_000)
    Warehouse(spark, tmp_path).write_parts(df.mapInArrow(count_opened_files, df.schema))
    assert opened_files.value == 6


@pytest.mark.parametrize("own", [{}, {"spark.sql.maxConcurrentOutputFileWriters": "2"}])
def test_rows_are_partitioned_correctly_regardless_of_concurrent_writer_limit(
    spark, warehouse, own
):
    with settings(spark, own):
        conf_before = spark.conf.getAll
        written = warehouse.write_parts(interleaved_parts(spark, 60))
        assert spark.conf.getAll == conf_before
    assert to_multiset(spark.read.parquet(str(written.path))) == to_multiset(
        [(n, n % 2, n % 3) for n in range(60)]
    )


def test_memo_files_require_one_extra_scan(spark, data_dir, warehouse):
    inbox_df = DataFolder(spark, data_dir).extract("buzon_dbf")
    archive, read_count = with_read_counter(inbox_df)
    ingest_all(archive, warehouse, DEFAULT_YEARS, if_incomplete="skip")
    assert read_count.value == 3 * inbox_df.count() and set(warehouse.names()) == set(
        DBASE_SPECS
    )


def test_specs_can_use_different_types_field_mappings_and_layouts(spark, warehouse):
    specs = [
        CODES_SPEC,
        AMOUNTS_SPEC,
        replace(CODES_SPEC, target="numbers", types={"VALUE": IntegerType()}),
        replace(
            CODES_SPEC, target="swapped", field_map={"YEAR": "VALUE", "VALUE": "YEAR"}
        ),
        TableSpec("codes.dbf", "flat", ["YEAR", "DAY"], types={"DAY": DateType()}),
        TableSpec(
            "codes.dbf",
            "clashing",
            ["_part", "_raw0", "a b"],
            dict.fromkeys(["_part", "a b"], "YEAR"),
        ),
        replace(
            CODES_SPEC, target="tested", where=lambda record: record["VALUE"] == "None"
        ),
        replace(
            CODES_SPEC,
            target="nothing",
            filters={"YEAR": YEARS_PLACEHOLDER, "VALUE": [7]},
        ),
    ]
    reports = ingest_all(make_dbf_archive(spark), warehouse, DEFAULT_YEARS, specs)
    expected = {
        "codes": [("2022", "007"), ("2023", None)],
        "amounts": [("2023", Decimal("1.50"))],
        "numbers": [("2022", 7), ("2023", None)],
        "swapped": [("007", "2022"), (None, "2023")],
        "flat": [(year, None) for year in ("2019", "2022", "2023")],
        "clashing": [(year, None, year) for year in ("2019", "2022", "2023")],
        "tested": [("2023", None)],
        "nothing": [],
    }
    assert {name: to_multiset(warehouse.read(name)) for name in expected} == {
        name: to_multiset(rows) for name, rows in expected.items()
    }
    assert [report.rows for report in reports] == list(map(len, expected.values()))
    assert [report.records_read for report in reports] == [3, 1, 3, 3, 3, 3, 3, 3]
    assert warehouse.read("flat").dtypes == [("year", "string"), ("day", "date")]


def test_appended_rows_conform_to_existing_table_schema(spark, warehouse):
    existing_row = (1, "2020", date(2020, 1, 1))
    warehouse.table("codes").replace(
        create_df(spark, "value int, year string, day date", existing_row)
    )
    for _ in range(2):
        ingest_all(
            make_dbf_archive(spark),
            warehouse,
            DEFAULT_YEARS,
            [CODES_SPEC, AMOUNTS_SPEC],
            "append",
        )
    assert to_multiset(warehouse.read("codes")) == to_multiset(
        [existing_row] + [(7, "2022", None), (None, "2023", None)] * 2
    )
    assert to_multiset(warehouse.read("amounts")) == to_multiset(
        [("2023", Decimal("1.50"))] * 2
    )


def test_invalid_value_or_failure_before_commit_leaves_tables_unchanged(
    spark, warehouse, monkeypatch
):
    def fail_commit(*_):
        raise ConnectionError("power cut")

    ingest_all(
        make_dbf_archive(spark),
        warehouse,
        YearWindow(2019, 2019),
        [CODES_SPEC, AMOUNTS_SPEC],
    )
    with pytest.raises(Exception, match="amounts.dbf: field VALUE"):
        ingest_all(
            make_dbf_archive(spark, amount=b"one"),
            warehouse,
            DEFAULT_YEARS,
            [CODES_SPEC, AMOUNTS_SPEC],
        )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "_commit", fail_commit)
        ingest_all(
            make_dbf_archive(spark),
            warehouse,
            DEFAULT_YEARS,
            [CODES_SPEC, AMOUNTS_SPEC],
        )
    assert [to_multiset(warehouse.read(name)) for name in warehouse.names()] == [
        to_multiset([]),
        to_multiset([("2019", "8")]),
    ]
    assert len(warehouse.table("codes").unused_folders()) == 1

    ingest_all(
        make_dbf_archive(spark), warehouse, DEFAULT_YEARS, [CODES_SPEC, AMOUNTS_SPEC]
    )
    assert to_multiset(
        warehouse.read("codes").where(F.col("year") < "2023")
    ) == to_multiset([("2022", "007")])

"""Tests for atomic table writes: replace, append, partition refresh and upsert."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from fiscalake.jobs.maintenance import refresh_year, store_by_year
from fiscalake.paths import SharedPath
from fiscalake.sinks.keyed import KEY_RANGE_SIZE, KeyedTable, document_key_range
from tests.helpers import to_multiset, failing, create_df, plan


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, "ano_eje string, n int", *values)


def test_replace_drops_old_rows_and_preserves_schema_when_empty(warehouse, rows):
    table = warehouse.table("t")
    table.replace(rows(("2021", 1)))
    initial_df = table.read()
    assert table.replace(rows(("2022", 2), ("2022", 2))).rows == 2
    assert (to_multiset(initial_df), to_multiset(table.read())) == (
        to_multiset([("2021", 1)]),
        to_multiset([("2022", 2)] * 2),
    )
    assert table.replace(rows()).rows == 0
    assert (table.read().dtypes, table.read().count()) == (initial_df.dtypes, 0)
    assert len(table.unused_folders()) == 2


def test_append_keeps_duplicates_and_matches_columns_by_name(spark, warehouse, rows):
    table = warehouse.table("t")
    table.append(rows(("2022", 1)))
    table.append(create_df(spark, "N string, ano_eje string", ("1", "2022")))
    table.append(create_df(spark, "n int", (3,)))
    assert to_multiset(table.read()) == to_multiset(
        [("2022", 1), ("2022", 1), (None, 3)]
    )
    with pytest.raises(ValueError, match="no column named other"):
        table.append(create_df(spark, "other int"))


@pytest.mark.parametrize("mode", ["replace", "append"])
def test_failed_write_preserves_existing_rows(warehouse, rows, mode):
    warehouse.table("t").replace(rows(("2021", 1)))
    with pytest.raises(Exception, match="disk on fire"):
        warehouse.table("t").write(failing(rows(("2022", 2))), mode)
    assert to_multiset(warehouse.read("t")) == to_multiset([("2021", 1)])


def test_uncommitted_files_from_interrupted_write_are_ignored(
    warehouse, rows, monkeypatch
):
    def interrupt_commit(*_):
        raise KeyboardInterrupt

    table = warehouse.table("t")
    table.replace(rows(("2021", 1)))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(SharedPath, "create_text", interrupt_commit)
        table.append(rows(("2022", 2)))
    table.append(rows(("2022", 2)))
    assert to_multiset(table.read()) == to_multiset([("2021", 1), ("2022", 2)])
    assert len(table.unused_folders()) == 1


def test_task_retry_does_not_double_count_rows(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    report = warehouse.table("t").replace(
        spark.range(0, 50_000, numPartitions=2).mapInArrow(
            fail_first_attempt, "id long"
        )
    )
    assert report.rows == warehouse.read("t").count() == 50_000


def test_second_writer_of_the_same_version_fails(spark, tmp_path):
    version_path = SharedPath(spark, tmp_path / "1.json")
    version_path.create_text("first")
    with pytest.raises(FileExistsError):
        version_path.create_text("second")
    assert version_path.read_text() == "first"


def test_unknown_table_and_unknown_write_mode_are_rejected(warehouse, rows):
    with pytest.raises(FileNotFoundError):
        warehouse.read("t")
    with pytest.raises(ValueError, match="write mode"):
        warehouse.table("t").write(rows(), "overwrite")


def test_year_filter_uses_partition_pruning(warehouse, rows):
    store_by_year(
        rows(("2022", 1), ("2023", 2)), ["2022", "2023", "2024"], warehouse, "t"
    )
    year_df = warehouse.read("t").where(F.col("ano_eje") == "2023")
    assert to_multiset(year_df) == to_multiset([("2023", 2)])
    assert "= 2023)]" in plan(year_df).partition("PartitionFilters")[2]


@pytest.mark.parametrize("year", ["2025", None])
def test_write_rejects_row_without_matching_partition(warehouse, rows, year):
    with pytest.raises(Exception, match="no partition for ano_eje"):
        store_by_year(rows(("2022", 1), (year, 2)), ["2022"], warehouse, "t")
    assert warehouse.names() == []


def test_refresh_year_preserves_other_partitions_even_on_failure_or_empty_input(
    warehouse, rows
):
    store_by_year(rows(("2022", 1), ("2023", 1)), ["2022", "2023"], warehouse, "t")
    table = warehouse.table("t")
    for _ in range(2):
        refresh_year(table, rows(("2022", 2), ("2023", 2)), "2023")
    with pytest.raises(Exception, match="disk on fire"):
        refresh_year(table, failing(rows(("2023", 3))), "2023")
    assert to_multiset(table.read()) == to_multiset([("2022", 1), ("2023", 2)])
    refresh_year(table, rows(), "2023")
    assert to_multiset(table.read()) == to_multiset([("2022", 1)])


@pytest.mark.parametrize("key_range", ["'all'", "coalesce(ano_eje, 'none')"])
def test_keyed_table_upserts_deletes_and_ignores_replayed_batches(
    spark, tmp_path, rows, key_range
):
    table = KeyedTable(spark, tmp_path / "t", ["ano_eje"], F.expr(key_range))
    table.upsert(rows(("a", 1), ("a", 1), ("b", 1), ("c", 1), (None, 1)), 0)
    table.upsert(rows(("a", 2), (None, 2), (None, 2)), 1)
    table.upsert(rows(("d", 3)), 2, touched=rows(("b", 0), ("d", 0)))
    table.upsert(rows(("a", 9)), 1)
    table.upsert(rows(), 3)
    assert table.has_batch(3)
    assert to_multiset(table.read()) == to_multiset(
        [("a", 2), ("c", 1), ("d", 3), (None, 2), (None, 2)]
    )


def test_single_document_upsert_rewrites_one_key_range(spark, tmp_path, rows):
    document_numbers = [i * KEY_RANGE_SIZE // 2 for i in range(6)]
    initial_df = rows(
        *((year, number) for year in ("2022", "2023") for number in document_numbers)
    )
    table = KeyedTable(
        spark,
        tmp_path / "t",
        initial_df.columns,
        document_key_range(*initial_df.columns),
    )
    table.upsert(initial_df, 0)
    old_files = set(table.read().inputFiles())
    table.upsert(rows(*[("2023", KEY_RANGE_SIZE)] * 2), 1)
    assert {
        file_path.split("/")[-2]
        for file_path in old_files ^ set(table.read().inputFiles())
    } == {"_range=2023-1"}
    assert len(old_files) == 6 and to_multiset(table.read()) == to_multiset(
        initial_df
    ) + to_multiset([("2023", KEY_RANGE_SIZE)])
    assert "Join" not in plan(table.read())

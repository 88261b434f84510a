"""Entry points that write a staged table to a sink and read the result back.

If no target directory is given, files are written to a session-scoped scratch directory.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalake.folder import DEFAULT_YEARS, DataFolder
from fiscalake.functions.money import total
from fiscalake.jobs.maintenance import YEAR, store_by_year
from fiscalake.operators.filters import YearWindow
from fiscalake.operators.totals import union_by_name
from fiscalake.scratch import create_scratch_dir
from fiscalake.sinks.csv import write_csv
from fiscalake.sinks.table import Warehouse
from fiscalake.sources.csv import read_csv_records

OVERLAPPING_WINDOWS = (YearWindow(2022, 2023), YearWindow(2023, 2024))


def csv_export(
    spark: SparkSession,
    data_dir: str,
    table: str = "certificado_fase",
    years: YearWindow = DEFAULT_YEARS,
    export_dir: str | None = None,
) -> DataFrame:
    """Export a table as bulk-load CSV and return the raw text of every data record."""
    output_dir = f"{export_dir or create_scratch_dir(spark, 'export')}/{table}"
    write_csv(DataFolder(spark, data_dir, years)[table], output_dir)
    return read_csv_records(spark, output_dir)


def append_load(
    spark: SparkSession,
    data_dir: str,
    table: str = "certificado_meta",
    windows: Sequence[YearWindow] = OVERLAPPING_WINDOWS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Append one load per year window to a staging table. Overlapping windows produce duplicate rows."""
    target_table = Warehouse(spark, warehouse_dir).table(table)
    for years in windows:
        target_table.append(DataFolder(spark, data_dir, years)[table])
    return target_table.read()


def year_partitioned_write(
    spark: SparkSession,
    data_dir: str,
    years: YearWindow = DEFAULT_YEARS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Write the spending movements partitioned by year, then read back and aggregate each partition separately."""
    warehouse = Warehouse(spark, warehouse_dir)
    table_name = "expediente_secuencia"
    store_by_year(
        DataFolder(spark, data_dir, years)[table_name],
        years.texts,
        warehouse,
        table_name,
    )
    stored_df = warehouse.read(table_name)
    return union_by_name(
        stored_df.where(F.col(YEAR) == year).select(
            F.lit(year).alias(YEAR),
            F.count("*").alias("row_count"),
            total("monto_nacional").alias("amount"),
            F.min("fecha_doc").alias("first_date"),
            F.max("fecha_doc").alias("last_date"),
        )
        for year in years.texts
    )

"""Standalone jobs that each build a mart from a data folder, overwrite its table and return the stored rows.

Without a `warehouse_dir`, the table is written to a temporary directory scoped to the session.
"""

from pyspark.sql import DataFrame, SparkSession

from fiscalake.folder import DEFAULT_YEARS, DataFolder
from fiscalake.jobs.marts import build_mart
from fiscalake.operators.filters import YearWindow
from fiscalake.plans.dimensions import INSTITUTION
from fiscalake.plans.star import BRIDGE, star_schema
from fiscalake.sinks.table import Warehouse


def refresh_mart(
    spark: SparkSession,
    data_dir: str,
    name: str,
    years: YearWindow = DEFAULT_YEARS,
    warehouse_dir: str | None = None,
    institution: str = INSTITUTION,
) -> DataFrame:
    """Overwrite the mart called `name` and return its stored rows. `institution` labels the root area."""
    warehouse = Warehouse(spark, warehouse_dir)
    build_mart(
        name,
        star_schema(institution)[name],
        DataFolder(spark, data_dir, years),
        warehouse,
    )
    return warehouse.read(name)


def certificate_area_bridge(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """Return the bridge table from valid certificates to their requesting areas."""
    return DataFolder(spark, data_dir, years)[BRIDGE]


def dm_area(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Refresh the three-level organisation dimension."""
    return refresh_mart(spark, data_dir, "dm_area", **options)


def dm_fuente(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Refresh the dimension of active funding sources."""
    return refresh_mart(spark, data_dir, "dm_fuente", **options)


def dm_generica(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Refresh the dimension of top-level expense classes."""
    return refresh_mart(spark, data_dir, "dm_generica", **options)


def hechos_institucional_consolidados(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Refresh the certified amounts per year, certificate and area."""
    return refresh_mart(spark, data_dir, "hechos_institucional_consolidados", **options)


def dm_certificado(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Refresh the certificate lines by area, funding source, classifier and goal."""
    return refresh_mart(spark, data_dir, "dm_certificado", **options)


def dm_expediente(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Refresh the accrued spending lines linked to a certificate."""
    return refresh_mart(spark, data_dir, "dm_expediente", **options)


def hechos_pim(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Refresh the opening and modified budget by area, funding source and expense class."""
    return refresh_mart(spark, data_dir, "hechos_pim", **options)
